"""Stored requests with their locations, kept up to date as the location table changes.

The folder holds three Parquet tables:

rows      requests with their location, by version and block of addresses
ranges    the location table of each version
versions  one row for each version and block it wrote, written last

A block's rows are those of the last version that wrote it.  A change of the
location table rewrites only blocks it touches, and looks up only requests
whose address says something else now.  One job writes at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import ipv4_number
from ..operators import iprange
from ..runtime import stored
from ..schema import GEO_COLUMNS, GEO_SOURCE

# Addresses that share their first six bits are one block; -1 holds requests without an IPv4 address.
BLOCK_BITS = 26
_VERSIONS = "version int, block int"


def changed_ranges(old: DataFrame, new: DataFrame, bucket_bits: int = iprange.DEFAULT_BUCKET_BITS) -> DataFrame:
    """The addresses that the two location tables place differently, as
    disjoint segments: bucket, seg_start, seg_end."""
    tables = [iprange.elementary_segments(t, list(GEO_SOURCE.values()), iprange.geo_order(), bucket_bits) for t in (old, new)]
    after = F.col("seg_end") + 1
    points = [
        t.select("bucket", F.explode(F.array("seg_start", F.when(F.shiftright(after, bucket_bits) == F.col("bucket"), after))).alias("p"))
        for t in tables
    ]
    pieces = iprange.segments_between(points[0].union(points[1]).where(F.col("p").isNotNull()).distinct(), bucket_bits)
    for name, t in zip(("old", "new"), tables):
        said = t.select(F.struct(*iprange.SEGMENT).alias("s"), F.struct(*GEO_SOURCE.values()).alias(name))
        inside = (F.col("s.bucket") == F.col("bucket")) & F.col("seg_start").between(F.col("s.seg_start"), F.col("s.seg_end"))
        pieces = pieces.join(said, inside, "left").drop("s")
    # No range and a range that says nothing leave the same columns.
    same = F.lit(True)
    for a in GEO_SOURCE.values():
        same = same & F.col(f"old.{a}").eqNullSafe(F.col(f"new.{a}"))
    return pieces.where(~same).select(*iprange.SEGMENT)


def _write(rows: DataFrame, ranges: DataFrame, folder: str, version: int) -> None:
    spark = rows.sparkSession
    path = f"{folder}/rows/version={version}"
    rows.write.partitionBy("block").parquet(path)
    ranges.write.parquet(f"{folder}/ranges/version={version}")
    marker = spark.createDataFrame([(version, None)], _VERSIONS)
    if _has_blocks(spark, path):
        written = spark.read.parquet(path).select("block").distinct()
        marker = marker.union(written.select(F.lit(version), F.col("block").cast("int")))
    marker.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def _has_blocks(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return any(f.isDirectory() for f in files)


def store_locations(requests: DataFrame, geo_ranges: DataFrame, folder: str) -> None:
    """Place requests (cIp and any other columns) and store them in a new folder."""
    block = F.coalesce(F.shiftright("ip_number", BLOCK_BITS), F.lit(-1)).cast("int")
    numbered = requests.withColumn("ip_number", ipv4_number(F.col("cIp"))).withColumns({"changed_in": F.lit(0), "block": block})
    # A task then writes few blocks.  A very common address is dealt by its other columns too.
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = numbered.repartitionByRange(parts, "block", "ip_number", F.xxhash64(*requests.columns))
    _write(iprange.geo_enrich(ordered, geo_ranges), geo_ranges, folder, 0)


def _last_versions(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The last version, and the last one of each block (65 at most)."""
    rows = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions").groupBy("block").agg(F.max("version")).collect()
    return max(v for _, v in rows), {b: v for b, v in rows if b is not None}


def _read(spark: SparkSession, folder: str, blocks: dict[int, int]) -> DataFrame:
    first = spark.read.parquet(f"{folder}/rows/version=0")
    if not blocks:
        return first.limit(0)
    paths = [f"{folder}/rows/version={v}/block={b}" for b, v in sorted(blocks.items())]
    return spark.read.option("basePath", f"{folder}/rows").parquet(*paths).select(*first.columns)


def refresh_locations(spark: SparkSession, folder: str, geo_ranges: DataFrame) -> int:
    """Bring the stored requests up to date with geo_ranges; gives the new version's number."""
    last, blocks = _last_versions(spark, folder)
    version = last + 1
    changes = stored(changed_ranges(spark.read.parquet(f"{folder}/ranges/version={last}"), geo_ranges), "changed_ranges")
    touched = {r[0] for r in changes.select(F.shiftright("seg_start", BLOCK_BITS).cast("int")).distinct().collect()}
    rows = _read(spark, folder, {b: v for b, v in blocks.items() if b in touched})

    segment = changes.select(F.struct(*iprange.SEGMENT).alias("_c"))
    inside = (F.shiftright("ip_number", iprange.DEFAULT_BUCKET_BITS) == F.col("_c.bucket")) & F.col("ip_number").between(
        F.col("_c.seg_start"), F.col("_c.seg_end")
    )
    kept = rows.join(segment, inside, "left_anti")
    affected = rows.join(segment, inside, "left_semi")
    again = iprange.geo_enrich(affected.drop(*GEO_COLUMNS), geo_ranges).withColumn("changed_in", F.lit(version))
    _write(kept.unionByName(again), geo_ranges, folder, version)
    return version


def located_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The stored requests: their own columns, the eight geo_ columns, and
    changed_in, the version that last changed their location (0: none)."""
    return _read(spark, folder, _last_versions(spark, folder)[1]).drop("block", "ip_number")
