"""IPv4 range lookups as equi-joins.

A bare `n BETWEEN ip_start AND ip_end` join plans as a nested loop.  Instead
the range table is cut into disjoint elementary segments that never cross a
bucket of 2^bucket_bits addresses; each segment carries the one range row that
applies to it.  A request then joins on its bucket (an equality, so a hash
join) and one `between` picks its single segment.  Each address matches at
most one segment, so the join never adds or drops request rows, and ties
between overlapping ranges are settled once on the small table rather than on
the request side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.address import ipv4_number
from ..functions.fields import columns_of
from ..schema import GEO_SOURCE, NETWORK_SOURCE

DEFAULT_BUCKET_BITS = 16
# Largest lookup, in segment rows, that is broadcast; above it the join
# shuffles on the bucket and adaptive execution splits hot buckets.
DEFAULT_BROADCAST_MAX_ROWS = 500_000

_LK = "_lk_"
SEGMENT = ["bucket", "seg_start", "seg_end"]


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Rows that hold at least one address; ip_start > ip_end holds nothing."""
    return ranges.where(F.col("ip_start") <= F.col("ip_end"))


def _bucket(c: Column, bits: int) -> Column:
    return F.shiftright(c, bits)


def covering_ranges(
    ranges: DataFrame,
    columns: Sequence[str],
    order_key: Sequence[Column],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Disjoint segments (bucket, seg_start, seg_end) covering every address
    some valid range holds, a row for each range that holds the segment: its
    columns, and order_key as _order.  No range starts or ends inside a segment."""
    valid = valid_ranges(ranges).select(
        "ip_start", "ip_end", *columns, F.struct(*order_key).alias("_order")
    )
    touched = valid.select(
        "*",
        F.explode(
            F.sequence(_bucket(F.col("ip_start"), bucket_bits), _bucket(F.col("ip_end"), bucket_bits))
        ).alias("bucket"),
    )
    # Cut points: every range start, every address after a range end, and
    # the first address of every touched bucket.
    after_end = F.col("ip_end") + 1
    points = (
        valid.select(_bucket(F.col("ip_start"), bucket_bits).alias("bucket"), F.col("ip_start").alias("p"))
        .unionByName(valid.select(_bucket(after_end, bucket_bits).alias("bucket"), after_end.alias("p")))
        .unionByName(
            touched.select("bucket", F.shiftleft(F.col("bucket"), bucket_bits).alias("p"))
        )
        .distinct()
    )
    segments = segments_between(points, bucket_bits)
    return segments.join(
        touched.alias("r"),
        (segments["bucket"] == F.col("r.bucket"))
        & (F.col("r.ip_start") <= segments["seg_start"])
        & (segments["seg_start"] <= F.col("r.ip_end")),
    ).select(*[segments[c] for c in SEGMENT], *[F.col(f"r.{c}").alias(c) for c in columns], "r._order")


def segments_between(points: DataFrame, bucket_bits: int) -> DataFrame:
    """From each cut point (bucket, p) to the next one or the bucket's end."""
    w = Window.partitionBy("bucket").orderBy("p")
    bucket_last = F.shiftleft(F.col("bucket") + 1, bucket_bits) - 1
    return points.select(
        "bucket",
        F.col("p").alias("seg_start"),
        F.coalesce(F.lead("p").over(w) - 1, bucket_last).alias("seg_end"),
    )


def elementary_segments(
    ranges: DataFrame,
    attrs: Sequence[str],
    order_key: Sequence[Column],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Disjoint segments (bucket, seg_start, seg_end, *attrs) covering every
    address some valid range holds.  Of the ranges that hold a segment the one
    with the smallest order_key applies."""
    covered = covering_ranges(ranges, attrs, order_key, bucket_bits)
    winner = F.min_by(F.struct(*attrs), "_order")
    return covered.groupBy(*SEGMENT).agg(winner.alias("_w")).select(*SEGMENT, "_w.*")


def _segment_bound(ranges: DataFrame, bucket_bits: int) -> int:
    """Upper bound on the number of segments, from one small aggregate."""
    v = valid_ranges(ranges)
    row = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_bucket(F.col("ip_end"), bucket_bits) - _bucket(F.col("ip_start"), bucket_bits) + 1).alias("t"),
    ).first()
    return 2 * int(row["n"] or 0) + int(row["t"] or 0)


def range_lookup(
    df: DataFrame,
    ip_number: Column,
    ranges: DataFrame,
    attrs: Sequence[str],
    order_key: Sequence[Column],
    out_names: Sequence[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    match_col: str | None = None,
) -> DataFrame:
    """Left-join each row of df to the applying range's attrs, named
    out_names; rows whose number is NULL or in no range get NULLs.  With
    match_col, a boolean column of that name tells whether any range held
    the address (a range may carry only NULL attributes)."""
    seg = elementary_segments(ranges, attrs, order_key, bucket_bits)
    seg = seg.select(
        F.col("bucket").alias(f"{_LK}bucket"),
        F.col("seg_start").alias(f"{_LK}start"),
        F.col("seg_end").alias(f"{_LK}end"),
        *[F.col(a).alias(f"{_LK}{o}") for a, o in zip(attrs, out_names)],
    )
    if _segment_bound(ranges, bucket_bits) <= broadcast_max_rows:
        seg = F.broadcast(seg)
    n = f"{_LK}n"
    left = df.withColumn(n, ip_number)
    joined = left.join(
        seg,
        (_bucket(F.col(n), bucket_bits) == F.col(f"{_LK}bucket"))
        & F.col(n).between(F.col(f"{_LK}start"), F.col(f"{_LK}end")),
        "left",
    )
    extra = [F.col(f"{_LK}start").isNotNull().alias(match_col)] if match_col else []
    return joined.select(*columns_of(df), *[F.col(f"{_LK}{o}").alias(o) for o in out_names], *extra)


def geo_order() -> list[Column]:
    """Among location ranges that hold an address, the smallest applies."""
    return [-F.col("ip_start"), F.col("ip_end"), F.col("country_code")]


def network_order() -> list[Column]:
    """Among network ranges that hold an address, the smallest applies."""
    names = [c for name in ("isp", "organization", "domain", "netspeed") for c in (F.col(name).isNull(), F.col(name))]
    return [-F.col("ip_start"), F.col("ip_end"), *names]


def geo_enrich(
    df: DataFrame,
    geo_ranges: DataFrame,
    ip_col: str = "cIp",
    **kw,
) -> DataFrame:
    """Add the eight geo_ columns for the client address.  Among ranges that
    hold it the one with the largest ip_start, then smallest ip_end, then
    smallest country_code applies; unmatched rows keep NULLs."""
    out = list(GEO_SOURCE)
    attrs = [GEO_SOURCE[o] for o in out]
    return range_lookup(df, ipv4_number(F.col(ip_col)), geo_ranges, attrs, geo_order(), out, **kw)


def network_enrich(
    df: DataFrame,
    network_ranges: DataFrame,
    ip_col: str = "cIp",
    **kw,
) -> DataFrame:
    """Add ip_isp, ip_organization, ip_domain and ip_netspeed.  Among ranges
    that hold the address the one with the largest ip_start, then smallest
    ip_end, then smallest isp (NULL last) applies."""
    out = list(NETWORK_SOURCE)
    attrs = [NETWORK_SOURCE[o] for o in out]
    return range_lookup(df, ipv4_number(F.col(ip_col)), network_ranges, attrs, network_order(), out, **kw)


def range_problems(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Inverted rows and every unordered pair of rows sharing an address.

    Columns: problem, ip_start, ip_end, other_start, other_end.  A pair is
    ordered by (ip_start, ip_end); the later one starts inside the earlier,
    so pairs are found by joining each row's start to the ranges of its
    start bucket.  Identical (ip_start, ip_end) rows are counted, not
    numbered: n copies give n*(n-1)/2 pairs among themselves."""
    inverted = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("inverted").alias("problem"), "ip_start", "ip_end",
        F.lit(None).cast("long").alias("other_start"), F.lit(None).cast("long").alias("other_end"),
    )
    spans = valid_ranges(ranges).groupBy("ip_start", "ip_end").agg(F.count(F.lit(1)).alias("copies"))
    first = spans.select(
        F.col("ip_start").alias("a_start"), F.col("ip_end").alias("a_end"), F.col("copies").alias("a_n"),
        F.explode(F.sequence(_bucket(F.col("ip_start"), bucket_bits), _bucket(F.col("ip_end"), bucket_bits))).alias("bucket"),
    )
    second = spans.select(
        F.col("ip_start").alias("b_start"), F.col("ip_end").alias("b_end"), F.col("copies").alias("b_n"),
        _bucket(F.col("ip_start"), bucket_bits).alias("bucket"),
    )
    later = (F.col("b_start") > F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start")) & (F.col("b_end") > F.col("a_end"))
    )
    cross = first.join(second, "bucket").where(
        later & (F.col("b_start") <= F.col("a_end"))
    ).select("a_start", "a_end", "b_start", "b_end", (F.col("a_n") * F.col("b_n")).alias("pairs"))
    within = spans.where(F.col("copies") > 1).select(
        F.col("ip_start").alias("a_start"), F.col("ip_end").alias("a_end"),
        F.col("ip_start").alias("b_start"), F.col("ip_end").alias("b_end"),
        (F.col("copies") * (F.col("copies") - 1) / 2).cast("long").alias("pairs"),
    )
    overlaps = cross.unionByName(within).select(
        F.lit("overlap").alias("problem"),
        F.col("a_start").alias("ip_start"), F.col("a_end").alias("ip_end"),
        F.col("b_start").alias("other_start"), F.col("b_end").alias("other_end"),
        F.explode(F.sequence(F.lit(1), F.col("pairs"))).alias("_copy"),
    ).drop("_copy")
    return inverted.unionByName(overlaps)


def coalesce_ranges(ranges: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Merge runs of adjacent ranges (next ip_start = previous ip_end + 1)
    with equal attributes, NULL equal to NULL.  Inverted rows are dropped and
    exact repeats count once; overlapping rows never merge.

    Runs are found with a lag over rows ordered by ip_start; a running sum of
    run starts numbers the runs.  The window is ordered over the whole table,
    which is a fixed-size lookup table."""
    rows = valid_ranges(ranges).select("ip_start", "ip_end", *attrs).distinct()
    w = Window.orderBy("ip_start", "ip_end")
    prev_end = F.lag("ip_end").over(w)
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    joins = (F.col("ip_start") == prev_end + 1) & same
    marked = rows.select("*", F.when(joins, 0).otherwise(1).alias("_new"))
    numbered = marked.select(
        "*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run")
    )
    return numbered.groupBy("_run", *attrs).agg(
        F.min("ip_start").alias("ip_start"), F.max("ip_end").alias("ip_end")
    ).select("ip_start", "ip_end", *attrs)
