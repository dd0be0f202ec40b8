"""The whole log job: raw lines in, the 81-column enriched table and the
rejects out.

    lines -> drop comments -> split -> route
      good -> (strict checks) -> request columns + query pivot + location
              + network + agent -> wide table -> CSV
      bad  -> 'Line [...] doesn't conform format' -> text

There is no shuffle on the request side: both range lookups are broadcast
hash joins against segment tables of checked size, and agent labels are
expressions over a short rule table.  Each input split flows to
one output file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import iprange
from ..operators import parse as P
from ..operators import querystring as Q
from ..operators import useragent as U
from ..runtime import scratch_path
from ..schema import OUTPUT_COLUMNS
from ..sources import files
from ..sources.tables import as_tables
from .enrichment import enrichment_errors


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def wide_table(enriched: DataFrame, legacy_longitude: bool = False) -> DataFrame:
    """The 81 output columns in order, every value a string, missing as ''.

    legacy_longitude writes longitude as 'Some(x)' or 'None', as an older
    consumer of this table may expect."""
    cols = []
    for c in OUTPUT_COLUMNS:
        if c == "geo_longitude" and legacy_longitude:
            v = F.when(F.col(c).isNull(), F.lit("None")).otherwise(
                F.concat(F.lit("Some("), F.col(c).cast("string"), F.lit(")"))
            )
        else:
            v = _text(f"`{c}`")
        cols.append(v.alias(c))
    return enriched.select(*cols)


@dataclass
class JobOutput:
    """good: the 81-column table (plus delivery_id, line_no in front when
    keep_ids); bad: delivery_id, line_no, line, error."""

    good: DataFrame
    bad: DataFrame


def enrich_requests(
    spark: SparkSession,
    source,
    strict_ip: bool = False,
    strict_ua: bool = False,
) -> JobOutput:
    """Parse, route and enrich every line of the access_lines table.

    The table needs only the column line, so a scan of raw files will do;
    other columns that tell where a line comes from are carried along."""
    t = as_tables(spark, source)
    origin = [c for c in ("delivery_id", "path", "line_no") if c in t.access_lines.columns]
    lines = t.access_lines.select(*origin, "line")
    strict = strict_ip or strict_ua
    req, bad = P.route_good_bad(lines.withColumn("raw_line", F.col("line")) if strict else lines)
    bad = bad.drop("raw_line")
    rules = U.AgentRules.load(t.agent_rules)
    if strict:
        # Before the lookups, which only requests that pass then pay for.
        checked = enrichment_errors(req, rules, strict_ip=strict_ip, strict_ua=strict_ua)
        rejected = checked.where(F.col("error").isNotNull()).select(
            *origin, F.col("raw_line").alias("line"), "error"
        )
        req = checked.where(F.col("error").isNull()).drop("error", "raw_line")
        bad = bad.unionByName(rejected)
    # The query values come last, so that the lookups carry short rows.
    req = iprange.geo_enrich(req, t.geo_ranges)
    req = iprange.network_enrich(req, t.network_ranges)
    req = U.ua_all(req, rules)
    return JobOutput(Q.query_columns(req, dotted_names=True), bad)


def good_rows(spark: SparkSession, source, legacy_longitude: bool = False, **kw) -> DataFrame:
    """The good rows of the job as its 81 string columns."""
    return wide_table(enrich_requests(spark, source, **kw).good, legacy_longitude)


def transform_logs(
    spark: SparkSession,
    source,
    output_path: str,
    bad_output_path: str | None = None,
    legacy_longitude: bool = False,
    strict_ip: bool = False,
    strict_ua: bool = False,
    compression: str = "gzip",
) -> JobOutput:
    """Run the job: write the good rows as CSV to output_path, then the
    reject messages as text to bad_output_path when one is given.

    compression is that of the CSV files, "none" for plain ones; the few
    reject messages are always plain.

    Both folders are checked before anything is written, so a run never
    leaves one output without the other."""
    out = enrich_requests(spark, source, strict_ip=strict_ip, strict_ua=strict_ua)
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    for p in [output_path] + ([bad_output_path] if bad_output_path else []):
        jp = fs.Path(p)
        if jp.getFileSystem(conf).exists(jp):
            raise FileExistsError(p)
    files.csv_sink(wide_table(out.good, legacy_longitude), output_path, compression)
    files.bad_rows_sink(out.bad, bad_output_path)
    return out


def csv_sink(spark: SparkSession, source) -> DataFrame:
    """Run the job into a new folder under the session's checkpoint folder
    and return the written CSV read back, one row per line."""
    path = scratch_path(spark, "csv_sink")
    files.csv_sink(good_rows(spark, source), path)
    return files.read_lines(spark, path)


def bad_rows_sink(spark: SparkSession, source) -> DataFrame:
    """Run the job with a reject folder and return the written messages."""
    good_path = scratch_path(spark, "good")
    bad_path = scratch_path(spark, "bad")
    transform_logs(spark, source, good_path, bad_path)
    return files.read_lines(spark, bad_path, "message")


def written_outputs(spark: SparkSession, source) -> DataFrame:
    """Run the whole job into new folders and return both outputs read back:
    output ('good' or 'bad') and line (a CSV row or a reject message)."""
    good_path, bad_path = scratch_path(spark, "good"), scratch_path(spark, "bad")
    transform_logs(spark, source, good_path, bad_path)
    good = files.read_lines(spark, good_path).select(F.lit("good").alias("output"), "line")
    return good.union(files.read_lines(spark, bad_path).select(F.lit("bad").alias("output"), "line"))
