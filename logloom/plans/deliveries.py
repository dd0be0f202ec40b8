"""Delivery-level checks: the collectors' manifest against what arrived,
'#Fields' headers, layouts, late and repeated lines, and line outcomes.

A delivery is one upload of one file (delivery_id).  Its lines are rows of
access_lines; the collector's manifest is log_files.  Every check is one or
two grouped aggregations keyed by delivery, so the work is spread over as
many tasks as there are deliveries' partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import is_comment, split_fields
from ..functions.times import request_time
from ..schema import FIELDS_HEADER_14, FIELDS_HEADER_15, LOG_FIELDS
from ..sources.tables import as_tables
from .requests import REQUESTS_SQL, requests

_FIELDS_PREFIX = "#Fields: "


def _is_request_line(line: F.Column) -> F.Column:
    return ~is_comment(line) & (F.size(split_fields(line)) == len(LOG_FIELDS))


def reject_summary_by_delivery(spark: SparkSession, source) -> DataFrame:
    """Per delivery: comment, good and rejected lines and the reject share."""
    lines = as_tables(spark, source).access_lines
    comment = is_comment(F.col("line"))
    good = _is_request_line(F.col("line"))
    agg = lines.groupBy("delivery_id").agg(
        F.min("file_name").alias("file_name"),
        F.count(F.when(comment, 1)).alias("comment_lines"),
        F.count(F.when(good, 1)).alias("good_lines"),
        F.count(F.when(~comment & ~good, 1)).alias("rejected_lines"),
    )
    data = F.col("good_lines") + F.col("rejected_lines")
    return agg.select(
        "*", F.when(data > 0, F.col("rejected_lines") / data).alias("reject_share")
    )


def collector_volume(spark: SparkSession, source) -> DataFrame:
    """Per (collector, log_hour): deliveries, files, lines, request lines.

    Lines are counted per delivery first, so the join to the manifest is on
    one row per delivery, not per line."""
    t = as_tables(spark, source)
    per_delivery = t.access_lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(_is_request_line(F.col("line")), 1)).alias("request_lines"),
    )
    files = t.log_files.select("delivery_id", "file_name", "collector", "log_hour")
    joined = files.join(per_delivery, "delivery_id", "left")
    return joined.groupBy("collector", "log_hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("request_lines"), F.lit(0)).cast("long").alias("request_lines"),
    )


def delivery_latency(spark: SparkSession, source) -> DataFrame:
    """Per collector: deliveries and the delay after the end of the hour
    (nearest-rank p50 and p95, max) and deliveries more than a day late."""
    files = as_tables(spark, source).log_files
    delay = (F.unix_seconds("received_at") - F.unix_seconds("log_hour") - 3600).alias("delay_s")
    d = files.select("collector", delay)
    # percentile_disc is the nearest-rank percentile: the smallest value whose
    # cumulative share reaches q, i.e. position ceil(q n).
    return d.groupBy("collector").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_s)").cast("long").alias("p50_delay_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay_s)").cast("long").alias("p95_delay_s"),
        F.max("delay_s").cast("long").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") > 86400, 1)).alias("late_deliveries"),
    )


def delivery_completeness_check(spark: SparkSession, source) -> DataFrame:
    """Every delivery in the lines or the manifest, with declared and actual
    line counts and a status: no_manifest, no_lines, unknown, ok, short or
    long."""
    t = as_tables(spark, source)
    actual = t.access_lines.groupBy("delivery_id").agg(
        F.count_distinct("line_no").alias("actual_lines"),
        F.min("file_name").alias("line_file_name"),
    )
    manifest = t.log_files.select(
        "delivery_id", "file_name", "declared_lines", F.lit(True).alias("in_manifest")
    )
    j = manifest.join(actual, "delivery_id", "full")
    actual_n = F.coalesce("actual_lines", F.lit(0)).cast("long")
    status = (
        F.when(F.col("in_manifest").isNull(), "no_manifest")
        .when(actual_n == 0, "no_lines")
        .when(F.col("declared_lines").isNull(), "unknown")
        .when(actual_n == F.col("declared_lines"), "ok")
        .when(actual_n < F.col("declared_lines"), "short")
        .otherwise("long")
    )
    return j.select(
        "delivery_id",
        F.coalesce("file_name", "line_file_name").alias("file_name"),
        "declared_lines",
        actual_n.alias("actual_lines"),
        status.alias("status"),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Per delivery, the text after '#Fields: ' on its lowest-numbered
    '#Fields: ' line."""
    return (
        lines.where(F.col("line").startswith(_FIELDS_PREFIX))
        .groupBy("delivery_id")
        .agg(F.min_by(F.col("line"), F.col("line_no")).alias("_h"))
        .select("delivery_id", F.substring("_h", len(_FIELDS_PREFIX) + 1, 1 << 30).alias("header"))
    )


def fields_header_check(spark: SparkSession, source) -> DataFrame:
    """Per delivery: its '#Fields' header, field count, whether it is the
    15-field layout, and how many data lines it governs."""
    lines = as_tables(spark, source).access_lines
    header = F.when(F.col("line").startswith(_FIELDS_PREFIX), F.struct("line_no", "line"))
    data = lines.groupBy("delivery_id").agg(
        F.min("file_name").alias("file_name"),
        F.count_distinct(F.when(~is_comment(F.col("line")), F.col("line_no"))).alias("data_lines"),
        F.min(header).alias("_h"),
    ).withColumn("header", F.substring("_h.line", len(_FIELDS_PREFIX) + 1, 1 << 30))
    return data.select(
        "delivery_id", "file_name", "header",
        F.size(split_fields(F.col("header"))).cast("int").alias("_n"),
        (F.col("header") == F.lit(FIELDS_HEADER_15)).alias("_ok"),
        "data_lines",
    ).select(
        "delivery_id", "file_name", "header",
        F.when(F.col("header").isNotNull(), F.col("_n")).alias("header_fields"),
        F.coalesce("_ok", F.lit(False)).alias("header_ok"),
        "data_lines",
    )


def layout_lines(spark: SparkSession, source) -> DataFrame:
    """Every data line with its delivery's declared layout width (14, 15,
    or NULL when the header is missing or unknown) and its field array."""
    lines = as_tables(spark, source).access_lines
    width = (
        F.when(F.col("header") == F.lit(FIELDS_HEADER_15), 15)
        .when(F.col("header") == F.lit(FIELDS_HEADER_14), 14)
    )
    layouts = _headers(lines).select("delivery_id", width.alias("layout_fields"))
    data = lines.where(~is_comment(F.col("line"))).select("delivery_id", "line_no", "line")
    # One row per delivery on the manifest side: broadcast when small enough
    # is decided by the planner from its size estimate.
    return data.join(layouts, "delivery_id", "left").select(
        "*", split_fields(F.col("line")).alias("_parts")
    )


def parse_by_fields_header(spark: SparkSession, source) -> DataFrame:
    """Data lines parsed by their delivery's declared layout, so 14-field
    files load too (dcsId NULL).  Lines left out are in
    `parse_by_fields_header_rejects`."""
    ll = layout_lines(spark, source)
    ok = F.col("layout_fields").isNotNull() & (F.size("_parts") == F.col("layout_fields"))
    fields = [F.get(F.col("_parts"), i).alias(f) for i, f in enumerate(LOG_FIELDS[:14])]
    dcs = F.when(F.col("layout_fields") == 15, F.get(F.col("_parts"), 14)).alias("dcsId")
    return ll.where(ok).select(
        "delivery_id", "line_no", F.col("layout_fields").cast("int").alias("layout_fields"), *fields, dcs
    )


def parse_by_fields_header_rejects(spark: SparkSession, source) -> DataFrame:
    """Data lines the layout parse leaves out, with reason 'no_layout' or
    'field_count'."""
    ll = layout_lines(spark, source)
    reason = (
        F.when(F.col("layout_fields").isNull(), "no_layout")
        .when(F.size("_parts") != F.col("layout_fields"), "field_count")
    )
    return ll.select("delivery_id", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_lines(spark: SparkSession, source) -> DataFrame:
    """Deliveries holding requests timed before the hour their file covers,
    with how many and the largest lateness in seconds."""
    t = as_tables(spark, source)
    req = requests(t).select("delivery_id", request_time(F.col("date"), F.col("time")).alias("ts"))
    files = t.log_files.select("delivery_id", "file_name", "log_hour")
    late = req.join(files, "delivery_id").where(F.col("ts") < F.col("log_hour"))
    return late.groupBy("delivery_id", "file_name", "log_hour").agg(
        F.count(F.lit(1)).alias("late_requests"),
        F.max(F.unix_seconds("log_hour") - F.unix_seconds("ts")).cast("long").alias("max_lateness_s"),
    )


def duplicate_lines(spark: SparkSession, source) -> DataFrame:
    """(delivery, line text) written at two or more line numbers."""
    lines = as_tables(spark, source).access_lines
    data = lines.where(~is_comment(F.col("line")) & (F.col("line") != ""))
    agg = data.groupBy("delivery_id", "line").agg(
        F.count_distinct("line_no").alias("copies"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return agg.where(F.col("copies") >= 2)


def dedupe_requests(spark: SparkSession, source) -> DataFrame:
    """Distinct request lines across deliveries: copies, the first delivery
    holding each and its file name."""
    lines = as_tables(spark, source).access_lines
    req = lines.where(_is_request_line(F.col("line")))
    return req.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("delivery_id", "file_name")).alias("_first"),
    ).select(
        "line", "copies",
        F.col("_first.delivery_id").alias("first_delivery_id"),
        F.col("_first.file_name").alias("file_name"),
    )


# DuckDB statements of what the delivery checks return.

_REQUEST_LINE = "NOT starts_with(line, '#') AND len(string_split(line, ' ')) = 15"

REJECT_SUMMARY_BY_DELIVERY_SQL = f"""
SELECT delivery_id, min(file_name) AS file_name,
  count(*) FILTER (WHERE starts_with(line, '#')) AS comment_lines,
  count(*) FILTER (WHERE {_REQUEST_LINE}) AS good_lines,
  count(*) FILTER (WHERE NOT starts_with(line, '#') AND len(string_split(line, ' ')) <> 15) AS rejected_lines,
  CASE WHEN count(*) FILTER (WHERE NOT starts_with(line, '#')) > 0
       THEN (count(*) FILTER (WHERE NOT starts_with(line, '#') AND len(string_split(line, ' ')) <> 15))::DOUBLE
            / count(*) FILTER (WHERE NOT starts_with(line, '#')) END AS reject_share
FROM access_lines GROUP BY delivery_id
"""

COLLECTOR_VOLUME_SQL = f"""
WITH per AS (
  SELECT delivery_id, count(*) AS lines, count(*) FILTER (WHERE {_REQUEST_LINE}) AS request_lines
  FROM access_lines GROUP BY delivery_id
)
SELECT collector, log_hour, count(*) AS deliveries, count(DISTINCT file_name) AS files,
  CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(request_lines), 0) AS BIGINT) AS request_lines
FROM log_files LEFT JOIN per USING (delivery_id) GROUP BY collector, log_hour
"""

DELIVERY_LATENCY_SQL = """
WITH d AS (
  SELECT collector, CAST(epoch(received_at) - epoch(log_hour) - 3600 AS BIGINT) AS delay_s FROM log_files
), r AS (
  SELECT collector, delay_s, row_number() OVER (PARTITION BY collector ORDER BY delay_s) AS k,
    count(*) OVER (PARTITION BY collector) AS n FROM d
)
SELECT collector, max(n) AS deliveries,
  max(delay_s) FILTER (WHERE k = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS p50_delay_s,
  max(delay_s) FILTER (WHERE k = greatest(1, CAST(ceil(0.95 * n) AS BIGINT))) AS p95_delay_s,
  max(delay_s) AS max_delay_s,
  count(*) FILTER (WHERE delay_s > 86400) AS late_deliveries
FROM r GROUP BY collector
"""

DELIVERY_COMPLETENESS_CHECK_SQL = """
WITH a AS (
  SELECT delivery_id, count(DISTINCT line_no) AS actual_lines, min(file_name) AS fname
  FROM access_lines GROUP BY delivery_id
)
SELECT coalesce(m.delivery_id, a.delivery_id) AS delivery_id,
  coalesce(m.file_name, a.fname) AS file_name, m.declared_lines,
  coalesce(a.actual_lines, 0) AS actual_lines,
  CASE WHEN m.delivery_id IS NULL THEN 'no_manifest'
       WHEN coalesce(a.actual_lines, 0) = 0 THEN 'no_lines'
       WHEN m.declared_lines IS NULL THEN 'unknown'
       WHEN a.actual_lines = m.declared_lines THEN 'ok'
       WHEN a.actual_lines < m.declared_lines THEN 'short' ELSE 'long' END AS status
FROM log_files m FULL OUTER JOIN a ON m.delivery_id = a.delivery_id
"""

_HEADERS_SQL = """
h AS (
  SELECT delivery_id, substr(arg_min(line, line_no), 10) AS header
  FROM access_lines WHERE starts_with(line, '#Fields: ') GROUP BY delivery_id
)"""

FIELDS_HEADER_CHECK_SQL = "WITH" + _HEADERS_SQL + f""",
d AS (
  SELECT delivery_id, min(file_name) AS file_name,
    count(DISTINCT line_no) FILTER (WHERE NOT starts_with(line, '#')) AS data_lines
  FROM access_lines GROUP BY delivery_id
)
SELECT d.delivery_id, file_name, header,
  CAST(len(string_split(header, ' ')) AS INTEGER) AS header_fields,
  coalesce(header = '{FIELDS_HEADER_15}', false) AS header_ok, data_lines
FROM d LEFT JOIN h USING (delivery_id)
"""

PARSE_BY_FIELDS_HEADER_SQL = "WITH" + _HEADERS_SQL + f""",
l AS (
  SELECT a.delivery_id, line_no, string_split(line, ' ') AS f,
    CASE WHEN header = '{FIELDS_HEADER_15}' THEN 15 WHEN header = '{FIELDS_HEADER_14}' THEN 14 END AS w
  FROM access_lines a LEFT JOIN h USING (delivery_id) WHERE NOT starts_with(line, '#')
)
SELECT delivery_id, line_no, CAST(w AS INTEGER) AS layout_fields,
  f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14],
  CASE WHEN w = 15 THEN f[15] END
FROM l WHERE w IS NOT NULL AND len(f) = w
"""

LATE_LINES_SQL = REQUESTS_SQL + """
SELECT delivery_id, file_name, log_hour, count(*) AS late_requests,
  CAST(max(epoch(log_hour) - epoch(ts)) AS BIGINT) AS max_lateness_s
FROM req JOIN log_files USING (delivery_id)
WHERE ts IS NOT NULL AND ts < log_hour
GROUP BY delivery_id, file_name, log_hour
"""

DUPLICATE_LINES_SQL = """
SELECT delivery_id, line, count(DISTINCT line_no) AS copies, min(line_no) AS first_line_no,
  max(line_no) AS last_line_no
FROM access_lines WHERE NOT starts_with(line, '#') AND line <> ''
GROUP BY delivery_id, line HAVING count(DISTINCT line_no) >= 2
"""

DEDUPE_REQUESTS_SQL = f"""
SELECT line, count(*) AS copies, min(delivery_id) AS first_delivery_id,
  min(struct_pack(d := delivery_id, f := file_name)).f AS file_name
FROM access_lines WHERE {_REQUEST_LINE} GROUP BY line
"""
