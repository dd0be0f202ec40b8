"""Line-level steps of the job over the access_lines table: comments, field
split, rejects, request columns and the query string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse as P
from ..operators import querystring as Q
from ..operators.lineforms import kind_report, with_kind
from ..sources.tables import as_tables
from ..schema import TRACKED_KEYS as _KEYS
from .requests import REQUESTS_SQL, query_value_sql, requests


def _lines(spark: SparkSession, source) -> DataFrame:
    return as_tables(spark, source).access_lines.select("delivery_id", "line_no", "line")


def drop_comments(spark: SparkSession, source) -> DataFrame:
    """Lines whose first character is not '#': delivery_id, line_no, line."""
    return P.drop_comments(_lines(spark, source))


def parse_log_lines(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the 15 fields of every well-formed line."""
    return P.parse_log_lines(_lines(spark, source))


def format_rejects(spark: SparkSession, source) -> DataFrame:
    """Non-comment lines without exactly 15 fields, with their message."""
    return P.format_rejects(_lines(spark, source))


def reject_kinds(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and kind of every rejected line, by its form."""
    return with_kind(format_rejects(spark, source)).select("delivery_id", "line_no", "kind")


def reject_kind_report(spark: SparkSession, source) -> DataFrame:
    """Each kind of rejected lines with its number of lines and one example."""
    return kind_report(with_kind(format_rejects(spark, source)))


def request_columns(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the 12 request fields kept in the output."""
    return P.request_columns(requests(as_tables(spark, source)))


def route_good_bad(spark: SparkSession, source) -> DataFrame:
    """Every non-comment line with outcome 'good' or 'bad' and its error.

    `P.route_good_bad` gives the two outputs as separate tables; this view
    lays them side by side so each line's single outcome can be checked."""
    return P.mark_lines(_lines(spark, source)).select("delivery_id", "line_no", "outcome", "error")


def query_pairs(spark: SparkSession, source) -> DataFrame:
    """One row per counted query token: delivery_id, line_no, pos, key, value."""
    return Q.query_pairs(requests(as_tables(spark, source)), keep=["delivery_id", "line_no"])


def query_columns(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the 47 tracked keys as columns."""
    req = requests(as_tables(spark, source)).select("delivery_id", "line_no", "csUriQuery")
    return Q.query_columns(req).drop("csUriQuery")


def query_key_frequency(spark: SparkSession, source) -> DataFrame:
    """Per query key: tokens, requests holding it, and whether it is tracked.

    Each request gives a row for every token and one for every different key,
    so both are counted in one pass (rows stored twice are two requests)."""
    from ..functions.query import valid_tokens
    from ..schema import TRACKED_KEYS

    req = requests(as_tables(spark, source))
    keys = req.select(
        F.transform(valid_tokens(F.col("csUriQuery")), lambda t: F.substring_index(t, "=", 1)).alias("keys")
    )
    tokens = F.transform("keys", lambda k: F.struct(k.alias("key"), F.lit(True).alias("token")))
    different = F.transform(F.array_distinct("keys"), lambda k: F.struct(k.alias("key"), F.lit(False).alias("token")))
    return keys.select(F.inline(F.concat(tokens, different))).groupBy("key").agg(
        F.count_if("token").alias("tokens"), F.count_if(~F.col("token")).alias("requests")
    ).select(
        "key", "tokens", "requests", F.col("key").isin(*TRACKED_KEYS).alias("tracked")
    )


# DuckDB statements of what the line-level jobs return.

DROP_COMMENTS_SQL = """
SELECT delivery_id, line_no, line FROM access_lines WHERE NOT starts_with(line, '#')
"""

PARSE_LOG_LINES_SQL = REQUESTS_SQL + """
SELECT delivery_id, line_no, date, time, cIp, csUsername, csHost, csMethod, csUriStem,
  csUriQuery, csStatus, csBytes, csVersion, csUserAgent, csCookies, csReferer, dcsId
FROM parsed
"""

FORMAT_REJECTS_SQL = """
SELECT delivery_id, line_no, line, 'Line [' || line || '] doesn''t conform format' AS error
FROM access_lines
WHERE NOT starts_with(line, '#') AND len(string_split(line, ' ')) <> 15
"""

REQUEST_COLUMNS_SQL = REQUESTS_SQL + """
SELECT delivery_id, line_no, date, time, cIp, csHost, csMethod, csUriStem, csUriQuery,
  csStatus, csUserAgent, csCookies, csReferer, dcsId
FROM parsed
"""

ROUTE_GOOD_BAD_SQL = """
SELECT delivery_id, line_no,
  CASE WHEN len(string_split(line, ' ')) = 15 THEN 'good' ELSE 'bad' END AS outcome,
  CASE WHEN len(string_split(line, ' ')) = 15 THEN NULL
       ELSE 'Line [' || line || '] doesn''t conform format' END AS error
FROM access_lines WHERE NOT starts_with(line, '#')
"""

QUERY_PAIRS_SQL = REQUESTS_SQL + """
SELECT delivery_id, line_no, CAST(i AS INTEGER) AS pos,
  split_part(toks[i + 1], '=', 1) AS key, split_part(toks[i + 1], '=', 2) AS value
FROM (SELECT delivery_id, line_no, toks, unnest(range(len(toks))) AS i FROM parsed)
"""

QUERY_COLUMNS_SQL = REQUESTS_SQL + "SELECT delivery_id, line_no, " + ", ".join(
    f'{query_value_sql(k)} AS "{k.replace(".", "_")}"' for k in _KEYS
) + " FROM parsed"

QUERY_KEY_FREQUENCY_SQL = REQUESTS_SQL + """
, keys AS (
  SELECT list_transform(toks, lambda t: split_part(t, '=', 1)) AS ks FROM parsed
), tok AS (
  SELECT key, count(*) AS tokens FROM (SELECT unnest(ks) AS key FROM keys) GROUP BY key
), per_req AS (
  SELECT key, count(*) AS requests FROM (SELECT unnest(list_distinct(ks)) AS key FROM keys) GROUP BY key
)
SELECT tok.key, tokens, requests, tok.key IN (""" + ", ".join(f"'{k}'" for k in _KEYS) + """) AS tracked
FROM tok JOIN per_req USING (key)
"""
