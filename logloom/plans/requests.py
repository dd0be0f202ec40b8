"""The request table every report starts from.

A request is a row of access_lines whose line is not a comment and splits on
single spaces into exactly 15 fields; rows stored twice count twice.  The
derived columns below are declared once here and pruned by Catalyst when a
report does not use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import ipv4_number
from ..functions.fields import is_digits
from ..functions.times import request_time, utc_day, utc_hour
from ..operators.parse import parse_log_lines
from ..operators.querystring import with_query_values
from ..sources.tables import LogTables

# Query keys the reports read, by the column name they get.
REPORT_KEYS = {
    "visitor": "WT.vtid",
    "title": "WT.ti",
    "page": "current_page",
    "campaign": "WT.mc_id",
    "cg_n": "WT.cg_n",
    "cg_s": "WT.cg_s",
    "level1": "level1",
    "level2": "level2",
    "level3": "level3",
    "language_raw": "WT.ul",
    "cookie_id_param": "WT.co_f",
}


def requests(tables: LogTables, keep_line: bool = False) -> DataFrame:
    """Parsed requests: delivery_id, line_no, the 15 fields (and the raw line
    when keep_line)."""
    lines = tables.access_lines.select("delivery_id", "line_no", "line")
    return parse_log_lines(lines, keep_line=keep_line)


def with_report_columns(req: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Add the query values of REPORT_KEYS ('' when absent) and the derived
    columns: ts (UTC request time, NULL unless it parses as yyyy-MM-dd
    HH:mm:ss), day, hour, host (csHost in lower case)."""
    keyed = with_query_values(req, keys or REPORT_KEYS)
    ts = request_time(F.col("date"), F.col("time"))
    return keyed.withColumn("ts", ts).select(
        "*",
        utc_day(F.col("ts")).alias("day"),
        utc_hour(F.col("ts")).alias("hour"),
        F.lower(F.col("csHost")).alias("host"),
    )


def report_requests(tables: LogTables, keys: dict[str, str] | None = None) -> DataFrame:
    return with_report_columns(requests(tables), keys)


def timed(df: DataFrame) -> DataFrame:
    """Requests whose time parses."""
    return df.where(F.col("ts").isNotNull())


def visited(df: DataFrame) -> DataFrame:
    """Requests carrying a visitor id."""
    return df.where(F.col("visitor") != "")


def nonempty(c: str) -> Column:
    """The column's value, NULL when it is ''; for counting distinct values."""
    return F.when(F.col(c) != "", F.col(c))


def byte_count(c: str = "csBytes") -> Column:
    """The byte count when the field is all decimal digits, else NULL."""
    return F.when(is_digits(F.col(c)), F.col(c).try_cast("long"))


def server_error(c: str = "csStatus") -> Column:
    return F.col(c).rlike(r"^5[0-9]{2}\z")


def ip_number(c: str = "cIp") -> Column:
    return ipv4_number(F.col(c))


# DuckDB statements of the same request table, used as independent
# statements of what the reports return.  Views named like the tables must
# exist.  `query_value_sql(k)` is the value of query key k.


def query_value_sql(key: str) -> str:
    last = f"list_filter(toks, lambda t: split_part(t, '=', 1) = '{key}')[-1]"
    return f"coalesce(split_part({last}, '=', 2), '')"


_ISO = "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
_HMS = "regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"

REQUESTS_SQL = f"""
WITH lines AS (
  SELECT delivery_id, line_no, line, string_split(line, ' ') AS f
  FROM access_lines WHERE NOT starts_with(line, '#')
),
parsed AS (
  SELECT delivery_id, line_no, line,
    f[1] AS date, f[2] AS time, f[3] AS cIp, f[4] AS csUsername, f[5] AS csHost,
    f[6] AS csMethod, f[7] AS csUriStem, f[8] AS csUriQuery, f[9] AS csStatus,
    f[10] AS csBytes, f[11] AS csVersion, f[12] AS csUserAgent, f[13] AS csCookies,
    f[14] AS csReferer, f[15] AS dcsId,
    list_filter(string_split(f[8], '&'), lambda t: len(string_split(t, '=')) = 2) AS toks
  FROM lines WHERE len(f) = 15
),
req AS (
  SELECT *,
    CASE WHEN {_ISO} AND {_HMS}
         THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts,
    lower(csHost) AS host,
    {query_value_sql('WT.vtid')} AS visitor,
    {query_value_sql('WT.ti')} AS title,
    {query_value_sql('current_page')} AS page,
    {query_value_sql('WT.mc_id')} AS campaign
  FROM parsed
),
treq AS (
  SELECT *, CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS hour FROM req WHERE ts IS NOT NULL
)
"""
