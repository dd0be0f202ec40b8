"""A stored table of parsed requests that follows the deliveries.

The folder holds three Parquet tables that only ever grow:

requests    parsed lines, in one folder per request date
quarantine  data lines with another field count
loads       one row per delivery and load, written last

A row counts only if `loads` names its load as the last one of its file.  A
file delivered again thus replaces its earlier copy on every date at once, and
a load that died halfway leaves nothing to see.  One job loads at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import is_comment, split_fields
from ..functions.times import flexible_date
from ..runtime import scratch_path
from ..schema import LOG_FIELDS
from ..sources.tables import as_tables
from .requests import REQUESTS_SQL

REQUESTS = ["request_date", "file_name", "delivery_id", "line_no", *LOG_FIELDS]
QUARANTINE = ["file_name", "delivery_id", "line_no", "line"]
LOADS = "file_name string, delivery_id bigint, received_at timestamp, load_no bigint, load_id string"
TYPES = {"request_date": "date", "delivery_id": "bigint", "line_no": "bigint"}
# Lines of one delivery that are deduplicated in one task.
LINES_PER_TASK = 500_000


def load(lines: DataFrame, folder: str) -> None:
    """Add the deliveries in lines (the columns of access_lines) to the table.

    Rows stored twice count once.  Each delivery must be whole."""
    spark = lines.sparkSession
    load_id = uuid.uuid4().hex
    chunk = F.floor(F.col("line_no") / LINES_PER_TASK)
    data = lines.where(~is_comment(F.col("line"))).select("file_name", "delivery_id", "line_no", "line", chunk.alias("chunk"))
    good = F.size(split_fields(F.col("line"))) == len(LOG_FIELDS)

    def once(rows: DataFrame) -> DataFrame:
        # Rows of a delivery stay together, so a task writes few dates.
        return rows.repartition("delivery_id", "chunk").dropDuplicates(["delivery_id", "chunk", "line_no"])

    # Copies are equal, so each table moves only its own lines.
    parsed = once(data.where(good)).withColumn("f", split_fields(F.col("line"))).select(
        "file_name", "delivery_id", "line_no", *[F.get("f", F.lit(i)).alias(n) for i, n in enumerate(LOG_FIELDS)],
        F.lit(load_id).alias("load_id"),
    )
    parsed.select(flexible_date(F.col("date")).alias("request_date"), "*").write.mode("append").partitionBy(
        "request_date"
    ).parquet(f"{folder}/requests")
    once(data.where(~good)).select(*QUARANTINE, F.lit(load_id).alias("load_id")).write.mode("append").parquet(f"{folder}/quarantine")
    number = _last_load(spark, folder) + 1
    lines.groupBy("file_name", "delivery_id").agg(F.max("received_at").alias("received_at")).select(
        "*", F.lit(number).cast("long").alias("load_no"), F.lit(load_id).alias("load_id")
    ).write.mode("append").parquet(f"{folder}/loads")


def _last_load(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/loads")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    return spark.read.schema(LOADS).parquet(f"{folder}/loads").agg(F.max("load_no")).first()[0] or 0


def _current(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    order = F.struct("received_at", "delivery_id", "load_no")
    last = spark.read.schema(LOADS).parquet(f"{folder}/loads").groupBy("file_name").agg(
        F.max_by(F.struct("delivery_id", "load_id"), order).alias("l")
    ).select("file_name", "l.delivery_id", "l.load_id")
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in [*columns, "load_id"])
    rows = spark.read.schema(schema).parquet(f"{folder}/{name}")
    # One row a file, so the requests stay where they are.
    return rows.join(F.broadcast(last), ["file_name", "delivery_id", "load_id"], "left_semi").select(*columns)


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed requests of each file's last delivery."""
    return _current(spark, folder, "requests", REQUESTS)


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each file's last delivery that have another field count."""
    return _current(spark, folder, "quarantine", QUARANTINE)


def load_deliveries(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Build the table from all deliveries but those of the last day, load that
    day's into it, and return the current requests."""
    lines = as_tables(spark, source).access_lines
    folder = folder or scratch_path(spark, "request_table")
    arrived = lines.groupBy("delivery_id").agg(F.max("received_at").alias("at"))
    last_day = arrived.agg(F.max("at") - F.expr("INTERVAL 1 DAY")).first()[0]
    late = F.broadcast(arrived.where(F.col("at") > F.lit(last_day)))
    load(lines.join(late, "delivery_id", "left_anti"), folder)
    load(lines.join(late, "delivery_id", "left_semi"), folder)
    return current_requests(spark, folder)


# DuckDB statement of the table after the last delivery.

LOAD_DELIVERIES_SQL = REQUESTS_SQL + """,
arrived AS (SELECT file_name, delivery_id, max(received_at) AS arrival FROM access_lines GROUP BY ALL),
newest AS (SELECT file_name, arg_max(delivery_id, (arrival, delivery_id)) AS delivery_id FROM arrived GROUP BY file_name)
SELECT DISTINCT
  CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')
            WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END AS DATE),
  file_name, delivery_id, line_no, date, time, cIp, csUsername, csHost, csMethod, csUriStem, csUriQuery, csStatus,
  csBytes, csVersion, csUserAgent, csCookies, csReferer, dcsId
FROM parsed JOIN newest USING (delivery_id)
"""
