"""Enriched requests as a star schema whose keys stay the same from load to load.

The folder holds five Parquet tables that only ever grow:

requests   the facts: one row per request, with a key into each dimension
agents     one row per user agent, with its browser, system and device
addresses  one row per client address, with its location and network owner
pages      one row per site and page
loads      one row per finished load, written last

Labels are looked up once per new agent or address, not once per request.
Rows count only if `loads` names their load, so a load that died halfway
leaves nothing to see.  One job loads at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import flexible_request_time
from ..operators import iprange
from ..operators import useragent as U
from ..operators.querystring import with_query_values
from ..runtime import path_exists, stored
from ..sources.tables import as_tables
from .requests import requests

# The texts that one row of each dimension stands for, and the name of its key.
DIMENSIONS = {
    "agents": (["csUserAgent"], "agent_key"),
    "addresses": (["cIp"], "address_key"),
    "pages": (["dcsId", "current_page"], "page_key"),
}
_LOADS = "load_name string, load_no bigint, load_id string"


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, f"{folder}/loads"):
        return spark.createDataFrame([], _LOADS)
    return spark.read.schema(_LOADS).parquet(f"{folder}/loads")


def dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of one dimension: its key, its texts and their labels."""
    finished = _loads(spark, folder).select("load_id")
    return spark.read.parquet(f"{folder}/{name}").join(finished, "load_id", "left_semi").drop("load_id")


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored requests: delivery_id, line_no, request_time, csStatus and the three keys."""
    last = _loads(spark, folder).groupBy("load_name").agg(F.max_by("load_id", "load_no").alias("load_id"))
    return spark.read.parquet(f"{folder}/requests").join(last, "load_id", "left_semi").drop("load_id")


def _add_new(found: DataFrame, known: DataFrame | None, name: str, label, path: str, load_id: str) -> DataFrame:
    """Give the texts in found that the dimension lacks a key and labels, and
    add them to it.  Returns the keys of all texts."""
    texts, key = DIMENSIONS[name]
    new, first = found.select(*texts).distinct(), 0
    if known is not None:
        new = new.join(known, texts, "left_anti")
        first = (known.agg(F.max(key)).first()[0] or 0) + 1
    # A text is in one task only and keys are read back as written, so a repeated task does no harm.
    numbered = stored(new.withColumn(key, F.monotonically_increasing_id() + first), name)
    label(numbered).withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(path)
    keys = numbered.select(key, *texts)
    return keys if known is None else known.select(key, *texts).union(keys)


def load(spark: SparkSession, source, folder: str, load_name: str) -> None:
    """Add the requests of source to the star schema in folder.

    A load whose name was loaded before replaces the requests of that load, so
    repeating one changes nothing.  Agents, addresses and pages keep their
    keys, and the labels they got when they first came."""
    t = as_tables(spark, source)
    load_id = uuid.uuid4().hex
    parsed = with_query_values(requests(t), {"current_page": "current_page"})
    time = flexible_request_time(F.col("date"), F.col("time")).alias("request_time")
    rows = stored(
        parsed.select("delivery_id", "line_no", time, "csStatus", "csUserAgent", "cIp", "dcsId", "current_page"), "star_requests"
    )
    rules = U.AgentRules.load(t.agent_rules)
    labels = {
        "agents": lambda df: U.ua_all(df, rules),
        "addresses": lambda df: iprange.network_enrich(iprange.geo_enrich(df, t.geo_ranges), t.network_ranges),
        "pages": lambda df: df,
    }
    number = _loads(spark, folder).agg(F.max("load_no")).first()[0] or 0
    keyed = rows
    for name, (texts, _) in DIMENSIONS.items():
        known = dimension(spark, folder, name) if number else None
        keys = _add_new(rows, known, name, labels[name], f"{folder}/{name}", load_id)
        keyed = keyed.join(keys, texts, "left").drop(*texts)
    keyed.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{folder}/requests")

    written = spark.read.parquet(f"{folder}/requests").where(F.col("load_id") == load_id)
    keyless = F.greatest(*[F.col(key).isNull() for _, key in DIMENSIONS.values()])
    count, lost = written.agg(F.count("*"), F.count_if(keyless)).first()
    if lost or count != rows.count():
        raise RuntimeError(f"load {load_name!r}: {lost} of {count} requests lack a dimension row, {rows.count()} were read")
    done = spark.createDataFrame([(load_name, number + 1, load_id)], _LOADS)
    done.coalesce(1).write.mode("append").parquet(f"{folder}/loads")


def joined(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request with the rows of its agent, address and page, found by key alone."""
    rows = facts(spark, folder)
    for name, (_, key) in DIMENSIONS.items():
        rows = rows.join(dimension(spark, folder, name), key)
    return rows
