"""Requests stored so that reports open few files and read any query key.

Files are cut by site, within a site group by day, and within those by client
address, so a filter on any one of the three skips most files by their
smallest and largest values alone.  The query string is also stored as a
variant: every key, tracked or not, reads without parsing the text again."""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import ipv4_number
from ..functions.query import query_json, valid_tokens
from ..functions.times import flexible_request_time, utc_day
from ..operators.parse import parse_log_lines
from ..runtime import scratch_path
from ..schema import LOG_FIELDS
from ..sources.tables import as_tables
from .requests import requests

# Groups of sites, of days within them, and of addresses within those.
GROUPS = (10, 4, 4)
LAYOUT = ["dcsId", "day", "ip_number"]
# Rows that the limits between groups are learnt from; they decide the layout, never the content.
SAMPLE_ROWS = 20_000
# One task sorts the rows of one file, so they must fit its memory: these take some 250 MB.
ROWS_PER_FILE = 250_000


def parameters(query: Column) -> Column:
    """The counted tokens of a query string as a variant object, the last value of a repeated key winning."""
    tokens = F.transform(valid_tokens(query), lambda t, i: F.struct(F.substring_index(t, "=", 1).alias("key"), i.alias("at"), F.substring_index(t, "=", -1).alias("value")))

    def last_of_each(ordered: Column) -> Column:
        later = F.concat(F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))), F.array(F.lit(None).cast("struct<key:string,at:int,value:string>")))
        pairs = F.filter(F.arrays_zip(ordered.alias("own"), later.alias("next")), lambda p: ~p["own"]["key"].eqNullSafe(p["next"]["key"]))
        return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["own"]["key"], p["own"]["value"])))

    # The list of one makes Spark sort the tokens once.
    sorted_out = F.to_variant_object(F.transform(F.array(F.array_sort(tokens)), last_of_each)[0])
    # Only a query that repeats a key, or that JSON can't hold as it is, needs the sorting.
    return F.coalesce(F.try_parse_json(query_json(query)), sorted_out)


def parameter(params: Column, key: str) -> Column:
    """The value of a query key in stored parameters, '' when absent."""
    if key and "'" not in key:
        value = F.variant_get(params, f"$['{key}']", "string")
    else:
        value = F.try_element_at(params.cast("map<string,string>"), F.lit(key))
    return F.coalesce(value, F.lit(""))


def _limits(values: list, groups: int) -> list:
    """The values at which a new group begins, for groups of about equal size."""
    known = sorted(v for v in values if v is not None)
    return sorted({known[len(known) * i // groups] for i in range(1, groups)} - {known[0]}) if known else []


def _group(value: Column, limits: Column) -> Column:
    """How many limits a value has reached; a NULL has reached none."""
    return F.size(F.filter(limits, lambda limit: F.coalesce(limit <= value, F.lit(False))))


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value, default=str)), kind)


def dealt_by_cell(df: DataFrame, rows: int) -> DataFrame:
    """Add the number of each row's group of site, day and address as cell, and
    deal the rows so that each task gets one group, or a piece of a large one.

    rows: about how many rows df has."""
    by_hash = F.xxhash64("delivery_id", "line_no", "dcsId")
    sample = [tuple(r) for r in df.orderBy(by_hash).select(*LAYOUT).limit(SAMPLE_ROWS).collect()]
    sites = _limits([r[0] for r in sample], GROUPS[0])
    reached = lambda value, limits: sum(value is not None and limit <= value for limit in limits)
    by_site = [[r for r in sample if reached(r[0], sites) == s] for s in range(len(sites) + 1)]
    days = [_limits([r[1] for r in own], GROUPS[1]) for own in by_site]
    addresses = [
        [_limits([r[2] for r in own if reached(r[1], cuts) == d], GROUPS[2]) for d in range(GROUPS[1])] for own, cuts in zip(by_site, days)
    ]
    site = _group(F.col("dcsId"), _constant(sites, "array<string>"))
    day = _group(F.col("day"), F.get(_constant(days, "array<array<date>>"), F.col("_site")))
    address = _group(F.col("ip_number"), F.get(F.get(_constant(addresses, "array<array<array<bigint>>>"), F.col("_site")), F.col("_day")))
    grouped = df.withColumn("_site", site).withColumn("_day", day).withColumn("_address", address)
    number = lambda s, d, a: (s * GROUPS[1] + d) * GROUPS[2] + a
    celled = grouped.withColumn("cell", number(F.col("_site"), F.col("_day"), F.col("_address"))).drop("_site", "_day", "_address")

    def sample_cell(row: tuple) -> int:
        s = reached(row[0], sites)
        d = reached(row[1], days[s])
        return number(s, d, reached(row[2], addresses[s][d]))

    sampled = Counter(map(sample_cell, sample))
    pieces = [1 + sampled[c] * rows // (len(sample) * ROWS_PER_FILE or 1) for c in range(prod(GROUPS))]
    first, own = (F.get(_constant(v, "array<int>"), F.col("cell")) for v in ([0, *accumulate(pieces)], pieces))
    return celled.repartitionById(sum(pieces), (first + F.pmod(F.xxhash64("delivery_id", "line_no"), own)).cast("int"))


def store_requests(spark: SparkSession, source, folder: str) -> None:
    """Write all requests to a new folder: delivery_id, line_no, the 15 fields,
    request_time (UTC), its day, ip_number and parameters."""
    t = as_tables(spark, source)
    time = flexible_request_time(F.col("date"), F.col("time"))
    timed = requests(t, keep_line=True).withColumns({"request_time": time, "ip_number": ipv4_number(F.col("cIp"))})
    dealt = dealt_by_cell(timed.withColumn("day", utc_day(F.col("request_time"))), t.access_lines.count())
    # The writer needs the rows in order of cell.  They are sorted as raw lines, the smallest form,
    # and get their fields and parameters afterwards.
    ordered = dealt.drop(*LOG_FIELDS).sortWithinPartitions("cell")
    rows = parse_log_lines(ordered).select(
        "delivery_id", "line_no", *LOG_FIELDS, "request_time", "ip_number", parameters(F.col("csUriQuery")).alias("parameters"), "day", "cell"
    )
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("cell").parquet(folder)


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def request_store(spark: SparkSession, source) -> DataFrame:
    """Stores all requests and reads them back, with the value of one untracked key and each row's file."""
    folder = scratch_path(spark, "requests")
    store_requests(spark, source, folder)
    return stored_requests(spark, folder).select(
        "delivery_id", "line_no", "dcsId", "request_time", "ip_number", parameter(F.col("parameters"), "dcsuri").alias("dcsuri"),
        F.col("_metadata.file_path").alias("file"),
    )
