"""The request store, audience summaries and erasure against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logloom.plans import audience, erasure, requeststore, visitors
from logloom.plans.requests import report_requests
from logloom.runtime import scratch_path
from logloom.schema import LOG_FIELDS
from logloom.sources.tables import LogTables


def values(query):
    """The last value of each key among tokens with exactly one '='."""
    return {t.split("=")[0]: t.split("=")[1] for t in query.split("&") if t.count("=") == 1}


def test_every_key_reads_from_the_parameters(spark):
    queries = ["a=1&b=2&a=3", "a=1&a=", "?a=1&A=2", "=x&a.b=y", "a&a=b=c&&", "-", "", "it's=1&q\"=2&[0]=3&日本=é", "k=" + "v" * 5000]
    queries.append("&".join(f"k{i % 70}={i}" for i in range(400)))
    keys = sorted({k for q in queries for k in values(q)} | {"absent"})
    df = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "id int, q string").coalesce(1)
    params = df.select("id", requeststore.parameters(F.col("q")).alias("p"))
    got = params.select("id", F.array(*[requeststore.parameter(F.col("p"), k) for k in keys])).collect()
    assert {i: own for i, own in got} == {i: [values(q).get(k, "") for k in keys] for i, q in enumerate(queries)}


def test_filters_skip_most_files(spark, data_root):
    stored = requeststore.request_store(spark, f"{data_root}/sf0.01").toPandas()
    files = stored["file"].nunique()
    assert 64 <= files <= 512
    stored["day"] = stored["request_time"].dt.floor("D")
    for column in ("dcsId", "day", "ip_number"):
        span = stored.groupby("file")[column].agg(["min", "max"]).dropna()
        held = [((span["min"] <= v) & (v <= span["max"])).sum() for v in stored[column].dropna().unique()]
        assert sum(held) / len(held) < files / 3, column


def test_no_task_stores_more_than_a_piece_of_one_group(spark, monkeypatch):
    # Made-up requests: most come from one address to one site, some lack a date or a line number, and some are stored twice.
    monkeypatch.setattr(requeststore, "ROWS_PER_FILE", 200)
    line = "{} 10:00:00 192.0.2.{} - site.example GET /a k={}&k=last{} 200 5 HTTP/1.1 agent - - dcs{}"
    rows = [(i, line.format("-" if i % 50 == 0 else f"2024-01-0{i % 9 + 1}", 0, i, i, 5)) for i in range(900)]
    rows += [(None if i % 9 == 0 else i, line.format(f"2024-01-0{i % 9 + 1}", i % 200, i, i, i % 10)) for i in range(900, 1800)]
    rows += rows[:40]
    log = spark.createDataFrame([(1, i, "f", None, text) for i, text in rows], "delivery_id long, line_no long, file_name string, received_at timestamp, line string")
    folder = scratch_path(spark, "requests")
    requeststore.store_requests(spark, LogTables.of(spark, access_lines=log), folder)
    stored = requeststore.stored_requests(spark, folder)
    fields = stored.select(F.concat_ws(" ", *LOG_FIELDS)).collect()
    assert sorted(r[0] for r in fields) == sorted(text for _, text in rows)
    last = requeststore.parameter(F.col("parameters"), "k")
    assert sorted(r[0] for r in stored.select(last).collect()) == sorted(text.split("&k=")[1].split()[0] for _, text in rows)
    task = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1)
    tasks = stored.groupBy(task).agg(F.count_distinct("cell").alias("cells"), F.count("*").alias("rows")).collect()
    assert {r["cells"] for r in tasks} == {1}
    assert max(r["rows"] for r in tasks) < 2 * 200
    nothing = scratch_path(spark, "nothing")
    requeststore.store_requests(spark, LogTables.of(spark, access_lines=log.limit(0)), nothing)
    assert spark.read.schema(stored.schema).parquet(nothing).count() == 0


def test_audiences_of_any_days(spark):
    # Made-up visitors: sites a and b share 6,000 of 20,000 on day 1; c comes only on day 2.
    site = lambda name, first, last, day: spark.range(first, last).select(F.lit(name).alias("site"), F.lit(day).alias("day"), F.col("id").cast("string").alias("visitor"))
    seen = site("a", 0, 13000, 1).union(site("b", 7000, 20000, 1)).union(site("a", 0, 100, 2)).union(site("c", 50, 120, 2))
    daily = seen.groupBy("site", "day").agg(F.theta_sketch_agg("visitor", audience.SKETCH_BITS).alias("visitors"))
    by_day = {(r["day"], r["site"], r["other_site"]): r for r in audience.shared_audiences(daily, "day").collect()}
    assert set(by_day) == {(1, "a", "b"), (1, "b", "a"), (2, "a", "c"), (2, "c", "a")}
    assert (by_day[2, "a", "c"]["both_estimate"], by_day[2, "a", "c"]["only_site_estimate"], by_day[2, "c", "a"]["only_site_estimate"]) == (50, 50, 20)
    assert by_day[1, "a", "b"]["both_estimate"] == by_day[1, "b", "a"]["both_estimate"]
    both_days = {(r["site"], r["other_site"]): r for r in audience.shared_audiences(daily.withColumn("all", F.lit(0)), "all").collect()}
    assert len(both_days) == 6
    for (one, other), both, only in [(("a", "b"), 6000, 7000), (("b", "a"), 6000, 7000), (("a", "c"), 70, 12930)]:
        found = both_days[one, other]
        assert abs(found["both_estimate"] - both) < 1000 and abs(found["only_site_estimate"] - only) < 1000


@pytest.mark.parametrize("ending", ["0", "none"])
def test_erasure(spark, data_root, ending):
    t = LogTables.read(spark, f"{data_root}/sf0.001")
    rows = report_requests(t).select("delivery_id", "line_no", "visitor", visitors.request_ids().alias("ids")).collect()
    # Ids that chains of requests link to a listed one.
    erased = {r["visitor"] for r in rows if r["visitor"].endswith(ending)}
    grown = -1
    while grown != len(erased):
        grown = len(erased)
        erased |= {i for r in rows if erased & set(r["ids"]) for i in r["ids"]}
    left = sorted((r["delivery_id"], r["line_no"]) for r in rows if not erased & set(r["ids"]))

    listed = report_requests(t).where(F.col("visitor").endswith(ending)).select(F.col("visitor").alias("id"))
    cleaned, report = scratch_path(spark, "cleaned"), scratch_path(spark, "report")
    erasure.erase_visitors(spark, t, listed, cleaned, report)
    kept = spark.read.parquet(cleaned)
    assert sorted((r["delivery_id"], r["line_no"]) for r in kept.collect()) == left
    counts = defaultdict(int)
    for r in rows:
        counts[r["delivery_id"]] += bool(erased & set(r["ids"]))
    assert {tuple(r) for r in spark.read.parquet(report).collect()} == {(d, n) for d, n in counts.items() if n}
    again = scratch_path(spark, "again")
    erasure.erase_visitors(spark, LogTables.of(spark, access_lines=kept), listed, again)
    assert spark.read.parquet(again).count() == len(left)


def test_erasure_reads_the_log_twice_and_the_list_once(spark):
    # Made-up requests; c1 links v1 and v2, one has no id, and one is stored twice.
    queries = ["WT.vtid=v1&WT.co_f=c1", "WT.vtid=v2&WT.co_f=c1", "WT.vtid=v3", "WT.vtid=v3", "-"]
    line = "2024-01-01 10:00:00 192.0.2.1 - site.example GET /a {} 200 5 HTTP/1.1 agent - - dcs1"
    rows = [(i // 2, None if i == 4 else i % 2, f"f{i // 2}", None, line.format(q)) for i, q in enumerate(queries)]
    log = spark.createDataFrame([*rows, rows[0], (9, 9, "f9", None, None)], "delivery_id long, line_no long, file_name string, received_at timestamp, line string")
    listed = spark.createDataFrame([("v2",), ("v2",), (None,)], "id string")
    reads = {"log": spark.sparkContext.accumulator(0), "list": spark.sparkContext.accumulator(0)}

    def counted(df, name):
        def count(batches, seen=reads[name]):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count, df.schema)

    cleaned, report = scratch_path(spark, "cleaned"), scratch_path(spark, "report")
    erasure.erase_visitors(spark, LogTables.of(spark, access_lines=counted(log, "log")), counted(listed, "list"), cleaned, report)
    assert sorted(r["line"] for r in spark.read.parquet(cleaned).collect()) == sorted(line.format(q) for q in queries[2:])
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [(0, 3)]
    assert (reads["log"].value, reads["list"].value) == (2 * 7, 3)


def test_parameters_without_repeats_are_not_sorted(spark):
    queries = ["a=1&b=2", "a=1&b=2&a=3", 'a=x"y\\z&b', "-", "a=\t&=5"]
    df = spark.createDataFrame([(q,) for q in queries], "q string").select("q", requeststore.parameters(F.col("q")).alias("p"))
    found = {r["q"]: dict(r["m"]) for r in df.select("q", F.col("p").cast("map<string,string>").alias("m")).collect()}
    assert found == dict(zip(queries, [{"a": "1", "b": "2"}, {"a": "3", "b": "2"}, {"a": 'x"y\\z'}, {}, {"a": "\t", "": "5"}]))
    assert "parse_json" in df._jdf.queryExecution().analyzed().toString()
