"""Edge cases of the line, query, address and agent rules on rows built
here.  The log lines below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions.address import address_kind, ipv4_number
from logloom.operators import iprange
from logloom.operators import parse as P
from logloom.operators import querystring as Q
from logloom.operators import useragent as U
from logloom.plans import job
from logloom.schema import OUTPUT_COLUMNS
from logloom.sources.tables import LogTables

GOOD = " ".join(
    ["2026-03-01", "10:00:00", "10.0.0.1", "-", "www.a.test", "GET", "/x", "WT.ti=Home&a=b=c&WT.ti=&=x&a&?q=1",
     "200", "123", "HTTP/1.1", "Mozilla/5.0+(iPhone;+Mobile)+Version/17.4+Safari/604.1", "-", "-", "dcs1"]
)


def lines_df(spark, lines):
    rows = [(1, i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")


def test_comments_and_field_counts(spark):
    lines = [
        "#Fields: date time",
        "\ufeff#Software: made up",
        " #remark",
        "",
        GOOD,
        GOOD,
        GOOD + " ",
        " " * 14,
        GOOD.replace(" ", "\t", 1),
    ]
    df = lines_df(spark, lines)
    kept = P.drop_comments(df).count()
    good = P.parse_log_lines(df)
    bad = P.format_rejects(df)
    assert kept == 8
    assert good.count() + bad.count() == kept
    assert good.count() == 3  # the repeat and the line of 14 spaces
    msgs = {r["error"] for r in bad.collect()}
    assert "Line [] doesn't conform format" in msgs


def test_query_rules(spark):
    df = spark.createDataFrame([("WT.ti=Home&a=b=c&WT.ti=&=x&a&?q=1&WT.tiX=1",)], "csUriQuery string")
    pairs = [(r["pos"], r["key"], r["value"]) for r in Q.query_pairs(df).orderBy("pos").collect()]
    assert pairs == [(0, "WT.ti", "Home"), (1, "WT.ti", ""), (2, "", "x"), (3, "?q", "1"), (4, "WT.tiX", "1")]
    row = Q.query_columns(df, keys=["WT.ti", "?q", "q", "a"]).first()
    assert (row["WT_ti"], row["?q"], row["q"], row["a"]) == ("", "1", "", "")
    dash = spark.createDataFrame([("-",)], "csUriQuery string")
    assert Q.query_pairs(dash).count() == 0


@pytest.mark.parametrize(
    "ip,kind,number",
    [
        ("0.0.0.0", "ipv4", 0),
        ("255.255.255.255", "ipv4", 4294967295),
        ("01.2.3.4", "ipv4", 16909060),
        ("256.1.1.1", "invalid", None),
        ("+1.2.3.4", "invalid", None),
        ("1.2.3", "invalid", None),
        ("1.2.3.4.5", "invalid", None),
        ("2001:db8::1", "ipv6", None),
        ("-", "missing", None),
        ("", "missing", None),
    ],
)
def test_address_rules(spark, ip, kind, number):
    df = spark.createDataFrame([(ip,)], "cIp string")
    r = df.select(address_kind(F.col("cIp")).alias("k"), ipv4_number(F.col("cIp")).alias("n")).first()
    assert (r["k"], r["n"]) == (kind, number)


def test_range_lookup_picks_latest_start(spark):
    ranges = spark.createDataFrame(
        [
            (0, 1000, "AA", 1.0, 2.0),
            (100, 200, "BB", 3.0, 4.0),
            (100, 150, "CC", 5.0, 6.0),
            (70000, 65536 * 3, "DD", 7.0, 8.0),
            (500, 400, "XX", 0.0, 0.0),
        ],
        "ip_start bigint, ip_end bigint, country_code string, latitude double, longitude double",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in ("region", "city", "postal_code", "region_name", "timezone")])
    ips = ["0.0.0.5", "0.0.0.120", "0.0.0.160", "0.0.3.232", "0.0.3.233", "0.1.17.112", "0.2.255.255", "x", "0.3.0.1"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, cIp string")
    out = iprange.geo_enrich(df, ranges, bucket_bits=8)
    got = {r["id"]: r["geo_country"] for r in out.collect()}
    assert out.count() == len(ips)
    assert got == {0: "AA", 1: "CC", 2: "BB", 3: "AA", 4: None, 5: "DD", 6: "DD", 7: None, 8: None}


def test_agent_rule_order(spark):
    rules = spark.createDataFrame(
        [
            (1, "browser", 30, "Chrome/", "Chrome", "Chrome/", "Browser", "Blink", None, None, None, None),
            (2, "browser", 50, "Safari/", "Safari", "Version/", "Browser", "WebKit", None, None, None, None),
            (3, "browser", 20, "Edg/", "Edge", "Edg/", "Browser", "Blink", None, None, None, None),
            (4, "os", 20, "iPhone", "iOS", None, None, None, "iOS", "Apple", None, None),
            (5, "os", 30, "Mac OS X", "Mac OS X", None, None, None, "macOS", "Apple", None, None),
            (6, "device", 20, "Mobile", None, None, None, None, None, None, "Mobile", True),
        ],
        "rule_id int, kind string, priority int, token string, family string, version_marker string, "
        "browser_type string, render_engine string, os_name string, manufacturer string, device_type string, is_mobile boolean",
    )
    agents = [
        "Mozilla/5.0+(iPhone;+CPU+iPhone+OS+14_0+like+Mac+OS+X)+Version/17.4+Mobile+Safari/604.1",
        "Mozilla/5.0+Chrome/120.0.1+Safari/537.36+Edg/120.5",
        "Mozilla/5.0+Chrome/+Safari/1",
        "-",
    ]
    df = spark.createDataFrame([(a,) for a in agents], "csUserAgent string")
    out = {r["csUserAgent"]: r for r in U.ua_all(df, U.AgentRules.load(rules)).collect()}
    a = out[agents[0]]
    assert (a["br_name"], a["br_version"], a["os_name"], a["dvce_type"], a["dvce_ismobile"]) == (
        "Safari 17", "17.4", "iOS", "Mobile", True)
    assert out[agents[1]]["br_name"] == "Edge 120"
    assert (out[agents[2]]["br_name"], out[agents[2]]["br_version"]) == ("Chrome", "")
    d = out["-"]
    assert (d["br_name"], d["br_family"], d["br_version"], d["os_name"], d["dvce_type"], d["dvce_ismobile"]) == (
        "Unknown", "Unknown", "", "Unknown", "Unknown", False)


def test_wide_table_and_sinks(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    good = job.good_rows(spark, folder)
    assert good.columns == OUTPUT_COLUMNS
    assert len(OUTPUT_COLUMNS) == 81
    nulls = good.select(*[F.sum(F.col(f"`{c}`").isNull().cast("int")) for c in OUTPUT_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    legacy = job.good_rows(spark, folder, legacy_longitude=True)
    assert legacy.where(~F.col("geo_longitude").rlike(r"^(None|Some\(.*\))$")).count() == 0
    out, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    result = job.transform_logs(spark, folder, out, bad)
    n_good = spark.read.option("lineSep", "\n").text(out).count()
    n_bad = spark.read.option("lineSep", "\n").text(bad).count()
    lines = LogTables.read(spark, folder).access_lines
    assert n_good + n_bad == lines.where(~F.col("line").startswith("#")).count()
    assert n_good == result.good.count()
    with pytest.raises(FileExistsError):
        job.transform_logs(spark, folder, out)


def test_csv_quoting(spark, tmp_path):
    from logloom.sources.files import csv_sink, read_lines

    df = spark.createDataFrame([("x", "", "p,q", 'say"hi', " pad ")], "a string, b string, c string, d string, e string")
    path = str(tmp_path / "csv")
    csv_sink(df, path)
    assert [r["line"] for r in read_lines(spark, path).collect()] == ['x,,"p,q","say\\"hi",pad']


def test_request_timestamps_rules(spark):
    from logloom.functions.times import date_format_of, flexible_request_time

    rows = [("2026-03-01", "23:59:59"), ("01/03/2026", "00:00:00"), ("2026-02-30", "10:00:00"),
            ("2026-03-01", "24:00:00"), ("2026-03-01 ", "10:00:00"), ("31/04/2026", "10:00:00")]
    df = spark.createDataFrame(rows, "date string, time string")
    got = df.select(date_format_of(F.col("date")).alias("f"), flexible_request_time(F.col("date"), F.col("time")).alias("t")).collect()
    assert [r["f"] for r in got] == ["iso", "day_first", None, "iso", None, None]
    assert got[0]["t"] == dt.datetime(2026, 3, 1, 23, 59, 59)
    assert got[1]["t"] == dt.datetime(2026, 3, 1, 0, 0, 0)
    assert [r["t"] for r in got[2:]] == [None, None, None, None]


def test_plans_avoid_nested_loops_and_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = job.good_rows(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_lookups_carry_no_query_values(spark, data_root):
    plan = job.good_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the last step to the first.
    assert plan.index("_clean_query") < plan.index("Join LeftOuter")


def test_address_number_takes_one_pattern_match(spark):
    plan = spark.createDataFrame([("1.2.3.4",)], "ip string").select(ipv4_number(F.col("ip")))
    assert "regexp_extract" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_many_query_keys_are_read_in_one_pass(spark):
    long_key = "k" * 60_000
    queries = {
        "a=1&b=2&a=": ("", "2"), 'a=x"y\\z&b==&c': ('x"y\\z', ""), "a=\x01\t&&=&b=é": ("\x01\t", "é"),
        f"{long_key}=1&a=ok&b=2": ("ok", "2"), "-": ("", ""), "": ("", ""), 'b=1","a":"2': ("", '1","a":"2'),
    }
    df = Q.query_columns(spark.createDataFrame([(q,) for q in queries], "csUriQuery string"), keys=["a", "b"])
    assert {r["csUriQuery"]: (r["a"], r["b"]) for r in df.collect()} == queries
    assert "substring_index" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_good_rows_are_written_compressed(spark, tmp_path):
    from logloom.sources.files import csv_sink, read_lines

    df = spark.range(5000).selectExpr("concat('page ', id % 7) as a", "'x,y' as b", "'' as c").coalesce(1)
    csv_sink(df, str(tmp_path / "packed"))
    csv_sink(df, str(tmp_path / "plain"), compression="none")
    packed, plain = (sum(f.stat().st_size for f in (tmp_path / d).glob("part-*")) for d in ("packed", "plain"))
    assert packed * 4 < plain
    lines = [sorted(r["line"] for r in read_lines(spark, str(tmp_path / d)).collect()) for d in ("packed", "plain")]
    assert lines[0] == lines[1] and lines[0][0] == 'page 0,"x,y",'
