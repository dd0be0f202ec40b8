"""The whole job from raw files to both outputs, and rules that need small
inputs with results written out by hand.  All log lines are made up."""

from __future__ import annotations

import gzip
import os

import pytest

from logloom.operators.components import connected_components
from logloom.operators import useragent as U
from logloom.plans import job, traffic
from logloom.sources import files
from logloom.sources.tables import LogTables

LINE = "2026-03-01 10:00:00 {ip} - host GET /a {query} 200 10 HTTP/1.1 {agent} - - dcs1"


def line(ip="10.0.0.1", query="WT.vtid=v", agent="Known+1.2"):
    return LINE.format(ip=ip, query=query, agent=agent)


@pytest.fixture
def lookups(spark):
    geo = "ip_start long, ip_end long, country_code string, region string, region_name string, city string, postal_code string, latitude double, longitude double, timezone string"
    network = "ip_start long, ip_end long, isp string, organization string, domain string, netspeed string"
    rules = (
        "rule_id int, kind string, priority int, token string, family string, version_marker string, browser_type string, "
        "render_engine string, os_name string, manufacturer string, device_type string, is_mobile boolean"
    )
    known = [
        (1, "browser", 1, "Known", "Known", "Known ", "Browser", "K", None, None, None, None),
        (2, "os", 1, "Known", "Kos", None, None, None, None, None, None, None),
        *[(i, "browser", i, f"Other{i:04}", f"Other{i:04}", f"Other{i:04}/", "Browser", "O", None, None, None, None) for i in range(3, 1003)],
    ]
    return {
        "geo_ranges": spark.createDataFrame([], geo), "network_ranges": spark.createDataFrame([], network),
        "agent_rules": spark.createDataFrame(known, rules),
    }


def test_thousand_rules_and_missing_labels(spark, lookups):
    rules = U.AgentRules.load(lookups["agent_rules"])
    agents = spark.createDataFrame([("Known+1.2",), ("x+Other0999/7.1",), ("none",)], "csUserAgent string")
    got = [tuple(r) for r in U.ua_all(agents, rules).select("br_name", "br_version", "os_name", "os_family").collect()]
    assert got == [
        ("Known 1", "1.2", "Unknown", "Kos"), ("Other0999 7", "7.1", "Unknown", "Unknown"), ("Unknown", "", "Unknown", "Unknown"),
    ]


def test_raw_files_to_both_outputs(spark, lookups, tmp_path):
    nested = tmp_path / "in" / "7" / "logs" / "web1"
    nested.mkdir(parents=True)
    (nested / "a.log").write_text("﻿#Fields: x\n﻿#odd\n" + line() + "\r\nshort line\n", encoding="utf-8")
    with gzip.open(nested / "b.log.gz", "wt") as out:
        out.write(line(ip="bad") + "\n" + line(agent="none") + "\n")
    (nested / "_skipped.log").write_text("no\n")
    scan = files.log_scan(spark, str(tmp_path / "in"), folder_key="delivery_id")
    assert {r["delivery_id"] for r in scan.collect()} == {"7"}
    assert {"#Fields: x", "﻿#odd"} <= {r["line"] for r in scan.collect()}
    source = LogTables.of(spark, access_lines=scan, **lookups)
    made = job.written_outputs(spark, source).groupBy("output").count().collect()
    assert {r["output"]: r["count"] for r in made} == {"good": 3, "bad": 2}
    strict = job.enrich_requests(spark, source, strict_ip=True, strict_ua=True)
    assert strict.good.count() == 1
    assert {line(ip="bad"), line(agent="none")} <= {r["line"] for r in strict.bad.collect()}
    job.transform_logs(spark, source, str(tmp_path / "good"))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["good", "in"]


def test_components_of_long_chains(spark):
    chain = [0, *range(299, 0, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 501), (7, 7), (None, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500}


def test_language_is_trimmed_of_all_white_space(spark, lookups):
    rows = spark.createDataFrame([(1, i, line(query=f"WT.ul={v}")) for i, v in enumerate(["en", "EN\t", "\ten"])], "delivery_id long, line_no long, line string")
    got = traffic.language_share(spark, LogTables.of(spark, access_lines=rows, **lookups)).collect()
    assert [(r["language"], r["requests"]) for r in got] == [("en", 3)]
