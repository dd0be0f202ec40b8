"""Loading, repairing, sharing and IPv6 placing of the log, against plain
Python versions of the same rules."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logloom.functions.address import ipv6_bits
from logloom.plans import enrichment, loading, repair, sharing, visitors
from logloom.runtime import scratch_path
from logloom.sources.tables import LogTables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def request_rows(spark, folder):
    rows = LogTables.read(spark, folder).access_lines.select("delivery_id", "line_no", "line").collect()
    return [(d, n, line) for d, n, line in rows if not line.startswith("#") and line.count(" ") == 14]


def test_ipv6_text_forms(spark):
    good = ["::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0:0:0:0:1", "::ffff:192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "1:2:3:4:5:6:7::"]
    bad = ["", "-", "1.2.3.4", ":", ":::", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "12345::", "g::", "::1.2.3", "::1.2.3.256", "1:", ":1", "1:2:3:4:5:6:7:8::", "::1.2.3.4:5"]
    df = spark.createDataFrame([(a,) for a in good + bad], "a string")
    got = dict(df.select("a", ipv6_bits(F.col("a"))).collect())
    assert got == {a: f"{int(ipaddress.IPv6Address(a)):0128b}" for a in good} | dict.fromkeys(bad)


def test_ip6_enrich_takes_the_most_specific_network(spark, folder):
    networks = []
    for r in LogTables.read(spark, folder).ip6_ranges.collect():
        try:
            net = ipaddress.IPv6Network(r["network"], strict=False)
        except ValueError:
            continue
        networks.append((-net.prefixlen, r["network"], int(net.network_address) >> (128 - net.prefixlen), r))
    networks.sort(key=lambda n: n[:2])
    want, known = Counter(), {}
    for d, n, line in request_rows(spark, folder):
        ip = line.split(" ")[2]
        if ip not in known:
            try:
                number = int(ipaddress.IPv6Address(ip))
            except ValueError:
                known[ip] = None
                continue
            hit = next((r for bits, _, head, r in networks if number >> (128 + bits) == head), None)
            names = ["network", "country_code", "region", "city", "latitude", "longitude", "isp"]
            known[ip] = tuple(hit[c] if hit else None for c in names)
        if known[ip]:
            want[(d, n, ip, *known[ip])] += 1
    assert want
    assert Counter(map(tuple, enrichment.ip6_enrich(spark, folder).collect())) == want


def test_shared_copy_follows_the_rules(spark, folder):
    key = b"made up for this test"

    def alias(v):
        return v and hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:16]

    def token(t):
        name, _, value = t.partition("=")
        if name not in ("WT.vtid", "WT.co_f", "WT.vt_sid") or "=" not in t:
            return t
        if "=" in value:
            return name
        if name == "WT.vt_sid" and "." in value:
            head, _, rest = value.rpartition(".")
            return f"{name}={alias(head)}.{rest}"
        return f"{name}={alias(value)}"

    def shared(line):
        f = line.split(" ")
        octets = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", f[2])
        f[2] = ".".join(octets.groups()[:3]) + ".0" if octets and all(int(o) < 256 for o in octets.groups()) else "-"
        f[3] = "-"
        f[7] = "&".join(map(token, f[7].split("&")))
        cookie = re.search("WT_FPC=id=([^:;]*)([^;]*)", f[12])
        f[12] = f"WT_FPC=id={alias(cookie[1])}{cookie[2]}" if cookie else "-"
        return " ".join(f)

    want = Counter((d, n, shared(line)) for d, n, line in request_rows(spark, folder))
    got = sharing.shareable_logs(spark, folder, key=key)
    assert Counter(map(tuple, got.collect())) == want
    # Reports that don't show ids come out the same.
    copy = LogTables.of(spark, access_lines=got)
    report = sorted(map(tuple, visitors.visitors_per_day(spark, copy).collect()))
    assert report == sorted(map(tuple, visitors.visitors_per_day(spark, folder).collect()))


@pytest.mark.parametrize("line, layout, want", [
    ("", 15, ("lost", None)),
    ("\ufeff#Fields: a b", 15, ("comment", None)),
    ("a b c d e f g h i j k l m n o \r", 15, ("repaired", "a b c d e f g h i j k l m n o")),
    ("a\tb  c d e f g h i j k l m n", 14, ("repaired", "a b c d e f g h i j k l m n -")),
    ("a b c d e f g h i j k l m n", 15, ("lost", None)),
    ('a b c d e f g h i j k "l (x; y)" m n o', 15, ("repaired", "a b c d e f g h i j k l+(x;+y) m n o")),
    ('a b c d e f g h i j k "l l" m  n" o', None, ("repaired", 'a b c d e f g h i j k l+l m n" o')),
])
def test_repairs(spark, line, layout, want):
    from logloom.schema import FIELDS_HEADER_14, FIELDS_HEADER_15

    header = {14: FIELDS_HEADER_14, 15: FIELDS_HEADER_15, None: "other"}[layout]
    rows = [(1, 1, f"#Fields: {header}"), (1, 2, line), (1, 2, line), (1, 3, "a b c d e f g h i j k l m n o")]
    source = LogTables.of(spark, access_lines=spark.createDataFrame(rows, "delivery_id long, line_no long, line string"))
    got = repair.repair_rejects(spark, source).select("line_no", "outcome", "repaired_line").collect()
    assert list(map(tuple, got)) == [(2, *want)] * 2


def test_replay_writes_every_reject_once(spark, folder):
    good, lost = scratch_path(spark, "replayed"), scratch_path(spark, "lost")
    got = Counter(r["outcome"] for r in repair.replay_rejects(spark, folder, good, lost).collect())
    lines = LogTables.read(spark, folder).access_lines.select("line").collect()
    assert sum(got.values()) == sum(not r[0].startswith("#") and r[0].count(" ") != 14 for r in lines)
    assert spark.read.text(good).count() == got["repaired"]
    assert spark.read.parquet(lost).count() == got["lost"]


def test_loading_again_or_one_by_one_changes_nothing(spark):
    def row(file, delivery, hour, n, text):
        return (delivery, file, n, f"2026-03-0{hour} 00:00:00", text)

    def line(date, mark):
        return f"{date} 10:00:00 " + " ".join([mark] * 13)

    deliveries = [
        [row("a", 1, 1, 1, line("2026-03-01", "x")), row("a", 1, 1, 2, line("02/03/2026", "y")), row("a", 1, 1, 2, line("02/03/2026", "y"))],
        [row("b", 2, 2, 1, line("never", "z")), row("b", 2, 2, 2, "too short")],
        [row("a", 3, 3, 1, line("2026-03-01", "new"))],
        [row("b", 4, 4, 1, "#Remark nothing else")],
    ]

    def table(rows):
        schema = "delivery_id long, file_name string, line_no long, at string, line string"
        return spark.createDataFrame(rows, schema).withColumn("received_at", F.to_timestamp("at")).drop("at")

    def state(path):
        return sorted(map(str, loading.current_requests(spark, path).collect()))

    single, at_once = scratch_path(spark, "single"), scratch_path(spark, "at_once")
    for rows in deliveries:
        loading.load(table(rows), single)
        before = state(single)
        loading.load(table(rows), single)
        assert state(single) == before
        if rows[0][0] == 2:
            assert len(before) == 3
            assert [r["line"] for r in loading.current_quarantine(spark, single).collect()] == ["too short"]
    loading.load(table(sum(deliveries, [])), at_once)
    assert state(single) == state(at_once)
    assert [r["cIp"] for r in loading.current_requests(spark, single).collect()] == ["new"]


def test_stored_requests_are_not_moved_to_find_the_last_deliveries(spark, folder):
    path = scratch_path(spark, "loaded")
    loading.load(LogTables.read(spark, folder).access_lines, path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loading.current_requests(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
