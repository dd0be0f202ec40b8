"""Jobs without a SQL statement, checked against brute force, exact
counts, round trips or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators import iprange
from logloom.plans import deliveries, traffic, visitors
from logloom.plans.requests import report_requests, timed
from logloom.sources.tables import LogTables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_page_rank_matches_power_iteration(spark, sf):
    moves = visitors.page_transitions(spark, sf).collect()
    got = {(r["dcsId"], r["page"]): r["score"] for r in visitors.page_rank(spark, sf).collect()}
    by_site = defaultdict(list)
    for r in moves:
        by_site[r["dcsId"]].append((r["from_page"], r["to_page"], r["moves"]))
    for site, edges in by_site.items():
        pages = sorted({p for e in edges for p in e[:2]})
        idx = {p: i for i, p in enumerate(pages)}
        n = len(pages)
        m = np.zeros((n, n))
        for a, b, w in edges:
            m[idx[a], idx[b]] += w
        out = m.sum(axis=1)
        x = np.full(n, 1.0 / n)
        for _ in range(1000):
            flow = np.where(out > 0, x / np.where(out > 0, out, 1), 0) @ m
            x = 0.15 / n + 0.85 * (flow + x[out == 0].sum() / n)
        for p, i in idx.items():
            assert abs(got[(site, p)] - x[i]) < 1e-7


def test_id_stitching_matches_union_find(spark, sf):
    req = report_requests(LogTables.read(spark, sf))
    rows = req.select(
        "visitor", "cookie_id_param", F.regexp_extract("csCookies", r"WT_FPC=id=([^:;]*)", 1).alias("c")
    ).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        ids = [i for i in (r[0], r[1], r[2]) if i]
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            ra, rb = find(ids[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r["id"]: (r["person_id"], r["group_size"]) for r in visitors.visitor_id_stitching(spark, sf).collect()}
    assert got == want


def test_range_coalesce_keeps_every_address(spark):
    attrs = ["country_code", "region", "city", "postal_code", "latitude", "longitude", "region_name", "timezone"]
    rows = [
        (0, 9, "A", None), (10, 19, "A", None), (20, 29, "B", None), (30, 39, "B", "x"),
        (40, 49, "B", "x"), (40, 49, "B", "x"), (45, 60, "B", "x"), (70, 80, "A", None), (90, 85, "Z", None),
    ]
    df = spark.createDataFrame(
        [(s, e, c, None, city, None, 1.0, 2.0, None, None) for s, e, c, city in rows],
        "ip_start bigint, ip_end bigint, country_code string, region string, city string, postal_code string, "
        "latitude double, longitude double, region_name string, timezone string",
    )
    out = iprange.coalesce_ranges(df, attrs).collect()

    def cover(rs):
        m = defaultdict(set)
        for r in rs:
            for a in range(r[0], r[1] + 1):
                m[a].add(tuple(r[2:]))
        return m

    before = cover([tuple(r) for r in df.where("ip_start <= ip_end").collect()])
    after = cover([(r["ip_start"], r["ip_end"], *[r[a] for a in attrs]) for r in out])
    assert before == after
    assert len(out) < len(rows)


@pytest.mark.parametrize("job", [
    visitors.sessionize_visitors, visitors.session_entry_exit, visitors.page_transitions, visitors.visitors_per_day,
    visitors.visitor_retention, visitors.campaign_first_touch, deliveries.fields_header_check,
])
def test_log_is_read_once(spark, sf, job):
    df = job(spark, sf)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1


def test_top_cities_and_geo_coverage_agree(spark, sf):
    cov = traffic.geo_coverage(spark, sf).agg(F.sum("requests"), F.sum("geo_matched")).first()
    t = LogTables.read(spark, sf)
    req = timed(report_requests(t)).select("cIp")
    geo = iprange.geo_enrich(req, t.geo_ranges)
    assert cov[0] == req.count()
    assert cov[1] == geo.where(F.col("geo_country").isNotNull()).count()


@pytest.mark.parametrize("bucket_s", [60, 3600])
def test_session_buckets_do_not_change_sessions(spark, sf, bucket_s):
    req = visitors.visitor_requests(spark, sf).select("visitor", "ts", "delivery_id", "line_no", "page", "dcsId")
    cols = ["visitor", "ts", "delivery_id", "line_no", "session_start", "session_no", "next_start", "next_page", "next_dcsId"]

    def run(b):
        s = visitors.with_sessions(req, bucket_s=b, next_cols=("page", "dcsId")).select(*cols)
        return sorted(map(tuple, s.collect()), key=repr)

    assert run(bucket_s) == run(10**9)
