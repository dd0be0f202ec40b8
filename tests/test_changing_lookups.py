"""Range lookups valid in time, and stored requests that follow the location
table, against plain Python over made-up ranges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logloom.operators import iprange, rangehistory
from logloom.plans import relocation
from logloom.runtime import scratch_path
from logloom.schema import GEO_COLUMNS

UTC = dt.timezone.utc
DAYS = [None, *[dt.datetime(2026, 3, d, tzinfo=UTC) for d in range(1, 12)]]


def address(n):
    return ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))


def by_name(value):
    return value is None, value or ""


def test_network_owner_at_the_time(spark):
    rng = random.Random(6)
    ranges = []
    for i in range(300):
        start = 0x0A00F000 + rng.randrange(0, 9000)
        names = [rng.choice([None, "a", "b", f"isp{i}"]), rng.choice([None, "org"]), None, "fast"]
        ranges.append((start, start + rng.choice([-1, 0, 5, 300, 5000]), *names, rng.choice(DAYS), rng.choice(DAYS)))
    history = spark.createDataFrame(
        ranges, "ip_start long, ip_end long, isp string, organization string, domain string, netspeed string, valid_from timestamp, valid_to timestamp"
    )
    times = [None, *[dt.datetime(2026, 3, d, h, tzinfo=UTC) for d in range(1, 13) for h in (0, 7)]]
    rows = [(i, address(0x0A00EFF0 + rng.randrange(0, 15000)), rng.choice(times)) for i in range(3000)]
    rows += [(3000, "-", times[3]), (3001, "2001:db8::1", times[3]), (3002, None, times[3]), (3002, None, times[3])]
    df = spark.createDataFrame(rows, "id long, cIp string, at timestamp").withColumn("number", F.lit("own"))
    for limit in (500_000, 0):
        got = rangehistory.network_enrich_at(df, history, "at", broadcast_max_rows=limit).collect()
        assert len(got) == len(rows)
        for r in got:
            at = r["at"] and r["at"].replace(tzinfo=UTC)
            n = sum(int(x) << s for x, s in zip(r["cIp"].split("."), (24, 16, 8, 0))) if r["cIp"] and r["cIp"].count(".") == 3 else None
            held = [g for g in ranges if n is not None and at and g[0] <= n <= g[1] and (not g[6] or g[6] <= at) and (not g[7] or at < g[7])]
            best = min(held, key=lambda g: (-g[0], g[1], *map(by_name, g[2:6])), default=(None,) * 6)
            assert (r["ip_isp"], r["ip_organization"], r["ip_domain"], r["ip_netspeed"], r["number"]) == (*best[2:6], "own")


def test_periods_without_end_equal_the_plain_lookup(spark, data_root):
    ranges = spark.read.parquet(f"{data_root}/sf0.001/network_ranges.parquet")
    always = ranges.withColumns({c: F.lit(None).cast("timestamp") for c in ("valid_from", "valid_to")})
    ips = ranges.where("ip_start <= ip_end").select(F.concat_ws(".", *[F.shiftright("ip_start", s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]).alias("cIp"))
    timed = ips.withColumn("at", F.lit(DAYS[3]))
    at = rangehistory.network_enrich_at(timed, always, "at").drop("at")
    plain = iprange.network_enrich(ips, ranges)
    assert at.exceptAll(plain).isEmpty() and plain.exceptAll(at).isEmpty()


def locations(spark, rows):
    names = "ip_start long, ip_end long, country_code string, region string, city string, postal_code string, latitude double, longitude double, region_name string, timezone string"
    return spark.createDataFrame([(a, b, code, None, city, None, 1.5, None, None, None) for a, b, code, city in rows], names)


def test_stored_locations_follow_the_table(spark):
    first = [(0x01000000, 0x0100FFFF, "AA", None), (0x01000100, 0x010001FF, "AB", "x"), (0x50000000, 0x5000000F, "CC", None), (0x60000000, 0x6000000F, "DD", None)]
    second = [(0x01000000, 0x0100FFFF, "AA", None), (0x01000180, 0x010001FF, "AB", "x"), (0x50000010, 0x5000001F, "CC", None), (0x60000000, 0x60000007, "DD", None), (0x60000008, 0x6000000F, "DD", None)]
    numbers = [0x01000000, 0x01000100, 0x01000180, 0x50000000, 0x50000010, 0x60000009, 0x60000009, 0x70000000]
    rows = [(i, address(n)) for i, n in enumerate(numbers)] + [(8, "-"), (9, None), (9, None)]
    requests = spark.createDataFrame(rows, "id int, cIp string")
    folder = scratch_path(spark, "locations")
    relocation.store_locations(requests, locations(spark, first), folder)

    def check(table, version, changed):
        stored = relocation.located_requests(spark, folder)
        full = iprange.geo_enrich(requests, locations(spark, table))
        assert sorted(map(str, stored.select("id", "cIp", *GEO_COLUMNS).collect())) == sorted(map(str, full.collect()))
        assert {r["id"] for r in stored.where(F.col("changed_in") == version).collect()} == changed

    check(first, 1, set())
    assert relocation.refresh_locations(spark, folder, locations(spark, second)) == 1
    check(second, 1, {1, 3, 4})
    # Only blocks with a change were written again, and cutting a range in two changes nothing.
    written = spark.read.parquet(f"{folder}/versions").where("version = 1 AND block IS NOT NULL")
    assert {r["block"] for r in written.collect()} == {0x01000000 >> 26, 0x50000000 >> 26}
    assert relocation.refresh_locations(spark, folder, locations(spark, second)) == 2
    check(second, 2, set())
    assert relocation.refresh_locations(spark, folder, locations(spark, first)) == 3
    check(first, 3, {1, 3, 4})
