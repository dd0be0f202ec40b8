"""Many agent rules, matched through an index, against a plain scan of all rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logloom.operators import useragent as U
from logloom.plans import job
from logloom.sources.tables import LogTables

COLUMNS = (
    "rule_id int, kind string, priority int, token string, family string, version_marker string, browser_type string, "
    "render_engine string, os_name string, manufacturer string, device_type string, is_mobile boolean"
)


def rule(number, kind, priority, token):
    return number, kind, priority, token, f"f{number}", token, "Browser", "Engine", f"o{number}", "Maker", f"d{number}", number % 2 == 0


def made_rules(rng, n):
    """Made-up rules: most for agents that never come, some sharing priorities, some very short."""
    names = ["".join(rng.choice("abcdeXYZ /") for _ in range(rng.randint(5, 9))) for _ in range(n)]
    rules = [rule(i, rng.choice(["browser", "os", "device"]), rng.randint(1, 500), name) for i, name in enumerate(names)]
    rules += [rule(n + i, "os", 600 + i, t) for i, t in enumerate(["X", "é", "ab", "日本", "/", "Mozilla/5.0"])]
    return rules + [rule(n + 10, "browser", 300, names[0]), rule(n + 11, "device", 1, None)], names


def made_agents(rng, names):
    parts = lambda: rng.choice(names) if rng.random() < 0.5 else "".join(rng.choice("abcdeXYZ /") for _ in range(6))
    agents = ["Mozilla/5.0+" + "+".join(parts().replace(" ", "+") + rng.choice(["", "1.2", "/7"]) for _ in range(rng.randint(0, 5))) for _ in range(400)]
    return agents + ["", "-", "é", "x", "日本", None, agents[0], agents[0]]


def first(rules, kind, agent):
    text = None if agent is None else agent.replace("+", " ")
    own = [r for r in rules if r[1] == kind and r[3] is not None and text is not None and r[3] in text]
    return min(own, key=lambda r: (r[2], r[0]), default=None)


@pytest.mark.parametrize("n", [150, 50_000])
def test_rules_match_as_in_a_plain_scan(spark, n):
    rng = random.Random(8)
    rules, names = made_rules(rng, n)
    agents = made_agents(rng, names)
    loaded = U.AgentRules.load(spark.createDataFrame(rules, COLUMNS))
    assert (loaded.few is None) == (n > U.MAX_CONSTANT_RULES)
    df = spark.createDataFrame([(i, a) for i, a in enumerate(agents)], "id long, csUserAgent string")
    got = {r["id"]: r for r in U.with_browser_known(U.ua_all(df, loaded), loaded, "known").collect()}
    assert len(got) == len(agents)
    for i, agent in enumerate(agents):
        browser, system, device = (first(rules, kind, agent) for kind in ("browser", "os", "device"))
        assert got[i]["br_family"] == (browser[4] if browser else U.UNKNOWN)
        assert got[i]["os_name"] == (system[8] if system else U.UNKNOWN)
        assert (got[i]["dvce_type"], got[i]["dvce_ismobile"]) == ((device[10], device[11]) if device else (U.UNKNOWN, False))
        assert got[i]["known"] == (browser is not None)


@pytest.mark.parametrize("token, label", [("", "f1"), (None, U.UNKNOWN)])
def test_one_rule_in_the_index(spark, token, label):
    loaded = U.AgentRules.load(spark.createDataFrame([rule(1, "browser", 1, token)], COLUMNS), max_constant=0)
    df = spark.createDataFrame([("any",), ("",)], "csUserAgent string")
    assert {r["br_family"] for r in U.ua_browser(df, U.AgentRules(loaded.table, None)).collect()} == {label}


def test_strict_rejects_pay_for_no_lookup(spark, data_root):
    source = LogTables.read(spark, f"{data_root}/sf0.001")
    out = job.enrich_requests(spark, source, strict_ip=True, strict_ua=True)
    assert "Join" not in out.bad._jdf.queryExecution().optimizedPlan().toString()
    errors = {r[0] for r in out.bad.select(F.substring_index("error", "[", 1)).distinct().collect()}
    assert errors == {"Line ", "Enrichment failed: "}
    lines = source.access_lines.where(~F.col("line").startswith("#")).count()
    assert out.good.count() + out.bad.count() == lines
