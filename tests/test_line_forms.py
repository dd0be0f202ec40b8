"""Kinds of rejected lines: made-up faults are told apart, whatever the partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logloom.operators.lineforms import kind_report, with_kind
from logloom.plans import lines
from logloom.sources.tables import LogTables

# Ways to damage a good request line; each must get kinds of its own.
FAULTS = {
    "tabs": lambda line: line.replace(" ", "\t"),
    "semicolons": lambda line: line.replace(" ", ";"),
    "doubled space": lambda line: line.replace(" ", "  ", 1),
    "space at the end": lambda line: line + " ",
    "quoted agent": lambda line: " ".join(f'"{w.replace("+", " ")}"' if w.startswith("Mozilla") else w for w in line.split(" ")),
    "field missing": lambda line: line.rsplit(" ", 1)[0],
    "mark in front": lambda line: "﻿" + line,
    "empty": lambda line: "",
}


def test_faults_are_told_apart(spark, data_root):
    good = lines.parse_log_lines(spark, f"{data_root}/sf0.001").select("delivery_id", "line_no")
    source = LogTables.read(spark, f"{data_root}/sf0.001").access_lines.join(good, ["delivery_id", "line_no"]).where(F.col("line").contains("Mozilla"))
    texts = sorted(r["line"] for r in source.select("line").distinct().collect())
    damaged = [(name, fault(line)) for name, fault in FAULTS.items() for line in texts[: 30 if name == "tabs" else 400]]
    df = spark.createDataFrame(damaged, "fault string, line string").withColumn("path", F.lit("own"))
    kinds = defaultdict(Counter)
    for r in with_kind(df).collect():
        assert r["path"] == "own"
        kinds[r["kind"]][r["fault"]] += 1
    assert len(kinds) <= 50
    alone = Counter()
    for faults in kinds.values():
        name, n = faults.most_common(1)[0]
        alone[name] += n
    for name in FAULTS:
        assert alone[name] >= 0.9 * sum(k[name] for k in kinds.values()), name

    again = with_kind(df.orderBy(F.xxhash64("line")).repartition(13)).select("line", "kind").distinct()
    first = with_kind(df.coalesce(1)).select("line", "kind").distinct()
    assert again.exceptAll(first).isEmpty() and again.count() == df.select("line").distinct().count()
    report = kind_report(with_kind(df)).collect()
    assert sum(r["lines"] for r in report) == len(damaged) and len(report) == len(kinds)


def test_few_kinds_and_odd_lines(spark):
    texts = [None, "", " ", "a", "日本 x", "\x00", "a b", "a  b", "#", '"', "a\r", "​"] + ["w " * n for n in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    for most in (1, 7, 50):
        kinds = [r["kind"] for r in with_kind(df, max_kinds=most).collect()]
        assert len(kinds) == len(texts) and len(set(kinds)) <= most
    assert with_kind(df.limit(0)).count() == 0
