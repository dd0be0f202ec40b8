"""Find the first matching rule of each agent text among any number of rules.

A rule matches a text that contains its token.  Such a text also contains
every short run of characters of the token, so each rule is filed under one of
its runs, the one that the fewest texts contain, and a text is compared only
with the rules filed under its own runs.  A rule with a run that no text
contains is compared with none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_LENGTH = 4


def _runs(text: Column, length: int) -> Column:
    """The different runs of that many characters in text."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    runs = F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, F.lit(length))))
    return F.when(F.length(text) >= length, runs).otherwise(F.array().cast("array<string>"))


def first_rules(texts: DataFrame, rules: DataFrame, kinds: list[str]) -> DataFrame:
    """The different values of `text` with a match, and a column for each kind
    with the whole row of its first matching rule, or NULL.

    rules: rule_id, kind, priority, token and any labels.  The lowest priority,
    then the lowest rule_id comes first.  An empty token matches every text."""
    rules = rules.where(F.col("kind").isin(kinds) & F.col("token").isNotNull())
    run_length = F.least(F.length("token"), F.lit(RUN_LENGTH))
    # Tokens shorter than a run are runs themselves, so texts are cut by their lengths too.
    lengths = sorted(r[0] for r in rules.select(run_length).distinct().collect())  # RUN_LENGTH + 1 at most
    if not lengths:
        lengths = [RUN_LENGTH]
    runs = F.concat(*[_runs(F.col("text"), n) for n in lengths])
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    text_runs = texts.select("text", F.explode(runs).alias("run"))
    frequency = text_runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts"))

    own_runs = F.concat(*[F.when(run_length == n, _runs(F.col("token"), n)).otherwise(F.array().cast("array<string>")) for n in lengths])
    rule = F.struct(*rules.columns)
    filed = (
        rules.select(rule.alias("rule"), F.explode(own_runs).alias("run"))
        .join(frequency, "run", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "run")).alias("rarest"))
        .where(F.col("rarest.texts") > 0)
        .select("rule", F.col("rarest.run").alias("run"))
    )
    matches = text_runs.join(filed, "run").where(F.col("text").contains(F.col("rule.token")))
    order = F.struct("rule.priority", "rule.rule_id")
    return matches.groupBy("text").agg(
        *[F.min_by("rule", F.when(F.col("rule.kind") == kind, order)).alias(kind) for kind in kinds]
    )
