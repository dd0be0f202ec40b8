"""User-agent classification by an ordered rule table.

A rule of a kind ('browser', 'os' or 'device') matches when its token occurs
in the agent text, case-sensitive, where the agent text is the logged agent
with each '+' read as a space (a log field cannot hold a space).  The
matching rule with the lowest priority, then the lowest rule_id, applies.

A short rule table is read once and becomes a constant, so classification is an
expression with no join and no shuffle.  A longer one is matched through an
index, once for each different agent, and joined back.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.fields import columns_of
from ..schema import BROWSER_COLUMNS, DEVICE_COLUMNS, OS_COLUMNS
from .agentindex import first_rules

# Longer rule tables are matched through an index.
MAX_CONSTANT_RULES = 200

UNKNOWN = "Unknown"
_TEXT = "_agent_text"


def agent_text(agent: Column) -> Column:
    return F.translate(agent, "+", " ")


def version_after(text: Column, marker: Column) -> Column:
    """The run of digits and '.' right after the first occurrence of marker;
    '' when the marker is NULL, absent or the run holds no digit."""
    pos = F.position(marker, text)
    rest = F.substring(text, pos + F.length(marker), F.length(text) + F.lit(1))
    run = F.regexp_extract(rest, r"^[0-9.]*", 0)
    return F.when((pos > 0) & run.rlike("[0-9]"), run).otherwise(F.lit(""))


_LABELS = {
    "token": "string", "family": "string", "version_marker": "string", "browser_type": "string", "render_engine": "string",
    "os_name": "string", "manufacturer": "string", "device_type": "string", "is_mobile": "boolean",
}
_RULE = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in _LABELS.items())}>>"


def _first_match(rules: tuple[Row, ...], text: Column) -> Column:
    """The first rule whose token occurs in text, or NULL."""
    known = F.from_json(F.lit(json.dumps([r.asDict() for r in rules])), _RULE)
    number = F.lit(None).cast("int")
    if rules:
        first, *others = enumerate(rules)
        number = F.when(text.contains(F.lit(first[1]["token"])), F.lit(first[0]))
        for i, r in others:
            number = number.when(text.contains(F.lit(r["token"])), F.lit(i))
    return F.get(known, number)


def browser_name(family: Column, version: Column) -> Column:
    """Family, plus a space and the major version when there is a version."""
    return F.when(
        version != "", F.concat(family, F.lit(" "), F.substring_index(version, ".", 1))
    ).otherwise(family)


@dataclass(frozen=True)
class AgentRules:
    """The rule table, and its rows in the order they are tried if they are few."""

    table: DataFrame
    few: tuple[Row, ...] | None

    @classmethod
    def load(cls, agent_rules: DataFrame, max_constant: int = MAX_CONSTANT_RULES) -> "AgentRules":
        table = agent_rules.select("rule_id", "kind", "priority", *_LABELS)
        rows = table.where(F.col("token").isNotNull()).limit(max_constant + 1).collect()
        if len(rows) > max_constant:
            return cls(table, None)
        return cls(table, tuple(sorted(rows, key=lambda r: (r["priority"], r["rule_id"]))))

    def matched(self, df: DataFrame, agent_col: str, kinds: list[str]) -> DataFrame:
        """df with the agent's text as _agent_text, and for each kind its first
        matching rule, or NULL, as _rule_<kind>."""
        withtext = df.withColumn(_TEXT, agent_text(F.col(agent_col)))
        if self.few is not None:
            rules = {k: tuple(r for r in self.few if r["kind"] == k) for k in kinds}
            return withtext.select("*", *[_first_match(rules[k], F.col(_TEXT)).alias(f"_rule_{k}") for k in kinds])
        found = first_rules(withtext.select(F.col(_TEXT).alias("text")), self.table, kinds)
        found = found.select(F.col("text").alias("_matched_text"), *[F.col(k).alias(f"_rule_{k}") for k in kinds])
        return withtext.join(found, F.col(_TEXT) == F.col("_matched_text"), "left").drop("_matched_text")


def _browser(rule: Column, text: Column) -> Column:
    def label(name: str) -> Column:
        return F.when(rule.isNull(), F.lit(UNKNOWN)).otherwise(rule[name])

    return F.transform(F.array(version_after(text, rule["version_marker"])), lambda version: F.struct(
        browser_name(label("family"), version).alias("br_name"), label("family").alias("br_family"),
        version.alias("br_version"), label("browser_type").alias("br_type"),
        label("render_engine").alias("br_renderengine"),
    ))[0]


def _os(rule: Column, text: Column) -> Column:
    names = {"os_name": "os_name", "os_family": "family", "os_manufacturer": "manufacturer"}
    return F.struct(*[F.coalesce(rule[n], F.lit(UNKNOWN)).alias(out) for out, n in names.items()])


def _device(rule: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(rule["device_type"], F.lit(UNKNOWN)).alias("dvce_type"),
        F.coalesce(rule["is_mobile"], F.lit(False)).alias("dvce_ismobile"),
    )


_KINDS = {"browser": (_browser, BROWSER_COLUMNS), "os": (_os, OS_COLUMNS), "device": (_device, DEVICE_COLUMNS)}


def _classify(df: DataFrame, rules: AgentRules, kinds: list[str], agent_col: str) -> DataFrame:
    matched = rules.matched(df, agent_col, kinds)
    labels = [_KINDS[k][0](F.col(f"_rule_{k}"), F.col(_TEXT)).alias(f"_{k}") for k in kinds]
    names = [F.col(f"_{k}.{c}").alias(c) for k in kinds for c in _KINDS[k][1]]
    return matched.select(*columns_of(df), *labels).select(*columns_of(df), *names)


def ua_browser(df: DataFrame, rules: AgentRules, agent_col: str = "csUserAgent") -> DataFrame:
    """Add br_name, br_family, br_version, br_type and br_renderengine."""
    return _classify(df, rules, ["browser"], agent_col)


def ua_os(df: DataFrame, rules: AgentRules, agent_col: str = "csUserAgent") -> DataFrame:
    """Add os_name, os_family and os_manufacturer."""
    return _classify(df, rules, ["os"], agent_col)


def ua_device(df: DataFrame, rules: AgentRules, agent_col: str = "csUserAgent") -> DataFrame:
    """Add dvce_type and dvce_ismobile."""
    return _classify(df, rules, ["device"], agent_col)


def ua_all(df: DataFrame, rules: AgentRules, agent_col: str = "csUserAgent") -> DataFrame:
    """Add all ten agent labels in output order."""
    return _classify(df, rules, ["browser", "os", "device"], agent_col)


def with_browser_known(df: DataFrame, rules: AgentRules, name: str, agent_col: str = "csUserAgent") -> DataFrame:
    """Add a boolean column: whether some browser rule matches."""
    return rules.matched(df, agent_col, ["browser"]).select(*columns_of(df), F.col("_rule_browser").isNotNull().alias(name))
