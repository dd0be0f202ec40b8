"""Per-request lookups: location, network owner and agent labels, the strict
enrichment checks, and one-row-per-value dimensions of addresses and agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import address_kind, ipv4_number
from ..operators import ip6, iprange
from ..operators import useragent as U
from ..runtime import free_name
from ..schema import AGENT_COLUMNS, GEO_COLUMNS, NETWORK_COLUMNS
from ..sources.tables import as_tables
from .requests import REQUESTS_SQL, requests


def geo_enrich(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no, cIp and the eight geo_ columns of every request."""
    t = as_tables(spark, source)
    req = requests(t).select("delivery_id", "line_no", "cIp")
    return iprange.geo_enrich(req, t.geo_ranges)


def network_enrich(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no, cIp and the four ip_ columns of every request."""
    t = as_tables(spark, source)
    req = requests(t).select("delivery_id", "line_no", "cIp")
    return iprange.network_enrich(req, t.network_ranges)


def ip6_enrich(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no, cIp of every request from an IPv6 address, and what
    the most specific network that holds it says about its place and owner."""
    t = as_tables(spark, source)
    return ip6.ip6_enrich(requests(t).select("delivery_id", "line_no", "cIp"), t.ip6_ranges)


def _agents(spark: SparkSession, source, kind: str) -> DataFrame:
    t = as_tables(spark, source)
    rules = U.AgentRules.load(t.agent_rules)
    req = requests(t).select("delivery_id", "line_no", "csUserAgent")
    fn = {"browser": U.ua_browser, "os": U.ua_os, "device": U.ua_device}[kind]
    return fn(req, rules).drop("csUserAgent")


def ua_browser(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the five browser labels of every request."""
    return _agents(spark, source, "browser")


def ua_os(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the three operating-system labels."""
    return _agents(spark, source, "os")


def ua_device(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no, device type and mobile flag."""
    return _agents(spark, source, "device")


def enrichment_errors(
    req: DataFrame, rules: U.AgentRules, strict_ip: bool = True, strict_ua: bool = True
) -> DataFrame:
    """Add `error` under strict checks: an address that is not IPv4 fails
    first (with strict_ip), then an agent no browser rule knows (with
    strict_ua); NULL when the checks pass."""
    known = free_name(req, "known")
    checked = U.with_browser_known(req, rules, known) if strict_ua else req.withColumn(known, F.lit(True))
    ip_bad = ipv4_number(F.col("cIp")).isNull() & F.lit(strict_ip)
    error = (
        F.when(ip_bad, F.concat(F.lit("Enrichment failed: [not an IPv4 address: "), F.col("cIp"), F.lit("]")))
        .when(~F.col(known), F.concat(F.lit("Enrichment failed: [unknown user agent: "), F.col("csUserAgent"), F.lit("]")))
    )
    return checked.withColumn("error", error).drop(known)


def enrichment_rejects(spark: SparkSession, source) -> DataFrame:
    """delivery_id, line_no and the strict-check error of every request."""
    t = as_tables(spark, source)
    req = requests(t).select("delivery_id", "line_no", "cIp", "csUserAgent")
    return enrichment_errors(req, U.AgentRules.load(t.agent_rules)).select("delivery_id", "line_no", "error")


def address_classes(spark: SparkSession, source) -> DataFrame:
    """One row per distinct client address: kind, IPv4 number, requests."""
    req = requests(as_tables(spark, source))
    return req.groupBy("cIp").agg(F.count(F.lit(1)).alias("requests")).select(
        "cIp", address_kind(F.col("cIp")).alias("kind"), ipv4_number(F.col("cIp")).alias("ip_number"), "requests"
    )


def agent_dimension(spark: SparkSession, source) -> DataFrame:
    """One row per distinct agent with its ten labels and request count.

    Requests are counted first (map-side partial aggregation), so the rules
    run once per distinct agent, not once per request."""
    t = as_tables(spark, source)
    agents = requests(t).groupBy("csUserAgent").agg(F.count(F.lit(1)).alias("requests"))
    labelled = U.ua_all(agents, U.AgentRules.load(t.agent_rules))
    return labelled.select("csUserAgent", *AGENT_COLUMNS, "requests")


def ip_dimension(spark: SparkSession, source) -> DataFrame:
    """One row per distinct valid IPv4 address with location, network and
    request count; the range joins run on distinct addresses only."""
    t = as_tables(spark, source)
    ips = (
        requests(t)
        .where(ipv4_number(F.col("cIp")).isNotNull())
        .groupBy("cIp")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    geo = iprange.geo_enrich(ips, t.geo_ranges)
    both = iprange.network_enrich(geo, t.network_ranges)
    return both.select(
        "cIp", ipv4_number(F.col("cIp")).alias("ip_number"), *GEO_COLUMNS, *NETWORK_COLUMNS, "requests"
    )


def ip_range_overlaps(spark: SparkSession, source) -> DataFrame:
    """Inverted rows and overlapping pairs of both range tables."""
    t = as_tables(spark, source)
    parts = [
        iprange.range_problems(t.table(name).select("ip_start", "ip_end")).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("geo_ranges", "network_ranges")
    ]
    return parts[0].unionByName(parts[1])


def ip_range_coalesce(spark: SparkSession, source) -> DataFrame:
    """The location table with adjacent equal-attribute ranges merged."""
    t = as_tables(spark, source)
    attrs = ["country_code", "region", "city", "postal_code", "latitude", "longitude", "region_name", "timezone"]
    return iprange.coalesce_ranges(t.geo_ranges, attrs)



# DuckDB statements of what the lookups return.  Ranges are joined with a
# plain BETWEEN and the applying row picked by a window, independently of
# the segment tables used above.

_OCT = r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})"
_O = [f"CAST(regexp_extract(cIp, '^{_OCT}$', {i}) AS BIGINT)" for i in range(1, 5)]
IP_NUMBER_SQL = (
    f"CASE WHEN regexp_full_match(cIp, '{_OCT}') AND "
    + " AND ".join(f"{o} <= 255" for o in _O)
    + f" THEN {_O[0]} * 16777216 + {_O[1]} * 65536 + {_O[2]} * 256 + {_O[3]} END"
)

NUMBERED_REQUESTS_SQL = REQUESTS_SQL + f""",
nreq AS (SELECT *, {IP_NUMBER_SQL} AS n, row_number() OVER () AS rid FROM req)
"""

GEO_PICK_SQL = """
geo AS (
  SELECT r.rid, g.* FROM nreq r JOIN geo_ranges g ON r.n BETWEEN g.ip_start AND g.ip_end
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY g.ip_start DESC, g.ip_end, g.country_code) = 1
)"""

NET_PICK_SQL = """
net AS (
  SELECT r.rid, g.* FROM nreq r JOIN network_ranges g ON r.n BETWEEN g.ip_start AND g.ip_end
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY g.ip_start DESC, g.ip_end, g.isp NULLS LAST,
    g.organization NULLS LAST, g.domain NULLS LAST, g.netspeed NULLS LAST) = 1
)"""

_GEO_COLS = """geo.country_code AS geo_country, geo.region AS geo_region, geo.city AS geo_city,
  geo.postal_code AS geo_zipcode, geo.latitude AS geo_latitude, geo.longitude AS geo_longitude,
  geo.region_name AS geo_region_name, geo.timezone AS geo_timezone"""
_NET_COLS = """net.isp AS ip_isp, net.organization AS ip_organization, net.domain AS ip_domain,
  net.netspeed AS ip_netspeed"""

GEO_ENRICH_SQL = NUMBERED_REQUESTS_SQL + "," + GEO_PICK_SQL + f"""
SELECT r.delivery_id, r.line_no, r.cIp, {_GEO_COLS}
FROM nreq r LEFT JOIN geo USING (rid)
"""

NETWORK_ENRICH_SQL = NUMBERED_REQUESTS_SQL + "," + NET_PICK_SQL + f"""
SELECT r.delivery_id, r.line_no, r.cIp, {_NET_COLS}
FROM nreq r LEFT JOIN net USING (rid)
"""

IP_DIMENSION_SQL = NUMBERED_REQUESTS_SQL + """,
ips AS (SELECT cIp, any_value(n) AS n, count(*) AS requests, min(rid) AS rid FROM nreq WHERE n IS NOT NULL GROUP BY cIp),""" + GEO_PICK_SQL + "," + NET_PICK_SQL + f"""
SELECT ips.cIp, ips.n AS ip_number, {_GEO_COLS}, {_NET_COLS}, ips.requests
FROM ips LEFT JOIN geo USING (rid) LEFT JOIN net USING (rid)
"""

ADDRESS_CLASSES_SQL = REQUESTS_SQL + f"""
SELECT cIp,
  CASE WHEN cIp IN ('-', '') THEN 'missing'
       WHEN ({IP_NUMBER_SQL}) IS NOT NULL THEN 'ipv4'
       WHEN contains(cIp, ':') AND regexp_full_match(cIp, '[0-9A-Fa-f:.]*') THEN 'ipv6'
       ELSE 'invalid' END AS kind,
  {IP_NUMBER_SQL} AS ip_number, count(*) AS requests
FROM req GROUP BY cIp
"""


def _ua_pick_sql(kind: str) -> str:
    return f"""
{kind}_hit AS (
  SELECT a.agent, r.* FROM agents a JOIN agent_rules r
    ON r.kind = '{kind}' AND contains(replace(a.agent, '+', ' '), r.token)
  QUALIFY row_number() OVER (PARTITION BY a.agent ORDER BY r.priority, r.rule_id) = 1
)"""


_VERSION_SQL = """CASE WHEN b.version_marker IS NOT NULL AND strpos(replace(a.agent, '+', ' '), b.version_marker) > 0
  AND regexp_matches(regexp_extract(substr(replace(a.agent, '+', ' '),
      strpos(replace(a.agent, '+', ' '), b.version_marker) + length(b.version_marker)), '^[0-9.]*'), '[0-9]')
  THEN regexp_extract(substr(replace(a.agent, '+', ' '),
      strpos(replace(a.agent, '+', ' '), b.version_marker) + length(b.version_marker)), '^[0-9.]*')
  ELSE '' END"""

AGENT_LABELS_SQL = REQUESTS_SQL + """,
agents AS (SELECT csUserAgent AS agent, count(*) AS requests FROM req GROUP BY csUserAgent),""" + _ua_pick_sql(
    "browser"
) + "," + _ua_pick_sql("os") + "," + _ua_pick_sql("device") + f""",
labels AS (
  SELECT a.agent, a.requests,
    CASE WHEN b.agent IS NULL THEN 'Unknown'
         WHEN ({_VERSION_SQL}) <> '' THEN b.family || ' ' || split_part(({_VERSION_SQL}), '.', 1)
         ELSE b.family END AS br_name,
    CASE WHEN b.agent IS NULL THEN 'Unknown' ELSE b.family END AS br_family,
    CASE WHEN b.agent IS NULL THEN '' ELSE {_VERSION_SQL} END AS br_version,
    CASE WHEN b.agent IS NULL THEN 'Unknown' ELSE b.browser_type END AS br_type,
    CASE WHEN b.agent IS NULL THEN 'Unknown' ELSE b.render_engine END AS br_renderengine,
    coalesce(o.os_name, 'Unknown') AS os_name,
    coalesce(o.family, 'Unknown') AS os_family,
    coalesce(o.manufacturer, 'Unknown') AS os_manufacturer,
    coalesce(d.device_type, 'Unknown') AS dvce_type,
    CASE WHEN d.agent IS NULL THEN false ELSE d.is_mobile END AS dvce_ismobile,
    b.agent IS NOT NULL AS browser_known
  FROM agents a LEFT JOIN browser_hit b ON a.agent = b.agent
    LEFT JOIN os_hit o ON a.agent = o.agent LEFT JOIN device_hit d ON a.agent = d.agent
)
"""

AGENT_DIMENSION_SQL = AGENT_LABELS_SQL + """
SELECT agent AS csUserAgent, br_name, br_family, br_version, br_type, br_renderengine,
  os_name, os_family, os_manufacturer, dvce_type, dvce_ismobile, requests FROM labels
"""

UA_BROWSER_SQL = AGENT_LABELS_SQL + """
SELECT delivery_id, line_no, br_name, br_family, br_version, br_type, br_renderengine
FROM req JOIN labels ON req.csUserAgent = labels.agent
"""

UA_OS_SQL = AGENT_LABELS_SQL + """
SELECT delivery_id, line_no, os_name, os_family, os_manufacturer
FROM req JOIN labels ON req.csUserAgent = labels.agent
"""

UA_DEVICE_SQL = AGENT_LABELS_SQL + """
SELECT delivery_id, line_no, dvce_type, dvce_ismobile
FROM req JOIN labels ON req.csUserAgent = labels.agent
"""

ENRICHMENT_REJECTS_SQL = AGENT_LABELS_SQL + f"""
SELECT delivery_id, line_no,
  CASE WHEN ({IP_NUMBER_SQL}) IS NULL THEN 'Enrichment failed: [not an IPv4 address: ' || cIp || ']'
       WHEN NOT browser_known THEN 'Enrichment failed: [unknown user agent: ' || csUserAgent || ']' END AS error
FROM req JOIN labels ON req.csUserAgent = labels.agent
"""

IP_RANGE_OVERLAPS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, 'inverted' AS problem, ip_start, ip_end,
  CAST(NULL AS BIGINT) AS other_start, CAST(NULL AS BIGINT) AS other_end
FROM {t} WHERE ip_start > ip_end
UNION ALL
SELECT '{t}', 'overlap', a.ip_start, a.ip_end, b.ip_start, b.ip_end
FROM (SELECT ip_start, ip_end, row_number() OVER (ORDER BY ip_start, ip_end) AS id FROM {t} WHERE ip_start <= ip_end) a
JOIN (SELECT ip_start, ip_end, row_number() OVER (ORDER BY ip_start, ip_end) AS id FROM {t} WHERE ip_start <= ip_end) b
  ON greatest(a.ip_start, b.ip_start) <= least(a.ip_end, b.ip_end)
 AND (a.ip_start, a.ip_end, a.id) < (b.ip_start, b.ip_end, b.id)"""
    for t in ("geo_ranges", "network_ranges")
)
