"""Traffic reports over parsed requests: hosts, sites, statuses, pages,
campaigns, languages, referrers, locations and agents.

Every report is a groupBy with partial (map-side) aggregation, so a site or
address that sends a large share of all traffic is combined inside each task
before the shuffle and never lands whole on one reducer.  Distinct counts are
planned by Spark as two aggregation levels, each with its own partial step.
Top-k reports rank with a window only after aggregation, over one row per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import iprange
from ..operators import useragent as U
from ..sources.tables import as_tables
from .enrichment import AGENT_LABELS_SQL, GEO_PICK_SQL, NET_PICK_SQL, NUMBERED_REQUESTS_SQL
from .requests import REQUESTS_SQL, query_value_sql, byte_count, ip_number, nonempty, report_requests, requests, server_error, timed



def _share(col: str, *by: str) -> F.Column:
    """col over its total within the groups `by` (a window over aggregated rows)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.col(col) / F.sum(col).over(w)


def hits_by_day_host(spark: SparkSession, source) -> DataFrame:
    """Per (day, host): requests, distinct visitors, bytes served."""
    req = timed(report_requests(as_tables(spark, source)))
    return req.groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
        F.coalesce(F.sum(byte_count()), F.lit(0)).cast("long").alias("bytes"),
    )


def hourly_traffic(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, hour): requests and 5xx responses."""
    req = timed(report_requests(as_tables(spark, source)))
    return req.groupBy("dcsId", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(server_error(), 1)).alias("server_errors"),
    )


def status_summary(spark: SparkSession, source) -> DataFrame:
    """Per (host, csStatus): requests and share of the host's requests."""
    req = report_requests(as_tables(spark, source))
    counts = req.groupBy("host", "csStatus").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("host", "csStatus", "requests", _share("requests", "host").alias("share"))


def top_pages_per_site(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k most requested titles (WT.ti) of each site, ties by title."""
    req = report_requests(as_tables(spark, source)).where(F.col("title") != "")
    counts = req.groupBy("dcsId", "title").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("dcsId").orderBy(F.desc("requests"), F.asc("title"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("dcsId", "rank", "title", "requests")


def content_group_views(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, content group, subgroup): requests and visitors."""
    req = report_requests(as_tables(spark, source))
    return req.groupBy("dcsId", "cg_n", "cg_s").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
    )


def level_rollup(spark: SparkSession, source) -> DataFrame:
    """Request counts for every prefix of (dcsId, level1, level2, level3).

    A rollup, so one aggregation computes every level; grouping_id tells a
    rolled-up NULL from a value."""
    req = report_requests(as_tables(spark, source))
    cols = ["dcsId", "level1", "level2", "level3"]
    agg = req.rollup(*cols).agg(F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per column, set when it is rolled up.
    depth = F.lit(4) - F.bit_count(F.col("_gid"))
    return agg.select(*cols, depth.cast("int").alias("depth"), "requests")


def campaign_report(spark: SparkSession, source) -> DataFrame:
    """Per (day, campaign code WT.mc_id): requests and visitors."""
    req = timed(report_requests(as_tables(spark, source))).where(F.col("campaign") != "")
    return req.groupBy("day", "campaign").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
    )


def language_share(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, language WT.ul, trimmed, lower case): requests and share."""
    req = report_requests(as_tables(spark, source)).select(
        "dcsId", F.lower(F.regexp_replace("language_raw", r"^\s+|\s+$", "")).alias("language")
    ).where(F.col("language") != "")
    counts = req.groupBy("dcsId", "language").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("dcsId", "language", "requests", _share("requests", "dcsId").alias("share"))


def error_pages(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, current_page) with any 404 or 5xx: counts and error share."""
    req = report_requests(as_tables(spark, source)).where(F.col("page") != "")
    agg = req.groupBy("dcsId", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("csStatus") == "404", 1)).alias("not_found"),
        F.count(F.when(server_error(), 1)).alias("server_errors"),
    )
    errors = F.col("not_found") + F.col("server_errors")
    return agg.where(errors > 0).select(
        "dcsId", "page", "requests", "not_found", "server_errors",
        (errors / F.col("requests")).alias("error_share"),
    )


def top_client_ips(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The k addresses (exact text) with most requests and their share."""
    req = requests(as_tables(spark, source))
    counts = req.groupBy("cIp").agg(F.count(F.lit(1)).alias("requests"))
    # orderBy + limit plans as a per-partition top-k merged on one task, so
    # only k rows per partition ever leave their executor; the total is a
    # separate one-row aggregate of the same counts.
    top = counts.orderBy(F.desc("requests"), F.asc("cIp")).limit(k)
    total = counts.agg(F.sum("requests").alias("_total"))
    w = Window.orderBy(F.desc("requests"), F.asc("cIp"))
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("rank"), "cIp", "requests",
        (F.col("requests") / F.col("_total")).alias("share"),
    )


def shared_addresses(spark: SparkSession, source, min_visitors: int = 20) -> DataFrame:
    """Addresses (not '-') seen with at least min_visitors visitors."""
    req = report_requests(as_tables(spark, source)).where(F.col("cIp") != "-")
    agg = req.groupBy("cIp").agg(
        F.count_distinct(nonempty("visitor")).alias("visitors"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("dcsId").alias("sites"),
    )
    return agg.where(F.col("visitors") >= min_visitors)


_REF = r"^[hH][tT][tT][pP][sS]?://([^/?#:]*)"


def referrer_hosts(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, referring host) for http(s) referrers: requests, and
    whether the referrer is the requested host itself."""
    req = requests(as_tables(spark, source)).where(F.col("csReferer").rlike(_REF))
    ref = req.select(
        "dcsId",
        F.lower(F.regexp_extract("csReferer", _REF, 1)).alias("ref_host"),
        F.lower(F.col("csHost")).alias("host"),
    )
    return ref.groupBy("dcsId", "ref_host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.bool_or(F.col("ref_host") == F.col("host")).alias("internal"),
    )


# Location and network reports.  The range join runs once per request over
# the broadcast segment table; only the columns a report needs are carried.


def _geo(spark, source, *cols: str) -> DataFrame:
    t = as_tables(spark, source)
    req = report_requests(t).select("cIp", *cols)
    return iprange.geo_enrich(req, t.geo_ranges)


def country_traffic(spark: SparkSession, source) -> DataFrame:
    """Per (day, country of the address; NULL when unplaced): requests, visitors."""
    t = as_tables(spark, source)
    req = timed(report_requests(t)).select("cIp", "day", "visitor")
    geo = iprange.geo_enrich(req, t.geo_ranges)
    return geo.groupBy("day", F.col("geo_country").alias("country")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
    )


def top_cities(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k busiest cities of each country, ties by city."""
    t = as_tables(spark, source)
    geo = iprange.geo_enrich(requests(t).select("cIp"), t.geo_ranges)
    counts = (
        geo.where(F.col("geo_country").isNotNull() & F.col("geo_city").isNotNull())
        .groupBy(F.col("geo_country").alias("country"), F.col("geo_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("country").orderBy(F.desc("requests"), F.asc("city"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int").alias("rank"), "city", "requests"
    )


def isp_traffic(spark: SparkSession, source) -> DataFrame:
    """Per (isp, netspeed; NULL a group): requests, addresses, visitors."""
    t = as_tables(spark, source)
    req = report_requests(t).select("cIp", "visitor")
    net = iprange.network_enrich(req, t.network_ranges)
    return net.groupBy(F.col("ip_isp").alias("isp"), F.col("ip_netspeed").alias("netspeed")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("cIp").alias("addresses"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
    )


def geo_coverage(spark: SparkSession, source) -> DataFrame:
    """Per (day, host): how many requests the range tables can place."""
    t = as_tables(spark, source)
    req = timed(report_requests(t)).select("cIp", "day", "host")
    geo = iprange.geo_enrich(req, t.geo_ranges)
    # A network range may carry four NULL attributes, so a match is flagged
    # by the join itself rather than read from the attributes.
    both = iprange.network_enrich(geo, t.network_ranges, match_col="_net_hit")
    net_hit = F.col("_net_hit")
    agg = both.groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(ip_number()).alias("ipv4_requests"),
        F.count(F.col("geo_country")).alias("geo_matched"),
        F.count(F.when(net_hit, 1)).alias("network_matched"),
    )
    return agg.select("*", (F.col("geo_matched") / F.col("requests")).alias("geo_share"))


# Agent reports.  Agents are few compared with requests, so each report
# classifies the distinct agents once and joins the labels back by agent.


def _agent_labels(t, req: DataFrame, kinds: list[str]) -> DataFrame:
    rules = U.AgentRules.load(t.agent_rules)
    fn = {"browser": U.ua_browser, "os": U.ua_os, "device": U.ua_device}
    out = req
    for k in kinds:
        out = fn[k](out, rules)
    return out


def browser_share(spark: SparkSession, source) -> DataFrame:
    """Per (day, browser family, name): requests and share of the day."""
    t = as_tables(spark, source)
    req = timed(report_requests(t)).select("day", "csUserAgent")
    lab = _agent_labels(t, req, ["browser"])
    counts = lab.groupBy("day", "br_family", "br_name").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("day", "br_family", "br_name", "requests", _share("requests", "day").alias("share"))


def os_share(spark: SparkSession, source) -> DataFrame:
    """Per (dcsId, OS family, name): requests, visitors, share of the site."""
    t = as_tables(spark, source)
    req = report_requests(t).select("dcsId", "visitor", "csUserAgent")
    lab = _agent_labels(t, req, ["os"])
    counts = lab.groupBy("dcsId", "os_family", "os_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("visitor")).alias("visitors"),
    )
    return counts.select(
        "dcsId", "os_family", "os_name", "requests", "visitors", _share("requests", "dcsId").alias("share")
    )


def device_mix(spark: SparkSession, source) -> DataFrame:
    """Per (day, dcsId, device type): requests, mobile requests, and the
    site's mobile share that day."""
    t = as_tables(spark, source)
    req = timed(report_requests(t)).select("day", "dcsId", "csUserAgent")
    lab = _agent_labels(t, req, ["device"])
    counts = lab.groupBy("day", "dcsId", "dvce_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("dvce_ismobile"), 1)).alias("mobile_requests"),
    )
    w = Window.partitionBy("day", "dcsId")
    return counts.select(
        "*", (F.sum("mobile_requests").over(w) / F.sum("requests").over(w)).alias("site_mobile_share")
    )


def robot_traffic(spark: SparkSession, source) -> DataFrame:
    """Per (day, dcsId): requests, robot requests (browser type 'Robot'), share."""
    t = as_tables(spark, source)
    req = timed(report_requests(t)).select("day", "dcsId", "csUserAgent")
    lab = _agent_labels(t, req, ["browser"])
    agg = lab.groupBy("day", "dcsId").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("br_type") == "Robot", 1)).alias("robot_requests"),
    )
    return agg.select("*", (F.col("robot_requests") / F.col("requests")).alias("robot_share"))


def unknown_agents(spark: SparkSession, source) -> DataFrame:
    """Agents no browser rule matches, with requests, addresses and the
    first and last request time."""
    t = as_tables(spark, source)
    rules = U.AgentRules.load(t.agent_rules)
    req = report_requests(t)
    unknown = U.with_browser_known(req, rules, "browser_known").where(~F.col("browser_known"))
    return unknown.groupBy("csUserAgent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("cIp").alias("addresses"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


# DuckDB statements of what the reports return.

_BYTES = "CASE WHEN regexp_full_match(csBytes, '[0-9]+') THEN CAST(csBytes AS BIGINT) END"
_5XX = "regexp_full_match(csStatus, '5[0-9]{2}')"
_VISITORS = "count(DISTINCT nullif(visitor, ''))"

HITS_BY_DAY_HOST_SQL = REQUESTS_SQL + f"""
SELECT day, host, count(*) AS requests, {_VISITORS} AS visitors,
  CAST(coalesce(sum({_BYTES}), 0) AS BIGINT) AS bytes
FROM treq GROUP BY day, host
"""

HOURLY_TRAFFIC_SQL = REQUESTS_SQL + f"""
SELECT dcsId, hour, count(*) AS requests, count(*) FILTER (WHERE {_5XX}) AS server_errors
FROM treq GROUP BY dcsId, hour
"""

STATUS_SUMMARY_SQL = REQUESTS_SQL + """
SELECT host, csStatus, count(*) AS requests,
  count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM req GROUP BY host, csStatus
"""

TOP_PAGES_PER_SITE_SQL = REQUESTS_SQL + """
SELECT dcsId, CAST(rank AS INTEGER) AS rank, title, requests FROM (
  SELECT dcsId, title, count(*) AS requests,
    row_number() OVER (PARTITION BY dcsId ORDER BY count(*) DESC, title) AS rank
  FROM req WHERE title <> '' GROUP BY dcsId, title
) WHERE rank <= 10
"""

CONTENT_GROUP_VIEWS_SQL = REQUESTS_SQL + f"""
SELECT dcsId, {query_value_sql('WT.cg_n')} AS cg_n, {query_value_sql('WT.cg_s')} AS cg_s,
  count(*) AS requests, {_VISITORS} AS visitors
FROM req GROUP BY ALL
"""

LEVEL_ROLLUP_SQL = REQUESTS_SQL + f"""
SELECT dcsId, l1 AS level1, l2 AS level2, l3 AS level3,
  CAST(4 - (CASE WHEN grouping(dcsId) = 1 THEN 1 ELSE 0 END + grouping(l1) + grouping(l2) + grouping(l3)) AS INTEGER) AS depth,
  count(*) AS requests
FROM (SELECT dcsId, {query_value_sql('level1')} AS l1, {query_value_sql('level2')} AS l2,
             {query_value_sql('level3')} AS l3 FROM req)
GROUP BY ROLLUP (dcsId, l1, l2, l3)
"""

CAMPAIGN_REPORT_SQL = REQUESTS_SQL + f"""
SELECT day, campaign, count(*) AS requests, {_VISITORS} AS visitors
FROM treq WHERE campaign <> '' GROUP BY day, campaign
"""

LANGUAGE_SHARE_SQL = REQUESTS_SQL + f"""
SELECT dcsId, language, count(*) AS requests,
  count(*) / sum(count(*)) OVER (PARTITION BY dcsId) AS share
FROM (SELECT dcsId, lower(regexp_replace({query_value_sql('WT.ul')}, '^\\s+|\\s+$', '', 'g')) AS language FROM req)
WHERE language <> '' GROUP BY dcsId, language
"""

ERROR_PAGES_SQL = REQUESTS_SQL + f"""
SELECT dcsId, page, count(*) AS requests,
  count(*) FILTER (WHERE csStatus = '404') AS not_found,
  count(*) FILTER (WHERE {_5XX}) AS server_errors,
  (count(*) FILTER (WHERE csStatus = '404') + count(*) FILTER (WHERE {_5XX})) / count(*) AS error_share
FROM req WHERE page <> '' GROUP BY dcsId, page
HAVING count(*) FILTER (WHERE csStatus = '404' OR {_5XX}) > 0
"""

TOP_CLIENT_IPS_SQL = REQUESTS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, cIp, requests, share FROM (
  SELECT cIp, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, cIp) AS rank
  FROM req GROUP BY cIp
) WHERE rank <= 20
"""

SHARED_ADDRESSES_SQL = REQUESTS_SQL + f"""
SELECT cIp, {_VISITORS} AS visitors, count(*) AS requests, count(DISTINCT dcsId) AS sites
FROM req WHERE cIp <> '-' GROUP BY cIp HAVING {_VISITORS} >= 20
"""

REFERRER_HOSTS_SQL = REQUESTS_SQL + f"""
SELECT dcsId, ref_host, count(*) AS requests, bool_or(ref_host = host) AS internal
FROM (SELECT dcsId, host, lower(regexp_extract(csReferer, '{_REF}', 1)) AS ref_host
      FROM req WHERE regexp_matches(csReferer, '{_REF}'))
GROUP BY dcsId, ref_host
"""


# Location and agent reports, stated with the lookups' DuckDB pieces.

_DAY = "CAST(ts AS DATE)"

COUNTRY_TRAFFIC_SQL = NUMBERED_REQUESTS_SQL + "," + GEO_PICK_SQL + f"""
SELECT {_DAY} AS day, geo.country_code AS country, count(*) AS requests, {_VISITORS} AS visitors
FROM nreq r LEFT JOIN geo USING (rid) WHERE ts IS NOT NULL GROUP BY ALL
"""

TOP_CITIES_SQL = NUMBERED_REQUESTS_SQL + "," + GEO_PICK_SQL + """
SELECT country, CAST(rank AS INTEGER) AS rank, city, requests FROM (
  SELECT geo.country_code AS country, geo.city AS city, count(*) AS requests,
    row_number() OVER (PARTITION BY geo.country_code ORDER BY count(*) DESC, geo.city) AS rank
  FROM nreq r JOIN geo USING (rid)
  WHERE geo.country_code IS NOT NULL AND geo.city IS NOT NULL GROUP BY geo.country_code, geo.city
) WHERE rank <= 5
"""

ISP_TRAFFIC_SQL = NUMBERED_REQUESTS_SQL + "," + NET_PICK_SQL + f"""
SELECT net.isp AS isp, net.netspeed AS netspeed, count(*) AS requests,
  count(DISTINCT r.cIp) AS addresses, {_VISITORS} AS visitors
FROM nreq r LEFT JOIN net USING (rid) GROUP BY ALL
"""

GEO_COVERAGE_SQL = NUMBERED_REQUESTS_SQL + "," + GEO_PICK_SQL + "," + NET_PICK_SQL + f"""
SELECT {_DAY} AS day, host, count(*) AS requests, count(n) AS ipv4_requests,
  count(geo.country_code) AS geo_matched, count(net.rid) AS network_matched,
  count(geo.country_code) / count(*) AS geo_share
FROM nreq r LEFT JOIN geo USING (rid) LEFT JOIN net USING (rid)
WHERE ts IS NOT NULL GROUP BY ALL
"""

BROWSER_SHARE_SQL = AGENT_LABELS_SQL + f"""
SELECT {_DAY} AS day, br_family, br_name, count(*) AS requests,
  count(*) / sum(count(*)) OVER (PARTITION BY {_DAY}) AS share
FROM req JOIN labels ON req.csUserAgent = labels.agent WHERE ts IS NOT NULL
GROUP BY {_DAY}, br_family, br_name
"""

OS_SHARE_SQL = AGENT_LABELS_SQL + f"""
SELECT dcsId, os_family, os_name, count(*) AS requests, {_VISITORS} AS visitors,
  count(*) / sum(count(*)) OVER (PARTITION BY dcsId) AS share
FROM req JOIN labels ON req.csUserAgent = labels.agent GROUP BY dcsId, os_family, os_name
"""

DEVICE_MIX_SQL = AGENT_LABELS_SQL + f"""
SELECT day, dcsId, dvce_type, requests, mobile_requests,
  sum(mobile_requests) OVER (PARTITION BY day, dcsId) / sum(requests) OVER (PARTITION BY day, dcsId)
    AS site_mobile_share
FROM (
  SELECT {_DAY} AS day, dcsId, dvce_type, count(*) AS requests,
    count(*) FILTER (WHERE dvce_ismobile) AS mobile_requests
  FROM req JOIN labels ON req.csUserAgent = labels.agent WHERE ts IS NOT NULL GROUP BY ALL
)
"""

ROBOT_TRAFFIC_SQL = AGENT_LABELS_SQL + f"""
SELECT {_DAY} AS day, dcsId, count(*) AS requests,
  count(*) FILTER (WHERE br_type = 'Robot') AS robot_requests,
  count(*) FILTER (WHERE br_type = 'Robot') / count(*) AS robot_share
FROM req JOIN labels ON req.csUserAgent = labels.agent WHERE ts IS NOT NULL GROUP BY ALL
"""

UNKNOWN_AGENTS_SQL = AGENT_LABELS_SQL + """
SELECT csUserAgent, count(*) AS requests, count(DISTINCT cIp) AS addresses,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM req JOIN labels ON req.csUserAgent = labels.agent WHERE NOT browser_known GROUP BY ALL
"""
