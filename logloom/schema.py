"""Column lists of the log layout and of the enriched output table."""

# The 15 space-separated fields of a log line, in the order they are written.
LOG_FIELDS = [
    "date", "time", "cIp", "csUsername", "csHost", "csMethod", "csUriStem",
    "csUriQuery", "csStatus", "csBytes", "csVersion", "csUserAgent",
    "csCookies", "csReferer", "dcsId",
]

# The older layout lacks the trailing site id.
LOG_FIELDS_14 = LOG_FIELDS[:14]

# The '#Fields:' header text that declares each layout.
FIELDS_HEADER_15 = (
    "date time c-ip cs-username cs-host cs-method cs-uri-stem cs-uri-query "
    "sc-status sc-bytes cs-version cs(User-Agent) cs(Cookie) cs(Referer) dcs-id"
)
FIELDS_HEADER_14 = FIELDS_HEADER_15[: -len(" dcs-id")]

# Request fields kept in the output: user name, byte count and protocol
# version are dropped.
REQUEST_FIELDS = [
    "date", "time", "cIp", "csHost", "csMethod", "csUriStem", "csUriQuery",
    "csStatus", "csUserAgent", "csCookies", "csReferer", "dcsId",
]

# The 47 tracked query-string keys, in output order.
TRACKED_KEYS = [
    "WT.tz", "WT.bh", "WT.ul", "WT.cd", "WT.sr", "WT.jo", "WT.ti", "WT.js",
    "WT.jv", "WT.ct", "WT.bs",
    "WT.fv", "WT.slv", "WT.tv", "WT.dl", "WT.ssl", "WT.es", "WT.cg_s",
    "WT.cg_n", "WT.ce", "WT.vt_f_tlv", "WT.vt_f_tlh",
    "WT.vt_f_d", "WT.vt_f_s", "WT.vtvs", "WT.vtid", "creator", "level1",
    "level2", "level3", "level4", "level5", "level6",
    "current_page", "WT.co_d", "WT.vt_tlh", "WT.vt_tlv", "WT.co", "WT.vt_s",
    "WT.vt_d", "WT.vt_sid", "WT.co_f", "WT.hdr.Host", "WT.hdr.Accept",
    "WT.ac", "WT.ad", "WT.mc_id",
]

# Location columns from the geo range table, in output order.
GEO_COLUMNS = [
    "geo_country", "geo_region", "geo_city", "geo_zipcode", "geo_latitude",
    "geo_longitude", "geo_region_name", "geo_timezone",
]
# Range-table attribute feeding each location column.
GEO_SOURCE = {
    "geo_country": "country_code", "geo_region": "region", "geo_city": "city",
    "geo_zipcode": "postal_code", "geo_latitude": "latitude",
    "geo_longitude": "longitude", "geo_region_name": "region_name",
    "geo_timezone": "timezone",
}

# Network-owner columns, in output order, and their range-table attributes.
NETWORK_COLUMNS = ["ip_isp", "ip_organization", "ip_domain", "ip_netspeed"]
NETWORK_SOURCE = {
    "ip_isp": "isp", "ip_organization": "organization", "ip_domain": "domain",
    "ip_netspeed": "netspeed",
}

BROWSER_COLUMNS = ["br_name", "br_family", "br_version", "br_type", "br_renderengine"]
OS_COLUMNS = ["os_name", "os_family", "os_manufacturer"]
DEVICE_COLUMNS = ["dvce_type", "dvce_ismobile"]
AGENT_COLUMNS = BROWSER_COLUMNS + OS_COLUMNS + DEVICE_COLUMNS

# The 81 output columns: 12 request + 47 query + 12 IP + 10 agent.
OUTPUT_COLUMNS = (
    REQUEST_FIELDS + TRACKED_KEYS + GEO_COLUMNS + NETWORK_COLUMNS + AGENT_COLUMNS
)


def key_column(key: str) -> str:
    """Column name for a query key in the per-key tables: dots become '_'."""
    return key.replace(".", "_")
