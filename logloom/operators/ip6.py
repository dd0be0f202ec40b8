"""IPv6 network lookups: the most specific network that holds an address.

A network holds an address when their first digits in binary agree, so a
lookup is an equality on those digits.  Each address is tried at every prefix
length that the network table uses, 129 at most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import ipv6_bits

_NETWORK = r"^([^/]+)/([0-9]{1,3})\z"

IP6_SOURCE = {
    "geo_country": "country_code", "geo_region": "region", "geo_city": "city",
    "geo_latitude": "latitude", "geo_longitude": "longitude", "ip_isp": "isp",
}


def network_prefixes(networks: DataFrame) -> DataFrame:
    """One row per distinct prefix: its binary digits and the row that applies,
    the one whose network text comes first.  Rows whose network isn't
    'address/bits' are left out."""
    length = F.regexp_extract("network", _NETWORK, 2).try_cast("int")
    digits = ipv6_bits(F.regexp_extract("network", _NETWORK, 1))
    row = F.struct("network", *[F.col(source).alias(name) for name, source in IP6_SOURCE.items()])
    return (
        networks.select(F.when(length <= 128, F.substring(digits, F.lit(1), length)).alias("prefix"), row.alias("place"))
        .where(F.col("prefix").isNotNull())
        .groupBy("prefix")
        .agg(F.min_by("place", "place.network").alias("place"))
    )


def ip6_enrich(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Requests (delivery_id, line_no, cIp) from IPv6 addresses with the columns
    of the most specific network, NULL when none holds the address.

    Copies of a row are counted before the lookup and written out again after
    it, so the log is read once and the groups stay as small as one row."""
    key = ["delivery_id", "line_no", "cIp"]
    prefixes = network_prefixes(networks)
    lengths = [r[0] for r in prefixes.select(F.length("prefix")).distinct().collect()]
    rows = requests.where(F.col("cIp").contains(":")).groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    tried = rows.withColumn("digits", ipv6_bits(F.col("cIp"))).where(F.col("digits").isNotNull()).select(
        *key, "copies",
        F.explode(F.array(*[F.substring("digits", 1, n) for n in lengths or [0]])).alias("prefix"),
    )
    found = tried.join(prefixes, "prefix", "left").groupBy(key).agg(
        F.first("copies").alias("copies"),
        F.max_by("place", F.when(F.col("place").isNotNull(), F.length("prefix"))).alias("place"),
    )
    return found.select(*key, "place", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        *key, "place.network", *[f"place.{name}" for name in IP6_SOURCE]
    )
