"""A copy of the request log that can be given away: visitor and cookie ids
become keyed pseudonyms and client addresses are shortened, while every line
keeps its 15 fields, so all reports still run on it."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import ipv4_number
from ..functions.fields import is_comment, split_fields
from ..runtime import scratch_path
from ..schema import LOG_FIELDS
from ..sources.tables import as_tables

_BLOCK = 64  # bytes in a SHA-256 block
_COOKIE = r"WT_FPC=id=([^:;]*)([^;]*)"


def pseudonym(value: Column, key: bytes) -> Column:
    """The first 16 hex digits of the value's HMAC-SHA-256; '' stays ''."""
    if not 0 < len(key) <= _BLOCK:
        raise ValueError(f"the key must hold 1 to {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)
    return F.when(value == "", value).otherwise(F.substring(digest, 1, 16))


def _shared_token(token: Column, key: bytes) -> Column:
    name = F.substring_index(token, "=", 1)
    value = F.substring_index(token, "=", -1)
    session = F.regexp_extract(value, r"(?s)^(.*)(\.[^.]*)\z", 2)
    visitor = F.substring(value, F.lit(1), F.length(value) - F.length(session))
    is_id = token.startswith("WT.vtid=") | token.startswith("WT.co_f=")
    is_visit = token.startswith("WT.vt_sid=")
    return (
        F.when(~is_id & ~is_visit, token)
        .when(F.size(F.split(token, "=", -1)) > 2, name)
        .when(is_id, F.concat(name, F.lit("="), pseudonym(value, key)))
        .otherwise(F.concat(name, F.lit("="), pseudonym(visitor, key), session))
    )


def shareable_lines(lines: DataFrame, key: bytes) -> DataFrame:
    """Request lines (delivery_id, line_no, line) made fit for sharing.

    The last number of an IPv4 address becomes 0 and any other address '-'; the
    user name goes; of the cookies only the tracking cookie stays; ids in it and
    in the query string become pseudonyms.  Different ids share a pseudonym
    only if 64 bits of their digests agree."""
    parts = lines.where(~is_comment(F.col("line"))).select(
        "delivery_id", "line_no", split_fields(F.col("line")).alias("f")
    ).where(F.size("f") == len(LOG_FIELDS))
    field = {name: F.get("f", F.lit(i)) for i, name in enumerate(LOG_FIELDS)}
    ip, cookies = field["cIp"], field["csCookies"]
    changed = field | {
        "cIp": F.when(ipv4_number(ip).isNotNull(), F.regexp_replace(ip, r"[0-9]+\z", "0")).otherwise("-"),
        "csUsername": F.lit("-"),
        "csUriQuery": F.array_join(
            F.transform(F.split(field["csUriQuery"], "&", -1), lambda t: _shared_token(t, key)), "&"
        ),
        "csCookies": F.when(
            cookies.contains("WT_FPC=id="),
            F.concat(
                F.lit("WT_FPC=id="), pseudonym(F.regexp_extract(cookies, _COOKIE, 1), key),
                F.regexp_extract(cookies, _COOKIE, 2),
            ),
        ).otherwise("-"),
    }
    return parts.select("delivery_id", "line_no", F.concat_ws(" ", *changed.values()).alias("line"))


def shareable_logs(spark: SparkSession, source, path: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write the shareable copy as Parquet to a new folder and return it read back.

    Without a key a new random one is used, so nobody can link this copy to
    another.  The key is not written, but Spark's event log may show the plan
    that holds it: keep that log private."""
    path = path or scratch_path(spark, "shareable")
    shared = shareable_lines(as_tables(spark, source).access_lines, key or secrets.token_bytes(32))
    shared.write.mode("errorifexists").parquet(path)
    return spark.read.schema(shared.schema).parquet(path)
