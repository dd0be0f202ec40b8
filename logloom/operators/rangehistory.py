"""IPv4 range lookups as of the time of each request, for ranges that change hands.

Every range is valid for a period, and several may hold the same address at
different times or at once.  The address space is cut into segments in which
the same ranges apply, and each segment into periods in which one of them
wins.  A request joins on its address bucket and lies in one segment and one
period at most, so no row is added or lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.address import ipv4_number
from ..functions.fields import columns_of
from ..runtime import free_name, stored
from ..schema import NETWORK_SOURCE
from .iprange import DEFAULT_BROADCAST_MAX_ROWS, DEFAULT_BUCKET_BITS, SEGMENT, covering_ranges, network_order

_EVER, _NEVER = -(1 << 62), 1 << 62  # microseconds no request lies before or after


def segments_in_time(ranges: DataFrame, attrs: Sequence[str], order_key: Sequence[Column], bucket_bits: int) -> DataFrame:
    """SEGMENT, since and until (microseconds, until excluded) and the attrs
    of the range that applies."""
    periods = ranges.withColumns({
        "_from": F.coalesce(F.unix_micros("valid_from"), F.lit(_EVER)), "_to": F.coalesce(F.unix_micros("valid_to"), F.lit(_NEVER)),
    }).where(F.col("_from") < F.col("_to"))
    covered = covering_ranges(periods, [*attrs, "_from", "_to"], order_key, bucket_bits)
    cuts = covered.select(*SEGMENT, F.explode(F.array("_from", "_to")).alias("since")).distinct()
    until = F.lead("since").over(Window.partitionBy(*SEGMENT).orderBy("since"))
    spans = cuts.select("*", until.alias("until")).where(F.col("until").isNotNull())
    held = spans.join(covered, SEGMENT).where((F.col("_from") <= F.col("since")) & (F.col("since") < F.col("_to")))
    winner = F.min_by(F.struct(*attrs), "_order").alias("_w")
    return held.groupBy(*SEGMENT, "since", "until").agg(winner).select(*SEGMENT, "since", "until", "_w.*")


def range_lookup_at(
    df: DataFrame,
    ip_number: Column,
    time: Column,
    ranges: DataFrame,
    attrs: dict[str, str],
    order_key: Sequence[Column],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add to each row of df what the range says that holds its address at its time.

    ranges: ip_start, ip_end, valid_from, valid_to (timestamps; the end is
    excluded, NULL is open) and the attributes.  attrs names the attribute
    behind each new column.  Of several ranges the one with the smallest
    order_key applies; a row without address, time or range gets NULLs."""
    segments = stored(segments_in_time(ranges, list(attrs.values()), order_key, bucket_bits), "range_history")
    lookup = segments.select(F.struct(*[c for c in segments.columns]).alias("_at"))
    if segments.count() <= broadcast_max_rows:
        lookup = F.broadcast(lookup)
    number, micros = free_name(df, "number"), free_name(df, "micros")
    placed = df.withColumns({number: ip_number, micros: F.unix_micros(time)})
    joined = placed.join(
        lookup,
        (F.shiftright(number, bucket_bits) == F.col("_at.bucket"))
        & F.col(number).between(F.col("_at.seg_start"), F.col("_at.seg_end"))
        & (F.col("_at.since") <= F.col(micros)) & (F.col(micros) < F.col("_at.until")),
        "left",
    )
    return joined.select(*columns_of(df), *[F.col(f"_at.{a}").alias(name) for name, a in attrs.items()])


def network_enrich_at(df: DataFrame, network_history: DataFrame, time_col: str, ip_col: str = "cIp", **kw) -> DataFrame:
    """Add ip_isp, ip_organization, ip_domain and ip_netspeed as of time_col.

    network_history: network ranges with valid_from and valid_to."""
    return range_lookup_at(df, ipv4_number(F.col(ip_col)), F.col(time_col), network_history, NETWORK_SOURCE, network_order(), **kw)
