"""Query-string operators: ordered pairs and the tracked-key pivot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import columns_of
from ..functions.query import clean_query, query_record, query_value, valid_tokens
from ..schema import TRACKED_KEYS, key_column

_CLEAN = "_clean_query"


def query_pairs(df: DataFrame, query_col: str = "csUriQuery", keep: Iterable[str] = ()) -> DataFrame:
    """One row per counted token: pos (0-based among counted tokens), key and
    value.  Malformed tokens are dropped silently; repeats stay."""
    keep = list(keep)
    return df.select(
        *keep, F.posexplode(valid_tokens(F.col(query_col))).alias("pos", "_token")
    ).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.substring_index("_token", "=", 1).alias("key"),
        F.substring_index("_token", "=", -1).alias("value"),
    )


def with_query_values(
    df: DataFrame, keys: Mapping[str, str], query_col: str = "csUriQuery"
) -> DataFrame:
    """Add one column per {column name: query key}; absent keys give ''.

    The cleaned query is built once in its own projection and every key reads
    it with two substring_index calls."""
    cleaned = df.withColumn(_CLEAN, clean_query(F.col(query_col)))
    return cleaned.select(
        *columns_of(df), *[query_value(F.col(_CLEAN), k).alias(name) for name, k in keys.items()]
    )


def query_columns(
    df: DataFrame,
    query_col: str = "csUriQuery",
    keys: Iterable[str] = TRACKED_KEYS,
    dotted_names: bool = False,
) -> DataFrame:
    """Pivot tracked keys into string columns, never NULL.  Columns are named
    by the key with '.' replaced by '_' unless dotted_names is set.

    The query is read once for all keys, in its own projection."""
    keys = list(keys)
    read = df.withColumn(_CLEAN, query_record(F.col(query_col), keys))
    values = [F.coalesce(F.col(_CLEAN).getField(k), F.lit("")).alias(k if dotted_names else key_column(k)) for k in keys]
    return read.select(*columns_of(df), *values)
