"""Query-string expressions.

A token is a piece of the query string between '&' separators; it counts only
when it holds exactly one '='.  Nothing is URL-decoded and case is kept.  For a
repeated key the last counted token wins, even when its value is empty.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Longer query keys are never asked for.
MAX_KEY = 10_000


def valid_tokens(query: Column) -> Column:
    """Array of the counted tokens, in order."""
    return F.filter(
        F.split(query, "&", -1), lambda t: F.size(F.split(t, "=", -1)) == 2
    )


def clean_query(query: Column) -> Column:
    """The counted tokens joined back with '&', with one '&' in front.

    Every counted token then starts right after an '&', so '&k=' can only
    match at the start of a token whose key is exactly k: values hold neither
    '&' nor '='."""
    return F.concat(F.lit("&"), F.array_join(valid_tokens(query), "&"))


def query_value(clean: Column, key: str) -> Column:
    """Value of the last counted token with this key, or '' when none.

    The inner substring_index keeps what follows the last '&key='; when the
    key is absent it returns the whole string, which starts with '&', so the
    outer call gives ''."""
    if "&" in key or "=" in key:
        raise ValueError(f"query key may not contain '&' or '=': {key!r}")
    return F.substring_index(F.substring_index(clean, f"&{key}=", -1), "&", 1)


def query_json(query: Column) -> Column:
    """The counted tokens, in order, as the text of a JSON object with text values.

    A repeated key stays repeated.  Without a counted token the text is no valid JSON."""
    # Quotes and backslashes are rare, and looking for them is cheaper than replacing them.
    special = query.contains('"') | query.contains("\\")
    escaped = F.regexp_replace(query, r'(["\\])', r"\\$1")
    members = F.array_join(valid_tokens(F.when(special, escaped).otherwise(query)), '","')
    # Every counted token holds one '=', which ends its key.
    return F.concat(F.lit('{"'), F.array_join(F.split(members, "=", -1), '":"'), F.lit('"}'))


def query_record(query: Column, keys: Iterable[str]) -> Column:
    """A struct of the last counted value of each key, NULL where the key is absent.

    All keys are found in one pass over the query, which pays from about
    fifteen keys on; query_value is cheaper for a few."""
    keys = list(dict.fromkeys(keys))
    for key in keys:
        if "&" in key or "=" in key:
            raise ValueError(f"query key may not contain '&' or '=': {key!r}")
    kind = StructType([StructField(key, StringType()) for key in keys])
    # The JSON reader takes no longer names.  A second '=' keeps such a token from counting.
    short_keys = F.when(F.length(query) > MAX_KEY, F.regexp_replace(query, f"(?<![^&])[^&=]{{{MAX_KEY},}}+=", "==")).otherwise(query)
    return F.from_json(query_json(short_keys), kind, {"allowUnquotedControlChars": "true", "maxStringLen": str(2**31 - 1)})
