"""Line operators: drop comments, split into fields, mark and route rejects.

Input is a table of raw lines (column `line`) plus any identifying columns,
such as delivery_id and line_no, which are carried through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import conform_error, is_comment, split_fields
from ..schema import LOG_FIELDS, REQUEST_FIELDS

_PARTS = "_fields"


def _carried(df: DataFrame, line_col: str) -> list[str]:
    return [c for c in df.columns if c != line_col]


def drop_comments(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Remove lines whose first character is '#'; repeats and empty lines stay."""
    return lines.where(~is_comment(F.col(line_col)))


def _split(lines: DataFrame, line_col: str) -> DataFrame:
    # The split gets its own projection so every field reads one array.
    return drop_comments(lines, line_col).withColumn(_PARTS, split_fields(F.col(line_col)))


def parse_log_lines(
    lines: DataFrame,
    line_col: str = "line",
    fields: list[str] | None = None,
    keep_line: bool = False,
) -> DataFrame:
    """Non-comment lines that split on single spaces into exactly
    len(fields) fields, one column per field, as written ('-', '' and a
    trailing carriage return are kept)."""
    fields = fields or LOG_FIELDS
    split = _split(lines, line_col)
    carried = _carried(lines, line_col) + ([line_col] if keep_line else [])
    return split.where(F.size(_PARTS) == len(fields)).select(
        *carried, *[F.get(F.col(_PARTS), i).alias(f) for i, f in enumerate(fields)]
    )


def format_rejects(lines: DataFrame, line_col: str = "line", n_fields: int = 15) -> DataFrame:
    """Non-comment lines without exactly n_fields fields, with the message
    'Line [<line>] doesn't conform format' as `error`."""
    split = _split(lines, line_col)
    return split.where(F.size(_PARTS) != n_fields).select(
        *lines.columns, conform_error(F.col(line_col)).alias("error")
    )


def request_columns(parsed: DataFrame) -> DataFrame:
    """Keep the 12 request fields, dropping user name, byte count and protocol
    version; other carried columns stay in front."""
    carried = [c for c in parsed.columns if c not in LOG_FIELDS]
    return parsed.select(*carried, *REQUEST_FIELDS)


def mark_lines(lines: DataFrame, line_col: str = "line", n_fields: int = 15) -> DataFrame:
    """Every non-comment line with `outcome` ('good' or 'bad') and `error`
    (NULL for good lines), in one pass."""
    split = _split(lines, line_col)
    good = F.size(_PARTS) == n_fields
    return split.select(
        *lines.columns,
        F.when(good, F.lit("good")).otherwise(F.lit("bad")).alias("outcome"),
        F.when(~good, conform_error(F.col(line_col))).alias("error"),
    )


def route_good_bad(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split non-comment lines into disjoint (good, bad) tables.

    good holds the parsed 15 fields; bad holds the line and its message.
    Each non-comment line lands in exactly one of them, repeats included."""
    good = parse_log_lines(lines, line_col)
    bad = format_rejects(lines, line_col)
    return good, bad
