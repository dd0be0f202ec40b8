"""Line-level expressions: comment test and single-space field split."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_comment(line: Column) -> Column:
    """True when the very first character is '#'.  A space or byte-order mark
    before '#' does not make a comment."""
    return line.startswith("#")


def split_fields(line: Column) -> Column:
    """Split on single spaces with no quoting or trimming; empty fields stay,
    so a leading, doubled or trailing space adds a field."""
    return F.split(line, " ", -1)


def field_count(line: Column) -> Column:
    return F.size(split_fields(line))


def conform_error(line: Column) -> Column:
    """The message for a line that does not split into the expected fields."""
    return F.concat(F.lit("Line ["), line, F.lit("] doesn't conform format"))


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII decimal digits."""
    return c.rlike("^[0-9]+$")


def columns_of(df) -> list[Column]:
    """All columns of df as references, quoted so names holding '.' are
    read as names, not struct fields."""
    return [F.col(f"`{c}`") for c in df.columns]
