"""Sort lines into kinds by their form, without knowing the forms beforehand.

A line's form is a path of ever finer descriptions: what separates its words,
its first and last character, the marks that open its words, and how many
words it has.  The paths of all lines make a tree, which is opened from the
top: at each level the branches with most lines become kinds of their own, as
many as the limit allows, and the small rest of a branch stays together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import columns_of
from ..runtime import free_name, stored

# White space, control characters and invisible marks.
_GAP = r"[\s\p{Cc}\p{Cf}]"
REST = "other"


def _shown(text: Column) -> Column:
    """Gaps written so that they can be read: a space as _, others by their code."""
    codes = F.transform(F.split(text, ""), lambda c: F.when(c == " ", "_").when(c.rlike(_GAP), F.concat(F.lit("U+"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c))
    return F.array_join(codes, "")


def _edge(char: Column) -> Column:
    return F.when(char == "", "nothing").when(char.rlike(r"[\p{L}\p{N}]"), "letter or digit").otherwise(_shown(char))


def _different(found: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.array_distinct(found)), _shown), " ")


def form_levels(line: Column) -> dict[str, Column]:
    """The descriptions of a line, from the coarsest to the finest."""
    # Of a longer gap the first two characters tell enough.
    gaps = F.transform(F.regexp_extract_all(line, F.lit(f"({_GAP}+)"), 1), lambda g: F.substring(g, 1, 2))
    marks = F.regexp_extract_all(line, F.lit(rf"(?:^|(?<={_GAP}))([^\p{{L}}\p{{N}}\s\p{{Cc}}\p{{Cf}}])"), 1)
    return {
        "gaps": _different(gaps),
        "first": _edge(F.substring(line, 1, 1)),
        "last": _edge(F.substring(line, -1, 1)),
        "marks": _different(marks),
        "words": F.size(F.regexp_extract_all(line, F.lit(rf"([^\s\p{{Cc}}\p{{Cf}}]+)"), 1)).cast("string"),
    }


def with_kind(lines: DataFrame, line_col: str = "line", name: str = "kind", max_kinds: int = 50) -> DataFrame:
    """Add the kind of each line, a text that describes its form.

    Equal lines have equal kinds, and neither order nor partitioning matters.
    There are at most max_kinds; a NULL line counts as empty.

    Only counts by form are gathered: at most max_kinds rows a level reach the driver."""
    spark = lines.sparkSession
    path = free_name(lines, "path")
    levels = form_levels(F.coalesce(F.col(line_col), F.lit("")))
    described = lines.withColumn(path, F.struct(*[c.alias(n) for n, c in levels.items()]))
    forms = stored(described.groupBy(F.col(path).alias("path")).agg(F.count(F.lit(1)).alias("lines")), "line_forms")

    kinds = forms.select("path", "lines", F.lit("").alias("kind"))
    parents = 1
    for level in levels:
        value = F.concat_ws("; ", F.nullif("kind", F.lit("")), F.concat(F.lit(f"{level}: "), F.col(f"path.{level}")))
        branches = kinds.groupBy("kind", value.alias("branch")).agg(F.sum("lines").alias("lines"))
        # Each parent may need a kind for the rest of its lines.
        largest = branches.orderBy(F.desc("lines"), "branch").limit(max(max_kinds - parents, 0)).collect()
        opened = spark.createDataFrame([(r["branch"],) for r in largest], "opened string")
        rest = F.concat_ws("; ", F.nullif("kind", F.lit("")), F.lit(f"{level}: {REST}"))
        kinds = kinds.withColumn("branch", value).join(F.broadcast(opened), F.col("branch") == F.col("opened"), "left").select(
            "path", "lines", F.coalesce("opened", rest).alias("kind")
        )
        parents = kinds.select("kind").distinct().count()
    found = kinds.select(F.col("path").alias("_form"), F.col("kind").alias("_kind"))
    return described.join(found, F.col(path) == F.col("_form")).select(*columns_of(lines), F.col("_kind").alias(name))


def kind_report(sorted_lines: DataFrame, line_col: str = "line", name: str = "kind") -> DataFrame:
    """Each kind with its number of lines and one example, the first in text order."""
    return sorted_lines.groupBy(name).agg(F.count(F.lit(1)).alias("lines"), F.min(line_col).alias("example")).orderBy(F.desc("lines"), name)
