"""Second chance for rejected lines: faults with a known cause are repaired and
the lines go through the job again; the rest is kept apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import is_comment, split_fields
from ..runtime import scratch_path, stored
from ..schema import LOG_FIELDS
from ..sources.tables import LogTables, as_tables
from .deliveries import layout_lines
from .job import transform_logs


def _unquoted(line: Column) -> Column:
    """Each pair of '"' removed and the spaces between the two written as '+'."""
    parts = F.split(line, '"', -1)
    last = F.size(parts) - 1

    def part(text: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, text)
            .when(i < last, F.translate(text, " ", "+"))
            .otherwise(F.concat(F.lit('"'), text))
        )

    return F.array_join(F.transform(parts, part), "")


def repaired(line: Column, layout_fields: Column) -> Column:
    """The line without byte-order mark, trailing carriage return, quotes, tabs
    and surplus spaces, and with '-' for the site id that older files lack."""
    bare = F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"\r\z", "")
    spaced = F.trim(F.regexp_replace(F.translate(_unquoted(bare), "\t", " "), " +", " "))
    lacks_site = (F.size(split_fields(spaced)) == len(LOG_FIELDS) - 1) & (layout_fields == len(LOG_FIELDS) - 1)
    return F.when(lacks_site, F.concat(spaced, F.lit(" -"))).otherwise(spaced)


def repair_rejects(spark: SparkSession, source) -> DataFrame:
    """Every rejected line with its outcome, 'comment', 'repaired' or 'lost',
    and the repaired line (NULL for the other two)."""
    rejects = layout_lines(spark, source).where(F.size("_parts") != len(LOG_FIELDS))
    tried = rejects.select("delivery_id", "line_no", "line", repaired(F.col("line"), F.col("layout_fields")).alias("_r"))
    outcome = (
        F.when(is_comment(F.col("_r")), "comment")
        .when(F.size(split_fields(F.col("_r"))) == len(LOG_FIELDS), "repaired")
        .otherwise("lost")
    )
    return tried.withColumn("outcome", outcome).select(
        "delivery_id", "line_no", "line", "outcome",
        F.when(F.col("outcome") == "repaired", F.col("_r")).alias("repaired_line"),
    )


def replay_rejects(
    spark: SparkSession, source, output_path: str | None = None, lost_path: str | None = None
) -> DataFrame:
    """Repair the rejects, write the enriched rows of the repaired ones as CSV
    and the lost lines, unchanged, as Parquet; return each reject's outcome."""
    t = as_tables(spark, source)
    rejects = stored(repair_rejects(spark, t), "rejects")
    fixed = rejects.where(F.col("outcome") == "repaired").select("delivery_id", "line_no", F.col("repaired_line").alias("line"))
    again = LogTables.of(
        spark, access_lines=fixed, geo_ranges=t.geo_ranges, network_ranges=t.network_ranges, agent_rules=t.agent_rules
    )
    transform_logs(spark, again, output_path or scratch_path(spark, "replayed"))
    lost = rejects.where(F.col("outcome") == "lost").select("delivery_id", "line_no", "line")
    lost.write.mode("errorifexists").parquet(lost_path or scratch_path(spark, "lost"))
    return rejects.drop("line")
