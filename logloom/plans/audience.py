"""How sites share their visitors, over any days, from small stored summaries.

A summary is a theta sketch of one site's visitors on one day, of bounded size
however many there are.  Summaries unite over days and intersect between
sites, so no question needs the log again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import week_start
from ..runtime import scratch_path
from .visitors import visitor_requests

# A sketch keeps 2**14 hashes at most: errors stay under 1% of both audiences together in two of three cases.
SKETCH_BITS = 14


def daily_audiences(spark: SparkSession, source) -> DataFrame:
    """site, day and a sketch of the visitors, a row for each site and day with visitors."""
    return visitor_requests(spark, source).groupBy(F.col("dcsId").alias("site"), "day").agg(
        F.theta_sketch_agg("visitor", SKETCH_BITS).alias("visitors")
    )


def shared_audiences(audiences: DataFrame, period: str) -> DataFrame:
    """Each ordered pair of different sites with visitors in a period: the
    estimated visitors of both, and of the first site only.

    audiences: rows of daily_audiences with a column that names the period,
    for instance the week; leave out days by leaving out their rows."""
    united = audiences.groupBy(period, "site").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    other = united.select(period, F.col("site").alias("other_site"), F.col("visitors").alias("other_visitors"))
    # Each pair is compared once, so both directions agree.
    pairs = united.join(other, period).where(F.col("site") < F.col("other_site"))
    size = F.theta_sketch_estimate
    counted = pairs.select(
        period, "site", "other_site", size(F.theta_intersection("visitors", "other_visitors")).cast("double").alias("both"),
        size(F.theta_difference("visitors", "other_visitors")).cast("double").alias("first"),
        size(F.theta_difference("other_visitors", "visitors")).cast("double").alias("second"),
    )
    directions = F.array(
        F.struct("site", "other_site", F.col("both").alias("both_estimate"), F.col("first").alias("only_site_estimate")),
        F.struct(F.col("other_site").alias("site"), F.col("site").alias("other_site"), F.col("both").alias("both_estimate"), F.col("second").alias("only_site_estimate")),
    )
    return counted.select(period, F.inline(directions))


def audience_overlap(spark: SparkSession, source) -> DataFrame:
    """Stores the daily summaries and compares all sites by week from them."""
    path = scratch_path(spark, "audiences")
    daily_audiences(spark, source).write.parquet(path)
    return shared_audiences(spark.read.parquet(path).withColumn("week", week_start(F.col("day"))), "week")
