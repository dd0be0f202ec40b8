"""Visitor jobs: daily activity, first sightings, cohorts, sessions, page
moves, page importance, campaign attribution, id stitching and hourly
anomalies.

A visitor is the WT.vtid value of a request; requests without one are left
out.  Request order within a visitor is (ts, delivery_id, line_no); rows that
are stored twice share all three and are interchangeable.

Sessions are cut from windows over (visitor, hour) buckets, stitched across
bucket edges by a small per-bucket summary, so a visitor with a large share
of all requests is still sorted by many tasks.  Iterative jobs (page
importance, id stitching) cut their lineage every step with a reliable
checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import week_start
from ..operators.components import connected_components
from ..runtime import cut_lineage
from ..sources.tables import as_tables
from .requests import REQUESTS_SQL, nonempty, report_requests, timed, visited

SESSION_GAP_S = 1800
# Width of the time buckets a visitor's requests are sorted in.
SESSION_BUCKET_S = 3600


def visitor_requests(spark: SparkSession, source) -> DataFrame:
    """Timed requests carrying a visitor id."""
    return visited(timed(report_requests(as_tables(spark, source))))


def visitor_daily_summary(spark: SparkSession, source) -> DataFrame:
    """Per (visitor, day): requests, pages, sites, first and last time."""
    req = visitor_requests(spark, source)
    return req.groupBy("visitor", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("page")).alias("pages"),
        F.count_distinct("dcsId").alias("sites"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
    )


def visitors_per_day(spark: SparkSession, source) -> DataFrame:
    """Per day: distinct visitors, their requests, and visitors whose first
    request of the whole input falls on that day."""
    req = visitor_requests(spark, source)
    per_visitor = req.groupBy("visitor", "day").agg(F.count(F.lit(1)).alias("n")).select(
        "day", "n", F.min("day").over(Window.partitionBy("visitor")).alias("first_day")
    )
    return per_visitor.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("n").alias("requests"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"),
    )


def visitor_retention(spark: SparkSession, source) -> DataFrame:
    """Weekly cohorts (Monday of a visitor's first request) and how many of
    each cohort are active in every week from then to the last week."""
    req = visitor_requests(spark, source)
    weeks = req.select("visitor", week_start(F.col("day")).alias("week")).distinct()
    active = weeks.select(
        "week", F.min("week").over(Window.partitionBy("visitor")).alias("cohort_week")
    ).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort from here on, with a map of its active weeks.
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("by_week"), F.max("week").alias("last")
    ).withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    return cohorts.select(
        "cohort_week", "by_week", F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    ).select(
        "cohort_week", "week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        # Every visitor is active in the week of the first request.
        F.try_element_at("by_week", F.col("cohort_week")).alias("cohort_size"),
        F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)).cast("long").alias("active"),
    )


def _order() -> list[Column]:
    return [F.col("ts"), F.col("delivery_id"), F.col("line_no")]


def with_sessions(
    req: DataFrame,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = SESSION_BUCKET_S,
    next_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Add session_start (bool) and session_no (1-based) per visitor: a new
    session begins at a visitor's first request and after any gap longer
    than gap_s seconds (equal times never split).  With next_cols, also
    next_<c> for each column and next_start, describing the visitor's next
    request (NULL after the last one).

    A visitor's timeline is cut into buckets of bucket_s seconds, so one
    busy visitor is sorted by many tasks, not one.  Within a bucket a window
    finds gaps; a per-bucket summary (first and last time, gaps inside,
    first row) is small, and a window over the summaries of each visitor
    decides whether a bucket's first request starts a session and how many
    sessions came before it."""
    gap = gap_s * 1_000_000
    # The join below would add this filter to one of its two branches only.
    rows = req.withColumn("_b", F.floor(F.unix_seconds("ts") / bucket_s)).where(F.col("_b").isNotNull())
    rows = rows.repartition("visitor", "_b")
    wb = Window.partitionBy("visitor", "_b").orderBy(*_order())
    running = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("ts").over(wb)
    local = rows.select(
        "*",
        prev.alias("_prev"),
        F.lead("ts").over(wb).alias("_next_ts"),
        *[F.lead(c).over(wb).alias(f"_next_{c}") for c in next_cols],
    ).withColumn("_inner", F.col("_prev").isNotNull() & (F.unix_micros("ts") - F.unix_micros("_prev") > gap))
    local = local.withColumn("_inner_run", F.sum(F.col("_inner").cast("int")).over(running))
    # The first row is kept whole, so both branches need the same columns and
    # Spark reads and shuffles the requests once for the two.
    summary = local.groupBy("visitor", "_b").agg(
        F.min_by(F.struct(*req.columns), F.struct(*_order())).alias("_row"),
        F.max("ts").alias("_last"),
        F.count(F.when(F.col("_inner"), 1)).alias("_inner_n"),
    ).select("*", F.col("_row.ts").alias("_first"), *[F.col(f"_row.{c}").alias(f"_first_{c}") for c in next_cols])
    wv = Window.partitionBy("visitor").orderBy("_b")
    prev_last = F.lag("_last").over(wv)
    summary = summary.select(
        "*",
        (prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap)).alias("_first_start"),
    )
    before = wv.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "visitor", "_b", "_first_start",
        F.coalesce(
            F.sum(F.col("_inner_n") + F.col("_first_start").cast("long")).over(before), F.lit(0)
        ).alias("_offset"),
        F.lead("_first_start").over(wv).alias("_nb_start"),
        *[F.lead(f"_first_{c}").over(wv).alias(f"_nb_{c}") for c in next_cols],
    )
    j = local.join(summary, ["visitor", "_b"])
    start = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(F.col("_inner"))
    session_no = F.col("_offset") + F.col("_first_start").cast("int") + F.col("_inner_run")
    extra = []
    if next_cols:
        in_bucket = F.col("_next_ts").isNotNull()
        extra = [
            F.when(in_bucket, F.unix_micros("_next_ts") - F.unix_micros("ts") > gap)
            .otherwise(F.col("_nb_start"))
            .alias("next_start"),
            *[
                F.when(in_bucket, F.col(f"_next_{c}")).otherwise(F.col(f"_nb_{c}")).alias(f"next_{c}")
                for c in next_cols
            ],
        ]
    return j.select(
        *[F.col(c) for c in req.columns],
        start.alias("session_start"),
        session_no.cast("int").alias("session_no"),
        *extra,
    )


def sessionize_visitors(spark: SparkSession, source, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per visitor session: times, requests and distinct pages."""
    req = visitor_requests(spark, source).select("visitor", "ts", "delivery_id", "line_no", "page")
    s = with_sessions(req, gap_s)
    return s.groupBy("visitor", "session_no").agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(nonempty("page")).alias("pages"),
    )


def session_entry_exit(spark: SparkSession, source, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Entry and exit page (current_page) of each session, and bounce."""
    req = visitor_requests(spark, source).select("visitor", "ts", "delivery_id", "line_no", "page")
    s = with_sessions(req, gap_s)
    key = F.struct(*_order())
    return s.groupBy("visitor", "session_no").agg(
        F.min_by("page", key).alias("entry_page"),
        F.max_by("page", key).alias("exit_page"),
        (F.count(F.lit(1)) == 1).alias("bounce"),
    )


def page_moves(spark: SparkSession, source, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """(dcsId, from_page, to_page) of every move between consecutive requests
    of one session on the same site, both with a page."""
    req = visitor_requests(spark, source).select(
        "visitor", "ts", "delivery_id", "line_no", "page", "dcsId"
    )
    s = with_sessions(req, gap_s, next_cols=("page", "dcsId"))
    return s.where(
        (F.col("next_start") == F.lit(False))
        & (F.col("dcsId") == F.col("next_dcsId"))
        & (F.col("page") != "")
        & (F.col("next_page") != "")
    ).select("dcsId", F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))


def page_transitions(spark: SparkSession, source, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per (dcsId, from_page, to_page): number of moves."""
    return page_moves(spark, source, gap_s).groupBy("dcsId", "from_page", "to_page").agg(
        F.count(F.lit(1)).alias("moves")
    )


def page_rank(
    spark: SparkSession,
    source,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Stationary importance of each site's pages under its page moves.

    Random jumps and the score of pages without outgoing moves are both spread
    evenly over a site, so together they only scale its scores.  The steps
    therefore follow moves alone, y = 1 / n + damping * (moves into the page),
    and scores are divided by their site's sum once at the end.  Every
    check_every steps they are checkpointed; the job ends when the largest
    change since the last check is below tol."""
    edges = page_transitions(spark, source).select(
        "dcsId", F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("moves").cast("double").alias("w")
    )
    edges = cut_lineage(edges)
    out = edges.groupBy("dcsId", "src").agg(F.sum("w").alias("out_w"))
    probs = cut_lineage(
        edges.join(out, ["dcsId", "src"]).select("dcsId", "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
    )
    pages = edges.select("dcsId", F.explode(F.array("src", "dst")).alias("page")).distinct()
    sizes = pages.groupBy("dcsId").agg((F.lit(1.0) / F.count(F.lit(1))).alias("start"))
    nodes = cut_lineage(pages.join(sizes, "dcsId"))
    score = checked = nodes.select("dcsId", "page", F.col("start").alias("score"))
    for step in range(1, max_iter + 1):
        moved = (
            probs.join(score.withColumnRenamed("page", "src"), ["dcsId", "src"])
            .groupBy("dcsId", F.col("dst").alias("page"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("c"))
        )
        score = nodes.join(moved, ["dcsId", "page"], "left").select(
            "dcsId", "page", (F.col("start") + F.coalesce("c", F.lit(0.0))).alias("score")
        )
        if step % check_every and step != max_iter:
            continue
        score = cut_lineage(score)
        delta = (
            score.join(checked.withColumnRenamed("score", "old"), ["dcsId", "page"])
            .agg(F.max(F.abs(F.col("score") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        checked = score
        if delta is None or delta < tol:
            total = score.groupBy("dcsId").agg(F.sum("score").alias("total"))
            return score.join(total, "dcsId").select("dcsId", "page", (F.col("score") / F.col("total")).alias("score"))
    raise RuntimeError(f"scores still change by {delta} after {max_iter} steps")


def campaign_first_touch(spark: SparkSession, source) -> DataFrame:
    """Each visitor's first campaign (WT.mc_id), when, and how many of the
    visitor's requests fall at or after it."""
    req = visitor_requests(spark, source).select("visitor", "ts", "campaign", "hour")
    touch = F.when(F.col("campaign") != "", F.struct("ts", "campaign"))
    # First the first touch within each hour, so a busy visitor's requests are
    # spread over many tasks; then one small row per (visitor, hour).
    hours = (
        req.withColumn("touch", F.min(touch).over(Window.partitionBy("visitor", "hour")))
        .groupBy("visitor", "hour")
        .agg(
            F.min("touch").alias("touch"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("ts") >= F.col("touch.ts")).alias("n_after"),
        )
        .withColumn("first", F.min("touch").over(Window.partitionBy("visitor")))
        .where(F.col("touch.ts").eqNullSafe(F.col("first.ts")) | (F.col("hour") > F.col("first.ts")))
    )
    after = F.when(F.col("hour") > F.col("first.ts"), F.col("n")).otherwise(F.col("n_after"))
    return hours.where(F.col("first").isNotNull()).groupBy("visitor").agg(
        F.min("first").alias("first"), F.sum(after).alias("requests_after")
    ).select("visitor", "first.campaign", F.col("first.ts").alias("first_touch"), "requests_after")


def traffic_anomalies(spark: SparkSession, source, z: float = 3.0) -> DataFrame:
    """Hours whose request count is above mean + z * std of the site's
    hourly counts, hours without requests counting as zero."""
    req = timed(report_requests(as_tables(spark, source)))
    hourly = req.groupBy("dcsId", "hour").agg(F.count(F.lit(1)).alias("requests"))
    span = hourly.groupBy("dcsId").agg(
        ((F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))) / 3600 + 1).alias("n_hours"),
        F.sum("requests").alias("total"),
        F.count(F.lit(1)).alias("busy_hours"),
    ).select("dcsId", "n_hours", "busy_hours", (F.col("total") / F.col("n_hours")).alias("mean"))
    joined = hourly.join(span, "dcsId")
    # Two passes for a stable variance: squared deviations of busy hours,
    # plus mean^2 for each empty hour.
    var = joined.groupBy("dcsId", "n_hours", "busy_hours", "mean").agg(
        F.sum((F.col("requests") - F.col("mean")) ** 2).alias("ss")
    ).select(
        "dcsId",
        F.sqrt(
            (F.col("ss") + (F.col("n_hours") - F.col("busy_hours")) * F.col("mean") ** 2) / F.col("n_hours")
        ).alias("std"),
    )
    scored = joined.join(var, "dcsId")
    return scored.where(F.col("requests") > F.col("mean") + F.lit(z) * F.col("std")).select(
        "dcsId", "hour", "requests", "mean", "std",
        F.try_divide(F.col("requests") - F.col("mean"), F.col("std")).alias("z"),
    )


_FPC_ID = r"WT_FPC=id=([^:;]*)"


def request_ids() -> Column:
    """The different ids of a request: WT.vtid, WT.co_f and the id in its WT_FPC cookie."""
    cookie_id = F.regexp_extract("csCookies", _FPC_ID, 1)
    return F.array_distinct(F.filter(F.array(F.col("visitor"), F.col("cookie_id_param"), cookie_id), lambda x: x != ""))


def visitor_id_stitching(spark: SparkSession, source, seen: DataFrame | None = None) -> DataFrame:
    """Connected components of ids seen together in one request, over chains
    of any length.

    Each request links its request_ids to their smallest one.  A caller that
    has stored them already gives them as seen, with a column `ids`."""
    if seen is None:
        seen = report_requests(as_tables(spark, source)).select(request_ids().alias("ids"))
    sets = seen.select("ids").where(F.size("ids") > 0)
    star = cut_lineage(sets.select(F.explode("ids").alias("id"), F.array_min("ids").alias("m")).distinct())
    joined = connected_components(star).withColumnRenamed("node", "id")
    label = star.select("id").distinct().join(joined, "id", "left").select(
        "id", F.coalesce("component", "id").alias("person_id")
    )
    sizes = label.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return label.join(sizes, "person_id").select("id", "person_id", "group_size")


# DuckDB statements of what the visitor jobs return.

_VREQ = REQUESTS_SQL + """,
vreq AS (SELECT * FROM treq WHERE visitor <> ''),
sreq AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
      OVER (PARTITION BY visitor ORDER BY ts, delivery_id, line_no ROWS UNBOUNDED PRECEDING) AS session_no,
    prev IS NULL OR epoch(ts) - epoch(prev) > 1800 AS session_start
  FROM (SELECT *, lag(ts) OVER (PARTITION BY visitor ORDER BY ts, delivery_id, line_no) AS prev FROM vreq)
)
"""

VISITOR_DAILY_SUMMARY_SQL = _VREQ + """
SELECT visitor, day, count(*) AS requests, count(DISTINCT nullif(page, '')) AS pages,
  count(DISTINCT dcsId) AS sites, min(ts) AS first_time, max(ts) AS last_time
FROM vreq GROUP BY visitor, day
"""

VISITORS_PER_DAY_SQL = _VREQ + """,
firsts AS (SELECT visitor, min(day) AS day FROM vreq GROUP BY visitor)
SELECT day, count(DISTINCT visitor) AS visitors, count(*) AS requests,
  coalesce(any_value(nv), 0) AS new_visitors
FROM vreq LEFT JOIN (SELECT day, count(*) AS nv FROM firsts GROUP BY day) USING (day)
GROUP BY day
"""

VISITOR_RETENTION_SQL = _VREQ + """,
vw AS (SELECT DISTINCT visitor, CAST(date_trunc('week', day) AS DATE) AS week FROM vreq),
cohort AS (SELECT visitor, min(week) AS cohort_week FROM vw GROUP BY visitor),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM vw),
active AS (SELECT cohort_week, week, count(*) AS active FROM vw JOIN cohort USING (visitor) GROUP BY ALL)
SELECT s.cohort_week, w.week, CAST(datediff('day', s.cohort_week, w.week) / 7 AS INTEGER) AS weeks_since,
  s.cohort_size, coalesce(a.active, 0) AS active
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
LEFT JOIN active a ON a.cohort_week = s.cohort_week AND a.week = w.week
"""

SESSIONIZE_VISITORS_SQL = _VREQ + """
SELECT visitor, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_time, max(ts) AS end_time,
  count(*) AS requests, count(DISTINCT nullif(page, '')) AS pages
FROM sreq GROUP BY visitor, session_no
"""

SESSION_ENTRY_EXIT_SQL = _VREQ + """
SELECT visitor, CAST(session_no AS INTEGER) AS session_no,
  arg_min(page, (ts, delivery_id, line_no)) AS entry_page,
  arg_max(page, (ts, delivery_id, line_no)) AS exit_page,
  count(*) = 1 AS bounce
FROM sreq GROUP BY visitor, session_no
"""

PAGE_TRANSITIONS_SQL = _VREQ + """
SELECT dcsId, page AS from_page, to_page, count(*) AS moves FROM (
  SELECT dcsId, page,
    lead(page) OVER w AS to_page, lead(dcsId) OVER w AS to_site, lead(session_start) OVER w AS to_start
  FROM sreq WINDOW w AS (PARTITION BY visitor ORDER BY ts, delivery_id, line_no)
) WHERE NOT to_start AND dcsId = to_site AND page <> '' AND to_page <> ''
GROUP BY ALL
"""

CAMPAIGN_FIRST_TOUCH_SQL = _VREQ + """,
f AS (SELECT visitor, min((ts, campaign)) AS m FROM vreq WHERE campaign <> '' GROUP BY visitor)
SELECT f.visitor, f.m[2] AS campaign, f.m[1] AS first_touch, count(*) AS requests_after
FROM f JOIN vreq v ON v.visitor = f.visitor AND v.ts >= f.m[1]
GROUP BY f.visitor, f.m
"""

TRAFFIC_ANOMALIES_SQL = REQUESTS_SQL + """,
h AS (SELECT dcsId, hour, count(*) AS requests FROM treq GROUP BY dcsId, hour),
span AS (SELECT dcsId, (epoch(max(hour)) - epoch(min(hour))) / 3600 + 1 AS n_hours,
                sum(requests) AS total, count(*) AS busy FROM h GROUP BY dcsId),
stats AS (
  SELECT dcsId, total / n_hours AS mean,
    sqrt((sum((requests - total / n_hours) ^ 2) + (n_hours - busy) * (total / n_hours) ^ 2) / n_hours) AS std
  FROM h JOIN span USING (dcsId) GROUP BY dcsId, total, n_hours, busy
)
SELECT dcsId, hour, requests, mean, std, (requests - mean) / std AS z
FROM h JOIN stats USING (dcsId) WHERE requests > mean + 3 * std
"""
