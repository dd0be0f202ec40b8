"""Take the requests of visitors who ask for erasure out of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stored
from ..sources.tables import as_tables
from .requests import report_requests, requests, with_report_columns
from .visitors import request_ids, visitor_id_stitching


def erase_visitors(spark: SparkSession, source, listed: DataFrame, output_path: str, report_path: str | None = None) -> None:
    """Write the requests of the log without those of the listed visitors to a new folder.

    listed: a column `id` of visitor or cookie ids.  A visitor's requests go
    under every id that is linked to a listed one, over chains of any length.
    Requests without ids stay.  Comments and lines that don't parse are left
    out, as nobody can tell whose they are.

    output_path gets delivery_id, line_no and line as stored; report_path, if
    given, the number of erased requests by delivery, without any id."""
    t = as_tables(spark, source)
    # The links and the report both need the ids, which cost far more to find than to store.
    seen = stored(report_requests(t).select("delivery_id", request_ids().alias("ids")), "request_ids")
    people = stored(visitor_id_stitching(spark, t, seen).select("id", "person_id"), "people")
    asked = people.join(listed.select("id").distinct(), "id", "left_semi").select("person_id").distinct()
    erased_ids = stored(people.join(asked, "person_id", "left_semi").select(F.col("id").alias("erased_id")), "erased_ids")
    # All ids of a request are linked, so any one of them tells.
    one_id = lambda ids: F.get(ids, F.lit(0)).alias("one_id")
    lines = with_report_columns(requests(t, keep_line=True)).select("delivery_id", "line_no", "line", one_id(request_ids()))
    mine = F.col("one_id") == F.col("erased_id")
    lines.join(erased_ids, mine, "left_anti").select("delivery_id", "line_no", "line").write.parquet(output_path)
    if report_path:
        erased = seen.select("delivery_id", one_id(F.col("ids"))).join(erased_ids, mine, "left_semi").groupBy("delivery_id")
        erased.agg(F.count(F.lit(1)).alias("erased_requests")).write.parquet(report_path)
