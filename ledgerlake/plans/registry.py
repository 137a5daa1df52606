"""Batch registry, status history, load log and extract bookmarks.

A *batch* is one archived version of a feed. Batches of a unit and feed are
ranked by ``created_at`` then ``batch_id`` (descending), which breaks the
ties the registry has between feeds read from one workbook.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.archive import Inputs, unit_of_path

REGISTRY_COLUMNS = ("id", "file_id", "batch_id", "minio_path", "md5", "file_date", "status",
                    "created_at", "updated_at")


def with_unit(batches: DataFrame) -> DataFrame:
    return batches.withColumn("unit_code", unit_of_path("minio_path"))


def _newest_first() -> Window:
    return Window.partitionBy("unit_code", "file_id").orderBy(
        F.col("created_at").desc(), F.col("batch_id").desc())


def latest_batch(inputs: Inputs) -> DataFrame:
    """Newest batch of every unit and feed, whatever its status. A per-group
    top-1, which Spark plans as a group limit before the full window."""
    b = with_unit(inputs.batches)
    return b.withColumn("_rk", F.row_number().over(_newest_first())).filter("_rk = 1") \
        .select("unit_code", *REGISTRY_COLUMNS)


def batch_history(inputs: Inputs, n: int = 20) -> DataFrame:
    """The newest ``n`` batches of every unit and feed with their rank."""
    b = with_unit(inputs.batches)
    return b.withColumn("rank", F.row_number().over(_newest_first())).filter(F.col("rank") <= n) \
        .select("unit_code", "rank", *REGISTRY_COLUMNS)


def batch_as_of(inputs: Inputs, as_of: dt.date) -> DataFrame:
    """The batch of every unit and feed that was current on ``as_of``: the
    latest non-failed batch dated on or before it (file_date, then
    created_at, then batch id)."""
    b = with_unit(inputs.batches).filter(
        (F.col("file_date") <= F.lit(as_of)) & (F.col("status") != "failed"))
    pick = b.groupBy("unit_code", "file_id").agg(
        F.max_by(F.struct(*REGISTRY_COLUMNS), F.struct("file_date", "created_at", "batch_id"))
        .alias("_b"))
    return pick.select("unit_code", *[F.col(f"_b.{c}").alias(c) for c in REGISTRY_COLUMNS])


def batch_status(inputs: Inputs) -> DataFrame:
    """Current status of each batch from the append-only sheet status history:
    the latest row per (batch, sheet) (updated_at, then id) decides; a batch
    is ``failed`` if any sheet's latest status failed."""
    s = inputs.sheet_status
    latest = s.groupBy("batch_id", "sheet_name").agg(
        F.max_by(F.struct("status", "rows_loaded"), F.struct("updated_at", "id")).alias("_s"))
    return latest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_if(F.col("_s.status") == "failed").alias("failed_sheets"),
        F.coalesce(F.sum(F.when(F.col("_s.status") == "loaded", F.col("_s.rows_loaded"))),
                   F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).select("batch_id",
             F.when(F.col("failed_sheets") > 0, "failed").otherwise("loaded").alias("status"),
             "sheets", "failed_sheets", "rows_loaded")


def run_summary(inputs: Inputs) -> DataFrame:
    """Daily summary of sheet loads: successes, failures, distinct batches,
    rows loaded by successful loads, and the sorted feeds that failed."""
    log = inputs.load_log
    ok = F.col("status") == "success"
    err = F.col("status") == "error"
    return log.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count_if(ok).alias("loads_ok"),
        F.count_if(err).alias("loads_failed"),
        F.countDistinct("batch_id").alias("batches"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_loaded"))), F.lit(0)).cast("bigint")
        .alias("rows_loaded"),
        F.array_sort(F.collect_set(F.when(err, F.col("file_id")))).alias("failed_feeds"),
    )


def expire_batches(inputs: Inputs, keep_last: int = 12) -> DataFrame:
    """Batches beyond the newest ``keep_last`` of every unit and feed."""
    b = with_unit(inputs.batches)
    return b.withColumn("_rk", F.row_number().over(_newest_first())) \
        .filter(F.col("_rk") > keep_last) \
        .select("batch_id", "unit_code", "file_id", F.col("created_at").cast("timestamp_ntz"))


def extract_window(inputs: Inputs, today: dt.date, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Next export date range of every bookmark: the manual range when given,
    else from the bookmark (1 January of ``today``'s year when there is
    none) to ``today``; ``error`` when the start is after the end; the next
    bookmark is the day after the end, set only when ``ok``."""
    if (start is None) != (end is None):
        raise ValueError("a manual range needs both start and end")
    bm = inputs.extract_bookmarks
    if start is not None:
        s, e = F.lit(start), F.lit(end)
    else:
        s = F.coalesce(F.col("bookmark_date"), F.lit(dt.date(today.year, 1, 1)))
        e = F.lit(today)
    out = bm.select("bookmark_key", s.alias("start_date"), e.alias("end_date"))
    ok = F.col("start_date") <= F.col("end_date")
    return out.withColumns({
        "status": F.when(ok, "ok").otherwise("error"),
        "next_bookmark": F.when(ok, F.date_add("end_date", 1)),
    })


def advance_bookmarks(bookmarks: DataFrame, windows: DataFrame, succeeded: DataFrame,
                      clock: dt.datetime) -> DataFrame:
    """New bookmark table after a run: keys whose extract succeeded (listed in
    ``succeeded.bookmark_key``) move to their ``next_bookmark``; all others
    keep theirs."""
    moved = windows.filter(F.col("status") == "ok").join(succeeded.select("bookmark_key"),
                                                         "bookmark_key", "left_semi") \
        .select("bookmark_key", F.col("next_bookmark").alias("_next"))
    return bookmarks.join(moved, "bookmark_key", "left").select(
        "bookmark_key", "unit_code", "source",
        F.coalesce(F.col("_next"), F.col("bookmark_date")).alias("bookmark_date"),
        F.when(F.col("_next").isNotNull(), F.lit(clock).cast("timestamp_ntz"))
        .otherwise(F.col("updated_at")).alias("updated_at"))


# The same registry reports stated in SQL over the stored tables (views
# named like the tables), used to check the DataFrame jobs above.
LATEST_BATCH_SQL = """
SELECT unit_code, id, file_id, batch_id, minio_path, md5, file_date, status, created_at, updated_at
FROM (SELECT *, split_part(minio_path, '/', 2) AS unit_code,
             row_number() OVER (PARTITION BY split_part(minio_path, '/', 2), file_id
                                ORDER BY created_at DESC, batch_id DESC) AS rk
      FROM batches)
WHERE rk = 1
"""

BATCH_HISTORY_SQL = """
SELECT unit_code, rk AS rank, id, file_id, batch_id, minio_path, md5, file_date, status,
       created_at, updated_at
FROM (SELECT *, split_part(minio_path, '/', 2) AS unit_code,
             row_number() OVER (PARTITION BY split_part(minio_path, '/', 2), file_id
                                ORDER BY created_at DESC, batch_id DESC) AS rk
      FROM batches)
WHERE rk <= 20
"""

BATCH_STATUS_SQL = """
WITH latest AS (
  SELECT batch_id, status, rows_loaded
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, sheet_name
                                     ORDER BY updated_at DESC, id DESC) AS rk
        FROM sheet_status)
  WHERE rk = 1)
SELECT batch_id,
       CASE WHEN count(*) FILTER (WHERE status = 'failed') > 0 THEN 'failed' ELSE 'loaded' END
         AS status,
       count(*) AS sheets,
       count(*) FILTER (WHERE status = 'failed') AS failed_sheets,
       coalesce(sum(CASE WHEN status = 'loaded' THEN rows_loaded END), 0) AS rows_loaded
FROM latest
GROUP BY batch_id
"""

RUN_SUMMARY_SQL = """
SELECT CAST(started_at AS DATE) AS day,
       count(*) FILTER (WHERE status = 'success') AS loads_ok,
       count(*) FILTER (WHERE status = 'error') AS loads_failed,
       count(DISTINCT batch_id) AS batches,
       coalesce(sum(CASE WHEN status = 'success' THEN rows_loaded END), 0) AS rows_loaded,
       coalesce(list_sort(list_distinct(list(file_id) FILTER (WHERE status = 'error'))), [])
         AS failed_feeds
FROM load_log
GROUP BY CAST(started_at AS DATE)
"""

EXPIRE_BATCHES_SQL = """
SELECT batch_id, unit_code, file_id, created_at
FROM (SELECT *, split_part(minio_path, '/', 2) AS unit_code,
             row_number() OVER (PARTITION BY split_part(minio_path, '/', 2), file_id
                                ORDER BY created_at DESC, batch_id DESC) AS rk
      FROM batches)
WHERE rk > 12
"""

# ``{as_of}`` is an ISO date.
BATCH_AS_OF_SQL = """
SELECT unit_code, id, file_id, batch_id, minio_path, md5, file_date, status, created_at, updated_at
FROM (SELECT *, split_part(minio_path, '/', 2) AS unit_code,
             row_number() OVER (PARTITION BY split_part(minio_path, '/', 2), file_id
                                ORDER BY file_date DESC, created_at DESC, batch_id DESC) AS rk
      FROM batches
      WHERE file_date <= DATE '{as_of}' AND status <> 'failed')
WHERE rk = 1
"""
