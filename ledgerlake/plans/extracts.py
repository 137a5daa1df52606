"""Extracting what each unit has posted since its last extract.

A bookmark says up to which day a source of a unit was extracted. An extract writes
the unit's new rows first and moves its bookmark last, so a failed one is simply
taken again. Moved bookmarks are appended; the last one of a key counts.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import registry
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.rebuild import DATE_COLUMNS, JOBS, date_bounds, load_order, target_tables
from ledgerlake.plans.store import table_exists, table_path
from ledgerlake.session import staged
from ledgerlake.sources.archive import FrameInputs, Inputs, StagedInputs, by_feed

log = logging.getLogger(__name__)

# The tables that hold what comes from each source, by the feed that fills them.
SOURCES = {
    "so_sach_ke_toan": ("fact_inventory_outward", "fact_inventory_inward", "fact_inventory_balance", "fact_cashflow",
                        "fact_accounts_receivable", "fact_accounts_payable"),
    "bao_cao_tai_chinh": ("fact_income_statement", "fact_balance_sheet"),
    "danh_muc": ("dim_partner_khach_hang", "dim_account", "dim_account_number", "dim_bank", "dim_warehouse", "dim_product"),
}
BOOKMARKS = "extract_bookmarks.parquet"


class DueInputs(Inputs):
    """The inputs without those batches of dated tables that have nothing to do with
    the days to be extracted: they neither hold rows of these days nor replace any.
    ``windows`` has ``source, unit_code, start_date, end_date``."""

    def __init__(self, inputs: Inputs, windows: DataFrame):
        super().__init__(inputs.spark, inputs.data_dir)
        self._inputs = inputs
        self._windows = windows

    def table(self, name: str) -> DataFrame:
        return getattr(self._inputs, name)

    def _due(self, inputs: Inputs, order: DataFrame, feed: str, source: str) -> DataFrame:
        """The batches of a feed whose months touch those of their unit's window."""
        date = DATE_COLUMNS[feed]
        rows = JOBS[feed](inputs).select("_batch_id", date).join(order, "_batch_id")
        windows = self._windows.filter(F.col("source") == source).select("unit_code", "start_date", "end_date")
        touches = (F.trunc("_lo", "month") <= F.col("end_date")) & (F.last_day("_hi") >= F.trunc("start_date", "month"))
        return date_bounds(rows, date).join(windows, "unit_code").filter(touches).select(F.col("_batch_id").alias("batch_id")).distinct()

    def by_feed(self) -> StagedInputs:
        whole = by_feed(self._inputs)
        order, batches = staged(load_order(whole)), whole.batches
        for source, feeds in SOURCES.items():
            for feed in filter(DATE_COLUMNS.get, feeds):
                try:
                    due = self._due(whole, order, feed, source).checkpoint()
                except Exception:  # its table fails too, or is built from all batches
                    log.exception("the dates of %s could not be read", feed)
                    continue
                own = F.col("file_id") == feed
                batches = batches.filter(~own).unionByName(batches.filter(own).join(due, "batch_id", "left_semi"))
        return whole.with_batches(batches.checkpoint())


def stored_bookmarks(inputs: Inputs, root: str) -> DataFrame:
    """The bookmarks of ``inputs`` as the extracts under ``root`` have moved them."""
    first = inputs.extract_bookmarks.withColumn("moved", F.lit(0))
    path = os.path.join(root, BOOKMARKS)
    if not table_exists(inputs.spark, path):
        return first.drop("moved")
    every = first.unionByName(inputs.spark.read.parquet(path).withColumn("moved", F.lit(1)))
    columns = [c for c in first.columns if c not in ("bookmark_key", "moved")]
    last = every.groupBy("bookmark_key").agg(F.max_by(F.struct(*columns), F.struct("moved", "updated_at", "bookmark_date")).alias("b"))
    return last.select("bookmark_key", "b.*")


def _write_extract(rows: DataFrame, windows: DataFrame, date: str | None, path: str) -> DataFrame:
    """Write the rows of each window's unit and dates, by bookmark and last day, and
    count them. Rows that a failed extract of the same days left are replaced."""
    found = rows.join(windows.select("unit_code", "bookmark_key", "start_date", "end_date"), "unit_code")
    if date is not None:
        found = found.filter(F.col(date).between(F.col("start_date"), F.col("end_date")))
    found = found.drop("start_date")
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bookmark_key", "end_date").parquet(path)
    stored = rows.sparkSession.read.schema(found.schema).parquet(path)
    return stored.join(windows.select("bookmark_key", "end_date"), ["bookmark_key", "end_date"], "left_semi").groupBy("bookmark_key").agg(F.count(F.lit(1)).alias("rows"))


def extract_new_rows(inputs: Inputs, root: str, today: dt.date, clock: dt.datetime) -> DataFrame:
    """Write what the tables have new for each bookmark to ``Extracts`` under
    ``root``, and move the bookmark to the next day. Returns the rows found for each
    bookmark and table, and where the bookmark stands then.

    Ledger and statement lines are new by their date; lines without one are never
    extracted. Master lists are taken whole. A bookmark that is already past
    ``today`` extracts nothing. If a table fails, the bookmarks of its source stay.
    """
    spark = inputs.spark
    tables = {sheet_spec(feed).table: source for source, feeds in SOURCES.items() for feed in feeds}
    bookmarks = stored_bookmarks(inputs, root)
    windows = registry.extract_window(FrameInputs(spark, extract_bookmarks=bookmarks), today).join(
        bookmarks.select("bookmark_key", "unit_code", "source", "bookmark_date"), "bookmark_key").filter(F.col("source").isin(*SOURCES)).checkpoint()
    ready = windows.filter("status = 'ok'")
    due = {r["source"] for r in ready.select("source").distinct().collect()}
    counts, failed = spark.createDataFrame([], "bookmark_key string, rows bigint, target_table string"), set()
    for table, date, rows in target_tables(DueInputs(inputs, ready)) if due else ():
        source = tables.get(table)
        if source not in due:
            continue
        try:
            found = _write_extract(rows(), ready.filter(F.col("source") == source), date, table_path(os.path.join(root, "Extracts"), table))
            counts = counts.unionByName(found.withColumn("target_table", F.lit(table)).checkpoint())
        except Exception:
            log.exception("%s could not be extracted", table)
            failed.add(source)
    done = ready.filter(~F.col("source").isin(*failed))
    moved = bookmarks.join(done.select("bookmark_key"), "bookmark_key", "left_semi")
    registry.advance_bookmarks(moved, windows, done, clock).checkpoint().write.mode("append").parquet(os.path.join(root, BOOKMARKS))
    every = spark.createDataFrame([(source, table) for table, source in tables.items()], "source string, target_table string")
    stays = (F.col("status") != "ok") | F.col("source").isin(*failed)
    return windows.join(every, "source").join(counts, ["bookmark_key", "target_table"], "left").select(
        "bookmark_key", "target_table", "start_date", "end_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(stays, F.col("bookmark_date")).otherwise(F.col("next_bookmark")).alias("next_bookmark"))
