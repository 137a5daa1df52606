"""Rebuilding and restoring the target tables from the archive.

Loading batches one after another leaves a row in its table unless a later
load of the same unit replaces it. What a load replaces depends on its feed:
all rows, those of its report type, or those of a day, a month or a range of
days. So each load claims some keys, and a row stays if no later load claims
its key: one aggregation and one join per table, however many batches there
are. Rolling back to a date loads the batches of that date once more, last.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import dimensions, ledgers, registry, statements, treasury
from ledgerlake.plans.feeds import (
    PRIORITY_FEEDS, REPLACE_DAY, REPLACE_MONTH, REPLACE_RANGE, REPLACE_WHERE, sheet_spec,
)
from ledgerlake.plans.store import table_path, write_overwrite
from ledgerlake.session import ensure_checkpoint_dir, staged
from ledgerlake.sources.archive import Inputs, by_feed, unit_of_path

log = logging.getLogger(__name__)

PARTNER_FEEDS = ("dim_partner_khach_hang", "dim_partner_nha_cung_cap")
PARTNER_TABLE = sheet_spec(PARTNER_FEEDS[0]).table

# The job that fills each table, by the first feed that loads it.
JOBS: dict[str, Callable[[Inputs], DataFrame]] = {
    "dim_account": dimensions.dim_account,
    "dim_account_number": dimensions.dim_account_number,
    "dim_bank": dimensions.dim_bank,
    "dim_warehouse": dimensions.dim_warehouse,
    "dim_product": dimensions.dim_product,
    "dim_report_item_b01": dimensions.dim_report_item,
    "fact_inventory_outward": ledgers.fact_inventory_outward,
    "fact_inventory_inward": ledgers.fact_inventory_inward,
    "fact_inventory_balance": ledgers.fact_inventory_balance,
    "fact_cashflow": ledgers.fact_cashflow,
    "fact_income_statement": statements.fact_income_statement,
    "fact_balance_sheet": statements.fact_balance_sheet,
    "fact_business_plan": statements.fact_business_plan,
    "fact_term_deposit": treasury.fact_term_deposit,
    "fact_accounts_receivable": ledgers.fact_accounts_receivable,
    "fact_accounts_payable": ledgers.fact_accounts_payable,
    "fact_credit_limit_summary": treasury.fact_credit_limit_summary,
    "fact_loan": treasury.fact_loan,
    "fact_collateral": treasury.fact_collateral,
}

# The date that decides what a load of a dated table replaces.
DATE_COLUMNS = {
    "fact_inventory_outward": "Posting_Date", "fact_inventory_inward": "Posting_Date",
    "fact_cashflow": "Posting_Date", "fact_accounts_receivable": "Posting_Date",
    "fact_accounts_payable": "Posting_Date", "fact_inventory_balance": "Snapshot_Date",
    "fact_income_statement": "Month", "fact_balance_sheet": "Reporting_Date",
}


def load_order(inputs: Inputs, as_of: dt.date | None = None) -> DataFrame:
    """``_batch_id, unit_code, turn`` of every load: all loaded batches by
    creation, and with ``as_of`` those current on that date once more."""
    loads = inputs.batches.filter(F.col("status") == "loaded").select(
        "batch_id", "created_at", F.lit(0).alias("again"), "minio_path")
    if as_of is not None:
        current = registry.batch_as_of(inputs, as_of).select("batch_id")
        loads = loads.unionByName(inputs.batches.join(current, "batch_id", "left_semi").select(
            "batch_id", "created_at", F.lit(1).alias("again"), "minio_path"))
    return loads.groupBy(F.col("batch_id").alias("_batch_id")).agg(
        F.first(unit_of_path("minio_path")).alias("unit_code"),
        F.max(F.struct("again", "created_at", "batch_id")).alias("turn"))


def claim_key(mode: str, date: str | None = None) -> Column:
    """What must be claimed for a row to be replaced: its day or month, its report
    type, or anything."""
    if date is None:
        return F.col("Report_Type") if mode == REPLACE_WHERE else F.lit("all")
    return F.trunc(date, "month") if mode == REPLACE_MONTH else F.col(date)


def date_bounds(rows: DataFrame, date: str) -> DataFrame:
    """The first and last date of every load that has any."""
    return rows.groupBy("_batch_id", "unit_code", "turn").agg(F.min(date).alias("_lo"), F.max(date).alias("_hi")).filter("_lo is not null")


def claimed_keys(rows: DataFrame, mode: str, date: str | None = None) -> DataFrame:
    """``unit_code, _key, _last``: all that the loads replace, with the turn of the
    last load that does."""
    if date is None:
        claims = rows.select("unit_code", "turn", claim_key(mode).alias("_key"))
    else:
        claimed = {REPLACE_RANGE: F.explode(F.sequence("_lo", "_hi")), REPLACE_DAY: F.col("_hi"),
                   REPLACE_MONTH: F.trunc("_hi", "month")}[mode]
        claims = date_bounds(rows, date).select("unit_code", "turn", claimed.alias("_key"))
    return claims.groupBy("unit_code", "_key").agg(F.max("turn").alias("_last"))


def remaining(rows: DataFrame, mode: str, date: str | None = None) -> DataFrame:
    """The rows left after all loads. ``rows`` has ``unit_code``, ``_batch_id``
    and ``turn`` beside the table's columns. A dated load without any date
    changes nothing; rows without a date stay.

    What each load has lost is written first. It is little, and once its size is
    known, Spark need not shuffle the rows to leave it out."""
    rows = rows.withColumn("_key", claim_key(mode, date))
    held = rows.select("_batch_id", "unit_code", "turn", "_key").distinct()
    lost = held.join(claimed_keys(rows, mode, date), ["unit_code", "_key"]).filter("_last > turn")
    if date is not None:
        undated = held.groupBy("_batch_id").agg(F.max("_key").alias("_key")).filter("_key is null")
        lost = lost.select("_batch_id", "_key").unionByName(undated)
    lost = staged(lost.select(F.col("_batch_id").alias("_lost_batch"), F.col("_key").alias("_lost_key")))
    same = (F.col("_batch_id") == F.col("_lost_batch")) & F.col("_key").eqNullSafe(F.col("_lost_key"))
    return rows.join(lost, same, "left_anti").drop("_key")


def loaded_rows(inputs: Inputs, feed: str, order: DataFrame, job: Callable[[Inputs], DataFrame] | None = None) -> DataFrame:
    """The table that ``feed`` fills as all loads of ``order`` leave it, by its
    job or by ``job``; with ``unit_code``."""
    rows = staged((job or JOBS[feed])(inputs).drop("unit_code").join(order, "_batch_id"))
    return remaining(rows, sheet_spec(feed).load_mode, DATE_COLUMNS.get(feed)).drop("turn")


def _partners(inputs: Inputs, as_of: dt.date | None) -> DataFrame:
    """The partner table from each unit's current lists, or those of a date; a
    side without one on that date keeps its latest."""
    if as_of is None:
        return dimensions.dim_partner(inputs)
    then = registry.batch_as_of(inputs, as_of).select("unit_code", "file_id", F.col("batch_id").alias("_then"))
    current = None
    for feed in PARTNER_FEEDS:
        side = dimensions.latest_loaded(inputs, feed).withColumn("file_id", F.lit(feed))
        side = side.join(then.filter(F.col("file_id") == feed), ["unit_code", "file_id"], "full")
        side = side.select(F.coalesce("_then", "batch_id").alias("batch_id"))
        current = side if current is None else current.unionByName(side)
    return dimensions.dim_partner(inputs, current)


def target_tables(inputs: Inputs, as_of: dt.date | None = None) -> Iterator[tuple[str, str | None, Callable[[], DataFrame]]]:
    """Every target table with its date column and a function that gives its rows
    after all loads. Tables that other jobs read come first. The archive is stored
    by feed once, so that each job reads only its own feed's rows."""
    ensure_checkpoint_dir(inputs.spark)
    inputs = by_feed(inputs)
    order = staged(load_order(inputs, as_of))
    for feed in sorted([PARTNER_FEEDS[0], *JOBS], key=lambda f: f not in PRIORITY_FEEDS):
        rows = partial(_partners, inputs, as_of) if feed == PARTNER_FEEDS[0] else partial(loaded_rows, inputs, feed, order)
        yield sheet_spec(feed).table, DATE_COLUMNS.get(feed), rows


def contents(stored: DataFrame, table: str, date: str | None) -> DataFrame:
    """What a table holds: ``target_table, unit_code, _batch_id, rows, first_date,
    last_date``."""
    day = F.col(date).cast("date") if date else F.lit(None).cast("date")
    return stored.groupBy(F.lit(table).alias("target_table"), "unit_code", "_batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def all_of(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rebuild_tables(inputs: Inputs, root: str) -> DataFrame:
    """Write every target table under ``root`` as loading all good batches in
    order leaves it, and return their ``contents``. A table whose job fails is
    logged and left out; the others are written."""
    summary = []
    for table, date, rows in target_tables(inputs):
        path = table_path(root, table)
        try:
            built = rows()
            write_overwrite(built, path)
            summary.append(contents(inputs.spark.read.schema(built.schema).parquet(path), table, date))
        except Exception:
            log.exception("%s could not be loaded", os.path.join(root, table))
    if not summary:
        raise RuntimeError("no table could be loaded")
    return all_of(summary)
