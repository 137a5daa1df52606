"""Reports over loaded tables, and loading many ledger batches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.loads import assign_ids, replay_in_order
from ledgerlake.plans.ledgers import CASHFLOW_COLUMNS, fact_cashflow
from ledgerlake.sources.archive import Inputs, unit_of_path

LINEAGE = ("_batch_id", "_source_file")


def batch_order(inputs: Inputs, file_id: str, statuses=("loaded",)) -> DataFrame:
    """Load order of a feed's batches: ``_batch_id, unit_code, created_at,
    batch_id`` (the unit from the archive path)."""
    b = inputs.batches.filter(F.col("file_id") == file_id)
    if statuses is not None:
        b = b.filter(F.col("status").isin(*statuses))
    return b.select(F.col("batch_id").alias("_batch_id"),
                    unit_of_path("minio_path").alias("unit_code"),
                    "created_at", "batch_id")


def loaded_cashflow(inputs: Inputs) -> DataFrame:
    """``Fact_CashFlow`` as it stands after loading every ``loaded`` batch in
    registry order (created_at, then batch id) by range replacement, each
    replacement scoped to the batch's unit. Keeps ``unit_code``."""
    rows = fact_cashflow(inputs, statuses=("loaded",), keep_unit=True)
    return replay_in_order(rows, batch_order(inputs, "fact_cashflow"))


def replay_batches_in_order(inputs: Inputs) -> DataFrame:
    """The loaded ledger table, without the unit helper column."""
    return loaded_cashflow(inputs).select(*CASHFLOW_COLUMNS, *LINEAGE)


def stamp_loan_lineage(inputs: Inputs, clock) -> DataFrame:
    """Lineage of every loan-table row: batch, source file and load time."""
    from ledgerlake.plans.treasury import fact_loan
    return fact_loan(inputs).withColumn("_loaded_at", F.lit(clock).cast("timestamp_ntz")) \
        .select("_batch_id", "ID", "_source_file", "_loaded_at")


def surrogate_key(inputs: Inputs, stored_max: int = 0) -> DataFrame:
    """Table-wide ``_id`` of the loaded ledger lines in insert order (batch
    creation time, batch id, sheet, line id), continuing after
    ``stored_max``: gap-free, unique and increasing."""
    rows = fact_cashflow(inputs, statuses=("loaded",)).select("_batch_id", "sheet_index", "ID")
    order = batch_order(inputs, "fact_cashflow").select("_batch_id", "created_at")
    rows = rows.join(order, "_batch_id")
    ided = assign_ids(rows, stored_max, group=["_batch_id", "sheet_index"],
                      group_order=["created_at", "_batch_id", "sheet_index"], row_order=["ID"])
    return ided.select("_batch_id", "sheet_index", "ID", "_id")


def period_bounds(inputs: Inputs) -> DataFrame:
    """Date range of every dated batch over the outputs of the dated jobs."""
    from ledgerlake.plans import ledgers, statements
    from ledgerlake.operators.loads import period_bounds as bounds
    tables = [ledgers.fact_inventory_outward(inputs), ledgers.fact_inventory_inward(inputs),
              ledgers.fact_inventory_balance(inputs), fact_cashflow(inputs),
              statements.fact_income_statement(inputs), statements.fact_balance_sheet(inputs),
              ledgers.fact_accounts_receivable(inputs), ledgers.fact_accounts_payable(inputs)]
    parts = [bounds(t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_month_totals(inputs: Inputs) -> DataFrame:
    """Debits, credits and line counts per unit, account and month over the
    loaded account-ledger table. Rows without a posting date or account are
    left out; duplicates count.

    The aggregation is partial per task before the shuffle, so a hot account
    (one bank account can hold a large share of all lines) is combined
    map-side and sends one row per task and key.
    """
    t = loaded_cashflow(inputs).filter(
        F.col("Posting_Date").isNotNull() & F.col("Account_No").isNotNull())
    zero = F.lit(0).cast("decimal(38,2)")
    return t.groupBy("unit_code", "Account_No",
                     F.trunc("Posting_Date", "month").alias("month")).agg(
        F.coalesce(F.sum("Debit_Amount").cast("decimal(38,2)"), zero).alias("debit"),
        F.coalesce(F.sum("Credit_Amount").cast("decimal(38,2)"), zero).alias("credit"),
        F.count(F.lit(1)).alias("lines"),
    )
