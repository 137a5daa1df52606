"""Table jobs for the printed ledgers: account ledgers (cash flow), sales and
purchase ledgers, stock summaries, receivables and payables.

Each job takes :class:`~ledgerlake.sources.archive.Inputs` and returns the
flattened, typed table for every batch of its feed (optionally only batches
with some registry statuses). Rows keep ``unit_code`` only where asked, for
period replacement by unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cast import strip, zero_fill
from ledgerlake.functions.text import heading_value
from ledgerlake.operators.grid import SHEET_KEY, fill_down, row_id
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import feed_rows, finish, mapped_frame, read_feed
from ledgerlake.plans.titles import report_dates
from ledgerlake.sources.archive import Inputs

CASHFLOW_COLUMNS = (
    "sheet_index", "Posting_Date", "Voucher_Date", "Voucher_No", "Description",
    "Reciprocal_Account", "Partner_Code", "Debit_Amount", "Credit_Amount", "Debit_Balance",
    "Credit_Balance", "ID", "Account_No",
)


def _extra(keep_unit: bool) -> tuple[str, ...]:
    return ("unit_code",) if keep_unit else ()


def fact_cashflow(inputs: Inputs, statuses: Sequence[str] | None = None,
                  keep_unit: bool = False) -> DataFrame:
    """Account ledgers, every sheet: the account of the latest ``Tài khoản:``
    heading in the date column is carried down each sheet (before any
    filtering); only rows with a real voucher number are kept and numbered
    per sheet. Amounts are not zero-filled."""
    spec = sheet_spec("fact_cashflow")
    df = read_feed(inputs, "fact_cashflow", statuses=statuses)
    df = fill_down(df, heading_value(F.col("Posting_Date")), out="Account_No")
    v = F.col("Voucher_No")
    df = df.filter(v.isNotNull() & (strip(v) != "") & (F.lower(v) != "nan"))
    df = row_id(df, "ID")
    return finish(df, spec, CASHFLOW_COLUMNS + _extra(keep_unit))


def _voucher_lines(inputs: Inputs, file_id: str, columns: Sequence[str],
                   statuses, keep_unit: bool) -> DataFrame:
    spec = sheet_spec(file_id)
    df = read_feed(inputs, file_id, statuses=statuses)
    df = df.filter(F.col("Voucher_No").isNotNull() & F.col("Product_Code").isNotNull())
    df = row_id(df, "ID")
    return finish(df, spec, tuple(columns) + _extra(keep_unit))


OUTWARD_COLUMNS = (
    "Posting_Date", "Voucher_No", "Invoice_No", "Invoice_Date", "Warehouse_Code",
    "Product_Code", "Partner_Code", "Currency", "Exchange_Rate", "Outward_Quantity",
    "Outward_Value", "ID",
)
INWARD_COLUMNS = (
    "Posting_Date", "Voucher_No", "Invoice_No", "Invoice_Date", "Warehouse_Code",
    "Product_Code", "Partner_Code", "Currency", "Exchange_Rate", "Inward_Quantity",
    "Inward_Value", "ID",
)


def fact_inventory_outward(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Sales ledger lines that have a voucher and a product, numbered per sheet."""
    return _voucher_lines(inputs, "fact_inventory_outward", OUTWARD_COLUMNS, statuses, keep_unit)


def fact_inventory_inward(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Purchase ledger lines that have a voucher and a product, numbered per sheet."""
    return _voucher_lines(inputs, "fact_inventory_inward", INWARD_COLUMNS, statuses, keep_unit)


AMOUNTS = ("Debit_Amount", "Credit_Amount", "Ending_Debit_Balance", "Ending_Credit_Balance")
DEBT_COLUMNS = (
    "Posting_Date", "Voucher_No", "Invoice_No", "Invoice_Date", "Description", "Partner_Code",
    "Reciprocal_Account", *AMOUNTS, "Currency", "Exchange_Rate", "ID",
)


def fact_accounts_receivable(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Receivable ledger: keep rows carrying any of posting date, voucher,
    invoice number or invoice date (as text, before casting, so label text in
    the date column stays with a null date); the four amounts are zero-filled."""
    spec = sheet_spec("fact_accounts_receivable")
    df = read_feed(inputs, "fact_accounts_receivable", statuses=statuses)
    df = df.dropna(how="all", subset=["Posting_Date", "Voucher_No", "Invoice_No", "Invoice_Date"])
    df = row_id(df, "ID")
    df = df.withColumns({c: zero_fill(F.col(c)) for c in AMOUNTS})
    return finish(df, spec, DEBT_COLUMNS + _extra(keep_unit), skip_cast=AMOUNTS)


def fact_accounts_payable(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Payable ledger: keep rows with both a supplier and a voucher; the four
    amounts are zero-filled."""
    spec = sheet_spec("fact_accounts_payable")
    df = read_feed(inputs, "fact_accounts_payable", statuses=statuses)
    df = df.filter(F.col("Partner_Code").isNotNull() & F.col("Voucher_No").isNotNull())
    df = row_id(df, "ID")
    df = df.withColumns({c: zero_fill(F.col(c)) for c in AMOUNTS})
    return finish(df, spec, DEBT_COLUMNS + _extra(keep_unit), skip_cast=AMOUNTS)


BALANCE_COLUMNS = ("Warehouse_Code", "Product_Code", "Ending_Quantity", "Ending_Value",
                   "Snapshot_Date", "ID")


def fact_inventory_balance(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Stock summary: closing quantity and value per warehouse and product
    (both codes stripped; rows missing either go), dated by the report title
    (``đến ngày …`` or ``tháng M năm yyyy`` in the first 10 rows), else by the
    batch's business date."""
    spec = sheet_spec("fact_inventory_balance")
    rows = feed_rows(inputs, "fact_inventory_balance", spec, statuses)
    df = mapped_frame(rows, spec)
    df = df.withColumns({"Warehouse_Code": strip("Warehouse_Code"),
                         "Product_Code": strip("Product_Code")})
    df = df.filter(F.col("Warehouse_Code").isNotNull() & (F.col("Warehouse_Code") != "")
                   & F.col("Product_Code").isNotNull() & (F.col("Product_Code") != ""))
    df = row_id(df, "ID")
    dates = report_dates(rows, "inventory")
    df = df.join(dates, list(SHEET_KEY), "left").withColumn(
        "Snapshot_Date", F.coalesce(F.col("report_date"), F.col("file_date")))
    return finish(df, spec, BALANCE_COLUMNS + _extra(keep_unit))


__all__ = [
    "fact_cashflow", "fact_inventory_outward", "fact_inventory_inward",
    "fact_accounts_receivable", "fact_accounts_payable", "fact_inventory_balance",
    "CASHFLOW_COLUMNS",
]
