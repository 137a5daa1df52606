"""The row filters that table jobs share, each as a job of its own: which data
rows have their keys, are no totals, or are numbered."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cast import is_number, strip
from ledgerlake.functions.text import PRODUCT_TOTAL_WORDS, TOTAL_WORDS, contains_any
from ledgerlake.operators.grid import cut_at_marker, null_token
from ledgerlake.plans.feeds import CREDIT_SIDE_SHEET, Field, sheet_spec
from ledgerlake.plans.reading import feed_rows, mapped_frame, read_feed
from ledgerlake.plans.treasury import READER_NULLS, SUMMARY_TOTAL
from ledgerlake.sources.archive import Inputs

ROW_KEY = ("batch_id", "sheet_index", "row_no")

KEYS = {
    "fact_inventory_outward": ("Voucher_No", "Product_Code"),
    "fact_inventory_inward": ("Voucher_No", "Product_Code"),
    "fact_accounts_payable": ("Partner_Code", "Voucher_No"),
    "fact_inventory_balance": ("Warehouse_Code", "Product_Code"),
    "fact_cashflow": ("Voucher_No",),
    "fact_income_statement": ("Indicator_Code",),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def require_keys(inputs: Inputs) -> DataFrame:
    """Data rows whose keys are all filled; ``strict`` where none of them is
    white space or the text ``nan`` either."""
    parts = []
    for feed, keys in KEYS.items():
        columns = [F.col(k) for k in keys]
        strict = _all([(strip(c) != "") & (F.lower(c) != "nan") for c in columns])
        parts.append(read_feed(inputs, feed).filter(_all([c.isNotNull() for c in columns])).select(
            F.lit(feed).alias("file_id"), *ROW_KEY, strict.alias("strict")))
    return _union(parts)


def drop_total_rows(inputs: Inputs) -> DataFrame:
    """Loan, credit and product rows whose key (``name``) holds no total word.
    Rows without a key stay; credit rows end at the first total ordinal."""
    credit = read_feed(inputs, "fact_credit_limit_summary", keep_cells=True)
    credit = cut_at_marker(credit, F.lower(strip(F.get("cells", F.lit(0)))).isin(*SUMMARY_TOTAL))
    return _union([
        rows.filter(~F.coalesce(contains_any(F.col(key), words), F.lit(False))).select(
            F.lit(feed).alias("file_id"), *ROW_KEY, F.col(key).alias("name"))
        for feed, rows, key, words in (
            ("fact_loan", read_feed(inputs, "fact_loan"), "Contract_No", TOTAL_WORDS),
            ("fact_credit_limit_summary", credit, "Bank_Code", TOTAL_WORDS),
            ("dim_product", read_feed(inputs, "dim_product"), "Product_Code", PRODUCT_TOTAL_WORDS))])


def keep_numbered_rows(inputs: Inputs) -> DataFrame:
    """Deposit, collateral and credit rows whose ordinal is a number, which
    leaves out group headings and subtotals. Collateral and credit rows without
    an ordinal stay."""
    def mapped(feed: str, header: str, required: bool) -> DataFrame:
        spec = replace(sheet_spec(feed), fields=(Field(header, "ordinal", "text"),))
        return mapped_frame(feed_rows(inputs, feed, spec), spec, require_all=required)

    credit = feed_rows(inputs, "fact_credit_limit_summary").filter(F.col("sheet_name") == CREDIT_SIDE_SHEET)
    credit = credit.withColumn("ordinal", null_token(F.get("cells", F.lit(1)), READER_NULLS))
    number = is_number(F.col("ordinal"))
    return _union([
        rows.filter(kept).select(F.lit(feed).alias("file_id"), *ROW_KEY, "ordinal")
        for feed, rows, kept in (
            ("fact_term_deposit", mapped("fact_term_deposit", "STT", True), number),
            ("fact_collateral", mapped("fact_collateral", "Stt", False), number | F.col("ordinal").isNull()),
            ("fact_credit_limit_summary", credit, number | F.col("ordinal").isNull()))])
