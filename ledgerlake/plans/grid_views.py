"""Grid-level views over the decoded archive: sheet selection, headers,
null tokens, blank rows, previews, fill-down and the intermediate steps of
the table jobs exposed on their own (mapping, title dates, dictionary
lookups, dedup, outline levels and parents)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cast import strip
from ledgerlake.functions.text import TOTAL_WORDS, contains_any, normalize_name
from ledgerlake.operators import grid as G
from ledgerlake.plans import dimensions, treasury
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import feed_rows, mapped_frame
from ledgerlake.plans.titles import sheet_report_dates
from ledgerlake.sources.archive import Inputs

GRID_COLUMNS = ("path", "batch_id", "sheet_index", "sheet_name", "row_no", "cells")

# Default heading pattern for fill-down: ``Tài khoản: <code>`` at the start.
ACCOUNT_HEADING = r"(?iU)^\s*tài khoản:\s*(\w+)"


def select_sheet(inputs: Inputs, name: str | None = None, index: int = 0) -> DataFrame:
    return G.select_sheet(inputs.sheet_rows, name, index).select(*GRID_COLUMNS)


def promote_header(inputs: Inputs, header_row: int = 8) -> DataFrame:
    return G.promote_header(inputs.sheet_rows, header_row).select(
        "batch_id", "sheet_index", "row_no", "header", "cells")


def flatten_header(inputs: Inputs, header_row: int = 8) -> DataFrame:
    return G.flatten_header(inputs.sheet_rows, header_row)


def null_tokens(inputs: Inputs) -> DataFrame:
    return G.null_tokens(inputs.sheet_rows).select(*GRID_COLUMNS)


def drop_blank_rows(inputs: Inputs, positions=None) -> DataFrame:
    return G.drop_blank_rows(inputs.sheet_rows, positions).select("batch_id", "sheet_index", "row_no")


def preview_rows(inputs: Inputs, n: int = 10) -> DataFrame:
    return G.preview_rows(inputs.sheet_rows, n).select(*GRID_COLUMNS)


def fill_down(inputs: Inputs, position: int = 0, pattern: str = ACCOUNT_HEADING,
              reset: str | None = None) -> DataFrame:
    """Carry the capture of the latest heading row (cell ``position``
    matching ``pattern``) down every sheet."""
    cell = F.get(F.col("cells"), position)
    got = F.regexp_extract(cell, pattern, 1)
    value = F.when(cell.rlike(pattern) & (got != ""), F.upper(got))
    reset_col = cell.rlike(reset) if reset else None
    out = G.fill_down(inputs.sheet_rows, value, "carried", reset=reset_col)
    return out.select("batch_id", "sheet_index", "row_no", "carried")


def map_fields(inputs: Inputs, file_id: str = "fact_cashflow") -> DataFrame:
    """Mapped text columns of a feed's data rows."""
    spec = sheet_spec(file_id)
    df = mapped_frame(feed_rows(inputs, file_id, spec), spec)
    return df.select("batch_id", "sheet_index", "row_no", *[f.column for f in spec.fields])


def report_date(inputs: Inputs) -> DataFrame:
    """Title date of the first sheet of every stock summary, income statement
    and balance sheet batch (null when the title gives none)."""
    parts = []
    for file_id, profile in (("fact_inventory_balance", "inventory"),
                             ("fact_income_statement", "income"),
                             ("fact_balance_sheet", "balance")):
        rows = feed_rows(inputs, file_id, sheet_spec(file_id))
        parts.append(sheet_report_dates(rows, profile).select(
            "batch_id", "sheet_index", "profile", "report_date"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def last_per_key(inputs: Inputs) -> DataFrame:
    """Last bank-list row per normalised bank name (empty keys kept here)."""
    banks = dimensions.dim_bank(inputs, extra=("row_no", "batch_id"))
    banks = banks.filter(F.col("Bank_Code").isNotNull())
    return dimensions.last_per_key(banks, normalize_name(F.col("Bank_Name"))).select(
        "batch_id", "name_key", "Bank_Code", "row_no")


def dedup_prefer(inputs: Inputs) -> DataFrame:
    df = dimensions.product_rows(inputs)
    df = dimensions.dedup_prefer(df, [*G.SHEET_KEY, "Product_Code"],
                                 F.col("Unit_of_Measure").isNotNull())
    return df.select("batch_id", "sheet_index", F.col("Product_Code").alias("code"), "row_no",
                     F.col("Unit_of_Measure").alias("unit"))


def preferred_lookup(inputs: Inputs) -> DataFrame:
    """Each bank row of the credit tracker with its preferred summary entry."""
    cut = treasury.cut_rows(inputs)
    bank = strip(G.null_token(F.get(F.col("cells"), 1)))
    banks = cut.withColumn("Bank_Code", bank).filter(
        F.col("Bank_Code").isNotNull() & (F.col("Bank_Code") != "")
        & (F.lower(F.col("Bank_Code")) != "nan") & ~contains_any(F.col("Bank_Code"), TOTAL_WORDS))
    out = treasury.preferred_lookup(inputs, main=banks)
    return out.select("batch_id", "row_no", F.col("Bank_Code").alias("bank"), "credit_limit",
                      "limit_type", "rate")


def normalized_lookup(inputs: Inputs) -> DataFrame:
    df = dimensions.dim_account_number(inputs, keep_row=True)
    return df.select(F.col("_batch_id").alias("batch_id"), "row_no", "Bank_Code")


def outline_level(inputs: Inputs) -> DataFrame:
    parts = [dimensions.report_item_candidates(inputs, f).select("label", "code")
             for f in ("dim_report_item_b01", "dim_report_item_b02")]
    pairs = parts[0].unionByName(parts[1]).distinct()
    is_item, level = dimensions.outline_level(F.col("label"), F.col("code"))
    return pairs.select("label", "code", is_item.alias("is_item"), level.alias("level"))


def build_hierarchy(inputs: Inputs) -> DataFrame:
    items = dimensions.dim_report_item(inputs, keep_level=True)
    return items.select("_batch_id", "Sort_Index", "Item_ID", "level",
                        F.col("Parent_ID").alias("parent_id"))
