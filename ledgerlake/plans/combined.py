"""Reports that bring several target tables together.

Each report takes a function that gives a feed's table as all loads leave it.
The lines of every table are summed by code before tables meet, so that none is
counted twice and a code with many lines is one row in the joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_code
from ledgerlake.plans import dimensions
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.rebuild import PARTNER_FEEDS, load_order, loaded_rows
from ledgerlake.plans.store import table_path, write_overwrite
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.archive import Inputs, by_feed

Tables = Callable[[str], DataFrame]

AMOUNT = "decimal(38,2)"
PARTNERS = PARTNER_FEEDS[0]

# Which dimension lists the codes of a column, and under which name.
REFERENCES = {
    "Warehouse_Code": ("dim_warehouse", "Warehouse_Code"),
    "Product_Code": ("dim_product", "Product_Code"),
    "Partner_Code": (PARTNERS, "Partner_Code"),
    "Account_No": ("dim_account", "Account_No"),
    "Reciprocal_Account": ("dim_account", "Account_No"),
}
REFERRING_FEEDS = (
    "fact_inventory_outward", "fact_inventory_inward", "fact_inventory_balance",
    "fact_cashflow", "fact_accounts_receivable", "fact_accounts_payable",
)


def loaded_tables(inputs: Inputs) -> Tables:
    """Each feed's table after loading all good batches in order. Products also
    tell where in their list they stand (``sheet_index``, ``row_no``)."""
    ensure_checkpoint_dir(inputs.spark)
    inputs = by_feed(inputs)
    order = load_order(inputs).checkpoint()

    def table(feed: str) -> DataFrame:
        if feed == PARTNERS:
            return dimensions.dim_partner(inputs)
        if feed == "dim_product":
            return loaded_rows(inputs, feed, order, lambda i: dimensions.dim_product(i, ("sheet_index", "row_no")))
        return loaded_rows(inputs, feed, order)

    return table


def _code(column: str) -> Column:
    """A code as it is matched: stripped and upper-cased, null when empty."""
    code = clean_code(F.col(column))
    return F.when(code != "", code)


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column).cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias(column)


def _together(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def plan_vs_actual(table: Tables) -> DataFrame:
    """Budget against actual for every statement line, unit and month. Plans
    write line codes without the zeros that statements put in front. A side
    without figures is null."""
    code = F.regexp_replace("Indicator_Code", "^(B0[12]-DN_)0+", "$1").alias("code")

    def side(feed: str, date: str, amount: str, into: str) -> DataFrame:
        lines = table(feed).filter(F.col("Indicator_Code").rlike("^B0[12]-DN_"))
        return lines.select("unit_code", code, F.trunc(date, "month").alias("month"), F.col(amount).alias(into))

    lines = _together([side("fact_business_plan", "Month", "Target_Amount", "plan"),
                       side("fact_income_statement", "Month", "Current_Period_Amount", "actual"),
                       side("fact_balance_sheet", "Reporting_Date", "Ending_Balance", "actual")])
    sums = lines.groupBy("unit_code", "code", "month").agg(
        F.sum("plan").cast(AMOUNT).alias("plan"), F.sum("actual").cast(AMOUNT).alias("actual"))
    return sums.withColumn("variance", (F.col("actual") - F.col("plan")).cast(AMOUNT))


def stock_month(table: Tables) -> DataFrame:
    """Purchases, sales and closing stock per unit, product category and month.
    The closing stock is that of the unit's last count in the month. Lines
    without a date are left out, those of unlisted products have no category."""
    keys = ["unit_code", "product", "month"]

    def lines(feed: str, date: str, amount: str, into: str) -> DataFrame:
        return table(feed).filter(F.col(date).isNotNull()).select(
            "unit_code", _code("Product_Code").alias("product"), F.trunc(date, "month").alias("month"),
            F.col(date).alias("day"), F.col(amount).alias(into))

    counts = lines("fact_inventory_balance", "Snapshot_Date", "Ending_Value", "closing")
    last = counts.groupBy("unit_code", "month").agg(F.max("day").alias("last"))
    counts = counts.join(last, ["unit_code", "month"]).withColumn("closing", F.when(F.col("day") == F.col("last"), F.col("closing"))).drop("last")
    moved = _together([lines("fact_inventory_inward", "Posting_Date", "Inward_Value", "bought"),
                       lines("fact_inventory_outward", "Posting_Date", "Outward_Value", "sold"), counts])
    by_product = moved.groupBy(*keys).agg(_total("bought"), F.sum("sold").alias("sold"), _total("closing"))
    categories = table("dim_product").groupBy("unit_code", _code("Product_Code").alias("product")).agg(
        F.min_by("Product_Category", F.struct("sheet_index", "row_no")).alias("category"))
    return by_product.join(categories, ["unit_code", "product"], "left").groupBy("unit_code", "category", "month").agg(
        _total("bought"), F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold"), _total("closing"))


def partner_position(table: Tables) -> DataFrame:
    """What each partner owes (receivable) and is owed (payable), and the
    difference. Lines without a partner form one row of each unit."""
    def lines(feed: str, plus: str, minus: str, into: str) -> DataFrame:
        return table(feed).select("unit_code", _code("Partner_Code").alias("partner"), (F.col(plus) - F.col(minus)).alias(into))

    sums = _together([lines("fact_accounts_receivable", "Debit_Amount", "Credit_Amount", "receivable"),
                      lines("fact_accounts_payable", "Credit_Amount", "Debit_Amount", "payable")]).groupBy("unit_code", "partner").agg(
        _total("receivable"), _total("payable"), F.count(F.lit(1)).alias("lines"))
    groups = table(PARTNERS).groupBy("unit_code", _code("Partner_Code").alias("partner")).agg(F.min("Partner_Group").alias("partner_group"))
    return sums.join(groups, ["unit_code", "partner"], "left").select(
        "unit_code", "partner", "partner_group", "receivable", "payable",
        (F.col("receivable") - F.col("payable")).cast(AMOUNT).alias("net"), "lines")


def bank_exposure(table: Tables) -> DataFrame:
    """Credit limits, loans, collateral and deposits of each unit per bank."""
    sums = {"granted": ("fact_credit_limit_summary", "Granted_Limit"), "borrowed": ("fact_loan", "Remaining_Principal"),
            "secured": ("fact_collateral", "Max_Loan_Amount"), "deposited": ("fact_term_deposit", "Remaining_Value")}
    parts = [table(feed).select("unit_code", _code("Bank_Code").alias("bank"), F.col(amount).alias(into)) for into, (feed, amount) in sums.items()]
    return _together(parts).groupBy("unit_code", "bank").agg(*map(_total, sums))


def maturity_calendar(table: Tables, today: dt.date) -> DataFrame:
    """Loans that fall due and deposits that come free, by unit and month, with the
    balance of both up to that month. Deposits paid out by ``today`` are left out;
    contracts without a maturity date form a row without month and balance."""
    open_deposits = F.col("Settlement_Date").isNull() | (F.col("Settlement_Date") > F.lit(today))
    sides = {"due": table("fact_loan").withColumnRenamed("Remaining_Principal", "due"),
             "freed": table("fact_term_deposit").filter(open_deposits).withColumnRenamed("Remaining_Value", "freed")}
    months = _together([rows.select("unit_code", F.trunc("Maturity_Date", "month").alias("month"), into) for into, rows in sides.items()])
    sums = months.groupBy("unit_code", "month").agg(*map(_total, sides))
    dated = F.when(F.col("month").isNotNull(), F.col("freed") - F.col("due"))
    so_far = Window.partitionBy("unit_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("balance", F.when(F.col("month").isNotNull(), F.sum(dated).over(so_far)).cast(AMOUNT))


def key_coverage(table: Tables, root: str) -> DataFrame:
    """For each unit, fact table and code column: its lines, those without a
    code and those whose code the unit's dimension lacks, with the number of
    such codes. Writes the codes to the table ``Unknown_Codes`` under ``root``."""
    used = []
    for feed in REFERRING_FEEDS:
        rows = table(feed)
        codes = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(d[0]).alias("dimension"), _code(c).alias("code"))
                                    for c, d in REFERENCES.items() if c in rows.columns]))
        used.append(rows.select("unit_code", F.lit(sheet_spec(feed).table).alias("fact_table"), codes.alias("c")).select("unit_code", "fact_table", "c.*"))
    listed = _together([table(feed).select("unit_code", F.lit(feed).alias("dimension"), _code(column).alias("code"))
                        for feed, column in sorted(set(REFERENCES.values()))]).distinct().withColumn("listed", F.lit(True))
    codes = _together(used).groupBy("unit_code", "fact_table", "column_name", "dimension", "code").agg(F.count(F.lit(1)).alias("lines"))
    codes = codes.join(listed, ["unit_code", "dimension", "code"], "left").checkpoint()
    unknown = F.col("code").isNotNull() & F.col("listed").isNull()
    write_overwrite(codes.filter(unknown).select("unit_code", "fact_table", "column_name", "code", "lines"), table_path(root, "Unknown_Codes"))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return codes.groupBy("unit_code", "fact_table", "column_name").agg(
        F.sum("lines").alias("lines"), count(F.col("code").isNull()).alias("no_code"),
        count(unknown).alias("unknown_lines"), F.count_if(unknown).alias("unknown_codes"))


def union_feeds(table: Tables, root: str) -> DataFrame:
    """Write the report-line tree (from two feeds) and the business plan (from
    three sheets) under ``root``, each at once, and count their rows by part
    and code."""
    item_part = F.when(F.col("Report_Type") == "B01-DN", "dim_report_item_b01").otherwise("dim_report_item_b02")
    counts = []
    for feed, part, code in (("dim_report_item_b01", item_part, "Item_ID"), ("fact_business_plan", F.col("sheet_name"), "Indicator_Code")):
        rows, name = table(feed), sheet_spec(feed).table
        write_overwrite(rows, table_path(root, name))
        stored = rows.sparkSession.read.schema(rows.schema).parquet(table_path(root, name))
        counts.append(stored.groupBy(F.lit(name).alias("target_table"), "unit_code", part.alias("part"), F.col(code).alias("code")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_batch_id").alias("_batch_id")))
    return _together(counts)
