"""Reports over everything that was ever delivered, not only what the tables hold.

Later loads replace what earlier ones brought. These reports go back to all loaded
batches: what changed from one master list to the next, which vouchers a load
deleted without bringing them again, what customers owe by age, and what was earned
on the products sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cast import strip
from ledgerlake.functions.text import clean_code
from ledgerlake.plans import dimensions
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import drop_all_null, read_feed
from ledgerlake.plans.rebuild import JOBS, load_order, loaded_rows
from ledgerlake.plans.store import table_path, write_overwrite
from ledgerlake.session import ensure_checkpoint_dir, staged
from ledgerlake.sources.archive import Inputs, by_feed, unit_of_path

AMOUNT = "decimal(38,2)"
VOUCHER_FEEDS = ("fact_inventory_inward", "fact_inventory_outward", "fact_cashflow", "fact_accounts_receivable", "fact_accounts_payable")


def delivered(inputs: Inputs, feed: str, order: DataFrame) -> DataFrame:
    """The lines of all loaded batches of a feed, with ``unit_code`` and ``turn``,
    the place of their batch in the load order."""
    return JOBS[feed](inputs).drop("unit_code").join(order, "_batch_id")


def voucher() -> Column:
    """A line's voucher number without white space at its ends; null if empty."""
    number = strip("Voucher_No")
    return F.when(number != "", number)


def lost_vouchers(inputs: Inputs, root: str) -> DataFrame:
    """Vouchers that a load deleted by its date range and that no later load brought
    again, counted by the batch that deleted them. Their lines, as last delivered,
    go to the table ``Lost_Vouchers`` under ``root``.

    A load that covers a day deletes all that was delivered for it before. So a
    voucher is lost if its unit's table has a later load for its day than the last
    one that delivered it; the first such load deleted it. Loads meet vouchers by
    unit and day, and each day has few loads.
    """
    ensure_checkpoint_dir(inputs.spark)
    inputs = by_feed(inputs)
    order = load_order(inputs).checkpoint()
    lines, losses = [], []
    for feed in VOUCHER_FEEDS:
        table = sheet_spec(feed).table
        rows = staged(delivered(inputs, feed, order))
        ranges = rows.groupBy("unit_code", "_batch_id", "turn").agg(F.min("Posting_Date").alias("range_start"), F.max("Posting_Date").alias("range_end"))
        days = (ranges.filter("range_start IS NOT NULL")
                .select("unit_code", F.explode(F.sequence("range_start", "range_end")).alias("Posting_Date"),
                        F.struct("turn", "_batch_id", "range_start", "range_end").alias("load"))
                .groupBy("unit_code", "Posting_Date").agg(F.array_sort(F.collect_list("load")).alias("loads")))
        kept = rows.withColumn("voucher", voucher()).filter("voucher IS NOT NULL AND Posting_Date IS NOT NULL")
        key = ["unit_code", "voucher", "Posting_Date"]
        last = kept.groupBy(*key).agg(F.max("turn").alias("last"))
        lost = (last.join(days, ["unit_code", "Posting_Date"])
                .withColumn("by", F.get(F.filter("loads", lambda load: load["turn"] > F.col("last")), 0)).filter("by IS NOT NULL").drop("loads").checkpoint())
        losses.append(lost.select(F.lit(table).alias("target_table"), "unit_code", "by._batch_id", "by.range_start", "by.range_end", "voucher", "Posting_Date"))
        lines.append(kept.join(lost.select(*key, F.col("last").alias("turn"), F.col("by._batch_id").alias("deleted_by")), [*key, "turn"])
                     .drop("turn", "voucher").withColumn("target_table", F.lit(table)))
    every, found = lines[0], losses[0]
    for line, loss in zip(lines[1:], losses[1:]):
        every, found = every.unionByName(line, allowMissingColumns=True), found.unionByName(loss)
    write_overwrite(every, table_path(root, "Lost_Vouchers"))
    return found.groupBy("target_table", "unit_code", F.col("_batch_id").alias("batch_id"), "range_start", "range_end").agg(
        F.countDistinct("voucher", "Posting_Date").alias("vouchers"), F.min("Posting_Date").alias("first_date"), F.max("Posting_Date").alias("last_date"))


def last_delivered(rows: DataFrame) -> DataFrame:
    """Of vouchers that several batches deliver, the lines of the last one. The
    lines of a day without a number count as one voucher."""
    key = ["unit_code", "Posting_Date", F.coalesce(voucher(), F.lit("")).alias("voucher")]
    last = rows.filter("Posting_Date IS NOT NULL").groupBy(*key).agg(F.max("turn").alias("turn"))
    named = rows.withColumn("voucher", F.coalesce(voucher(), F.lit("")))
    return named.join(last, ["unit_code", "Posting_Date", "voucher", "turn"], "left_semi")


def receivables_aging(inputs: Inputs, as_of: dt.date) -> DataFrame:
    """What each customer owes on a date, by the age of the debt: ``days_0_30``,
    ``days_31_60``, ``days_61_90``, ``over_90``, and ``advance``, what was paid
    beyond all debts.

    Every voucher delivered counts once. All payments together settle the oldest
    debts first. A customer's debts are summed by day before they are put in order,
    so a customer with many lines is no large group.
    """
    ensure_checkpoint_dir(inputs.spark)
    rows = last_delivered(staged(delivered(inputs, "fact_accounts_receivable", load_order(inputs).checkpoint()))).filter(F.col("Posting_Date") <= F.lit(as_of))
    code = clean_code(F.col("Partner_Code"))
    zero = F.lit(0).cast(AMOUNT)

    def part(column: str, sign: int) -> Column:
        value = F.coalesce(F.col(column).cast(AMOUNT), zero) * sign
        return F.when(value > 0, value).otherwise(zero)

    daily = rows.groupBy("unit_code", F.when(code != "", code).alias("partner"), "Posting_Date").agg(
        F.sum(part("Debit_Amount", 1) + part("Credit_Amount", -1)).cast(AMOUNT).alias("debt"),
        F.sum(part("Credit_Amount", 1) + part("Debit_Amount", -1)).cast(AMOUNT).alias("paid"))
    own = Window.partitionBy("unit_code", "partner")
    reached = F.sum("debt").over(own.orderBy("Posting_Date").rowsBetween(Window.unboundedPreceding, 0))
    dated = daily.withColumns({"reached": reached.cast(AMOUNT), "all_paid": F.sum("paid").over(own).cast(AMOUNT)})
    unpaid = F.greatest(F.least(F.col("debt"), F.col("reached") - F.col("all_paid")), zero)
    age = F.date_diff(F.lit(as_of), F.col("Posting_Date"))
    bands = {"days_0_30": age <= 30, "days_31_60": age.between(31, 60), "days_61_90": age.between(61, 90), "over_90": age > 90}
    sums = dated.groupBy("unit_code", "partner").agg(
        *[F.sum(F.when(band, unpaid).otherwise(zero)).cast(AMOUNT).alias(name) for name, band in bands.items()],
        F.greatest(F.max("all_paid") - F.sum("debt"), zero).cast(AMOUNT).alias("advance"))
    return sums.filter(" OR ".join(f"{name} <> 0" for name in [*bands, "advance"]))


def sales_margin(inputs: Inputs) -> DataFrame:
    """Revenue, cost and margin of every product sold, by unit and month.

    Every voucher delivered counts once. The cost of a unit sold is the average over
    all warehouses on the latest count, within or before the month, that found any in
    stock; without one, cost and margin are null. Sales and counts are summed by month
    before they meet, so a product with many lines has one row a month.
    """
    ensure_checkpoint_dir(inputs.spark)
    order = load_order(inputs).checkpoint()
    product = clean_code(F.col("Product_Code")).alias("product")
    zero, keys = F.lit(0.0), ["unit_code", "product", "month"]
    sales = last_delivered(staged(delivered(inputs, "fact_inventory_outward", order)))
    revenue = F.col("Outward_Value") * F.coalesce("Exchange_Rate", F.lit(1.0))
    sold = sales.groupBy("unit_code", product, F.trunc("Posting_Date", "month").alias("month")).agg(
        F.sum(F.coalesce("Outward_Quantity", zero)).alias("quantity"), F.sum(F.coalesce(revenue, zero)).alias("revenue"))
    counts = (loaded_rows(inputs, "fact_inventory_balance", order).dropna(subset=["Snapshot_Date", "Ending_Quantity", "Ending_Value"])
              .groupBy("unit_code", product, "Snapshot_Date")
              .agg(F.sum("Ending_Quantity").alias("held"), F.sum("Ending_Value").cast("double").alias("worth")).filter("held > 0"))
    costs = counts.groupBy("unit_code", "product", F.trunc("Snapshot_Date", "month").alias("month")).agg(
        F.max_by(F.col("worth") / F.col("held"), "Snapshot_Date").alias("cost"))
    months = sold.unionByName(costs, allowMissingColumns=True).groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("quantity", "revenue", "cost")])
    so_far = Window.partitionBy("unit_code", "product").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.withColumn("unit_cost", F.last("cost", ignorenulls=True).over(so_far)).filter("quantity IS NOT NULL")
            .select(*keys, "quantity", "revenue", "unit_cost", (F.col("revenue") - F.col("quantity") * F.col("unit_cost")).alias("margin")))


#: The master lists, with the column of each one's codes.
LISTS = ("dim_partner_khach_hang", "dim_partner_nha_cung_cap", "dim_account", "dim_account_number", "dim_bank", "dim_warehouse", "dim_product")


def list_changes(inputs: Inputs) -> DataFrame:
    """Codes added, removed or changed from each version of a unit's master list to
    the next. White space at the ends, order and repeated rows do not matter.

    The rows of a code become a set of values first. Then each version's codes meet
    those of the version before by an equi-join.
    """
    ensure_checkpoint_dir(inputs.spark)
    batches = inputs.batches.filter("status = 'loaded'").select("batch_id", "created_at", unit_of_path("minio_path").alias("unit"))
    codes = None
    for feed in LISTS:
        fields = [f.column for f in sheet_spec(feed).fields]
        rows = dimensions.product_rows(inputs) if feed == "dim_product" else read_feed(inputs, feed)
        if feed == "dim_product":
            rows = dimensions.dedup_prefer(rows, ("path", "batch_id", "sheet_index", "Product_Code"), F.col("Unit_of_Measure").isNotNull())
        values = F.struct(*[strip(c).alias(f"v{i}") for i, c in enumerate(fields[1:])], *[F.lit(None).cast("string").alias(f"v{i}") for i in range(len(fields) - 1, 3)])
        part = drop_all_null(rows, fields).select("batch_id", F.lit(feed).alias("file_id"), clean_code(F.col(fields[0])).alias("code"), values.alias("value"))
        codes = part if codes is None else codes.unionByName(part)
    codes = codes.join(batches, "batch_id").groupBy("unit", "file_id", "created_at", "batch_id", "code").agg(F.array_sort(F.collect_set("value")).alias("found")).checkpoint()
    order = Window.partitionBy("unit", "file_id").orderBy("created_at", "batch_id")
    versions = codes.select("unit", "file_id", "created_at", "batch_id").distinct().withColumns(
        {"previous_batch_id": F.lag("batch_id").over(order), "next_batch_id": F.lead("batch_id").over(order)}).drop("created_at")
    known = codes.filter("code <> ''").select("batch_id", "code", "found")
    now = known.join(versions.filter("previous_batch_id IS NOT NULL"), "batch_id").select("unit", "file_id", "batch_id", "previous_batch_id", "code", "found")
    before = known.join(versions.filter("next_batch_id IS NOT NULL"), "batch_id").select(
        "unit", "file_id", F.col("next_batch_id").alias("batch_id"), F.col("batch_id").alias("previous_batch_id"), "code", F.col("found").alias("earlier"))
    both = now.join(before, ["unit", "file_id", "batch_id", "previous_batch_id", "code"], "full")
    change = F.when(F.col("earlier").isNull(), "added").when(F.col("found").isNull(), "removed").when(F.col("found") != F.col("earlier"), "changed")
    return both.select(F.col("unit").alias("unit_code"), "file_id", "batch_id", "previous_batch_id", "code", change.alias("change")).filter("change IS NOT NULL")
