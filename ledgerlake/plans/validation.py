"""Checks before loading: absent sheets and headers, per-sheet profiles of a
dry run, skipped sheets of all-sheet feeds and declared-limit violations.

Header validation runs over every feed in one pass: the header rows of all
batches (a handful of rows per sheet) meet a small literal table of the
24 sheet specs, so the archive is scanned once whatever the number of feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType,
)

from ledgerlake.operators.grid import SHEET_KEY, header_row_names, two_row_names
from ledgerlake.plans import dimensions, ledgers, statements, treasury
from ledgerlake.plans.feeds import FEEDS
from ledgerlake.plans.limits import LIMITS, LIMITS_TYPE, LimitedInputs
from ledgerlake.plans.reading import PROVENANCE
from ledgerlake.sources.archive import Inputs, by_feed

_SPEC_SCHEMA = StructType([
    StructField("file_id", StringType()), StructField("spec_no", IntegerType()),
    StructField("spec_sheet_name", StringType()), StructField("spec_sheet_index", IntegerType()),
    StructField("all_sheets", BooleanType()), StructField("header_row", IntegerType()),
    StructField("two_rows", BooleanType()), StructField("sources", ArrayType(StringType())),
])


def spec_table(spark) -> DataFrame:
    """One row per sheet spec of every feed (a fixed, small table)."""
    rows = []
    for f in FEEDS:
        for n, s in enumerate(f.sheets):
            rows.append((f.file_id, n, s.sheet_name, s.sheet_index, s.all_sheets, s.header_row,
                         s.two_row_header, [x.source for x in s.fields]))
    return spark.createDataFrame(rows, _SPEC_SCHEMA)


def _selected(sheets: DataFrame) -> DataFrame:
    """Sheets (joined to their batch's specs) that a spec selects."""
    by_name = F.col("spec_sheet_name").isNotNull() & (F.col("sheet_name") == F.col("spec_sheet_name"))
    by_index = F.col("spec_sheet_name").isNull() & (F.col("sheet_index") == F.col("spec_sheet_index"))
    return sheets.filter(F.col("all_sheets") | by_name | by_index)


def sheet_checks(inputs: Inputs) -> DataFrame:
    """Per (batch, spec, selected sheet): the header names and the list of
    mapped source headers missing from them; plus one row per (batch,
    spec) whose selected sheet is absent (``sheet_index`` null)."""
    spark = inputs.spark
    specs = F.broadcast(spec_table(spark))
    reg = inputs.batches.select("batch_id", "file_id")
    sheets = inputs.sheet_rows.groupBy(*SHEET_KEY).agg(F.first("sheet_name").alias("sheet_name"))
    sheets = sheets.join(reg, "batch_id").join(specs, "file_id")
    selected = _selected(sheets)
    max_header = max(s.header_row + 1 for f in FEEDS for s in f.sheets)
    heads = inputs.sheet_rows.filter(F.col("row_no") <= max_header) \
        .join(reg, "batch_id").join(specs, "file_id")
    heads = _selected(heads).filter(
        (F.col("row_no") == F.col("header_row"))
        | (F.col("two_rows") & (F.col("row_no") == F.col("header_row") + 1)))
    hdr = heads.groupBy(*SHEET_KEY, "spec_no").agg(
        F.max(F.when(F.col("row_no") == F.col("header_row"), F.col("cells"))).alias("_top"),
        F.max(F.when(F.col("row_no") == F.col("header_row") + 1, F.col("cells"))).alias("_bottom"))
    checked = selected.join(hdr, [*SHEET_KEY, "spec_no"], "left")
    bottom = F.coalesce(F.col("_bottom"), F.array().cast("array<string>"))
    names = F.when(F.col("_top").isNull(), F.array().cast("array<string>")).when(
        F.col("two_rows"), two_row_names(F.col("_top"), bottom)).otherwise(
        header_row_names(F.col("_top")))
    checked = checked.withColumn("header", names).withColumn(
        "missing", F.filter("sources", lambda s: ~F.array_contains(F.col("header"), s)))
    batches_present = inputs.sheet_rows.select("batch_id").distinct().join(reg, "batch_id") \
        .join(specs, "file_id")
    absent = batches_present.join(selected.select("batch_id", "spec_no").distinct(),
                                  ["batch_id", "spec_no"], "left_anti")
    return checked, absent


def validate_headers(inputs: Inputs) -> DataFrame:
    """Every absent sheet and absent mapped header of each decoded batch."""
    checked, absent = sheet_checks(inputs)
    headers = checked.select("batch_id", "file_id", F.col("sheet_name").alias("sheet"),
                             F.lit("header").alias("kind"),
                             F.explode("missing").alias("missing_header"))
    sheets = absent.select(
        "batch_id", "file_id",
        F.coalesce(F.col("spec_sheet_name"), F.col("spec_sheet_index").cast("string")).alias("sheet"),
        F.lit("sheet").alias("kind"), F.lit(None).cast("string").alias("missing_header"))
    return headers.unionByName(sheets)


def _ok_sheets(inputs: Inputs) -> DataFrame:
    checked, _ = sheet_checks(inputs)
    return checked.select("batch_id", "file_id", "spec_no", "sheet_index", "sheet_name",
                          (F.size("missing") == 0).alias("ok"),
                          F.col("_top").isNotNull().alias("has_header"))


#: What is counted of the rows that a table job gives for a sheet load.
COUNTS = ("batch_id string, grain string, _g string, rows long, sheet string, violations long, "
          "first_broken struct<field_no:int,column:string>")


def job_counts(inputs: Inputs, feeds: Sequence[str] | None = None,
               every_list: bool = False) -> tuple[DataFrame, dict[str, list[str]]]:
    """Rows each feed's table job gives per (batch, sheet), with the declared
    limits that they break, and the jobs' output columns; of all feeds or of
    those given. Partner lists count when current, or all of them with
    ``every_list``."""
    inputs = LimitedInputs(inputs)
    lists = inputs.batches.select("batch_id") if every_list else None
    jobs: dict[str, tuple[Callable[[], DataFrame], str]] = {
        "dim_partner_khach_hang": (lambda: dimensions._partner_side(inputs, "dim_partner_khach_hang", lists)
                                   .withColumn("Partner_Group", F.lit(dimensions.CUSTOMER)), "batch"),
        "dim_partner_nha_cung_cap": (lambda: dimensions._partner_side(inputs, "dim_partner_nha_cung_cap", lists)
                                     .withColumn("Partner_Group", F.lit(dimensions.SUPPLIER)), "batch"),
        "dim_account": (lambda: dimensions.dim_account(inputs), "batch"),
        "dim_account_number": (lambda: dimensions.dim_account_number(inputs), "batch"),
        "dim_bank": (lambda: dimensions.dim_bank(inputs), "batch"),
        "dim_warehouse": (lambda: dimensions.dim_warehouse(inputs), "batch"),
        "dim_product": (lambda: dimensions.dim_product(inputs), "sheet_name"),
        # one job covers both statement-layout feeds
        "dim_report_item_b01": (lambda: dimensions.dim_report_item(inputs), "batch"),
        "fact_inventory_outward": (lambda: ledgers.fact_inventory_outward(inputs), "batch"),
        "fact_inventory_inward": (lambda: ledgers.fact_inventory_inward(inputs), "batch"),
        "fact_inventory_balance": (lambda: ledgers.fact_inventory_balance(inputs), "batch"),
        "fact_cashflow": (lambda: ledgers.fact_cashflow(inputs), "sheet_index"),
        "fact_income_statement": (lambda: statements.fact_income_statement(inputs), "batch"),
        "fact_business_plan": (lambda: statements.fact_business_plan(inputs), "sheet_name"),
        "fact_balance_sheet": (lambda: statements.fact_balance_sheet(inputs), "batch"),
        "fact_term_deposit": (lambda: treasury.fact_term_deposit(inputs), "batch"),
        "fact_accounts_receivable": (lambda: ledgers.fact_accounts_receivable(inputs), "batch"),
        "fact_accounts_payable": (lambda: ledgers.fact_accounts_payable(inputs), "batch"),
        "fact_credit_limit_summary": (lambda: treasury.fact_credit_limit_summary(inputs), "batch"),
        "fact_loan": (lambda: treasury.fact_loan(inputs), "batch"),
        "fact_collateral": (lambda: treasury.fact_collateral(inputs), "batch"),
    }
    counts = []
    columns: dict[str, list[str]] = {}
    for file_id, (make, grain) in jobs.items():
        covered = {file_id, "dim_report_item_b02"} if file_id == "dim_report_item_b01" else {file_id}
        if feeds is not None and covered.isdisjoint(feeds):
            continue
        df = make()
        columns[file_id] = [c for c in df.columns if c not in (*PROVENANCE, LIMITS) or c == "sheet_name"]
        if LIMITS not in df.columns:  # no mapped column of the feed has a limit
            df = df.withColumn(LIMITS, F.lit(None).cast(LIMITS_TYPE))
        broken = F.coalesce(F.col(LIMITS)["broken"], F.array())
        keys = ["_batch_id"] + ([grain] if grain != "batch" else [])
        c = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.col(LIMITS)["sheet"]).alias("sheet"),
            F.sum(F.size(broken)).alias("violations"), F.min(F.get(broken, F.lit(0))).alias("first_broken"))
        c = c.withColumnRenamed("_batch_id", "batch_id")
        if grain == "batch":
            c = c.withColumn("_g", F.lit(None).cast("string"))
        else:
            c = c.withColumn("_g", F.col(grain).cast("string")).drop(grain)
        counts.append(c.withColumn("grain", F.lit(grain)).select("batch_id", "grain", "_g", "rows", "sheet", "violations", "first_broken"))
    if "dim_report_item_b01" in columns:
        columns["dim_report_item_b02"] = columns["dim_report_item_b01"]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.dropDuplicates(["batch_id", "grain", "_g"]), columns


def dry_run_profile(inputs: Inputs, feeds: Sequence[str] | None = None) -> DataFrame:
    """For each decoded sheet load: rows the feed's job gives for it and the
    output columns; a sheet that is absent or fails validation gives 0 rows
    and ``failed``. Of all feeds or of those given. Nothing is written."""
    sheets = _ok_sheets(inputs)
    _, absent = sheet_checks(inputs)
    absent = absent.select("batch_id", "file_id", "spec_no", F.col("spec_sheet_index").cast("int").alias("sheet_index"),
                           F.coalesce(F.col("spec_sheet_name"), F.col("spec_sheet_index").cast("string")).alias("sheet_name"),
                           F.lit(False).alias("ok"), F.lit(False).alias("has_header"))
    sheets = sheets.unionByName(absent)
    if feeds is not None:
        sheets = sheets.filter(F.col("file_id").isin(*feeds))
    counts, columns = job_counts(by_feed(inputs), feeds)
    grains = {fid: g for fid, g in (
        ("dim_product", "sheet_name"), ("fact_business_plan", "sheet_name"),
        ("fact_cashflow", "sheet_index"))}
    sheets = sheets.withColumn("grain", F.coalesce(*[
        F.when(F.col("file_id") == k, F.lit(v)) for k, v in grains.items()], F.lit("batch")))
    sheets = sheets.withColumn("_g", F.when(F.col("grain") == "sheet_name", F.col("sheet_name"))
                               .when(F.col("grain") == "sheet_index",
                                     F.col("sheet_index").cast("string")))
    j = sheets.alias("s").join(counts.alias("c"), (F.col("s.batch_id") == F.col("c.batch_id"))
                               & (F.col("s.grain") == F.col("c.grain"))
                               & F.col("s._g").eqNullSafe(F.col("c._g")), "left")
    col_map = F.create_map(*[x for fid, cols in columns.items()
                             for x in (F.lit(fid), F.array(*[F.lit(c) for c in cols]))])
    ok = F.col("s.ok") & F.col("s.has_header")
    return j.select(
        F.col("s.batch_id").alias("batch_id"), F.col("s.sheet_name").alias("sheet"),
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.coalesce(F.col("c.rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("rows"),
        F.element_at(col_map, F.col("s.file_id")).alias("columns"))


def union_sheets(inputs: Inputs) -> DataFrame:
    """Per sheet of the all-sheet feeds (account ledgers, product lists):
    ``skipped`` when it lacks a mapped header, else ``ok`` with the rows its
    job gives; a batch whose sheets are all skipped is failed."""
    feeds = ("fact_cashflow", "dim_product")
    prof = dry_run_profile(inputs, feeds)
    sheets = _ok_sheets(inputs).filter(F.col("file_id").isin(*feeds))
    j = sheets.join(prof.withColumnRenamed("sheet", "sheet_name"), ["batch_id", "sheet_name"], "left")
    status = F.when(F.col("ok") & F.col("has_header"), "ok").otherwise("skipped")
    out = j.select("batch_id", "sheet_index", status.alias("status"),
                   F.when(status == "ok", F.coalesce(F.col("rows"), F.lit(0))).otherwise(0)
                   .cast("bigint").alias("rows"))
    failed = out.groupBy("batch_id").agg(F.bool_and(F.col("status") == "skipped").alias("batch_failed"))
    return out.join(failed, "batch_id")


def broken_limits(counts: DataFrame) -> DataFrame:
    """The sheet loads of ``job_counts`` that break a declared limit."""
    return counts.filter("violations > 0").groupBy("batch_id", "sheet").agg(
        F.sum("violations").alias("violations"), F.min("first_broken")["column"].alias("first_column"))


def check_constraints(inputs: Inputs, feeds: Sequence[str] | None = None) -> DataFrame:
    """Sheet loads that must be rejected, because a row that the feed's table job
    gives breaks a declared text length or numeric precision: the number of
    offending cells and the first offending column in declared order. Rows that
    the job drops, such as footers and totals, do not count. Of all feeds that map
    columns, or of those given."""
    mapped = [f.file_id for f in FEEDS if f.sheets[0].fields]
    return broken_limits(job_counts(by_feed(inputs), feeds or mapped, every_list=True)[0])
