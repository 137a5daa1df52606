"""Table jobs for the master-data lists: partners, accounts, banks, bank
accounts, warehouses, products and the statement line tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cast import strip
from ledgerlake.functions.text import (
    DEFAULT_BANK_ALIASES, PRODUCT_TOTAL_WORDS, classify_keywords, clean_code, contains_any,
    embedded_number, map_alias, normalize_name,
)
from ledgerlake.operators.grid import SHEET_KEY, cut_at_marker, null_token, positions, row_id
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import feed_rows, finish, mapped_frame, mapped_headers, read_feed
from ledgerlake.sources.archive import Inputs, unit_of_path

LINEAGE = ("_batch_id", "_source_file")

CUSTOMER = "Khách hàng"
SUPPLIER = "Nhà cung cấp"
BOTH = "Khách hàng / Nhà cung cấp"


def latest_loaded(inputs: Inputs, file_id: str, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """Latest ``loaded`` batch (created_at, then batch id) of a feed per unit."""
    b = inputs.batches.filter((F.col("file_id") == file_id) & (F.col("status") == "loaded")) \
        .withColumn("unit_code", unit_of_path("minio_path"))
    return b.groupBy(*by).agg(
        F.max_by("batch_id", F.struct("created_at", "batch_id")).alias("batch_id"))


def _partner_side(inputs: Inputs, file_id: str, current: DataFrame | None = None) -> DataFrame:
    spec = sheet_spec(file_id)
    if current is None:
        current = latest_loaded(inputs, file_id).select("batch_id")
    df = read_feed(inputs, file_id).join(current, "batch_id", "left_semi")
    df = df.withColumn("_key", F.upper(strip("Partner_Code")))
    return finish(df, spec, ("unit_code", "Partner_Code", "Partner_Name", "Address", "Tax",
                             "_key", "row_no", "sheet_index"))


def dim_partner(inputs: Inputs, current: DataFrame | None = None) -> DataFrame:
    """Partners of each unit from its current customer and supplier lists: the
    latest loaded ones, or those whose ``batch_id`` is in ``current``.

    Keys are the stripped, upper-cased codes; null or empty keys never
    match. Customer-only rows, supplier-only rows and supplier rows that are
    also customers (taking the supplier's attributes) are kept, duplicates
    within a side included.
    """
    cust = _partner_side(inputs, "dim_partner_khach_hang", current)
    supp = _partner_side(inputs, "dim_partner_nha_cung_cap", current)
    matchable = (F.col("_key").isNotNull()) & (F.col("_key") != "")
    cust_keys = cust.filter(matchable).select("unit_code", "_key").distinct()
    supp_keys = supp.filter(matchable).select("unit_code", "_key").distinct()
    keys = ["unit_code", "_key"]
    cust_only = cust.join(supp_keys, keys, "left_anti").withColumn("Partner_Group", F.lit(CUSTOMER))
    supp_only = supp.join(cust_keys, keys, "left_anti").withColumn("Partner_Group", F.lit(SUPPLIER))
    both = supp.join(cust_keys, keys, "left_semi").withColumn("Partner_Group", F.lit(BOTH))
    cols = ("unit_code", "Partner_Code", "Partner_Name", "Address", "Tax", "Partner_Group",
            *LINEAGE)
    return cust_only.select(*cols).unionByName(supp_only.select(*cols)).unionByName(both.select(*cols))


def dim_account(inputs: Inputs) -> DataFrame:
    """Chart of accounts with the bank account number embedded in the names
    of bank sub-accounts (``1121``/``1122``)."""
    spec = sheet_spec("dim_account")
    df = read_feed(inputs, "dim_account")
    df = df.withColumn("Account_BANK", embedded_number(F.col("Account_No"), F.col("Account_Name")))
    return finish(df, spec, ("Account_No", "Account_Name", "Account_BANK"))


def dim_bank(inputs: Inputs, aliases: Mapping[str, str] = DEFAULT_BANK_ALIASES,
             statuses: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Bank lists with ``Code1`` (short alias, upper-cased) and ``Code2``
    (a copy of the bank code)."""
    spec = sheet_spec("dim_bank")
    df = read_feed(inputs, "dim_bank", statuses=statuses)
    df = df.withColumns({"Code1": map_alias(F.col("Bank_Code"), aliases),
                         "Code2": F.col("Bank_Code")})
    return finish(df, spec, ("Bank_Code", "Bank_Name", "Code1", "Code2", *extra))


def missing_codes(inputs: Inputs, aliases: Mapping[str, str] = DEFAULT_BANK_ALIASES) -> DataFrame:
    """Per bank list, the alias codes the deposit contracts need that the
    list lacks (exact comparison)."""
    banks = dim_bank(inputs, aliases)
    spec = sheet_spec("dim_bank")
    lists = mapped_headers(feed_rows(inputs, "dim_bank", spec), spec)
    wanted = lists.select(F.col("batch_id").alias("_batch_id")).distinct().select(
        "_batch_id", F.explode(F.array(*[F.lit(k) for k in aliases])).alias("missing_code"))
    present = banks.filter(F.col("Bank_Code").isNotNull()).select(
        "_batch_id", F.col("Bank_Code").alias("missing_code")).distinct()
    return wanted.join(present, ["_batch_id", "missing_code"], "left_anti")


def last_per_key(rows: DataFrame, key: Column, group: Sequence[str] = ("batch_id",),
                 order: str = "row_no", value_cols: Sequence[str] = ("Bank_Code",)) -> DataFrame:
    """For a repeated lookup key keep the last row (greatest ``order``), as a
    dictionary built row by row would."""
    keyed = rows.withColumn("name_key", key)
    last = keyed.groupBy(*group, "name_key").agg(
        F.max_by(F.struct(*value_cols, order), F.col(order)).alias("_last"))
    return last.select(*group, "name_key",
                       *[F.col(f"_last.{c}").alias(c) for c in (*value_cols, order)])


def bank_lookup_batches(inputs: Inputs) -> DataFrame:
    """For each bank-account list batch, the same unit's latest ``loaded``
    bank list created no later than it (``lookup_batch``, null if none).

    An as-of join done as one window over the two feeds' registry rows of a
    unit, ordered by creation time (bank lists first on ties), so no pairs
    of batches are formed.
    """
    b = inputs.batches.withColumn("unit_code", unit_of_path("minio_path"))
    accounts = b.filter(F.col("file_id") == "dim_account_number").select(
        "unit_code", "created_at", "batch_id", F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_bank"))
    banks = b.filter((F.col("file_id") == "dim_bank") & (F.col("status") == "loaded")).select(
        "unit_code", "created_at", "batch_id", F.lit(0).alias("_kind"),
        F.col("batch_id").alias("_bank"))
    w = Window.partitionBy("unit_code").orderBy("created_at", "_kind", "batch_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    both = accounts.unionByName(banks).withColumn(
        "lookup_batch", F.last("_bank", ignorenulls=True).over(w))
    return both.filter(F.col("_kind") == 1).select("batch_id", "lookup_batch")


def bank_dimension_keys(inputs: Inputs) -> DataFrame:
    """``batch_id, name_key, Bank_Code``: the matching dictionary of every
    loaded bank list (null codes dropped, last row per key, empty keys left
    out because they never match)."""
    banks = dim_bank(inputs, statuses=("loaded",), extra=("row_no", "batch_id"))
    banks = banks.filter(F.col("Bank_Code").isNotNull())
    keys = last_per_key(banks, normalize_name(F.col("Bank_Name")))
    return keys.filter(F.col("name_key") != "").select("batch_id", "name_key", "Bank_Code")


def dim_account_number(inputs: Inputs, keep_row: bool = False) -> DataFrame:
    """Bank accounts with the bank code found by normalised bank name in the
    unit's bank list that was current when the account list was made."""
    spec = sheet_spec("dim_account_number")
    df = read_feed(inputs, "dim_account_number")
    df = df.join(bank_lookup_batches(inputs), "batch_id", "left")
    df = df.withColumn("_name_key", normalize_name(F.col("Bank_Name")))
    dim = bank_dimension_keys(inputs).select(
        F.col("batch_id").alias("lookup_batch"), F.col("name_key").alias("_name_key"),
        F.col("Bank_Code"))
    df = df.join(dim, ["lookup_batch", "_name_key"], "left")
    extra = ("row_no", "_name_key") if keep_row else ()
    return finish(df, spec, ("Account_Bank", "Bank_Name", "Bank_Code", *extra))


def unmatched_keys(inputs: Inputs) -> DataFrame:
    """Per bank-account list, each normalised bank name that found no bank
    code, with its row count and the list's total row count."""
    rows = dim_account_number(inputs, keep_row=True)
    totals = rows.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("total_rows"))
    miss = rows.filter(F.col("Bank_Code").isNull()).groupBy(
        "_batch_id", F.col("_name_key").alias("name_key")).agg(
        F.count(F.lit(1)).alias("unmatched_rows"))
    return miss.join(totals, "_batch_id").select("_batch_id", "name_key", "unmatched_rows",
                                                 "total_rows")


def dim_warehouse(inputs: Inputs, statuses: Sequence[str] | None = None,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Warehouse lists, code and name as read."""
    spec = sheet_spec("dim_warehouse")
    df = read_feed(inputs, "dim_warehouse", statuses=statuses)
    return finish(df, spec, ("Warehouse_Code", "Warehouse_Name", *extra))


def dedup_prefer(df: DataFrame, key: Sequence[str], prefer: Column, order: str = "row_no") -> DataFrame:
    """One row per ``key``: the first by ``order`` among rows where ``prefer``
    holds, else the first row. The window is clustered by the sheet key plus
    ``key``, which the upstream sheet partitioning already satisfies."""
    w = Window.partitionBy(*key).orderBy(F.when(prefer, 0).otherwise(1), order)
    return df.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")


def product_rows(inputs: Inputs) -> DataFrame:
    """Product list rows of every sheet with the code stripped, blank codes
    and total rows dropped (before dedup)."""
    df = read_feed(inputs, "dim_product")
    df = df.withColumn("Product_Code", strip("Product_Code"))
    return df.filter(F.col("Product_Code").isNotNull() & (F.col("Product_Code") != "")
                     & ~contains_any(F.col("Product_Code"), PRODUCT_TOTAL_WORDS))


def dim_product(inputs: Inputs, extra: Sequence[str] = ()) -> DataFrame:
    """Products of every sheet: one row per code per sheet (preferring a row
    with a unit of measure) and a keyword category."""
    spec = sheet_spec("dim_product")
    df = product_rows(inputs)
    df = dedup_prefer(df, [*SHEET_KEY, "Product_Code"], F.col("Unit_of_Measure").isNotNull())
    df = df.withColumn("Product_Category", classify_keywords(F.col("Product_Name")))
    return finish(df, spec, ("sheet_name", "Product_Code", "Product_Name", "Unit_of_Measure",
                             "Product_Category", *extra))


# Lines that are not report items, by keyword (generic report furniture:
# signatures, unit notes, form references).
NOISE_KEYWORDS: tuple[str, ...] = (
    "người lập", "ký, họ tên", "kế toán trưởng", "người đại diện", "phê duyệt",
    "đơn vị tính", "giả định hoạt động", "tại ngày", "kèm theo thông tư", "mẫu số:", "ghi chú:",
)
# Header words that name the label column.
LABEL_HEADERS = ("chỉ tiêu", "tài sản", "nguồn vốn")
# Label texts that are column titles or column numbers, not lines.
SKIP_LABELS = ("chỉ tiêu", "tài sản", "nguồn vốn", "1", "2", "3", "4", "5")
GROUP_PREFIXES = ("A.", "B.", "C.", "D.")
ROMAN_PREFIXES = ("I.", "II.", "III.", "IV.", "V.", "VI.", "VII.")
NUMBER_PREFIXES = ("1.", "2.", "3.", "4.", "5.", "6.", "7.", "8.", "9.", "- ")
TOP_PREFIXES = ("A.", "B.", "C -", "D -", "C.", "D.")
B01_STOP = "kết quả hoạt động kinh doanh"
B02_SKIP = "tình hình tài chính"


def is_upper_text(c: Column) -> Column:
    """Has an upper-case letter and no lower-case or title-case letter."""
    return c.rlike(r"\p{Lu}") & ~c.rlike(r"[\p{Ll}\p{Lt}]")


def _starts_any(c: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def outline_level(label: Column, code: Column) -> tuple[Column, Column]:
    """``(is_item, level)`` of a statement line from its stripped label and
    its code (null when blank): an item has a code, an all upper-case label
    or a group, Roman, numbered or dash prefix. Level 0 for upper-case or
    ``A.``-``D.`` (``C -``, ``D -``) groups, 1 for Roman sections, 2 for
    lines with a real code longer than two characters, else 1."""
    upper = is_upper_text(label)
    is_item = (code.isNotNull() | upper | _starts_any(label, GROUP_PREFIXES + ROMAN_PREFIXES)
               | _starts_any(label, NUMBER_PREFIXES))
    level = (F.when(upper | _starts_any(label, TOP_PREFIXES), 0)
             .when(_starts_any(label, ROMAN_PREFIXES), 1)
             .when(code.isNotNull() & (F.length(code) > 2), 2)
             .otherwise(1))
    return is_item, F.when(is_item, level)


def build_hierarchy(df: DataFrame, key: Sequence[str], order: str, level: str, item: str,
                    out: str = "Parent_ID") -> DataFrame:
    """Parent of each ordered line: the nearest earlier line with a strictly
    lower level. Levels are 0-2, so two running ``last`` values (latest line
    of level 0, latest line of level 0 or 1) decide every parent; no
    recursion or stack is needed."""
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below1 = F.last(F.when(F.col(level) < 1, F.col(item)), ignorenulls=True).over(w)
    below2 = F.last(F.when(F.col(level) < 2, F.col(item)), ignorenulls=True).over(w)
    return df.withColumn(out, F.when(F.col(level) == 1, below1).when(F.col(level) == 2, below2))


def report_item_candidates(inputs: Inputs, file_id: str) -> DataFrame:
    """Label and code of every candidate line of a statement layout after
    the skip, stop and noise rules (steps before the item test)."""
    spec = sheet_spec(file_id)
    report_type = "B01-DN" if "b01" in file_id else "B02-DN"
    rows = feed_rows(inputs, file_id, spec)
    df = mapped_frame(rows, spec, keep_cells=True, keep_header=True)
    low = F.transform("header", lambda h: F.lower(h))
    every = positions(F.size("header"))
    code_pos = F.aggregate(every, F.lit(-1),
                           lambda acc, i: F.when(F.get(low, i).contains("mã"), i).otherwise(acc))
    label_hit = F.filter(every, lambda i: ~F.get(low, i).contains("mã") & (
        F.get(low, i).contains(LABEL_HEADERS[0]) | F.get(low, i).contains(LABEL_HEADERS[1])
        | F.get(low, i).contains(LABEL_HEADERS[2])))
    code_pos = F.when(code_pos >= 0, code_pos).otherwise(F.lit(1))
    label_pos = F.coalesce(F.get(label_hit, 0), F.lit(0))
    raw_label = F.get(F.col("cells"), label_pos)
    raw_code = F.get(F.col("cells"), code_pos)
    df = df.withColumns({"label": strip(raw_label), "_label_null": raw_label.isNull(),
                         "code": F.when(strip(raw_code) != "", strip(raw_code))})
    df = df.withColumn("code", F.when(F.col("code") != "nan", F.col("code")))
    lab = F.col("label")
    df = df.filter(~F.col("_label_null") & (lab != "") & ~F.lower(lab).isin(*SKIP_LABELS))
    if report_type == "B01-DN":
        df = cut_at_marker(df, F.lower(lab).contains(B01_STOP))
    else:
        df = df.filter(~F.lower(lab).contains(B02_SKIP))
    df = df.filter(~contains_any(lab, NOISE_KEYWORDS))
    return df.withColumn("Report_Type", F.lit(report_type)).drop("cells", "header")


def _report_items(inputs: Inputs, file_id: str) -> DataFrame:
    df = report_item_candidates(inputs, file_id)
    is_item, level = outline_level(F.col("label"), F.col("code"))
    df = df.withColumns({"_is_item": is_item, "level": level}).filter("_is_item")
    df = row_id(df, "Sort_Index")
    first_word = F.regexp_replace(F.get(F.split(F.col("label"), r"(?U)\s+"), 0), r"[.\-]", "")
    node = F.concat(F.lit("NODE_"), first_word, F.lit("_"), F.col("Sort_Index").cast("string"))
    df = df.withColumns({
        "_code": F.coalesce(F.col("code"), node),
        "Item_Code": F.col("code"),
    })
    # a real code longer than two characters decides level 2 only when not synthetic
    df = df.withColumn("Item_ID", F.concat(F.col("Report_Type"), F.lit("_"), F.col("_code")))
    df = build_hierarchy(df, SHEET_KEY, "Sort_Index", "level", "Item_ID")
    return df.withColumns({"Item_Name": F.col("label"), "_batch_id": F.col("batch_id")})


REPORT_ITEM_COLUMNS = ("Item_ID", "Report_Type", "Item_Code", "Item_Name", "Parent_ID",
                       "Sort_Index")


def dim_report_item(inputs: Inputs, keep_level: bool = False) -> DataFrame:
    """Statement layouts (balance sheet B01, income statement B02) as a tree
    of report lines: codes (synthetic ``NODE_…`` where missing), levels,
    parents and order."""
    extra = ("level",) if keep_level else ()
    parts = [_report_items(inputs, f).select(*REPORT_ITEM_COLUMNS, *extra, *LINEAGE)
             for f in ("dim_report_item_b01", "dim_report_item_b02")]
    return parts[0].unionByName(parts[1])


__all__ = [
    "dim_partner", "dim_account", "dim_bank", "missing_codes", "dim_account_number",
    "unmatched_keys", "dim_warehouse", "dim_product", "dim_report_item", "outline_level",
    "build_hierarchy", "last_per_key", "dedup_prefer", "null_token",
]
