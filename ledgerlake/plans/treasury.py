"""Table jobs for the treasury workbooks: term deposits, the credit tracker
(limits per bank and loan contracts) and collateral lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cast import as_decimal, as_double, is_number, parse_rate, strip
from ledgerlake.functions.text import TOTAL_WORDS, clean_code, contains_any
from ledgerlake.operators.grid import SHEET_KEY, cut_at_marker, fill_down, null_token, row_id
from ledgerlake.plans.feeds import CREDIT_SIDE_SHEET, sheet_spec
from ledgerlake.plans.limits import carried, judge_texts
from ledgerlake.plans.reading import feed_rows, finish, mapped_frame, mapped_headers, read_feed
from ledgerlake.sources.archive import Inputs

DEPOSIT_COLUMNS = ("Passbook_No", "Bank_Code", "Interest_Rate", "Term", "Original_Amount",
                   "Remaining_Value", "Deposit_Date", "Maturity_Date", "Settlement_Date", "ID")


def fact_term_deposit(inputs: Inputs, statuses=None, extra=()) -> DataFrame:
    """Term-deposit trackers: numbered contract rows with a passbook number;
    rates parsed without dividing by 100; bank codes stripped and upper-cased."""
    spec = sheet_spec("fact_term_deposit")
    df = read_feed(inputs, "fact_term_deposit", statuses=statuses)
    df = df.filter(is_number(F.col("STT")) & F.col("STT").isNotNull()
                   & F.col("Passbook_No").isNotNull())
    df = df.withColumn("Interest_Rate", parse_rate(F.col("Interest_Rate")))
    df = row_id(df, "ID")
    df = df.withColumn("Bank_Code", clean_code(F.col("Bank_Code")))
    return finish(df, spec, DEPOSIT_COLUMNS + tuple(extra), skip_cast=("Interest_Rate",))


LOAN_COLUMNS = ("Bank_Code", "Contract_No", "Total_Credit_Limit", "Remaining_Principal",
                "Interest_Rate", "Disbursement_Date", "Maturity_Date",
                "Principal_Payment_Amount", "ID")


def fact_loan(inputs: Inputs, statuses=None) -> DataFrame:
    """The loan table of the credit tracker: rows with a real contract number
    (no subtotal or total words), numbered; bank upper-cased, not stripped."""
    spec = sheet_spec("fact_loan")
    df = read_feed(inputs, "fact_loan", statuses=statuses)
    c = F.col("Contract_No")
    df = df.filter(c.isNotNull() & ~contains_any(c, TOTAL_WORDS) & (strip(c) != "")
                   & (F.lower(c) != "nan"))
    df = row_id(df, "ID")
    df = df.withColumn("Bank_Code", F.upper(F.col("Bank_Code")))
    return finish(df, spec, LOAN_COLUMNS)


COLLATERAL_COLUMNS = ("Collateral_Type", "Appraised_Value", "Collateral_Coefficient",
                      "Loan_Value", "Max_Loan_Amount", "Row_ID", "Bank_Code")
UNPLEDGED = "CHƯA ĐƯA VÀO THẾ CHẤP"


def _borrowed(header: str) -> Column:
    pos = F.array_position(F.col("header"), header).cast("int") - 1
    return F.when(pos >= 0, F.get(F.col("cells"), pos))


def fact_collateral(inputs: Inputs, statuses=None) -> DataFrame:
    """Collateral lists: the bank of each lettered heading (first word of the
    asset-name cell) is carried down; numbered or unnumbered asset rows that
    have a type are kept and numbered."""
    spec = sheet_spec("fact_collateral")
    rows = feed_rows(inputs, "fact_collateral", spec, statuses)
    df = mapped_frame(rows, spec, keep_cells=True, keep_header=True)
    stt = _borrowed("Stt")
    name = strip(_borrowed("Tên tài sản"))
    heading = strip(stt).rlike("^[A-Z]$")
    bank = F.when(heading & ~F.upper(name).contains(UNPLEDGED),
                  F.get(F.split(name, r"(?U)\s+"), 0))
    df = df.withColumns({"_stt": stt, "_heading_bank": bank})
    df = fill_down(df, F.col("_heading_bank"), out="Bank_Code")
    df = df.filter(F.col("_stt").isNull() | is_number(F.col("_stt")))
    df = df.filter(F.col("Collateral_Type").isNotNull())
    df = row_id(df, "Row_ID")
    df = df.withColumn("Bank_Code", F.upper(F.col("Bank_Code")))
    return finish(df, spec, COLLATERAL_COLUMNS)


# Markers of the credit-limit block in the summary sheet.
SHORT_TERM = "Ngắn hạn"
LONG_TERM = "Dài hạn"
SUMMARY_TOTAL = ("tổng", "cộng", "total")
# The summary sheet is read without the configured null words: only the
# spreadsheet reader's default missing-value markers apply there.
READER_NULLS: tuple[str, ...] = (
    "", "N/A", "NULL", "null", "None",
    "NA", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def credit_main_rows(inputs: Inputs, statuses=None) -> DataFrame:
    """Upper table of the credit tracker: rows before the first total
    ordinal, bank stripped, blank and total rows dropped."""
    spec = sheet_spec("fact_credit_limit_summary")
    df = read_feed(inputs, "fact_credit_limit_summary", statuses=statuses)
    marker = F.lower(strip(F.col("STT"))).isin(*SUMMARY_TOTAL)
    df = cut_at_marker(df, marker)
    df = df.withColumn("Bank_Code", strip(F.col("Bank_Code")))
    b = F.col("Bank_Code")
    return df.filter(b.isNotNull() & (b != "") & (F.lower(b) != "nan")
                     & ~contains_any(b, TOTAL_WORDS))


def extract_section(inputs: Inputs, statuses=None) -> DataFrame:
    """Short- and long-term credit-limit entries of the summary sheet.

    Walks the sheet in row order with running flags: a ``HMTD … NGẮN HẠN``
    row starts the block and sets the type, ``HMTD … DÀI HẠN`` sets the other
    type, and once started a non-marker row whose column C contains
    ``NGÂN HÀNG`` ends the block for good. Entries are the non-marker rows
    read while the block is open with a numeric or blank ordinal (column B)
    and a bank (column C).
    """
    rows = feed_rows(inputs, "fact_credit_limit_summary", None, statuses) \
        .filter(F.col("sheet_name") == CREDIT_SIDE_SHEET)

    def cell(i: int) -> Column:
        return null_token(F.get(F.col("cells"), i), READER_NULLS)

    text = F.upper(F.concat_ws(" ", F.transform(
        "cells", lambda c: F.coalesce(strip(null_token(c, READER_NULLS)), F.lit("nan")))))
    short = text.contains("HMTD") & (text.contains("NGẮN HẠN") | text.contains("NGAN HAN"))
    long_ = ~short & text.contains("HMTD") & (text.contains("DÀI HẠN") | text.contains("DAI HAN"))
    w = Window.partitionBy(*SHEET_KEY).orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    df = rows.withColumns({
        "_marker": short | long_,
        "_type_here": F.when(short, F.lit(SHORT_TERM)).when(long_, F.lit(LONG_TERM)),
    })
    df = df.withColumns({
        "_started": F.max(F.col("_marker") & short).over(w),
        "limit_type": F.last("_type_here", ignorenulls=True).over(w),
    })
    bank_c = F.coalesce(strip(cell(2)), F.lit(""))
    stop_here = ~F.col("_marker") & F.col("_started") & F.upper(bank_c).contains("NGÂN HÀNG")
    df = df.withColumn("_stopped", F.max(stop_here).over(w))
    ordinal = cell(1)
    bank = strip(cell(2))
    entry = (~F.col("_marker") & F.col("_started") & ~F.col("_stopped")
             & (ordinal.isNull() | is_number(ordinal))
             & bank.isNotNull() & (bank != "") & (F.lower(bank) != "nan")
             & F.col("limit_type").isNotNull())
    return df.filter(entry).select(
        "batch_id", "row_no", ordinal.alias("ordinal"), bank.alias("bank"), "limit_type",
        as_decimal(cell(3)).alias("limit"), as_double(cell(6)).alias("rate"),
        as_decimal(cell(9)).alias("principal"))


def credit_entries(inputs: Inputs, statuses=None) -> DataFrame:
    """Last entry per (batch, bank, type), with the row of its first appearance."""
    e = extract_section(inputs, statuses)
    return e.groupBy("batch_id", "bank", "limit_type").agg(
        F.max_by(F.struct("limit", "rate", "principal"), F.col("row_no")).alias("_v"),
        F.min("row_no").alias("first_row"), F.max("row_no").alias("row_no")
    ).select("batch_id", "bank", "limit_type", "_v.limit", "_v.rate", "_v.principal",
             "first_row", "row_no")


def preferred_lookup(inputs: Inputs, statuses=None, main: DataFrame | None = None) -> DataFrame:
    """Each bank row of the tracker with the limit, type and rate of its
    short-term entry (exact bank text), else of its long-term entry."""
    main = credit_main_rows(inputs, statuses) if main is None else main
    entries = credit_entries(inputs, statuses)
    pick = entries.withColumn("_pref", F.when(F.col("limit_type") == SHORT_TERM, 0).otherwise(1)) \
        .groupBy("batch_id", "bank").agg(
        F.min_by(F.struct("limit", "limit_type", "rate"), F.col("_pref")).alias("_p"))
    return main.join(pick.withColumnRenamed("bank", "Bank_Code"), ["batch_id", "Bank_Code"], "left") \
        .withColumns({"credit_limit": F.col("_p.limit"), "limit_type": F.col("_p.limit_type"),
                      "rate": F.col("_p.rate")}).drop("_p")


CREDIT_COLUMNS = ("Bank_Code", "Granted_Limit", "Principal_Balance", "Remaining_Disbursement",
                  "ID", "Credit_Limit", "Limit_Type", "Interest_Rate")


def fact_credit_limit_summary(inputs: Inputs, statuses=None) -> DataFrame:
    """Per-bank credit limits of the tracker enriched from the summary sheet:
    short-term entry preferred; long-term limits of banks with no long-term
    row are added (in order of first appearance) with remaining = limit −
    principal; rows numbered, then bank codes upper-cased."""
    spec = sheet_spec("fact_credit_limit_summary")
    main = judge_texts(preferred_lookup(inputs, statuses), spec, CREDIT_COLUMNS)
    main = main.withColumns({
        "Granted_Limit": as_decimal(F.col("Granted_Limit")),
        "Principal_Balance": as_decimal(F.col("Principal_Balance")),
        "Remaining_Disbursement": as_decimal(F.col("Remaining_Disbursement")),
        "Credit_Limit": F.col("credit_limit"),
        "Limit_Type": F.col("limit_type"),
        "Interest_Rate": F.col("rate"),
        "_part": F.lit(0), "_ord": F.col("row_no"),
    })
    has_long = main.filter(F.col("Limit_Type") == LONG_TERM).select(
        "batch_id", F.col("Bank_Code").alias("bank")).distinct()
    extra = credit_entries(inputs, statuses).filter(
        (F.col("limit_type") == LONG_TERM) & (F.col("limit") > 0)
    ).join(has_long, ["batch_id", "bank"], "left_anti")
    rows = feed_rows(inputs, "fact_credit_limit_summary", spec, statuses)
    sources = rows.join(mapped_headers(rows, spec).select("batch_id").distinct(), "batch_id", "left_semi") \
        .select("batch_id", "_source_file").distinct()
    extra = extra.join(sources, "batch_id").select(
        "batch_id", "_source_file",
        F.col("bank").alias("Bank_Code"),
        F.col("limit").alias("Granted_Limit"),
        F.col("principal").alias("Principal_Balance"),
        (F.col("limit") - F.col("principal")).cast("decimal(18,2)").alias("Remaining_Disbursement"),
        F.col("limit").alias("Credit_Limit"),
        F.col("limit_type").alias("Limit_Type"),
        F.col("rate").alias("Interest_Rate"),
        F.lit(1).alias("_part"), F.col("first_row").alias("_ord"))
    cols = ["batch_id", "_source_file", "Bank_Code", "Granted_Limit", "Principal_Balance",
            "Remaining_Disbursement", "Credit_Limit", "Limit_Type", "Interest_Rate", "_part", "_ord"]
    both = main.select(*cols, *carried(main)).unionByName(extra.select(*cols), allowMissingColumns=True)
    both = both.withColumn("ID", F.row_number().over(
        Window.partitionBy("batch_id").orderBy("_part", "_ord")))
    both = both.withColumns({"Bank_Code": F.upper(F.col("Bank_Code")),
                             "_batch_id": F.col("batch_id")})
    return both.select(*CREDIT_COLUMNS, "_batch_id", "_source_file", *carried(both))


def cut_rows(inputs: Inputs, statuses=None) -> DataFrame:
    """Tracker rows below header row 1 before the first total ordinal."""
    spec = sheet_spec("fact_credit_limit_summary")
    rows = feed_rows(inputs, "fact_credit_limit_summary", spec, statuses)
    data = rows.filter(F.col("row_no") > spec.header_row)
    marker = F.lower(strip(F.get(F.col("cells"), 0))).isin(*SUMMARY_TOTAL)
    return cut_at_marker(data, marker).select("batch_id", "row_no", "cells")


__all__ = ["fact_term_deposit", "fact_loan", "fact_collateral", "fact_credit_limit_summary",
           "extract_section", "preferred_lookup", "cut_rows", "credit_main_rows"]
