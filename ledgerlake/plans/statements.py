"""Table jobs for financial statements and business plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cast import is_number, strip, zero_fill
from ledgerlake.functions.periods import indicator_code
from ledgerlake.operators.grid import SHEET_KEY, null_token, positions
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import feed_rows, finish, mapped_frame
from ledgerlake.plans.titles import report_dates, sheet_report_dates
from ledgerlake.sources.archive import Inputs

DEFAULT_PLAN_YEAR = 2026


def fact_income_statement(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Monthly income statements: coded lines (``B02-DN_`` codes, one
    character padded), dated by the title's period; a statement without a
    title date gives no rows."""
    spec = sheet_spec("fact_income_statement")
    rows = feed_rows(inputs, "fact_income_statement", spec, statuses)
    df = mapped_frame(rows, spec)
    c = F.col("Indicator_Code")
    df = df.filter(c.isNotNull() & (strip(c) != "") & (F.lower(c) != "nan"))
    df = df.withColumn("Indicator_Code", indicator_code(c, "income"))
    df = df.join(report_dates(rows, "income").filter(F.col("report_date").isNotNull()),
                 list(SHEET_KEY)).withColumn("Month", F.col("report_date"))
    df = df.withColumn("YTD_Amount", F.col("Current_Period_Amount"))
    out = finish(df, spec, ("Indicator_Code", "Indicator_Name", "Current_Period_Amount", "Month",
                            "YTD_Amount") + (("unit_code",) if keep_unit else ()),
                 skip_cast=())
    return out.withColumn("YTD_Amount", F.col("Current_Period_Amount"))


def fact_balance_sheet(inputs: Inputs, statuses=None, keep_unit: bool = False) -> DataFrame:
    """Balance sheets: lines whose code is three or more digits (``B01-DN_``
    codes), both balances zero-filled, dated by the title's ``tại ngày``
    phrase; a sheet without one gives no rows."""
    spec = sheet_spec("fact_balance_sheet")
    rows = feed_rows(inputs, "fact_balance_sheet", spec, statuses)
    df = mapped_frame(rows, spec)
    df = df.withColumn("Indicator_Code", indicator_code(F.col("Indicator_Code"), "balance")) \
        .filter(F.col("Indicator_Code").isNotNull())
    df = df.withColumns({"Ending_Balance": zero_fill(F.col("Ending_Balance")),
                         "Beginning_Balance": zero_fill(F.col("Beginning_Balance"))})
    df = df.join(report_dates(rows, "balance").filter(F.col("report_date").isNotNull()),
                 list(SHEET_KEY)).withColumn("Reporting_Date", F.col("report_date"))
    return finish(df, spec, ("Indicator_Code", "Ending_Balance", "Beginning_Balance",
                             "Reporting_Date") + (("unit_code",) if keep_unit else ()),
                  skip_cast=("Ending_Balance", "Beginning_Balance"))


def undated_statements(inputs: Inputs) -> DataFrame:
    """``batch_id`` of every statement whose title gives no date: it cannot be
    loaded."""
    found = [sheet_report_dates(feed_rows(inputs, feed, sheet_spec(feed)), profile)
             for feed, profile in (("fact_income_statement", "income"), ("fact_balance_sheet", "balance"))]
    return found[0].unionByName(found[1]).filter(F.col("report_date").isNull()).select("batch_id")


MONTH_HEADER = r"(?i)^T([0-9]{1,2})$"


def _first_pos(header: Column, test) -> Column:
    hits = F.filter(positions(F.size(header)), lambda i: test(F.get(header, i)))
    return F.coalesce(F.get(hits, 0), F.lit(-1))


def plan_layout(inputs: Inputs, spec_index: int, year: int) -> DataFrame:
    """Data rows of one plan sheet with its layout found from the header:
    ``_code_pos``, ``_annual_pos`` (first header containing the year) and
    ``_m1``…``_m12`` (first header ``T<m>``, any case), -1 when absent."""
    spec = sheet_spec("fact_business_plan", spec_index)
    rows = feed_rows(inputs, "fact_business_plan", spec)
    df = mapped_frame(rows, spec, keep_cells=True, keep_header=True)
    h = F.col("header")
    y = str(year)
    layout = {
        "_annual_pos": _first_pos(h, lambda c: c.contains(y) | F.upper(c).isin(f"NĂM {y}", f"NAM {y}")),
        "_mso_pos": _first_pos(h, lambda c: F.lower(c) == "mã số"),
    }
    for m in range(1, 13):
        layout[f"_m{m}"] = _first_pos(
            h, lambda c, m=m: c.rlike(MONTH_HEADER)
            & (F.regexp_extract(c, MONTH_HEADER, 1).cast("int") == m))
    return df.withColumns(layout).drop("header")


def _cell(pos: Column) -> Column:
    return F.when(pos >= 0, F.get(F.col("cells"), pos))


def _month_values(year: int) -> Column:
    """Array of (month, text) for the month columns present."""
    items = [F.when(F.col(f"_m{m}") >= 0, F.struct(F.make_date(F.lit(year), F.lit(m), F.lit(1))
                                                     .alias("month"),
                                                     _cell(F.col(f"_m{m}")).alias("text")))
             for m in range(1, 13)]
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def _amount(text: Column) -> Column:
    """A plan figure: the cell as a number, 0 when null or not numeric."""
    return F.coalesce(F.when(is_number(text), strip(text).try_cast("decimal(18,2)")),
                      F.lit(0).cast("decimal(18,2)"))


def unpivot_months(inputs: Inputs, year: int = DEFAULT_PLAN_YEAR) -> DataFrame:
    """Month columns of the income and balance plan sheets as one row per
    (data row, month column present); gaps are zero, no row is dropped."""
    parts = []
    for idx in (0, 1):
        df = plan_layout(inputs, idx, year)
        parts.append(df.select("batch_id", "sheet_name", "row_no",
                               F.explode(_month_values(year)).alias("_mv")))
    out = parts[0].unionByName(parts[1])
    return out.select("batch_id", "sheet_name", "row_no", F.col("_mv.month").alias("month"),
                      _amount(F.col("_mv.text")).alias("value"))


def _annual_twelfth(text: Column) -> Column:
    """Annual figure divided by 12, stored at 2 places (0 when not numeric)."""
    annual = F.when(is_number(text), strip(text).try_cast("decimal(38,10)"))
    return F.coalesce((annual / F.lit(12)).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def annual_fallback(inputs: Inputs, year: int = DEFAULT_PLAN_YEAR) -> DataFrame:
    """Balance-plan rows: a row with no numeric month gets annual / 12 in
    every month column (0 without an annual figure); other rows keep their
    cells, gaps as 0."""
    df = plan_layout(inputs, 1, year)
    return _balance_months(df, year).select("batch_id", "row_no", "month", "value")


def _balance_months(df: DataFrame, year: int) -> DataFrame:
    mv = _month_values(year)
    has_month = F.exists(mv, lambda s: is_number(s.getField("text")))
    df = df.withColumns({"_has_month": has_month,
                         "_twelfth": _annual_twelfth(_cell(F.col("_annual_pos")))})
    df = df.select("*", F.explode(mv).alias("_mv"))
    return df.withColumns({
        "month": F.col("_mv.month"),
        "value": F.when(F.col("_has_month"), _amount(F.col("_mv.text"))).otherwise(F.col("_twelfth")),
    })


def spread_annual(inputs: Inputs, year: int = DEFAULT_PLAN_YEAR) -> DataFrame:
    """Turnover targets: every row with a code becomes twelve monthly rows of
    annual / 12 rounded half-even to 6 places, stored at 2 places. A sheet
    without an annual column gives no rows."""
    df = plan_layout(inputs, 2, year).filter(F.col("_annual_pos") >= 0)
    df = df.withColumn("code", strip(F.get(F.col("cells"), 0))).filter(F.col("code").isNotNull())
    return _spread(df, year).select("batch_id", "row_no", "code", "month", "value")


def _spread(df: DataFrame, year: int) -> DataFrame:
    text = _cell(F.col("_annual_pos"))
    annual = F.coalesce(F.when(is_number(text), strip(text).try_cast("double")), F.lit(0.0))
    monthly = F.bround(annual / F.lit(12.0), 6).cast("decimal(18,2)")
    months = F.sequence(F.lit(1), F.lit(12))
    return df.withColumn("_v", monthly).select(
        "*", F.explode(months).alias("_m")).withColumns({
            "month": F.make_date(F.lit(year), F.col("_m"), F.lit(1)),
            "value": F.col("_v")})


def fact_business_plan(inputs: Inputs, year: int = DEFAULT_PLAN_YEAR) -> DataFrame:
    """Business plans as monthly targets per indicator from the three sheets:
    income plan (``Mã số`` code, months only), balance plan (first-column
    code, annual spread over empty rows) and turnover targets (annual / 12)."""
    out_cols = ("sheet_name", "Indicator_Code", "Month", "Target_Amount", "_batch_id",
                "_source_file")
    # income plan
    inc = plan_layout(inputs, 0, year).filter(F.col("_mso_pos") >= 0)
    code = _cell(F.col("_mso_pos"))
    inc = inc.filter(code.isNotNull() & (F.lower(strip(code)) != "mã số"))
    inc = inc.withColumn("Indicator_Code", indicator_code(code, "plan_income")) \
        .filter(F.col("Indicator_Code").isNotNull())
    inc = inc.select("*", F.explode(_month_values(year)).alias("_mv")).withColumns({
        "Month": F.col("_mv.month"), "Target_Amount": _amount(F.col("_mv.text"))})
    # balance plan
    bal = plan_layout(inputs, 1, year)
    code = F.get(F.col("cells"), 0)
    bal = bal.filter(code.isNotNull() & (strip(code) != ""))
    bal = bal.withColumn("Indicator_Code", indicator_code(code, "plan_balance")) \
        .filter(F.col("Indicator_Code").isNotNull())
    bal = _balance_months(bal, year).withColumns({"Month": F.col("month"),
                                                   "Target_Amount": F.col("value")})
    # turnover targets
    tv = plan_layout(inputs, 2, year).filter(F.col("_annual_pos") >= 0)
    code = strip(F.get(F.col("cells"), 0))
    tv = tv.filter(code.isNotNull() & (code != "") & (F.lower(code) != "mã"))
    tv = _spread(tv.withColumn("Indicator_Code", code), year).withColumns({
        "Month": F.col("month"), "Target_Amount": F.col("value")})
    parts = [p.withColumn("_batch_id", F.col("batch_id")).select(*out_cols) for p in (inc, bal, tv)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


__all__ = ["fact_income_statement", "fact_balance_sheet", "fact_business_plan",
           "unpivot_months", "annual_fallback", "spread_annual", "null_token"]
