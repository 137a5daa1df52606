"""Dates read from report title phrases, and financial-statement line codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.cast import col_of, strip

# Title phrases that carry a report date (case ignored, Unicode letters).
UNTIL_DAY = r"(?iU)đến ngày\s+([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
MONTH_YEAR = r"(?iU)tháng\s+([0-9]{1,2})\s+năm\s+([0-9]{4})"
AT_DAY = r"(?iU)tại\s+ngày\s+([0-9]{1,2})\s+tháng\s+([0-9]{1,2})\s+năm\s+([0-9]{4})"

PROFILES = ("inventory", "income", "balance")


def _until_day(c) -> tuple[Column, Column]:
    text = F.regexp_extract(c, UNTIL_DAY, 1)
    return text != "", F.try_to_date(text, "d/M/yyyy")


def _month_end(c) -> tuple[Column, Column]:
    month = F.regexp_extract(c, MONTH_YEAR, 1)
    year = F.regexp_extract(c, MONTH_YEAR, 2)
    first = F.try_to_date(F.concat_ws("-", year, month, F.lit("1")), "yyyy-M-d")
    return month != "", F.last_day(first)


def _at_day(c) -> tuple[Column, Column]:
    day = F.regexp_extract(c, AT_DAY, 1)
    month = F.regexp_extract(c, AT_DAY, 2)
    year = F.regexp_extract(c, AT_DAY, 3)
    d = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    return day != "", d


def title_date(c, profile: str) -> tuple[Column, Column]:
    """Date a title cell gives under ``profile`` and whether the cell ends the
    scan without a date.

    Returns ``(date, stop)``. ``inventory`` tries ``đến ngày d/M/yyyy`` and then
    ``tháng M năm yyyy`` (month end), skipping invalid dates. ``income`` takes
    the ``đến ngày`` date only from a cell mentioning ``kỳ kế toán`` or
    ``từ ngày`` and the month form only from one mentioning ``kỳ kế toán``; an
    invalid date there stops the scan. ``balance`` reads
    ``tại ngày d tháng M năm yyyy`` and skips invalid dates.
    """
    c = col_of(c)
    if profile == "inventory":
        s = strip(c)
        _, d1 = _until_day(s)
        _, d2 = _month_end(s)
        return F.coalesce(d1, d2), F.lit(False)
    if profile == "income":
        low = F.lower(c)
        has_period = low.contains("kỳ kế toán")
        m1, d1 = _until_day(low)
        m2, d2 = _month_end(c)
        first = has_period | low.contains("từ ngày")
        use1 = first & m1
        use2 = ~use1 & has_period & m2
        date = F.when(use1, d1).when(use2, d2)
        stop = (use1 & d1.isNull()) | (use2 & d2.isNull())
        return date, stop
    if profile == "balance":
        _, d = _at_day(c)
        return F.when(F.lower(c).contains("tại ngày"), d), F.lit(False)
    raise ValueError(f"unknown title profile {profile!r}")


def parse_period_text(c, profile: str) -> Column:
    """The date a single title phrase gives under ``profile`` (null if none)."""
    date, stop = title_date(c, profile)
    return F.when(~stop, date)


# Prefixes of the two statements' line codes.
B01 = "B01-DN_"
B02 = "B02-DN_"


def _drop_point_zero(c) -> Column:
    return F.regexp_replace(strip(c), r"\.0$", "")


def indicator_code(c, profile: str) -> Column:
    """Normalise and prefix a statement line code.

    * ``balance``: strip, drop a trailing ``.0``; three or more digits only.
    * ``income``: strip, drop a trailing ``.0``, pad a one-character code.
    * ``plan_income``: integer part of a numeric code, else null.
    * ``plan_balance``: integer part of a numeric code, else the stripped text.
    """
    c = col_of(c)
    if profile == "balance":
        t = _drop_point_zero(c)
        return F.when(t.rlike(r"(?U)^\d{3,}$"), F.concat(F.lit(B01), t))
    if profile == "income":
        t = _drop_point_zero(c)
        t = F.when(F.length(t) == 1, F.concat(F.lit("0"), t)).otherwise(t)
        return F.when(c.isNotNull(), F.concat(F.lit(B02), t))
    s = strip(c)
    numeric = s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    integer_part = F.when(numeric, _integer_part(s))
    if profile == "plan_income":
        return F.when(integer_part.isNotNull(), F.concat(F.lit(B02), integer_part))
    if profile == "plan_balance":
        return F.concat(F.lit(B01), F.coalesce(integer_part, s))
    raise ValueError(f"unknown code profile {profile!r}")


def _integer_part(s: Column) -> Column:
    """Integer part (toward zero) of numeric text, as text without a fraction."""
    d = s.try_cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d),
                  F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("decimal(38,0)").cast("string"))
