"""Report dates read from the title block of a sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import title_date
from ledgerlake.operators.grid import SHEET_KEY

# Title rows scanned per profile.
TITLE_ROWS = {"inventory": 10, "income": 15, "balance": 15}


def report_dates(rows: DataFrame, profile: str) -> DataFrame:
    """``batch_id, sheet_index, report_date`` for each sheet whose title
    block gives a date under ``profile``.

    Cells of the first rows are scanned row by row, left to right; the first
    cell that gives a date wins (``min_by`` on the cell's position). Under
    the income profile an invalid date ends the scan without a date.
    """
    n = TITLE_ROWS[profile]
    cells = rows.filter(F.col("row_no") <= n).select(
        *SHEET_KEY, "row_no", F.posexplode("cells").alias("pos", "cell")
    ).filter(F.col("cell").isNotNull())
    date, stop = title_date(F.col("cell"), profile)
    events = cells.select(*SHEET_KEY, "row_no", "pos", date.alias("d"), stop.alias("stop")) \
        .filter(F.col("d").isNotNull() | F.col("stop"))
    first = events.groupBy(*SHEET_KEY).agg(
        F.min_by(F.struct("d", "stop"), F.struct("row_no", "pos")).alias("_first"))
    return first.select(
        *SHEET_KEY,
        F.when(~F.col("_first.stop"), F.col("_first.d")).alias("report_date"))


def sheet_report_dates(rows: DataFrame, profile: str) -> DataFrame:
    """One row per sheet of ``rows`` with its report date, null when the
    title gives none."""
    sheets = rows.select(*SHEET_KEY).distinct()
    return sheets.join(report_dates(rows, profile), list(SHEET_KEY), "left") \
        .withColumn("profile", F.lit(profile))
