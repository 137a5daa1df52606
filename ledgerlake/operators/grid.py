"""Operators over the sheet grid.

The grid has one row per physical sheet row::

    path, batch_id, sheet_index, sheet_name, row_no, cells array<string>

A sheet is identified by ``(batch_id, sheet_index)`` (a batch is made from
one file, so the path adds nothing to the key) and its rows are ordered by
``row_no``. Row order carries meaning in these reports, so every
order-dependent step is a window partitioned by the sheet key; a worksheet
holds at most 1,048,576 rows, which bounds the largest window partition
whatever the total data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cast import col_of, strip

SHEET_KEY = ("batch_id", "sheet_index")

# Cell texts read as null: the configured words plus the spreadsheet
# reader's default missing-value markers.
NULL_TOKENS: tuple[str, ...] = (
    "", "N/A", "NULL", "null", "None", "-",
    "NA", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def sheet_window(key: Sequence[str] = SHEET_KEY, order: str = "row_no") -> Window:
    return Window.partitionBy(*key).orderBy(order)


def null_token(c, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """The cell text, or null when it equals a null token exactly."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def null_tokens(grid: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace cells equal to a null token by real nulls; lengths unchanged."""
    toks = F.array(*[F.lit(t) for t in tokens])
    return grid.withColumn(
        "cells", F.transform("cells", lambda c: F.when(~F.array_contains(toks, c), c)))


def drop_blank_rows(grid: DataFrame, positions: Sequence[int] | None = None,
                    tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Keep rows having at least one cell that is neither null nor a null
    token, optionally looking only at some 0-based positions."""
    toks = F.array(*[F.lit(t) for t in tokens])
    if positions is None:
        cells = F.col("cells")
    else:
        cells = F.array(*[F.get(F.col("cells"), p) for p in positions])
    filled = F.exists(cells, lambda c: c.isNotNull() & ~F.array_contains(toks, c))
    return grid.filter(filled)


def select_sheet(grid: DataFrame, name: str | None = None, index: int | None = 0) -> DataFrame:
    """Rows of the sheet named ``name`` (exact), else of 0-based ``index``."""
    if name is not None:
        return grid.filter(F.col("sheet_name") == name)
    return grid.filter(F.col("sheet_index") == index)


def preview_rows(grid: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` physical rows of every sheet, unchanged."""
    return grid.filter(F.col("row_no") <= n)


def _unnamed(i: Column, suffix: str = "") -> Column:
    return F.concat(F.lit("Unnamed: "), i.cast("string"), F.lit(suffix))


def header_row_names(cells: Column) -> Column:
    """Column names of a one-row header: each cell stripped; an empty header
    cell is named ``Unnamed: <position>``."""
    return F.transform(
        cells,
        lambda c, i: F.when(c.isNull() | (c == ""), _unnamed(i)).otherwise(strip(c)))


def positions(n: Column) -> Column:
    """0 to n - 1; no position when ``n`` is 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def two_row_names(top: Column, bottom: Column) -> Column:
    """Column names of a two-row header, ``top_bottom`` or ``top``.

    A null top cell (the rest of a merged cell) takes the label on its left;
    a null bottom cell takes the bottom label on its left while the top label
    is carried, never across a new top label. The name is the top label when
    the bottom is blank, ``nan`` or an ``Unnamed`` placeholder.
    """
    idx = positions(F.greatest(F.size(top), F.size(bottom)))

    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    def last_top(i: Column) -> Column:
        # label of the nearest top cell at or before i that is filled
        return F.aggregate(
            F.sequence(F.lit(0), i), F.lit(None).cast("string"),
            lambda acc, j: F.when(blank(F.get(top, j)), acc).otherwise(F.get(top, j)))

    def last_bottom(i: Column) -> Column:
        # carried bottom label, reset where a new top label starts
        return F.aggregate(
            F.sequence(F.lit(0), i), F.lit(None).cast("string"),
            lambda acc, j: F.when(~blank(F.get(top, j)) & (j > 0), F.get(bottom, j))
                            .when(blank(F.get(bottom, j)), acc)
                            .otherwise(F.get(bottom, j)))

    def name(i: Column) -> Column:
        t = last_top(i)
        b = F.when(i == 0, F.get(bottom, 0)).otherwise(last_bottom(i))
        t_txt = F.when(blank(t), _unnamed(i, "_level_0")).otherwise(strip(t))
        b_txt = strip(b)
        plain = blank(b) | (b_txt == "") | (F.lower(b_txt) == "nan") | b_txt.contains("Unnamed")
        return F.when(plain, t_txt).otherwise(F.concat(t_txt, F.lit("_"), b_txt))

    return F.transform(idx, name)


def header_names(grid: DataFrame, header_row: int, two_rows: bool = False,
                 key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """One row per sheet that has its header row: ``key..., header`` where
    ``header`` is the list of column names.

    Only header rows are aggregated, so the higher-order functions that
    build names run once per sheet, not once per data row.
    """
    rows = (header_row, header_row + 1) if two_rows else (header_row,)
    h = grid.filter(F.col("row_no").isin(*rows)).groupBy(*key).agg(
        F.max(F.when(F.col("row_no") == header_row, F.col("cells"))).alias("_top"),
        F.max(F.when(F.col("row_no") == header_row + 1, F.col("cells"))).alias("_bottom"),
    ).filter(F.col("_top").isNotNull())
    if two_rows:
        bottom = F.coalesce(F.col("_bottom"), F.array().cast("array<string>"))
        names = two_row_names(F.col("_top"), bottom)
    else:
        names = header_row_names(F.col("_top"))
    return h.select(*key, names.alias("header"))


def promote_header(grid: DataFrame, header_row: int, key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """Rows below the 1-based ``header_row`` of each sheet, carrying that
    row's cells stripped as ``header`` (null cells stay null)."""
    h = grid.filter(F.col("row_no") == header_row).groupBy(*key).agg(
        F.max("cells").alias("_h")).select(
        *key, F.transform("_h", lambda c: strip(c)).alias("header"))
    data = grid.filter(F.col("row_no") > header_row)
    return data.join(h, list(key))


def flatten_header(grid: DataFrame, header_row: int, key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """One row per (sheet, position) of the two-row header at ``header_row``
    and ``header_row + 1``, with the combined column name."""
    names = header_names(grid, header_row, two_rows=True, key=key)
    return names.select(*key, F.posexplode("header").alias("position", "name"))


def fill_down(df: DataFrame, value: Column, out: str = "carried",
              reset: Column | None = None, key: Sequence[str] = SHEET_KEY,
              order: str = "row_no") -> DataFrame:
    """Carry ``value`` (null on rows that are not headings) down the sheet:
    each row gets the value of the latest heading at or before it. Rows above
    the first heading get null. A row where ``reset`` holds sets it to null."""
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    if reset is None:
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    # a reset row is a heading whose value is null; carry the latest heading row
    heading = F.when(reset, F.struct(F.lit(None).cast("string").alias("v"))).when(
        value.isNotNull(), F.struct(value.cast("string").alias("v")))
    return df.withColumn(out, F.last(heading, ignorenulls=True).over(w).getField("v"))


def row_id(df: DataFrame, out: str = "ID", key: Sequence[str] = SHEET_KEY,
           order: str = "row_no") -> DataFrame:
    """Gap-free 1-based numbering of the (already filtered) rows of each sheet."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*key).orderBy(order)))


def cut_at_marker(df: DataFrame, is_marker: Column, key: Sequence[str] = SHEET_KEY,
                  order: str = "row_no") -> DataFrame:
    """Drop the first marker row of each sheet and every row after it; keep
    the whole sheet when it has no marker."""
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.max(F.coalesce(is_marker, F.lit(False)).cast("int")).over(w)
    return df.withColumn("_cut", seen).filter(F.col("_cut") == 0).drop("_cut")
