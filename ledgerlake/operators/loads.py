"""Load modes as pure functions ``(stored table, batch) -> new contents``.

Each function returns a DataFrame; writers in :mod:`ledgerlake.plans.store`
persist it. Keeping the decision separate from the write lets a job compute
the whole replacement before touching any table, and lets the same rules be
checked against small hand-built tables.

Row units: a row belongs to the unit of its batch (second segment of the
batch's landing path); period replacement never touches other units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Date columns that scope a dated batch, in order of preference.
DATE_COLUMNS = ("Posting_Date", "Snapshot_Date", "Month", "Reporting_Date", "Invoice_Date")


class LoadError(RuntimeError):
    """A batch that cannot be loaded by its mode; the target stays unchanged."""


def date_column(columns: Sequence[str]) -> str | None:
    """First present column among :data:`DATE_COLUMNS`."""
    for c in DATE_COLUMNS:
        if c in columns:
            return c
    return None


def stamp_lineage(df: DataFrame, clock, batch_col: str = "batch_id",
                  path_col: str = "path") -> DataFrame:
    """Add ``_source_file`` (base name of the path), ``_loaded_at`` (the given
    clock, UTC without zone) and ``_batch_id``."""
    return df.withColumns({
        "_source_file": F.regexp_extract(F.col(path_col), r"([^/]*)$", 1),
        "_loaded_at": F.lit(clock).cast("timestamp_ntz"),
        "_batch_id": F.col(batch_col),
    })


def period_bounds(df: DataFrame, batch_col: str = "_batch_id") -> DataFrame:
    """``batch, date_column, min_date, max_date`` per batch of a dated table,
    over non-null values (both null when every date is null)."""
    dc = date_column(df.columns)
    if dc is None:
        raise LoadError("the table has no date column")
    return df.groupBy(batch_col).agg(
        F.lit(dc).alias("date_column"),
        F.min(dc).alias("min_date"),
        F.max(dc).alias("max_date"),
    )


def _empty(df: DataFrame) -> bool:
    return df.isEmpty()


def _aligned(target: DataFrame, batch: DataFrame) -> DataFrame:
    return target.unionByName(batch, allowMissingColumns=True)


def exclusive_running_total(df: DataFrame, order: Sequence[str], value: str,
                            out: str = "_offset") -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows before this one in
    ``order`` (ties must not exist in ``order``).

    Distributed prefix sum: rows are range-partitioned by ``order``; each
    partition sums locally and the per-partition totals (one row per
    partition, a bounded set) give each partition its starting offset.
    """
    staged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    staged = staged.checkpoint()
    local = staged.withColumn(
        "_local", F.coalesce(F.sum(value).over(
            Window.partitionBy("_pid").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = staged.groupBy("_pid").agg(F.sum(value).alias("_ptotal"))
    starts = totals.withColumn(
        "_pstart", F.coalesce(F.sum("_ptotal").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_pstart")
    return (local.join(F.broadcast(starts), "_pid")
            .withColumn(out, (F.col("_pstart") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_pstart"))


def assign_ids(df: DataFrame, start: Column | int, group: Sequence[str],
               group_order: Sequence[str], row_order: Sequence[str],
               out: str = "_id") -> DataFrame:
    """Gap-free ``out`` = ``start`` + position in insert order.

    Insert order is ``group_order`` between groups (e.g. batch then sheet)
    and ``row_order`` within a group. Positions are computed as the group's
    offset (a distributed prefix sum over per-group counts) plus the row's
    rank inside its group, so no step sees all rows at once.
    """
    counts = df.groupBy(*group).agg(*[F.first(c).alias(c) for c in group_order if c not in group],
                                    F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_running_total(counts, [*group_order], "_n").select(*group, "_offset")
    ranked = df.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(*row_order)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranked.join(offsets, list(group))
            .withColumn(out, (start_col + F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_offset", "_rank"))


def max_id(target: DataFrame, col: str = "_id") -> Column:
    """Stored maximum id as a scalar subquery-like literal (0 when empty)."""
    row = target.agg(F.max(col).alias("m")).first()
    return F.lit(int(row["m"]) if row and row["m"] is not None else 0).cast("bigint")


def load_overwrite(target: DataFrame, batch: DataFrame, order: Sequence[str],
                   restart: bool = False, id_col: str = "_id") -> DataFrame:
    """Replace the table by the batch. ``_id`` is 1..m in batch order with
    ``restart``, else continues after the stored maximum. An empty batch
    changes nothing."""
    if _empty(batch):
        return target
    start = F.lit(0).cast("bigint") if restart else max_id(target, id_col)
    return _with_ids(batch, start, order, id_col)


def load_append(target: DataFrame, batch: DataFrame, order: Sequence[str],
                id_col: str = "_id") -> DataFrame:
    """Keep every stored row and add every batch row, ``_id`` continuing
    after the stored maximum in batch order."""
    if _empty(batch):
        return target
    added = _with_ids(batch, max_id(target, id_col), order, id_col)
    return _aligned(target, added)


def _with_ids(batch: DataFrame, start: Column, order: Sequence[str], id_col: str) -> DataFrame:
    """Number the rows in ``order`` from ``start`` + 1."""
    placed = exclusive_running_total(batch.withColumn("_one", F.lit(1)), order, "_one", "_before")
    return placed.withColumn(id_col, (start + F.col("_before") + 1).cast("bigint")).drop("_one", "_before")


def load_replace_range(target: DataFrame, batch: DataFrame, unit_col: str = "unit_code",
                       batch_col: str = "_batch_id") -> DataFrame:
    """Delete stored rows of the batch's unit dated within the batch's
    ``[min, max]`` (also days the batch lacks) and the null-dated rows of the
    same batch id, then add the batch. An empty batch changes nothing; a
    batch without any date raises :class:`LoadError`."""
    if _empty(batch):
        return target
    dc = date_column(batch.columns)
    bounds = batch.groupBy(unit_col).agg(
        F.min(dc).alias("_lo"), F.max(dc).alias("_hi"),
        F.collect_set(batch_col).alias("_ids"))
    b = bounds.collect()
    if any(r["_lo"] is None for r in b):
        raise LoadError("a dated batch has no date in " + dc)
    keep = F.lit(True)
    for r in b:
        same_unit = F.col(unit_col) == F.lit(r[unit_col])
        in_range = F.col(dc).between(F.lit(r["_lo"]), F.lit(r["_hi"]))
        reload_null = F.col(dc).isNull() & F.col(batch_col).isin(*r["_ids"])
        keep = keep & ~(same_unit & F.coalesce(in_range | reload_null, F.lit(False)))
    return _aligned(target.filter(keep), batch)


def load_replace_period(target: DataFrame, batch: DataFrame, grain: str = "month",
                        unit_col: str = "unit_code") -> DataFrame:
    """Replace the stored rows of the batch's latest date (``day``) or of
    that date's calendar month (``month``) in the batch's unit, then add the
    batch. Null-dated stored rows survive; an empty batch changes nothing."""
    if _empty(batch):
        return target
    dc = date_column(batch.columns)
    latest = batch.groupBy(unit_col).agg(F.max(dc).alias("_d")).collect()
    if any(r["_d"] is None for r in latest):
        raise LoadError("a periodic batch has no date in " + dc)
    keep = F.lit(True)
    for r in latest:
        d = F.lit(r["_d"])
        if grain == "day":
            hit = F.col(dc) == d
        elif grain == "month":
            hit = F.trunc(F.col(dc), "month") == F.trunc(d, "month")
        else:
            raise ValueError(f"unknown grain {grain!r}")
        keep = keep & ~((F.col(unit_col) == F.lit(r[unit_col])) & F.coalesce(hit, F.lit(False)))
    return _aligned(target.filter(keep), batch)


def load_replace_where(target: DataFrame, condition: Column,
                       batch: DataFrame | None = None) -> DataFrame:
    """Delete rows where ``condition`` is true (null counts as false), then
    add the batch if given. An empty batch in insert mode changes nothing."""
    if batch is not None and _empty(batch):
        return target
    survivors = target.filter(~F.coalesce(condition, F.lit(False)))
    return survivors if batch is None else _aligned(survivors, batch)


def load_upsert(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str],
                id_col: str = "_id") -> DataFrame:
    """Merge on ``key``: a stored row whose key equals a batch row's takes
    every non-key value of that row (nulls too) and keeps its ``_id``; other
    batch rows (and null keys) are inserted with new ids (the stored maximum
    plus their position in the batch); unmatched stored
    rows stay. Two batch rows with one non-null key raise :class:`LoadError`."""
    if _empty(batch):
        return target
    dup = batch.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
    if not dup.isEmpty():
        raise LoadError(f"the batch repeats a value of {key}")
    value_cols = [c for c in batch.columns if c != key and c != id_col]
    matched_ids = target.select(key, id_col).filter(F.col(key).isNotNull())
    updated = batch.join(matched_ids, key, "inner")
    untouched = target.join(batch.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
    # A new row's id is its position in the whole batch, after the stored ids.
    inserts = _with_ids(batch, max_id(target, id_col), order, id_col) \
        .join(matched_ids.select(key), key, "left_anti")
    cols = target.columns
    return (untouched.select(*cols)
            .unionByName(updated.select(*[c for c in cols if c in [key, id_col, *value_cols]]),
                         allowMissingColumns=True)
            .unionByName(inserts, allowMissingColumns=True)
            .select(*cols))


def replay_in_order(rows: DataFrame, batch_order: DataFrame, unit_col: str = "unit_code",
                    batch_col: str = "_batch_id", stage: bool = True) -> DataFrame:
    """Load many dated batches at once with the result of loading them one
    after another by range replacement.

    ``batch_order`` has ``batch_col``, ``unit_col`` and the ordering columns
    ``created_at`` and ``batch_id``. A row of batch b survives unless a later
    batch of the same unit has a date range covering the row's date; rows
    with a null date survive.

    Each batch's range is expanded to its days (bounded by the calendar, not
    by the data), the latest batch per (unit, day) is picked, and a row
    survives when its own batch is that latest one: one equi-join instead of
    a range join, so a hot unit does not meet every batch of its unit.
    With ``stage`` the rows are first written to the shared checkpoint
    folder, which also cuts their lineage.
    """
    dc = date_column(rows.columns)
    if stage:
        # rows are read three times (bounds, dated, undated): compute them once
        rows = rows.checkpoint()
    bounds = rows.groupBy(batch_col).agg(F.min(dc).alias("_lo"), F.max(dc).alias("_hi")) \
        .filter(F.col("_lo").isNotNull())
    days = (bounds.join(batch_order, batch_col)
            .select(unit_col, batch_col,
                    F.struct("created_at", "batch_id").alias("_ord"),
                    F.explode(F.sequence("_lo", "_hi")).alias("_day")))
    latest = days.groupBy(unit_col, "_day").agg(
        F.max_by(batch_col, "_ord").alias("_winner"))
    dated = rows.filter(F.col(dc).isNotNull()).join(
        latest.withColumnRenamed("_day", dc), [unit_col, dc], "left") \
        .filter(F.col("_winner") == F.col(batch_col)).drop("_winner")
    return dated.unionByName(rows.filter(F.col(dc).isNull()))


def period_partition(col: str) -> Column:
    """Month partition value (``yyyy-MM``) of a date column."""
    return F.date_format(F.col(col), "yyyy-MM")
