"""The standard reading of a feed's sheets, shared by every table job.

For each batch of a feed: pick the sheet(s), take the header row(s) as
column names (two rows joined ``top_bottom``), keep the rows below as data,
map the declared source headers to their columns as text with null tokens
applied. A sheet lacking one of its mapped headers gives no rows. The job
then applies its own rules, casts the mapped columns leniently and drops rows
that are null in every output column.

The only shuffle is on the sheet key: header rows are aggregated per sheet
and joined back to the data rows, and the windows of the table jobs reuse
that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cast import cast_declared
from ledgerlake.operators.grid import SHEET_KEY, header_names, null_token
from ledgerlake.plans.feeds import SheetSpec, feed
from ledgerlake.plans.limits import carried, judge_numbers, judge_texts
from ledgerlake.sources.archive import Inputs, base_name, unit_of_path

# Columns that say where a row comes from. They are filled in blank rows too.
PROVENANCE = ("unit_code", "batch_id", "sheet_name", "sheet_index", "row_no", "_key", "_name_key")
# Sheet rows that one task sorts, about: they take some hundred MB of memory.
ROWS_PER_TASK = 250_000
BATCH_COLUMNS = ("batch_id", "file_id", "file_date", "created_at", "status")


def feed_batches(inputs: Inputs, file_id: str) -> DataFrame:
    """Registry rows of one feed."""
    return inputs.batches.filter(F.col("file_id") == file_id).select(*BATCH_COLUMNS)


def feed_rows(inputs: Inputs, file_id: str, spec: SheetSpec | None = None,
              statuses: Sequence[str] | None = None) -> DataFrame:
    """Sheet rows of every batch of ``file_id`` (optionally only batches with
    one of ``statuses``), restricted to the spec's sheet, with the batch's
    registry columns, its unit and the file's base name. The registry decides
    which feed a batch belongs to, whatever its id looks like."""
    batches = feed_batches(inputs, file_id)
    if statuses is not None:
        batches = batches.filter(F.col("status").isin(*statuses))
    rows = inputs.rows_of(file_id)
    if spec is not None and not spec.all_sheets:
        if spec.sheet_name is not None:
            rows = rows.filter(F.col("sheet_name") == spec.sheet_name)
        else:
            rows = rows.filter(F.col("sheet_index") == spec.sheet_index)
    rows = rows.join(batches, "batch_id").withColumns({
        "unit_code": unit_of_path("path"),
        "_source_file": base_name("path"),
    })
    return dealt_by_sheet(rows, inputs.row_count(file_id))


def dealt_by_sheet(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in so many partitions of whole sheets that a task sorts about
    ``ROWS_PER_TASK`` of them, however large the archive is. Fewer rows are left to
    the session's own number of partitions."""
    tasks = count // ROWS_PER_TASK
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(tasks, *SHEET_KEY)


def field_positions(header: Column, spec: SheetSpec) -> dict[str, Column]:
    """0-based position of each mapped source header (first match), or -1."""
    return {f"_pos_{i}": F.array_position(header, f.source).cast("int") - 1
            for i, f in enumerate(spec.fields)}


def mapped_headers(rows: DataFrame, spec: SheetSpec, require_all: bool = True) -> DataFrame:
    """The column names of each sheet and the positions of the mapped ones.
    With ``require_all`` a sheet lacking one of them is left out."""
    headers = header_names(rows, spec.header_row, spec.two_row_header)
    positions = field_positions(F.col("header"), spec)
    headers = headers.withColumns(positions)
    if require_all:
        for p in positions:
            headers = headers.filter(F.col(p) >= 0)
    return headers


def mapped_frame(rows: DataFrame, spec: SheetSpec, keep_cells: bool = False,
                 keep_header: bool = False, require_all: bool = True) -> DataFrame:
    """Data rows of each sheet with the spec's mapped columns as text.

    ``rows`` is a grid (plus any per-row context columns). Sheets without the
    header row, or (with ``require_all``) lacking a mapped header, give no
    rows. ``keep_cells`` keeps the null-tokened raw cells for jobs that borrow
    unmapped columns; ``keep_header`` keeps the column names.
    """
    headers = mapped_headers(rows, spec, require_all)
    data = rows.filter(F.col("row_no") >= spec.data_start)
    # Headers are few: hashing them spares sorting all data rows with their cells.
    joined = data.join(headers.hint("shuffle_hash"), list(SHEET_KEY))
    mapped = {f.column: null_token(F.when(F.col(f"_pos_{i}") >= 0,
                                          F.get(F.col("cells"), F.col(f"_pos_{i}"))))
              for i, f in enumerate(spec.fields)}
    out = joined.withColumns(mapped).drop(*field_positions(F.col("header"), spec))
    out = judge_numbers(out, spec)
    if keep_cells:
        out = out.withColumn("cells", F.transform("cells", lambda c: null_token(c)))
    else:
        out = out.drop("cells")
    if not keep_header:
        out = out.drop("header")
    return out


def read_feed(inputs: Inputs, file_id: str, spec_index: int = 0, keep_cells: bool = False,
              keep_header: bool = False, statuses: Sequence[str] | None = None) -> DataFrame:
    """Standard reading of one sheet spec of a feed, before its own rules."""
    spec = feed(file_id).sheets[spec_index]
    rows = feed_rows(inputs, file_id, spec, statuses)
    return mapped_frame(rows, spec, keep_cells=keep_cells, keep_header=keep_header)


def cast_mapped(df: DataFrame, spec: SheetSpec, skip: Sequence[str] = ()) -> DataFrame:
    """Lenient typed casts of the mapped columns by their declared types."""
    return df.withColumns({f.column: cast_declared(F.col(f.column), f.declared)
                           for f in spec.fields if f.column not in skip})


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null in every one of ``columns``, apart from those
    that only say where a row comes from. Numbered rows are never null."""
    if "ID" in columns:
        return df
    return df.dropna(how="all", subset=[c for c in columns if c not in PROVENANCE])


def finish(df: DataFrame, spec: SheetSpec, columns: Sequence[str],
           lineage: Sequence[str] = ("_batch_id", "_source_file"),
           skip_cast: Sequence[str] = ()) -> DataFrame:
    """Cast, drop all-null rows and project the job's output columns."""
    out = cast_mapped(judge_texts(df, spec, columns), spec, skip=skip_cast)
    out = drop_all_null(out, columns)
    if "_batch_id" in lineage and "_batch_id" not in out.columns:
        out = out.withColumn("_batch_id", F.col("batch_id"))
    return out.select(*columns, *lineage, *carried(out))
