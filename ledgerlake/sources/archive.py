"""Access to the stored tables a job reads: the decoded sheet archive, the
file registry, status history, load log, bookmarks and the landing listing.

Every table is a Parquet dataset named ``<table>.parquet`` under one data
folder; the folder is always an argument, so the same job runs against a
local copy or a shared cluster path.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import scratch_path, write_by

TABLES = ("sheet_rows", "landed_files", "batches", "sheet_status", "load_log",
          "extract_bookmarks")


class Inputs:
    """Lazily opened DataFrames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.data_dir, f"{name}.parquet"))

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    def rows_of(self, file_id: str) -> DataFrame:
        """Sheet rows among which are all of one feed."""
        return self.sheet_rows

    @cached_property
    def _row_count(self) -> int:
        return self.sheet_rows.count()

    def row_count(self, file_id: str) -> int:
        """How many rows ``rows_of`` gives, at most."""
        return self._row_count

    def by_feed(self) -> StagedInputs:
        """The same archive and registry, with the archive stored by feed."""
        batches = self.batches.select("batch_id", "file_id").distinct()
        return StagedInputs(self.spark, store_by_feed(self.sheet_rows.join(batches, "batch_id")), batches=self.batches)

    @cached_property
    def batches(self) -> DataFrame:
        return self.table("batches")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def sheet_status(self) -> DataFrame:
        return self.table("sheet_status")

    @cached_property
    def load_log(self) -> DataFrame:
        return self.table("load_log")

    @cached_property
    def extract_bookmarks(self) -> DataFrame:
        return self.table("extract_bookmarks")


class FrameInputs(Inputs):
    """Inputs given as DataFrames (for example a freshly decoded grid and
    the registry rows of a run) instead of a data folder."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, "")
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise KeyError(f"no {name} frame given")
        return self._frames[name]


class StagedInputs(FrameInputs):
    """Inputs whose grid is stored by feed: ``grid`` has ``file_id`` as its
    partition column, so that each feed's job reads its own rows only."""

    def __init__(self, spark: SparkSession, grid: DataFrame, **frames: DataFrame):
        super().__init__(spark, sheet_rows=grid.drop("file_id"), **frames)
        self._grid = grid

    def rows_of(self, file_id: str) -> DataFrame:
        return self._grid.filter(F.col("file_id") == file_id).drop("file_id")

    @cached_property
    def _row_counts(self) -> dict[str, int]:
        return {r["file_id"]: r["count"] for r in self._grid.groupBy("file_id").count().collect()}

    def row_count(self, file_id: str) -> int:
        return self._row_counts.get(file_id, 0)

    def by_feed(self) -> StagedInputs:
        return self

    def with_batches(self, batches: DataFrame) -> StagedInputs:
        """The same grid with other registry rows."""
        return StagedInputs(self.spark, self._grid, batches=batches)


def store_by_feed(grid: DataFrame) -> DataFrame:
    """Stage a grid in the shared checkpoint folder, stored by ``file_id``."""
    path = scratch_path(grid.sparkSession, f"grid-{uuid.uuid4().hex}")
    write_by(grid.write.option("compression", "zstd"), grid.sparkSession, path, "file_id")
    return grid.sparkSession.read.schema(grid.schema).parquet(path)


def by_feed(inputs: Inputs) -> Inputs:
    """The archive and the registry with the archive stored by feed once, so that many
    jobs do not each read all of it."""
    return inputs.by_feed()


def base_name(path_col) -> F.Column:
    """Text after the last ``/``."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_extract(c, r"([^/]*)$", 1)


def unit_of_path(path_col) -> F.Column:
    """The unit is the second segment of a landing path (``landing/<unit>/...``)
    or of an archive path (``archive/<unit>/...``)."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.get(F.split(c, "/"), 1)
