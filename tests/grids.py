"""Helpers that build small sheet grids and registries in memory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlake.sources.archive import FrameInputs

GRID_SCHEMA = ("path string, batch_id string, sheet_index int, sheet_name string, "
               "row_no int, cells array<string>")
REGISTRY_SCHEMA = ("id bigint, file_id string, batch_id string, minio_path string, md5 string, "
                   "file_date date, status string, created_at timestamp_ntz, "
                   "updated_at timestamp_ntz")


def sheet(batch_id: str, rows: list[list], sheet_index: int = 0, sheet_name: str = "Sheet1",
          path: str | None = None, start: int = 1) -> list[tuple]:
    """Grid rows of one sheet: ``rows[i]`` becomes row ``start + i``."""
    p = path or f"landing/DV0001/x/{batch_id}.xlsx"
    return [(p, batch_id, sheet_index, sheet_name, start + i, r) for i, r in enumerate(rows)]


def registry_row(file_id: str, batch_id: str, created: dt.datetime, status: str = "loaded",
                 unit: str = "DV0001", file_date: dt.date | None = None, n: int = 1) -> tuple:
    return (n, file_id, batch_id, f"archive/{unit}/ketoan/x/{batch_id}/{batch_id}.xlsx", "0" * 32,
            file_date or created.date(), status, created, created)


def inputs(spark: SparkSession, grid_rows: list[tuple], registry: list[tuple]) -> FrameInputs:
    return FrameInputs(spark,
                       sheet_rows=spark.createDataFrame(grid_rows, GRID_SCHEMA),
                       batches=spark.createDataFrame(registry, REGISTRY_SCHEMA))
