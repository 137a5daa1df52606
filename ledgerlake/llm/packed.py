"""Shuffling many small records as packed blocks.

A task deals its records out by a key into one block of bytes for each
partition, so that Spark moves a few large rows and the receiving task gets
numpy arrays again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part int, data binary"


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(records: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Records dealt out by the high bits of ``keys`` (64 scrambled bits)."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    records = records[np.argsort(part, kind="stable")]
    counts = np.bincount(part, minlength=parts)
    ends = np.cumsum(counts)
    full = np.flatnonzero(counts)
    data = [records[ends[p] - counts[p]:ends[p]].tobytes() for p in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])


def exchange(blocks: DataFrame, kind: np.dtype, parts: int,
             work: Callable[[np.ndarray], Iterable[pa.RecordBatch]], schema: str = PACKED) -> DataFrame:
    """Bring the records of each part together and hand them to ``work``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = [np.frombuffer(x.as_buffer(), kind) for batch in batches for x in batch.column("data")]
        if data:
            yield from work(np.concatenate(data))

    return blocks.repartition(parts, "part").mapInArrow(run, schema)
