"""Keeping the archive to the newest batches of every unit and feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import registry
from ledgerlake.plans.store import write_overwrite
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.archive import Inputs

#: In this order a stop between two tables never leaves archived rows without their batch.
PRUNED = ("sheet_rows", "sheet_status", "batches")


def prune_archive(inputs: Inputs, root: str, keep_last: int = 12) -> DataFrame:
    """Write the archive, the sheet statuses and the registry without the batches
    beyond the newest ``keep_last`` to ``root``, a folder other than that of
    ``inputs``; jobs read it in its place from then on. The registry comes last: it
    has no batch fewer until the archive is written.

    Returns for every unit and feed the batches ``deleted`` and ``kept``, the
    ``archived_rows`` of those kept, and ``oldest_date``, the first date to which a
    rollback still finds a batch.
    """
    if os.path.normpath(root) == os.path.normpath(inputs.data_dir or os.devnull):
        raise ValueError("the pruned archive needs a folder of its own")
    ensure_checkpoint_dir(inputs.spark)
    expired = registry.expire_batches(inputs, keep_last).select("batch_id").checkpoint()
    for table in PRUNED:
        write_overwrite(getattr(inputs, table).join(expired, "batch_id", "left_anti"), os.path.join(root, f"{table}.parquet"))
    left = Inputs(inputs.spark, root)
    rows = left.sheet_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = left.batches.select("batch_id", F.lit(1).alias("kept")).join(rows, "batch_id", "left")
    usable = F.col("kept").isNotNull() & (F.col("status") != "failed")
    return registry.with_unit(inputs.batches).join(kept, "batch_id", "left").groupBy("unit_code", "file_id").agg(
        F.count_if(F.col("kept").isNull()).alias("deleted"), F.count("kept").alias("kept"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("archived_rows"), F.min(F.when(usable, F.col("file_date"))).alias("oldest_date"))
