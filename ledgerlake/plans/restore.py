"""Taking the stored tables back to a date.

Every table is computed and written before the first one is published, so an error
in any of them leaves all as they were. Should a run stop between two tables, the
next one with the same date completes it. The registry stays as it is: a newer file
with the same contents still counts as unchanged.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import rebuild, registry, warehouse
from ledgerlake.plans.feeds import FEEDS
from ledgerlake.sources.archive import Inputs

LOG_COLUMNS = ("id", "path", "file_id", "batch_id", "sheet_name", "target_table", "rows_loaded", "status", "error_msg", "started_at")


def replayed_loads(inputs: Inputs, contents: DataFrame, as_of: dt.date, clock: dt.datetime) -> DataFrame:
    """A load-log row for each batch of the date, with the rows that its table now
    has of it. A batch without rows is an error: what was stored before it stays."""
    tables = F.create_map(*[F.lit(x) for f in FEEDS for x in (f.file_id, f.sheets[0].table)])
    loads = registry.batch_as_of(inputs, as_of).withColumn("target_table", tables[F.col("file_id")])
    stored = contents.select("target_table", "unit_code", F.col("_batch_id").alias("batch_id"), "rows")
    found = F.col("rows").isNotNull()
    return loads.join(stored, ["target_table", "unit_code", "batch_id"], "left").withColumns({
        "id": F.xxhash64("batch_id", F.lit(clock.isoformat())), "path": F.col("minio_path"), "sheet_name": F.lit(None).cast("string"),
        "rows_loaded": F.coalesce("rows", F.lit(0)).cast("bigint"), "status": F.when(found, "success").otherwise("error"),
        "error_msg": F.when(~found, "the batch gives no rows"), "started_at": F.lit(clock).cast("timestamp_ntz")}).select(*LOG_COLUMNS)


def restore_tables(inputs: Inputs, root: str, as_of: dt.date, clock: dt.datetime) -> DataFrame:
    """Make the stored tables under ``root`` what they are after all loads and one
    more of each unit's and feed's batch of the date ``as_of``; log those under
    ``root`` as well. Returns what the tables hold, as a rebuild does."""
    spark, run, staged, parts = inputs.spark, uuid.uuid4().hex, [], []
    for table, date, rows in rebuild.target_tables(inputs, as_of):
        staged.append((date, warehouse.stage(rows(), root, table, run, date, before=warehouse.current(spark, root, table))))
    for date, one in staged:
        warehouse.publish(spark, root, one)
        parts.append(rebuild.contents(warehouse.read(spark, root, one.table, version=one.version), one.table, date))
    held = rebuild.all_of(parts)
    replayed_loads(inputs, held, as_of, clock).write.mode("append").parquet(os.path.join(root, "load_log.parquet"))
    return held
