"""Session helpers: a local session for tools and tests, and the shared
checkpoint folder a job uses to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Files that a task writes at once.
OPEN_FILES = 64


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake") -> SparkSession:
    """A local session configured the way the jobs expect: UTC clock, AQE on,
    no web UI, Arrow for the Python stages."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names a shared, fault-tolerant folder and is
    used as is. Only when it is unset (local runs and tests) a fresh folder
    is made under the system temporary directory.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for staged tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


def write_by(writer: DataFrameWriter, spark: SparkSession, path: str, *columns: str) -> None:
    """Write a table stored by some columns. Each task keeps a file open for each
    value, so that it need not sort its rows, which would spill large tables to disk.
    Only rows of further values than ``OPEN_FILES`` are sorted."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        writer.partitionBy(*columns).parquet(path)
    finally:
        spark.conf.set(name, before)


def staged(df: DataFrame) -> DataFrame:
    """Write a table once and read it back: its lineage ends there, each row is
    computed once, and a lost executor costs no more than its own tasks."""
    path = scratch_path(df.sparkSession, f"stage-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
