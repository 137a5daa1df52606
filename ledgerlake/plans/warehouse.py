"""Stored target tables that take in new batches without being rebuilt.

A table is a folder of Parquet files, stored by the run that wrote them and by
month. A load reads only the months that its batches touch, writes those anew
under its own run and leaves the files of all other months. Which run's files
count for each month stands in a small pointer file. A new pointer appears in one
step once everything is written, so readers see the table either before a load or
after it, and a run that stops midway changes nothing.

Files that no pointer names any more are left for the storage's own clean-up.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.plans.rebuild import claimed_keys, claim_key, remaining
from ledgerlake.plans.store import table_path
from ledgerlake.session import staged, write_by

POINTERS = "_pointers"
UNDATED = "undated"


@dataclass(frozen=True)
class Version:
    """What a table holds: its columns, and the run of each month's files."""

    number: int
    schema: StructType
    runs: dict[str, str]


@dataclass(frozen=True)
class Staged:
    """The files of a load that no reader sees yet."""

    table: str
    version: Version


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current(spark: SparkSession, root: str, table: str) -> Version | None:
    """The newest version of a table, or None before its first load."""
    folder, files = _file_system(spark, os.path.join(table_path(root, table), POINTERS))
    if not files.exists(folder):
        return None
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_")]
    if not numbers:
        return None
    number = max(numbers)
    text = spark.read.text(os.path.join(table_path(root, table), POINTERS, f"{number:08d}.json"), wholetext=True).first()[0]
    content = json.loads(text)
    return Version(number, StructType.fromJson(content["schema"]), content["runs"])


def publish(spark: SparkSession, root: str, staged: Staged) -> None:
    """Make a staged load the table's contents. Fails if another load was
    published since the staged one read the table."""
    version = staged.version
    folder = os.path.join(table_path(root, staged.table), POINTERS)
    draft, files = _file_system(spark, os.path.join(folder, f"_draft-{next(iter(version.runs.values()), 'none')}-{version.number:08d}"))
    out = files.create(draft, True)
    out.write(bytearray(json.dumps({"schema": version.schema.jsonValue(), "runs": version.runs}).encode()))
    out.close()
    target, _ = _file_system(spark, os.path.join(folder, f"{version.number:08d}.json"))
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"{staged.table} was changed by another load")


def read(spark: SparkSession, root: str, table: str, months: list[str] | None = None, version: Version | None = None) -> DataFrame | None:
    """The rows of a table, or of some of its months only; None before its first
    load. Other months, and files of earlier loads, are pruned as partitions."""
    version = version or current(spark, root, table)
    if version is None:
        return None
    by_run: dict[str, list[str]] = {}
    for month, run in version.runs.items():
        if months is None or month in months:
            by_run.setdefault(run, []).append(month)
    if not by_run:
        return spark.createDataFrame([], version.schema)
    live = F.lit(False)
    for run, own in by_run.items():
        live = live | ((F.col("_run") == run) & F.col("_month").isin(own))
    stored = StructType([*version.schema.fields]).add("_run", "string").add("_month", "string")
    return spark.read.schema(stored).parquet(table_path(root, table)).filter(live).drop("_run", "_month")


def _month(date: str | None) -> Column:
    return F.lit("all") if date is None else F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def stage(rows: DataFrame, root: str, table: str, run: str, date: str | None = None,
          touched: list[str] | None = None, before: Version | None = None) -> Staged:
    """Write ``rows`` as the new contents of the months ``touched``, or of the
    whole table. A touched month without rows is empty afterwards."""
    spark, path = rows.sparkSession, table_path(root, table)
    write_by(rows.withColumns({"_run": F.lit(run), "_month": _month(date)}).write.mode("append"), spark, path, "_run", "_month")
    folder, files = _file_system(spark, os.path.join(path, f"_run={run}"))
    written = [f.getPath().getName().removeprefix("_month=") for f in files.listStatus(folder)] if files.exists(folder) else []
    kept = {m: r for m, r in before.runs.items() if m not in touched} if before and touched is not None else {}
    schema = StructType([f for f in rows.schema.fields])
    return Staged(table, Version(before.number + 1 if before else 1, schema, kept | dict.fromkeys(written, run)))


def stage_load(spark: SparkSession, root: str, table: str, batches: DataFrame, run: str, mode: str, date: str | None = None) -> Staged | None:
    """Load batches into a stored table in the order of their ``turn``, each by
    the table's load mode; nothing is visible until it is published.

    ``batches`` has ``unit_code``, ``_batch_id`` and ``turn`` beside the table's
    columns. Stored rows go if a batch replaces their day, month, report type or
    whole unit, or if their own batch is loaded again. Returns None if no batch
    changes anything. A missing table is created, missing columns are added.
    """
    batches = staged(batches)
    new = remaining(batches, mode, date).drop("turn")
    claims = claimed_keys(batches, mode, date).select("unit_code", "_key").checkpoint()
    if claims.isEmpty():
        return None
    before = current(spark, root, table)
    months = None
    if date is not None:
        # One value a month: bounded by the calendar, not by the rows.
        months = [r[0] for r in claims.select(_month("_key").alias("m")).union(new.select(_month(date))).distinct().collect()]
    stored = read(spark, root, table, months, before)
    if stored is not None:
        stored = (stored.withColumn("_key", claim_key(mode, date)).join(claims, ["unit_code", "_key"], "left_anti").drop("_key")
                  .join(new.select("_batch_id").distinct(), "_batch_id", "left_anti"))
        new = stored.unionByName(new, allowMissingColumns=True)
    return stage(new, root, table, run, date, months, before)
