"""Stored tables that take in batches: against loading everything at once, on
random rows and small workbooks made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from grids import inputs, sheet

from ledgerlake.plans import  rebuild, warehouse
from ledgerlake.plans.feeds import OVERWRITE, REPLACE_DAY, REPLACE_MONTH, REPLACE_RANGE, sheet_spec

DAY = dt.date(2026, 1, 20)
SCHEMA = "unit_code string, _batch_id string, turn int, day date"


def _files(root) -> dict[str, float]:
    return {os.path.join(at, n): os.path.getmtime(os.path.join(at, n)) for at, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("mode", [OVERWRITE, REPLACE_RANGE, REPLACE_DAY, REPLACE_MONTH])
def test_loads_in_turn_give_what_loading_all_at_once_gives(spark, tmp_path, mode):
    rng = random.Random(7)
    rows = []
    for turn in range(12):
        start = DAY + dt.timedelta(days=rng.randrange(70))
        days = [None if rng.random() < 0.2 or turn == 5 else start + dt.timedelta(days=rng.randrange(9)) for _ in range(rng.randrange(1, 7))]
        rows += [("DV" + "12"[turn % 2], f"b{turn}", turn, day) for day in days]
    date = None if mode == OVERWRITE else "day"
    for low in range(0, 12, 4):
        part = spark.createDataFrame([r for r in rows if low <= r[2] < low + 4], SCHEMA)
        staged = warehouse.stage_load(spark, str(tmp_path), "T", part, f"run{low}", mode, date)
        warehouse.publish(spark, str(tmp_path), staged)
    expected = rebuild.remaining(spark.createDataFrame(rows, SCHEMA), mode, date).select("unit_code", "_batch_id", "day").collect()
    got = warehouse.read(spark, str(tmp_path), "T").select("unit_code", "_batch_id", "day").collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_other_months_keep_their_files_and_emptied_ones_are_empty(spark, tmp_path):
    def load(run: str, *days: tuple[int, int]) -> warehouse.Staged:
        batch = spark.createDataFrame([("DV1", run, 1, dt.date(2026, m, d)) for m, d in days], SCHEMA)
        return warehouse.stage_load(spark, str(tmp_path), "T", batch, run, REPLACE_RANGE, "day")

    warehouse.publish(spark, str(tmp_path), load("one", (1, 5), (2, 10), (3, 15), (5, 1)))
    before = _files(tmp_path)
    staged = load("two", (1, 20), (3, 2))

    def days(**only) -> list[str]:
        return sorted(str(r[0]) for r in warehouse.read(spark, str(tmp_path), "T", **only).select("day").collect())

    assert days() == ["2026-01-05", "2026-02-10", "2026-03-15", "2026-05-01"]  # not yet published
    late = load("three", (5, 2))
    warehouse.publish(spark, str(tmp_path), staged)
    assert days() == ["2026-01-05", "2026-01-20", "2026-03-02", "2026-03-15", "2026-05-01"]
    assert days(months=["2026-02"]) == []
    assert before.items() <= _files(tmp_path).items()
    assert not [f for f in _files(tmp_path) if "_run=two" in f and "_month=2026-05" in f]
    with pytest.raises(RuntimeError):  # it was staged on the contents before
        warehouse.publish(spark, str(tmp_path), late)


def test_only_the_months_asked_for_are_read(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("DV1", "a", dt.date(2026, m, 1)) for m in (1, 2)], "unit_code string, _batch_id string, day date")
    warehouse.publish(spark, str(tmp_path), warehouse.stage(rows, str(tmp_path), "T", "one", "day"))
    warehouse.read(spark, str(tmp_path), "T", ["2026-02"]).explain("formatted")
    plan = capsys.readouterr().out
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "2026-02" in filters and "2026-01" not in filters


def _list(feed: str, batch: str, *lines: list) -> list[tuple]:
    spec = sheet_spec(feed)
    return sheet(batch, [["title"]] * (spec.header_row - 1) + [[f.source for f in spec.fields], *lines])
