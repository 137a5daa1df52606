"""Loading all batches at once against loading them one after another, on
random rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from grids import inputs

from ledgerlake.plans import  rebuild
from ledgerlake.plans.feeds import OVERWRITE, REPLACE_DAY, REPLACE_MONTH, REPLACE_RANGE

DAY = dt.date(2026, 1, 20)


def _one_by_one(loads: list[list[tuple]], mode: str) -> list[tuple]:
    stored: list[tuple] = []
    for rows in loads:
        unit, dates = rows[0][0], [r[3] for r in rows if r[3]]
        if mode != OVERWRITE and not dates:
            continue

        def replaced(day, mode=mode, dates=dates):
            if mode == OVERWRITE:
                return True
            return day is not None and {REPLACE_RANGE: min(dates) <= day <= max(dates), REPLACE_DAY: day == max(dates),
                                        REPLACE_MONTH: (day.year, day.month) == (max(dates).year, max(dates).month)}[mode]

        stored = [r for r in stored if r[0] != unit or not replaced(r[3])] + rows
    return stored


@pytest.mark.parametrize("mode", [OVERWRITE, REPLACE_RANGE, REPLACE_DAY, REPLACE_MONTH])
def test_rows_left_are_those_of_loading_in_order(spark, mode):
    rng = random.Random(5)
    loads = []
    for turn in range(25):
        start = DAY + dt.timedelta(days=rng.randrange(40))
        days = [None if rng.random() < 0.2 or turn == 11 else start + dt.timedelta(days=rng.randrange(9)) for _ in range(rng.randrange(1, 8))]
        loads.append([("DV" + "12"[turn % 2], f"b{turn}", turn, day) for day in days])
    rng.shuffle(flat := [r for rows in loads for r in rows])
    rows = spark.createDataFrame(flat, "unit_code string, _batch_id string, turn int, day date")
    left = rebuild.remaining(rows, mode, None if mode == OVERWRITE else "day")
    got = left.select("unit_code", "_batch_id", "turn", "day").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _one_by_one(loads, mode)))


def test_rows_are_not_shuffled_to_leave_out_replaced_ones(spark):
    rows = spark.createDataFrame([("DV1", "a", 1, DAY), ("DV1", "b", 2, DAY)], "unit_code string, _batch_id string, turn int, day date")
    left = rebuild.remaining(rows, REPLACE_RANGE, "day")
    assert [r["_batch_id"] for r in left.collect()] == ["b"]
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
