"""Load modes on small stored tables and batches built here, and the
many-batch replay checked against applying range replacement batch by batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.operators import loads

SCHEMA = "unit_code string, _batch_id string, Posting_Date date, v int"


def _d(day: int, month: int = 6) -> dt.date:
    return dt.date(2026, month, day)


def test_replace_range_deletes_days_the_batch_lacks(spark):
    target = spark.createDataFrame([("U", "b0", _d(i), i) for i in (1, 2, 3, 4)]
                                   + [("V", "b9", _d(2), 9), ("U", "b1", None, 7)], SCHEMA)
    batch = spark.createDataFrame([("U", "b1", _d(1), 10), ("U", "b1", _d(3), 30)], SCHEMA)
    out = sorted((r.unit_code, r.Posting_Date, r.v) for r in
                 loads.load_replace_range(target, batch).collect())
    assert out == [("U", _d(1), 10), ("U", _d(3), 30), ("U", _d(4), 4), ("V", _d(2), 9)]


def test_replace_range_empty_batch_changes_nothing_and_undated_batch_fails(spark):
    target = spark.createDataFrame([("U", "b0", _d(1), 1)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert loads.load_replace_range(target, empty).count() == 1
    undated = spark.createDataFrame([("U", "b1", None, 1)], SCHEMA)
    with pytest.raises(loads.LoadError):
        loads.load_replace_range(target, undated)


def test_replace_period_by_month_and_by_day(spark):
    schema = "unit_code string, _batch_id string, Reporting_Date date, v int"
    target = spark.createDataFrame([("U", "a", dt.date(2026, 5, 31), 1),
                                    ("U", "a", dt.date(2026, 6, 15), 2),
                                    ("U", "a", None, 3)], schema)
    batch = spark.createDataFrame([("U", "b", dt.date(2026, 6, 30), 4)], schema)
    by_month = sorted(r.v for r in loads.load_replace_period(target, batch, "month").collect())
    by_day = sorted(r.v for r in loads.load_replace_period(target, batch, "day").collect())
    assert by_month == [1, 3, 4]
    assert by_day == [1, 2, 3, 4]


def test_replace_where_keeps_rows_where_condition_is_null(spark):
    from pyspark.sql import functions as F
    target = spark.createDataFrame([("B01", 1), ("B02", 2), (None, 3)], "t string, v int")
    batch = spark.createDataFrame([("B02", 20)], "t string, v int")
    out = sorted(r.v for r in loads.load_replace_where(target, F.col("t") == "B02", batch).collect())
    assert out == [1, 3, 20]
    only_delete = sorted(r.v for r in loads.load_replace_where(target, F.col("t") == "B02").collect())
    assert only_delete == [1, 3]


def test_overwrite_and_append_ids(spark):
    schema = "_id bigint, code string, pos int"
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], schema)
    batch = spark.createDataFrame([("x", 2), ("y", 1)], "code string, pos int")
    cont = sorted((r._id, r.code) for r in loads.load_overwrite(target, batch, ["pos"]).collect())
    fresh = sorted((r._id, r.code) for r in
                   loads.load_overwrite(target, batch, ["pos"], restart=True).collect())
    app = sorted((r._id, r.code) for r in loads.load_append(target, batch, ["pos"]).collect())
    assert cont == [(4, "y"), (5, "x")]
    assert fresh == [(1, "y"), (2, "x")]
    assert app == [(1, "a"), (2, "b"), (3, "c"), (4, "y"), (5, "x")]


def test_upsert_keeps_ids_and_inserts_null_keys(spark):
    schema = "_id bigint, key string, val string, pos int"
    target = spark.createDataFrame([(1, "k1", "old", 1), (2, "k2", "keep", 2)], schema)
    batch = spark.createDataFrame([("k1", None, 1), ("k3", "new", 2), (None, "nokey", 3)],
                                  "key string, val string, pos int")
    out = sorted((r._id, r.key, r.val) for r in
                 loads.load_upsert(target, batch, "key", ["pos"]).collect())
    assert out == [(1, "k1", None), (2, "k2", "keep"), (4, "k3", "new"), (5, None, "nokey")]
    dup = spark.createDataFrame([("k1", "a", 1), ("k1", "b", 2)], "key string, val string, pos int")
    with pytest.raises(loads.LoadError):
        loads.load_upsert(target, dup, "key", ["pos"])


def test_ids_are_gap_free_and_follow_insert_order(spark):
    rows = [(b, s, i) for b in ("b1", "b2", "b3") for s in (0, 1) for i in range(1, 30 + s * 7)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "b string, s int, i int").repartition(5)
    ided = loads.assign_ids(df, 100, ["b", "s"], ["b", "s"], ["i"])
    got = sorted((r.b, r.s, r.i, r._id) for r in ided.collect())
    assert [g[3] for g in got] == list(range(101, 101 + len(rows)))


def test_replay_equals_loading_batches_one_after_another(spark):
    rnd = random.Random(11)
    batches, rows = [], []
    for n in range(8):
        bid = f"b{n}"
        unit = rnd.choice(["U", "V"])
        batches.append((bid, unit, dt.datetime(2026, 1, 1 + n), bid))
        start = rnd.randint(1, 20)
        for k in range(rnd.randint(0, 6)):
            day = None if rnd.random() < 0.15 else _d(start + rnd.randint(0, 6))
            rows.append((unit, bid, day, n * 10 + k))
    order = spark.createDataFrame(batches, "_batch_id string, unit_code string, "
                                           "created_at timestamp_ntz, batch_id string")
    all_rows = spark.createDataFrame(rows, SCHEMA)
    def key(r):
        return (r[0], r[1], r[2] or dt.date.min, r[3])

    replayed = sorted((tuple(r) for r in loads.replay_in_order(all_rows, order)
                       .select(*all_rows.columns).collect()), key=key)

    # brute force: apply range replacement batch by batch
    table: list[tuple] = []
    for bid, unit, _, _ in batches:
        new = [r for r in rows if r[1] == bid]
        if not new:
            continue
        dates = [r[2] for r in new if r[2] is not None]
        if not dates:
            table += new
            continue
        lo, hi = min(dates), max(dates)
        table = [r for r in table if not (r[0] == unit and r[2] is not None and lo <= r[2] <= hi)]
        table += new
    assert replayed == sorted(table, key=key)
