"""Extracts by bookmark, pruning, and the log of a rollback, on rows made up for the
test."""

from __future__ import annotations

import datetime as dt

from grids import GRID_SCHEMA, REGISTRY_SCHEMA, inputs, registry_row, sheet

from ledgerlake.plans import extracts, retention
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.sources.archive import FrameInputs, Inputs

CLOCK = dt.datetime(2026, 7, 10)
TODAY = CLOCK.date()
SALES, RECEIVABLES = "fact_inventory_outward", "fact_accounts_receivable"


def test_bookmarks_move_once_their_rows_are_written(spark, tmp_path, monkeypatch):
    sales = spark.createDataFrame([("A", day) for day in (None, dt.date(2026, 7, 1), dt.date(2026, 7, 2), TODAY, TODAY, dt.date(2026, 7, 11))]
                                  + [("B", TODAY), ("C", TODAY)], "unit_code string, Posting_Date date")
    banks = spark.createDataFrame([("A", "b1"), ("B", "b2")], "unit_code string, Bank_Code string")
    broken = {"on": True}

    def statements():
        if broken["on"]:
            raise RuntimeError("made up")
        return spark.createDataFrame([("A", TODAY)], "unit_code string, Month date")

    monkeypatch.setattr(extracts, "SOURCES", {"so_sach_ke_toan": (SALES,), "danh_muc": ("dim_bank",), "bao_cao_tai_chinh": ("fact_income_statement",)})
    monkeypatch.setattr(extracts, "target_tables", lambda _: [
        (sheet_spec(SALES).table, "Posting_Date", lambda: sales), ("Dim_Bank", None, lambda: banks), ("Fact_IncomeStatement", "Month", statements)])
    old, start = dt.datetime(2026, 7, 20), dt.date(2026, 7, 2)
    marks = [("A/s", "A", "so_sach_ke_toan", start, old), ("B/s", "B", "so_sach_ke_toan", dt.date(2026, 7, 11), old), ("A/d", "A", "danh_muc", None, old),
             ("A/b", "A", "bao_cao_tai_chinh", start, old), ("A/x", "A", "unknown", start, old)]
    given = FrameInputs(spark, extract_bookmarks=spark.createDataFrame(
        marks, "bookmark_key string, unit_code string, source string, bookmark_date date, updated_at timestamp_ntz"))

    def run() -> set[tuple]:
        got = extracts.extract_new_rows(given, str(tmp_path), TODAY, CLOCK).collect()
        return {(r.bookmark_key, r.start_date, r.rows, r.next_bookmark) for r in got}

    after = dt.date(2026, 7, 11)
    assert run() == {("A/s", start, 3, after), ("B/s", after, 0, after), ("A/d", dt.date(2026, 1, 1), 1, after), ("A/b", start, 0, start)}
    stored = spark.read.parquet(str(tmp_path / "Extracts" / sheet_spec(SALES).table))
    assert sorted(r.Posting_Date for r in stored.collect()) == [start, TODAY, TODAY]
    broken["on"] = False
    assert run() == {("A/s", after, 0, after), ("B/s", after, 0, after), ("A/d", after, 0, after), ("A/b", start, 1, after)}
    assert run() == {(key, after, 0, after) for key in ("A/s", "B/s", "A/d", "A/b")}
    assert stored.count() == 3


def test_pruning_keeps_the_newest_batches(spark, tmp_path):
    created = [dt.datetime(2026, 1, n) for n in range(1, 6)]
    registry = [registry_row(SALES, f"s{n}", day, "failed" if n == 2 else "loaded", n=n) for n, day in enumerate(created)]
    registry += [registry_row(RECEIVABLES, "r0", created[0], "failed", n=9)]
    grid = [r for n in range(5) for r in sheet(f"s{n}", [["a"]] * (n + 1))]
    status = [(n, f"s{n}", "Sheet1", "loaded", 1, created[n]) for n in range(5)]
    given = FrameInputs(spark, sheet_rows=spark.createDataFrame(grid, GRID_SCHEMA), batches=spark.createDataFrame(registry, REGISTRY_SCHEMA),
                        sheet_status=spark.createDataFrame(status, "id bigint, batch_id string, sheet_name string, status string, rows_loaded bigint, updated_at timestamp_ntz"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert {tuple(r) for r in retention.prune_archive(given, first, keep_last=3).collect()} == {
        ("DV0001", SALES, 2, 3, 12, dt.date(2026, 1, 4)), ("DV0001", RECEIVABLES, 0, 1, 0, None)}
    left = Inputs(spark, first)
    assert {r.batch_id for r in left.sheet_rows.collect()} == {r.batch_id for r in left.sheet_status.collect()} == {"s2", "s3", "s4"}
    assert {r.deleted for r in retention.prune_archive(left, second, keep_last=3).collect()} == {0}


def test_only_batches_of_the_days_due_are_loaded(spark):
    feed, dates = "fact_cashflow", {"old": "2026-01-05", "new": "2026-07-05", "none": "x"}
    fields = sheet_spec(feed).fields
    head = [["title"]] * (sheet_spec(feed).header_row - 1) + [[f.source for f in fields]]
    grid = [r for batch, day in dates.items() for r in sheet(batch, head + [[day if f.column == "Posting_Date" else "1" for f in fields]])]
    registry = [registry_row(f, b, CLOCK, n=n) for n, (f, b) in enumerate([*((feed, b) for b in dates), ("dim_bank", "list")])]
    windows = spark.createDataFrame([("so_sach_ke_toan", "DV0001", dt.date(2026, 7, 1), TODAY)], "source string, unit_code string, start_date date, end_date date")
    due = extracts.DueInputs(inputs(spark, grid, registry), windows).by_feed()
    assert {r["batch_id"] for r in due.batches.collect()} == {"new", "list"}
