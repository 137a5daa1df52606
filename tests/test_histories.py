"""Reports over all delivered batches against plain Python versions, on rows made
up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from grids import inputs, registry_row, sheet

from ledgerlake.plans import histories
from ledgerlake.plans.feeds import sheet_spec

DAY = dt.date(2026, 3, 1)
LINES = ("_batch_id string, Posting_Date date, Voucher_No string, Partner_Code string, "
         "Debit_Amount decimal(18,2), Credit_Amount decimal(18,2)")


def _registry(batches: int, feed: str) -> list[tuple]:
    return [registry_row(feed, f"b{n:02}", dt.datetime(2026, 4, 1) + dt.timedelta(days=n), unit=f"DV{n % 2}", n=n) for n in range(batches)]


def _random_lines(rng: random.Random, batches: int) -> list[tuple]:
    out = []
    for n in range(batches):
        start = DAY + dt.timedelta(days=rng.randrange(60))
        for _ in range(rng.randrange(1, 9)):
            day = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(12))
            out.append((f"b{n:02}", day, rng.choice([None, "", " V1", "V1", "V2 ", "v2", "V3"]), rng.choice([None, "k1", " K1", "K2"]),
                        Decimal(rng.randrange(-20, 90)), Decimal(rng.choice([0, 0, 30, -5, 80]))))
    return out


def _last(lines: list[tuple]) -> dict[tuple, str]:
    last: dict[tuple, str] = {}
    for batch, day, number, *_ in lines:
        if day:
            key = (int(batch[1:]) % 2, day, (number or "").strip())
            last[key] = max(batch, last.get(key, ""))
    return last


def test_lost_vouchers_equal_those_of_loading_in_turn(spark, tmp_path, monkeypatch):
    feed = "fact_accounts_receivable"
    lines = _random_lines(random.Random(2), 16)
    monkeypatch.setattr(histories, "VOUCHER_FEEDS", (feed,))
    monkeypatch.setitem(histories.JOBS, feed, lambda _: spark.createDataFrame(lines, LINES))
    ranges = {b: sorted(x[1] for x in lines if x[0] == b and x[1]) for b in {x[0] for x in lines}}
    expected = defaultdict(set)
    for (unit, day, number), batch in _last(lines).items():
        later = [b for b in sorted(ranges) if b > batch and int(b[1:]) % 2 == unit and ranges[b] and ranges[b][0] <= day <= ranges[b][-1]]
        if number and later:
            expected[later[0]].add((day, number))
    got = histories.lost_vouchers(inputs(spark, sheet("x", [["a"]]), _registry(16, feed)), str(tmp_path)).collect()
    assert expected and {(r.batch_id, r.range_start, r.range_end, r.vouchers, r.first_date, r.last_date) for r in got} == {
        (b, ranges[b][0], ranges[b][-1], len(v), min(v)[0], max(v)[0]) for b, v in expected.items()}
    kept = spark.read.parquet(str(tmp_path / "Lost_Vouchers"))
    assert {(r.Posting_Date, r.Voucher_No.strip()) for r in kept.collect()} == set().union(*expected.values())


def test_payments_settle_the_oldest_debts(spark, monkeypatch):
    feed, as_of = "fact_accounts_receivable", dt.date(2026, 4, 25)
    lines = _random_lines(random.Random(4), 16)
    monkeypatch.setitem(histories.JOBS, feed, lambda _: spark.createDataFrame(lines, LINES))
    last, accounts = _last(lines), defaultdict(list)
    for batch, day, number, partner, debit, credit in lines:
        unit = int(batch[1:]) % 2
        if day and day <= as_of and last[unit, day, (number or "").strip()] == batch:
            accounts[f"DV{unit}", (partner or "").strip().upper() or None].append((day, debit, credit))
    expected = set()
    for key, own in accounts.items():
        paid = sum(max(c, 0) + max(-d, 0) for _, d, c in own)
        ages = [Decimal(0)] * 4
        for day, debit, credit in sorted(own):
            debt = max(debit, 0) + max(-credit, 0)
            settled = min(debt, paid)
            paid -= settled
            ages[min(3, max(0, (as_of - day).days - 1) // 30)] += debt - settled
        if any(ages) or paid:
            expected.add((*key, *ages, paid))
    got = histories.receivables_aging(inputs(spark, sheet("x", [["a"]]), _registry(16, feed)), as_of).collect()
    assert expected and set(map(tuple, got)) == expected


def test_list_changes_between_versions(spark):
    spec = sheet_spec("dim_warehouse")
    head = [["title"]] * (spec.header_row - 1) + [[f.source for f in spec.fields]]
    versions = [[["W1", "North"], ["W2", "South"], ["W4", None]], [["w2 ", " South"], ["W1", "North"], ["W1", "North"], ["W4", None]],
                [["W1", "north"], ["W3", "East"], [None, "no code"], ["W4", "West"]], []]
    rows = [r for n, lines in enumerate(versions) for r in sheet(f"b{n:02}", head + lines)]
    registry = [registry_row("dim_warehouse", f"b{n:02}", dt.datetime(2026, 4, 1 + n), n=n) for n in range(4)]
    got = histories.list_changes(inputs(spark, rows, registry)).collect()
    assert {tuple(r) for r in got} == {("DV0001", "dim_warehouse", "b02", "b01", code, change) for code, change in
                                       [("W1", "changed"), ("W2", "removed"), ("W3", "added"), ("W4", "changed")]}


def test_margin_takes_the_latest_count_with_stock(spark, monkeypatch):
    sales = [("b00", DAY, "V1", "p1 ", 2.0, 100.0, None), ("b02", DAY, "V1", "P1", 3.0, 100.0, 2.0), ("b02", DAY, "V1", "P1", 3.0, None, 2.0),
             ("b00", dt.date(2026, 5, 9), "V2", "P1", None, 10.0, 1.0), ("b00", dt.date(2026, 1, 9), "V3", "P1", 1.0, 10.0, 1.0),
             ("b00", None, "V4", "P1", 1.0, 10.0, 1.0), ("b01", DAY, "V1", "P1", 1.0, 7.0, 1.0)]
    counts = [("b00", dt.date(2026, 3, 30), "P1", 4.0, Decimal(10)), ("b00", dt.date(2026, 3, 30), "p1", 1.0, Decimal(15)),
              ("b00", dt.date(2026, 3, 30), "P1", None, Decimal(99)), ("b02", dt.date(2026, 4, 30), "P1", 0.0, Decimal(9))]
    monkeypatch.setitem(histories.JOBS, "fact_inventory_outward", lambda _: spark.createDataFrame(
        sales, "_batch_id string, Posting_Date date, Voucher_No string, Product_Code string, Outward_Quantity double, Outward_Value double, Exchange_Rate double"))
    monkeypatch.setitem(histories.JOBS, "fact_inventory_balance", lambda _: spark.createDataFrame(
        counts, "_batch_id string, Snapshot_Date date, Product_Code string, Ending_Quantity double, Ending_Value decimal(18,2)"))
    got = histories.sales_margin(inputs(spark, sheet("x", [["a"]]), _registry(3, "fact_inventory_outward"))).collect()
    assert {tuple(r) for r in got} == {
        ("DV0", "P1", dt.date(2026, 1, 1), 1.0, 10.0, None, None), ("DV0", "P1", DAY, 6.0, 200.0, 5.0, 170.0),
        ("DV0", "P1", dt.date(2026, 5, 1), 0.0, 10.0, 5.0, 10.0), ("DV1", "P1", DAY, 1.0, 7.0, None, None)}
