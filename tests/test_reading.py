"""What counts as a feed's rows, on small sheets made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from grids import inputs, registry_row, sheet
from pyspark.sql import functions as F

from ledgerlake.functions.periods import indicator_code
from ledgerlake.operators.grid import two_row_names
from ledgerlake.plans import dimensions, ledgers, reading
from ledgerlake.plans.feeds import sheet_spec

T0 = dt.datetime(2026, 6, 5, 1, 0, 0)


def _list(file_id: str, batch_id: str, rows: list[list]) -> list[tuple]:
    spec = sheet_spec(file_id)
    head = [["title"]] * (spec.header_row - 1) + [[f.source for f in spec.fields]]
    return sheet(batch_id, head + rows, sheet_index=spec.sheet_index or 0, sheet_name=spec.sheet_name or "Sheet1")


def test_the_registry_decides_the_feed_and_blank_rows_go(spark):
    batch = "reloaded-by-hand-17"
    i = inputs(spark, _list("dim_warehouse", batch, [["W1", "North"], [None, "-"], ["W2", "South"]]), [registry_row("dim_warehouse", batch, T0)])
    got = dimensions.dim_warehouse(i, extra=("row_no", "sheet_index")).collect()
    assert sorted(r["Warehouse_Code"] for r in got) == ["W1", "W2"]


def test_blank_account_rows_find_no_bank(spark):
    banks = _list("dim_bank", "b", [["VCB", "Ngân hàng A"]])
    accounts = _list("dim_account_number", "a", [["1", "Ngân hàng A"], [None, None], ["2", "Ngân hàng X"]])
    i = inputs(spark, banks + accounts, [registry_row("dim_bank", "b", T0, n=1), registry_row("dim_account_number", "a", T0, n=2)])
    assert dimensions.dim_account_number(i, keep_row=True).count() == 2
    assert [r["total_rows"] for r in dimensions.unmatched_keys(i).collect()] == [2]


def test_an_empty_bank_list_lacks_every_code(spark):
    i = inputs(spark, _list("dim_bank", "b", []), [registry_row("dim_bank", "b", T0)])
    got = {r["missing_code"] for r in dimensions.missing_codes(i, {"MB": "M", "IVB": "I"}).collect()}
    assert got == {"MB", "IVB"}


def test_empty_headers_have_no_positions(spark):
    none = F.array().cast("array<string>")
    assert spark.range(1).select(two_row_names(none, none).alias("n")).first()["n"] == []


@pytest.mark.parametrize(("text", "code"), [("01", "B01-DN_1"), ("110.0", "B01-DN_110"), (" 411a", "B01-DN_411a"), ("nan", "B01-DN_nan"), ("", "B01-DN_")])
def test_balance_plan_codes_keep_other_texts(spark, text, code):
    assert spark.createDataFrame([(text,)], "t string").select(indicator_code("t", "plan_balance").alias("c")).first()["c"] == code


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(reading, "ROWS_PER_TASK", 20)
    batches = [f"b{n}" for n in range(60)]
    grid = [r for b in batches for r in _list("fact_cashflow", b, [["x"] * len(sheet_spec("fact_cashflow").fields)] * 2)]
    i = inputs(spark, grid, [registry_row("fact_cashflow", b, T0, n=n) for n, b in enumerate(batches)])
    rows = ledgers.fact_cashflow(i).select("_batch_id", "ID", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["_batch_id"], r["ID"]) for r in rows) == sorted((b, n) for b in batches for n in (1, 2))
    assert len({r["task"] for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
