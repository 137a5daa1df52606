"""Declared limits are judged on the rows that a table job gives."""

from __future__ import annotations

import datetime as dt
import os

from grids import inputs, registry_row, sheet

from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import read_feed
from ledgerlake.plans.validation import check_constraints
from ledgerlake.sources.archive import Inputs

DAY = dt.datetime(2026, 1, 5)


def _sheet(feed: str, batch: str, lines: list[dict], **more) -> list[tuple]:
    """A sheet of ``feed`` with the mapped headers and a line for each dict."""
    spec = sheet_spec(feed)
    rows = [[f.source for f in spec.fields]] + [[line.get(f.column) for f in spec.fields] for line in lines]
    return sheet(batch, rows, start=spec.header_row, **more)


def found(spark, grid, registry):
    return {(r["batch_id"], r["sheet"]): (r["violations"], r["first_column"])
            for r in check_constraints(inputs(spark, grid, registry), sorted({r[1] for r in registry})).collect()}


def test_dropped_rows_break_no_limit(spark):
    """All lines are made up. A ledger keeps lines with a voucher, so the long
    footer of the first sheet is never loaded."""
    line = {"Posting_Date": "2026-01-02", "Voucher_No": "PC1", "Description": "x" * 500, "Debit_Amount": "00" + "9" * 16}
    wide = {"Voucher_No": "PC2", "Debit_Amount": "-" + "9" * 17, "Description": "y" * 501, "Reciprocal_Account": "1" * 51}
    grid = _sheet("fact_cashflow", "a", [line, {"Description": "z" * 600}], sheet_name="TK111")
    grid += _sheet("fact_cashflow", "a", [line, wide, wide], sheet_name="TK112", sheet_index=1)
    assert found(spark, grid, [registry_row("fact_cashflow", "a", DAY)]) == {("a", "TK112"): (6, "Description")}


def test_values_are_judged_as_the_job_leaves_them(spark):
    """All lines are made up: blanks that a job strips do not count, a number that
    its cast would turn into null does, and older partner lists are judged too."""
    products = [{"Product_Code": "P" + " " * 300, "Unit_of_Measure": "m"}, {"Product_Code": "P2", "Unit_of_Measure": "m" * 51}]
    credit = [{"STT": "1", "Bank_Code": "VCB", "Granted_Limit": "1" * 17}, {"STT": "Tổng", "Granted_Limit": "1" * 17}]
    grid = (_sheet("dim_product", "p", products, sheet_name="S") + _sheet("fact_credit_limit_summary", "c", credit, sheet_name="Theo dõi vay NH")
            + _sheet("dim_partner_khach_hang", "old", [{"Partner_Code": "K" * 101}]) + _sheet("dim_partner_khach_hang", "new", [{"Partner_Code": "K"}]))
    registry = [registry_row("dim_product", "p", DAY), registry_row("fact_credit_limit_summary", "c", DAY),
                registry_row("dim_partner_khach_hang", "old", DAY), registry_row("dim_partner_khach_hang", "new", DAY + dt.timedelta(1))]
    assert found(spark, grid, registry) == {
        ("p", "S"): (1, "Unit_of_Measure"), ("c", "Theo dõi vay NH"): (1, "Granted_Limit"), ("old", "Sheet1"): (1, "Partner_Code")}


def test_ledgers_equal_a_check_line_by_line(spark, data_dir):
    stored = Inputs(spark, os.path.join(data_dir, "sf0.01"))
    limits = [(f.column, int(f.declared[8:-1])) for f in sheet_spec("fact_cashflow").fields if f.declared.startswith("varchar")]
    expected: dict[tuple, list[int]] = {}
    for r in read_feed(stored, "fact_cashflow").select("batch_id", "sheet_name", *[c for c, _ in limits]).toLocalIterator():
        if (r["Voucher_No"] or "").strip().lower() not in ("", "nan"):
            for i, (column, most) in enumerate(limits):
                if len(r[column] or "") > most:
                    expected.setdefault((r["batch_id"], r["sheet_name"]), []).append(i)
    got = {(r["batch_id"], r["sheet"]): (r["violations"], r["first_column"]) for r in check_constraints(stored, ["fact_cashflow"]).collect()}
    assert expected and got == {k: (len(v), limits[min(v)][0]) for k, v in expected.items()}
