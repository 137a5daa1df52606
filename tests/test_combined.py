"""Reports over several tables, and the row filters, on small rows made up for
the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from grids import inputs, registry_row, sheet

from ledgerlake.plans import combined, row_filters
from ledgerlake.plans.feeds import CREDIT_SIDE_SHEET, sheet_spec

JUNE, JULY = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
T0 = dt.datetime(2026, 6, 5)


def _rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_plan_and_actual_meet_by_code_without_leading_zeros(spark):
    made = {
        "fact_business_plan": ("Month date, Target_Amount decimal(18,2)", [("A", "B02-DN_1", JUNE, Decimal(5)), ("A", "B02-DN_1", JUNE, Decimal(2)),
                                                                           ("A", "turnover", JUNE, Decimal(9))]),
        "fact_income_statement": ("Month date, Current_Period_Amount decimal(18,2)", [("A", "B02-DN_01", dt.date(2026, 6, 30), Decimal(10)),
                                                                                     ("B", "B02-DN_01", JUNE, None)]),
        "fact_balance_sheet": ("Reporting_Date date, Ending_Balance decimal(18,2)", [("A", "B01-DN_100", JULY, Decimal(3))]),
    }
    tables = {k: spark.createDataFrame(rows, "unit_code string, Indicator_Code string, " + schema) for k, (schema, rows) in made.items()}
    assert _rows(combined.plan_vs_actual(tables.get)) == {
        ("A", "B02-DN_1", JUNE, Decimal(7), Decimal(10), Decimal(3)), ("B", "B02-DN_1", JUNE, None, None, None),
        ("A", "B01-DN_100", JULY, None, Decimal(3), None)}


def test_stock_takes_the_last_count_and_the_first_listed_category(spark):
    def lines(date, amount, kind, rows):
        return spark.createDataFrame(rows, f"unit_code string, Product_Code string, {date} date, {amount} {kind}")

    tables = {
        "fact_inventory_inward": lines("Posting_Date", "Inward_Value", "decimal(18,2)", [("A", "p1 ", JUNE, Decimal(4)), ("A", "P1", JUNE, Decimal(4)), ("A", "P1", None, Decimal(9))]),
        "fact_inventory_outward": lines("Posting_Date", "Outward_Value", "double", [("A", "P1", JUNE, 1.5), ("A", None, JUNE, 2.0)]),
        "fact_inventory_balance": lines("Snapshot_Date", "Ending_Value", "decimal(18,2)", [("A", "P1", JUNE, Decimal(100)), ("A", "P1", dt.date(2026, 6, 9), Decimal(7))]),
        "dim_product": spark.createDataFrame([("A", "P1", "second", 1, 4), ("A", "p1", "first", 0, 9)],
                                             "unit_code string, Product_Code string, Product_Category string, sheet_index int, row_no int"),
    }
    assert _rows(combined.stock_month(tables.get)) == {
        ("A", "first", JUNE, Decimal(8), 1.5, Decimal(7)), ("A", None, JUNE, Decimal(0), 2.0, Decimal(0))}


def test_partners_are_netted_and_never_multiplied(spark):
    schema = "unit_code string, Partner_Code string, Debit_Amount decimal(18,2), Credit_Amount decimal(18,2)"
    tables = {
        "fact_accounts_receivable": spark.createDataFrame([("A", "k1", Decimal(9), Decimal(2)), ("A", " ", Decimal(1), Decimal(0))], schema),
        "fact_accounts_payable": spark.createDataFrame([("A", "K1 ", Decimal(1), Decimal(4)), ("B", "K1", Decimal(0), Decimal(5))], schema),
        combined.PARTNERS: spark.createDataFrame([("A", "K1", "both"), ("A", "k1", "both")], "unit_code string, Partner_Code string, Partner_Group string"),
    }
    assert _rows(combined.partner_position(tables.get)) == {
        ("A", "K1", "both", Decimal(7), Decimal(3), Decimal(4), 2), ("A", None, None, Decimal(1), Decimal(0), Decimal(1), 1),
        ("B", "K1", None, Decimal(0), Decimal(5), Decimal(-5), 1)}


def test_row_filters(spark):
    loan, deposit = sheet_spec("fact_loan"), sheet_spec("fact_term_deposit")
    names = [f.source for f in loan.fields]
    contracts = [["x" if n != "Nhập Số khế ước" else c for n in names] for c in ("HD1", "Totally", None, "cộng")]
    grid = sheet("loans", [["t"]] * (loan.header_row - 1) + [names] + contracts, sheet_name=loan.sheet_name)
    grid += sheet("deposits", [["t"]] * (deposit.header_row - 1) + [["STT"], ["1"], [None], ["I"], ["2.0"]])
    grid += sheet("credit", [[None, "1"], [None, None], [None, " "], [None, "Tổng"]], 1, CREDIT_SIDE_SHEET)
    made = inputs(spark, grid, [registry_row("fact_loan", "loans", T0), registry_row("fact_term_deposit", "deposits", T0),
                                registry_row("fact_credit_limit_summary", "credit", T0)])
    assert {(r["row_no"] - loan.header_row, r["name"]) for r in row_filters.drop_total_rows(made).collect()} == {(1, "HD1"), (3, None)}
    assert {(r["batch_id"], r["ordinal"]) for r in row_filters.keep_numbered_rows(made).collect()} == {
        ("deposits", "1"), ("deposits", "2.0"), ("credit", "1"), ("credit", None)}


def test_maturities_run_up_to_a_balance(spark):
    loans = [("A", JUNE, Decimal(5)), ("A", dt.date(2026, 6, 30), None), ("A", None, Decimal(8)), ("B", JULY, Decimal(1))]
    deposits = [("A", JULY, None, Decimal(20)), ("A", JULY, T0.date(), Decimal(90)), ("A", JULY, JULY, Decimal(1)), ("A", JULY, JULY, Decimal(1))]
    tables = {"fact_loan": spark.createDataFrame(loans, "unit_code string, Maturity_Date date, Remaining_Principal decimal(18,2)"),
              "fact_term_deposit": spark.createDataFrame(deposits, "unit_code string, Maturity_Date date, Settlement_Date date, Remaining_Value decimal(18,2)")}
    assert _rows(combined.maturity_calendar(tables.get, T0.date())) == {
        ("A", JUNE, Decimal(5), Decimal(0), Decimal(-5)), ("A", JULY, Decimal(0), Decimal(22), Decimal(17)),
        ("A", None, Decimal(8), Decimal(0), None), ("B", JULY, Decimal(1), Decimal(0), Decimal(-1))}
