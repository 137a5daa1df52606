"""What the table jobs make of small sheets made up for the test: headings, totals,
blank lines, bad dates and bad figures, with the rows expected written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from grids import inputs, registry_row, sheet

from ledgerlake.plans import dimensions, ledgers, statements, treasury
from ledgerlake.plans.feeds import sheet_spec

CREATED = dt.datetime(2026, 6, 5)


def day(month: int, number: int) -> dt.date:
    return dt.date(2026, month, number)


def built(spark, job, feed: str, lines: list[list], title: str | None = None, headers: dict[str, str] | None = None) -> list[tuple]:
    """The rows that ``job`` gives for one sheet, without their lineage. ``lines``
    follow the feed's columns; ``headers`` renames some of them."""
    spec = sheet_spec(feed)
    names = [(headers or {}).get(f.source, f.source) for f in spec.fields]
    top = [[title]] + [[None]] * (spec.header_row - 2)
    if spec.two_row_header:
        header = [[n.split("_")[0] for n in names], [n.partition("_")[2] or None for n in names]]
    else:
        header = [names]
    grid = sheet("b1", top + header + lines if spec.header_row > 1 else header + lines, sheet_name=spec.sheet_name or "Sheet1")
    out = job(inputs(spark, grid, [registry_row(feed, "b1", CREATED)]))
    rows = out.collect()
    assert all((r["_batch_id"], r["_source_file"]) == ("b1", "b1.xlsx") for r in rows)
    return sorted((tuple(r)[:-2] for r in rows), key=repr)


def test_accounts_find_the_bank_account_in_the_name(spark):
    lines = [["1111", "Quỹ 1"], [" 11211", "TK 00123 CN 4"], ["1122", "no digits"], [None, None], ["112", "TK 9"]]
    assert built(spark, dimensions.dim_account, "dim_account", lines) == sorted([
        ("1111", "Quỹ 1", None), (" 11211", "TK 00123 CN 4", "00123"), ("1122", "no digits", None), ("112", "TK 9", None)], key=repr)


def test_banks_have_a_short_alias(spark):
    lines = [["Agribank", "A"], ["Woori Bank", None], ["agribank", "other case"], [None, "no code"], [None, None]]
    assert built(spark, dimensions.dim_bank, "dim_bank", lines) == sorted([
        ("Agribank", "A", "AGR", "Agribank"), ("Woori Bank", None, "WOORI", "Woori Bank"),
        ("agribank", "other case", "AGRIBANK", "agribank"), (None, "no code", None, None)], key=repr)


@pytest.mark.parametrize("job, feed, amount", [
    (ledgers.fact_inventory_outward, "fact_inventory_outward", 2500.5),
    (ledgers.fact_inventory_inward, "fact_inventory_inward", D("2500.50")),
])
def test_stock_ledgers_keep_lines_with_voucher_and_product(spark, job, feed, amount):
    lines = [["2026-06-01 00:00:00", "V1", "I1", "3/6/2026", "K1", " P1 ", "C1", "VND", "1", "2.5", "2500.5"],
             ["2026-06-02", None, None, None, "K1", "P1", None, None, None, "7", "7"],
             ["Tổng cộng", None, None, None, None, None, None, None, None, "9.5", "9"],
             ["31/02/2026", "V2", None, None, None, "P2", None, None, "x", None, "1.250.000"]]
    assert built(spark, job, feed, lines) == sorted([
        (day(6, 1), "V1", "I1", day(6, 3), "K1", " P1 ", "C1", "VND", 1.0, 2.5, amount, 1),
        (None, "V2", None, None, None, "P2", None, None, None, None, None, 2)], key=repr)


@pytest.mark.parametrize("title, date", [
    ("Từ ngày 01/06/2026 đến ngày 7/6/2026", day(6, 7)), ("THÁNG 2 NĂM 2026", day(2, 28)), ("đến ngày 31/02/2026", day(6, 5)), (None, day(6, 5)),
])
def test_stock_counts_are_dated_by_title_or_file(spark, title, date):
    lines = [["K1 ", " P1", "3", "30.005"], ["Kho K1", None, "3", "30"], [" ", "P2", "1", "1"], ["K2", "P1", None, "x"]]
    assert built(spark, ledgers.fact_inventory_balance, "fact_inventory_balance", lines, title) == sorted([
        ("K1", "P1", 3.0, D("30.01"), date, 1), ("K2", "P1", None, None, date, 2)], key=repr)


def test_receivables_keep_lines_with_any_reference(spark):
    lines = [["2026-06-01", None, None, None, "no voucher", "C1", "511", "10", None, "x", "", "VND", "1"],
             ["Tên khách hàng: C", None, None, None, None, None, None, None, None, None, None, None, None],
             [None, None, None, None, "total", "C1", None, "10", None, None, None, None, None]]
    zero = D("0.00")
    assert built(spark, ledgers.fact_accounts_receivable, "fact_accounts_receivable", lines) == sorted([
        (day(6, 1), None, None, None, "no voucher", "C1", "511", D("10.00"), zero, zero, zero, "VND", D("1.0000"), 1),
        (None, None, None, None, None, None, None, zero, zero, zero, zero, None, None, 2)], key=repr)


def test_payables_need_supplier_and_voucher(spark):
    lines = [["S1", "1/6/2026", "V1", None, None, "x", "331", "USD", "25000.12345", None, "7.5", None, None],
             ["S1", "1/6/2026", None, None, None, "no voucher", None, None, None, "1", "1", None, None],
             [None, "1/6/2026", "V2", None, None, "no supplier", None, None, None, "1", "1", None, None]]
    zero = D("0.00")
    assert built(spark, ledgers.fact_accounts_payable, "fact_accounts_payable", lines) == [
        (day(6, 1), "V1", None, None, "x", "S1", "331", zero, D("7.50"), zero, zero, "USD", D("25000.1235"), 1)]


def test_income_statement_pads_codes_and_needs_a_date(spark):
    lines = [["1", "Doanh thu", "100"], [" 21a ", "x", "y"], ["10.0", None, "-5"], [None, "no code", "3"]]
    job, feed, end = statements.fact_income_statement, "fact_income_statement", day(6, 30)
    assert built(spark, job, feed, lines, "Kỳ kế toán: tháng 6 năm 2026") == sorted([
        ("B02-DN_01", "Doanh thu", D("100.00"), end, D("100.00")), ("B02-DN_21a", "x", None, end, None),
        ("B02-DN_10", None, D("-5.00"), end, D("-5.00"))], key=repr)
    assert built(spark, job, feed, lines, "tháng 6 năm 2026") == []


def test_balance_sheet_keeps_numeric_codes_and_fills_zeros(spark):
    lines = [["100.0", "5", None], ["2", "5", "5"], ["411a", "5", "5"], [" 110", "x", "1.005"]]
    job, feed = statements.fact_balance_sheet, "fact_balance_sheet"
    assert built(spark, job, feed, lines, "Tại ngày 30 tháng 6 năm 2026") == sorted([
        ("B01-DN_100", D("5.00"), D("0.00"), day(6, 30)), ("B01-DN_110", D("0.00"), D("1.01"), day(6, 30))], key=repr)
    assert built(spark, job, feed, lines, "Tại ngày 31 tháng 6 năm 2026") == []


def test_a_sheet_without_a_mapped_header_gives_no_rows(spark):
    lines = [["100", "5", "5"]]
    assert built(spark, statements.fact_balance_sheet, "fact_balance_sheet", lines, "Tại ngày 30 tháng 6 năm 2026", {"Mã số": "Mã"}) == []


def test_deposits_are_numbered_contracts_with_a_passbook(spark):
    lines = [["1", "S1", " tpb ", "5,5%", "6", "100", "50", "2026-01-05 00:00:00", "5/7/2026", " "],
             ["A", "S2", "X", "1", "1", "1", "1", None, None, None],
             ["3", None, "X", "1", "1", "1", "1", None, None, None],
             [" 4 ", "S4", None, "abc", "6 tháng", None, None, "30/02/2026", None, "2026-06-01"]]
    assert built(spark, treasury.fact_term_deposit, "fact_term_deposit", lines) == sorted([
        ("S1", "TPB", 5.5, 6, D("100.00"), D("50.00"), day(1, 5), day(7, 5), None, 1),
        ("S4", None, None, None, None, None, None, None, day(6, 1), 2)], key=repr)


def test_loans_have_a_real_contract_number(spark):
    lines = [["vcb ", "HD-1", "100", "60", "7.5", "2026-01-05", "5/7/2026", None], ["VCB", "Tổng cộng", "1", "1", None, None, None, None],
             ["VCB", "  ", "1", "1", None, None, None, None], ["VCB", None, "1", "1", None, None, None, None],
             [None, "HD-2", None, None, None, None, None, "5"]]
    assert built(spark, treasury.fact_loan, "fact_loan", lines) == sorted([
        ("VCB ", "HD-1", D("100.00"), D("60.00"), 7.5, day(1, 5), day(7, 5), None, 1),
        (None, "HD-2", None, None, None, None, None, D("5.00"), 2)], key=repr)


def test_business_plan_reads_its_three_sheets(spark):
    """Months as given, a twelfth of the year where a balance row has none, and
    yearly targets spread over twelve months."""
    names = [sheet_spec("fact_business_plan", i).sheet_name for i in range(3)]
    income = [[None]] * 4 + [["Chỉ tiêu", "Mã số", "Năm 2026", "T1", "t2"], ["Revenue", "1.0", "999", "5", "x"], ["note", "abc", "1", "1", "1"]]
    balance = [["Mã", "Tên", "Năm 2026", "T1", "T2"], ["100", "a", "12", None, None], ["110", "b", "12", None, "3"], [None, "c", "1", "1", "1"]]
    turnover = [["Mã", "Tên", "2026"], ["VQ", "a", "10"], ["VX", "b", "?"], [None, "c", "12"]]
    grid = [r for i, rows in enumerate((income, balance, turnover)) for r in sheet("b1", rows, i, names[i])]
    given = inputs(spark, grid, [registry_row("fact_business_plan", "b1", CREATED)])
    january, february = day(1, 1), day(2, 1)
    months = {(names[0], "B02-DN_1", january, D("5.00")), (names[0], "B02-DN_1", february, D("0.00")),
              (names[1], "B01-DN_100", january, D("1.00")), (names[1], "B01-DN_100", february, D("1.00")),
              (names[1], "B01-DN_110", january, D("0.00")), (names[1], "B01-DN_110", february, D("3.00"))}
    spread = {(names[2], code, day(m, 1), D(value)) for code, value in (("VQ", "0.83"), ("VX", "0.00")) for m in range(1, 13)}
    got = [tuple(r)[:4] for r in statements.fact_business_plan(given).collect()]
    assert len(got) == len(set(got)) and set(got) == months | spread
    assert {(r.row_no, r.month, r.value) for r in statements.annual_fallback(given).collect()} == {
        (2, january, D("1.00")), (2, february, D("1.00")), (3, january, D("0.00")), (3, february, D("3.00")),
        (4, january, D("1.00")), (4, february, D("1.00"))}
    assert {(r.sheet_name, r.row_no, r.month, r.value) for r in statements.unpivot_months(given).collect()} == {
        (names[0], 6, january, D("5.00")), (names[0], 6, february, D("0.00")), (names[0], 7, january, D("1.00")), (names[0], 7, february, D("1.00")),
        (names[1], 2, january, D("0.00")), (names[1], 2, february, D("0.00")), (names[1], 3, january, D("0.00")), (names[1], 3, february, D("3.00")),
        (names[1], 4, january, D("1.00")), (names[1], 4, february, D("1.00"))}
    assert {(r.code, r.month, r.value) for r in statements.spread_annual(given).collect()} == {x[1:] for x in spread}
