"""Table jobs on small grids built here: the worked examples of the ledger,
statement tree, collateral list and credit tracker, and odd rows (blank
cells, null tokens, missing headers, shuffled input)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from grids import inputs, registry_row, sheet

from ledgerlake.operators.grid import two_row_names
from ledgerlake.plans import dimensions, ledgers, treasury
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 6, 5, 1, 0, 0)
LEDGER_HEADER = ["Ngày hạch toán", "Ngày chứng từ", "Số chứng từ", "Diễn giải chung", "TK đối ứng",
                 "Mã đối tượng", "Phát sinh Nợ", "Phát sinh Có", "Dư Nợ", "Dư Có"]


def _ledger_rows(lines):
    title = [["Công ty"], ["Sổ"], ["Từ ngày 01/06/2026 đến ngày 07/06/2026"], [None], [None],
             [None], [None]]
    return title + [LEDGER_HEADER] + lines


def _line(date, voucher, debit):
    return [date, None, voucher, "x", "111", "KH1", debit, None, None, None]


def test_ledger_carries_headings_and_numbers_vouchers(spark):
    b = "fact_cashflow_20260605_010000_aaaaaaaa"
    lines = [_line("2026-06-01 00:00:00", "V0", "5"),
             ["Tài khoản: 1111 - Tiền mặt"],
             _line("2026-06-02 00:00:00", "V1", "100"),
             ["Cộng phát sinh", None, None, None, None, None, "100"],
             ["TÀI KHOẢN: 1121a"],
             _line("2026-06-03 00:00:00", "V2", "-"),
             _line("2026-06-04 00:00:00", " ", "1"),
             _line("04/06/2026", "nan", "1")]
    inp = inputs(spark, sheet(b, _ledger_rows(lines)), [registry_row("fact_cashflow", b, T0)])
    out = ledgers.fact_cashflow(inp).orderBy("ID").collect()
    assert [(r.ID, r.Account_No, r.Debit_Amount) for r in out] == [
        (1, None, Decimal("5.00")), (2, "1111", Decimal("100.00")), (3, "1121A", None)]
    assert out[0].Posting_Date == dt.date(2026, 6, 1)
    assert out[0]._source_file == f"{b}.xlsx"


def test_ledger_sheet_without_mapped_header_gives_no_rows(spark):
    b = "fact_cashflow_20260605_010000_bbbbbbbb"
    bad_header = ["Ngày", *LEDGER_HEADER[1:]]
    grid = sheet(b, [[None]] * 7 + [bad_header, _line("2026-06-01 00:00:00", "V0", "5")])
    grid += sheet(b, _ledger_rows([_line("2026-06-01 00:00:00", "V9", "7")]), sheet_index=1,
                  sheet_name="TK2")
    inp = inputs(spark, grid, [registry_row("fact_cashflow", b, T0)])
    out = ledgers.fact_cashflow(inp).collect()
    assert [(r.sheet_index, r.Voucher_No, r.ID) for r in out] == [(1, "V9", 1)]


def test_ledger_result_does_not_depend_on_input_order(spark):
    b = "fact_cashflow_20260605_010000_cccccccc"
    lines = [["Tài khoản: 131"]] + [_line(f"2026-06-0{i % 9 + 1} 00:00:00", f"V{i}", str(i))
                                    for i in range(40)]
    grid = sheet(b, _ledger_rows(lines))
    reg = [registry_row("fact_cashflow", b, T0)]
    a = ledgers.fact_cashflow(inputs(spark, grid, reg))
    shuffled = inputs(spark, list(reversed(grid)), reg)
    shuffled.sheet_rows.repartition(7)
    b_df = ledgers.fact_cashflow(shuffled)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b_df.collect()))


def test_two_row_header_names(spark):
    df = spark.createDataFrame([(["Mã kho", "Cuối kỳ", None], [None, "Số lượng", "Giá trị"])],
                               "t array<string>, b array<string>")
    got = df.select(two_row_names(F.col("t"), F.col("b"))).first()[0]
    assert got == ["Mã kho", "Cuối kỳ_Số lượng", "Cuối kỳ_Giá trị"]


def test_report_tree(spark):
    b = "dim_report_item_b01_20260605_010000_dddddddd"
    rows = [[None]] * 11 + [["Chỉ tiêu", "Mã số"],
                            ["1", "2"],
                            ["A. TÀI SẢN NGẮN HẠN", "100"],
                            ["I. Tiền và tương đương tiền", "110"],
                            ["1. Tiền", "111"],
                            ["- Nguyên giá", None],
                            ["B. Tài sản dài hạn", None],
                            ["1. Phải thu", "211"],
                            ["Kế toán trưởng", None],
                            ["Báo cáo kết quả hoạt động kinh doanh", None],
                            ["2. Sau điểm dừng", "999"]]
    inp = inputs(spark, sheet(b, rows), [registry_row("dim_report_item_b01", b, T0)])
    out = dimensions.dim_report_item(inp).orderBy("Sort_Index").collect()
    strip = lambda s: None if s is None else s.replace("B01-DN_", "")
    assert [(r.Sort_Index, strip(r.Item_ID), r.Item_Code, strip(r.Parent_ID)) for r in out] == [
        (1, "100", "100", None), (2, "110", "110", "100"), (3, "111", "111", "110"),
        (4, "NODE__4", None, "100"), (5, "NODE_B_5", None, None), (6, "211", "211", "NODE_B_5")]


def test_collateral_banks_carry_down(spark):
    b = "fact_collateral_20260605_010000_eeeeeeee"
    header = ["Stt", "Tên tài sản", "Loại TS", "Giá trị thẩm định (VNĐ)", "Hệ số\n TSBĐ",
              "Giá trị cho vay (VNĐ)", "Số tiền được vay"]
    rows = [["TÀI SẢN BẢO ĐẢM"], header,
            ["A", "Alpha Bank", None], ["1", "Plot", "Land", "100"], [None, "Annex", "Land"],
            ["B", "Tài sản chưa đưa vào thế chấp", None], ["1", "Truck", "Vehicle"],
            ["x", "Not numbered", "Land"]]
    inp = inputs(spark, sheet(b, rows, sheet_name="TSBĐ Bank"),
                 [registry_row("fact_collateral", b, T0)])
    out = treasury.fact_collateral(inp).orderBy("Row_ID").collect()
    assert [(r.Row_ID, r.Bank_Code, r.Collateral_Type) for r in out] == [
        (1, "ALPHA", "Land"), (2, "ALPHA", "Land"), (3, "ALPHA", "Vehicle")]
    assert out[0].Appraised_Value == Decimal("100.00")


def test_credit_limits_prefer_short_term_and_add_long_term(spark):
    b = "fact_credit_limit_summary_20260605_010000_ffffffff"
    main = [["STT", "NH", "Tổng HMTD", "Dư nợ gốc", "Số tiền còn được giải ngân"],
            ["1", "Aa", "90", "10", "80"], ["2", "Bb ", "50", "5", "45"], ["Tổng", None, "140"],
            ["1", "Zz", "999"]]
    side = [[None, "BÁO CÁO"], [None, "A. HMTD NGẮN HẠN"],
            [None, "1", "Aa", "90", None, None, "0.06", None, None, "10"],
            [None, "B. HMTD DÀI HẠN"],
            [None, "1", "Aa", "55", None, None, "0.08", None, None, "34"],
            [None, "2", "Cc", None, None, None, "0.07"],
            [None, "I", "Tổng các ngân hàng"],
            [None, "1", "Aa", "7", None, None, "0.5", None, None, "1"]]
    grid = sheet(b, main, sheet_name="Theo dõi vay NH") + sheet(b, side, 1, "Tổng hợp")
    inp = inputs(spark, grid, [registry_row("fact_credit_limit_summary", b, T0)])
    out = treasury.fact_credit_limit_summary(inp).orderBy("ID").collect()
    got = [(r.ID, r.Bank_Code, r.Granted_Limit, r.Credit_Limit, r.Limit_Type, r.Interest_Rate,
            r.Remaining_Disbursement) for r in out]
    assert got == [
        (1, "AA", Decimal("90.00"), Decimal("90.00"), "Ngắn hạn", 0.06, Decimal("80.00")),
        (2, "BB", Decimal("50.00"), None, None, None, Decimal("45.00")),
        (3, "AA", Decimal("55.00"), Decimal("55.00"), "Dài hạn", 0.08, Decimal("21.00"))]


def test_credit_limits_without_side_sheet_leave_enrichment_null(spark):
    b = "fact_credit_limit_summary_20260605_010000_abababab"
    main = [["STT", "NH", "Tổng HMTD", "Dư nợ gốc", "Số tiền còn được giải ngân"],
            ["1", "Aa", "90", "10", "80"]]
    inp = inputs(spark, sheet(b, main, sheet_name="Theo dõi vay NH"),
                 [registry_row("fact_credit_limit_summary", b, T0)])
    out = treasury.fact_credit_limit_summary(inp).collect()
    assert [(r.ID, r.Bank_Code, r.Credit_Limit, r.Limit_Type) for r in out] == [(1, "AA", None, None)]


def test_partners_marked_by_role(spark):
    c = "dim_partner_khach_hang_20260605_010000_11111111"
    s = "dim_partner_nha_cung_cap_20260605_010000_22222222"
    ch = ["Mã khách hàng", "Tên khách hàng", "Địa chỉ", "Mã số thuế"]
    sh = ["Mã nhà cung cấp", "Tên nhà cung cấp", "Địa chỉ", "Mã số thuế"]
    grid = sheet(c, [["t"], [None], ch, ["C1", "Cust one"], ["x1 ", "Cust x"], [None, "no code"]]) \
        + sheet(s, [["t"], [None], sh, ["X1", "Supp x"], ["S1", "Supp s"]])
    reg = [registry_row("dim_partner_khach_hang", c, T0, n=1),
           registry_row("dim_partner_nha_cung_cap", s, T0, n=2)]
    out = dimensions.dim_partner(inputs(spark, grid, reg)).collect()
    got = sorted((r.Partner_Code or "", r.Partner_Name, r.Partner_Group) for r in out)
    assert got == [("", "no code", "Khách hàng"), ("C1", "Cust one", "Khách hàng"),
                   ("S1", "Supp s", "Nhà cung cấp"), ("X1", "Supp x", "Khách hàng / Nhà cung cấp")]


def test_products_prefer_a_row_with_unit(spark):
    b = "dim_product_20260605_010000_33333333"
    header = ["Mã", "Tên", "Tính chất", "Đơn vị tính chính"]
    rows = [["t"], [None], header, ["P1 ", "Ván MDF 9mm", "x", None], ["P1", "Ván MDF", "x", "kg"],
            [None, "Tổng cộng"], ["Tổng cộng", None], ["P2", "Nắp", "x", None]]
    inp = inputs(spark, sheet(b, rows, sheet_name="Hàng"), [registry_row("dim_product", b, T0)])
    out = sorted((r.Product_Code, r.Unit_of_Measure, r.Product_Category)
                 for r in dimensions.dim_product(inp).collect())
    assert out == [("P1", "kg", "Ván MDF"), ("P2", None, "Phụ kiện")]
