"""Column functions: the worked examples of each rule, plus odd inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import functions as L


def _one(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_clean_code_strips_any_white_space_and_upper_cases(spark):
    got = _one(spark, L.clean_code, [" ab\t", " đc\n", None, "a b"])
    assert got == ["AB", "ĐC", None, "A B"]


def test_normalize_name_composed_and_decomposed(spark):
    composed = "Ngân hàng TMCP Sao-Mai"
    decomposed = unicodedata.normalize("NFD", composed)
    got = _one(spark, L.normalize_name, [composed, decomposed, None, "  TNHH  MTV, Ánh.Lam "])
    assert got == ["sao mai", "sao mai", "", "ánh lam"]


def test_map_alias_exact_and_fallback(spark):
    got = _one(spark, L.map_alias, ["Agribank", "agribank", "Woori Bank", "XYZ", None])
    assert got == ["AGR", "AGRIBANK", "WOORI", "XYZ", None]


def test_classify_keywords_first_rule_wins(spark):
    got = _one(spark, L.classify_keywords,
               ["Ván MDF 17mm", "Nắp ván", "Chi phí vận chuyển", None, "Keo dán"])
    assert got == ["Ván MDF", "Phụ kiện", "Dịch vụ / Chi phí", "Khác", "Khác"]


def test_embedded_number(spark):
    df = spark.createDataFrame([("11211", "TK 00123 CN 4"), ("1111", "Quỹ 1"),
                                (" 1122", "không số"), ("1121", None)], "a string, n string")
    got = [r[0] for r in df.select(L.embedded_number(F.col("a"), F.col("n"))).collect()]
    assert got == ["00123", None, None, None]


def test_heading_value(spark):
    got = _one(spark, L.heading_value,
               ["Tài khoản: 1111 - Tiền mặt", "TÀI KHOẢN: 1121a", "Cộng phát sinh",
                "Tài khoản 1111", None])
    assert got == ["1111", "1121A", None, None, None]


def test_parse_rate(spark):
    got = _one(spark, L.parse_rate, ["5,5%", "0.055", "5.5", "abc", "1.2.3", "NaN", "-1,5 %"])
    assert got == [5.5, 0.055, 5.5, None, None, None, -1.5]


def test_parse_mixed_date(spark):
    got = _one(spark, L.as_date, ["01/11/2024", "2025-04-11 00:00:00", "45000", "31/02/2026",
                                  "1/6/2026 08:30", "13/13/2026", " 2026-02-28 "])
    assert got == [dt.date(2024, 11, 1), dt.date(2025, 4, 11), None, None,
                   dt.date(2026, 6, 1), None, dt.date(2026, 2, 28)]


def test_casts_are_lenient(spark):
    vals = ["12.0", "12.5", "1,000", " 7 ", "NaN", "12d", "1e3", "True", "0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(L.as_int("v"), L.as_decimal("v"), L.as_double("v"), L.as_bool("v")).collect()
    assert [r[0] for r in rows] == [12, None, None, 7, None, None, None, None, 0]
    assert [r[1] for r in rows][:4] == [Decimal("12.00"), Decimal("12.50"), None, Decimal("7.00")]
    assert [r[2] for r in rows] == [12.0, 12.5, None, 7.0, None, None, 1000.0, None, 0.0]
    assert [r[3] for r in rows] == [None, None, None, None, None, None, None, True, False]


def test_decimal_overflow_is_null_and_rounding_is_half_up(spark):
    got = _one(spark, lambda c: L.as_decimal(c, 18, 2), ["1.005", "12345678901234567", "-0.125"])
    assert got == [Decimal("1.01"), None, Decimal("-0.13")]


def test_period_text_profiles(spark):
    texts = ["Từ ngày 01/06/2026 đến ngày 15/06/2026", "Kỳ kế toán tháng 2 năm 2024",
             "Tại ngày 5 tháng 6 năm 2026", "tháng 13 năm 2026"]
    inv = _one(spark, lambda c: L.parse_period_text(c, "inventory"), texts)
    inc = _one(spark, lambda c: L.parse_period_text(c, "income"), texts)
    bal = _one(spark, lambda c: L.parse_period_text(c, "balance"), texts)
    assert inv == [dt.date(2026, 6, 15), dt.date(2024, 2, 29), dt.date(2026, 6, 30), None]
    assert inc == [dt.date(2026, 6, 15), dt.date(2024, 2, 29), None, None]
    assert bal == [None, None, dt.date(2026, 6, 5), None]


def test_indicator_code_profiles(spark):
    vals = ["100.0", "2", "411a", "1", "21a", "01", "110.0"]
    bal = _one(spark, lambda c: L.indicator_code(c, "balance"), vals)
    inc = _one(spark, lambda c: L.indicator_code(c, "income"), vals)
    p_inc = _one(spark, lambda c: L.indicator_code(c, "plan_income"), vals)
    p_bal = _one(spark, lambda c: L.indicator_code(c, "plan_balance"), vals)
    assert bal == ["B01-DN_100", None, None, None, None, None, "B01-DN_110"]
    assert inc[3:5] == ["B02-DN_01", "B02-DN_21a"]
    assert p_inc[5] == "B02-DN_1" and p_inc[2] is None and p_inc[4] is None
    assert p_bal[6] == "B01-DN_110" and p_bal[2] == "B01-DN_411a"
