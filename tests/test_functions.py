"""Scalar parsing and rendering functions on hand-written cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snaptrail.functions import (
    display_string, first_changed_field, format_amount, integer_part, parse_money, parse_number,
    parse_register_date, parse_run_date, plain_numeral,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_part_of_numerals(spark):
    got = one_col(spark, ["1001668", "1001668.0", " 1001668 ", "N/D", "", None, "12.", "1e5", "-3"], integer_part)
    assert got == [1001668, 1001668, 1001668, None, None, None, None, None, None]


def test_money_tolerates_thousands_commas(spark):
    got = one_col(spark, ["4,200,000", "4200000.0", " 4200000 ", "abc", None], parse_money)
    assert got == [Decimal("4200000.00")] * 3 + [None, None]


def test_parse_number(spark):
    assert one_col(spark, ["4,200,000", "4200000.0", "4200000", "x", ""], parse_number) == [4200000.0] * 3 + [None, None]


def test_register_dates(spark):
    cells = ["2022-07-30", "2022-07-30 00:00:00", "30/07/2022", "30/7/2022", "sin fecha", "00/00/0000",
             "31/02/2019", "pendiente", None, "2022-7-30"]
    want = [dt.date(2022, 7, 30)] * 4 + [None] * 6
    assert one_col(spark, cells, parse_register_date) == want


def test_run_dates_in_every_form(spark):
    cells = ["2025-08-27", "27/08/2025", "2025-08-27 10:00:00", "27/08/25", "7/8/2025", "13/03/69", "junk", "", None]
    want = [dt.date(2025, 8, 27)] * 4 + [dt.date(2025, 8, 7), dt.date(1969, 3, 13), None, None, None]
    assert one_col(spark, cells, parse_run_date) == want


def test_plain_numeral_drops_trailing_fraction_zeros(spark):
    got = one_col(spark, [Decimal("4200000.00"), Decimal("4200000.50"), Decimal("0.05")], plain_numeral, "decimal(18,2)")
    assert got == ["4200000", "4200000.5", "0.05"]


def test_display_text_of_doubles_and_dates(spark):
    assert one_col(spark, [4200000.0, 4200000.5, None, 12345678.25, 1e-12, 0.1234567890123, -1.5e20, 0.0, float("nan")], lambda c: display_string(c, "double"), "double") == [
        "4200000", "4200000.5", "", "12345678.25", "0.000000000001", "0.1234567890123", "-150000000000000000000", "0", ""]
    assert one_col(spark, [dt.date(2024, 3, 1), None], lambda c: display_string(c, "date"), "date") == ["2024-03-01", ""]


def test_amounts_in_colombian_style(spark):
    got = one_col(spark, [4200000.0, 1234567.5, None, 0.1234], format_amount, "double")
    assert got == ["4.200.000", "1.234.567,5", "—", "0,123"]


def test_first_changed_field(spark):
    cells = ["tuition: 4200000.0 → 4410000.0 | modality: A → B", "Cambio en otros campos", " : x", None, "  credits : 1 → 2"]
    assert one_col(spark, cells, first_changed_field) == ["tuition", "Cambio en otros campos", "Otro", "nan", "credits"]
