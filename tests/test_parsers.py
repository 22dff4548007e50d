"""Number, label and key parsers on hand-written cells, odd ones included."""

import pytest
from pyspark.sql import functions as F

from panelspark.functions.labels import clean_label, is_coded, label_code, label_name
from panelspark.functions.numbers import (parse_accounting_number, parse_european_number,
                                          parse_mixed_locale_amount)
from panelspark.functions.shares import resolved_share
from panelspark.functions.text import key_lower_squish, key_upper, key_upper_trim

NBSP, MINUS = "\u00a0", "\u2212"

# Made-up cells, many deliberately malformed: (input, european, accounting, mixed-locale).
NUMBER_CASES = [
    ("1.234,56", 1234.56, 1234.56, 1234.56),
    ("1,234.56", 1.23456, 1.23456, 1234.56),
    ("1 234,56", 1234.56, 1234.56, None),
    (f"1{NBSP}234", 1234.0, 1234.0, 1234.0),
    ("1,234", 1.234, 1.234, 1234.0),
    ("12.5", 125.0, 125.0, 12.5),
    ("-7,5", -7.5, -7.5, -7.5),
    (f"{MINUS}7,5", None, -7.5, 7.5),
    ("(7,5)", None, -7.5, 7.5),
    ("(-7,5)", None, -7.5, -7.5),
    (" (7,5)", None, 7.5, 7.5),
    ("kr 500", None, 500.0, 500.0),
    ("500,-", None, None, None),
    (".", None, None, None),
    ("..", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def _parse(spark, parser):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(NUMBER_CASES)], "i int, raw string")
    value, status = parser(F.col("raw"))
    return {r.i: (r.v, r.s) for r in df.select("i", value.alias("v"), status.alias("s")).collect()}


@pytest.mark.parametrize("column,parser", [(1, parse_european_number), (2, parse_accounting_number),
                                           (3, parse_mixed_locale_amount)])
def test_number_cases(spark, column, parser):
    got = _parse(spark, parser)
    for i, case in enumerate(NUMBER_CASES):
        value, status = got[i]
        expected = case[column]
        if expected is None:
            assert value is None, (case[0], value)
            has_digit = case[0] is not None and any(ch.isdigit() for ch in case[0])
            assert status == ("rejected" if has_digit else "missing"), (case[0], status)
        else:
            assert value == pytest.approx(expected), (case[0], value)
            assert status == "ok"


def test_mixed_locale_repair_reads_spaced_decimal(spark):
    df = spark.createDataFrame([("1 234,56",)], "raw string")
    value, _ = parse_mixed_locale_amount(F.col("raw"), repair=True)
    assert df.select(value).first()[0] == pytest.approx(1234.56)


def test_labels(spark):
    rows = [("0101 Alpha (-2019)",), ("3001 Alpha",), ("3002 Beta (North) (2020-2023)",), ("Total",),
            ("  0301  Oslo  kommune ",)]
    df = spark.createDataFrame(rows, "label string")
    c = clean_label(F.col("label"))
    got = {r.label: (r.coded, r.code, r.name) for r in
           df.select("label", is_coded(c).alias("coded"), label_code(c).alias("code"),
                     label_name(c).alias("name")).collect()}
    assert got["0101 Alpha (-2019)"] == (True, "0101", "Alpha")
    assert got["3001 Alpha"] == (True, "3001", "Alpha")
    assert got["3002 Beta (North) (2020-2023)"] == (True, "3002", "Beta")
    assert got["Total"][0] is False
    assert got["  0301  Oslo  kommune "] == (True, "0301", "Oslo  kommune")


def test_keys_are_idempotent_and_case_blind(spark):
    # made-up names with a trailing no-break space and doubled inner spaces
    names = [f"Våler (Innlandet){NBSP}", "  herøy  -  Herøy ", "ÅS", "ås"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    once = df.select(key_upper(F.col("m")).alias("u"), key_upper_trim(F.col("m")).alias("ut"),
                     key_lower_squish(F.col("m")).alias("ls"))
    twice = once.select(key_upper("u").alias("u"), key_upper_trim("ut").alias("ut"),
                        key_lower_squish("ls").alias("ls"))
    assert once.collect() == twice.collect()
    got = [tuple(r) for r in once.collect()]
    assert got[0][1] == "VÅLER (INNLANDET)"
    assert got[1][2] == "herøy - herøy"
    assert got[2][1] == got[3][1] == "ÅS"


def test_resolved_share_order_and_clamp(spark):
    rows = [("0.25", 10.0, 100.0, "30"), (None, 10.0, 100.0, "30"), ("n/a", None, 0.0, "30"),
            ("1,5", None, None, None), ("1.5", None, None, None), ("-0.2", None, None, None),
            ("", 5.0, 0.0, "12,5 %")]
    df = spark.createDataFrame(rows, "ms string, rev double, tot double, pct string")
    got = [r[0] for r in df.select(resolved_share("ms", "rev", "tot", "pct")).collect()]
    assert got == [0.25, 0.1, 0.3, None, 1.0, 0.0, None]
