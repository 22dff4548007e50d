"""Hand-worked cases for the reports that set two sources side by side."""

import pytest

from panelspark.functions.numbers import parse_mixed_locale_amount
from panelspark.plans.comparisons import (loyalty_by_majority_change, market_concentration, merger_remap,
                                          share_reconciliation)
from panelspark.plans.elections import majority_changes
from panelspark.plans.shares import supplier_switches


def _lines(spark, rows):
    return spark.createDataFrame(rows, "municipality string, year string, name string, org_number string, revenue string")


def test_concentration(spark):
    lines = _lines(spark, [("Oslo ", "2020", "A", "1", "30,00"), ("OSLO", "2020", "a", "1", "20,00"), ("oslo", "2020", "B", "2", "50,00"),
                           ("oslo", "2020", "C", "3", "-5,00"), ("oslo", "2021", "C", "3", "words")])
    assert [tuple(r) for r in market_concentration(lines).collect()] == [("OSLO", 2020, 2, 0.5, "1", 0.5)]


def test_reconciliation(spark):
    published = spark.createDataFrame([("OSLO", 2020, "A", 0.5), ("OSLO", 2020, "P", None), ("OSLO", 2020, None, 0.1)],
                                      "municipality_key string, year int, name string, share double")
    lines = _lines(spark, [("Oslo", "2020", "A", "1", "25,00"), ("oslo ", "2020", None, "1", "75,00"),
                           ("Bergen", "2020", "Z", "1", "0,30"), ("Bergen", "2020", "Y", "1", "-0,10"), ("Bergen", "2020", "Y", "1", "-0,20")])
    got = {(r[0], r[2]): tuple(r[3:]) for r in share_reconciliation(published, lines).collect()}
    assert got == {("OSLO", "A"): ("both", 0.5, 0.25, 0.25), ("OSLO", "P"): ("published", None, None, None),
                   ("OSLO", None): ("both", 0.1, 0.75, pytest.approx(-0.65)),
                   ("BERGEN", "Z"): ("invoices", None, None, None), ("BERGEN", "Y"): ("invoices", None, None, None)}


def test_loyalty_around_an_election(spark):
    panel = spark.createDataFrame([("A", 2018, 0.2), ("A", 2019, 0.4), ("A", 2020, 0.9), ("B", 2019, 0.5), ("B", 2021, 0.7),
                                   ("C", 2019, 0.1), ("D", 2018, 1.0), ("D", 2022, 0.0)], "municipality string, year int, loyalty_adj double")
    moves = spark.createDataFrame([("a ", "NoChange"), ("A", "NoChange"), ("B", "NoChange"), ("b", "Left_to_Right")],
                                  "municipality_name string, change_majority string")
    got = {r[0]: tuple(r[1:]) for r in loyalty_by_majority_change(panel, moves).collect()}
    assert got == {"NoChange": (1, pytest.approx(0.3), 0.9, pytest.approx(0.6)), "Unclear": (2, 0.75, 0.35, pytest.approx(-0.4))}


def test_mergers(spark):
    lines = spark.createDataFrame([(1, "S", 2019, 10, 30, "Old", 1.0), (2, "S", 2020, 30, 30, "new town", 2.0), (3, "S", 2020, None, 99, " Far ", 3.0)],
                                  "line_id long, name string, year int, original_municipality_id long, new_municipality_id long, municipality string, revenue double")
    register = spark.createDataFrame([(30, "New", None), (30, "New", None), (30, "Before", 2010), (10, "Old", 2019)],
                                     "municipality_id long, municipality string, last_year int")
    got = sorted(tuple(r)[:1] + tuple(r)[4:7] for r in merger_remap(lines, register).collect())
    assert got == [(1, 30, "NEW", True), (2, 30, "NEW", False), (3, 99, "FAR", False)]


def test_changes_between_neighbouring_elections(spark):
    seats = spark.createDataFrame([(2011, "X", "A", 3), (2015, "x", "H", 2), (2019, "X", "H", 2), (2019, "Y", "A", 1)],
                                  "election_year int, municipality_name string, party_code string, seats int")
    got = sorted(tuple(r) for r in majority_changes(seats).collect())
    assert got == [(2011, 2015, "X", "Left", "Right", "Left_to_Right"), (2015, 2019, "X", "Right", "Right", "NoChange")]
    assert majority_changes(seats.limit(0)).count() == 0


def test_repaired_amount_texts(spark):
    cases = {"1 234,56": 1234.56, "−1 234,50": -1234.5, "(1.234,00)": -1234.0, "(-1234)": -1234.0, "kr 500,-": 500.0, "ukjent": None, "": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    value, _ = parse_mixed_locale_amount("t", repair=True)
    assert {r.t: r.value for r in df.select("t", value.alias("value")).collect()} == cases


def test_supplier_switches(spark):
    rows = [("OSLO", 2020, "A", 0.6), ("OSLO", 2020, "B", 0.4), ("OSLO", 2021, "A", 0.2), ("OSLO", 2021, "B", 0.5), ("OSLO", 2021, "C", 0.3),
            ("BERGEN", 2020, "A", 0.5), ("BERGEN", 2021, "C", 1.0), ("VOSS", 2021, "C", 1.0)]
    kept = spark.createDataFrame([(k, y, n, None, 100.0 if k == "OSLO" else None, s, None) for k, y, n, s in rows],
                                 "municipality_key string, year int, name string, revenue double, total_revenue double, "
                                 "market_share double, share_pct double")
    got = {tuple(r[:3]): tuple(r[3:]) for r in supplier_switches(kept).collect()}
    # Oslo: A loses 0.4 to B (0.1) and C (0.3); Bergen: A loses 0.5 to C, whose other half comes from nowhere
    assert got == {(2021, "A", "B"): (1, pytest.approx(0.1), pytest.approx(10.0)),
                   (2021, "A", "C"): (2, pytest.approx(0.8), pytest.approx(30.0))}
