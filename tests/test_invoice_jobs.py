"""Hand-worked cases for the invoice jobs, the panel checks and the name report.

All suppliers, municipalities and amounts are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException

from panelspark.functions.numbers import money_sum, parse_mixed_locale_amount
from panelspark.plans import invoices, loyalty, study
from panelspark.plans.invoices import EXPORT_COLUMNS
from panelspark.plans.population import population_long
from panelspark.session import shared_dir
from panelspark.sources.tables import read_table

EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", extracted_at timestamp_ntz"


def _lines(spark, rows, county="C"):
    """Staffing lines from ``(name, year, municipality, revenue)`` rows."""
    made = []
    for name, year, municipality, revenue in rows:
        values = dict.fromkeys(EXPORT_COLUMNS) | {
            "name": name, "year": year, "municipality": municipality, "revenue": revenue, "county": county,
            "main_area": "Bemanning"}
        made.append((*values.values(), dt.datetime(2020, 1, 1)))
    return spark.createDataFrame(made, EXPORT_SCHEMA)


def test_market_share_by_hand(spark):
    lines = _lines(spark, [("A", "2019", "X", "75"), ("B", "2019", "X", "20,00"), ("B", "2019", "X", "5.00"),
                           ("A", "2019", "Y", "none"), ("A", "19", "X", "7")])
    got = sorted((tuple(r) for r in invoices.market_share(lines).collect()), key=str)
    assert got == sorted([("A", 2019, "X", 75.0, 100.0, 0.75), ("B", 2019, "X", 25.0, 100.0, 0.25),
                          ("A", 2019, "Y", 0.0, 0.0, None), ("A", None, "X", 7.0, 7.0, 1.0)], key=str)


def test_totals_that_cancel_are_zero(spark):
    lines = _lines(spark, [("A", "2019", "X", "0,10"), ("B", "2019", "X", "0,20"), ("C", "2019", "X", "-0,30")])
    assert {(r.total_revenue, r.market_share) for r in invoices.market_share(lines).collect()} == {(0.0, None)}
    assert {(r.county_total, r.share) for r in invoices.county_market_share(lines).collect()} == {(0.0, None)}


def test_equal_totals_rank_by_name(spark):
    lines = _lines(spark, [("B", "2019", "X", "0,10"), ("B", "2019", "X", "0,20"), ("A", "2019", "Y", "0,30"),
                           ("C", "2019", "Y", "1")])
    ranked = invoices.supplier_ranking(invoices.market_share(lines)).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [("C", 1.0, 1), ("A", 0.3, 2), ("B", 0.3, 3)]


def test_money_sum_keeps_long_amounts(spark):
    rows = spark.createDataFrame([(1, 1e30), (1, 0.1), (2, 0.1), (2, 0.2), (3, None), (4, 2e15)], "k int, v double")
    assert dict(map(tuple, rows.groupBy("k").agg(money_sum("v")).collect())) == {1: 1e30, 2: 0.3, 3: None, 4: 2e15}


def test_county_share_by_hand(spark):
    lines = _lines(spark, [("A", "2019", "X", "1"), ("A", "2019", "Y", "1"), ("B", "2019", "Y", "6")])
    got = sorted(tuple(r) for r in invoices.county_market_share(lines).collect())
    assert got == [("C", 2019, "A", 2.0, 8.0, 0.25), ("C", 2019, "B", 6.0, 8.0, 0.75)]


def test_supplier_retention_by_hand(spark):
    lines = _lines(spark, [("A", "2018", "X", "1"), ("A", "2018", "Y", "1"), ("A", "2019", "Y", "1"), ("A", "2019", "Z", "1")])
    got = sorted(tuple(r) for r in invoices.supplier_retention(invoices.market_share(lines)).collect())
    assert got == [("A", 2018, 2, 0, 0, None), ("A", 2019, 1, 1, 1, 0.5), ("A", 2020, 0, 2, 0, 0.0)]


def test_loyalty_from_invoices_by_hand(spark):
    lines = _lines(spark, [("A", "2018", "x ", "60"), ("B", "2018", "x ", "40"), ("A", "2019", "x ", "100"),
                           ("A", "2020", "x ", "0,30"), ("B", "2020", "x ", "-0,10"), ("C", "2020", "x ", "-0,20")])
    population = population_long(spark.createDataFrame([("X", 10, 10, 10)], "municipality string, X2018 int, X2019 int, X2020 int"))
    panel = loyalty.panel_from_lines(loyalty.invoice_share_lines(invoices.market_share(lines)), population)
    got = {r.year: (r.num_suppliers, r.total_revenue, r.active, r.loyalty_adj) for r in panel.collect()}
    assert got == {2018: (2, 100.0, True, None), 2019: (1, 100.0, True, pytest.approx(0.6)), 2020: (3, 0.0, False, None)}


def test_repaired_amounts(spark):
    texts = ["1 234,56", "\u221212,50", "(12,50)", "kr (1 000)", "(-7)", "5 (2)", "3,5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = df.select("i", parse_mixed_locale_amount("t", repair=True)[0], parse_mixed_locale_amount("t")[0]).orderBy("i").collect()
    assert [r[1] for r in read] == [1234.56, -12.5, -12.5, -1000.0, -7.0, 52.0, 3.5]
    assert [r[2] for r in read] == [None, 12.5, 12.5, 1000.0, -7.0, 52.0, 3.5]


def test_exports_are_named_by_position(spark, sf001):
    raw = read_table(spark, sf001, "staffing_invoices")
    folder = f"{shared_dir(spark)}/panelspark/test-{uuid.uuid4().hex}"
    raw.toDF(*[f"Column {i}" for i in range(len(raw.columns))]).write.parquet(f"{folder}/staffing_invoices.parquet")
    want = invoices.staffing_lines_job(spark, sf001)
    got = invoices.staffing_lines_job(spark, folder)
    assert got.columns == want.columns and got.count() == want.count() > 0
    raw.drop("ncode1").limit(1).write.parquet(f"{folder}/short/staffing_invoices.parquet")
    with pytest.raises(ValueError, match="24 names for 23 columns"):
        invoices.load_invoices(spark, f"{folder}/short")
    read_table(spark, sf001, "council_seats").drop("seats").limit(1).write.parquet(f"{folder}/short/council_seats.parquet")
    with pytest.raises(AnalysisException, match="seats"):
        read_table(spark, f"{folder}/short", "council_seats")


def test_named_runs_do_not_disturb_each_other(spark, sf001):
    try:
        spark.conf.set("spark.panelspark.run", "first run")
        first = invoices.market_share_job(spark, sf001)
        spark.conf.set("spark.panelspark.run", "second/run")
        second = invoices.market_share_job(spark, sf001)
    finally:
        spark.conf.unset("spark.panelspark.run")
    assert first.count() == second.count() > 0


def test_plans_of_the_fact_table(spark, sf001):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    lines = invoices.load_invoices(spark, sf001)
    audit = plan(invoices.repeat_audit(lines))
    exchanged = [line for line in audit.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanged and not any("industry_text" in line or "account_name" in line for line in exchanged)
    assert plan(invoices.merged_buyer_spend(invoices.staffing_lines(lines))).count("FileScan") == 1


MODEL_SCHEMA = "mun_key string, year int"


def test_index_violations_by_hand(spark):
    model = spark.createDataFrame([("a", 2018), ("a", 2018), ("a", 2019), (None, 2018), ("b", None)], MODEL_SCHEMA)
    got = {tuple(r) for r in study.index_violations(model).collect()}
    assert got == {("a", 2018, 2), (None, 2018, 1), ("b", None, 1)}


@pytest.mark.parametrize("rows, want", [
    ([("a", 2018), ("a", 2019), ("b", 2018), ("b", 2019)], (2, 2, 4, 2, 2, True)),
    ([("a", 2018), ("a", 2019), ("b", 2018)], (2, 2, 3, 1, 2, False)),
    ([("a", 2018), ("a", 2018), ("b", 2018), ("b", 2019)], (2, 2, 4, 2, 2, False)),
])
def test_dimensions_by_hand(spark, rows, want):
    assert [tuple(r) for r in study.dimensions(spark.createDataFrame(rows, MODEL_SCHEMA)).collect()] == [want]


def test_model_table_on_codes(spark):
    sample = spark.createDataFrame([("0101", "OLD NAME", 2019, 0.5, 1.0)],
                                   "code string, municipality string, year int, loyalty_adj double, log_num_suppliers double")
    surplus = spark.createDataFrame([("0101", "other", 2019, 1)], "code string, mun_key string, year int, surplus_lag1 int")
    cost = spark.createDataFrame([("0101", "another", 2019, 0.1)], "code string, mun_key string, year int, hcpi_change double")
    assert study.model_table(sample, surplus, cost).count() == 0
    assert [tuple(r) for r in study.model_table(sample, surplus, cost, key="code").collect()] == [
        ("0101", "OLD NAME", 2019, 0.5, 1.0, 1, 0.1)]
