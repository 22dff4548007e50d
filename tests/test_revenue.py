"""Revenue levels, shares as known, supplier sketches and name matching on small hand-worked tables."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from panelspark.plans import full_names, revenue
from panelspark.plans.statements import SUPPLIERS_IN_RUNS_SQL
from panelspark.plans.suggestions import name_suggestions, similar_names

LINES = ("name string, year string, municipality string, function_area string, county string, revenue string, "
         "org_number string, extracted_at timestamp_ntz")


def lines(spark, rows):
    return spark.createDataFrame([(*r[:6], r[0], dt.datetime(*r[6])) for r in rows], LINES)


@pytest.fixture(scope="module")
def invoices(spark):
    return lines(spark, [
        ("A", "2020", "X", "care", "N", "100", (2020, 5, 1)),
        ("A", "2020", "X", None, "N", "50,5", (2020, 12, 31, 23, 59, 59)),
        ("B", "2020", "X", "care", None, "49,5", (2021, 1, 1)),
        ("B", "2019", "X", "care", "n ", "words", (2021, 3, 1)),
        ("A", "2021", "Y", "care", "M", "10", (2023, 3, 1)),
    ])


def test_every_grain_has_the_same_totals(invoices):
    rows = revenue.revenue_rollup(invoices).collect()
    by_grain = {g: [r for r in rows if r.grain == g] for g in revenue.GRAINS}
    assert {g: len(r) for g, r in by_grain.items()} == {"detail": 5, "supplier_year": 4, "municipality_year": 3, "supplier": 2}
    assert {(sum(r.revenue for r in rows), sum(r.n_lines for r in rows)) for rows in by_grain.values()} == {(210.0, 5)}
    assert {(r.name, r.revenue, r.n_lines, r.year, r.county) for r in by_grain["supplier"]} == {("A", 160.5, 3, None, None), ("B", 49.5, 2, None, None)}


def test_the_lines_are_read_once(spark, sf001):
    plan = revenue.revenue_rollup_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_late_lines_count_from_their_export_on(invoices):
    got = {tuple(r)[:4]: (r.revenue, r.total_revenue, r.market_share) for r in revenue.revenue_as_known(invoices).collect()}
    first = {(2020, "A", 2020, "X"): (150.5, 150.5, 1.0)}
    second = {("A", 2020, "X"): (150.5, 200.0, 0.7525), ("B", 2020, "X"): (49.5, 200.0, 0.2475), ("B", 2019, "X"): (0.0, 0.0, None)}
    third = second | {("A", 2021, "Y"): (10.0, 10.0, 1.0)}
    assert got == first | {(2021, *k): v for k, v in second.items()} | {(2023, *k): v for k, v in third.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_are_near_the_exact_counts(spark, data_root, scale):
    folder = str(data_root / scale)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW staffing_invoices AS SELECT * FROM '{folder}/staffing_invoices.parquet'")
        exact = {r[:3]: r[3] for r in con.sql(SUPPLIERS_IN_RUNS_SQL).fetchall()}
    got = {tuple(r)[:3]: r.num_suppliers for r in revenue.supplier_sketches_job(spark, folder).collect()}
    assert set(got) == set(exact) and exact
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_many_suppliers_and_merged_sketches(spark):
    many = spark.range(60_000).select(F.concat(F.lit("s"), F.col("id") % 40_000).alias("org_number"), F.lit(None).cast("string").alias("county"),
                                      (2000 + F.col("id") % 3).cast("string").alias("year"))
    halves = [revenue.supplier_sketches(many.where(f"hash(org_number) % 2 {op} 0")) for op in ("=", "<>")]
    both = halves[0].union(halves[1]).groupBy("area", "year").agg(F.hll_union_agg("suppliers").alias("suppliers"))
    for sketches in (revenue.supplier_sketches(many), both):
        (n,) = [r.num_suppliers for r in revenue.suppliers_in_runs(sketches).collect() if (r.first_year, r.last_year) == (2000, 2002)]
        assert abs(n - 40_000) < 2_000


def test_labels_go_to_the_longest_name(spark):
    names = spark.createDataFrame([("Beta",), ("Beta (North)",), ("Alfa",), ("BETA  (north)",)], "municipality string")
    labels = {"0101 Beta (North) (-2019)": "beta (north)", "0102 Beta (South)": "beta", "0103  ALFA": "alfa", "0104 Alfabet": None,
              "0105 Beta(x)": "beta", "Alfa": None, "0106 (Alfa)": None, "0107 Beta (North) x": "beta"}
    wide = spark.createDataFrame([(n,) for n in [*labels, None]], "municipality string")
    assert {r.label: r.name for r in full_names.label_owners(wide, names).collect()} == {k: v for k, v in labels.items() if v}


def test_namesakes_keep_their_own_cost_and_result(spark):
    names = ["Beta (North)", "Beta (South)"]
    population = spark.createDataFrame([(n,) for n in names], "municipality string")
    wide = lambda rows: spark.createDataFrame(rows, "municipality string, X2019 string, X2020 string, X2021 string")
    cost = wide([("0101 Beta (North) (-2019)", "100", ".", "."), ("0201 Beta (North)", ".", "110", "121"), ("0301 Beta (South)", "50", "100", "100")])
    result = wide([("0201 Beta (North)", "5", "-5", "1"), ("0301 Beta (South)", "-5", "5", "1")])
    sample = spark.createDataFrame([(n.upper(), 2020, 0.5, 1.0) for n in names], "municipality string, year int, loyalty_adj double, log_num_suppliers double")
    rows = full_names.model_table_full_names(sample, cost, result, population).collect()
    assert sorted((r.mun_key, round(r.hcpi_change, 9), r.surplus_lag1) for r in rows) == [("beta (north)", 0.1, 1), ("beta (south)", 1.0, 0)]


def test_misspelt_names_find_theirs(spark):
    population = spark.createDataFrame([(n,) for n in ("Trondheim", "Nordre Land", "Søndre Land", "Å", "Bergen", None)], "municipality string")
    unmatched = spark.createDataFrame([("shares", "TRONDHIEM"), ("shares", "TRONDHEIMM"), ("cost", "nordre  land kommune"), ("cost", "xyz"),
                                       ("cost", ""), ("elections", "Å ")], "source string, key string")
    found = {(r.source, r.key, r.municipality): r.similarity for r in name_suggestions(unmatched, population).collect()}
    assert found[("shares", "TRONDHEIMM", "Trondheim")] == 8 / 11
    assert ("shares", "TRONDHIEM", "Trondheim") not in found  # five of thirteen pieces
    assert ("cost", "nordre  land kommune", "Nordre Land") in found and found[("elections", "Å ", "Å")] == 1.0
    assert not any(key in ("xyz", "") for _, key, _ in found)


def test_no_similar_pair_is_missed(spark):
    names = ["".join("abcde"[(i * k + i // 7) % 5] for k in range(1, 4 + i % 9)) for i in range(150)]
    grams = lambda n: {f" {n} "[i:i + 3] for i in range(len(n))}
    share = lambda a, b: len(grams(a) & grams(b)) / len(grams(a) | grams(b))
    left, right = names[:70], names[70:]
    for least in (0.4, 0.75):
        got = {(r.left, r.right) for r in similar_names(*[spark.createDataFrame([(n,) for n in side], "n string") for side in (left, right)], least).collect()}
        assert got == {(a, b) for a in left for b in right if share(a, b) >= least}


def test_pairs_of_names_are_judged_as_they_meet(spark):
    names = spark.createDataFrame([("Nordre Land",), ("Søndre Land",)], "n string")
    found = similar_names(names, names)
    # two joins rank the pieces and one brings names together: pairs are not kept to be joined with their names again
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3
    assert sorted((r.left, r.right) for r in found.collect()) == [(a, b) for a in ("Nordre Land", "Søndre Land") for b in ("Nordre Land", "Søndre Land")]
