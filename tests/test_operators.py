"""Distributed ranking and quantiles, turnover laws and partition independence."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.operators.ranking import exact_quantiles, number_rows, rank_by_total
from panelspark.operators.turnover import align_previous_period, entries_exits, share_turnover


def test_ranks_with_many_ties(spark):
    rnd = random.Random(11)
    # made-up supplier names with many tied totals, including the hot value 0
    rows = [(f"s{i:04d}", float(rnd.choice([0, 0, 0, 1, 2, 3.5, rnd.randint(0, 50)]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, total double").repartition(7)
    got = {r.name: r["rank"] for r in rank_by_total(df, "total", "name").collect()}
    expected = {n: i + 1 for i, (n, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_number_rows_nulls_last_distributed(spark):
    rows = [(i, None if i % 5 == 0 else float(i % 17)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = number_rows(df, [("v", False), ("id", False)], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 501))
    keys = [(r.v is None, r.v if r.v is not None else 0, r.id) for r in got]
    assert keys == sorted(keys)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(2)
    values = np.concatenate([rnd.normal(size=997), [5.0, 5.0, 5.0]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "r double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "r", probs)
    assert got == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)


share_rows = st.lists(
    st.tuples(st.sampled_from(["K1", "K2"]), st.integers(2017, 2021), st.sampled_from(["a", "b", "c", "d"]),
              st.one_of(st.none(), st.floats(0, 1))),
    max_size=30,
).map(lambda rows: list({(k, y, n): (k, y, n, s) for k, y, n, s in rows}.values()))


@settings(max_examples=25, deadline=None)
@given(share_rows)
def test_turnover_matches_pairwise_definition(spark, rows):
    df = spark.createDataFrame(rows, "k string, year int, name string, share double")
    got = {(r.k, r.year): r.tvd for r in
           share_turnover(align_previous_period(df, ["k"], "year", "name", "share"), ["k"], "year").collect()}
    shares = {(k, y, n): (s or 0.0) for k, y, n, s in rows}
    keys = {(k, y) for k, y, _, _ in rows} | {(k, y + 1) for k, y, _, _ in rows}
    expected = {}
    for k, y in keys:
        names = {n for (kk, yy, n) in shares if kk == k and yy in (y, y - 1)}
        expected[(k, y)] = 0.5 * sum(abs(shares.get((k, y, n), 0.0) - shares.get((k, y - 1, n), 0.0)) for n in names)
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert got[key] == pytest.approx(v, abs=1e-12)


def test_loyalty_is_sum_of_minimums_for_full_distributions(spark):
    rows = [("K", 2018, "a", 0.5), ("K", 2018, "b", 0.5), ("K", 2019, "a", 0.2), ("K", 2019, "c", 0.8)]
    df = spark.createDataFrame(rows, "k string, year int, name string, share double")
    got = {r.year: r.loyalty for r in
           share_turnover(align_previous_period(df, ["k"], "year", "name", "share"), ["k"], "year").collect()}
    assert got[2019] == pytest.approx(min(0.5, 0.2))
    assert got[2018] == pytest.approx(0.5) and got[2020] == pytest.approx(0.5)


def test_entries_exits(spark):
    rows = [("K", 2018, "a"), ("K", 2018, "b"), ("K", 2019, "b"), ("K", 2019, "c"), ("K", 2019, "c")]
    df = spark.createDataFrame(rows, "k string, year int, name string")
    got = {r.year: (r.entrants, r.leavers, r.stayers) for r in entries_exits(df, ["k"], "year", "name").collect()}
    assert got == {2018: (2, 0, 0), 2019: (1, 1, 1), 2020: (0, 2, 0)}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from panelspark.plans.invoices import load_invoices, market_share, staffing_lines
    lines = staffing_lines(load_invoices(spark, sf001))
    a = market_share(lines).select("name", "year", "municipality", "market_share")
    b = market_share(lines.repartition(13, F.rand(5))).select("name", "year", "municipality", "market_share")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loyalty_panel_does_not_depend_on_partitioning(spark, sf001):
    from panelspark.plans.loyalty import panel_from_lines, published_share_lines
    from panelspark.plans.population import load_population_long
    from panelspark.plans.shares import load_shares
    raw = load_shares(spark, sf001)
    pop = load_population_long(spark, sf001)
    a = panel_from_lines(published_share_lines(raw), pop)
    b = panel_from_lines(published_share_lines(raw.repartition(11, F.rand(3)).orderBy(F.rand(4))), pop.repartition(3))
    cols = ["municipality", "year", "num_suppliers", "total_revenue", "inhabitants", "active", "active_lag",
            "delta_num_suppliers"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    rounded = [F.round(c, 9).alias(c) for c in ("tvd", "loyalty", "loyalty_adj")]
    assert a.select("municipality", "year", *rounded).exceptAll(b.select("municipality", "year", *rounded)).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-50, 50), min_size=6, max_size=6))
def test_entity_constants_leave_within_slopes_unchanged(spark, shifts):
    from panelspark.models.estimators import within_fit
    from panelspark.models.moments import panel_moments
    rnd = np.random.default_rng(9)
    rows = [(f"e{i % 6}", float(x1), float(x2), float(x1 - 2 * x2 + rnd.normal())) for i, (x1, x2) in
            enumerate(rnd.normal(size=(60, 2)))]
    shifted = [(e, x1, x2, y + shifts[int(e[1:])]) for e, x1, x2, y in rows]
    schema = "e string, x1 double, x2 double, y double"
    base = within_fit(panel_moments(spark.createDataFrame(rows, schema), "e", "y", ["x1", "x2"], between=False))
    moved = within_fit(panel_moments(spark.createDataFrame(shifted, schema), "e", "y", ["x1", "x2"], between=False))
    assert moved.estimate == pytest.approx(base.estimate, abs=1e-8)
    assert moved.std_error == pytest.approx(base.std_error, abs=1e-8)


def test_exact_quantiles_with_a_hot_value(spark):
    values = [0.0] * 700 + [float(i) for i in range(1, 301)]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    assert exact_quantiles(df, "r", probs) == pytest.approx(list(np.quantile(values, probs)))
