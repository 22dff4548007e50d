"""Further estimators against NumPy calculations with a column per level or loops over entities."""

import math

import numpy as np
import pytest

from panelspark.models import bootstrap
from panelspark.models.clustered import clustered_fit
from panelspark.models.dynamic import difference_gmm
from panelspark.models.moments import panel_moments
from panelspark.models.two_way import two_way_fit
from panelspark.plans import estimates

TERMS = ["x1", "x2"]


def panel(seed=3, entities=40):
    """Unbalanced panel with entity effects, gaps and an entity of one row."""
    rng = np.random.default_rng(seed)
    rows = []
    for e in range(entities):
        level, y = rng.normal(), rng.normal()
        for year in range(2010, 2018):
            x1, x2 = rng.normal() + level, float(rng.integers(0, 2))
            y = 0.4 * y + level + 0.5 * x1 - x2 + rng.normal()
            if rng.random() > 0.15 and (e or year == 2012):
                rows.append((f"e{e:02}", year, float(y), float(x1), x2))
    return rows


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(panel(), "entity string, year int, y double, x1 double, x2 double").repartition(4)


def dummies(values):
    names = sorted(set(values))
    return np.array([[float(v == n) for n in names] for v in values])


def test_clustered_errors(spark, sample):
    rows = panel()
    entity = [r[0] for r in rows]
    x, y = np.array([r[3:] for r in rows]), np.array([r[2] for r in rows])
    levels = dummies(entity)
    clear = lambda v: v - levels @ np.linalg.lstsq(levels, v, rcond=None)[0]
    xd = clear(x)
    b = np.linalg.lstsq(xd, clear(y), rcond=None)[0]
    e = clear(y) - xd @ b
    inverse, middle = np.linalg.inv(xd.T @ xd), np.zeros((2, 2))
    for name in set(entity):
        score = sum(xd[i] * e[i] for i in range(len(rows)) if entity[i] == name)
        middle += np.outer(score, score)
    fit = clustered_fit(sample, "entity", "y", TERMS)
    assert np.allclose(fit.estimate, b) and np.allclose(fit.cov, inverse @ middle @ inverse)
    assert fit.df_resid == len(rows) - len(set(entity)) - 2


def test_difference_gmm(spark, sample):
    rows = panel()
    held = {}
    for name, year, *cells in rows:
        held.setdefault(name, {})[year] = np.array(cells)
    repeated = spark.createDataFrame([("twice", y, 9.0, 1.0, 1.0) for y in (2010, 2011, 2012, 2012)], sample.schema)
    equation = lambda years, t: t in years and t - 1 in years and t - 2 in years
    pairs = sorted({(t, s) for years in held.values() for t in years if equation(years, t) for s in years if s <= t - 2})
    blocks = []
    for years in held.values():
        ts = [t for t in sorted(years) if equation(years, t)]
        z = [[years[s][0] if t == at and s in years else 0.0 for at, s in pairs] + list(years[t][1:] - years[t - 1][1:]) for t in ts]
        x = [[years[t - 1][0] - years[t - 2][0], *(years[t][1:] - years[t - 1][1:])] for t in ts]
        y = [years[t][0] - years[t - 1][0] for t in ts]
        h = [[{0: 2.0, 1: -1.0}.get(abs(a - b), 0.0) for b in ts] for a in ts]
        if ts:
            blocks.append(tuple(map(np.array, (z, x, y, h))))
    w = np.linalg.inv(sum(z.T @ h @ z for z, _, _, h in blocks))
    g, zy = sum(z.T @ x for z, x, _, _ in blocks), sum(z.T @ y for z, _, y, _ in blocks)
    b = np.linalg.inv(g.T @ w @ g)
    want = b @ g.T @ w @ zy
    s = sum(np.outer(u, u) for u in (z.T @ (y - x @ want) for z, x, y, _ in blocks))
    fit = difference_gmm(sample.union(repeated), "entity", "year", "y", TERMS)
    assert fit.terms == ["y_lag1", "x1", "x2"]
    assert np.allclose(fit.estimate, want) and np.allclose(fit.cov, b @ g.T @ w @ s @ w @ g @ b)
    term, value, error, z, p = fit.rows()[0]
    assert math.isclose(z, value / error) and 0 <= p <= 1
    assert difference_gmm(sample.where("year < 2012"), "entity", "year", "y", TERMS).rows() == []


def test_bootstrap_replicates_equal_fits_of_repeated_entities(spark, sample):
    """A replicate's fit equals the fit of a table that holds each entity as often as it was drawn."""
    found = bootstrap.replicate_estimates(sample, "entity", "y", TERMS, replicates=30, seed=5).collect()
    by_replicate = {}
    for r in found:
        by_replicate.setdefault(r.replicate, {})[r.model, r.term] = r.estimate
    for replicate in (0, 29):
        rows = [(f"{name}-{copy}", *rest) for name, *rest in panel() for copy in range(bootstrap.draws(name, 30, 5)[replicate])]
        again = spark.createDataFrame(rows, sample.schema)
        want = {(m, t): v for m, t, v in bootstrap.fits(panel_moments(again, "entity", "y", TERMS))}
        assert set(want) == set(by_replicate[replicate]) and len(want) == 5
        assert all(math.isclose(v, by_replicate[replicate][k], rel_tol=1e-8) for k, v in want.items())


def test_bootstrap_is_near_the_clustered_errors(spark, sample):
    renamed = sample.withColumnsRenamed({"entity": "mun_key", "y": "loyalty_adj", "x1": "log_num_suppliers", "x2": "surplus_lag1"}) \
        .selectExpr("*", "sin(year * 7 + crc32(mun_key)) AS hcpi_change")
    once, again = (sorted(map(tuple, estimates.bootstrap_estimates(df, replicates=400).collect())) for df in (renamed, renamed.repartition(7)))
    assert np.allclose([r[2:] for r in once], [r[2:] for r in again]) and len(once) == 7
    clustered = {r.term: r.std_error for r in estimates.clustered_estimates(renamed).where("model = 'within'").collect()}
    for model, term, estimate, n, error, low, high in once:
        assert n == 400 and low < estimate < high
        if model == "within":
            assert 0.75 < error / clustered[term] < 1.35


def test_two_way_equals_least_squares_with_a_column_per_level(spark):
    rng = np.random.default_rng(8)
    rows = []
    for a in range(30):
        for b in range(25):
            # two groups without links between them, and pairs of any number of rows
            if (a < 20) == (b < 18):
                for _ in range(rng.poisson(0.4)):
                    x = rng.normal(size=2) + [a / 9, b / 7]
                    rows.append((f"a{a}" if a else None, f"b{b}", float(x @ [1.5, -2] + 3 * np.sin(a) + b + rng.normal()), *map(float, x)))
    y, x = np.array([r[2] for r in rows]), np.array([r[3:] for r in rows])
    levels = np.hstack([dummies([str(r[0]) for r in rows]), dummies([r[1] for r in rows])])
    rank = np.linalg.matrix_rank(levels)
    full = np.hstack([x, levels])
    b, e = (lambda b: (b, y - full @ b))(np.linalg.lstsq(full, y, rcond=None)[0])
    df = len(rows) - 2 - rank
    cov = e @ e / df * np.linalg.pinv(full.T @ full)[:2, :2]
    fit = two_way_fit(spark.createDataFrame(rows, "a string, b string, y double, x1 double, x2 double"), "a", "b", "y", TERMS)
    assert fit.df_resid == df
    assert np.allclose(fit.estimate, b[:2], rtol=1e-9) and np.allclose(fit.cov, cov, rtol=1e-7)


def test_the_search_ends_when_one_set_explains_a_term(spark):
    rng = np.random.default_rng(3)
    rows = [(f"a{a}", f"b{b}", float(rng.normal()), float(rng.normal()), float(np.exp(a / 7)))
            for a in range(20) for b in range(15) for _ in range(rng.poisson(0.8))]
    sample = spark.createDataFrame(rows, "a string, b string, y double, x1 double, x2 double")
    fit, without = two_way_fit(sample, "a", "b", "y", TERMS), two_way_fit(sample, "a", "b", "y", TERMS[:1])
    assert fit.terms == TERMS[:1] and fit.df_resid == without.df_resid
    assert np.allclose(fit.estimate, without.estimate) and np.allclose(fit.cov, without.cov)
