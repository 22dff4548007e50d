"""Estimators against a hand-checked unbalanced panel and against independent
NumPy fits (dummy-variable least squares, explicit GLS)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.models.distributions import betainc, chi2_upper, f_upper, t_two_sided
from panelspark.models.estimators import fit_statistics, hausman, random_fit, within_fit
from panelspark.models.moments import panel_moments
from panelspark.plans import study

PANEL = {
    "a": [(1, 1, 3), (2, 2, 5), (3, 4, 8)],
    "b": [(1, 2, 9), (2, 3, 10), (3, 5, 15)],
    "c": [(1, 1, 1), (2, 4, 6)],
    "d": [(1, 3, 9), (2, 6, 13), (3, 7, 17)],
    "e": [(2, 2, 7)],
}


@pytest.fixture(scope="module")
def small_panel(spark):
    rows = [(e, p, float(x), float(y)) for e, obs in PANEL.items() for p, x, y in obs]
    return spark.createDataFrame(rows, "e string, p int, x double, y double")


def test_dimensions_and_within(spark, small_panel):
    m = panel_moments(small_panel, "e", "y", ["x"])
    assert (m.n_obs, m.n_entities) == (12, 5)
    fe = within_fit(m)
    assert fe.estimate[0] == pytest.approx(1.814815, abs=1e-6)
    assert fe.std_error[0] == pytest.approx(0.166186, abs=1e-6)
    assert fe.df_resid == 6
    assert fe.rss == pytest.approx(3.728395, abs=1e-6)
    stats = fit_statistics(fe)
    assert stats["r_squared"] == pytest.approx(0.952098, abs=1e-6)
    assert stats["adj_r_squared"] == pytest.approx(0.912179, abs=1e-6)
    assert stats["f_stat"] == pytest.approx(119.254967, abs=1e-5)


def test_year_indicators(spark, small_panel):
    df = small_panel.withColumn("p2", (F.col("p") == 2).cast("double")).withColumn("p3", (F.col("p") == 3).cast("double"))
    fit = within_fit(panel_moments(df, "e", "y", ["x", "p2", "p3"], between=False))
    assert fit.df_resid == 4
    assert list(fit.estimate) == pytest.approx([1.5, 0.0, 1.416667], abs=1e-6)
    assert list(fit.std_error) == pytest.approx([0.493007, 1.102396, 1.811422], abs=1e-6)


def test_random_effects_and_hausman(spark, small_panel):
    m = panel_moments(small_panel, "e", "y", ["x"])
    fe = within_fit(m)
    re = random_fit(m, fe)
    assert re.extra["sigma2_e"] == pytest.approx(0.621399, abs=1e-6)
    assert re.extra["sigma2_u"] == pytest.approx(6.73433, abs=1e-5)
    assert [re.extra["theta"][t] for t in (1, 2, 3)] == pytest.approx([0.709349, 0.789995, 0.827258], abs=1e-6)
    assert list(re.estimate) == pytest.approx([2.349424, 1.833198], abs=1e-6)
    assert list(re.std_error) == pytest.approx([1.249560, 0.158519], abs=1e-6)
    h = hausman(fe, re)
    assert h["statistic"] == pytest.approx(0.135752, abs=1e-6)
    assert h["df"] == 1
    assert h["p_value"] == pytest.approx(0.712542, abs=1e-5)
    assert h["positive_definite"] is True


def _random_panel(seed, n_entities=40, k=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_entities):
        t_i = int(rng.integers(1, 7))
        alpha = rng.normal(0, 2)
        for t in range(t_i):
            x = rng.normal(size=k) + (0.5 * alpha if i % 3 == 0 else 0)
            y = alpha + x @ np.array([1.0, -2.0, 0.5][:k]) + rng.normal(0, 1)
            rows.append((f"e{i}", t, *map(float, x), float(y)))
    return rows


def test_within_matches_dummy_variable_least_squares(spark):
    rows = _random_panel(3)
    df = spark.createDataFrame(rows, "e string, t int, x0 double, x1 double, x2 double, y double")
    fe = within_fit(panel_moments(df, "e", "y", ["x0", "x1", "x2"], between=False))
    ents = sorted({r[0] for r in rows})
    X = np.array([[*r[2:5], *[1.0 if r[0] == e else 0.0 for e in ents]] for r in rows])
    y = np.array([r[5] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dfr = len(rows) - len(ents) - 3
    cov = resid @ resid / dfr * np.linalg.inv(X.T @ X)
    assert fe.estimate == pytest.approx(beta[:3], abs=1e-9)
    assert fe.std_error == pytest.approx(np.sqrt(np.diag(cov))[:3], abs=1e-9)


def test_random_effects_matches_explicit_gls(spark):
    rows = _random_panel(5)
    df = spark.createDataFrame(rows, "e string, t int, x0 double, x1 double, x2 double, y double")
    m = panel_moments(df, "e", "y", ["x0", "x1", "x2"])
    re = random_fit(m)
    theta = re.extra["theta"]
    by_e = {}
    for r in rows:
        by_e.setdefault(r[0], []).append(r)
    Z, Y = [], []
    for obs in by_e.values():
        th = theta[len(obs)]
        zs = np.array([[1.0, *o[2:5]] for o in obs])
        ys = np.array([o[5] for o in obs])
        Z.append(zs - th * zs.mean(axis=0))
        Y.append(ys - th * ys.mean())
    Z, Y = np.vstack(Z), np.concatenate(Y)
    gamma = np.linalg.solve(Z.T @ Z, Z.T @ Y)
    resid = Y - Z @ gamma
    cov = resid @ resid / (len(rows) - 4) * np.linalg.inv(Z.T @ Z)
    assert re.estimate == pytest.approx(gamma, abs=1e-8)
    assert re.std_error == pytest.approx(np.sqrt(np.diag(cov)), abs=1e-8)


def test_constant_within_regressor_is_dropped(spark):
    rows = [(e, t, float(t), float(i), float(t * 2 + i)) for i, e in enumerate("abc") for t in range(3)]
    df = spark.createDataFrame(rows, "e string, t int, x double, c double, y double")
    fit = within_fit(panel_moments(df, "e", "y", ["x", "c"], between=False))
    assert fit.terms == ["x"]


def test_residuals_sum_to_zero_per_entity(spark, small_panel):
    m = panel_moments(small_panel, "e", "y", ["x"], between=False)
    fe = within_fit(m)
    renamed = small_panel.select(F.col("e").alias(study.ENTITY), F.col("p").alias("year"),
                                 F.col("y").alias(study.RESPONSE), F.col("x").alias("log_num_suppliers"))
    fe.terms = ["log_num_suppliers"]
    res = study.residuals(renamed, fe)
    sums = res.groupBy(study.ENTITY).agg(F.sum("residual").alias("s")).collect()
    assert all(abs(r.s) < 1e-9 for r in sums)
    rss = res.agg(F.sum(F.col("residual") ** 2)).first()[0]
    assert rss == pytest.approx(3.728395, abs=1e-6)


def test_distributions():
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert t_two_sided(2.0, 10) == pytest.approx(0.0733880, abs=1e-7)
    assert f_upper(3.0, 3, 20) == pytest.approx(0.0548586, abs=1e-6)
    assert chi2_upper(7.814728, 3) == pytest.approx(0.05, abs=1e-6)
    assert chi2_upper(3.841459, 1) == pytest.approx(0.05, abs=1e-6)


def test_study_rerun_gives_same_rows(spark, sf001):
    first = sorted(tuple(r) for r in study.study_estimates_job(spark, sf001).collect())
    second = sorted(tuple(r) for r in study.study_estimates_job(spark, sf001).collect())
    assert [r[:2] for r in first] == [r[:2] for r in second]
    for a, b in zip(first, second):
        assert a[2] == pytest.approx(b[2], rel=1e-9, abs=1e-12) and a[3] == pytest.approx(b[3], rel=1e-9, abs=1e-12)
    models = {r[0] for r in first}
    assert models == {"within", "random", "within_year"}


def test_empty_sample_gives_empty_fits(spark):
    empty = spark.createDataFrame([], "e string, x double, y double")
    m = panel_moments(empty, "e", "y", ["x"])
    assert (m.n_obs, m.n_entities) == (0, 0)
    fe = within_fit(m)
    re = random_fit(m, fe)
    assert fe.coefficient_rows() == [] and re.coefficient_rows() == []
    assert hausman(fe, re)["df"] == 0
