"""The registered fit jobs on the sf0.01 tables against brute-force NumPy fits
computed row by row from the same model table."""

import math

import numpy as np
import pytest

from panelspark.models.distributions import chi2_upper, t_two_sided
from panelspark.plans import study

TERMS = list(study.REGRESSORS)


@pytest.fixture(scope="module")
def sample(spark, sf001):
    model = study.build_model_table(spark, sf001, "test_fits")
    rows = [r for r in model.collect()
            if all(r[c] is not None for c in [study.RESPONSE, *TERMS])]
    ents = sorted({r.mun_key for r in rows})
    years = sorted({r.year for r in rows})
    X = np.array([[float(r[c]) for c in TERMS] for r in rows])
    y = np.array([r.loyalty_adj for r in rows])
    D = np.array([[1.0 if r.mun_key == e else 0.0 for e in ents] for r in rows])
    Y = np.array([[1.0 if r.year == t else 0.0 for t in years[1:]] for r in rows])
    groups = [np.array([i for i, r in enumerate(rows) if r.mun_key == e]) for e in ents]
    return {"X": X, "y": y, "D": D, "Y": Y, "years": years, "groups": groups, "N": len(rows), "n": len(ents)}


def _ols(X, y):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def _dvls(s, with_years=False):
    X = np.hstack([s["X"], s["Y"]]) if with_years else s["X"]
    k = X.shape[1]
    beta, resid = _ols(np.hstack([X, s["D"]]), s["y"])
    dfr = s["N"] - s["n"] - k
    full = np.hstack([X, s["D"]])
    cov = resid @ resid / dfr * np.linalg.pinv(full.T @ full)
    return beta[:k], np.sqrt(np.diag(cov))[:k], resid, dfr


def _gls(s):
    fe_beta, _, fe_resid, dfr = _dvls(s)
    k = len(TERMS)
    se2 = fe_resid @ fe_resid / dfr
    T = np.array([len(g) for g in s["groups"]], dtype=float)
    zbar = np.array([[1.0, *s["X"][g].mean(axis=0)] for g in s["groups"]])
    ybar = np.array([s["y"][g].mean() for g in s["groups"]])
    A1 = (zbar * T[:, None]).T @ zbar
    A2 = (zbar * (T ** 2)[:, None]).T @ zbar
    b = np.linalg.solve(A1, (zbar * T[:, None]).T @ ybar)
    q = float(np.sum(T * (ybar - zbar @ b) ** 2))
    su2 = max(0.0, (q - (s["n"] - k - 1) * se2) / (s["N"] - np.trace(np.linalg.solve(A1, A2))))
    Z, Yq = [], []
    for g, t in zip(s["groups"], T):
        theta = 1 - math.sqrt(se2 / (se2 + t * su2))
        z = np.hstack([np.ones((len(g), 1)), s["X"][g]])
        Z.append(z - theta * z.mean(axis=0))
        Yq.append(s["y"][g] - theta * s["y"][g].mean())
    Z, Yq = np.vstack(Z), np.concatenate(Yq)
    gamma, resid = _ols(Z, Yq)
    cov = resid @ resid / (s["N"] - k - 1) * np.linalg.inv(Z.T @ Z)
    return gamma, cov, fe_beta


def _rows(df):
    return {r.term: r for r in df.collect()}


def test_fixed_effects_job(spark, sf001, sample):
    beta, se, _, dfr = _dvls(sample)
    got = _rows(study.fixed_effects_job(spark, sf001))
    for i, term in enumerate(TERMS):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-7, abs=1e-10)
        assert got[term].p_value == pytest.approx(t_two_sided(beta[i] / se[i], dfr), rel=1e-6, abs=1e-10)


def test_fixed_effects_year_job(spark, sf001, sample):
    beta, se, _, _ = _dvls(sample, with_years=True)
    got = _rows(study.fixed_effects_year_job(spark, sf001))
    names = TERMS + [f"year_{t}" for t in sample["years"][1:]]
    assert set(got) == set(names)
    for i, term in enumerate(names):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-6, abs=1e-9)


def test_random_effects_and_hausman_jobs(spark, sf001, sample):
    gamma, cov, fe_beta = _gls(sample)
    got = _rows(study.random_effects_job(spark, sf001))
    for i, term in enumerate(["(Intercept)", *TERMS]):
        assert got[term].estimate == pytest.approx(gamma[i], rel=1e-6, abs=1e-9)
        assert got[term].std_error == pytest.approx(math.sqrt(cov[i, i]), rel=1e-6, abs=1e-9)
    _, se_fe, fe_resid, dfr = _dvls(sample)
    full = np.hstack([sample["X"], sample["D"]])
    v_fe = (fe_resid @ fe_resid / dfr * np.linalg.pinv(full.T @ full))[:3, :3]
    d = fe_beta - gamma[1:]
    stat = abs(float(d @ np.linalg.inv(v_fe - cov[1:, 1:]) @ d))
    h = study.hausman_test_job(spark, sf001).first()
    assert h.statistic == pytest.approx(stat, rel=1e-5)
    assert h.df == 3
    assert h.p_value == pytest.approx(chi2_upper(stat, 3), rel=1e-5, abs=1e-12)


def test_regression_summary_job(spark, sf001, sample):
    _, _, resid, dfr = _dvls(sample)
    yd = np.concatenate([sample["y"][g] - sample["y"][g].mean() for g in sample["groups"]])
    tss = float(yd @ yd)
    rss = float(resid @ resid)
    r = study.regression_summary_job(spark, sf001).first()
    assert (r.n_obs, r.n_entities, r.df_resid) == (sample["N"], sample["n"], dfr)
    assert r.rss == pytest.approx(rss, rel=1e-7)
    assert r.tss == pytest.approx(tss, rel=1e-9)
    assert r.r_squared == pytest.approx(1 - rss / tss, rel=1e-7)
    qs = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
    got = [r.resid_min, r.resid_q1, r.resid_median, r.resid_q3, r.resid_max]
    assert got == pytest.approx(list(qs), abs=1e-9)


def test_study_estimates_job_combines_the_fits(spark, sf001):
    got = {(r.model, r.term): (r.estimate, r.std_error) for r in study.study_estimates_job(spark, sf001).collect()}
    for model, job in (("within", study.fixed_effects_job), ("random", study.random_effects_job),
                       ("within_year", study.fixed_effects_year_job)):
        for r in job(spark, sf001).collect():
            assert got[(model, r.term)] == pytest.approx((r.estimate, r.std_error), rel=1e-9, abs=1e-12)


def test_random_effects_components_job(spark, sf001, sample):
    _, _, fe_resid, dfr = _dvls(sample)
    se2 = fe_resid @ fe_resid / dfr
    rows = study.random_effects_components_job(spark, sf001).collect()
    sizes = sorted({len(g) for g in sample["groups"]})
    assert [r.t_rows for r in sorted(rows, key=lambda r: r.t_rows)] == sizes
    for r in rows:
        assert r.n_entities == sum(1 for g in sample["groups"] if len(g) == r.t_rows)
        assert r.sigma2_e == pytest.approx(se2, rel=1e-7)
        assert r.sigma2_u == pytest.approx(max(0.0, r.sigma2_u_raw), abs=1e-15)
        assert r.theta == pytest.approx(1 - math.sqrt(se2 / (se2 + r.t_rows * r.sigma2_u)), rel=1e-7, abs=1e-12)


def test_regression_summary_year_job(spark, sf001, sample):
    _, _, resid, dfr = _dvls(sample, with_years=True)
    r = study.regression_summary_year_job(spark, sf001).first()
    base = study.regression_summary_job(spark, sf001).first()
    assert r.df_resid == dfr
    assert r.rss == pytest.approx(float(resid @ resid), rel=1e-6)
    assert r.rss <= base.rss + 1e-9 and r.tss == pytest.approx(base.tss, rel=1e-12)
    qs = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
    assert [r.resid_min, r.resid_q1, r.resid_median, r.resid_q3, r.resid_max] == pytest.approx(list(qs), abs=1e-8)


def test_unmatched_names_by_hand(spark, tmp_path):
    """One share name, one cost label and one result label without a population row; all others match."""
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write("population_wide", [("Aas", 1, 2), ("Bø (Nord)", 3, 4)], "municipality string, X2019 int, X2020 int")
    shares = [(" AAS ", 2019), ("Old Town", 2019), ("OLD TOWN ", 2020), ("old town", 2019)]
    write("supplier_shares", [(m, y, f"s{i}", 1.0, 2.0, "0.5", None, i) for i, (m, y) in enumerate(shares)],
          "municipality string, year int, name string, revenue double, total_revenue double, market_share string, share_pct string, src_line bigint")
    write("health_cost_wide", [("0101 Aas", "1", "2"), ("0102 Bø (Nord)", "1", "2")], "municipality string, X2019 string, X2020 string")
    write("operating_results_wide", [("0101 AAS", "1", "2"), ("0103 Cee", "1", "2"), ("The country", "1", "2")], "municipality string, X2019 string, X2020 string")
    got = {tuple(r) for r in study.unmatched_names_job(spark, str(tmp_path)).collect()}
    assert got == {("shares", "OLD TOWN", 3, 2019, 2020), ("health_cost", "bø", 2, 2019, 2020), ("operating_result", "cee", 2, 2019, 2020)}
