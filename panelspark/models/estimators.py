"""Within, random-effects (Swamy-Arora) and Hausman computations on
:class:`PanelMoments`.  Everything here is ``O(K^3)`` driver arithmetic.

Definitions, with ``N`` rows, ``n`` entities and ``K`` slopes:

* within: ``b = Wxx^-1 Wxy``, ``s2 = RSS / (N - n - K)``, ``V = s2 Wxx^-1``;
* between residual ``q = B1yy - B1yz B1zz^-1 B1zy`` with ``B1 = sum T m m'``;
* ``su2 = max(0, (q - (n - K - 1) s2) / (N - tr(B1zz^-1 B2zz)))`` with
  ``B2 = sum T^2 m m'``;
* ``theta_T = 1 - sqrt(s2 / (s2 + T su2))`` and the quasi-demeaned cross
  products ``G = W + sum T (1 - theta_T)^2 m m'``; ``g = Gzz^-1 Gzy``,
  ``V = (Gyy - g'Gzy) / (N - K - 1) Gzz^-1``;
* Hausman: ``H = |d' (V_within - V_random)^-1 d|`` on the shared slopes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from panelspark.models.distributions import chi2_upper, f_upper, t_two_sided
from panelspark.models.moments import PanelMoments

# Relative pivot below which a regressor counts as collinear with earlier ones.
COLLINEAR_TOL = 1e-10


def independent_columns(xx: np.ndarray, tol: float = COLLINEAR_TOL) -> list[int]:
    """Indices of regressors kept by a sequential (Gram-Schmidt) check on the
    cross-product matrix; a column constant within entities or a combination of
    earlier columns is dropped."""
    kept: list[int] = []
    for j in range(xx.shape[0]):
        if xx[j, j] <= 0:
            continue
        if kept:
            a = xx[np.ix_(kept, kept)]
            b = xx[np.ix_(kept, [j])]
            resid = xx[j, j] - float((b.T @ np.linalg.solve(a, b))[0, 0])
        else:
            resid = xx[j, j]
        if resid > tol * xx[j, j]:
            kept.append(j)
    return kept


@dataclass
class Fit:
    terms: list[str]
    estimate: np.ndarray
    cov: np.ndarray
    df_resid: int
    rss: float
    tss: float
    n_obs: int
    n_entities: int
    extra: dict = field(default_factory=dict)

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for name, est, se in zip(self.terms, self.estimate, self.std_error):
            t = float(est / se) if se > 0 else None
            p = t_two_sided(t, self.df_resid) if t is not None else None
            rows.append((name, float(est), float(se), t, None if p is None else float(p)))
        return rows


def within_fit(m: PanelMoments) -> Fit:
    k = m.k
    if m.n_obs == 0:
        return _empty_fit(m, m.terms, {"s2": float("nan"), "kept": []})
    wxx, wxy, wyy = m.within[:k, :k], m.within[:k, k], m.within[k, k]
    keep = independent_columns(wxx)
    a = wxx[np.ix_(keep, keep)]
    b = np.linalg.solve(a, wxy[keep]) if keep else np.zeros(0)
    rss = float(wyy - b @ wxy[keep]) if keep else float(wyy)
    df_resid = m.n_obs - m.n_entities - len(keep)
    s2 = rss / df_resid if df_resid > 0 else math.nan
    cov = s2 * np.linalg.inv(a) if keep else np.zeros((0, 0))
    return Fit([m.terms[i] for i in keep], b, cov, df_resid, rss, float(wyy), m.n_obs, m.n_entities,
               {"s2": s2, "kept": keep})


def variance_components(m: PanelMoments, within: Fit) -> dict:
    k = m.k
    b1 = sum(m.between.values())
    b2 = sum(t * mat for t, mat in m.between.items())
    zz = b1[: k + 1, : k + 1]
    q = float(b1[k + 1, k + 1] - b1[k + 1, : k + 1] @ np.linalg.solve(zz, b1[: k + 1, k + 1]))
    trace = float(np.trace(np.linalg.solve(zz, b2[: k + 1, : k + 1])))
    se2 = within.extra["s2"]
    su2_raw = (q - (m.n_entities - k - 1) * se2) / (m.n_obs - trace)
    su2 = max(0.0, su2_raw)
    theta = {t: 1.0 - math.sqrt(se2 / (se2 + t * su2)) for t in sorted(m.rows)}
    return {"sigma2_e": se2, "sigma2_u_raw": su2_raw, "sigma2_u": su2, "theta": theta, "q": q}


def _empty_fit(m: PanelMoments, terms: list[str], extra: dict | None = None) -> Fit:
    return Fit([], np.zeros(0), np.zeros((0, 0)), m.n_obs - len(terms), 0.0, 0.0, m.n_obs, m.n_entities,
               extra or {})


def random_fit(m: PanelMoments, within: Fit | None = None) -> Fit:
    within = within or within_fit(m)
    if m.n_obs == 0 or not m.between or m.n_obs <= m.k + 1:
        nan = float("nan")
        return _empty_fit(m, m.terms, {"sigma2_e": within.extra.get("s2", nan), "sigma2_u_raw": nan,
                                       "sigma2_u": nan, "theta": {t: nan for t in m.rows}, "q": nan})
    comps = variance_components(m, within)
    k = m.k
    g = np.zeros((k + 2, k + 2))
    g[1:, 1:] = m.within
    for t, mat in m.between.items():
        g += (1.0 - comps["theta"][t]) ** 2 * mat
    gzz, gzy, gyy = g[: k + 1, : k + 1], g[: k + 1, k + 1], g[k + 1, k + 1]
    keep = [0] + [1 + j for j in independent_columns(m.within[:k, :k])]
    a = gzz[np.ix_(keep, keep)]
    est = np.linalg.solve(a, gzy[keep])
    rss = float(gyy - est @ gzy[keep])
    df_resid = m.n_obs - (len(keep) - 1) - 1
    cov = rss / df_resid * np.linalg.inv(a)
    names = ["(Intercept)"] + m.terms
    return Fit([names[i] for i in keep], est, cov, df_resid, rss, float(gyy), m.n_obs, m.n_entities, comps)


def hausman(within: Fit, random: Fit) -> dict:
    shared = [t for t in within.terms if t in random.terms and t != "(Intercept)"]
    if not shared:
        return {"statistic": float("nan"), "df": 0, "p_value": None, "positive_definite": False}
    wi = [within.terms.index(t) for t in shared]
    ri = [random.terms.index(t) for t in shared]
    d = within.estimate[wi] - random.estimate[ri]
    vd = within.cov[np.ix_(wi, wi)] - random.cov[np.ix_(ri, ri)]
    try:
        np.linalg.cholesky(vd)
        positive_definite = True
    except np.linalg.LinAlgError:
        positive_definite = False
    stat = float(abs(d @ np.linalg.pinv(vd) @ d))
    df = len(shared)
    return {"statistic": stat, "df": df, "p_value": chi2_upper(stat, df), "positive_definite": positive_definite}


def fit_statistics(fit: Fit) -> dict:
    """R-squared, adjusted R-squared and the F test of a within fit."""
    k = len(fit.terms)
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else math.nan
    dfr = fit.df_resid
    adj = 1.0 - (1.0 - r2) * (fit.n_obs - 1) / dfr if dfr > 0 else math.nan
    f = (r2 / k) / ((1.0 - r2) / dfr) if dfr > 0 and k > 0 and r2 < 1 else math.nan
    p = f_upper(f, k, dfr) if not math.isnan(f) else None
    return {"r_squared": float(r2), "adj_r_squared": float(adj), "f_stat": float(f),
            "f_p_value": None if p is None else float(p)}
