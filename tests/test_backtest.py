"""Cross-validation folds, the horizon curve and the lasso step of the solver."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from voltcast.model import design
from voltcast.model.solver import _lasso, map_fit
from voltcast.operators.calendar import HOLIDAY_NAMES


def _kkt_gap(Q, c, lam, z):
    g = Q @ z - c
    nz = z != 0
    gap_nz = np.abs(g[nz] + lam[nz] * np.sign(z[nz]))
    gap_z = np.maximum(np.abs(g[~nz]) - lam[~nz], 0)
    return max(gap_nz.max(initial=0.0), gap_z.max(initial=0.0))


@pytest.mark.parametrize("seed", range(6))
def test_lasso_meets_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    n, p = 200, 25
    t = np.linspace(0, 1, n)
    # Nearly collinear hinge columns, as in the trend basis.
    A = np.maximum(t[:, None] - np.linspace(0, 0.8, p + 1)[1:][None, :], 0)
    Q = A.T @ A + 1e-6 * np.eye(p)
    c = A.T @ (rng.normal(size=n) * 0.1 + 0.5 * np.maximum(t - 0.3, 0))
    lam = np.full(p, rng.uniform(0.001, 0.5))
    z = _lasso(Q, c, lam, np.zeros(p))
    assert _kkt_gap(Q, c, lam, z) < 1e-8 * max(1.0, np.abs(c).max())


def test_map_fit_recovers_planted_coefficients():
    rng = np.random.default_rng(1)
    n = 800
    X = np.column_stack([np.linspace(0, 1, n), np.ones(n), rng.normal(size=(n, 3))])
    w_true = np.array([0.2, 0.5, 0.05, -0.03, 0.01])
    y = X @ w_true + rng.normal(size=n) * 0.01
    prec = np.array([1 / 25, 1 / 25, 0.01, 0.01, 0.01])
    w, sigma, _, ok = map_fit(X, y, prec, np.zeros(5))
    assert ok
    assert np.allclose(w, w_true, atol=5e-3)
    assert abs(sigma - 0.01) < 2e-3


@pytest.mark.parametrize("n", [4, 9, 19, 22])
def test_map_fit_of_a_series_shorter_than_its_design(n):
    rng = np.random.default_rng(n)
    days, no_holidays = 20000 + np.arange(n), tuple(np.zeros(0) for _ in HOLIDAY_NAMES)
    changes = design.changepoint_rows(n) / (n - 1)
    X = design.matrix(days, rng.normal(size=(n, 7)), days[0], n - 1, changes, 11, False, no_holidays)
    y = 0.8 + 0.1 * rng.normal(size=n)
    l1 = np.zeros(X.shape[1])
    l1[2:2 + len(changes)] = 5.0
    prec = np.where(l1 > 0, 0.0, 0.01)
    w, sigma, _, ok = map_fit(X, y, prec, l1)
    assert ok
    # No coefficients can do better at this noise than a fit whose slopes vanish.
    slope = X.T @ (X @ w - y) / sigma ** 2 + prec * w
    size = np.abs(X).T @ np.abs(y) / sigma ** 2
    assert np.all(np.abs(slope) <= l1 + 1e-9 * size)
    # Solving for the residuals gives a second value of the objective, without loss of digits.
    plain = l1 == 0
    left = y - X[:, ~plain] @ w[~plain]
    residuals = sigma ** 2 * np.linalg.solve((X[:, plain] / prec[plain]) @ X[:, plain].T + sigma ** 2 * np.eye(n), left)
    best = X[:, plain].T @ residuals / sigma ** 2 / prec[plain]
    assert np.allclose(w[plain], best, rtol=1e-4, atol=1e-6)


def test_design_built_in_a_task_is_that_of_the_columns(spark):
    days = np.arange(19700, 19740)
    # 0.1 has no exact mean, yet equal values have no deviation.
    rows = pd.DataFrame({"series_id": "a", "profile": "7j", "day": days, "HDD": days % 7 + 0.5, "CDD": 0.1,
                         "HDD_mean": days % 2 * 1.0, "CDD_mean": 0.0, "lag_hiver": days / 9, "lag_ete": 1.0, "pct_vac": 0.3})
    df = spark.createDataFrame(rows).withColumn("ds", F.date_from_unix_date(F.col("day").cast("int")))
    terms = {r.day: (r.yearly, r.weekly) for r in df.select(
        "day", design.yearly_terms(F.lit(11)).alias("yearly"), design.weekly_terms().alias("weekly")).collect()}
    assert np.allclose(design.fourier(days, design.YEAR_DAYS, 11), [terms[d][0] for d in days], atol=1e-11)
    assert np.allclose(design.fourier(days, 7.0, design.WEEKLY_ORDER), [terms[d][1] for d in days], atol=1e-11)
    scales = {r.regressor: (r.mu, r.sd) for r in design.regressor_scaling(df).collect()}
    assert {name: pytest.approx(design.scaling(rows[name].to_numpy(float))) for name in scales} == scales


def test_weekly_terms_split_by_season():
    days = (pd.to_datetime(["2025-04-30", "2025-05-01", "2025-09-30", "2025-10-01"]) - pd.Timestamp(0)).days.to_numpy()
    none = np.zeros((len(days), 0))
    whole, split = (design.matrix(days, none, days[0], 154, np.zeros(0), 0, apart, ()) for apart in (False, True))
    winter, summer, n = [0, 3], [1, 2], 2 * design.WEEKLY_ORDER
    assert (split[winter, 2:2 + n] == whole[winter, 2:]).all() and not split[winter, 2 + n:].any()
    assert (split[summer, 2 + n:] == whole[summer, 2:]).all() and not split[summer, 2:2 + n].any()


def _cutoffs_by_rule(days, initial, period, horizon):
    """The fold rule written out day by day, for comparison."""
    days = sorted(set(days))
    first, last = days[0], days[-1]
    cut = last - horizon
    out = [cut]
    while out[-1] >= first + initial:
        cut = out[-1] - period
        if not any(cut < d <= cut + horizon for d in days) and cut > first:
            cut = max(d for d in days if d <= cut) - horizon
        out.append(cut)
    return out[:-1]


def _curve_by_rule(errors: pd.DataFrame, window: float) -> dict:
    """Trailing mean of w errors per lead time, computed from the sorted error list."""
    e = errors.sort_values("h")
    n = len(e)
    w = max(int(np.floor(window * n)), 1)
    per_h = e.groupby("h")["ape"].agg(["sum", "count"]).sort_index()
    hs = per_h.index.to_list()
    out = {}
    for i, h in enumerate(hs):
        need, total = w, 0.0
        for j in range(i, -1, -1):
            s, c = per_h.iloc[j]["sum"], per_h.iloc[j]["count"]
            take = min(c, need)
            total += s * take / c
            need -= take
            if need == 0:
                out[h] = total / w
                break
    return out


def test_holidays_are_looked_up_for_any_day():
    holidays = (np.array([5, 400, 40_000]), np.array([400]))
    days = np.array([-3, 4, 5, 400, 39_999, 40_000, 90_000])
    assert design.holiday_columns(days, holidays).tolist() == [[0, 0], [0, 0], [1, 0], [1, 1], [0, 0], [1, 0], [0, 0]]
