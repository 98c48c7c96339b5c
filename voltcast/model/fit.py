"""Fitting, prediction and intervals for many series at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltcast.functions.columns import as_date
from voltcast.model import design
from voltcast.model.solver import map_fit
from voltcast.operators.calendar import HOLIDAY_NAMES
from voltcast.profiles import ALL_REGRESSORS, Profile, resolve
from voltcast.session import busy_partitions, cut_lineage

# z value of an 80% central interval.
Z80 = 1.2815515655446004
# Fewest training rows a model is fitted on.
MIN_TRAIN_ROWS = 2

_FIT_FIELDS = (
    "train_start DATE, train_end DATE, n_train BIGINT, y_scale DOUBLE, cp_t ARRAY<DOUBLE>, "
    "scaling ARRAY<STRUCT<regressor: STRING, mu: DOUBLE, sd: DOUBLE>>, status STRING, n_obs BIGINT, "
    "terms ARRAY<STRING>, coef ARRAY<DOUBLE>, sigma DOUBLE, iterations INT, converged BOOLEAN, horizon INT, "
    "conditional_weekly BOOLEAN")
_EPOCH = dt.date(1970, 1, 1)


def _terms(n_changes: int, profile: Profile, split_weekly: bool) -> list[str]:
    weekly = [f"weekly_{f}{i}" for i in range(1, design.WEEKLY_ORDER + 1) for f in ("sin", "cos")]
    return (["k", "m"] + [f"delta_{i}" for i in range(1, n_changes + 1)]
            + [f"yearly_{f}{i}" for i in range(1, profile.fourier_yearly + 1) for f in ("sin", "cos")]
            + ([f"winter_{w}" for w in weekly] + [f"summer_{w}" for w in weekly] if split_weekly else weekly)
            + [f"holiday_{h}" for h in HOLIDAY_NAMES] + list(profile.regressors))


def _priors(n_changes: int, profile: Profile, split_weekly: bool) -> tuple[np.ndarray, np.ndarray]:
    """Precision of the normal prior, and weight of the absolute value, of each term."""
    n_seasonal = 2 * profile.fourier_yearly + 2 * design.WEEKLY_ORDER * (2 if split_weekly else 1)
    scales = profile.prior_scales()
    precision = np.concatenate([
        np.full(2, 1.0 / design.TREND_PRIOR ** 2), np.zeros(n_changes),
        np.full(n_seasonal, 1.0 / design.SEASONALITY_PRIOR ** 2),
        np.full(len(HOLIDAY_NAMES), 1.0 / design.HOLIDAY_PRIOR ** 2),
        1.0 / np.array([scales[r] for r in profile.regressors], dtype=float) ** 2])
    l1 = np.zeros(len(precision))
    l1[2:2 + n_changes] = 1.0 / profile.changepoint_prior_scale
    return precision, l1


def fields_of(fields: str) -> pa.Schema:
    """Arrow types of the columns that ``fields`` declares."""
    return to_arrow_schema(StructType.fromDDL(fields))


def with_columns(row: pa.Table, values: dict, types: pa.Schema) -> pa.Table:
    """A table of one row with a further column for each of ``types``; absent values are null."""
    for field in types:
        row = row.append_column(field, pa.array([values.get(field.name)], field.type))
    return row


def _group_fitter(keys: list[str], profiles: dict[str, Profile], split_weekly: bool, holidays: tuple[np.ndarray, ...],
                  types: pa.Schema):
    def fit_group(rows: pa.Table) -> pa.Table:
        # Sums depend on the order of rows in the last digits; a rerun must give the same model.
        order = np.argsort(rows["day"].to_numpy(), kind="stable")
        profile, n = profiles[rows["profile"][0].as_py()], len(order)
        days, y, *regressors = (rows[c].to_numpy()[order] for c in ("day", "y", *profile.regressors))
        regressors = np.array(regressors, float).reshape(-1, n).T
        first, span = int(days[0]), int(days[-1] - days[0])
        changes = (days[design.changepoint_rows(n)] - first) / max(span, 1)
        scaling = [design.scaling(column) for column in regressors.T]
        y_scale = float(np.abs(y).max()) or 1.0
        out = {
            "train_start": _EPOCH + dt.timedelta(first), "train_end": _EPOCH + dt.timedelta(first + span), "n_train": n,
            "y_scale": y_scale, "cp_t": changes.tolist(),
            "scaling": [{"regressor": r, "mu": mu, "sd": sd} for r, (mu, sd) in zip(profile.regressors, scaling)],
            "n_obs": n, "terms": _terms(len(changes), profile, split_weekly), "horizon": profile.horizon,
            "conditional_weekly": split_weekly}
        if n < MIN_TRAIN_ROWS:
            out |= {"status": "too_short", "iterations": 0, "converged": False}
        else:
            mu, sd = np.array(scaling).reshape(-1, 2).T
            X = design.matrix(days, (regressors - mu) / sd, first, span, changes, profile.fourier_yearly, split_weekly,
                              holidays)
            w, sigma, it, ok = map_fit(X, y / y_scale, *_priors(len(changes), profile, split_weekly))
            out |= {"status": "ok", "coef": w.tolist(), "sigma": sigma, "iterations": it, "converged": bool(ok)}
        return with_columns(rows.select(keys).slice(0, 1), out, types)
    return fit_group


def fit_models(spark: SparkSession, train: DataFrame, profiles: Iterable = ("7j", "30j"),
               keys: list[str] | None = None, conditional_weekly: bool = False) -> DataFrame:
    """Fit one model per key (series and profile, plus any extra key such as a fold).

    Returns one row per key with the training span, target scale, changepoint times,
    regressor scaling, term names, coefficients, noise scale and solver status. A
    key's rows are one series' training days, so each task holds a bounded history;
    only load, regressors and day travel, and the design is built where it is used.
    The result is materialised in the shared checkpoint folder.
    """
    keys = list(keys or design.KEYS)
    own = {p.name: p for p in resolve(profiles)}
    types = {f.name: f.dataType.simpleString() for f in train.schema.fields}
    rows = train.dropna(subset=keys).where(F.col("profile").isin(*own)).select(
        *keys, F.unix_date("ds").cast("long").alias("day"), "y", *ALL_REGRESSORS)
    # Fits are CPU-bound while their input is small, so adaptive execution would pack
    # all keys into one task; an explicit partition count keeps them spread over the
    # cluster, and the grouping reuses this hash partitioning without a second shuffle.
    fitted = rows.repartition(busy_partitions(spark), *keys).groupBy(*keys).applyInArrow(
        _group_fitter(keys, own, conditional_weekly, design.holiday_days(*design.HOLIDAY_YEARS),
                      fields_of(_FIT_FIELDS)),
        ", ".join(f"{k} {types[k]}" for k in keys) + ", " + _FIT_FIELDS)
    # Fitted models are read by several later steps (future dates, prediction, model
    # tables); they are materialised once so the fits never run twice.
    return cut_lineage(fitted.select("profile", *[c for c in fitted.columns if c != "profile"]))


def _group_predictor(profiles: dict[str, Profile], split_weekly: bool, z: float, holidays: tuple[np.ndarray, ...],
                     columns: list[str]):
    def numbers(rows: pa.Table, name: str) -> np.ndarray:
        return rows[name].to_numpy().astype(float)

    def predict_group(rows: pa.Table, models: pa.Table) -> pa.Table:
        if not models.num_rows:
            rows = rows.slice(0, 0)
        yhat = spread = np.zeros(0)
        if rows.num_rows:
            model = models.to_pylist()[0]
            profile = profiles[model["profile"]]
            first, last = ((model[d] - _EPOCH).days for d in ("train_start", "train_end"))
            changes, coef, days = np.array(model["cp_t"]), np.array(model["coef"]), rows["_day"].to_numpy()
            regressors = [(numbers(rows, s["regressor"]) - s["mu"]) / s["sd"] for s in model["scaling"]]
            X = design.matrix(days, np.array(regressors).reshape(-1, len(days)).T, first, last - first, changes,
                              profile.fourier_yearly, split_weekly, holidays)
            yhat = model["y_scale"] * (X @ coef)
            n = len(changes)
            bend = np.abs(coef[2:2 + n]).mean() if n else 0.0
            ahead = np.maximum(X[:, 0] - 1.0, 0.0)
            spread = z * model["y_scale"] * np.sqrt(model["sigma"] ** 2 + 2 * n * bend ** 2 * ahead ** 3 / 3)
        out = rows.select(columns)
        for name, values in (("yhat", yhat), ("yhat_lower", yhat - spread), ("yhat_upper", yhat + spread)):
            out = out.append_column(name, pa.array(values, pa.float64(), from_pandas=True))
        return out
    return predict_group


def predict(spark: SparkSession, models: DataFrame, rows: DataFrame,
            profiles: Iterable = ("7j", "30j"), keys: list[str] | None = None,
            width: float = 0.8, conditional_weekly: bool = False) -> DataFrame:
    """yhat with an 80% interval for each row, from its key's fitted coefficients.

    The interval is yhat +- z * y_scale * sqrt(sigma^2 + 2 S lambda^2 u^3 / 3), with S the
    changepoint count, lambda the mean absolute trend change and u = max(t - 1, 0): a
    normal approximation of future trend changes beyond the training span. A key's rows
    meet its one model in a task.
    """
    keys = list(keys or design.KEYS)
    own = {p.name: p for p in resolve(profiles)}
    extra = [c for c in rows.columns if c not in keys and c != "ds"
             and c not in ALL_REGRESSORS and c not in ("y",)]
    columns = [*keys, "ds", *(["y"] if "y" in rows.columns else []), *extra]
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    fields = ", ".join(f"`{c}` {types[c]}" for c in columns) + ", yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
    z = Z80 if abs(width - 0.8) < 1e-12 else _z_of(width)
    parts = busy_partitions(spark)
    wanted = rows.dropna(subset=[*keys, "ds"]).select(*columns, *ALL_REGRESSORS, F.unix_date("ds").cast("long").alias("_day"))
    fitted = models.where((F.col("status") == "ok") & F.col("profile").isin(*own)).select(
        *keys, "train_start", "train_end", "y_scale", "cp_t", "scaling", "coef", "sigma")
    return (wanted.repartition(parts, *keys).groupBy(*keys).cogroup(fitted.repartition(parts, *keys).groupBy(*keys))
            .applyInArrow(_group_predictor(own, conditional_weekly, z, design.holiday_days(*design.HOLIDAY_YEARS), columns),
                          fields))


def _z_of(width: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(0.5 + width / 2)


def future_dates(models: DataFrame, as_of, keys: list[str] | None = None) -> DataFrame:
    """Days after each model's last training day L: L+1 .. L + max(0, as_of - L) + horizon."""
    keys = list(keys or design.KEYS)
    as_of = as_date(as_of)
    n_future = F.greatest(F.datediff(F.lit(as_of), "train_end"), F.lit(0)) + F.col("horizon")
    return models.select(*keys, F.explode(F.sequence(
        F.date_add("train_end", 1), F.date_add("train_end", n_future))).alias("ds"))


def future_frame(train: DataFrame, models: DataFrame, features: DataFrame, as_of,
                 keys: list[str] | None = None) -> DataFrame:
    """Training days plus the future days per key, with forward-filled features.

    Features are taken from ``features`` on the same day (null if absent); a null
    then takes the last non-null value of an earlier day, per column.
    """
    keys = list(keys or design.KEYS)
    hist = train.select(*keys, "ds", F.lit(True).alias("is_history"))
    future = future_dates(models, as_of, keys).withColumn("is_history", F.lit(False))
    feats = features.select(*keys, "ds", *ALL_REGRESSORS)
    j = hist.unionByName(future).join(feats, keys + ["ds"], "left")
    w = (Window.partitionBy(*keys).orderBy("ds")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select(*keys, "ds", *[F.last(c, True).over(w).alias(c) for c in ALL_REGRESSORS],
                    "is_history")


def days_after(d, n: int) -> dt.date:
    return as_date(d) + dt.timedelta(days=n)
