"""Design matrix of the model: trend basis, Fourier terms, holidays and scaled regressors."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import WINTER_MONTHS, round_half_even
from voltcast.operators.calendar import HOLIDAY_NAMES, public_holidays
from voltcast.profiles import ALL_REGRESSORS, resolve

KEYS = ["series_id", "profile"]
# Changepoints: at most this many, placed in the first CHANGEPOINT_RANGE share of rows.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEAR_DAYS = 365.25
WEEKLY_ORDER = 3
# Prior scale of the seasonal and holiday coefficients, and of the trend slope/offset.
SEASONALITY_PRIOR = 10.0
HOLIDAY_PRIOR = 10.0
TREND_PRIOR = 5.0
# Years covered by the generated holiday calendar (fixed size, so it is always broadcast).
HOLIDAY_YEARS = (1970, 2100)


def profile_table(spark: SparkSession, profiles: Iterable, conditional_weekly: bool = False
                  ) -> DataFrame:
    """One row of model settings per profile; a parameter table, broadcast by construction."""
    rows = []
    for p in resolve(profiles):
        scales = p.prior_scales()
        rows.append((p.name, float(p.changepoint_prior_scale), int(p.fourier_yearly),
                     bool(p.use_school_holidays), int(p.horizon),
                     [float(scales[r]) for r in p.regressors], list(p.regressors),
                     bool(conditional_weekly)))
    return spark.createDataFrame(rows, "profile STRING, cp_prior DOUBLE, yearly_order INT, "
                                       "use_vac BOOLEAN, horizon INT, reg_priors ARRAY<DOUBLE>, "
                                       "regressors ARRAY<STRING>, conditional_weekly BOOLEAN")


def _fourier(d, period: float, order) -> F.Column:
    """[sin1, cos1, sin2, cos2, ...] of 2 pi i d / period for i = 1..order."""
    pairs = F.transform(F.sequence(F.lit(1), order), lambda i: F.array(
        F.sin(2 * math.pi * i * d / period), F.cos(2 * math.pi * i * d / period)))
    return F.flatten(pairs)


def day_number(ds="ds") -> F.Column:
    return F.unix_date(F.col(ds) if isinstance(ds, str) else ds).cast("double")


def yearly_terms(order, ds="ds") -> F.Column:
    return _fourier(day_number(ds), YEAR_DAYS, order)


def weekly_terms(ds="ds") -> F.Column:
    return _fourier(day_number(ds), 7.0, F.lit(WEEKLY_ORDER))


def fourier_terms(features: DataFrame, profiles: Iterable = ("7j", "30j")) -> DataFrame:
    """Yearly and weekly Fourier terms per row; the yearly order comes from the profile."""
    order = F.lit(None).cast("int")
    for p in resolve(profiles):
        order = F.when(F.col("profile") == p.name, F.lit(p.fourier_yearly)).otherwise(order)
    return features.select(*KEYS, "ds", yearly_terms(order).alias("yearly"),
                           weekly_terms().alias("weekly"))


def changepoints(train: DataFrame, n_changepoints: int = N_CHANGEPOINTS,
                 share: float = CHANGEPOINT_RANGE, keys: list[str] = KEYS) -> DataFrame:
    """Candidate changepoints per key on its training rows.

    Rows are numbered 0..n-1 in ds order; h = floor(share * n) and S = min(25, h - 1).
    The S + 1 evenly spaced positions from 0 to h - 1, rounded half to even, give the
    changepoints after dropping position 0. ``t`` is the scaled time of the changepoint.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    rows = train.select(*keys, "ds", (F.row_number().over(w) - 1).alias("row_no"),
                        F.count(F.lit(1)).over(whole).alias("_n"),
                        F.min("ds").over(whole).alias("_first"),
                        F.max("ds").over(whole).alias("_last"))
    spans = rows.select(*keys, "_n", "_first", "_last").distinct().withColumn(
        "_h", F.floor(F.col("_n") * share).cast("int")).withColumn(
        "_s", F.least(F.lit(n_changepoints), F.col("_h") - 1))
    pos = spans.where(F.col("_s") >= 1).select(
        *keys, "_h", "_s", F.explode(F.sequence(F.lit(1), F.col("_s"))).alias("cp_no"))
    pos = pos.withColumn("row_no", round_half_even(
        F.col("cp_no") * (F.col("_h") - 1) / F.col("_s"), 0).cast("int"))
    span_days = F.datediff("_last", "_first")
    return (pos.join(rows, keys + ["row_no"])
            .select(*keys, F.col("cp_no").cast("int").alias("cp_no"),
                    F.col("row_no").cast("int").alias("row_no"), "ds",
                    F.when(span_days > 0, F.datediff("ds", "_first") / span_days)
                    .otherwise(F.lit(0.0)).alias("t")))


def _is_binary(c: str) -> F.Column:
    return F.min(F.when(F.col(c).isin(0.0, 1.0), F.lit(1)).otherwise(F.lit(0))) == 1


def regressor_scaling(train: DataFrame, profiles: Iterable = ("7j", "30j"),
                      keys: list[str] = KEYS) -> DataFrame:
    """mu, sd, whether standardised, and prior scale of each profile regressor, per key.

    A regressor whose values are all 0 or 1, or whose sample deviation is 0, is not
    standardised (mu 0, sd 1). Only training rows enter, so no later row leaks in.
    """
    aggs = []
    for r in ALL_REGRESSORS:
        aggs += [F.avg(r).alias(f"{r}__mu"), F.stddev_samp(r).alias(f"{r}__sd"),
                 _is_binary(r).alias(f"{r}__bin")]
    wide = train.groupBy(*keys).agg(*aggs)
    entries = []
    for p in resolve(profiles):
        for place, (r, scale) in enumerate(p.prior_scales().items()):
            plain = F.col(f"{r}__bin") | F.coalesce(F.col(f"{r}__sd") == 0, F.lit(True))
            entries.append(F.when(F.col("profile") == p.name, F.struct(
                F.lit(r).alias("regressor"),
                F.when(plain, F.lit(0.0)).otherwise(F.col(f"{r}__mu")).alias("mu"),
                F.when(plain, F.lit(1.0)).otherwise(F.col(f"{r}__sd")).alias("sd"),
                (~plain).alias("standardized"), F.lit(float(scale)).alias("prior_scale"),
                F.lit(place).alias("place"))))
    return (wide.select(*keys, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
                        .alias("e"))
            .select(*keys, "e.regressor", "e.mu", "e.sd", "e.standardized", "e.prior_scale", "e.place"))


def model_params(train: DataFrame, profiles: Iterable = ("7j", "30j"),
                 keys: list[str] = KEYS) -> DataFrame:
    """Per key, everything the design needs from its training rows.

    Training span, target scale, changepoint times, and the regressors' scaling
    constants as arrays aligned with the profile's regressor order.
    """
    spans = train.groupBy(*keys).agg(
        F.min("ds").alias("train_start"), F.max("ds").alias("train_end"),
        F.count(F.lit(1)).alias("n_train"), F.max(F.abs("y")).alias("_absmax"))
    spans = spans.withColumn("y_scale", F.when(F.col("_absmax") > 0, F.col("_absmax"))
                             .otherwise(F.lit(1.0))).drop("_absmax")
    cps = (changepoints(train, keys=keys).groupBy(*keys)
           .agg(F.sort_array(F.collect_list(F.struct("cp_no", "t"))).alias("_cp")))
    sc = (regressor_scaling(train, profiles, keys)
          .groupBy(*keys).agg(F.sort_array(F.collect_list(
              F.struct("place", "regressor", "mu", "sd"))).alias("_sc")))
    return (spans.join(cps, keys, "left").join(sc, keys, "left")
            .select(*keys, "train_start", "train_end", "n_train", "y_scale",
                    F.coalesce(F.transform("_cp", lambda e: e["t"]),
                               F.array().cast("array<double>")).alias("cp_t"),
                    F.transform("_sc", lambda e: F.struct(
                        e["regressor"].alias("regressor"), e["mu"].alias("mu"),
                        e["sd"].alias("sd"))).alias("scaling")))


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """The terms of ``yearly_terms`` and ``weekly_terms`` inside a task, a row per day."""
    angle = 2 * math.pi * np.arange(1, order + 1) * days[:, None] / period
    return np.stack([np.sin(angle), np.cos(angle)], axis=2).reshape(len(days), 2 * order)


def changepoint_rows(n: int) -> np.ndarray:
    """Row numbers of the candidate trend changepoints among ``n`` training rows."""
    share = math.floor(n * CHANGEPOINT_RANGE)
    count = max(0, min(N_CHANGEPOINTS, share - 1))
    return np.rint(np.arange(1, count + 1) * (share - 1) / max(count, 1)).astype(int)


def scaling(column: np.ndarray) -> tuple[float, float]:
    """Mean and deviation that standardise a regressor, as ``regressor_scaling``: 0 and 1 if it isn't standardised."""
    # The deviation of equal values is 0, which rounding may hide.
    if not len(column) or column.min() == column.max() or np.isin(column, (0.0, 1.0)).all():
        return 0.0, 1.0
    return float(column.mean()), float(np.std(column, ddof=1))


@functools.cache
def holiday_days(first: int, last: int) -> tuple[np.ndarray, ...]:
    """Day numbers of each public holiday of the years from ``first`` to ``last``, in the order of ``HOLIDAY_NAMES``."""
    found = public_holidays(SparkSession.active(), first, last).select("holiday", F.unix_date("ds").alias("day")).collect()
    return tuple(np.array(sorted(r.day for r in found if r.holiday == name)) for name in HOLIDAY_NAMES)


def holiday_columns(days: np.ndarray, holidays: tuple[np.ndarray, ...]) -> np.ndarray:
    """A row per day that marks its public holidays."""
    # Looked up in a table of days: sorting them for every holiday takes longer than the fit.
    flags = [np.isin(days.astype(int), own.astype(int), kind="table") for own in holidays]
    return np.array(flags, float).reshape(-1, len(days)).T


def matrix(days: np.ndarray, regressors: np.ndarray, first: float, span: float, changes: np.ndarray, yearly_order: int,
           split_weekly: bool, holidays: tuple[np.ndarray, ...]) -> np.ndarray:
    """Design of one series, a row per day, from its scaled regressors.

    Times are scaled to the training span, which starts on day ``first``; ``changes`` are scaled times.
    The layout is [t, 1, hinges, yearly, weekly (or winter and summer weekly), holidays, regressors].
    """
    t = (days - first) / span if span > 0 else np.zeros(len(days))
    weekly = fourier(days, 7.0, WEEKLY_ORDER)
    if split_weekly:
        month = days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12 + 1
        winter = np.isin(month, WINTER_MONTHS)[:, None]
        weekly = np.hstack([np.where(winter, weekly, 0.0), np.where(winter, 0.0, weekly)])
    return np.column_stack([t, np.ones(len(t)), np.maximum(t[:, None] - changes, 0.0), fourier(days, YEAR_DAYS, yearly_order),
                            weekly, holiday_columns(days, holidays), regressors])


def holiday_flags(spark: SparkSession) -> DataFrame:
    """(ds, holidays ARRAY<STRING>) for every public holiday date of the covered years."""
    return (public_holidays(spark, *HOLIDAY_YEARS).groupBy("ds")
            .agg(F.collect_set("holiday").alias("_holidays")))
