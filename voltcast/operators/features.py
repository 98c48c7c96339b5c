"""Model inputs: covariates, degree days, seasonal lags, future rows and training rows.

Per-series work happens on the daily grain, so each window partition is one series'
history. Profiles are fanned out with a generator (one row per input row and profile),
not with a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date, clip_positive, is_summer, is_winter
from voltcast.operators.calendar import attach_holiday_share
from voltcast.operators.daily import interpolate
from voltcast.operators.weather import TEMPS
from voltcast.profiles import (ALL_REGRESSORS, DEFAULT_PROFILES, MAX_LAG, PROFILES,
                               explode_profiles, resolve)

DEGREE_DAYS = ("HDD", "CDD", "HDD_mean", "CDD_mean")
LAGS = ("lag_hiver", "lag_ete")


def attach_covariates(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join each series' daily load to its area's weather, then fill weather gaps.

    Gaps are filled per series by linear interpolation in row position (leading nulls
    stay, trailing nulls take the last value). ``weather_filled`` marks filled rows.
    """
    w = weather.select("area", "ds", *TEMPS)
    joined = daily.select("series_id", "area", "ds", "y").join(w, ["area", "ds"], "left")
    joined = joined.withColumns({f"_null_{c}": F.col(c).isNull() for c in TEMPS})
    filled = interpolate(joined, TEMPS, ["series_id"])
    was_filled = F.lit(False)
    for c in TEMPS:
        was_filled = was_filled | (F.col(f"_null_{c}") & F.col(c).isNotNull())
    return filled.select("series_id", "area", "ds", "y", *TEMPS,
                         was_filled.alias("weather_filled"))


def degree_day_columns(p: str = "p") -> dict:
    """Degree-day expressions from the profile struct column ``p``; null temps stay null."""
    return {
        "HDD": clip_positive(F.col(f"{p}.base_hdd_min") - F.col("temp_min")),
        "CDD": clip_positive(F.col("temp_max") - F.col(f"{p}.base_cdd_max")),
        "HDD_mean": clip_positive(F.col(f"{p}.base_hdd_mean") - F.col("temp")),
        "CDD_mean": clip_positive(F.col("temp") - F.col(f"{p}.base_cdd_mean")),
    }


def with_temp_lags(df: DataFrame, keys=("series_id",)) -> DataFrame:
    """Add temp lagged by 1..4 rows per series; the row's own temp where there is no such row."""
    w = Window.partitionBy(*keys).orderBy("ds")
    return df.withColumns({
        f"_temp_lag{i}": F.when(F.row_number().over(w) > i, F.lag("temp", i).over(w)).otherwise(F.col("temp"))
        for i in range(1, MAX_LAG + 1)})


def _pick_lag(n_col) -> F.Column:
    out = F.lit(None).cast("double")
    for i in range(MAX_LAG, 0, -1):
        out = F.when(n_col == i, F.col(f"_temp_lag{i}")).otherwise(out)
    return out


def seasonal_lag_columns(p: str = "p") -> dict:
    """lag_hiver / lag_ete from the precomputed lags: the lagged temp (own temp when the
    lag row is missing) in the matching season, 0 otherwise."""
    winter, summer = _pick_lag(F.col(f"{p}.lag_winter")), _pick_lag(F.col(f"{p}.lag_summer"))
    return {
        "lag_hiver": F.when(is_winter("ds"), winter).otherwise(F.lit(0.0)),
        "lag_ete": F.when(is_summer("ds"), summer).otherwise(F.lit(0.0)),
    }


def degree_days(df: DataFrame, profiles: Iterable = DEFAULT_PROFILES) -> DataFrame:
    """HDD, CDD, HDD_mean and CDD_mean per row and profile."""
    return (df.select("*", explode_profiles(profiles).alias("p"))
            .withColumns(degree_day_columns())
            .select("series_id", F.col("p.profile").alias("profile"), "ds", *DEGREE_DAYS))


def seasonal_lags(df: DataFrame, profiles: Iterable = DEFAULT_PROFILES) -> DataFrame:
    """Winter-only and summer-only lagged temperature terms per row and profile.

    Lags count rows, not days; they are computed once per series for 1..4 rows and
    picked per profile, so the series is sorted once whatever the profile count.
    """
    return (with_temp_lags(df).select("*", explode_profiles(profiles).alias("p"))
            .withColumns(seasonal_lag_columns())
            .select("series_id", F.col("p.profile").alias("profile"), "ds", *LAGS))


def latest_run_on_or_before(outlook_log: DataFrame, as_of, keys=("area",)) -> DataFrame:
    """Distinct rows of each key's newest outlook run issued on or before ``as_of``."""
    as_of = as_date(as_of)
    log = outlook_log.where(F.col("run_date") <= as_of).distinct()
    newest = log.groupBy(*keys).agg(F.max("run_date").alias("run_date"))
    return log.join(newest, list(keys) + ["run_date"], "left_semi")


def append_future_rows(history: DataFrame, outlook_log: DataFrame, as_of) -> DataFrame:
    """History before ``as_of`` plus the newest outlook's days as future rows with null y.

    The outlook is the log's latest run issued on or before ``as_of`` (one run for all
    areas); each series takes that run's days for its area. Where history and outlook
    share a day, history wins. ``is_future`` marks outlook rows.
    """
    as_of = as_date(as_of)
    hist = (history.where(F.col("ds") < as_of)
            .select("series_id", "area", "ds", "y", *TEMPS)
            .withColumn("is_future", F.lit(False)))
    series = hist.select("series_id", "area").distinct()
    run = latest_run_on_or_before(outlook_log, as_of, keys=()).select("area", "ds", *TEMPS)
    future = (series.join(run, "area")
              .join(hist.select("series_id", "ds"), ["series_id", "ds"], "left_anti")
              .select("series_id", "area", "ds", F.lit(None).cast("double").alias("y"), *TEMPS,
                      F.lit(True).alias("is_future")))
    return hist.unionByName(future)


def build_feature_frame(frame: DataFrame, periods: DataFrame,
                        profiles: Iterable = DEFAULT_PROFILES) -> DataFrame:
    """Per row and profile: degree days, seasonal lags and, for profiles that use it,
    the school holiday share (null otherwise). Lags run across history and future rows.
    """
    profs = resolve(profiles)
    base = attach_holiday_share(with_temp_lags(frame), periods, "_share")
    out = (base.select("*", explode_profiles(profs).alias("p"))
           .withColumns({**degree_day_columns(), **seasonal_lag_columns()})
           .withColumn("pct_vac", F.when(F.col("p.use_school_holidays"), F.col("_share"))))
    cols = ["series_id", F.col("p.profile").alias("profile"), "ds", "y", *TEMPS,
            *DEGREE_DAYS, *LAGS, "pct_vac"]
    if "is_future" in frame.columns:
        cols.append("is_future")
    if "area" in frame.columns:
        cols.insert(1, "area")
    return out.select(*cols)


def training_rows(features: DataFrame, start=None, end=None) -> DataFrame:
    """Rows a fit may learn from: ds in [start, end] with y and every profile feature set."""
    cond = F.col("y").isNotNull()
    if start is not None:
        cond = cond & (F.col("ds") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("ds") <= F.lit(as_date(end)))
    with_share = [name for name, p in PROFILES.items() if p.use_school_holidays]
    for c in ALL_REGRESSORS:
        if c == "pct_vac":
            cond = cond & (~F.col("profile").isin(*with_share) | F.col(c).isNotNull())
        else:
            cond = cond & F.col(c).isNotNull()
    keep = ["series_id", "profile", "ds", "y", *ALL_REGRESSORS]
    if "area" in features.columns:
        keep.insert(1, "area")
    return features.where(cond).select(*keep)
