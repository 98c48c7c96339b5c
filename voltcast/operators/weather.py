"""Station weather: latest observations, area blends, quality checks, climatology, outlooks.

The station table is small and fixed-size (a handful of stations per area), while
observations grow with days. Joins to stations are plain equi-joins that adaptive
execution turns into broadcasts once the station side's size is known.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import SUMMER_MONTHS, as_date, null_if_nan
from voltcast.functions.columns import rounded_mean

TEMPS = ("temp", "temp_min", "temp_max")
# Plausible range of daily temperatures in degrees C.
TEMP_LO, TEMP_HI = -20.0, 45.0
# Days covered by the weather forecast; beyond it, climatology is used.
FORECAST_REACH = 16
# Width in days of the centred climatology smoothing window.
CLIMATOLOGY_WIDTH = 15


def latest_station_weather(obs: DataFrame) -> DataFrame:
    """The latest fetched observation per (station, ds); on a tie the larger temp wins."""
    temp = null_if_nan("temp")
    best = F.max(F.struct(F.col("fetched_at").alias("f"), temp.isNotNull().alias("has"),
                          temp.alias("temp"), null_if_nan("temp_min").alias("temp_min"),
                          null_if_nan("temp_max").alias("temp_max")))
    return (obs.groupBy("station", "ds").agg(best.alias("k"))
            .select("station", "ds", "k.temp", "k.temp_min", "k.temp_max",
                    F.col("k.f").alias("fetched_at")))


def _area_sizes(stations: DataFrame, weight: str) -> DataFrame:
    return stations.groupBy("area").agg(F.count(F.lit(1)).alias("_n_area"),
                                        F.sum(weight).alias("_w_area"))


def weighted_blend(obs: DataFrame, stations: DataFrame, cols: Sequence[str] = TEMPS,
                   group: Sequence[str] = ("area", "ds"), weight: str = "weight") -> DataFrame:
    """Weighted mean of station values per area and day, matched by date.

    A value is null unless every station of the area reports a non-null value that
    day. ``n_stations`` counts the stations with a row that day. Weights need not sum
    to one: the sum of the weights divides.
    """
    group = list(group)
    joined = obs.join(stations.select("station", "area", F.col(weight).alias("_w")), "station")
    aggs = [F.count(F.lit(1)).alias("n_stations"), F.sum("_w").alias("_w_sum")]
    for c in cols:
        aggs += [F.sum(F.col(c) * F.col("_w")).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    per_day = joined.groupBy(*group).agg(*aggs).join(_area_sizes(stations, weight), "area")
    return per_day.select(
        *group,
        *[F.when(F.col(f"_n_{c}") == F.col("_n_area"),
                 F.col(f"_s_{c}") / F.col("_w_sum")).alias(c) for c in cols],
        "n_stations")


def blend_station_weather(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One weighted daily weather series per area from the latest observations."""
    return weighted_blend(latest_station_weather(obs), stations).select(
        "area", "ds", *TEMPS, "n_stations")


def seasonal_blend(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Blend with the stored weights in October to April and equal weights in May to September."""
    latest = latest_station_weather(obs)
    summer = F.month("ds").isin(*SUMMER_MONTHS)
    st = stations.select("station", "area", F.col("weight").alias("w_winter"),
                         F.lit(1.0).alias("w_summer"))
    winter_rows = weighted_blend(latest.where(~summer), st, group=("area", "ds"),
                                 weight="w_winter").withColumn("season", F.lit("winter"))
    summer_rows = weighted_blend(latest.where(summer), st, group=("area", "ds"),
                                 weight="w_summer").withColumn("season", F.lit("summer"))
    return winter_rows.unionByName(summer_rows).select("area", "ds", "season", *TEMPS)


def station_coverage(stations: DataFrame, obs: DataFrame, start, end) -> DataFrame:
    """Whether each station's stored history spans [start, end]; holes are not examined."""
    start, end = as_date(start), as_date(end)
    span = obs.groupBy("station").agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.count_distinct(F.when(F.col("ds").between(start, end), F.col("ds"))).alias("n_days"))
    return (stations.select("station", "area").join(span, "station", "left")
            .select("station", "area", "first_day", "last_day",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.coalesce((F.col("first_day") <= F.lit(start))
                               & (F.col("last_day") >= F.lit(end)), F.lit(False)).alias("covered")))


def quality_report(obs: DataFrame, cols: Sequence[str] = TEMPS, lo: float = TEMP_LO,
                   hi: float = TEMP_HI, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Every quality issue per key and column, collected together.

    Issues, in order: 'few_distinct' (3 or fewer distinct values), 'out_of_range'
    (values below ``lo`` or above ``hi``) and 'has_null'. ``ok`` is true with no issue.
    """
    keys = list(keys)
    long = obs.unpivot(keys, list(cols), "column_name", "value")
    stats = long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("n_out"))
    issues = F.filter(F.array(
        F.when(F.col("n_distinct") <= 3, F.lit("few_distinct")),
        F.when(F.col("n_out") > 0, F.lit("out_of_range")),
        F.when(F.col("n_null") > 0, F.lit("has_null"))), lambda x: x.isNotNull())
    return (stats.withColumn("issues", issues)
            .withColumn("ok", F.size("issues") == 0))


def assert_quality(report: DataFrame) -> DataFrame:
    """Fail the job when any row of a quality report is not ok; otherwise pass it through.

    The check is a filter, so the optimizer cannot prune it away as it would an unused
    column.
    """
    failing = F.when(~F.col("ok"), F.raise_error(F.concat(
        F.lit("weather quality check failed: "), F.to_json(F.struct(*report.columns)))))
    return report.where(failing.isNull())


def station_day_of_year_mean(obs: DataFrame) -> DataFrame:
    """Mean of each temperature per station and day of year over all stored years."""
    return (obs.groupBy("station", F.dayofyear("ds").alias("doy"))
            .agg(*[F.avg(c).alias(c) for c in TEMPS], F.count(F.lit(1)).alias("n_years")))


def centered_mean(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str,
                  width: int = CLIMATOLOGY_WIDTH) -> DataFrame:
    """Centred moving mean over ``width`` rows, shrinking at the edges; nulls are skipped."""
    half = width // 2
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-half, half)
    return df.withColumns({c: F.avg(c).over(w) for c in cols})


def area_climatology(obs: DataFrame, stations: DataFrame,
                     width: int = CLIMATOLOGY_WIDTH) -> DataFrame:
    """Smoothed climatology per station, blended per area and day of year.

    An area with a station that has no observations at all gets no rows; a day of
    year that some station lacks is null.
    """
    doy = station_day_of_year_mean(latest_station_weather(obs))
    smooth = centered_mean(doy, TEMPS, ["station"], "doy", width)
    st = stations.select("station", "area", "weight")
    has_rows = doy.select("station").distinct().withColumn("_has", F.lit(1))
    complete_areas = (st.join(has_rows, "station", "left").groupBy("area")
                      .agg(F.min(F.coalesce("_has", F.lit(0))).alias("_ok"))
                      .where(F.col("_ok") == 1).select("area"))
    sizes = _area_sizes(st, "weight")
    joined = smooth.join(st, "station")
    aggs = [F.sum("weight").alias("_w_sum")]
    for c in TEMPS:
        aggs += [F.sum(F.col(c) * F.col("weight")).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    per = (joined.groupBy("area", "doy").agg(*aggs).join(sizes, "area")
           .join(complete_areas, "area", "left_semi"))
    return per.select("area", F.col("doy").cast("int").alias("doy"), *[
        F.when(F.col(f"_n_{c}") == F.col("_n_area"), F.col(f"_s_{c}") / F.col("_w_sum")).alias(c)
        for c in TEMPS])


def extend_outlook(forecast_obs: DataFrame, stations: DataFrame, climatology: DataFrame,
                   run_date, horizon: int = 30, reach: int = FORECAST_REACH,
                   failed: DataFrame | None = None) -> DataFrame:
    """A run's outlook per area: blended forecast, then climatology or the last forecast row.

    ``forecast_obs`` holds station forecasts (station, ds, temps) of one run. The first
    min(horizon, reach) days from ``run_date`` are blended as 'forecast'; the following
    horizon - reach days take the area's climatology at their day of year, or repeat
    the last forecast row ('ffill') where the area has no climatology. Areas with a
    failed station payload (``failed``: station, reason) give no rows.
    """
    run_date = as_date(run_date)
    days = min(horizon, reach)
    last_day = run_date + dt.timedelta(days=days - 1)
    fc = weighted_blend(forecast_obs.where(F.col("ds").between(run_date, last_day)),
                        stations).select("area", "ds", *TEMPS)
    if failed is not None:
        bad_areas = failed.join(stations.select("station", "area"), "station").select("area")
        fc = fc.join(bad_areas, "area", "left_anti")
    out = fc.withColumn("source", F.lit("forecast"))
    extra = horizon - reach
    if extra > 0:
        last = fc.groupBy("area").agg(F.max_by(F.struct(*TEMPS), "ds").alias("last"),
                                      F.max("ds").alias("last_ds"))
        tail = last.select("area", "last", F.explode(F.sequence(
            F.date_add("last_ds", 1), F.date_add("last_ds", extra))).alias("ds"))
        clim_areas = climatology.select("area").distinct().withColumn("_has_clim", F.lit(True))
        clim = climatology.select("area", "doy", *[F.col(c).alias(f"_c_{c}") for c in TEMPS])
        tail = (tail.join(clim_areas, "area", "left")
                .join(clim, (tail["area"] == clim["area"])
                      & (F.dayofyear(tail["ds"]) == clim["doy"]), "left")
                .select(tail["area"], tail["ds"], "last", "_has_clim",
                        *[f"_c_{c}" for c in TEMPS]))
        has = F.coalesce("_has_clim", F.lit(False))
        tail = tail.select("area", "ds", *[
            F.when(has, F.col(f"_c_{c}")).otherwise(F.col(f"last.{c}")).alias(c) for c in TEMPS],
            F.when(has, F.lit("climatology")).otherwise(F.lit("ffill")).alias("source"))
        out = out.unionByName(tail)
    return out.select(F.lit(run_date).alias("run_date"), "area", "ds", *TEMPS, "source")


def weather_forecast_error(outlook_log: DataFrame, observed: DataFrame) -> DataFrame:
    """MAE of each archived run's temp against the observed blend, over days after the run."""
    log = outlook_log.select("run_date", "area", "ds", "temp").distinct()
    obs = observed.select("area", "ds", F.col("temp").alias("_obs"))
    return (log.where(F.col("ds") > F.col("run_date")).join(obs, ["area", "ds"])
            .where(F.col("temp").isNotNull() & F.col("_obs").isNotNull())
            .groupBy("area", "run_date")
            .agg(rounded_mean(F.abs(F.col("temp") - F.col("_obs")), 1).alias("temp_mae"),
                 F.count(F.lit(1)).alias("n_days")))
