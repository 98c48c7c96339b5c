"""Intermediate tables shared by several jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date
from voltcast.operators.features import append_future_rows, attach_covariates, build_feature_frame
from voltcast.operators.features import training_rows as select_training_rows
from voltcast.operators.readings import daily_load_from_readings, series_areas
from voltcast.operators.vintages import read_forecast_vintages
from voltcast.operators.weather import blend_station_weather
from voltcast.session import cut_lineage
from voltcast.sources.tables import Tables

# Default "today" of the feature and model jobs: the day after the stored history ends.
MODEL_AS_OF = "2026-03-02"
TRAIN_START = "2023-01-01"
# Local hour at which scheduled runs start.
REFRESH_HOUR = 10


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def actuals(t: Tables, days: DataFrame | None = None) -> DataFrame:
    """Complete daily load from the meter feed, computed once per job.

    With ``days`` (a table with ``ds``), only the part of the feed between its first and last day
    is read.

    Jobs use the daily actuals in several branches with different filters, which keeps
    Spark from reusing one scan of the feed; the daily table is 1/96 of the feed, so it
    is materialised in the shared checkpoint folder and every branch reads that.
    """
    readings = t.load_readings
    if days is not None:
        first, last = days.agg(F.min("ds"), F.max("ds")).first()
        if first is None:
            return daily_load_from_readings(readings.limit(0))
        start, end = (dt.datetime.combine(d, dt.time()) for d in (first, last + dt.timedelta(days=1)))
        readings = readings.where((F.col("ds") >= F.lit(start).cast("timestamp_ntz"))
                                  & (F.col("ds") < F.lit(end).cast("timestamp_ntz")))
    return cut_lineage(daily_load_from_readings(readings))


def vintages(t: Tables) -> DataFrame:
    return read_forecast_vintages(t.forecast_vintages)


def blended_weather(t: Tables) -> DataFrame:
    return blend_station_weather(t.station_weather, t.weather_stations)


def covariates(t: Tables, weather: DataFrame | None = None) -> DataFrame:
    return attach_covariates(t.daily_load, blended_weather(t) if weather is None else weather)


def feature_frame(t: Tables, as_of=MODEL_AS_OF, profiles=("7j", "30j"),
                  weather: DataFrame | None = None) -> DataFrame:
    frame = append_future_rows(covariates(t, weather), t.weather_outlook_log, as_of)
    return build_feature_frame(frame, t.school_periods, profiles)


def training(t: Tables, as_of=MODEL_AS_OF, start=TRAIN_START, end=None, profiles=("7j", "30j"),
             weather: DataFrame | None = None) -> DataFrame:
    end = as_date(as_of) - dt.timedelta(days=1) if end is None else end
    return select_training_rows(feature_frame(t, as_of, profiles, weather), start, end)


def all_series(t: Tables) -> DataFrame:
    """Series present in the stored daily history or in the meter feed."""
    return (t.daily_load.select("series_id")
            .unionByName(t.load_readings.select("series_id")).distinct())


def series_area(t: Tables) -> DataFrame:
    """Area of each series: from the feed (latest row), else from the stored history."""
    feed = series_areas(t.load_readings).withColumnRenamed("area", "_feed")
    stored = t.daily_load.groupBy("series_id").agg(F.max("area").alias("_stored"))
    return (feed.join(stored, "series_id", "full")
            .select("series_id", F.coalesce("_feed", "_stored").alias("area")))
