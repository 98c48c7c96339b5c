"""Weather jobs: observations, blends, quality, climatology and outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date
from voltcast.operators import vintages as vops
from voltcast.operators import weather as ops
from voltcast.plans.common import blended_weather, tables
from voltcast.session import new_run_path
from voltcast.sources import payloads as pl
from voltcast.sources.store import write_snapshot
from voltcast.sources.versions import VersionedTables

OUTLOOK_COLUMNS = ["run_date", "area", "ds", "temp", "temp_min", "temp_max", "source"]


def latest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched observation per station and day."""
    return ops.latest_station_weather(tables(spark, data_dir).station_weather)


def station_coverage(spark: SparkSession, data_dir: str, start="2023-01-01",
                     end="2026-07-31") -> DataFrame:
    """Which stations' stored history covers [start, end] and which need a reload."""
    t = tables(spark, data_dir)
    return ops.station_coverage(t.weather_stations, t.station_weather, start, end)


def blend_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted daily weather per area from the latest station observations."""
    return blended_weather(tables(spark, data_dir))


def weather_quality_report(spark: SparkSession, data_dir: str, lo: float = ops.TEMP_LO,
                           hi: float = ops.TEMP_HI, strict: bool = False) -> DataFrame:
    """All quality issues per station and temperature column; ``strict`` fails on any."""
    obs = ops.latest_station_weather(tables(spark, data_dir).station_weather)
    report = ops.quality_report(obs, lo=lo, hi=hi).select(
        "station", "column_name", "n_rows", "n_null", "n_distinct", "min_value", "max_value",
        "n_out", "issues", "ok")
    return ops.assert_quality(report) if strict else report


def station_day_of_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures per station and day of year over all stored years."""
    obs = ops.latest_station_weather(tables(spark, data_dir).station_weather)
    return ops.station_day_of_year_mean(obs).withColumn("doy", F.col("doy").cast("int"))


def area_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, station-blended climatology per area and day of year."""
    t = tables(spark, data_dir)
    return ops.area_climatology(t.station_weather, t.weather_stations)


def latest_payload_run(t) -> object:
    """The newest run date among the landed weather payloads (one scalar)."""
    return t.weather_payloads.agg(F.max("run_date")).first()[0]


def outlook_for_run(t, run_date=None, horizon: int = 30, reach: int = ops.FORECAST_REACH):
    run_date = latest_payload_run(t) if run_date is None else as_date(run_date)
    payloads = t.weather_payloads.where(F.col("run_date") == F.lit(run_date))
    fc = pl.parse_weather_payloads(payloads)
    failed = pl.weather_payload_failures(payloads)
    clim = ops.area_climatology(t.station_weather, t.weather_stations)
    return ops.extend_outlook(fc, t.weather_stations, clim, run_date, horizon, reach, failed), \
        run_date


def extend_weather_outlook(spark: SparkSession, data_dir: str, run_date=None, horizon: int = 30,
                           reach: int = ops.FORECAST_REACH,
                           report_root: str | None = None) -> DataFrame:
    """Each area's outlook for a run: blended forecast, then climatology or the last value.

    Areas left out for a failed station payload are listed in a snapshot below
    ``report_root``, by default a fresh folder of the run.
    """
    write_snapshot(dropped_outlook_areas(spark, data_dir, run_date),
                   report_root or new_run_path(spark, "dropped_outlook_areas"))
    out, _ = outlook_for_run(tables(spark, data_dir), run_date, horizon, reach)
    return out


def dropped_outlook_areas(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Areas left out of a run's outlook because a station payload failed."""
    t = tables(spark, data_dir)
    run_date = latest_payload_run(t) if run_date is None else as_date(run_date)
    failed = pl.weather_payload_failures(
        t.weather_payloads.where(F.col("run_date") == F.lit(run_date)))
    return (failed.join(t.weather_stations.select("station", "area"), "station")
            .groupBy("run_date", "area").agg(F.sort_array(F.collect_set("station"))
                                              .alias("failed_stations")))


def log_weather_outlook(spark: SparkSession, data_dir: str, run_date=None,
                        log_root: str | None = None) -> DataFrame:
    """Record a run's outlook in the outlook log, replacing whatever it held for that run.

    ``log_root`` names the log, kept as one part per run; a new one starts from the stored log
    table. Writing the same run twice leaves the same log, and a run without rows an empty part.
    """
    t = tables(spark, data_dir)
    new_rows, run_date = outlook_for_run(t, run_date)
    log = VersionedTables(spark, log_root or new_run_path(spark, "outlook_log"))
    if log.name is None:
        stored = t.weather_outlook_log.select(*OUTLOOK_COLUMNS, F.col("run_date").cast("string").alias("run"))
        log.write_by("outlook", stored.repartition("run"), "run")
    log.write("outlook", new_rows.select(*OUTLOOK_COLUMNS), str(run_date))
    log.commit(max(str(run_date), log.name or ""))
    return log.read("outlook").select(*OUTLOOK_COLUMNS)


def seasonal_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area blends with stored weights in winter and equal weights in summer."""
    t = tables(spark, data_dir)
    return ops.seasonal_blend(t.station_weather, t.weather_stations)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of each archived outlook run's temp against the weather later observed."""
    t = tables(spark, data_dir)
    return ops.weather_forecast_error(t.weather_outlook_log, blended_weather(t))


def vintage_as_of(spark: SparkSession, data_dir: str, first="2026-05-04",
                  last="2026-07-27") -> DataFrame:
    """Per Monday cutoff and area, the newest outlook issued on or before it, from it on."""
    cutoffs = vops.cutoff_table(spark, vops.mondays(first, last))
    return vops.vintage_as_of(tables(spark, data_dir).weather_outlook_log, cutoffs)


def overlay_vintage_weather(spark: SparkSession, data_dir: str, cutoff="2026-06-05") -> DataFrame:
    """Weather as known at ``cutoff``: observed before it, the then-current outlook from it on."""
    t = tables(spark, data_dir)
    v = vops.vintage_as_of(t.weather_outlook_log, vops.cutoff_table(spark, [cutoff]))
    return vops.overlay_vintage(blended_weather(t), v, cutoff)
