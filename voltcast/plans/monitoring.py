"""Forecast monitoring jobs over the published vintages and the meter feed's actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import ape, as_date, instant_on, round_half_even
from voltcast.operators import lifecycle as lc
from voltcast.operators import metrics as ops
from voltcast.operators import vintages as vops
from voltcast.operators.readings import daily_load_from_readings, series_areas
from voltcast.operators.weather import weather_forecast_error
from voltcast.plans.common import REFRESH_HOUR, actuals, all_series, blended_weather, tables, vintages
from voltcast.session import cut_lineage, new_run_path
from voltcast.sources.forecasts import read_forecast_files, write_forecast_files
from voltcast.sources.store import append_rows, path_exists, replace_partitions

PUBLISHED = ["series_id", "model", "run_date", "ds", "yhat", "yhat_lower", "yhat_upper"]


def read_forecast_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecast rows with model, run date, first day and lead."""
    return vintages(tables(spark, data_dir))


def _pairs(t) -> DataFrame:
    return ops.forecast_pairs(vintages(t), actuals(t))


def daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and percentage error of every published day with a known actual."""
    return ops.daily_errors(_pairs(tables(spark, data_dir)))


def accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE, MAE and RMSE of each published run."""
    return ops.accuracy_metrics(_pairs(tables(spark, data_dir)))


def outlier_days(spark: SparkSession, data_dir: str, factor: float = ops.OUTLIER_FACTOR) -> DataFrame:
    """Days of a run whose percentage error exceeds ``factor`` times the run's MAPE."""
    pairs = _pairs(tables(spark, data_dir))
    return ops.outlier_days(ops.daily_errors(pairs), pairs, factor)


def grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each area and the whole grid per run, beside the actual load."""
    t = tables(spark, data_dir)
    # The latest received row names a series' area; among equals the first name.
    areas = (t.load_readings.groupBy("series_id", "area").agg(F.max("received_at").alias("_last"))
             .groupBy("series_id").agg(F.min_by("area", F.struct(
                 -F.unix_micros(F.col("_last").cast("timestamp")), "area")).alias("area")))
    return vops.forecast_totals(vintages(t), actuals(t), areas)


def validation_report(spark: SparkSession, data_dir: str,
                      factor: float = ops.OUTLIER_FACTOR) -> DataFrame:
    """Per run: accuracy, seasonal-naive benchmark, beat flag and worst days."""
    t = tables(spark, data_dir)
    act = actuals(t)
    naive = ops.naive_actuals(act, t.daily_load)
    return ops.validation_report(ops.forecast_pairs(vintages(t), act), naive, factor)


def lead_time_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE by profile and lead time over all series and runs."""
    return ops.lead_time_accuracy(_pairs(tables(spark, data_dir)))


def weekly_accuracy(spark: SparkSession, data_dir: str, start="2026-05-04", end="2026-07-31",
                    min_days: int = 5) -> DataFrame:
    """Weekly MAPE and MAE of the forecast as published before each day."""
    t = tables(spark, data_dir)
    pairs = ops.forecast_pairs(ops.as_published(vintages(t)), actuals(t))
    return ops.weekly_accuracy(pairs, start, end, min_days)


def holdout_summary(spark: SparkSession, data_dir: str, start="2026-05-04", end="2026-07-31",
                    min_days: int = 5) -> DataFrame:
    """One score per series and profile: mean weekly MAPE and MAE, or status 'no_weeks'."""
    t = tables(spark, data_dir)
    v = vintages(t)
    pairs = ops.forecast_pairs(ops.as_published(v), actuals(t))
    return ops.holdout_summary(ops.weekly_accuracy(pairs, start, end, min_days), v)


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every published run, with the error of the weather it was made on."""
    t = tables(spark, data_dir)
    te = weather_forecast_error(t.weather_outlook_log, blended_weather(t))
    return ops.run_scorecard(_pairs(t), te, series_areas(t.load_readings))


def forecast_kpis(spark: SparkSession, data_dir: str, as_of="2026-07-30") -> DataFrame:
    """Headline figures per series for the latest runs."""
    t = tables(spark, data_dir)
    return ops.forecast_kpis(vintages(t), t.weather_outlook_log, series_areas(t.load_readings),
                             t.score_log, as_of)


def freshness_report(spark: SparkSession, data_dir: str, as_of="2026-08-01") -> DataFrame:
    """How far each series' actuals lag behind today and behind its latest forecast."""
    t = tables(spark, data_dir)
    feed_last = actuals(t).groupBy("series_id").agg(F.max("ds").alias("_feed"))
    stored_last = t.daily_load.groupBy("series_id").agg(F.max("ds").alias("_stored"))
    last = (all_series(t).join(feed_last, "series_id", "left").join(stored_last, "series_id", "left")
            .select("series_id", F.coalesce("_feed", "_stored").alias("last_actual")))
    return ops.freshness(last, vintages(t), as_of)


def previous_run(spark: SparkSession, data_dir: str, as_of="2026-07-30") -> DataFrame:
    """The newest run strictly before ``as_of`` per series and profile."""
    return vops.previous_run(vintages(tables(spark, data_dir)), as_of)


def mature_run_context(spark: SparkSession, data_dir: str, as_of="2026-07-30", min_age: int = 5,
                       days: int = 14) -> DataFrame:
    """A run old enough to judge, beside the actuals before and during it."""
    t = tables(spark, data_dir)
    v = vintages(t)
    shown = vops.rows_of_runs(v, vops.mature_run(v, as_of, min_age)).select(
        F.explode(F.array("ds", F.date_sub("ds", days))).alias("ds"))
    return vops.mature_run_context(v, actuals(t, shown), as_of, min_age, days)


def pending_series(spark: SparkSession, data_dir: str, run_date="2026-07-30") -> DataFrame:
    """Series and profiles without a forecast for ``run_date`` yet."""
    t = tables(spark, data_dir)
    return vops.pending_series(all_series(t), vintages(t), run_date)


def publish_forecasts(spark: SparkSession, data_dir: str, as_of="2026-07-30",
                      publish_root: str | None = None) -> DataFrame:
    """Publish each series' dated forecast and return the refreshed 'latest' view.

    Vintages are stored whole; the latest view shows the newest run on or before ``as_of``
    from that day on. Republishing the same day gives the same rows.
    """
    v = vintages(tables(spark, data_dir))
    root = publish_root or new_run_path(spark, "published")
    store_vintages(spark, vops.rows_of_runs(v, vops.latest_run(v, as_of)), f"{root}/dated")
    return vops.publish_slice(read_published(spark, f"{root}/dated"), as_of).select(*PUBLISHED)


def read_published(spark: SparkSession, dated_path: str) -> DataFrame:
    return spark.read.parquet(dated_path).withColumn("run_date", F.col("run_date").cast("date"))


def store_vintages(spark: SparkSession, rows: DataFrame, dated_path: str) -> None:
    """Replace the vintages of the given series and runs, partitioned by (model, run_date).

    A partition also holds series that have moved on to another run since; theirs stay.
    """
    rows = cut_lineage(rows.select(*PUBLISHED))
    if path_exists(spark, dated_path):
        others = (read_published(spark, dated_path)
                  .join(rows.select("model", "run_date").distinct(), ["model", "run_date"], "left_semi")
                  .join(rows.select(*vops.RUN_KEY).distinct(), vops.RUN_KEY, "left_anti"))
        rows = cut_lineage(rows.unionByName(others.select(*PUBLISHED)))
    replace_partitions(rows, dated_path, ["model", "run_date"])


def anchor_forecast(spark: SparkSession, data_dir: str, gain: float = 1.0) -> DataFrame:
    """Each run's first day corrected by the previous run's error on the day before."""
    t = tables(spark, data_dir)
    return vops.anchor_forecast(vintages(t), actuals(t), gain)


def validate_previous_forecasts(spark: SparkSession, data_dir: str, as_of="2026-07-30",
                                log_path: str | None = None) -> DataFrame:
    """Score each series' previous run per profile and append new scores to the log.

    Scores already logged under the same series, model, run and validation date are
    not appended again, so a rerun does not duplicate them.
    """
    as_of = as_date(as_of)
    t = tables(spark, data_dir)
    v = vintages(t)
    previous = vops.rows_of_runs(v, vops.latest_run(v, as_of, strict=True))
    pairs = ops.forecast_pairs(previous, actuals(t, previous))
    scores = lc.validate_runs(pairs, as_of)
    if log_path is None:
        log_path = new_run_path(spark, "score_log")
        t.score_log.write.parquet(log_path)
    logged = spark.read.parquet(log_path)
    new_rows = lc.new_log_rows(logged, scores)
    # The new rows are staged first: the log cannot be appended to while it is being read.
    staged = new_run_path(spark, "score_rows")
    new_rows.write.parquet(staged)
    append_rows(spark.read.parquet(staged), log_path)
    return scores


def conformal_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published forecast with an 80% interval drawn from earlier runs' errors."""
    t = tables(spark, data_dir)
    return vops.conformal_interval(vintages(t), actuals(t))


def validation_history(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The validation log as every past run would have written it, from the readings known by then.

    ``mape_now`` scores the same days by all readings received since. The scores that the log
    lacks are added to a copy of it in ``log_path``.
    """
    t = tables(spark, data_dir)
    v = cut_lineage(vintages(t))
    runs = v.select("run_date").distinct()
    own = v.select(*vops.RUN_KEY).distinct()
    # The newest earlier run of each series and profile, at every run date of the whole table.
    due = (own.join(F.broadcast(runs.select(F.col("run_date").alias("validation_date"))),
                    F.col("run_date") < F.col("validation_date"))
           .groupBy(*vops.SERIES_MODEL, "validation_date").agg(F.max("run_date").alias("run_date")))
    wanted = cut_lineage(due.join(v.where("yhat IS NOT NULL").select(*vops.RUN_KEY, "ds", "yhat"), vops.RUN_KEY)
                         .where(F.col("ds") <= F.col("validation_date")))
    # A day is computed once for each validation that needs it, from what had arrived.
    days = wanted.select("series_id", F.col("ds").alias("day"), "validation_date").distinct()
    known = (t.load_readings.withColumn("day", F.to_date("ds")).join(days, ["series_id", "day"])
             .where(F.col("received_at") < instant_on("validation_date", REFRESH_HOUR))
             .withColumn("series_id", F.struct("series_id", "validation_date")))
    then = daily_load_from_readings(known).select("series_id.*", "ds", "y")
    now = actuals(t).select("series_id", "ds", F.col("y").alias("y_now"))
    pairs = wanted.join(then, ["series_id", "validation_date", "ds"]).join(now, ["series_id", "ds"], "left")
    scores = pairs.groupBy("validation_date", "run_date", *vops.SERIES_MODEL).agg(
        F.avg(ape("y", "yhat")).alias("raw"), F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.count(F.lit(1)).alias("n_days"), F.avg(ape("y_now", "yhat")).alias("now")).select(
        "validation_date", "run_date", *vops.SERIES_MODEL, round_half_even("raw", 3).alias("mape"),
        round_half_even("mae", 1).alias("mae"), "n_days", (F.col("raw") > lc.MAPE_CAP).alias("alert"),
        round_half_even("now", 3).alias("mape_now"))
    scores = cut_lineage(scores)
    logged = t.score_log
    logged.unionByName(lc.new_log_rows(logged, scores).select(*logged.columns)).write.parquet(
        log_path or new_run_path(spark, "score_log"))
    return scores


def forecast_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish all forecasts as dated and latest CSV files, and sum up what reading them gives back.

    Lines that could not be read are written beside the files, to ``rejected``.
    """
    folder = folder or new_run_path(spark, "forecast_files")
    write_forecast_files(vintages(tables(spark, data_dir)), folder)
    rows, rejected = read_forecast_files(spark, folder)
    rejected.write.parquet(f"{folder}/rejected")
    missing = F.col("yhat").isNull() | F.col("yhat_lower").isNull() | F.col("yhat_upper").isNull()
    return rows.groupBy("file_name", "model", "run_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("series_id").alias("n_series"),
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"), F.count_if(missing).alias("n_null"),
        F.sum("yhat").alias("yhat_sum"))
