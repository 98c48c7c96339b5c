"""Jobs over the stored daily history: gap filling, seasonal-naive benchmark, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import ape, week_monday
from voltcast.operators import daily as ops
from voltcast.plans.common import tables
from voltcast.session import new_run_path
from voltcast.sources.store import write_snapshot


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, horizon: int = 30,
                            lag: int = 364, report_root: str | None = None) -> DataFrame:
    """Each series' last ``horizon`` days predicted by the value ``lag`` rows earlier.

    Whether each series is long enough ('ok' or 'too_short') is written to a snapshot below
    ``report_root``, by default a fresh folder of the run.
    """
    load = tables(spark, data_dir).daily_load
    write_snapshot(ops.seasonal_naive_status(load, horizon, lag),
                   report_root or new_run_path(spark, "seasonal_naive_status"))
    return ops.seasonal_naive(load, horizon, lag)


def naive_weekly_accuracy(spark: SparkSession, data_dir: str, weeks: int = 8, lag: int = 364,
                          min_days: int = 5) -> DataFrame:
    """Weekly MAPE and MAE of the seasonal-naive forecast over each series' last weeks.

    The series is first completed day by day, so the lag counts days; weeks whose
    Monday falls within the test span and that hold at least ``min_days`` pairs count.
    """
    filled = ops.fill_daily_gaps(tables(spark, data_dir).daily_load)
    test = ops.seasonal_naive(filled, weeks * 7, lag)
    span = Window.partitionBy("series_id")
    pairs = (test.withColumns({"_lo": F.min("ds").over(span), "_hi": F.max("ds").over(span)})
             .where(F.col("y").isNotNull() & F.col("y_naive").isNotNull())
             .withColumn("week_start", week_monday("ds"))
             .where(F.col("week_start").between(F.col("_lo"), F.col("_hi"))))
    return (pairs.groupBy("series_id", "week_start")
            .agg(F.avg(ape("y", "y_naive")).alias("mape"),
                 F.avg(F.abs(F.col("y") - F.col("y_naive"))).alias("mae"),
                 F.count(F.lit(1)).alias("n_days"))
            .where(F.col("n_days") >= min_days))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from first to last per stored series, with y and total_gwh interpolated."""
    return ops.fill_daily_gaps(tables(spark, data_dir).daily_load)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, level, extremes, null targets and missing days of each stored series."""
    return ops.series_summary(tables(spark, data_dir).daily_load)
