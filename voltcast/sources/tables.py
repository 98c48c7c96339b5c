"""Typed access to the stored tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored tables of the workload, each one Parquet file or folder under a base path.
TABLES = (
    "load_readings", "daily_load", "load_reports", "load_payloads", "weather_stations",
    "station_weather", "weather_payloads", "weather_outlook_log", "school_periods",
    "forecast_vintages", "score_log", "model_registry", "model_artifacts",
)

# Columns where NaN means "missing"; they are turned into nulls on read.
_NAN_COLUMNS = {
    "load_readings": ("y",),
    "daily_load": ("y", "total_gwh"),
    "station_weather": ("temp", "temp_min", "temp_max"),
    "weather_outlook_log": ("temp", "temp_min", "temp_max"),
    "forecast_vintages": ("yhat", "yhat_lower", "yhat_upper"),
    "score_log": ("mape", "mae"),
    "model_registry": ("holdout_mape",),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; NaN in measure columns becomes null."""
    df = spark.read.parquet(table_path(base_dir, name))
    for c in _NAN_COLUMNS.get(name, ()):
        df = df.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).daily_load`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
