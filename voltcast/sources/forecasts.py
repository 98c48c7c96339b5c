"""Forecast files: one CSV file per profile and run, and one with each series' latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.vintages import latest_run, rows_of_runs
from voltcast.session import cut_lineage
from voltcast.sources.store import _fs, path_exists

COLUMNS = "series_id STRING, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
LATEST = "latest"
_NAMES = [c.split()[0] for c in COLUMNS.split(", ")]
# Quotes are doubled, text keeps its spaces, and an empty text differs from a missing one.
_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "dateFormat": "yyyy-MM-dd"}
# The reader takes an unquoted empty field for this text, and then for a missing value.
_MISSING = "\0"


def write_forecast_files(vintages: DataFrame, folder: str) -> None:
    """Write ``forecast_<model>_<run date>.csv`` for every run and ``forecast_<model>_latest.csv``.

    ``folder`` must be new: readers are pointed to it once it is complete, so that publishing
    again never mixes old rows with new ones.
    """
    spark = vintages.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    newest = rows_of_runs(vintages, latest_run(vintages, "9999-12-31"))

    def named(rows: DataFrame, run) -> DataFrame:
        return rows.select(F.concat(F.lit("forecast_"), "model", F.lit("_"), run, F.lit(".csv")).alias("file"), *_NAMES)

    rows = named(vintages, F.col("run_date").cast("string")).unionByName(named(newest, F.lit(LATEST)))
    staged = f"{folder}/_staged"
    rows.repartition("file").sortWithinPartitions("file", "series_id", "ds").write.partitionBy("file").options(
        **_FORMAT, emptyValue='""', nullValue="").csv(staged)
    fs, root = _fs(spark, staged)
    for part in fs.listStatus(root):
        name = part.getPath().getName()
        if part.isDirectory() and name.startswith("file="):
            # A file's rows were in one task, which wrote one file.
            (own,) = [s.getPath() for s in fs.listStatus(part.getPath()) if s.getPath().getName().startswith("part-")]
            if not fs.rename(own, _fs(spark, f"{folder}/{name[5:]}")[1]):
                raise OSError(f"cannot publish {name[5:]}")


def read_forecast_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of one forecast file or of all in a folder, and the lines that don't fit the columns.

    ``file_name``, ``model`` and ``run_date`` (null for the latest view) come from the file's
    name. A missing file or folder gives empty tables.
    """
    schema = f"{COLUMNS}, line STRING"
    if path_exists(spark, path):
        rows = (spark.read.schema(schema).options(**_FORMAT, emptyValue="", nullValue=_MISSING, columnNameOfCorruptRecord="line",
                                                  pathGlobFilter="forecast_*.csv").csv(path)
                .withColumn("file_name", F.col("_metadata.file_name")))
    else:
        rows = spark.createDataFrame([], f"{schema}, file_name STRING")
    # The lines set aside are known only once all columns have been parsed.
    rows = cut_lineage(rows)
    stem = F.regexp_extract("file_name", r"^forecast_(.+)_([^_]+)\.csv$", 1)
    run = F.regexp_extract("file_name", r"^forecast_(.+)_([^_]+)\.csv$", 2)
    good = rows.where("line IS NULL").select(
        "file_name", stem.alias("model"), F.when(run != LATEST, run).cast("date").alias("run_date"), *_NAMES)
    return good, rows.where("line IS NOT NULL").select("file_name", "line")
