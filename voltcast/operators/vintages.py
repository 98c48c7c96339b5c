"""Forecast and weather vintages: reading, as-of selection, overlays and run picking.

A vintage is the forecast issued on one ``run_date``. All selections are per key
aggregates (``max(run_date)`` under a condition) joined back on equality, so no
operator needs a range join over the large tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date
from voltcast.operators.weather import TEMPS
from voltcast.profiles import PROFILES

# forecast_<model>_<yyyy-mm-dd>.csv: the model is the text up to the last underscore.
VINTAGE_FILE_PATTERN = r"^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$"
SERIES_MODEL = ["series_id", "model"]
RUN_KEY = ["series_id", "model", "run_date"]
# Area name of the rows that sum all series.
ALL_AREAS = "ALL"


def read_forecast_vintages(fv: DataFrame) -> DataFrame:
    """Forecast rows with ``model`` and ``run_date`` parsed from the file name.

    A file name that does not match ``forecast_<model>_<yyyy-mm-dd>.csv`` fails the
    job. ``first_day`` is the first ds of the series' file and ``lead`` the days from
    the run date (it can start at 1 for runs that begin the day after).
    """
    ok = F.col("source_file").rlike(VINTAGE_FILE_PATTERN)
    fail = F.raise_error(F.concat(F.lit("bad forecast file name: "), F.col("source_file")))
    model = F.when(ok, F.regexp_extract("source_file", VINTAGE_FILE_PATTERN, 1)).otherwise(fail)
    run_date = F.to_date(F.regexp_extract("source_file", VINTAGE_FILE_PATTERN, 2))
    per_file = Window.partitionBy("series_id", "source_file")
    return fv.select(
        "series_id", model.cast("string").alias("model"), run_date.alias("run_date"), "ds",
        F.min("ds").over(per_file).alias("first_day"),
        F.datediff("ds", run_date).alias("lead"), "yhat", "yhat_lower", "yhat_upper")


def run_table(vintages: DataFrame) -> DataFrame:
    """One row per (series, model, run): first and last day and row count."""
    return vintages.groupBy(*RUN_KEY).agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"))


def latest_run(vintages: DataFrame, as_of, strict: bool = False,
               keys: Iterable[str] = SERIES_MODEL) -> DataFrame:
    """Per key, the newest run on or before ``as_of`` (strictly before with ``strict``)."""
    as_of = as_date(as_of)
    cond = F.col("run_date") < as_of if strict else F.col("run_date") <= as_of
    return vintages.where(cond).groupBy(*keys).agg(F.max("run_date").alias("run_date"))


def rows_of_runs(vintages: DataFrame, runs: DataFrame) -> DataFrame:
    return vintages.join(runs.select(*RUN_KEY), RUN_KEY, "left_semi")


def previous_run(vintages: DataFrame, as_of) -> DataFrame:
    """The newest run strictly before ``as_of`` per series and model: the one to validate."""
    prev = latest_run(vintages, as_of, strict=True)
    return run_table(rows_of_runs(vintages, prev))


def mature_run(vintages: DataFrame, as_of, min_age: int = 5) -> DataFrame:
    """Per series and model: the newest run at least ``min_age`` days old, else the oldest."""
    cutoff = as_date(as_of) - dt.timedelta(days=min_age)
    return vintages.groupBy(*SERIES_MODEL).agg(F.coalesce(
        F.max(F.when(F.col("run_date") <= cutoff, F.col("run_date"))),
        F.min("run_date")).alias("run_date"))


def mature_run_context(vintages: DataFrame, actuals: DataFrame, as_of, min_age: int = 5,
                       days: int = 14) -> DataFrame:
    """A mature run's forecast beside the actuals of the ``days`` before it and during it.

    Phase 'before' covers first_day - days to first_day, 'during' first_day to last_day;
    the first day is in both.
    """
    runs = run_table(rows_of_runs(vintages, mature_run(vintages, as_of, min_age)))
    before = runs.select(*RUN_KEY, F.lit("before").alias("phase"), F.explode(
        F.sequence(F.date_sub("first_day", days), F.col("first_day"))).alias("ds"))
    during = runs.select(*RUN_KEY, F.lit("during").alias("phase"), F.explode(
        F.sequence("first_day", "last_day")).alias("ds"))
    fc = vintages.select(*RUN_KEY, "ds", "yhat", "yhat_lower", "yhat_upper")
    act = actuals.select("series_id", "ds", "y")
    during = during.join(fc, RUN_KEY + ["ds"], "left")
    before = before.select("*", *[F.lit(None).cast("double").alias(c)
                                  for c in ("yhat", "yhat_lower", "yhat_upper")])
    return (before.unionByName(during).join(act, ["series_id", "ds"], "left")
            .select(*RUN_KEY, "phase", "ds", "y", "yhat", "yhat_lower", "yhat_upper"))


def pending_series(series: DataFrame, vintages: DataFrame, run_date,
                   models: Iterable[str] = ("7j", "30j")) -> DataFrame:
    """(series, model) pairs with no forecast file for ``run_date`` yet."""
    run_date = as_date(run_date)
    wanted = series.select("series_id").distinct().select(
        "series_id", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    done = vintages.where(F.col("run_date") == run_date).select(*SERIES_MODEL)
    return wanted.join(done, SERIES_MODEL, "left_anti")


def horizon_of_model() -> F.Column:
    """Published horizon per model name, from the profiles."""
    out = F.lit(None).cast("int")
    for name, p in PROFILES.items():
        out = F.when(F.col("model") == name, F.lit(p.horizon)).otherwise(out)
    return out


def publish_slice(vintages: DataFrame, as_of) -> DataFrame:
    """Rows to publish at ``as_of``: the newest run on or before it, from as_of on, first h days."""
    as_of = as_date(as_of)
    runs = latest_run(vintages, as_of)
    w = Window.partitionBy(*SERIES_MODEL).orderBy("ds")
    return (rows_of_runs(vintages, runs).where(F.col("ds") >= as_of)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.coalesce(horizon_of_model(), F.col("_rn")))
            .select(*RUN_KEY, "ds", "yhat", "yhat_lower", "yhat_upper"))


def forecast_totals(vintages: DataFrame, actuals: DataFrame, areas: DataFrame) -> DataFrame:
    """Forecast and actual load of each area, and of all areas, for each day of every run.

    A series without a forecast in a run counts with that of its newest earlier run that has
    one for the day. A forecast therefore holds from its own run until the next one for the
    same day, and meets the runs in between by an equality join on the day.
    """
    per_day = Window.partitionBy(*SERIES_MODEL, "ds").orderBy("run_date")
    given = (vintages.where(F.col("yhat").isNotNull()).groupBy(*RUN_KEY, "ds")
             .agg(F.max("yhat").alias("yhat"))
             .withColumn("_next", F.lead("run_date").over(per_day))
             .withColumnRenamed("run_date", "_given"))
    runs = vintages.select("model", "run_date").distinct().select(
        "model", "run_date", F.explode(F.sequence(
            "run_date", F.date_add("run_date", horizon_of_model() - 1))).alias("ds"))
    held = (F.col("_given") <= F.col("run_date")) & (
        F.col("_next").isNull() | (F.col("run_date") < F.col("_next")))
    counted = (given.join(runs, ["model", "ds"]).where(held)
               .join(actuals.select("series_id", "ds", "y"), ["series_id", "ds"], "left")
               .join(areas, "series_id", "left"))
    known = F.col("y").isNotNull()
    return (counted.withColumn("area", F.explode(F.array("area", F.lit(ALL_AREAS))))
            .where(F.col("area").isNotNull()).groupBy("model", "run_date", "area", "ds")
            .agg(F.count(F.lit(1)).alias("n_series"),
                 F.count_if(F.col("_given") < F.col("run_date")).alias("n_carried"),
                 F.sum("yhat").alias("yhat"), F.count("y").alias("n_actual"),
                 F.sum("y").alias("y_actual"), F.sum(F.when(known, F.col("yhat"))).alias("yhat_actual")))


def anchor_forecast(vintages: DataFrame, actuals: DataFrame, gain: float = 1.0) -> DataFrame:
    """Shift each run's first day by ``gain`` times the previous run's error on the day before.

    The previous run is the newest earlier run of the same series and model whose file
    contains first_day - 1. Without such a run or without an actual, the forecast is kept.
    """
    runs = vintages.select(*RUN_KEY, "first_day").distinct().withColumn(
        "_prev_day", F.date_sub("first_day", 1))
    earlier = vintages.select("series_id", "model", F.col("run_date").alias("_r2"),
                              F.col("ds").alias("_prev_day"), F.col("yhat").alias("_yhat_prev"))
    prev = (runs.join(earlier, ["series_id", "model", "_prev_day"])
            .where(F.col("_r2") < F.col("run_date"))
            .groupBy(*RUN_KEY, "_prev_day")
            .agg(F.max_by("_yhat_prev", "_r2").alias("_yhat_prev")))
    act = actuals.select("series_id", F.col("ds").alias("_prev_day"), F.col("y").alias("_y_prev"))
    err = (prev.join(act, ["series_id", "_prev_day"])
           .select(*RUN_KEY, (F.col("_y_prev") - F.col("_yhat_prev")).alias("_err"))
           .where(F.col("_err").isNotNull()))
    out = vintages.join(err, RUN_KEY, "left")
    on_first = (F.col("ds") == F.col("first_day")) & F.col("_err").isNotNull()
    return out.select(*RUN_KEY, "ds", "yhat",
                      F.when(on_first, F.col("yhat") + gain * F.col("_err"))
                      .otherwise(F.col("yhat")).alias("yhat_anchored"),
                      F.coalesce(on_first, F.lit(False)).alias("anchored"))


def distinct_outlook(outlook_log: DataFrame) -> DataFrame:
    return outlook_log.select("run_date", "area", "ds", *TEMPS, "source").distinct()


def cutoff_table(spark: SparkSession, cutoffs: Iterable) -> DataFrame:
    return spark.createDataFrame([(as_date(c),) for c in cutoffs], "cutoff DATE")


def mondays(first, last) -> list[dt.date]:
    """Every Monday in [first, last]."""
    d = as_date(first)
    d += dt.timedelta(days=(7 - d.weekday()) % 7)
    out = []
    while d <= as_date(last):
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def vintage_as_of(outlook_log: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per cutoff and area, the newest outlook run on or before the cutoff, from the cutoff on.

    Runs are matched to cutoffs on the small (area, run_date) table; only the chosen
    runs are joined back to the log on equality.
    """
    log = distinct_outlook(outlook_log)
    runs = log.select("area", "run_date").distinct()
    chosen = (runs.join(F.broadcast(cutoffs), F.col("run_date") <= F.col("cutoff"))
              .groupBy("cutoff", "area").agg(F.max("run_date").alias("run_date")))
    return (chosen.join(log, ["area", "run_date"]).where(F.col("ds") >= F.col("cutoff"))
            .select("cutoff", "area", "run_date", "ds", *TEMPS, "source"))


def overlay_vintage(observed: DataFrame, vintage: DataFrame, cutoff) -> DataFrame:
    """Observed weather before ``cutoff``; from it on, the vintage value where non-null.

    ``vintage`` holds (area, ds, temps) of the vintage as of the cutoff. ``source`` is
    'vintage' where any value came from it, else 'observed'.
    """
    cutoff = as_date(cutoff)
    v = vintage.select("area", "ds", *[F.col(c).alias(f"_v_{c}") for c in TEMPS])
    j = observed.select("area", "ds", *TEMPS).join(v, ["area", "ds"], "left")
    after = F.col("ds") >= cutoff
    used = F.lit(False)
    for c in TEMPS:
        used = used | (after & F.col(f"_v_{c}").isNotNull())
    return j.select("area", "ds", *[
        F.when(after, F.coalesce(F.col(f"_v_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)
        for c in TEMPS], F.when(used, F.lit("vintage")).otherwise(F.lit("observed")).alias("source"))


def conformal_interval(vintages: DataFrame, actuals: DataFrame, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """An interval around every forecast, as wide as earlier errors at the same lead time ask for.

    The errors of a series and profile that were known before the run are ranked; with n of them,
    the one at place ``share`` * (n + 1), rounded up, is the width. Too few errors give none. A
    series has one error per run and lead time, so each list is as short as its history of runs.
    """
    per_lead = [*SERIES_MODEL, "lead"]
    error = F.struct(F.abs(F.col("y") - F.col("yhat")).alias("error"), "run_date", "ds")
    errors = (vintages.join(actuals.select("series_id", "ds", "y"), ["series_id", "ds"])
              .where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
              .groupBy(*per_lead).agg(F.sort_array(F.collect_list(error)).alias("errors")))
    known = F.filter(F.coalesce("errors", F.array()), lambda e: (e["run_date"] < F.col("run_date"))
                     & (e["ds"] < F.col("run_date")))
    part, whole = share
    place = F.call_function("div", (F.size("known") + 1) * part + whole - 1, F.lit(whole)).cast("int")
    width = F.get("known", place - 1)["error"]
    return (vintages.join(errors, per_lead, "left").withColumn("known", known).withColumn("width", width)
            .select(*RUN_KEY, "ds", "lead", "yhat", F.size("known").cast("long").alias("n_errors"),
                    (F.col("yhat") - F.col("width")).alias("yhat_lower"),
                    (F.col("yhat") + F.col("width")).alias("yhat_upper")))
