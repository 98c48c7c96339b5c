"""The two scheduled jobs: the forecast cycle and the retrain cycle.

Forecast: bring the daily store up to yesterday, score the previous run, build and log the run's
weather outlook, check the weather, build features, forecast with the stored production models
(fitting only series that lack one), publish the forecast, and only then retrain.

Retrain: backtest both profiles on the weeks before ``as_of`` with the weather known at the time,
gate each against the absolute cap and the series' adaptive threshold, and promote only
series whose profiles all pass. A promoted series is refitted on all its data with observed
weather; the holdout model itself is never deployed.

Each cycle starts from the store, forecasts, scores, outlooks and models that the one before it
left in the same folder, and commits its own all at once. One that stops half-way leaves
nothing behind and can be run again, as can one that is done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import ape, as_date
from voltcast.model.compact import fit_stored, holdout_days
from voltcast.operators import lifecycle as lc
from voltcast.operators import metrics as mops
from voltcast.operators import vintages as vops
from voltcast.operators import weather as wops
from voltcast.operators.features import append_future_rows, attach_covariates, build_feature_frame
from voltcast.operators.features import training_rows as select_training_rows
from voltcast.plans.backtesting import HOLDOUT_AS_OF, HOLDOUT_WEEKS
from voltcast.plans.common import TRAIN_START, blended_weather, series_area, tables
from voltcast.plans.ingest import arrived_days, last_days, merge_months, merged_daily_store, new_days
from voltcast.plans.monitoring import PUBLISHED
from voltcast.plans.production import forecast_stored, next_versions, stored_models
from voltcast.plans.weather import OUTLOOK_COLUMNS
from voltcast.session import cut_lineage, new_run_path
from voltcast.sources import payloads as pl
from voltcast.sources.versions import START, VersionedTables

PROFILES = ("7j", "30j")
FORECAST_AS_OF = "2026-07-30"
_MODEL = ["series_id", "model"]


@dataclass
class CycleInputs:
    """Tables that no cycle changes, with what cycles derive from them alike, once and when first needed."""

    tables: object

    @cached_property
    def areas(self) -> DataFrame:
        return cut_lineage(series_area(self.tables))

    @cached_property
    def weather(self) -> DataFrame:
        return cut_lineage(blended_weather(self.tables))

    @cached_property
    def climatology(self) -> DataFrame:
        return cut_lineage(wops.area_climatology(self.tables.station_weather, self.tables.weather_stations))


def open_state(spark: SparkSession, t, root: str, as_of) -> VersionedTables:
    """The tables as cycles before ``as_of`` left them; the first starts from the given tables.

    Forecasts and log rows dated ``as_of`` or later are not taken over.
    """
    day = F.lit(as_date(as_of))
    state = VersionedTables(spark, root, before=str(as_of))
    if state.name is None:
        stored = t.daily_load.select("series_id", "ds", "y", "total_gwh", F.date_format("ds", "yyyy-MM").alias("month"))
        state.write_by("store", stored.repartition("month"), "month")
        state.write("forecasts", vops.read_forecast_vintages(t.forecast_vintages).where(F.col("run_date") < day)
                    .select(*PUBLISHED))
        state.write("scores", t.score_log.where((F.col("validation_date") < day) & (F.col("run_date") < day)))
        state.write("outlook", t.weather_outlook_log.where(F.col("run_date") < day).select(*OUTLOOK_COLUMNS))
        state.write("registry", t.model_registry)
        state.write("models", t.model_artifacts)
        state.commit(START)
    return state


def retrain_gates(registry: DataFrame, score_log: DataFrame, scores: DataFrame, k: float = lc.THRESHOLD_K,
                  cap: float = lc.MAPE_CAP, min_n: int = lc.MIN_HISTORY) -> DataFrame:
    """Gate rows of the new candidates: their holdout MAPE against cap and threshold."""
    cands = next_versions(registry, scores).select(*_MODEL, "version", F.col("mape").alias("score"))
    return lc.promotion_gate(cands, lc.adaptive_threshold(lc.recent_scores(score_log), k, min_n), cap, min_n)


def _retrain(spark: SparkSession, inputs: CycleInputs, state: VersionedTables, history: DataFrame, train: DataFrame,
             as_of: dt.date, weeks: int, dry_run: bool) -> DataFrame:
    """Backtest, gate, refit and promote; the new models and registry go into ``state``.

    ``history`` holds the daily load with its area, ``train`` the training rows of all series on
    observed weather. Returns one row per series and profile.
    """
    registry = state.read("registry")
    cutoff = as_of - dt.timedelta(weeks=weeks)
    known = vops.vintage_as_of(state.read("outlook"), vops.cutoff_table(spark, [cutoff]))
    frame = attach_covariates(history, vops.overlay_vintage(inputs.weather, known, cutoff))
    features = build_feature_frame(frame, inputs.tables.school_periods, PROFILES)
    days = cut_lineage(holdout_days(spark, features, cutoff, TRAIN_START))
    weekly = mops.weekly_accuracy(days.where("y IS NOT NULL AND yhat IS NOT NULL"), cutoff, as_of, 5)
    scores = cut_lineage(mops.holdout_summary(weekly, days.select(*_MODEL)))
    gates = cut_lineage(retrain_gates(registry, state.read("scores"), scores))
    decisions = lc.joint_decision(scores.select("series_id"), gates, dry_run)

    passed = decisions.where("outcome = 'promoted'").select("series_id")
    models = next_versions(registry, fit_stored(spark, train.join(passed, "series_id", "left_semi"),
                                                (int(TRAIN_START[:4]), as_of.year + 1)))
    columns = state.read("models").columns
    state.write("models", models.select(*columns), str(as_of))
    models = state.read("models", [str(as_of)]).select(*_MODEL, "version")
    # Only a series whose profiles were all fitted changes its production version.
    fitted = models.groupBy("series_id").count().where(F.col("count") == len(PROFILES)).select("series_id")
    decisions = cut_lineage(
        decisions.join(fitted.withColumn("_fitted", F.lit(True)), "series_id", "left")
        .withColumn("outcome", F.when((F.col("outcome") == "promoted") & F.col("_fitted").isNull(), "refit_failed")
                    .otherwise(F.col("outcome"))).drop("_fitted"))
    tags = {"origin": "retrain", "holdout_weeks": str(weeks)}
    registered = (gates.join(models, [*_MODEL, "version"], "left_semi").join(fitted, "series_id", "left_semi")
                  .select(*_MODEL, "version", F.lit("None").alias("stage"),
                          F.lit(as_of).cast("timestamp").alias("registered_at"), F.col("score").alias("holdout_mape"),
                          F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in tags.items()])
                          .alias("tags")))
    changed = cut_lineage(lc.promote_versions(registry.unionByName(registered), gates, decisions, as_of))
    state.write("registry", changed.select(*registry.columns))
    now = changed.where("changed AND stage = 'Production'").select(*_MODEL, F.col("stage").alias("_stage"))
    return (scores.join(gates, _MODEL, "left").join(decisions, "series_id", "left").join(now, _MODEL, "left")
            .select(*_MODEL, "mape", "mae", "n_weeks", "threshold", "n_ref", "passed", "reason", "outcome",
                    F.when(F.col("_stage").isNotNull(), F.col("version")).alias("version"),
                    F.coalesce("_stage", F.lit("unchanged")).alias("stage")))


def retrain_cycle(spark: SparkSession, data_dir: str, as_of=HOLDOUT_AS_OF, dry_run: bool = False,
                  weeks: int = HOLDOUT_WEEKS, root: str | None = None) -> DataFrame:
    """Holdout-backtest, gate jointly, and on a pass refit on all data and promote.

    The registry and the refitted models, both profiles of a series together, are committed
    below ``root``. Returns one row per series and profile: holdout score, gate, joint outcome,
    and the version and stage it ends with.
    """
    t, as_of = tables(spark, data_dir), as_date(as_of)
    inputs = CycleInputs(t)
    state = open_state(spark, t, root or new_run_path(spark, "retrain"), as_of)
    history = cut_lineage(merged_daily_store(t).where(F.col("ds") < F.lit(as_of)))
    features = build_feature_frame(attach_covariates(history, inputs.weather), t.school_periods, PROFILES)
    train = select_training_rows(features, TRAIN_START, as_of)
    state.write("retrained", _retrain(spark, inputs, state, history, train, as_of, weeks, dry_run), str(as_of))
    state.commit(str(as_of))
    return state.read("retrained", [str(as_of)])


def _outlook(inputs: CycleInputs, as_of: dt.date) -> DataFrame:
    payloads = inputs.tables.weather_payloads.where(F.col("run_date") == F.lit(as_of))
    return wops.extend_outlook(pl.parse_weather_payloads(payloads), inputs.tables.weather_stations, inputs.climatology,
                               as_of, failed=pl.weather_payload_failures(payloads)).select(*OUTLOOK_COLUMNS)


def run_cycle(spark: SparkSession, inputs: CycleInputs, state: VersionedTables, arrived: DataFrame, as_of: dt.date,
              retrain: bool = True) -> None:
    """One scheduled run on ``state``. Its record, one row per series and profile, is in ``runs``.

    ``arrived`` holds the days that the store may lack (see ``arrived_days``).
    """
    t, run = inputs.tables, str(as_of)
    today = F.lit(as_of)
    # The daily store up to yesterday.
    days = cut_lineage(new_days(arrived, last_days(state.read("store")), as_of))
    merge_months(state, "store", days.drop("status"))
    store = cut_lineage(state.read("store").join(inputs.areas, "series_id", "left"))

    # The previous run of each series and profile against the refreshed load.
    forecasts = state.read("forecasts")
    previous = cut_lineage(vops.rows_of_runs(forecasts, vops.latest_run(forecasts, as_of, strict=True))
                           .join(store.select("series_id", "ds", "y"), ["series_id", "ds"], "left"))
    scored = previous.groupBy(*_MODEL, F.col("run_date").alias("scored_run")).agg(
        F.count("y").alias("n_scored"), F.avg(ape("y", "yhat")).alias("mape"))
    logged = state.read("scores")
    new_scores = lc.validate_runs(previous.where("y IS NOT NULL AND yhat IS NOT NULL"), as_of)
    state.write("scores", lc.new_log_rows(logged, new_scores).select(*logged.columns), run)

    # The weather: the run's outlook is logged, the observed weather checked before it is used.
    state.write("outlook", _outlook(inputs, as_of), run)
    outlook = state.read("outlook", [run])
    covariates = cut_lineage(attach_covariates(store.where(F.col("ds") < today), inputs.weather))
    issues = (wops.quality_report(covariates, wops.TEMPS, keys=("series_id",))
              .groupBy("series_id").agg(F.count_if(~F.col("ok")).alias("n_weather_issues")))

    # Stored production models serve; a series without a full set is fitted now.
    features = cut_lineage(build_feature_frame(append_future_rows(covariates, outlook, as_of), t.school_periods, PROFILES))
    train = select_training_rows(features, TRAIN_START, as_of - dt.timedelta(days=1))
    ahead = features.where(F.col("ds") >= today).select("series_id").distinct()
    stored = stored_models(state.read("registry"), state.read("models"))
    lacking = train.join(ahead, "series_id", "left_semi").join(stored, "series_id", "left_anti")
    fitted = fit_stored(spark, lacking, (int(TRAIN_START[:4]), as_of.year + 1)).withColumnRenamed("model", "profile")
    models = cut_lineage(stored.withColumn("origin", F.lit("registry")).unionByName(
        fitted.withColumns({"version": F.lit(None).cast("long"), "origin": F.lit("refit")})))
    forecast = forecast_stored(features.join(ahead, "series_id", "left_semi"), models.drop("origin"), as_of)
    state.write("forecasts", forecast.withColumnRenamed("profile", "model").withColumn("run_date", today)
                .select(*PUBLISHED), run)

    published = state.read("forecasts", [run]).groupBy(*_MODEL).agg(
        F.count(F.lit(1)).alias("n_published"), F.min("ds").alias("first_day"), F.max("ds").alias("last_day"))
    series = store.select("series_id").distinct().select(
        "series_id", F.explode(F.array(*map(F.lit, PROFILES))).alias("model"))
    origins = models.select("series_id", F.col("profile").alias("model"), "origin")
    record = reduce(lambda rows, own: rows.join(own, _MODEL, "left"), (published, scored, origins), series)
    record = record.join(issues, "series_id", "left").join(
        ahead.withColumn("_ahead", F.lit(True)), "series_id", "left").select(
        today.alias("run_date"), *_MODEL, F.coalesce("n_published", F.lit(0)).cast("long").alias("n_published"),
        "first_day", "last_day", "scored_run", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mape",
        (F.col("mape") > lc.MAPE_CAP).alias("alert"), F.when(F.col("n_published") > 0, F.col("origin")).alias("origin"),
        F.when(F.col("n_published") > 0, F.lit(None)).when(F.col("_ahead"), "no model").otherwise("no outlook")
        .alias("missing"), "n_weather_issues")
    # Retraining comes last: this run's forecast has used the models that it started with.
    if retrain:
        history = store.where(F.col("ds") < today)
        outcome = _retrain(spark, inputs, state, history, train, as_of, HOLDOUT_WEEKS, False)
        record = record.join(outcome.select(*_MODEL, F.col("mape").alias("holdout_mape"),
                                            F.col("outcome").alias("retrain_outcome")), _MODEL, "left")
    else:
        record = record.withColumns({"holdout_mape": F.lit(None).cast("double"),
                                     "retrain_outcome": F.lit(None).cast("string")})
    state.write("runs", record, run)
    state.commit(run)


def forecast_cycle(spark: SparkSession, data_dir: str, as_of=FORECAST_AS_OF, root: str | None = None,
                   retrain: bool = True) -> DataFrame:
    """One scheduled run: refresh, validate, weather, features, forecast, publish, retrain.

    Returns its record: per series and profile the previous run's score, the published span,
    where the model came from or why there is no forecast, and the retrain outcome.
    """
    t, as_of = tables(spark, data_dir), as_date(as_of)
    state = open_state(spark, t, root or new_run_path(spark, "cycles"), as_of)
    arrived = arrived_days(t, last_days(state.read("store")), as_of)
    run_cycle(spark, CycleInputs(t), state, arrived, as_of, retrain)
    return state.read("runs", [str(as_of)])


def replay_cycles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every forecast cycle for which weather forecasts have landed, each on the state of the one before.

    ``scored_run`` is the run that the cycle validated, with the number of its days that have a
    load by then. ``origin`` tells stored models ('registry') from those fitted on the spot.
    """
    t = tables(spark, data_dir)
    runs = sorted(r.run_date for r in t.weather_payloads.select("run_date").distinct().collect())
    root, inputs = root or new_run_path(spark, "cycles"), CycleInputs(t)
    state = arrived = None
    for as_of in runs:
        state = open_state(spark, t, root, as_of)
        if arrived is None:
            arrived = arrived_days(t, last_days(state.read("store")), runs[-1])
        run_cycle(spark, inputs, state, arrived, as_of)
    columns = ["run_date", "series_id", "model", "n_published", "scored_run", "n_scored", "mape", "origin"]
    if state is None:
        return spark.createDataFrame([], "run_date DATE, series_id STRING, model STRING, n_published BIGINT, "
                                         "scored_run DATE, n_scored BIGINT, mape DOUBLE, origin STRING")
    return state.read("runs", [str(d) for d in runs]).select(*columns)
