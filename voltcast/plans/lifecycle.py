"""Model lifecycle jobs over the score log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators import lifecycle as ops
from voltcast.plans.common import all_series, tables
from voltcast.session import cut_lineage, new_run_path
from voltcast.sources.store import path_exists, write_snapshot


def recent_scores(spark: SparkSession, data_dir: str, n: int = ops.HISTORY_SIZE) -> DataFrame:
    """The last ``n`` scores per series and profile that set the adaptive threshold."""
    return ops.recent_scores(tables(spark, data_dir).score_log, n)


def adaptive_threshold(spark: SparkSession, data_dir: str, k: float = ops.THRESHOLD_K,
                       min_n: int = ops.MIN_HISTORY, n: int = ops.HISTORY_SIZE) -> DataFrame:
    """Drift threshold per series and profile from its recent scores."""
    return ops.adaptive_threshold(ops.recent_scores(tables(spark, data_dir).score_log, n), k, min_n)


def gates(t, cap: float = ops.MAPE_CAP) -> DataFrame:
    th = ops.adaptive_threshold(ops.recent_scores(t.score_log))
    return ops.promotion_gate(ops.candidates(t.model_registry), th, cap)


def promotion_gate(spark: SparkSession, data_dir: str, cap: float = ops.MAPE_CAP) -> DataFrame:
    """Accept or reject each candidate version by the MAPE cap and the adaptive threshold."""
    return gates(tables(spark, data_dir), cap)


def joint_promotion_decision(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """Promote a series only when both profiles pass their gates."""
    t = tables(spark, data_dir)
    return ops.joint_decision(t.model_registry, gates(t), dry_run)


def promote_versions(spark: SparkSession, data_dir: str, as_of="2026-08-01",
                     registry_root: str | None = None) -> DataFrame:
    """Apply the decisions to the registry and write it as one new snapshot.

    Both profiles of a promoted series change in the same snapshot, so readers never
    see one profile promoted without the other.
    """
    t = tables(spark, data_dir)
    g = gates(t)
    decided = ops.promote_versions(t.model_registry, g, ops.joint_decision(t.model_registry, g),
                                   as_of)
    root = registry_root or new_run_path(spark, "registry")
    path = write_snapshot(decided, root)
    return spark.read.parquet(path).select("series_id", "model", "version", "stage", "changed",
                                           "promoted_on")


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered production version per series and profile, or a refit of both."""
    t = tables(spark, data_dir)
    return ops.production_models(all_series(t), t.model_registry)


def run_status_alerts(spark: SparkSession, data_dir: str, limit: float = ops.MAPE_CAP) -> DataFrame:
    """Alert status of each logged validation run."""
    return ops.run_status_alerts(tables(spark, data_dir).score_log, limit)


def model_leaderboard(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best registered versions per series and profile by holdout MAPE."""
    return ops.leaderboard(tables(spark, data_dir).model_registry, k)


def _entry(key, value):
    return F.struct(key.alias("key"), value.alias("value"))


def record_runs(spark: SparkSession, data_dir: str, as_of="2026-08-01",
                runs_path: str | None = None) -> DataFrame:
    """One record per series of a retrain decision: settings, scores and outcome.

    ``params`` holds the gate settings and profile versions, ``metrics`` the candidate
    scores and thresholds keyed by profile, ``tags`` the decision and data span. The
    records are appended to a run log (``runs_path``, by default a fresh folder); a run
    that is already in it isn't recorded again.
    """
    t = tables(spark, data_dir)
    g = gates(t)
    dec = ops.joint_decision(all_series(t), g)
    span = (t.daily_load.groupBy("series_id")
            .agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"), F.count(F.lit(1)).alias("_n")))
    per = g.groupBy("series_id").agg(
        F.map_from_entries(F.flatten(F.collect_list(F.array(
            _entry(F.concat(F.col("model"), F.lit(".score")), F.col("score")),
            _entry(F.concat(F.col("model"), F.lit(".threshold")), F.col("threshold")),
            _entry(F.concat(F.col("model"), F.lit(".n_ref")), F.col("n_ref").cast("double"))))))
        .alias("metrics"),
        F.map_from_entries(F.collect_list(_entry(
            F.concat(F.col("model"), F.lit(".version")), F.col("version").cast("string"))))
        .alias("_versions"),
        F.map_from_entries(F.collect_list(_entry(
            F.concat(F.col("model"), F.lit(".reason")), F.col("reason")))).alias("_reasons"))
    params = F.map_concat(F.create_map(
        F.lit("mape_cap"), F.lit(str(ops.MAPE_CAP)), F.lit("threshold_k"), F.lit(str(ops.THRESHOLD_K)),
        F.lit("min_history"), F.lit(str(ops.MIN_HISTORY))),
        F.coalesce("_versions", F.create_map().cast("map<string,string>")))
    tags = F.map_concat(F.create_map(
        F.lit("outcome"), F.col("outcome"), F.lit("kind"), F.lit("retrain"),
        F.lit("data_first_day"), F.coalesce(F.col("_first").cast("string"), F.lit("")),
        F.lit("data_last_day"), F.coalesce(F.col("_last").cast("string"), F.lit(""))),
        F.coalesce("_reasons", F.create_map().cast("map<string,string>")))
    rec = (dec.join(per, "series_id", "left").join(span, "series_id", "left")
           .select(F.concat_ws("-", F.lit("retrain"), F.lit(str(as_of)), "series_id").alias("run_id"),
                   "series_id", F.lit(str(as_of)).cast("date").alias("as_of"),
                   params.alias("params"),
                   F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"),
                   tags.alias("tags")))
    path = runs_path or new_run_path(spark, "runs")
    if path_exists(spark, path):
        known = spark.read.parquet(path).select("run_id")
        rec = cut_lineage(rec.join(known, "run_id", "left_anti"))
    rec.write.mode("append").parquet(path)
    return spark.read.parquet(path)
