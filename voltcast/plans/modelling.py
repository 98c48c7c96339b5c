"""Model jobs: design pieces, fitting, prediction, intervals and forecasts per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date
from voltcast.model import design
from voltcast.model.fit import days_after, fit_models, future_frame, predict
from voltcast.operators.features import training_rows as select_training_rows
from voltcast.session import cut_lineage
from voltcast.plans.common import MODEL_AS_OF, TRAIN_START, feature_frame, tables, training
from voltcast.profiles import ALL_REGRESSORS

PROFILES = ("7j", "30j")


def changepoint_positions(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF) -> DataFrame:
    """Candidate trend changepoints on each series' training rows, per profile."""
    return design.changepoints(training(tables(spark, data_dir), as_of))


def fourier_terms(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF) -> DataFrame:
    """Yearly and weekly Fourier terms for every feature-frame row."""
    return design.fourier_terms(feature_frame(tables(spark, data_dir), as_of))


def regressor_scaling(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF) -> DataFrame:
    """Standardisation constants and prior of each regressor, from training rows only."""
    return design.regressor_scaling(training(tables(spark, data_dir), as_of)).drop("place")


def fitted_models(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF, start=TRAIN_START,
                  end=None, profiles=PROFILES, conditional_weekly: bool = False):
    """Feature frame, training rows and fitted models of every series and profile.

    The feature frame is built once and materialised: the training rows are a slice of
    it, and prediction reads its future rows.
    """
    t = tables(spark, data_dir)
    feats = cut_lineage(feature_frame(t, as_of, profiles))
    end = days_after(as_of, -1) if end is None else end
    train = select_training_rows(feats, start, end).drop("area")
    models = fit_models(spark, train, profiles, conditional_weekly=conditional_weekly)
    return t, train, models, feats


def fit_forecast_models(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                        profiles=PROFILES) -> DataFrame:
    """One fitted model row per series and profile (MAP estimate on its training rows)."""
    _, _, models, _ = fitted_models(spark, data_dir, as_of, profiles=profiles)
    return models


def future_frame_job(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                     profiles=PROFILES) -> DataFrame:
    """Training days plus the horizon after as_of, with forward-filled features."""
    t = tables(spark, data_dir)
    feats = cut_lineage(feature_frame(t, as_of, profiles))
    train = select_training_rows(feats, TRAIN_START, days_after(as_of, -1)).drop("area")
    spans = design.model_params(train, profiles).join(
        F.broadcast(design.profile_table(spark, profiles).select("profile", "horizon")), "profile")
    return future_frame(train, spans, feats, as_of)


def predictions(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF, profiles=PROFILES,
                conditional_weekly: bool = False, after: DataFrame | None = None) -> DataFrame:
    """Predictions on every future-frame row; with ``after`` (series_id, _last_known),
    only on each series' days after its last known load, filtered before predicting."""
    _, train, models, feats = fitted_models(spark, data_dir, as_of, profiles=profiles,
                                            conditional_weekly=conditional_weekly)
    frame = future_frame(train, models, feats, as_of)
    if after is not None:
        frame = (frame.join(after, "series_id").where(F.col("ds") > F.col("_last_known"))
                 .drop("_last_known"))
    return predict(spark, models, frame, profiles, conditional_weekly=conditional_weekly)


def predict_forecasts(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                      profiles=PROFILES) -> DataFrame:
    """yhat on the future-frame dates of every series and profile, history included."""
    return predictions(spark, data_dir, as_of, profiles).select(
        "series_id", "profile", "ds", "is_history", "yhat")


def prediction_interval(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                        profiles=PROFILES) -> DataFrame:
    """80% lower and upper bounds around every prediction."""
    return predictions(spark, data_dir, as_of, profiles).select(
        "series_id", "profile", "ds", "is_history", "yhat", "yhat_lower", "yhat_upper")


def forecast_series(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                    profiles=PROFILES) -> DataFrame:
    """Fit, predict and keep the days after each series' last known load."""
    t = tables(spark, data_dir)
    last = (t.daily_load.where(F.col("y").isNotNull())
            .where(F.col("ds") < F.lit(as_date(as_of)))
            .groupBy("series_id").agg(F.max("ds").alias("_last_known")))
    return predictions(spark, data_dir, as_of, profiles, after=last).select(
        "series_id", "profile", "ds", "yhat", "yhat_lower", "yhat_upper")


def conditional_seasonality(spark: SparkSession, data_dir: str, as_of=MODEL_AS_OF,
                            profiles=PROFILES) -> DataFrame:
    """Forecasts of the variant with separate winter and summer weekly cycles."""
    t = tables(spark, data_dir)
    last = (t.daily_load.where(F.col("y").isNotNull() & (F.col("ds") < F.lit(as_date(as_of))))
            .groupBy("series_id")
            .agg(F.max("ds").alias("_last_known")))
    return predictions(spark, data_dir, as_of, profiles, conditional_weekly=True,
                       after=last).select(
        "series_id", "profile", "ds", "yhat", "yhat_lower", "yhat_upper")


__all__ = ["ALL_REGRESSORS"]
