"""Batch scoring jobs for saved recurrent and random forest models."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rainshed.functions.gates import hard_gate
from rainshed.functions.values import all_not_null
from rainshed.models.forest import ForestSettings
from rainshed.models.neural.forecaster import FEATURES, RecurrentForecaster
from rainshed.models.persistence import load_model
from rainshed.operators.features import (
    FeatureSpec,
    build_labelled_rows,
    get_latest_feature_rows,
    with_calendar_features,
)
from rainshed.operators.resample import wide_hours
from rainshed.operators.samples import mark_sliding_windows
from rainshed.operators.series import PER_NETWORK
from rainshed.operators.splits import TEST, filter_split, split_by_test_share
from rainshed.plans.inputs import (
    PER_SPLIT,
    Holdout,
    read_complete_rows,
    read_labelled_splits,
)
from rainshed.plans.training.forest import train_and_save_forest
from rainshed.plans.training.reporting import no_forecasts, publish_forecasts
from rainshed.session import run_concurrently
from rainshed.sources.checkpoints import read_checkpoint
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import LOOKBACK, RAINFALL, SPLIT_AT

# Scoring a window costs far more than shuffling it, so use short segments to keep tasks balanced.
_SCORING_SEGMENTS = PER_SPLIT.in_segments_of(512)


def recurrent_hurdle_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint: str | None = None,
    lookback: int = LOOKBACK,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Score every historical window with the saved recurrent regressor and classifier, and hard-gate the amounts.

    Writes `forecasts`, and `metrics` per split.
    """
    forecaster = RecurrentForecaster.load(
        read_checkpoint(spark, data_dir, checkpoint), lookback=lookback
    )
    labelled_splits = read_labelled_splits(spark, data_dir, FEATURES, Holdout(split_at))
    window_rows = mark_sliding_windows(
        labelled_splits, _SCORING_SEGMENTS, lookback, spread=True
    )
    scored = forecaster.score_two_parts(
        window_rows, _SCORING_SEGMENTS, [*PER_SPLIT.keys, "ts", "target"]
    )
    predictions = scored.withColumn(
        "prediction", hard_gate("amount", "probability > 0.5")
    )
    folder = JobFolder.open(spark, output_dir, "recurrent_hurdle_scores")
    return publish_forecasts(folder, predictions, "target", per=["split"])


def recurrent_single_head_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint: str | None = None,
    lookback: int = LOOKBACK,
    test_share: float = 0.2,
) -> DataFrame:
    """Score the latest `test_share` of each network's rows with the legacy single-head (ungated) recurrent model.

    Writes `forecasts` and `metrics`.
    """
    forecaster = RecurrentForecaster.load(
        read_checkpoint(spark, data_dir, checkpoint), ["single"], lookback=lookback
    )
    labelled = build_labelled_rows(
        read_complete_rows(spark, data_dir), PER_NETWORK, FEATURES
    )
    window_rows = mark_sliding_windows(
        filter_split(split_by_test_share(labelled, test_share), TEST),
        _SCORING_SEGMENTS,
        lookback,
        spread=True,
    )
    scored = forecaster.score(
        window_rows, _SCORING_SEGMENTS, ["network_id", "ts", "target"]
    )
    folder = JobFolder.open(spark, output_dir, "recurrent_single_head_scores")
    return publish_forecasts(
        folder, scored.withColumnRenamed("single", "prediction"), "target"
    )


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Forecast the next hour from each network's latest station readings, which have no target yet.

    Without `model_dir`, first trains a random forest with the given depth and leaf size on the hourly series and
    saves it as `model`. Rejects a model trained with a different target or features. Writes `forecasts`.
    """
    folder = JobFolder.open(spark, output_dir, "saved_forest_scoring")
    features = FeatureSpec()

    def load_or_train_model() -> PipelineModel | None:
        if model_dir:
            return load_model(model_dir, **features.purpose())
        settings = ForestSettings(max_depth=max_depth, min_leaf_rows=min_leaf_rows)
        labelled_splits = folder.stage(
            read_labelled_splits(spark, data_dir, features, Holdout()), "forest-rows"
        )
        return train_and_save_forest(
            folder, labelled_splits, features, Holdout(), settings
        )

    hourly_means = wide_hours(
        read_table(spark, data_dir, "station_readings"), PER_NETWORK
    )
    latest_rows = get_latest_feature_rows(
        hourly_means.filter(all_not_null(features.variables)), PER_NETWORK, features
    )
    model, feature_rows = run_concurrently(
        spark,
        load_or_train_model,
        lambda: with_calendar_features(folder.stage(latest_rows, "newest-rows")),
    )
    scored = (
        model.transform(feature_rows)
        if model
        else no_forecasts(feature_rows, "prediction")
    )
    return folder.store(
        "forecasts",
        scored.select("network_id", "ts", RAINFALL, "elapsed_time", "prediction"),
    )
