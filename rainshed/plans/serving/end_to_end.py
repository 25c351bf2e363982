"""End-to-end pipeline from downloaded archive files to served forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR
from rainshed.functions.gates import rain_indicator, soft_gate
from rainshed.models.hurdle import apply_hurdle, summarise_windows
from rainshed.models.persistence import load_model
from rainshed.operators.features import FeatureSpec
from rainshed.operators.series import PER_NETWORK
from rainshed.operators.serving import get_latest_window_rows, with_deltas_and_validity
from rainshed.plans.ingest.archive import archive_to_hourly_files
from rainshed.plans.ingest.feed import compute_live_hourly_means
from rainshed.plans.serving.live import write_responses
from rainshed.plans.training.hurdle import train_hurdle_ensemble
from rainshed.plans.training.reporting import no_forecasts
from rainshed.session import run_concurrently
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import LOOKBACK, RAINFALL, SEED, SPLIT_AT

_RESULT_COLUMNS = ("network_id", "ts", "target", "amount", "probability", "prediction")


def archive_to_served_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    split_at: datetime = SPLIT_AT,
    seed: int = SEED,
) -> DataFrame:
    """Preprocess an archive, train and evaluate the hurdle model on it, and serve forecasts for the live feed.

    Feed pages are read from `feed_dir`, defaulting to `data_dir`. Rows with `origin` 'holdout' use hard gating and
    'live' rows use soft gating; without a training window there are none. Writes the directories `prepared` (see
    `archive_to_hourly_files`), `trained` (see `train_hurdle_ensemble`) and `served` (see `live_rain_forecast`).
    """
    folder = JobFolder.open(spark, output_dir, "archive_to_served_forecast")
    prepared_folder, trained_folder, served_folder = (
        JobFolder(spark, folder.path(name))
        for name in ("prepared", "trained", "served")
    )
    pages = read_table(spark, feed_dir or data_dir, "api_pages")

    def prepare_and_train() -> DataFrame:
        archive_to_hourly_files(spark, data_dir, prepared_folder.root)
        return train_hurdle_ensemble(
            spark,
            prepared_folder.root,
            trained_folder.root,
            split_at=split_at,
            seed=seed,
        )

    holdout_forecasts, wide_df = run_concurrently(
        spark,
        prepare_and_train,
        lambda: compute_live_hourly_means(pages, served_folder),
    )
    model_dir = (
        trained_folder.path("model")
        if trained_folder.read_settings()["n_train"]
        else None
    )
    live_forecasts = served_folder.store(
        "outputs", score_live_windows(wide_df, model_dir)
    )
    write_responses(
        served_folder,
        pages,
        wide_df,
        live_forecasts,
        *([] if model_dir else ["the archive gave nothing to train on"]),
    )
    return holdout_forecasts.select(
        F.lit("holdout").alias("origin"), *_RESULT_COLUMNS
    ).union(live_forecasts.select(F.lit("live"), *_RESULT_COLUMNS))


def score_live_windows(wide_df: DataFrame, model_dir: str | None) -> DataFrame:
    """Score each network's latest settled window with a saved hurdle model; `target` is the next hour's rainfall.

    Rejects a model trained with a different target, feature order or lookback. Returns no rows without `model_dir`.
    """
    features = FeatureSpec()
    window_rows = get_latest_window_rows(
        with_deltas_and_validity(wide_df, PER_NETWORK, features, settled_only=True),
        PER_NETWORK,
        LOOKBACK,
    )
    targets = wide_df.select(
        "network_id", (F.col("ts") - HOUR).alias("ts"), F.col(RAINFALL).alias("target")
    )
    labelled = window_rows.join(targets, ["network_id", "ts"]).withColumn(
        "occurrence", rain_indicator("target")
    )
    windows, input_cols = summarise_windows(labelled, PER_NETWORK, features, LOOKBACK)
    if model_dir:
        scored = apply_hurdle(
            load_model(
                model_dir, **features.purpose(LOOKBACK) | {"inputs": input_cols}
            ),
            windows,
        )
    else:
        scored = no_forecasts(windows, "amount", "probability")
    return scored.withColumn("prediction", soft_gate("amount", "probability")).select(
        *_RESULT_COLUMNS
    )
