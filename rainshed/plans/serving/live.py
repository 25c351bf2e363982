"""Jobs that generate each network's next-hour forecast from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR
from rainshed.functions.gates import sigmoid, soft_gate
from rainshed.functions.values import is_finite
from rainshed.models.neural.forecaster import FEATURES, RecurrentForecaster
from rainshed.operators.series import PER_NETWORK
from rainshed.operators.serving import (
    build_history_records,
    get_latest_window_rows,
    build_serving_windows,
    with_deltas_and_validity,
)
from rainshed.operators.skew import top_n_per_key
from rainshed.plans.ingest.feed import compute_live_hourly_means
from rainshed.plans.inputs import observed_rainfall
from rainshed.session import run_concurrently
from rainshed.sources.checkpoints import read_checkpoint
from rainshed.sources.forecast_log import get_latest_outputs
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import LOOKBACK, RAINFALL

# Served forecasts are rounded to 0.001 mm.
_DECIMALS = 3


def live_serving_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settled_only: bool = True,
) -> DataFrame:
    """Check that each network has enough live data and build the forecaster's feature window.

    A network is 'insufficient' if its data spans less than the lookback window, 'too_few_valid' if too few
    of its hours are valid (see `with_deltas_and_validity`), and 'ready' otherwise.
    """
    pages = read_table(spark, data_dir, "api_pages")
    wide_df = compute_live_hourly_means(
        pages, JobFolder.open(spark, output_dir, "live_serving_window")
    )
    hourly_features = with_deltas_and_validity(
        wide_df, PER_NETWORK, FEATURES, settled_only
    )
    status = (
        F.when(F.col("n_hours") < LOOKBACK, "insufficient")
        .when(F.col("n_valid") < LOOKBACK, "too_few_valid")
        .otherwise("ready")
    )
    return (
        _distinct_networks(pages)
        .join(
            build_serving_windows(hourly_features, PER_NETWORK, FEATURES, LOOKBACK),
            "network_id",
            "left",
        )
        .fillna({"n_hours": 0, "n_valid": 0})
        .select(
            "network_id",
            status.alias("status"),
            "n_hours",
            "n_valid",
            "window_start",
            "window_end",
            "x",
        )
    )


def live_rain_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint: str | None = None,
    settled_only: bool = True,
) -> DataFrame:
    """Forecast each network's rainfall from the feed's pages using the latest saved recurrent models.

    A network that cannot be scored gets the status 'error' without failing the others.
    Writes `responses` (one JSON line per network with its forecast and rainfall history, or an error
    detail), the same rows as the `forecasts` table, and `failed_fetches`.
    """
    folder = JobFolder.open(spark, output_dir, "live_rain_forecast")
    pages = read_table(spark, data_dir, "api_pages")
    forecaster, wide_df = run_concurrently(
        spark,
        lambda: RecurrentForecaster.load(read_checkpoint(spark, data_dir, checkpoint)),
        lambda: compute_live_hourly_means(pages, folder),
    )
    window_rows = get_latest_window_rows(
        with_deltas_and_validity(wide_df, PER_NETWORK, FEATURES, settled_only),
        PER_NETWORK,
        LOOKBACK,
    )
    scored = forecaster.score_two_parts(window_rows, PER_NETWORK, ["network_id", "ts"])
    return write_responses(folder, pages, wide_df, scored).drop(
        "rainfall_history", "detail"
    )


def write_responses(
    folder: JobFolder,
    pages: DataFrame,
    wide_df: DataFrame,
    model_outputs: DataFrame,
    unscored_detail: str = f"fewer than {LOOKBACK} valid hours",
) -> DataFrame:
    """Write one response per network in the feed, using the `amount` and `probability` for the window ending at `ts`."""
    amount = F.round(soft_gate("amount", "probability"), _DECIMALS).alias("amount")
    scored = model_outputs.select("network_id", "ts", amount).join(
        build_history_records(wide_df, PER_NETWORK, RAINFALL), "network_id"
    )
    has_valid_forecast = is_finite("amount")
    error_detail = F.when(F.isnull("ts"), unscored_detail).when(
        ~has_valid_forecast, "the forecast is not finite"
    )
    responses = (
        _distinct_networks(pages)
        .join(scored, "network_id", "left")
        .select(
            "network_id",
            F.when(has_valid_forecast, "success").otherwise("error").alias("status"),
            F.when(has_valid_forecast, F.col("ts")).alias("window_end"),
            F.when(has_valid_forecast, F.col("amount")).alias("predicted_rainfall_mm"),
            F.when(has_valid_forecast, F.col("rainfall_history")).alias(
                "rainfall_history"
            ),
            error_detail.alias("detail"),
        )
    )
    stored_responses = folder.store("forecasts", responses)
    stored_responses.write.mode("overwrite").json(folder.path("responses"))
    return stored_responses


def live_rain_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each network's rainfall for yesterday and today in the record format of a forecast response."""
    folder = JobFolder.open(spark, output_dir, "live_rain_history")
    hourly_means = compute_live_hourly_means(
        read_table(spark, data_dir, "api_pages"), folder, endpoint="rainfall"
    )
    records = build_history_records(hourly_means, PER_NETWORK, RAINFALL)
    return records.select(
        "network_id", F.size("rainfall_history").alias("n_records"), "rainfall_history"
    )


def forecast_chart_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_observations: int = 4,
    model_name: str = "hurdle",
) -> DataFrame:
    """Return each network's latest observations and next-hour forecast as rows for a dashboard chart."""
    latest_observations = top_n_per_key(
        observed_rainfall(spark, data_dir),
        PER_NETWORK.keys,
        n_observations,
        F.desc("ts"),
    )
    model_outputs = get_latest_outputs(
        read_table(spark, data_dir, "model_outputs").filter(
            F.col("model_name") == model_name
        )
    )
    forecasts = model_outputs.withColumn("probability", sigmoid("logit")).select(
        "network_id",
        (F.col("ts") - HOUR).alias("ts"),
        F.round(soft_gate("amount", "probability"), _DECIMALS).alias("next_hour"),
    )
    ts = F.col("ts")
    forecast = F.when(F.col("row_no") == 1, F.col("next_hour"))
    chart_points = F.stack(
        F.lit(2), ts, "actual", F.lit("Actual"), ts + HOUR, forecast, F.lit("Predicted")
    )
    return (
        latest_observations.join(forecasts, ["network_id", "ts"], "left")
        .select("network_id", chart_points.alias("ts", RAINFALL, "row_source"))
        .filter(F.isnotnull(RAINFALL))
    )


def _distinct_networks(pages: DataFrame) -> DataFrame:
    return pages.select("network_id").distinct()
