"""Jobs that build sliding-window samples for sequence models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR
from rainshed.functions.values import with_sql_columns
from rainshed.operators.features import FeatureSpec, build_labelled_rows
from rainshed.operators.samples import (
    ENDS_WINDOW_COL,
    assign_batches,
    build_encoder_decoder_arrays,
    build_sequence_arrays,
    mark_sliding_windows,
    with_hour_index,
)
from rainshed.operators.series import PER_NETWORK, SeriesWindowFunction
from rainshed.operators.splits import (
    TRAIN,
    filter_split,
    split_at_time,
    train_scaling_functions,
)
from rainshed.plans.inputs import (
    PER_SPLIT,
    Holdout,
    read_complete_rows,
    read_labelled_splits,
)
from rainshed.weather import LOOKBACK, RAINFALL, SEED, SPLIT_AT, VARIABLES


def sequence_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
    lookback: int = LOOKBACK,
    horizon: int = 1,
    deltas: bool = True,
    split_at: datetime = SPLIT_AT,
    straddle: bool = False,
    max_gap_hours: float | None = None,
) -> DataFrame:
    """Build sliding-window samples from each network's feature rows for the recurrent models.

    A sample is `lookback` consecutive rows from one split, labelled with the target of its last row.
    With `straddle`, a test sample may start in the train split. Samples are dropped if the elapsed
    time of any row exceeds `max_gap_hours`.
    """
    features = FeatureSpec(variables, target, horizon, deltas)
    labelled_df = build_labelled_rows(
        read_complete_rows(spark, data_dir, variables), PER_NETWORK, features
    )
    if straddle:
        samples = split_at_time(
            build_sequence_arrays(labelled_df, PER_NETWORK, features, lookback),
            split_at,
        )
    else:
        samples = build_sequence_arrays(
            split_at_time(labelled_df, split_at), PER_SPLIT, features, lookback
        )
    if max_gap_hours is not None:
        samples = samples.filter(F.array_max("elapsed_times") <= max_gap_hours)
    return samples.select(*PER_SPLIT.keys, *samples.drop(*PER_SPLIT.keys).columns)


def shuffled_training_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    batch_size: int = 1024,
    seed: int = SEED,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Shuffle the training windows of all networks deterministically and assign them to batches."""
    train_df = filter_split(
        read_labelled_splits(spark, data_dir, FeatureSpec(), Holdout(split_at)), TRAIN
    )
    windows_df = mark_sliding_windows(train_df, PER_NETWORK, lookback).filter(
        ENDS_WINDOW_COL
    )
    return assign_batches(
        windows_df.select("network_id", "ts", "start_ts"), PER_NETWORK, batch_size, seed
    )


def encoder_decoder_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    target: str = RAINFALL,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Build samples of `lookback` encoder hours and one decoder hour, forward-filling missing hours.

    Samples never cross the train/test boundary, and values are not scaled.
    """
    splits_df = build_indexed_splits(read_complete_rows(spark, data_dir), split_at)
    return build_encoder_decoder_arrays(
        splits_df, PER_SPLIT, FeatureSpec(target=target), lookback
    ).select(
        "network_id",
        "ts",
        "split",
        "time_idx",
        "n_bridged",
        F.col("past").alias(f"encoder_{target}"),
        F.col("known").alias("known_features"),
        F.col(target).alias(f"decoder_{target}"),
    )


def scaled_encoder_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    prediction_length: int = 3,
    target: str = RAINFALL,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Build multi-step encoder-decoder samples, with the target normalised per network.

    `ts` and `time_idx` refer to the first decoder hour. `relative_time_idx` is the offset of each
    `known_features` hour from it, divided by the encoder length. Missing hours are forward-filled, but
    the last decoder hour is always observed. Networks with no training rows are left unscaled.
    """
    if lookback < 1 or prediction_length < 1:
        raise ValueError("the encoder and the decoder each need at least one hour")
    splits_df = build_indexed_splits(
        read_complete_rows(spark, data_dir),
        split_at,
        **train_scaling_functions(target, split_at),
    )
    splits_df = splits_df.fillna({"target_center": 0.0, "target_scale": 1.0})
    scaled_df = with_sql_columns(
        splits_df, **{target: f"try_divide({target} - target_center, target_scale)"}
    )
    # Build each sample at its last hour with an extended encoder, then move the extra hours to the decoder.
    extra_hours = prediction_length - 1
    return build_encoder_decoder_arrays(
        scaled_df, PER_SPLIT, FeatureSpec(target=target), lookback + extra_hours
    ).select(
        *PER_SPLIT.keys,
        (F.col("ts") - extra_hours * HOUR).alias("ts"),
        (F.col("time_idx") - extra_hours).alias("time_idx"),
        F.lit(lookback).alias("encoder_length"),
        F.lit([hour / lookback for hour in range(-lookback, prediction_length)]).alias(
            "relative_time_idx"
        ),
        "target_center",
        "target_scale",
        F.slice("past", 1, lookback).alias("encoder_target"),
        F.array_append(F.slice("past", lookback + 1, extra_hours), F.col(target)).alias(
            "decoder_target"
        ),
        F.col("known").alias("known_features"),
    )


def build_indexed_splits(
    complete_df: DataFrame, split_at: datetime, **window_functions: SeriesWindowFunction
) -> DataFrame:
    """Index complete, hour-aligned rows from each network's start, then split them into disjoint train and test sets."""
    indexed_df = with_hour_index(complete_df, PER_NETWORK, **window_functions)
    return split_at_time(indexed_df, split_at, shared_boundary=False)
