"""Build sliding-window samples from time series for sequence models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.clock import filter_on_the_hour, whole_hours_between
from rainshed.functions.values import with_sql_columns
from rainshed.operators.features import FeatureSpec, array_sql, with_calendar_features
from rainshed.operators.segments import (
    IS_OWNED_COL,
    SEGMENT_COL,
    rows_window_sql,
    segment_with_row_overlap,
    drop_overlap_rows,
)
from rainshed.operators.series import (
    Series,
    SeriesWindowFunction,
    series_min,
    row_index_functions,
    apply_block_windows,
    apply_series_windows,
    row_index,
)
from rainshed.operators.skew import (
    top_n_per_key,
    get_shuffle_partitions,
    repartition_large_input,
    repartition_evenly,
)

ENDS_WINDOW_COL = "ends_window"


def mark_sliding_windows(
    indexed_df: DataFrame, series: Series, lookback: int, spread: bool = False
) -> DataFrame:
    """Mark every sliding window of `lookback` consecutive rows, without duplicating rows per window.

    A row flagged `ends_window` is the last row of a window that begins at `start_ts`. The window's
    other rows immediately precede it in the same segment. With `spread`, segments are repartitioned
    evenly, which saves expensive downstream processing an extra shuffle.
    """
    if lookback < 1:
        raise ValueError(f"the lookback must be at least 1, not {lookback}")
    segments_df = segment_with_row_overlap(indexed_df, series, before=lookback - 1)
    partitioned_df = (
        repartition_evenly(segments_df, *series.keys, SEGMENT_COL)
        if spread
        else segments_df
    )
    with_start_df = with_sql_columns(
        partitioned_df, start_ts=f"lag(ts, {lookback - 1}) {rows_window_sql(series)}"
    )
    return with_sql_columns(
        with_start_df, **{ENDS_WINDOW_COL: f"{IS_OWNED_COL} AND start_ts IS NOT NULL"}
    )


def build_sequence_arrays(
    labelled_df: DataFrame, series: Series, features: FeatureSpec, lookback: int
) -> DataFrame:
    """Return one row per window, with the inputs `x` and `elapsed_times` as arrays in chronological order."""
    over_clause = rows_window_sql(series, 1 - lookback)
    windows_df = with_sql_columns(
        with_calendar_features(mark_sliding_windows(labelled_df, series, lookback)),
        x=f"collect_list({array_sql(features.step_inputs, 'float')}) {over_clause}",
        elapsed_times=f"collect_list(float(elapsed_time)) {over_clause}",
    )
    output_cols = "ts", "start_ts", "x", "elapsed_times", "target", "occurrence"
    return windows_df.filter(ENDS_WINDOW_COL).select(*series.keys, *output_cols)


def with_hour_index(
    df: DataFrame, series: Series, **extra_functions: SeriesWindowFunction
) -> DataFrame:
    """Filter to on-the-hour rows and add row indexes and `time_idx`, the hours since the start of the series."""
    indexed_df = apply_series_windows(
        filter_on_the_hour(df),
        series,
        **row_index_functions(),
        _origin=series_min("ts"),
        **extra_functions,
    )
    return indexed_df.withColumn("time_idx", whole_hours_between("_origin", "ts")).drop(
        "_origin"
    )


def build_encoder_decoder_arrays(
    indexed_df: DataFrame,
    series: Series,
    features: FeatureSpec,
    encoder_length: int,
    decoder_length: int = 1,
    weight: float = 1,
) -> DataFrame:
    """Build one sample per `with_hour_index` row whose series spans the full encoder and decoder ranges.

    The encoder covers the `encoder_length` hours before the row, and the decoder starts at the row's own hour.
    `past` and `coming` hold the target over the encoder and decoder ranges, and `known` holds the other variables
    over both. Missing hours are forward-filled and counted in `n_bridged`. A frame of N rows always spans at least
    N hours, so no time grid is needed. Callers that cache the samples can request smaller tasks with `weight`
    (see `repartition_large_input`).
    """
    if min(encoder_length, decoder_length) < 1:
        raise ValueError(
            f"the encoder and decoder lengths must be at least 1, not {encoder_length} and {decoder_length}"
        )
    lookahead = decoder_length - 1
    n_hours = encoder_length + decoder_length
    covariates_sql = array_sql(features.outside_variables)
    start_idx = f"time_idx - {encoder_length}"
    end_idx = f"time_idx + {lookahead}"
    interval_sql = (
        f"time_idx AS since, lead(time_idx) {rows_window_sql(series)} AS until"
    )
    segments_df = segment_with_row_overlap(
        indexed_df, series, before=encoder_length, after=lookahead
    )
    partitioned_df = repartition_large_input(
        segments_df, *series.keys, SEGMENT_COL, weight=weight
    )
    steps_df = with_sql_columns(
        partitioned_df,
        _step=f"struct({interval_sql}, {features.target} AS target, {covariates_sql} AS outside)",
    )
    windows_df = drop_overlap_rows(
        with_sql_columns(
            steps_df,
            _steps=f"collect_list(_step) {rows_window_sql(series, -encoder_length, lookahead)}",
        )
    )

    first_idx = "get(_steps, 0).since"
    last_idx = "try_element_at(_steps, -1).since"
    is_contiguous = f"{first_idx} = {start_idx} AND {last_idx} = {end_idx} AND size(_steps) = {n_hours}"
    repeat_count = (
        f"int(least(s.until, {end_idx} + 1) - greatest(s.since, {start_idx}))"
    )
    filled_df = with_sql_columns(
        windows_df.filter(f"{first_idx} <= {start_idx} AND {last_idx} >= {end_idx}"),
        _hours=f"if({is_contiguous}, _steps, flatten(transform(_steps, s -> array_repeat(s, {repeat_count}))))",
        n_bridged=f"if({is_contiguous}, 0, {n_hours} - size(filter(_steps, s -> s.since >= {start_idx} AND s.since <= {end_idx})))",
    )
    return filled_df.selectExpr(
        *indexed_df.columns,
        "n_bridged",
        f"slice(_hours.target, 1, {encoder_length}) AS past",
        f"slice(_hours.target, {encoder_length + 1}, {decoder_length}) AS coming",
        "_hours.outside AS known",
    )


def assign_batches(
    samples_df: DataFrame, series: Series, batch_size: int, seed: int
) -> DataFrame:
    """Assign each sample a `batch_no` and `slot_no` from a seeded, global pseudo-random order.

    Samples are ordered by a hash of their series keys and timestamp. The hash's leading bits split them
    into evenly sized blocks, a few per shuffle partition, which are numbered independently.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    block_id = F.shiftright(
        "_draw", 64 - (8 * get_shuffle_partitions(samples_df)).bit_length()
    )
    hashed_df = samples_df.withColumn("_draw", _sample_hash(series, seed))
    indexed_df = apply_block_windows(
        hashed_df, [], block_id, ["_draw", *series.keys, "ts"], {"_place": row_index()}
    )
    batched_df = with_sql_columns(
        indexed_df,
        batch_no=f"_place div {batch_size}",
        slot_no=f"int(_place % {batch_size})",
    )
    return batched_df.drop("_draw", "_place")


def sample_per_series(df: DataFrame, series: Series, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` rows per series, independent of row order and partitioning."""
    return top_n_per_key(df, series.keys, size, _sample_hash(series, seed), "ts").drop(
        "row_no"
    )


def _sample_hash(series: Series, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *series.keys, "ts")
