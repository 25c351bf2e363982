"""Split series into overlapping segments for window frames that span many rows or hours.

Rows near a segment boundary are replicated into the adjacent segment. For the rows a segment owns,
a standard Spark window over that segment then gives the same result as a window over the whole series.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from rainshed.functions.clock import MICROSECOND, period_index
from rainshed.functions.values import with_sql_columns
from rainshed.operators.series import Series

SEGMENT_COL = "_segment"
IS_OWNED_COL = "_own"
_MICROS_COL = "_micros"
_ZERO_DURATION = timedelta(0)


def segment_with_row_overlap(
    indexed_df: DataFrame, series: Series, before: int = 0, after: int = 0
) -> DataFrame:
    """Split each series into segments of equal row count, with `before` and `after` rows of overlap.

    The input must have the columns produced by `row_index_functions()`.
    """
    lower_bound = f"greatest(position - {after}, 0)"
    upper_bound = f"least(position + {before}, length - 1)"
    return _replicate_to_segments(
        indexed_df, "position", lower_bound, upper_bound, series.segment_rows
    )


def segment_with_time_overlap(
    df: DataFrame,
    series: Series,
    before: timedelta = _ZERO_DURATION,
    after: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Split each series into segments of equal duration, overlapping by the `before` and `after` durations."""
    with_micros_df = df.withColumn(_MICROS_COL, period_index("ts", MICROSECOND))
    lower_bound = f"{_MICROS_COL} - {after // MICROSECOND}"
    upper_bound = f"{_MICROS_COL} + {before // MICROSECOND}"
    return _replicate_to_segments(
        with_micros_df,
        _MICROS_COL,
        lower_bound,
        upper_bound,
        max(series.block, before + after) // MICROSECOND,
    )


def rows_window_sql(series: Series, start: int | None = None, end: int = 0) -> str:
    """Build the OVER clause for `segment_with_row_overlap`, with a ROWS frame from `start` to `end` if `start` is set."""
    frame = (
        ""
        if start is None
        else f"ROWS BETWEEN {_frame_bound_sql(start)} AND {_frame_bound_sql(end)}"
    )
    return f"OVER ({_partition_by_sql(series)} ORDER BY ts {frame})"


def range_window_sql(series: Series, start: timedelta, end: timedelta) -> str:
    """Build the OVER clause for `segment_with_time_overlap`, from offset `start` to `end` (negative is earlier)."""
    frame = f"RANGE BETWEEN {_frame_bound_sql(start // MICROSECOND)} AND {_frame_bound_sql(end // MICROSECOND)}"
    return f"OVER ({_partition_by_sql(series)} ORDER BY {_MICROS_COL} {frame})"


def value_at_offset_sql(value: str, series: Series, offset: timedelta) -> str:
    """Build SQL for the value at exactly `offset` from the current row, or null if there is no such row.

    Use on the output of `segment_with_time_overlap`.
    """
    return (
        f"max({value}) {range_window_sql(series, offset, offset)}" if offset else value
    )


def drop_overlap_rows(segments_df: DataFrame) -> DataFrame:
    """Drop the replicated overlap rows so that each input row appears exactly once."""
    return segments_df.filter(IS_OWNED_COL).drop(SEGMENT_COL, IS_OWNED_COL, _MICROS_COL)


def _replicate_to_segments(
    df: DataFrame,
    position_col: str,
    lower_bound: str,
    upper_bound: str,
    segment_size: int,
) -> DataFrame:
    replicated_df = with_sql_columns(
        df,
        **{
            SEGMENT_COL: f"explode(sequence(({lower_bound}) div {segment_size}, ({upper_bound}) div {segment_size}))"
        },
    )
    return with_sql_columns(
        replicated_df,
        **{IS_OWNED_COL: f"{SEGMENT_COL} = {position_col} div {segment_size}"},
    )


def _partition_by_sql(series: Series) -> str:
    return f"PARTITION BY {', '.join([*series.keys, SEGMENT_COL])}"


def _frame_bound_sql(offset: int) -> str:
    return (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        if offset
        else "CURRENT ROW"
    )
