"""Skew-resistant window functions that never process an entire series in a single task.

`Window.partitionBy(key)` sorts all rows of a key in one task, so the longest series becomes a
straggler. This module splits each series into time blocks instead:

1. each block is aggregated to one summary row (row count, last value, ...);
2. a window over the summaries computes each block's context from the other blocks;
3. that context is joined back, and a window within each block computes the final result.

The rows are shuffled once. Only step 2 processes a whole key, at one row per block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from string import Template
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from rainshed.functions.clock import period_start
from rainshed.functions.values import with_sql_columns, aliased_exprs
from rainshed.operators.skew import enable_shuffle_reuse, repartition_by_size

BLOCK_COL = "_block"

_WINDOW_FRAMES = {
    "ordered": "",
    "earlier": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "so_far": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
_POOLED_MEAN_SQL = (
    "try_divide(sum($part.n * $part.mean) OVER $all, sum($part.n) OVER $all)"
)
_POOLED_RANGE_SQL = "max($part.high) OVER $all - min($part.low) OVER $all"


@dataclass(frozen=True)
class Series:
    """Defines the time series in a table: partitioned by `keys` and ordered by the `ts` column.

    Keys and `ts` must be non-null, and `ts` must be unique within a series. `block` and `segment_rows`
    control how much of a series one task processes at a time; they never affect results.
    """

    keys: tuple[str, ...]
    block: timedelta = timedelta(days=32)
    segment_rows: int = 4096

    def by(self, *extra_keys: str) -> "Series":
        return replace(self, keys=(*self.keys, *extra_keys))

    def in_segments_of(self, n_rows: int) -> "Series":
        return replace(self, segment_rows=n_rows)


PER_NETWORK = Series(("network_id",))
PER_VARIABLE = PER_NETWORK.by("reading_type")
# A sensor may report every few seconds, so use shorter blocks.
PER_SENSOR = Series(
    ("network_id", "station_id", "reading_type"), block=timedelta(days=1)
)


class SeriesWindowFunction(NamedTuple):
    """A window function defined by one SQL template for each of the three steps.

    `$part` is a placeholder for the previous step's result. `$ordered`, `$earlier`, `$so_far` and `$all`
    are window specs: over the blocks of a series in step 2, and over the rows of a block in step 3.
    """

    summary: str
    across_blocks: str
    within_block: str = "$part"


def apply_series_windows(
    df: DataFrame, series: Series, /, **functions: SeriesWindowFunction
) -> DataFrame:
    """Add or replace one column per window function, computing all of them in a single pass."""
    return apply_block_windows(
        df, series.keys, period_start("ts", series.block), ["ts"], functions
    )


def apply_block_windows(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[str],
    functions: Mapping[str, SeriesWindowFunction],
) -> DataFrame:
    """Like `apply_series_windows`, but split groups by any `block_id` that is non-decreasing in `order_by`."""
    block_keys = [*keys, BLOCK_COL]
    context_functions = {
        f"_context_{name}": function for name, function in functions.items()
    }
    partitioned_df, context_df = compute_block_context(
        df, keys, block_id, context_functions
    )
    result_exprs = {
        name: _render_step_sql(
            function.within_block, f"_context_{name}", block_keys, order_by
        )
        for name, function in functions.items()
    }
    return with_sql_columns(
        partitioned_df.join(context_df, block_keys, "left"), **result_exprs
    ).drop(BLOCK_COL, *context_functions)


def compute_block_context(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    functions: Mapping[str, SeriesWindowFunction],
) -> tuple[DataFrame, DataFrame]:
    """Run steps 1 and 2, returning the input partitioned by block and one context row per block to join to it."""
    block_keys = [*keys, BLOCK_COL]
    partitioned_df = enable_shuffle_reuse(
        repartition_by_size(df.withColumn(BLOCK_COL, block_id), *block_keys), block_keys
    )
    summaries_df = partitioned_df.groupBy(*block_keys).agg(
        *aliased_exprs(
            **{name: function.summary for name, function in functions.items()}
        )
    )
    context_exprs = {
        name: _render_step_sql(function.across_blocks, name, keys, [BLOCK_COL])
        for name, function in functions.items()
    }
    return partitioned_df, with_sql_columns(summaries_df, **context_exprs)


def row_index() -> SeriesWindowFunction:
    """Compute the zero-based row index within the series."""
    within_block = "$part + row_number() OVER $ordered - 1"
    return SeriesWindowFunction(
        "count(ts)", "sum($part) OVER $so_far - $part", within_block
    )


def series_length() -> SeriesWindowFunction:
    """Count the rows in the series."""
    return SeriesWindowFunction("count(ts)", "sum($part) OVER $all")


def row_index_functions() -> dict[str, SeriesWindowFunction]:
    """Return `row_index` and `series_length`, keyed by the column names that other operators expect."""
    return {"position": row_index(), "length": series_length()}


def lag_value(value: str) -> SeriesWindowFunction:
    """Get the previous row's value, regardless of the time gap."""
    return _adjacent_value(value, "max_by", "lag")


def lead_value(value: str) -> SeriesWindowFunction:
    """Get the next row's value, regardless of the time gap."""
    return _adjacent_value(value, "min_by", "lead")


def last_non_null(value: str) -> SeriesWindowFunction:
    """Get the latest non-null value at or before the current row."""
    return _last_non_null_in_frame(value, "$so_far")


def last_non_null_before(value: str) -> SeriesWindowFunction:
    """Get the latest non-null value strictly before the current row."""
    return _last_non_null_in_frame(value, "$earlier")


def series_min(value: str) -> SeriesWindowFunction:
    return SeriesWindowFunction(f"min({value})", "min($part) OVER $all")


def series_max(value: str) -> SeriesWindowFunction:
    return SeriesWindowFunction(f"max({value})", "max($part) OVER $all")


def series_sum(value: str) -> SeriesWindowFunction:
    return SeriesWindowFunction(f"sum({value})", "sum($part) OVER $all")


def running_sum(value: str) -> SeriesWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return SeriesWindowFunction(
        f"sum({value})",
        "zeroifnull(sum($part) OVER $earlier)",
        f"$part + sum({value}) OVER $so_far",
    )


def remaining_sum(value: str) -> SeriesWindowFunction:
    """Sum all following rows. The result is exactly 0 if they are all 0."""
    following_sum_template = "(sum({0}) OVER $all - sum({0}) OVER $so_far)"
    return SeriesWindowFunction(
        f"sum({value})",
        following_sum_template.format("$part"),
        f"$part + {following_sum_template.format(value)}",
    )


def series_range(value: str) -> SeriesWindowFunction:
    """Compute the maximum minus the minimum. The result is exactly 0 for a constant series."""
    return SeriesWindowFunction(
        f"struct(min({value}) AS low, max({value}) AS high)", _POOLED_RANGE_SQL
    )


def mean(value: str) -> SeriesWindowFunction:
    return SeriesWindowFunction(
        f"struct(count({value}) AS n, avg({value}) AS mean)", _POOLED_MEAN_SQL
    )


def sample_stddev(value: str, if_constant: float | None = None) -> SeriesWindowFunction:
    """Compute the sample standard deviation from the within-block and between-block variance.

    This avoids the catastrophic cancellation caused by subtracting large squares.
    If set, `if_constant` is the result for a series with only one distinct value.
    """
    sum_squares_sql = (
        f"$part.n * ($part.variance + pow($part.mean - {_POOLED_MEAN_SQL}, 2))"
    )
    stddev_sql = f"sqrt(try_divide(sum({sum_squares_sql}) OVER $all, sum($part.n) OVER $all - 1))"
    moments_sql = (
        f"count({value}) AS n, avg({value}) AS mean, var_pop({value}) AS variance"
    )
    return SeriesWindowFunction(
        f"struct({moments_sql}, min({value}) AS low, max({value}) AS high)",
        (
            stddev_sql
            if if_constant is None
            else f"if({_POOLED_RANGE_SQL} = 0, {if_constant}D, {stddev_sql})"
        ),
    )


def _adjacent_value(
    value: str, boundary_agg: str, offset_func: str
) -> SeriesWindowFunction:
    within_block = f"if({offset_func}(ts) OVER $ordered IS NULL, $part, {offset_func}({value}) OVER $ordered)"
    return SeriesWindowFunction(
        f"{boundary_agg}({value}, ts)",
        f"{offset_func}($part) OVER $ordered",
        within_block,
    )


def _last_non_null_in_frame(value: str, frame: str) -> SeriesWindowFunction:
    return SeriesWindowFunction(
        f"max_by({value}, if(({value}) IS NOT NULL, ts, NULL))",
        "last($part) IGNORE NULLS OVER $earlier",
        f"coalesce(last({value}) IGNORE NULLS OVER {frame}, $part)",
    )


def _render_step_sql(
    template: str,
    partial_col: str,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    window_specs = {
        name: f"({partition_clause} ORDER BY {', '.join(order_by)} {frame})"
        for name, frame in _WINDOW_FRAMES.items()
    }
    return Template(template).safe_substitute(window_specs, part=f"`{partial_col}`")
