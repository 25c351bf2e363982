"""Missing-value imputation that uses only past values, to prevent look-ahead leakage."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from rainshed.functions.clock import MICROSECOND, period_index
from rainshed.functions.values import all_not_null, with_sql_columns, aliased_exprs
from rainshed.operators.segments import (
    range_window_sql,
    segment_with_time_overlap,
    drop_overlap_rows,
)
from rainshed.operators.series import (
    Series,
    last_non_null,
    series_min,
    apply_series_windows,
)

FILL_METHODS = ("ffill", "rolling_mean")


@dataclass(frozen=True)
class FillStrategy:
    """Imputation settings: forward fill, or the mean over a trailing window."""

    method: str = "ffill"
    window: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.method not in FILL_METHODS:
            raise ValueError(
                f"unknown fill method {self.method!r}; choose from {FILL_METHODS}"
            )
        if self.window <= timedelta(0):
            raise ValueError(f"the fill window must be positive, not {self.window}")


def fill_gaps(
    df: DataFrame, series: Series, value_col: str, strategy: FillStrategy
) -> DataFrame:
    """Add `filled`: the value if present, otherwise imputed from earlier values, or null if none are available."""
    if strategy.method == "ffill":
        return apply_series_windows(df, series, filled=last_non_null(value_col))
    trailing_df = with_trailing_window(df, series, value_col, strategy.window)
    return trailing_df.selectExpr(
        *df.columns, f"coalesce({value_col}, trailing_mean) AS filled"
    )


def fill_forward(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in each column and add `n_filled`, the number of values filled per row."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
    filled_df = apply_series_windows(
        with_sql_columns(df, n_filled=null_count_sql),
        series,
        **{name: last_non_null(name) for name in columns},
    )
    return with_sql_columns(filled_df, n_filled=f"n_filled - ({null_count_sql})")


def clean_series(
    wide_df: DataFrame, series: Series, columns: Sequence[str], drop_year: int | None
) -> DataFrame:
    """Filter out `drop_year`, forward-fill the remaining rows, and drop leading rows that still contain nulls."""
    return fill_forward(
        wide_df.filter(f"NOT {_year_predicate(drop_year)}"), series, columns
    ).filter(all_not_null(columns))


def count_dropped_rows(
    wide_df: DataFrame, series: Series, columns: Sequence[str], drop_year: int | None
) -> DataFrame:
    """Count the rows that `clean_series` drops per series and reason, with the time range of the unfillable rows."""
    in_drop_year = _year_predicate(drop_year)
    first_valid_ts = {
        f"_first_{name}": series_min(f"if({in_drop_year} OR {name} IS NULL, NULL, ts)")
        for name in columns
    }
    is_fillable = " AND ".join(
        f"{first_ts_col} <= ts" for first_ts_col in first_valid_ts
    )
    rows = with_sql_columns(
        apply_series_windows(wide_df, series, **first_valid_ts),
        _dropped=f"if({in_drop_year} OR {is_fillable}, NULL, ts)",
    )
    return rows.groupBy(*series.keys).agg(
        *aliased_exprs(
            n_year_removed=f"count_if({in_drop_year})",
            n_dropped="count(_dropped)",
            n_kept=f"count_if(NOT {in_drop_year} AND _dropped IS NULL)",
            dropped_start="min(_dropped)",
            dropped_end="max(_dropped)",
        )
    )


def with_trailing_window(
    df: DataFrame, series: Series, value_col: str, window: timedelta
) -> DataFrame:
    """Add `trailing_mean` and `trailing_last`, computed over earlier values less than `window` old."""
    frame = range_window_sql(series, MICROSECOND - window, -MICROSECOND)
    trailing_exprs = {
        "trailing_mean": f"avg({value_col}) {frame}",
        "trailing_last": f"last({value_col}) IGNORE NULLS {frame}",
    }
    return drop_overlap_rows(
        with_sql_columns(
            segment_with_time_overlap(df, series, before=window), **trailing_exprs
        )
    )


def dense_trailing_means(
    df: DataFrame, series: Series, value_col: str, window: timedelta
) -> DataFrame:
    """Compute `trailing_mean` at each null value, for series with thousands of rows per window.

    Spark recomputes a sliding frame for every row, which is quadratic for such series. Here the
    window spans a whole number of blocks, so each frame splits into a suffix of its oldest block,
    some full blocks, and a prefix of the current block: two running sums and a sum of block totals.
    Each null row is also replicated one window earlier to pick up the suffix sum of its oldest block.
    """
    n_blocks, remainder = divmod(window, series.block)
    if remainder or n_blocks < 1:
        raise ValueError(
            f"the window {window} must be a multiple of the series' block {series.block}"
        )
    block_keys = [*series.keys, "_block"]
    rows = df.selectExpr(*series.keys, "ts", f"{value_col} AS v").withColumn(
        "_block", period_index("ts", series.block)
    )
    replicated = with_sql_columns(
        rows, _back=f"explode(if(v IS NULL, array(0, {n_blocks}), array(0)))"
    )
    shifted = with_sql_columns(replicated, _block="_block - _back").withColumn(
        "_at", period_index("ts", MICROSECOND) % (series.block // MICROSECOND)
    )
    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY _at"
    running_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_window = f"OVER ({block_window} ASC {running_frame})"
    suffix_window = f"OVER ({block_window} DESC {running_frame})"
    partial_sums = with_sql_columns(
        shifted,
        total=f"if(_back = 0, sum(v) {prefix_window}, sum(v) {suffix_window})",
        n=f"if(_back = 0, count(v) {prefix_window}, count(v) {suffix_window})",
    )
    gaps = (
        partial_sums.filter("v IS NULL")
        .groupBy(*series.keys, "ts")
        .agg(
            *aliased_exprs(_block="max(_block)", end_total="sum(total)", end_n="sum(n)")
        )
    )

    partition_clause = f"PARTITION BY {', '.join(series.keys)}" if series.keys else ""
    full_blocks_window = f"OVER ({partition_clause} ORDER BY _block RANGE BETWEEN {max(n_blocks - 1, 1)} PRECEDING AND 1 PRECEDING)"
    block_totals = (
        rows.groupBy(*block_keys)
        .agg(*aliased_exprs(total="sum(v)", n="count(v)"))
        .filter(str(n_blocks > 1))
    )
    full_block_sums = with_sql_columns(
        block_totals,
        total=f"sum(total) {full_blocks_window}",
        n=f"sum(n) {full_blocks_window}",
    )
    mean_sql = (
        "try_divide(zeroifnull(end_total) + zeroifnull(total), end_n + zeroifnull(n))"
    )
    return gaps.join(full_block_sums, block_keys, "left").selectExpr(
        *series.keys, "ts", f"{mean_sql} AS trailing_mean"
    )


def _year_predicate(year: int | None) -> str:
    """Return a timestamp range predicate for the year, which unlike `year(ts)` is pushed down to the file scan."""
    if year is None:
        return "false"
    return f"(ts >= TIMESTAMP_NTZ '{year:04}-01-01' AND ts < TIMESTAMP_NTZ '{year + 1:04}-01-01')"
