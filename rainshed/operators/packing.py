"""Pack series into bounded-length arrays to compute statistics over dozens of lags.

The cost of a Spark window grows with both rows and lags. Here each block's rows are packed into
arrays once; Spark then shuffles whole arrays, and NumPy computes all lags in a few vectorised calls.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rainshed.functions.clock import period_start
from rainshed.functions.values import passthrough_aggs, with_sql_columns, aliased_exprs
from rainshed.operators.segments import SEGMENT_COL
from rainshed.operators.series import (
    BLOCK_COL,
    Series,
    SeriesWindowFunction,
    compute_block_context,
    row_index_functions,
)


def pack_blocks(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    **statistics: SeriesWindowFunction,
) -> DataFrame:
    """Return one row per block, with each column collected into a time-ordered array.

    `position` is the index of the block's first row. `length` and the statistics cover the whole series.
    """
    block_keys = [*series.keys, BLOCK_COL]
    rows, context = compute_block_context(
        df,
        series.keys,
        period_start("ts", series.block),
        row_index_functions() | statistics,
    )
    packed = rows.groupBy(*block_keys).agg(
        *aliased_exprs(
            _rows=f"sort_array(collect_list(struct(ts, {', '.join(columns)})))"
        )
    )
    arrays = packed.selectExpr(
        *block_keys, *(f"_rows.{name} AS {name}" for name in columns)
    )
    return arrays.join(context, block_keys, "left").drop(BLOCK_COL)


def regroup_into_segments(
    blocks: DataFrame, series: Series, columns: Sequence[str], before: int | str
) -> DataFrame:
    """Regroup the output of `pack_blocks` into fixed-size segments. Other columns must be constant per series.

    The last `n_own` elements of each array belong to the segment. They are preceded by up to `before`
    overlap elements; `before` may be a SQL expression that varies by series.
    """
    segment_size = series.segment_rows
    block_end = f"position + size({columns[0]})"
    segment_ids = f"sequence(position div {segment_size}, (least({block_end} + {before}, length) - 1) div {segment_size})"
    slice_start = f"greatest({SEGMENT_COL} * {segment_size} - ({before}), position)"
    slice_end = f"least(({SEGMENT_COL} + 1) * {segment_size}, {block_end})"
    slices = ", ".join(
        f"slice({name}, {slice_start} - position + 1, {slice_end} - {slice_start}) AS {name}"
        for name in columns
    )
    segment_keys = [*series.keys, SEGMENT_COL]
    passthrough_cols = blocks.drop(*series.keys, "position", *columns).columns
    return (
        with_sql_columns(blocks, **{SEGMENT_COL: f"explode({segment_ids})"})
        .groupBy(*segment_keys)
        .agg(
            *passthrough_aggs(*passthrough_cols),
            *aliased_exprs(
                _cuts=f"sort_array(collect_list(struct(position, {slices})))"
            ),
        )
        .selectExpr(
            *segment_keys,
            *passthrough_cols,
            f"least(length - {SEGMENT_COL} * {segment_size}, {segment_size}) AS n_own",
            *(f"flatten(_cuts.{name}) AS {name}" for name in columns),
        )
    )


def elementwise_sum(column: str) -> Column:
    """Aggregate equal-length arrays by element-wise sum, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def make_row_udf(row_func: Callable, return_ddl: str) -> Callable[..., Column]:
    """Create a pandas UDF that applies `row_func` to each packed row, passing array columns as NumPy arrays."""
    return_type = DataType.fromDDL(return_ddl)

    def process_batch(*columns: pd.Series) -> pd.Series:
        results = [row_func(*row) for row in zip(*columns, strict=True)]
        return (
            pd.DataFrame(results, columns=return_type.names)
            if isinstance(return_type, StructType)
            else pd.Series(results)
        )

    return F.pandas_udf(process_batch, return_type)
