"""Feature definitions shared by training and serving."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_lit, hours_between
from rainshed.functions.gates import rain_indicator
from rainshed.functions.values import with_sql_columns, require_valid_identifiers
from rainshed.operators.segments import (
    rows_window_sql,
    segment_with_row_overlap,
    drop_overlap_rows,
)
from rainshed.operators.series import (
    Series,
    SeriesWindowFunction,
    lead_value,
    row_index_functions,
    apply_series_windows,
    lag_value,
)
from rainshed.operators.skew import top_n_per_key
from rainshed.weather import VARIABLES, choose_target

# The one-hot schema is fixed, regardless of which months and hours appear in the data.
_CALENDAR_FLAGS = {f"m_{month}": f"month(ts) = {month}" for month in range(1, 13)} | {
    f"h_{hour}": f"hour(ts) = {hour}" for hour in range(24)
}
CALENDAR_COLUMNS = tuple(_CALENDAR_FLAGS)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input variables, target variable (see `choose_target`) and forecast horizon in rows."""

    variables: tuple[str, ...] = VARIABLES
    target: str | None = None
    horizon: int = 1
    deltas: bool = True

    def __post_init__(self) -> None:
        require_valid_identifiers(self.variables)
        object.__setattr__(self, "target", choose_target(self.variables, self.target))
        if self.horizon < 1:
            raise ValueError(f"the horizon must be at least 1, not {self.horizon}")

    @property
    def outside_variables(self) -> tuple[str, ...]:
        return tuple(name for name in self.variables if name != self.target)

    @property
    def delta_columns(self) -> tuple[str, ...]:
        return tuple(f"{name}_delta" for name in self.variables) if self.deltas else ()

    @property
    def measurements(self) -> tuple[str, ...]:
        return *self.variables, *self.delta_columns

    @property
    def step_inputs(self) -> tuple[str, ...]:
        """Input columns for one time step of a sequence, excluding elapsed time."""
        return *self.measurements, *CALENDAR_COLUMNS

    @property
    def row_inputs(self) -> tuple[str, ...]:
        """All input columns for a row, including elapsed time."""
        return *self.step_inputs, "elapsed_time"

    def purpose(self, lookback: int = 1) -> dict[str, Any]:
        """Return the metadata that is saved with a model and must match at inference time."""
        return {
            "target": self.target,
            "horizon": self.horizon,
            "inputs": list(self.row_inputs),
            "lookback": lookback,
        }


def require_compatible_model(saved: dict[str, Any], expected: dict[str, Any]) -> None:
    mismatches = [
        f"{name} {saved.get(name)}, not {value}"
        for name, value in expected.items()
        if saved.get(name) != value
    ]
    if mismatches:
        raise ValueError(f"the saved model takes the {'; '.join(mismatches)}")


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the one-hot encoded month and hour of `ts`."""
    return df.selectExpr(
        "*",
        *(
            f"CAST({predicate} AS INT) AS {name}"
            for name, predicate in _CALENDAR_FLAGS.items()
        ),
    )


def active_calendar_columns(df: DataFrame) -> list[str]:
    """Return the one-hot calendar columns that would be 1 for at least one row."""
    is_active = df.selectExpr(
        *(f"any({predicate}) AS {name}" for name, predicate in _CALENDAR_FLAGS.items())
    ).first()
    return [name for name in CALENDAR_COLUMNS if is_active[name]]


def with_elapsed_time(
    df: DataFrame, series: Series, **extra_functions: SeriesWindowFunction
) -> DataFrame:
    """Add the hours since the previous row (0 for the first row), plus any extra series window functions."""
    rows = apply_series_windows(
        df, series, _previous_ts=lag_value("ts"), **extra_functions
    )
    elapsed_hours = F.zeroifnull(hours_between("_previous_ts", "ts"))
    return rows.withColumn("elapsed_time", elapsed_hours).drop("_previous_ts")


def build_labelled_rows(
    clean_df: DataFrame,
    series: Series,
    features: FeatureSpec,
    **extra_functions: SeriesWindowFunction,
) -> DataFrame:
    """Add elapsed time, deltas, `target` and `occurrence`, and drop the rows that lack any of them.

    Lags and leads are measured in rows, not hours, so they span gaps; only elapsed time reflects a gap.
    The result is reindexed for `segment_with_row_overlap`. Extra window functions run in the same pass.
    """
    delta_variables = features.variables if features.deltas else ()
    functions = (
        row_index_functions()
        | {f"{name}_delta": lag_value(name) for name in delta_variables}
        | extra_functions
    )
    horizon = features.horizon
    if horizon == 1:
        rows = with_elapsed_time(
            clean_df, series, **functions, target=lead_value(features.target)
        )
    else:
        segments = segment_with_row_overlap(
            with_elapsed_time(clean_df, series, **functions), series, after=horizon
        )
        rows = drop_overlap_rows(
            with_sql_columns(
                segments,
                target=f"lead({features.target}, {horizon}) {rows_window_sql(series)}",
            )
        )

    first_position = 1 if features.deltas else 0
    valid_rows = rows.filter(
        f"position >= {first_position} AND position < length - {horizon}"
    )
    deltas = {f"{name}_delta": f"{name} - {name}_delta" for name in delta_variables}
    reindexed = with_sql_columns(
        valid_rows,
        **deltas,
        position=f"position - {first_position}",
        length=f"length - {first_position + horizon}",
    )
    return reindexed.withColumn("occurrence", rain_indicator("target"))


def get_latest_feature_rows(
    clean_df: DataFrame, series: Series, features: FeatureSpec
) -> DataFrame:
    """Return the latest row of each series, with the inputs that `build_labelled_rows` would compute.

    Series with fewer than two rows are omitted.
    """
    window = Window.partitionBy(*series.keys).orderBy(F.desc("ts"))
    previous_row = F.lead(F.struct("ts", *features.variables)).over(window)
    latest_rows = top_n_per_key(clean_df, series.keys, 2, F.desc("ts")).withColumn(
        "before", previous_row
    )
    deltas = {f"{name}_delta": f"{name} - before.{name}" for name in features.variables}
    rows = with_sql_columns(latest_rows.filter("before IS NOT NULL"), **deltas)
    return rows.withColumn("elapsed_time", hours_between("before.ts", "ts")).drop(
        "row_no", "before"
    )


def with_lags_and_leads(
    df: DataFrame,
    series: Series,
    value_col: str,
    n_lags: int,
    horizons: tuple[int, ...],
) -> DataFrame:
    """Add the lags of `value_col`, which must not contain nulls, and a `target_<h>` column per horizon.

    Only rows with at least `n_lags` preceding rows and one following row are returned.
    """
    if n_lags < 1 or min(horizons) < 1:
        raise ValueError("lags and horizons must be at least 1")
    indexed = apply_series_windows(
        df.select(*series.keys, "ts", value_col), series, **row_index_functions()
    )
    columns = {
        f"{value_col}_lags": F.expr(
            f"reverse(collect_list({value_col}) {rows_window_sql(series, -n_lags, -1)})"
        ),
        "lookback_hours": hours_between(
            f"lag(ts, {n_lags}) {rows_window_sql(series)}", "ts"
        ),
        "hours_ahead": hours_between("ts", f"lead(ts) {rows_window_sql(series)}"),
    } | {
        f"target_{horizon}": F.expr(
            f"lead({value_col}, {horizon}) {rows_window_sql(series)}"
        )
        for horizon in horizons
    }
    rows = drop_overlap_rows(
        segment_with_row_overlap(indexed, series, n_lags, max(horizons)).withColumns(
            columns
        )
    )
    return rows.filter(f"position BETWEEN {n_lags} AND length - 2").select(
        *series.keys, "ts", value_col, *columns
    )


def summarise_calendar_coverage(
    clean_df: DataFrame, series: Series, split_at: datetime
) -> DataFrame:
    """Return each series' active one-hot calendar columns, with their train and test row counts.

    The counts exclude the first and last row of each series, as `build_labelled_rows` does.
    """
    ts = F.col("ts")
    split_ts = timestamp_ntz_lit(split_at)
    counts = (
        clean_df.select(
            *series.keys,
            ts,
            F.explode(F.array(F.month(ts), 13 + F.hour(ts))).alias("serving_no"),
        )
        .groupBy(*series.keys, "serving_no")
        .agg(
            F.count_if(ts <= split_ts).alias("n_train"),
            F.count_if(ts >= split_ts).alias("n_test"),
            F.array_distinct(F.array(F.min(ts), F.max(ts))).alias("ends"),
        )
    )
    series_window = Window.partitionBy(*series.keys)
    series_bounds = F.array(
        F.min(F.array_min("ends")).over(series_window),
        F.max(F.array_max("ends")).over(series_window),
    )
    counts = counts.withColumn("dropped", F.array_intersect("ends", series_bounds))
    return counts.select(
        *series.keys,
        F.element_at(F.lit(list(CALENDAR_COLUMNS)), F.col("serving_no")).alias(
            "column_name"
        ),
        F.row_number().over(series_window.orderBy("serving_no")).alias("column_no"),
        "serving_no",
        (
            F.col("n_train")
            - F.size(F.filter("dropped", lambda bound: bound <= split_ts))
        ).alias("n_train"),
        (
            F.col("n_test")
            - F.size(F.filter("dropped", lambda bound: bound >= split_ts))
        ).alias("n_test"),
    )


def array_sql(columns: Sequence[str], kind: str = "double") -> str:
    """Return a SQL expression that combines the columns into an array with element type `kind`."""
    return f"CAST(array({', '.join(f'{kind}({name})' for name in columns)}) AS ARRAY<{kind}>)"
