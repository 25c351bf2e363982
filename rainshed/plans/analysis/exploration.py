"""Exploratory analysis job that discovers each network's variables at runtime.

Variable names are arbitrary and differ by network, so each network's variables are mapped to numbered slots and the
wide table has one column per slot. Unused slots are padded with 0 and ignored by all reports.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.values import with_sql_columns, aliased_exprs
from rainshed.operators.correlation import cross_correlogram
from rainshed.operators.features import array_sql
from rainshed.operators.impute import clean_series, count_dropped_rows
from rainshed.operators.missingness import littles_test, missing_counts
from rainshed.operators.resample import pivot_variables
from rainshed.operators.series import (
    PER_NETWORK,
    PER_VARIABLE,
    lead_value,
    apply_series_windows,
)
from rainshed.operators.skew import lookup_join
from rainshed.plans.inputs import require_variables_present
from rainshed.session import run_concurrently
from rainshed.sources.hourly_csv import read_hourly_csv
from rainshed.sources.storage import JobFolder, exists
from rainshed.sources.tables import read_table, table_path
from rainshed.weather import INCOMPLETE_YEAR

# A series whose range is below this tolerance is constant apart from floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def explore_any_variables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variables: tuple[str, ...] = (),
    targets: tuple[str, ...] = (),
    drop_year: int | None = INCOMPLETE_YEAR,
    max_lag: int = 24,
    network_id: int | None = None,
) -> DataFrame:
    """Merge and clean each network's variables, then correlate each with the next value of every variable.

    `data_dir` must contain the `hourly_series` table or hourly CSV files; pass `network_id` if the files lack that
    column. `variables` and `targets` filter the analysis, and a name not found in any network raises an error. Writes
    `missingness`, `mcar`, `cleaned` (one row per variable and timestamp), `dropped`, `cross_correlations` and
    `correlations`.
    """
    folder = JobFolder.open(spark, output_dir, "explore_any_variables")
    table_exists = exists(spark, table_path(data_dir, "hourly_series"))
    hourly_df = (
        read_table(spark, data_dir, "hourly_series")
        if table_exists
        else read_hourly_csv(folder, data_dir, network_id)
    )
    hourly_df = (
        hourly_df.filter(F.col("reading_type").isin(*variables))
        if variables
        else hourly_df
    )
    require_variables_present(hourly_df, [*variables, *targets])

    slot_lookup_df, wide_df, slots = _pivot_by_slot(folder, hourly_df)
    flagged_df = with_sql_columns(
        wide_df, was_missing=array_sql([f"{slot} IS NULL" for slot in slots], "boolean")
    )
    lead_functions = {f"next_{slot}": lead_value(slot) for slot in slots}
    cleaned_df = clean_series(flagged_df, PER_NETWORK, slots, drop_year)
    with_leads_df = folder.stage(
        apply_series_windows(cleaned_df, PER_NETWORK, **lead_functions), "clean-rows"
    )
    long_df = with_leads_df.selectExpr(
        "*",
        f"posexplode({array_sql(slots)}) AS (no, value)",
        "was_missing[no] AS was_filled",
    )
    long_df = long_df.withColumn("slot", F.lit(slots)[F.col("no")])

    def with_variable_name(df: DataFrame, spread_by: str = "slot") -> DataFrame:
        return lookup_join(
            df, slot_lookup_df, ["network_id", "slot"], spread_by=spread_by
        ).drop("slot")

    def with_feature_and_target_names(pairs_df: DataFrame) -> DataFrame:
        features_df = with_variable_name(pairs_df).withColumnRenamed(
            "reading_type", "feature"
        )
        named_pairs_df = with_variable_name(
            with_sql_columns(features_df, slot="replace(target, 'next_')")
        ).drop("target")
        filtered_df = (
            named_pairs_df.filter(F.col("reading_type").isin(*targets))
            if targets
            else named_pairs_df
        )
        return filtered_df.withColumnRenamed("reading_type", "target_variable")

    correlogram_df = cross_correlogram(
        with_leads_df.fillna(0.0, list(lead_functions)),
        PER_NETWORK,
        slots,
        list(lead_functions),
        max_lag,
    )
    reports = {
        "missingness": with_variable_name(
            missing_counts(wide_df, PER_NETWORK, slots).withColumnRenamed(
                "reading_type", "slot"
            )
        ),
        "mcar": littles_test(wide_df, PER_NETWORK, slots),
        "cleaned": with_variable_name(
            long_df.select("network_id", "slot", "ts", "value", "was_filled"),
            spread_by="ts",
        ),
        "dropped": count_dropped_rows(wide_df, PER_NETWORK, slots, drop_year),
        "cross_correlations": with_feature_and_target_names(
            correlogram_df.withColumnRenamed("feature", "slot")
        ),
    }
    missingness_df, *_ = run_concurrently(
        spark,
        *(
            partial(folder.store, name, report_df)
            for name, report_df in reports.items()
        ),
    )

    pair_keys = ["network_id", "feature", "target_variable"]
    targets_df = (
        slot_lookup_df.filter(F.col("reading_type").isin(*targets))
        if targets
        else slot_lookup_df
    ).drop("slot")
    all_pairs_df = missingness_df.withColumnRenamed("reading_type", "feature").join(
        targets_df.toDF(pair_keys[0], pair_keys[2]), "network_id"
    )
    correlations_df = all_pairs_df.join(
        with_feature_and_target_names(
            _next_value_correlations(long_df, list(lead_functions))
        ),
        pair_keys,
        "left",
    )
    count_cols = (
        F.zeroifnull(name).alias(name)
        for name in ("n_rows", "missing_count", "n_clean", "n_filled")
    )
    return folder.store(
        "correlations", correlations_df.select(*pair_keys, *count_cols, "correlation")
    )


def _pivot_by_slot(
    folder: JobFolder, hourly_df: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the per-network variable-to-slot lookup, the wide table with one column per slot, and the slot names."""
    network_variables_df = hourly_df.groupBy("network_id").agg(
        F.sort_array(F.collect_set("reading_type")).alias("names")
    )
    indexed_df = network_variables_df.selectExpr(
        "network_id",
        "size(names) AS n_variables",
        "posexplode(names) AS (no, reading_type)",
    )
    slot_lookup_df = folder.stage(
        with_sql_columns(indexed_df, slot="format_string('v%03d', no)"),
        "variable-slots",
    )
    slots = [
        f"v{i:03}"
        for i in range(slot_lookup_df.agg(F.max("n_variables")).first()[0] or 1)
    ]
    renamed_df = with_sql_columns(
        lookup_join(hourly_df, slot_lookup_df, PER_VARIABLE.keys), reading_type="slot"
    )
    pivoted_df = pivot_variables(
        renamed_df, PER_NETWORK.by("n_variables"), variables=slots
    )
    wide_df = with_sql_columns(
        pivoted_df,
        **{slot: f"if({i} < n_variables, {slot}, 0)" for i, slot in enumerate(slots)},
    )
    return (
        slot_lookup_df.select("network_id", "slot", "reading_type"),
        folder.stage(wide_df, "merged-rows"),
        slots,
    )


def _next_value_correlations(long_df: DataFrame, lead_cols: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in lead_cols)
    pairs_df = long_df.filter("no < n_variables").selectExpr(
        "*", f"stack({len(lead_cols)}, {stack_args}) AS (target, b)"
    )
    has_variance = f"max(a) - min(a) >= {_ZERO_VARIANCE_TOLERANCE} AND max(b) - min(b) >= {_ZERO_VARIANCE_TOLERANCE}"
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    agg_exprs = aliased_exprs(
        n_clean="count(*)",
        n_filled="count_if(was_filled)",
        correlation=f"if({has_variance}, {pearson_sql}, NULL)",
    )
    return (
        with_sql_columns(pairs_df, a="if(b IS NULL, NULL, value)")
        .groupBy("network_id", "slot", "target")
        .agg(*agg_exprs)
    )
