"""Diagnostic jobs for saved models: forest feature importance and seasonal model residual analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.distributions import chi_square_sf
from rainshed.functions.values import with_sql_columns, aliased_exprs
from rainshed.models.forest import ForestSettings, removed_error_by_input
from rainshed.models.forest_scoring import predict_from_saved
from rainshed.models.persistence import load_model
from rainshed.models.seasonal.histories import first_order_residuals
from rainshed.operators.correlation import correlogram
from rainshed.operators.features import (
    CALENDAR_COLUMNS,
    FeatureSpec,
    with_calendar_features,
)
from rainshed.operators.metrics import rmse
from rainshed.operators.packing import make_row_udf
from rainshed.operators.samples import assign_batches
from rainshed.operators.series import PER_NETWORK
from rainshed.operators.skew import repartition_evenly
from rainshed.operators.splits import TEST, TRAIN, filter_split
from rainshed.operators.stationarity import SIGNIFICANCE
from rainshed.plans.inputs import Holdout, read_labelled_splits
from rainshed.plans.serving.saved_seasonal import latest_and_unusable_models
from rainshed.plans.training.forest import train_and_save_forest
from rainshed.plans.training.seasonal import (
    LONG_SEGMENTS,
    SeasonalRun,
    history_and_future,
)
from rainshed.session import run_concurrently, create_small_df
from rainshed.sources.storage import JobFolder
from rainshed.weather import SEED, SPLIT_AT

_IMPORTANCE_SCHEMA = (
    "feature string, split_share double, n_test bigint, baseline_rmse double, model_rmse double, "
    "shuffled_rmse double, rmse_increase double"
)
_NO_PERMUTED_FEATURE = ""
_TRIAL_KEYS = ("feature", "target")
# Residuals with a range below this are treated as constant up to floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    split_at: datetime = SPLIT_AT,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
    seed: int = SEED,
) -> DataFrame:
    """Compute each feature's share of split gain and its holdout permutation importance for the rainfall forest.

    'month' and 'hour' each group all their one-hot columns. Without `model_dir`, a forest of the given depth and
    leaf size is first trained and saved as `model`. The same forest is used for every feature. Writes `importance`.
    """
    features = FeatureSpec()
    holdout = Holdout(split_at)
    folder = JobFolder.open(spark, output_dir, "forest_feature_importance")
    labelled_df = folder.stage(
        read_labelled_splits(spark, data_dir, features, holdout), "forest-rows"
    )
    (mean_target,), test_df = filter_split(labelled_df, TRAIN).agg(
        F.avg("target")
    ).first(), filter_split(labelled_df, TEST)
    if mean_target is None or test_df.isEmpty():
        return folder.store(
            "importance", create_small_df(spark, [], _IMPORTANCE_SCHEMA)
        )
    if model_dir:
        # Load only to validate: this raises if the forest has a different target or different features.
        load_model(model_dir, **features.purpose())
    else:
        settings = ForestSettings(max_depth=max_depth, min_leaf_rows=min_leaf_rows)
        train_and_save_forest(folder, labelled_df, features, holdout, settings)
        model_dir = folder.path("model")

    feature_groups = {
        name: (name,) for name in (*features.measurements, "elapsed_time")
    }
    feature_groups |= {"month": CALENDAR_COLUMNS[:12], "hour": CALENDAR_COLUMNS[12:]}
    metric_exprs = (
        rmse("prediction", "target"),
        F.count("*"),
        rmse(f"{mean_target}D", "target"),
    )
    scored_df = predict_from_saved(
        model_dir,
        _permute_feature_groups(test_df, feature_groups, seed),
        features.row_inputs,
        _TRIAL_KEYS,
    )
    metrics_df = scored_df.groupBy("feature").agg(F.struct(*metric_exprs))
    metrics = dict(metrics_df.collect())
    split_gains = removed_error_by_input(spark, model_dir, features.row_inputs)
    model_rmse, n_test, baseline_rmse = metrics[_NO_PERMUTED_FEATURE]

    def build_importance_row(name: str) -> tuple:
        gain_share = sum(map(split_gains.get, feature_groups[name])) / (
            sum(split_gains.values()) or 1
        )
        shuffled_rmse = metrics[name][0]
        return (
            name,
            gain_share,
            n_test,
            baseline_rmse,
            model_rmse,
            shuffled_rmse,
            shuffled_rmse - model_rmse,
        )

    return folder.store(
        "importance",
        create_small_df(
            spark, map(build_importance_row, feature_groups), _IMPORTANCE_SCHEMA
        ),
    )


def _permute_feature_groups(
    df: DataFrame, feature_groups: dict[str, tuple[str, ...]], seed: int
) -> DataFrame:
    """Return each row once unchanged, and once per `feature` with that group of columns permuted across rows.

    Joining two seeded orderings by position gives a permutation of all rows that is independent of partitioning.
    """
    base_df, donor_df = (
        with_calendar_features(assign_batches(df, PER_NETWORK, 1, seed + offset))
        for offset in range(2)
    )
    feature_by_column = {
        name: feature for feature, names in feature_groups.items() for name in names
    }

    def permute_column(name: str) -> Column:
        return F.expr(
            f"if(feature = '{feature_by_column[name]}', donor.{name}, {name}) AS {name}"
        )

    paired_df = repartition_evenly(base_df, "batch_no").join(
        donor_df.select("batch_no", F.struct(*feature_by_column).alias("donor")),
        "batch_no",
    )
    exploded_df = paired_df.withColumn(
        "feature", F.explode(F.lit([_NO_PERMUTED_FEATURE, *feature_groups]))
    )
    return exploded_df.select(
        "feature", "target", *map(permute_column, feature_by_column)
    )


def seasonal_residual_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    max_lag: int = 48,
) -> DataFrame:
    """Check the training residuals of each network's latest seasonal model for bias, normality and autocorrelation.

    The `verdict` is 'autocorrelated' or 'plausibly_white', based on the Ljung-Box test over `max_lag` lags. It is
    'untested' if there are too few residuals, if they are constant, or if they diverge because |ma| > 1.
    Writes `diagnostics`.
    """
    run = SeasonalRun(holdout=Holdout(split_at))
    dof = max_lag - sum(run.orders.sizes)
    if dof < 1:
        raise ValueError(
            f"the test needs more lags than the model has coefficients, not {max_lag}"
        )
    latest_models, _ = latest_and_unusable_models(spark, data_dir)
    folder = JobFolder.open(spark, output_dir, "seasonal_residual_diagnostics")
    series_df, models = run_concurrently(
        spark,
        lambda: run.rows(folder, data_dir),
        lambda: folder.stage(latest_models, "models"),
    )
    # Zero the MA coefficient of non-invertible models: their residuals would diverge, and only the count is reported.
    stable_models, (history, _) = with_sql_columns(
        models, ma="if(abs(ma) > 1, 0, ma)"
    ), history_and_future(series_df)
    residuals = first_order_residuals(
        stable_models,
        history,
        LONG_SEGMENTS,
        run.orders.differencing,
        run.orders.value_reach,
    )
    residuals = folder.stage(residuals, "residuals")

    moment_exprs = {
        "residual_mean": "avg(residual)",
        "residual_variance": "var_pop(residual)",
        "skewness": "skewness(residual)",
        "kurtosis": "kurtosis(residual) + 3",
        "jarque_bera": "count(*) / 6 * (pow(skewness(residual), 2) + pow(kurtosis(residual), 2) / 4)",
    }
    moments_df = residuals.groupBy("network_id").agg(
        *aliased_exprs(
            n="count(*)", span="max(residual) - min(residual)", **moment_exprs
        )
    )
    acf_df = correlogram(residuals, PER_NETWORK, "residual", max_lag)
    ljung_box = F.expr(
        "sum(n * (n + 2) * acf * acf / (n - lag_no)) FILTER (WHERE lag_no > 0) AS ljung_box"
    )
    ljung_box_df = acf_df.groupBy("network_id").agg(ljung_box)
    p_value_udf = make_row_udf(
        lambda statistic: chi_square_sf(statistic, dof), "double"
    )
    results_df = models.join(moments_df, "network_id").join(
        ljung_box_df.withColumn("p_value", p_value_udf("ljung_box")), "network_id"
    )

    is_testable = (
        f"n >= {max_lag + 2} AND abs(ma) <= 1 AND span >= {_ZERO_VARIANCE_TOLERANCE}"
    )
    statistic_exprs = (
        f"if({is_testable}, {name}, NULL) AS {name}"
        for name in (*moment_exprs, "ljung_box", "p_value")
    )
    test_result_expr = (
        f"if(p_value < {SIGNIFICANCE}, 'autocorrelated', 'plausibly_white')"
    )
    verdict_expr = f"if({is_testable}, {test_result_expr}, 'untested') AS verdict"
    return folder.store(
        "diagnostics",
        results_df.selectExpr(
            "network_id", "model_id", "n", *statistic_exprs, verdict_expr
        ),
    )
