"""Model inputs and cross-validation folds as tables, for inspection or external training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.evaluation import target_correlations
from tillcast.operators.features import select_model_inputs
from tillcast.operators.folds import FOLD, series_fold_bounds, find_short_series
from tillcast.operators.scaling import standardize_test_rows
from tillcast.plans.inputs import read_labelled_history, load_rows_and_folds
from tillcast.schema import FEATURE_SETS, HOUR, STORE, TARGET
from tillcast.sources.sinks import publish_report
from tillcast.sources.workspace import resolve_output_folder


def model_feature_sets(spark: SparkSession, source: str) -> DataFrame:
    """Return the target and the three nested feature sets for each store hour, with one array per set."""
    df = select_model_inputs(
        read_labelled_history(spark, source), FEATURE_SETS["all_lags"]
    )
    array_exprs = [
        f"array({', '.join(f'double({feature})' for feature in features)}) AS {name}"
        for name, features in FEATURE_SETS.items()
    ]
    return df.select(
        STORE, HOUR, F.col(TARGET).alias("target"), *map(F.expr, array_exprs)
    )


def time_fold_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return the train/test role of every store hour in each of the five folds that includes it."""
    df, folds = load_rows_and_folds(spark, source, features=())
    return folds.assign(df).select(FOLD, STORE, HOUR, "role")


def store_fold_bounds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the bounds of each store's five folds. Stores with too few rows are reported in `short_stores`."""
    store_hours = read_labelled_history(spark, source).select(STORE, HOUR)
    publish_report(
        find_short_series(store_hours, [STORE]),
        resolve_output_folder(spark, output),
        "short_stores",
    )
    return publish_report(
        series_fold_bounds(store_hours, [STORE]),
        output,
        "store_folds",
        order=[STORE, FOLD],
    )


def fold_standardized_features(
    spark: SparkSession, source: str, feature_set: str = "quantity_sales"
) -> DataFrame:
    """Standardise each fold's test features using the mean and standard deviation of its training rows."""
    features = FEATURE_SETS[feature_set]
    df, folds = load_rows_and_folds(spark, source, features)
    return standardize_test_rows(df, features, folds).select(
        STORE, HOUR, FOLD, *features
    )


def lag_target_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation of each of the 36 features with hourly demand."""
    features = FEATURE_SETS["all_lags"]
    return target_correlations(
        select_model_inputs(read_labelled_history(spark, source), features), features
    )
