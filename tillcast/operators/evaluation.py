"""Forecast and feature evaluation: error metrics, naive baselines and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.folds import FOLD, TimeFolds, lookup_by_fold
from tillcast.operators.scaling import fit_scales
from tillcast.schema import STORE, TARGET, lag_name

PREDICTION = "prediction"


def residual(actual: str = TARGET, predicted: str = PREDICTION) -> Column:
    return F.col(actual).cast("double") - F.col(predicted)


def error_metrics(actual: str = TARGET, predicted: str = PREDICTION) -> list[Column]:
    """Return aggregate expressions for `test_rows`, `mse`, `mae` and `rmse`."""
    error = residual(actual, predicted)
    mse = F.avg(error * error)
    # Cap MAE at RMSE: when all errors have equal magnitude, floating-point error could push it higher.
    mae = F.least(F.avg(F.abs(error)), F.sqrt(mse))
    return [
        F.count(error).alias("test_rows"),
        mse.alias("mse"),
        mae.alias("mae"),
        F.sqrt(mse).alias("rmse"),
    ]


def regression_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    actual: str = TARGET,
    predicted: str = PREDICTION,
) -> DataFrame:
    return predictions.groupBy(*by).agg(*error_metrics(actual, predicted))


def baseline_forecasts(df: DataFrame, folds: TimeFolds) -> DataFrame:
    """Return three predictions per test row, one row for each naive `baseline`.

    `df` must contain the calendar features and the target's first lag. Each window partition holds one
    row per week for a store, so the window replaces a join without sending a whole store to one task.
    """
    scales = fit_scales(df, [TARGET], folds.training_sets())
    training_mean = lookup_by_fold(
        {fold: scale[TARGET].mean for fold, scale in scales.items()}
    )
    training_window = (
        Window.partitionBy(STORE, "day_of_week", "hour")
        .orderBy(FOLD)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    baselines = {
        "training_mean": training_mean,
        "previous_row": F.col(lag_name(TARGET, 1)).cast("double"),
        "weekday_hour_mean": F.coalesce(
            F.avg(TARGET).over(training_window), training_mean
        ),
    }
    test_df = folds.with_block(df).withColumns(baselines).filter(F.col(FOLD) > 0)
    return test_df.unpivot([FOLD, TARGET], list(baselines), "baseline", PREDICTION)


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Return each feature's `row_count`, `mean` and Pearson `correlation` (null if it or the target is constant)."""
    features_sql = ", ".join(f"double(`{name}`)" for name in features)
    pairs = df.selectExpr(
        f"double(`{target}`) AS y", f"posexplode(array({features_sql})) AS (place, x)"
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    stats = pairs.groupBy("place").agg(
        F.count("x").alias("row_count"),
        F.avg("x").alias("mean"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    feature_names = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(features))).alias("place", "feature")
    )
    return feature_names.join(stats, "place", "left").select(
        "feature", F.zeroifnull("row_count").alias("row_count"), "mean", "correlation"
    )
