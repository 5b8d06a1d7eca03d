"""Model diagnostics: feature importance and error analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.backtest import backtest, training_rows
from tillcast.models.calendar_trees import CalendarTrees
from tillcast.models.catalog import FINAL_MODEL_TYPE, MODEL_TYPES
from tillcast.models.elastic_net import ElasticNet
from tillcast.models.sharded_trees import ShardedTrees
from tillcast.operators.evaluation import PREDICTION, error_metrics, residual
from tillcast.operators.features import select_model_inputs
from tillcast.operators.folds import FOLD
from tillcast.operators.ordering import INDEX, with_series_index
from tillcast.operators.quantiles import discrete_quantiles
from tillcast.plans.inputs import read_labelled_history, load_rows_and_folds
from tillcast.schema import FEATURE_SETS, HOUR, STORE, TARGET
from tillcast.sources.small_tables import create_local_dataframe
from tillcast.sources.workspace import materialize, release_materialized


def last_fold_residuals(
    spark: SparkSession,
    source: str,
    model: str = FINAL_MODEL_TYPE,
    feature_set: str = "calendar",
    remove_outliers: bool = False,
) -> DataFrame:
    """Return hourly actuals, predictions and residuals for the last fold, using the final model type by default."""
    features = FEATURE_SETS[feature_set]
    df, folds = load_rows_and_folds(spark, source, features)
    train_df = df.filter(
        training_rows(df, folds, remove_outliers).sets[folds.last.number]
    )
    test_df = with_series_index(df.filter(folds.tests(folds.last)), [STORE])
    fitted_model = MODEL_TYPES[model](features).fit(train_df)
    return fitted_model.transform(test_df).select(
        STORE,
        HOUR,
        (F.col(INDEX) + 1).cast("int").alias("position"),
        F.col(TARGET).alias("actual"),
        F.col(PREDICTION).alias("predicted"),
        residual().alias("residual"),
    )


def forecast_range_coverage(
    spark: SparkSession, source: str, level: float = 0.8
) -> DataFrame:
    """Compute a prediction interval and its empirical coverage for each hour of the day.

    The interval spans the central `level` of the calendar model's residuals in the earlier folds, rounded
    to two decimals. `coverage` is the fraction of last-fold residuals within the interval. Both are null
    for an hour of the day that appears only in the last fold.
    """
    df, folds = load_rows_and_folds(spark, source)
    predictions = backtest(df, CalendarTrees(), folds).predictions
    residuals = predictions.select(
        FOLD, "hour", F.round(residual(), 2).alias("residual")
    )
    is_last = F.col(FOLD) == folds.last.number
    tail = round((1 - level) / 2, 9)
    intervals = discrete_quantiles(
        residuals.filter(~is_last),
        "residual",
        ["hour"],
        100,
        below=tail,
        above=1 - tail,
    )
    # The intervals are safe to broadcast: one per hour of the day, so at most 24 rows.
    is_covered = F.col("residual").between(F.col("below"), F.col("above")).cast("int")
    return (
        residuals.filter(is_last)
        .join(F.broadcast(intervals), "hour", "left")
        .groupBy("hour", "below", "above")
        .agg(F.count("*").alias("test_rows"), F.avg(is_covered).alias("coverage"))
    )


def boosting_round_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the final model's training and test error per boosting round, for tuning the number of trees."""
    df, folds = load_rows_and_folds(spark, source)
    return CalendarTrees().error_curve(df, folds.trains(folds.last))


def boosted_feature_importance(
    spark: SparkSession, source: str, feature_set: str = "all_lags"
) -> DataFrame:
    """Rank features by their share of the boosted trees' total split gain (reduction in squared error)."""
    features = FEATURE_SETS[feature_set]
    train_df = materialize(
        select_model_inputs(read_labelled_history(spark, source), features)
    )
    importances = ShardedTrees(features).fit(train_df).importances()
    release_materialized(train_df)
    total_gain = sum(gain for _, gain in importances.values())
    ranked = sorted(importances.items(), key=lambda item: -item[1][1])
    return create_local_dataframe(
        spark,
        (
            (feature, rank, gain / total_gain if total_gain else 0.0, gain, splits)
            for rank, (feature, (splits, gain)) in enumerate(ranked, start=1)
        ),
        {
            "feature": "string",
            "position": "int",
            "importance": "double",
            "gain": "double",
            "splits": "bigint",
        },
    )


def elastic_net_coefficients(
    spark: SparkSession, source: str, feature_set: str = "all_lags"
) -> DataFrame:
    """Fit an elastic net on the full history and return its coefficients, which are 0 for unused features."""
    features = FEATURE_SETS[feature_set]
    model = ElasticNet(features).fit(
        select_model_inputs(read_labelled_history(spark, source), features)
    )
    objective = float(model.fitted("objective"))
    return create_local_dataframe(
        spark,
        (
            (term, coefficient, objective)
            for term, coefficient in model.coefficients().items()
        ),
        {"term": "string", "coefficient": "double", "objective": "double"},
    )


def forecast_error_by_weekday_hour(
    spark: SparkSession, source: str, feature_set: str = "quantity_sales"
) -> DataFrame:
    """Aggregate the elastic net's backtest errors by weekday and hour to show when it performs poorly."""
    features = FEATURE_SETS[feature_set]
    df, folds = load_rows_and_folds(spark, source, features)
    groups = backtest(df, ElasticNet(features), folds).predictions.groupBy(
        "day_of_week", "hour"
    )
    errors = groups.agg(
        F.avg(TARGET).alias("mean_actual"),
        F.avg(PREDICTION).alias("mean_predicted"),
        *error_metrics()
    )
    return errors.select(
        "day_of_week",
        "hour",
        "test_rows",
        "mean_actual",
        "mean_predicted",
        "mae",
        "rmse",
    )
