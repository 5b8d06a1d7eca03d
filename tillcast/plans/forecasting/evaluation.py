"""End-to-end evaluation jobs: backtests on an exported feature file and champion/challenger model promotion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.backtest import with_and_without_outliers
from tillcast.models.catalog import GRID_LABELS, MODEL_TYPES, estimator_grid
from tillcast.operators.evaluation import PREDICTION, regression_metrics, residual
from tillcast.operators.features import (
    hourly_rollup,
    filter_labelled,
    select_model_inputs,
)
from tillcast.operators.folds import FOLD, build_time_folds
from tillcast.operators.requests import distinct_inputs
from tillcast.operators.upserts import STORE_HOUR, replace_rows
from tillcast.plans.features.tables import CHAIN_FEATURES, hourly_feature_export
from tillcast.plans.forecasting.scoring import request_scoring_batch
from tillcast.plans.forecasting.training import (
    MODELS,
    fit_final_model,
    load_or_train_model,
)
from tillcast.plans.inputs import materialize_training_rows
from tillcast.schema import (
    CALENDAR,
    FEATURE_SETS,
    HOUR,
    HOURLY_HISTORY,
    ORDER_LINES,
    SCORE_REQUESTS,
    STORE,
    TARGET,
)
from tillcast.sources.csv_files import read_features, write_csv
from tillcast.sources.files import join_path
from tillcast.sources.model_store import promote_model
from tillcast.sources.sinks import write_table
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)

# Maps each outlier mode to whether outliers are removed from the training data.
OUTLIER_MODES = {"keep": False, "remove": True}


def feature_file_evaluation_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: Sequence[str] = tuple(MODEL_TYPES),
    feature_sets: Sequence[str] = tuple(FEATURE_SETS),
    outliers: Sequence[str] = tuple(OUTLIER_MODES),
    export: bool = True,
) -> DataFrame:
    """Export the chain-level feature file, backtest models using its precomputed lags, and return all residuals.

    If `export` is false, `source` is a previously exported feature file. Writes all test predictions to
    `residuals`, each fit's error metrics and removed row count to `evaluation_scores`, and the last fold's
    predictions, in time order, to `last_fold_residuals`. No model is saved.
    """
    output_dir = resolve_output_folder(spark, output)
    if export:
        hourly_feature_export(spark, source, output_dir)
    features_df = filter_labelled(
        read_features(
            spark, join_path(output_dir, CHAIN_FEATURES) if export else source
        )
    )
    folds = build_time_folds(features_df)
    df = materialize_training_rows(features_df, folds.row_count)
    estimators = estimator_grid(models, feature_sets)
    outlier_flags = [OUTLIER_MODES[mode] for mode in outliers]
    predictions, count_cols = with_and_without_outliers(
        estimators, GRID_LABELS, df, folds, outlier_flags
    )

    key_cols = [*GRID_LABELS, "filtered"]
    value_cols = [
        F.col(TARGET).alias("actual"),
        F.col(PREDICTION).alias("predicted"),
        residual().alias("residual"),
    ]
    residuals = write_table(
        predictions.select(*key_cols, HOUR, FOLD, *value_cols),
        join_path(output_dir, "residuals"),
    )
    release_materialized(df)
    scores = regression_metrics(
        residuals, [*key_cols, FOLD], "actual", "predicted"
    ).select("*", *count_cols)
    write_csv(
        scores.orderBy(*key_cols, FOLD), join_path(output_dir, "evaluation_scores")
    )
    last_fold_df = residuals.filter(F.col(FOLD) == folds.last.number)
    write_csv(
        last_fold_df.orderBy(*key_cols, HOUR),
        join_path(output_dir, "last_fold_residuals"),
    )
    return residuals


def model_promotion_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    dialect: str = "day_first",
) -> DataFrame:
    """Compare the current model with a retrained candidate, then score requests with the better one.

    The candidate is trained on the history and order lines, holding out the last sixth of their hours to evaluate
    both models. It is promoted in `models` only if its RMSE is lower. The winning model's predictions are written
    to `responses`, as in `request_scoring_batch`. Returns both models' predictions for each distinct request input.
    """
    output_dir = resolve_output_folder(spark, output)
    current = load_or_train_model(spark, source, output_dir, models)
    models = models or join_path(output_dir, MODELS)
    sales = hourly_rollup(read_table(spark, source, ORDER_LINES), [STORE], dialect)
    df = materialize(
        select_model_inputs(
            replace_rows(read_table(spark, source, HOURLY_HISTORY), sales, STORE_HOUR),
            CALENDAR,
        )
    )
    folds = build_time_folds(df)
    candidate = fit_final_model(df, folds)

    pred_cols = {
        "current_prediction": current.prediction(),
        "candidate_prediction": candidate.prediction(),
    }
    test_df = df.filter(folds.tests(folds.last)).withColumns(pred_cols)
    current_rmse, candidate_rmse = test_df.agg(
        *(F.sqrt(F.avg(residual(predicted=c) ** 2)) for c in pred_cols)
    ).first()
    release_materialized(df)
    if promoted := candidate_rmse < current_rmse:
        promote_model(spark, candidate, models)
    request_scoring_batch(spark, source, output_dir, models)

    inputs = distinct_inputs(read_table(spark, source, SCORE_REQUESTS)).withColumns(
        pred_cols
    )
    return inputs.withColumns(
        {
            "predicted_sales": F.col(
                "candidate_prediction" if promoted else "current_prediction"
            ),
            "test_rows": F.lit(folds.last.test_rows).cast("bigint"),
            "current_rmse": F.lit(current_rmse),
            "candidate_rmse": F.lit(candidate_rmse),
            "promoted": F.lit(promoted),
        }
    )
