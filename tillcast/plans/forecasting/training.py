"""Jobs that train and save the demand models used for scoring."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.models.backtest import backtest
from tillcast.models.base import FittedModel
from tillcast.models.calendar_trees import CalendarTrees, all_cells
from tillcast.models.catalog import MODEL_TYPES
from tillcast.models.per_store import predict_by_store
from tillcast.operators.evaluation import PREDICTION, error_metrics, residual
from tillcast.operators.features import select_model_inputs
from tillcast.operators.folds import (
    FOLD,
    FOLD_COUNT,
    TimeFolds,
    find_short_series,
    with_series_fold,
)
from tillcast.operators.outliers import drop_outliers
from tillcast.plans.forecasting.backtests import model_comparison_grid
from tillcast.plans.inputs import (
    read_labelled_history,
    load_rows_and_folds,
    materialize_training_rows,
)
from tillcast.schema import CALENDAR, STORE, TARGET
from tillcast.sources.files import join_path, exists
from tillcast.sources.model_store import (
    load_model,
    model_path,
    save_model,
    save_store_models,
)
from tillcast.sources.sinks import publish_report
from tillcast.sources.workspace import resolve_output_folder

MODELS = "models"


def final_model_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "final",
    remove_outliers: bool = False,
    refit: bool = False,
) -> DataFrame:
    """Backtest the calendar model, save the last fold's model under `models`, and publish `fold_scores`.

    `source` may also be an exported feature file. With `mode="evaluate"`, all model types and feature
    sets are compared instead, and no model is saved. The last fold holds out the most recent sixth of the
    hours; set `refit` to save a model trained on the full history instead.
    """
    if mode == "evaluate":
        return publish_report(
            model_comparison_grid(spark, source, remove_outliers),
            output,
            "model_comparison",
        )
    if mode != "final":
        raise ValueError(f"mode must be 'final' or 'evaluate', not {mode!r}")
    df, folds = load_rows_and_folds(spark, source)
    result = backtest(df, CalendarTrees(), folds, remove_outliers)
    if refit:
        model = CalendarTrees().fit(
            drop_outliers(df, TARGET) if remove_outliers else df
        )
    else:
        model = result.models[folds.last.number].holding_out(folds.last.test_start)
    save_model(spark, model, join_path(resolve_output_folder(spark, output), MODELS))
    return publish_report(result.scores, output, "fold_scores")


def saved_model_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and reload each model type, reporting predictions before and after for all calendar feature combinations."""
    model_dir = join_path(resolve_output_folder(spark, output), MODELS)
    df, folds = load_rows_and_folds(spark, source)
    train_df = materialize_training_rows(
        df.filter(folds.trains(folds.last)), folds.last.train_rows
    )
    calendar_grid = all_cells(spark)

    def round_trip(model_type: str) -> DataFrame:
        model = (
            MODEL_TYPES[model_type](CALENDAR)
            .fit(train_df)
            .holding_out(folds.last.test_start)
        )
        save_model(spark, model, model_dir, model_type)
        before = model.transform(calendar_grid).select(
            *reversed(CALENDAR), F.col(PREDICTION).alias("predicted_before")
        )
        after = load_model(spark, model_dir, model_type).transform(before)
        return after.select(
            F.lit(model_type).alias("model"),
            *CALENDAR,
            "predicted_before",
            F.col(PREDICTION).alias("predicted_after"),
        )

    results = run_concurrently(
        spark,
        {model_type: partial(round_trip, model_type) for model_type in MODEL_TYPES},
    )
    return publish_report(
        reduce(DataFrame.unionByName, results.values()), output, "reloaded_predictions"
    )


def store_boosted_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and save a calendar model per store, and evaluate it on the last sixth of the store's hours.

    Use `load_store_model` to load one from `models`. Stores with too few hours to split are listed in `short_stores`.
    """
    output_dir = resolve_output_folder(spark, output)
    df = select_model_inputs(read_labelled_history(spark, source), CALENDAR)
    publish_report(find_short_series(df, [STORE]), output_dir, "short_stores")

    folds_df = with_series_fold(df, [STORE])
    is_test = F.col(FOLD) == FOLD_COUNT
    models = save_store_models(
        CalendarTrees().fit_by(folds_df.filter(~is_test), [STORE]),
        join_path(output_dir, MODELS),
    )
    baseline_rmse = F.sqrt(F.avg(residual(predicted="train_mean") ** 2)).alias(
        "baseline_rmse"
    )
    predictions = predict_by_store(folds_df.filter(is_test), models)
    scores = (
        predictions.groupBy(STORE, "train_rows")
        .agg(*error_metrics(), baseline_rmse)
        .drop("mse")
    )
    return publish_report(scores, output, "store_scores", order=[STORE])


def fit_final_model(df: DataFrame, folds: TimeFolds) -> FittedModel:
    """Fit the model that `final_model_training` saves, without backtesting the earlier folds."""
    return (
        CalendarTrees()
        .fit(df.filter(folds.trains(folds.last)))
        .holding_out(folds.last.test_start)
    )


def load_or_train_model(
    spark: SparkSession, source: str, output_dir: str, model_dir: str | None
) -> FittedModel:
    """Load the model from `model_dir`, or if that is None, use the job's own model, trained on its first run.

    In both cases, a corrupt model raises an error and is never overwritten by retraining.
    """
    if model_dir is None:
        model_dir = join_path(output_dir, MODELS)
        if not exists(spark, model_path(model_dir)):
            save_model(
                spark, fit_final_model(*load_rows_and_folds(spark, source)), model_dir
            )
    return load_model(spark, model_dir)
