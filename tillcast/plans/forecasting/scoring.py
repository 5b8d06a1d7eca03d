"""Batch scoring of forecast requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.evaluation import PREDICTION
from tillcast.operators.requests import score_requests, distinct_inputs, parse_requests
from tillcast.plans.features.tables import CHAIN_FEATURES, hourly_feature_export
from tillcast.plans.forecasting.training import (
    MODELS,
    final_model_training,
    load_or_train_model,
)
from tillcast.schema import REQUEST_FIELDS, SCORE_REQUESTS
from tillcast.sources.files import join_path
from tillcast.sources.model_store import load_model
from tillcast.sources.sinks import write_table
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize, resolve_output_folder

STAGES = ("export", "train", "score")


def request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return each request's three parsed fields and its validation error, if any."""
    return parse_requests(read_table(spark, source, SCORE_REQUESTS)).drop(
        "request_body"
    )


def request_scoring_batch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score all requests with the model saved in `models`, and return the valid ones with their responses.

    Requests are parsed once and written to `responses` as JSON Lines: predictions under `status=scored`, and invalid
    requests with their error under `status=rejected`. If `models` is omitted, the first run trains and saves a model.
    """
    output_dir = resolve_output_folder(spark, output)
    model = load_or_train_model(spark, source, output_dir, models)
    results = materialize(
        score_requests(read_table(spark, source, SCORE_REQUESTS), model)
    )
    is_scored = F.col("status") == "scored"
    responses = results.withColumns(
        {
            "input": F.when(is_scored, F.struct(*REQUEST_FIELDS)),
            "request_body": F.when(~is_scored, F.col("request_body")),
        }
    ).drop(*REQUEST_FIELDS)
    path = join_path(output_dir, "responses")
    responses.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("status").json(path)

    response_json = F.to_json(F.struct("input", "predicted_sales")).alias("response")
    return responses.filter(is_scored).select(
        "request_id", "input.*", "predicted_sales", response_json
    )


def lines_to_forecast_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run the pipeline from raw order lines to predictions, with one row per distinct request input.

    `export` writes the feature file, `train` fits and saves a model on it, and `score` predicts with the reloaded
    model. Stages communicate only through files, so each can run independently. Returns the last stage's result.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(
            f"stages must be among {', '.join(STAGES)}, not {list(stages)}"
        )
    output_dir = resolve_output_folder(spark, output)
    if "export" in stages:
        result = hourly_feature_export(spark, source, output_dir)
    if "train" in stages:
        result = final_model_training(
            spark, join_path(output_dir, CHAIN_FEATURES), output_dir
        )
    if "score" in stages:
        result = _score_distinct_inputs(spark, source, output_dir)
    return result


def _score_distinct_inputs(
    spark: SparkSession, source: str, output_dir: str
) -> DataFrame:
    model = load_model(spark, join_path(output_dir, MODELS))
    inputs = distinct_inputs(read_table(spark, source, SCORE_REQUESTS))
    predictions = model.transform(inputs).withColumnRenamed(
        PREDICTION, "predicted_sales"
    )
    return write_table(predictions, join_path(output_dir, "answers"))
