"""Score forecast requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.requests import RESPONSE_COLUMNS, score_requests
from tillcast.plans.forecasting.training import load_or_train_model
from tillcast.schema import SCORE_REQUESTS
from tillcast.streaming.runner import Pace, StreamRun


def request_scoring_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    models: str | None = None,
) -> DataFrame:
    """Score every request with the model saved in `models`, which is loaded once at startup.

    Forecasts are written to `answered_requests` under `status=scored`, and malformed requests with their error
    under `status=rejected`. Without `models`, the first run trains and saves a model.
    """
    run = StreamRun(spark, "answered_requests", output, trigger_config)
    model = load_or_train_model(spark, source, run.folder, models)
    responses_df = score_requests(run.read(source, SCORE_REQUESTS), model)
    return run.append_to(run.name, responses_df, partition_by=["status"]).select(
        *RESPONSE_COLUMNS
    )
