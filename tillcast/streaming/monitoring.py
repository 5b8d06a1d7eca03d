"""Streaming monitors for demand outliers, forecast error and request health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.evaluation import PREDICTION, residual
from tillcast.operators.features import filter_labelled, select_model_inputs
from tillcast.operators.joins import join_with_salting
from tillcast.operators.lines import SALE_DATE
from tillcast.operators.mix import sum_by
from tillcast.operators.ordering import take_leading_fraction
from tillcast.operators.outliers import iqr_fences, is_outside
from tillcast.operators.requests import request_health
from tillcast.operators.upserts import MergeRule
from tillcast.plans.forecasting.training import load_or_train_model
from tillcast.plans.inputs import read_labelled_history
from tillcast.plans.outliers.fences import LEADING_FRACTION
from tillcast.schema import (
    CALENDAR,
    HOUR,
    HOURLY_HISTORY,
    SCORE_REQUESTS,
    STORE,
    TARGET,
)
from tillcast.sources import files
from tillcast.sources.sinks import write_table
from tillcast.sources.snapshots import monthly_table
from tillcast.streaming.runner import Pace, StreamRun


def outlier_alert_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    fraction: float = LEADING_FRACTION,
) -> DataFrame:
    """Append to `alerts` every store hour whose demand is outside the store's baseline IQR fences.

    The first run computes and saves `fences` from the earliest `fraction` (80% by default) of each store's hours;
    only later hours can alert. Subsequent runs reuse those fences, so results do not depend on arrival time.
    """
    run = StreamRun(spark, "alerts", output, trigger_config)
    if files.is_write_complete(spark, run.path("fences")):
        fences_df = spark.read.parquet(run.path("fences"))
    else:
        baseline_df = take_leading_fraction(
            read_labelled_history(spark, source).select(STORE, HOUR, TARGET),
            fraction,
            [STORE],
        )
        cutoffs_df = baseline_df.groupBy(STORE).agg(F.max(HOUR).alias("learnt_until"))
        fences_df = write_table(
            iqr_fences(baseline_df, TARGET, [STORE]).join(cutoffs_df, STORE),
            run.path("fences"),
        )

    labelled_df = filter_labelled(run.read(source, HOURLY_HISTORY))
    hourly_df = join_with_salting(
        labelled_df, fences_df, [STORE], spread_by=HOUR, fact_count=fences_df.count()
    )
    is_low = F.col(TARGET) < F.col("lower_fence")
    alerts_df = hourly_df.filter(
        (F.col(HOUR) > F.col("learnt_until")) & is_outside(TARGET)
    ).select(
        STORE,
        HOUR,
        TARGET,
        F.when(is_low, "low").otherwise("high").alias("direction"),
        F.when(is_low, F.col("lower_fence"))
        .otherwise(F.col("upper_fence"))
        .alias("fence"),
    )
    return run.append_to(run.name, alerts_df)


def forecast_error_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    models: str | None = None,
) -> DataFrame:
    """Maintain `daily_errors`: the saved model's out-of-sample error per store and day.

    Late data is always included. Each batch adds to running sums in the table, so the streaming query is
    stateless; `mae` and `rmse` are derived from those sums in the result.
    """
    run = StreamRun(spark, "daily_errors", output, trigger_config)
    model = load_or_train_model(spark, source, run.folder, models)
    predictions_df = model.transform(
        select_model_inputs(run.read(source, HOURLY_HISTORY), CALENDAR).filter(
            model.unseen()
        )
    )
    columns = dict(_daily_error_sums(predictions_df).dtypes)
    table = monthly_table(
        spark,
        run.path(run.name),
        columns,
        SALE_DATE,
        MergeRule("sum", (STORE, SALE_DATE)),
    )
    rmse = F.sqrt(F.col("squared_error") / F.col("hour_count"))
    # Cap MAE at RMSE, which it could exceed through floating-point noise when all errors have equal magnitude.
    mae = F.least(F.col("absolute_error") / F.col("hour_count"), rmse)
    daily_df = run.merge_into(table, predictions_df, _daily_error_sums)
    return daily_df.withColumns({"mae": mae, "rmse": rmse}).drop(
        "absolute_error", "squared_error"
    )


def request_health_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Maintain `request_health`: hourly counts of requests, rejections and implausible inputs.

    Requests that are logged late count toward the hour they were received. The state is only one row per
    hour, so no watermark is needed.
    """
    run = StreamRun(spark, "request_health", output, trigger_config)
    health_df = request_health(run.read(source, SCORE_REQUESTS))
    table = monthly_table(
        spark, run.path(run.name), dict(health_df.dtypes), "received_hour"
    )
    return run.upsert_into(table, health_df, ["received_hour"])


def _daily_error_sums(hours: DataFrame) -> DataFrame:
    return sum_by(
        hours,
        [STORE, F.col(HOUR).cast("date").alias(SALE_DATE)],
        hour_count=F.lit(1),
        actual=TARGET,
        predicted=PREDICTION,
        absolute_error=F.abs(residual()),
        squared_error=residual() ** 2,
    )
