"""Store demand and ingredient forecasts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.calendar_trees import CalendarTrees
from tillcast.models.elastic_net import ElasticNet
from tillcast.models.per_store import forecast_trading_hours
from tillcast.models.recursive import forecast_recursively
from tillcast.operators.features import (
    select_model_inputs,
    with_calendar,
    with_continuous_lags,
)
from tillcast.operators.folds import build_time_folds
from tillcast.operators.ingredients import estimate_ingredient_portions
from tillcast.operators.upserts import replace_rows
from tillcast.plans.inputs import read_labelled_history, read_priced_lines
from tillcast.schema import BREAKDOWNS, CALENDAR, HOUR, STORE, TARGET, lag_names
from tillcast.sources.files import join_path
from tillcast.sources.snapshots import monthly_table
from tillcast.sources.workspace import materialize, resolve_output_folder


def next_week_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refit each store's calendar model on its full history and forecast next week's trading hours.

    The results are upserted into `forecasts`, keyed by store and hour.
    """
    forecasts = materialize(_forecast_next_week(spark, source))
    table_path = join_path(resolve_output_folder(spark, output), "forecasts")
    table = monthly_table(spark, table_path, dict(forecasts.dtypes), "forecast_hour")
    table.merge(
        forecasts, partial(replace_rows, keys=[STORE, "forecast_hour"]), cache=False
    )
    return forecasts


def next_week_ingredient_plan(spark: SparkSession, source: str) -> DataFrame:
    """Estimate next week's portions to order per store and day as forecast units times the store's ingredient mix.

    Unlike `ingredient_need_by_weekday`, this accounts for seasonality. Negative daily forecasts are clipped to zero.
    Stores with no ingredient mix keep their daily rows, with a null ingredient and null portions.
    """
    daily = _forecast_next_week(spark, source).groupBy(
        STORE, F.col("forecast_hour").cast("date").alias("forecast_date")
    )
    demand = materialize(
        daily.agg(
            F.greatest(F.sum("predicted_quantity"), F.lit(0.0)).alias("expected_units")
        )
    )
    portions = estimate_ingredient_portions(
        read_priced_lines(spark, source), demand, "forecast_date"
    )
    return demand.join(
        portions.drop("expected_units"), [STORE, "forecast_date"], "left"
    ).select(portions.columns)


def recursive_lag_forecast(
    spark: SparkSession, source: str, steps: int = 24
) -> DataFrame:
    """Recursively forecast each store's next trading hours with a global elastic net on calendar and lag features."""
    series = read_labelled_history(spark, source).select(STORE, HOUR, TARGET)
    train_df = with_calendar(with_continuous_lags(series, [TARGET]))
    model = ElasticNet((*CALENDAR, *lag_names([TARGET]))).fit(train_df)
    return forecast_recursively(series, model, steps)


def size_and_category_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit a calendar model for each size and category, and forecast the last sixth of the hours.

    Measures with no training data are forecast as 0.
    """
    history = read_labelled_history(spark, source)
    folds = build_time_folds(history)
    long_df = with_calendar(history).unpivot(
        [STORE, HOUR, *CALENDAR], list(BREAKDOWNS), "measure", "actual"
    )
    models = CalendarTrees(label="actual").fit_few(
        long_df.filter(folds.trains(folds.last)), "measure"
    )
    pred_cols = [
        F.when(F.col("measure") == measure, model.prediction())
        for measure, model in models.items()
    ]
    predicted = F.coalesce(*pred_cols, F.lit(0.0)).alias("predicted")
    return long_df.filter(folds.tests(folds.last)).select(
        STORE, HOUR, "measure", "actual", predicted
    )


def _forecast_next_week(spark: SparkSession, source: str) -> DataFrame:
    """Forecast demand per store for the 168 hours following the latest hour across all stores."""
    train_df = select_model_inputs(read_labelled_history(spark, source), CALENDAR)
    (latest_hour,) = train_df.agg(F.max(HOUR)).first()
    return forecast_trading_hours(
        CalendarTrees().fit_by(train_df, [STORE]), after=latest_hour or datetime.min
    )
