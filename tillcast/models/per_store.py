"""Inference with a table of calendar models, one row per store, without collecting it to the driver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import add_hours, timestamp_ntz_literal
from tillcast.models.calendar_trees import CELL, cell_formula
from tillcast.operators.evaluation import PREDICTION
from tillcast.operators.features import with_calendar
from tillcast.schema import CALENDAR_RANGES, STORE

HOURS_PER_WEEK = 168


def predict_by_store(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add `prediction`, `train_rows` and `train_mean` from the model for each row's store.

    Joining on store and calendar cell distributes a large store across many tasks. The join must not
    broadcast: Spark would estimate the size from the model table, ignoring the 2,016-fold explode.
    """
    cells = models.select(
        STORE,
        "train_rows",
        "train_mean",
        F.posexplode("forecasts").alias(CELL, PREDICTION),
    )
    return (
        df.withColumn(CELL, F.expr(cell_formula()))
        .join(cells.hint("merge"), [STORE, CELL])
        .drop(CELL)
    )


def forecast_trading_hours(
    models: DataFrame, after: datetime, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forecast each store's upcoming hours, limited to (weekday, hour) pairs seen in its training data."""
    horizon = models.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours)))
    )
    forecast_hour = add_hours(timestamp_ntz_literal(after), F.col("_ahead"))
    features = with_calendar(
        horizon.withColumn("forecast_hour", forecast_hour), "forecast_hour"
    )
    row_count_sql = " + ".join(
        f"cell_rows[{cell_formula(month=month)}]" for month in CALENDAR_RANGES["month"]
    )
    return features.filter(F.expr(row_count_sql) > 0).select(
        STORE,
        "forecast_hour",
        F.expr(f"forecasts[{cell_formula()}]").alias("predicted_quantity"),
    )
