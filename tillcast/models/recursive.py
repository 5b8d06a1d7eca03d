"""Forecasting several steps ahead with a lag model, by feeding its predictions back in."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.elastic_net import LinearModel
from tillcast.operators.ordering import top_per_group
from tillcast.schema import HOUR, LAG_OFFSETS, STORE, TARGET, lag_name


def forecast_recursively(
    series: DataFrame,
    model: LinearModel,
    steps: int,
    offsets: Sequence[int] = LAG_OFFSETS,
) -> DataFrame:
    """Each store's next `steps` trading hours, from a model of the calendar and the target's lags.

    A trading hour is an hour of the day that occurs in the store's rows. A store shrinks to one row
    with its latest values, and the recursion is a fold over an array, so it needs no job per step.
    """
    reach = max(offsets)
    latest = top_per_group(
        series.select(STORE, HOUR, TARGET), [STORE], [F.desc(HOUR)], reach
    )
    by_age = [
        F.zeroifnull(F.max(F.when(F.col("position") == age + 1, F.col(TARGET))))
        for age in range(reach)
    ]
    known = F.array(*reversed(by_age)).cast("array<double>")
    recent = latest.groupBy(STORE).agg(F.max(HOUR).alias("last"), known.alias("known"))
    trading = series.groupBy(STORE).agg(
        F.expr(f"bit_or(shiftleft(1, hour({HOUR})))").alias("open_hours")
    )

    # Every day has a trading hour, so `steps` days are always enough.
    later = f"transform(sequence(1, {24 * steps}), ahead -> last + make_dt_interval(0, ahead))"
    coming = (
        f"slice(filter({later}, t -> bit_get(open_hours, hour(t)) = 1), 1, {steps})"
    )
    inputs = {"hour": "hour(t)", "month": "month(t)", "day_of_week": "dayofweek(t)"}
    inputs |= {
        lag_name(TARGET, offset): f"element_at(values, -{offset})" for offset in offsets
    }
    extended = f"aggregate(coming, known, (values, t) -> array_append(values, {model.formula(inputs)}))"

    stores = recent.join(trading, STORE).withColumn("coming", F.expr(coming))
    predicted = stores.withColumn(
        "predicted", F.slice(F.expr(extended), reach + 1, steps)
    )
    return predicted.select(
        STORE, F.posexplode(F.arrays_zip("coming", "predicted")).alias("index", "pair")
    ).select(
        STORE,
        (F.col("index") + 1).alias("step"),
        F.col("pair.coming").alias("forecast_hour"),
        F.col("pair.predicted").alias("predicted_quantity"),
    )
