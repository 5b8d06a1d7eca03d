"""Ingredient demand reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.operators.ingredients import (
    item_demand,
    compute_item_pair_lift,
    estimate_ingredient_portions,
)
from tillcast.operators.joins import with_scalars
from tillcast.operators.lines import SALE_DATE, UNITS, with_amounts, with_sale_date
from tillcast.operators.mix import sum_by
from tillcast.operators.ordering import top_per_group
from tillcast.plans.inputs import read_labelled_history, read_priced_lines
from tillcast.schema import HOUR, INGREDIENTS, ORDER_LINES, STORE, TARGET
from tillcast.sources.tables import read_table


def ingredient_demand_report(
    spark: SparkSession,
    source: str,
    list_column: str = INGREDIENTS,
    threshold: float = 0,
) -> DataFrame:
    """Return the number of pizzas that used each ingredient, keeping totals strictly above `threshold`."""
    lines = read_table(
        spark, source, ORDER_LINES.including(list_column.lower(), "string")
    )
    return item_demand(with_amounts(lines), items=list_column, above=threshold)


def ingredient_pair_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lift of each ingredient pair, excluding refunds.

    A `lift` above 1 means the pair is sold together more often than expected by chance.
    """
    return compute_item_pair_lift(read_priced_lines(spark, source))


def top_ingredients_per_store_month(
    spark: SparkSession, source: str, count: int = 10, dialect: str = "day_first"
) -> DataFrame:
    """Return the `count` most used ingredients for each store and month."""
    keys = [STORE, "month_start"]
    lines = with_sale_date(read_priced_lines(spark, source), dialect).withColumn(
        "month_start", month_start(SALE_DATE)
    )
    top = top_per_group(
        item_demand(lines, keys, above=0),
        keys,
        [F.desc("quantity"), F.asc("ingredient")],
        count,
    )
    return top.select(*keys, "position", "ingredient", "quantity")


def approx_frequent_ingredients(
    spark: SparkSession, source: str, one_in: int = 200
) -> DataFrame:
    """Return the ingredients that account for at least `1 / one_in` of all ingredient occurrences.

    An approximation would suffice, but grouping identical ingredient lists makes the exact count cheaper.
    """
    counts = item_demand(read_table(spark, source, ORDER_LINES), measure=F.lit(1))
    counts_with_total = with_scalars(counts, sum_by(counts, [], total_items="quantity"))
    frequent = counts_with_total.filter(
        F.col("quantity") * one_in >= F.col("total_items")
    )
    return frequent.withColumnRenamed("quantity", "estimated_count")


def ingredient_need_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Estimate portions to stock per store and weekday as average units times the store's ingredient mix."""
    daily = sum_by(
        read_labelled_history(spark, source),
        [STORE, F.col(HOUR).cast("date").alias("day")],
        units=TARGET,
    )
    averages = daily.groupBy(STORE, F.dayofweek("day").alias("day_of_week")).agg(
        F.avg(UNITS).alias("expected_units")
    )
    return estimate_ingredient_portions(
        read_priced_lines(spark, source), averages, "day_of_week"
    )
