"""Incrementally updated totals that accept arbitrarily late data.

Hours and days are never finalized, so a watermark could not evict anything from a state store. The output
table holds the state instead: each batch is aggregated separately, and only the affected rows are written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import hourly_rollup
from tillcast.operators.ingredients import item_demand
from tillcast.operators.lines import SALE_DATE, UNITS, with_amounts, with_sale_date
from tillcast.operators.upserts import STORE_HOUR, MergeRule, recompute_lags
from tillcast.schema import (
    HOURLY_HISTORY,
    INGREDIENTS,
    ORDER_LINES,
    SALE_COLUMNS,
    STORE,
    TOTALS,
    hourly_column_types,
    lag_names,
)
from tillcast.sources.snapshots import monthly_table
from tillcast.streaming.runner import Pace, StreamRun


def hourly_rollup_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    dialect: str = "day_first",
) -> DataFrame:
    """Aggregate incoming order lines into `hourly_totals` by store and hour."""
    run = StreamRun(spark, "hourly_totals", output, trigger_config)
    lines_df = (
        run.read(source, ORDER_LINES).select(STORE, *SALE_COLUMNS).drop(INGREDIENTS)
    )
    table = monthly_table(
        spark,
        run.path(run.name),
        HOURLY_HISTORY.columns,
        rule=MergeRule("sum", STORE_HOUR),
    )
    return run.merge_into(
        table, lines_df, partial(hourly_rollup, by=[STORE], dialect=dialect)
    )


def daily_ingredient_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    dialect: str = "day_first",
) -> DataFrame:
    """Maintain `daily_ingredients`: usage per ingredient and sale date across all stores."""
    run = StreamRun(spark, "daily_ingredients", output, trigger_config)
    lines_df = with_amounts(
        with_sale_date(run.read(source, ORDER_LINES), dialect)
    ).select(SALE_DATE, INGREDIENTS, UNITS)
    columns = {SALE_DATE: "date", "ingredient": "string", "quantity": "bigint"}
    table = monthly_table(
        spark,
        run.path(run.name),
        columns,
        SALE_DATE,
        MergeRule("sum", (SALE_DATE, "ingredient")),
    )
    return run.merge_into(table, lines_df, partial(item_demand, by=[SALE_DATE]))


def hourly_lag_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Update `hourly_lags` as hourly data arrives, recomputing subsequent lags when an hour arrives late."""
    run = StreamRun(spark, "hourly_lags", output, trigger_config)
    hourly_df = run.read(source, HOURLY_HISTORY).select(*STORE_HOUR, *TOTALS)
    columns = hourly_column_types(*hourly_df.columns, *lag_names(TOTALS))
    table = monthly_table(
        spark, run.path(run.name), columns, rule=MergeRule("newest", STORE_HOUR)
    )
    return run.merge_into(
        table,
        hourly_df,
        lambda batch_df: recompute_lags(table.read_around(batch_df, STORE), batch_df),
    )
