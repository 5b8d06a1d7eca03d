"""Test the physical plan properties that the jobs need in order to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tillcast.cli import all_jobs
from tillcast.models.calendar_trees import CELL_COUNT, CalendarModel
from tillcast.operators.features import (
    feature_table,
    store_features_by_month,
    store_hour_sums,
)
from tillcast.operators.requests import score_requests
from tillcast.schema import CALENDAR, HOURLY_HISTORY, ORDER_LINES, SCORE_REQUESTS, STORE
from tillcast.sources.tables import read_table

JOBS = all_jobs()

# Jobs that derive several results from the order lines, mapped to the columns they are allowed to read.
SINGLE_SCANS = {
    "category_size_share_report": "quantity total_price pizza_size pizza_category",
    "size_totals_with_subtotal": "quantity pizza_size",
    "store_share_against_chain": "store_id total_price pizza_size pizza_category",
    "monthly_category_size_crosstab": "order_date total_price pizza_size pizza_category",
    "sales_over_time_report": "order_date order_time quantity",
    "dropped_line_reconciliation": "order_date order_time quantity total_price",
    "approx_frequent_ingredients": "pizza_ingredients",
    "approx_price_fences": "total_price pizza_size pizza_category",
    "outlier_hour_drivers": "order_id store_id order_date order_time quantity",
}


def executed_nodes(df: DataFrame) -> list:
    """Run the query and return its physical plan nodes, including subqueries. Reused exchanges are leaves."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for child_plans in (node.children(), node.subqueries()):
                stack += [
                    child_plans.apply(index) for index in range(child_plans.size())
                ]
    return nodes


def names(df: DataFrame) -> list[str]:
    return [node.nodeName() for node in executed_nodes(df)]


@pytest.mark.parametrize("name", SINGLE_SCANS)
def test_order_lines_are_scanned_once_with_column_pruning(spark, small_sample, name):
    nodes = executed_nodes(JOBS[name](spark, small_sample))
    scans = [
        list(node.requiredSchema().fieldNames())
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
    ]
    assert scans == [SINGLE_SCANS[name].split()]
    assert not [
        node.nodeName()
        for node in nodes
        if re.search("Cartesian|NestedLoop|Python", node.nodeName())
    ]


def test_ingredient_need_by_weekday_scans_each_table_once(spark, small_sample):
    plan = names(JOBS["ingredient_need_by_weekday"](spark, small_sample))
    assert sum(name.startswith("Scan parquet") for name in plan) == 2


def test_all_lags_share_one_window_and_one_shuffle(spark, small_sample):
    plan = names(
        feature_table(read_table(spark, small_sample, HOURLY_HISTORY), [STORE])
    )
    assert (plan.count("Window"), plan.count("Exchange")) == (1, 1)


def test_store_features_from_order_lines_use_two_shuffles(spark, small_sample):
    plan = names(
        store_features_by_month(
            store_hour_sums(read_table(spark, small_sample, ORDER_LINES))
        )
    )
    assert (plan.count("Window"), plan.count("Exchange")) == (1, 2)


def test_top_n_limit_is_applied_before_shuffle(spark, small_sample):
    assert (
        names(JOBS["top_ingredients_per_store_month"](spark, small_sample)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_size_filter_is_pushed_down_to_scan(spark, small_sample):
    nodes = executed_nodes(JOBS["small_size_category_mix_report"](spark, small_sample))
    (scan,) = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    assert "EqualTo(pizza_size,S)" in scan.metadata().apply("PushedFilters")


def test_scoring_parses_json_once_without_python_udfs_or_shuffles(spark, small_sample):
    model = CalendarModel(CALENDAR, forecasts=[1.0] * CELL_COUNT)
    scored_df = score_requests(
        read_table(spark, small_sample, SCORE_REQUESTS), model
    ).filter("status = 'scored'")
    nodes = executed_nodes(scored_df)
    assert not [
        node.nodeName()
        for node in nodes
        if re.search("Exchange|Python|Join", node.nodeName())
    ]
    assert sum(node.simpleString(100).count("from_json(") for node in nodes) == 1


def test_uploads_are_parsed_without_a_shuffle(spark, small_sample):
    assert "Exchange" not in names(JOBS["order_file_rejects"](spark, small_sample))
