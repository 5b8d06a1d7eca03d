"""Test jobs against hand-calculated results for six order lines and eight store hours with ties and nulls."""

from datetime import date, datetime

import pytest
from pytest import approx

from tests.builders import line, sorted_tuples, write_tables
from tillcast.cli import all_jobs

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
HAM = {"quantity": 3, "pizza_category": None, "pizza_ingredients": "Ham, Ham"}
TOMATO = {"total_price": 50, "pizza_size": "S", "pizza_ingredients": "Tomato"}
LINE_WITH_NULLS = {
    "quantity": None,
    "pizza_category": "Veggie",
    "pizza_ingredients": None,
    "order_time": "09:59:59",
}
LINES = [
    line(1, quantity=2.5, total_price=30, pizza_size="S"),
    line(2, order_date="15-01-2024", order_time="13:30:00", **HAM),
    line(
        3,
        order_date="1/2/2024",
        total_price=None,
        pizza_size=None,
        received_at=datetime(2024, 1, 2),
    )
    | LINE_WITH_NULLS,
    line(4, order_date="soon", pizza_ingredients="Tomato"),
    line(5, store_id=2, order_date="1/15/2024", order_time="noon", **TOMATO),
    line(
        6,
        store_id=3,
        order_date="2/2/2024",
        total_price=0,
        pizza_size="L",
        received_at=datetime(2024, 2, 2),
    )
    | LINE_WITH_NULLS,
]
# Quantity sold in the noon hour, keyed by day of January 2024. The 1st and the 8th are Mondays.
DEMAND = {1: 2, 2: 4, 3: None, 4: 6, 5: 4, 6: 4, 8: 10}
NOONS = [datetime(2024, 1, day, 12) for day, quantity in DEMAND.items() if quantity]
FILES = ['﻿"a","b"', "n,x,t\n1,1,12:00:00\r\n-2,NaN,\nshort\n", None]
PARTIALLY_CHECKED_JOBS = [
    "model_feature_sets",
    "fold_standardized_features",
    "lag_target_correlation",
    "ingredient_need_by_weekday",
]


def test_outlier_hour_largest_order_breaks_ties_by_lowest_order_id(spark, tmp_path):
    baseline_lines = [line(hour, order_time=f"{hour}:00:00") for hour in range(13, 17)]
    outlier_lines = [
        line(8, quantity=5),
        line(7, quantity=5),
        line(6, order_id=None, quantity=9),
        line(5, quantity=None),
    ]
    actual_df = all_jobs()["outlier_hour_drivers"](
        spark, write_tables(tmp_path, order_lines=baseline_lines + outlier_lines)
    )
    assert sorted_tuples(actual_df) == [
        (1, datetime(2024, 1, 15, 12), 19, 1.0, 2, 7, 5)
    ]
