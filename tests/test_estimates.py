"""Check that sketch-based jobs stay within their error bounds of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import connect_duckdb
from tillcast.plans.outliers.fences import approx_price_fences
from tillcast.plans.quality.profile import (
    approx_column_cardinality,
    order_line_profile_report,
)
from tillcast.schema import ORDER_LINES


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def columns(source) -> dict[str, list]:
    """Return each column's sorted values, excluding nulls and NaN."""
    table = connect_duckdb(source).sql("FROM order_lines").to_arrow_table().to_pydict()
    return {
        name: sorted(value for value in values if value is not None and value == value)
        for name, values in table.items()
    }


def assert_approx_quantile(value, sorted_values: list, probability: float) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} is not one of the values"
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_profile_matches_exact_statistics(spark, source, columns):
    profiles = {
        row.column_name: row
        for row in order_line_profile_report(spark, source).collect()
    }
    types = {name: row.data_type for name, row in profiles.items()}
    assert types | {"received_at": "timestamp_ntz"} == ORDER_LINES.columns
    for name, row in profiles.items():
        values = [
            value
            for value in columns[name]
            if isinstance(value, str) or math.isfinite(value)
        ]
        assert row.value_count == len(values)
        if not values:
            assert set(row[3:]) == {None}
        elif row.data_type == "string":
            assert row[3:] == (*[None] * 7, values[0], values[-1])
        else:
            max_abs = max(map(abs, values))
            scaled = np.array(values, float) / max_abs
            assert (row.mean, row.stddev) == pytest.approx(
                (scaled.mean() * max_abs, scaled.std(ddof=1) * max_abs)
            )
            assert (row.min_number, row.max_number, row.min_text) == (
                float(values[0]),
                float(values[-1]),
                None,
            )
            for probability, quartile in (
                (0.25, row.p25),
                (0.5, row.p50),
                (0.75, row.p75),
            ):
                assert_approx_quantile(
                    quartile, [float(value) for value in values], probability
                )


def test_cardinality_estimates_are_within_tolerance(spark, source, columns):
    actual = approx_column_cardinality(spark, source).collect()
    assert [row.column_name for row in actual] == list(ORDER_LINES.columns)
    for name, value_count, estimate in actual:
        distinct_count = len(set(columns[name]))
        assert value_count == len(columns[name])
        assert estimate == (
            distinct_count
            if distinct_count < 100
            else pytest.approx(distinct_count, rel=0.03)
        )


def test_price_fences_follow_iqr_rule(spark, source):
    prices = defaultdict(list)
    price_expr = "TRY_CAST(total_price::VARCHAR AS DECIMAL(10, 2))"
    query = (
        f"SELECT pizza_category, pizza_size, {price_expr} FROM order_lines ORDER BY 3"
    )
    for category, size, price in connect_duckdb(source).sql(query).fetchall():
        if price is not None:
            prices[category, size].append(price)

    actual = approx_price_fences(spark, source).collect()
    assert len(actual) == len(prices)
    for row in actual:
        values, iqr_margin = prices[row[:2]], Decimal("1.5") * (row.q3 - row.q1)
        assert_approx_quantile(row.q1, values, 0.25)
        assert_approx_quantile(row.q3, values, 0.75)
        assert (row.line_count, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.outside_count == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )
