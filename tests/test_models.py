"""Test the estimators against brute-force reference implementations on synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tests.builders import frame, meal_peak_history, make_table_df
from tillcast.models.boosting import BoostingParams
from tillcast.models.calendar_trees import CalendarTrees
from tillcast.operators.features import select_model_inputs
from tillcast.plans.inputs import read_labelled_history
from tillcast.schema import FEATURE_SETS, HOURLY_HISTORY
from tillcast.sources.workspace import materialize

QUANTITY_SALES_FEATURES = FEATURE_SETS["quantity_sales"]

# The brute-force reference cannot reproduce the row sampling, and its exhaustive split search is slow.
UNSAMPLED = BoostingParams(trees=40, row_sample=1.0)


@pytest.fixture(scope="module")
def odd_rows(spark, odd):
    return materialize(
        select_model_inputs(read_labelled_history(spark, odd), FEATURE_SETS["all_lags"])
    )


@pytest.fixture(scope="module")
def peaks(spark):
    return materialize(
        select_model_inputs(
            make_table_df(spark, HOURLY_HISTORY, meal_peak_history()),
            QUANTITY_SALES_FEATURES,
        )
    )


def test_default_boosting_params():
    assert BoostingParams() == BoostingParams(
        500, 3, 0.05, 0.8, 0.8, min_leaf_rows=10, leaf_l1=0.1, leaf_l2=1.0, seed=42
    )


@pytest.fixture(scope="module")
def many_rows() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.integers(-20, 20, size=(4800, 4)), columns=list("abcd"))
    return pdf.assign(
        y=5 * np.sin(pdf.a / 5) + pdf.b / 3 * (pdf.c > 0) + rng.normal(size=4800)
    )


def test_calendar_inputs_are_truncated_and_clamped(spark, peaks):
    pairs = [
        ((12.9, 3.5, 6.2), (12, 3, 6)),
        ((99, 1e300, 8), (23, 12, 7)),
        ((-0.5, 0, -1e300), (0, 1, 1)),
    ]
    input_df = frame(
        spark,
        [row for pair in pairs for row in pair],
        hour="double",
        month="double",
        day_of_week="double",
    )
    predictions = [
        row.prediction
        for row in CalendarTrees().fit(peaks).transform(input_df).collect()
    ]
    assert predictions[0::2] == predictions[1::2]
    assert predictions[0] == pytest.approx(21.9, abs=1)
