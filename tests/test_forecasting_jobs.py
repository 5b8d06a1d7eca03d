"""Test the model jobs on the sample tables: by exact match where the result is unique, else by held-out accuracy."""

import json
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, odd_rows
from tests.brute_force import rmse
from tests.builders import (
    hourly_timestamps,
    run_in_parallel,
    line,
    make_store_hour,
    write_tables,
)
from tests.compare import connect_duckdb, sql_result
from tillcast.cli import all_jobs
from tillcast.schema import FEATURE_SETS, HOUR, REQUEST_FIELDS, STORE

JOBS = all_jobs()
MODEL_FITTING_JOBS = """
    model_comparison_grid boosted_trees_backtest rbf_kernel_backtest boosted_feature_importance
    final_model_training saved_model_round_trip last_fold_residuals outlier_filtered_backtest
    store_boosted_models boosting_round_curve next_week_forecast size_and_category_forecast
    request_scoring_batch request_scoring_stream forecast_error_stream lines_to_forecast_run
    forecast_range_coverage next_week_ingredient_plan
""".split()


@pytest.fixture(scope="module")
def result(spark, sample):
    futures = run_in_parallel(
        {
            name: partial(lambda job: job(spark, sample).toArrow(), JOBS[name])
            for name in MODEL_FITTING_JOBS
        }
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def rows(sample) -> pd.DataFrame:
    return brute_force.load_labelled_history(sample)


def overall_rmse(scores: pd.DataFrame, weight_col: str = "test_rows") -> float:
    return float(np.sqrt(np.average(scores.rmse**2, weights=scores[weight_col])))


def assert_valid_scores(scores: pd.DataFrame, history: pd.DataFrame) -> None:
    np.testing.assert_allclose(scores.rmse**2, scores.mse)
    assert (scores.mae <= scores.rmse).all()
    assert scores.test_rows.tolist() == [
        (history.fold == fold).sum() for fold in scores.fold
    ]
    unfiltered_train_counts = scores.train_rows + scores.get("removed_rows", 0)
    assert unfiltered_train_counts.tolist() == [
        (history.fold < fold).sum() for fold in scores.fold
    ]


def test_preserves_rows_for_unseen_hour_and_store_without_order_lines(spark, tmp_path):
    hours = [
        *hourly_timestamps(datetime(2024, 1, 1, 12), 5, step=24),
        datetime(2024, 1, 6, 20),
    ]
    source = write_tables(
        tmp_path,
        hourly_history=[make_store_hour(2, hour, 3) for hour in hours],
        order_lines=[line()],
    )
    assert JOBS["forecast_range_coverage"](spark, source).collect() == [
        (20, None, None, 1, None)
    ]
    plan = JOBS["next_week_ingredient_plan"](spark, source).select(
        STORE, "ingredient", "expected_units"
    )
    assert plan.collect() == [(2, None, 3.0)] * 6


def test_final_boosting_round_matches_saved_model_rmse(result):
    curve = result("boosting_round_curve").set_index("trees").sort_index()
    final_scores = result("final_model_training").set_index("fold").loc[5]
    assert curve.index.tolist() == list(range(1, 501))
    assert curve.train_rmse[500] < curve.train_rmse[50] < curve.train_rmse[1]
    assert curve.test_rmse[500] == pytest.approx(final_scores.rmse)
    assert (curve.train_rows == final_scores.train_rows).all() and (
        curve.test_rows == final_scores.test_rows
    ).all()


def test_feature_importance_ranks_hour_first(result):
    ranking = result("boosted_feature_importance").sort_values("position")
    assert sorted(ranking.feature) == sorted(FEATURE_SETS["all_lags"])
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    assert ranking.feature.iloc[0] == "hour"


def test_ingredient_plan_matches_forecast(result, sample):
    forecast = result("next_week_forecast")
    daily_totals = forecast.groupby(
        [STORE, forecast.forecast_hour.dt.date.rename("forecast_date")]
    ).predicted_quantity.sum()
    ingredient_mix = sql_result(JOBS["ingredient_need_by_weekday"], sample).to_pandas()
    keys = [STORE, "forecast_date", "ingredient"]
    expected = (
        daily_totals.reset_index()
        .merge(ingredient_mix.drop_duplicates([STORE, "ingredient"]))
        .sort_values(keys)
    )
    plan = result("next_week_ingredient_plan").sort_values(keys)
    assert set(plan[STORE]) == set(forecast[STORE])
    plan = plan[plan[STORE].isin(ingredient_mix[STORE])]
    assert plan[keys].values.tolist() == expected[keys].values.tolist()
    np.testing.assert_allclose(
        plan.expected_portions, expected.predicted_quantity * expected.portions_per_unit
    )


def test_stream_scoring_equals_batch_scoring(result, sample):
    stream_df = result("request_scoring_stream")
    columns = ["request_id", *REQUEST_FIELDS, "predicted_sales"]
    scored_df, rejected_df = (
        stream_df[stream_df.status == status] for status in ("scored", "rejected")
    )
    assert sorted(scored_df[columns].values.tolist()) == sorted(
        result("request_scoring_batch")[columns].values.tolist()
    )
    assert len(scored_df) + len(rejected_df) == len(
        connect_duckdb(sample).sql("FROM score_requests").fetchall()
    )
    assert rejected_df[columns[1:]].isna().all(axis=None)


def test_error_stream_aggregates_residuals_by_store_and_day(result):
    residuals = result("last_fold_residuals")
    daily_groups = residuals.groupby([STORE, residuals[HOUR].dt.date])
    daily_metrics = (
        result("forecast_error_stream").set_index([STORE, "sale_date"]).sort_index()
    )
    assert daily_metrics.hour_count.to_dict() == daily_groups.size().to_dict()
    np.testing.assert_allclose(
        daily_metrics[["actual", "predicted"]],
        daily_groups[["actual", "predicted"]].sum(),
    )
    np.testing.assert_allclose(daily_metrics.rmse, daily_groups.residual.apply(rmse))
    np.testing.assert_allclose(
        daily_metrics.mae,
        daily_groups.residual.apply(lambda errors: errors.abs().mean()),
    )


@pytest.fixture(scope="module", params=["odd", "six hours"])
def awkward_results(request, spark, odd, tmp_path_factory):
    source = odd
    if request.param == "six hours":
        hours = hourly_timestamps(datetime(2024, 1, 15, 12), 6, step=24)
        source = write_tables(
            tmp_path_factory.mktemp("six"),
            hourly_history=[make_store_hour(1, hour, 3, veggie=None) for hour in hours],
            order_lines=[line(order_date=f"{hour:%d/%m/%Y}") for hour in hours],
            score_requests=odd_rows.score_requests(),
        )
    return run_in_parallel(
        {
            name: partial(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in MODEL_FITTING_JOBS
        }
    )


@pytest.mark.parametrize("name", MODEL_FITTING_JOBS)
def test_edge_case_input_produces_finite_results(awkward_results, name):
    result_df = awkward_results[name].result().to_pandas()
    if name == "request_scoring_stream":
        result_df = result_df[result_df.status == "scored"]
    if name == "size_and_category_forecast":
        assert result_df.pop("actual").isna().any()
    if name == "next_week_ingredient_plan":
        result_df = result_df.dropna(subset="ingredient")
    assert len(result_df) and np.isfinite(result_df.select_dtypes("number")).all(
        axis=None
    )
