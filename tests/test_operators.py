"""Test time series folds, lags, IQR fences and metrics on small series with known results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, hourly_timestamps, sorted_tuples
from tillcast.operators import outliers
from tillcast.operators.evaluation import regression_metrics, residual
from tillcast.operators.features import with_continuous_lags, with_lags
from tillcast.operators.folds import (
    SeriesTooShort,
    find_short_series,
    build_time_folds,
    with_series_fold,
)
from tillcast.operators.joins import MAX_BROADCAST_ROWS, join_with_salting
from tillcast.operators.ordering import (
    INDEX,
    LENGTH,
    take_leading_fraction,
    build_time_range_filters,
    with_series_index,
)
from tillcast.schema import HOUR, STORE


def make_series_df(spark, values, step=100, store=1):
    hours = hourly_timestamps(datetime(2024, 1, 20), len(values), step)
    rows = [(store, hour, value) for hour, value in zip(hours, values)]
    return frame(
        spark, reversed(rows), **{STORE: "bigint", HOUR: "timestamp_ntz", "y": "double"}
    )


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_twenty_hours_yield_five_three_hour_test_folds(spark, time_type):
    df = make_series_df(spark, range(20)).union(
        make_series_df(spark, range(7), store=2)
    )
    df = df.withColumn(HOUR, F.col(HOUR).cast(time_type))
    folds = build_time_folds(df)
    fold_ranges_df = (
        folds.assign(df).groupBy("role", "fold").agg(F.min("y"), F.max("y"))
    )
    assert sorted_tuples(fold_ranges_df) == [
        *(("test", fold, 2 + 3 * fold, 4 + 3 * fold) for fold in range(1, 6)),
        *(("train", fold, 0, 1 + 3 * fold) for fold in range(1, 6)),
    ]
    assert [(fold.train_rows, fold.test_rows) for fold in folds] == [
        (10, 5),
        (15, 3),
        (18, 3),
        (21, 3),
        (24, 3),
    ]


def test_time_folds_reject_too_few_distinct_hours(spark):
    df = make_series_df(spark, range(5)).union(make_series_df(spark, range(5), store=2))
    with pytest.raises(SeriesTooShort, match="at least 6 distinct hours, found 5"):
        build_time_folds(df)
    assert len(build_time_folds(df, count=4).folds) == 4


def test_folds_are_assigned_per_series(spark):
    df = make_series_df(spark, range(8)).union(make_series_df(spark, range(5), store=2))
    assert [
        fold for _, fold in sorted_tuples(with_series_fold(df, [STORE]), "y", "fold")
    ] == [0, 0, 0, 1, 2, 3, 4, 5]
    assert sorted_tuples(find_short_series(df, [STORE])) == [(2, 5)]


@pytest.mark.parametrize("by", [[STORE], []])
def test_series_index_is_continuous_across_months(spark, by):
    df = make_series_df(spark, range(40))
    assert sorted_tuples(with_series_index(df, by), "y", INDEX, LENGTH) == [
        (index, index, 40) for index in range(40)
    ]
    assert sorted_tuples(take_leading_fraction(df.where("y < 14"), 0.8, by), "y") == [
        (index,) for index in range(11)
    ]


def test_lags_use_row_offsets_and_reset_per_month(spark):
    hours = [
        datetime(*day)
        for day in (
            (2023, 1, 2),
            (2023, 1, 30),
            (2023, 2, 1),
            (2024, 1, 1),
            (2024, 1, 2),
        )
    ]
    df = frame(
        spark, zip(hours, [1, 2, 3, None, 5]), **{HOUR: "timestamp_ntz", "y": "bigint"}
    )

    def collect_first_lags(**options) -> list[int]:
        return [
            lag
            for _, lag in sorted_tuples(
                with_lags(df, ["y"], by=[], **options), HOUR, "lag_y_1"
            )
        ]

    assert collect_first_lags() == [0, 1, 0, 0, 0]
    assert collect_first_lags(restart="month_of_year") == [0, 1, 0, 2, 0]
    assert collect_first_lags(fill=None) == [None, 1, None, None, None]


@pytest.mark.parametrize("stretch_rows", [2, 7, 4096])
def test_continuous_lags_cross_chunk_boundaries(spark, stretch_rows):
    lagged_df = with_continuous_lags(
        make_series_df(spark, range(1, 31)), ["y"], stretch_rows=stretch_rows
    )
    expected = [(y, max(y - 1, 0), max(y - 3, 0), max(y - 5, 0)) for y in range(1, 31)]
    assert sorted_tuples(lagged_df, "y", "lag_y_1", "lag_y_3", "lag_y_5") == expected


@pytest.mark.parametrize("by", [[STORE], []])
@pytest.mark.parametrize("last, flagged", [(100, [(100,)]), (14.5, [])])
def test_iqr_fences_are_inclusive(spark, by, last, flagged):
    df = make_series_df(spark, [*range(1, 10), last, None, float("nan")])
    assert sorted_tuples(outliers.iqr_fences(df, "y", by), *outliers.FENCES) == [
        (3.25, 7.75, -3.5, 14.5)
    ]
    assert (
        sorted_tuples(
            outliers.flag_outliers(df.dropna(), "y", by).where("is_outlier"), "y"
        )
        == flagged
    )
    assert outliers.drop_outliers(df, "y", by).count() == 10 - len(flagged)
    report = outliers.fence_report(df, "y", by).first()
    assert (report.kept_rows, report.removed_rows) == (10 - len(flagged), len(flagged))


def test_residuals_and_regression_metrics(spark):
    df = frame(
        spark,
        [(3, 2), (5, 5), (2, 4), (8, 5)],
        total_quantity="bigint",
        prediction="double",
    )
    assert df.select(residual()).collect() == [(1,), (0,), (-2,), (3,)]
    assert regression_metrics(df).first() == pytest.approx(
        (4, 3.5, 1.5, 1.8708), abs=1e-4
    )


@pytest.mark.parametrize("fact_count", [None, MAX_BROADCAST_ROWS + 1])
def test_salted_join_distributes_skewed_key_and_is_null_safe(spark, fact_count):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = shuffle_session.range(9000).withColumn(
        "key", F.expr("CASE WHEN id < 8000 THEN 1 WHEN id < 8500 THEN 2 END")
    )
    lookup_df = frame(
        shuffle_session, [(1, "one"), (None, "none")], key="int", fact="string"
    )
    joined_pdf = (
        join_with_salting(skewed_df, lookup_df, ["key"], "id", fact_count)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert joined_pdf.fact.value_counts().to_dict() == {"one": 8000, "none": 500}
    assert joined_pdf.task.value_counts().max() < 8500 / 3


@pytest.mark.parametrize("length", [0, 1, 2, 50])
def test_time_range_filters_match_each_row_once(spark, length):
    df = make_series_df(spark, range(50)).where(F.col("y") < length)
    matched = [
        y
        for condition in build_time_range_filters(df, HOUR, 3).values()
        for (y,) in sorted_tuples(df.where(condition), "y")
    ]
    assert matched == list(range(length))
