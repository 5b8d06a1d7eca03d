"""Test sources, saved models and stored tables, including reruns, failure recovery and corrupt files."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.builders import (
    frame,
    hourly_timestamps,
    line,
    meal_peak_history,
    make_store_hour,
    sorted_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_table, sql_result
from tests.stops import stopped_before_commit
from tillcast.models.calendar_trees import CalendarTrees
from tillcast.operators.features import select_model_inputs
from tillcast.operators.upserts import MergeRule, add_rows
from tillcast.plans.features.tables import feature_file_round_trip, store_feature_table
from tillcast.plans.features.upserts import late_line_feature_upsert
from tillcast.plans.forecasting.forecasts import next_week_forecast
from tillcast.plans.forecasting.scoring import (
    lines_to_forecast_run,
    request_scoring_batch,
)
from tillcast.plans.forecasting.training import (
    final_model_training,
    store_boosted_models,
)
from tillcast.plans.inputs import read_labelled_history
from tillcast.plans.loading.lines import latest_line_upsert, typed_order_lines
from tillcast.plans.loading.uploads import order_file_ingest, order_file_rejects
from tillcast.plans.outliers.fences import fold_outlier_removal, outlier_hour_drivers
from tillcast.plans.quality.audits import store_date_order
from tillcast.plans.reports.ingredients import ingredient_demand_report
from tillcast.schema import CALENDAR, HOUR, HOURLY_HISTORY, ORDER_LINES, STORE
from tillcast.sources import snapshots
from tillcast.sources.csv_files import HeaderMismatch, read_csv, read_features
from tillcast.sources.model_store import ModelUnreadable, load_model, load_store_model
from tillcast.sources.sinks import publish_report
from tillcast.sources.snapshots import Batch, SnapshotTable, read_snapshot
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialize,
    release_materialized,
    get_shared_folder,
)


def test_csv_columns_resolve_by_name_and_invalid_values_become_null(spark, tmp_path):
    (tmp_path / "order_lines.csv").write_text(
        "pizza_size,till,total_price,quantity,pizza_category,order_time,order_date,pizza_ingredients\n"
        'S ,7,lots,2.5,"",12:00:00,soon,"The ""Works"", Ham"\n'
        ",7,9.5\n"
    )
    assert read_table(spark, str(tmp_path), ORDER_LINES).collect() == [
        (0, "soon", "12:00:00", 2.5, None, "S ", "", 'The "Works", Ham'),
        (0, None, None, None, 9.5, None, None, None),
    ]


def test_history_round_trips_through_pandas_csv_export(spark, odd, tmp_path):
    history_df = read_table(spark, odd, HOURLY_HISTORY)
    history_df.toArrow().to_pandas().rename(columns=str.capitalize).to_csv(
        tmp_path / "hours.csv"
    )
    assert sorted_tuples(
        read_table(spark, str(tmp_path / "hours.csv"), HOURLY_HISTORY)
    ) == sorted_tuples(history_df)


def test_ingredient_report_accepts_custom_list_column(spark, tmp_path):
    (tmp_path / "order_lines.csv").write_text(
        f'{odd_rows.HEADER},extras\n{odd_rows.RECORD},"Dip, Cola"\n'
    )
    assert sorted_tuples(ingredient_demand_report(spark, str(tmp_path), "extras")) == [
        ("Cola", 2),
        ("Dip", 2),
    ]


def test_read_table_raises_on_header_mismatch_or_missing_path(spark, tmp_path):
    (tmp_path / "other.csv").write_text("order_date,amount\n1/1/2024,5\n")
    with pytest.raises(HeaderMismatch, match="lacks order_time, quantity"):
        read_table(spark, str(tmp_path / "other.csv"), ORDER_LINES)
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "nowhere"), ORDER_LINES)


@pytest.mark.parametrize("name", ["hourly_history.parquet", "hours.parquet"])
def test_parquet_schema_is_validated_regardless_of_filename(spark, odd, tmp_path, name):
    history = pq.read_table(Path(odd) / "hourly_history.parquet")
    pq.write_table(history.drop_columns(STORE), tmp_path / name)
    store_counts_df = (
        read_table(spark, str(tmp_path / name), HOURLY_HISTORY).groupBy(STORE).count()
    )
    assert sorted_tuples(store_counts_df) == [(0, len(history))]
    pq.write_table(history.drop_columns("total_quantity"), tmp_path / name)
    with pytest.raises(HeaderMismatch, match="lacks total_quantity"):
        read_table(spark, str(tmp_path / name), HOURLY_HISTORY)


def test_minimal_csv_is_typed_and_other_jobs_report_missing_columns(spark, tmp_path):
    (tmp_path / "order_lines.csv").write_text(f"{odd_rows.HEADER}\n{odd_rows.RECORD}\n")
    typed_df = typed_order_lines(spark, str(tmp_path))
    assert sorted_tuples(typed_df, "line_id", STORE, "quantity", "ingredients") == [
        (None, 0, 2, ["Tomato", "Cheese"])
    ]
    missing_columns_by_job = {
        outlier_hour_drivers: "order_id",
        store_date_order: "received_at",
        latest_line_upsert: "line_id, received_at",
        late_line_feature_upsert: "received_at",
    }
    for job, columns in missing_columns_by_job.items():
        with pytest.raises(HeaderMismatch, match=f"lacks {columns}$"):
            job(spark, str(tmp_path))


def test_published_report_is_computed_once(spark, tmp_path):
    report_df = spark.range(5).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS drawn"
    )
    assert sorted_tuples(
        publish_report(report_df, str(tmp_path), "lots")
    ) == sorted_tuples(read_csv(spark, str(tmp_path / "lots")))


def test_release_deletes_only_materialized_tables(spark, odd):
    source_df = read_table(spark, odd, HOURLY_HISTORY)
    materialized_df = materialize(source_df)
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, materialized_df)
    ]
    release_materialized(source_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_read_features_rejects_mismatched_headers(spark, odd, tmp_path):
    feature_file_round_trip(spark, odd, str(tmp_path))
    folder = tmp_path / "history_features"
    with pytest.raises(HeaderMismatch):
        read_features(spark, str(folder))
    header, first_row, *_ = next(folder.glob("*.csv")).read_text().splitlines()
    (folder / "stray.csv").write_text(
        header.replace("month,hour", "hour,month") + "\n" + first_row
    )
    with pytest.raises(Exception, match="header"):
        read_features(spark, str(folder), STORE).collect()


def test_cluster_requires_configured_shared_folder():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = SnapshotTable(
        spark,
        str(tmp_path / "sums"),
        {"key": "int", "total": "bigint"},
        F.col("key") % 2,
    )
    make_df = partial(frame, spark, **table.columns)
    sum_by_key = partial(add_rows, keys=["key"])
    table.merge(make_df([(1, 10), (2, 20), (None, 1)]), sum_by_key, Batch("feed", 0))
    initial_df = table.read()
    initial_folders = table.snapshot().folders

    with stopped_before_commit("sums"):
        table.merge(make_df([(1, 5), (3, None)]), sum_by_key, Batch("feed", 1))
    assert sorted_tuples(table.read()) == [(None, 1), (1, 10), (2, 20)]

    for _ in range(2):
        table.merge(make_df([(1, 5), (3, None)]), sum_by_key, Batch("feed", 1))
    assert sorted_tuples(table.read()) == [(None, 1), (1, 15), (2, 20), (3, None)]
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.merge(make_df([(1, 5)]), sum_by_key, Batch("feed", 0))
    assert sorted_tuples(initial_df) == [(None, 1), (1, 10), (2, 20)]
    assert table.snapshot().folders["part=0"] == initial_folders["part=0"]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=1",
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (latest_line_upsert, "current_lines"),
        (late_line_feature_upsert, "repaired_features"),
    ],
)
def test_upserts_resume_after_failure_and_are_idempotent(
    spark, odd, tmp_path, job, table
):
    with stopped_before_commit(table, commit=2):
        job(spark, odd, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, odd, str(tmp_path)), job, odd)


@pytest.mark.parametrize("job", [latest_line_upsert, late_line_feature_upsert])
def test_upserts_process_new_records_incrementally(spark, odd, tmp_path, job):
    lines = odd_rows.order_lines()
    cutoff = datetime(2024, 3, 10, 12, 30)
    for received_by_cutoff in (True, False):
        batch = [
            row for row in lines if (row["received_at"] <= cutoff) == received_by_cutoff
        ]
        result_df = job(
            spark, write_tables(tmp_path / "input", order_lines=batch), str(tmp_path)
        ).drop("action")
    assert_same_table(
        result_df.toArrow(), sql_result(job, odd).select(result_df.columns)
    )


@pytest.mark.parametrize("job", [latest_line_upsert, late_line_feature_upsert])
def test_late_arriving_file_is_processed_exactly_once(spark, tmp_path, job):
    latest_received_at = datetime(2024, 1, 20, 13)
    source = write_tables(
        tmp_path / "input", order_lines=[line(1, received_at=latest_received_at)]
    )
    job(spark, source, str(tmp_path))
    late_lines = [
        line(2, received_at=latest_received_at),
        line(3, quantity=5),
        line(1, quantity=7),
    ]
    write_tables(tmp_path / "input", order_lines=late_lines)
    for equivalent_path in (f"{source}/", f"file:{source}/./order_lines.parquet"):
        result_df = job(spark, equivalent_path, str(tmp_path)).drop("action")
        assert_same_table(
            result_df.toArrow(), sql_result(job, source).select(result_df.columns)
        )


def test_each_batch_commits_point_in_time_versions(spark, tmp_path):
    deliveries = [
        (1, 1),
        (1, 2),
        (1, 30),
        (2, 1),
        (2, 1),
        (None, 3),
        (None, 29),
        (3, 31),
        (2**50, 2),
    ]
    lines = [
        line(key, quantity=day, received_at=datetime(2024, 1, day))
        for key, day in deliveries
    ]
    null_received_at_lines = [line(key, received_at=None) for key in (1, 4)]
    source = write_tables(
        tmp_path / "input", order_lines=lines + null_received_at_lines
    )
    columns = ("line_id", "quantity", "deliveries")

    with stopped_before_commit("current_lines", commit=3):
        latest_line_upsert(spark, source, str(tmp_path))
    interrupted_df = read_snapshot(spark, str(tmp_path / "current_lines"))
    assert sorted_tuples(interrupted_df, *columns) == [
        (None, 3, 1),
        (1, 2, 2),
        (2, 1, 2),
        (2**50, 2, 1),
    ]

    resumed_df = latest_line_upsert(spark, source, str(tmp_path))
    assert sorted_tuples(resumed_df, *columns) == [
        (None, 29, 2),
        (1, 30, 3),
        (2, 1, 2),
        (3, 31, 1),
        (2**50, 2, 1),
    ]


@pytest.mark.parametrize("lines", [[], [line(received_at=None)]])
def test_upsert_writes_nothing_for_empty_input_or_null_received_at(
    spark, tmp_path, lines
):
    source = write_tables(tmp_path / "input", order_lines=lines)
    assert sorted_tuples(latest_line_upsert(spark, source, str(tmp_path))) == []
    assert not (tmp_path / "current_lines").exists()


def test_compaction_does_not_rewrite_large_layer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_LAYERS", 3)
    table = SnapshotTable(
        spark,
        str(tmp_path),
        {"key": "bigint", "total": "bigint"},
        rule=MergeRule("newest", ["key"]),
    )
    table.append(spark.range(20_000).selectExpr("id AS key", "0L AS total"))
    (large_layer,) = table.snapshot().folders["part=all"]
    for step in range(1, 5):
        table.append(frame(spark, [(0, -step), (step, None)], **table.columns))
        layers = table.snapshot().folders["part=all"]
        assert layers[0] == large_layer and len(layers) <= 3
    changed_df = read_snapshot(spark, str(tmp_path)).where("NOT total <=> 0")
    assert (
        sorted_tuples(changed_df)
        == [(0, -4), (1, None), (2, None), (3, None), (4, None)]
        and table.read().count() == 20_000
    )


def test_older_deliveries_never_overwrite_newer_ones(spark, odd, tmp_path):
    newest_first = sorted(
        odd_rows.order_lines(), key=lambda row: row["received_at"], reverse=True
    )
    for name, rows in (
        ("newer", newest_first[:1500:2]),
        ("older", newest_first[1:1500:2] + newest_first[1500:]),
    ):
        lines_df = latest_line_upsert(
            spark,
            write_tables(tmp_path / name, order_lines=rows),
            str(tmp_path),
            batches=1,
        )
    assert_matches_sql(lines_df, latest_line_upsert, odd)


def test_store_features_are_rebuilt_month_by_month(spark, tmp_path):
    def build_features(name: str, quantity: float, **options) -> list[tuple]:
        lines = [
            line(order_date=f"5/{month}/2024", quantity=quantity) for month in (1, 2, 3)
        ]
        source = write_tables(tmp_path / name, order_lines=lines)
        return sorted_tuples(
            store_feature_table(spark, source, str(tmp_path), **options),
            "month",
            "total_quantity",
        )

    assert build_features("first", 1) == [(1, 1), (2, 1), (3, 1)]
    with stopped_before_commit("store_features_builds", commit=2):
        build_features("stopped", 2, months_per_commit=1)
    assert build_features("restarted", 3) == [(1, 2), (2, 3), (3, 3)]
    assert build_features("corrected", 4, months=["2024-02"]) == [
        (1, 2),
        (2, 4),
        (3, 3),
    ]


@pytest.mark.parametrize("months", [(), ["2024-02"]])
def test_rebuild_drops_months_without_order_lines(spark, tmp_path, months):
    lines = [line(1), line(2, order_date="5/2/2024")]
    store_feature_table(
        spark, write_tables(tmp_path / "before", order_lines=lines), str(tmp_path)
    )
    features_df = store_feature_table(
        spark,
        write_tables(tmp_path / "after", order_lines=lines[:1]),
        str(tmp_path),
        months,
    )
    assert (
        sorted_tuples(features_df, "month")
        == sorted_tuples(
            read_snapshot(spark, str(tmp_path / "store_features")), "month"
        )
        == [(1,)]
    )


def test_typed_lines_are_overwritten_and_invalid_times_are_quarantined(
    spark, odd, tmp_path
):
    typed_order_lines(spark, odd, str(tmp_path))
    source = write_tables(
        tmp_path / "input", order_lines=[line(1), line(2, order_time="lunch")]
    )
    assert sorted_tuples(
        typed_order_lines(spark, source, str(tmp_path)), "line_id"
    ) == [(1,)]
    assert [path.parts[-2:] for path in tmp_path.glob("typed_lines/*/*")] == [
        ("year=2024", "month=1")
    ]
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "untimed_lines")), "line_id", "problem"
    ) == [(2, "bad_time")]


def test_upload_ingestion_is_idempotent_and_quarantines_rejects(spark, odd, tmp_path):
    for _ in range(2):
        assert_matches_sql(
            order_file_ingest(spark, odd, str(tmp_path)), order_file_ingest, odd
        )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "uploaded_records" / "outcome=rejected")
    )
    assert_matches_sql(
        quarantine_df.select("file_id", "line_no", STORE, "reason", "record_text"),
        order_file_rejects,
        odd,
    )


def test_outlier_removal_writes_retained_training_rows(spark, odd, tmp_path):
    report_df = fold_outlier_removal(spark, odd, str(tmp_path))
    written_counts_df = (
        spark.read.parquet(str(tmp_path / "kept_training_rows")).groupBy("fold").count()
    )
    assert sorted_tuples(written_counts_df) == sorted_tuples(
        report_df, "fold", "kept_rows"
    )


def test_retraining_replaces_scoring_model(spark, odd, tmp_path):
    models_path = str(tmp_path / "new" / "models")
    predictions = []
    for options in (
        {},
        {"remove_outliers": True},
        {"remove_outliers": True, "refit": True},
    ):
        final_model_training(spark, odd, str(tmp_path / "new"), **options)
        predictions.append(
            sorted_tuples(
                request_scoring_batch(spark, odd, str(tmp_path), models_path),
                "predicted_sales",
            )
        )
    assert predictions[0] != predictions[1] != predictions[2]
    assert [path.name for path in Path(models_path).iterdir()] == [
        "boosted_trees_model"
    ]
    rejected_df = spark.read.json(str(tmp_path / "responses" / "status=rejected"))
    assert rejected_df.where("error IS NOT NULL").count() + len(predictions[1]) == len(
        odd_rows.score_requests()
    )


def test_missing_and_corrupt_models_fail_to_load(spark, odd, tmp_path):
    with pytest.raises(ModelUnreadable):
        request_scoring_batch(spark, odd, models=str(tmp_path / "models"))
    final_model_training(spark, odd, str(tmp_path))
    metadata_json = next(tmp_path.glob("models/*/metadata/part-*")).read_text()
    incomplete_metadata = json.loads(metadata_json)
    incomplete_metadata["paramMap"]["numbers"]["forecasts"].pop()
    for name, text in (
        ("cut", metadata_json[: len(metadata_json) // 2]),
        ("shortened", json.dumps(incomplete_metadata)),
    ):
        metadata_path = tmp_path / name / "boosted_trees_model" / "metadata"
        metadata_path.mkdir(parents=True)
        (metadata_path / "part-0").write_text(text)
        with pytest.raises(ModelUnreadable):
            load_model(spark, str(tmp_path / name))


def test_scoring_raises_on_partially_written_model_instead_of_retraining(
    spark, odd, tmp_path
):
    (tmp_path / "models" / "boosted_trees_model" / "metadata").mkdir(parents=True)
    with pytest.raises(ModelUnreadable):
        request_scoring_batch(spark, odd, str(tmp_path))


def test_running_stages_separately_matches_full_run(spark, odd, tmp_path):
    expected = sorted_tuples(lines_to_forecast_run(spark, odd))
    lines_to_forecast_run(spark, odd, str(tmp_path), stages=["export"])
    requests_only = write_tables(
        tmp_path / "input", score_requests=odd_rows.score_requests()
    )
    lines_to_forecast_run(spark, requests_only, str(tmp_path), stages=["train"])
    assert (
        sorted_tuples(
            lines_to_forecast_run(spark, requests_only, str(tmp_path), stages=["score"])
        )
        == expected
    )


def test_store_models_are_trained_independently_and_can_be_loaded(spark, tmp_path):
    store_rows = meal_peak_history(days=30)
    lengths = {2: 90, 3: 5}
    other_rows = [
        make_store_hour(store, hour, 500)
        for store in lengths
        for hour in hourly_timestamps(store_rows[0][HOUR], lengths[store])
    ]
    store_boosted_models(
        spark,
        write_tables(tmp_path / "chain", hourly_history=store_rows + other_rows),
        str(tmp_path),
    )

    single_store_df = read_labelled_history(
        spark, write_tables(tmp_path / "alone", hourly_history=store_rows[:300])
    )
    expected = (
        CalendarTrees()
        .fit(select_model_inputs(single_store_df, CALENDAR))
        .fitted("forecasts")
    )
    assert (
        load_store_model(spark, str(tmp_path / "models"), 1).fitted("forecasts")
        == expected
    ).all()
    assert sorted_tuples(read_csv(spark, str(tmp_path / "short_stores"))) == [
        ("3", "5")
    ]
    with pytest.raises(ModelUnreadable, match="no model for store 3"):
        load_store_model(spark, str(tmp_path / "models"), 3)


def test_forecasts_are_upserted_by_hour(spark, tmp_path):
    def run_forecast(name: str, days: int, quantity: int):
        history = [
            make_store_hour(1, hour, quantity)
            for hour in hourly_timestamps(datetime(2024, 1, 1, 12), days, step=24)
        ]
        return next_week_forecast(
            spark, write_tables(tmp_path / name, hourly_history=history), str(tmp_path)
        )

    run_forecast("earlier", 27, 4)
    latest_df = run_forecast("later", 30, 6)
    stored_df = read_snapshot(spark, str(tmp_path / "forecasts"))
    assert latest_df.count() == 7
    assert [predicted for _, _, predicted in sorted_tuples(stored_df)] == [4] * 3 + [
        6
    ] * 7
