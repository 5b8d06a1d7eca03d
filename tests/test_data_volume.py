"""Check the read, shuffle and write volumes of the jobs that deduplicate redelivered order lines."""

from datetime import datetime, timedelta
from hashlib import shake_128
from pathlib import Path

import pytest

from tests.builders import frame, line, sorted_tuples, write_tables
from tests.costs import collect_stage_metrics
from tillcast.operators import upserts
from tillcast.plans.loading.channels import all_channel_sales_load
from tillcast.plans.loading.lines import latest_line_upsert
from tillcast.sources.workspace import get_shared_folder
from tillcast.streaming.corrections import corrected_share_stream

LINE_COUNT = 3000
TEXT_BYTES = 1000


@pytest.fixture(scope="module")
def wide_lines(tmp_path_factory) -> str:
    """Write synthetic order lines with incompressible ingredient lists. One in fifty is corrected a month later."""
    lines = [
        line(
            line_id,
            pizza_ingredients=shake_128(str(line_id).encode()).hexdigest(
                TEXT_BYTES // 2
            ),
            received_at=datetime(2024, 1, 15) + timedelta(hours=line_id),
        )
        for line_id in range(LINE_COUNT)
    ]
    corrections = [
        row | {"quantity": 2.0, "received_at": row["received_at"] + timedelta(days=30)}
        for row in lines[::50]
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"), order_lines=lines + corrections, order_files=[]
    )


def test_upsert_and_read_shuffle_full_rows_once(spark, wide_lines):
    metrics = collect_stage_metrics(
        spark, lambda: latest_line_upsert(spark, wide_lines).toArrow()
    )
    assert 0 < metrics.shuffled_bytes < 1.5 * LINE_COUNT * TEXT_BYTES


@pytest.mark.parametrize("batches, passes", [(1, 4), (4, 5)])
def test_upsert_reads_only_its_batch_and_cleans_up_temp_tables(
    spark, wide_lines, batches, passes
):
    temp_tables_before = set(Path(get_shared_folder(spark)).glob("rows-*"))
    metrics = collect_stage_metrics(
        spark, lambda: latest_line_upsert(spark, wide_lines, batches=batches)
    )
    assert 0 < metrics.read_rows < (passes + 0.5) * LINE_COUNT
    assert set(Path(get_shared_folder(spark)).glob("rows-*")) == temp_tables_before


@pytest.mark.parametrize("address_bits", [1, 4, 20])
def test_latest_versions_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(upserts, "_FILTER_ADDRESS_BITS", address_bits)
    delivery_counts = {None: 2} | {key: 1 + key % 3 for key in range(-150, 150)}
    deliveries = [
        (key, version, f"version {version}")
        for key, count in delivery_counts.items()
        for version in range(count)
    ]
    df = frame(spark, deliveries, line_id="bigint", received_at="int", text="string")
    expected = [
        (key, count - 1, f"version {count - 1}", count)
        for key, count in delivery_counts.items()
    ]
    assert (
        sorted_tuples(upserts.get_latest_versions(upserts.with_delivery_count(df)))
        == expected
    )


def test_sales_load_shuffles_and_writes_full_rows_once(spark, wide_lines):
    metrics = collect_stage_metrics(
        spark, lambda: all_channel_sales_load(spark, wide_lines).toArrow()
    )
    assert 0 < metrics.shuffled_bytes < 1.5 * LINE_COUNT * TEXT_BYTES
    assert metrics.written_rows == LINE_COUNT


def test_sales_load_computes_latest_versions_once(spark, wide_lines):
    metrics = collect_stage_metrics(
        spark, lambda: all_channel_sales_load(spark, wide_lines)
    )
    assert 0 < metrics.read_rows < 3.5 * LINE_COUNT


def test_share_stream_shuffles_full_rows_once_and_cleans_up_temp_tables(
    spark, wide_lines
):
    temp_tables_before = set(Path(get_shared_folder(spark)).glob("rows-*"))
    metrics = collect_stage_metrics(
        spark, lambda: corrected_share_stream(spark, wide_lines).toArrow()
    )
    assert 0 < metrics.shuffled_bytes < 1.5 * LINE_COUNT * TEXT_BYTES
    assert set(Path(get_shared_folder(spark)).glob("rows-*")) == temp_tables_before


def test_share_stream_computes_latest_versions_once(spark, wide_lines):
    metrics = collect_stage_metrics(
        spark, lambda: corrected_share_stream(spark, wide_lines)
    )
    assert 0 < metrics.read_rows < 4.5 * LINE_COUNT
    assert metrics.written_rows < 1.1 * LINE_COUNT
