import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tillcast.llm.sharding import assign_shards, hilbert_index, write_shards

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_contiguous_and_prunable_on_any_dimension(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "x" * rng.randint(1, 99), rng.choice("abcd"), f"s{rng.randrange(8)}")
        for doc_id in range(1003)
    ]
    shards = write_shards(documents(spark, rows), str(tmp_path), DIMENSIONS, 16)
    assignments = sorted_tuples(shards.rows, "curve_index", "doc_id", "shard", "slot")
    shard_sizes = Counter(row[2] for row in assignments)
    assert set(shard_sizes.values()) == {62, 63}
    assert [row[2:] for row in assignments] == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert sorted_tuples(shards.rows, "doc_id", "text", "lang", "source") == rows

    for column, (low, high) in {
        "lang": ("b", "b"),
        "source": ("s6", "s7"),
        "n_chars": (1, 20),
    }.items():
        pruned_df = spark.read.parquet(
            *(row.file for row in shards.files_within({column: (low, high)}).collect())
        )
        scanned_values, all_values = (
            [row[0] for row in df.select(column).collect()]
            for df in (pruned_df, shards.rows)
        )
        assert sum(low <= value <= high for value in scanned_values) == sum(
            low <= value <= high for value in all_values
        )
        assert len(scanned_values) < 0.7 * len(all_values)

    reassigned_df = assign_shards(
        documents(spark, rows[::-1]).repartition(3), DIMENSIONS, 16
    )
    assert (
        sorted_tuples(reassigned_df, "curve_index", "doc_id", "shard", "slot")
        == assignments
    )


def test_shards_stay_balanced_with_edge_case_rows_and_skew(spark):
    input_df = with_conflicting_columns(
        documents(
            spark,
            [
                *edge_case_rows(),
                *((doc_id, "same", "en", "hot") for doc_id in range(28)),
            ],
        )
    )
    sharded_df = assign_shards(input_df, DIMENSIONS, 5)
    assert sharded_df.columns == input_df.columns
    expected = [
        (shard, slot, "mine", "mine") for shard in range(5) for slot in range(8)
    ]
    assert (
        sorted_tuples(sharded_df, "shard", "slot", "curve_rank", "`odd.name`")
        == expected
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path), DIMENSIONS, 4)
    assert shards.rows.collect() == shards.manifest.collect() == []
