import hashlib
import re

from pyspark.sql import functions as F

from tests.builders import sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tillcast.llm.digest_index import DigestIndex, text_digest

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(), (7, "a  row\nthat has no id"), (8, " one")]
    result_df = DigestIndex(spark, str(tmp_path), 3).deduplicate(
        with_conflicting_columns(documents(spark, rows)), instalments=3
    )
    assert [
        row
        for row in sorted_tuples(result_df, *RESULT_COLUMNS)
        if row[2] > 1 or not row[3]
    ] == [
        (None, 7, 2, False),
        (7, 7, 2, True),
        (1000, 1000, 2, True),
        (1001, 1000, 2, False),
        (1100, 1100, 2, False),
        (1100, 1100, 2, True),
    ]
    expected = {
        doc_id: hashlib.sha256(
            re.sub("[ \t-\r]+", " ", text or "").encode()
        ).hexdigest()
        for doc_id, text in rows
    }
    assert dict(sorted_tuples(result_df, "doc_id", "text_sha256")) == expected


def test_index_persists_after_drop_table_and_replay_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's here")
    index = DigestIndex(spark, index_dir, buckets=2)
    assert index.deduplicate(documents(spark, [])).collect() == []
    index.deduplicate(documents(spark, [(50, "old"), (51, "older")]))
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, index_dir + "/", buckets=9)
    batch = [(1, "old"), (3, "new"), (2, "new")]
    for _ in range(2):
        actual = sorted_tuples(
            reopened.deduplicate(documents(spark, batch)), *RESULT_COLUMNS
        )
        assert actual == [(1, 50, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (reopened.buckets, reopened.entries().count()) == (2, 3)


def test_anti_join_shuffles_only_incoming_digests(spark, tmp_path):
    digests_df = documents(spark, [(1, "a"), (2, "a")]).select(
        "doc_id", text_digest(F.col("text")).alias("digest")
    )
    plan = (
        DigestIndex(spark, str(tmp_path))
        .unseen(digests_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.rindex("Exchange") < plan.index("FileScan") and "Aggregate" not in plan
