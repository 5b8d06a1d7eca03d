"""Exact deduplication against a persistent index of digests."""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.frames import shuffle_partitions
from tillcast.sources import files
from tillcast.sources.workspace import materialize

_LAYOUT_FILE = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of `text` with ASCII whitespace runs collapsed to one space. Null is treated as empty."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256
        )
    )


class DigestIndex:
    """A persistent mapping from each indexed text's digest to the id of its canonical document.

    The index is a Parquet table bucketed and sorted by digest, so joins shuffle only the incoming data. It persists
    across sessions: reopening the folder loads the existing index. The number of buckets defaults to the session's
    shuffle partition count and is fixed when the index is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        entries_path = files.join_path(folder, "entries")
        if not files.exists(spark, files.join_path(folder, _LAYOUT_FILE)):
            files.make_folder(spark, entries_path)
            files.publish_text(
                spark,
                folder,
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or shuffle_partitions(spark)}),
            )
        entries_path = files.qualify_path(spark, entries_path)
        self.spark = spark
        self.buckets = json.loads(
            files.read_text(spark, files.join_path(folder, _LAYOUT_FILE))
        )["buckets"]
        self.table = (
            f"digest_index_{hashlib.sha256(entries_path.encode()).hexdigest()[:24]}"
        )
        location = entries_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return new index entries for the given (`digest`, `doc_id`) rows, using a sort-merge anti-join."""
        # Materialize first, or Spark pushes the join below the aggregation and shuffles a text's duplicates to one task.
        canonical_ids = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        return self._merged(canonical_ids, "left_anti")

    def deduplicate(self, documents: DataFrame, instalments: int = 1) -> DataFrame:
        """Append new text digests to the index and return a keep/drop decision for every row.

        Returns `doc_id`, `keep_id`, `group_size` (number of input rows with the same digest), `kept` and `text_sha256`.
        An already indexed text keeps its existing canonical document; otherwise the smallest id is kept.

        A backlog can be split into `instalments` batches by ascending id, each appended separately. The result does
        not depend on the batch count, and rerunning the same documents after a partial or complete run is idempotent.

        Null text is treated as empty. Of identical rows, only one is kept. A row with a null id is kept only if none
        of its duplicates has an id. Empty input gives an empty result, and other columns are ignored.
        """
        digests = materialize(
            documents.select(
                F.col("doc_id").cast("long"),
                text_digest(F.col("text")).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        for batch in _split_by_id_range(digests, instalments):
            self.unseen(batch).write.insertInto(self.table)
        groups = digests.groupBy("digest").agg(
            F.count("*").alias("group_size"),
            F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row"),
        )
        # Both join sides are materialized, so AQE can split partitions skewed by heavily duplicated texts.
        return digests.join(
            materialize(self._merged(groups, "inner")), "digest"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                (F.col("row") == F.col("first_row"))
                & F.col("doc_id").eqNullSafe(F.col("keep_id"))
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _merged(self, digest_groups: DataFrame, how: str) -> DataFrame:
        return digest_groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def _split_by_id_range(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into equal-width `doc_id` ranges. Rows with a null id go in the last batch."""
    min_id, max_id = (
        rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        if num_batches > 1
        else (None, None)
    )
    if min_id is None:
        return [rows]
    bucket = F.coalesce(
        F.width_bucket(
            "doc_id", F.lit(min_id), F.lit(max_id + 1.0), F.lit(num_batches)
        ),
        F.lit(num_batches),
    )
    return [
        rows.filter(F.least(bucket, F.lit(num_batches)) == batch_id)
        for batch_id in range(1, num_batches + 1)
    ]
