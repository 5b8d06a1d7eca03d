"""Run streaming queries and connect them to idempotent sinks."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.operators.upserts import replace_rows
from tillcast.schema import Table
from tillcast.sources import files
from tillcast.sources.snapshots import Batch, SnapshotTable
from tillcast.sources.tables import stream_table, table_location
from tillcast.sources.workspace import resolve_output_folder

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available files in one batch and stops.

    `files_per_batch` limits the batch size, and `every` (such as `"30 seconds"`) sets a processing-time
    trigger that keeps the stream running.
    """

    files_per_batch: int | None = None
    every: str | None = None


class StreamRun:
    """A single run of a named stream, with its checkpoint and tables under one output folder."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        trigger_config: Pace = Pace(),
    ):
        self.spark = spark
        self.name = name
        self.pace = trigger_config
        self.folder = resolve_output_folder(spark, output)

    def path(self, *parts: str) -> str:
        return files.join_path(self.folder, *parts)

    def read(self, source: str, table: Table) -> DataFrame:
        return stream_table(self.spark, source, table, self.pace.files_per_batch)

    def each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call `handler` on each micro-batch. A restart may replay the last one with the same rows and `Batch`."""
        self._run(self._batch_writer(stream_df, handler).outputMode(mode))

    def running(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> AbstractContextManager[StreamingQuery]:
        """Like `each_batch`, but run the query in the background until the context exits."""
        return self._started(
            self._batch_writer(stream_df, handler).trigger(
                processingTime=self.pace.every or "0 seconds"
            )
        )

    def merge_into(
        self,
        table: SnapshotTable,
        stream_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append each batch's summary to a table exactly once, using the table as the stream's state."""
        self.each_batch(
            stream_df, lambda batch_df, batch: table.append(summarize(batch_df), batch)
        )
        return table.read()

    def upsert_into(
        self, table: SnapshotTable, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation into a table.

        Replayed batches are not skipped: the upsert is idempotent, and Spark must read them in full to rebuild its state.
        """
        upsert = partial(replace_rows, keys=keys)
        self.each_batch(
            aggregated_df,
            lambda batch_df, _: table.merge(batch_df, upsert),
            mode="update",
        )
        return table.read()

    def append_to(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a Parquet table using Spark's file sink, whose metadata log guarantees exactly-once writes."""
        self._run(
            stream_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path(name))
        )
        return self.spark.read.schema(stream_df.schema).parquet(self.path(name))

    def _batch_writer(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, Batch(self.name, batch_id))
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        with self._started(writer.trigger(**trigger)) as query:
            query.awaitTermination()

    @contextmanager
    def _started(self, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        query = writer.option(
            "checkpointLocation", self.path("checkpoints", self.name)
        ).start()
        try:
            yield query
        finally:
            query.stop()


def process_new_files(
    spark: SparkSession,
    name: str,
    folder: str,
    source: str,
    table: Table,
    handler: BatchHandler,
) -> None:
    """Call `handler` with one batch of rows from all source files the named job has not yet processed.

    Each source has its own checkpoint, keyed by its fully qualified path so that equivalent paths share one.
    """
    location_hash = hashlib.sha256(
        table_location(spark, source, table).encode()
    ).hexdigest()[:16]
    run = StreamRun(spark, f"{name}-{location_hash}", folder)
    run.each_batch(run.read(source, table), handler)


def batch_folder(location: str, batch: Batch) -> str:
    """Return a batch's partition path in an append-only table. Overwriting it replaces only that batch."""
    return files.join_path(location, f"batch={batch.feed}-{batch.number}")


def read_batches(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read all partitions of a table written using `batch_folder`."""
    paths = [location] if files.exists(spark, location) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")
