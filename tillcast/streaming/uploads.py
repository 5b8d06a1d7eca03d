"""Ingest CSV uploads as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.uploads import OUTCOME, parse_uploads, upload_ledger
from tillcast.schema import ORDER_FILES
from tillcast.sources.sinks import write_table
from tillcast.sources.snapshots import Batch
from tillcast.streaming.runner import Pace, StreamRun, batch_folder, read_batches


def order_file_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Append new uploads to `streamed_records` and return `upload_ledger`, the per-upload audit table.

    Order lines go to `outcome=accepted`, and records that cannot be loaded to `outcome=rejected`. The
    audit counts are computed from the written records, so they always match the table.
    """
    run = StreamRun(spark, "uploads", output, trigger_config)
    records_df = parse_uploads(run.read(source, ORDER_FILES))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        written_df = write_table(
            batch_df, batch_folder(run.path("streamed_records"), batch), [OUTCOME]
        )
        write_table(
            upload_ledger(written_df), batch_folder(run.path("upload_ledger"), batch)
        )

    run.each_batch(records_df, write_batch)
    return read_batches(
        spark, run.path("upload_ledger"), upload_ledger(records_df).schema
    )
