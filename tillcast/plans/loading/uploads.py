"""Ingestion of CSV files uploaded by mobile tills."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.uploads import (
    OUTCOME,
    accepted_lines,
    infer_column_types,
    parse_uploads,
    rejected_records,
)
from tillcast.schema import ORDER_FILES
from tillcast.sources.files import join_path
from tillcast.sources.sinks import write_table
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import resolve_output_folder


def order_file_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all uploads and return the accepted order lines.

    Writes `uploaded_records` in one pass: valid lines go to the `outcome=accepted` partition, and invalid records
    are quarantined in `outcome=rejected` with their file and line number. A rerun overwrites the table.
    """
    table_path = join_path(resolve_output_folder(spark, output), "uploaded_records")
    records = parse_uploads(read_table(spark, source, ORDER_FILES))
    return accepted_lines(write_table(records, table_path, partition_by=[OUTCOME]))


def order_file_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return rejected records with their file, line number and rejection reason, so stores can resend them."""
    return rejected_records(parse_uploads(read_table(spark, source, ORDER_FILES)))


def order_file_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each upload's column types to detect tills with schema drift."""
    return infer_column_types(read_table(spark, source, ORDER_FILES))
