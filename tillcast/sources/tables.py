"""Batch and streaming readers for the input tables.

A source location is either a folder containing `<table>.parquet` or `<table>.csv` (each a file or a
folder of files), or a direct path to one table: its files or, for batch reads, a snapshot table.
Columns are resolved by name and cast to their declared types; a value that cannot be cast becomes
null instead of failing the job. Requests may also be `.jsonl` or `.json` files with one body per line.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillcast.schema import SCORE_REQUESTS, STORE, Table, to_ddl
from tillcast.sources import files
from tillcast.sources.csv_files import (
    HeaderMismatch,
    header_validation_options,
    read_csv,
)
from tillcast.sources.snapshots import SnapshotTable, read_snapshot

# Store ID assigned to rows whose file has no store column.
DEFAULT_STORE_ID = 0

# File extension -> Spark format. JSON lines are read as text, as a malformed body is still a request.
_FORMATS = {".parquet": "parquet", ".csv": "csv", ".jsonl": "text", ".json": "text"}


class _ReadSpec(NamedTuple):
    path: str
    format: str
    schema: str
    options: dict[str, str]

    def load(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        df = reader.load(self.path, self.format, self.schema, **self.options)
        if self.format == "text" and table.name == SCORE_REQUESTS.name:
            df = df.selectExpr(
                "NULL AS request_id",
                "value AS request_body",
                "_metadata.file_modification_time AS received_at",
            )
        return _conform_to_schema(df, table, self.path)


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    if SnapshotTable.is_at(spark, source):
        return _conform_to_schema(read_snapshot(spark, source), table, source)
    return _infer_read_spec(spark, source, table).load(spark.read, table)


def stream_table(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's files in arrival order. Without `files_per_batch`, each batch reads all new files."""
    if SnapshotTable.is_at(spark, source):
        raise ValueError(
            f"{source} is updated in place, so it cannot be followed file by file"
        )
    path, file_format, schema, options = _infer_read_spec(spark, source, table)
    # By default, Spark would skip a file that is moved in with a modification time over a week old.
    options = {**options, "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    if files.is_file(spark, path):
        # The file source treats a plain path as a folder, so match a single file with a glob pattern.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return _ReadSpec(path, file_format, schema, options).load(spark.readStream, table)


def table_location(spark: SparkSession, source: str, table: Table) -> str:
    """Return the table's fully qualified path, regardless of how `source` refers to it."""
    return files.qualify_path(spark, _resolve_path_and_format(spark, source, table)[0])


def read_as_found(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read the table without enforcing its declared schema. CSV column types are inferred."""
    path, file_format = _resolve_path_and_format(spark, source, table)
    return (
        read_csv(spark, path, infer_types=True)
        if file_format == "csv"
        else spark.read.parquet(path)
    )


def _resolve_path_and_format(
    spark: SparkSession, source: str, table: Table
) -> tuple[str, str]:
    """Return the path and file format of a table."""
    source = str(source).rstrip("/")
    if files.is_file(spark, source):
        name = source.rpartition("/")[2].lower()
        return source, next(
            (fmt for extension, fmt in _FORMATS.items() if extension in name), "parquet"
        )
    for extension, file_format in _FORMATS.items():
        path = files.join_path(source, table.name + extension)
        if files.exists(spark, path):
            return path, file_format
    if not files.has_glob_match(spark, source):
        raise FileNotFoundError(f"there is no {table.name} table at {source}")
    for extension, file_format in _FORMATS.items():
        if source.endswith(extension) or files.has_glob_match(
            spark, files.join_path(source, f"[^_.]*{extension}*")
        ):
            return source, file_format
    return source, "parquet"


def _infer_read_spec(spark: SparkSession, source: str, table: Table) -> _ReadSpec:
    """Build a table's read spec, inferring the schema from the columns present in its files."""
    path, file_format = _resolve_path_and_format(spark, source, table)
    if file_format == "text":
        columns = {"value": "string"}
    elif _is_empty_folder(spark, path):
        columns = table.columns
    else:
        columns = dict(
            (
                read_csv(spark, path)
                if file_format == "csv"
                else spark.read.parquet(path)
            ).dtypes
        )
    return _ReadSpec(
        path,
        file_format,
        to_ddl(columns),
        header_validation_options(columns) if file_format == "csv" else {},
    )


def _is_empty_folder(spark: SparkSession, path: str) -> bool:
    is_folder = files.exists(spark, path) and not files.is_file(spark, path)
    return is_folder and not files.has_glob_match(
        spark, files.join_path(path, "[^_.]*")
    )


def _conform_to_schema(df: DataFrame, table: Table, path: str) -> DataFrame:
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [
        name
        for name in table.columns
        if name not in source_types and name not in table.optional
    ]
    if missing:
        raise HeaderMismatch(
            f"{path} is no {table.name} table: it lacks {', '.join(missing)}"
        )

    def build_cast_expr(name: str, dtype: str) -> str:
        if name not in source_types:
            return f"bigint({DEFAULT_STORE_ID}) AS `{name}`"
        if (name, dtype) in df.dtypes:
            # Even a redundant alias can prevent the branches of a union from reusing one scan.
            return f"`{name}`"
        # Other tools write whole numbers as `3.0`, which does not cast directly to an integer.
        source_expr = (
            f"try_cast(`{name}` AS decimal(38,0))" if dtype == "bigint" else f"`{name}`"
        )
        return f"try_cast({source_expr} AS {dtype}) AS `{name}`"

    return df.selectExpr(
        *(
            build_cast_expr(name, dtype)
            for name, dtype in table.columns.items()
            if name in (*source_types, STORE)
        )
    )
