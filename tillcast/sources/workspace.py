"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.files import join_path, remove

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SLICE = "_slice"
_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so iterative MLlib fits can truncate their lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new scratch folder path."""
    return str(output) if output else new_scratch_folder(spark, "output")


def materialize(
    rows: DataFrame, max_file_rows: int = 0, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a reused DataFrame to Parquet and read it back, so executor loss only requires a re-read."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.option("maxRecordsPerFile", max_file_rows).partitionBy(
        *partition_by
    ).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _MATERIALIZED:
            remove(df.sparkSession, _MATERIALIZED.pop(df))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and release it on exit. Uses far less space than `cached` for large text-heavy data."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def materialized_slices(
    rows: DataFrame, conditions: Sequence[Column]
) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per condition and release them on exit. The conditions must be mutually exclusive.

    Multiple slices are written as partitions in a single pass, so reading one prunes the others.
    Use `release_materialized` to free a slice early.
    """
    if len(conditions) < 2:
        yield [rows.filter(condition) for condition in conditions]
        return
    slice_id = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions))
    )
    # Allowing a concurrent writer for every slice lets tasks skip the sort before a partitioned write.
    with _override_conf(rows.sparkSession, _OPEN_FILES_SETTING, len(conditions) + 1):
        materialized_df = materialize(
            rows.withColumn(_SLICE, slice_id).filter(F.isnotnull(_SLICE)),
            partition_by=[_SLICE],
        )
    try:
        slices = [
            materialized_df.filter(F.col(_SLICE) == index).drop(_SLICE)
            for index in range(len(conditions))
        ]
        for index, slice_df in enumerate(slices):
            _MATERIALIZED[slice_df] = join_path(
                _MATERIALIZED[materialized_df], f"{_SLICE}={index}"
            )
        yield slices
    finally:
        release_materialized(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@functools.cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
