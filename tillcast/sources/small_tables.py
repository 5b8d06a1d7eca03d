"""Conversion of small, fixed-size model fitting results to DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import to_ddl


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame via Arrow, producing a local relation that can be read without Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows]), to_ddl(columns)
    )
