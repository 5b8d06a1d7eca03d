"""CSV I/O with headers, for ingesting order lines and exporting feature tables and reports."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.schema import to_ddl, feature_columns

_COMMON_OPTIONS = {"header": "true", "escape": '"'}

# A null sentinel that never occurs in the data preserves quoted empty strings; unquoted empty fields stay null.
_READ_OPTIONS = {**_COMMON_OPTIONS, "nullValue": "\0"}
_WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class HeaderMismatch(ValueError):
    """Raised when a CSV header does not match the expected columns."""


def read_csv(
    spark: SparkSession, location: str, infer_types: bool = False
) -> DataFrame:
    """Read all header columns as strings, or infer the schema in an extra pass if `infer_types` is set."""
    return spark.read.options(**_READ_OPTIONS, inferSchema=infer_types).csv(location)


def header_validation_options(columns: Iterable[str]) -> dict[str, str]:
    """Return reader options that reject any file whose header does not match `columns`.

    Validation is disabled if Spark auto-generated a column name, e.g. for the unnamed index of a pandas export.
    """
    has_unnamed = any(re.fullmatch(r"_c\d+", name) for name in columns)
    return {**_READ_OPTIONS, "enforceSchema": str(has_unnamed)}


def read_features(spark: SparkSession, location: str, *series_keys: str) -> DataFrame:
    """Read an exported feature table, failing on a header mismatch or malformed value in any file."""
    columns = feature_columns(*series_keys)
    header = read_csv(spark, location).columns
    if header != list(columns):
        raise HeaderMismatch(
            f"{location} has the header {header}, expected {list(columns)}"
        )
    return (
        spark.read.options(**header_validation_options(columns), mode="FAILFAST")
        .schema(to_ddl(columns))
        .csv(location)
    )


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite the CSV export at `location`, preserving sort order across the numbered part files."""
    # Casting to string emits fractional seconds only when needed. A fixed format would pad or truncate them.
    timestamp_casts = {
        name: F.col(name).cast("string")
        for name, sql_type in df.dtypes
        if sql_type == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(**_WRITE_OPTIONS).mode(
        "overwrite"
    ).csv(location)
