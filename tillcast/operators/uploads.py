"""Parsing of uploaded CSV files into order lines. Each input row holds one file.

Parsing needs no shuffle. Each file is a single value of at most 2 GB, so even the largest costs no more
than a few typical input splits.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import csv_text, evaluate_once
from tillcast.functions.dates import TIME_PATTERN
from tillcast.schema import SALE_COLUMNS, STORE

OUTCOME = "outcome"
RECORD_LOCATION_COLUMNS = ("file_id", "line_no", STORE)

# Candidate types for schema inference, narrowest first. The fallback is `string`.
TYPE_PATTERNS = {
    "integer": csv_text.INTEGER_PATTERN,
    "double": csv_text.NUMBER_PATTERN,
    "time": TIME_PATTERN,
}


def parse_uploads(
    uploads: DataFrame, schema: Mapping[str, str] = SALE_COLUMNS
) -> DataFrame:
    """Return one row per header and non-empty record, matching the `schema` columns by header name.

    `outcome` is `header`, `accepted` or `rejected`. Accepted rows contain the parsed values. Other rows contain
    their `record_text` and, if invalid, a `reason`: `bad_header`, `bad_shape` or `bad_number`.
    """
    header = F.col("_header")
    expected_names = F.lit(list(schema))
    is_valid_header = (
        F.size(F.array_intersect(expected_names, header)) == len(schema)
    ) & (F.size(F.filter(header, lambda name: name.isin(*schema))) == len(schema))
    indexes = F.transform(
        expected_names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    files = _with_header(uploads).withColumns(
        {"_width": F.size(header), "_indexes": F.when(is_valid_header, indexes)}
    )

    raw_records = _explode_lines(files).withColumns(
        {
            name: csv_text.field_value("_fields", F.get("_indexes", position))
            for position, name in enumerate(schema)
        }
    )
    is_header = F.col("line_no") == 1
    numeric_cols = [F.col(name) for name, dtype in schema.items() if dtype != "string"]
    is_parsable = reduce(
        and_,
        ((col == "") | col.rlike(csv_text.NUMBER_PATTERN) for col in numeric_cols),
        F.lit(True),
    )
    reason = (
        F.when(F.isnull("_indexes"), "bad_header")
        .when(is_header, None)
        .when(~csv_text.field_count("_fields").eqNullSafe(F.col("_width")), "bad_shape")
        .when(~is_parsable, "bad_number")
    )

    is_accepted = ~is_header & F.isnull("reason")
    value_cols = []
    for name, dtype in schema.items():
        is_missing = F.col(name).isin([""] if dtype == "string" else ["", "NaN"])
        value_cols.append(
            F.when(is_accepted & ~is_missing, F.col(name).try_cast(dtype)).alias(name)
        )
    return raw_records.withColumn("reason", reason).select(
        *RECORD_LOCATION_COLUMNS,
        *value_cols,
        "reason",
        F.when(~is_accepted, F.col("_line")).alias("record_text"),
        F.when(is_header, "header")
        .when(is_accepted, "accepted")
        .otherwise("rejected")
        .alias(OUTCOME),
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate files by store and content hash, keeping the lowest `file_id`."""
    min_file_ids = uploads.groupBy(STORE, F.sha2("csv_text", 256)).agg(
        F.min("file_id").alias("file_id")
    )
    return uploads.join(min_file_ids, "file_id", "left_semi")


def accepted_lines(records: DataFrame) -> DataFrame:
    return records.filter(F.col(OUTCOME) == "accepted").drop(
        "reason", "record_text", OUTCOME
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col(OUTCOME) == "rejected").select(
        *RECORD_LOCATION_COLUMNS, "reason", "record_text"
    )


def upload_ledger(records: DataFrame) -> DataFrame:
    """Summarise parsing outcomes per file. Every file has a header row, so empty files are included."""
    outcome = F.col(OUTCOME)
    return records.groupBy("file_id", STORE).agg(
        F.bool_or((outcome == "header") & F.isnull("reason")).alias("header_ok"),
        F.count_if(outcome == "accepted").alias("accepted"),
        F.count_if(outcome == "rejected").alias("rejected"),
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """For each column of each file, infer the narrowest type that fits all well-formed records."""
    lines = _explode_lines(_with_header(uploads))
    well_formed = lines.filter(
        csv_text.field_count("_fields") == F.array_size("_header")
    )
    cells = well_formed.select(
        "file_id",
        "line_no",
        "_fields",
        F.posexplode("_header").alias("_index", "column_name"),
    )
    cells = cells.withColumn("_value", csv_text.field_value("_fields", F.col("_index")))

    # Keep the header as a row with no value so that empty columns still appear in the result.
    has_value = (F.col("line_no") > 1) & (F.col("_value") != "")
    matching_types = [
        F.when(F.bool_and(F.when(has_value, F.col("_value").rlike(pattern))), name)
        for name, pattern in TYPE_PATTERNS.items()
    ]
    return cells.groupBy(
        "file_id", (F.col("_index") + 1).alias("position"), "column_name"
    ).agg(
        F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
        F.count_if(has_value).alias("value_count"),
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add each file's `_lines` and `_header` names. `_header` is null if line 1 is empty or malformed."""
    files = uploads.select(
        "file_id",
        STORE,
        evaluate_once(csv_text.split_lines("csv_text")).alias("_lines"),
    )
    header_line = csv_text.strip_byte_order_mark(F.get("_lines", 0))
    fields = csv_text.split_raw_fields(header_line)
    names = F.transform(
        F.slice(fields, 1, csv_text.field_count(fields)), csv_text.unquoted
    )
    return files.withColumn("_header", F.when(header_line != "", names))


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into its header line and non-empty lines, adding `line_no` and raw `_fields`."""
    lines = files.select("*", F.posexplode("_lines").alias("_offset", "_line")).drop(
        "_lines"
    )
    filtered = lines.filter((F.col("_offset") == 0) | (F.col("_line") != ""))
    clean_line = F.when(
        F.col("_offset") == 0, csv_text.strip_byte_order_mark(F.col("_line"))
    ).otherwise(F.col("_line"))
    numbered = filtered.withColumns(
        {"line_no": F.col("_offset") + 1, "_line": clean_line}
    )
    return numbered.withColumn(
        "_fields", evaluate_once(csv_text.split_raw_fields("_line"))
    )
