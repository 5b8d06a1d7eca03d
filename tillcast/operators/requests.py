"""Validation and scoring of forecast requests. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import evaluate_once, json_text
from tillcast.functions.dates import hour_start
from tillcast.operators.evaluation import PREDICTION
from tillcast.schema import CALENDAR_RANGES, REQUEST_FIELDS

RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "status": "string",
    **dict.fromkeys((*REQUEST_FIELDS, "predicted_sales"), "double"),
}


def parse_requests(
    requests: DataFrame,
    body_col: str = "request_body",
    fields: Sequence[str] = REQUEST_FIELDS,
) -> DataFrame:
    """Parse JSON fields into columns and flag errors. Valid values are finite numbers, quoted or unquoted.

    `error` is `not_an_object`, `missing_field`, `not_a_number` or null, and `bad_fields` lists the invalid
    fields. Extra fields are ignored, duplicate keys use the last value, and ranges are not validated.
    """
    body = F.col(body_col)
    parsed = requests.withColumn(
        "_parsed", evaluate_once(json_text.parse_with_sentinels(body, fields))
    )
    objects = parsed.withColumn(
        "_object", json_text.extract_single_object(F.col("_parsed"), body, fields)
    )
    numeric_cols = [
        json_text.parse_finite_number(F.col("_object")[name]).alias(name)
        for name in fields
    ]
    extracted = objects.select(
        *requests.columns,
        F.inline(
            F.array(F.struct(F.isnotnull("_object").alias("_is_object"), *numeric_cols))
        )
    )

    # Missing and null fields parse identically. Only requests with either are reparsed to distinguish them.
    bad_fields = F.concat_ws(",", *(F.when(F.isnull(name), name) for name in fields))
    missing_fields = F.array_except(F.lit(list(fields)), F.json_object_keys(body))
    error = (
        F.when(~F.col("_is_object"), "not_an_object")
        .when(bad_fields == "", None)
        .when(F.size(missing_fields) > 0, "missing_field")
        .otherwise("not_a_number")
    )
    error_cols = {
        "error": error,
        "bad_fields": F.when(F.col("_is_object") & (bad_fields != ""), bad_fields),
    }
    return extracted.withColumns(error_cols).drop("_is_object")


def score_requests(requests: DataFrame, model: Transformer) -> DataFrame:
    """Parse requests and add `status` (`scored` or `rejected`) and `predicted_sales`, in units.

    The model resolves its input columns by name. Rejected requests are scored with placeholder zeros that are
    nulled out afterwards, so the input is read once and the model never receives a null.
    """
    is_valid = F.isnull("error")
    zero_filled_cols = {name: F.zeroifnull(name) for name in REQUEST_FIELDS}
    scored = model.transform(parse_requests(requests).withColumns(zero_filled_cols))
    return scored.withColumns(
        {
            "status": F.when(is_valid, "scored").otherwise("rejected"),
            "predicted_sales": F.when(is_valid, F.col(PREDICTION)),
            **{name: F.when(is_valid, F.col(name)) for name in REQUEST_FIELDS},
        }
    ).select(
        *requests.columns,
        "status",
        *REQUEST_FIELDS,
        "predicted_sales",
        "error",
        "bad_fields"
    )


def distinct_inputs(requests: DataFrame) -> DataFrame:
    """Count the valid `requests` for each distinct combination of input values."""
    valid_requests = parse_requests(requests).dropna(subset=REQUEST_FIELDS)
    return valid_requests.groupBy(*REQUEST_FIELDS).agg(F.count("*").alias("requests"))


def request_health(requests: DataFrame) -> DataFrame:
    """Count calls, rejections and accepted requests with invalid calendar values per arrival hour."""
    has_valid_calendar = F.lit(True)
    for name, valid_range in CALENDAR_RANGES.items():
        has_valid_calendar &= F.col(name).between(valid_range[0], valid_range[-1]) & (
            F.col(name) % 1 == 0
        )
    is_valid = F.isnull("error")
    return (
        parse_requests(requests)
        .groupBy(hour_start("received_at").alias("received_hour"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(is_valid & ~has_valid_calendar).alias("off_calendar"),
        )
    )
