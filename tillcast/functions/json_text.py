"""Strict parsing of JSON stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.schema import to_ddl

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_with_sentinels(text: Column, fields: Sequence[str]) -> Column:
    """Parse `text` between two sentinel objects, for validation by `extract_single_object`.

    `from_json` ignores any content after the first value. As the middle element of an array, the text
    must be exactly one value for both sentinels to parse in place. The sentinels contain a hash of the
    text, so the input cannot forge them.
    """
    sentinel = F.concat(F.lit(f'{{"{fields[0]}":'), _sentinel(text), F.lit("}"))
    envelope = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"parts array<struct<{to_ddl(dict.fromkeys(fields, 'string'))}>>, corrupt string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_single_object(
    parsed: Column, text: Column, fields: Sequence[str]
) -> Column:
    """Return the field values as a struct of strings, or null unless `text` is exactly one JSON object."""
    parts = parsed["parts"]
    opening, closing = (F.get(parts, index)[fields[0]] for index in (0, 2))
    is_valid = (
        parsed["corrupt"].isNull()
        & (F.size(parts) == 3)
        & (opening == closing)
        & (opening == _sentinel(text))
    )
    return F.when(is_valid, F.get(parts, 1))


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal string as a double; return null for any other input or on overflow."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
