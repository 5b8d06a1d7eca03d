"""Parsing of CSV lines stored in a string column.

`from_csv` requires the same column order for all rows and silently repairs malformed quoting. Each upload
has its own header, and malformed records must be reported to the stores, so fields are extracted by regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import as_column

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A(?:-?[0-9]++(?:\.[0-9]++)?|NaN)\z"

# Matches one field and its trailing comma, anchored to the previous match. Possessive quantifiers keep
# Java's regex engine from recursing, so fields can be of any length.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Appended as the last field. It never occurs within a line and is matched only if every field is well-formed.
_END_SENTINEL = "\n"


def split_lines(text: Column | str) -> Column:
    """Split file content on LF or CRLF line endings. Null input yields one empty line."""
    return F.split(F.coalesce(as_column(text), F.lit("")), r"\r?\n")


def strip_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into raw fields, with quotes intact, for use with `field_count` and `field_value`."""
    line_with_sentinel = F.concat(as_column(line), F.lit(f",{_END_SENTINEL},"))
    return F.regexp_extract_all(line_with_sentinel, F.lit(_FIELD_PATTERN), 1)


def field_count(fields: Column | str) -> Column:
    """Return the number of fields in the line, or null if its quoting is malformed."""
    return F.when(
        F.try_element_at(fields, F.lit(-1)) == _END_SENTINEL, F.size(fields) - 1
    )


def field_value(fields: Column | str, index: Column) -> Column:
    """Return the unquoted value at a zero-based index, or null if the index is out of range."""
    return unquoted(F.get(fields, index))


def unquoted(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
