"""Parsing of delimited lists stored in a string column."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEPARATOR = ", "


def split_items(text: Column | str, separator: str = ITEM_SEPARATOR) -> Column:
    """Split `text` on the literal `separator`. Items are not trimmed, and empty or duplicate items are kept."""
    return F.split(text, re.escape(separator))
