"""Exact arithmetic for units, money and percentages.

Line items have `decimal(10,0)` units and `decimal(10,2)` revenue. Both are represented as `bigint`
(revenue in cents) until after aggregation, which is just as exact and several times faster than
casting and adding decimals row by row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import as_column
from tillcast.schema import MONEY

_LINE_DIGITS = 10


def units(quantity: Column | str) -> Column:
    """Round a quantity half-up to whole units; return null for NaN or more than ten digits."""
    return _round_half_up(quantity, decimals=0)


def cents(price: Column | str) -> Column:
    """Round a price half-up to whole cents; return null for NaN or more than ten digits."""
    return _round_half_up(price, decimals=2)


def truncated_units(quantity: Column | str) -> Column:
    """Truncate a quantity toward zero; return null for NaN or 32-bit integer overflow."""
    return as_column(quantity).try_cast("int").cast("bigint")


def cents_to_money(amount_in_cents: Column | str, sql_type: str = MONEY) -> Column:
    return _shift_decimal_point(as_column(amount_in_cents), 2).cast(sql_type)


def percent(part: Column | str, total: Column | str, decimals: int = 2) -> Column:
    """Compute `100 * part / total` for integers or money, rounded half-up; return null if `total` is 0.

    Uses integer division to avoid double rounding, since a decimal quotient is already rounded.
    """
    part = as_column(part).cast("decimal(24,2)")
    total = F.nullifzero(as_column(total).cast("decimal(24,2)"))
    doubled_quotient = F.call_function("div", part * (200 * 10**decimals), total)
    rounded = F.call_function(
        "div", doubled_quotient + F.signum(doubled_quotient).cast("bigint"), F.lit(2)
    )
    return _shift_decimal_point(rounded, decimals).cast(f"decimal(20,{decimals})")


def _shift_decimal_point(unscaled_value: Column, decimals: int) -> Column:
    return unscaled_value.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-decimals))


def _round_half_up(number: Column | str, decimals: int) -> Column:
    # A double prints as a rounding midpoint exactly when it is the nearest double to that midpoint. Comparing
    # against that double therefore rounds the value as written: 1.005 gives 101 cents, though 1.005 * 100 < 100.5.
    number = as_column(number).try_cast("double")
    factor = 10**decimals
    magnitude = F.abs(number)
    floored = F.floor(magnitude * factor)
    rounded = floored + (magnitude >= (floored + 0.5) / factor).cast("bigint")
    return F.when(
        magnitude < (10**_LINE_DIGITS - 0.5) / factor,
        F.signum(number).cast("bigint") * rounded,
    )
