"""Product mix: totals by dimension, their shares, subtotals and crosstabs.

Each operator sums the lines once, with partial aggregation, and derives everything else from those sums.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money, percent
from tillcast.operators.joins import with_scalars
from tillcast.operators.lines import CENTS, UNITS


def sum_by(
    rows: DataFrame, dims: Sequence[Column | str], /, **measures: Column | str
) -> DataFrame:
    """Sum each measure into a column named by its keyword. With no dimensions, return one row of grand totals."""
    return rows.groupBy(*dims).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )


def with_shares(
    groups: DataFrame, decimals: int = 2, within: Sequence[str] = (), **shares: str
) -> DataFrame:
    """Add each measure's percentage of its total, overall or `within` the given keys, named by its keyword."""
    totals = {f"_whole_{name}": F.sum(measure) for name, measure in shares.items()}
    if within:
        window = Window.partitionBy(*within)
        groups = groups.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
    else:
        groups = with_scalars(
            groups, groups.agg(*(total.alias(name) for name, total in totals.items()))
        )
    percentages = {
        name: percent(measure, f"_whole_{name}", decimals)
        for name, measure in shares.items()
    }
    return groups.withColumns(percentages).drop(*totals)


def compute_sales_shares(lines: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Return each group's revenue and units, with their shares of the grand totals."""
    groups = sum_by(lines, dims, cents=CENTS, quantity=UNITS)
    return with_shares(groups, income_pct="cents", quantity_pct="quantity").select(
        *dims,
        cents_to_money("cents").alias("total_income"),
        "income_pct",
        "quantity",
        "quantity_pct",
    )


def compute_bucket_shares(
    rows: DataFrame, dim: str, measure: str, buckets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the `quantity` and share of each named bucket of `dim` values. Unlisted values are excluded."""
    label = F.coalesce(
        *(F.when(F.col(dim).isin(*values), name) for name, values in buckets.items())
    )
    filtered = rows.filter(
        F.col(dim).isin([value for values in buckets.values() for value in values])
    )
    return with_shares(
        sum_by(filtered, [label.alias(dim)], quantity=measure),
        decimals=1,
        share_pct="quantity",
    )


def compute_row_count_shares(rows: DataFrame, dim: str) -> DataFrame:
    """Return the count and share of rows (not units) for each value of `dim`."""
    counts = rows.groupBy(dim).agg(F.count("*").alias("line_count"))
    shares = with_shares(counts, decimals=1, share_pct="line_count")
    return shares.withColumn("share_pct", F.col("share_pct").cast("decimal(4,1)"))


def append_subtotal(
    totals: DataFrame, dim: str, measure: str, members: Sequence[str], label: str
) -> DataFrame:
    """Append a subtotal row for `members`. If none are present, the row is still added with a null sum."""
    members_sum = F.sum(F.when(F.col(dim).isin(*members), F.col(measure)))
    subtotal = totals.agg(
        F.lit(label).alias(dim),
        F.lit(True).alias("is_subtotal"),
        members_sum.alias(measure),
    )
    return totals.select(dim, F.lit(False).alias("is_subtotal"), measure).unionByName(
        subtotal
    )


def revenue_crosstab(
    lines: DataFrame,
    levels: Mapping[str, Sequence[str]],
    pivot_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot revenue on `pivot_col`, with a column for each listed value, one for all others and one for the total.

    `levels` maps each aggregation level to its grouping keys; a level without keys always has one row.
    """
    is_listed = F.coalesce(F.col(pivot_col).isin(*pivot_values), F.lit(False))
    conditions = {
        f"{value.lower()}_revenue": F.col(pivot_col) == value for value in pivot_values
    }
    conditions |= {"other_revenue": ~is_listed, "total_revenue": F.lit(True)}
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    pivoted = sum_by(
        lines,
        keys,
        **{
            name: F.when(condition, F.col(CENTS))
            for name, condition in conditions.items()
        },
    )

    sums = [
        cents_to_money(F.zeroifnull(F.sum(name))).alias(name) for name in conditions
    ]
    level_dfs = [
        pivoted.groupBy(*level).agg(F.lit(name).alias("row_level"), *sums)
        for name, level in levels.items()
    ]
    crosstab = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )
    return crosstab.select("row_level", *keys, *conditions)
