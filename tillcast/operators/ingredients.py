"""Demand for the individual items in a delimited list column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.lists import ITEM_SEPARATOR, split_items
from tillcast.operators.joins import join_with_salting, join_null_safe, with_scalars
from tillcast.operators.lines import UNITS
from tillcast.operators.mix import sum_by
from tillcast.schema import INGREDIENTS, STORE
from tillcast.sources.workspace import materialize


def item_demand(
    lines: DataFrame,
    by: Sequence[str] = (),
    items: str = INGREDIENTS,
    measure: Column | str = UNITS,
    separator: str = ITEM_SEPARATOR,
    above: float | None = None,
) -> DataFrame:
    """Return the `quantity` of each `ingredient`, attributing a line's full measure to every item in its list.

    Most lines repeat one of the menu's recipes, so identical lists are pre-aggregated and split only once.
    If `above` is set, only sums strictly greater than it are kept.
    """
    recipes = sum_by(lines, [*by, items], _amount=measure)
    exploded = recipes.withColumn(
        "ingredient", F.explode(split_items(items, separator))
    )
    demand = sum_by(exploded, [*by, "ingredient"], quantity="_amount")
    return demand if above is None else demand.filter(F.col("quantity") > above)


def estimate_ingredient_portions(
    lines: DataFrame, demand: DataFrame, period: str
) -> DataFrame:
    """Convert `expected_units` per store and period to portions, using the ingredient mix of the store's lines.

    Each store's periods are collected into one array, so there must be few of them, such as the days of a week.
    """
    store_demand = demand.groupBy(STORE).agg(
        F.collect_list(F.struct(period, "expected_units")).alias("periods")
    )
    recipes = sum_by(lines, [STORE, INGREDIENTS], units=UNITS)
    store_totals = sum_by(recipes, [STORE], store_units=UNITS).filter(
        F.col("store_units") > 0
    )
    # A regular join would push a null filter down into this branch only, preventing the two from sharing a scan.
    stores = join_null_safe(store_totals, store_demand, [STORE])
    usage = join_with_salting(
        item_demand(recipes, [STORE], above=0), stores, [STORE], spread_by="ingredient"
    )
    portions_per_unit = F.col("quantity") / F.col("store_units")
    return usage.select("*", F.inline("periods")).select(
        STORE,
        period,
        "ingredient",
        "expected_units",
        portions_per_unit.alias("portions_per_unit"),
        (F.col("expected_units") * portions_per_unit).alias("expected_portions"),
    )


def compute_item_pair_lift(
    lines: DataFrame, items: str = INGREDIENTS, measure: str = UNITS
) -> DataFrame:
    """Return each pair of distinct co-occurring items with its joint total, per-item totals and lift.

    Identical lists are aggregated before pairs are generated, and pairs are aggregated before the shuffle.
    """
    recipes = sum_by(
        lines.filter((F.col(measure) > 0) & F.isnotnull(items)), [items], amount=measure
    )
    exploded = recipes.withColumn(
        "items", F.sort_array(F.array_distinct(split_items(items)))
    ).select("amount", "items", F.posexplode("items").alias("place", "ingredient_a"))
    # Each item is also paired with itself, so the same aggregation produces the per-item totals.
    all_pairs = exploded.withColumn(
        "ingredient_b", F.explode(F.slice("items", F.col("place") + 1, F.size("items")))
    )
    is_self_pair = F.col("ingredient_a") == F.col("ingredient_b")
    first_item_amount = F.when(F.col("place") == 0, F.col("amount"))
    sums = materialize(
        sum_by(
            all_pairs,
            ["ingredient_a", "ingredient_b"],
            pair_units="amount",
            led_units=first_item_amount,
        )
    )
    pairs = with_scalars(
        sums.filter(~is_self_pair),
        sums.filter(is_self_pair).agg(F.sum("led_units").alias("all_units")),
    )
    for side in "ab":
        totals = sums.filter(is_self_pair).select(
            f"ingredient_{side}", F.col("pair_units").alias(f"{side}_units")
        )
        pairs = pairs.join(totals, f"ingredient_{side}")
    lift = (
        F.col("pair_units") / F.col("a_units") * F.col("all_units") / F.col("b_units")
    )
    return pairs.select(
        "ingredient_a",
        "ingredient_b",
        "pair_units",
        "a_units",
        "b_units",
        lift.alias("lift"),
    )
