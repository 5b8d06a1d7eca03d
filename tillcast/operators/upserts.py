"""Upsert and deduplication strategies for merging a batch of changes into stored rows."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.features import with_lags
from tillcast.operators.mix import sum_by
from tillcast.schema import HOUR, STORE, TOTALS, lag_names

ACTION = "action"
DELIVERIES = "deliveries"
LAYER = "_layer"
STORE_HOUR = (STORE, HOUR)

# The Bloom filter of duplicate keys is broadcast and holds at most 2 ** 20 64-bit words.
_FILTER_ADDRESS_BITS = 20


class MergeRule(NamedTuple):
    """Strategy for merging a key's rows across table layers into one current row.

    `sum` adds the values, `newest` keeps the row from the highest layer, and `last_delivery` deduplicates
    with `get_latest_versions`.
    """

    kind: Literal["sum", "newest", "last_delivery"]
    keys: Sequence[str]

    def combine(self, layers: DataFrame) -> DataFrame:
        value_cols = [
            name for name in layers.columns if name not in (*self.keys, LAYER)
        ]
        if self.kind == "sum":
            return sum_by(layers, self.keys, **{name: name for name in value_cols})
        if self.kind == "last_delivery":
            return get_latest_versions(layers.drop(LAYER), *self.keys)
        latest_df = layers.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), LAYER).alias("_newest")
        )
        return latest_df.select(*self.keys, "_newest.*")


def replace_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `stored`, replacing rows with matching keys. Keys must not be null."""
    return stored.join(changes, list(keys), "left_anti").unionByName(changes)


def add_rows(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures of `stored` and `changes` by key. A sum is null if all of its inputs are null."""
    measures = {name: name for name in stored.columns if name not in keys}
    return sum_by(stored.unionByName(changes), keys, **measures)


def replace_and_label(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like `replace_rows`, setting `action` to `inserted` or `replaced`. Other rows keep their `action`."""
    value_cols = [name for name in changes.columns if name not in keys]
    old_df = stored.select(*keys, F.struct(*value_cols).alias("_old"), ACTION)
    new_df = changes.select(*keys, F.struct(*value_cols).alias("_new"))
    action = (
        F.when(F.isnull("_new"), F.col(ACTION))
        .when(F.isnull("_old"), "inserted")
        .otherwise("replaced")
    )
    merged_df = old_df.join(new_df, list(keys), "full").select(
        *keys, F.coalesce("_new", "_old").alias("_row"), action.alias(ACTION)
    )
    return merged_df.select(*keys, "_row.*", ACTION)


def recompute_lags(
    stored: DataFrame, hours: DataFrame, measures: Sequence[str] = TOTALS
) -> DataFrame:
    """Upsert hourly rows, recompute the lags, and return only new or changed rows.

    `stored` must contain all stored rows for each affected store and month.
    """
    columns = [*STORE_HOUR, *measures]
    recomputed_df = with_lags(
        replace_rows(stored.select(*columns), hours.select(*columns), STORE_HOUR),
        measures,
    )
    row_struct = F.struct(*stored.columns)
    return recomputed_df.join(
        stored.select(row_struct.alias("_stored")),
        row_struct == F.col("_stored"),
        "left_anti",
    )


def add_and_relag(
    stored: DataFrame, additions: DataFrame, measures: Sequence[str] = TOTALS
) -> DataFrame:
    """Add late-arriving amounts to complete stored months and recompute the lags.

    `action` is `inserted` for a new hour, `updated` if a measure or lag changed, and otherwise `unchanged`.
    Previous values are carried through the aggregation as extra columns to avoid joining them back.
    """
    value_cols = [*measures, *lag_names(measures)]
    previous_cols = {f"_former_{name}": name for name in value_cols}
    old_df = stored.selectExpr(
        *STORE_HOUR,
        *measures,
        *(f"{name} AS {alias}" for alias, name in previous_cols.items()),
        "1 AS _stored",
    )
    combined_df = old_df.unionByName(additions, allowMissingColumns=True)
    summed_df = sum_by(
        combined_df,
        STORE_HOUR,
        **{name: name for name in (*measures, *previous_cols, "_stored")},
    )
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> {alias}" for alias, name in previous_cols.items())
    )
    action = (
        F.when(F.isnull("_stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return with_lags(summed_df, measures).select(
        *STORE_HOUR, *value_cols, action.alias(ACTION)
    )


def with_delivery_count(lines: DataFrame) -> DataFrame:
    """Prepare raw lines for `get_latest_versions` by setting each line's delivery count to 1."""
    return lines.withColumn(DELIVERIES, F.lit(1).cast("bigint"))


def get_latest_versions(
    deliveries: DataFrame,
    key: str = "line_id",
    arrival_col: str = "received_at",
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by key, returning each key's latest full row and total `deliveries` count.

    Ties are broken by the highest values in the remaining columns. This is a plain max aggregation, so
    batches can be merged in any order, and partial aggregation reduces a hot key to one row per task before
    the shuffle. Rows identified as unique skip the aggregation and its shuffle. The input must be
    deterministic because it is read more than once.

    Pass `repeated` to skip the scan for duplicate keys. It must contain every key with multiple deliveries.
    """
    value_cols = [
        name
        for name in deliveries.columns
        if name not in (key, arrival_col, DELIVERIES)
    ]
    unique_df, candidates_df = _split_duplicate_candidates(deliveries, key, repeated)
    latest_df = candidates_df.groupBy(key).agg(
        F.max(F.struct(arrival_col, *value_cols)).alias("_latest"),
        F.sum(DELIVERIES).alias(DELIVERIES),
    )
    return unique_df.unionByName(latest_df.select(key, "_latest.*", DELIVERIES))


def upsert_latest_versions(
    stored: DataFrame, deliveries: DataFrame, one_per_key: bool = False
) -> DataFrame:
    """Union both inputs and deduplicate with `get_latest_versions`.

    Set `one_per_key` if each input has unique keys, so only stored keys can have duplicates.
    """
    return get_latest_versions(
        stored.unionByName(deliveries), repeated=stored if one_per_key else None
    )


def _split_duplicate_candidates(
    rows: DataFrame, key: str, repeated: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split the input into guaranteed-unique rows and duplicate candidates, shuffling only keys.

    Each duplicate key sets three bits in one word of a Bloom filter. A false positive only adds a unique row
    to the candidates, and rows with the same key always end up in the same output.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    key_mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    if repeated is None:
        repeated = (
            rows.groupBy(key)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
        )
    # A non-nullable `_word` stops Spark from inferring a null filter for either output, so both reuse one broadcast.
    bloom_filter_df = repeated.groupBy(word_index.alias("_address")).agg(
        F.zeroifnull(F.bit_or(key_mask)).alias("_word")
    )
    probed_df = rows.withColumn("_address", word_index).join(
        F.broadcast(bloom_filter_df), "_address", "left"
    )
    # A hit requires a join match, so Spark skips the candidate scan when there are no duplicate keys.
    is_hit = F.col("_word").bitwiseAND(key_mask) == key_mask
    return probed_df.filter(F.isnull("_word") | ~is_hit).select(
        *rows.columns
    ), probed_df.filter(is_hit).select(*rows.columns)


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
