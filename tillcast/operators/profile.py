"""Column profiling for any table, using fixed-size aggregation state per column."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

_PROFILE_COLUMNS = {
    "column_name": "string",
    "data_type": "string",
    "value_count": "bigint",
    **dict.fromkeys(
        ("mean", "stddev", "min_number", "p25", "p50", "p75", "max_number"), "double"
    ),
    **dict.fromkeys(("min_text", "max_text"), "string"),
}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# This size keeps the quartile rank error within about 0.02% of the row count.
_QUANTILE_SKETCH_SIZE = 16_384
# 2 ** 15 registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
_MERGE_GROUPS = 100


def column_types(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame, including timestamp and nested columns."""
    names, dtypes = zip(*df.dtypes)
    type_map = F.map_from_arrays(F.lit(list(names)), F.lit(list(dtypes)))
    exploded = df.sparkSession.range(1, numPartitions=1).select(F.posexplode(type_map))
    return exploded.selectExpr(
        "pos + 1 AS position", "key AS column_name", "value AS data_type"
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and approximate quartiles for numeric and string columns.

    Nulls, NaN and infinities are excluded. Statistics that do not apply to a column are null. Strings and
    sketches are aggregated separately because they would disable codegen for the numeric aggregates.
    """
    numeric_exprs = {
        field.name: f"if(abs(double({_quote_column(field)})) < double('Infinity'), double({_quote_column(field)}), NULL)"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    string_exprs = {
        field.name: _quote_column(field)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    stats_dfs = []
    if numeric_exprs:
        numeric_stats = _aggregate_per_column(df, numeric_exprs, _numeric_statistics)
        stats_dfs.append(
            numeric_stats.join(
                _approx_quartiles(df, numeric_exprs), "column_name", "left"
            )
        )
    if string_exprs:
        stats_dfs.append(_aggregate_per_column(df, string_exprs, _text_statistics))
    stats = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), stats_dfs
    )
    with_types = stats.join(column_types(df), "column_name")
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _PROFILE_COLUMNS.items()
        if name not in with_types.columns
    }
    return (
        with_types.withColumns(missing_cols)
        .orderBy("position")
        .select(*_PROFILE_COLUMNS)
    )


def missing_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Count null and NaN values per column. Empty strings do not count as missing."""
    column_exprs = {
        field.name: _nan_to_null(field)
        for field in df.schema
        if field.name not in exclude
    }
    return _aggregate_per_column(
        df, column_exprs, lambda value: {"missing": f"count(*) - count({value})"}
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's exact value count and a HyperLogLog estimate of its distinct count."""

    def build_sketch(field: StructField) -> Column:
        value = _nan_to_null(field)
        # Hash the values first, since the sketch supports few types and ignores empty strings.
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_DISTINCT_SKETCH_BITS})"
        return F.expr(f"struct(count({value}) AS n, {sketch} AS sketch)").alias(
            field.name
        )

    def merge_sketches(partial_col: str) -> dict[str, str]:
        count = f"coalesce(sum({partial_col}.n), 0)"
        estimate = f"hll_sketch_estimate(hll_union_agg({partial_col}.sketch))"
        return {
            "value_count": count,
            "distinct_estimate": f"least({estimate}, {count})",
        }

    partials = (
        _with_merge_group(df).groupBy("_group").agg(*map(build_sketch, df.schema))
    )
    return _aggregate_per_column(
        partials,
        {field.name: _quote_column(field) for field in df.schema},
        merge_sketches,
    )


def _numeric_statistics(value: str) -> dict[str, str]:
    def build_moment_sql(function: str) -> str:
        # Rescale values whose squares would overflow.
        return f"if(max(abs({value})) < 1E140, {function}({value}), {function}({value} / 1E170) * 1E170)"

    return {
        "value_count": f"count({value})",
        "mean": build_moment_sql("avg"),
        "stddev": build_moment_sql("stddev_samp"),
        "min_number": f"min({value})",
        "max_number": f"max({value})",
    }


def _text_statistics(value: str) -> dict[str, str]:
    return {
        "value_count": f"count({value})",
        "min_text": f"min({value})",
        "max_text": f"max({value})",
    }


def _approx_quartiles(df: DataFrame, numeric_exprs: Mapping[str, str]) -> DataFrame:
    pairs = F.array(
        *(F.struct(F.lit(name), F.expr(value)) for name, value in numeric_exprs.items())
    )
    unpivoted = _with_merge_group(
        df.select(F.inline(pairs)).toDF("column_name", "value").dropna()
    )
    sketches = (
        unpivoted.groupBy("column_name", "_group")
        .agg(F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quartiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(prob))
        for name, prob in _QUARTILES.items()
    }
    return sketches.withColumns(quartiles).drop("sketch")


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a `_group` key for a two-stage merge, so no single task has to fetch every partition's sketches."""
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)


def _aggregate_per_column(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    build_aggs: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Return one row per named SQL expression, with the aggregates that `build_aggs` defines for it."""
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in build_aggs(value).items()
            ),
        )
        for column, value in column_exprs.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _nan_to_null(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null. Adding zero normalises -0.0 to 0.0."""
    is_floating = isinstance(field.dataType, DoubleType | FloatType)
    return (
        f"nanvl({_quote_column(field)}, NULL) + 0"
        if is_floating
        else _quote_column(field)
    )


def _quote_column(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"
