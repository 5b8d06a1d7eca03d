"""Demand and price outlier detection using Tukey fences (1.5 * IQR)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money
from tillcast.operators import outliers
from tillcast.operators.folds import FOLD, lookup_by_fold
from tillcast.operators.lines import CENTS, UNITS, with_sale_hour
from tillcast.operators.mix import sum_by
from tillcast.operators.ordering import take_leading_fraction
from tillcast.operators.outliers import FENCE_FACTOR, FENCES
from tillcast.plans.inputs import (
    read_labelled_history,
    read_priced_lines,
    load_rows_and_folds,
)
from tillcast.schema import HOUR, PRODUCT, STORE, TARGET
from tillcast.sources.files import join_path
from tillcast.sources.sinks import publish_report, write_table
from tillcast.sources.small_tables import create_local_dataframe
from tillcast.sources.workspace import resolve_output_folder

# Leading fraction of a series treated as training data when folds are not used.
LEADING_FRACTION = 0.8


def store_outlier_fences(
    spark: SparkSession, source: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Compute each store's hourly demand quartiles and fences, and count the hours outside each fence."""
    report = outliers.fence_report(
        read_labelled_history(spark, source), TARGET, [STORE], factor
    )
    return report.select(
        STORE,
        F.col("row_count").alias("hour_count"),
        *FENCES,
        "below_count",
        "above_count",
    )


def fold_outlier_removal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Write each fold's training rows, excluding outliers, to `kept_training_rows` and return a per-fold summary."""
    df, folds = load_rows_and_folds(spark, source, features=())
    report = outliers.training_fence_report(df, folds, TARGET, factor)
    report = report.select(FOLD, *FENCES, "kept_rows", "removed_rows", "kept_mean")
    stats = sorted(report.collect())

    lower, upper = (
        lookup_by_fold({row[FOLD]: row[fence] for row in stats})
        for fence in ("lower_fence", "upper_fence")
    )
    inliers = folds.assign(df).filter(
        (F.col("role") == "train") & F.col(TARGET).between(lower, upper)
    )
    write_table(
        inliers.drop("role"),
        join_path(resolve_output_folder(spark, output), "kept_training_rows"),
        [FOLD],
    )
    return publish_report(
        create_local_dataframe(spark, stats, dict(report.dtypes)), output, "fold_fences"
    )


def leading_hours_outlier_report(
    spark: SparkSession,
    source: str,
    fraction: float = LEADING_FRACTION,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Flag outliers in the first `fraction` of each store's series, using fences computed from those hours."""
    train_df = take_leading_fraction(
        read_labelled_history(spark, source).select(STORE, HOUR, TARGET),
        fraction,
        [STORE],
    )
    return outliers.flag_outliers(train_df, TARGET, [STORE], factor).drop("q1", "q3")


def outlier_hour_drivers(
    spark: SparkSession,
    source: str,
    factor: float = FENCE_FACTOR,
    dialect: str = "day_first",
) -> DataFrame:
    """Return each store's high-demand outlier hours with their largest order, to tell bulk orders from high traffic."""
    lines = with_sale_hour(
        read_priced_lines(spark, source, "order_id"), dialect
    ).filter(F.isnotnull(UNITS))
    orders = sum_by(lines, [STORE, HOUR, "order_id"], units=UNITS)
    sort_key = F.when(
        F.isnotnull("order_id"), F.struct(-F.col(UNITS), "order_id", UNITS)
    )
    hourly_df = orders.groupBy(STORE, HOUR).agg(
        F.sum(UNITS).alias(TARGET),
        F.count("order_id").alias("order_count"),
        F.min(sort_key).alias("top"),
    )
    flagged_df = outliers.flag_outliers(hourly_df, TARGET, [STORE], factor)
    return flagged_df.filter(F.col(TARGET) > F.col("upper_fence")).select(
        STORE,
        HOUR,
        TARGET,
        "upper_fence",
        "order_count",
        F.col("top.order_id").alias("top_order_id"),
        F.col(f"top.{UNITS}").alias("top_order_quantity"),
    )


def approx_price_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute line revenue fences and outlier counts for each category and size.

    Approximate quantiles would suffice, but prices have low cardinality, so a histogram gives exact fences
    and counts in a single scan, whereas a quantile sketch would need two.
    """
    lines = read_priced_lines(spark, source)
    fences = outliers.discrete_fences(lines, CENTS, PRODUCT, band=100_000)
    return outliers.fence_report(lines, CENTS, PRODUCT, fences=fences).select(
        *PRODUCT,
        F.col("row_count").alias("line_count"),
        *(cents_to_money(name, "decimal(10,2)").alias(name) for name in ("q1", "q3")),
        *(
            (F.col(name) / 100).cast("decimal(13,3)").alias(name)
            for name in ("lower_fence", "upper_fence")
        ),
        F.col("removed_rows").alias("outside_count"),
    )
