"""Sales mix reports by category and size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money
from tillcast.functions.dates import month_start
from tillcast.operators import mix
from tillcast.operators.joins import join_with_salting
from tillcast.operators.lines import CENTS, SALE_DATE, UNITS, sum_by_sale_date
from tillcast.plans.inputs import read_priced_lines
from tillcast.schema import CATEGORY, ORDER_LINES, PRODUCT, SIZE, SIZES, STORE
from tillcast.sources.sinks import publish_report
from tillcast.sources.tables import read_table

# The two largest sizes have too little volume to report separately.
LARGEST_SIZES = ("XL", "XXL")
LARGEST_LABEL = "XL + XXL"


def category_size_share_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report revenue, units and their shares of the totals per category and size, by descending revenue."""
    shares = mix.compute_sales_shares(read_priced_lines(spark, source), PRODUCT)
    # An unpartitioned window is safe here: the aggregate has one row per product regardless of input size.
    rank_window = Window.orderBy(F.desc("total_income"), F.desc("quantity"), *PRODUCT)
    report = shares.withColumn("position", F.row_number().over(rank_window)).orderBy(
        "position"
    )
    return publish_report(report, output, "category_size_shares")


def small_size_category_mix_report(
    spark: SparkSession, source: str, size: str = "S"
) -> DataFrame:
    """Return each category's share of the order lines for one size, counting rows rather than units."""
    return mix.compute_row_count_shares(
        read_table(spark, source, ORDER_LINES).filter(F.col(SIZE) == size), CATEGORY
    )


def size_totals_with_subtotal(spark: SparkSession, source: str) -> DataFrame:
    """Sum units by raw size value and append a subtotal for the two largest sizes."""
    totals = mix.sum_by(read_priced_lines(spark, source), [SIZE], quantity=UNITS)
    return mix.append_subtotal(totals, SIZE, "quantity", LARGEST_SIZES, LARGEST_LABEL)


def merged_size_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each menu size's share of units, with the two largest sizes in one bucket."""
    buckets = {size: [size] for size in SIZES if size not in LARGEST_SIZES} | {
        LARGEST_LABEL: LARGEST_SIZES
    }
    return mix.compute_bucket_shares(
        read_priced_lines(spark, source), SIZE, UNITS, buckets
    )


def store_share_against_chain(spark: SparkSession, source: str) -> DataFrame:
    """Compare each store's revenue mix with the chain's, reporting the gap in percentage points."""
    store_totals = mix.sum_by(
        read_priced_lines(spark, source), [STORE, *PRODUCT], cents=CENTS
    )
    chain_mix = mix.with_shares(
        mix.sum_by(store_totals, PRODUCT, cents=CENTS), chain_pct=CENTS
    ).drop(CENTS)
    joined = join_with_salting(
        mix.with_shares(store_totals, within=[STORE], store_pct=CENTS),
        chain_mix,
        PRODUCT,
        spread_by=STORE,
    )
    gap = (F.col("store_pct") - F.col("chain_pct")).cast("decimal(20,2)")
    return joined.select(
        STORE,
        *PRODUCT,
        cents_to_money(CENTS).alias("revenue"),
        "store_pct",
        "chain_pct",
        gap.alias("gap_pct")
    )


def monthly_category_size_crosstab(
    spark: SparkSession, source: str, dialect: str = "day_first"
) -> DataFrame:
    """Return monthly revenue per category, pivoted by size, with monthly subtotals and a grand total."""
    daily = sum_by_sale_date(
        read_priced_lines(spark, source), PRODUCT, dialect, cents=CENTS
    )
    grouping_sets = {
        "category": ["month_start", CATEGORY],
        "month": ["month_start"],
        "all": [],
    }
    return mix.revenue_crosstab(
        daily.withColumn("month_start", month_start(SALE_DATE)),
        grouping_sets,
        SIZE,
        SIZES,
    )
