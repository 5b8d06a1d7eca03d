"""Input loaders shared by most jobs."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import filter_labelled, select_model_inputs
from tillcast.operators.folds import TimeFolds, build_time_folds
from tillcast.operators.lines import with_amounts
from tillcast.schema import CALENDAR, HOURLY_HISTORY, ORDER_LINES
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize

_MIN_ROWS_PER_TASK = 5_000


def read_priced_lines(
    spark: SparkSession, source: str, *required_cols: str
) -> DataFrame:
    """Read all order lines and add exact `units` and `cents`. Optional columns listed in `required_cols` must exist."""
    return with_amounts(read_table(spark, source, ORDER_LINES.needing(*required_cols)))


def read_labelled_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the hourly store history, keeping only rows with a target value."""
    return filter_labelled(read_table(spark, source, HOURLY_HISTORY))


def load_rows_and_folds(
    spark: SparkSession, source: str, features: Sequence[str] = CALENDAR
) -> tuple[DataFrame, TimeFolds]:
    """Return the history as model inputs, along with five time-based folds shared by all stores."""
    history = read_labelled_history(spark, source)
    return select_model_inputs(history, features), build_time_folds(history)


def materialize_training_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize training data for a multi-pass fit, split across enough files to use every core."""
    rows_per_core = ceil(row_count / df.sparkSession.sparkContext.defaultParallelism)
    return materialize(df, max_file_rows=max(rows_per_core, _MIN_ROWS_PER_TASK))
