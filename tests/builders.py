"""Helpers for building input tables from synthetic test data."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import (
    BREAKDOWNS,
    HOUR,
    HOURLY_HISTORY,
    ORDER_FILES,
    ORDER_LINES,
    SCORE_REQUESTS,
    Table,
    to_ddl,
)

TABLES = {
    table.name: table
    for table in (ORDER_LINES, ORDER_FILES, HOURLY_HISTORY, SCORE_REQUESTS)
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def arrow_table(rows: Iterable[dict], columns: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def frame(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table((dict(zip(columns, row)) for row in rows), columns), to_ddl(columns)
    )


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(rows, table.columns), to_ddl(table.columns)
    )


def write_tables(base_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table. Files appear atomically, as streaming file sources require."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(rows, TABLES[name].columns), table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(base_dir)


def line(line_id: int = 1, **overrides) -> dict:
    defaults = {
        "order_id": line_id,
        "store_id": 1,
        "order_date": "15/1/2024",
        "order_time": "12:00:00",
        "quantity": 1.0,
        "total_price": 10.0,
        "pizza_size": "M",
        "pizza_category": "Classic",
        "pizza_ingredients": "Tomato, Cheese",
        "received_at": datetime(2024, 1, 15, 12, 1),
    }
    return {"line_id": line_id, **defaults, **overrides}


def make_store_hour(
    store: int, hour: datetime, quantity: int | None, **overrides
) -> dict:
    breakdowns = {
        name: (quantity or 0) // (index + 2) for index, name in enumerate(BREAKDOWNS)
    }
    sales = None if quantity is None else quantity * Decimal("12.35")
    return {
        "store_id": store,
        HOUR: hour,
        **breakdowns,
        "total_quantity": quantity,
        "total_sales": sales,
        **overrides,
    }


def hourly_timestamps(start: datetime, count: int, step: int = 1) -> list[datetime]:
    return [start + timedelta(hours=step * index) for index in range(count)]


def meal_peak_history(days: int = 180, store: int = 1) -> list[dict]:
    """Generate twelve trading hours per day, with lunch and dinner peaks and higher demand on Friday and Saturday."""
    rows = []
    for index in range(12 * days):
        hour = datetime(2015, 1, 1, 10) + timedelta(days=index // 12, hours=index % 12)
        quantity = (
            5
            + 12 * (hour.hour in (12, 13, 18, 19))
            + 4 * (hour.weekday() in (4, 5))
            + index**2 % 11 % 3
        )
        rows.append(make_store_hour(store, hour, quantity))
    return rows


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_in_parallel(actions: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run small jobs concurrently. A job's exception is raised in the test that calls `result()` on its future."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(action) for key, action in actions.items()}
