"""Table schemas, measures and model feature definitions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

STORE = "store_id"
HOUR = "order_timestamp_hour"
SIZE = "pizza_size"
CATEGORY = "pizza_category"
INGREDIENTS = "pizza_ingredients"
TARGET = "total_quantity"
SALES = "total_sales"
MONEY = "decimal(20,2)"

# The sizes and categories on the menu. Tills also send other values, which are included only in the totals.
SIZES = ("S", "M", "L", "XL", "XXL")
CATEGORIES = ("Classic", "Chicken", "Supreme", "Veggie")
PRODUCT = (CATEGORY, SIZE)

# Maps each hourly measure to the (column, value) filter applied when summing its units.
BREAKDOWNS = {
    **{f"{size.lower()}_count": (SIZE, size) for size in SIZES},
    **{category.lower(): (CATEGORY, category) for category in CATEGORIES},
}
TOTALS = (TARGET, SALES)
MEASURES = (*BREAKDOWNS, *TOTALS)

# The measures with lag features, in column order, and the lag offsets in rows.
LAGGED_MEASURES = (*TOTALS, *BREAKDOWNS)
LAG_OFFSETS = (1, 3, 5)


def lag_name(measure: str, offset: int) -> str:
    return f"lag_{measure}_{offset}"


def lag_names(
    measures: Iterable[str], offsets: tuple[int, ...] = LAG_OFFSETS
) -> tuple[str, ...]:
    return tuple(
        lag_name(measure, offset) for measure in measures for offset in offsets
    )


# The calendar features and their value ranges. Weekdays start at 1 for Sunday.
CALENDAR_RANGES = {"hour": range(24), "month": range(1, 13), "day_of_week": range(1, 8)}
CALENDAR = tuple(CALENDAR_RANGES)

# Model feature sets, each a superset of the previous one.
FEATURE_SETS = {
    "calendar": CALENDAR,
    "quantity_sales": (*CALENDAR, *lag_names(TOTALS)),
    "all_lags": (*CALENDAR, *lag_names(LAGGED_MEASURES)),
}

REQUEST_FIELDS = ("hour", "day_of_week", "month")


def hourly_column_types(*names: str) -> dict[str, str]:
    """Return the SQL types of the given hourly keys, calendar columns, measures and lags."""
    type_overrides = {HOUR: "timestamp_ntz", **dict.fromkeys(CALENDAR, "int")}
    return {
        name: type_overrides.get(name, MONEY if SALES in name else "bigint")
        for name in names
    }


def feature_columns(*series_keys: str) -> dict[str, str]:
    """Return the feature table schema: the series keys, if any, followed by 48 fixed columns."""
    return hourly_column_types(
        *series_keys,
        HOUR,
        "day_of_week",
        "month",
        "hour",
        *MEASURES,
        *lag_names(LAGGED_MEASURES),
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Table:
    """An input table definition: its name, SQL column types and the optional columns a file may omit."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    def including(self, name: str, sql_type: str) -> "Table":
        """Return a copy with an additional source column in the schema."""
        return replace(self, columns={**self.columns, name: sql_type})

    def needing(self, *names: str) -> "Table":
        """Return a copy with the given optional columns marked as required."""
        return replace(
            self, optional=tuple(name for name in self.optional if name not in names)
        )


# The columns a till records for each sale.
SALE_COLUMNS = {
    "order_date": "string",
    "order_time": "string",
    "quantity": "double",
    "total_price": "double",
    SIZE: "string",
    CATEGORY: "string",
    INGREDIENTS: "string",
}

ORDER_LINES = Table(
    "order_lines",
    {
        "line_id": "bigint",
        "order_id": "bigint",
        STORE: "bigint",
        **SALE_COLUMNS,
        "received_at": "timestamp_ntz",
    },
    optional=("line_id", "order_id", STORE, "received_at"),
)
ORDER_FILES = Table(
    "order_files",
    {
        "file_id": "bigint",
        STORE: "bigint",
        "file_name": "string",
        "csv_text": "string",
        "received_at": "timestamp_ntz",
    },
)
HOURLY_HISTORY = Table(
    "hourly_history", hourly_column_types(STORE, HOUR, *MEASURES), optional=(STORE,)
)
SCORE_REQUESTS = Table(
    "score_requests",
    {"request_id": "bigint", "request_body": "string", "received_at": "timestamp_ntz"},
)
