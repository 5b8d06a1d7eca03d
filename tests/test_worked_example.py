"""Test jobs against hand-calculated results for a CSV file of eleven order lines."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import sorted_tuples
from tillcast.cli import all_jobs, build_parser, main
from tillcast.operators.lines import with_sale_date
from tillcast.operators.over_time import monthly_totals
from tillcast.plans.features.tables import hourly_feature_export
from tillcast.plans.inputs import read_priced_lines
from tillcast.plans.quality.audits import dropped_line_reconciliation
from tillcast.plans.quality.profile import (
    missing_value_counts,
    order_line_profile_report,
)
from tillcast.plans.reports import mix, over_time
from tillcast.plans.reports.ingredients import ingredient_demand_report
from tillcast.schema import HOUR, TARGET
from tillcast.streaming.totals import hourly_rollup_stream

SALES = """\
order_date,order_time,quantity,total_price,pizza_size,pizza_category,pizza_ingredients
4/1/2015,11:05:00,1,10.00,S,Classic,"Tomato, Cheese"
4/1/2015,11:59:59,2,30.50,M,Veggie,"Tomato, Olive"
4/1/2015,12:00:00,1,20.25,L,Chicken,"Chicken, Cheese"
4/1/2015,18:30:00,3,75.00,XL,Classic,"Tomato, Cheese"
13-01-2015,12:10:00,1,35.95,XXL,Classic,"Tomato, Tomato"
20-01-2015,19:45:00,2,40.00,L,Supreme,"Ham, Olive"
31-01-2015,23:00:00,2,24.00,S,Supreme,"Ham,Olive"
1/2/2015,09:15:00,4,40.00,S,Classic,Cheese
1/2/2015,10:00:00,1,8.00,XS,Dessert,
1/13/2015,13:00:00,5,100.00,L,Veggie,Olive
,14:00:00,1,16.30,M,Chicken,Chicken
"""


@pytest.fixture(scope="module")
def sales(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("example") / "sales.csv"
    path.write_text(SALES)
    return str(path)


def written(folder: Path) -> list[dict]:
    return [
        row
        for part_file in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_share_report_is_written_in_rank_order(spark, sales, tmp_path):
    mix.category_size_share_report(spark, sales, str(tmp_path))
    assert [
        ",".join(row.values()) for row in written(tmp_path / "category_size_shares")
    ] == [
        "Veggie,L,100.00,25.00,5,21.74,1",
        "Classic,XL,75.00,18.75,3,13.04,2",
        "Classic,S,50.00,12.50,5,21.74,3",
        "Supreme,L,40.00,10.00,2,8.70,4",
        "Classic,XXL,35.95,8.99,1,4.35,5",
        "Veggie,M,30.50,7.63,2,8.70,6",
        "Supreme,S,24.00,6.00,2,8.70,7",
        "Chicken,L,20.25,5.06,1,4.35,8",
        "Chicken,M,16.30,4.08,1,4.35,9",
        "Dessert,XS,8.00,2.00,1,4.35,10",
    ]


@pytest.mark.parametrize(
    "dialect, lines, months",
    [
        ("day_first", 9, [(1, 12), (2, 5)]),
        ("month_first", 7, [(1, 10), (4, 7)]),
        ("mixed", 10, [(1, 17), (2, 5)]),
    ],
)
def test_monthly_totals_by_date_dialect(spark, sales, dialect, lines, months):
    dated_df = with_sale_date(read_priced_lines(spark, sales), dialect)
    assert (dated_df.count(), sorted_tuples(monthly_totals(dated_df))) == (
        lines,
        months,
    )


def test_feature_export_overwrites_previous_output(spark, sales, tmp_path):
    hourly_feature_export(spark, sales, str(tmp_path), dialect="mixed")
    features_df = hourly_feature_export(spark, sales, str(tmp_path))
    lag_columns = (f"lag_total_quantity_{offset}" for offset in (1, 3, 5))
    assert sorted_tuples(
        features_df,
        "order_timestamp_hour",
        "day_of_week",
        "total_quantity",
        "total_sales",
        *lag_columns,
    ) == [
        (datetime(2015, 1, 4, 11), 1, 3, Decimal("40.50"), 0, 0, 0),
        (datetime(2015, 1, 4, 12), 1, 1, Decimal("20.25"), 3, 0, 0),
        (datetime(2015, 1, 4, 18), 1, 3, Decimal("75.00"), 1, 0, 0),
        (datetime(2015, 1, 13, 12), 3, 1, Decimal("35.95"), 3, 3, 0),
        (datetime(2015, 1, 20, 19), 3, 2, Decimal("40.00"), 1, 1, 0),
        (datetime(2015, 1, 31, 23), 7, 2, Decimal("24.00"), 2, 3, 3),
        (datetime(2015, 2, 1, 9), 1, 4, Decimal("40.00"), 0, 0, 0),
        (datetime(2015, 2, 1, 10), 1, 1, Decimal("8.00"), 4, 0, 0),
    ]
    exported_rows = written(tmp_path / "hourly_features")
    assert [len(row) for row in exported_rows] == [48] * 8
    assert (
        min(row["order_timestamp_hour"] for row in exported_rows)
        == "2015-01-04 11:00:00"
    )


def test_hourly_rollup_streams_from_csv_file(spark, sales):
    assert [
        units
        for _, units in sorted_tuples(hourly_rollup_stream(spark, sales), HOUR, TARGET)
    ] == [3, 1, 3, 1, 2, 2, 4, 1]


def test_size_reports(spark, sales):
    totals = dict(
        sorted_tuples(
            mix.size_totals_with_subtotal(spark, sales), "pizza_size", "quantity"
        )
    )
    assert totals == {"S": 7, "M": 3, "L": 8, "XL": 3, "XXL": 1, "XS": 1, "XL + XXL": 4}
    shares = {
        size: str(share)
        for size, _, share in mix.merged_size_mix(spark, sales).collect()
    }
    assert shares == {"S": "31.8", "M": "13.6", "L": "36.4", "XL + XXL": "18.2"}
    assert sorted_tuples(mix.small_size_category_mix_report(spark, sales)) == [
        ("Classic", 2, Decimal("66.7")),
        ("Supreme", 1, Decimal("33.3")),
    ]
    assert mix.small_size_category_mix_report(spark, sales, size="s").collect() == []


def test_ingredient_threshold_is_exclusive(spark, sales):
    demand = dict(ingredient_demand_report(spark, sales).collect())
    assert demand == {
        "Cheese": 9,
        "Olive": 9,
        "Tomato": 8,
        "Chicken": 2,
        "Ham": 2,
        "Ham,Olive": 2,
    }
    assert sorted_tuples(ingredient_demand_report(spark, sales, threshold=8)) == [
        ("Cheese", 9),
        ("Olive", 9),
    ]
    assert sorted_tuples(
        ingredient_demand_report(spark, sales, "pizza_category", 7)
    ) == [("Classic", 9)]


def test_monthly_size_report_is_sorted_by_month_and_size(spark, sales, tmp_path):
    over_time.monthly_size_report(spark, sales, str(tmp_path))
    report = written(tmp_path / "units_by_month_and_size")
    rows = ["{month_name} {pizza_size} {quantity}".format(**row) for row in report]
    assert rows == [
        "Jan L 5",
        "Jan S 4",
        "Jan XS 1",
        "Apr L 1",
        "Apr M 2",
        "Apr S 1",
        "Apr XL 3",
    ]


def test_time_reports_are_written_to_separate_folders(spark, sales, tmp_path):
    over_time.sales_over_time_report(
        spark, sales, str(tmp_path), weekday_dialect="day_first"
    )
    assert {"weekday": "Sunday", "hour": "11", "quantity": "3"} in written(
        tmp_path / "units_by_weekday_hour"
    )
    assert {"sale_date": "2015-01-13", "quantity": "6"} in written(
        tmp_path / "units_by_day"
    )
    assert {"month": "1", "quantity": "17"} in written(tmp_path / "units_by_month")


def test_quality_reports(spark, sales, tmp_path):
    missing_counts = {
        name: count
        for name, count in missing_value_counts(spark, sales).collect()
        if count
    }
    assert missing_counts == {"order_date": 1, "pizza_ingredients": 1}
    assert sorted_tuples(dropped_line_reconciliation(spark, sales))[0] == (
        "all",
        11,
        23,
        Decimal("400.00"),
    )
    order_line_profile_report(spark, sales, str(tmp_path), infer_schema=True)
    schema = {
        row["column_name"]: row["data_type"]
        for row in written(tmp_path / "order_line_schema")
    }
    assert (len(schema), schema["quantity"], schema["total_price"]) == (
        7,
        "int",
        "double",
    )


def test_cli_passes_options_and_writes_result(spark, sales, tmp_path, capsys):
    main(
        [
            "ingredient_demand_report",
            sales,
            "--threshold",
            "8",
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "ingredient_demand_report"))
    ) == [("Cheese", 9), ("Olive", 9)]
    main(["small_size_category_mix_report", sales, "--size", "XS"])
    assert "Dessert" in capsys.readouterr().out


def test_cli_exposes_every_job():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "somewhere"]).job is job
        for name, job in all_jobs().items()
    )
    assert "hourly_rollup_stream" in parser.format_help()
    assert parser.parse_args(
        ["store_feature_table", "somewhere", "--months", "2024-01", "2024-02"]
    ).months == [
        "2024-01",
        "2024-02",
    ]
