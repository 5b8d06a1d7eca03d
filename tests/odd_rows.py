"""Edge-case test tables. All rows are synthetic, including the deliberately malformed text."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import hourly_timestamps, line, make_store_hour
from tillcast.schema import BREAKDOWNS, CATEGORIES, SIZES

NAN, INFINITY = float("nan"), float("inf")

DATES = [
    *(
        "1/2/2024",
        "01-02-2024",
        "1-2/2024",
        "29/2/2024",
        "29/2/2023",
        "31/4/2024",
        "2/29/2024",
        "12-31-2024",
    ),
    *(
        "13/13/2024",
        "0/1/2024",
        "00/00/0000",
        "1/1/0000",
        "1/2/24",
        "1/2/20245",
        "001/2/2024",
        "2024-02-01",
    ),
    *(
        " 1/2/2024",
        "1/2/2024 ",
        "1/2/2024\n",
        "+1/2/2024",
        "١/٢/٢٠٢٤",
        "1.2.2024",
        "1/2/2024/5",
        "n/a",
        "",
        None,
    ),
]
TIMES = [
    *(
        "00:00:00",
        "23:59:59",
        "02:30:00",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "9:05:00",
        "12:00",
        " 12:00:00",
    ),
    *("12:00:00\n", "12:00:00.5", "18.30.00", "lunch", "", None),
]
QUANTITIES = [
    *(
        0.0,
        -0.0,
        0.5,
        -0.5,
        2.5,
        -2.5,
        0.49999999999999994,
        1.75,
        -1.0,
        40.0,
        2147483647.5,
        2147483648.0,
    ),
    *(9999999999.4, 9999999999.5, -9999999999.5, 1e300, NAN, INFINITY, -INFINITY, None),
]
PRICES = [
    *(
        0.0,
        1.005,
        -1.005,
        2.675,
        0.004999,
        0.005,
        1e-9,
        10.115,
        -34.74,
        99999999.99,
        99999999.994,
        99999999.995,
    ),
    *(-99999999.995, 3e11, NAN, INFINITY, None),
]
DIMENSIONS = [
    "s",
    "S ",
    " M",
    "",
    "XS",
    "XL + XXL",
    "classic",
    "Été",
    "E\u0301te\u0301",
    "\uff5e",
    "\U0001f355",
    None,
]
INGREDIENT_LISTS = [
    *(
        "Tomato, Tomato",
        "Ham,Olive",
        "Ham, , Olive, ",
        ", ",
        "",
        " Cheese",
        "cheese",
        'The "Works"',
        "番茄, Cheese",
    ),
    *(
        "Jalapeño, Jalapen\u0303o",
        "\uff5e, \U0001f355",
        ", ".join(f"Topping {n}" for n in range(700)),
        None,
    ),
]

REQUEST_BODIES = [
    '{"hour": 14, "day_of_week": 6, "month": 12}',
    '\n {"month":12,\t"hour":14,"day_of_week":6}\r\n',
    '{"hour": "14", "day_of_week": "6.0", "month": "1.2e1"}',
    '{"hour": 99, "day_of_week": 0, "month": 1.5}',
    '{"hour": -0.0, "day_of_week": -1e300, "month": 123456789012345678901234567890}',
    '{"hour": 1, "hour": 2, "day_of_week": 6, "month": 12}',
    '{"hour": 1, "hour": null, "day_of_week": 6, "month": 12}',
    '{"hour": "noon", "hour": 3, "day_of_week": 6, "month": 12}',
    '{"\\u0068our": 14, "day_of_week": 6, "month": 12, "shop": {"hour": "café"}, "note": "nan,}"}',
    '{"hour": 14, "day_of_week": 6, "month": 12, "parts": [1], "corrupt": "x", "note": "'
    + "long " * 9000
    + '"}',
    '{"hour": 14, "month": 12}',
    '{"hour": "noon", "month": 12}',
    '{"Hour": 14, "day_of_week": 6, "MONTH": 12}',
    '{"input": {"hour": 14, "day_of_week": 6, "month": 12}}',
    '{"hour": null, "day_of_week": true, "month": [12]}',
    '{"hour": {"value": 1}, "day_of_week": "", "month": "12d"}',
    '{"hour": "NaN", "day_of_week": "Infinity", "month": "0x10"}',
    '{"hour": "1e999", "day_of_week": 6, "month": 12}',
    '{"hour": NaN, "day_of_week": 6, "month": 12}',
    '{"hour": 14, "day_of_week": 6, "month": 12, "other": Infinity}',
    '{"hour": 014, "day_of_week": 6, "month": 12}',
    '{"hour": +14, "day_of_week": 6., "month": .5}',
    '{"hour": 14, "day_of_week": 6, "month": 12,}',
    '{"hour": 14, "day_of_week": 6, "month": 12} trailing',
    '{"hour": 14, "day_of_week": 6, "month": 12}{}',
    '{"hour": 14, "day_of_week": 6, "month": 12}, {}',
    '{"hour": 14, "day_of_week": 6, "month": 12}, {"hour": 1}]} trailing',
    '{}], "parts": [{}, {"hour": 14, "day_of_week": 6, "month": 12}',
    '{"hour": 14, "day_of_week": 6, "month": 12, "note": "raw\ttab"}',
    '{"hour": 14, "day_of_week": 6, "month": 12, "note": "bad \\q escape"}',
    '{"hour": "bad \\q, "day_of_week": 6, "month": 12}',
    '{"hour": 14, /* comment */ "day_of_week": 6, "month": 12}',
    "{'hour': 14, 'day_of_week': 6, 'month': 12}",
    "{hour: 14, day_of_week: 6, month: 12}",
    '\ufeff{"hour": 14, "day_of_week": 6, "month": 12}',
    '[{"hour": 14, "day_of_week": 6, "month": 12}]',
    '{"hour": 14, "day_of_week": 6, "mon',
    *("{}", "[]", "null", "14", '""', '"text"', "true", "hour=14", " ", "", None),
]

HEADER = "order_date,order_time,quantity,total_price,pizza_size,pizza_category,pizza_ingredients"
RECORD = '1/2/2024,12:00:00,2,25.50,M,Classic,"Tomato, Cheese"'
NUMBER_TEXTS = ["two", " 1", "1.", ".5", "+1", "1e3", "nan", "-0", "007"]
RECORDS = [
    *(
        RECORD,
        RECORD,
        "",
        " ",
        ",,,,,,",
        '"","","","","","",""',
        HEADER,
        "too,short",
        RECORD + ",extra",
        RECORD + ",",
    ),
    '"1/2/2024",lunch,"-3","NaN", M ,"a ""quoted"" word",""""',
    '1/2/2024,12:00:00,1,9,M,Classic,12" base',
    '1/2/2024,12:00:00,1,9,M,Classic,"never closed',
    '1/2/2024,12:00:00,1,9,M,Classic,"closed" early',
    '1/2/2024,12:00:00,1,9,M,Classic, "blank first"',
    '1/2/2024,12:00:00,1,9,M,Classic,x,"broken extra',
    "1/2/2024,12:00:00,1,9,M,Classic,inner\rreturn",
    '1/2/2024,12:00:00,1,9,M,Classic,"' + 'a ""b"", ' * 20000 + '"',
    *(f"1/2/2024,12:00:00,{number},9,M,Classic,Ham" for number in NUMBER_TEXTS),
    "1/2/2024,12:00:00,1,$9,M,Classic,番茄",
]
CSV_TEXTS = [
    "\n".join([HEADER, *RECORDS]),
    "\r\n".join([HEADER, *RECORDS]) + "\r\n",
    "\ufeff" + HEADER + "\n" + RECORD + "\n\n\n",
    'till,"pizza_size",pizza_category,pizza_ingredients,order_date,order_time,quantity,total_price,till,\n'
    '7,M,Classic,"Tomato, Cheese",1/2/2024,12:00:00,2,25.50,8,\n',
    *(
        header + "\n" + RECORD
        for header in (
            HEADER + ",quantity",
            HEADER.upper(),
            HEADER + ',"open',
            "",
            "\ufeff",
        )
    ),
    HEADER.replace("total_price", "quantity") + "\n" + RECORD,
    "a,b,c,d,e\n1,1,12:00:00,1,\n-2,NaN,23:59:59,12:00:00,\n",
    *('""\nx', HEADER, HEADER + "\n", "\n", "\ufeff", "", None),
]


def order_lines() -> list[dict]:
    """Generate order lines across two years, skewed so one store has a third, with occasional edge-case values."""
    rng = random.Random(7)

    def maybe_inject_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    # These dates cover month ends, a leap day and both daylight saving time transitions.
    days = [
        datetime(2024, *day)
        for day in ((1, 31), (2, 1), (2, 29), (3, 10), (11, 3), (12, 31))
    ]
    days += [datetime(2025, 1, 1), datetime(2025, 2, 3)]
    rows = []
    for line_id in range(2500):
        hour = rng.choice((0, 1, 2, 11, 12, 13, 18, 23))
        sold_at = rng.choice(days) + timedelta(hours=hour, seconds=rng.randrange(3600))
        date_str = rng.choice(
            (
                f"{sold_at.day}/{sold_at.month}/{sold_at.year}",
                f"{sold_at:%d-%m-%Y}",
                f"{sold_at:%m/%d/%Y}",
            )
        )
        rows.append(
            line(
                maybe_inject_edge_case(
                    line_id, [line_id + 2**24, -line_id - 2**25, line_id + 2**62]
                ),
                order_id=maybe_inject_edge_case(rng.randrange(6), [None]),
                store_id=rng.choice((1, 1, 2, 3, 4, -5)),
                order_date=maybe_inject_edge_case(date_str, DATES),
                order_time=maybe_inject_edge_case(f"{sold_at:%H:%M:%S}", TIMES),
                quantity=maybe_inject_edge_case(float(rng.randint(1, 3)), QUANTITIES),
                total_price=maybe_inject_edge_case(
                    rng.randrange(900, 4000) / 100, PRICES
                ),
                pizza_size=maybe_inject_edge_case(rng.choice(SIZES), DIMENSIONS),
                pizza_category=maybe_inject_edge_case(
                    rng.choice(CATEGORIES), DIMENSIONS
                ),
                pizza_ingredients=maybe_inject_edge_case(
                    ", ".join(rng.sample(["Tomato", "Cheese", "Ham", "Olive"], 2)),
                    INGREDIENT_LISTS,
                ),
                received_at=sold_at
                + timedelta(
                    minutes=maybe_inject_edge_case(1, [-5, 130, 170, 200, 1500, 40000])
                ),
            )
        )
    for original in rng.sample(rows, 400):
        corrections = [
            {},
            {"quantity": NAN},
            {"quantity": None},
            {"total_price": 5.0},
            {"pizza_size": "\U0001f355"},
        ]
        resent_at = original["received_at"] + timedelta(
            minutes=rng.choice((0, 0, 20, 90000))
        )
        rows.append({**original, **rng.choice(corrections), "received_at": resent_at})
    rows += [line(9000)] * 300
    rows += [
        line(
            9001,
            store_id=9,
            quantity=None,
            total_price=NAN,
            pizza_size="S",
            pizza_category="Only nulls",
        ),
        line(
            9002,
            store_id=10,
            total_price=5.0,
            received_at=datetime(2024, 1, 15, 14, 59, 59, 999999),
        ),
        line(
            9003,
            store_id=10,
            quantity=-1.0,
            total_price=-5.0,
            pizza_size="L",
            received_at=datetime(2024, 1, 15, 15),
        ),
        line(9005, order_date="31/12/9999", order_time="23:59:59"),
        line(
            9006, order_date="1/1/0001", order_time="00:00:00", received_at=datetime.min
        ),
        line(9008, order_date="31/12/9999", received_at=datetime(2025, 3, 1)),
        line(9007, order_date="10/10/1582"),
        line(9004, pizza_category="Corrected away"),
        line(9004, received_at=datetime(2025, 3, 1)),
    ]
    rng.shuffle(rows)
    return rows


def order_files() -> list[dict]:
    defaults = {"file_name": "day.csv", "received_at": datetime(2024, 2, 2)}
    return [
        {"file_id": file_id, "store_id": file_id % 3, "csv_text": text, **defaults}
        for file_id, text in enumerate([*CSV_TEXTS, CSV_TEXTS[2]])
    ]


def hourly_history() -> list[dict]:
    """Generate unordered store histories of widely varying length, with null, negative and outlier measures."""
    rng = random.Random(11)
    hours_by_store = {
        1: hourly_timestamps(datetime(2023, 12, 20), 500, step=5),
        2: hourly_timestamps(datetime(2023, 1, 25), 240, step=41),
        3: hourly_timestamps(datetime(2024, 3, 9, 20), 12),
        **{
            store: hourly_timestamps(datetime(2024, 1, 31, 21), length)
            for store, length in ((4, 6), (5, 5), (6, 2), (7, 1))
        },
    }
    rows = []
    for store, hours in hours_by_store.items():
        for hour in hours:
            quantity = rng.randint(1, 9) + 10 * (hour.hour in (12, 18))
            if store < 3 and rng.random() < 0.1:
                quantity = rng.choice((None, -40, 0, 300))
            breakdown_counts = {
                name: rng.choice((None, -1, 0, 1, 2, 3, 4)) for name in BREAKDOWNS
            } | {"xxl_count": 0}
            sales = (
                None
                if rng.random() < 0.05
                else Decimal(rng.randrange(-500, 40000)) / 100
            )
            rows.append(
                make_store_hour(
                    store, hour, quantity, total_sales=sales, **breakdown_counts
                )
            )
    rows += [
        make_store_hour(8, hour, None)
        for hour in hourly_timestamps(datetime(2025, 1, 1), 8)
    ]
    rows += [
        make_store_hour(9, hour, 4)
        for hour in hourly_timestamps(datetime(2024, 2, 1, 12), 20, step=24)
    ]
    rng.shuffle(rows)
    return rows


def score_requests() -> list[dict]:
    timestamps = [
        datetime(2024, 3, 10) + timedelta(minutes=37 * step) for step in range(9)
    ]
    return [
        {"request_id": i // 2, "request_body": body, "received_at": timestamps[i % 9]}
        for i, body in enumerate(REQUEST_BODIES * 2)
    ]
