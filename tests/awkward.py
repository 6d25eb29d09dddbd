"""Small synthetic tables of edge-case values. Malformed text is intentional.

Only the invariants of the real tables hold: keys are non-null, and equal keys imply equal rows.
"""

import random
from datetime import date, datetime, timedelta

from salesmart.schema import LINE_COLUMNS
from tests.shop import RECORDS, build_export_bytes
from tests.support import change, line

NAMES = [
    "Desk",
    "desk",
    "Desk ",
    'Lamp, 12"',
    "A\\B",
    "Zoé",
    "Zoe\u0301",
    "～",
    "😀",
    "x\ny",
]
AMOUNTS = [
    "0",
    "0.005",
    "1.005",
    "2.5",
    "10",
    "10",
    "99.9949",
    "1200",
    "-0.001",
    "-35.125",
]
DISCOUNTS = ["0", "0", "0.1", "0.125", "0.8", "1", "-0.1", "1.005"]
PLACES = [
    ("East", "North", "Salem", "01970", "Testland"),
    ("East", "North", "Salem", "01970", "Otherland"),
    ("East", "North", "Salem", None, "Testland"),
    ("West", "Dunes", "Reno", "89501", "Testland"),
    ("west ", "Dunes", "Reno", "", "Testland"),
    ("South", "Mesa", "Alba", "1234567", "Testland"),
]
EXTREMES = {
    "sales": ["9999999999.9949", "9999999999.995", "99999999999999.9"],
    "profit": ["-9999999999.995"],
    "discount": ["999.994", "999.995"],
    "quantity": [0, -3, 2**31 - 1],
    "order_id": ["", "😀" * 20, "O" * 21],
    "customer_name": ["", "Someone Else"],
    "product_name": ["", "N/A", "é" * 201],
    "segment": ["", " consumer ", "HOME OFFICE", "Consumer\u00a0"],
    "ship_mode": ["", "same day", "Firſt Class"],
}
RAW_VALUES = {
    "order_date": "1/5/2024|01/05/2024|2/29/2024|2/29/2023|1/5/24|13/1/2024|1/1/0000|2024-01-05"
    "|2024-01-05T23:59:59|2024-01-05 24:00:00|2024-02-30|2024-1-5| 1/5/2024|1/5/2024\n|١/5/2024",
    "ship_date": "12/31/2024|N/A|",
    "postal_code": "1970|1970|5|-12|😀😀😀😀|01970|123456| |",
    "sales": "12|-0.00005|1.23455|007.50|99999999999999.99995|$12.5|1,204.50|1e3|NaN|.5|5.|+5|5\n|",
    "quantity": "1|-0|007|2147483647|2147483648|1.0| 2|",
    "discount": "0|0.2|15%",
}


def _random_date(rng):
    return date(2023, 11, 1) + timedelta(
        rng.choice([0, 1, 29, 30, 31, 60, 366, 430, 440, 1100])
    )


def _random_line(rng, row_id, null_rate=0.03):
    day = _random_date(rng)
    customer = rng.choice([1, 1, 1, 1, *range(2, 12)])
    values = line(
        row_id,
        order_id=f"O-{rng.choice([0, rng.randrange(90), rng.randrange(90)])}",
        order_date=day,
        ship_date=day + timedelta(rng.randrange(-1, 9)),
        customer_id=f"C-{customer}",
        customer_name=NAMES[customer % 4],
        segment=["Consumer", "Corporate"][customer % 2],
        product_id=f"P-{rng.choice([0, 1, 2, 3, rng.randrange(30)])}",
        category=rng.choice(["Furniture", "Technology", "technology"]),
        sub_category=rng.choice(["Tables", "Phones"]),
        sales=rng.choice(AMOUNTS),
        quantity=rng.randrange(1, 4),
        discount=rng.choice(DISCOUNTS),
        profit=rng.choice(AMOUNTS),
        **dict(
            zip(
                ["region", "state", "city", "postal_code", "country"],
                rng.choice(PLACES),
            )
        ),
    )
    values["product_name"] = (
        rng.choice(NAMES) if rng.random() < 0.1 else values["product_id"]
    )
    for name, extremes in EXTREMES.items():
        if rng.random() < 0.02:
            values[name] = rng.choice(extremes)
    return values | {
        name: None for name in LINE_COLUMNS[1:] if rng.random() < null_rate
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _row_ids(rng, count):
    return [-(2**63), -5, 0, 2**40, 2**63 - 1, *rng.sample(range(1, 1000), count - 5)]


def _random_raw_line(rng, row_id):
    typed_row = _random_line(rng, row_id)
    values = {
        name: None if value is None else str(value) for name, value in typed_row.items()
    }
    overrides = {
        name: rng.choice(variants.split("|")) for name, variants in RAW_VALUES.items()
    }
    values |= {name: text for name, text in overrides.items() if values[name]}
    return values | {"row_id": row_id}


def _raw_files():
    first, second = RECORDS[0], RECORDS[2]
    contents = [
        build_export_bytes(*RECORDS[2:], "", line_end="\r\n"),
        build_export_bytes(
            "", first.replace("Furniture", "Garden"), "", second[1:], second
        ),
        build_export_bytes(),
        b"",
        build_export_bytes(first, second + ",extra"),
        build_export_bytes(first.replace("Zoé Marsh", 'Zoé "Z" Marsh')),
        build_export_bytes(first.replace('oak"', "oak"), " "),
        build_export_bytes(first.replace("1/4/2014", "2/30/2014")),
        build_export_bytes(first.replace("1970", "123456")),
        build_export_bytes(first.replace("1970", '""')),
        build_export_bytes(first.replace("100.005", "1e2")),
        build_export_bytes(
            second.replace("Bench", " N/A\\ \x85\r").replace("Same Day", "")
        ),
    ]
    return [
        {"file_id": 7 * i - 10, "file_name": f"{i}.csv", "content": content}
        for i, content in enumerate(contents)
    ]


def _random_changes(rng, row_ids):
    changes = []
    for change_id in rng.sample(range(-20, 2000), 240):
        minutes = rng.choice([0, 30, 60, 91, 1439, 1440, 1470, 2880, 8610, 8640, 20000])
        changed_at = datetime(2025, 7, 1) + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1])
        )
        sent_at = changed_at + timedelta(hours=rng.choice([-3, 0, 24, 48, 480]))
        change_type = rng.choice(
            ["insert", "insert", "insert", "update", "delete", "Delete"]
        )
        values = _random_line(rng, rng.choice(row_ids))
        changes.append(
            change(change_id, change_type, at=changed_at, sent=sent_at, **values)
        )
    return _with_duplicates(rng, changes)


def _random_fact(rng, sales_id):
    return {
        "sales_id": sales_id,
        "order_id": f"O-{rng.choice([85, rng.randrange(80, 200)])}",
        "date_id": rng.randrange(1, 14),
        "customer_id": rng.choice(["C-1", "c-1", f"C-{rng.randrange(20)}"]),
        "product_id": f"P-{rng.randrange(22)}",
        "region_id": rng.randrange(1, 8),
        "ship_mode": rng.choice(["Same Day", "", " padded ", None]),
        "sales_amount": rng.choice(["0", "0.01", "10", "10", "-7.77"]),
        "quantity": rng.choice([1, 2, 0]),
        "discount": rng.choice(["0.2", None]),
        "profit": rng.choice(["-5", "5", "0.01"]),
    }


def _random_warehouse(rng):
    days = [_random_date(rng) for _ in range(12)]
    addresses = [*PLACES[:4], PLACES[0], PLACES[2]]
    return {
        "dim_date": [
            {
                "date_id": date_id,
                "full_date": day,
                "year": day.year,
                "quarter": (day.month + 2) // 3,
                "month": day.month,
                "month_name": f"{day:%B}",
                "day": day.day,
                "day_of_week": f"{day:%A}",
                "is_weekend": day.weekday() > 4,
            }
            for date_id, day in enumerate(days, start=1)
        ],
        "dim_customer": [
            {
                "customer_id": f"C-{i}",
                "customer_name": NAMES[i % 10],
                "segment": ["Consumer", "Corporate"][i % 2],
            }
            for i in [1, 2, *range(5, 25)]
        ],
        "dim_product": [
            {
                "product_id": f"P-{i}",
                "product_name": rng.choice([*NAMES, "", "Bench"]),
                "category": rng.choice(["Furniture", "Technology", ""]),
                "sub_category": rng.choice(["Tables", "Phones", "Paper"]),
            }
            for i in range(2, 25)
        ],
        "dim_region": [
            dict(
                zip(
                    ["region_id", "region", "state", "city", "postal_code", "country"],
                    values,
                )
            )
            for values in (
                (region_id, *address)
                for region_id, address in enumerate(addresses, start=1)
            )
        ],
        "fact_sales": [_random_fact(rng, 3 * i) for i in range(300)],
    }


def build_edge_case_tables(seed=0):
    """Generate all input tables as lists of dictionaries."""
    rng = random.Random(seed)
    row_ids = _row_ids(rng, 500)
    staged_facts = [
        {
            name: value
            for name, value in _random_fact(rng, 0).items()
            if rng.random() > 0.05
        }
        | {"sales_id": rng.randrange(800, 1000)}
        for _ in range(80)
    ]
    return _random_warehouse(rng) | {
        "order_lines": _with_duplicates(
            rng, [_random_line(rng, row_id) for row_id in row_ids]
        ),
        "branch_lines": _with_duplicates(
            rng, [_random_line(rng, row_id) for row_id in _row_ids(rng, 300)]
        ),
        "raw_lines": _with_duplicates(
            rng, [_random_raw_line(rng, row_id) for row_id in _row_ids(rng, 200)]
        ),
        "raw_files": _raw_files(),
        "line_changes": _random_changes(rng, [*row_ids[:20], *range(5000, 5020)]),
        "staged_facts": _with_duplicates(rng, staged_facts),
    }
