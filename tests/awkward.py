"""Generate a small snapshot with every edge case the tables allow. Names, emails and malformed values are synthetic.

The warehouse tables guarantee only valid primary keys. They contain orphaned foreign keys, empty IDs, nulls, ties,
extreme amounts, skewed customer and product keys (a third of the rows each), and orders too large for pair enumeration.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.model import TABLES, UNKNOWN_CUSTOMER
from tests.builders import text_rows, typed_rows

CUSTOMER_IDS = ["", UNKNOWN_CUSTOMER, "c1", "Ç2", *(f"C{n}" for n in range(60))]
PRODUCT_IDS = ["", "p1", *(f"P{n}" for n in range(70))]
NAMES = [
    None,
    "",
    " ",
    "Ann Lee",
    " ann lee ",
    "Борис",
    "борис",
    'Say "hi", \\ now',
    "two\nlines",
    "NA",
    "x-4k",
]
EMAILS = [
    None,
    "",
    "a@b",
    "a@b.c",
    " A@B.C",
    "a@@b.c",
    "x@y..z\n",
    *(f"user{n}@example.com" for n in range(50)),
]
STATUSES = [
    None,
    "",
    "cancelled",
    "CANCELLED",
    "RETURNED",
    "DELIVERED",
    "DELIVERED",
    "PLACED",
]
REGIONS = [None, "", "NORTH", "north", "SOUTH"]
NUMERALS = [
    None,
    "",
    " 2 ",
    "2.0",
    "-2.7",
    "-0.5",
    "0",
    "1e2",
    "1,5",
    "NaN",
    "10%",
    "1200",
    "0.005",
    "99999999999",
]
DATES = [
    None,
    "",
    "junk",
    "31-02-2025",
    "2025-11-01 24:00:00",
    " 2025-11-02",
    "05-11-2025",
    "2026-01-01 00:00:01",
]

CSV_FILES = [
    [
        "\ufeffcost_price,product_id,extra\r",
        "1.005,P1,x\r",
        "\r",
        "1,P2\r",
        '"2","P""3",""\r',
    ],
    [
        "product_id,product_name,product_name",
        'P4,first,"last, really"',
        'P5,a"b,c',
        'P6,"open,c',
        ",,",
    ],
    ['"product_id,category', "P7,Books"],
    ["product_id"],
    ["product_name,product_id,cost_price", '"three', "", 'lines",P8,1.5', "", "x,P9,"],
    ["product_id,cost_price\r", "P10,1\r", "P8,cheap\r"],
    ["product_id,product_id", "P9,P11", "P9,P12"],
    ["category,product_id", "Books,P13", "Books,P12"],
    ["product_id,category", "P14,", '"",Books'],
    ["", "P15"],
]


def _generate_warehouse_rows(rng):
    def random_timestamp():
        peak = rng.choice(["2024-02-29 23:50", "2025-03-09 00:10", "2025-03-31 23:30"])
        if rng.random() < 0.4:
            return datetime.fromisoformat(peak) + timedelta(
                seconds=rng.choice([0, 0.5, 600, 600.5, 1800, 3601])
            )
        return rng.choice(
            [
                None,
                *[datetime(2023, 11, 1) + timedelta(hours=rng.randrange(14_000))] * 15,
            ]
        )

    def sample_skewed_key(hot_key, keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(keys)

    def random_measures():
        quantity = rng.choice([None, 0, -1, -4, 1, 1, 1, 2, 3])
        price = rng.choice([None, 0, "0.01", "-5", "33.33", 100, 100, 2500, 5000])
        return quantity, price, rng.choice([None, 0, 0, "12.5", 50, 100])

    registration_dates = [None, "2024-01-31", "2024-02-01", "2025-01-15", "2026-01-01"]
    customers = [
        (
            key,
            rng.choice(NAMES),
            rng.choice(EMAILS),
            rng.choice(registration_dates),
            rng.choice([None, "VIP", "vip"]),
        )
        for key in CUSTOMER_IDS[:-4]
    ]
    categories = [None, "", "Books", "Books", "books", "Home"]
    products = [
        (
            key,
            rng.choice(NAMES),
            rng.choice(categories),
            rng.choice([None, "A", "B"]),
            rng.choice([None, 0, 40]),
        )
        for key in PRODUCT_IDS[:-4]
    ]
    orders = [
        (
            f"O{n}",
            sample_skewed_key("C1", CUSTOMER_IDS),
            random_timestamp(),
            rng.choice(STATUSES),
            rng.choice(REGIONS),
        )
        for n in range(600)
    ]
    lines = [
        (
            f"O{rng.randrange(620)}",
            sample_skewed_key("P1", PRODUCT_IDS),
            *random_measures(),
        )
        for _ in range(1_300)
    ]
    lines += [
        (f"O{n}", key, *random_measures())
        for n in range(100, 112)
        for key in ("P2", "P3", "P4", "P5")
    ]
    for n in range(4):
        sampled_product_ids = rng.sample(PRODUCT_IDS, 20 + 10 * n)
        lines += [
            (f"O{n}", rng.choice(sampled_product_ids), *random_measures())
            for _ in range(520)
        ]
    lines += [
        ("O7", "P9", -(2**31), "0.01", 0),
        ("O8", "P8", 1, "999999999.99", "0.01"),
    ]
    return (
        customers,
        products,
        orders,
        [(f"I{n}", *values) for n, values in enumerate(lines)],
    )


def _generate_export_rows(rng, table, warehouse_rows):
    """Return sampled warehouse rows and a copy of each under a new key, with corrupted values and duplicates."""
    dirty_values = {
        "order_date": DATES,
        "registration_date": DATES,
        "customer_id": [None, "", "\t", " C1 ", "C2", "C1n"],
    }
    dirty_values |= dict.fromkeys(
        ["quantity", "unit_price", "discount_percent", "cost_price"], NUMERALS
    )
    dirty_values |= {
        "order_id": [None, "", "O1", "O5n", " O6"],
        "product_id": [None, "P3", "P1n"],
        "item_id": [None, ""],
    }

    def corrupt_row(row):
        fields = zip(table.columns, row)
        return tuple(
            rng.choice(dirty_values.get(name, NAMES)) if rng.random() < 0.08 else value
            for name, value in fields
        )

    def derive_new_row(row):
        record = dict(zip(table.columns, row)) | {table.key: f"{row[0]}n"}
        if "order_date" in record:
            record["order_date"] = str(
                datetime(2025, 10, 1) + timedelta(hours=rng.randrange(1_500))
            )
        if "item_id" in record and rng.random() < 0.8:
            record["order_id"] += "n"
        return tuple(record.values())

    sample = text_rows(
        rng.sample(warehouse_rows, min(len(warehouse_rows) * 3 // 4, 700))
    )
    rows = [
        corrupt_row(row) for row in sample + [derive_new_row(row) for row in sample]
    ]
    return rows + rng.sample(rows, 10) + [rows[-1]] * (len(rows) // 2)


def write_edge_case_snapshot(output_dir, seed=1):
    def write_parquet(name, rows, schema):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )

    rng = random.Random(seed)
    second_rng = random.Random(seed + 1)
    for table, rows in zip(TABLES, _generate_warehouse_rows(rng)):
        write_parquet(
            f"wh_{table.name}", typed_rows(table, rows), to_arrow_schema(table.schema)
        )
        write_parquet(
            f"raw_{table.name}",
            _generate_export_rows(rng, table, rows),
            to_arrow_schema(table.text_schema),
        )
        write_parquet(
            f"raw2_{table.name}",
            _generate_export_rows(second_rng, table, rows),
            to_arrow_schema(table.text_schema),
        )

    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(days=30 * n) for n in range(20)),
    ]
    arrivals = [
        (second_rng.choice([None, "O1", f"O{n // 3}"]), second_rng.choice(timestamps))
        for n in range(1_900)
    ]
    write_parquet(
        "order_arrivals",
        arrivals,
        pa.schema({"order_id": pa.string(), "arrived_at": pa.timestamp("us")}),
    )

    lines = [
        (file_id, line_no, text)
        for file_id, texts in enumerate(CSV_FILES)
        for line_no, text in enumerate(texts, 1)
    ]
    schema = pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int32(), "line_text": pa.string()}
    )
    write_parquet("product_csv_lines", [*lines, (99, 2, "no,header")], schema)
