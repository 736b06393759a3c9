import csv
from collections import Counter
from decimal import Decimal

import pytest

from orderloom.model import ORDERS, PRODUCTS, TABLES
from orderloom.sources import csv_records
from orderloom.sources.csv_files import (
    CsvExport,
    read_raw_csv,
    read_typed_csv,
    write_csv,
)
from orderloom.sources.csv_lines import parse_csv_lines
from orderloom.sources.tables import literal_table
from orderloom.streaming.runner import appending, read_raw_stream
from tests.builders import (
    collect_multiset,
    customer,
    line,
    collect_tuples,
    order,
    product,
)

HEADER = ",".join(PRODUCTS.columns)

# Synthetic edge cases for CSV quoting, escaping, encoding and null handling.
CELLS = [
    " padded\t",
    "a,b",
    '"',
    '""',
    'a\\"',
    "a\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "NA",
    "null",
    "\\N",
    "ж",
    "\0",
]


def test_raw_csv_round_trip(spark, raw, folder):
    rows = [(cell, cell, None, None, cell) for cell in [*CELLS, "x" * 200_000]] + [
        (None,) * 5,
        tuple(PRODUCTS.columns),
    ]
    write_csv(raw(products=rows * 2 + [("",) * 5]).products, folder)
    assert collect_multiset(read_raw_csv(spark, folder, PRODUCTS)) == Counter(
        rows * 2 + [(None,) * 5]
    )


def test_writes_standard_csv_within_rows_per_file_limit(raw, tmp_path):
    write_csv(
        raw(products=[product("P1", name=cell) for cell in CELLS]).products,
        str(tmp_path),
        rows_per_file=4,
    )
    names_per_file = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names_per_file.append([row["product_name"] for row in csv.DictReader(file)])
    assert sorted(sum(names_per_file, [])) == sorted(CELLS)
    assert max(map(len, names_per_file)) == 4


def test_overwrite_with_empty_table_leaves_only_header(raw, tmp_path):
    write_csv(raw(products=[product("P1")]).products, str(tmp_path))
    write_csv(raw().products, str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == [f"{HEADER}\n"]


@pytest.fixture(params=["whole", "split", "stream"])
def read_products(request, spark, tmp_path, monkeypatch):
    """Return a function that reads CSV content as raw products via the whole-file, split or streaming reader."""
    if request.param == "split":
        monkeypatch.setattr(csv_records, "SMALL_FILE_BYTES", 0)

    def read(content):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        (input_dir / "delivery.csv").write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        if request.param != "stream":
            return collect_multiset(read_raw_csv(spark, str(input_dir), PRODUCTS))
        return collect_multiset(
            appending(
                read_raw_stream(spark, str(input_dir), PRODUCTS),
                str(tmp_path / "stream"),
            ).catch_up()
        )

    return read


def test_reads_top_level_lf_and_crlf_files_as_one_table(spark, tmp_path):
    (tmp_path / "products.csv").write_bytes(f"\ufeff{HEADER}\r\nP1,,,,1\r\n".encode())
    (tmp_path / "products_late.csv").write_bytes(f"{HEADER}\nP2,,,,2".encode())
    products = CsvExport(spark, str(tmp_path)).read_raw().products
    assert sorted(collect_tuples(products, "product_id", "cost_price")) == [
        ("P1", "1"),
        ("P2", "2"),
    ]


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_accepts_mixed_line_endings_and_preserves_quoted_newlines(
    read_products, header_end
):
    content = f'\ufeff{HEADER}{header_end}P1,"a\r\nb",,,1\r\nP2,"c\n\n""d""\r","e\nf",,2\n\r\n\nP3,,,,"3\r"\r\nP4,,,,4'
    assert sorted(read_products(content).elements()) == [
        ("P1", "a\r\nb", None, None, "1"),
        ("P2", 'c\n\n"d"\r', "e\nf", None, "2"),
        ("P3", None, None, None, "3\r"),
        ("P4", None, None, None, "4"),
    ]


def test_parses_single_line_quoted_fields(read_products):
    header = ",".join(f'"{name}"' for name in PRODUCTS.columns)
    content = f'{header}\r\n"P1","a,""b""",,"",1\r\n\nP2,"é\r",,,"2"\n'
    assert read_products(content) == Counter(
        [("P1", 'a,"b"', None, None, "1"), ("P2", "é\r", None, None, "2")]
    )


# Synthetic malformed records: unclosed quote, extra field, missing field, and text after a closing quote.
@pytest.mark.parametrize(
    "record", ['P9,"open,,,1', "P9,,,,12,50", "P9,,,1", 'P9,"a"b,,,1']
)
def test_malformed_record_raises_with_file_and_line_number(read_products, record):
    valid_records = [f"P{n},,,,1" for n in range(1_000)]
    with pytest.raises(Exception, match=f"delivery.csv:10: malformed: {record}"):
        read_products(
            "\n".join([HEADER, *valid_records[:8], record, *valid_records[8:]])
        )


def test_non_utf8_input_raises(read_products):
    with pytest.raises(Exception, match="delivery.csv(:2: malformed| is not UTF-8)"):
        read_products(f"{HEADER}\nP1,Café,,,1\n".encode("latin-1"))


@pytest.mark.parametrize(
    "header, complaint",
    [
        (HEADER.replace("cost_price", "price"), "unknown name price"),
        (HEADER.replace(",category", ""), "no column category"),
        (f"{HEADER},category", "repeated name category"),
    ],
)
def test_invalid_header_raises_with_column_name(read_products, header, complaint):
    with pytest.raises(Exception, match=f"delivery.csv:1: bad_header: {complaint}"):
        read_products(f"{header}\n")


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "SMALL_FILE_BYTES", 8_000)
    (tmp_path / "small.csv").write_text(f"{HEADER}\nsmall,,,,")
    names = [
        "plain",
        "two\nlines",
        '"\n"',
        "long\r\n" * 3_000,
        "P0,looks,like,a,record\n" * 3,
    ]
    rows = [
        (f"P{n}", names[n % 5] if n < 100 else "plain", None, None, str(n))
        for n in range(3_000)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([PRODUCTS.columns, *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 40
    assert collect_multiset(read_raw_csv(session, str(tmp_path), PRODUCTS)) == Counter(
        [*rows, ("small", *[None] * 4)]
    )


def test_read_typed_csv_maps_columns_by_per_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cost_price,product_id\n1.005,P1\n")
    (tmp_path / "b.csv").write_text('"product_id",category,cost_price\nP2,Books,\n')
    expected = [
        ("P1", None, None, None, Decimal("1.01")),
        ("P2", None, "Books", None, None),
    ]
    assert (
        sorted(collect_tuples(read_typed_csv(spark, str(tmp_path), PRODUCTS)))
        == expected
    )


@pytest.mark.parametrize("keep_empty_text, name", [(True, ""), (False, None)])
def test_empty_string_is_read_as_null_unless_keep_empty_text(
    spark, shop, folder, keep_empty_text, name
):
    write_csv(shop(products=[product("P1", category=None, name="")]).products, folder)
    products = read_typed_csv(spark, folder, PRODUCTS, keep_empty_text=keep_empty_text)
    assert collect_tuples(products, "product_name", "category") == [(name, None)]


def test_empty_file_returns_empty_dataframe_with_schema(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    orders = read_typed_csv(spark, str(tmp_path), ORDERS)
    assert (orders.schema, orders.count()) == (ORDERS.schema, 0)


def test_typed_csv_round_trip(spark, shop, folder):
    tables = shop(
        customers=[customer("C1", "0001-01-01"), customer("C2", None)],
        products=[product("P1", cost="9999999999.99")],
        orders=[
            order("O1", time="2025-03-09 00:30:00"),
            order("O2", time="2025-03-09 10:00:00.000250"),
        ],
        order_items=[line("O1", quantity=-(2**31), price="-0.01", discount=None)],
    )
    export = CsvExport(spark, folder)
    export.write(tables)
    assert [collect_multiset(export.read_typed()[table]) for table in TABLES] == [
        collect_multiset(tables[table]) for table in TABLES
    ]


def test_parse_csv_lines_uses_per_file_header(spark):
    valid_lines = {
        (1, 2, '2.5,"P""1",x\r'): ('P"1', None, None, None, Decimal("2.5")),
        (2, 2, 'P2,old," new, padded "'): ("P2", " new, padded ", None, None, None),
        (2, 3, ',"",'): (None,) * 5,
        (2, 4, f'P3,,"{"x," * 50_000}"'): ("P3", "x," * 50_000, None, None, None),
    }
    # Synthetic malformed lines: missing and extra fields, three kinds of invalid quoting, and two headerless files.
    malformed_lines = [
        (2, 5, "P4,a"),
        (2, 6, "P4,a,b,c"),
        (2, 7, 'P4,a,"b'),
        (2, 8, 'P4,a,b"'),
        (2, 9, 'P4,"a"b,c'),
    ]
    malformed_lines += [(3, 2, "P5"), (4, 2, "P6")]
    headers = [
        (1, 1, "\ufeffcost_price,product_id,x\r"),
        (2, 1, 'product_id,product_name,"product_name"'),
        (3, 1, '"'),
    ]
    rows = [*headers, *valid_lines, *malformed_lines, (1, 3, "\r"), (2, 10, "")]
    lines_df = literal_table(
        spark, rows, "file_id bigint, line_no int, line_text string"
    )
    assert collect_multiset(parse_csv_lines(lines_df, PRODUCTS)) == Counter(
        [
            (file_id, line_no, *values, False)
            for (file_id, line_no, _), values in valid_lines.items()
        ]
        + [
            (file_id, line_no, *[None] * 5, True)
            for file_id, line_no, _ in malformed_lines
        ]
    )
