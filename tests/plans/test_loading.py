import pytest

from orderloom.model import ORDER_ITEMS, ORDERS, TABLES
from orderloom.plans.deliveries import load_deliveries
from orderloom.plans.loading import (
    load_warehouse,
    load_with_quarantine,
    refresh_warehouse,
)
from orderloom.sources.csv_files import CsvExport
from tests.builders import (
    collect_multiset,
    customer,
    line,
    collect_tuples,
    order,
    product,
)
from tests.plans.support import VALID_ROWS, collect_tables, with_failing_order_lines


def test_full_load_overwrites_every_table_even_with_empty_source(
    spark, shop, warehouse, folder
):
    source = shop(customers=[customer("C9")], orders=[order("O9", "C9", None)])
    CsvExport(spark, f"{folder}/cleaned").write(source)
    refresh = load_warehouse(spark, f"{folder}/cleaned", warehouse.root)

    assert refresh.loaded
    assert collect_tuples(refresh.summary, "rows_before", "rows_after") == [
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    assert collect_tables(warehouse.open()) == collect_tables(source)
    assert [warehouse.open()[table].schema for table in TABLES] == [
        table.schema for table in TABLES
    ]


def test_orphan_row_aborts_load_and_failed_constraint_is_reported(shop, warehouse):
    before = warehouse.current()
    refresh = refresh_warehouse(
        warehouse,
        shop(**VALID_ROWS | {"order_items": [line("O1"), line("no such order")]}),
    )
    assert (refresh.loaded, refresh.failed_constraints) == (
        False,
        {"order_items.order_id": 1},
    )
    assert warehouse.history() == [before]


@pytest.mark.parametrize(
    "name, content, complaint",
    [
        (
            "order_items",
            "item_id,order_id,product_id,price\nI9,O1,P1,5\n",
            "1: bad_header: unknown name price",
        ),
        (
            "orders",
            "order_id,customer_id,order_date\nO9,C1,2025-01-01T10:00:00\n",
            "2: unreadable_cell in order_date",
        ),
        ("products", 'product_id,product_name\nP8,"open\nP9,Lamp\n', "2: malformed"),
    ],
)
def test_invalid_file_raises_error_with_file_name(
    spark, shop, warehouse, tmp_path, name, content, complaint
):
    before = warehouse.written()
    CsvExport(spark, str(tmp_path / "cleaned")).write(shop(**VALID_ROWS))
    (tmp_path / "cleaned" / name / "foreign.csv").write_text(content)
    with pytest.raises(Exception, match=f"foreign.csv:{complaint}"):
        load_warehouse(spark, str(tmp_path / "cleaned"), warehouse.root)
    assert warehouse.written() == before


def test_deliveries_are_fully_loaded_or_rejected_and_rerun_is_idempotent(
    spark, tmp_path
):
    # The invalid data in these files is synthetic.
    files = {
        "good": 'status,order_id\n"two\nlines",O1\n',
        "empty": "order_id\n",
        "header": "order_id,state\nO1,x\n",
        "fields": 'order_id,order_date,status\nO1,soon,"a\nb"\nO2\n',
        "cell": "order_date,order_id\n2025-02-30,O1\n",
        "key": "order_id\nO3\nO4\n",
        "same_key": "order_id\nO4\n",
    }
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_text(content)
    for _ in range(2):
        assert load_deliveries(
            spark, str(input_dir), str(output_dir), ORDERS
        ).count() == len(files)

    assert collect_tuples(
        spark.read.parquet(str(output_dir / "orders")), "order_id", "status"
    ) == [("O1", "two\nlines")]
    rejections = collect_tuples(spark.read.parquet(str(output_dir / "rejected_orders")))
    assert {file.rpartition("/")[2]: details for file, *details in rejections} == {
        "header": ["bad_header", 1, "unknown name state"],
        "fields": ["malformed", 4, "O2"],
        "cell": ["unreadable_cell", 2, "2025-02-30,O1"],
        "key": ["bad_key", 3, "O4"],
        "same_key": ["bad_key", 2, "O4"],
    }


def test_failure_after_writing_parent_tables_leaves_warehouse_unchanged(
    shop, warehouse
):
    source = shop(customers=[customer("C9")], order_items=[line("O9")])
    with pytest.raises(Exception, match="the job was stopped"):
        warehouse.replace(with_failing_order_lines(source))
    assert collect_tables(warehouse.open()) == collect_tables(shop(**VALID_ROWS))


def test_rejection_cascades_from_conflicting_customer_to_order_lines(shop, warehouse):
    source = shop(
        customers=[
            customer("C1"),
            customer("C1"),
            customer("C2", kind="VIP"),
            customer("C2"),
        ],
        products=[product("P1"), product(None)],
        orders=[order("O1"), order("O2", "C2")],
        order_items=[line("O1", item_id="kept"), line("O2", item_id="lost")],
    )
    counts = collect_tuples(load_with_quarantine(warehouse, source))

    assert len(counts) == 20
    assert {row for row in counts if row[2] and row[1] != "loaded"} == {
        ("customers", "copy", 1),
        ("customers", "conflict", 2),
        ("products", "null_key", 1),
        ("orders", "missing_parent", 1),
        ("order_items", "missing_parent", 1),
    }
    assert collect_tuples(warehouse.open().order_items, "item_id") == [("kept",)]
    assert collect_tuples(warehouse.quarantine(ORDER_ITEMS), "item_id", "outcome") == [
        ("lost", "missing_parent")
    ]
    assert collect_multiset(
        warehouse.quarantine(ORDERS).drop("outcome")
    ) + collect_multiset(warehouse.open().orders) == collect_multiset(source.orders)
