from datetime import datetime, timedelta

from orderloom.analyses import audits, health
from orderloom.model import UNKNOWN_CUSTOMER
from orderloom.plans.merging import commit_merge
from orderloom.sources.tables import literal_table
from orderloom.sources.warehouse import Warehouse
from tests.builders import customer, line, collect_tuples, order, product


def test_return_matches_latest_purchase_at_or_before_return_time(shop):
    times = {
        "O1": "2025-01-01 23:00",
        "O2": "2025-01-03 01:00",
        "O3": "2025-01-09",
        "O4": None,
    }
    lines = [
        ("a", "O1", 1),
        ("b", "O1", 1),
        ("c", "O2", -2),
        ("d", "O3", -1),
        ("e", "O3", 1),
        ("f", "O4", -1),
    ]
    lines += [("g", "O5", 1), ("h", "O5", -1)]
    tables = shop(
        orders=[order(order_id, time=time) for order_id, time in times.items()]
        + [order("O5", UNKNOWN_CUSTOMER)],
        order_items=[
            line(order_id, quantity=quantity, item_id=item_id)
            for item_id, order_id, quantity in lines
        ],
    )
    matches = collect_tuples(
        audits.returns_matched_to_purchases(tables),
        "item_id",
        "purchase_item_id",
        "days_since_purchase",
    )
    assert sorted(matches) == [
        ("c", "b", 2),
        ("d", "e", 0),
        ("f", None, None),
        ("h", None, None),
    ]


def test_price_outliers_differ_from_median_by_more_than_factor_of_five(shop):
    prices = ["1.99", "2", "9", "11", "50", "50.01", None]
    outliers = audits.price_outlier_lines(
        shop(order_items=[line("O1", price=p, item_id=str(p)) for p in prices])
    )
    assert sorted(collect_tuples(outliers, "item_id", "median_price")) == [
        ("1.99", 10),
        ("50.01", 10),
    ]


def test_double_submissions_require_same_product_set_within_ten_minutes(shop):
    baskets = {0: "AB", 100: "A", 600: "BAA", 1200.5: "AB", 1201.25: "AB"}
    start = datetime(2025, 3, 9, 0, 49, 59)
    tables = shop(
        orders=[
            order(f"at {seconds}", time=start + timedelta(seconds=seconds))
            for seconds in baskets
        ],
        order_items=[
            line(f"at {seconds}", product_id)
            for seconds in baskets
            for product_id in baskets[seconds]
        ],
    )
    duplicates = sorted(collect_tuples(audits.double_submitted_orders(tables)))
    assert duplicates == [
        ("at 1201.25", "C1", "at 1200.5", 0),
        ("at 600", "C1", "at 0", 600),
    ]


def test_rule_violations_report_row_count_and_percentage(shop):
    tables = shop(
        customers=[customer("C1", "2025-03-10")],
        products=[product("P1", cost=90)],
        orders=[
            order("O1"),
            order("O2", time="2025-03-09 23:59", status="placed"),
            order("O3", status=None),
        ],
        order_items=[line("O1", discount=10), line("O2", discount="10.01")],
    )
    assert {
        rule: tuple(stats)
        for _, rule, *stats in collect_tuples(health.rule_violations(tables))
        if stats[0]
    } == {
        "before_registration": (1, 33.33),
        "unknown_status": (2, 66.67),
        "no_lines": (1, 33.33),
        "sold_below_cost": (1, 50),
    }


def test_merging_future_dated_order_changes_only_its_own_arrival_delay(
    spark, shop, folder
):
    warehouse = Warehouse(spark, folder)
    noon = datetime(2025, 3, 10, 12)
    orders = [order(f"O{n}") for n in range(5)] + [order("undated", time=None)]
    warehouse.replace(shop(customers=[customer("C1")], orders=orders))
    delays = [
        ("O0", 0),
        ("O1", 0),
        ("O1", 400),
        ("O2", 0),
        ("O3", -20),
        ("O3", 3),
        ("undated", 0),
        (None, 0),
    ]
    arrival_log = [(order_id, noon + timedelta(days)) for order_id, days in delays] + [
        ("O4", None)
    ]
    arrivals = literal_table(
        spark, arrival_log, "order_id string, arrived_at timestamp_ntz"
    )

    def collect_delays():
        return collect_tuples(
            health.order_arrival_delays(warehouse.open().orders, arrivals)
        )

    late = ("arrived", 3, 1, 100)
    not_logged = ("not_logged", None, 1, None)
    assert collect_delays() == [("arrived", 0, 3, 75), late, not_logged]
    commit_merge(warehouse, shop(orders=[order("O0", time="2052-03-10")]))
    assert collect_delays() == [
        ("arrived", 0, 2, 66.67),
        late,
        ("dated_ahead", None, 1, None),
        not_logged,
    ]
