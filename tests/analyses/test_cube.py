from orderloom.analyses.sales import revenue_cube
from tests.builders import line, collect_tuples, order, product, typed_shop
from tests.plans.support import track_rows_shuffled


def test_subtotals_do_not_inflate_shuffle_row_count(scattered):
    tables = typed_shop(
        scattered,
        products=[product("P1"), product("P2", None)],
        orders=[
            order(f"O{n}", f"C{n % 150}", f"2025-0{1 + n % 4}-01") for n in range(200)
        ],
        order_items=[line(f"O{n}", key) for n in range(200) for key in ("P1", "P2")],
    )
    with track_rows_shuffled(scattered) as shuffle_row_counts:
        cube = collect_tuples(revenue_cube(tables))
    assert {
        (7, None, None, None, 40_000, 200, 150),
        (6, None, None, None, 20_000, 200, 150),
    } < set(cube)
    assert max(shuffle_row_counts) <= 400
