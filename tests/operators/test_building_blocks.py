import random
import statistics
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators.components import label_components
from orderloom.operators.concurrency import map_concurrently
from orderloom.operators.medians import exact_medians
from orderloom.operators.rows import repeat_rows
from orderloom.operators.sampling import exact_sample_condition
from orderloom.sources.tables import literal_table
from tests.builders import collect_tuples


def test_labels_connected_components_of_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    isolated_nodes = nodes[390:]
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star * 2)]
    labels = label_components(
        literal_table(spark, [(node,) for node in nodes], "node int"),
        literal_table(spark, edges, "a int, b int"),
    )
    groups = [chain, star, *([node] for node in isolated_nodes)]
    assert sorted(collect_tuples(labels)) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_medians_are_exact_when_middle_values_span_bands(scattered):
    rng = random.Random(0)
    prices = [Decimal(cents) / 100 for cents in [*range(-900, 900, 37), *[500] * 20]]
    amounts = {key: rng.choices(prices, k=key) for key in range(40)}
    rows = [
        (key, amount) for key, values in amounts.items() for amount in [*values, None]
    ]
    df = literal_table(scattered, rows, "key int, amount decimal(12, 2)")
    expected = {
        key: statistics.median(values) for key, values in amounts.items() if values
    }
    assert (
        dict(collect_tuples(exact_medians(df, "key", "amount", band_width=2)))
        == expected
    )


def test_repeated_rows_are_numbered_and_spread_across_partitions(spark):
    df = literal_table(
        spark, [("hot", 101), ("once", 1), ("never", 0)], "name string, times bigint"
    )
    rows = collect_tuples(
        repeat_rows(df, "times", piece_size=10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in rows) == [
        *(("hot", n) for n in range(1, 102)),
        ("once", 1),
    ]
    assert len({partition_id for name, _, partition_id in rows if name == "hot"}) > 3


@pytest.mark.parametrize("rate, expected", [(0, 0), (0.29, 5_800), (1, 20_000)])
def test_exact_sample_selects_rows_with_smallest_hashes(spark, rate, expected):
    df = spark.range(20_000)
    row_hash = F.xxhash64("id")
    is_sampled = exact_sample_condition(df, row_hash, "id", rate, sortable_rows=2)
    assert collect_tuples(df.orderBy(row_hash).select(is_sampled)) == [
        (True,)
    ] * expected + [(False,)] * (20_000 - expected)


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: 12 // n, [1, 2, 3]) == [12, 6, 4]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 12 // n, [1, 0])
