from pyspark.sql.types import StructType

from orderloom.sources.tables import literal_table
from orderloom.streaming.combiners import combine_within_partitions
from orderloom.streaming.keyed_table import DELETED, KeyedTable
from tests.builders import collect_tuples


def test_upserts_and_deletes_persist_across_compaction_and_replay(spark, folder):
    table = KeyedTable(
        spark,
        folder,
        StructType.fromDDL("key string, value int"),
        ["key"],
        batches_per_copy=2,
    )

    def apply_batch(batch_id, *rows):
        table.apply(
            literal_table(spark, rows, f"key string, value int, {DELETED} boolean"),
            batch_id,
            lambda df: df,
        )
        return dict(collect_tuples(table.read()))

    assert apply_batch(0, ("a", 1, False), (None, 1, False)) == {"a": 1, None: 1}
    assert apply_batch(1, ("a", 0, True), ("b", 1, False)) == {"b": 1, None: 1}
    assert apply_batch(2, (None, 2, False)) == {"b": 1, None: 2}
    assert apply_batch(2, (None, 9, False)) == {"b": 1, None: 2}
    assert apply_batch(3, ("a", 3, False)) == {"a": 3, "b": 1, None: 2}
    superseded_versions = [version.name for version in table.history()[:2]]
    assert not any(
        name in file
        for name in superseded_versions
        for file in table.read().inputFiles()
    )


def test_hot_key_is_preaggregated_to_one_row_per_partition(spark):
    df = spark.range(0, 1_000, numPartitions=2).selectExpr(
        "CAST(NULL AS string) AS key", "1L AS weight"
    )
    assert (
        collect_tuples(combine_within_partitions(df, ["key"], ["weight"]))
        == [(None, 500)] * 2
    )
