from types import SimpleNamespace

import pytest

from orderloom.model import ORDERS
from orderloom.sources import folders, layers
from orderloom.sources.layers import VersionedTable
from orderloom.sources.scratch import (
    materialize_lookup_table,
    materialize,
    scratch_folder,
    replace_materialized,
)
from orderloom.sources.tables import overwrite_partitioned_table
from orderloom.sources.versions import VersionedFolder
from orderloom.sources.warehouse import Warehouse
from tests.builders import customer, collect_tuples, order


def test_version_is_visible_only_after_commit(spark, shop, folder):
    table = VersionedTable(spark, folder, ORDERS.schema)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(shop(orders=[order("old")]).orders)
    old_snapshot_df = table.read()

    with pytest.raises(KeyboardInterrupt), table.new_version() as version:
        shop(orders=[order("half-written")]).orders.write.parquet(version.path)
        raise KeyboardInterrupt
    assert collect_tuples(table.read(), "order_id") == [("old",)]

    table.replace(shop(orders=[order("new")]).orders)
    assert collect_tuples(table.read(), "order_id") == [("new",)]
    assert collect_tuples(old_snapshot_df, "order_id") == [("old",)]
    assert [version.number for version in table.history()] == [1, 2]


def test_concurrent_write_conflict_aborts_commit(spark, shop, folder):
    table = VersionedTable(spark, folder, ORDERS.schema)
    with pytest.raises(RuntimeError, match="Another job"), table.new_version():
        table.replace(shop(orders=[order("faster")]).orders)
    assert collect_tuples(table.read(), "order_id") == [("faster",)]


def test_latest_version_lookup_avoids_full_listing(spark, folder, monkeypatch):
    versions = VersionedFolder(spark, folder)
    listed_names = []
    for number in range(0, 1_000, 25):
        with versions.new_version(number):
            pass
    original_names_in = folders.names_in
    monkeypatch.setattr(
        folders,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )
    assert (
        versions.latest().number == 975
        and sum("-" in name for name in listed_names) == 4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_upserts_add_delta_layers_until_compaction(
    scattered, shop, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    monkeypatch.setattr(layers, "BROADCAST_BYTES", broadcast_bytes)
    table, expected = VersionedTable(scattered, folder, ORDERS.schema), {
        f"O{n}": "PLACED" for n in range(40)
    }
    table.replace(
        shop(
            orders=[order(key, status=status) for key, status in expected.items()]
        ).orders
    )
    versions_read = []
    for status in ("SHIPPED", "DELIVERED", "RETURNED", "CANCELLED"):
        table.upsert(
            shop(
                orders=[order("O1", status=status), order("new", status=status)]
            ).orders
        )
        expected |= {"O1": status, "new": status}
        assert sorted(collect_tuples(table.read(), "order_id", "status")) == sorted(
            expected.items()
        )
        versions_read.append(
            len({file.split("/versions/")[1][:8] for file in table.read().inputFiles()})
        )
    assert versions_read == [2, 3, 1, 2]


def test_replace_materialized_deletes_previous_files(spark):
    original_df = materialize(spark.range(3))
    files = original_df.inputFiles()
    assert replace_materialized(original_df, original_df.filter("id > 0")).count() == 2
    assert not any(folders.exists(spark, file) for file in files)


def test_overwrite_replaces_all_partitions_and_preserves_nulls(shop, tmp_path):
    overwrite_partitioned_table(
        shop(orders=[order("O1", region="WEST")]).orders, str(tmp_path), "region_code"
    )
    orders = shop(orders=[order("O2", region="007"), order("O3", region=None)]).orders
    stored_df = overwrite_partitioned_table(orders, str(tmp_path), "region_code")
    assert sorted(collect_tuples(stored_df, "order_id", "region_code")) == [
        ("O2", "007"),
        ("O3", None),
    ]
    assert len(list(tmp_path.glob("region_code=*"))) == 2


def test_parameter_binding_prevents_sql_injection(spark, shop, folder):
    # Synthetic SQL injection payload.
    name = "x' OR '1'='1"
    warehouse = Warehouse(spark, folder)
    warehouse.replace(shop(customers=[customer("C1"), customer("C2", name=name)]))
    result_df = warehouse.open().sql(
        "SELECT customer_id FROM customers WHERE customer_name = :name", {"name": name}
    )
    assert collect_tuples(result_df) == [("C2",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize("limit, is_broadcast", [(1_000_000, True), (1_000, False)])
def test_lookup_table_is_broadcast_only_below_threshold(
    scattered, capsys, limit, is_broadcast
):
    scattered.range(1_000).join(
        materialize_lookup_table(scattered.range(100), broadcast_bytes=limit), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
