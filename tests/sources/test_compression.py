from pathlib import Path

import pyarrow.parquet as pq

from orderloom.model import ORDERS
from orderloom.sources.layers import VersionedTable
from tests.builders import order


def test_snapshot_and_change_files_use_zstd_compression(spark, shop, folder):
    table = VersionedTable(spark, folder, ORDERS.schema)
    table.replace(shop(orders=[order("O1")]).orders)
    table.upsert(shop(orders=[order("O2")]).orders)
    footers = [pq.read_metadata(path) for path in Path(folder).rglob("*.parquet")]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD", "ZSTD"]
