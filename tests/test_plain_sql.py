"""Compare each query that has a SQL equivalent with that SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_snapshot
from tests.snapshots import QUERIES_WITH_SQL, SNAPSHOT_TABLES, assert_matches_plain_sql


@pytest.fixture(scope="module")
def snapshots(spark, scattered, data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_snapshot(edge_case_dir)
    for table in SNAPSHOT_TABLES:
        pq.write_table(
            pq.read_schema(edge_case_dir / f"{table}.parquet").empty_table(),
            empty_dir / f"{table}.parquet",
        )
    return {
        "typical": (spark, f"{data_root}/sf0.001"),
        "awkward": (scattered, edge_case_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, snapshots):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(snapshot, name):
        session, snapshot_dir = snapshots[snapshot]
        assert_matches_plain_sql(session, name, str(snapshot_dir))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("snapshot", ["typical", "awkward", "empty"])
def test_query_matches_plain_sql(request, comparisons, snapshot, name):
    comparisons[request.node.name].result()
