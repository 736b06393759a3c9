import shutil

import pytest

from orderloom.analyses.catalogue import STANDARD_ANALYSES
from orderloom.cli import main
from orderloom.model import TABLES


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Generate a dirty export, run the pipeline end to end, and return the root directory."""
    root_dir = tmp_path_factory.mktemp("cli")
    run("generate", root_dir / "export", "--dirty", "--as-of", "2026-01-01")
    run(
        "run",
        root_dir / "export",
        root_dir / "warehouse",
        root_dir / "out",
        "weekly",
        "2025-03-03",
        "2025-03-09",
    )
    return root_dir


def test_run_publishes_all_standard_analyses(root):
    assert {path.name for path in (root / "out/analyses").iterdir()} == set(
        STANDARD_ANALYSES
    )


def test_report_prints_metrics_and_top_products(root, capsys):
    run("report", root / "warehouse", "monthly", "2020-01-01", "2026-01-01")
    stdout = capsys.readouterr().out
    assert "|800 " in stdout and "|product_name" in stdout


def test_sql_binds_parameters_and_writes_result(spark, root):
    statement = "SELECT * FROM orders WHERE customer_id = :id"
    run(
        "sql",
        root / "warehouse",
        statement,
        "--bind",
        "id",
        "UNKNOWN_CUSTOMER",
        "--output",
        root,
    )
    assert spark.read.parquet(str(root / "result")).count() == 40


def test_rejected_load_exits_with_constraint_violations(root, tmp_path):
    for table in TABLES:
        (tmp_path / f"{table.name}.csv").write_text(f"{table.key}\n")
    (tmp_path / "orders.csv").write_text("order_id,customer_id\nO1,stranger\n")
    with pytest.raises(SystemExit, match="'orders.customer_id': 1"):
        run("load", tmp_path, root / "warehouse")


def test_loading_dirty_export_exits_with_first_parse_error(root):
    with pytest.raises(SystemExit, match=r"\.csv:\d+: unreadable_cell in order_date"):
        run("load", root / "export", root / "warehouse")


def test_check_counts_and_writes_all_failing_rows(spark, root, folder, capsys):
    run("check", root / "export", "--as-of", "2000-01-01", "--output", folder)
    assert "future_orders: 800 rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{folder}/future_orders").count() == 800


@pytest.mark.parametrize(
    "command, shown",
    [
        ("check {root}/export", "missing_customer_id"),
        ("load-files {root}/export/products {output} products", "|loaded"),
        ("drift {root}/export {root}/warehouse", "drift_percent"),
        ("track-products {root}/export {root}/warehouse {output}", "|500 "),
        ("publish {root}/warehouse {output} --only order_line_fact", "order_line_fact"),
        ("refresh-views {root}/warehouse {output}", "pair_counts"),
        ("catalog {root}/warehouse default --buckets 2", "|order_items"),
        ("estimate {root}/warehouse {output}", "approx_customers"),
        (
            "learn demand {root}/warehouse {output} --cutoff 2025-12-01",
            "forecast_units",
        ),
        ("stream item-anomalies {root}/export {output}", "negative_quantities"),
    ],
)
def test_commands_print_expected_output(root, folder, capsys, command, shown):
    run(*[arg.format(root=root, output=folder) for arg in command.split()])
    assert shown in capsys.readouterr().out


def test_warehouse_restate_retry_compact_and_erase(root, tmp_path, capsys):
    warehouse_dir = shutil.copytree(root / "warehouse", tmp_path / "warehouse")
    run("restate", warehouse_dir, root / "export")
    assert "|revenue_after" in capsys.readouterr().out
    run("retry", root / "export", warehouse_dir)
    run("compact", warehouse_dir)
    with pytest.raises(
        SystemExit, match="(?s)complete only once you remove.*00000004-.{8}/customers"
    ):
        run("erase", warehouse_dir, "2025-06-01")


def test_invalid_period_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("report", "anywhere", "monthly", "2025-03-02", "2025-03-01")
    assert "before its start" in capsys.readouterr().err
