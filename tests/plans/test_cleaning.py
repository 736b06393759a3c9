import pytest

from orderloom.model import ORDER_ITEMS, TABLES
from orderloom.plans.cleaning import clean_export
from orderloom.sources.csv_files import CsvExport


def write_export(spark, folder, key):
    """Write a CSV export with one row per table, containing the given key and otherwise empty fields."""
    folder.mkdir()
    for table in TABLES:
        (folder / f"{table.name}.csv").write_text(
            f"{','.join(table.columns)}\n{key}{',' * (len(table.columns) - 1)}\n"
        )
    return CsvExport(spark, str(folder))


def read_file_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_malformed_export_leaves_previous_outputs_unchanged(spark, tmp_path):
    output_dir = tmp_path / "output"
    clean_export(write_export(spark, tmp_path / "sound", "A1"), str(output_dir))
    before = read_file_contents(output_dir)

    malformed_export = write_export(spark, tmp_path / "faulty", "B2")
    with (tmp_path / "faulty" / f"{ORDER_ITEMS.name}.csv").open("a") as file:
        # Inject a synthetic malformed record with an unterminated quote.
        file.write('B3,"open\n')
    with pytest.raises(Exception, match="order_items.csv:3: malformed"):
        clean_export(malformed_export, str(output_dir))
    assert before and read_file_contents(output_dir) == before
