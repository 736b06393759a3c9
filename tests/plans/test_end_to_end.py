"""End-to-end pipeline tests. All malformed input is synthetic."""

from datetime import date

import pytest
from orderloom.analyses.periods import Period
from orderloom.cleaning.quality import QUALITY_METRICS
from orderloom.plans import end_to_end
from orderloom.plans.cleaning import clean_export
from orderloom.plans.publishing import publish_analyses
from orderloom.sources.csv_files import CsvExport
from tests.builders import customer, line, collect_tuples, order, product
from tests.plans.support import VALID_ROWS

MARCH = Period("monthly", date(2025, 3, 1), date(2025, 3, 31))


def read_output_lines(folder):
    return [
        text
        for path in sorted(folder.glob("part-*"))
        for text in path.read_text().splitlines()
    ]


def test_cleaning_writes_reports_and_rerun_overwrites_them(spark, raw, tmp_path):
    export = CsvExport(spark, str(tmp_path / "export"))
    reports_dir = tmp_path / "reports"
    export.write(
        raw(
            customers=[customer("C1"), customer("C2", email="nowhere")],
            products=[product("P1", name="lamp"), product("P2", name=None)],
            orders=[order("O1", " ", "05-03-2025")],
            order_items=[
                line("O1", quantity=0),
                line("lost", "P1", "-2.7", " 5", 120, item_id="I2"),
            ],
        )
    )
    expected_report = list(zip(range(1, 9), QUALITY_METRICS, [1, 0, 2, 1, 1, 1, 1, 1]))
    assert collect_tuples(clean_export(export, str(tmp_path))) == expected_report
    assert read_output_lines(reports_dir / "quality")[1:] == [
        ",".join(map(str, row)) for row in expected_report
    ]
    assert read_output_lines(reports_dir / "invalid_emails") == ["C2"]
    assert "I2,lost,P1,-2.7, 5,120" in read_output_lines(
        reports_dir / "orphan_order_items"
    )
    assert read_output_lines(tmp_path / "cleaned/orders")[1:] == [
        "O1,UNKNOWN_CUSTOMER,2025-03-05 00:00:00,DELIVERED,NORTH"
    ]

    export.write(raw(**VALID_ROWS))
    assert set(collect_tuples(clean_export(export, str(tmp_path)), "row_count")) == {
        (0,)
    }
    assert read_output_lines(reports_dir / "invalid_emails") == []
    assert read_output_lines(reports_dir / "orphan_order_items") == [
        ",".join(raw().order_items.columns)
    ]


def test_pipeline_resumes_after_interrupt_and_reruns_steps_with_changed_inputs(
    spark, raw, folder, monkeypatch
):
    export = CsvExport(spark, f"{folder}/export")
    calls = []
    export.write(raw(**VALID_ROWS))

    def spy_on(name, step_fn):
        monkeypatch.setattr(
            end_to_end, name, lambda *args: (calls.append(name), step_fn(*args))
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    def run(period=MARCH):
        calls.clear()
        return collect_tuples(
            end_to_end.export_to_report(
                export, f"{folder}/warehouse", f"{folder}/out", period
            ),
            "revenue",
        )

    for name in ("clean_export", "load_with_quarantine", "store_period_report"):
        spy_on(name, getattr(end_to_end, name))
    spy_on("publish_analyses", interrupt)
    with pytest.raises(KeyboardInterrupt):
        run()

    spy_on("publish_analyses", lambda *_: None)
    assert (run(), calls) == ([(300,)], ["publish_analyses", "store_period_report"])
    assert (run(), calls) == ([(300,)], [])
    assert (run(Period("daily", date(2025, 3, 11), date(2025, 3, 11))), calls) == (
        [(100,)],
        ["store_period_report"],
    )

    export.write(raw(**VALID_ROWS | {"order_items": [line("O1", price=7)]}))
    assert (run(), len(calls)) == ([(7,)], 4)
