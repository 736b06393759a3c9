from datetime import date, datetime

from orderloom.functions import dates
from orderloom.sources.tables import literal_table
from tests.builders import evaluate, collect_tuples


def test_parses_year_first_and_day_first_export_timestamps(spark):
    expected = {
        "2025-03-05 10:00:00": datetime(2025, 3, 5, 10),
        "05-03-2025 10:00:00": datetime(2025, 3, 5, 10),
        "2024-02-29": datetime(2024, 2, 29),
        "29-02-2024": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert evaluate(spark, dates.parse_export_timestamp, expected) == expected


def test_timestamps_in_session_dst_gap_are_preserved(spark):
    expected = {
        "2025-03-09 00:30:00": datetime(2025, 3, 9, 0, 30),
        "09-03-2025": datetime(2025, 3, 9),
    }
    assert evaluate(spark, dates.parse_export_timestamp, expected) == expected


def test_epoch_microseconds_ignores_dst_transitions(spark):
    texts = [
        "2025-03-09 00:30:00.000001",
        "2025-03-09 01:30:00",
        "2025-11-02 00:30:59.5",
        "1969-12-31 23:59:59.25",
    ]
    expected = {
        text: (datetime.fromisoformat(text) - datetime(1970, 1, 1))
        // datetime.resolution
        for text in texts
    }
    assert (
        evaluate(
            spark,
            lambda text: dates.epoch_microseconds(dates.parse_timestamp(text)),
            texts,
        )
        == expected
    )


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    malformed_dates = [
        None,
        "",
        "junk",
        "today",
        "2025",
        "2025-3-5",
        "2025/03/05",
        " 2025-03-05",
        "2025-03-05\n",
    ]
    malformed_times = [
        "2025-03-05T10:00:00",
        "2025-03-05 10:00",
        "2025-03-05 10:00:00.5",
        "2025-03-05 10:00:00Z",
    ]
    out_of_range = [
        "31-02-2025 10:00:00",
        "2025-02-29",
        "03-25-2025",
        "2025-03-05 24:00:00",
        "2025-03-05 23:59:60",
    ]
    assert set(
        evaluate(
            spark,
            dates.parse_export_timestamp,
            malformed_dates + malformed_times + out_of_range,
        ).values()
    ) == {None}


def test_parse_date_accepts_only_iso_dates(spark):
    expected = {
        "2025-03-05": date(2025, 3, 5),
        "05-03-2025": None,
        "2025-03-05 10:00:00": None,
        "0000-01-01": None,
    }
    assert evaluate(spark, dates.parse_date, expected) == expected


def test_calendar_helpers(spark):
    df = literal_table(
        spark,
        [(date(2024, 12, 31), datetime(2025, 3, 9, 23, 59))],
        "earlier date, t timestamp_ntz",
    )
    exprs = (
        dates.week_of("t"),
        dates.month_of("t"),
        dates.month_label("t"),
        dates.calendar_months_between("earlier", "t"),
    )
    assert collect_tuples(df.select(*exprs)) == [
        (date(2025, 3, 3), date(2025, 3, 1), "2025-03", 3)
    ]
