from collections import Counter

from orderloom.llm.line_dedup import dedup_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_and_check_passthrough, documents

BOILERPLATE_LINE = "This site uses cookies."


def collect_dedup_results(spark, rows):
    result = collect_and_check_passthrough(dedup_lines(documents(spark, rows)))
    return Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result)


def test_keeps_frequent_line_only_in_document_with_largest_id(scattered):
    rows = [
        (1, f"a\n\t{BOILERPLATE_LINE.upper()} \r\nb\n{BOILERPLATE_LINE}\n"),
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    assert collect_dedup_results(scattered, rows) == Counter(
        [(1, "a\nb\n", 5, 2), (2, "", 1, 1), (*rows[2], 2, 0)]
    )


def test_keeps_lines_that_are_short_rare_or_differ_in_non_ascii_case(spark):
    short = "é" * 19
    rare = "in only two of the documents"
    texts = [
        f"{short}\n{rare}\n{rare}\nÉ {BOILERPLATE_LINE}",
        f"{short}\n{rare}\n\né {BOILERPLATE_LINE}",
        f"{short}\n\n\né {BOILERPLATE_LINE}",
    ]
    assert collect_dedup_results(spark, enumerate(texts)) == Counter(
        (doc_id, text, 4, 0) for doc_id, text in enumerate(texts)
    )


def test_duplicate_and_null_ids_do_not_inflate_document_frequency(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
    ]
    assert collect_dedup_results(spark, rows) == Counter((*row, 1, 0) for row in rows)


def test_removes_lines_per_row_for_duplicate_and_null_ids(spark):
    rows = [
        (1, f"a\n{BOILERPLATE_LINE}"),
        (1, f"a\n{BOILERPLATE_LINE}"),
        (1, f"{BOILERPLATE_LINE}\nb"),
        (None, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
    ]
    expected = [
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (1, "b", 2, 1),
        (None, "", 1, 1),
        (2, "", 1, 1),
        (3, BOILERPLATE_LINE, 1, 0),
    ]
    assert collect_dedup_results(spark, rows) == Counter(expected)


def test_removes_frequent_line_from_many_documents_and_very_long_text(scattered):
    unique_lines = [f"line number {number} of a long text" for number in range(50_000)]
    rows = [
        (0, f"\n{BOILERPLATE_LINE}\n".join(unique_lines)),
        *[(doc_id, BOILERPLATE_LINE) for doc_id in range(1, 500)],
    ]
    emptied_rows = [(doc_id, "", 1, 1) for doc_id in range(1, 499)]
    assert collect_dedup_results(scattered, rows) == Counter(
        [
            (0, "\n".join(unique_lines), 99_999, 49_999),
            *emptied_rows,
            (499, BOILERPLATE_LINE, 1, 0),
        ]
    )


def test_edge_case_texts_and_empty_tables_are_unchanged(spark):
    expected = [
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_dedup_results(spark, enumerate(EDGE_CASE_TEXTS)) == Counter(expected)
    assert not collect_dedup_results(spark, [])
