import re

import pytest

from orderloom.llm.decontamination import (
    ContainmentSearch,
    decontaminate,
    flag_contaminated,
)
from orderloom.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
    with_colliding_columns,
)


def benchmark(spark, rows):
    return with_colliding_columns(
        literal_table(spark, list(rows), "item_id long, text string")
    )


def brute_force_contamination(text, items, threshold):
    doc_shingles, *item_shingles = [
        shingle_set(re.findall(r"[^\W_]+", content.lower()))
        for content in (text, *items)
    ]
    scores = {
        n: score
        for n, item in enumerate(item_shingles)
        if (score := len(item & doc_shingles) / len(item)) >= threshold
    }
    return bool(scores), sorted(scores), max(scores.values(), default=0)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_contamination_matches_brute_force_for_all_sizes(scattered, threshold):
    items = [
        generate_text(f"item {num_words}", num_words)
        for num_words in (5, 9, 14, 24, 60, 200, 900)
    ]
    passages = [
        " ".join(item.split()[: int(len(item.split()) * fraction)])
        for item in items
        for fraction in (0.6, 0.84, 1)
    ]
    passages += [
        replace_random_words(item, 0, 1).upper().replace(" ", ",\n") for item in items
    ] + [" ".join(items)]
    texts = [
        f"{generate_text(size, size)} {passage} {generate_text(-1, size)}"
        for passage in passages
        for size in (0, 30, 2000)
    ]
    texts += [f"{generate_text(0, 150_000)} {items[2]}", generate_text(1, 500)]
    docs = documents(scattered, enumerate(texts))
    search = ContainmentSearch(min_containment=threshold)
    result = collect_and_check_passthrough(
        flag_contaminated(docs, benchmark(scattered, enumerate(items)), search)
    )
    actual = {
        row.doc_id: (row.contaminated, row.item_ids, row.containment) for row in result
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items, threshold)
        for doc_id, text in enumerate(texts)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(2, 20)
    null_id_item = generate_text(3, 20)
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, null_id_item),
            (3, None),
            (4, "?!"),
            (5, "so short"),
        ],
    )
    clean = [*enumerate(EDGE_CASE_TEXTS), (10, "not so very short"), (11, "clean")]
    contaminated = [
        (11, item, [1, 2]),
        (11, item, [1, 2]),
        (None, item, [1, 2]),
        (12, null_id_item, []),
        (13, "So short.", [5]),
    ]
    contaminated.append((14, "not so short", [5]))
    docs = documents(spark, clean + [row[:2] for row in contaminated])
    result = collect_and_check_passthrough(flag_contaminated(docs, items))
    flagged = [
        (row.doc_id, row.text, row.item_ids) for row in result if row.contaminated
    ]
    assert sorted(flagged, key=str) == sorted(contaminated, key=str)
    assert (
        sorted(
            (row.doc_id, row.text)
            for row in collect_and_check_passthrough(decontaminate(docs, items))
        )
        == clean
    )


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(scattered):
    items = ["zero", "one two", "three four five", "six seven eight nine", "a b c d e"]
    contexts = [
        ("", generate_text(4, 9)),
        (generate_text(5, 2000), generate_text(6, 30)),
        (generate_text(7, 9), ""),
    ]
    cases = [
        (f"{prefix} {item.upper()}, {suffix}", [n])
        for n, item in enumerate(items)
        for prefix, suffix in contexts
    ]
    cases += [
        (" ".join(items * 2), [0, 1, 2, 3, 4]),
        ("zeros two one three four six seven eight", []),
    ]
    docs = documents(scattered, enumerate(text for text, _ in cases))
    result = collect_and_check_passthrough(
        flag_contaminated(docs, benchmark(scattered, enumerate(items)))
    )
    actual = {row.doc_id: (row.item_ids, row.containment) for row in result}
    assert actual == {
        doc_id: (ids, 1 if ids else 0) for doc_id, (_, ids) in enumerate(cases)
    }


def test_empty_tables(spark):
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, [(1, "a")]), benchmark(spark, [])).count() == 1
    )
