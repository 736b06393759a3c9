import pytest

import corpus_pipeline
from orderloom.sources.tables import literal_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

BOILERPLATE_LINE = "This site uses cookies."
BENCHMARK_ITEM = generate_text("item", 20)


def write_snapshot(spark, folder, texts):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = literal_table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_colliding_columns(docs).write.parquet(f"{folder}/documents.parquet")
    literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, folder, library):
    original = generate_text(1, 200)
    long_text = generate_text(2, 100_000)
    no_language_rows = [(1, None), (2, ""), (3, "1 + 1")]
    boilerplate_rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{BOILERPLATE_LINE}")
        for doc_id in (4, 5, 6)
    ] + [(0, BOILERPLATE_LINE)]
    other_rows = [
        (7, original),
        (8, replace_random_words(original, 0, 1)),
        (9, f"{generate_text(9, 99)} {BENCHMARK_ITEM}"),
        (10, long_text),
    ]
    write_snapshot(
        spark,
        folder,
        [
            *no_language_rows,
            *boilerplate_rows,
            *other_rows,
            (None, "no id"),
            *[(11, "twice")] * 2,
        ],
    )

    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        assert docs.schema == input_docs.schema
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in collect_and_check_passthrough(docs)}
        )
    assert dropped_ids == [{1, 2, 3}, {0}, {8}, {9}]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    encoded_rows = encode(spark, docs, folder).collect()
    expected = {
        4: generate_text(4, 30),
        5: generate_text(5, 30),
        6: boilerplate_rows[2][1],
    }
    expected |= {7: original, 10: long_text, None: "no id", 11: "twice"}
    assert {
        row.doc_id: library.decode(row.token_ids) for row in encoded_rows
    } == expected
    assert len(encoded_rows) == 8 and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


@pytest.mark.parametrize(
    "texts, kept",
    [([], []), ([(2, "a copy"), (1, "a copy"), (3, BENCHMARK_ITEM)], [1])],
)
def test_run_applies_all_stages(spark, folder, texts, kept):
    write_snapshot(spark, folder, texts)
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == kept
