import random
import re
from collections import defaultdict
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from orderloom.llm.substring_dedup import Chunker, dedup_substrings, gear_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
)


def chunk_texts(*texts):
    return Chunker()(pa.array(texts)).to_pylist()


def test_gear_hashes_follow_the_rolling_recurrence():
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    expected, state = [], 0
    for offset in range(len(data)):
        state = ((state << 1) + int(gear_hashes(data[offset : offset + 1])[0])) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_on_character_boundaries_regardless_of_batch():
    texts = [
        generate_text(1, 300, ["日本", "é", "😀", "a", " \n"]),
        "",
        "a" * 5000,
        "short",
        generate_text(2, 300),
    ]
    for text, chunks in zip(texts, chunk_texts(*texts)):
        content = text.encode()
        assert (
            "".join(
                content[chunk["start"] :][: chunk["size"]].decode() for chunk in chunks
            )
            == text
        )
        assert [chunks] == chunk_texts(text)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3, 2000)
    edited_text = f"{text[:5000]}+{text[5000:]}"
    before, after = (
        {chunk["digest"] for chunk in chunks}
        for chunks in chunk_texts(text, edited_text)
    )
    assert len(before) > 200 and 1 <= len(before - after) <= 4


def test_keeps_only_first_occurrence_of_51_word_passages(scattered):
    def pad_passage(passage, seed):
        return f"{generate_text(seed, 40 + seed % 7)}\n{passage} {generate_text(-seed - 0.5, 40)}"

    passages = [generate_text(f"passage {number}", 51) for number in range(60)]
    texts = [
        pad_passage(passage, seed) for seed, passage in enumerate(passages + passages)
    ] + [generate_text("clean", 500)]
    result = {
        row.doc_id: row
        for row in collect_and_check_passthrough(
            dedup_substrings(documents(scattered, enumerate(texts)))
        )
    }

    assert (result[120].text, result[120].shared_bytes) == (texts[120], 0)
    for doc_id, passage in enumerate(passages):
        original = result[doc_id]
        duplicate = result[doc_id + 60]
        content = texts[doc_id + 60].encode()
        ((start, end),) = duplicate.removed_spans
        assert (original.text, original.removed_bytes) == (
            texts[doc_id],
            0,
        ) and original.shared_bytes >= 160
        assert content[start + 16 : end - 16] in passage.encode()
        assert (duplicate.text.encode(), duplicate.removed_bytes) == (
            content[:start] + content[end:],
            end - start,
        )


def test_short_word_passages_are_fully_removed_at_51_words_and_kept_at_50(scattered):
    rng = random.Random(0)

    def generate_words(count, max_length):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(1, max_length)))
            for _ in range(count)
        )

    texts, expected = [], []
    for num_words, max_length in [(51, 1), (51, 3), (51, 7), (50, 12)] * 1000:
        passage = generate_words(num_words, max_length)
        for is_duplicate in (0, 1):
            prefix = f"{generate_words(30, 5)} {is_duplicate} "
            suffix = f" {is_duplicate} {generate_words(30, 5)}"
            texts.append(prefix + passage + suffix)
            expected.append(
                (
                    prefix + suffix if is_duplicate and num_words > 50 else texts[-1],
                    len(passage) * (num_words > 50),
                )
            )
    result = collect_and_check_passthrough(
        dedup_substrings(documents(scattered, enumerate(texts)))
    )
    assert len(result) == len(texts)
    assert (
        sum((row.text, row.shared_bytes) != expected[row.doc_id] for row in result) == 0
    )


def test_overlapping_excerpts_match_brute_force(scattered):
    rng = random.Random(1)
    source = generate_text(8, 4000).split()
    starts_by_doc = [rng.sample(range(3900), 3) for _ in range(80)]
    words_by_doc = [
        [
            word
            for start in starts
            for word in source[start : start + rng.randint(20, 200)]
        ]
        for starts in starts_by_doc
    ]
    texts = [
        replace_random_words(" ".join(words), seed, 2)
        for seed, words in enumerate(words_by_doc)
    ]
    passage_index = defaultdict(list)
    shared_offsets = defaultdict(set)
    duplicate_offsets = defaultdict(set)
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(rb"\S+", text.encode()))
        for first, last in zip(words, words[50:]):
            passage_index[first.string[first.start() : last.end()]].append(
                (doc_id, range(first.start(), last.end()))
            )
    for occurrences in passage_index.values():
        for doc_id, span in occurrences:
            shared_offsets[doc_id].update(
                span if occurrences[0][0] < occurrences[-1][0] else ()
            )
            duplicate_offsets[doc_id].update(span if occurrences[0][0] < doc_id else ())
    for row in collect_and_check_passthrough(
        dedup_substrings(documents(scattered, enumerate(texts)))
    ):
        removed_offsets = [
            offset for span in row.removed_spans for offset in range(*span)
        ]
        assert (row.shared_bytes, removed_offsets) == (
            len(shared_offsets[row.doc_id]),
            sorted(duplicate_offsets[row.doc_id]),
        )


def test_characters_count_as_words_in_scripts_without_spaces(spark):
    passage = "".join(random.Random(2).choices("日本語のテキストไทย", k=51))
    texts = [f"甲{passage}乙", f"丙{passage}丁", f"戊{passage[1:]}己"]
    result = {
        row.doc_id: row.text
        for row in collect_and_check_passthrough(
            dedup_substrings(documents(spark, enumerate(texts)))
        )
    }
    assert result == {0: texts[0], 1: "丙丁", 2: texts[2]}


def test_repeated_word_runs_match_regardless_of_length(spark):
    runs = ["the " * 300, "the " * 70, "thou " * 60, "thou " * 2000, "alone " * 500]
    texts = [
        f"{generate_text(seed, 30)} {run}{generate_text(-seed - 1.5, 30)}"
        for seed, run in enumerate(runs)
    ]
    result = sorted(
        collect_and_check_passthrough(
            dedup_substrings(documents(spark, enumerate(texts)))
        ),
        key=lambda row: row.doc_id,
    )
    assert [row.shared_bytes > 0 for row in result] == [True, True, True, True, False]
    assert [row.text == text for row, text in zip(result, texts)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert result[3].text.count("thou ") < 30


def test_duplicates_are_emptied_regardless_of_count_length_or_formatting(scattered):
    short_text = generate_text(4, 100)
    long_text = generate_text(5, 150_000)
    reformatted_text = short_text.replace(" ", " \n").replace("k", "K")
    rows = [
        (0, long_text),
        (1, long_text),
        *[(doc_id, short_text) for doc_id in range(2, 300)],
        (300, reformatted_text),
    ]
    texts = {
        row.doc_id: row.text
        for row in collect_and_check_passthrough(
            dedup_substrings(documents(scattered, rows))
        )
    }
    assert texts == dict.fromkeys(range(301), "") | {0: long_text, 2: short_text}


def test_handles_edge_cases_and_empty_tables(spark):
    shared_text = generate_text(6, 100)
    unique_text = generate_text(7, 100)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, shared_text),
        (10, shared_text),
        (None, shared_text),
        (11, f"{unique_text} {unique_text}"),
    ]
    result = collect_and_check_passthrough(
        dedup_substrings(
            documents(spark, [*unchanged, (11, shared_text), (11, shared_text)])
        )
    )
    expected = [*unchanged, (11, ""), (11, "")]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert dedup_substrings(documents(spark, [])).collect() == []
