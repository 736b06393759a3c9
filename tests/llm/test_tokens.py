import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe
from orderloom.llm.token_counts import TokenCounter, compose_maps, count_tokens
from orderloom.llm.vocabulary import load_vocabulary
from orderloom.sources.tables import literal_table
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
)

# Synthetic fragments that exercise every pre-tokenization rule when concatenated.
FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'l",
    "r",
    "e",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
]
FRAGMENTS += [
    "the",
    "ing",
    "!",
    "=",
    "1",
    "23",
    "²",
    "é",
    "日本",
    "😀",
    "\0",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    long_runs = [
        "a" * 50_001,
        " " * 3000 + "x",
        "=" * 3001,
        "abcdefg" * 500,
        "".join(rng.choices("abcdef", k=5000)),
    ]
    unicode_sample = "".join(
        f"a{chr(code_point)}1" for code_point in range(0xE000, 0x32000, 97)
    )
    return [*mixed_texts, *long_runs, unicode_sample, generate_text(0, 3000)]


@pytest.fixture(scope="module")
def expected_ids(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def kernels(vocabulary):
    return (
        bpe.Encoder(vocabulary),
        bpe.Decoder(vocabulary),
        TokenCounter(vocabulary, chunk_size=4),
    )


def test_ids_match_reference_tokenizer_and_round_trip(kernels, texts, expected_ids):
    encoder, decoder, _ = kernels
    ids = encoder(pa.array(texts))
    assert ids.to_pylist() == expected_ids
    assert decoder(ids).to_pylist() == texts


@pytest.mark.parametrize("chunk_size", [11, 240])
def test_counts_are_independent_of_chunk_boundaries(
    vocabulary, texts, expected_ids, chunk_size
):
    assert TokenCounter(vocabulary, chunk_size)(pa.array(texts)).to_pylist() == list(
        map(len, expected_ids)
    )


def test_counts_are_correct_after_transition_cache_eviction(
    vocabulary, texts, expected_ids
):
    counter = TokenCounter(vocabulary, max_transitions=10)
    counts = [
        count
        for start in (0, 100, 200)
        for count in counter(pa.array(texts)[start : start + 100]).to_pylist()
    ]
    assert counts == list(map(len, expected_ids[:300]))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), max_size=4))
def test_ids_and_counts_match_reference_tokenizer_for_arbitrary_texts(
    kernels, library, batch
):
    encoder, _, counter = kernels
    expected = [library.encode(text, add_special_tokens=False).ids for text in batch]
    assert encoder(pa.array(batch, pa.string())).to_pylist() == expected
    assert counter(pa.array(batch, pa.string())).to_pylist() == list(map(len, expected))


def test_compose_maps_sums_tokens_along_each_path():
    assert compose_maps(
        np.array([2, 3, 4, 4, -1]), np.array([1, 10, 2, 20, 5])
    ).tolist() == [8, 35, 7, 25, 5]


def test_edge_case_rows_are_encoded_decoded_and_counted(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, generate_text(1, 400_000)),
    ]
    encoded = bpe.encode(count_tokens(documents(spark, rows), vocabulary), vocabulary)
    result = collect_and_check_passthrough(
        bpe.decode(encoded, vocabulary)
    ) + collect_and_check_passthrough(bpe.encode_and_decode(encoded, vocabulary))
    assert len(result) == 2 * len(rows)
    for row in result:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            row.text or "",
        )


def test_empty_table_has_no_tokens(spark, vocabulary):
    empty_df = documents(spark, [])
    assert (
        bpe.decode(
            bpe.encode(count_tokens(empty_df, vocabulary), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(None,), ([*partial_char_ids, 64, 99_999],), ([None, -1, 50_256],)]
    decoded = bpe.decode(literal_table(spark, rows, "token_ids array<int>"), vocabulary)
    assert collect_tuples(decoded, "decoded") == [
        ("",),
        (library.decode(rows[1][0]),),
        ("<|endoftext|>",),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
