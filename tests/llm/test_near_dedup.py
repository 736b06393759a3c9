from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import arrays, set_sketch
from orderloom.llm.linking import BlockSize
from orderloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.builders import collect_multiset
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
)


def sketches(*sets):
    elements = arrays.mix64(
        np.concatenate([np.array(members, np.uint64) for members in sets])
    )
    return set_sketch.sketch(
        elements, arrays.lengths_to_offsets([len(members) for members in sets]), 1024
    )


def brute_force_near_dedup(texts, threshold_percent):
    shingle_sets = [shingle_set(text.encode().lower().split()) for text in texts]
    components = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(range(3), range(2, 5000), range(5000), [])
    assert (set_sketch.merge(left, right) == union).all() and (
        set_sketch.merge(left, empty) == left
    ).all()


@pytest.mark.parametrize(
    "size, start, end",
    [(20, 2, 22), (3000, 300, 3100), (500, 0, 5000), (90, 90, 99), (1, 0, 1)],
)
def test_jaccard_estimates_are_within_tolerance(size, start, end):
    sketch_pair = sketches(range(size), range(start, end))
    sizes = np.array([size, end - start])
    assert set_sketch.estimate_jaccard(sketch_pair, sizes, sketch_pair, sizes)[
        0, 1
    ] == pytest.approx((size - start) / end, abs=0.04)


@pytest.mark.parametrize("percent, block_rows", [(80, 400), (85, 12)])
def test_groups_match_brute_force_near_threshold(scattered, percent, block_rows):
    base = generate_text(1, 150)
    passage = generate_text(2, 80)
    chain = [generate_text(3, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    near_duplicates = [
        replace_random_words(base, seed, 4 - seed % 4) for seed in range(120)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(100 + num_words, num_words)}"
        for num_words in range(30, 1, -1)
    ]
    texts = [
        *near_duplicates,
        *chain[::2],
        *overlapping_texts,
        *chain[1::2],
        *[near_duplicates[8]] * 150,
    ]
    groups = group_near_duplicates(
        documents(scattered, enumerate(texts)),
        SimilarityConfig(percent),
        BlockSize(block_rows),
    )
    assert collect_multiset(groups) == brute_force_near_dedup(texts, percent)


def test_handles_exact_threshold_extreme_lengths_and_edge_cases(spark):
    words = [f"w{number}" for number in range(25)]
    long_text = generate_text(4, 120_000)
    at_threshold = (" ".join(words[:21]), " ".join(words[:24]))
    below_threshold = " ".join(words[3:])
    texts = [
        *at_threshold,
        below_threshold,
        "A  b\nc",
        "a b c",
        "a b",
        "É",
        "é",
        "a " * 50,
        long_text,
        replace_random_words(long_text, 0, 50),
    ]
    edge_cases = [
        (20, None),
        (21, None),
        (22, ""),
        (23, " \n"),
        (None, "a b"),
        (24, "a b"),
        (24, "a b"),
        (24, "other"),
    ]
    expected = [
        *[(doc_id, 0, doc_id, True) for doc_id in range(20, 24)],
        (None, 1, None, True),
    ]
    expected += [(24, 1, 5, False), (24, 1, 5, False), (24, 1, 24, True)]
    groups = collect_multiset(
        group_near_duplicates(
            documents(spark, [*enumerate(texts), *edge_cases]), SimilarityConfig(85)
        )
    )
    assert (
        groups == brute_force_near_dedup(texts, 85) + Counter(expected)
        and (1, 20, 0, False) in groups
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(5, 200)
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 0, 1)),
            (4, text),
            (5, None),
            (6, generate_text(6, 200)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sorted(
        row.doc_id for row in collect_and_check_passthrough(deduplicated)
    ) == [2, 5, 6]


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
