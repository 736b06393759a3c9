import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.language_id import (
    NetworkSettings,
    identify_language,
    filter_by_language,
    train_language_network,
)
from orderloom.llm.toxicity import (
    SubwordClassifierSettings,
    score_toxicity,
    train_toxicity_classifier,
)
from orderloom.llm.training import bounded_sample
from orderloom.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_and_check_passthrough,
    documents,
    generate_text,
)

# Synthetic languages. The first two share an alphabet and differ only in character order.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": ["жа", "ло", "ми", "ст"],
}

# Synthetic insults, and misspelt variants that are absent from the training data.
INSULTS = ["zorquax", "flibbwit", "crudzilch"]
MISSPELT = ["zorrquax", "FLIBBW1T!", "crudzilchs"]

SMALL_MODEL_SETTINGS = SubwordClassifierSettings(buckets=2**16)


def create_labelled_documents(spark, rows):
    return literal_table(spark, rows, "doc_id long, text string, lang string")


def generate_toxic_text(seed, num_words, insults):
    rng = random.Random(seed)
    clean_words = generate_text(seed, num_words).split()
    return " ".join(
        rng.choice(insults) if index % 20 == 7 else word
        for index, word in enumerate(clean_words)
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (seed, generate_text(seed, 40, LANGUAGES[lang]), lang)
        for seed, lang in enumerate([*LANGUAGES] * 60)
    ]
    edge_cases = [
        (None, "text", "zz"),
        (900, None, "zz"),
        (901, "", "aa"),
        (902, "123", "zz"),
        (903, "text", None),
        rows[0],
    ]
    return train_language_network(
        create_labelled_documents(spark, rows + edge_cases), NetworkSettings(steps=150)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        (
            generate_toxic_text(seed, 60, INSULTS)
            if seed % 5 == 0
            else generate_text(seed, 60)
        )
        for seed in range(500)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(502)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    docs = documents(
        spark, [*enumerate(texts), (500, None), (None, "no id"), (0, texts[0])]
    )
    return train_toxicity_classifier(
        docs,
        literal_table(spark, labels, "doc_id long, toxic int"),
        SMALL_MODEL_SETTINGS,
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS label")
    sample = bounded_sample(df, 200)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 100 + ["rare"] * 30
    assert sample == bounded_sample(df.union(df).repartition(7), 200)
    assert (
        len(bounded_sample(df, 200, cost=F.when(F.col("id") < 30, 11).otherwise(4)))
        == 25
    )


def test_identifies_language_of_unseen_texts(network):
    labels = [*LANGUAGES] * 50
    predictions = network(
        pa.array(
            [
                generate_text(1000 + seed, 12, LANGUAGES[lang])
                for seed, lang in enumerate(labels)
            ]
        )
    )
    assert (
        network.languages == [*LANGUAGES]
        and predictions.field("language").to_pylist() == labels
    )


def test_gradients_match_finite_differences(network):
    text = generate_text(0, 50, ["ka", "ak", "lo", "im"])[: network.window]
    windows = np.frombuffer(text.encode(), np.uint8)[None]
    byte = ord("k")
    scaled_network = replace(network, weights=network.weights / 10)

    def loss(delta):
        banks = [bank.copy() for bank in scaled_network.banks]
        banks[1][0, byte] += delta
        return -np.log(
            replace(scaled_network, banks=banks)(pa.array([text]))
            .field("score")[0]
            .as_py()
        )

    label = scaled_network.languages.index(
        scaled_network(pa.array([text])).field("language")[0].as_py()
    )
    gradient = scaled_network.gradients(windows, np.array([label]))[1][0, byte].sum()
    assert gradient != 0 and gradient == pytest.approx(
        (loss(1e-3) - loss(-1e-3)) / 2e-3, rel=0.05
    )


def test_language_id_handles_edge_cases_and_does_not_truncate_long_text(spark, network):
    mostly_bb = (
        f"{generate_text(0, 20_000)} {generate_text(1, 100_000, LANGUAGES['bb'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … 😀"),
        (4, mostly_bb),
        (None, generate_text(2, 20)),
        *[(5, "жало ми")] * 2,
    ]
    docs = documents(spark, rows)
    result = collect_and_check_passthrough(identify_language(docs, network))
    assert {row.doc_id: row.lang_pred for row in result} == {
        1: "und",
        2: "und",
        3: "und",
        4: "bb",
        None: "aa",
        5: "cc",
    }
    assert all(
        row.lang_score == 0 if row.lang_pred == "und" else 0.5 < row.lang_score <= 1
        for row in result
    )
    assert sorted(
        row.doc_id
        for row in collect_and_check_passthrough(
            filter_by_language(docs, network, ["bb", "cc"])
        )
    ) == [4, 5, 5]


def test_toxicity_classifier_generalizes_to_unseen_texts_and_misspellings(classifier):
    seeds = range(1000, 1050)
    clean_scores = classifier(
        pa.array([generate_text(seed, 60) for seed in seeds])
    ).to_numpy()
    toxic_scores, misspelt_scores = (
        classifier(
            pa.array([generate_toxic_text(seed, 60, words) for seed in seeds])
        ).to_numpy()
        for words in (INSULTS, MISSPELT)
    )
    assert clean_scores.max() < 0.5 < toxic_scores.min()
    assert (
        clean_scores.max() < misspelt_scores.min()
        and np.mean(misspelt_scores > 0.5) >= 0.9
    )


def test_toxicity_scoring_handles_edge_cases_and_does_not_truncate_long_text(
    spark, classifier
):
    toxic_after_prefix = (
        f"{generate_text(0, 20_000)} {generate_toxic_text(1, 100_000, INSULTS)}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, toxic_after_prefix),
        (11, "x" * 300_000),
        *[(None, "zorquax")] * 2,
    ]
    result = collect_and_check_passthrough(
        score_toxicity(documents(spark, rows), classifier)
    )
    assert len(result) == len(rows) and all(0 <= row.toxicity <= 1 for row in result)
    assert {row.doc_id for row in result if row.toxicity >= 0.5} == {10, None}


def test_models_handle_empty_training_data_and_empty_input(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "text")])
    network = train_language_network(create_labelled_documents(spark, []))
    classifier = train_toxicity_classifier(
        empty_df, literal_table(spark, [], "doc_id long, toxic int")
    )
    (row,) = score_toxicity(
        identify_language(single_row_df, network), classifier
    ).collect()
    assert (row.lang_pred, row.lang_score, row.toxicity) == ("und", 0, 0.5)
    assert (
        score_toxicity(identify_language(empty_df, network), classifier).collect() == []
    )
