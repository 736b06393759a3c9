import pytest

from orderloom.operators import key_filter
from orderloom.operators.key_filter import KeyFilter
from tests.builders import collect_multiset


@pytest.mark.parametrize(
    "max_words, most_candidates", [(1_000, 200), (1, 2_000)], ids=["roomy", "overfull"]
)
def test_key_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(2_000).selectExpr("nullif(id, 0) AS id")
    keys = spark.range(100).selectExpr("nullif(int(id), 0)")
    id_filter = KeyFilter.of(keys.toDF("id"))
    candidates = collect_multiset(id_filter.candidates(df))
    assert collect_multiset(keys) <= candidates and len(candidates) <= most_candidates
    assert candidates + collect_multiset(id_filter.others(df)) == collect_multiset(df)
