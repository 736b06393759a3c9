import pyarrow as pa
import pytest

from orderloom.llm.bloom_cascade import build_cascade
from orderloom.llm.queries import URL_RULES
from orderloom.llm.url_filter import apply_url_rules
from orderloom.sources.tables import literal_table
from tests.llm.corpus import collect_and_check_passthrough, with_colliding_columns


def get_url_verdicts(spark, urls, rules, **options):
    pages = with_colliding_columns(
        literal_table(spark, [(None, url) for url in urls], "page_id long, url string")
    )
    result = apply_url_rules(
        pages,
        literal_table(spark, rules, "host string, path string, verdict string"),
        **options,
    )
    return [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_and_check_passthrough(result)
    ]


def test_bloom_cascade_is_exact_on_universe_and_bounded_in_size(spark):
    universe = spark.range(100_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe.filter("id % 50 = 0"), universe)
    assert cascade.contains(pa.array(map(str, range(100_000)))).tolist() == [
        key % 50 == 0 for key in range(100_000)
    ]
    assert (
        len(cascade.levels) > 2
        and sum(level.words.nbytes for level in cascade.levels) < 2 * 2000
    )
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe.filter("id % 50 = 0"), universe, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are synthetic.
    long_path = "/es/" + "x" * 1_000_000
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.NET/fr/http://com/": ("É.net", "/fr/http://com/", "net/fr/", "block"),
        f"http://net{long_path}": ("net", long_path, "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        get_url_verdicts(spark, [*expected] * 2, URL_RULES) == [*expected.values()] * 2
    )


def test_handles_tied_null_and_duplicate_rules(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
    ]
    rules += [(None, "/", "allow"), rules[0]]
    result = get_url_verdicts(
        spark, ["s://a.org/xy", "s://b.org", "s://c.org/"], rules, default="block"
    )
    assert [row[2:] for row in result] == [
        ("a.org/", "allow"),
        ("b.org", "block"),
        (None, "block"),
    ]


def test_accepts_empty_inputs_and_rejects_invalid_verdict(spark):
    assert get_url_verdicts(spark, [], URL_RULES) == []
    assert get_url_verdicts(spark, ["s://a.org/"], []) == [
        ("a.org", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="allow or block"):
        get_url_verdicts(spark, [], [("a.org", "/", None)])
