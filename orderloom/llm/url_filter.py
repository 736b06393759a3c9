"""Allow or block pages by host and path without joining the pages to the rules.

A rule's name is its host followed by its path, such as ``example.com/en/``. Each URL yields a few candidate names
that a matching rule could have. These candidates form the key universe of a Bloom filter cascade, which identifies
the actual rules with no false positives. A second cascade, built over the rules alone, identifies the blocking rules.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from orderloom.llm.documents import lower_ascii
from orderloom.llm.kernels import make_kernel_udf
from orderloom.operators.concurrency import run_concurrently

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    normalized_rules = rules.filter(F.col("host") != "").select(
        F.concat(host, path).alias("key"),
        host.alias("host"),
        path.alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~F.col("host").contains("/")
        & F.col("path").rlike(r"^(/|\z)")
    )
    if invalid_rule := normalized_rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"A rule needs a host without '/', a path from '/' and the verdict allow or block: {invalid_rule}"
        )
    return normalized_rules


def _candidate_rule_names(rules: DataFrame) -> Column:
    """Build candidate names from a URL's host suffixes and path prefixes, using only lengths found in the rules."""
    rule_lengths = rules.agg(
        F.collect_set(F.array(F.size(F.split("host", r"\.")), F.length("path")))
    ).first()[0]

    def build_name(lengths: Column) -> Column:
        n_labels, path_length = lengths[0], lengths[1]
        return F.concat(
            F.call_function("substring_index", "host", F.lit("."), -n_labels),
            F.left("path", path_length),
        )

    return F.transform(
        F.from_json(F.lit(json.dumps(rule_lengths)), "array<array<int>>"), build_name
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the name of its best-matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest name takes precedence, with ties broken by the longer host. A rule
    listed with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules
    without a host are ignored, and a null path matches any path.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or lacks ``://`` has an empty host
    and path. Every row is kept and evaluated independently, regardless of length or duplicates. Pages are not shuffled.
    """
    pages, rules = _with_host_and_path(pages), _validate_rules(rules)
    candidate_names = _candidate_rule_names(rules)
    cascades = run_concurrently(
        pages.sparkSession,
        lambda: build_cascade(
            rules, pages.select(F.explode(candidate_names).alias("key")), max_bytes
        ),
        lambda: build_cascade(
            rules.filter(F.col("verdict") == BLOCK), rules, max_bytes
        ),
    )
    matching_rules_udf, blocking_rules_udf = (
        make_kernel_udf(pages.sparkSession, cascade.listed_among, "array<string>")
        for cascade in cascades
    )

    def precedence_key(name: Column) -> Column:
        return F.struct(
            F.length(name),
            F.length(F.substring_index(name, "/", 1)),
            name.alias("name"),
        )

    # Store intermediate values in the output columns, since temporary columns could collide with input columns.
    rule = F.col("rule")
    return (
        pages.withColumn("rule", matching_rules_udf(candidate_names))
        .withColumn("rule", F.array_max(F.transform(rule, precedence_key))["name"])
        .withColumn(
            "verdict", blocking_rules_udf(F.when(rule.isNotNull(), F.array(rule)))
        )
        .withColumn(
            "verdict",
            F.when(rule.isNull(), default)
            .when(F.size("verdict") > 0, BLOCK)
            .otherwise(ALLOW),
        )
    )
