"""Small synthetic test corpora built from random syllables and edge-case strings."""

import random

from pyspark.sql import functions as F

from orderloom.sources.tables import literal_table

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "to",
    "su",
    "vel",
    "da",
    "ni",
    "por",
    "é",
    "shi",
    "bu",
    "gan",
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "text_hash",
    "position",
    "digest",
    "group",
    "key",
    "finding",
    "document",
    "shingle",
    "id",
    "odd.name",
]

EDGE_CASE_TEXTS = [None, "", " \t\n ", "one", "\0", "日本語 😀"]


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def with_colliding_columns(df):
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def documents(spark, rows):
    """Create a two-partition DataFrame of IDs and texts, with the colliding columns added."""
    return with_colliding_columns(
        literal_table(spark, list(rows), "doc_id long, text string")
    ).repartition(2)


def collect_and_check_passthrough(df):
    """Collect the rows and assert that the colliding columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def shingle_set(words, width=5):
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )
