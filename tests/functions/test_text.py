import random

from orderloom.functions.text import WHITE_SPACE, is_email, is_padded, strip, title_case
from tests.builders import evaluate


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    texts = [f"{space}a {space}b{space} " for space in WHITE_SPACE] + [
        "",
        " ",
        "plain",
        "é",
        "\u200bx",
        "x\x1f",
    ]
    assert evaluate(spark, strip, texts) == {
        text: text.strip(WHITE_SPACE) for text in texts
    }


def test_is_padded_detects_leading_or_trailing_whitespace(spark):
    expected = {"a b": False, " a": True, "a\n": True, "\u3000": True, None: None}
    assert evaluate(spark, is_padded, expected) == expected


def test_title_case_capitalizes_after_every_uncased_character(spark):
    rng = random.Random(0)
    texts = [
        "t-shirt men's 4k",
        "",
        "two  SPACES\nand a line",
        "ǆep straße ßa ﬁn",
        "ΟΔΟΣ ΣΑΣ",
        "中a 𐐨𐐀",
        "ab " * 20_000,
    ]
    texts += ["".join(rng.choices("aZéЖ '-4ßǅ中", k=12)) for _ in range(200)]
    assert evaluate(spark, title_case, texts) == {text: text.title() for text in texts}


def test_is_email_requires_single_at_sign_and_dot_inside_domain(spark):
    # Email addresses are synthetic.
    valid = [
        "a@b.c",
        "a@b..c",
        "a@..c",
        "A@B.C\n",
        "é@ü.中",
        "a@" + "b." * 50_000 + "c",
    ]
    invalid = [
        None,
        "",
        "a@b",
        "a@.c",
        "a@b.",
        "a@",
        "@b.c",
        "a@@b.c",
        "a b@c.d",
        " a@b.c",
        "a@b.c\n\n",
        "a@b\xa0.c",
    ]
    assert evaluate(spark, is_email, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
