"""Unicode-aware string expressions. Spark's ``trim`` and ``initcap`` recognise only the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Possessive quantifiers prevent backtracking, keeping the match linear in the length of the address.
_EMAIL_PATTERN = r"(?U)\A[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\n?\z"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace. Most strings start and end with visible ASCII and skip the slower ``btrim``."""
    starts_visible, ends_visible = (
        F.ascii(part).between(ord("!"), ord("~")) for part in (text, text.substr(-1, 1))
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return strip(text) != text


def _capitalise(run: Column) -> Column:
    """Capitalise a run, using the much slower ``initcap`` only for non-ASCII, where title and upper case can differ."""
    ascii_capitalised = F.concat(
        F.upper(run.substr(1, 1)), F.lower(F.substr(run, F.lit(2)))
    )
    return F.when(F.octet_length(run) == F.length(run), ascii_capitalised).otherwise(
        F.initcap(run)
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so that ``t-shirt men's 4k`` becomes ``T-Shirt Men'S 4K``."""
    runs = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_CHARS}]++|[^{_CASED_CHARS}]++"), 0
    )
    return F.array_join(F.transform(runs, _capitalise), "")


def is_email(text: Column) -> Column:
    """Return whether the text matches ``x@y.z``, with one ``@`` and no whitespace except an optional trailing newline.

    Null-safe: a missing address is treated as invalid.
    """
    return F.coalesce(text.rlike(_EMAIL_PATTERN), F.lit(False))
