"""Text scalars: composing, cleaning and tokenising article text.

Every function maps Columns to a Column so Catalyst keeps the work inside
whole-stage code generation; no Python runs per row.

Regex dialect notes. Spark uses Java regular expressions and the SQL oracle
uses RE2; Python's ``\\s`` is Unicode-aware while Java's is not. ``WS`` below is
the body of a character class that matches exactly the code points Python's
``str.isspace`` accepts, in both Java and RE2, so cleaning behaves the same for
no-break spaces, line separators and friends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character-class body equal to Python's Unicode white space.
WS = "\\t-\\r\\x1c-\\x20\\x85\\p{Z}"

# Letters the cleaner keeps: the Russian alphabet and ASCII letters.
RUSSIAN_LETTERS = "а-яА-ЯёЁ"
ASCII_LETTERS = "a-zA-Z"
DEFAULT_ALPHABET = RUSSIAN_LETTERS + ASCII_LETTERS

# A tag is '<', anything but '>' or a line feed, then '>' (a tag may span '\r').
TAG_PATTERN = "<[^>\\n]*>"
# A URL is 'http' (case-sensitive) followed by non-white characters.
URL_PATTERN = "http[^" + WS + "]+"
WS_RUN_PATTERN = "[" + WS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_text(title: Column | str, description: Column | str) -> Column:
    """Title, one space, description; a NULL field reads as ''. Nothing is trimmed."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(description), F.lit("")))


def clean_text(text: Column | str, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Delete tags, URLs and every character outside ``alphabet`` and white space,
    lower-case, collapse white-space runs into one space and trim.

    Matches are deleted, not replaced by a space, so 'из-за' becomes 'изза';
    entities are not decoded. NULL input gives ''.
    """
    c = F.coalesce(_col(text), F.lit(""))
    c = F.regexp_replace(c, TAG_PATTERN, "")
    c = F.regexp_replace(c, URL_PATTERN, "")
    c = F.regexp_replace(c, "[^" + alphabet + WS + "]", "")
    c = F.lower(c)
    c = F.regexp_replace(c, WS_RUN_PATTERN, " ")
    return F.trim(c)


def tokenize(cleaned: Column | str) -> Column:
    """Maximal runs of non-space characters, in order; '' gives an empty list."""
    return F.filter(F.split(_col(cleaned), " "), lambda t: t != "")


def split_words(text: Column | str) -> Column:
    """Words of a text separated by any white space; '' or NULL gives []."""
    return F.filter(F.split(F.coalesce(_col(text), F.lit("")), WS_RUN_PATTERN),
                    lambda t: t != "")


def join_tokens(tokens: Column | str) -> Column:
    """Token list to one space-joined string; an empty list gives ''."""
    return F.coalesce(F.array_join(_col(tokens), " "), F.lit(""))


def drop_words(tokens: Column | str, words: list[str]) -> Column:
    """Remove every element equal to one of ``words`` (exact, case-sensitive),
    keeping the order and repeats of the rest."""
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def normalize_rubric(category: Column | str) -> Column:
    """NULL as 'nan', lower case, white-space runs to one space, trimmed."""
    c = F.lower(F.coalesce(_col(category), F.lit("nan")))
    return F.trim(F.regexp_replace(c, WS_RUN_PATTERN, " "))


def has_visible_text(text: Column | str) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(_col(text), F.lit("")).rlike("[^" + WS + "]")
