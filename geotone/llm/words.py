"""Words as every text operator here counts them: runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL and for text without a word.

    One pass reduces each word to its first character, so no array is built.
    """
    initials = F.regexp_replace(text, rf"([^{SPACE}])[^{SPACE}]*+|[{SPACE}]++", "$1")
    return F.coalesce(F.length(initials), F.lit(0)).cast("long")


def word_array(text: Column) -> Column:
    """The words in order; an empty array for NULL and for text without a word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def ascii_lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with only A-Z lowered, for use inside tasks."""
    return text.encode("utf-8", "replace").lower().split() if text else []
