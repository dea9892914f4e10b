"""Text expressions: tokens, profiles, contact extraction, letter counts, labels.

All of these are built-in Spark expressions (regular expressions run in the
JVM with Java's engine), so they stay inside whole-stage generated code.
``(?U)`` makes ``\\s``, ``\\d`` and ``\\w`` follow Unicode, as Python's do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters that are not Unicode white space.
WORD_PATTERN = r"(?U)[^\s]+"
# Hyphenated phone number ddd-ddd-dddd; any Unicode decimal digit counts.
PHONE_PATTERN = r"(?U)\d{3}-\d{3}-\d{4}"
# E-mail address, ASCII classes only.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# Characters that end a sentence.
SENTENCE_MARKS = r"[.!?]"
VOWELS = ("a", "e", "i", "o", "u")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: str | Column) -> Column:
    """Array of the words of ``text``, in order (empty for empty text)."""
    return F.regexp_extract_all(_c(text), F.lit(WORD_PATTERN), 0)


def first_match(text: str | Column, pattern: str) -> Column:
    """Leftmost match of ``pattern``; NULL when there is none."""
    return F.regexp_substr(_c(text), F.lit(pattern))


def all_matches(text: str | Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right."""
    return F.regexp_extract_all(_c(text), F.lit(pattern), 0)


def count_substring(text: str | Column, term: str) -> Column:
    """Non-overlapping occurrences of ``term`` as a plain substring."""
    if not term:
        return F.lit(0)
    t = _c(text)
    return ((F.length(t) - F.length(F.replace(t, F.lit(term), F.lit("")))) / len(term)).cast("int")


def first_longest(items: Column) -> Column:
    """The first element of greatest length (in code points); NULL for an empty array."""
    return F.aggregate(items, F.get(items, 0),
                       lambda acc, w: F.when(F.length(w) > F.length(acc), w).otherwise(acc))


def title_case_runs(text: str | Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter (digits included) ends a run, as Python's ``str.title``
    does. Runs are found before any letter changes, as some letters change
    into several characters.
    """
    pieces = F.regexp_extract_all(_c(text), F.lit(r"(?U)\p{L}+|[^\p{L}]+"), 0)
    fixed = F.transform(pieces, lambda p: F.when(p.rlike(r"^\p{L}"), F.initcap(p)).otherwise(p))
    return F.array_join(fixed, "")
