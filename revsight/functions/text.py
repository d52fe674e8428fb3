"""Text column expressions: lengths, word counts, blanks and normalisation.

All run inside the JVM as Spark SQL expressions. White space is Unicode
white space (no-break space, line breaks and the like) plus the four ASCII
information separators that Python's ``str.split`` also treats as spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"\s\x1c-\x1f"
WORD_PATTERN = rf"(?U)[^{SPACE_CLASS}]+"
NON_SPACE_PATTERN = rf"(?U)[^{SPACE_CLASS}]"
EDGE_SPACE_PATTERN = rf"(?U)^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$"
SPACE_RUN_PATTERN = rf"(?U)[{SPACE_CLASS}]+"
# Everything that is neither a letter, a digit nor white space.
PUNCTUATION_PATTERN = rf"(?U)[^\p{{L}}\p{{N}}{SPACE_CLASS}]"

# Stop words removed by the text cleaner, as listed by the project.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "i", "in", "is", "it",
    "my", "of", "on", "or", "so", "that", "the", "this", "to", "was", "with",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters; null stays null."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN))


def char_count(c) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c))


def is_blank(c) -> Column:
    """True when the text holds no character other than white space."""
    return ~_col(c).rlike(NON_SPACE_PATTERN)


def strip_spaces(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def title_and_body(title="reviews_title", body="reviews_text") -> Column:
    """Title, one space and body; a null part counts as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def clean_words(c, stop_words=STOP_WORDS) -> Column:
    """Lower-cased words without punctuation or stop words, as an array."""
    stripped = F.regexp_replace(F.lower(_col(c)), PUNCTUATION_PATTERN, "")
    pieces = F.split(stripped, SPACE_RUN_PATTERN)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(pieces, lambda w: (F.length(w) > 0) & ~F.array_contains(stops, w))


# Tokens of two or more word characters, lower-cased, for TF-IDF.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def tokens(c) -> Column:
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def bigrams(tok: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.size(tok)
    return F.when(n >= 2, F.zip_with(F.slice(tok, 1, n - 1), F.slice(tok, 2, n - 1),
                                     lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(F.array().cast("array<string>"))
