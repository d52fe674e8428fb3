"""Column expressions over document texts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space; a gap is a run of it.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def full_text(documents: DataFrame, column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(documents[column].cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; 0 for an empty text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, whatever the script; pure ASCII takes the fast built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
