"""Text cleaning and token helpers, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaner: a-z, 0-9 and Unicode white space.
_DROP = r"(?U)[^a-z0-9\s]"
_STRIP = r"(?U)^\s+|\s+\z"


def normalize_text(col: str | Column) -> Column:
    """Lower-case, delete everything but a-z, 0-9 and white space, strip both ends.

    Accented and other non-ASCII letters are deleted, not transliterated;
    inner runs of white space stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(F.lower(c), _DROP, ""), _STRIP, "")


def split_pieces(col: str | Column) -> Column:
    """Split on the single space character; runs of spaces give empty pieces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def add_suffix(col: str | Column, suffix: str = "s") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c, F.lit(suffix))


def token_length(col: str | Column) -> Column:
    """Length in characters (code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c)


def ascii_digits_only(col: str | Column) -> Column:
    """True when the text is non-empty and made only of the characters 0-9."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A[0-9]+\z")


def ascii_digits(col: str | Column) -> Column:
    """All ASCII digits of the text in order; empty when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")
