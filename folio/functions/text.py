"""Text expressions: stripping, labels, whitespace splits and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a line is stripped of at both ends: Unicode white space plus the
# separators 0x1C to 0x1F, which the dump format also treats as white space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex class, for splitting on runs of white space.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"

# An optional sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip(col: Column) -> Column:
    """Remove white space from both ends (``trim`` alone leaves tabs and CR)."""
    return F.btrim(col, F.lit(WHITESPACE))


def split_ws(col: Column) -> Column:
    """Split on runs of white space."""
    return F.split(col, WS_RUN)


def label_value(line: Column, label: str) -> Column:
    """Text after ``label`` and before any second occurrence of it, stripped.

    ``title: Maps Subtitle: X`` gives ``Maps Sub``: the value ends where the label
    text occurs again.
    """
    return strip(F.split_part(line, F.lit(label), F.lit(2)))


def strict_long(text: Column) -> Column:
    """A bigint from an optional sign and ASCII digits; NULL for anything else or overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """An int from an optional sign and ASCII digits; NULL for anything else or overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def int_overflow(text: Column) -> Column:
    """True when the text is an integer literal that does not fit an int."""
    return text.rlike(INTEGER_TEXT) & text.try_cast("int").isNull()
