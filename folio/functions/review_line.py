"""The review line pattern of the catalogue dump.

A review line reads ``2001-1-5  cutomer: C1  rating: 5  votes: 10  helpful: 9``. It is
searched anywhere in the line, case-insensitively; both the misspelt ``cutomer:`` and
``customer:`` are accepted, month and day may have one or two digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import WS_CLASS

_WS = WS_CLASS
_NON_WS = r"[^\s\x1c-\x1f]"
# Groups: 1 date, 2 customer id, 3 rating, 4 votes, 5 helpful.
REVIEW_BODY = (
    rf"([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}){_WS}+(?:cutomer|customer):{_WS}*({_NON_WS}+)"
    rf"{_WS}+rating:{_WS}*([0-9]+){_WS}+votes:{_WS}*([0-9]+){_WS}+helpful:{_WS}*([0-9]+)"
)
REVIEW_PATTERN = "(?iU)" + REVIEW_BODY
REVIEW_EXACT = "(?iU)^" + REVIEW_BODY + "$"
# A line mentioning the customer label, which is reported when it fails to match.
CUSTOMER_LABEL = r"(?iU)cu(?:s)?tomer:"


def review_match(line: Column) -> Column:
    """The first match of the review pattern in the line, or ``""``."""
    return F.regexp_extract(line, REVIEW_PATTERN, 0)


def review_group(match: Column, group: int) -> Column:
    """Group ``group`` of a full review match."""
    return F.regexp_extract(match, REVIEW_EXACT, group)


def review_date(text: Column) -> Column:
    """A real calendar date from ``yyyy-M-d`` text with year at least 1, else NULL."""
    parsed = F.try_to_date(text, "yyyy-M-d")
    return F.when(F.year(parsed) >= 1, parsed)
