"""Typed readings of feed field texts, as built-in column expressions.

Field texts stay strings through the flagship job; analytic jobs read them into real types with
these rules and never clip or check values for plausibility.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's event-time form, e.g. '2020-10-05 18:03:04 UTC'.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"

# A JSON number: optional minus, digits without a leading zero, optional fraction and exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Four ASCII digits, e.g. a birth year.
FOUR_DIGITS = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """The timestamp of text in the exact form ``yyyy-MM-dd HH:mm:ss UTC`` that is a real time, else NULL.

    The zone is parsed from the text, so the result does not depend on the session time zone.
    """
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_FORM), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss z")))


def json_number(text: Column | str) -> Column:
    """The double value of text written as a JSON number ('12.50' is 12.5, '-1' is -1), else NULL."""
    t = _col(text)
    return F.when(t.rlike(JSON_NUMBER), t.try_cast("double"))


def four_digit_int(text: Column | str) -> Column:
    """The integer of text made of exactly four ASCII digits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(FOUR_DIGITS), t.cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Distinct genres of a comma-separated text: pieces trimmed of white space, empty pieces dropped, case kept."""
    pieces = F.transform(F.split(_col(genres), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
