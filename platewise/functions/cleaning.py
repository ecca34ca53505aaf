"""Cleaning raw order-app and courier-app text into typed values.

Every function maps Column -> Column, never raises on bad input, and is
case-sensitive: the apps always send markers and units in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.numeric import EXACT_DECIMAL

# Spellings of "no topping change" in the order app, besides SQL NULL.
MISSING_LIST_MARKERS = ("null",)
# Spellings of "not cancelled" in the courier app, besides SQL NULL.
NOT_CANCELLED_MARKERS = ("", "null", "NaN")
# Spellings of "not picked up" in the courier app, besides SQL NULL.
NOT_PICKED_UP_MARKERS = ("null",)

# A decimal distance, optionally followed by blanks and the unit "km"
# (\z anchors at the very end; Java's $ would also accept a final newline).
DISTANCE_PATTERN = r"^([0-9]+(?:\.[0-9]+)?) *(?:km)?\z"
# A whole number of minutes, optionally followed by blanks and a known unit.
DURATION_PATTERN = r"^([0-9]+) *(?:mins|minutes|minute)?\z"
# The courier app's pickup timestamp layout.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def clean_list(c: Column) -> Column:
    """Topping list with NULL and the missing markers turned into ''."""
    return F.when(c.isNull() | c.isin(*MISSING_LIST_MARKERS), F.lit("")).otherwise(c)


def clean_cancellation(c: Column) -> Column:
    """Cancellation text, NULL exactly when the order was delivered."""
    return F.when(c.isin(*NOT_CANCELLED_MARKERS), F.lit(None).cast("string")).otherwise(c)


def is_delivered(raw_cancellation: Column) -> Column:
    """True when a raw cancellation value means the order was delivered."""
    return raw_cancellation.isNull() | raw_cancellation.isin(*NOT_CANCELLED_MARKERS)


def parse_pickup(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as timestamp_ntz; NULL for anything else."""
    return F.when(c.rlike(PICKUP_PATTERN), c.try_cast("timestamp_ntz"))


def _matched(c: Column, pattern: str) -> Column:
    """The number in a text that matches ``pattern``, else NULL.  Casting '' instead
    would raise and catch an error in every such row, which is slow."""
    return F.nullif(F.regexp_extract(F.trim(c), pattern, 1), F.lit(""))


def distance_decimal(c: Column) -> Column:
    """Distance text in km as an exact decimal; NULL for other units or junk."""
    return _matched(c, DISTANCE_PATTERN).try_cast(EXACT_DECIMAL)


def parse_distance(c: Column) -> Column:
    """Distance text in km as a double; NULL for other units or junk."""
    return _matched(c, DISTANCE_PATTERN).try_cast("double")


def parse_duration(c: Column) -> Column:
    """Duration text in whole minutes as an int; NULL for unknown units or junk."""
    return _matched(c, DURATION_PATTERN).try_cast("int")


def list_pieces(c: Column) -> Column:
    """Array of the comma-separated pieces of a cleaned list, each trimmed.

    The empty list '' yields one piece ''.
    """
    return F.transform(F.split(c, ","), lambda piece: F.trim(piece))
