"""Licence-plate normalisation as column expressions.

Two plate formats are valid: the old one, three letters and four digits
(AAA9999), and the regional one, three letters, a digit, a letter and two
digits (AAA9A99).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid plate shapes, old format then regional format.
OLD_PLATE = "^[A-Z]{3}[0-9]{4}\\z"
REGIONAL_PLATE = "^[A-Z]{3}[0-9][A-Z][0-9]{2}\\z"


def queue_key(raw: Column) -> Column:
    """Key a plate is queued under: hyphens removed, outer spaces trimmed, upper-case.

    Inner spaces are kept, as the operational sources deliver them.
    """
    return F.upper(F.trim(F.regexp_replace(raw, "-", "")))


def usable_queue_key(key: Column, max_len: int = 10) -> Column:
    """True for non-blank keys of 7 to ``max_len`` characters."""
    n = F.length(key)
    return key.isNotNull() & (n >= 7) & (n <= max_len)


def compact_plate(raw: Column) -> Column:
    """Plate with every '-' and space removed, upper-cased."""
    return F.upper(F.translate(raw, "- ", ""))


def valid_plate(raw: Column) -> Column:
    """The compact plate when it has a valid shape, else null."""
    p = compact_plate(raw)
    return F.when(p.rlike(OLD_PLATE) | p.rlike(REGIONAL_PLATE), p)


def display_plate(valid: Column) -> Column:
    """'ABC1D23' -> 'ABC-1D23'."""
    return F.when(valid.isNotNull(), F.concat(F.substring(valid, 1, 3), F.lit("-"),
                                              F.substring(valid, 4, 100)))
