"""Strict parsing of numbers kept as text.

Tick fields arrive as text; only well-formed numbers count. Everything else becomes null, never an
error, so one bad field cannot fail a job (ANSI mode would make a plain cast throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """The number in `text` (spaces trimmed) as DECIMAL(precision, scale), or null if not plain."""
    value = F.trim(_col(text))
    return F.when(value.rlike(PLAIN_DECIMAL), value.try_cast(f"decimal({precision},{scale})"))


def long_or_null(text: Column | str) -> Column:
    """The integer in `text` (spaces trimmed) as BIGINT, or null if not plain or beyond 64 bits."""
    value = F.trim(_col(text))
    return F.when(value.rlike(PLAIN_INTEGER), value.try_cast("bigint"))
