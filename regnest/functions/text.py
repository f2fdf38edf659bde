"""Column expressions for register text: dates as written, stripping, numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space in the Unicode sense, plus the ASCII separator
# controls \x1c-\x1f that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def date_as_written(c: Column | str) -> Column:
    """The calendar date in the first ten characters of an ISO text, or null.

    The zone suffix is ignored on purpose: ``2021-01-01T00:30:00+01:00`` is a
    2021 date, whatever the session time zone.  Anything that is not a valid
    ``yyyy-MM-dd`` prefix gives null instead of an error.
    """
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def year_as_written(c: Column | str) -> Column:
    """Calendar year of ``date_as_written``; null when the text is not a date."""
    return F.year(date_as_written(c))


def in_year(c: Column | str, year: int) -> Column:
    """True when the text's written date falls in ``year``; false for null or bad dates."""
    return F.coalesce(year_as_written(c) == F.lit(year), F.lit(False))


def decimal_or_null(c: Column | str) -> Column:
    """Stripped text read as a double when it is a plain decimal number, else null."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def exact_decimal_or_null(c: Column | str, precision: int = 38, scale: int = 6) -> Column:
    """Stripped text read as ``decimal(precision, scale)`` when it is a plain decimal number."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def first_or_null(arr: Column | str) -> Column:
    """First element of an array, null for a null or empty array (never an error)."""
    return F.get(_col(arr), 0)


def non_empty(arr: Column | str) -> Column:
    """True for an array with at least one element."""
    return F.coalesce(F.size(_col(arr)), F.lit(0)) > 0
