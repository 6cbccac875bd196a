"""Text predicates and keys used by the marts and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request types whose upper-cased, trimmed text contains this phrase are
# property violations.
PROPERTY_VIOLATION = "PROPERTY VIOLATION"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces only; tabs and other whitespace are kept."""
    return F.trim(_col(c))


def normalize_key(c: Column | str) -> Column:
    """City key: spaces trimmed, full Unicode upper case ('ß' becomes 'SS')."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after trimming spaces (a tab is not blank)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def non_blank(*cols: Column | str) -> Column:
    """AND of ``c IS NOT NULL AND trim(c) <> ''`` over all columns."""
    cond = F.lit(True)
    for c in cols:
        c = _col(c)
        cond = cond & c.isNotNull() & (F.trim(c) != F.lit(""))
    return cond


def matches_category(c: Column | str, phrase: str = PROPERTY_VIOLATION) -> Column:
    """Upper-cased, trimmed text contains ``phrase``; NULL stays NULL (false)."""
    return F.upper(F.trim(_col(c))).contains(phrase)


def kpi_label(c: Column | str, currency: bool = False) -> Column:
    """Whole number with thousands separators, rounded half to even.

    ``format_number`` rounds half-even, so 2.5 gives '2' and 250000.5 gives
    '250,000'. Currency labels get a leading '$'.
    """
    text = F.format_number(_col(c).cast("double"), 0)
    return F.concat(F.lit("$"), text) if currency else text
