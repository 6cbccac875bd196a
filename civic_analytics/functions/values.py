"""Typed reads of feed attributes held in a VARIANT feature.

Feed values arrive with drifting types: numbers, numeric text, 'n/a', epoch
milliseconds as numbers or text, several timestamp spellings. These helpers
read them without failing the query (ANSI mode stays on) and without
depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text, optionally signed, with an optional exponent and
# surrounding spaces. Anything else ('n/a', '1d', '1_000', 'NaN') is not a number.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DIGITS_ONLY = r"^[0-9]+$"
# ISO date and time, 'T' or space between, optional fraction, optional zone.
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# Largest epoch millisecond that is still in year 9999.
MAX_EPOCH_MILLIS = 253402300799999

EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def has_attributes(record: Column | str) -> Column:
    """The feature holds an 'attributes' key; JSON null counts as present."""
    return F.try_variant_get(_col(record), "$.attributes", "variant").isNotNull()


def attribute(attrs: Column | str, name: str) -> Column:
    """One attribute as a VARIANT; a missing key is NULL. Names are case-sensitive."""
    return F.try_variant_get(_col(attrs), _path(name), "variant")


def attribute_text(attrs: Column | str, name: str) -> Column:
    """Attribute value as text: strings as is, numbers as decimal text, JSON null as NULL."""
    return F.try_variant_get(_col(attrs), _path(name), "string")


def first_attribute(attrs: Column | str, *aliases: str) -> Column:
    """Text of the first alias whose value is not NULL, before any cast."""
    return F.coalesce(*[attribute_text(attrs, a) for a in aliases])


def try_decimal_double(text: Column | str) -> Column:
    """Decimal text as double; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), negative when end is earlier.

    Subtracting zone-less timestamps gives a day-time interval with no time
    zone involved; its fields are summed. Conversions through epoch
    microseconds would pass through the session zone and shift intervals
    that touch a daylight-saving change.
    """
    iv = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def epoch_micros(at: Column | str) -> Column:
    """Whole microseconds from 1970 to a TIMESTAMP_NTZ, with no time zone involved."""
    iv = _col(at) - F.lit(EPOCH).cast("timestamp_ntz")
    minutes = (F.extract(F.lit("DAY"), iv) * F.lit(24).cast("long") + F.extract(F.lit("HOUR"), iv)) * 60 + F.extract(F.lit("MINUTE"), iv)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long")


def with_default(c: Column | str, value) -> Column:
    """A missing (NULL) value becomes ``value``; blanks are kept."""
    return F.coalesce(_col(c), F.lit(value))


def try_number(text: Column | str) -> Column:
    """Decimal text as a whole number (half rounded away from zero), else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("decimal(38,0)"))


def try_timestamp(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd[ T]HH:mm:ss[.fff]`` text (zone dropped) or ``MM/dd/yyyy`` as TIMESTAMP_NTZ, else NULL."""
    t = _col(text)
    iso = F.concat(
        F.regexp_extract(t, ISO_TIMESTAMP, 1), F.lit(" "), F.regexp_extract(t, ISO_TIMESTAMP, 2)
    ).try_cast("timestamp_ntz")
    us = F.concat(
        F.regexp_extract(t, US_DATE, 3),
        F.lit("-"),
        F.lpad(F.regexp_extract(t, US_DATE, 1), 2, "0"),
        F.lit("-"),
        F.lpad(F.regexp_extract(t, US_DATE, 2), 2, "0"),
        F.lit(" 00:00:00"),
    ).try_cast("timestamp_ntz")
    return F.when(t.rlike(ISO_TIMESTAMP), iso).when(t.rlike(US_DATE), us)


def epoch_millis_to_timestamp(digits: Column | str) -> Column:
    """Digits-only text as epoch milliseconds, read as UTC wall clock.

    Pure arithmetic on a zone-less timestamp, so the session time zone plays
    no part. Values beyond year 9999 give NULL instead of an overflow error.
    """
    n = _col(digits).try_cast("decimal(38,0)")
    return F.when(
        n <= F.lit(MAX_EPOCH_MILLIS),
        F.timestamp_add("MILLISECOND", n.cast("long"), F.lit(EPOCH).cast("timestamp_ntz")),
    )


def flexible_timestamp(text: Column | str) -> Column:
    """Parse the timestamp spellings that feeds use into TIMESTAMP_NTZ.

    * digits only: epoch milliseconds, UTC wall clock;
    * ISO ``yyyy-MM-dd[ T]HH:mm:ss[.SSS]`` with any zone suffix dropped;
    * ``MM/dd/yyyy``: midnight of that day;
    * anything else ('N/A', '', other formats): NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DIGITS_ONLY), epoch_millis_to_timestamp(t)).otherwise(try_timestamp(t))
