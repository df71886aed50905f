"""Validation and normalisation expressions used by the loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
_WS = r"[\x09-\x0D\x20]"
# An optional sign and ASCII digits, with white space at either end. Leading
# zeros are split off so the length test below counts significant digits.
_INT_TEXT = rf"^{_WS}*([+-]?)0*([0-9]+){_WS}*\z"
INT_MIN, INT_MAX = -2147483648, 2147483647


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """'' becomes null; other values, null included, pass through."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def is_blank_key(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def strict_int(c: str | Column) -> Column:
    """Parse trimmed, signed ASCII digits into a 32-bit int; else null.

    '12.5', '1,024', 'N/A', '', a full-width digit and values outside the
    32-bit range give null; ' 14' gives 14 and '-3' gives -3.
    """
    c = col(c)
    sign = F.regexp_extract(c, _INT_TEXT, 1)
    digits = F.regexp_extract(c, _INT_TEXT, 2)
    magnitude = F.when(c.rlike(_INT_TEXT) & (F.length(digits) <= 10),
                       digits.try_cast("bigint"))
    value = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def starts_with_ascii_letter(c: str | Column) -> Column:
    return col(c).rlike("^[A-Za-z]")


def starts_with_ascii_digit(c: str | Column) -> Column:
    return col(c).rlike("^[0-9]")


def truncate_postal_code(c: str | Column) -> Column:
    """First five characters; shorter values and null pass unchanged."""
    return F.substring(col(c), 1, 5)


def float_text(c: str | Column) -> Column:
    """A 32-bit float as the shortest text that reads back as it ('-117.39')."""
    return col(c).cast("float").cast("string")


def people_per_doctor(pop: str | Column, doctors: str | Column) -> Column:
    """pop / doctors in double precision, rounded to a 32-bit float.

    Null when pop is null or doctors is 0 (or null).
    """
    return F.try_divide(col(pop).cast("double"), col(doctors).cast("double")).cast("float")


def apportioned_people_per_doctor(pop: str | Column, hospitals: str | Column,
                                  doctors: str | Column) -> Column:
    """pop / (hospitals x doctors): the ZIP's people split equally among its
    hospitals, per doctor of this one.  The product is taken in 64 bits."""
    product = col(hospitals).cast("bigint") * col(doctors).cast("bigint")
    return F.try_divide(col(pop).cast("double"), product.cast("double")).cast("float")
