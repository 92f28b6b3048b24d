"""Typing raw text values into dates, integers and 32-bit floats.

Landed values are text, often dirty (``NA``, ``12.0``, `` 7``, decimal
commas, impossible dates).  Each parser returns NULL for anything it does not
accept instead of failing the job, and works the same whether or not the
session runs in ANSI mode.  All are built-in column expressions, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is exactly eight digits forming a valid yyyyMMdd.
DATE_PATTERN = r"^[0-9]{8}$"
# An integer: optional sign, digits, and an optional '.' followed by digits.
INT_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
INT_PART = r"^([+-]?[0-9]+)"
# Most integers have no other part, which is quicker to see than to cut off.
DIGITS = r"^[+-]?[0-9]+\z"
# An amount: a plain decimal number with '.' as the decimal point.
FLOAT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless eight digits of a real day."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_int(c: Column | str) -> Column:
    """Text to int: the integer part of a plain number, NULL if it does not fit."""
    t = F.trim(_col(c))
    return (F.when(t.rlike(DIGITS), t.try_cast("int"))
            .when(t.rlike(INT_PATTERN), F.regexp_extract(t, INT_PART, 1).try_cast("int")))


def parse_float(c: Column | str) -> Column:
    """Text to a 32-bit float; a decimal comma or other text gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("float"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text to a decimal amount; non-numeric text gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def is_present(c: Column | str) -> Column:
    """A raw value counts as present when non-NULL and not blank."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")
