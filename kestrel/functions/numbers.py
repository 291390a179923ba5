"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
# "$" would also match before a line separator that ends the text.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_BLANKS = " \t\n\x0b\f\r"


def strip_blanks(c: Column) -> Column:
    """Remove surrounding ASCII blanks (other spaces, such as U+00A0, stay)."""
    return F.trim(c, F.lit(ASCII_BLANKS))


def is_decimal(c: Column) -> Column:
    """True when the text, ignoring surrounding blanks, is a decimal number;
    false for null."""
    return F.coalesce(strip_blanks(c).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(c: Column) -> Column:
    """The number written in ``c``, or null when it is not a decimal number."""
    return F.when(is_decimal(c), strip_blanks(c).try_cast("double"))


def year_of(date_text: Column) -> Column:
    """Integer year from the first four characters of a ``yyyymmdd`` string,
    null unless they are four digits."""
    head = F.substring(date_text, 1, 4)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int"))


def day_of(date_text: Column) -> Column:
    """The day written as ``yyyymmdd``, null unless it is a real one from year 1 on."""
    return F.when(date_text.rlike(r"\A[0-9]{8}\z") & ~date_text.startswith("0000"),
                  F.try_to_date(date_text, "yyyyMMdd"))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round with exact halves going toward positive infinity
    (0.125 -> 0.13, -86.125 -> -86.12), as ``floor(x * 10^p + 0.5) / 10^p``.
    Numbers too large to have that many decimals stay as they are."""
    scale = float(10 ** places)
    rounded = F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(c) < F.lit(2.0 ** 52 / scale), rounded).otherwise(c)
