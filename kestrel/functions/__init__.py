"""Column expressions shared by the operators.  All of them are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""

from kestrel.functions.numbers import (
    DECIMAL_PATTERN, day_of, decimal_or_null, is_decimal, round_half_up, strip_blanks, year_of)
from kestrel.functions.text import TOKEN_SEPARATORS, tokens

__all__ = [
    "DECIMAL_PATTERN", "day_of", "decimal_or_null", "is_decimal", "round_half_up", "strip_blanks",
    "year_of", "TOKEN_SEPARATORS", "tokens",
]
