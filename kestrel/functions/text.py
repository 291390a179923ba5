"""Text splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Other Unicode spaces (such as U+00A0) are token characters.
TOKEN_SEPARATORS = "[ \t\n\r\f]+"


def tokens(line: Column) -> Column:
    """Array of the maximal runs of non-separator characters in ``line``."""
    return F.filter(F.split(line, TOKEN_SEPARATORS), lambda t: t != "")
