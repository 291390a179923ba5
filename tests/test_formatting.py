import os
import zlib
from decimal import Decimal
from pyspark.sql import functions as F

from kestrel.functions import round_half_up


def java_text(x: float) -> str:
    """Shortest round-trip digits (Python's repr) in Java's layout."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exp = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    point = len("".join(map(str, Decimal(repr(abs(x))).as_tuple()[1]))) + exp
    neg = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{neg}0.{'0' * -point}{digits}"
        whole = digits[:point].ljust(point, "0")
        frac = digits[point:] or "0"
        return f"{neg}{whole}.{frac}"
    return f"{neg}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.125,), (-86.125,), (2.675,), (-0.005,)], "x double")
    got = [r.r for r in df.select(round_half_up(F.col("x")).alias("r")).collect()]
    assert got[:2] == [0.13, -86.12]


def test_large_means_keep_their_value(spark):
    from kestrel.functions.numbers import round_half_up

    row = spark.range(1).select(round_half_up(F.lit(1e20)), round_half_up(F.lit(-86.125))).first()
    assert tuple(row) == (1e20, -86.12)
