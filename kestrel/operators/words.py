"""Token counting over text lines.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; case, punctuation and other Unicode spaces are
kept.  Counting explodes tokens and aggregates them in the same stage, so each
task sends one partial count per distinct token to the shuffle and a very
frequent token costs no more than a rare one.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import tokens


def token_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token occurrence, as ``word``."""
    return lines.select(F.explode(tokens(F.col(col))).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)`` for every distinct token."""
    return token_rows(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def adjacent_pairs(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(first_word, second_word, n)``: how often two tokens follow each other
    in a line."""
    words = lines.select(tokens(F.col(col)).alias("words")).where(F.size("words") > 1)
    rest = F.size("words") - 1
    pairs = F.arrays_zip(F.slice("words", F.lit(1), rest).alias("first_word"),
                         F.slice("words", F.lit(2), rest).alias("second_word"))
    return (words.select(F.inline(pairs).alias("first_word", "second_word"))
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")))


def expected_pairs(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the count that chance would give each: its first word's
    pairs times its second word's, divided by all pairs."""
    first = pairs.groupBy("first_word").agg(F.sum("n").alias("as_first"))
    second = pairs.groupBy("second_word").agg(F.sum("n").alias("as_second"))
    total = pairs.agg(F.sum("n").cast("double")).scalar()
    return (pairs.join(first, "first_word").join(second, "second_word")
            .select("first_word", "second_word", "n",
                    (F.col("as_first").cast("double") * F.col("as_second") / total).alias("expected")))


def distinct_words_estimate(lines: DataFrame, col: str = "line",
                            rsd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct tokens (relative standard
    deviation ``rsd``) and the exact token total, in one pass."""
    return token_rows(lines, col).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_tokens"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters.

    Each Arrow batch is counted exactly and merged into the summary; when the
    summary grows past ``capacity`` every counter is lowered by the
    (capacity+1)-th largest and non-positive ones are dropped.  A counter then
    under-counts by at most (partition tokens)/(capacity+1).  The partition's
    token total is emitted on a row with a null word.
    """
    import pandas as pd

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch.column(0)
            total += len(words)
            if len(words) == 0:
                continue
            counts = words.value_counts()
            batch_counts = pd.Series(counts.field("counts").to_numpy(zero_copy_only=False),
                                     index=counts.field("values").to_pylist(), dtype="int64")
            summary = summary.add(batch_counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        words_out = list(summary.index) + [None]
        counts_out = list(summary.to_numpy()) + [total]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words_out, pa.string()), pa.array(counts_out, pa.int64())],
            names=["word", "n_est"])

    return summarize


def frequent_words(lines: DataFrame, col: str = "line", epsilon: float = 0.001) -> DataFrame:
    """Tokens whose count may reach ``epsilon`` of all tokens, with estimates.

    One pass with bounded memory: each partition keeps at most
    ceil(1/epsilon) counters (Misra-Gries) and the summaries are summed by
    token.  Estimates never exceed the true count and fall short of it by less
    than epsilon*T, so keeping estimates of at least epsilon*T returns every
    token with a true count of 2*epsilon*T or more and none below epsilon*T.
    """
    capacity = math.ceil(1.0 / epsilon)
    summaries = token_rows(lines, col).mapInArrow(_misra_gries(capacity),
                                                  "word string, n_est long")
    merged = summaries.groupBy("word").agg(F.sum("n_est").alias("n_est"))
    # The rows without a word hold the partitions' token totals.  What is left
    # by now is at most ``capacity`` rows per partition.
    total = F.max(F.when(F.col("word").isNull(), F.col("n_est"))).over(Window.partitionBy())
    return (merged.withColumn("total", total).where(F.col("word").isNotNull())
            .where(F.col("n_est") >= F.lit(epsilon) * F.col("total"))
            .select("word", "n_est"))
