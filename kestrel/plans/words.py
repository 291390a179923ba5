"""Token counting jobs over the ``corpus_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ordering, words
from kestrel.plans.common import job_dir, materialize
from kestrel.sources import sinks
from kestrel.sources.tables import read_corpus_lines


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(read_corpus_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    counts = words.word_count(read_corpus_lines(spark, folder))
    top = ordering.top_k(counts, [F.col("n").desc(), F.col("word").asc()], k, pos_col="rank")
    return top.select("rank", "word", "n")


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole word-count job: count every token and write ``word<TAB>n`` lines."""
    out = job_dir(spark, "word_count_report")
    counts = materialize(words.word_count(read_corpus_lines(spark, folder)), f"{out}/counts")
    sinks.write_word_counts(counts, f"{out}/counts_text")
    return counts


def approx_top_words(spark: SparkSession, folder: str, epsilon: float = 0.001) -> DataFrame:
    return words.frequent_words(read_corpus_lines(spark, folder), epsilon=epsilon)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.distinct_words_estimate(read_corpus_lines(spark, folder))


def adjacent_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which words follow each other, how often, and how often chance alone
    would bring them together."""
    out = job_dir(spark, "adjacent_word_pairs")
    return words.expected_pairs(materialize(words.adjacent_pairs(read_corpus_lines(spark, folder)),
                                            f"{out}/pairs"))


# Reference SQL (DuckDB dialect) stating what the exact token jobs return.

WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines) t
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) c
ORDER BY n DESC, word
LIMIT 100
"""

ADJACENT_WORD_PAIRS_SQL = r"""
WITH words AS (
    SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS w FROM corpus_lines),
pairs AS (
    SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS n
    FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words) p
    GROUP BY ALL)
SELECT first_word, second_word, n,
       CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) * sum(n) OVER (PARTITION BY second_word)
           / sum(n) OVER () AS expected
FROM pairs
"""
