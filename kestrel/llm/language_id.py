"""Language identification: words first, character n-grams for the rest.

A known word adds its log frequency in each language.  An unseen word is
scored by its character n-grams: the longest that any language knows, down to
single characters, one after the other.  The language with the highest
total wins.

Frequencies are counted by Spark over all training texts.  The model keeps
the most frequent words and n-grams of each language, with their counts in all
languages.  The word list grows with the square root of the corpus, from
``WORDS`` a language; this bounds what every worker holds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kestrel.llm.texts import map_texts, small_batches
from kestrel.session import run_dir

WORDS, GRAMS, LONGEST = 20_000, 20_000, 4
#: Words kept for each unit of the square root of a language's running words.
_WORDS_BY_ROOT = 5
UNKNOWN = "und"
#: Different words that a task counts before it hands them on.
_REMEMBERED = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # The pattern takes numbers such as a half or a circled one for letters.
    return ["".join(run) for word in found for letters, run in groupby(word, str.isalpha) if letters]


def _grams(word: str) -> Iterator[str]:
    marked = f" {word} "
    for n in range(1, LONGEST + 1):
        for i in range(len(marked) - n + 1):
            yield marked[i:i + n]


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map a piece to its row of ``scores``, the log
    frequencies in the order of ``languages``."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def pieces(self, word: str) -> list[int]:
        """Rows of an unseen word's n-grams: from its start, the longest one
        that is known, then the same for the rest."""
        marked, grams, found, at = f" {word} ", self.grams, [], 0
        while at < len(marked):
            for n in range(LONGEST, 0, -1):
                if (row := grams.get(marked[at:at + n])) is not None:
                    found.append(row)
                    break
            at += n
        return found

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its share of the likelihood; ``und`` and 0 for a
        text without letters or a model without languages."""
        words = Counter(words_of(text))
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, n in words.items():
            if (row := self.words.get(word)) is not None:
                rows.append(row)
                weights.append(n)
            elif own := self.pieces(word):
                rows += own
                weights += [n / len(own)] * len(own)
        total = np.array(weights, float) @ self.scores[np.array(rows, int)]
        likelihood = np.exp(total - total.max())
        best = int(likelihood.argmax())
        return self.languages[best], float(likelihood[best] / likelihood.sum())


def _frequencies(rows: list, languages: list[str], totals: list[int]) -> tuple[list[str], np.ndarray]:
    """Pieces and their smoothed log frequencies from ``(lang, piece, n)`` rows
    and the count of all pieces in each language."""
    place = {lang: i for i, lang in enumerate(languages)}
    names = {piece: i for i, piece in enumerate(dict.fromkeys(r.piece for r in rows))}
    counts = np.full((len(names), len(languages)), 0.5)
    for row in rows:
        counts[names[row.piece], place[row.lang]] += row.n
    return list(names), np.log(counts / (np.array(totals) + 0.5 * len(names)))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of all rows that have a text and a language."""

    def counts(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, own in words.items():
            grams: Counter = Counter()
            for word, n in own.items():
                for gram in _grams(word):
                    grams[gram] += n
            for is_word, pieces in ((True, own), (False, grams)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(pieces), pa.string()), pa.array([is_word] * len(pieces)),
                     pa.array(pieces.keys(), pa.string()), pa.array(pieces.values(), pa.int64())],
                    ["lang", "is_word", "piece", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, words.values())) > _REMEMBERED:
                yield from counts(words)
                words = {}
        yield from counts(words)

    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "language_counts")
    (small_batches(docs).select(lang_col, text_col).dropna()
     .mapInArrow(count, "lang string, is_word boolean, piece string, n long")
     .groupBy("lang", "is_word", "piece").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts"))
    counted = spark.read.parquet(f"{path}/counts")
    totals = {(r.lang, r.is_word): r.n for r in
              counted.groupBy("lang", "is_word").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    n_words = max(WORDS, _WORDS_BY_ROOT * math.isqrt(
        max((n for (_, is_word), n in totals.items() if is_word), default=0)))
    best = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "piece")
    top = (counted.withColumn("place", F.row_number().over(best))
           .where(F.col("place") <= F.when(F.col("is_word"), n_words).otherwise(GRAMS))
           .where(F.col("place") <= max(n_words, GRAMS)).select("is_word", "piece").distinct())
    # A piece that one language keeps needs its count in all of them.
    rows = counted.join(top, ["is_word", "piece"]).collect()
    (words, word_scores), (grams, gram_scores) = (
        _frequencies([r for r in rows if r.is_word == w], languages,
                     [totals.get((lang, w), 0) for lang in languages]) for w in (True, False))
    return LanguageModel(languages, {w: i for i, w in enumerate(words)},
                         {g: len(words) + i for i, g in enumerate(grams)},
                         np.vstack([word_scores, gram_scores]))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns as a struct ``doc`` with ``lang_pred`` and
    ``score`` (0 to 1).  Null texts and texts without letters are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(texts: list[bytes | None]) -> list:
            found = [shared.value.predict((t or b"").decode()) for t in texts]
            return [[lang for lang, _ in found], [score for _, score in found]]
        return work

    return map_texts(docs, text_col, keep, StructType(
        [StructField("lang_pred", StringType()), StructField("score", DoubleType())]), start)
