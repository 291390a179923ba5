"""Grouping the spelling variants of a vocabulary.

Two words are *near* if they differ by one inserted, deleted or replaced letter.
A word that has a near word at least twice as frequent is a variant of it.

Near words are found through a position index: for each letter and position, a
bitset of the words that have it there.  Reading a word letter by letter, a few
operations on whole bitsets keep track of which words agree so far (no error) and
which do with one error, their positions shifted by one after an inserted or
deleted letter.  One word is so compared with thousands at a time.

An error leaves the first or the last half of a word as it was.  Words are hence
indexed in groups that share a half.  A crowded group is cut into blocks, and
each two of its blocks meet in a task of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import LOWER, small_batches
from kestrel.session import run_dir

#: Words of a group that are indexed at once.
BLOCK = 4096
#: Distinct words that a task counts before it passes them on.
_COUNTED = 200_000

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(WORD.findall((text or b"").translate(LOWER).decode()))
                if len(counts) > _COUNTED:
                    yield passed()
        yield passed()

    return (small_batches(docs).select(F.col(text_col)).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class PositionIndex:
    """Bitsets over ``words``, one for each letter and position.

    Word number i has bit i, so the first of the words is the lowest bit.
    """

    def __init__(self, words: Sequence[str]):
        self._longest = max(map(len, words), default=0)
        # Place p + 1 belongs to position p, so that shifted positions exist too.
        self._none = [0] * (self._longest + 3)
        self._places: dict[str, list[int]] = defaultdict(self._none.copy)
        self._lengths: dict[int, int] = defaultdict(int)
        self._all = (1 << len(words)) - 1
        for i, word in enumerate(words):
            bit = 1 << i
            self._lengths[len(word)] |= bit
            for p, letter in enumerate(word):
                self._places[letter][p + 1] |= bit

    def near(self, word: str, lengths: Sequence[int], differ_by: int = 0) -> int:
        """The words of some ``lengths`` that are one error away from ``word``.

        With ``differ_by``, only those that differ in that many first letters.
        """
        size = len(word)
        if size > self._longest + 1:
            return 0
        same, replaced, inserted, deleted, alike = self._all, 0, 0, 0, 0
        for p, letter in enumerate(word, 1):
            row = self._places.get(letter, self._none)
            # An inserted letter moves the other word's letters one place on, a deleted one back.
            if same:
                here = row[p]
                inserted = (inserted | same) & row[p + 1]
                deleted = deleted & row[p - 1] | same
                replaced = replaced & here | same & ~here
                same &= here
                if p == differ_by:
                    alike = same
            else:
                inserted &= row[p + 1]
                deleted &= row[p - 1]
                replaced &= row[p]
                if not (inserted or deleted or replaced):
                    return 0
        found = 0
        for length in lengths:
            ends = (deleted, replaced, inserted | same)[length - size + 1] if abs(length - size) < 2 else 0
            found |= ends & self._lengths.get(length, 0)
        return found & ~alike


def near_in_group(words: Sequence[tuple[int, str]], others: Sequence[tuple[int, str]], size: int,
                  by_end: bool) -> Iterator[tuple[str, int, int, str]]:
    """For each of ``words`` with near words among ``others``: how many, and the
    most frequent of them with its count.

    Both hold ``(count, word)`` of a group whose shorter words have ``size``
    letters.  Only the half that the group does not share is compared.  Of words
    grouped by their last half, those that share the first half too are left to
    the other group.
    """
    first = size // 2
    own = slice(None, first - size) if by_end else slice(first, None)
    short, long = (first, first + 1) if by_end else (size - first, size - first + 1)
    others = sorted(others, key=lambda w: (-w[0], w[1]))
    index = PositionIndex([w[own] for _, w in others])
    for _, word in words:
        found = index.near(word[own], (short, long) if len(word) == size else (short,),
                           first if by_end else 0)
        if found:
            n, best = others[(found & -found).bit_length() - 1]
            yield word, found.bit_count(), n, best


def _near_words(words: DataFrame, shortest: int, state: str) -> DataFrame:
    """``(word, n_near, form_n, form)`` for words with near ones; the form is the
    most frequent of them."""
    length = F.length("word")

    def halves(size) -> list:
        return [F.struct(size.alias("size"), F.lit(False).alias("by_end"),
                         F.substring("word", F.lit(1), F.floor(size / 2).cast("int")).alias("half")),
                F.struct(size.alias("size"), F.lit(True).alias("by_end"),
                         F.right("word", size - F.floor(size / 2).cast("int")).alias("half"))]

    key = ["size", "by_end", "half"]
    keyed = words.select("word", "n", F.inline(F.filter(
        F.array(*halves(length), *halves(length - 1)), lambda k: k["size"] >= shortest)))
    (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > BLOCK)
     .select(*key, F.ceil(F.col("members") / BLOCK).alias("blocks")).write.parquet(f"{state}/crowded"))
    crowded = words.sparkSession.read.parquet(f"{state}/crowded")
    blocks = F.coalesce("blocks", F.lit(1))
    met = (keyed.join(crowded, key, "left")
           .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .groupBy(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
           .agg(F.collect_list(F.struct("n", "word", "block")).alias("members"))
           .where(F.size("members") > 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, by_end, low, high, members in zip(*(batch.column(c).to_pylist() for c in (
                    "size", "by_end", "low", "high", "members"))):
                first, last = ([(m["n"], m["word"]) for m in members if m["block"] == b] for b in (low, high))
                rows += near_in_group(first, last, size, by_end)
                if low != high:
                    rows += near_in_group(last, first, size, by_end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 4, (
                    pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "form_n", "form"])

    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return (met.mapInArrow(search, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form_n", "best.form"))


def group_variants(counts: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``counts``,
    ``(word, n)``, with ``shortest`` letters and ``least`` occurrences or more.

    ``form`` is the most frequent near word, the first in binary order among
    equals, if it is at least ``ratio`` times as frequent; else it is null, as is
    ``form_n``.  ``root`` is where forms lead in the end, the word itself if it
    has none.  Repeated words count together and null ones not at all.
    """
    spark, state = counts.sparkSession, run_dir(counts.sparkSession, "spelling")
    (counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
     .where(F.col("n") >= least).write.parquet(f"{state}/words"))
    words = spark.read.parquet(f"{state}/words")
    near = _near_words(words, shortest, state)
    is_form = F.col("form_n") >= ratio * F.col("n")
    (words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"))
     .write.parquet(f"{state}/forms"))
    forms = spark.read.parquet(f"{state}/forms")

    # A form is ratio times as frequent as its variant, which bounds the steps to a root.
    most = forms.agg(F.max("n")).first()[0]
    steps = int(math.log(most, ratio)) if most else 0
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while steps > 1:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
         .write.parquet(f"{state}/roots={turn}"))
        roots = spark.read.schema("word string, root string").parquet(f"{state}/roots={turn}")
        steps, turn = -(-steps // 2), turn + 1
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
