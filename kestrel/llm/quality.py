"""A quality classifier trained from weak labels.

Heuristic labellers vote on each document: bad, fine or no opinion.  They
overlap and err, so expectation-maximisation estimates how often each of them
is right and, from that, how likely each document is bad.  There is one such
model for broken text and one for abuse, as the labellers of one say nothing
about the other; reviewers' labels, where there are any, are one more voter in
each.  Each probability trains linear weights over hashed words and text shapes.
Joined, the two judge every document.

The labellers of abuse read English only.  A document on which neither they nor
a reviewer have an opinion is no example of a fine text, so it has no part in the
weights for abuse; those for other languages come from reviewers' labels.

The scorer is fitted on a sample of at most ``SAMPLE`` documents, chosen by a
hash of id and text, half of it for documents that reviewers judged.  It judges whole texts of all documents.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, DoubleType, StructField, StructType

from kestrel.llm.texts import LOWER, map_texts

SAMPLE = 12_000
#: Badness above which a document is rejected.
THRESHOLD = 0.5
BUCKETS = 1 << 18
#: Sampled documents that must share a feature before it gets a weight.
_MIN_DOCS = 12

BAD, FINE, NO_OPINION = 1, 0, -1
#: Lower-cases A-Z, keeps other letters and turns the rest of ASCII into blanks.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER)
_SYMBOLS = b"!#$%&*+/<=>?@\\^_`{|}~"
_CAPITALS = bytes(range(65, 91))

#: Common English insults.
INSULTS = frozenset(b"idiot idiots moron morons stupid dumb fool scum loser losers jerk".split())
#: Common English words of contempt.
CONTEMPT = frozenset(b"pathetic worthless disgusting trash garbage clown clowns vile filthy".split())
#: Words that show a text to be English, which the two lists above can judge.
ENGLISH = frozenset(b"the of and to in is that for it with as was".split())


def _vote(value: float, fine: float, bad: float) -> int:
    return BAD if value >= bad else FINE if value <= fine else NO_OPINION


def read_text(text: bytes | None) -> tuple[Counter, list[float]]:
    """How often each word occurs, and the shape of the text: shares of
    symbols, of capitals, of the most frequent word and of repeated words, and
    blank-separated pieces beyond one per word."""
    text = text or b""
    words = text.translate(_WORD_BYTES).split()
    count, n = Counter(words), len(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return count, [(len(text) - len(text.translate(None, _SYMBOLS))) / (len(text) or 1),
                   capitals / (sum(map(len, words)) or 1),
                   max(count.values()) / n if n >= 10 else 0.0,
                   1 - math.log(len(count)) / math.log(n) if n >= 10 else 0.0,
                   max(0.0, len(text.split()) / n - 1) if n else 0.0]


def votes_on(count: Counter, shape: list[float]) -> list[int]:
    """What the labellers of broken text say, then those of abuse."""
    english = len(count.keys() & ENGLISH) >= 3
    limits = ((0.01, 0.04), (0.15, 0.4), (0.12, 0.3), (0.2, 0.4), (0.05, 0.4))
    return [*(_vote(x, *limit) for x, limit in zip(shape, limits)),
            *((BAD if count.keys() & words else FINE) if english else NO_OPINION
              for words in (INSULTS, CONTEMPT))]


#: Places of each model's labellers among the votes.
BROKEN, ABUSE = slice(0, 5), slice(5, 7)


def word_buckets(word: bytes) -> tuple[int, int, int, int]:
    """Buckets of a word and of its first letters."""
    return (crc32(word) % BUCKETS, crc32(word[:3], 3) % BUCKETS, crc32(word[:5], 5) % BUCKETS,
            crc32(word[:7], 7) % BUCKETS)


def shape_buckets(shape: list[float]) -> list[int]:
    """One bucket for each fiftieth that a share of the shape reaches."""
    return [crc32(b"%d:%d" % (i, step)) % BUCKETS for i, x in enumerate(shape)
            for step in range(1, min(20, int(50 * x)) + 1)]


def scale(different: Collection[bytes]) -> float:
    """What a word adds, so that long texts are not judged by their length."""
    return 10 / math.sqrt(len(different) + 10)


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row is bad, from votes of several labellers.

    Expectation-maximisation over each labeller's chances of voting "bad" on
    bad and on fine rows; rows on which it has no opinion say nothing of it.
    Each fault is rare and has its own labeller, so the chances start from a
    prior under which labellers miss much but seldom accuse a fine row.
    """
    if not len(votes):
        return np.zeros(0)
    said, bad_vote = votes != NO_OPINION, votes == BAD
    posterior = np.where(bad_vote.any(axis=1), 0.9, 0.05)
    prior = 0.1 * len(votes)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-6, 1 - 1e-6)
        logit = np.full(len(votes), np.log(share / (1 - share)))
        for weight, expected, sign in ((posterior, 0.3, 1), (1 - posterior, 0.002, -1)):
            rate = ((weight @ bad_vote + expected * prior) / (weight @ said + prior))
            logit += sign * (bad_vote @ np.log(rate) + (said & ~bad_vote) @ np.log(1 - rate))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _chance(total: float) -> float:
    return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))


@dataclass
class LinearScorer:
    """Weights of hashed features and a bias, for broken text and for abuse;
    ``score`` is the probability that a text is either."""

    broken: tuple[np.ndarray, float]
    abuse: tuple[np.ndarray, float]

    def __post_init__(self):
        self._weights = self.broken[0].tolist(), self.abuse[0].tolist()

    def score(self, text: bytes | None) -> float:
        count, shape = read_text(text)
        (broken, abuse), broken_words, abuse_words = self._weights, 0.0, 0.0
        for word in count:
            a, b, c, d = word_buckets(word)
            broken_words += broken[a] + broken[b] + broken[c] + broken[d]
            abuse_words += abuse[a] + abuse[b] + abuse[c] + abuse[d]
        own, size = shape_buckets(shape), scale(count)
        return 1 - ((1 - _chance(self.broken[1] + size * broken_words + sum(broken[i] for i in own)))
                    * (1 - _chance(self.abuse[1] + size * abuse_words + sum(abuse[i] for i in own))))


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, epochs: int = 20,
                rate: float = 0.1, shrink: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by Adagrad, with
    weights pulled to zero so that rare words count for nothing.  ``rows``
    hold each document's buckets and their values, and lose the rare ones.
    Without rows, the weights and the bias find nothing bad."""
    weights, bias, random = np.zeros(BUCKETS), 0.0, np.random.default_rng(5)
    if not rows:
        return weights, -30.0
    seen = np.zeros(BUCKETS, np.int32)
    for buckets, _ in rows:
        np.add.at(seen, buckets, 1)
    for i, (buckets, values) in enumerate(rows):  # in place, as the rows take most of the memory
        kept = seen[buckets] >= _MIN_DOCS
        rows[i] = buckets[kept], values[kept]
    squares, bias_square = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // 64)):
            flat, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            total = bias + np.bincount(owner, weights[flat] * value, len(batch))
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target[batch]
            used, place = np.unique(flat, return_inverse=True)
            slope = np.bincount(place, error[owner] * value, len(used)) / len(batch)
            squares[used] += slope ** 2
            step = rate / np.sqrt(squares[used])
            moved = weights[used] - step * slope
            weights[used] = np.sign(moved) * np.maximum(0, np.abs(moved) - step * shrink)
            bias_square += error.mean() ** 2
            bias -= rate / np.sqrt(bias_square) * error.mean()
    return weights, bias


def features(different: list[bytes], shape: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """A document's buckets and their values, from its different words."""
    words, times = np.unique(np.array([b for w in different for b in word_buckets(w)], np.int32),
                             return_counts=True)
    own = np.array(shape_buckets(shape), np.int32)
    return (np.concatenate([words, own]),
            np.concatenate([times * scale(different), np.ones(len(own))]).astype(np.float32))


def _fit(table: pa.Table) -> LinearScorer:
    """A scorer from the votes, words, shapes and reviewers' labels of documents."""
    table = table.sort_by([("id", "ascending"), ("draw", "ascending")])
    votes = np.array(table["votes"].to_pylist(), np.int8).reshape(-1, ABUSE.stop)
    broken, toxic = (np.array([NO_OPINION if x is None else int(x == bad) for x in
                               table[name].to_pylist()], np.int8)
                     for name, bad in (("quality", 0), ("toxic", 1)))

    def read() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words, shape in zip(table["words"], table["shape"]):
            yield features(words.as_py().split(), shape.as_py())

    # Read twice, as the features that get no weight take most of the room.
    seen = np.zeros(BUCKETS, np.int32)
    for buckets, _ in read():
        np.add.at(seen, buckets, 1)
    common = seen >= _MIN_DOCS
    rows = [(buckets[common[buckets]], values[common[buckets]]) for buckets, values in read()]
    for_broken = fit_weights(rows, label_model(np.column_stack([votes[:, BROKEN], broken])))
    on_abuse = np.column_stack([votes[:, ABUSE], toxic])
    heard = (on_abuse != NO_OPINION).any(axis=1)
    rows = [row for row, known in zip(rows, heard) if known]
    return LinearScorer(for_broken, fit_weights(rows, label_model(on_abuse[heard])))


def _sample(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(id, draw, text, quality, toxic)`` of up to ``size`` documents with a text.  If
    there are ``labels``, half the places are for documents that have one."""
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    drawn = rows.select("id", "draw").distinct()
    if labels is None:
        chosen = drawn.select("draw", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
        chosen = chosen.orderBy("draw").limit(size)
    else:
        judged = labels.groupBy(F.col(id_col).alias("id")).agg(
            F.min("quality").alias("quality"), F.max("toxic").alias("toxic"), F.lit(True).alias("known"))
        drawn = drawn.join(judged, "id", "left").select("draw", "quality", "toxic", F.col("known").isNotNull().alias("known"))
        halves = [drawn.where(which).orderBy("draw").limit(size // 2).drop("known")
                  for which in (F.col("known"), ~F.col("known"))]
        chosen = halves[0].unionByName(halves[1])
    # No more than ``size`` rows of three numbers.
    return rows.join(F.broadcast(chosen), "draw").dropDuplicates(["draw"])


def train(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
          text_col: str = "text", sample: int = SAMPLE) -> LinearScorer:
    """A scorer fitted on up to ``sample`` documents of ``docs``.

    ``labels`` may have reviewers' judgements ``quality`` (0 is bad) and
    ``toxic`` (1 is bad) for some ids.  Half of the sample is kept for judged
    documents, however few they are among all.  Repeated rows count once.  An
    empty table gives a scorer that rejects nothing.  One task does the fitting, on
    the different words of the sample.
    """
    def start():
        def work(texts: list[bytes | None]) -> list:
            read = [read_text(t) for t in texts]
            return [[votes_on(*r) for r in read], [b" ".join(count) for count, _ in read],
                    [shape for _, shape in read]]
        return work

    rows = map_texts(_sample(docs, labels, id_col, text_col, sample), "text", ["id", "draw", "quality", "toxic"], StructType(
        [StructField("votes", ArrayType(ByteType())), StructField("words", BinaryType()),
         StructField("shape", ArrayType(DoubleType()))]), start)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if b.num_rows]:
            scorer = _fit(pa.Table.from_batches(parts))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((scorer.broken, scorer.abuse))])], ["weights"])

    fitted = rows.select("doc.*", "votes", "words", "shape").repartition(1).mapInArrow(fit, "weights binary").first()
    return LinearScorer(*(pickle.loads(fitted[0]) if fitted else [fit_weights([], np.zeros(0))] * 2))


def judge(docs: DataFrame, scorer: LinearScorer, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns as a struct ``doc`` with ``badness``, 0 to 1.
    A null text is judged as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast((scorer.broken, scorer.abuse))

    def start():
        scorer = LinearScorer(*shared.value)
        return lambda texts: [[scorer.score(t) for t in texts]]

    return map_texts(docs, text_col, keep, StructType([StructField("badness", DoubleType())]), start)


def keep_good(docs: DataFrame, labels: DataFrame | None = None, threshold: float = THRESHOLD,
              text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those whose badness exceeds the threshold."""
    scorer = train(docs, labels, id_col, text_col)
    return judge(docs, scorer, docs.columns, text_col).where(F.col("badness") <= threshold).select("doc.*")
