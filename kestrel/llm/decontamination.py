"""Finding benchmark passages in training documents with a suffix automaton.

The words of all benchmark items go into one generalised suffix automaton.
Documents stream through it word by word; after each word the automaton knows
the longest run of words, ending there, that some item contains.  A run that
reaches the window length covers a window of that item.  Items shorter than a
window count as one window of their own length.

Benchmarks are small beside the corpus, but not bounded: they are cut into
blocks of at most ``BLOCK_WORDS`` words, and documents pass through one
automaton per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import LOWER, small_batches
from kestrel.session import ensure_checkpoint_dir

#: Words in one automaton, which then takes about 50 MB in each Python worker.
BLOCK_WORDS = 100_000

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of some items, with the windows that end in each state.

    ``shortest[s]`` is the length that a match in state ``s`` needs to end a
    window; ``windows[s]`` lists ``(length, item)`` of the windows in ``s``.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                while state and self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    self.windows.setdefault(state, set()).add((size, name))
        never = 1 << 60
        self.shortest = [never] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = min((n for n, _ in self.windows.get(s, ())), default=never)
            self.shortest[s] = min(own, self.shortest[self.link[s]])

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for the run of ``p`` followed by ``word``, taken out of ``q``."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word, self.next[p][word])
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words covered by windows, and the items they belong to."""
        follow, link, length, shortest = self.next, self.link, self.length, self.shortest
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = run = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            run += 1
            if run >= shortest[state]:
                at, covered = state, 0
                while at > 0:
                    for size, name in self.windows.get(at, ()):
                        if size <= run:
                            covered = max(covered, size)
                            items.add(name)
                    at = link[at]
                spans.append((i + 1 - covered, i + 1))
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same cover as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for name, text in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if name is not None and (words := words_of((text or "").encode())):
            block.append((name, words))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents as a struct ``doc`` with ``n_words``, ``n_hit`` (words
    inside any window's occurrence), ``spans`` (their word ranges, end
    exclusive) and ``items`` (ids, as text in code point order).

    Null and empty texts have no words.  Items without words or id are never
    found; rows that repeat an item count once.
    """
    spark = small_batches(docs).sparkSession
    found = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for number, block in enumerate(_blocks(items, item_col, item_text_col)):
        if number:  # one automaton at a time in a worker's memory
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(block, window))

        def stream(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("doc").field(text_col).cast(pa.binary()).to_pylist()
                n_words, spans, names = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for i, text in enumerate(texts):
                    words = words_of(text)
                    n_words.append(len(words))
                    own, ids = automaton.value.matches(words)
                    if own:
                        spans[i] = [{"start": a, "end": b} for a, b in merged(
                            own + [(s["start"], s["end"]) for s in spans[i]])]
                        names[i] = sorted({*names[i], *ids})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(n_words, pa.int64()),
                     pa.array(spans, batch.column("spans").type),
                     pa.array(names, batch.column("items").type)], batch.schema.names)

        found = found.mapInArrow(stream, found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc", "n_words", hit.alias("n_hit"), "spans", "items")


def is_contaminated(min_share: int = 20) -> F.Column:
    """Whether at least one word in ``min_share`` lies in benchmark windows."""
    return (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done:at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, min_share: int = 20,
                  cut: bool = False, text_col: str = "text", **columns) -> DataFrame:
    """``docs`` without benchmark passages.

    Documents with at least one word in ``min_share`` inside benchmark windows
    are dropped or, with ``cut``, lose those passages.  All others stay as
    they are.
    """
    found = find_passages(docs, items, window, text_col, **columns)
    if not cut:
        return found.where(~is_contaminated(min_share)).select("doc.*")
    remove = F.udf(lambda text, spans: without_spans(text, [(s["start"], s["end"]) for s in spans]))
    text = F.when(is_contaminated(min_share), remove(f"doc.{text_col}", "spans")).otherwise(
        F.col(f"doc.{text_col}"))
    return found.select(*[(text if c == text_col else F.col(f"doc.`{c}`")).alias(c)
                          for c in docs.columns])
