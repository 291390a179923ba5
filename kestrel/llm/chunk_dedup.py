"""Removing passages that documents share, by content-defined chunking.

A gear hash rolls over the bytes of a text.  Of every ``WINDOW`` neighbouring
places where a word starts, the text is cut at the one whose last 16 bytes have
the lowest hash.  So an insertion moves the chunks around it and no others, and
a passage copied into another text falls into the same chunks but for less than
a window and 16 bytes at its start and a window at its end.  What is left of 51
words always reaches 20.  In scripts written without blanks, such as Chinese, a
text can be cut before each character, and two characters count as a word.

A chunk is repeated if it occurs earlier in its document or in a document of
a smaller id.  Short chunks repeat by chance, so only runs of repeated chunks
of at least ``min_words`` words are removed.  The first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.llm.texts import small_batches

#: Neighbouring word starts of which one is a cut: a chunk has six words on average.
WINDOW = 11
#: A random 16-bit number for each byte value.
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

#: By the first two bytes of a character: scripts written without blanks (Thai
#: and Lao, Burmese, Khmer, kana and Chinese characters).
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)):
    _UNSPACED[_first:_last + 1] = True


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script without blanks starts at each byte but the last."""
    return _UNSPACED[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]


def count_words(text: bytes) -> int:
    """Blank-separated words, and one for two characters of scripts without blanks."""
    words = len(text.split())
    return words if text.isascii() else words + int(_unspaced(np.frombuffer(text, np.uint8)).sum()) // 2


def cuts(text: bytes) -> list[int]:
    """Where the chunks of a text end."""
    data = np.frombuffer(text, np.uint8)
    blank = _BLANK[data]
    starts = blank[:-1] & ~blank[1:]
    if not text.isascii():
        starts[:-1] |= _unspaced(data)[1:]
    places = np.flatnonzero(starts)  # the last byte before each start
    n = len(places) - WINDOW + 1
    if n < 1:
        return [len(text)]
    rolled = _GEAR[data]
    for back in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes
        shifted = rolled[:-back] << np.uint16(back)
        rolled = rolled.copy()
        rolled[back:] += shifted
    hashes = rolled[places]
    lowest, chosen = hashes[:n].copy(), np.arange(n)
    for step in range(1, WINDOW):  # the last of equal ones
        other = hashes[step:step + n]
        lower = np.flatnonzero(other <= lowest)
        lowest[lower], chosen[lower] = other[lower], lower + step
    return [*(places[np.unique(chosen)] + 1).tolist(), len(text)]


def digests(text: bytes) -> tuple[list[int], list[int]]:
    """The ends and the 64-bit digests of a text's chunks.  White space at a
    chunk's end does not count."""
    from xxhash import xxh3_64_intdigest

    ends = cuts(text) if text else []
    return ends, [xxh3_64_intdigest(text[a:b].rstrip()) - (1 << 63)
                  for a, b in zip([0, *ends], ends)]


def without_repeats(text: bytes, shared: set[int], min_words: int) -> tuple[bytes, int, int]:
    """The text without its repeated runs, the number of its chunks and the
    number of words removed."""
    ends, hashes = digests(text)
    seen: set[int] = set()
    kept, removed, start, run_start = [], 0, 0, None

    def close(upto: int) -> None:
        nonlocal removed
        if run_start is not None:
            words = count_words(text[run_start:upto])
            if words >= min_words:
                removed += words
            else:
                kept.append(text[run_start:upto])

    for end, h in zip(ends, hashes):
        if h in shared or h in seen:
            run_start = start if run_start is None else run_start
        else:
            close(start)
            run_start = None
            kept.append(text[start:end])
        seen.add(h)
        start = end
    close(start)
    return b"".join(kept), len(ends), removed


def drop_shared_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents as a struct ``doc`` with ``kept`` (the text that stays),
    ``n_chunks`` and ``n_removed`` (words).

    Rows that repeat an id count as one document.  Rows without an id are
    compared with themselves only.  Null texts stay null and have no chunks.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            own = [np.unique(np.array(digests(t.as_py())[1], np.int64)) for t in texts]
            places = np.repeat(np.arange(len(own)), [len(h) for h in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(places)), pa.array(np.concatenate(own))],
                ["id", "chunk"])

    texts = small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    found = texts.mapInArrow(chunks, StructType([texts.schema["id"], StructField("chunk", LongType())]))
    repeated = (found.groupBy("chunk").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first < last").select("chunk", "first"))
    shared = (found.join(repeated, "chunk").where(F.col("id") != F.col("first"))
              .groupBy("id").agg(F.collect_set("chunk").alias("shared")))
    matched = (docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
               .join(shared, "id", "left").select("doc", "shared"))
    schema = StructType([matched.schema["doc"], StructField("kept", StringType()),
                         StructField("n_chunks", LongType()), StructField("n_removed", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("doc").field(text_col).cast(pa.binary())
            made = [(None, 0, 0) if (text := t.as_py()) is None
                    else without_repeats(text, set(s.as_py() or ()), min_words)
                    for t, s in zip(texts, batch.column("shared"))]
            kept, n_chunks, removed = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(n_chunks, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    return matched.mapInArrow(cut, schema)
