"""Token ids of a corpus in a compact binary format.

Documents are written in ascending id order, one after the other.  A *page*
holds the ids of some whole documents, packed by patched frame of reference:

* ids are cut into blocks of 256; a block stores its smallest id and, for each
  id, the difference from it in as many bits as 90 of 100 differences need;
* what the other differences have above those bits goes to an exception list;
* an index holds where each block's bits start, so that a reader can decode
  any range of a page without the rest.

Pages are rows of a Parquet table, which any storage of the cluster can hold;
task retries cannot leave half a page behind.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

from kestrel.llm.texts import small_batches

BLOCK = 256
#: Ids after which a page is closed.
PAGE_IDS = 262_144
_PERCENTILE = 90
#: Distinct words after which an encoder starts anew, and the longest of them in bytes.
_KNOWN_WORDS, _KNOWN_BYTES = 100_000, 64
#: New words that are encoded together; the tokenizer needs much memory for each.
_AT_ONCE = 128
#: ASCII signs that stand together after a word; an apostrophe may begin an ending such as "'s".
_SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = "".join(chr(256 + _UNPRINTED.index(b) if b in _UNPRINTED else b) for b in range(256))
#: A-Z before a character from U+0300 on, where combining accents begin.
_ACCENTED_CAPITAL = re.compile(rb"[A-Z][\xcc-\xf4]")


def pack(ids: np.ndarray) -> bytes:
    """A page of ids as bytes."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - n)]).astype("<u4")
    rows = padded.reshape(blocks, BLOCK)
    least = rows.min(axis=1) if n else np.zeros(0, "<u4")
    above = rows - least[:, None]
    at = BLOCK * _PERCENTILE // 100
    usual = np.partition(above, at, axis=1)[:, at].astype(np.float64)
    width = np.ceil(np.log2(usual + 1)).astype(np.uint8)
    high = (above.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype("<u4").ravel()
    patched = np.flatnonzero(high)
    bits = np.unpackbits(above.view(np.uint8).reshape(blocks, BLOCK, 4), axis=2, bitorder="little")
    packed = [np.packbits(bits[b, :, :w], bitorder="little") for b, w in enumerate(width.tolist())]
    starts = np.cumsum([0, *map(len, packed)][:blocks], dtype=np.int64)
    return b"".join([np.array([n, len(patched)], "<u4").tobytes(), least.tobytes(), width.tobytes(),
                     starts.astype("<u4").tobytes(), patched.astype("<u4").tobytes(),
                     high[patched].tobytes(), *(p.tobytes() for p in packed)])


def unpack(page: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a page; only their blocks are decoded."""
    n, exceptions = map(int, np.frombuffer(page, "<u4", 2))
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, "<u4")
    blocks, at = -(-n // BLOCK), 8
    parts = []
    for kind, count in (("<u4", blocks), ("u1", blocks), ("<u4", blocks),
                        ("<u4", exceptions), ("<u4", exceptions)):
        parts.append(np.frombuffer(page, kind, count, at))
        at += parts[-1].nbytes
    least, width, starts, patched, high = parts
    first, last = start // BLOCK, -(-stop // BLOCK)
    bits = np.zeros((last - first, BLOCK, 32), np.uint8)
    for b in range(first, last):
        if w := int(width[b]):
            packed = np.frombuffer(page, np.uint8, BLOCK * w // 8, at + int(starts[b]))
            bits[b - first, :, :w] = np.unpackbits(packed, bitorder="little").reshape(BLOCK, w)
    ids = np.packbits(bits, axis=2, bitorder="little").view("<u4").reshape(-1, BLOCK)
    lo, hi = np.searchsorted(patched, [first * BLOCK, last * BLOCK])
    where = patched[lo:hi]
    ids.reshape(-1)[where - first * BLOCK] |= high[lo:hi] << width[where // BLOCK]
    ids += least[first:last, None]
    return ids.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def _run(word: bytes) -> str:
    """A word that is one run of letters, written as the tokenizer's model reads
    it: normalized, in lower case, one sign for each byte.  Nothing for others."""
    if word.isalpha():  # ASCII letters only
        return word.decode().lower()
    letters = word.decode()
    if not is_normalized("NFC", letters):
        letters = normalize("NFC", letters)
    if not letters.islower():
        letters = "".join(map(str.lower, letters))
    return charmap_decode(letters.encode(), "strict", _BYTE_SIGNS)[0] if letters.isalpha() else ""


class WordEncoder:
    """Turns texts into ids, as little-endian 32-bit integers.

    For byte-level tokenizers that ignore case, drop white space and keep
    letters apart from signs: a text's ids are those of its words.  Each word is
    encoded when first met, without the signs after it and together with other new
    ones.  Once very many are known, it starts anew, but takes over those of last
    time that occur again.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(tokenizer_file)
        # Runs of letters come normalized, with blanks between them.
        self._runs = Tokenizer.from_file(tokenizer_file)
        self._runs.normalizer = normalizers.Sequence([])
        self._runs.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        suffix = self._runs.model.end_of_word_suffix
        self._ends = np.zeros(self._runs.get_vocab_size(), bool)
        self._ends[[i for token, i in self._runs.get_vocab().items() if token.endswith(suffix)]] = True
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}
        self._others: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(map(self._lower, texts), pa.string()))
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._known) >= _KNOWN_WORDS:
            self._before, self._known = self._known, {}
        if len(self._others) >= _KNOWN_WORDS:
            self._others = {}
        bare = [word.rstrip(_SIGNS) for word in distinct]
        new = set(bare) - self._known.keys()
        again = new & self._before.keys()
        self._known.update((run, self._before[run]) for run in again)
        for some in batched(new - again, _AT_ONCE):
            self._learn(some)
        made = []
        for word, run in zip(distinct, bare, strict=True):
            if not (ids := self._known[run]):
                ids = self._encode(word)
            elif len(run) < len(word):
                ids += self._encode(word[len(run):])
            made.append(ids)
        for run in new:
            if len(run) > _KNOWN_BYTES:
                del self._known[run]
        # What the distinct words became, in the order in which the texts have them.
        sizes, which = np.fromiter(map(len, made), np.int64, len(made)) // 4, places.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(made), "<u4")[np.repeat(shift, lengths) + np.arange(ends[-1])]
        return [ids[start:end].tobytes() for start, end in pairwise(ends[words.offsets.to_numpy()].tolist())]

    @staticmethod
    def _lower(text: bytes) -> bytes:
        # Capitals stay where it matters: "<|" may begin a special token, and a small
        # letter may take up an accent that its capital cannot.
        if b"<|" in text or not text.isascii() and _ACCENTED_CAPITAL.search(text):
            return text
        return text.lower()

    def _learn(self, words: tuple[bytes, ...]) -> None:
        """Keep the ids of the words that are runs of letters, and nothing for the others."""
        self._known.update(dict.fromkeys(words, b""))
        runs = {word: run for word in words if (run := _run(word))}
        # The fast way does not tell where in the text each token lies.
        (encoded,) = self._runs.encode_batch_fast([" ".join(runs.values())], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        data, start = ids.tobytes(), 0
        for word, end in zip(runs, (4 * np.flatnonzero(self._ends[ids]) + 4).tolist(), strict=True):
            self._known[word] = data[start:end]
            start = end

    def _encode(self, word: bytes) -> bytes:
        ids = self._others.get(word)
        if ids is None:
            ids = np.array(self._whole.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            if len(word) <= _KNOWN_BYTES:
                self._others[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder that the tasks of one Python worker share."""
    return WordEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, ``end_id`` after each, to ``path``.

    Documents come in ascending id order, null ids first, rows that repeat an
    id by a hash of their text.  A null or empty text has the end id only.
    """
    ordered = (small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .orderBy("id", F.xxhash64("text")))
    schema = StructType([
        StructField("shard", IntegerType()), StructField("start", LongType()),
        StructField("ids", ArrayType(ordered.schema["id"].dataType)),
        StructField("lengths", ArrayType(IntegerType())), StructField("page", BinaryType())])

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        names, parts, size = [], [], 0

        def page() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                pa.array([names], pa.list_(kind)),
                pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int32())),
                pa.array([pack(ids)], pa.binary())], schema.names)

        for batch in batches:
            kind = batch.column("id").type
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            encoded = encode([text or b"" for text in texts])
            for name, ids in zip(batch.column("id").to_pylist(), encoded, strict=True):
                parts.append(ids + end)
                names.append(name)
                size += len(parts[-1]) // 4
                if size >= PAGE_IDS:
                    yield page()
                    start += size
                    names, parts, size = [], [], 0
        if parts:
            yield page()

    ordered.mapInArrow(pages, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids)`` for each document of a written corpus.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    pages = spark.read.parquet(path)
    lengths = pages.select("shard", F.aggregate("lengths", F.lit(0).cast("long"),
                                                lambda n, x: n + x).alias("n"))
    # One row per written shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (lengths.groupBy("shard").agg(F.sum("n").alias("n"))
               .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    schema = StructType([StructField("id", pages.schema["ids"].dataType.elementType),
                         StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, page = (batch.column(c)[row] for c in
                                               ("start", "ids", "lengths", "page"))
                data, sizes = unpack(page.as_py()).tobytes(), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    names.values, pa.array(ends - sizes + start.as_py()), pa.array(sizes),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())],
                             pa.binary())], schema.names)

    return (pages.join(offsets, "shard")
            .select((F.col("start") + F.col("offset")).alias("start"), "ids", "lengths", "page")
            .mapInArrow(documents, schema))
