"""Removing lines that many documents share.

How many documents hold each line is kept in *runs*: sorted tables of line
hashes with document counts.  Each batch of documents adds one run.  When a
level has gathered ``FAN_IN`` runs they are merged into one run of the next
level, so a store of n batches has about log(n) runs to read.  Lines that the
runs already show to be common are anti-joined out of a new batch before its
own run is added: their fate is settled and needs no more counting.

Lines are compared by a 128-bit hash of their key: the line without ASCII
white space at both ends, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kestrel.llm.texts import LOWER, map_texts, small_batches, texts_of

FAN_IN = 4


def line_key(line: bytes) -> bytes:
    return line.translate(LOWER).strip()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def line_hashes(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """``(h1, h2)``: one row for each different line key of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            hashes = [xxh3_128_digest(key) for text in texts_of(batch, text_col)
                      for key in {line_key(x) for x in (text or b"").split(b"\n")}
                      if _long_enough(key, min_chars)]
            pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             ["h1", "h2"])

    return small_batches(docs).select(text_col).mapInArrow(run, "h1 long, h2 long")


def batches_of(docs: DataFrame, text_col: str = "text", most: int = 6) -> list[DataFrame]:
    """A table read from Parquet files as up to ``most`` batches: of whole files if
    there are as many, else of rows by a hash of their text."""
    files = sorted(docs.inputFiles())
    if len(files) < most:
        share = F.pmod(F.xxhash64(text_col), F.lit(most))
        return [docs.where(share == i) for i in range(most)]
    return [docs.sparkSession.read.schema(docs.schema).parquet(*files[i::most]) for i in range(most)]


class LineStore:
    """Document counts of line keys, as levelled sorted runs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, min_chars: int = 1):
        self.spark, self.folder = spark, folder
        self.min_docs, self.min_chars = min_docs, min_chars
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}-run={self._written}"
        self._written += 1
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("h1 long, h2 long, docs long").parquet(*paths)
        return runs.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """``(h1, h2)`` of the lines found in at least ``min_docs`` documents."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "h1 long, h2 long")
        return self._merged(paths).where(F.col("docs") >= self.min_docs).select("h1", "h2")

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Count the lines of another batch of documents."""
        own = (line_hashes(docs, text_col, self.min_chars)
               .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs")))
        if self._written:
            own = own.join(self.common(), ["h1", "h2"], "left_anti")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def drop_common(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The documents as a struct ``doc`` with ``kept`` (the other lines,
        joined by newlines), ``n_lines`` and ``n_dropped``.

        A null or empty text is one empty line.  What a document loses follows
        from its text alone, so it is looked up by a hash of the text.
        """
        text_hash = [F.xxhash64(text_col).alias("t1"), F.xxhash64(F.lit(1), text_col).alias("t2")]
        fields = StructType([StructField("hashes", ArrayType(StructType(
            [StructField("h1", LongType()), StructField("h2", LongType())])))])
        min_chars = self.min_chars

        def hashes_of():
            from xxhash import xxh3_128_digest

            def work(texts: list[bytes | None]) -> list:
                out = []
                for text in texts:
                    keys = {line_key(x) for x in (text or b"").split(b"\n")}
                    pairs = np.frombuffer(b"".join(
                        xxh3_128_digest(k) for k in keys if _long_enough(k, min_chars)), np.int64)
                    out.append([{"h1": a, "h2": b} for a, b in pairs.reshape(-1, 2).tolist()])
                return [out]
            return work

        hashed = docs.select(text_col, *text_hash)
        lost = (map_texts(hashed, text_col, ["t1", "t2"], fields, hashes_of)
                .select("doc.t1", "doc.t2", F.inline("hashes"))
                .join(self.common(), ["h1", "h2"], "left_semi")
                .groupBy("t1", "t2").agg(F.collect_set(F.struct("h1", "h2")).alias("lost")))
        matched = (docs.select(F.struct("*").alias("doc"), *text_hash)
                   .join(lost, ["t1", "t2"], "left").select("doc", "lost"))
        schema = StructType([matched.schema["doc"], StructField("kept", StringType()),
                             StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from xxhash import xxh3_128_digest

            for batch in batches:
                texts = batch.column("doc").field(text_col).cast(pa.binary()).to_pylist()
                kept, n_lines, n_dropped = [], [], []
                for text, lost in zip(texts, batch.column("lost").to_pylist()):
                    lines = (text or b"").split(b"\n")
                    left = lines
                    if lost:
                        gone = {np.array([x["h1"], x["h2"]], np.int64).tobytes() for x in lost}
                        left = [x for x in lines if not (k := line_key(x))
                                or xxh3_128_digest(k) not in gone]
                    kept.append(b"\n".join(left))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    schema.names)

        return matched.mapInArrow(cut, schema)
