"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes
of the document's word shingles.  Two fingerprints that differ in at most
``max_bits`` bits are linked, and linked documents form a group.

Candidates come from the pigeonhole principle: with the 64 bits cut into
``max_bits + 2`` blocks, a close pair agrees on at least two whole blocks.
Distinct fingerprints are grouped on every pair of blocks, and members of a
group are compared bit by bit.  A crowded group is not compared pair by pair:
its members meet at *centres*, the values a few bit flips away, so the work
stays linear in the group and no link is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.texts import LOWER, map_texts
from kestrel.operators.components import component_roots
from kestrel.session import run_dir

#: Groups up to this size are compared pair by pair, larger ones by centres.
CROWDED = 64
_HASHES_AT_ONCE = 16_384


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint; 0 for null and for texts with no word."""
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = words[at:at + _HASHES_AT_ONCE + shingle_words - 1]
        shingles = (zip(*(part[i:] for i in range(shingle_words)))
                    if len(words) >= shingle_words else [words])
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(max_bits: int) -> list[int]:
    """The bits of every pair of blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _flips(most: int) -> list[int]:
    """Every 64-bit value with at most ``most`` bits set."""
    return [sum(1 << b for b in bits) for k in range(most + 1)
            for bits in combinations(range(64), k)]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of the column ``fp``.

    Every returned pair differs in at most ``max_bits`` bits, and any two
    values that close are connected through returned pairs.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(_block_masks(max_bits))])
    keyed = prints.select("fp", F.inline(keys))
    sizes = keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = keyed.join(sizes, ["part", "key"])

    small = (grouped.where(F.col("n") <= CROWDED).groupBy("part", "key")
             .agg(F.collect_list("fp").alias("fps"))
             .select(F.explode("fps").alias("a"), "fps")
             .select("a", F.explode(F.expr(
                 f"filter(fps, b -> b > a and bit_count(a ^ b) <= {max_bits})")).alias("b")))

    # Two values at most max_bits apart have a centre that one of them reaches
    # with half the flips (rounded down) and the other with the rest.
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = F.array(*[F.lit(_signed(m)) for m in _block_masks(max_bits)])
    flips = F.array(*[F.lit(_signed(m)) for m in _flips(far)])
    met = (grouped.where(F.col("n") > CROWDED)
           .select("part", "key", "fp", F.explode(flips).alias("flip"))
           .where(F.col("flip").bitwiseAND(F.element_at(masks, F.col("part") + 1)) == 0)
           .select("part", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"),
                   (F.bit_count("flip") <= near).alias("is_near")))
    lowest = (met.where("is_near").groupBy("part", "centre")
              .agg(F.min("fp").alias("low"), F.max("fp").alias("high")))
    if near == far:  # a centre with one member links nothing
        lowest = lowest.where("low < high")
    crowded = (met.join(lowest, ["part", "centre"]).where(F.col("fp") != F.col("low"))
               .select(F.col("fp").alias("a"), F.col("low").alias("b")))
    return small.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Null and empty texts share the fingerprint 0 and are linked
    like any other.  Repeated rows come back repeated.  A group whose rows all
    lack an id has a null ``component_id``.  An empty table gives no rows.
    """
    spark, state = docs.sparkSession, run_dir(docs.sparkSession, "simhash")

    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    (map_texts(docs, text_col, [id_col], StructType([StructField("fp", LongType())]), start)
     .select(F.col(f"doc.{id_col}").alias("id"), "fp").write.parquet(f"{state}/prints"))
    prints = spark.read.parquet(f"{state}/prints")
    prints.groupBy("fp").agg(F.min("id").alias("first")).write.parquet(f"{state}/distinct")
    distinct = spark.read.parquet(f"{state}/distinct")

    roots = component_roots(close_pairs(distinct.select("fp"), max_bits), f"{state}/groups")
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id")
    return (prints.join(named, "fp", "left")
            .select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id.  Of rows that repeat an id one stays.  Rows without an id
    cannot be named by a group and stay."""
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    first = (groups.where(F.col(id_col) == F.col("component_id"))
             .select(F.col(id_col).alias("_kept")).distinct())
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"))
    kept = packed.join(first, F.col("_id") == F.col("_kept"), "left_semi")
    order = Window.partitionBy("_id").orderBy(F.xxhash64(f"doc.{text_col}"))
    once = kept.withColumn("_n", F.row_number().over(order)).where("_n = 1")
    return once.select("doc.*").unionByName(docs.where(F.col(id_col).isNull()))
