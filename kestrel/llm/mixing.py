"""Mixing sources to target weights.

Every source gets a target in words.  Its documents are put in a random but
repeatable order and read off until the target is reached; a source whose
target exceeds its size is read again from the start.  What is read is cut
into blocks of about ``BLOCK_WORDS`` words, each a run of whole documents.

Blocks are dealt to output shards by a multivariate-hypergeometric splitting
tree: the root holds the exact number of blocks of each source, and every
node draws how many of each go to its left half, as if all blocks had been
shuffled together.  A leaf is one shard.  Each node's draw depends only on the
seed and the node, so any task can walk from the root to the shard of a block
without a central pass.  Within a shard documents are shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in a block, about 0.4 MB of text.
BLOCK_WORDS = 65_536
#: Documents that share one running sum of sizes, on average.
_RUN_ROWS = 4096


def word_count(column) -> F.Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float,
            most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  A target stops at
    ``most_repeats`` times its source; what is left over is divided again
    among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        if not full:
            return found | {s: unit * weight[s] for s in open_}
        for s in full:
            found[s] = float(most_repeats * sizes[s])
        left -= sum(found[s] for s in full)
        open_ = [s for s in open_ if s not in found]
    return found


def _permuted(value: int, n: int, seed: int) -> int:
    """The place of ``value`` in a random order of ``range(n)``: a four-round
    Feistel network, repeated until it lands inside the range."""
    half = max(1, (n - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(4):
            mixed = (right * 0x9E3779B97F4A7C15 + seed * 0xC2B2AE3D27D4EB4F + turn + 1) & (2**64 - 1)
            mixed = ((mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9) & (2**64 - 1)
            left, right = right, left ^ (mixed >> 32 & mask)
        value = left << half | right
        if value < n:
            return value


class SplittingTree:
    """Deals ``quotas[i]`` blocks of source ``i`` to ``shards`` shards of
    nearly equal numbers of blocks."""

    def __init__(self, quotas: tuple[int, ...], shards: int, seed: int):
        self.quotas, self.shards, self.seed = quotas, shards, seed
        self._left = lru_cache(maxsize=100_000)(self._draw)

    def _draw(self, lo: int, hi: int, quotas: tuple[int, ...]) -> tuple[int, ...]:
        """Blocks of each source that go to the first half of shards [lo, hi)."""
        total, middle = sum(quotas), (lo + hi) // 2
        taken = total * (middle - lo) // (hi - lo)
        draw = np.random.default_rng([self.seed, lo, hi])
        return tuple(map(int, draw.multivariate_hypergeometric(quotas, taken, method="marginals")))

    def shard(self, source: int, block: int) -> int:
        """The shard of a source's block."""
        place = _permuted(block, self.quotas[source], self.seed + source)
        lo, hi, quotas = 0, self.shards, self.quotas
        while hi - lo > 1:
            left, middle = self._left(lo, hi, quotas), (lo + hi) // 2
            if place < left[source]:
                hi, quotas = middle, left
            else:
                place -= left[source]
                lo, quotas = middle, tuple(q - x for q, x in zip(quotas, left))
        return lo


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             most_repeats: int = 2, shard_blocks: int = 16, seed: int = 17,
             source_col: str = "source", text_col: str = "text",
             id_col: str = "doc_id") -> DataFrame:
    """What the mix takes from every document.

    Returns the documents as a struct ``doc`` with ``size`` (words),
    ``source_size``, ``target`` and ``draws``: an array of ``(shard, place,
    words)``, one for each time that the document is drawn.  It is drawn whole
    but for the last one of each source, which is cut where the target is
    reached.  Null and empty texts have no words and are never drawn.  The
    list of sources is a recipe that the driver holds; an empty table gives no
    rows.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"),
                        F.xxhash64(F.lit(seed), id_col, text_col).alias("order"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"),
                                         F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r.source: r["size"] for r in totals}
    wanted = targets(sizes, weights, share, most_repeats)
    names = list(wanted)
    quotas = tuple(-(-int(wanted[s] + 0.5) // BLOCK_WORDS) for s in names)
    shards = max(1, -(-sum(quotas) // shard_blocks))
    # One row per source, already held by the driver.
    recipe = F.broadcast(docs.sparkSession.createDataFrame(
        [(s, i, sizes[s], wanted[s], int(wanted[s] + 0.5)) for i, s in enumerate(names)],
        "name string, source_no int, source_size long, target double, quota long"))

    # The running sum over a source's order, in two steps: over runs of the
    # order, then within each run.
    runs = max(1, sum(r["rows"] for r in totals) // _RUN_ROWS)
    sized = (sized.join(recipe, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("run", F.floor(F.col("order") / F.lit(2.0 ** 64 / runs))))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
               .select("source_no", "run",
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source_no", "run").orderBy("order", f"doc.{id_col}", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["source_no", "run"])
              .withColumn("at", F.col("ahead") + F.col("offset")))

    @F.pandas_udf("array<int>")
    def shards_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tree = SplittingTree(quotas, shards, seed)
        for source, blocks in batches:
            yield pd.Series([[tree.shard(s, b) if b >= 0 else -1 for b in own.tolist()]
                             for s, own in zip(source, blocks)])

    starts = [F.col("at") + F.col("source_size") * turn for turn in range(most_repeats)]
    words = [F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - at)) for at in starts]
    placed = placed.withColumn("shards", shards_of("source_no", F.array(
        *[F.when(w > 0, F.floor(at / BLOCK_WORDS)).otherwise(-1) for at, w in zip(starts, words)])))
    draws = F.array(*[F.struct(F.col("shards")[turn].alias("shard"),
                               F.xxhash64("order", F.lit(turn)).alias("place"), w.alias("words"))
                      for turn, w in enumerate(words)])
    return placed.select("doc", "size", "source_size", "target",
                         F.filter(draws, lambda d: d["words"] > 0).alias("draws"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **recipe) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a
    document is drawn, shard by shard in shuffled order."""
    drawn = (draw_mix(docs, text_col=text_col, **recipe)
             .select("doc", "size", F.inline("draws"))
             .repartition("shard").sortWithinPartitions("shard", "place"))
    space, word = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
    words = F.split(F.regexp_replace(F.col(f"doc.{text_col}"), f"^{space}+", ""),
                    f"(?<={space})(?={word})")
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col(f"doc.{text_col}"))
    return drawn.select(*[(text if c == text_col else F.col(f"doc.`{c}`")).alias(c)
                          for c in docs.columns])
