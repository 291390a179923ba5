"""PageRank over a link graph with stored, resumable rounds.

With damping d, N vertices, D the rank held by vertices without out-links
before a round, and ``w(u, v) = n(u, v) / out(u)`` the share of u's rank sent
along each distinct edge:

``spread``        r'(v) = (1-d)/N + d * (D/N + sum_u w(u,v) * r(u))
``spread_extra``  r'(v) = (1-d)/N + d * (D/N + sum_u w(u,v) * (r(u) + d*D/N^2))
``drop``          r'(v) = (1-d)/N + d * sum_u w(u,v) * r(u)

``spread`` is the textbook form and conserves total rank when every target
is a vertex; ``spread_extra`` also gives each sender a share of the dangling
rank; ``drop`` loses the rank of dangling vertices and of links to targets
that are not vertices.  Exactly ``iterations`` rounds run, with no
convergence test and no normalisation.

Each round is one join of the cached edge weights with the previous ranks,
one aggregate per target and one join back to the vertices.  Numbers stand for
the page names, so that the links a round shuffles are short, and ranks are
merged with them rather than sent to every machine through the driver, which
would add up over many rounds.  A popular target is summed map-side.  After every
round the ranks are written as a Parquet table in the state folder, which cuts
the lineage and lets a stopped job resume from the last completed round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.operators.links import edge_weights
from kestrel.operators.numbering import number_links, number_pages

SPREAD = "spread"
SPREAD_EXTRA = "spread_extra"
DROP = "drop"
MODES = (SPREAD, SPREAD_EXTRA, DROP)


def _done(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_SUCCESS")


def _round_path(state_dir: str, i: int) -> str:
    return f"{state_dir}/numbered/ranks/round={i:04d}"


def _named_ranks(spark: SparkSession, state_dir: str, i: int) -> DataFrame:
    names = spark.read.parquet(f"{state_dir}/numbered/vertices").select("id", "page")
    return spark.read.parquet(_round_path(state_dir, i)).join(names, "id").select("page", "rank")


def completed_rounds(spark: SparkSession, state_dir: str, iterations: int) -> int:
    """The last round whose ranks are fully stored in ``state_dir`` (-1 if
    none).  A round counts only once its write has committed."""
    for i in range(iterations, -1, -1):
        if _done(spark, _round_path(state_dir, i)):
            return i
    return -1


def _prepare(vertices: DataFrame, edges: DataFrame, state_dir: str) -> None:
    """Store the per-round inputs once: each vertex's number and dangling flag,
    and the edge weights between numbers.  Rank sent to other targets is lost."""
    spark = vertices.sparkSession
    pages = f"{state_dir}/numbered/vertices"
    if not _done(spark, pages):
        sources = edges.select(F.col("src").alias("page")).distinct()
        number_pages(vertices.select("page")
                     .join(sources.withColumn("has_out", F.lit(True)), "page", "left")
                     .select("page", F.col("has_out").isNull().alias("dangling")), pages)
    if not _done(spark, f"{state_dir}/numbered/weights"):
        (number_links(edge_weights(edges).select("src", "dst", "weight"), spark.read.parquet(pages))
         .write.mode("overwrite").parquet(f"{state_dir}/numbered/weights"))


def pagerank(vertices: DataFrame, edges: DataFrame, state_dir: str, iterations: int = 10,
             damping: float = 0.85, mode: str = SPREAD,
             max_new_rounds: int | None = None) -> DataFrame:
    """``(page, rank)`` after ``iterations`` rounds.

    ``vertices`` holds ``page``; ``edges`` holds ``(src, dst, n)`` with every
    ``src`` a vertex.  Ranks after round i are kept under ``state_dir``; if
    rounds are already stored there the job continues from the last one, and
    a finished job returns its stored result.  ``max_new_rounds`` bounds the
    rounds run by this call (the result is then that of the last round run).
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    spark = vertices.sparkSession
    _prepare(vertices, edges, state_dir)
    flags = spark.read.parquet(f"{state_dir}/numbered/vertices")
    n = flags.count()
    if n == 0:
        return flags.select("page", F.lit(0.0).alias("rank")).limit(0)

    last = completed_rounds(spark, state_dir, iterations)
    if last < 0:
        (flags.select("id", F.lit(1.0 / n).alias("rank"), "dangling")
         .write.mode("overwrite").parquet(_round_path(state_dir, 0)))
        last = 0
    target = iterations if max_new_rounds is None else min(iterations, last + max_new_rounds)

    if last < target:
        # Not dealt out by source here: adaptive execution can split the join's
        # partitions when one page holds a large share of all links.
        weights = spark.read.parquet(f"{state_dir}/numbered/weights").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for i in range(last + 1, target + 1):
                _one_round(spark, weights, state_dir, i, n, damping, mode)
        finally:
            weights.unpersist()
        last = target
    return _named_ranks(spark, state_dir, last)


def settled_pagerank(vertices: DataFrame, edges: DataFrame, state_dir: str,
                     tolerance: float = 1e-6, damping: float = 0.85,
                     mode: str = SPREAD) -> DataFrame:
    """``(page, rank, rounds)`` after the first round that changes no rank by
    ``tolerance`` / N or more, with the number of rounds run.

    A stopped job continues from the rounds stored under ``state_dir``.
    """
    spark = vertices.sparkSession
    start = pagerank(vertices, edges, state_dir, iterations=0)
    n, rounds = start.count(), 0
    if n == 0:
        return start.withColumn("rounds", F.lit(0))
    weights = spark.read.parquet(f"{state_dir}/numbered/weights").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moved = tolerance
        while moved >= tolerance / n:
            rounds += 1
            if not _done(spark, _round_path(state_dir, rounds)):
                _one_round(spark, weights, state_dir, rounds, n, damping, mode)
            moved = spark.read.parquet(_round_path(state_dir, rounds)).agg(F.max("change")).first()[0]
    finally:
        weights.unpersist()
    return read_rank_snapshot(spark, state_dir, rounds).withColumn("rounds", F.lit(rounds))


def _one_round(spark: SparkSession, weights: DataFrame, state_dir: str, i: int, n: int,
               damping: float, mode: str) -> None:
    """Compute and store round ``i`` from the stored round ``i - 1``."""
    prev = spark.read.parquet(_round_path(state_dir, i - 1))
    if mode == DROP:
        dangling_mass = F.lit(0.0)
    else:
        # the rank held by dangling vertices, as a scalar subquery of this round
        dangling_mass = F.coalesce(prev.where("dangling").agg(F.sum("rank")).scalar(),
                                   F.lit(0.0))
    share = (F.lit(damping / (n * n)) * dangling_mass if mode == SPREAD_EXTRA
             else F.lit(0.0))
    base = F.lit((1.0 - damping) / n)
    if mode != DROP:
        base = base + F.lit(damping / n) * dangling_mass

    sent = (weights.join(prev.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
            .select("dst", (F.col("weight") * (F.col("rank") + share)).alias("flow")))
    inflow = sent.groupBy("dst").agg(F.sum("flow").alias("inflow"))
    new = (prev.select("id", "dangling", F.col("rank").alias("old"))
           .join(inflow.hint("merge"), F.col("id") == F.col("dst"), "left")
           .select("id",
                   (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                   "dangling", "old")
           .select("id", "rank", "dangling", F.abs(F.col("rank") - F.col("old")).alias("change")))
    new.write.mode("overwrite").parquet(_round_path(state_dir, i))


def read_rank_snapshot(spark: SparkSession, state_dir: str, i: int) -> DataFrame:
    """The ranks stored after round ``i`` (round 0 is the uniform start)."""
    if not _done(spark, _round_path(state_dir, i)):
        raise FileNotFoundError(f"round {i} is not stored under {state_dir}")
    return _named_ranks(spark, state_dir, i)
