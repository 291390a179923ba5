"""Exact top-k search by inner product with multi-resolution segment statistics.

Each vector is cut into segments, and each segment is summed up by its mean
and deviation.  Two vectors are at least as far apart as their segments'
means and deviations say, and distance and norms give the largest inner
product that a candidate can still reach.  Few, long segments are tried
first, then more, shorter ones; only candidates that both let through are
scored.  The result is exact.

Queries and candidates are packed into blocks.  Every block of queries meets
every block of candidates once, and each such pair is work of its own that any
task can do.  Pruning starts from a floor that each query finds in the first
block of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import small_batches
from kestrel.session import run_dir

#: Vectors in a block, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: Tasks that share the pairs of blocks, at most.
MOST_TASKS = 10_000
#: Segments at each resolution, coarse to fine.
SEGMENTS = (4, 16)


def _blocks(rows: DataFrame, size: int, path: str) -> tuple[DataFrame, int]:
    """``(block, dim, ids, vectors)``, stored: the vectors of each block and length
    end to end; and the number of blocks.  A vector's block follows from its id."""
    spark, n = rows.sparkSession, max(1, -(-rows.count() // size))
    (rows.groupBy("id").agg(F.min("vector").alias("vector"))
     .groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block"), F.size("vector").alias("dim"))
     .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
     .select("block", "dim", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"))
     .write.parquet(path))
    return spark.read.parquet(path), n


def _matrix(batch: pa.RecordBatch, row: int, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    names = batch.column(ids)[row].values.to_numpy()
    return names, batch.column(vectors)[row].values.to_numpy().reshape(len(names), -1)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that squared
    distances between rows never exceed those between the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    return np.hstack([np.sqrt(p.shape[1]) * np.column_stack([p.mean(axis=1), p.std(axis=1)])
                      for p in parts] or [np.zeros((len(vectors), 0))])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def kth_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> np.ndarray:
    """Each query's k-th highest score among the vectors other than its own, which
    no worse candidate needs to be compared with; -inf if there are fewer."""
    if len(ids) < k:
        return np.full(len(query_ids), -np.inf)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best candidates of each query within one block, as (query, ids,
    scores).  Candidates that score below the query's floor may be left out."""
    norms, query_norms = (vectors ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    squares = [(a ** 2).sum(axis=1) for _, a in levels]
    for i, query in enumerate(queries):
        # distance^2 = norms + query norm - 2 score, and the statistics bound it from below.
        slack = 1e-9 * (norms + query_norms[i]) + 1e-9
        most = norms + query_norms[i] - 2 * floors[i] + slack
        left = np.flatnonzero(ids != query_ids[i])
        for (own, other), square in zip(levels, squares):
            least = square[left] + own[i] @ own[i] - 2 * (other[left] @ own[i])
            left = left[least <= most[left]]
        scores = vectors[left] @ query
        best = _best(scores, ids[left], k)
        yield int(query_ids[i]), ids[left][best], scores[best]


def is_finite(vector: F.Column) -> F.Column:
    """Whether all components are finite numbers; null for a null vector."""
    return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the k candidates of the
    highest inner product, other than rows with its own id, ties to smaller ids.

    Ids are integers.  Rows without id, null vectors and vectors with a null
    or non-finite component take no part; a vector meets only vectors of its
    own length.  Of rows that share an id, in either table, the one with the
    smallest vector counts, once.  A query need not be a candidate.  An empty
    table gives no rows.  Scores are doubles, exact where all components are
    integers and no sum exceeds 2^53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return small_batches(rows).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & is_finite(F.col("vector")))

    spark, state = candidates.sparkSession, run_dir(candidates.sparkSession, "vector_search")
    asked, n_asked = _blocks(usable(queries), QUERY_BLOCK, f"{state}/queries")
    given, n_given = _blocks(usable(candidates), CANDIDATE_BLOCK, f"{state}/candidates")
    columns = ["query_block", "dim", "query_ids", "query_vectors"]

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = []
            for row in range(batch.num_rows):
                own, a = _matrix(batch, row, "query_ids", "query_vectors")
                found = np.full(len(own), -np.inf)
                if batch.column("ids")[row].is_valid:
                    found = kth_scores(own, a, *_matrix(batch, row, "ids", "vectors"), k)
                floors.append(found)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(floors, pa.list_(pa.float64()))], [*columns, "floors"])

    schema = "query_block int, dim int, query_ids array<long>, query_vectors array<double>, floors array<double>"
    first = given.where("block = 0").drop("block")
    asked.toDF(*columns).join(first, "dim", "left").select(*columns, "ids", "vectors").mapInArrow(
        with_floors, schema).write.parquet(f"{state}/floors")

    # The query set against all rows: one key for each pair of blocks spreads them evenly.
    def paired(blocks: DataFrame, other: str, n: int) -> DataFrame:
        return (blocks.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                .repartition(min(n_asked * n_given, MOST_TASKS), "query_block", "block"))

    # Merged, never broadcast: stored blocks are small, but each is repeated for every block it meets.
    met = (paired(given, "query_block", n_asked)
           .join(paired(spark.read.parquet(f"{state}/floors"), "block", n_given).hint("merge"),
                 ["query_block", "block", "dim"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, a = _matrix(batch, row, "query_ids", "query_vectors")
                floors = batch.column("floors")[row].values.to_numpy()
                found = list(search_block(own, a, floors, *_matrix(batch, row, "ids", "vectors"), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found])
                              .astype(np.int64)),
                     pa.array(np.concatenate([x for _, x, _ in found])),
                     pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.mapInArrow(run, "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
