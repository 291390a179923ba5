"""Connected components by alternating star steps (Kiveris et al., 2014).

Each round rewires the edges twice.  The large step links every neighbour
above a vertex to the smallest vertex in its neighbourhood; the small step
does the same for the vertex and its neighbours below it.  Rewiring never
joins or splits a component, and the edges turn into one star per component
around its smallest vertex.  The number of rounds grows with the logarithm of
the component size, so long chains are no harder than hubs.

A round is two minimum aggregates (partial before the shuffle) and two joins
that adaptive execution can split when one vertex has very many links.  Edges
are written after every round, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_step(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = (down.join(lowest, "a").where(F.col("b") != F.col("low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def component_roots(edges: DataFrame, state_dir: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` but the roots themselves.

    ``edges`` has two columns of one orderable type, in any order and
    direction; nulls and self-links are ignored.  ``root`` is the smallest
    node of the component.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    edges = (edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull()
                    & (F.col(first) != F.col(second))).distinct())
    seen, step = None, 0
    while True:
        edges.write.mode("overwrite").parquet(f"{state_dir}/edges={step}")
        edges = spark.read.parquet(f"{state_dir}/edges={step}")
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        edges = _small_step(_large_step(edges))


def weak_components(vertices: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(page, component, size)``: each vertex, the smallest vertex name of
    its component (links followed in either direction) and the component's
    vertex count."""
    roots = component_roots(edges.select("src", "dst"), state_dir)
    labels = (vertices.join(roots.withColumnRenamed("node", "page"), "page", "left")
              .select("page", F.coalesce("root", "page").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("page", "component", "size")
