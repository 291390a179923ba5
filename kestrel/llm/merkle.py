"""A Merkle manifest of a dataset: one root digest, and for each row the proof
that ties it to the root.

Rows are leaves of one tree per group (a language, say), in the order of their
ids.  Every ``FANOUT`` consecutive nodes, fewer at the end, become the digest of
their joined digests until one node remains, the group's *subroot*; the subroots
give the *root* in the same way.

Leaves are cut into aligned blocks that each fit a task.  A block hashes its own
subtree; blocks then meet in a butterfly exchange.  In each round a block meets
those whose number differs from its own in one base-``FANOUT`` digit.  They swap
the nodes they have reached, and each hashes the next ancestor for itself and
keeps the others as its proof.  After the last round every block knows the
subroot and its whole upper proof, and no second pass down the tree is needed.
The last places of a tree are filled with empty blocks, so that no block lacks a
partner.

A digest is SHA-256 in lowercase hexadecimal.  A proof is a list of levels from
the leaf upwards, each with the digests ``before`` and ``after`` the own node.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kestrel.session import run_dir

FANOUT = 8
#: Levels that a block hashes by itself; a block has up to FANOUT ** LEVELS leaves.
LEVELS = 4

PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the
    value as text, or as a dash if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def _hash(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels_of(leaves: list[str], depth: int) -> list[list[str]]:
    """The nodes of a subtree, level by level, with its root last."""
    levels = [leaves]
    for _ in range(depth):
        below = levels[-1]
        levels.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def beside(nodes: list[str]) -> list[dict[str, str]]:
    """What each node of a level needs to make its parent's digest."""
    return [{"before": "".join(nodes[i - i % FANOUT:i]), "after": "".join(nodes[i + 1:i - i % FANOUT + FANOUT])}
            for i in range(len(nodes))]


def rounds(nodes: int) -> int:
    """How often so many nodes must be joined until one remains."""
    n = 0
    while nodes > 1:
        nodes, n = -(-nodes // FANOUT), n + 1
    return n


def _exchange(blocks: DataFrame, times: int) -> DataFrame:
    """``(tree, place, top, upper)`` from ``(tree, place, node, size)``: the root of
    each tree and every node's proof.  ``size`` is the number of nodes in the tree,
    whose places count from 0; the largest tree needs ``times`` rounds."""
    width = F.lit(1).cast("long")
    for r in range(times):
        width = F.when(F.col("size") > FANOUT ** r, F.lit(FANOUT ** (r + 1))).otherwise(width)
    places = F.explode(F.sequence(F.lit(0), width - 1)).alias("place")
    filled = (blocks.groupBy("tree").agg(F.max("size").alias("size")).select("tree", "size", places)
              .join(blocks.select("tree", "place", "node"), ["tree", "place"], "left")
              .withColumn("upper", F.array().cast(PROOF)))

    def joined(members: Column, which) -> Column:
        return F.array_join(F.transform(F.filter(members, which), lambda m: m["node"]), "")

    for r in range(times):
        step = FANOUT ** r
        digit = F.expr(f"(place div {step}) % {FANOUT}")
        met = (filled.withColumn("meeting", F.col("place") - digit * step)
               .groupBy("tree", "size", "meeting")
               # Null nodes of empty blocks leave no digest behind.
               .agg(F.sort_array(F.collect_list(F.struct("place", "node", "upper"))).alias("members"))
               .select("tree", "size", "members", F.explode("members").alias("own")))
        level = F.struct(joined(F.col("members"), lambda m: m["place"] < F.col("own.place")).alias("before"),
                         joined(F.col("members"), lambda m: m["place"] > F.col("own.place")).alias("after"))
        everyone = joined(F.col("members"), lambda m: F.lit(True))
        goes_on = F.col("size") > step
        filled = met.select(
            "tree", "size", F.col("own.place").alias("place"),
            F.when(~goes_on, F.col("own.node")).when(everyone != "", F.sha2(everyone, 256)).alias("node"),
            F.when(goes_on, F.concat("own.upper", F.array(level))).otherwise(F.col("own.upper")).alias("upper"))
    return (filled.where(F.col("place") < F.col("size"))
            .select("tree", "place", F.col("node").alias("top"), "upper"))


def prove(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang",
          id_col: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """``rows`` as a struct ``doc`` with ``subroot``, ``root`` and ``proof``.

    ``leaf_col`` holds each row's digest (see ``row_digest``).  Groups are ordered by
    name in bytes, a null one first; leaves by id, null ids first, and rows that
    repeat an id by their digest.  Equal rows are leaves of their own.  A group
    of one row has that row's digest as its subroot.  An empty table has no root
    and gives no rows.
    """
    spark, state, block = rows.sparkSession, run_dir(rows.sparkSession, "merkle"), FANOUT ** levels
    # Rows lie in order across the written files and are numbered within each.
    (rows.select(F.col(group_col).alias("grp"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"),
                 F.struct("*").alias("doc"))
     .repartitionByRange("grp", "id", "leaf").sortWithinPartitions("grp", "id", "leaf")
     .select("grp", "leaf", "doc", F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{state}/leaves"))
    leaves = spark.read.parquet(f"{state}/leaves").withColumn("shard", F.shiftright("row", 33))
    # One row for each group in each file.
    own = Window.partitionBy("grp")
    runs = (leaves.groupBy("grp", "shard").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
            .select("grp", "shard", "first", F.sum("n").over(own).alias("leaves"),
                    (F.sum("n").over(own.orderBy("shard")) - F.col("n")).alias("earlier")))
    runs.write.parquet(f"{state}/runs")
    runs = spark.read.parquet(f"{state}/runs")
    # One row for each group.
    trees = (runs.groupBy("grp").agg(F.first("leaves").alias("leaves"))
             .select("grp", "leaves", (F.row_number().over(Window.orderBy("grp")) - 1).cast("long").alias("tree")))
    trees.write.parquet(f"{state}/trees")
    trees = spark.read.parquet(f"{state}/trees")
    most, groups = trees.agg(F.max("leaves"), F.count(F.lit(1))).first()

    numbered = runs.alias("r").join(trees.alias("t"), F.col("r.grp").eqNullSafe(F.col("t.grp"))).select(
        F.col("r.grp").alias("run_grp"), F.col("shard").alias("run_shard"), "first", "earlier", "r.leaves", "tree")
    position = F.col("row") - F.col("first") + F.col("earlier")
    placed = leaves.join(numbered, (F.col("shard") == F.col("run_shard"))
                         & F.col("grp").eqNullSafe(F.col("run_grp"))).select(
        "tree", "leaves", F.floor(position / block).alias("place"), (position % block).alias("at"), "leaf", "doc")

    def block_root(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        leaves = table["leaves"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "node": levels_of(table["leaf"].to_pylist(), min(levels, rounds(leaves)))[-1],
                         "size": [-(-leaves // block)]})

    roots = (placed.drop("doc").groupBy("tree", "place")
             .applyInArrow(block_root, "tree long, place long, node string, size long"))
    _exchange(roots, rounds(-(-(most or 0) // block))).write.parquet(f"{state}/upper")
    upper = spark.read.parquet(f"{state}/upper")
    tops = _exchange(upper.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("node"),
        F.lit(groups).cast("long").alias("size")), rounds(groups))
    known = (upper.join(tops.select(F.col("place").alias("tree"), F.col("top").alias("root"),
                                    F.col("upper").alias("last")), "tree")
             .select("tree", "place", F.col("top").alias("subroot"), "root",
                     F.concat("upper", "last").alias("upper")))

    schema = StructType([StructField("doc", placed.schema["doc"].dataType), StructField("subroot", StringType()),
                         StructField("root", StringType()), StructField("proof", PROOF)])

    def proofs(mine: pa.Table, above: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_type

        mine, (above,) = mine.sort_by("at"), above.to_pylist()
        depth = min(levels, rounds(mine["leaves"][0].as_py()))
        others = [beside(nodes) for nodes in levels_of(mine["leaf"].to_pylist(), depth)[:-1]]
        found = [[*(level[i // FANOUT ** n] for n, level in enumerate(others)), *above["upper"]]
                 for i in range(len(mine))]
        return pa.table({"doc": mine["doc"], "subroot": [above["subroot"]] * len(mine),
                         "root": [above["root"]] * len(mine), "proof": pa.array(found, to_arrow_type(PROOF))})

    return (placed.groupBy("tree", "place").cogroup(known.groupBy("tree", "place"))
            .applyInArrow(proofs, schema))
