"""Pages that are often linked from the same places.

Two pages are as similar as the share of pages linking to both among those
linking to either.  Most common links come from pages with few links, whose
targets are paired directly.  A page with very many links would give far too many
pairs.  What two targets have in common through such *hubs* alone depends only on
which hubs link to them, and their score also on how many pages do.  So targets
that agree in both form a class; classes are compared in blocks, and of each class
only the first names can matter.

Numbers in the order of the names stand for the pages until the end, as there are
many more pairs than pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.numbering import linked_pages, number_links, number_pages

#: Links from which a page is a hub.
HUB_LINKS = 500
#: Classes that are compared at once.
BLOCK = 1000


def _score(common, first, second):
    return common / (first + second - common)


def _first(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best rows of each ``key``, numbered by ``pos``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.desc("n_common"), "related")
    return rows.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)


def _light_pairs(links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Both orders of each pair that a page with few links links to."""
    targets = F.col("targets")
    pairs = (links.groupBy("src").agg(F.collect_list(F.struct("dst", "n_in")).alias("targets"))
             .select(F.explode(targets).alias("a"), "targets")
             .select("a", F.explode(F.filter(targets, lambda t: t["dst"] > F.col("a.dst"))).alias("b"))
             .select(*[F.col(f"{side}.{x}").alias(f"{side}_{x}") for side in ("a", "b") for x in ("dst", "n_in")])
             .groupBy("a_dst", "a_n_in", "b_dst", "b_n_in").agg(F.count(F.lit(1)).alias("n_common")))
    if hubs is not None:
        for side in ("a", "b"):
            pairs = pairs.join(hubs.select(F.col("dst").alias(f"{side}_dst"), F.col("hubs").alias(f"{side}_hubs")),
                               f"{side}_dst", "left")
        shared = F.coalesce(F.size(F.array_intersect("a_hubs", "b_hubs")), F.lit(0))
        pairs = pairs.withColumn("n_common", F.col("n_common") + F.greatest(shared, F.lit(0)))
    score = _score(F.col("n_common"), F.col("a_n_in"), F.col("b_n_in")).alias("score")
    both = F.array(*[F.struct(F.col(x).alias("page"), F.col(y).alias("related"))
                     for x, y in (("a_dst", "b_dst"), ("b_dst", "a_dst"))])
    return pairs.select(F.inline(both), "n_common", score)


def best_classes(rows: list[dict], others: list[dict], k: int) -> Iterator[tuple[int, int, int, float]]:
    """For each class in ``rows`` the ``k`` of ``others`` that score highest by their hubs."""
    others = sorted(others, key=lambda c: c["name"])
    column = {hub: i for i, hub in enumerate({h for c in others for h in c["hubs"]})}

    def linked(classes: list[dict]) -> np.ndarray:
        table = np.zeros((len(classes), len(column)), np.float32)
        for i, c in enumerate(classes):
            table[i, [column[h] for h in c["hubs"] if h in column]] = 1
        return table

    common = (linked(rows) @ linked(others).T).astype(np.int64)
    size, other_size = (np.array([c["n_in"] for c in side]) for side in (rows, others))
    score = _score(common, size[:, None], other_size)
    place = np.broadcast_to(np.arange(len(others)), common.shape)
    order = np.lexsort((place, -common, -score), axis=1)[:, :k]
    for i, best in enumerate(order.tolist()):
        for j in best:
            if common[i, j]:
                yield rows[i]["name"], others[j]["name"], int(common[i, j]), float(score[i, j])


def _hub_pairs(hubs: DataFrame, k: int, state_dir: str) -> DataFrame:
    """For each target of a hub, the pages that score highest by hubs alone."""
    spark, kind = hubs.sparkSession, ["hubs", "n_in"]
    firsts = (hubs.withColumn("pos", F.row_number().over(Window.partitionBy(*kind).orderBy("dst")))
              .where(F.col("pos") <= k + 1).groupBy(*kind)
              .agg(F.min("dst").alias("name"), F.sort_array(F.collect_list("dst")).alias("members")))
    firsts.write.parquet(f"{state_dir}/classes")
    classes = spark.read.parquet(f"{state_dir}/classes")

    keyed = classes.select("name", "hubs", "n_in", F.explode("hubs").alias("hub"))
    (keyed.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
     .write.parquet(f"{state_dir}/blocks"))
    met = (keyed.join(spark.read.parquet(f"{state_dir}/blocks"), "hub")
           .withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .groupBy("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
           .agg(F.collect_list(F.struct("name", "hubs", "n_in", "block")).alias("classes")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
                found = batch.column("classes")[row].as_py()
                first, last = ([c for c in found if c["block"] == b] for b in (low, high))
                best = list(best_classes(first, last, k + 1))
                if low != high:
                    best += best_classes(last, first, k + 1)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("page", "related", "n_common", "score"), b)) for b in best], schema=pa.schema(
                        [("page", pa.int64()), ("related", pa.int64()), ("n_common", pa.int64()), ("score", pa.float64())]))

    best = _first(met.mapInArrow(compare, "page long, related long, n_common long, score double").distinct(),
                  "page", k + 1)
    # From classes to their first members, and from those to all pages of the class.
    names = (best.join(classes.select(F.col("name").alias("related"), "members"), "related")
             .select("page", F.explode("members").alias("related"), "n_common", "score"))
    (_first(names, "page", k + 1).groupBy("page")
     .agg(F.collect_list(F.struct("related", "n_common", "score")).alias("best"))
     .join(classes.select(F.col("name").alias("page"), *kind), "page").drop("page")
     .write.parquet(f"{state_dir}/best"))
    return (hubs.join(spark.read.parquet(f"{state_dir}/best"), kind)
            .select(F.col("dst").alias("page"), F.inline("best")).where("page != related"))


def related_pages(edges: DataFrame, state_dir: str, k: int = 10, hub_links: int = HUB_LINKS) -> DataFrame:
    """``(page, pos, related, n_common, score)``: for each target in ``edges``, the ``k``
    others with the highest score.

    ``edges`` has each ``(src, dst)`` once.  ``n_common`` pages link to both, and
    ``score`` is their share of those that link to either.  Ties go to the
    larger ``n_common``, then to the first name in binary order.  Targets that
    share no linking page with another are absent.
    """
    spark = edges.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{state_dir}/{name}")
        return spark.read.parquet(f"{state_dir}/{name}")

    pages = number_pages(linked_pages(edges), f"{state_dir}/pages")
    edges = stored("numbered", number_links(edges.select("src", "dst"), pages))
    # Stored before they are joined, so that the links of one page can be split.
    incoming = stored("incoming", edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n_in")))
    outgoing = stored("outgoing", edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_out")))
    links = stored("links", edges.select("src", "dst").join(incoming, "dst").join(outgoing, "src")
                   .select("src", "dst", "n_in", (F.col("n_out") > hub_links).alias("from_hub")))
    light, hubs = links.where("not from_hub"), None
    if not links.where("from_hub").isEmpty():
        hubs = stored("hubs", links.where("from_hub").groupBy("dst", "n_in")
                      .agg(F.sort_array(F.collect_list("src")).alias("hubs")))
    pairs = _light_pairs(light, hubs)
    if hubs is not None:
        # A pair found in both ways has its whole count among the direct ones.
        best = F.max(F.struct("score", "n_common")).alias("best")
        pairs = (_first(pairs, "page", k).drop("pos").unionByName(_hub_pairs(hubs, k, state_dir))
                 .groupBy("page", "related").agg(best).select("page", "related", "best.n_common", "best.score"))
    found = _first(pairs, "page", k)
    for end in ("page", "related"):
        names = pages.select(F.col("id").alias(end), F.col("page").alias("name"))
        found = found.join(names, end).drop(end).withColumnRenamed("name", end)
    return found.select("page", "pos", "related", "n_common", "score")
