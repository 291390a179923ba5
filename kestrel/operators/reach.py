"""Which pages can reach each other, and how tightly pages are woven together.

Both work by rounds in which each vertex learns from its neighbours.  A round
joins the links with stored vertices and aggregates in parts, so a page with very
many links is never gathered in one place.  Rounds are written to storage, which
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.numbering import linked_pages, number_links, number_pages


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lowest_origin(labels: DataFrame, links: DataFrame, state_dir: str) -> DataFrame:
    """``(page, label)`` with the lowest label among those of the page itself and of
    all pages that lead to it over ``links`` (``src, dst``).

    Only pages whose label fell pass it on.  There are as many rounds as links on
    the longest way that a label takes.
    """
    state, turn = labels.select("page", "label", F.col("label").isNotNull().alias("fell")), 0
    while True:
        state = _stored(state, f"{state_dir}/labels={turn}")
        if state.where("fell").isEmpty():
            return state.select("page", "label")
        offered = (links.join(state.where("fell").select(F.col("page").alias("src"), "label"), "src")
                   .groupBy(F.col("dst").alias("page")).agg(F.min("label").alias("offer")))
        falls = F.col("offer").isNotNull() & (F.col("label").isNull() | (F.col("offer") < F.col("label")))
        state = (state.join(offered, "page", "left")
                 .select("page", F.when(falls, F.col("offer")).otherwise(F.col("label")).alias("label"),
                         falls.alias("fell")))
        turn += 1


def mutual_groups(vertices: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(page, group_name, size)``: pages that lead to each other over any number
    of links form a group, named by its first member in binary order.

    Pages without a link in or out among those left stand alone and are set
    aside.  Each other page takes the first name that leads to it.  The page of
    that name and those of its followers that lead back to it are one group.  What
    is left starts again.
    """
    links = _stored(edges.where("src != dst").select("src", "dst").distinct(), f"{state_dir}/links=0")
    left = _stored(vertices.select("page").distinct(), f"{state_dir}/left=0")
    groups, turn = [], 0
    while not left.isEmpty():
        turn += 1
        state = f"{state_dir}/round={turn}"
        bound = links.select(F.col("src").alias("page")).intersect(links.select(F.col("dst").alias("page")))
        bound = _stored(bound, f"{state}/bound")
        groups.append(_stored(left.join(bound, "page", "left_anti").select("page", F.col("page").alias("group_name")),
                              f"{state}/alone"))
        links = _stored(_among(links, bound), f"{state}/links")
        colours = lowest_origin(bound.select("page", F.col("page").alias("label")), links, f"{state}/ahead")
        coloured = _stored(
            links.join(colours.select(F.col("page").alias("src"), F.col("label").alias("colour")), "src")
            .join(colours.select(F.col("page").alias("dst"), F.col("label").alias("colour")), ["dst", "colour"])
            .select(F.col("dst").alias("src"), F.col("src").alias("dst")), f"{state}/coloured")
        starts = colours.select("page", F.when(F.col("page") == F.col("label"), F.col("label")).alias("label"))
        back = lowest_origin(starts, coloured, f"{state}/back")
        groups.append(back.where("label is not null").select("page", F.col("label").alias("group_name")))
        left = _stored(back.where("label is null").select("page"), f"{state_dir}/left={turn}")
        links = _stored(_among(links, left), f"{state_dir}/links={turn}")
    if not groups:
        return vertices.select("page", F.col("page").alias("group_name"), F.lit(1).cast("long").alias("size"))
    found = groups[0]
    for group in groups[1:]:
        found = found.unionByName(group)
    found = _stored(found, f"{state_dir}/found")
    sizes = _stored(found.groupBy("group_name").agg(F.count(F.lit(1)).alias("size")), f"{state_dir}/sizes")
    return found.join(sizes, "group_name").select("page", "group_name", "size")


def _among(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The links between some of the pages."""
    return (links.join(pages.select(F.col("page").alias("src")), "src", "left_semi")
            .join(pages.select(F.col("page").alias("dst")), "dst", "left_semi"))


def core_numbers(vertices: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(page, core)``: the largest k for which the page is in a set of pages that
    each have k neighbours or more in the set.  Links count in both directions.

    Each page starts with its number of neighbours as an estimate.  It then takes
    the largest h for which h neighbours have an estimate of h or more, until
    nothing changes (Montresor et al., 2013).  Only pages with a neighbour that fell
    below their own estimate look again.  Estimates of all pages are merged with the
    links, never sent to every machine, as there may be many rounds.
    """
    links = edges.where("src != dst").select("src", "dst")
    pages = number_pages(linked_pages(links), f"{state_dir}/pages")
    links = number_links(links, pages).select("src", "dst")
    links = _stored(links.union(links.select("dst", "src")).distinct(), f"{state_dir}/links")
    state = _stored(links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core")), f"{state_dir}/cores=0")
    fell, turn = state, 0
    while not fell.isEmpty():
        turn += 1
        lowest = (links.join(fell.select(F.col("id").alias("dst"), "core"), "dst")
                  .groupBy(F.col("src").alias("id")).agg(F.min("core").alias("lowest")))
        again = _stored(state.hint("merge").join(lowest, "id").where("lowest < core").select("id", "core"),
                        f"{state_dir}/again={turn}")
        # Counts of neighbours by estimate, none above the own one, are few however many neighbours there are.
        counts = (links.join(again.select(F.col("id").alias("src"), "core"), "src")
                  .join(state.select(F.col("id").alias("dst"), F.col("core").alias("other")).hint("merge"), "dst")
                  .groupBy("src", "core", F.least("core", "other").alias("least")).agg(F.count(F.lit(1)).alias("n")))
        reached = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("least")))
        fell = _stored(counts.select("src", "core", F.least("least", reached).alias("h"))
                       .groupBy(F.col("src").alias("id"), "core").agg(F.max("h").alias("h")).where("h < core")
                       .select("id", F.col("h").alias("core")), f"{state_dir}/fell={turn}")
        state = _stored(state.join(fell.select("id", F.col("core").alias("h")), "id", "left")
                        .select("id", F.coalesce("h", "core").alias("core")), f"{state_dir}/cores={turn}")
    return (vertices.select("page").join(pages.join(state, "id").select("page", "core"), "page", "left")
            .select("page", F.coalesce("core", F.lit(0)).cast("int").alias("core")))
