"""Link analysis jobs over the ``page_dump`` table: link graphs, graph
statistics, PageRank in three dangling-rank modes and top pages.

Jobs that use the graph more than once build it once and store its vertex
and edge tables in the run folder, so the HTML is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.operators import closeness
from kestrel.operators import links as lk
from kestrel.operators import ordering
from kestrel.operators import pagerank as pr
from kestrel.operators import reach, related, search_index
from kestrel.plans.common import job_dir, materialize
from kestrel.session import shared_dir
from kestrel.sources import sinks
from kestrel.sources.tables import read_page_dump, table_path


DAMPING = 0.85
ITERATIONS = 10


def store_graph(vertices: DataFrame, edges: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the vertex and edge tables under ``out`` and return them read
    back; later steps read the stored graph instead of parsing again."""
    spark = vertices.sparkSession
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    vertices.write.mode("overwrite").parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices"), spark.read.parquet(f"{out}/edges")


def build_and_store_graph(dump: DataFrame, dialect: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse the dump once, store the parsed records, then build and store
    the vertex and edge tables from them."""
    spark = dump.sparkSession
    lk.parse_dump(dump, dialect).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    return store_graph(*lk.graph_from_parsed(parsed, dialect), out)


def _graph(spark: SparkSession, folder: str, job: str,
           dialect: str = lk.SALVAGE) -> tuple[DataFrame, DataFrame, str]:
    out = job_dir(spark, job)
    vertices, edges = build_and_store_graph(read_page_dump(spark, folder), dialect,
                                            f"{out}/graph")
    return vertices, edges, out


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    return lk.page_records(read_page_dump(spark, folder))


def article_filter(spark: SparkSession, folder: str) -> DataFrame:
    return lk.article_filter(lk.page_records(read_page_dump(spark, folder)))


def page_hrefs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hrefs inside each article's first body container, counted per page."""
    articles = lk.article_filter(lk.page_records(read_page_dump(spark, folder)))
    return lk.href_counts(lk.extract_hrefs(articles, lk.SALVAGE, first_only=True))


def link_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the link graph, write its vertex and edge tables, return the edges."""
    _, edges, _ = _graph(spark, folder, "link_graph_build")
    return edges


def strict_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The strict graph's edges; its vertex table holds surviving pages only."""
    _, edges, _ = _graph(spark, folder, "strict_link_graph", lk.STRICT)
    return edges


def all_vertices(spark: SparkSession, folder: str) -> DataFrame:
    vertices, _, _ = _graph(spark, folder, "all_vertices")
    return vertices


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    return lk.dangling_pages(*_graph(spark, folder, "dangling_pages")[:2])


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return lk.adjacency_lists(*_graph(spark, folder, "adjacency_lists")[:2])


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return lk.out_degrees(*_graph(spark, folder, "out_degrees")[:2])


def graph_totals(spark: SparkSession, folder: str) -> DataFrame:
    return lk.graph_totals(*_graph(spark, folder, "graph_totals")[:2])


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return lk.rank_contributions(*_graph(spark, folder, "rank_contributions")[:2])


def page_inflow(spark: SparkSession, folder: str) -> DataFrame:
    return lk.page_inflow(*_graph(spark, folder, "page_inflow")[:2])


def dead_links(spark: SparkSession, folder: str) -> DataFrame:
    return lk.dead_links(*_graph(spark, folder, "dead_links", lk.STRICT)[:2])


def top_in_linked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    counts = lk.in_link_counts(*_graph(spark, folder, "top_in_linked_pages")[:2])
    top = ordering.top_k(counts, [F.col("in_links").desc(), F.col("page").asc()], k)
    return top.select("pos", "page", "in_links", "n_sources")


def page_dump_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return lk.dump_quality(read_page_dump(spark, folder))


def _ranks(spark: SparkSession, folder: str, job: str, dialect: str, mode: str,
           iterations: int = 10) -> DataFrame:
    vertices, edges, out = _graph(spark, folder, job, dialect)
    return pr.pagerank(vertices, edges, f"{out}/pagerank", iterations=iterations, mode=mode)


def pagerank_spread(spark: SparkSession, folder: str) -> DataFrame:
    return _ranks(spark, folder, "pagerank_spread", lk.SALVAGE, pr.SPREAD)


def pagerank_spread_extra(spark: SparkSession, folder: str) -> DataFrame:
    return _ranks(spark, folder, "pagerank_spread_extra", lk.SALVAGE, pr.SPREAD_EXTRA)


def pagerank_drop(spark: SparkSession, folder: str) -> DataFrame:
    return _ranks(spark, folder, "pagerank_drop", lk.STRICT, pr.DROP)


def pagerank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank repeated until ranks settle, with the number of rounds taken."""
    vertices, edges, out = _graph(spark, folder, "pagerank_convergence")
    return pr.settled_pagerank(vertices, edges, f"{out}/pagerank", damping=DAMPING)


def click_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest clicks from the most linked page to each page, to find pages
    that readers hardly reach."""
    vertices, edges, out = _graph(spark, folder, "click_distance")
    return lk.click_distances(vertices, edges, f"{out}/reached")


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write, for every page, the ten pages most often linked from the same places."""
    _, edges, out = _graph(spark, folder, "related_pages")
    found = related.related_pages(edges, f"{out}/state")
    return materialize(found.select("page", "pos", "related", "n_common", "score"), f"{out}/related")


def mutual_page_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that can all be reached from one another by links."""
    vertices, edges, out = _graph(spark, folder, "mutual_page_groups")
    return reach.mutual_groups(vertices, edges, f"{out}/state")


def page_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How tightly each page is woven into the link graph."""
    vertices, edges, out = _graph(spark, folder, "page_core_numbers")
    return reach.core_numbers(vertices, edges, f"{out}/state")


def page_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """How few clicks each page is away from all the others."""
    vertices, edges, out = _graph(spark, folder, "page_closeness")
    return closeness.closeness(vertices, edges, f"{out}/state")


def page_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write which words each page uses and how well each sets the page apart.

    The index is sorted by word, so a filter on one word reads only the part of the
    files that holds it."""
    out = job_dir(spark, "page_search_index")
    articles = lk.article_filter(lk.page_records(read_page_dump(spark, folder)))
    found = materialize(search_index.word_occurrences(articles), f"{out}/occurrences")
    return materialize(search_index.weigh(found, f"{out}/counts").repartitionByRange("word", "page")
                       .sortWithinPartitions("word", "page"), f"{out}/index")


def _top_pages(spark: SparkSession, folder: str, job: str, dialect: str, mode: str,
               style: str, k: int) -> DataFrame:
    vertices, edges, out = _graph(spark, folder, job, dialect)
    ranks = pr.pagerank(vertices, edges, f"{out}/pagerank", mode=mode)
    top = ordering.top_k(ranks, [F.col("rank").desc(), F.col("page").asc()], k)
    top = top.select("pos", "page", "rank")
    top.write.mode("overwrite").parquet(f"{out}/top")
    top = spark.read.parquet(f"{out}/top")
    sinks.write_top_pages(top, f"{out}/top_text", style=style)
    return top


def top_linked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Whole ranking job: graph, ten rounds sharing dangling rank with the
    sender share, and one ``(page,rank)`` file of the top ``k``."""
    return _top_pages(spark, folder, "top_linked_pages", lk.SALVAGE, pr.SPREAD_EXTRA,
                      "pair", k)


def top_linked_pages_strict(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Strict ranking job: malformed pages dropped, rank to dangling pages
    and dead links lost, one ``page:rank`` file of the top ``k``."""
    return _top_pages(spark, folder, "top_linked_pages_strict", lk.STRICT, pr.DROP,
                      "colon", k)


def resumable_ranks(spark: SparkSession, folder: str, state_dir: str | None = None,
                    max_new_rounds: int | None = None) -> DataFrame:
    """PageRank (``spread``) whose rounds are stored under ``state_dir``.

    The default state folder is derived from the input files, so running the
    job again on the same dump resumes after the last stored round and a run
    after the last round only reads the stored result.
    """
    if state_dir is None:
        key = fs.fingerprint(spark, [table_path(folder, "page_dump")])
        settings = f"{lk.SALVAGE}-{pr.SPREAD}-d{DAMPING}-i{ITERATIONS}"
        state_dir = f"{shared_dir(spark)}/kestrel/pagerank_state/{settings}-{key}"
    graph = f"{state_dir}/graph"
    if not (fs.exists(spark, f"{graph}/edges/_SUCCESS")
            and fs.exists(spark, f"{graph}/vertices/_SUCCESS")):
        build_and_store_graph(read_page_dump(spark, folder), lk.SALVAGE, graph)
    vertices = spark.read.parquet(f"{graph}/vertices")
    edges = spark.read.parquet(f"{graph}/edges")
    ranks = pr.pagerank(vertices, edges, f"{state_dir}/pagerank", iterations=ITERATIONS,
                        damping=DAMPING, mode=pr.SPREAD, max_new_rounds=max_new_rounds)
    final = f"{state_dir}/final"
    if max_new_rounds is None and not fs.exists(spark, f"{final}/_SUCCESS"):
        ranks.write.mode("overwrite").parquet(final)
    return ranks


def pagerank_resume_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return resumable_ranks(spark, folder)


#: Declared, as a file without articles leaves no rows to take them from.
EDGE_PARTS = "src string, dst string, n long, dump_file string"
VERTEX_PARTS = "page string, is_page boolean, dump_file string"


def merge_dump_file(dump: DataFrame, dump_file: str, graph_dir: str) -> bool:
    """Merge one delivered dump file into the graph stored at ``graph_dir``.

    Each file's contribution is stored as its own partition of the edge and
    vertex tables (``dump_file=...``), written with dynamic partition
    overwrite, so merging a file twice leaves the tables unchanged and a
    merge costs the size of the file, not of the graph.  Returns False when
    the file was merged before.
    """
    spark = dump.sparkSession
    log = f"{graph_dir}/merged"
    if fs.exists(spark, log) and spark.read.parquet(log).where(
            F.col("dump_file") == dump_file).limit(1).count() > 0:
        return False
    found = lk.parse_dump(dump.where(F.col("dump_file") == dump_file))
    (found.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dump_file")
     .parquet(f"{graph_dir}/parsed"))
    parsed = spark.read.schema(found.schema).parquet(f"{graph_dir}/parsed").where(F.col("dump_file") == dump_file)
    vertices, edges = lk.graph_from_parsed(parsed)
    tag = F.lit(dump_file).alias("dump_file")
    for name, df in (("edge_parts", edges), ("vertex_parts", vertices)):
        (df.select("*", tag).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("dump_file").parquet(f"{graph_dir}/{name}"))
    (spark.createDataFrame([(dump_file,)], "dump_file string")
     .withColumn("merged_at", F.current_timestamp())
     .write.mode("append").parquet(log))
    return True


def merged_graph(spark: SparkSession, graph_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current graph: per-file partial counts summed per edge, and
    vertices flagged as pages when any file holds them as a page."""
    edges = (spark.read.schema(EDGE_PARTS).parquet(f"{graph_dir}/edge_parts").groupBy("src", "dst")
             .agg(F.sum("n").cast("long").alias("n")))
    vertices = (spark.read.schema(VERTEX_PARTS).parquet(f"{graph_dir}/vertex_parts").groupBy("page")
                .agg(F.max("is_page").alias("is_page")))
    return vertices, edges


def link_graph_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the dump files one at a time (newest name first), merge the
    first again to show it is skipped, then store the compacted graph."""
    out = job_dir(spark, "link_graph_incremental_merge")
    dump = read_page_dump(spark, folder)
    names = sorted((r.dump_file for r in dump.select("dump_file").distinct().collect()),
                   reverse=True)
    for name in names:
        merge_dump_file(dump, name, f"{out}/graph")
    if names:
        merge_dump_file(dump, names[0], f"{out}/graph")
        vertices, edges = merged_graph(spark, f"{out}/graph")
    else:
        vertices, edges = lk.build_link_graph(dump)
    _, edges = store_graph(vertices, edges, f"{out}/current")
    return edges


# Reference SQL (DuckDB dialect) for the jobs that need no HTML parsing.

PAGE_RECORDS_SQL = """
SELECT dump_file, substr(line, 1, strpos(line, ':') - 1) AS page,
       substr(line, strpos(line, ':') + 1) AS html
FROM page_dump
WHERE strpos(line, ':') > 0
"""

ARTICLE_FILTER_SQL = f"""
SELECT * FROM ({PAGE_RECORDS_SQL}) r
WHERE page <> '' AND strpos(page, '~') = 0
"""


def link_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the link graph with their sizes; pages
    outside the largest component can receive rank only from their own
    component and the shared teleport term."""
    from kestrel.operators.components import weak_components

    vertices, edges, out = _graph(spark, folder, "link_graph_components")
    return weak_components(vertices, edges, f"{out}/components")
