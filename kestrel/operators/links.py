"""Link graphs from a page dump.

A dump line is ``Name:<html ...>...</html>``.  Pages are cut at the first
colon, non-articles (empty names or names with ``~``) are dropped, and the
``href`` of every anchor inside a ``bodyContent`` container of the page is read
with a streaming XML parser.  Hrefs become link targets with column
expressions: URL decoding (raw text kept when decoding fails), then a pattern
that keeps relative ``.html`` links and takes the file stem.

Two reading dialects are supported:

``salvage``
    An ``&`` with a space on both sides is escaped and loses both spaces; entities in attribute
    values are resolved; a page that is not well-formed keeps the links read
    before the first error.  All link targets become vertices.

``strict``
    Every ``&`` is escaped, so entities stay as written; a page that is not
    well-formed is dropped with its links; spaces are removed from names.
    Only the surviving pages are vertices, though links to other targets still
    count in a page's out-degree.

Parsing is the one step that runs in Python: ``mapInArrow`` hands whole Arrow
batches to expat, and everything before and after it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import small_batches

SALVAGE = "salvage"
STRICT = "strict"

# Relative link to an .html file: starts with '.', ends in '.html'; the stem
# after the last '/' is the target and may not contain '~'.
TARGET_PATTERN = r"(?s)^\..*/([^/~]+)\.html\z"


def page_records(dump: DataFrame) -> DataFrame:
    """``(dump_file, page, html)``: each line cut at its first ``:``; lines
    without one are dropped.  Nothing is trimmed or re-cased."""
    cut = F.instr(F.col("line"), ":")
    return (dump.where(cut > 0)
            .select("dump_file",
                    F.substring(F.col("line"), F.lit(1), cut - 1).alias("page"),
                    F.expr("substring(line, instr(line, ':') + 1)").alias("html")))


def is_article(page) -> F.Column:
    """Article names are non-empty and contain no ``~``."""
    return (page != "") & ~page.contains("~")


def article_filter(records: DataFrame) -> DataFrame:
    """Keep article records; repeated records stay."""
    return records.where(is_article(F.col("page")))


def _escape(html: str, dialect: str) -> str:
    if dialect == STRICT:
        return html.replace("&", "&amp;")
    return html.replace(" & ", "&amp;")


def _read_containers(html: str, dialect: str, first_only: bool, tag: Callable[[str, dict | None], None],
                     text: Callable[[str], None] | None = None) -> bool:
    """Read a page as XML and report what lies inside each ``bodyContent`` div.

    ``tag`` is called for each start tag, with its attributes, and for each end
    tag, with None; ``text`` for character data.  With ``first_only``, later such
    divs are left out.  Returns whether the page is well-formed; what comes before
    an error is reported.  The id value and tag names ignore case, attribute names
    do not.  No DTD is read.
    """
    from xml.parsers import expat

    state = {"depth": 0, "done": False}

    def start(name, attrs):
        depth = state["depth"]
        if depth == 0:
            if state["done"] or name.lower() != "div":
                return
            ident = attrs.get("id")
            if ident is not None and len(ident) == 11 and ident.lower() == "bodycontent":
                state["depth"] = 1
            return
        state["depth"] = depth + 1
        tag(name.lower(), attrs)

    def end(name):
        if state["depth"] > 0:
            tag(name.lower(), None)
            state["depth"] -= 1
            if state["depth"] == 0:
                state["done"] = first_only

    def characters(data):
        if state["depth"] > 0:
            text(data)

    # The page is already text: its own encoding declaration must not apply.
    parser = expat.ParserCreate(encoding="utf-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if text:
        parser.CharacterDataHandler = characters
    try:
        parser.Parse(_escape(html, dialect).encode("utf-8"), True)
    except expat.ExpatError:
        return False
    return True


def container_hrefs(html: str, dialect: str = SALVAGE, first_only: bool = False) -> tuple[list[str], bool]:
    """Hrefs of anchors inside each ``bodyContent`` div, in document order, and
    whether the page is well-formed XML.  Links read before a parse error are
    returned with ``False``."""
    hrefs: list[str] = []

    def tag(name, attrs):
        if name == "a" and attrs and attrs.get("href") is not None:
            hrefs.append(attrs["href"])

    return hrefs, _read_containers(html, dialect, first_only, tag)


def container_text(html: str) -> str:
    """The text inside each ``bodyContent`` div, with a blank for every tag.  Of a
    malformed page, the text up to the last tag before the error."""
    pieces: list[str] = []
    waiting: list[str] = []

    def tag(name, attrs):
        pieces.append("".join(waiting))
        waiting.clear()

    _read_containers(html, SALVAGE, False, tag, waiting.append)
    return " ".join(pieces)


def _href_batches(dialect: str, first_only: bool):
    def parse(batches):
        for batch in batches:
            pages = batch.column("page")
            htmls = batch.column("html").to_pylist()
            all_hrefs, flags = [], []
            for html in htmls:
                hrefs, ok = container_hrefs(html or "", dialect, first_only)
                all_hrefs.append(hrefs)
                flags.append(ok)
            yield pa.RecordBatch.from_arrays(
                [batch.column("dump_file"), pages,
                 pa.array(all_hrefs, pa.list_(pa.string())), pa.array(flags, pa.bool_())],
                names=["dump_file", "page", "hrefs", "well_formed"])
    return parse


def extract_hrefs(articles: DataFrame, dialect: str = SALVAGE,
                  partitions: int | None = None, first_only: bool = False) -> DataFrame:
    """One row per record: ``(dump_file, page, hrefs, well_formed)``.

    Only the three needed columns enter the Python worker; the parser runs
    once per record and the output no longer carries the HTML.  Parsing is
    CPU-bound: a large dump arrives in many splits and is parsed where it is
    read, while a small dump of heavy pages stored in few row groups can be
    spread over ``partitions`` tasks first.
    """
    if dialect not in (SALVAGE, STRICT):
        raise ValueError(f"unknown dialect {dialect!r}")
    articles = small_batches(articles).select("dump_file", "page", "html")
    if partitions:
        articles = articles.repartition(partitions)
    return (articles
            .mapInArrow(_href_batches(dialect, first_only),
                        "dump_file string, page string, hrefs array<string>, "
                        "well_formed boolean"))


def href_counts(parsed: DataFrame) -> DataFrame:
    """``(page, href, n)``: raw href occurrences over all records of a page."""
    return (parsed.select("page", F.explode("hrefs").alias("href"))
            .groupBy("page", "href").agg(F.count(F.lit(1)).alias("n")))


def href_target(href) -> F.Column:
    """Target page named by an href, or null: URL-decoded (``+`` is a space,
    raw text kept when decoding fails), then the stem of a relative link to
    an ``.html`` file whose name has no ``~``."""
    decoded = F.coalesce(F.try_url_decode(href), href)
    stem = F.regexp_extract(decoded, TARGET_PATTERN, 1)
    return F.when(stem != "", stem)


def _strip_spaces(c):
    return F.replace(c, F.lit(" "), F.lit(""))


def link_occurrences(parsed: DataFrame, strip_spaces: bool = False) -> DataFrame:
    """``(src, dst)``, one row per link occurrence."""
    links = (parsed.select(F.col("page").alias("src"), F.explode("hrefs").alias("href"))
             .select("src", href_target(F.col("href")).alias("dst"))
             .where(F.col("dst").isNotNull()))
    if strip_spaces:
        links = links.select(_strip_spaces(F.col("src")).alias("src"),
                             _strip_spaces(F.col("dst")).alias("dst"))
    return links


def parse_dump(dump: DataFrame, dialect: str = SALVAGE,
               partitions: int | None = None) -> DataFrame:
    """Article records of dump lines with their container hrefs:
    ``(dump_file, page, hrefs, well_formed)``."""
    return extract_hrefs(article_filter(page_records(dump)), dialect, partitions)


def graph_from_parsed(parsed: DataFrame, dialect: str = SALVAGE) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` from parsed records (see ``build_link_graph``)."""
    strict = dialect == STRICT
    if strict:
        parsed = parsed.where("well_formed")
    edges = (link_occurrences(parsed, strip_spaces=strict)
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    pages = parsed.select(
        (_strip_spaces(F.col("page")) if strict else F.col("page")).alias("page"),
        F.lit(True).alias("is_page"))
    if strict:
        vertices = pages.distinct()
    else:
        targets = edges.select(F.col("dst").alias("page"), F.lit(False).alias("is_page"))
        vertices = (pages.unionByName(targets).groupBy("page")
                    .agg(F.max("is_page").alias("is_page")))
    return vertices, edges


def build_link_graph(dump: DataFrame, dialect: str = SALVAGE) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` from dump lines.

    ``edges`` is ``(src, dst, n)`` with ``n`` the link occurrences over all
    records of ``src``; self-links stay.  ``vertices`` is ``(page, is_page)``.
    With ``salvage`` every article page and every target is a vertex; with
    ``strict`` only well-formed article pages are, and their names lose
    spaces.  Counting each (src, dst) pair folds repeats map-side, so a hub
    target costs one partial count per task.  Both outputs derive from one
    parse; store it (as the jobs do) when both are computed.
    """
    return graph_from_parsed(parse_dump(dump, dialect), dialect)


def out_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, out_degree)`` for every vertex; repeats, self-links and links
    to non-vertices count; 0 without links."""
    degree = edges.groupBy("src").agg(F.sum("n").alias("out_degree"))
    return (vertices.select("page")
            .join(degree, F.col("page") == F.col("src"), "left")
            .select("page", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def dangling_pages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are the source of no edge."""
    return (vertices.select("page")
            .join(edges.select(F.col("src").alias("page")), "page", "left_anti"))


def adjacency_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, links)``: one entry per link occurrence, sorted ascending;
    empty for a vertex without out-links.  The aggregate holds one
    ``(dst, n)`` pair per distinct target; repeats are expanded only when
    the row is built."""
    pairs = (edges.groupBy("src")
             .agg(F.sort_array(F.collect_list(F.struct("dst", "n"))).alias("pairs")))
    expanded = F.flatten(F.transform(
        "pairs", lambda p: F.array_repeat(p["dst"], p["n"].cast("int"))))
    empty = F.array().cast("array<string>")
    return (vertices.select("page")
            .join(pairs, F.col("page") == F.col("src"), "left")
            .select("page", F.coalesce(expanded, empty).alias("links")))


def graph_totals(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: vertex count, edge occurrences, dangling vertices and the
    rank they hold when every vertex starts at 1/N (null when N is 0)."""
    sources = edges.groupBy("src").agg(F.sum("n").alias("out"))
    flagged = (vertices.select("page")
               .join(sources, F.col("page") == F.col("src"), "left")
               .select(F.col("out").isNull().alias("dangling")))
    counts = flagged.agg(F.count(F.lit(1)).alias("n_pages"),
                         F.count_if("dangling").alias("n_dangling"))
    n_edges = edges.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    return (counts
            .select("n_pages", n_edges.alias("n_edges"), "n_dangling",
                    F.try_divide(F.col("n_dangling").cast("double"),
                                 F.col("n_pages").cast("double")).alias("dangling_mass")))


def edge_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, n, weight)`` with ``weight = n / out(src)``: the share of
    ``src``'s rank that flows along this pair.  Degrees are a partial
    aggregate joined back on ``src``, so a page with very many links is
    never buffered as one group."""
    degree = edges.groupBy("src").agg(F.sum("n").alias("out"))
    return (edges.join(degree, "src")
            .select("src", "dst", "n", (F.col("n") / F.col("out")).alias("weight")))


def rank_contributions(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """First-round flow per distinct edge at the uniform start 1/N."""
    n_vertices = vertices.agg(F.count(F.lit(1))).scalar()
    return (edge_weights(edges)
            .select("src", "dst", "n", (F.col("weight") / n_vertices).alias("contribution")))


def page_inflow(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """First-round rank flowing into each vertex at the uniform start; 0 for
    a vertex nobody links to."""
    flows = (rank_contributions(vertices, edges).groupBy("dst")
             .agg(F.sum("contribution").alias("inflow")))
    return (vertices.select("page")
            .join(flows, F.col("page") == F.col("dst"), "left")
            .select("page", F.coalesce("inflow", F.lit(0.0)).alias("inflow")))


def drop_dead_links(contributions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Contributions whose target is a vertex; what flows elsewhere is lost.
    Degrees must be counted before this filter."""
    return contributions.join(vertices.select(F.col("page").alias("dst")), "dst", "left_semi")


def dead_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Targets that are not vertices, with link occurrences and distinct
    linking vertices."""
    return (edges.join(vertices.select(F.col("page").alias("dst")), "dst", "left_anti")
            .groupBy(F.col("dst").alias("target"))
            .agg(F.sum("n").cast("long").alias("n_links"),
                 F.count(F.lit(1)).alias("n_sources")))


def in_link_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, in_links, n_sources)`` for every vertex, zeros included."""
    incoming = edges.groupBy("dst").agg(F.sum("n").alias("in_links"),
                                        F.count(F.lit(1)).alias("n_sources"))
    return (vertices.select("page")
            .join(incoming, F.col("page") == F.col("dst"), "left")
            .select("page", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
                    F.coalesce("n_sources", F.lit(0)).cast("long").alias("n_sources")))


def click_distances(vertices: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(page, clicks)``: fewest links to follow from the vertex with the most
    incoming links, null for vertices that cannot be reached.

    Each step follows the links of the pages found last and stores the pages
    not met before under ``state_dir``, so all steps together read each page's
    distance once and the lineage stays short.
    """
    spark = vertices.sparkSession
    links = edges.where("src != dst").select("src", F.col("dst").alias("page"))
    found = (in_link_counts(vertices, edges).orderBy(F.desc("in_links"), "page").limit(1)
             .select("page"))
    step = 0
    while True:
        found.write.mode("overwrite").parquet(f"{state_dir}/clicks={step}")
        last = spark.read.schema("page string").parquet(f"{state_dir}/clicks={step}")
        reached = spark.read.schema("page string, clicks int").parquet(state_dir)
        if last.isEmpty():
            return vertices.select("page").join(reached, "page", "left")
        found = (links.join(last.select(F.col("page").alias("src")), "src", "left_semi")
                 .select("page").distinct().join(reached, "page", "left_anti"))
        step += 1


def dump_quality(dump: DataFrame) -> DataFrame:
    """Per dump file: lines, lines without ``:``, non-article lines, article
    lines that are not well-formed once every ``&`` is escaped, and article
    lines whose name occurs on more than one article line of the table.

    Names are counted per (name, file) first; a window over the name then
    sees one row per file holding it, so a name repeated many times is one
    small group.
    """
    cut = F.instr(F.col("line"), ":")
    page = F.substring(F.col("line"), F.lit(1), cut - 1)
    tagged = dump.select("dump_file", (cut > 0).alias("has_colon"),
                         F.when(cut > 0, page).alias("page"), "line")
    lines = tagged.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("has_colon")).alias("n_no_delimiter"),
        F.count_if(F.col("has_colon") & ~is_article(F.col("page"))).alias("n_not_article"))
    articles = article_filter(page_records(dump))
    malformed = (extract_hrefs(articles, STRICT).groupBy("dump_file")
                 .agg(F.count_if(~F.col("well_formed")).alias("n_malformed")))
    per_file = articles.groupBy("page", "dump_file").agg(F.count(F.lit(1)).alias("k"))
    repeated = (per_file.withColumn("total", F.sum("k").over(Window.partitionBy("page")))
                .groupBy("dump_file")
                .agg(F.sum(F.when(F.col("total") > 1, F.col("k")).otherwise(0)).alias("n_repeated")))
    return (lines.join(malformed, "dump_file", "left").join(repeated, "dump_file", "left")
            .select("dump_file", "n_lines", "n_no_delimiter", "n_not_article",
                    F.coalesce("n_malformed", F.lit(0)).cast("long").alias("n_malformed"),
                    F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated")))
