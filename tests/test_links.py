import os
import uuid
import xml.sax
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from kestrel.operators import links as lk
from kestrel.operators import pagerank as pr
from kestrel.operators import search_index
from kestrel.operators.components import component_roots
from kestrel.plans import links as plan
from kestrel.session import shared_dir

from tests.compare import assert_same_rows


# ---------------------------------------------------------------- fixtures

SAMPLE_DUMP_LINES = [
    'Nest:<html><a href="./Before.html"/><DIV id="BODYCONTENT"><div><a href="./B.html">a:b</a>'
    '</div><a/><a href="./B.html"/></DIV><a href="./After.html"/></html>',
    'Empty:<html><div id="bodyContent"/></html>',
    'Broken:<html><div id="bodyContent"><a href="./B.html"/><p></b><a href="./C.html"/></div></html>',
    'Amp:<html><div id="bodyContent">x & y<a href="./R&amp;D.html"/></div></html>',
    'User~Z:<html><div id="bodyContent"><a href="./B.html"/></div></html>',
    'line without a delimiter',
]


def dump_of(spark, lines, file="f.bz2"):
    return spark.createDataFrame([(file, x) for x in lines], "dump_file string, line string")


def edge_set(edges):
    return {(r.src, r.dst, r.n) for r in edges.collect()}


def test_salvage_and_strict_dialects(spark):
    dump = dump_of(spark, SAMPLE_DUMP_LINES + [SAMPLE_DUMP_LINES[0]])
    v, e = lk.build_link_graph(dump, lk.SALVAGE)
    assert edge_set(e) == {("Nest", "B", 4), ("Broken", "B", 1), ("Amp", "R&D", 1)}
    assert {(r.page, r.is_page) for r in v.collect()} == {
        ("Nest", True), ("Empty", True), ("Broken", True), ("Amp", True),
        ("B", False), ("R&D", False)}
    v, e = lk.build_link_graph(dump, lk.STRICT)
    assert edge_set(e) == {("Nest", "B", 4), ("Amp", "R&amp;D", 1)}
    assert {r.page for r in v.collect()} == {"Nest", "Empty", "Amp"}


@pytest.mark.parametrize("href,target", [
    ("../../a/B.html", "B"), ("./B.html", "B"), ("../~/B.html", "B"),
    ("B.html", None), ("http://x/B.html", None), ("../B.html#s", None),
    ("../U~x.html", None), ("../a%7Eb.html", None),
    ("../Paris%2C_Texas.html", "Paris,_Texas"), ("../100%.html", "100%"),
    ("../C++.html", "C  "), ("../AC%2FDC.html", "DC"), ("./.html", None),
])
def test_href_targets(spark, href, target):
    got = spark.createDataFrame([(href,)], "h string").select(
        lk.href_target(lk.F.col("h")).alias("t")).first().t
    assert got == target


def test_container_rules():
    html = ('<html><div ID="bodyContent"><a href="./No.html"/></div>'
            '<Div id="bodycontent"><A href="./Yes.html"/><a HREF="./No.html"/>'
            '<p><a href="./Deep.html"/></p></Div>'
            '<div id="bodyContent"><a href="./Second.html"/></div></html>')
    hrefs, ok = lk.container_hrefs(html, first_only=True)
    assert ok and hrefs == ["./Yes.html", "./Deep.html"]
    hrefs, ok = lk.container_hrefs('<div id="bodyContent"><a href="./A.html"/>&nbsp;<a href="./B.html"/>')
    assert not ok and hrefs == ["./A.html"]


def test_page_records_keep_text(spark):
    dump = dump_of(spark, [" A :x:y", ":empty", "none", "~T:z"])
    rows = [(r.page, r.html) for r in lk.page_records(dump).collect()]
    assert sorted(rows) == [("", "empty"), (" A ", "x:y"), ("~T", "z")]
    assert [r.page for r in lk.article_filter(lk.page_records(dump)).collect()] == [" A "]


# ------------------------------------------------------- graph statistics

SMALL_GRAPH_EDGES = [("A", "B"), ("A", "C"), ("A", "C"), ("B", "C"), ("B", "X"), ("C", "A"),
                     ("E", "E"), ("E", "A")]
# Ranks after ten rounds with damping 0.85, worked out by hand from the formulas.
SMALL_GRAPH_DROP = {"A": 0.222161420, "B": 0.093625021, "C": 0.197476061,
                    "D": 0.030000000, "E": 0.052202334}
SMALL_GRAPH_SPREAD = {"A": 0.331185437, "B": 0.140485744, "C": 0.294024087,
                      "D": 0.046680363, "E": 0.081211044, "X": 0.106413325}
SMALL_GRAPH_EXTRA = {"A": 0.358618731, "B": 0.150149817, "C": 0.317879527,
                     "D": 0.047736607, "E": 0.085786848, "X": 0.113053109}


def small_graph(spark, with_x):
    pages = list("ABCDE") + (["X"] if with_x else [])
    counts = Counter(SMALL_GRAPH_EDGES)
    vertices = spark.createDataFrame([(p,) for p in pages], "page string")
    edges = spark.createDataFrame([(s, d, n) for (s, d), n in counts.items()],
                                  "src string, dst string, n long")
    return vertices, edges


def shared_scratch(spark):
    return f"{shared_dir(spark)}/kestrel-tests/{uuid.uuid4().hex}"


@pytest.mark.parametrize("mode,expected,with_x", [
    (pr.DROP, SMALL_GRAPH_DROP, False), (pr.SPREAD, SMALL_GRAPH_SPREAD, True),
    (pr.SPREAD_EXTRA, SMALL_GRAPH_EXTRA, True)])
def test_pagerank_modes(spark, mode, expected, with_x):
    v, e = small_graph(spark, with_x)
    got = {r.page: r.rank for r in pr.pagerank(v, e, shared_scratch(spark), mode=mode).collect()}
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, abs=1e-9)


def test_pagerank_rounds_send_no_ranks_through_the_driver(spark, monkeypatch):
    v, e = small_graph(spark, True)
    state = shared_scratch(spark)
    pr.pagerank(v, e, state, max_new_rounds=0)
    plans, write = [], type(v).write

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write.fget(df)

    monkeypatch.setattr(type(v), "write", property(noted))
    pr.pagerank(v, e, state, max_new_rounds=2)
    assert len(plans) == 2 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_pagerank_resumes_after_stop(spark):
    v, e = small_graph(spark, True)
    state = shared_scratch(spark)
    partial = {r.page: r.rank for r in pr.pagerank(v, e, state, max_new_rounds=3).collect()}
    assert pr.completed_rounds(spark, state, 10) == 3
    resumed = {r.page: r.rank for r in pr.pagerank(v, e, state).collect()}
    assert pr.completed_rounds(spark, state, 10) == 10
    assert resumed != partial
    for page, rank in SMALL_GRAPH_SPREAD.items():
        assert resumed[page] == pytest.approx(rank, abs=1e-9)
    again = {r.page: r.rank for r in pr.pagerank(v, e, state).collect()}
    assert again == resumed


def test_graph_statistics(spark):
    v, e = small_graph(spark, True)
    assert {(r.page, r.out_degree) for r in lk.out_degrees(v, e).collect()} == {
        ("A", 3), ("B", 2), ("C", 1), ("D", 0), ("E", 2), ("X", 0)}
    assert {r.page for r in lk.dangling_pages(v, e).collect()} == {"D", "X"}
    adj = {r.page: r.links for r in lk.adjacency_lists(v, e).collect()}
    assert adj["A"] == ["B", "C", "C"] and adj["D"] == []
    t = lk.graph_totals(v, e).first()
    assert (t.n_pages, t.n_edges, t.n_dangling, t.dangling_mass) == (6, 8, 2, 2 / 6)
    contrib = lk.rank_contributions(v, e).collect()
    per_src = defaultdict(float)
    for r in contrib:
        per_src[r.src] += r.contribution
    assert all(abs(x - 1 / 6) < 1e-12 for x in per_src.values())
    inflow = {r.page: r.inflow for r in lk.page_inflow(v, e).collect()}
    assert inflow["D"] == 0.0 and inflow["C"] == pytest.approx((2 / 3 + 1 / 2) / 6)
    v5 = v.where("page <> 'X'")
    assert [(r.target, r.n_links, r.n_sources) for r in lk.dead_links(v5, e).collect()] == \
        [("X", 1, 1)]


def test_empty_graph_gives_empty_ranks(spark):
    v = spark.createDataFrame([], "page string")
    e = spark.createDataFrame([], "src string, dst string, n long")
    assert pr.pagerank(v, e, shared_scratch(spark)).count() == 0
    t = lk.graph_totals(v, e).first()
    assert (t.n_pages, t.n_edges, t.dangling_mass) == (0, 0, None)


# -------------------------------------- brute force over the delivered dump

def java_url_decode(s):
    """URL decoding with Java's rules: '+' is a space, %XX runs are UTF-8
    bytes, a bad escape is an error."""
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c == "+":
            out.append(" ")
            i += 1
        elif c == "%":
            raw = bytearray()
            while i < len(s) and s[i] == "%":
                pair = s[i + 1:i + 3]
                if len(pair) < 2 or not all(ch in "0123456789abcdefABCDEF" for ch in pair):
                    raise ValueError("bad escape")
                raw.append(int(pair, 16))
                i += 3
            out.append(raw.decode("utf-8", errors="replace"))
        else:
            out.append(c)
            i += 1
    return "".join(out)


class _Anchors(xml.sax.ContentHandler):
    def __init__(self):
        super().__init__()
        self.depth, self.done, self.hrefs = 0, False, []

    def startElement(self, name, attrs):
        if self.depth == 0:
            ident = attrs.get("id")
            if (not self.done and name.lower() == "div" and ident is not None
                    and ident.lower() == "bodycontent"):
                self.depth = 1
            return
        self.depth += 1
        if name.lower() == "a" and attrs.get("href") is not None:
            self.hrefs.append(attrs.get("href"))

    def endElement(self, name):
        if self.depth:
            self.depth -= 1
            self.done = self.depth == 0


def brute_graph(lines, strict):
    import re
    edges, pages = Counter(), set()
    for line in lines:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if page == "" or "~" in page:
            continue
        html = html.replace("&", "&amp;") if strict else re.sub(r"(?<= )&(?= )", "&amp;", html)
        handler = _Anchors()
        try:
            xml.sax.parseString(html.encode("utf-8"), handler)
        except xml.sax.SAXParseException:
            if strict:
                continue
        if strict:
            page = page.replace(" ", "")
        pages.add(page)
        for href in handler.hrefs:
            try:
                link = java_url_decode(href)
            except ValueError:
                link = href
            m = re.fullmatch(r"\..*/([^/~]+)\.html", link, flags=re.S)
            if m:
                dst = m.group(1).replace(" ", "") if strict else m.group(1)
                edges[(page, dst)] += 1
    vertices = pages if strict else pages | {d for _, d in edges}
    return vertices, edges


def dump_lines(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "page_dump.parquet")
    return [r[0] for r in con.execute(f"SELECT line FROM read_parquet('{path}')").fetchall()]


def brute_pagerank(vertices, edges, mode, d=0.85, rounds=10):
    n = len(vertices)
    out = Counter()
    for (s, _), k in edges.items():
        out[s] += k
    rank = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        dmass = sum(r for v, r in rank.items() if out[v] == 0) if mode != pr.DROP else 0.0
        share = d * dmass / n ** 2 if mode == pr.SPREAD_EXTRA else 0.0
        inflow = defaultdict(float)
        for (s, t), k in edges.items():
            inflow[t] += k * (rank[s] + share) / out[s]
        base = (1 - d) / n + (d * dmass / n if mode != pr.DROP else 0.0)
        rank = {v: base + d * inflow[v] for v in vertices}
    return rank


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_graphs_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = dump_lines(folder)
    for strict, job in ((False, plan.link_graph_build), (True, plan.strict_link_graph)):
        vertices, edges = brute_graph(lines, strict)
        got = {(r.src, r.dst): r.n for r in job(spark, folder).collect()}
        assert got == dict(edges)
    vertices, edges = brute_graph(lines, False)
    got_v = {r.page: r.is_page for r in plan.all_vertices(spark, folder).collect()}
    assert set(got_v) == vertices
    hrefs = {(r.page, r.href): r.n for r in plan.page_hrefs(spark, folder).collect()}
    assert sum(hrefs.values()) >= sum(edges.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pagerank_jobs_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = dump_lines(folder)
    for job, strict, mode in ((plan.pagerank_spread, False, pr.SPREAD),
                              (plan.pagerank_spread_extra, False, pr.SPREAD_EXTRA),
                              (plan.pagerank_drop, True, pr.DROP)):
        vertices, edges = brute_graph(lines, strict)
        want = brute_pagerank(vertices, edges, mode)
        got = {r.page: r.rank for r in job(spark, folder).collect()}
        assert set(got) == set(want)
        assert all(abs(got[p] - want[p]) < 1e-12 for p in want)
        if mode == pr.SPREAD:
            assert abs(sum(got.values()) - 1.0) < 1e-9
        if mode == pr.DROP:
            assert sum(got.values()) <= 1.0


def test_top_pages_written_in_order(spark, sf001):
    top = plan.top_linked_pages(spark, sf001)
    rows = top.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.rank, r.page) for r in rows]
    assert keys == sorted(keys)
    strict = plan.top_linked_pages_strict(spark, sf001).orderBy("pos").collect()
    assert len(strict) == min(100, len(strict))


def test_incremental_merge_equals_full_build(spark, odd):
    merged = {(r.src, r.dst): r.n for r in plan.link_graph_incremental_merge(spark, odd).collect()}
    full = {(r.src, r.dst): r.n for r in plan.link_graph_build(spark, odd).collect()}
    assert merged == full


def test_merge_skips_a_file_merged_before(spark, odd):
    from kestrel.sources.tables import read_page_dump
    dump = read_page_dump(spark, odd)
    first = sorted(r.dump_file for r in dump.select("dump_file").distinct().collect())[0]
    graph = shared_scratch(spark)
    assert plan.merge_dump_file(dump, first, graph)
    before = sorted(plan.merged_graph(spark, graph)[1].collect())
    assert not plan.merge_dump_file(dump, first, graph)
    assert sorted(plan.merged_graph(spark, graph)[1].collect()) == before


def test_quality_report_counts(spark):
    lines = [SAMPLE_DUMP_LINES[0], SAMPLE_DUMP_LINES[0], SAMPLE_DUMP_LINES[2], SAMPLE_DUMP_LINES[4], SAMPLE_DUMP_LINES[5], SAMPLE_DUMP_LINES[3]]
    dump = dump_of(spark, lines[:3], "a").unionByName(dump_of(spark, lines[3:], "b"))
    got = {r.dump_file: tuple(r)[1:] for r in lk.dump_quality(dump).collect()}
    # file a: two Nest records (repeated) and Broken (malformed);
    # file b: a non-article, a line without ':' and Amp, which the strict reading accepts
    assert got == {"a": (3, 0, 0, 1, 2), "b": (3, 1, 1, 0, 0)}


@pytest.mark.parametrize("name,sql", [("page_records", plan.PAGE_RECORDS_SQL),
                                      ("article_filter", plan.ARTICLE_FILTER_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_record_jobs_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(getattr(plan, name)(spark, folder), folder, sql) > 0


def test_resumable_job_equals_uninterrupted_run(spark, odd):
    state = shared_scratch(spark)
    first = plan.resumable_ranks(spark, odd, state_dir=state, max_new_rounds=4)
    assert pr.completed_rounds(spark, f"{state}/pagerank", 10) == 4
    assert first.count() > 0
    resumed = {r.page: r.rank for r in plan.resumable_ranks(spark, odd, state_dir=state).collect()}
    straight = {r.page: r.rank for r in plan.pagerank_spread(spark, odd).collect()}
    assert set(resumed) == set(straight)
    assert all(abs(resumed[p] - straight[p]) < 1e-12 for p in straight)
    again = {r.page: r.rank for r in plan.resumable_ranks(spark, odd, state_dir=state).collect()}
    assert again == resumed


def union_find_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark, sf001):
    vertices, edges = brute_graph(dump_lines(sf001), False)
    want = union_find_components(vertices, edges)
    got = {r.page: (r.component, r.size) for r in plan.link_graph_components(spark, sf001).collect()}
    assert got == want


def test_components_of_a_chain(spark):
    v = spark.createDataFrame([(p,) for p in "ABCDEFZ"], "page string")
    e = spark.createDataFrame([("F", "E", 1), ("E", "D", 1), ("C", "D", 1), ("C", "B", 1),
                               ("A", "B", 1), ("Z", "Z", 2)], "src string, dst string, n long")
    from kestrel.operators.components import weak_components
    got = {r.page: (r.component, r.size) for r in weak_components(v, e, shared_scratch(spark)).collect()}
    assert got == {**{p: ("A", 6) for p in "ABCDEF"}, "Z": ("Z", 1)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    path = os.path.join(folder, "page_dump.parquet")
    rows = con.execute(f"SELECT dump_file, line FROM read_parquet('{path}')").fetchall()
    names = Counter(line.split(":", 1)[0] for _, line in rows
                    if ":" in line and line.split(":", 1)[0] and "~" not in line.split(":", 1)[0])
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for f, line in rows:
        w = want[f]
        w[0] += 1
        if ":" not in line:
            w[1] += 1
            continue
        page, html = line.split(":", 1)
        if page == "" or "~" in page:
            w[2] += 1
            continue
        try:
            xml.sax.parseString(html.replace("&", "&amp;").encode("utf-8"), xml.sax.ContentHandler())
        except xml.sax.SAXParseException:
            w[3] += 1
        if names[page] > 1:
            w[4] += 1
    got = {r.dump_file: list(tuple(r)[1:]) for r in plan.page_dump_quality_report(spark, folder).collect()}
    assert got == dict(want)


def test_rank_snapshots_and_dead_link_filter(spark):
    v, e = small_graph(spark, False)
    state = shared_scratch(spark)
    pr.pagerank(v, e, state, mode=pr.DROP)
    start = {r.page: r.rank for r in pr.read_rank_snapshot(spark, state, 0).collect()}
    assert start == {p: 0.2 for p in "ABCDE"}
    with pytest.raises(FileNotFoundError):
        pr.read_rank_snapshot(spark, state, 11)
    kept = lk.drop_dead_links(lk.rank_contributions(v, e), v)
    assert {r.dst for r in kept.collect()} == {"A", "B", "C", "E"}


def test_merging_first_a_file_without_articles(spark):
    graph = f"{shared_scratch(spark)}/graph"
    page = '<html><div id="bodyContent"><a href="../../../../articles/b/b/b/B.html">b</a></div></html>'
    empty, full = dump_of(spark, ["no colon here"], "a.bz2"), dump_of(spark, [f"A:{page}"], "b.bz2")
    plan.merge_dump_file(empty, "a.bz2", graph)
    assert plan.merged_graph(spark, graph)[1].count() == 0
    plan.merge_dump_file(full, "b.bz2", graph)
    assert edge_set(plan.merged_graph(spark, graph)[1]) == {("A", "B", 1)}


def test_components_of_a_long_path(spark):
    state = f"{shared_scratch(spark)}/path"
    path = spark.range(20_000).selectExpr("id as a", "id + 1 as b")
    roots = component_roots(path.where("a != 9999"), state)
    assert {tuple(r) for r in roots.groupBy("root").count().collect()} == {(0, 9999), (10_000, 10_000)}
    assert len(os.listdir(state.removeprefix("file:"))) < 40


def test_ranks_settle_and_clicks_are_fewest(spark, odd):
    vertices, edges = brute_graph(dump_lines(odd), strict=False)
    ranks = plan.pagerank_convergence(spark, odd).collect()
    rounds = ranks[0].rounds
    settled, before, after = (brute_pagerank(vertices, edges, pr.SPREAD, rounds=rounds + k)
                              for k in (0, -1, 1))
    assert {r.page: r.rank for r in ranks} == pytest.approx(settled, abs=1e-12)
    limit = 1e-6 / len(settled)
    assert max(abs(after[v] - settled[v]) for v in settled) < limit
    assert max(abs(before[v] - settled[v]) for v in settled) < limit
    earlier = brute_pagerank(vertices, edges, pr.SPREAD, rounds=rounds - 2)
    assert max(abs(before[v] - earlier[v]) for v in settled) >= limit

    incoming, following = Counter(), defaultdict(set)
    for (src, dst), n in edges.items():
        incoming[dst] += n
        following[src].add(dst)
    start = min(settled, key=lambda v: (-incoming[v], v.encode()))
    clicks, last = {start: 0}, [start]
    while last:
        last = sorted({d for s in last for d in following[s]} - clicks.keys())
        clicks.update(dict.fromkeys(last, max(clicks.values()) + 1))
    got = {r.page: r.clicks for r in plan.click_distance(spark, odd).collect()}
    assert got == {v: clicks.get(v) for v in settled}


@pytest.mark.parametrize("parse", [lk.extract_hrefs, search_index.word_occurrences])
def test_long_pages_reach_python_in_small_batches(spark, parse):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages = spark.range(0, 2000, numPartitions=1).selectExpr("'f' as dump_file", "string(id) as page",
                                                             "repeat('x', 10000) as html")
    parse(pages)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    assert pages.mapInArrow(sizes, "n long").agg({"n": "max"}).first()[0] < 5_000_000
