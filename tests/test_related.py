"""Related pages against a plain comparison of all pages."""

import random
from collections import defaultdict

import pytest

from kestrel.operators import links as lk
from kestrel.operators.related import related_pages
from kestrel.plans import links


def expected(edges, k=10):
    linking = defaultdict(set)
    for src, dst in edges:
        linking[dst].add(src)
    rows = set()
    for page, own in linking.items():
        found = []
        for other in {d for s, d in edges if s in own} - {page}:
            common = len(own & linking[other])
            found.append((-common / len(own | linking[other]), -common, other.encode(), other))
        rows |= {(page, i + 1, f[3], -f[1], -f[0]) for i, f in enumerate(sorted(found)[:k])}
    return rows


@pytest.mark.parametrize("hub_links", [3, 8, 500])
def test_related_pages_equal_brute_force(spark, scratch, hub_links):
    draw = random.Random(hub_links)
    edges = {(f"s{draw.randrange(40)}", f"é{draw.randrange(12)}" if draw.random() < 0.4 else f"p{draw.randrange(90)}")
             for _ in range(450)}
    edges |= {("s1", "s1"), ("alone", "only")}
    found = related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), scratch + "/r", hub_links=hub_links)
    assert {tuple(r) for r in found.collect()} == expected(edges)


def test_pairs_are_found_by_numbers_in_the_order_of_the_names(spark, scratch):
    edges = [("s", "b"), ("s", "é"), ("s", "B"), ("é", "b")]
    related_pages(spark.createDataFrame(edges, "src string, dst string"), scratch + "/r")
    assert {kind for name, kind in spark.read.parquet(scratch + "/r/links").dtypes if name in ("src", "dst")} == {"bigint"}
    assert [r.page for r in spark.read.parquet(scratch + "/r/pages").orderBy("id").collect()] == ["B", "b", "s", "é"]


def test_a_page_with_very_many_links(spark, scratch):
    edges = [("hub", f"p{i:05}") for i in range(20_000)] + [("small", "p00003"), ("small", "p19999"), ("small", "q")]
    found = related_pages(spark.createDataFrame(edges, "src string, dst string"), scratch + "/r")
    best = defaultdict(dict)
    for r in found.collect():
        best[r.page][r.pos] = (r.related, r.n_common, r.score)
    first = [f"p{i:05}" for i in range(12) if i != 3]
    assert len(best) == 20_001
    assert best["p15000"] == {i + 1: (p, 1, 1.0) for i, p in enumerate(first[:10])}
    assert best["p00003"] == {1: ("p19999", 2, 1.0), 2: ("p00000", 1, 0.5), **{
        i + 3: (p, 1, 0.5) for i, p in enumerate(first[1:9])}}
    assert best["q"] == {1: ("p00003", 1, 0.5), 2: ("p19999", 1, 0.5)}


def test_related_pages_of_the_odd_dump(spark, odd):
    edges = {(r.src, r.dst) for r in links.link_graph_build(spark, odd).collect()}
    assert {tuple(r) for r in links.related_pages(spark, odd).collect()} == expected(edges)


def test_every_container_counts_and_lone_ampersands_lose_their_spaces():
    page = ('<html><div id="bodyContent"><a href="./x/A & B.html"/></div><a href="./x/no.html"/>'
            '<DIV id="BODYCONTENT"><div><a href="./x/C.html"/></div></DIV></html>')
    assert lk.container_hrefs(page) == (["./x/A&B.html", "./x/C.html"], True)
    assert lk.container_hrefs(page, first_only=True) == (["./x/A&B.html"], True)
