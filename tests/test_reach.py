"""Mutual groups and core numbers against plain searches."""

import random
from collections import defaultdict

import pytest

from kestrel.operators.reach import core_numbers, mutual_groups


def random_graph(seed: int) -> tuple[set[str], set[tuple[str, str]]]:
    draw = random.Random(seed)
    names = [f"p{i:02}" for i in range(60)] + ["É", "alone"]
    edges = {(draw.choice(names[:-1]), draw.choice(names[:-1])) for _ in range(95)}
    edges |= {(f"c{i}", f"c{i + 1}") for i in range(6)} | {("hub", n) for n in names[:40]} | {("r1", "r2"), ("r2", "r1")}
    return set(names) | {v for e in edges for v in e}, edges


def reachable(start: str, after: dict[str, set[str]]) -> set[str]:
    seen, waiting = {start}, [start]
    while waiting:
        for page in after[waiting.pop()] - seen:
            seen.add(page)
            waiting.append(page)
    return seen


@pytest.fixture(scope="module", params=[1, 2])
def graph(request, spark):
    pages, edges = random_graph(request.param)
    return pages, edges, spark.createDataFrame([(p,) for p in pages], "page string"), \
        spark.createDataFrame([(*e, 2) for e in edges], "src string, dst string, n long")


def test_groups_equal_a_search_from_each_page(graph, scratch):
    pages, edges, vertex_table, edge_table = graph
    after = defaultdict(set)
    for src, dst in edges:
        after[src].add(dst)
    reach = {p: reachable(p, after) for p in pages}
    group = {p: [q for q in reach[p] if p in reach[q]] for p in pages}
    found = mutual_groups(vertex_table, edge_table, f"{scratch}/g").collect()
    assert sorted(map(tuple, found)) == sorted(
        (p, min(g, key=str.encode), len(g)) for p, g in group.items())


def test_cores_equal_peeling(graph, scratch):
    pages, edges, vertex_table, edge_table = graph
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    left = set(pages)
    while left:
        page = min(left, key=lambda p: len(near[p] & left))
        k = max(k, len(near[page] & left))
        core[page] = k
        left.remove(page)
    found = core_numbers(vertex_table, edge_table, f"{scratch}/c").collect()
    assert len(found) == len(pages) and {r.page: r.core for r in found} == core


def test_rounds_for_cores_pass_over_numbers_not_names(graph, scratch):
    _, _, vertices, edges = graph
    core_numbers(vertices, edges, f"{scratch}/n")
    for table in ("links", "cores=0", "cores=1"):
        assert {kind for _, kind in vertices.sparkSession.read.parquet(f"{scratch}/n/{table}").dtypes} == {"bigint"}


def test_graphs_without_links(spark, scratch):
    one = spark.createDataFrame([("a",)], "page string")
    links = spark.createDataFrame([("a", "a", 1)], "src string, dst string, n long")
    for i, (vertices, edges, rows) in enumerate([(one, links, 1), (one.limit(0), links.limit(0), 0)]):
        assert [tuple(r) for r in mutual_groups(vertices, edges, f"{scratch}/g{i}").collect()] == [("a", "a", 1)][:rows]
        assert [tuple(r) for r in core_numbers(vertices, edges, f"{scratch}/c{i}").collect()] == [("a", 0)][:rows]
