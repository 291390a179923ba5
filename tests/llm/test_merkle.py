"""The dataset manifest against a plain recursive tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kestrel.llm import merkle, queries


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and the siblings of each node, by the definition."""
    own, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at - at % 8
            siblings[i] += nodes[run:at] + nodes[at + 1:run + 8]
            own[i] = at // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "a": 9, "b": 8, "ç": 150, "Z": 64, "one": 1, "x": 65, "y": 2, "zz": 73}
    rows = [(i, lang, digest(f"{lang}{i}")) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    found = merkle.prove(table, levels=levels).collect()
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: grow([leaf for _, own, leaf in rows if own == lang]) for lang in langs}
    root, tops = grow([trees[lang][0] for lang in langs])
    assert len(found) == len(rows)
    for r in found:
        top, siblings = trees[r.doc.lang]
        assert (r.subroot, r.root) == (top, root)
        assert "".join(p.before + p.after for p in r.proof) == "".join(
            siblings[r.doc.doc_id] + tops[langs.index(r.doc.lang)])


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = [(1, "s", "en", 3, "Abc", "abc"), (2, None, "en", None, None, None), (3, "s", None, 0, "", ""),
            (3, "s", None, 0, "", ""), (None, "é", "en", 2, "é", "É"), (5, "s", "en", 3, "Zz", "Zz")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, copy string")
    found = queries.verified_copy(docs.withColumn("leaf", F.lit("a clashing name")), "copy").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [
        (0, False), (1, False), (2, True), (3, True), (3, True), (5, True)]
    leaf = {r.doc_id: r.leaf for r in found}
    assert leaf[1] == digest("1:1", "1:s", "2:en", "1:3", "3:Abc")
    assert leaf[2] == digest("1:2", "-", "2:en", "-", "-")
    assert queries.verified_copy(docs.limit(0), "copy").count() == 0
