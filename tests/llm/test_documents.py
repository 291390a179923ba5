"""Operators over documents, against plain Python on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import (chunk_dedup, decontamination, language_id, line_dedup, mixing, quality,
                         queries, simhash)
from kestrel.session import run_dir

SCHEMA = "doc_id long, text string, source string, size string"


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


#: Made up: copies, near copies, blanks, nulls and a column named like a result.
ROWS = [(1, sentence(1, 200), "b", "x"), (2, sentence(1, 200), "a", "x"),
        (3, sentence(1, 200) + " end", "a", None), (4, None, None, None), (5, "", "a", "x"),
        (6, "One two", "b", "x"), (7, "one\tTWO", None, "x"), (8, sentence(8, 3000), "c", "x"),
        (9, " \n\n ", "c", "x"), (10, sentence(10, 40), "c", "x"), (None, sentence(11, 30), "c", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).persist()


def test_simhash_groups(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t and t.encode(), 3) for i, t, *_ in ROWS}
    assert all(found[i].fingerprint == p for i, p in prints.items())
    assert found[2].component_id == 1 and found[7].component_id == 6
    assert {found[i].component_id for i in (4, 5, 9)} == {4}
    kept = simhash.keep_one_per_group(docs.unionByName(docs.where("doc_id = 8")))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        {r.component_id for r in found.values() if r.doc_id} | {None})


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_close_fingerprints_are_connected(spark, max_bits):
    draw = random.Random(max_bits)
    base = [draw.getrandbits(64) for _ in range(20)]
    # One crowded group: many values a few bits away from the same one.
    values = {b ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) & (2**64 - 1) for b in base
              for _ in range(4)} | {base[0] ^ (1 << i) ^ (1 << j) for i in range(0, 64, 5) for j in range(0, 64, 4)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits).collect()
    near = {(a, b) for a in signed for b in signed if a != b and bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits}
    assert {(r.a, r.b) for r in pairs} <= near

    def groups(links):
        root = {v: v for v in signed}
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {v: find(v) for v in signed}

    assert groups(near) == groups((r.a, r.b) for r in pairs)


def test_mix_reaches_its_targets(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 64)
    found = mixing.draw_mix(docs, shard_blocks=4).collect()
    assert len(found) == len(ROWS)
    taken, sizes = Counter(), Counter()
    for r in found:
        own = sum(d.words for d in r.draws)
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")) and own <= 2 * r["size"]
        taken[r.doc.source] += own
        sizes[r.doc.source] += r["size"]
    for r in found:
        assert abs(taken[r.doc.source] - r.target) <= 1 and sizes[r.doc.source] == r.source_size
    again = mixing.draw_mix(docs.repartition(1), shard_blocks=4).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    mixed = mixing.mixed_documents(docs, shard_blocks=4)
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert mixed.columns == docs.columns and words == sum(taken.values())
    assert mixing.draw_mix(docs.limit(0)).count() == 0


def test_targets_share_what_full_sources_leave():
    found = mixing.targets({"a": 10, "b": 1000, None: 100}, (3, 1, 2), 1.5, 2)
    assert found["a"] == 20 and found[None] == 200 and found["b"] == pytest.approx(1445)


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree((50, 7, 0, 120), 9, seed=4)
    dealt = {(s, b): tree.shard(s, b) for s, n in enumerate(tree.quotas) for b in range(n)}
    sizes = Counter(dealt.values())
    assert set(sizes) == set(range(9)) and max(sizes.values()) - min(sizes.values()) <= 2
    shares = [tree._left(0, 9, tree.quotas)[s] for s in range(4)]
    assert [sum(dealt[s, b] < 4 for b in range(n)) for s, n in enumerate(tree.quotas)] == shares


def test_benchmark_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)  # several automata
    items = {"10": sentence(50, 30), "9": sentence(51, 13), "short": "Alpha-beta, gamma", "same": sentence(50, 30),
             "part": "beta gamma", "none": "", "null": None, "aa": "zz zz zz"}
    passage = sentence(50, 30).split()
    texts = ["x " * 40 + " ".join(passage[5:18]), " ".join(passage[5:17]), "alpha BETA\ngamma delta " + "y " * 100,
             "zz " * 5, None, "", sentence(51, 13).upper() + " " + sentence(50, 30), "beta"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(items.items()) * 2, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in decontamination.find_passages(docs, table).collect():
        words, hit, names = word.findall((row.doc.text or "").lower()), set(), set()
        for name, text in items.items():
            own = word.findall((text or "").lower())
            n = min(13, len(own))
            for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) == window:
                        hit |= set(range(i, i + n))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
    assert {r.doc_id for r in decontamination.decontaminate(docs, table).collect()} == {1, 2, 4, 5, 7}
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, table, cut=True).collect()}
    assert cut[0] == "x " * 40 and cut[2] == texts[2] and cut[3] == " " and cut[6] == ""


def test_common_lines(spark):
    rows = [(i, text) for i, text in enumerate(
        ["  Shared Line\none", "shared line\ntwo\nshared line ", None, "", "one\n\n", "É\nother", "shared line"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    count = Counter(k for _, t in rows for k in {x.strip().lower() for x in (t or "").split("\n")})
    store = line_dedup.LineStore(spark, run_dir(spark, "line_test"), min_docs=4)
    for i in range(7):  # more batches than one level holds
        store.add(docs.where(f"doc_id div 3 = {i}"))
    assert len(store.levels) > 1
    for r in store.drop_common(docs).collect():
        lines = (r.doc.text or "").split("\n")
        left = [x for x in lines if not x.strip() or count[x.strip().lower()] < 4]
        assert (r.kept, r.n_lines, r.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_shared_passages(spark):
    passage = sentence(90, 80)
    texts = [sentence(91, 100) + " " + passage + " " + sentence(92, 50), sentence(93, 77) + " " + passage,
             sentence(94, 100), None, "", passage + " " + passage, "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r for r in chunk_dedup.drop_shared_passages(docs).collect()}
    assert all(found[i].kept == texts[i] for i in (0, 2, 3, 4, 6))
    assert found[1].n_removed >= 50 and found[1].kept.startswith(sentence(93, 77))
    assert found[5].n_removed >= 130


def test_every_passage_of_51_words_is_found(spark):
    def signs(seed, n):
        return "".join(chr(random.Random(seed * 1000 + i).randint(0x4E00, 0x9FA5)) for i in range(n))

    texts = []
    for i in range(400):
        make, blank, n = (signs, "", 102) if i % 4 == 0 else (sentence, " ", 51)
        passage = make(10_000 + i, n)
        texts += [blank.join([make(20_000 + 2 * i + k, 40), passage, make(30_000 + 2 * i + k, 40)]) for k in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in chunk_dedup.drop_shared_passages(docs).collect():
        assert r.n_removed >= 20 if r.doc.doc_id % 2 else r.kept == r.doc.text


def test_languages(spark):
    words = {"x": ["lorem", "dolor", "amet", "magna"], "y": ["øre", "grøt", "måne", "blå"]}
    rows = [(" ".join(random.Random(i).choices(words[k], k=12)), k) for i in range(30) for k in words]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x"), ("a", None)], "text string, lang string"))
    texts = spark.createDataFrame([(0, "Dolor amet!"), (1, "månegrøt"), (2, None), (3, "12 ?"), (4, "lorems")],
                                  "id long, text string")
    found = {r.doc.id: r for r in language_id.identify(texts, model, ["id"]).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["x", "y", "und", "und", "x"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_words_keep_their_counts_in_every_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "WORDS", 4)
    monkeypatch.setattr(language_id, "_WORDS_BY_ROOT", 0, raising=False)
    # "berlin" is the fifth word of x, but more frequent there than in y, where it is the first.
    rows = [("lorem dolor amet magna " * 100 + "berlin " * 90, "x"), (sentence(5, 100) + " berlin" * 10, "y")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert "berlin" in model.words and model.predict("Berlin")[0] == "x"


def test_quality_scorer_learns_from_votes(spark):
    good = [(i, sentence(i, 80), 1, 0) for i in range(200)]
    loud = [(1000 + i, sentence(i, 80).upper().replace(" ", "!! "), 0, 0) for i in range(60)]
    docs = spark.createDataFrame([*good, *loud, (5000, None, 1, 0)], "doc_id long, text string, quality int, toxic int")
    scorer = quality.train(docs.where("doc_id % 2 = 0"))
    judged = quality.judge(docs.where("doc_id % 2 = 1"), scorer, ["doc_id"]).collect()
    right = [(r.badness > 0.5) == (r.doc.doc_id >= 1000) for r in judged]
    assert np.mean(right) > 0.95
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_abuse_is_learned_where_only_some_texts_are_labelled(spark):
    # Made up: a language that the word lists do not cover, with two insults in its abusive texts.
    def text(i):
        return sentence(i, 60) + (" ølk vråd" * 2 if i % 8 == 0 else "")

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(0, 1200) if i % 5 == 0],
                                   "doc_id long, quality int, toxic int")
    scorer = quality.train(docs, labels)
    new = spark.createDataFrame([(i, text(i)) for i in range(2000, 2160)], "doc_id long, text string")
    judged = quality.judge(new, scorer, ["doc_id"]).collect()
    assert all((r.badness > quality.THRESHOLD) == (r.doc.doc_id % 8 == 0) for r in judged)


def test_only_letters_make_words():
    assert [language_id.words_of(t) for t in ("½ ² ① 7 _", "A½b", "中文 é")] == [[], ["a", "b"], ["中文", "é"]]


def test_common_lines_of_one_file_are_counted_in_several_runs(spark, scratch):
    rng = random.Random(9)
    texts = ["\n".join(rng.choice(["Menu", " menu ", "", "a", f"own {i}", f"line {rng.randrange(40)}"])
                       for _ in range(rng.randrange(1, 12))) for i in range(150)] + [None, "", "Menu\nMENU"] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(
        f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    batches = line_dedup.batches_of(docs)
    assert len(batches) == 6 and sum(b.count() for b in batches) == len(texts)

    lines = [(t or "").split("\n") for t in texts]
    held = Counter(key for own in lines for key in {x.strip().lower() for x in own})
    found = {r.doc_id: r for r in queries.common_lines(spark, scratch).collect()}
    for i, own in enumerate(lines):
        kept = [x for x in own if not x.strip() or held[x.strip().lower()] < 10]
        assert (found[i].n_lines, found[i].n_dropped) == (len(own), len(own) - len(kept))
        assert found[i].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
