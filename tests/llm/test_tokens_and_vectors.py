"""Token files, personal data and vector search, by round trips, planted cases
and brute force on made-up rows."""

import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.llm import personal_data, queries, token_store, vector_search
from kestrel.session import run_dir


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500), st.data())
def test_packed_ids_come_back(ids, data):
    page = token_store.pack(np.array(ids, "<u4"))
    a, b = sorted(data.draw(st.tuples(st.integers(0, len(ids)), st.integers(0, len(ids)))))
    assert token_store.unpack(page).tolist() == ids
    assert token_store.unpack(page, a, b).tolist() == ids[a:b]


_tokenizers: dict = {}


def test_token_files_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "PAGE_IDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's <|endoftext|> here<|ENDOFTEXT|>", None, "", "Don'T stop!! éa, …, a.b, 12,5.", "İx  y\x1cz",
             "word " * 300, "x" * 500, "Word, word. WORD!", "กิx 한글 ﬁn"]
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)] + [(5, "again")]
    out = run_dir(spark, "token_test")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), out, path)
    found = token_store.read_tokens(spark, out).orderBy("start").collect()
    assert [r.id for r in found] == [None, 0, 1, 2, 4, 5, 5, 6, 7, 8]
    start = 0
    for r in found:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens
        start += r.n_tokens
    expected = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t in rows]
    assert sorted(bytes(r.ids) for r in found) == sorted(expected)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=1500, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.one_of(st.text(max_size=30), st.text("HhTAaÉéΣσİIi.,'|<1 \n\u0331\u0301\u0307\u0323ǅßﬁ한", max_size=20)))
def test_words_have_the_ids_of_the_whole_text(tokenizer_file, text):
    from tokenizers import Tokenizer

    if tokenizer_file not in _tokenizers:
        _tokenizers[tokenizer_file] = Tokenizer.from_file(tokenizer_file)
    ids = np.frombuffer(token_store.word_encoder(tokenizer_file)([text.encode()])[0], "<u4")
    assert ids.tolist() == _tokenizers[tokenizer_file].encode(text, add_special_tokens=False).ids


def test_words_are_encoded_alike_when_met_again(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_store, "_KNOWN_WORDS", 3)
    encoder = token_store.WordEncoder(tokenizer_file)
    for text in (b"one two, three", b"", b"four one " + b"y" * 100, b"two, Five!", b"one one two two,"):
        assert encoder([text, b"one"]) == token_store.WordEncoder(tokenizer_file)([text, b"one"])


def test_a_word_is_encoded_once_whatever_signs_follow_it(tokenizer_file, monkeypatch):
    encoder, learned = token_store.WordEncoder(tokenizer_file), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    encoder([b"Word word, word. Other", b" word?! other; "])
    assert sorted(filter(None, learned)) == [b"other", b"word"]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.default_tagger()


def test_tagger_finds_held_out_spans(tagger):
    texts = personal_data.labelled_texts(200, seed=77)
    found = personal_data.learned_spans([t for t, _ in texts], tagger)
    true = {(i, *s) for i, (_, spans) in enumerate(texts) for s in spans}
    got = {(i, *s) for i, (t, _) in enumerate(texts)
           for s in filter(None, (personal_data._plausible(t, s) for s in found[i]))}
    assert len(true & got) / len(true) > 0.85 and len(true & got) / len(got) > 0.85


def test_well_formed_spans():
    text = "a@b@c.de, x@y 1.2.3.4.5 256.1.1.1 4111 1111 1111 1111 +1 (234) 567-8901. +12 @@ 0000255.0.0.1"
    assert [(k, text[a:b]) for k, a, b in personal_data.well_formed(text)] == [
        ("email", "b@c.de"), ("ip", "1.2.3.4"), ("ip", "0000255.0.0.1"), ("phone", "+1 (234) 567-8901")]
    assert personal_data.well_formed("no: 4111 1111 1111 1111.") == [("card", 4, 23)]


def test_personal_data_in_whole_texts(spark, tagger):
    # Made-up card numbers; the second fails its check digit.
    texts = [None, "", "z " * 5000 + "4111111111111111 and 4111111111111112", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r for r in personal_data.find_personal_data(docs, ["doc_id"], tagger).collect()}
    assert found[0].spans == found[1].spans == found[3].spans == []
    assert [tuple(s) for s in found[2].base] == [("card", 10000, 10016)]
    assert [tuple(s) for s in found[2].spans] == [("card", 10000, 10016), ("card", 10021, 10037)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    values = np.random.default_rng(2).integers(-9, 10, (500, 10)).astype(float)
    values[100:140] = values[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 10), (903, [1.0, 2.0]), (None, [1.0] * 10)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = vector_search.top_k(table.where("vec_id % 5 = 0 or vec_id > 899"), table, 20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(got) == set(range(0, 500, 5))
    for q, best in got.items():
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:20]
        assert best == [(i, scores[i]) for i in order]


def test_queries_need_not_be_candidates(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(4)
    values, asked = rng.integers(-9, 10, (300, 6)).astype(float), 50 * rng.integers(-9, 10, (40, 6)).astype(float)
    # Every row comes twice, which changes nothing.
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] * 2, "vec_id long, embedding array<double>")
    queries_ = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(asked)] * 2, table.schema)
    found = vector_search.top_k(queries_, table, 7).collect()
    scores = asked @ values.T
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in found) == [
        (1000 + q, rank + 1, i, scores[q, i]) for q in range(40)
        for rank, i in enumerate(np.lexsort((np.arange(300), -scores[q]))[:7])]
    assert vector_search.top_k(queries_, table.limit(0)).count() == vector_search.top_k(table.limit(0), table).count() == 0


def test_repeated_blocks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    table = spark.range(60).selectExpr("id as vec_id", "array(double(id), 1d) as embedding")
    plan = vector_search.top_k(table, table, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_vectors_that_are_not_finite_are_no_neighbours(spark, scratch):
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)]
    odd = [(60, [float("inf"), 1.0]), (61, [float("nan"), 99.0]), (62, [1.0, float("-inf")]), (63, [None, 99.0]),
           (64, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(
        f"{scratch}/embeddings.parquet")
    found = queries.nearest_vectors(spark, scratch).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [
        (q, i) for q in (20, 40) for i in [i for i in range(40, 0, -1) if i != q][:20]]
