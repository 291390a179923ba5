import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators import words
from kestrel.plans import words as plan

from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name,sql", [
    ("word_count", plan.WORD_COUNT_SQL),
    ("top_words", plan.TOP_WORDS_SQL),
    ("word_count_report", plan.WORD_COUNT_SQL),
    ("adjacent_word_pairs", plan.ADJACENT_WORD_PAIRS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_queries_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(getattr(plan, name)(spark, folder), folder, sql) > 0


def test_tokenizer_keeps_case_punctuation_and_nbsp(spark):
    lines = spark.createDataFrame(
        [("The cat  the\tcat,",), ("",), ("the",), ("\f a b \r",), ("   ",)], "line string")
    got = {r.word: r.n for r in words.word_count(lines).collect()}
    assert got == {"The": 1, "cat": 1, "cat,": 1, "the": 2, "a b": 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_words_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duckdb_rows(folder, plan.WORD_COUNT_SQL))
    total = sum(exact.values())
    eps = 0.001
    got = {r.word: r.n_est for r in plan.approx_top_words(spark, folder, eps).collect()}
    for w, n in exact.items():
        if n >= 2 * eps * total:
            assert w in got
        if n < eps * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= eps * total


def test_frequent_words_small_capacity(spark):
    # many partitions and a tiny capacity exercise the summary reduction
    lines = spark.createDataFrame([(f"a a a b c{i % 50} d{i}",) for i in range(2000)],
                                  "line string").repartition(7)
    eps = 0.05
    got = {r.word: r.n_est for r in words.frequent_words(lines, epsilon=eps).collect()}
    total = 2000 * 6
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 6000) <= eps * total and abs(got["b"] - 2000) <= eps * total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_words_estimate(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duckdb_rows(folder, f"SELECT count(*), sum(n) FROM ({plan.WORD_COUNT_SQL}) t")[0]
    row = plan.approx_distinct_words(spark, folder).first()
    assert row.n_tokens == exact[1]
    assert abs(row.n_distinct - exact[0]) <= 0.03 * exact[0]


def python_tokens(line):
    import re
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


ALPHABET = st.sampled_from(list("ab,.A \t\r\n\f 　éα中\u000b"))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=60))
def test_tokenizer_matches_python_split(spark, lines):
    from collections import Counter
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    want = Counter(t for x in lines for t in python_tokens(x))
    assert got == dict(want)


def test_pairs_follow_the_order_of_words_within_a_line(spark):
    lines = spark.createDataFrame([("a a  a",), ("a\tb",), ("b",), ("",), (None,)], "line string")
    pairs = words.expected_pairs(words.adjacent_pairs(lines))
    got = {(r.first_word, r.second_word): (r.n, r.expected) for r in pairs.collect()}
    assert got == {("a", "a"): (2, 2.0), ("a", "b"): (1, 1.0)}
