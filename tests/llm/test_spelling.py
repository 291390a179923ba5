"""Spelling variants against a comparison of all words with each other."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import queries, spelling


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=20), st.text("abé", min_size=1, max_size=7))
def test_index_finds_one_error(words, word):
    found = spelling.PositionIndex(words).near(word, range(9))
    assert [bool(found >> i & 1) for i in range(len(words))] == [one_error(w, word) for w in words]


def expected(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-m, v) for v, m in words.items() if one_error(v, w)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in words.items()}
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 20)  # many blocks that meet
    draw = random.Random(4)
    counts = {"".join(draw.choices("abÿ", k=draw.randint(4, 8))): draw.choice([1, 3, 5, 6, 12, 24, 50, 200])
              for _ in range(700)}
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = [tuple(r) for r in spelling.group_variants(table).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(counts)


def test_words_of_texts(spark):
    texts = ["Orange orange ORANGE, orange;orange orange", "oranges oranges oranges éclair", None, "", "x" * 100_000,
             "Éclair éclair éclair-éclair Ÿ", "orange 7 a_b"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: tuple(r)[1:] for r in queries.spelling_variants(docs).collect()}
    assert found == {"orange": (None, "orange", 7, 1, None), "oranges": ("orange", "orange", 3, 1, 7),
                     "éclair": (None, "éclair", 4, 0, None)}
    assert queries.spelling_variants(docs.limit(0)).count() == 0
