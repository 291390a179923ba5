"""The search index against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from kestrel.operators import links as lk
from kestrel.plans import links as plan
from kestrel.sources.tables import read_page_dump


@pytest.mark.parametrize("body,words", [
    ("one<b>two</b>three &amp; f<!-- no -->our", "one two three four"),
    ("<p>up to here</p> lost &nbsp; lost <p>lost</p>", "up to here"),
    ("x & y &lt;5", "x y 5"), ("", "")])
def test_text_of_a_page(body, words):
    html = f'<html><p>no</p><DIV id="bodyContent">{body}</DIV><div>no</div><div id="BODYCONTENT">Last</div></html>'
    assert regex.findall(r"\w+", lk.container_text(html)) == words.split() + ["Last"] * ("nbsp" not in body)


def test_index_equals_plain_counts(spark, odd):
    texts = defaultdict(Counter)
    for r in lk.article_filter(lk.page_records(read_page_dump(spark, odd))).collect():
        texts[r.page].update(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", lk.container_text(r.html)))
    texts = {page: words for page, words in texts.items() if words}
    pages = Counter(w for words in texts.values() for w in words)
    mean = sum(words.total() for words in texts.values()) / len(texts)
    found = {(r.word, r.page): r for r in plan.page_search_index(spark, odd).collect()}
    assert found.keys() == {(w, page) for page, words in texts.items() for w in words}
    for (word, page), r in found.items():
        n, d = texts[page][word], pages[word]
        weight = (math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * 2.2 * n
                  / (n + 1.2 * (0.25 + 0.75 * texts[page].total() / mean)))
        assert r.n == n and abs(r.weight - weight) < 1e-9
