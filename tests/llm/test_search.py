"""Ranked search against a plain loop over all documents and queries."""

import math
import random
import re
from collections import Counter

from zonal.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def expected(texts, queries, k):
    bags = [Counter(terms(t)) for t in texts]
    n_docs, n_words = sum(map(bool, bags)), sum(b.total() for b in bags)
    df = Counter(t for b in bags for t in b)
    out = []
    for item in sorted({i for i, _ in queries}):
        asked = [t for i, q in dict.fromkeys(queries) if i == item for t in terms(q)]
        scores = []
        for d, b in enumerate(bags):
            m = 75 + 25 * b.total() * n_docs // max(n_words, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * b[t] // (1000 * b[t] + 12 * m))
                    for t in asked if b[t])
            scores.append((-s, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return out


def test_matches_a_plain_search(spark, docs, monkeypatch):
    r = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["the", "É", "x-1"] * 10
    texts = [" ".join(r.choices(words, k=r.randrange(60))) for _ in range(150)]
    texts += texts[:30] + [t.upper() + " unasked" for t in texts[:30]] + texts[3:4] * 40 + [None, "", "...", "the " * 5000, "É"]
    queries = [(i, " ".join(r.choices(words, k=r.choice((1, 4, 12))))) for i in range(12)]
    queries += [queries[0], (1, "w1 the the"), (20, None), (21, ""), (22, "nowhere"), (23, texts[3])]
    table = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, score int")
    for block in (200_000, 20):  # queries scored together or in blocks
        monkeypatch.setattr(search, "BLOCK_WORDS", block)
        got = search.ranked_search(docs(texts, m=["x"] * len(texts)), table, k=7).orderBy("item_id", "rank").collect()
        assert [tuple(x) for x in got] == expected(texts, queries, 7)


def test_nothing_to_find(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search.ranked_search(docs(["a"]), none).collect() == []
    assert search.ranked_search(docs([]), spark.createDataFrame([(1, "a")], none.schema)).collect() == []
