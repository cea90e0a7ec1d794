"""Ranked lexical search against a plain version on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from caskflow.llm import lexical_search
from caskflow.llm.lexical_search import Best, Documents, Queries, best_documents, search_batch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain(docs, items, k=10):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in wanted}
        scored = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if c[t]), d))
        best = sorted(s for s in scored if s[0] < 0 and s[1] is not None)[:k]
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(best, 1)]
    return sorted(rows, key=str)


def test_ranking_matches_a_plain_version(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Straße", "wine", "don't", "x1", "été", "GIN", "rum-cask"] + [f"w{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", "\n", "_", ", "]).join(
        words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]
    docs += [(5, docs[9][1]), (5, docs[9][1]), (None, docs[2][1]), (2000, None), (2001, ""), (2002, "-- !"),
             (2003, "wine " * 20000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)]
    items += [(3, "gin rum"), (100, None), (101, "unheard"), (102, docs[3][1]), (None, "wine été")]
    expected = plain(docs, items)
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, best_documents(df, asked).collect()), key=str) == expected
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 10)
    assert sorted(map(tuple, best_documents(df, asked).collect()), key=str) == expected


def test_empty_tables_have_no_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "wine")], "item_id long, text string")
    assert best_documents(none, items).count() == 0
    assert best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_summaries_spare_most_documents():
    """Documents of 40 subjects: those of other subjects are not scored."""
    rng = np.random.default_rng(1)
    rows = [np.unique(np.append(rng.integers(0, 10, 8) + 10 * (i % 40), 400 + rng.integers(0, 20, 9)))
            for i in range(4000)]
    docs = Documents(np.arange(4000), np.append(0, np.cumsum([len(r) for r in rows])), np.concatenate(rows),
                     rng.integers(500, 1000, sum(map(len, rows))))
    weight = np.where(np.arange(420) < 400, 4000, 300)
    queries = Queries([np.append(np.arange(5) + 10 * q, np.arange(400, 420)) for q in range(40)], weight)
    best = Best(40, 10)
    read = search_batch(docs, queries, best)
    dense = docs.dense(np.arange(4000), np.arange(420), 420)
    for q, own in enumerate(queries.terms):
        score = (dense[:, own] @ weight[own]).astype(int)
        assert list(best.doc[q]) == list(np.lexsort((np.arange(4000), -score))[:10])
    assert read < 0.05 * 40 * 4000
