"""Ranked search against a full comparison in plain Python. All texts are made up."""

import collections
import math
import random
import re

import pytest

from castfold.llm import lexical_search
from castfold.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, query int, n int, id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, k):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = collections.Counter(w for _, c in counted for w in c)
    out = collections.Counter()
    for item, text in set(queries):
        ranked = []
        for i, c in counted:
            m = 100 - 25 + (25 * sum(c.values()) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * ((1000000000 * c[w]) // (1000 * c[w] + 12 * m)) for w in terms(text) if c[w])
            ranked.append((-score, i))
        out.update((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(r for r in ranked if r[0] < 0)[:k], 1))
    return out


@pytest.mark.parametrize("queries_in_block,docs_in_tree,leaf", [(256, 16384, 48), (5, 60, 3)])
def test_equals_a_full_comparison(spark, monkeypatch, queries_in_block, docs_in_tree, leaf):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", queries_in_block)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", docs_in_tree)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(n))
    docs = [text(rng.randrange(1, 60)) for _ in range(300)]
    docs[40:90] = [docs[40]] * 50  # copies tie
    docs += [None, "", " .,", "W1, w1;W2", "Été été ÉTÉ", "w1 " * 5000]
    docs = [(i, t) for i, t in enumerate(docs)] + [(3, docs[3]), (None, docs[4])]
    queries = [(i, text(12)) for i in range(12)] + [(20, None), (21, ""), (22, "never seen"), (23, "été w1 w1"), (0, "w2"), (24, docs[40][1]), (24, docs[40][1])]
    got = search_documents(
        spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], DOCS).repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, rank int"), k=7,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert collections.Counter(map(tuple, got.collect())) == plain(docs, queries, 7)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_documents(docs, queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
