"""The language model against a plain one in Python. All texts are made up."""

import collections
import math
import re

import numpy as np
import pytest

from castfold.llm import hash_arrays, language_model
from castfold.llm.language_model import pair_keys, pair_words, train_language_model
from tests.llm.test_corpus_operators import sentence

SCHEMA = "doc_id long, text string, n_tokens string, id int, text_id int"


def plain_tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def plain_model(texts):
    """``chance(v, w)`` of an interpolated modified Kneser-Ney model of pairs."""
    pairs = collections.Counter(p for t in texts for p in zip([None] + plain_tokens(t)[:-1], plain_tokens(t)))
    words = collections.Counter(w for t in texts for w in plain_tokens(t))
    follows = collections.Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.01), k) for k in (1, 2, 3)]

    d, e = discounts(list(pairs.values())), discounts(list(follows.values()))
    rest = sum(e[min(c, 3)] for c in follows.values()) / len(pairs)
    left = collections.Counter()
    for (v, _), c in pairs.items():
        left[v] += d[min(c, 3)] / words[v]

    def chance(v, w):
        anywhere = (follows[w] - e[min(follows[w], 3)]) / len(pairs) + rest / (len(words) + 1)
        c = pairs[v, w]
        return (c - d[min(c, 3)]) / words[v] + left[v] * anywhere if words[v] else anywhere

    return chance, words


@pytest.mark.parametrize("gathered,part", [(1 << 22, 1 << 22), (300, 500)])
def test_scores_equal_a_plain_model(spark, monkeypatch, gathered, part):
    monkeypatch.setattr(hash_arrays, "GATHERED_KEYS", gathered)
    monkeypatch.setattr(language_model, "PART_PAIRS", part)
    monkeypatch.setattr(language_model, "PART_BYTES", part * 4)
    base = [sentence(i % 30, 5 + i) for i in range(60)] + ["The cat\tthe CAT\nÉté été \x00", None, "", "  "]
    new = ["the cat sat", "unknown words Only", None, "", sentence(5, 4), base[7] + " more"]
    table = lambda texts: spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    model = train_language_model(table(base).repartition(3))
    chance, words = plain_model(base)
    assert model.train_tokens == sum(words.values())
    got = {r.doc_id: r for r in model.score(table(base + new)).collect()}
    for i, text in enumerate(base + new):
        found = plain_tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(words[w] > 0 for w in found))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in found))
        assert got[i].score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([None] + found, found)))
    every = list(words) + ["never seen"]
    for v in ["the", None, "cat", "never seen"]:
        assert sum(chance(v, w) for w in every) == pytest.approx(1)


def test_untrained_model_and_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_language_model(none)
    assert model.score(none).count() == 0
    row = model.score(spark.createDataFrame([(1, "a b", "x", 1, 2)], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_very_long_text(spark):
    text = "word " * 400_000 + " " * 1_000_000 + "x" * 1_000_000
    docs = spark.createDataFrame([(1, text, "x", 1, 2), (2, "word word", "x", 1, 2)], SCHEMA)
    got = {r.doc_id: r for r in train_language_model(docs).score(docs).collect()}
    assert got[1].n_tokens == got[1].n_known == 400_002
    assert got[1].perplexity < 1.1 < got[2].perplexity


def test_pair_keys_can_be_undone():
    v, w = np.array([0, 1, 2**32 - 1, 77]), np.array([0, 2**32 - 1, 5, 123456])
    back = pair_words(pair_keys(v, w))
    assert (back[0] == v).all() and (back[1] == w).all()
