"""Hard negatives against a full comparison in plain Python. All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from castfold.llm import hard_negatives
from castfold.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, slot int, score double"


def plain(rows, is_anchor, low=80):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in {r[0]: r for r in rows}.values()
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, u, own in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, label) for i, v, label in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and low * -ps <= 100 * -s[0] <= 100 * -ps]
            out |= {(a, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("block,step,rows_in_list", [(4096, 128, 16384), (7, 4, 50)])
def test_equals_a_full_comparison(spark, monkeypatch, block, step, rows_in_list):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", step)
    monkeypatch.setattr(hard_negatives, "LIST_ROWS", rows_in_list)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(8)]
    vectors = [[c + rng.gauss(0, 0.1) for c in rng.choice(centres)] for _ in range(400)]
    vectors[50:90] = [vectors[50]] * 40  # copies tie
    odd = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [0.5, 0.5], []]
    rows = [(i, v, rng.choice([0, 1, 2, None]) if i % 9 == 0 else rng.randrange(3), "x", 1, 0.5) for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    # Python's floats must be those that the table holds.
    stored = [tuple(r) for r in df.collect()]
    got = mine_hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain(stored, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 0, "x", 1, 0.5), (2, [], None, "x", 1, 0.5)], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") == 9).count() == 0
    assert mine_hard_negatives(one, F.col("vec_id") == 1).count() == 0
