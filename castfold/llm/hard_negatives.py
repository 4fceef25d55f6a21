"""Hard negatives: the rows most like an anchor that carry another label.

Anchors with similar directions form clusters. For a batch of rows, each cluster sorts the rows once
by the highest inner product that any vector in the cluster's cone could have with them: the length
of the row times the cosine of its angle to the centre less the widest angle of the cone. Every anchor
of the cluster walks this one list and stops as soon as the bound shows that no later row can enter its
results. So the results are those of a full comparison.

Anchors are taken in blocks of a fixed size, and every block is held against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castfold.workspace import materialize

BLOCK_ANCHORS = 4096
#: Anchors of a cluster, on average.
CLUSTER_ANCHORS = 32
#: Rows that share one sorted list, and the first step of a walk; each step is twice the last.
LIST_ROWS = 16_384
FIRST_STEP = 128
_FOUND = "slot int, id long, score long"


@dataclass
class Slots:
    """What is searched for: each slot keeps the best rows for one anchor with ``low <= score <= high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def vectors_of(batch: pa.RecordBatch, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and ``floor(scale * x)`` of the rows without a null or non-finite value.

    Shorter vectors end in zeros; with ``width``, components beyond it are left out.
    """
    lists = batch.column("vector").cast(pa.large_list(pa.float64()))
    values = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), lengths)
    good = np.ones(len(lists), bool)
    for column in ("id", "label", "vector"):
        good &= batch.column(column).is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(lists), width))
    use = (place < width) & good[row]
    out[row[use], place[use]] = np.floor(scale * values[use])
    labels = batch.column("label").fill_null(0).to_numpy(zero_copy_only=False)
    ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
    return ids[good], labels[good], out[good]


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors**2).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def clusters(vectors: np.ndarray) -> np.ndarray:
    """The cluster of each vector, by a few turns of k-means on directions; the start is fixed."""
    units, _ = _directions(vectors)
    centres = units[:: CLUSTER_ANCHORS]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres, _ = _directions(sums)
    return (units @ centres.T).argmax(1)


def best(slot: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each slot, equal ones by id; repeated rows count once."""
    order = np.lexsort((ids, -scores, slot))
    slot, ids, scores = slot[order], ids[order], scores[order]
    new = np.ones(len(slot), bool)
    new[1:] = (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    slot, ids, scores = slot[new], ids[new], scores[new]
    keep = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
    return slot[keep], ids[keep], scores[keep]


class Walk:
    """Finds the ``k`` best rows of every slot, one list of rows at a time."""

    def __init__(self, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], slots: Slots, k: int) -> None:
        self.ids, self.labels, self.vectors = anchors
        self.slots, self.k = slots, k
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        # The row that a new one must beat: a higher score, or the same and a smaller id.
        self.score, self.id = slots.low.astype(float), np.full(len(slots.low), np.inf)
        self.units, self.lengths = _directions(self.vectors)
        cluster = clusters(self.vectors)
        self.members = [np.flatnonzero(np.isin(slots.anchor, np.flatnonzero(cluster == c))) for c in np.unique(cluster)]

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        units, lengths = _directions(vectors)
        for members in self.members:
            members = members[self.slots.low[members] <= self.slots.high[members]]
            if not len(members):
                continue
            own = self.units[self.slots.anchor[members]]
            centre = _directions(own.mean(0, keepdims=True))[0][0]
            cone = np.arccos(np.clip(own @ centre, -1, 1)).max() + 1e-6
            angle = np.maximum(np.arccos(np.clip(units @ centre, -1, 1)) - cone, 0)
            bound = lengths * np.cos(angle) * (1 + 1e-9) + 1e-6
            order = np.argsort(-bound)
            at, step = 0, FIRST_STEP
            while at < len(order):
                reach = self.lengths[self.slots.anchor[members]]
                members = members[reach * bound[order[at]] + 1e-3 >= self.score[members]]
                if not len(members):
                    break
                some = order[at : at + step]
                self._compare(members, ids[some], labels[some], vectors[some])
                at, step = at + step, step * 2

    def _compare(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchor = self.slots.anchor[members]
        scores = self.vectors[anchor] @ vectors.T
        enters = (scores > self.score[members, None]) | ((scores == self.score[members, None]) & (ids < self.id[members, None]))
        enters &= (scores <= self.slots.high[members, None]) & (ids != self.ids[anchor, None])
        enters &= (labels == self.labels[anchor, None]) == self.slots.same_label
        member, row = np.nonzero(enters)
        if len(member):
            new = (members[member], ids[row], scores[member, row])
            slot, row_id, score = self.found = best(*map(np.concatenate, zip(self.found, new)), self.k)
            last = np.flatnonzero(np.append(slot[1:] != slot[:-1], True))
            full = last[np.diff(last, prepend=-1) == self.k]
            self.score[slot[full]], self.id[slot[full]] = score[full], row_id[full]


def _search(rows: DataFrame, anchors: tuple, slots: Slots, k: int, scale: float) -> DataFrame:
    """``slot``, ``rank``, ``id`` and ``score`` of the ``k`` best rows of every slot."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Walk(anchors, slots, k)
        for batch in batches:
            for i in range(0, len(batch), LIST_ROWS):
                own.read(*vectors_of(batch.slice(i, LIST_ROWS), scale, anchors[2].shape[1]))
        slot, ids, scores = own.found
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(ids), pa.array(scores.astype(np.int64))], ["slot", "id", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(walk, _FOUND).distinct()
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its ``positives``, the most similar rows of other labels.

    Similarity is the inner product of the components as whole numbers, ``floor(scale * x)``. An
    anchor's positives are the most similar other rows of its label. Their negatives score at most
    as high as the positive, which keeps out likely unmarked positives, and at least ``least_percent`` of that.
    Equal scores are ordered by id. Rows with a null id, label or vector, or a null or non-finite
    component, take no part; shorter vectors end in zeros. Repeated rows count once, and rows with an
    anchor's id are never its own results. ``anchors`` is a condition on the columns of ``vectors``.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    chosen = vectors.where(anchors).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where("id is not null").dropDuplicates(["id"])
    blocks = chosen.count() // BLOCK_ANCHORS + 1
    results = []
    for block in range(blocks):
        # One block of anchors at a time: its size does not grow with the table.
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        own = vectors_of(table.to_batches()[0], scale) if len(table) else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 0)))
        if not len(own[0]):
            continue
        n = len(own[0])
        everything = Slots(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), True)
        liked = _search(rows, own, everything, positives, scale).orderBy("slot", "rank").toPandas()
        score = liked["score"].to_numpy(np.int64)
        close = Slots(liked["slot"].to_numpy(np.int64), -(-least_percent * score // 100), score, False)
        found = _search(rows, own, close, negatives, scale)
        pairs = vectors.sparkSession.createDataFrame(
            [(i, int(own[0][a]), int(p), int(s)) for i, (a, p, s) in enumerate(zip(liked["slot"], liked["id"], score))],
            "slot int, anchor_id long, positive_id long, positive_score long",
        )
        named = found.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        results.append(materialize(named, "hard-negatives"))
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, results) if results else vectors.sparkSession.createDataFrame([], empty)
