"""Score texts for toxicity with a sparse linear model trained by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word; each counts once a text.
FTRL gives every feature its own learning rate and sets weights to zero that don't earn their
L1 penalty, so the model is a short list that travels to every task. Whole texts are trained
on and scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castfold.llm.word_hashes import mix, word_hashes

BITS = 20
#: At most so many labelled texts are trained on, those with the smallest hash of their id.
TRAINING_ROWS = 12_000
REJECT_FROM = 0.3
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 5.0, 0.1, 5
_SLOTS = np.uint64((1 << BITS) - 1)


def _features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Word, pair and skip-pair slots of a batch, and the first word of each text."""
    words, first = word_hashes(texts)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = [(words & _SLOTS, text)]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        pairs = mix(words[:-step] * np.uint64(3) + words[step:] + np.uint64(step))
        out.append(((pairs & _SLOTS)[same], text[:-step][same]))
    return out, first


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """One pass after another over the sample in a fixed order; returns the non-zero weights."""
    rows = rows.sort_values("turn", kind="stable")
    sets: list[np.ndarray] = []
    if rows.empty:
        return pd.DataFrame({"slot": [], "weight": []})
    for begin in range(0, len(rows), 500):
        part = pa.array(rows["text"].iloc[begin : begin + 500], pa.large_string())
        features, _ = _features(part)
        slots, text = (np.concatenate(x) for x in zip(*features))
        keys = np.unique((text.astype(np.int64) << BITS) | slots.astype(np.int64))
        sets += np.split(keys & int(_SLOTS), np.searchsorted(keys, np.arange(1, len(part)) << BITS))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, seen = 0.0, 0.0
    for _ in range(PASSES):
        for slots, label in zip(sets, rows["label"].to_numpy()):
            at, root = z[slots], np.sqrt(n[slots])
            weight = np.where(np.abs(at) <= L1, 0.0, (np.sign(at) * L1 - at) / ((BETA + root) / ALPHA + L2))
            error = 1 / (1 + np.exp(-np.clip(weight.sum() + bias, -30, 30))) - label
            z[slots] = at + error - (np.sqrt(n[slots] + error * error) - root) / ALPHA * weight
            n[slots] += error * error
            seen += error * error
            bias -= ALPHA * error / (BETA + np.sqrt(seen))
    weight = np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    kept = np.flatnonzero(weight)
    return pd.DataFrame({"slot": np.append(kept, -1), "weight": np.append(weight[kept], bias)})


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> dict[int, float]:
    """Non-zero weights by feature slot; slot -1 is the bias.

    Labels are chosen by their ids before any text is read, so only the texts of the sample
    move. Null texts and labels are left out; a repeated label counts once, as the highest. The
    model has at most 2**20 weights, whatever the size of the tables. Without labels it is empty.
    """
    turn = F.xxhash64(F.col(id_col).cast("string"))
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col).agg(F.max(label_col).cast("double").alias("label"))
        .withColumn("turn", turn).orderBy("turn", id_col).limit(TRAINING_ROWS)
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), id_col).select("turn", "text", "label")
    return {r["slot"]: r["weight"] for r in rows.groupBy().applyInPandas(_train, "slot bigint, weight double").collect()}


def _scorer(docs: DataFrame, weights: dict[int, float]) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores a batch of texts on an executor."""
    slots = np.array(sorted(s for s in weights if s >= 0), np.int64)
    model = docs.sparkSession.sparkContext.broadcast((slots, np.array([weights[s] for s in slots.tolist()]), weights.get(-1, -30.0)))

    def score(texts: pa.Array) -> np.ndarray:
        slots, values, bias = model.value
        table = np.zeros(1 << BITS)
        table[slots] = values
        weighs = table != 0
        scores = []
        for begin in range(0, len(texts), 2000):
            part = texts.slice(begin, 2000)
            found = []
            for seen, text in _features(part)[0]:
                hit = weighs[seen]
                found.append((text[hit] << BITS) | seen[hit].astype(np.int64))
            keys = np.unique(np.concatenate(found))
            total = np.bincount(keys >> BITS, table[keys & int(_SLOTS)], minlength=len(part)) + bias
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(scores) if scores else np.empty(0)

    return score


def score_toxicity(docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row: the probability (0 to 1) that the text is toxic.

    Null and wordless texts get the score of the bias alone, or nearly 0 if there is no model.
    """
    score = _scorer(docs, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score(batch.column("text")))], ["id", "score"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(run, f"id {named.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, weights: dict[int, float], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores at least ``REJECT_FROM``; the rest stays unchanged."""
    score = _scorer(docs, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(text_col)) < REJECT_FROM))

    return docs.mapInArrow(run, docs.schema)
