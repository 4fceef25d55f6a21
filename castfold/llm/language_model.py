"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Words are runs of characters other than white space, with A-Z in lower case, and each text ends
with one end token, which also stands before its first word. The chance of a word after another is

    (c(v w) - D) / c(v)  +  left over(v) * chance of w after any word

where D depends on whether the pair occurs once, twice or more often. The second chance is smoothed
in the same way, from the number of different words that w follows, down to an equal share for
every known word and one for all unknown words.

Training counts all words and pairs into sorted hash arrays in the shared folder
(``castfold.llm.hash_arrays``). They grow with the corpus; nothing is pruned. Scoring tasks map the arrays
into memory and look up the distinct words and pairs of a few thousand texts at a time, in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castfold.llm.hash_arrays import PACKED, HashArray, merged, pack, partial_counts, store, store_counts, unpack
from castfold.llm.word_hashes import word_hashes
from castfold.workspace import materialize, scratch_path

#: Bytes of text whose words, and number of words whose pairs, are counted in one part.
PART_BYTES = 1 << 28
PART_PAIRS = 1 << 22
#: Texts are read in slices of about this many bytes.
SLICE_BYTES = 1 << 24

_SPACE = [0x20, *range(0x09, 0x0E)]
_FOLD = np.array([0 if b in _SPACE else b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint16)
_END = np.uint64(0xA0761D6478BD642F)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_FACTORS = [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]

# Columns of a word's statistics: different words after it, by how often the pair occurs (once, twice, three
# and four times, any), and different words before it.
ONCE, TWICE, THRICE, FOUR_TIMES, AFTER, BEFORE = range(6)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES`` of their column ``text``."""
    for batch in batches:
        rows = max(1, SLICE_BYTES * len(batch) // max(batch.column("text").nbytes, 1))
        yield from (batch.slice(i, rows) for i in range(0, len(batch), rows))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the words of each text and its end token."""
    words, first = word_hashes(texts, _FOLD)
    out = np.full(len(words) + len(texts), _END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(first))] = words
    return out, first + np.arange(len(first))


def before(found: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """What stands before each token; the end token of the text before a text stands for its start."""
    return np.append(np.array([end], found.dtype), found[:-1])


def pair_keys(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The places of two words as one evenly spread key, different for each pair."""
    x = v.astype(np.uint64) << _HALF | w.astype(np.uint64)
    for shift, factor in _FACTORS:
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``pair_keys``."""
    x = keys ^ (keys >> np.uint64(31)) ^ (keys >> np.uint64(62))
    for shift, factor in reversed(_FACTORS):
        x = x * np.uint64(pow(factor, -1, 1 << 64))
        x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
    return (x >> _HALF).astype(np.int64), (x & _LOW).astype(np.int64)


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not (n[0] and n[1]):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    taken = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0, *np.clip(taken, [0.01, 0.01, 0.01], [1, 2, 3])])


@dataclass
class LanguageModel:
    """A trained model: the folder of its arrays, the entries of their parts and a few totals."""

    folder: str
    word_sizes: list[int]
    pair_sizes: list[int]
    train_tokens: int
    discounts: np.ndarray
    word_discounts: np.ndarray
    word_classes: list[int]  # words that follow one, two, and three or more different words

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Every text's ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the text, end token included. ``base_score`` is that of
        a model of single words with one added to each count. A null or empty text has one token.
        Repeated rows are scored each.
        """
        kind = docs.schema[id_col].dataType.simpleString()
        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            self._score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double"
        ).withColumnRenamed("id", id_col)

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashArray(f"{self.folder}/words", self.word_sizes)
        pairs = HashArray(f"{self.folder}/pairs", self.pair_sizes)
        known_words, known_pairs = sum(self.word_sizes), sum(self.pair_sizes)
        rest = self.word_discounts[1:] @ self.word_classes / known_pairs if known_pairs else 1.0
        for batch in slices(batches):
            found, first = tokens(batch.column("text"))
            distinct, token = np.unique(np.append(found, _END), return_inverse=True)
            place = words.find(distinct)
            count = words.take("counts", place)
            stats = words.take("stats", place, (6,))
            follows = stats[:, BEFORE]
            anywhere = (follows - self.word_discounts[np.minimum(follows, 3)]) / max(known_pairs, 1) + rest / (known_words + 1)
            more = stats[:, AFTER] - stats[:, ONCE] - stats[:, TWICE]
            left = (self.discounts[1:] * np.stack([stats[:, ONCE], stats[:, TWICE], more], 1)).sum(1) / np.maximum(count, 1)
            left[count == 0] = 1.0

            w = token[:-1]
            v = before(w, token[-1])
            keys, pair = np.unique(pair_keys(place[v], place[w]), return_inverse=True)
            seen = pairs.take("counts", pairs.find(keys))[pair]
            seen[(place[v] < 0) | (place[w] < 0)] = 0
            chance = (seen - self.discounts[np.minimum(seen, 3)]) / np.maximum(count[v], 1) + left[v] * anywhere[w]
            base = np.log10((count + 1) / (self.train_tokens + known_words + 1))
            n = np.diff(first)
            score = np.add.reduceat(np.log10(chance), first[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n),
                    pa.array(np.add.reduceat((count[w] > 0).astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(base[w], first[:-1])),
                    pa.array(score),
                    pa.array(10 ** np.minimum(-score / n, 300)),
                ],
                ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
            )


def _sizes(rows: list, parts: int) -> list[int]:
    entries = {r.part: r.entries for r in rows}
    return [entries.get(p, 0) for p in range(parts)]


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words and word pairs of all ``docs``; null texts count as empty ones.

    An empty table gives a model to which every word is unknown. A corpus of more than four billion
    different words is refused, as a pair of words must fit in 64 bits.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_counts((tokens(b.column("text"))[0] for b in slices(batches)), parts)

    def merge_words(rows: pa.Table) -> pa.Table:
        part, (keys, counts) = rows["part"][0].as_py(), merged(rows)
        store_counts(f"{folder}/words", part, keys, counts)
        return pa.table({"part": pa.array([part], pa.int32()), "entries": [len(keys)], "total": [int(counts.sum())]})

    rows = texts.mapInArrow(count_words, PACKED).groupBy("part").applyInArrow(merge_words, "part int, entries long, total long").collect()
    word_sizes, train_tokens = _sizes(rows, parts), sum(r.total for r in rows)
    if sum(word_sizes) >= 1 << 32:
        raise ValueError("the corpus has more than four billion different words")
    pair_parts = train_tokens // PART_PAIRS + 1
    begins = np.concatenate([[0], np.cumsum(word_sizes, dtype=np.int64)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashArray(f"{folder}/words", word_sizes)

        def keys() -> Iterator[np.ndarray]:
            for batch in slices(batches):
                distinct, token = np.unique(np.append(tokens(batch.column("text"))[0], _END), return_inverse=True)
                place = words.find(distinct)[token]
                yield pair_keys(before(place[:-1], place[-1]), place[:-1])

        return partial_counts(keys(), pair_parts)

    def merge_pairs(rows: pa.Table) -> pa.Table:
        """Stores a part of the pairs and returns what it says about each word, by part of the words."""
        pair_part, (keys, counts) = rows["part"][0].as_py(), merged(rows)
        store_counts(f"{folder}/pairs", pair_part, keys, counts)
        v, w = pair_words(keys)
        place, at = np.unique(np.append(v, w), return_inverse=True)
        stats = np.zeros((len(place), 6), np.int64)
        for column, chosen in enumerate([counts == 1, counts == 2, counts == 3, counts == 4, counts > 0]):
            stats[:, column] = np.bincount(at[: len(v)][chosen], minlength=len(place))
        stats[:, BEFORE] = np.bincount(at[len(v) :], minlength=len(place))
        cuts = np.searchsorted(place, begins)
        sent = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.table(
            {
                "part": pa.array([p for p, _, _ in sent], pa.int32()),
                "entries": pa.array([int(b - a) for _, a, b in sent], pa.int64()),
                "keys": pa.array([pack(np.diff(place[a:b], prepend=0)) for _, a, b in sent], pa.binary()),
                "counts": pa.array([pack(stats[a:b].T.ravel()) for _, a, b in sent], pa.binary()),
                "pair_part": pa.array([pair_part] * len(sent), pa.int32()),
                "pairs": pa.array([len(keys)] * len(sent), pa.int64()),
            }
        )

    def merge_stats(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        stats = np.zeros((word_sizes[part], 6), np.int64)
        for n, keys, counts in zip(rows["entries"].to_pylist(), rows["keys"].to_pylist(), rows["counts"].to_pylist()):
            stats[np.cumsum(unpack(keys, n)).astype(np.int64) - begins[part]] += unpack(counts, 6 * n).reshape(6, n).T.astype(np.int64)
        store(f"{folder}/words", f"stats-{part}", stats.astype(np.uint32))
        classes = [int((stats[:, BEFORE] == k).sum()) for k in (1, 2, 3, 4)] + [int((stats[:, BEFORE] > 2).sum())]
        return pa.table({"pairs": [stats[:, :FOUR_TIMES + 1].sum(0).tolist()], "words": [classes]})

    by_word = materialize(
        texts.mapInArrow(count_pairs, PACKED).groupBy("part").applyInArrow(merge_pairs, f"{PACKED}, pair_part int, pairs long"), "pair-counts"
    )
    pair_rows = by_word.select(F.col("pair_part").alias("part"), F.col("pairs").alias("entries")).distinct().collect()
    totals = by_word.select("part", "entries", "keys", "counts").groupBy("part").applyInArrow(merge_stats, "pairs array<long>, words array<long>").collect()
    pair_classes = [sum(r.pairs[k] for r in totals) for k in range(4)]
    word_classes = [sum(r.words[k] for r in totals) for k in range(5)]
    return LanguageModel(
        folder, word_sizes, _sizes(pair_rows, pair_parts), train_tokens, _discounts(pair_classes), _discounts(word_classes[:4]),
        [word_classes[0], word_classes[1], word_classes[4]],
    )
