"""Ranked search by words, exact, with ball trees over sparse document vectors.

A document is a vector with one whole number for each query word in it, which grows with the word's
occurrences and shrinks with the length of the document. A query holds the weight of each of its words,
higher for rarer ones. The score is their inner product in whole numbers.

The documents of a batch form a tree: every node is a ball that encloses the vectors below it, with a
centre and a radius. No document in a ball can score above the query's product with the centre plus the
radius times the length of the query. A query opens the most promising ball first and stops when no
ball left can reach its results. Bounds are computed in floating point and rounded up by more
than its error, so that no document is missed.

Queries are taken in blocks of a fixed number; each block is held against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castfold.llm.word_hashes import word_hashes
from castfold.workspace import materialize

BLOCK_QUERIES = 256
LEAF_DOCUMENTS = 48
#: Documents of one tree.
TREE_DOCUMENTS = 16_384
SLICE_BYTES = 1 << 24


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``; no part is empty."""
    return np.add.reduceat(values, first[:-1])


def _rows(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries of the ``chosen`` rows, and where each row begins among them."""
    lengths = first[chosen + 1] - first[chosen]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    return np.arange(begins[-1]) + np.repeat(first[chosen] - begins[:-1], lengths), begins


class BallTree:
    """Documents ``i`` with ``values[first[i]:first[i + 1]]`` at their ``terms``; none is empty."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        self.first, self.terms, self.values = first, terms, values
        self.n_terms = n_terms
        self.squares = _sums(values.astype(float) ** 2, first)
        self.nodes: list[tuple[np.ndarray, np.ndarray, float]] = []  # terms and values of the centre, and the radius
        self.below: list[tuple[int, int] | tuple[()]] = []
        order: list[np.ndarray] = []
        self.leaf: dict[int, tuple[int, int]] = {}
        self._grow(np.arange(len(first) - 1), order, 0)
        self.order = np.concatenate(order)
        places, self.first = _rows(first, self.order)
        self.terms, self.values = terms[places], values[places]

    def _products(self, vector: np.ndarray, places: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return _sums(vector[self.terms[places]] * self.values[places], begins)

    def _grow(self, docs: np.ndarray, order: list[np.ndarray], begin: int) -> int:
        places, begins = _rows(self.first, docs)
        centre = np.bincount(self.terms[places], self.values[places], self.n_terms) / len(docs)
        squares = self.squares[docs]
        apart = squares - 2 * self._products(centre, places, begins) + centre @ centre
        radius = math.sqrt(max(apart.max(), 0) + 1e-9 * squares.max())
        node, support = len(self.nodes), np.flatnonzero(centre)
        self.nodes.append((support, centre[support], radius))
        self.below.append(())
        halves = None
        if len(docs) > LEAF_DOCUMENTS:
            # The document farthest from the centre, and the one farthest from that, draw the others.
            ends = []
            for _ in range(2):
                at = int(apart.argmax())
                vector = np.zeros(self.n_terms)
                own = slice(self.first[docs[at]], self.first[docs[at] + 1])
                vector[self.terms[own]] = self.values[own]
                apart = squares - 2 * self._products(vector, places, begins) + squares[at]
                ends.append(apart)
            nearer = ends[0] < ends[1]
            if nearer.any() and not nearer.all():
                halves = docs[nearer], docs[~nearer]
        if halves is None:
            order.append(docs)
            self.leaf[node] = (begin, begin + len(docs))
        else:
            left = self._grow(halves[0], order, begin)
            self.below[node] = (left, self._grow(halves[1], order, begin + len(halves[0])))
        return node


class Queries:
    """The words of a block of queries as numbers ``terms[first[i]:first[i + 1]]``, with their weights."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> None:
        self.first, self.terms, self.weights, self.k = first, terms, weights, k
        n = len(first) - 1
        self.scores = [np.empty(0, np.int64)] * n
        self.ids = [np.empty(0, np.int64)] * n

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        """Merge the documents of a tree into the results of every query."""
        bounds = np.empty((len(tree.nodes), len(self.first) - 1))
        for node, (support, centre, radius) in enumerate(tree.nodes):
            dense = np.zeros(tree.n_terms)
            dense[support] = centre
            at = dense[self.terms]
            reach = np.sqrt(_sums(np.where(at > 0, self.weights.astype(float) ** 2, 0), self.first))
            bounds[node] = (_sums(at * self.weights, self.first) + radius * reach) * (1 + 1e-9)
            bounds[node, reach > 0] += 1
        ids = ids[tree.order]
        for query in range(len(self.first) - 1):
            weight = np.zeros(tree.n_terms, np.int64)
            own = slice(self.first[query], self.first[query + 1])
            weight[self.terms[own]] = self.weights[own]
            opened = [(-bounds[0, query], 0)]
            while opened:
                bound, node = heapq.heappop(opened)
                least = self.scores[query][-1] if len(self.scores[query]) == self.k else 1
                if -bound < least:
                    break
                for child in tree.below[node]:
                    heapq.heappush(opened, (-bounds[child, query], child))
                if node in tree.leaf:
                    self._read_leaf(query, weight, tree, ids, *tree.leaf[node], least)

    def _read_leaf(self, query: int, weight: np.ndarray, tree: BallTree, ids: np.ndarray, a: int, b: int, least: int) -> None:
        begin, end = tree.first[a], tree.first[b]
        scores = np.add.reduceat(weight[tree.terms[begin:end]] * tree.values[begin:end], tree.first[a:b] - begin)
        enter = np.flatnonzero(scores >= least)
        if len(enter):
            scores = np.append(self.scores[query], scores[enter])
            ids = np.append(self.ids[query], ids[a:b][enter])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores[query], self.ids[query] = scores[best], ids[best]


def _query_words(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """The number of words of each document, and how often it holds each of the sorted ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, SLICE_BYTES * len(whole) // max(whole.nbytes, 1))
            for batch in (whole.slice(i, step) for i in range(0, len(whole), step)):
                hashes, first = word_hashes(batch.column("text"))
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                hit = words[at] == hashes
                doc = np.repeat(np.arange(len(batch)), np.diff(first))[hit]
                found, times = np.unique(doc * len(words) + at[hit], return_counts=True)
                begins = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * len(words)).astype(np.int32))
                terms, times = pa.array((found % len(words)).astype(np.int32)), pa.array(times.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(begins, terms), pa.ListArray.from_arrays(begins, times)],
                    ["id", "n", "terms", "times"],
                )

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


def _search_block(docs: DataFrame, texts: pa.Array, k: int) -> DataFrame:
    """``query`` (a place in ``texts``), ``rank``, ``id`` and ``score`` of the best documents."""
    hashes, first = word_hashes(texts)
    words, term = np.unique(hashes, return_inverse=True)
    counted = materialize(_query_words(docs, words).where("n > 0"), "query-words")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each word of the block of queries.
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(words))], np.int64)
    query = np.repeat(np.arange(len(texts)), np.diff(first))
    pair, times = np.unique(query * len(words) + term, return_counts=True)
    query_term = pair % len(words)
    query_first = np.searchsorted(pair, np.arange(len(texts) + 1) * len(words))
    query_weight = times * weight[query_term]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(query_first, query_term, query_weight, k)
        for batch in (b.slice(i, TREE_DOCUMENTS) for b in batches for i in range(0, len(b), TREE_DOCUMENTS)):
            terms, times = batch.column("terms"), batch.column("times")
            begins = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
            n = batch.column("n").to_numpy()
            length = 75 + 25 * n * n_docs // n_words
            tf = times.flatten().to_numpy()
            values = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, np.diff(begins)))
            queries.search(BallTree(begins, terms.flatten().to_numpy(), values, len(words)), batch.column("id").to_numpy())
        found = np.repeat(np.arange(len(texts)), [len(i) for i in queries.ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(np.concatenate(queries.ids)), pa.array(np.concatenate(queries.scores))], ["query", "id", "score"]
        )

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = counted.where(F.size("terms") > 0).select("id", "n", "terms", "times").mapInArrow(search, "query int, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    k: int = 20,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query, ranked from 1.

    Words are runs of digits, letters and non-ASCII characters; only A-Z ignore case. Equal scores are
    ordered by the document's id, a whole number; null ids are left out. Null and wordless texts match
    nothing. Repeated documents are ranked each. Equal rows of ``queries`` are searched once; rows
    with one id and different texts give a ranking each.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"))
    asked = asked.where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).distinct()
    blocks = asked.count() // BLOCK_QUERIES + 1
    results = []
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toPandas()
        if len(table):
            names = docs.sparkSession.createDataFrame(
                list(enumerate(table["query_id"].tolist())), f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}"
            )
            found = _search_block(docs, pa.array(table["text"], pa.string()), k)
            results.append(materialize(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"), "ranking"))
    kind = asked.schema["query_id"].dataType.simpleString()
    ranked = reduce(DataFrame.union, results) if results else docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    return ranked.toDF(query_id_col, "rank", id_col, "score")
