"""Pack documents into sequences of a fixed length with few gaps.

Documents are dealt by hash into lanes of a few thousand, and each lane is packed on its own,
largest piece first, so lanes run side by side and none grows with the corpus. A document goes
into the fullest sequence that still has room for it and holds no document of the same source
or the same group of copies. Bins are kept by free room, and each carries a bitmap of the
sources and one of the groups in it; the search goes on from the tightest room to the next
until a bin without a conflict turns up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize

SEQUENCE_WORDS = 2048
LANE_PIECES = 4096


class _Bins:
    """Open bins of a lane by free room; equal bitmaps share an entry, so each is tried once."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin with room r exists
        self.count = 0

    def place(self, size: int, source: int, group: int) -> tuple[int, int]:
        """The bin and the offset in it."""
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            entries = self.by_room[room]
            for (sources, groups), bins in entries.items():
                if not (sources & source or groups & group):
                    at = bins.pop()
                    if not bins:
                        del entries[sources, groups]
                    if not entries:
                        self.rooms ^= 1 << room
                    self._put(at, room - size, sources | source, groups | group)
                    return at, self.capacity - room
            rooms &= rooms - 1
        self.count += 1
        self._put(self.count - 1, self.capacity - size, source, group)
        return self.count - 1, 0

    def _put(self, at: int, room: int, sources: int, groups: int) -> None:
        if room:
            self.by_room[room].setdefault((sources, groups), []).append(at)
            self.rooms |= 1 << room


def _pack_lane(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["n_words", "copies_of", "id", "piece"], ascending=[False, True, True, True], kind="stable")
        bins, sources, groups = _Bins(capacity), {}, {}
        placed = [
            bins.place(size, 1 << sources.setdefault(source, len(sources)), 1 << groups.setdefault(group, len(groups)))
            for size, source, group in zip(pieces["n_words"], pieces["source"].fillna(""), pieces["copies_of"])
        ]
        pieces["bin"] = [b for b, _ in placed]
        pieces["offset"] = [o for _, o in placed]
        return pieces.drop(columns="copies_of")

    return pack


def _cut(text: Column, firsts: Column, capacity: int) -> Column:
    """The pieces of a text from each word of ``firsts`` up to the next, with nothing left out."""
    # White space before the first word is a part of its own and goes with that word.
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)

    def piece(parts: Column, first: Column) -> Column:
        own = F.when(first == 0, F.slice(parts, 1, lead + capacity)).otherwise(F.slice(parts, first + lead + 1, capacity))
        return F.struct(first.alias("first_word"), F.array_join(own, "").alias("text"))

    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.transform(F.array(words), lambda parts: F.transform(firsts, lambda first: piece(parts, first)))[0]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    group: Column | None = None,
    capacity: int = SEQUENCE_WORDS,
    with_text: bool = False,
) -> DataFrame:
    """One row for each piece of a document: ``lane``, ``bin``, ``offset`` and its words.

    A document longer than ``capacity`` words is cut into pieces ``[first_word, first_word +
    n_words)``, which go to different bins. ``group`` names a document's group of copies; by
    default equal texts form one. Null sources count as one source. Null and wordless texts
    have nothing to pack and get one row with 0 words and no bin. Repeated rows are packed
    each. The same rows give the same result, in any order. ``with_text`` adds each piece's ``text``; the
    pieces of a document in turn are its whole text, white space included.
    """
    text = F.col(text_col)
    n = F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0))
    sized = docs.select(
        *([text.alias("text")] if with_text else []), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), (F.xxhash64(text) if group is None else F.xxhash64(group)).alias("copies_of"), n.alias("words")
    )
    firsts = F.sequence(F.lit(0), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(capacity))
    if with_text:
        cut = F.when(F.col("words") <= capacity, F.array(F.struct(F.lit(0).alias("first_word"), F.col("text").alias("text"))))
        pieces = sized.select("*", F.explode(cut.otherwise(_cut(F.col("text"), firsts, capacity))).alias("cut")).drop("text").select("*", "cut.*")
    else:
        pieces = sized.withColumn("first_word", F.explode(firsts))
    pieces = pieces.select(
        *(["text", F.monotonically_increasing_id().alias("row")] if with_text else []), "id", "source", "copies_of", (F.col("first_word") / capacity).cast("int").alias("piece"), "first_word", F.least(F.col("words") - F.col("first_word"), F.lit(capacity)).alias("n_words")
    )
    pieces = materialize(pieces, "pieces")
    lanes = max(1, -(-pieces.where("n_words > 0").count() // LANE_PIECES))
    lane = F.pmod(F.xxhash64("id", "piece"), F.lit(lanes)).cast("int")
    kind = pieces.schema["id"].dataType.simpleString()
    row = ["row"] if with_text else []
    columns = [*row, "id", "source", "piece", "first_word", "n_words"]
    schema = f"{'row long, ' if with_text else ''}id {kind}, source string, piece int, first_word int, n_words int, lane int, bin int, offset int"
    packed = (
        pieces.where("n_words > 0").select(*columns, "copies_of").withColumn("lane", lane).groupBy("lane").applyInPandas(_pack_lane(capacity), schema)
    )
    empty = pieces.where("n_words = 0").selectExpr(*columns, "cast(null as int)", "cast(null as int)", "cast(null as int)")
    placed = packed.union(empty)
    if with_text:
        placed = placed.join(pieces.select("row", "text"), "row").drop("row")
    return placed.withColumnRenamed("id", id_col)
