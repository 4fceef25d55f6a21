"""Near-duplicate groups by weighted MinHash signatures made with hashed darts.

A text is a weighted set: its five-word shingles, each weighing as often as it occurs. Every
unit of weight is a region at which darts are thrown. The darts come from the hash of the
shingle, so all texts see the same ones: each has a rank (the time of its arrival) and a
coordinate. A text keeps the earliest dart of each coordinate. Two texts keep the same dart in
a coordinate with a probability equal to their weighted Jaccard similarity. Only darts before a
time limit that shrinks with the weight of the text are looked at, so a signature costs about
as much as reading the text once.

Signatures are cut into bands. Texts that agree in a whole band meet in a bucket and are compared
with a few leaders of it: the member that shares most buckets with others, which is the text
that the others were copied from or close to it, and some chosen by hash. Leaders and members are
linked if the exact similarity of their shingles reaches the threshold, and linked texts form
groups. In buckets where that leaves more than one group, every text outside the largest one is
held against the texts of the other groups, so that no link between groups is lost. There, a
sketch of the signatures rules out pairs far below the threshold before any text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.llm.components import connected_components
from castfold.llm.word_hashes import mix, shingle_hashes, word_hashes
from castfold.workspace import materialize

SHINGLE_WORDS = 5
BANDS = 16
BAND_COORDINATES = 4
LEADERS = 3
#: Bits of a coordinate's dart in the sketch. Different darts differ in half of them.
SKETCH_BITS = 4
#: Texts on each side of a block of comparisons; the texts of a larger bucket are dealt to a grid of blocks.
BLOCK_TEXTS = 300
_UNIT = np.float64(2.0**-64)
_STEP = np.uint64(0xD1B54A32D192ED03)


def _regions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Unit-weight regions ``(region, text)`` sorted by text; equal shingles differ by turn."""
    shingles, text = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.arange(len(keys))
    turn = at - np.maximum.accumulate(np.where(new, at, 0))
    region = mix((keys & np.uint64((1 << 48) - 1)) + turn.astype(np.uint64) * _STEP)
    return region, (keys >> np.uint64(48)).astype(np.int64), len(texts)


def dart_signatures(region: np.ndarray, text: np.ndarray, n: int, size: int) -> np.ndarray:
    """An ``n x size`` array of the earliest dart in each coordinate; 0 for texts without words."""
    weight = np.bincount(text, minlength=n)
    found = np.zeros(n * size, np.uint64)
    open_texts = weight > 0
    darts = size * (np.log(size) + 4.0)
    while open_texts.any():
        limit = np.where(open_texts, darts / np.maximum(weight, 1), 0.0)
        best = np.full(n * size, np.inf)
        use = open_texts[text]
        dart, owner = region[use], text[use]
        time = np.zeros(len(dart))
        while len(dart):
            dart = mix(dart + _STEP)
            time = time - np.log((dart.astype(np.float64) + 1.0) * _UNIT)
            early = time < limit[owner]
            dart, owner, time = dart[early], owner[early], time[early]
            place = owner * size + (mix(dart ^ _STEP) % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, place, time)
            first = best[place] == time
            found[place[first]] = dart[first]
        filled = np.isfinite(best).reshape(n, size).all(1)
        open_texts &= ~filled
        darts *= 2
    return found.reshape(n, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BANDS * BAND_COORDINATES
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            region, text, n = _regions(part.column("text"))
            signature = dart_signatures(region, text, n, size).reshape(n, BANDS, BAND_COORDINATES)
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(BAND_COORDINATES):
                bands = mix(bands * _STEP + signature[:, :, k])
            bands += np.arange(BANDS, dtype=np.uint64)
            weight = np.bincount(text, minlength=n).astype(np.int32)
            bits = np.arange(0, 64, SKETCH_BITS, dtype=np.uint64)
            low = signature.reshape(n, -1, len(bits)) & np.uint64((1 << SKETCH_BITS) - 1)
            sketch = np.bitwise_or.reduce(low << bits, axis=2)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))
            )
            sketches = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * sketch.shape[1]), pa.array(sketch.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("same"), pa.array(weight), lists, sketches],
                ["id", "same", "weight", "bands", "sketch"],
            )


def _collect_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            region, text, n = _regions(part.column("text"))
            first = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(first), pa.array((region >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "regions"])


def _alike(a: str, b: str, threshold: float) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common >= threshold * (F.size(a) + F.size(b) - common)


def _linked(pairs: DataFrame, regions: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs(u, v)`` whose texts reach the threshold."""
    return (
        pairs.join(regions.select(F.col("id").alias("u"), F.col("regions").alias("a")), "u")
        .join(regions.select(F.col("id").alias("v"), F.col("regions").alias("b")), "v")
        .where(_alike("a", "b", threshold))
        .select("u", "v")
    )


def _alike_in_weight(a: str, b: str, threshold: float) -> Column:
    return F.least(a, b) >= threshold * F.greatest(a, b)


def _alike_in_sketch(a: str, b: str, threshold: float) -> Column:
    """False for pairs whose sketches differ more than those of texts at the threshold ever do.

    The limit lies 4 standard deviations above the mean at the threshold, which about one such pair
    in 10,000 exceeds: fewer than those that share no band.
    """
    size = BANDS * BAND_COORDINATES
    differing = size * (1 - threshold)
    mean = differing * SKETCH_BITS / 2
    variance = differing * threshold * (SKETCH_BITS / 2) ** 2 + differing * SKETCH_BITS / 4
    words = size * SKETCH_BITS // 64
    distance = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(words)), F.lit(0))
    return distance <= mean + 4 * variance**0.5


def _links_between_groups(met: DataFrame, roots: DataFrame, regions: DataFrame, threshold: float) -> DataFrame:
    """Distinct ``(u, v)``: the roots of groups that a link between two texts of a bucket joins.

    Every text outside the largest group of a bucket is compared with all texts of its other groups,
    as the condition of a join, so that only links become rows. Both sides are dealt to a grid: a text goes to
    every block of its row or column, which makes far fewer copies than comparisons. Texts that share several
    buckets are compared in one of them.
    """
    placed = met.join(roots, "first", "left").select(
        "first", "weight", "sketch", "bands", F.coalesce("root", "first").alias("root"), F.explode("bands").alias("band")
    )
    blocks = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    largest = materialize(
        placed.groupBy("band", "root").count().groupBy("band")
        .agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.max("count").alias("most"), F.sum("count").alias("n"))
        .where("n > most")
        .select("band", "largest", blocks(F.col("n")).alias("rows"), blocks(F.col("n") - F.col("most")).alias("columns")),
        "buckets",
    )
    mixed = placed.join(largest, "band").join(regions.withColumnRenamed("id", "first"), "first")
    dealt = lambda blocks: F.pmod(F.xxhash64("first"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    inside = mixed.withColumn("row", dealt("rows")).withColumn("column", every("columns"))
    other = [F.col(c).alias(f"other_{c}") for c in ("weight", "sketch", "bands", "root", "regions")]
    outside = mixed.where("root <> largest").select("band", *other, dealt("columns").alias("column"), every("rows").alias("row"))
    return (
        inside.join(outside.hint("merge"), ["band", "row", "column"])
        .where(
            (F.col("root") != F.col("other_root"))
            & _alike_in_weight("weight", "other_weight", threshold)
            & _alike_in_sketch("sketch", "other_sketch", threshold)
            & (F.col("band") == F.array_min(F.array_intersect("bands", "other_bands")))
            & _alike("regions", "other_regions", threshold)
        )
        .select(F.least("root", "other_root").alias("u"), F.greatest("root", "other_root").alias("v"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(id, group_id)`` for each row of ``docs``; ``group_id`` is the smallest id of its group.

    Texts belong together if a chain of links joins them; a link is a weighted Jaccard
    similarity of at least ``threshold`` over five-word shingles (a shorter text is one
    shingle). A null text, or one without words, is a group of its own. Rows with a null id
    get a null group. Rows that repeat an id count as one text. Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        named.select("id", F.md5("text").alias("same"), "text").mapInArrow(
            _sign, f"id {named.schema['id'].dataType.simpleString()}, same string, weight int, bands array<bigint>, sketch array<bigint>"
        ),
        "signatures",
    )
    texts = materialize(
        signed.where("weight > 0 and id is not null").groupBy("same").agg(
            F.min("id").alias("first"), F.any_value("weight").alias("weight"), F.any_value("bands").alias("bands"),
            F.any_value("sketch").alias("sketch"),
        ),
        "texts",
    )
    band = texts.select("first", "weight", "sketch", F.explode("bands").alias("band"))
    # What is known of each bucket is stored before it is joined to the texts: adaptive execution splits the
    # texts of a very large bucket only if both sides of the join are shuffled for it alone.
    shared = materialize(band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    met = materialize(
        band.join(shared, "band").groupBy("first", "weight", "sketch").agg(F.sum("n").alias("n"), F.collect_list("band").alias("bands")),
        "meetings",
    )
    members = met.select("first", "weight", "sketch", "n", F.explode("bands").alias("band"))
    leader = F.struct(F.col("first").alias("leader"), F.col("weight").alias("leader_weight"))
    chosen = [F.max_by(leader, F.struct("n", F.xxhash64("first")))] + [
        F.max_by(leader, F.xxhash64("first", F.lit(k))) for k in range(1, LEADERS)
    ]
    leaders = materialize(members.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("leaders")), "leaders")
    pairs = (
        members.join(leaders, "band")
        .groupBy("first", "weight")
        .agg(F.array_distinct(F.flatten(F.collect_set("leaders"))).alias("leaders"))
        .select("first", "weight", F.inline("leaders"))
        .where("first <> leader")
        .where(_alike_in_weight("weight", "leader_weight", threshold))
        .select(F.least("first", "leader").alias("u"), F.greatest("first", "leader").alias("v"))
        .distinct()
    )
    pairs = materialize(pairs, "candidates")
    # A merge join at any size: the texts to compare are a fixed share of all texts.
    regions = materialize(
        named.join(met.select(F.col("first").alias("id")).hint("merge"), "id", "left_semi").mapInArrow(
            _collect_regions, f"id {named.schema['id'].dataType.simpleString()}, regions array<int>"
        ).groupBy("id").agg(F.any_value("regions").alias("regions")),
        "regions",
    )
    groups_of = lambda links: connected_components(links).select(F.col("node").alias("first"), "root")
    roots = materialize(groups_of(_linked(pairs, regions, threshold)), "roots")
    bridges = materialize(_links_between_groups(met, roots, regions, threshold), "bridges")
    if not bridges.isEmpty():
        # Linked groups are merged through their roots; a root may have been a text on its own.
        merged = groups_of(bridges).toDF("old", "new")
        known = roots.union(merged.select("old", "old")).distinct()
        roots = known.join(merged, known["root"] == merged["old"], "left").select("first", F.coalesce("new", "root").alias("root"))
    groups = texts.join(roots, "first", "left").select("same", F.coalesce("root", "first").alias("root"))
    return signed.join(groups, "same", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("group_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of another row: of each group the smallest id stays.

    Rows that repeat a whole row are copies, and one of them stays. Rows with a null id can't be named
    in a group and stay.
    """
    groups = materialize(near_duplicate_groups(docs, id_col, text_col), "groups")
    extra = groups.where(F.col(id_col) != F.col("group_id")).select(id_col).distinct()
    kept = docs.join(extra.hint("merge"), id_col, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).union(
        kept.join(repeated, id_col, "left_semi").select(*docs.columns).distinct()
    )
