"""Find texts that contain passages of a benchmark.

Both sides are lower-cased (A-Z only) and cut into words. Every window of consecutive document
words is hashed and looked up in the hashes of the benchmark's windows, which every executor
holds as long as their number is small; beyond that the same join shuffles. A hit counts if a
second, independent hash agrees. All of this is SQL on the JVM, in one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize

WINDOW_WORDS = 13
#: Up to so many benchmark windows (about 100 bytes each) are sent to every executor.
MOST_SENT_WINDOWS = 500_000
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAKS), "")


def _word_keys(words: Column) -> Column:
    # Equal words have equal keys; words that differ in the case of other letters may, too.
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _key(start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice("keys", start + 1, length))


def _proof(start: Column, length: Column) -> Column:
    """Hash of the window's own words with A-Z lower-cased, and nothing else."""
    return F.xxhash64(F.translate(F.array_join(F.slice("words", start + 1, length), " "), _UPPER, _LOWER))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(length, key, proof, items)``: each distinct window with the ids of its items.

    A window is 13 words; an item of fewer, but not none, is one window.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = items.withColumn("keys", _word_keys(F.col("words"))).withColumn("length", length).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    key, proof = (f(F.col("start"), F.col("length")) for f in (_key, _proof))
    return starts.groupBy("length", key.alias("key"), proof.alias("proof")).agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 5
) -> DataFrame:
    """One row for each row of ``docs``: ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``items`` (sorted ids of items with occurring windows) and ``contaminated``
    (at least ``percent`` of the words are hit).

    A null or wordless text has no words and is clean; so is every text if the benchmark is
    empty. Rows that repeat both id and text get equal results. Benchmark rows without an id
    count as hits but not as items. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark), "windows")
    by_length = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    lengths = sorted(by_length) or [WINDOW_WORDS]
    # Start -1 stands for the document itself. It always matches, and so brings in the word count.
    itself = windows.sparkSession.range(1).selectExpr(
        f"{lengths[0]} as length", "0L as key", "0L as proof", "cast(array() as array<string>) as items"
    )
    known = windows.select("length", "key", "proof", "items").union(itself).toDF("known_length", "known_key", "known_proof", "items")
    of_itself = F.col("start") < 0
    seen = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), _words(F.col(text_col)).alias("words"))
        .withColumn("keys", _word_keys(F.col("words")))
        .withColumn("start", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - lengths[0], F.lit(-1)))))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .where(F.when(of_itself, F.col("length") == lengths[0]).otherwise(F.col("start") + F.col("length") <= F.size("words")))
    )
    own_key = F.when(of_itself, F.lit(0)).otherwise(_key(F.greatest("start", F.lit(0)), F.col("length")))
    own_proof = F.when(of_itself, F.lit(0)).otherwise(_proof(F.greatest("start", F.lit(0)), F.col("length")))
    seen = seen.withColumn("n_words", F.size("words"))
    if sum(by_length.values()) <= MOST_SENT_WINDOWS:
        # The exclusive or keeps the proof out of the join key, so that only matches pay for it.
        same = (F.col("known_length") == F.col("length")) & (F.col("known_key") == own_key) & (F.col("known_proof").bitwiseXOR(own_proof) == 0)
        hits = seen.join(F.broadcast(known), same)
    else:
        columns = ["id", "same", "n_words", "start", "length", "items"]
        slim = seen.where(~of_itself).select(*columns[:-1], own_key.alias("key"), own_proof.alias("proof"))
        # The rows for the documents themselves would all have one key, so they stay out of the shuffle.
        themselves = docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), F.size(_words(F.col(text_col))).alias("n_words"),
            F.lit(-1).alias("start"), F.lit(lengths[0]).alias("length"), F.array().cast("array<string>").alias("items"),
        )
        hits = slim.join(windows, ["length", "key", "proof"]).select(*columns).union(themselves)
    found = hits.groupBy("id", "same").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count_if(of_itself).alias("copies"),
        F.array_sort(F.collect_set(F.when(~of_itself, F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(a: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        new = F.greatest(F.lit(0), end - F.greatest(a["end"], s["start"]))
        return F.struct(F.greatest(a["end"], end).alias("end"), (a["hit"] + new).alias("hit"))

    return found.select(
        F.col("id").alias(id_col),
        "same",
        "n_words",
        F.aggregate("spans", nothing, cover)["hit"].cast("bigint").alias("n_hit"),
        "items",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).select(id_col, "same", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated rows; clean rows keep all their columns unchanged."""
    bad = contamination(docs, benchmark, id_col, text_col).where("contaminated").select(
        F.col(id_col).alias("_bad_id"), F.col("same").alias("_bad_text")
    ).distinct()
    match = docs[id_col].eqNullSafe(F.col("_bad_id")) & (F.xxhash64(docs[text_col]) == F.col("_bad_text"))
    return docs.join(bad.hint("merge"), match, "left_anti")
