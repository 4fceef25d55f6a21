"""Keep texts whose letters and common words are distributed as in their language.

Fixed rules come first: a text needs 50 words, and at most half of them in repeated three-word
windows. Then two histograms of a text are compared with those of all texts in its
language by the Jensen-Shannon distance: character classes, and the commonest function words
beside all other words, so that a text without function words is far from its language.
The references are summed over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: The commonest function words of each language.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}
#: Character classes, by what is left out to count them; lower-case ASCII letters are the rest.
CLASSES = {"capitals": "[^A-Z]+", "digits": "[^0-9]+", "non_ascii": r"[\x00-\x7F]+", "marks": r"[^!-/:-@\[-`{-~]+"}
FARTHEST_CLASSES = 0.25
FARTHEST_WORDS = 0.22


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    # A one-element array evaluates what it holds once, not once for each use.
    once = lambda value, use: F.transform(F.array(value), use)[0]

    def keyed(h: Column) -> Column:
        return F.transform(h, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("key"), i.alias("pos")))

    def repeats(keys: Column) -> Column:
        return F.filter(keys, lambda x, i: F.get(keys, i - 1)["key"].eqNullSafe(x["key"]) | F.get(keys, i + 1)["key"].eqNullSafe(x["key"]))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    cover = lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + 3 - F.greatest(a["end"] - p, F.lit(0))).alias("n"))
    keys = once(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.sort_array(F.slice(keyed(h), 1, F.size(h) - 2)))
    places = F.sort_array(F.transform(once(keys, repeats), lambda x: x["pos"]))
    return F.when(F.size(words) > 3, F.aggregate(places, start, cover)["n"]).otherwise(0)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]


def _class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of each class, then the spaces, then the rest."""
    counts = F.array(F.length(text) - word_chars, *[F.length(F.regexp_replace(text, p, "")) for p in CLASSES.values()])
    return F.transform(F.array(counts), lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0), lambda a, x: a + x))))[0].cast("array<double>")


def _function_word_counts(text: Column, lang: Column, n_words: Column) -> Column:
    """Occurrences of the language's function words between single spaces, then all other words."""
    lower = F.lower(text)

    def counts(lower: Column) -> Column:
        choice = F.when(F.lit(False), F.array().cast("array<double>"))
        for name, words in FUNCTION_WORDS.items():
            found = [(F.length(lower) - F.length(F.replace(lower, F.lit(f" {w} ")))) / (len(w) + 2) for w in words]
            choice = choice.when(lang == name, F.array(*found))
        return F.coalesce(choice, F.array().cast("array<double>"))

    with_rest = lambda c: F.when(F.size(c) > 0, F.array_append(c, F.greatest(n_words - _total(c), F.lit(0.0)))).otherwise(c)
    return F.transform(F.transform(F.array(lower), counts), with_rest)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def jensen_shannon(a: Column, b: Column) -> Column:
    """Distance (0 to 1) between two histograms of equal length; null if either is empty."""
    sum_a, sum_b = F.nullif(_total(a), F.lit(0.0)), F.nullif(_total(b), F.lit(0.0))

    def term(x: Column, y: Column) -> Column:
        p, q = x / sum_a, y / sum_b
        part = lambda u: F.when(u > 0, u * F.log2(2 * u / (p + q))).otherwise(0.0)
        return (part(p) + part(q)) / 2

    return F.sqrt(F.greatest(_total(F.zip_with(a, b, term)), F.lit(0.0)))


def _summed(column: str, n: int) -> Column:
    return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0.0)) for i in range(n)])


def text_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row for each row of ``docs``: counts, ``base_failed``, the two distances and ``kept``.

    A null text is an empty one and fails for its length. A null or unlisted language is
    compared by character classes alone, with the texts that carry the same value. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = docs.select(F.col(id_col), text.alias("text"), F.col(lang_col).alias("lang")).withColumn(
        "words", F.array_remove(F.split("text", _SPACE), "")
    )
    word_chars = F.length(F.array_join("words", ""))
    measured = worded.select(
        id_col,
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        word_chars.cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{_SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        _repeated_lines(F.col("text")).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        _class_counts(F.col("text"), word_chars).alias("classes"),
        _function_word_counts(F.col("text"), F.col("lang"), F.size("words")).alias("function_words"),
    )
    measured = materialize(measured, "text-measures")
    most = max(map(len, FUNCTION_WORDS.values())) + 1
    references = measured.groupBy(F.col("lang").alias("of")).agg(
        _summed("classes", len(CLASSES) + 2).alias("usual_classes"), _summed("function_words", most).alias("usual_words")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = lambda distance, most: F.coalesce(F.col(distance) <= most, F.lit(True))
    return (
        measured.join(references, F.col("lang").eqNullSafe(F.col("of")), "left")
        .select(
            id_col,
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            jensen_shannon(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
            jensen_shannon(F.col("function_words"), F.slice("usual_words", 1, F.size("function_words"))).alias("word_distance"),
        )
        .withColumn("kept", ~F.col("base_failed") & near("class_distance", FARTHEST_CLASSES) & near("word_distance", FARTHEST_WORDS))
    )
