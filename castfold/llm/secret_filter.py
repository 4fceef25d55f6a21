"""Find credentials in texts and drop false alarms with a random forest.

Every long run of key characters is a finding. A random forest, trained on labelled findings,
tells credentials from long words and identifiers by length, changes between character
kinds, coverage by common words, the path or source of the text and the words before it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize

RUN = r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+"
#: At most so many different labelled findings train the forest, those with the smallest hash.
TRAINING_ROWS = 50_000
NAMES = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth)"
_WORDS = r"(?i)(?:password|example|secret|token|test|user|name|data|file|http|www|com|the|and|ing|ion|ent|ver|ich|ung|eit|lich|ment|tion|ción)"
FEATURES = ["length", "digits", "capitals", "changes", "covered", "sample_path", "named", "quoted"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``(id, path, value, before, nth)`` for every run of at least 16 key characters; ``nth`` counts from 0."""
    text = F.col(text_col)
    pieces = F.transform(F.array(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))), lambda v: F.when(F.size(v) > 0, F.arrays_zip(v.alias("value"), F.slice(F.split(text, RUN), 1, F.size(v)).alias("gap"))))[0]
    return docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.posexplode(pieces).alias("nth", "run")).select(
        "id", "path", F.col("run")["value"].alias("value"), F.right(F.col("run")["gap"], F.lit(30)).alias("before"), "nth"
    )


def describe_candidates(found: DataFrame) -> DataFrame:
    """``found`` with the features of the forest."""
    value, n = F.col("value"), F.length("value").cast("double")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / n
    named = F.concat(F.coalesce("before", F.lit("")), value)
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    return found.withColumns({
        "length": n,
        "digits": share("[^0-9]+"),
        "capitals": share("[^A-Z]+"),
        "changes": changes / n,
        "covered": 1 - share(_WORDS),
        "sample_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|doc").cast("double"), F.lit(0.0)),
        "named": named.rlike(NAMES).cast("double"),
        "quoted": F.coalesce(F.col("before").rlike("[\"'=:] ?$").cast("double"), F.lit(0.0)),
    })


def sure_label(value: Column, before: Column) -> Column:
    """1 for credentials by their issuer's format or an assignment, 0 for words and plain numbers, else null."""
    assigned = F.concat(F.coalesce(before, F.lit("")), value).rlike(NAMES + r"[\"' ]*[=:][\"' ]*[^\"'\s]*[0-9]")
    issued = value.rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abp]-")
    return F.when(value.rlike("(?i)example|placeholder|^[a-z_/-]+$|^[0-9-]+$|^(.)\\1+$"), 0.0).when(issued | assigned, 1.0)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``(id, nth, value, score, secret)`` for every candidate; ``secret`` is ``score >= 0.5``.

    ``labelled`` holds findings ``(value, before, path, label)``; without it, the candidates
    that ``sure_label`` decides train the forest. If the labels are all alike or absent, there is nothing to
    learn: sure candidates keep their label as score and the rest gets 0.5. Texts without a
    candidate, nulls included, give no row. Repeated rows give repeated findings.
    """
    found = materialize(describe_candidates(find_candidates(docs, id_col, text_col, path_col)), "candidates")
    sure = sure_label(F.col("value"), F.col("before"))
    known = labelled if labelled is not None else found.withColumn("label", sure)
    # Copies of a finding take one place, or a passage copied often could fill the sample.
    finding = ["value", "before", "path", "label"]
    known = known.where("label is not null").select(finding).distinct().orderBy(F.xxhash64(*finding), *finding).limit(TRAINING_ROWS)
    known = materialize(describe_candidates(known).select("label", *FEATURES), "labelled-findings")
    if known.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.coalesce(sure, F.lit(0.5)))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(vectors.transform(known))
        scored = forest.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_col), "nth", "value", "score", (F.col("score") >= 0.5).alias("secret"))
