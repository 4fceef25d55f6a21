"""Find and mask personal data in texts.

Emails, IP addresses, payment cards and international phone numbers are found by their format
alone. Other candidates (national numbers, spelt-out emails, names) are too weak for that.
Three labelers vote on every span: a strict format, a gazetteer and the words before it.
Expectation-maximisation over the votes estimates how far each labeler can be trusted and how
likely each span is personal data; a naive Bayes classifier trained on these estimates then
decides about the weak candidates. Only the counts of equal votes and features leave the
executors, a table of at most a few hundred rows at any size of corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize

# Possessive repeats and the look-behinds keep long runs of characters linear; the matches are
# those of the plain patterns. \\G allows a match right after the one before.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "number": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{2,4}[ .-][0-9]{4}(?![0-9.-])",
    "spelt_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++",
    "name": r"(?<![A-Za-z])(?:(?:Mr|Mrs|Ms|Dr|Prof)\.? )[A-Z][a-z]+(?: [A-Z][a-z]+)?|(?<![A-Za-z])(?:James|Mary|John|Anna|Peter|Maria|Thomas|Laura|David|Sarah|Michael|Julia|Pierre|Claire|Hans|Carlos) [A-Z][a-z]+",
}
#: Strict forms: plausible national numbers, emails with both parts spelt out, first and last name.
STRICT = r"^(?:\(?[2-8][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}|(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|.*@.*|.*\(?\[?(?:dot|DOT).*|(?:[A-Z][a-z]+\.? )+[A-Z][a-z]+|\+.*|[0-9 .-]{7,})$"
GAZETTEER = r"(?:\b(?:James|Mary|John|Anna|Peter|Maria|Thomas|Laura|David|Sarah|Michael|Julia|Pierre|Claire|Hans|Carlos)\b|\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$|^\+(?:1|33|34|44|49)[^0-9])"
CUES = r"(?i)\b(?:mail|email|e-mail|phone|tel|telephone|call|fax|mobile|contact|ssn|social security|name|card|visa|ip|address|from|write to|dear|signed)\b[^A-Za-z]*$"
#: Matches whose places are added up at a time; lists that grow match by match take quadratic time.
_RUN = 256
_ITEM = "array<struct<kind:string,start:int,end:int,format:int,gazetteer:int,cue:int,digits:int>>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order, with votes; offsets are characters, the end is exclusive."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def place(values: Column, gaps: Column) -> Column:
        found = "array<struct<start:int,value:string>>"
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found}>").alias("found"))

        def add(a: Column, i: Column) -> Column:
            begin = a["at"] + F.length(F.get(gaps, i))
            value = F.get(values, i)
            return F.struct((begin + F.length(value)).alias("at"), F.array_append(a["found"], F.struct(begin.alias("start"), value.alias("value"))).alias("found"))

        def add_run(a: Column, first: Column) -> Column:
            run = F.sequence(first, F.least(first + _RUN, F.size(values)) - 1)
            own = F.aggregate(run, F.struct(a["at"].alias("at"), F.array().cast(found).alias("found")), add)
            return F.transform(F.array(own), lambda r: F.struct(r["at"].alias("at"), F.array_append(a["found"], r["found"]).alias("found")))[0]

        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.size(values) - 1, F.lit(_RUN)), begin, add_run)["found"])

    def describe(x: Column) -> Column:
        before = F.substring(text, F.greatest(x["start"] - 29, F.lit(1)), F.least(x["start"], F.lit(30)))
        votes = [x["value"].rlike(STRICT), x["value"].rlike(GAZETTEER), before.rlike(CUES)]
        digits = F.least(F.length(F.regexp_replace(x["value"], "[^0-9]+", "")), F.lit(19))
        return F.struct(F.lit(kind), x["start"], x["start"] + F.length(x["value"]), *[v.cast("int") for v in votes], digits)

    found = F.transform(F.array(values), lambda v: F.when(F.size(v) > 0, F.transform(F.array(gaps), lambda g: place(v, g))[0]))[0]
    return F.transform(F.filter(found, lambda x: _valid(kind, x["value"])), describe).cast(_ITEM)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.when(i % 2 == 0, double(digit(i))).otherwise(digit(i)))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def estimate_reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability of being personal data for each pattern of votes, given ``(votes, count)``."""
    if not votes:
        return []
    labelers, share = range(len(votes[0][0])), 0.5
    when_true, when_false = [0.8 for _ in labelers], [0.2 for _ in labelers]
    likely: list[float] = []
    for _ in range(rounds):
        likely = []
        for pattern, _ in votes:
            p, q = share, 1 - share
            for k in labelers:
                p *= when_true[k] if pattern[k] else 1 - when_true[k]
                q *= when_false[k] if pattern[k] else 1 - when_false[k]
            likely.append(p / (p + q))
        true = sum(n * p for (_, n), p in zip(votes, likely))
        total = sum(n for _, n in votes)
        share = (true + 1) / (total + 2)
        for k in labelers:
            when_true[k] = (sum(n * p for (v, n), p in zip(votes, likely) if v[k]) + 0.8) / (true + 1)
            when_false[k] = (sum(n * (1 - p) for (v, n), p in zip(votes, likely) if v[k]) + 0.2) / (total - true + 1)
    return likely


def _classifier(groups: list) -> dict[str, float]:
    """Log-odds of each feature, by naive Bayes over the estimated probabilities."""
    likely = estimate_reliabilities([((g["format"], g["gazetteer"], g["cue"]), g["count"]) for g in groups])
    true, false = {"": 1.0}, {"": 1.0}
    for g, p in zip(groups, likely):
        for feature in ("", f"kind {g['kind']}", f"digits {g['digits']}", f"cue {g['cue']}", f"listed {g['gazetteer']}"):
            true[feature] = true.get(feature, 0.5) + g["count"] * p
            false[feature] = false.get(feature, 0.5) + g["count"] * (1 - p)
    odds = {f: math.log(true[f] / true[""]) - math.log(false[f] / false[""]) for f in true if f}
    return odds | {"": math.log(true[""] / false[""])}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of ``(kind, start, end)`` by kind and start.

    A null or empty text has no spans. Offsets are characters, the end is exclusive. Spans of
    different formats may overlap; a weak candidate that overlaps one is part of it and left out. Rows keep all their columns; an existing ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has = {"email": text.contains("@"), "phone": text.contains("+"), "spelt_email": text.rlike(r"[\[(](?:at|AT)[\])]"), "name": F.lit(True)}
    nothing = F.array().cast(_ITEM)
    found = [
        F.coalesce(F.when(has.get(kind, text.rlike("[0-9]")), _spans(text, kind, pattern)), nothing)
        for kind, pattern in (FORMATS | CANDIDATES).items()
    ]
    marked = materialize(docs.drop("spans").withColumn("_found", F.concat(*found)), "personal-data")
    groups = marked.select(F.inline("_found")).groupBy("kind", "format", "gazetteer", "cue", "digits").count().collect()
    odds = _classifier(groups)
    weights = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])
    weight = lambda name, value: F.coalesce(weights[F.concat(F.lit(name), value.cast("string"))], F.lit(0.0))

    def accepted(x: Column) -> Column:
        total = F.lit(odds[""]) + weight("kind ", x["kind"]) + weight("digits ", x["digits"]) + weight("cue ", x["cue"]) + weight("listed ", x["gazetteer"])
        inside = F.exists("_found", lambda y: y["kind"].isin(*FORMATS) & (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return x["kind"].isin(*FORMATS) | ((total > 0) & ~inside)

    spans = F.transform(F.filter("_found", accepted), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return marked.withColumn("spans", spans).drop("_found")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are masked as one. A text without any stays unchanged, also null.
    """
    found = find_personal_data(docs, id_col, text_col)
    text = F.col(text_col)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def mask(a: Column, s: Column) -> Column:
        kept = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        out = F.when(s["start"] >= a["at"], F.concat(a["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.alias("out"))

    masked = F.aggregate(by_start, start, mask, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("spans") > 0, masked).otherwise(text)).select(*docs.columns)
