"""Find licence notices and licence texts by the word pairs they share with templates.

Each line of a text, the text as a whole, and every run of words as long as a template, across
line breaks, are compared with the templates by the Dice coefficient of their sets of word
pairs. Two sets can only reach the threshold if their sizes are close and enough pairs are
shared, so most lines and runs are passed over by counting, and a text without any of the
templates' telling words by one search.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castfold.llm.licence_texts import NOTICES, OPENINGS, WHOLE

ENOUGH = 0.7
#: Common notices, opening grants and whole texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Licensed under the BSD License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    *NOTICES,
    *OPENINGS,
    *WHOLE,
]


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column) -> Column:
    following = lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))
    return F.slice(F.transform(words, following), 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _telling_words(pairs: set[str], enough: float) -> set[str]:
    """Words of which every text has one that shares enough of ``pairs``; long words first, as they are rare."""
    chosen, left = set(), pairs
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: ("." in w, len(w), w), reverse=True):
        if len(left) < len(pairs) * enough / (2 - enough):
            break
        if any(word in p.split() for p in left):
            chosen.add(word)
            left = {p for p in left if word not in p.split()}
    return chosen


def _any_of(words: Iterable[str]) -> str:
    """A regular expression for any of ``words`` that shares their common beginnings."""
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[:1], []).append(word[1:])
    return "(?:" + "|".join(re.escape(first) + _any_of(rest) if first else "" for first, rest in sorted(rests.items(), reverse=True)) + ")"


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, enough: float = ENOUGH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with ``licences``, an array of ``(line, licence, score)``.

    A line, or a run of as many words as a template has that starts with one of its word pairs,
    counts if its Dice coefficient is at least ``enough``. Of those that overlap, the closest
    counts; on a tie the longest, then the one whose name comes last. ``line`` is the line it
    starts on, counted from 0; -1 is the text as a whole, if it has several lines. Words are
    letters, digits and inner full stops, in lower case. Templates need two words. A null or
    empty text has no licences.
    """
    known = []
    for name, body in templates:
        words = re.findall(r"[a-z0-9]+(?:\.[a-z0-9]+)*", body.lower())
        known.append((name, sorted({f"{a} {b}" for a, b in zip(words, words[1:])}), len(words) - 1))
    lower, upper = enough / (2 - enough), (2 - enough) / enough
    least, most = min(len(own) for _, own, _ in known) * lower, max(len(own) for _, own, _ in known) * upper
    literal = lambda own: F.split(F.lit("\n".join(own)), "\n")
    quoted = lambda own: ", ".join(f"'{p}'" for p in own)
    dice = lambda pairs, own: 2 * F.size(F.array_intersect(pairs, literal(own))) / (F.size(pairs) + len(own))

    def closest(words: Column) -> Column:
        def compare(pairs: Column) -> Column:
            near = lambda own: F.size(pairs).between(len(own) * lower, len(own) * upper)
            return F.array_max(F.array(*[F.struct(F.when(near(own), dice(pairs, own)).otherwise(0.0).alias("score"), F.lit(name).alias("licence")) for name, own, _ in known]))

        return _once(F.array_distinct(_pairs(words)), compare)

    def found(score: Column, n: Column, licence: Column, start: Column) -> Column:
        return F.struct(score.alias("score"), n.cast("int").alias("n"), licence.alias("licence"), start.cast("int").alias("start"))

    def runs(name: str, own: list[str], n: int) -> Column:
        """Runs of ``n`` pairs that share enough pairs with the template to be close."""
        shared = math.ceil(len(own) * lower - 1e-9)
        starts = _once(F.expr(f"transform(filter(hits, h -> h.pair in ({quoted(own)})), h -> h.at)"), lambda at: F.filter(at, lambda p, i: F.get(at, i + (shared - 1)) < p + n))
        return F.transform(starts, lambda p: found(_once(F.array_distinct(F.slice("pairs", p + 1, n)), lambda x: dice(x, own)), F.lit(n), F.lit(name), p))

    def apart(candidates: Column) -> Column:
        """The best candidates of which no two overlap."""
        overlap = lambda a, b: (a["start"] <= b["start"] + b["n"]) & (b["start"] <= a["start"] + a["n"])
        add = lambda taken, x: F.when(F.exists(taken, lambda t: overlap(t, x)), taken).otherwise(F.array_append(taken, x))
        return F.aggregate(F.sort_array(candidates, asc=False), F.filter(candidates, lambda x: F.lit(False)), add)

    telling = _any_of(set().union(*[_telling_words(set(own), enough) for _, own, _ in known]))
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    text = F.when(text.rlike(f"(?<![a-z0-9]){telling}(?![a-z0-9])"), text).otherwise("")
    worded = docs.select(id_col, F.transform(F.split(text, "\n"), lambda x: F.array_remove(F.split(x, r"[^a-z0-9.]+|\.(?![a-z0-9])|(?<![a-z0-9])\."), "")).alias("lines"))
    # "places" has the line of each word, "hits" the pairs that occur in any template.
    worded = worded.select(id_col, "lines", F.flatten("lines").alias("words"), F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i, F.size(x)))).alias("places"))
    worded = worded.withColumn("pairs", _pairs(F.col("words")))
    every = quoted(sorted({p for _, own, _ in known for p in own}))
    worded = worded.withColumn("hits", F.expr(f"filter(transform(pairs, (p, i) -> struct(i as at, p as pair)), h -> h.pair in ({every}))"))

    # Repeated words make fewer pairs than words, so only the lower bound prunes by word count alone.
    fits = lambda words: (F.size(words) > least) & (F.size(F.array_distinct(words)) <= most + 1)
    lines = F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("line"), x.alias("words"))), lambda x: fits(x["words"]))
    lines = F.filter(F.transform(lines, lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("n"), closest(x["words"]).alias("best"))), lambda x: x["best"]["score"] >= enough)
    lines = F.transform(lines, lambda x: found(x["best"]["score"], x["n"] - 1, x["best"]["licence"], F.array_position("places", x["line"]) - 1))
    close = F.filter(F.flatten(F.array(*[runs(*t) for t in known])), lambda x: x["score"] >= enough)
    parts = _once(F.concat(lines, close), apart)
    parts = F.transform(parts, lambda x: F.struct(F.get("places", x["start"]).alias("line"), x["licence"].alias("licence"), x["score"].alias("score")))
    whole = F.when((F.size("lines") > 1) & fits(F.col("words")), F.array(closest(F.col("words")))).otherwise(F.array())
    whole = F.transform(F.filter(whole, lambda x: x["score"] >= enough), lambda x: F.struct(F.lit(-1).alias("line"), x["licence"].alias("licence"), x["score"].alias("score")))
    return worded.select(id_col, F.concat(F.array_sort(parts), whole).alias("licences"))
