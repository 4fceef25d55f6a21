"""The corpus jobs over whole tables, digests included, against plain Python."""

import hashlib
import re
from collections import Counter

from castfold.llm import queries


def documents(spark, folder, name="documents", key="doc_id"):
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()}


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text):
    return re.sub(r"[^0-9]", "", text)


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda t: 16 <= len(digits_of(t)) <= 19 and luhn(digits_of(t))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 8 <= len(digits_of(t)) <= 15),
}


def test_personal_data_counts_and_digest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = documents(spark, folder)
    rows = queries.personal_data(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        spans = {k: [m.span() for m in re.finditer(p, texts[row.doc_id]) if ok(m.group())] for k, (p, ok) in FORMATS.items()}
        assert [row[f"n_{k}"] for k in FORMATS] == [len(s) for s in spans.values()]
        base = [f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found]
        assert row.base_sha256 == digest(base)
        assert set(base) <= set(row.spans.split(",")) | {""}


def test_contamination_counts_and_digest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t))
    windows = {}
    for item, text in documents(spark, folder, "benchmark", "item_id").items():
        words = split(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    texts, lengths = documents(spark, folder), {len(w) for w in windows}
    rows = queries.benchmark_contamination(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        words, hit, items = split(texts[row.doc_id]), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(items))
        assert row.items_sha256 == digest(sorted(items))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_quality_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    texts = documents(spark, folder)
    rows = queries.quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        words, lines = split(text), [line for line in text.split("\n") if split(line)]
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
