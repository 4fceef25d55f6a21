"""Corpus operators on small tables built here, with nulls, empty and repeated rows. All texts are made up."""

import collections
import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from castfold.llm import contamination, licence_texts, licences, near_duplicates, packing, personal_data, secret_filter, shards, text_quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, length int"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(n))


@pytest.fixture()
def table(spark):
    """Documents with two columns whose names clash with those the operators use."""

    def make(texts, first=0):
        rows = [(first + i, t, "en", "web", 0, "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


def test_empty_tables(table):
    none = table([])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.keep_one_of_each_group(none).count() == 0
    assert contamination.contamination(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert personal_data.mask_personal_data(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert secret_filter.find_secrets(none).count() == 0
    assert text_quality.text_quality(none).count() == 0
    assert licences.find_licences(none).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert toxicity.train_toxicity(none, none.selectExpr("doc_id", "1 as toxic")) == {}


def test_near_duplicates_join_copies_and_leave_others(table):
    base = sentence(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    docs = table([base, sentence(2, 200), near, base, None, "", "one two", "One, two!", None])
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    kept = near_duplicates.keep_one_of_each_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6, 8]
    assert kept.columns == docs.columns


@pytest.mark.parametrize("block", [300, 4])
def test_near_duplicate_chains_equal_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    """Texts that share one passage, in chains of small edits: many groups meet in the same buckets."""
    rng, texts = random.Random(9), []
    passage = sentence(70, 90).split()
    for chain in range(12):
        words = passage + sentence(100 + chain, 30).split()
        for step in range(10):
            words[rng.randrange(len(words))] = f"edit{chain}x{step}"
            texts.append(" ".join(words))
    shingles = [collections.Counter(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    root = list(range(len(texts)))
    for v in range(len(texts)):
        for u in range(v):
            common = (shingles[u] & shingles[v]).total()
            if common >= 0.8 * (shingles[u].total() + shingles[v].total() - common) and root[u] != root[v]:
                low, high = sorted((root[u], root[v]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 5
    found = near_duplicates.near_duplicate_groups(table(texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(root))


@pytest.mark.parametrize("most_sent", [500_000, 0])
def test_contamination_equals_brute_force(spark, table, monkeypatch, most_sent):
    monkeypatch.setattr(contamination, "MOST_SENT_WINDOWS", most_sent)
    item, short = sentence(5, 20), "Tiny ITEM here"
    texts = [f"{sentence(6, 30)} {item} {sentence(7, 10)}", f"x tiny item, here y {item.upper()}", sentence(8, 40), None, "", item, item]
    bench = spark.createDataFrame([("b", item), ("a", short), ("e", ""), (None, None)], "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = {r.doc_id: r for r in contamination.contamination(table(texts), bench).collect()}
    for i, text in enumerate(texts):
        own, hit, items = words(text), set(), set()
        for name, body in (("b", item), ("a", short)):
            w = words(body)
            n = min(13, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items.add(name)
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(items))
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(own))
    assert [r.doc_id for r in contamination.drop_contaminated(table(texts), bench).orderBy("doc_id").collect()] == [2, 3, 4]


def test_personal_data_spans_and_masks(table):
    texts = [
        "Ä a@b.cc_d@e.fr, call +1 (762) 555-5614 or 10.0.0.1.2.3.4",
        "4111 1111 1111 1111 and 4111111111111112 and 300.1.1.1",
        None, "", "no data", "1 " * 3000,
    ]
    rows = personal_data.find_personal_data(table(texts)).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows]
    assert spans[0] == [("email", 2, 8), ("email", 8, 15), ("ip", 43, 51), ("phone", 22, 39)]
    assert spans[1] == [("card", 0, 19)] and spans[2:] == [[], [], [], []]
    masked = [r["text"] for r in personal_data.mask_personal_data(table(texts)).orderBy("doc_id").collect()]
    assert masked[0] == "Ä [EMAIL][EMAIL], call [PHONE] or [IP].2.3.4" and masked[2:] == texts[2:]


def test_long_texts_with_many_numbers(table):
    text = "12 3.4, " * 100_000 + "a@b.cc " * 3_000 + "4111 1111 1111 1111"
    spans = personal_data.find_personal_data(table([text])).first()["spans"]
    at = 800_000
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("email", at + 7 * i, at + 7 * i + 6) for i in range(3_000)] + [("card", at + 21_000, at + 21_019)]


def plain_personal_data(text):
    """The format matches by plain patterns, checked one by one."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"), "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0}[kind]:
                yield kind, m.start(), m.end()


def test_formats_equal_plain_patterns(table):
    rng = random.Random(4)
    bits = ["4111 1111 1111 1111", "4111-1111-1111-1111", "1", "2.3", "10.0.0.1", "+44 20 7946 0958", "a@b.cc", "@", " ", "-", ".", "é", "411111111111111", "0" * 16, "(", ")"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(2, 40))) for _ in range(400)]
    for row in personal_data.find_personal_data(table(texts)).collect():
        found = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in personal_data.FORMATS]
        assert found == list(plain_personal_data(row["text"]))


def test_votes_that_agree_are_trusted():
    likely = personal_data.estimate_reliabilities([((1, 1, 1), 40), ((0, 0, 0), 50), ((1, 1, 0), 5), ((0, 0, 1), 5)])
    assert likely[0] > 0.9 > 0.1 > likely[1] and likely[2] > likely[3]


def test_packing_keeps_every_word_once_and_respects_conflicts(spark):
    rows = [(i, "w " * (i * 7 % 130), f"s{i % 5}") for i in range(300)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack_documents(docs, capacity=100).toPandas()
    words = packed.groupby("doc_id")["n_words"].sum().to_dict()
    assert words == {i: len((t or "").split()) for i, t, _ in rows}
    bins = packed[packed.n_words > 0].groupby(["lane", "bin"])
    assert (bins["n_words"].sum() <= 100).all() and (bins["source"].nunique() == bins.size()).all()
    for _, b in bins:
        b = b.sort_values("offset")
        assert (b["offset"] == b["n_words"].cumsum() - b["n_words"]).all()


@pytest.mark.parametrize("lead", ["", " \n"])
def test_packed_pieces_carry_their_whole_text(spark, lead):
    rng = random.Random(2)
    text = lambda n: lead + "".join(f"w{i}" + rng.choice([" ", "\n\n", "\t ", " \x0b"]) for i in range(n))
    rows = [(i, text(n), "s", "x") for i, n in enumerate([0, 1, 99, 100, 101, 250, 700])] + [(7, None, "s", "x"), (8, "", "s", "x"), (3, text(5), "t", "x"), (3, text(5), "t", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    pieces = packing.pack_documents(docs, capacity=100, with_text=True).toPandas().sort_values(["doc_id", "source", "piece"])
    assert (pieces[pieces.n_words > 0]["text"].str.split(r"[ \t\n\x0b]+", regex=True).map(lambda w: len([x for x in w if x])) == pieces[pieces.n_words > 0]["n_words"]).all()
    joined = pieces[pieces.source == "s"].groupby("doc_id")["text"].agg(lambda t: None if t.isna().all() else "".join(t)).to_dict()
    assert {i: t for i, t in joined.items() if t == t} == {i: t for i, t, s, _ in rows if s == "s"}
    assert (pieces["source"] == "t").sum() == 2


def test_slots_are_shared_evenly_and_move_little():
    names = [f"n{i}" for i in range(10)]
    before, after = shards.fill_slots(names, 1009), shards.fill_slots(names[:-1], 1009)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.3 * 1009


def test_quality_counts(table):
    text = "a b c\n\na b c\na b c d * #\n \n"
    long = sentence(3, 80)
    rows = text_quality.text_quality(table([text, None, long, long])).orderBy("doc_id").collect()
    assert [rows[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == [12, 12, 2, 1, 9, True]
    assert rows[1]["n_words"] == 0 and not rows[1]["kept"]
    assert rows[2]["kept"] and not rows[2]["base_failed"]


def test_texts_without_common_words_are_dropped(table):
    common = text_quality.FUNCTION_WORDS["en"]
    prose = [" ".join(f"{w} {common[i % 8]}" if i % 3 == 0 else w for i, w in enumerate(sentence(n, 90).split())) for n in range(30)]
    kept = {r.doc_id: r.kept for r in text_quality.text_quality(table([*prose, sentence(99, 120)])).collect()}
    assert kept == {i: i < 30 for i in range(31)}


def test_licence_lines(table):
    text = "Some words\nReleased under the MIT License.\nMore"
    rows = licences.find_licences(table([text, None, "nothing here"])).orderBy("doc_id").collect()
    assert [(x["line"], x["licence"], x["score"]) for x in rows[0]["licences"]][:1] == [(1, "MIT", 1.0)]
    assert rows[1]["licences"] == rows[2]["licences"] == []


def test_wrapped_licences_inside_longer_texts(table):
    mit, bsd = (next(t for n, t in licence_texts.WHOLE if n == name) for name in ("MIT", "BSD"))
    code = "\n".join(sentence(i, 9) for i in range(60))
    header = "\n".join(f" * {x}" for x in textwrap.wrap(" ".join(mit.split()), 78))
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    inline = f"{sentence(1, 20)} released under the MIT License {sentence(2, 20)} licensed under CC BY 4.0 {sentence(3, 20)}"
    texts = [f"{code}\n{header}\n{code}", f"{code}\n{opening}\n{code}", inline, f"{header}\n{code}\n{bsd}", code + " licensed 2.0"]
    rows = licences.find_licences(table(texts)).orderBy("doc_id").collect()
    found = [[(x["line"], x["licence"]) for x in r["licences"]] for r in rows]
    assert found == [[(60, "MIT")], [(60, "BSD")], [(0, "CC-BY-4.0"), (0, "MIT")], [(0, "MIT"), (header.count("\n") + 61, "BSD")], []]
    assert all(x["score"] > 0.95 for r in rows for x in r["licences"])


def test_secrets_are_told_from_long_words(table):
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    texts = [f'token = "{key(i)}"' for i in range(40)] + ["incomprehensibilities" + "abcdefgh"[i % 8] for i in range(40)] + [None, "", f"my secret {key(99)}"]
    rows = {r.doc_id: r.secret for r in secret_filter.find_secrets(table(texts)).collect()}
    assert all(rows[i] for i in range(40)) and not any(rows[i] for i in range(40, 80)) and rows[82]
    assert set(rows) == {*range(80), 82}


def test_copies_of_a_finding_do_not_crowd_out_others(spark, table, monkeypatch):
    # Made-up keys and words.
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    word = lambda i: "Incomprehensibilities" + "abcdefghij"[i % 10] + "klmnopqrst"[i // 10]
    rows = [(key(i), "see ", "web", 1.0) for i in range(40)] + [(word(i), "see ", "web", 0.0) for i in range(40)]
    labelled = spark.createDataFrame(rows, "value string, before string, path string, label double")
    first = labelled.orderBy(F.xxhash64("value", "before")).limit(1)
    copies = first.crossJoin(spark.range(200)).drop("id")
    monkeypatch.setattr(secret_filter, "TRAINING_ROWS", len(rows))
    docs = table([f"see {key(99)}", f"see {word(99)}"])
    found = secret_filter.find_secrets(docs, labelled.union(copies)).collect()
    assert {r.doc_id: r.secret for r in found} == {0: True, 1: False}


def test_toxicity_on_held_out_texts(spark, table):
    # Made-up insult standing for toxic language.
    texts = [sentence(i, 60) + (" you zorgface" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    weights = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, weights).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.drop_toxic(docs, weights).columns == docs.columns


def test_section_tokens_add_up(spark, table, tmp_path):
    import base64

    # A vocabulary of the 256 bytes and one pair that crosses a line break.
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n"]
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    docs = table(["ab\n\n", None, "", "é\nc"])
    long = table(["a" + " " * 2_000_000 + "b\n", "\n" * 1_000_000])
    found = token_counts.count_section_tokens(long, str(path)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [2_000_003, 500_000]
    few = "a" + " " * 12_000 + "b\n" + "\t" * 15_000 + "c" + "\n" * 11_000
    ranks = {t: i for i, t in enumerate(tokens)}
    whole, space = (token_counts.tiktoken.Encoding("t", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_counts.PATTERN, r"\s+"))
    assert token_counts.encode(whole, space, few).tolist() == whole.encode_ordinary(few)
    start = token_counts.count_section_tokens(docs, str(path)).orderBy("doc_id").collect()
    end = token_counts.count_section_tokens(docs, str(path), by="end").orderBy("doc_id").collect()
    assert [list(r["section_tokens"]) for r in start] == [[3, 0, 0], [], [0], [3, 1]]
    assert [list(r["section_tokens"]) for r in end] == [[2, 1, 0], [], [0], [3, 1]]
    assert all(sum(r["section_tokens"]) == r["n_tokens"] for r in start + end)
