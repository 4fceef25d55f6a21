import pytest

from castfold.operators.integrity import ConstraintViolation
from castfold.operators.lookup import ReplayTransport
from castfold.plans import enrichment, queries, star
from castfold.plans.cleaning import clean_podcasts, clean_reviews
from castfold.plans.refresh import refresh_star_schema

# Made-up source rows for these tests.
PODCASTS = [
    ("p1", "100", "s1", "u1", "Café One"),
    ("p1", "100", "s1", "u1", "Café One"),
    ("p2", "200", "s2", "u2", "Two"),
    ("p3", "300", None, "u3", "Dropped"),
    ("p4", "00400", "s4", "u4", "Padded"),
]
REVIEWS = [
    ("p1", "t", "c", 5.0, "A", "2021-03-04T22:30:00-07:00"),
    ("p2", "t", "c", 3.0, "B", "2019-01-01"),
    ("p2", "t", "c", 3.0, "B", "2019-01-01"),
    ("p9", "t", "c", 4.0, "C", "2020-01-01"),
    ("p2", "t", "c", float("nan"), "D", "2020-01-01"),
]


def doc(cid, artist="X", advisory="Clean"):
    return f'{{"results": [{{"collectionId": {cid}, "artistName": "{artist}", "contentAdvisoryRating": "{advisory}", "trackCount": 5}}]}}'


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, k, a, s, b) for i, (k, a, s, b) in enumerate(rows)],
        "request_id long, itunes_id string, attempt int, status int, body string",
    )


def frames(spark):
    p = spark.createDataFrame(PODCASTS, "podcast_id string, itunes_id string, slug string, itunes_url string, title string")
    r = spark.createDataFrame(REVIEWS, "podcast_id string, title string, content string, rating double, author_id string, created_at string")
    return p, r


def test_dimension_strict_and_quarantine(spark, scratch):
    p, _ = frames(spark)
    resp = responses(spark, [("100", 1, 200, doc(100)), ("200", 1, 200, doc(200, advisory="Explicit")),
                             ("300", 1, 200, doc(300)), ("00400", 1, 200, doc(400))])
    results = enrichment.enrich_keys(enrichment.lookup_keys(p), ReplayTransport(resp), scratch, fail_on_error=False)
    cands = star.dimension_candidates(results, clean_podcasts(p))
    with pytest.raises(ConstraintViolation):
        star.build_dimension(cands, "strict")
    dim, bad = star.build_dimension(cands, "quarantine")
    assert [r.itunes_id for r in dim.collect()] == ["200"]
    reasons = {(r.itunes_id, r.no_podcast, r.repeated_key) for r in bad.collect()}
    assert reasons == {("100", False, True), ("300", True, False), ("400", True, False)}


def test_fact_keeps_repeats_and_drops_orphans(spark):
    p, r = frames(spark)
    fact = star.build_fact(clean_reviews(r), clean_podcasts(p)).collect()
    assert sorted(x.review_id for x in fact) == [1, 2, 3, 4]
    assert sorted((x.podcast_id, x.itunes_id) for x in fact) == [("p1", "100"), ("p1", "100"), ("p2", "200"), ("p2", "200")]


def test_example_question_from_stored_tables(spark):
    facts = spark.createDataFrame([("1", 5.0), ("1", 4.0), ("2", 1.0), ("3", 2.0)], "itunes_id string, rating double")
    dimension = spark.createDataFrame([("1", "Clean"), ("2", None)], "itunes_id string, advisory_rating string")
    assert {tuple(r) for r in star.stored_rating_by(facts, dimension).collect()} == {("Clean", 4.5), (None, 1.0)}


def test_quarantine_explains_every_rejected_row(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = queries.quarantined_dimension_rows(spark, folder).collect()
    flags = queries.dimension_violations(spark, folder).collect()
    key = lambda r, reasons: (r.itunes_id, r.podcast_id or "", reasons)
    assert sorted(key(r, r.reasons) for r in rows) == sorted(key(r, [c for c in star.REASONS if r[c]]) for r in flags)
    assert rows and all(r.reasons and r.document for r in rows)
