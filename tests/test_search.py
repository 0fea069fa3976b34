"""Search agrees with a brute-force scan in Python over the same catalogue."""

from __future__ import annotations

import random

import regex

from cadenza.operators import search
from cadenza.plans import jobs


def _brute_force(songs, queries, literal):
    out = []
    for qid, q in queries:
        if q is None or len(q) < 3:
            continue
        try:
            pat = regex.compile(regex.escape(q) if literal else q, regex.IGNORECASE | regex.V0)
        except regex.error:
            continue
        hits = sorted(
            (s for s in songs if any(n is not None and pat.search(n) for n in (s[1], s[2]))), key=lambda s: s[0]
        )[:20]
        out += [(qid, rank, *s) for rank, s in enumerate(hits, start=1)]
    return sorted(out, key=repr)


def _check(spark, data_dir, literal):
    songs = [tuple(r) for r in jobs.publish_song_info(spark, data_dir).collect()]
    queries = [(r.query_id, r.query) for r in spark.read.parquet(f"{data_dir}/search_requests.parquet").collect()]
    job = jobs.search_songs_literal if literal else jobs.search_songs
    got = sorted([tuple(r) for r in job(spark, data_dir).collect()], key=repr)
    assert got == _brute_force(songs, queries, literal)


def test_pattern_search_matches_brute_force(spark, sf_dir):
    _check(spark, sf_dir, literal=False)


def test_literal_search_matches_brute_force(spark, sf_dir):
    _check(spark, sf_dir, literal=True)


def test_pattern_search_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir, literal=False)


def test_invalid_patterns_are_reported_not_fatal(spark):
    # made-up queries: two invalid patterns, one too short, one valid
    q = spark.createDataFrame([(1, "(ab"), (2, "[x-"), (3, "ab"), (4, "a.c"), (5, None)], "query_id bigint, query string")
    from cadenza.operators.search import search_songs, validate_search_patterns

    assert sorted(r.query_id for r in validate_search_patterns(q).collect()) == [1, 2]
    songs = spark.createDataFrame([("t1", "abc", "ÉCHO"), ("t2", "a.c", None)], "id string, track_name string, artist_name string")
    got = sorted((r.query_id, r.id) for r in search_songs(songs, q).collect())
    assert got == [(4, "t1"), (4, "t2")]
    literal = sorted((r.query_id, r.id) for r in search_songs(songs, q, literal=True).collect())
    assert literal == [(4, "t2")]
    uni = spark.createDataFrame([(9, "écho")], "query_id bigint, query string")
    assert [r.id for r in search_songs(songs, uni).collect()] == ["t1"]


def test_plain_text_finds_what_its_pattern_finds(spark):
    """Invented names and texts with characters whose case changes in unusual ways."""
    from pyspark.sql import functions as F

    from cadenza.operators.search import java_pattern, match_plain

    rng = random.Random(4)
    letters = "aAßẞsSſiIİıkKΣσςǅé𐐀𐐨.*ŉµ "
    name = lambda most: None if rng.random() < 0.05 else "".join(rng.choices(letters, k=rng.randint(0, most)))
    songs = [(f"t{i}", name(12), name(6)) for i in range(1500)] + [("long", "x" * 5000 + "Straße", None)]
    texts = {t for t in (name(4) for _ in range(400)) if t and len(t) >= 3} | {"STRAßE", "nowhere", r"a\Ek"}
    songs = spark.createDataFrame(songs, "id string, track_name string, artist_name string")
    texts = spark.createDataFrame([(t,) for t in texts], "query string")
    pattern = java_pattern(F.col("query"), literal=True)
    expected = songs.join(texts, F.regexp_like("track_name", pattern) | F.regexp_like("artist_name", pattern)).select("id", "query").collect()
    plain = match_plain(songs, texts)
    got = plain.select("id", "query").collect()
    assert len(expected) > 100 and sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert "NestedLoop" not in plain._jdf.queryExecution().toString()


def test_matches_are_not_moved_before_they_are_cut(spark):
    # Invented songs; one comes twice, and every title holds the text.
    songs = spark.createDataFrame([(f"s{i:03d}", f"Love {i}", "x") for i in [*range(60), 0]], "id string, track_name string, artist_name string")
    texts = spark.createDataFrame([("love",)], "query string")
    found = search.match_plain(songs, texts)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert sorted(r.id for r in found.collect()) == [f"s{i:03d}" for i in range(60)]
    asked = texts.selectExpr("1L as query_id", "query")
    assert [(r["rank"], r["id"]) for r in search.match_songs(songs, asked).orderBy("rank").collect()] == [(i + 1, f"s{i:03d}") for i in range(20)]
