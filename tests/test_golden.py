"""Small hand-checked cases for the recommender's rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cadenza.functions.text import extract_track_id
from cadenza.functions.vectors import cosine_similarity
from cadenza.operators import replies, requests, sentiment


@pytest.fixture(scope="module")
def fan(spark):
    """Twenty 2-d vectors v00..v19, vector i being (1, i)."""
    rows = [(f"v{i:02d}", [1.0, float(i)]) for i in range(20)]
    return spark.createDataFrame(rows, "id string, features array<double>")


def test_cosine_similarity(spark):
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0]), ([1.0, 0.0], [0.0, 0.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(cosine_similarity("a", "b", 2)).collect()]
    assert got == pytest.approx([0.96, 0.0])


def test_title_sentiment(spark):
    # a made-up three-word lexicon and made-up titles
    lexicon = spark.createDataFrame(
        [("hot", 0.25, 0.75), ("cold", -0.5, 1.0), ("gizmo", 0.5, 0.5)], "word string, polarity double, subjectivity double"
    )
    titles = spark.createDataFrame([("cold gizmo",), ("Not hot",), ("red ring",), (None,)], "track_name string")
    got = {r.track_name: (r.polarity, r.subjectivity) for r in sentiment.score_titles(titles, lexicon).collect()}
    assert got["cold gizmo"] == pytest.approx((0.0, 0.75))
    assert got["Not hot"] == pytest.approx((-0.125, 0.75))
    assert got["red ring"] == (0.0, 0.0)
    assert got[None] == (0.0, 0.0)


def test_sentiment_buckets_have_one_slot_each(spark):
    # made-up lexicon words placed on each bucket boundary
    lexicon = spark.createDataFrame([("x", -0.1, 1 / 3), ("y", 0.0, 0.34), ("z", 0.1, 0.0)],
                                    "word string, polarity double, subjectivity double")
    titles = spark.createDataFrame([("x",), ("y",), ("z",)], "track_name string")
    rows = {r.track_name: r for r in sentiment.score_titles(titles, lexicon).collect()}
    assert (rows["x"].subjectivity_medium, rows["x"].polarity_negative) == (0.3, 0.5)
    assert (rows["y"].subjectivity_high, rows["y"].polarity_neutral) == (0.3, 0.5)
    assert (rows["z"].subjectivity_low, rows["z"].polarity_positive) == (0.3, 0.5)


def test_extract_track_id(spark):
    df = spark.createDataFrame([("a:b:Xy9",), ("a:b:",), ("x:y:é_1",), (None,)], "u string")
    assert [r[0] for r in df.select(extract_track_id("u")).collect()] == ["Xy9", None, "é_1", None]


def test_cover_art_is_the_last_image(spark):
    details = spark.createDataFrame(
        [("t1", {"images": [{"url": "a"}, {"url": "b"}, {"url": "c"}]}), ("t2", {"images": []}), ("t3", None)],
        "id string, album struct<images: array<struct<url: string>>>",
    )
    got = {r.id: r.img_url for r in replies.cover_art_urls(details).collect()}
    assert got == {"t1": "c", "t2": None, "t3": None}


def test_reply_json_keeps_nulls_and_escapes(spark):
    # made-up names with a quote, a backslash and non-ASCII text
    results = spark.createDataFrame(
        [(1, 1, "t1", 'say "hi"\\', None), (1, 2, "t2", "écho", "x")],
        "query_id bigint, rank int, id string, track_name string, artist_name string",
    )
    queries = spark.createDataFrame([(1,), (2,)], "query_id bigint")
    got = {r.query_id: r.value for r in replies.encode_search_replies(results, queries).collect()}
    assert got[2] == '{"list":[]}'
    expected = {
        "list": [
            {"id": "t1", "track_name": 'say "hi"\\', "artist_name": None},
            {"id": "t2", "track_name": "écho", "artist_name": "x"},
        ]
    }
    assert got[1] == json.dumps(expected, separators=(",", ":"), ensure_ascii=False)


def test_malformed_messages_are_rejected_with_a_reason(spark):
    # made-up message bodies covering each malformed shape
    bodies = [None, "", "not json", '{"a": ["x"', "[1, 2]", "{}", '{"a": 5}', '{"a": "[1]"}', '{"a": ["x"]}']
    msgs = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                 "msg_offset bigint, received_at timestamp, body string")
    rejected = {r.msg_offset: r.reason for r in requests.reject_malformed_requests(msgs).collect()}
    assert sorted(rejected) == list(range(8))
    assert all(rejected.values())
    decoded = requests.decode_requests(msgs).collect()
    assert [(r.request_id, r.msg_offset, r.seeds) for r in decoded] == [("a", 8, ["x"])]


def test_earliest_delivery_counts(spark):
    # made-up redelivery of one request id with a different body
    msgs = spark.createDataFrame(
        [(5, None, '{"r": ["b"]}'), (3, None, '{"r": ["a"], "s": ["z"]}')],
        "msg_offset bigint, received_at timestamp, body string",
    )
    rows = requests.decode_requests(msgs).collect()
    assert [(r.request_id, r.msg_offset, r.seeds) for r in rows] == [("r", 3, ["a"])]


def test_append_keeps_copies_and_overwrite_replaces(spark, scratch):
    from cadenza.sources.tables import write_table

    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    write_table(df, f"{scratch}/a", mode="append")
    write_table(df, f"{scratch}/a", mode="append")
    assert spark.read.parquet(f"{scratch}/a").count() == 6
    write_table(df, f"{scratch}/a", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/a").count() == 3


def test_scaling_is_constant_safe_and_in_range(spark):
    from cadenza.operators import audio

    rows = [("i1", "u1", -60.0), ("i2", "u2", -30.0), ("i3", "u3", 0.0)]
    df = spark.createDataFrame(rows, "id string, uri string, loudness double")
    for c in audio.AUDIO_FEATURES:
        if c != "loudness":
            df = df.withColumn(c, F.lit(3.0))
    df = df.withColumn("key", F.lit(0).cast("bigint")).withColumn("mode", F.lit(1).cast("bigint"))
    stats = audio.fit_feature_stats(df)
    scaled = {r.id: r for r in audio.scale_audio_features(df, stats).collect()}
    assert [scaled[i].loudness_scaled for i in ("i1", "i2", "i3")] == [0.0, 0.5, 1.0]
    assert scaled["i1"].tempo_scaled == 0.5
    assert scaled["i1"].key0 == 0.5 and scaled["i1"].mode0 == 0.0
