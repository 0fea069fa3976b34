"""Detailed replies and reply messages agree with the recommendations."""

from __future__ import annotations

import json

from cadenza.plans import jobs
from cadenza.plans.jobs import TRACK_URL_PREFIX


def test_detailed_replies_carry_every_recommendation(spark, sf_dir):
    recs = {}
    for r in jobs.recommend(spark, sf_dir).collect():
        recs.setdefault(r.request_id, []).append((r.rank, r.id))
    names = {r.id: (r.track_name, r.artist_name) for r in jobs.publish_song_info(spark, sf_dir).collect()}
    images = {}
    for r in spark.read.parquet(f"{sf_dir}/track_details.parquet").collect():
        imgs = (r.album.images if r.album is not None else None) or []
        images[r.id] = imgs[-1].url if imgs else None
    request_ids = {r.request_id for r in jobs.decode_requests(spark, sf_dir).collect()}
    details = {r.request_id: r.items for r in jobs.recommend_with_details(spark, sf_dir).collect()}
    assert set(details) == request_ids
    for rid, items in details.items():
        want = [
            (rank, tid, *names.get(tid, (None, None)), TRACK_URL_PREFIX + tid, images.get(tid))
            for rank, tid in sorted(recs.get(rid, []))
        ]
        assert [tuple(i) for i in items] == want
    messages = {r.request_id: json.loads(r.value) for r in jobs.encode_detailed_replies(spark, sf_dir).collect()}
    for rid, items in details.items():
        assert messages[rid] == {
            "final": [{k: i[k] for k in ("id", "track_name", "artist_name", "url", "img_url")} for i in items]
        }
    plain = {r.request_id: json.loads(r.value) for r in jobs.encode_recommend_replies(spark, sf_dir).collect()}
    assert plain == {rid: {"playlist": [tid for _, tid in sorted(recs.get(rid, []))]} for rid in request_ids}


def test_serving_writes_its_reports(spark, sf_dir, scratch):
    from cadenza.plans import serving

    messages = spark.read.parquet(f"{sf_dir}/recommend_requests.parquet")
    requests = serving.decode_with_rejects(messages, f"{scratch}/rejects")
    recs = serving.recommend_requests(jobs.export_track_vectors(spark, sf_dir), requests, f"{scratch}/unknown")
    assert recs.count() == jobs.recommend(spark, sf_dir).count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == jobs.reject_malformed_requests(spark, sf_dir).count()
    assert spark.read.parquet(f"{scratch}/unknown").count() == jobs.unknown_seeds(spark, sf_dir).count()
    queries = spark.read.parquet(f"{sf_dir}/search_requests.parquet")
    serving.search_with_report(jobs.publish_song_info(spark, sf_dir), queries, f"{scratch}/invalid").count()
    assert spark.read.parquet(f"{scratch}/invalid").count() == jobs.validate_search_patterns(spark, sf_dir).count()
