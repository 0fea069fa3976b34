"""Approximate answers stay within their stated error bounds."""

from __future__ import annotations

import duckdb
import numpy as np

from cadenza.operators.ann import approx_candidates, build_ivf_index
from cadenza.plans import jobs


def _vectors(spark, data_dir):
    return {r.id: np.array(r.features) for r in jobs.export_track_vectors(spark, data_dir).collect()}


def _cos(a, b):
    d = np.linalg.norm(a) * np.linalg.norm(b)
    return 0.0 if d == 0 else float(a @ b / d)


def test_approx_recommend_recall_and_exact_scores(spark, sf_dir):
    exact = jobs.recommend(spark, sf_dir).collect()
    approx = jobs.approx_recommend(spark, sf_dir).collect()
    want = {(r.request_id, r.id) for r in exact}
    got = {(r.request_id, r.id) for r in approx}
    assert len(want & got) >= 0.9 * len(want)
    profiles = {r.request_id: np.array(r.profile) for r in jobs.playlist_profiles(spark, sf_dir).collect()}
    vectors = _vectors(spark, sf_dir)
    fifteenth = {}
    for r in jobs.top_candidates(spark, sf_dir).collect():
        if r.pool_rank == 15:
            fifteenth[r.request_id] = r.sim
    seeds = {}
    for r in jobs.clean_seed_lists(spark, sf_dir).collect():
        seeds.setdefault(r.request_id, set()).add(r.id)
    by_request = {}
    for r in approx:
        assert abs(r.sim - _cos(profiles[r.request_id], vectors[r.id])) < 1e-9
        assert r.id not in seeds[r.request_id]
        assert r.sim >= fifteenth.get(r.request_id, -1.0) - 0.05
        by_request.setdefault(r.request_id, []).append((r.rank, -r.sim, r.id))
    for rows in by_request.values():
        assert [x[0] for x in sorted(rows)] == list(range(1, len(rows) + 1))
        assert sorted(rows) == sorted(rows, key=lambda x: (x[1], x[2]))
        assert len(rows) <= 10


def test_approx_similar_tracks(spark, sf_dir):
    exact = {(r.id, r.similar_id) for r in jobs.similar_tracks_all(spark, sf_dir).collect()}
    approx = jobs.approx_similar_tracks(spark, sf_dir).collect()
    got = {(r.id, r.similar_id) for r in approx}
    assert len(exact & got) >= 0.9 * len(exact)
    vectors = _vectors(spark, sf_dir)
    counts = {}
    for r in approx:
        assert r.id != r.similar_id
        assert abs(r.sim - _cos(vectors[r.id], vectors[r.similar_id])) < 1e-9
        counts[r.id] = counts.get(r.id, 0) + 1
    assert min(counts.values()) >= 5 and max(counts.values()) <= 10


def test_approx_distinct_counts_within_five_percent(spark, sf_dir):
    row = jobs.approx_distinct_tracks(spark, sf_dir).first()
    exact = duckdb.sql(
        f"""SELECT count(DISTINCT t.track_uri), count(DISTINCT t.artist_uri)
            FROM (SELECT unnest(tracks) AS t FROM '{sf_dir}/playlists.parquet')"""
    ).fetchall()[0]
    assert abs(row.approx_tracks - exact[0]) <= 0.05 * exact[0]
    assert abs(row.approx_artists - exact[1]) <= 0.05 * exact[1]


def test_catalogue_summary_counts(spark, sf_dir):
    row = jobs.catalogue_summary(spark, sf_dir).first()
    assert row.featured_tracks == jobs.build_track_features(spark, sf_dir).count()
    assert row.requests == jobs.decode_requests(spark, sf_dir).count()
    assert row.rejected_messages == jobs.reject_malformed_requests(spark, sf_dir).count()
    assert row.audio_records == spark.read.parquet(f"{sf_dir}/audio_features.parquet").count()
    assert row.entries == jobs.build_playlist_tracks(spark, sf_dir).count()
    assert row.playlists == jobs.current_playlists(spark, sf_dir).count()


def test_far_lists_give_only_tracks_near_enough(spark):
    """Invented tracks in many directions: all probed, few returned, and the best of them exactly."""
    rng = np.random.default_rng(2)
    tracks = rng.normal(size=(900, 4))
    vectors = spark.createDataFrame([(f"t{i:03}", t.tolist()) for i, t in enumerate(tracks)], "id string, features array<double>")
    profiles = vectors.selectExpr("id AS source_id", "features AS profile")
    index = build_ivf_index(vectors, n_lists=30)
    found = approx_candidates(index, profiles, "source_id", pool=5, probe_factor=30).toPandas()
    assert len(found) < 900 * 5 * 10
    unit = tracks / np.linalg.norm(tracks, axis=1, keepdims=True)
    for name, own in found.groupby("source_id"):
        sims = unit @ unit[int(name[1:])]
        assert np.allclose(np.sort(own["sim"])[::-1][:5], np.sort(sims)[::-1][:5])
    assert found["source_id"].nunique() == 900
