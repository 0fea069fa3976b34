"""The physical plans keep the work in the JVM and cut rows early."""

from __future__ import annotations

from cadenza.plans import catalogue, jobs
from cadenza.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_build_runs_no_python(spark, sf_dir):
    t = read_tables(spark, sf_dir, "playlists", "sentiment_lexicon", "audio_features")
    entries = catalogue.build_playlist_tracks(t["playlists"], t["sentiment_lexicon"])
    plan = _plan(entries) + _plan(catalogue.build_track_features(entries, t["audio_features"]).table)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_ranking_uses_a_group_limit(spark, sf_dir):
    plan = jobs.recommend(spark, sf_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.validate_search_patterns(spark, sf_dir))
    assert "asked_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_dropped_audio_fields_are_never_read(spark, sf_dir):
    plan = _plan(jobs.dedup_audio_features(spark, sf_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for dropped in ("track_href", "analysis_url", "time_signature", "type:", "duration_ms"):
        assert dropped not in read_schema


def test_decoding_reads_only_offset_and_body(spark, sf_dir):
    from cadenza.operators import requests
    from cadenza.sources.tables import read_tables

    messages = read_tables(spark, sf_dir, "recommend_requests")["recommend_requests"]
    plan = _plan(requests.decode_requests(messages))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" not in read_schema and "body" in read_schema
