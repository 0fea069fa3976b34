"""Streaming jobs equal their batch jobs, also across restarts."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cadenza.plans import jobs
from cadenza.plans.catalogue import build_playlist_tracks
from cadenza.schemas import VECTOR_WIDTH
from cadenza.sources.tables import read_tables
from cadenza.streaming import charts
from cadenza.streaming import playlists as playlist_stream
from cadenza.streaming import recommendations as rec_stream
from cadenza.streaming import search as search_stream
from cadenza.streaming.common import run_to_completion
from tests.compare import normalized


def _write_parts(table, folder: str, parts: list) -> list[str]:
    """Write slices of an Arrow table as separate files with increasing mtimes."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, idx in enumerate(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _split_by(table, column: str, n: int) -> list[list[int]]:
    order = sorted(range(table.num_rows), key=lambda i: (table[column][i].as_py() is None, table[column][i].as_py()))
    size = -(-len(order) // n)
    return [order[i : i + size] for i in range(0, len(order), size)]


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_recommendation_stream_equals_batch_across_restarts(spark, sf_dir, scratch):
    messages = pq.read_table(f"{sf_dir}/recommend_requests.parquet")
    parts = _split_by(messages, "msg_offset", 4)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    vectors = jobs.export_track_vectors(spark, sf_dir)
    _write_parts(messages, src, parts[:2])
    run_to_completion(*rec_stream.start_recommendation_stream(spark, src, vectors, out, ckpt, max_files_per_trigger=1))
    first = rec_stream.read_replies(spark, out).count()
    os.makedirs(f"{scratch}/late", exist_ok=True)
    for i, idx in enumerate(parts[2:], start=2):
        path = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(messages.take(idx), path)
    run_to_completion(*rec_stream.start_recommendation_stream(spark, src, vectors, out, ckpt, max_files_per_trigger=1))
    run_to_completion(*rec_stream.start_recommendation_stream(spark, src, vectors, out, ckpt, max_files_per_trigger=1))
    got = rec_stream.read_replies(spark, out)
    assert 0 < first < got.count()
    assert _rows(got) == _rows(jobs.recommend(spark, sf_dir))
    messages_out = spark.read.parquet(f"{out}/messages").drop("batch_id")
    assert messages_out.count() == messages_out.select("request_id").distinct().count()
    assert messages_out.count() == jobs.decode_requests(spark, sf_dir).count()
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    assert rejects.count() == jobs.reject_malformed_requests(spark, sf_dir).count()


def test_search_stream_equals_batch(spark, sf_dir, scratch):
    queries = pq.read_table(f"{sf_dir}/search_requests.parquet")
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(queries, src, _split_by(queries, "query_id", 3))
    song_info = jobs.publish_song_info(spark, sf_dir)
    run_to_completion(search_stream.start_search_stream(spark, src, song_info, out, ckpt, max_files_per_trigger=1))
    run_to_completion(search_stream.start_search_stream(spark, src, song_info, out, ckpt, max_files_per_trigger=1))
    assert _rows(search_stream.read_results(spark, out)) == _rows(jobs.search_songs(spark, sf_dir))


def test_playlist_ingest_equals_batch_build(spark, sf_dir, scratch):
    dump = pq.read_table(f"{sf_dir}/playlists.parquet")
    slices = sorted({s for s in dump["slice_file"].to_pylist()})
    parts = [[i for i, s in enumerate(dump["slice_file"].to_pylist()) if s == name] for name in slices]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(dump, src, parts[: len(parts) // 2])
    t = read_tables(spark, sf_dir, "playlists", "sentiment_lexicon")
    lexicon = t["sentiment_lexicon"]
    run_to_completion(playlist_stream.start_playlist_ingest(spark, src, lexicon, out, ckpt, files_per_batch=2))
    for i, idx in enumerate(parts[len(parts) // 2 :], start=len(parts) // 2):
        pq.write_table(dump.take(idx), os.path.join(src, f"part-{i:04d}.parquet"))
    run_to_completion(playlist_stream.start_playlist_ingest(spark, src, lexicon, out, ckpt, files_per_batch=2))
    run_to_completion(playlist_stream.start_playlist_ingest(spark, src, lexicon, out, ckpt, files_per_batch=2))
    expected = build_playlist_tracks(t["playlists"], lexicon)
    assert _rows(playlist_stream.current_entries(spark, out)) == _rows(expected)


def test_playlist_ingest_from_json_dump_files(spark, sf_dir, scratch):
    import json

    dump = pq.read_table(f"{sf_dir}/playlists.parquet").to_pylist()
    slices = sorted({p["slice_file"] for p in dump})
    src, out, ckpt = f"{scratch}/json", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    for i, name in enumerate(slices):
        doc = {"playlists": [{k: v for k, v in p.items() if k != "slice_file"} for p in dump if p["slice_file"] == name]}
        path = os.path.join(src, name)
        with open(path, "w") as fh:
            json.dump(doc, fh)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    t = read_tables(spark, sf_dir, "playlists", "sentiment_lexicon")
    run_to_completion(
        playlist_stream.start_playlist_ingest(spark, src, t["sentiment_lexicon"], out, ckpt, files_per_batch=3, fmt="json")
    )
    expected = build_playlist_tracks(t["playlists"], t["sentiment_lexicon"])
    assert _rows(playlist_stream.current_entries(spark, out)) == _rows(expected)


def test_earliest_delivery_of_a_micro_batch_is_answered(spark, scratch):
    places = {"a": (1.0, 0.0), "b": (0.0, 1.0), "near_a": (1.0, 0.1), "near_b": (0.1, 1.0)}
    vectors = spark.createDataFrame(
        [(i, [x, y] + [0.0] * (VECTOR_WIDTH - 2)) for i, (x, y) in places.items()], "id string, features array<double>"
    )
    # made-up deliveries of one request, the later one stored first
    later, earlier = (5, '{"r": ["b"]}'), (3, '{"r": ["a"]}')
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def deliver(*messages):
        rows = spark.createDataFrame(list(messages), "msg_offset long, body string")
        rows.withColumn("received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(src)
        run_to_completion(*rec_stream.start_recommendation_stream(spark, src, vectors, out, ckpt))
        return [r.id for r in rec_stream.read_replies(spark, out).where("rank = 1").collect()]

    assert deliver(later, earlier) == ["near_a"]
    assert deliver((9, later[1])) == ["near_a"]


def test_older_versions_arriving_later_change_nothing(spark, scratch):
    import pyarrow as pa

    from cadenza.schemas import PLAYLISTS

    lexicon = spark.createDataFrame([("love", 0.5, 0.6)], "word string, polarity double, subjectivity double")

    def playlist(modified_at, titles):
        # a made-up playlist version
        tracks = [{"pos": i, "artist_name": "a", "track_uri": f"music:track:{t}", "track_name": t,
                   "album_uri": "al", "artist_uri": "ar", "duration_ms": 1, "album_name": "x"} for i, t in enumerate(titles)]
        return {"pid": 1, "name": "p", "description": None, "collaborative": "false", "modified_at": modified_at,
                "num_tracks": len(titles), "num_albums": 1, "num_followers": 0, "num_edits": 0, "duration_ms": 1,
                "num_artists": 1, "slice_file": f"s{modified_at}", "tracks": tracks}

    schema = spark.createDataFrame([], PLAYLISTS).toArrow().schema
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)

    def add(i, version):
        path = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist([version], schema=schema), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))

    def titles_now():
        run_to_completion(playlist_stream.start_playlist_ingest(spark, src, lexicon, out, ckpt, files_per_batch=1))
        return sorted(r.track_name for r in playlist_stream.current_entries(spark, out).collect())

    add(0, playlist(5, ["love me", "b"]))
    assert titles_now() == ["b", "love me"]
    add(1, playlist(3, ["old"]))
    assert titles_now() == ["b", "love me"]
    add(2, playlist(7, ["c"]))
    assert titles_now() == ["c"]
    add(3, playlist(7, ["c"]))
    assert titles_now() == ["c"]


def test_feature_harvest_stream_fetches_each_id_once(spark, sf_dir, scratch):
    from cadenza.operators import harvest
    from cadenza.streaming import harvest as harvest_stream

    dump = pq.read_table(f"{sf_dir}/playlists.parquet")
    slices = sorted(set(dump["slice_file"].to_pylist()))
    parts = [[i for i, s in enumerate(dump["slice_file"].to_pylist()) if s == name] for name in slices]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(dump, src, parts[:2])
    mirror = spark.read.parquet(f"{sf_dir}/audio_features.parquet")
    known = mirror.limit(0).select("id")

    def lookup(batches):
        return harvest.lookup_from_table(batches, mirror)

    def run():
        run_to_completion(harvest_stream.start_feature_harvest(spark, src, known, lookup, out, ckpt, files_per_batch=1))

    run()
    for i, idx in enumerate(parts[2:], start=2):
        pq.write_table(dump.take(idx), os.path.join(src, f"part-{i:04d}.parquet"))
    run()
    run()
    looked_up = spark.read.parquet(f"{out}/replies").select(F.explode("ids").alias("id")).collect()
    ids = [r.id for r in looked_up]
    assert len(ids) == len(set(ids))
    batch_ids = {r.id for r in harvest.dump_track_ids(spark.read.parquet(f"{sf_dir}/playlists.parquet")).collect()}
    assert set(ids) == batch_ids
    stored = {r.id for r in spark.read.parquet(f"{out}/records").collect()}
    assert stored == batch_ids & {r.id for r in mirror.select("id").collect()}


def test_failed_lookups_are_asked_again_also_after_a_restart(spark, sf_dir, scratch):
    """Each run of the stream takes one more group of dump files, and each call gets the next logged reply."""
    from cadenza.operators import harvest, lookups
    from cadenza.streaming import harvest as harvest_stream

    dump, log = pq.read_table(f"{sf_dir}/playlists.parquet"), spark.read.parquet(f"{sf_dir}/feature_replies.parquet")
    half = dump.num_rows // 2
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(dump, src, [list(range(half))])
    known = spark.createDataFrame([], "id string")
    replay = lambda batches: lookups.replay_calls(batches, log)
    for part in range(5):
        run_to_completion(harvest_stream.start_feature_harvest(spark, src, known, replay, out, ckpt))
        # the last files bring no new ids, only another chance to ask
        pq.write_table(dump.slice(half) if part == 0 else dump.slice(0, 1), os.path.join(src, f"more-{part}.parquet"))
    ids = harvest.dump_track_ids(spark.read.parquet(f"{sf_dir}/playlists.parquet"))
    outcomes = {r.id: r for r in lookups.retried_lookups(ids, log).collect()}
    stored = [r.id for r in spark.read.parquet(f"{out}/records").collect()]
    assert len(stored) == len(set(stored))
    recovered = {i for i, r in outcomes.items() if r.outcome == "recovered"}
    assert recovered and recovered <= set(stored)
    assert not {i for i, r in outcomes.items() if r.outcome != "recovered"} & set(stored)
    at_once = {r.id for r in jobs.harvest_audio_features(spark, sf_dir).collect()}
    assert at_once <= set(stored)
    still_open = {r.id for r in spark.read.parquet(f"{out}/failed").where("batch_id = 4").collect()}
    assert {i for i, r in outcomes.items() if r.outcome == "failed"} <= still_open


def test_weekly_chart_is_the_same_however_messages_are_divided(spark, sf_dir, scratch):
    messages = pq.read_table(f"{sf_dir}/recommend_requests.parquet")
    parts = _split_by(messages, "msg_offset", 5)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    paths = _write_parts(messages, src, parts[:3])
    run_to_completion(charts.start_seed_counts(spark, src, out, ckpt, max_files_per_trigger=1))
    for i, idx in enumerate([*parts[3:], parts[0]], start=len(paths)):  # the last file is delivered again
        pq.write_table(messages.take(idx), f"{src}/part-{i:04d}.parquet")
    run_to_completion(charts.start_seed_counts(spark, src, out, ckpt, max_files_per_trigger=2))
    assert _rows(charts.weekly_chart(spark, out)) == _rows(jobs.weekly_top_seeds(spark, sf_dir))
