"""Scans and sinks: dump files, the vector snapshot, a custom title scorer."""

from __future__ import annotations

import json
import os

import pandas as pd

from cadenza.operators import sentiment
from cadenza.operators.playlists import flatten_tracks
from cadenza.sources.snapshot import load_snapshot, save_snapshot
from cadenza.sources.tables import read_playlist_json


def test_read_playlist_json_dump_files(spark, scratch):
    # made-up dump files in the nested export layout, one with an empty list
    docs = {
        "slice-0.json": {"playlists": [
            {"pid": 1, "name": "chill", "num_followers": 2, "num_tracks": 2, "duration_ms": 10, "num_artists": 1,
             "modified_at": 5, "tracks": [
                {"pos": 0, "track_uri": "music:track:a", "track_name": "A", "artist_name": "X", "duration_ms": 4},
                {"pos": 1, "track_uri": "music:track:b", "track_name": None, "artist_name": "Y", "duration_ms": 6}]},
            {"pid": 2, "name": "empty", "num_tracks": 0, "tracks": []}]},
        "slice-1.json": {"playlists": [{"pid": 3, "name": "x", "tracks": None}]},
    }
    folder = os.path.join(scratch, "dump")
    os.makedirs(folder)
    for name, doc in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh, indent=2)
    playlists = read_playlist_json(spark, folder)
    assert sorted((r.pid, r.slice_file) for r in playlists.collect()) == [
        (1, "slice-0.json"), (2, "slice-0.json"), (3, "slice-1.json")
    ]
    entries = flatten_tracks(playlists).orderBy("pos").collect()
    assert [(e.pid, e.pos, e.track_name, e.duration_ms, e.playlist_duration_ms) for e in entries] == [
        (1, 0, "A", 4, 10), (1, 1, None, 6, 10)
    ]


def test_snapshot_versions_switch_atomically(spark, scratch):
    root = os.path.join(scratch, "snap")
    v1 = spark.createDataFrame([("a", [1.0, 0.0])], "id string, features array<double>")
    v2 = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [1.0, 1.0])], "id string, features array<double>")
    first = save_snapshot(v1, [("tempo", 0.0, 1.0, 11, 1)], root)
    second = save_snapshot(v2, [("tempo", 0.0, 2.0, 11, 1)], root)
    vectors, stats = load_snapshot(spark, root)
    assert sorted(r.id for r in vectors.collect()) == ["a", "b"]
    assert stats.first().max_value == 2.0
    old, old_stats = load_snapshot(spark, root, first)
    assert [r.features for r in old.collect()] == [[1.0, 0.0]] and old_stats.first().max_value == 1.0
    assert first < second


def test_custom_title_scorer_runs_once_per_title(spark):
    titles = spark.createDataFrame([("good song",), ("bad",), (None,)], "track_name string")

    def scorer(batch: pd.Series) -> pd.DataFrame:
        # a made-up analyser: "good" is positive, "bad" negative
        pol = batch.fillna("").map(lambda t: 0.7 if "good" in t else (-0.4 if "bad" in t else 0.0))
        return pd.DataFrame({"polarity": pol, "subjectivity": pol.abs()})

    rows = {r.track_name: r for r in sentiment.score_titles_with(titles, scorer).collect()}
    assert rows["good song"].polarity_positive == 0.5 and rows["good song"].subjectivity_high == 0.3
    assert rows["bad"].polarity_negative == 0.5
    assert rows[None].polarity_neutral == 0.5 and rows[None].subjectivity_low == 0.3


def test_every_package_folder_is_a_regular_package():
    # executors import the package from a zip, which needs __init__.py files
    import cadenza

    root = os.path.dirname(cadenza.__file__)
    for folder, dirs, files in os.walk(root):
        dirs[:] = [d for d in dirs if d != "__pycache__"]
        if any(f.endswith(".py") for f in files):
            assert "__init__.py" in files, folder


def test_command_line_runs_a_job(spark, sf_dir, scratch):
    from cadenza.__main__ import job_names, main

    assert {"recommend", "rebuild_catalogue", "search_songs"} <= set(job_names())
    from cadenza.plans import jobs

    main(["decode_requests", sf_dir, f"{scratch}/decoded"])
    assert spark.read.parquet(f"{scratch}/decoded").count() == jobs.decode_requests(spark, sf_dir).count()


def test_partition_sizing_scales_with_input():
    from cadenza.session import sized_conf

    small = sized_conf(10 * 1024**2, executor_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = sized_conf(100 * 1024**4, executor_cores=8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert large["spark.sql.files.maxPartitionBytes"] == str(128 * 1024**2)
