"""Damaged, malformed and repeated inputs, with results written by hand."""

from __future__ import annotations

import json
import os

from cadenza.functions.messages import decode_first_entry
from cadenza.functions.text import extract_track_id
from cadenza.operators.replies import attach_song_info
from cadenza.plans import jobs
from cadenza.sources.tables import damaged_playlist_files


def test_only_whole_json_objects_decode(spark):
    # Bodies made up for this test.
    bodies = {
        '{"r1": ["a"]}': "r1",
        ' {"r1": ["a"], "r2": 1} ': "r1",
        "{'r1': ['a']}": None,
        '{"r2": ["a"]} junk': None,
        '{"r6": ["a"]}]': None,
        '{"r6": ["a"]}}': None,
        '{"r7": ["a"]}, {"r8": []}': None,
        '{"r9": ["a"': None,
        "[]": None,
        "": None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", decode_first_entry("body")["key"].alias("key"))
    assert {r["body"]: r["key"] for r in rows.collect()} == bodies


def test_track_id_ends_the_uri(spark):
    uris = {"a:b:xy_1": "xy_1", "a:b:xy\n": None, "x‿y": "y", "a:b:": None, "a:é9": "é9"}
    rows = spark.createDataFrame([(u,) for u in uris], "uri string").select("uri", extract_track_id("uri").alias("id"))
    assert {r["uri"]: r["id"] for r in rows.collect()} == uris


def test_repeated_song_ids_keep_one_row_per_result(spark):
    songs = spark.createDataFrame([("a", "B", "y"), ("a", "A", "z"), ("a", "A", "x")], "id string, track_name string, artist_name string")
    results = spark.createDataFrame([("a", 1), ("b", 2)], "id string, rank int")
    assert sorted(map(tuple, attach_song_info(results, songs).collect())) == [("a", 1, "A", "x"), ("b", 2, None, None)]


def test_truncated_dump_file_is_reported(spark, scratch):
    whole = json.dumps({"playlists": [{"pid": 1, "name": "n", "tracks": []}]})
    for name, text in (("a.json", whole), ("b.json", whole[:-20])):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    assert [r["slice_file"] for r in damaged_playlist_files(spark, scratch).collect()] == ["b.json"]


def test_streams_read_a_table_stored_as_a_folder(spark, sf_dir, scratch):
    for name in os.listdir(sf_dir):
        if name != "search_requests.parquet":
            os.symlink(os.path.join(sf_dir, name), os.path.join(scratch, name))
    spark.read.parquet(f"{sf_dir}/search_requests.parquet").repartition(3).write.parquet(f"{scratch}/search_requests.parquet")
    as_rows = lambda folder: sorted(map(str, jobs.stream_search_songs(spark, folder).collect()))
    assert as_rows(scratch) == as_rows(sf_dir)
