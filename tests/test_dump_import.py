"""Importing dump files: whole files or nothing, and the same table however often."""

from __future__ import annotations

import json
import os

from cadenza.sources.dump_import import import_playlist_files, imported_playlists, rejected_files


def test_whole_files_or_nothing(spark, scratch):
    """The playlists here are invented; two of the files are damaged on purpose."""
    track = {"pos": 0, "track_uri": "x:1", "track_name": " A\tb\u0001\u2028🎵"}
    lists = [{"pid": 1, "name": "a\r\nb", "tracks": [track]}, {"pid": 2, "name": "", "tracks": None, "slice_file": "other"}, {"pid": 3, "tracks": []}]
    whole = json.dumps({"playlists": lists}, indent=2)
    files = {"whole.json": whole, "half.json": whole[: len(whole) // 2], "text.json": "no json", "none.json": '{"playlists": []}', "sub/more.json": whole}
    os.makedirs(f"{scratch}/dump/sub")
    for name, text in files.items():
        with open(f"{scratch}/dump/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    first = import_playlist_files(spark, f"{scratch}/dump", f"{scratch}/table")
    for _ in range(2):
        got = imported_playlists(spark, f"{scratch}/table").collect()
        rows = sorted((r["pid"], r["slice_file"], r["name"], r["tracks"] and len(r["tracks"])) for r in got if r["pid"] != 3)
        assert rows == [(1, "more.json", "a\r\nb", 1), (1, "whole.json", "a\r\nb", 1), (2, "other", "", None), (2, "other", "", None)]
        assert [r["tracks"] for r in got if r["pid"] == 3] == [[], []]
        assert {r["tracks"][0]["track_name"] for r in got if r["pid"] == 1} == {track["track_name"]}
        assert sorted(r["slice_file"] for r in rejected_files(spark, f"{scratch}/table").collect()) == ["half.json", "text.json"]
        import_playlist_files(spark, f"{scratch}/dump", f"{scratch}/table")
    assert imported_playlists(spark, f"{scratch}/table", first).count() == 6
