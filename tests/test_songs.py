"""Tracks of one song are found over any number of steps."""

from __future__ import annotations

import unicodedata

import pytest

from cadenza.operators.songs import merge_same_songs
from cadenza.plans import jobs


def _songs(entries: list[tuple]) -> dict:
    """Plain union of ``(track_uri, artist_uri, track_name)``; every URI carries an id."""
    song = {uri: uri for uri, _, _ in entries}

    def top(uri):
        while song[uri] != uri:
            uri = song[uri]
        return uri

    first: dict = {}
    for uri, artist, title in entries:
        title = " ".join(unicodedata.normalize("NFC", (title or "").lower()).split())
        if artist is not None and title:
            a, b = sorted((top(uri), top(first.setdefault((artist, title), uri))))
            song[b] = a
    return {uri: top(uri) for uri in song}


def test_a_chain_of_titles_is_one_song(spark):
    """Made-up tracks: a chain of 40, spellings of one title, and tracks that match nothing."""
    chain = [(f"m:t:{(i * 17) % 40:02d}", "a", f"title {i + step}") for i in range(40) for step in (0, 1)]
    spelt = [("m:t:x1", "b", "Café  Noir "), ("m:t:x2", "b", "café noir"), ("m:t:x3", "b", "Café Noir - Live")]
    alone = [("m:t:y1", None, "t"), ("m:t:y2", None, "t"), ("m:t:y3", "c", " "), ("m:t:y4", "c", None), ("m:t:y4", "c", " ")]
    entries = chain + spelt + alone
    rows = spark.createDataFrame([*entries, ("m:t:", "a", "title 1"), (None, "a", "title 1")], "track_uri string, artist_uri string, track_name string")
    got = merge_same_songs(rows).collect()
    assert len(got) == len(_songs(entries)) and dict(map(tuple, got)) == _songs(entries)
    assert dict(map(tuple, got))["m:t:39"] == "m:t:00"
    assert merge_same_songs(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_songs_of_all_playlists(spark, request, folder):
    folder = request.getfixturevalue(folder)
    current = jobs.pl_ops.flatten_tracks(jobs.current_playlists(spark, folder))
    entries = current.where(jobs.pl_ops.extract_track_id("track_uri").isNotNull()).select("track_uri", "artist_uri", "track_name")
    got = jobs.merge_same_songs(spark, folder).collect()
    expected = _songs([tuple(r) for r in entries.distinct().collect()])
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected
