"""Which tracks are the same song under several URIs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.functions.text import extract_track_id
from cadenza.operators.components import smallest_linked
from cadenza.session import materialize


@F.pandas_udf(StringType())
def plain_title(title: pd.Series) -> pd.Series:
    """A title in lower case with composed accents and single spaces; null if blank."""
    return title.map(lambda t: " ".join(unicodedata.normalize("NFC", t.lower()).split()) or None, na_action="ignore")


def merge_same_songs(entries: DataFrame) -> DataFrame:
    """``(track_uri, song_uri)`` for every track of ``entries(track_uri, artist_uri, track_name)``.

    Tracks with the same artist and title are one song, over any number of steps;
    its URI is the smallest of them. A missing artist or title matches nothing.
    URIs without an id are left out.

    Every track is linked with the smallest URI of its artist and title.
    """
    named = entries.where(extract_track_id("track_uri").isNotNull()).select("track_uri", "artist_uri", "track_name").distinct()
    titled = materialize(named.select("track_uri", "artist_uri", plain_title("track_name").alias("title")).distinct())
    held = titled.where("artist_uri is not null and title is not null")
    first = held.groupBy("artist_uri", "title").agg(F.min("track_uri").alias("first"))
    links = held.join(first, ["artist_uri", "title"]).select(F.col("track_uri").alias("a"), F.col("first").alias("b"))
    songs = smallest_linked(links).select(F.col("value").alias("track_uri"), F.col("smallest").alias("song_uri"))
    tracks = titled.select("track_uri").distinct()
    return tracks.join(songs, "track_uri", "left").select("track_uri", F.coalesce("song_uri", "track_uri").alias("song_uri"))
