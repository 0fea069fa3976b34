"""Catalogue operators: tracks, track features, vectors and song info."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.schemas import KEY_COLUMNS, MODE_COLUMNS, SCALED_COLUMNS, SENTIMENT_COLUMNS, VECTOR_COLUMNS

TRACK_FEATURES_COLUMNS = [
    "id",
    "track_uri",
    "track_name",
    "artist_name",
    *SENTIMENT_COLUMNS,
    *SCALED_COLUMNS,
    *KEY_COLUMNS,
    *MODE_COLUMNS,
]


def dedup_tracks(playlist_tracks: DataFrame) -> DataFrame:
    """One row per ``track_uri`` with title, artist and sentiment features.

    The values come from the entry smallest by (track_name, artist_name),
    nulls first. The aggregate is partial before the shuffle, so a track that
    sits in a large share of playlists costs one row per partition.
    """
    order = ["track_name", "artist_name", *SENTIMENT_COLUMNS]
    return (
        playlist_tracks.groupBy("track_uri")
        .agg(F.min(F.struct(*order)).alias("r"))
        .select("track_uri", *[F.col(f"r.{c}").alias(c) for c in order])
    )


def join_audio_features(tracks: DataFrame, scaled_audio: DataFrame) -> DataFrame:
    """Inner join of tracks to their scaled audio record on ``track_uri = uri``.

    Both sides are already hash-partitioned on their key by their dedup, so the
    join adds no exchange of its own. Tracks without accepted audio drop out.
    """
    audio = scaled_audio.withColumnRenamed("uri", "track_uri")
    return tracks.join(audio, "track_uri", "inner").select(*TRACK_FEATURES_COLUMNS)


def assemble_vectors(track_features: DataFrame, columns: list[str] = VECTOR_COLUMNS) -> DataFrame:
    """Pack the feature columns into ``features array<double>``, one row per track id.

    Different track URIs can carry the same id; the smallest URI gives the vector.
    """
    packed = F.array(*[F.col(c).cast("double") for c in columns])
    return track_features.groupBy("id").agg(F.min_by(packed, "track_uri").alias("features"))


def project_song_info(track_features: DataFrame) -> DataFrame:
    """The narrow catalogue read by search and detailed replies."""
    return track_features.select("id", "track_name", "artist_name")


def popular_tracks(playlist_tracks: DataFrame, track_features: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` catalogue tracks in the most current playlists.

    A fallback list for requests without a known seed. Each playlist counts
    once per track; the count is a partial aggregate before its shuffle, so a
    track in a large share of playlists costs one row per partition. Ties are
    broken by id. ``(rank, id, track_uri, track_name, artist_name, playlists)``.
    """
    counts = (
        playlist_tracks.where(F.col("track_uri").isNotNull())
        .select("track_uri", "pid")
        .distinct()
        .groupBy("track_uri")
        .agg(F.count(F.lit(1)).alias("playlists"))
    )
    ranked = counts.join(track_features.select("id", "track_uri", "track_name", "artist_name"), "track_uri")
    w = Window.orderBy(F.col("playlists").desc(), F.col("id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(F.col("rank").cast("int").alias("rank"), "id", "track_uri", "track_name", "artist_name",
                F.col("playlists").cast("bigint").alias("playlists"))
    )
