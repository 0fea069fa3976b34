"""Playlist dump operators: versions, flattening and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import extract_track_id
from cadenza.schemas import ENTRY_FIELDS, PLAYLIST_FIELDS, PLAYLISTS


def current_playlists(playlists: DataFrame) -> DataFrame:
    """One row per ``pid``: its version with the greatest ``modified_at``.

    Rows equal in ``pid`` and ``modified_at`` are copies of one export, so
    exact repeats collapse. A late-arriving older version never replaces a
    newer one, and the result does not depend on input order. The aggregate
    is partial (map-side) before the shuffle on ``pid``.
    """
    cols = [c for c in PLAYLISTS.fieldNames() if c != "pid"]
    return (
        playlists.groupBy("pid")
        .agg(F.max_by(F.struct(*cols), F.col("modified_at")).alias("v"))
        .select("pid", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def merge_playlists(store: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert an increment of exported playlists into a playlist store.

    Keyed by ``pid``; the greater ``modified_at`` wins, equal versions are the
    same export. Merging increments in any order gives the same store.
    """
    cols = PLAYLISTS.fieldNames()
    return current_playlists(store.select(*cols).unionByName(increment.select(*cols)))


def flatten_tracks(playlists: DataFrame) -> DataFrame:
    """One row per playlist entry with six playlist fields and the track fields.

    Every input row counts, repeats and superseded versions included. Empty or
    null track lists give no rows. Values are copied unchanged.
    """
    return playlists.select(
        *[F.col(src).alias(out) for src, out in PLAYLIST_FIELDS],
        F.explode("tracks").alias("t"),
    ).select(
        *[out for _, out in PLAYLIST_FIELDS],
        *[F.col(f"t.{name}").alias(name) for name in ENTRY_FIELDS],
    )


def track_ids(playlists: DataFrame) -> DataFrame:
    """Distinct non-null track URIs of every entry, with their bare id."""
    uris = playlists.select(F.explode("tracks.track_uri").alias("track_uri")).where(
        F.col("track_uri").isNotNull()
    )
    return uris.distinct().select("track_uri", extract_track_id("track_uri").alias("id"))


def invalid_track_uris(entries: DataFrame) -> DataFrame:
    """Entries whose URI is null or carries no trailing track id."""
    return entries.where(extract_track_id("track_uri").isNull()).select("pid", "pos", "track_uri")


def validate_playlist_counts(current: DataFrame) -> DataFrame:
    """Current playlists whose declared totals disagree with their track list.

    Actual values come from the tracks array (empty when null): element count,
    sum of entry durations (nulls skipped), distinct artist and album URIs.
    """
    tracks = F.coalesce(F.col("tracks"), F.array())
    actual = current.select(
        "pid",
        "num_tracks",
        F.size(tracks).cast("bigint").alias("actual_tracks"),
        "duration_ms",
        F.aggregate(
            tracks, F.lit(0).cast("bigint"), lambda acc, t: acc + F.coalesce(t["duration_ms"], F.lit(0).cast("bigint"))
        ).alias("actual_duration_ms"),
        "num_artists",
        F.size(F.array_distinct(F.filter(F.transform(tracks, lambda t: t["artist_uri"]), lambda u: u.isNotNull())))
        .cast("bigint")
        .alias("actual_artists"),
        "num_albums",
        F.size(F.array_distinct(F.filter(F.transform(tracks, lambda t: t["album_uri"]), lambda u: u.isNotNull())))
        .cast("bigint")
        .alias("actual_albums"),
    )
    stale = (
        (F.col("num_tracks") != F.col("actual_tracks"))
        | (F.col("duration_ms") != F.col("actual_duration_ms"))
        | (F.col("num_artists") != F.col("actual_artists"))
        | (F.col("num_albums") != F.col("actual_albums"))
    )
    return actual.where(stale)
