"""The offline catalogue build.

    playlists --current versions--> entries --+--> playlist_tracks
    lexicon ----distinct titles, scored once--+          |
                                                      dedup per track_uri
    audio --quarantine--> complete --dedup per uri--> accepted --fit (one pass)
                                                         |          |
                                                         +--scale---+
                                                         |
                                     join on track_uri --+--> track_features
                                                               +--> song_info
                                                               +--> vector snapshot
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import audio as audio_ops
from cadenza.operators import catalogue as cat_ops
from cadenza.operators.playlists import current_playlists, flatten_tracks
from cadenza.operators.sentiment import distinct_titles, join_sentiment, score_titles
from cadenza.schemas import KEY_WIDTH, MODE_WIDTH, PLAYLIST_TRACKS_COLUMNS
from cadenza.sources.snapshot import load_snapshot, save_snapshot
from cadenza.sources.tables import write_table


def entries_with_sentiment(current: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Entries of already-current playlists with six sentiment features."""
    entries = flatten_tracks(current)
    scores = score_titles(distinct_titles(entries), lexicon)
    return join_sentiment(entries, scores).select(*PLAYLIST_TRACKS_COLUMNS)


def build_playlist_tracks(playlists: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Entries of each playlist's current version with six sentiment features."""
    return entries_with_sentiment(current_playlists(playlists), lexicon)


def write_playlist_tracks(spark: SparkSession, playlists: DataFrame, lexicon: DataFrame, out: "CatalogueOutput") -> DataFrame:
    """Write the current-playlist store, then the entry table derived from it.

    The store is read twice (distinct titles, and the entries the scores join
    back to), so writing it once replaces a second shuffle of the whole dump.
    Both tables are overwritten, so reruns are safe. Returns the entry table.
    """
    write_table(current_playlists(playlists), out.playlist_store)
    store = spark.read.parquet(out.playlist_store)
    write_table(entries_with_sentiment(store, lexicon), out.playlist_tracks)
    return spark.read.parquet(out.playlist_tracks)


@dataclass
class TrackFeatures:
    """Track features with the statistics they were scaled with."""

    table: DataFrame
    stats: audio_ops.FeatureStats

    def stats_rows(self) -> list[tuple]:
        return [
            (name, None if lo is None else float(lo), None if hi is None else float(hi), self.stats.key_width, self.stats.mode_width)
            for name, lo, hi in self.stats.bounds_rows()
        ]


def build_track_features(playlist_tracks: DataFrame, audio: DataFrame) -> TrackFeatures:
    """One row per catalogue track with its 27 features.

    The scaling bounds are fitted over all accepted audio records, also those
    of tracks in no playlist; tracks without an accepted record drop out.
    """
    accepted = audio_ops.accepted_audio(audio)
    stats = audio_ops.fit_feature_stats(accepted)
    scaled = audio_ops.scale_audio_features(accepted, stats, KEY_WIDTH, MODE_WIDTH)
    tracks = cat_ops.dedup_tracks(playlist_tracks)
    return TrackFeatures(cat_ops.join_audio_features(tracks, scaled), stats)


@dataclass
class CatalogueOutput:
    """Where one catalogue build wrote its tables, and the snapshot version
    it committed (set by :func:`rebuild_catalogue`)."""

    root: str
    version: str | None = None

    @property
    def playlist_store(self) -> str:
        return f"{self.root}/playlist_store"

    @property
    def playlist_tracks(self) -> str:
        return f"{self.root}/playlist_tracks"

    @property
    def track_features(self) -> str:
        return f"{self.root}/track_features"

    @property
    def feature_stats(self) -> str:
        return f"{self.root}/track_features_stats"

    @property
    def song_info(self) -> str:
        return f"{self.root}/song_info"

    @property
    def audio_rejects(self) -> str:
        return f"{self.root}/audio_rejects"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshot"


def rebuild_catalogue(
    spark: SparkSession,
    playlists: DataFrame,
    lexicon: DataFrame,
    audio: DataFrame,
    out: CatalogueOutput,
) -> DataFrame:
    """Run the whole offline build and return the vector snapshot read back.

    Writes playlist_tracks, the audio rejects, track_features with its fitted
    bounds, song_info and a new snapshot version. Every table is overwritten,
    so a rerun over the same input leaves the same tables. Each stage reads
    the previous stage's written table, which cuts the lineage.
    """
    entries = write_playlist_tracks(spark, playlists, lexicon, out)
    write_table(audio_ops.reject_incomplete_audio(audio), out.audio_rejects)
    features = build_track_features(entries, audio)
    write_table(features.table, out.track_features)
    spark.createDataFrame(features.stats_rows(), "feature string, min_value double, max_value double, "
                          "key_width bigint, mode_width bigint").coalesce(1).write.mode("overwrite").parquet(
        out.feature_stats
    )
    track_features = spark.read.parquet(out.track_features)
    write_table(cat_ops.project_song_info(track_features), out.song_info)
    out.version = save_snapshot(cat_ops.assemble_vectors(track_features), features.stats_rows(), out.snapshot)
    vectors, _ = load_snapshot(spark, out.snapshot, out.version)
    return vectors
