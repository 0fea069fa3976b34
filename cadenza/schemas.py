"""Declared schemas and the fixed column lists of the feature vector."""

from __future__ import annotations

from pyspark.sql import types as T

TRACK_ENTRY = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("album_uri", T.StringType()),
        T.StructField("artist_uri", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("album_name", T.StringType()),
    ]
)

PLAYLISTS = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("collaborative", T.StringType()),
        T.StructField("modified_at", T.LongType()),
        T.StructField("num_tracks", T.LongType()),
        T.StructField("num_albums", T.LongType()),
        T.StructField("num_followers", T.LongType()),
        T.StructField("num_edits", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("num_artists", T.LongType()),
        T.StructField("slice_file", T.StringType()),
        T.StructField("tracks", T.ArrayType(TRACK_ENTRY)),
    ]
)

# The nine continuous audio features, in vector order.
AUDIO_FEATURES = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
]

AUDIO_RECORD = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("uri", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in AUDIO_FEATURES]
    + [
        T.StructField("key", T.LongType()),
        T.StructField("mode", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("track_href", T.StringType()),
        T.StructField("analysis_url", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("time_signature", T.LongType()),
    ]
)

IMAGE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("height", T.LongType()),
        T.StructField("width", T.LongType()),
    ]
)

TRACK_DETAILS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField(
            "album",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("release_date", T.StringType()),
                    T.StructField("images", T.ArrayType(IMAGE)),
                ]
            ),
        ),
    ]
)

RECOMMEND_REQUESTS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
    ]
)

TABLES = {
    "playlists": PLAYLISTS,
    "audio_features": AUDIO_RECORD,
    "track_details": TRACK_DETAILS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# Playlist-level fields carried onto every entry, as (source, output) names.
PLAYLIST_FIELDS = [
    ("pid", "pid"),
    ("name", "playlist_name"),
    ("num_followers", "num_followers"),
    ("num_tracks", "num_tracks"),
    ("duration_ms", "playlist_duration_ms"),
    ("num_artists", "num_artists"),
]

# Track-level fields of an entry, in output order.
ENTRY_FIELDS = [
    "pos",
    "track_uri",
    "track_name",
    "artist_name",
    "artist_uri",
    "album_uri",
    "album_name",
    "duration_ms",
]

SENTIMENT_COLUMNS = [
    "subjectivity_low",
    "subjectivity_medium",
    "subjectivity_high",
    "polarity_negative",
    "polarity_neutral",
    "polarity_positive",
]

SCALED_COLUMNS = [f"{name}_scaled" for name in AUDIO_FEATURES]

# Musical key has 12 pitch classes and mode 2 values; like a one-hot encoder
# that drops its last category, the vector keeps 11 key slots and 1 mode slot.
KEY_WIDTH = 11
MODE_WIDTH = 1
KEY_COLUMNS = [f"key{i}" for i in range(KEY_WIDTH)]
MODE_COLUMNS = [f"mode{i}" for i in range(MODE_WIDTH)]

VECTOR_COLUMNS = SENTIMENT_COLUMNS + SCALED_COLUMNS + KEY_COLUMNS + MODE_COLUMNS
VECTOR_WIDTH = len(VECTOR_COLUMNS)  # 27

PLAYLIST_TRACKS_COLUMNS = [out for _, out in PLAYLIST_FIELDS] + ENTRY_FIELDS + SENTIMENT_COLUMNS
