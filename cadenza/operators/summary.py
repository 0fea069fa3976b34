"""Size reports over the dump, the catalogue and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps each
# estimate well inside a 5% error bound.
APPROX_RSD = 0.01


def catalogue_summary(
    current: DataFrame,
    entries: DataFrame,
    track_features: DataFrame,
    audio: DataFrame,
    requests: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """One row of counts: each input is reduced to ``(metric, value)`` rows and
    the handful of rows is pivoted into columns."""
    parts = [
        current.select(F.lit("playlists").alias("metric"), F.lit(1).alias("n")),
        entries.select(F.lit("entries").alias("metric"), F.lit(1).alias("n")),
        track_features.select(F.lit("featured_tracks").alias("metric"), F.lit(1).alias("n")),
        audio.select(F.lit("audio_records").alias("metric"), F.lit(1).alias("n")),
        requests.select(F.lit("requests").alias("metric"), F.lit(1).alias("n")),
        rejected.select(F.lit("rejected_messages").alias("metric"), F.lit(1).alias("n")),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("metric").agg(F.count("n").alias("value"))
    distinct = entries.where(F.col("track_uri").isNotNull()).select("track_uri").distinct().agg(
        F.count(F.lit(1)).alias("value")
    ).select(F.lit("distinct_tracks").alias("metric"), "value")
    metrics = ["playlists", "entries", "distinct_tracks", "featured_tracks", "audio_records", "requests",
               "rejected_messages"]
    return (
        counts.unionByName(distinct)
        .groupBy()
        .pivot("metric", metrics)
        .agg(F.first("value"))
        .select(*[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
    )


def approx_distinct_tracks(playlists: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct track and artist URIs over every entry of the dump.

    One pass with mergeable sketches; nothing is shuffled but the sketches.
    """
    entries = playlists.select(F.explode("tracks").alias("t"))
    return entries.agg(
        F.approx_count_distinct("t.track_uri", rsd).cast("double").alias("approx_tracks"),
        F.approx_count_distinct("t.artist_uri", rsd).cast("double").alias("approx_artists"),
    )
