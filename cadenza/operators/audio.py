"""Audio-record operators: quarantine, dedup, fitting and scaling.

The scaler and encoder statistics come from one global aggregate (a single
pass computing all nine minima and maxima and the two widths). The one-row
result is the only thing that reaches the driver; it becomes literals in the
scaling expressions, so scaling is a narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cadenza.functions.vectors import min_max_scale, one_hot
from cadenza.schemas import AUDIO_FEATURES, KEY_COLUMNS, KEY_WIDTH, MODE_COLUMNS, MODE_WIDTH, SCALED_COLUMNS

# Fields of a fetched record that play no part in the features.
UNUSED_AUDIO_FIELDS = ["type", "track_href", "analysis_url", "duration_ms", "time_signature"]
DEDUP_ORDER = ["id", *AUDIO_FEATURES, "key", "mode"]


def _incomplete() -> F.Column:
    return F.greatest(*[(F.col(c).isNull() | F.isnan(c)).cast("int") for c in AUDIO_FEATURES]) == 1


def reject_incomplete_audio(audio: DataFrame) -> DataFrame:
    """Records with a null or NaN in any of the nine continuous features."""
    return audio.where(_incomplete())


def complete_audio(audio: DataFrame) -> DataFrame:
    """Records with all nine continuous features present."""
    return audio.where(~_incomplete())


def dedup_audio_features(audio: DataFrame) -> DataFrame:
    """One record per ``uri``: the smallest by id, the nine features, key and
    mode in that order (null smallest). Exact copies collapse, and of copies
    that differ in tempo the lower tempo stays. Partial aggregation runs before
    the shuffle, so a track fetched many times costs one row per partition."""
    return (
        audio.groupBy("uri")
        .agg(F.min(F.struct(*DEDUP_ORDER)).alias("r"))
        .select(F.col("r.id").alias("id"), "uri", *[F.col(f"r.{c}").alias(c) for c in DEDUP_ORDER[1:]])
    )


def accepted_audio(audio: DataFrame) -> DataFrame:
    """Complete records, one per ``uri``: the input of the scaling fit."""
    return dedup_audio_features(complete_audio(audio))


@dataclass(frozen=True)
class FeatureStats:
    """Fitted scaling bounds and one-hot widths."""

    bounds: dict  # feature -> (min, max)
    key_width: int | None
    mode_width: int | None

    def bounds_rows(self) -> list[tuple]:
        return [(name, *self.bounds[name]) for name in AUDIO_FEATURES]


def fit_stats_frame(accepted: DataFrame | GroupedData) -> DataFrame:
    """One row (one per group): min and max of each feature plus the largest key and mode."""
    aggs = []
    for c in AUDIO_FEATURES:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    aggs += [F.max("key").alias("key_width"), F.max("mode").alias("mode_width")]
    return accepted.agg(*aggs)


def fit_feature_stats(accepted: DataFrame) -> FeatureStats:
    """Fit the bounds and widths in one pass; only the one-row result is collected."""
    row = fit_stats_frame(accepted).first()
    return FeatureStats(
        bounds={c: (row[f"{c}_min"], row[f"{c}_max"]) for c in AUDIO_FEATURES},
        key_width=row["key_width"],
        mode_width=row["mode_width"],
    )


def feature_bounds(accepted: DataFrame) -> DataFrame:
    """Nine rows ``(feature, min_value, max_value)`` over the accepted records."""
    stats = fit_stats_frame(accepted)
    pairs = ", ".join(f"'{c}', `{c}_min`, `{c}_max`" for c in AUDIO_FEATURES)
    return stats.selectExpr(f"stack({len(AUDIO_FEATURES)}, {pairs}) as (feature, min_value, max_value)")


def category_sizes(accepted: DataFrame) -> DataFrame:
    """One row ``(key_width, mode_width)``: the largest key and mode seen.

    That is the one-hot width an encoder with default settings derives; a
    negative value never raises it.
    """
    return accepted.agg(
        F.greatest(F.max("key"), F.lit(0)).cast("bigint").alias("key_width"),
        F.greatest(F.max("mode"), F.lit(0)).cast("bigint").alias("mode_width"),
    )


def scale_audio_features(
    accepted: DataFrame,
    stats: FeatureStats,
    key_width: int = KEY_WIDTH,
    mode_width: int = MODE_WIDTH,
    weight: float = 0.5,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Min-max scale the nine features and one-hot encode key and mode.

    The widths are pinned (11 and 1 by default) so that every vector has the
    same length whatever the fitted widths are. Bounds that were fitted on no
    record are null. The columns of ``keep`` stay as they are.
    """
    scaled = [
        min_max_scale(F.col(c), F.lit(lo).cast("double"), F.lit(hi).cast("double")).alias(out)
        for (c, out) in zip(AUDIO_FEATURES, SCALED_COLUMNS)
        for lo, hi in [stats.bounds[c]]
    ]
    keys = [e.alias(n) for e, n in zip(one_hot("key", key_width, weight), KEY_COLUMNS)]
    modes = [e.alias(n) for e, n in zip(one_hot("mode", mode_width, weight), MODE_COLUMNS)]
    return accepted.select("id", "uri", *keep, *scaled, *keys, *modes)
