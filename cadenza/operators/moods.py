"""Sorting tracks into moods by how they sound."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import materialize

MOODS = 20
#: Moods are settled when at most this share of the tracks lies nearer to another mood.
UNSETTLED = 0.002


def _nearest(centres: np.ndarray) -> Column:
    """``(mood, apart)``: the number of the nearest centre, from 1, and the squared distance to it."""

    @F.pandas_udf("mood int, apart double")
    def nearest(sound: pd.Series) -> pd.DataFrame:
        points = np.vstack(sound.to_numpy())
        apart = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
        return pd.DataFrame({"mood": apart.argmin(axis=1) + 1, "apart": apart.min(axis=1)})

    return nearest("sound")


def _means(assigned: DataFrame, width: int) -> pd.DataFrame:
    """One row per mood that has tracks: its centre, and its farthest sound."""
    centre = F.array(*(F.sum(F.col("sound")[i] * F.col("n")) / F.sum("n") for i in range(width)))
    return assigned.groupBy("near.mood").agg(centre.alias("centre"), F.max(F.struct("near.apart", "sound")).alias("far")).toPandas()


def group_by_mood(tracks: DataFrame, moods: int = MOODS, seed: int = 7) -> DataFrame:
    """``(id, mood)`` for ``tracks(id, sound)``, moods numbered from 1.

    k-means over the distinct sounds, each weighted by its tracks, goes on until
    hardly a track lies nearer to the mean of another mood than to that of its
    own. Tracks that sound the same share a mood, and no mood is empty: one that
    loses its tracks starts again from the track that fits its mood least. With
    no more distinct sounds than moods each is a mood. No tracks give no rows.
    """
    sounds = materialize(tracks.groupBy("sound").agg(F.count("*").alias("n")))
    if sounds.count() <= moods:
        numbered = sounds.select("sound", F.row_number().over(Window.orderBy("sound")).alias("mood"))
        return tracks.join(numbered, "sound").select("id", "mood")
    points = sounds.select(array_to_vector("sound").alias("features"), F.col("n").cast("double").alias("weight"))
    centres = np.array(KMeans(k=moods, seed=seed, maxIter=100, tol=1e-5, weightCol="weight").fit(points).clusterCenters())
    total = tracks.count()
    while True:
        assigned = sounds.withColumn("near", _nearest(centres))
        found = _means(assigned, centres.shape[1])
        centres = np.vstack(found["centre"].to_numpy())
        if len(found) < moods:
            outliers = sorted(found["far"], key=lambda far: far["apart"], reverse=True)[: moods - len(found)]
            centres = np.vstack([centres, *(far["sound"] for far in outliers)])
            continue
        # The means come in any order; `found` says whose they are.
        own = F.element_at(F.create_map(*(F.lit(int(x)) for pair in zip(found["mood"], range(1, moods + 1)) for x in pair)), F.col("near.mood"))
        moved = assigned.where(_nearest(centres)["mood"] != own).agg(F.sum("n")).first()[0] or 0
        if moved <= UNSETTLED * total:
            return tracks.join(assigned.select("sound", "near.mood"), "sound").select("id", "mood")
