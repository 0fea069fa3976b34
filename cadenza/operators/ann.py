"""Approximate nearest neighbours through an inverted-list (IVF) index.

Cosine similarity ranks like Euclidean distance between unit vectors, so the
index clusters the unit-normalised track vectors with k-means (distributed,
MLlib) into about sqrt(tracks) lists. A profile is compared with the list
centroids, probes its nearest lists - adding lists until they hold at least
``min_candidates`` tracks - and is scored exactly only against the tracks of
those lists, with the same bounded co-group scorer as the exact search. The
work per request drops from every track to a few lists, at a small loss of
recall; every returned ``sim`` is the exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.similarity import rank_candidates, score_candidates
from cadenza.session import materialize

PROBE_FACTOR = 2.0  # each profile probes at least PROBE_FACTOR * sqrt(lists) lists
MIN_CANDIDATES = 128  # probe further lists until they hold this many tracks
FIRST_TRACKS = 4  # a profile's first lists hold at least this many times the tracks asked for
_ROWS = 256  # profiles compared with all lists at once


@dataclass
class IvfIndex:
    """Tracks assigned to lists, and one centroid per list."""

    tracks: DataFrame  # id, features, list_id
    centroids: DataFrame  # id (list id as text), features
    sizes: DataFrame  # list_id, size
    n_lists: int


def unit_vector(features: F.Column) -> F.Column:
    """The vector at length 1; one without length stays as it is."""
    norm = F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm == 0, features).otherwise(F.transform(features, lambda x: x / norm))


def build_ivf_index(vectors: DataFrame, n_lists: int | None = None, seed: int = 7, max_iter: int = 10) -> IvfIndex:
    """Cluster the catalogue into lists; only the centroids reach the driver."""
    n_tracks = vectors.count()
    n_lists = n_lists or max(1, round(math.sqrt(n_tracks)))
    unit = vectors.select("id", "features", array_to_vector(unit_vector(F.col("features"))).alias("v"))
    model = KMeans(
        k=n_lists, seed=seed, maxIter=max_iter, initMode="random", featuresCol="v", predictionCol="list_id"
    ).fit(unit)
    tracks = model.transform(unit).select("id", "features", F.col("list_id").cast("int").alias("list_id"))
    spark = vectors.sparkSession
    centroids = spark.createDataFrame(
        [(str(i), [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "id string, features array<double>",
    )
    sizes = tracks.groupBy("list_id").agg(F.count(F.lit(1)).alias("size"))
    return IvfIndex(tracks, centroids, sizes, len(model.clusterCenters()))


def save_index(index: IvfIndex, path: str) -> None:
    """Write the index as tables beside the snapshot it was built from."""
    index.tracks.write.mode("overwrite").parquet(f"{path}/tracks")
    index.centroids.coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
    index.sizes.coalesce(1).write.mode("overwrite").parquet(f"{path}/sizes")


def load_index(spark, path: str) -> IvfIndex:
    """Read a written index back; the list count comes from its centroids."""
    centroids = spark.read.parquet(f"{path}/centroids")
    return IvfIndex(
        spark.read.parquet(f"{path}/tracks"),
        centroids,
        spark.read.parquet(f"{path}/sizes"),
        centroids.count(),
    )


def _probing(index: IvfIndex, key: str, probe_factor: float, min_candidates: int, first: int, above_floor: bool) -> Callable:
    """For batches of profiles, their nearest lists, or with ``above_floor`` the further ones that they probe."""
    sizes = {r["list_id"]: r["size"] for r in index.sizes.collect()}
    lists = sorted((int(r["id"]), r["features"]) for r in index.centroids.collect() if int(r["id"]) in sizes)
    ids, held = np.array([i for i, _ in lists], np.int32), np.array([sizes[i] for i, _ in lists])
    centres = np.array([c for _, c in lists]).reshape(len(lists), -1)
    centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    n_probe = min(index.n_lists, max(1, math.ceil(probe_factor * math.sqrt(index.n_lists))))

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame) if len(ids) else 0, _ROWS):
                part = frame.iloc[start : start + _ROWS]
                profiles = np.vstack(part["profile"].to_numpy())
                sims = profiles @ centres.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-300)
                order = np.argsort(-np.round(sims, 9), axis=1, kind="stable")
                before = held[order].cumsum(axis=1) - held[order]
                probed = (np.arange(len(ids)) < n_probe) | (before < min_candidates)
                rows, places = np.nonzero(probed & ((before >= first) if above_floor else (before < first)))
                yield part.iloc[rows].assign(list_id=ids[order[rows, places]])

    return probe


def approx_candidates(
    index: IvfIndex,
    profiles: DataFrame,
    key: str,
    pool: int,
    probe_factor: float = PROBE_FACTOR,
    min_candidates: int = MIN_CANDIDATES,
) -> DataFrame:
    """``(key, id, sim)`` with each profile's best ``pool`` tracks of all lists it probes among them.

    A profile probes the nearest ``probe_factor * sqrt(lists)`` lists, and more
    until they hold ``min_candidates`` tracks. With about sqrt(tracks) lists, it
    scans a share of the catalogue that shrinks like tracks^-1/4. The nearest
    few lists come first. The last of the best tracks there is a floor, and the
    other lists give only tracks that reach it.
    """
    profiles = profiles.select(key, "profile")
    first = FIRST_TRACKS * pool

    def probing(some: DataFrame, above_floor: bool) -> DataFrame:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in some.schema) + ", list_id int"
        return some.mapInPandas(_probing(index, key, probe_factor, min_candidates, first, above_floor), schema)

    found = materialize(score_candidates(index.tracks, probing(profiles, False), key, pool=pool, group_col="list_id"))
    best = rank_candidates(found, key, pool).groupBy(key).agg(F.count("*").alias("n"), F.min("sim").alias("least"))
    floors = best.select(key, F.when(F.col("n") < pool, -2.0).otherwise(F.col("least")).alias("floor"))
    judged = materialize(profiles.join(floors, key))
    further = score_candidates(index.tracks, probing(judged, True), key, pool=pool, group_col="list_id", floor_col="floor")
    return found.unionByName(further)
