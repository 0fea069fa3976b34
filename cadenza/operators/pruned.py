"""The most similar tracks, exactly, without scoring every pair.

The catalogue lies in lists of similar tracks (see :mod:`cadenza.operators.ann`).
Between unit vectors ``|q - t|^2 = 2 - 2 cos``, and a track is at most its list's
radius away from the list's centre. So no track of a list is more similar to a
profile than ``1 - (|q - centre| - radius)^2 / 2``.

Each profile first meets its nearest lists. The last of its best matches there is
a floor, and every list that can't exceed the floor is left out unread. The others
are scored, so the result is that of the full scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ann import FIRST_TRACKS, IvfIndex, unit_vector
from cadenza.operators.similarity import rank_candidates, score_candidates
from cadenza.session import materialize

#: Allowance for rounding, in similarity; it only lets more lists in.
SLACK = 1e-7
#: Beyond this share of all pairs the full scan takes less, as it sends each profile only
#: to a few large chunks of the catalogue instead of to all those lists.
WORTHWHILE = 0.03
_JUDGED = 1_000  # profiles that the share is estimated from, about
_ROWS = 256  # profiles compared with all lists at once


def list_reach(index: IvfIndex) -> pd.DataFrame:
    """One row per list that holds tracks: ``list_id, centre, radius, size``.

    There are about as many lists as the square root of the tracks, so they fit
    on the driver, as the centres did when the index was built.
    """
    centres = index.centroids.select(F.col("id").cast("int").alias("list_id"), F.col("features").alias("centre"))
    apart = F.aggregate(
        F.zip_with(unit_vector(F.col("features")), "centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b
    )
    found = index.tracks.join(centres, "list_id").groupBy("list_id")
    return found.agg(F.first("centre").alias("centre"), F.sqrt(F.max(apart)).alias("radius"), F.count("*").alias("size")).toPandas()


def _reaching(lists: pd.DataFrame, key: str, pool: int, above_floor: bool) -> Callable:
    centres = np.vstack(lists["centre"].to_numpy())
    radii, sizes, ids = (lists[c].to_numpy() for c in ("radius", "size", "list_id"))

    def choose(profiles: np.ndarray, floors: np.ndarray | None) -> np.ndarray:
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        unit = profiles / np.where(norms == 0, 1, norms)
        squares = (unit**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * unit @ centres.T
        gaps = np.sqrt(np.maximum(squares, 0))
        order = np.argsort(gaps, axis=1, kind="stable")
        held = sizes[order]
        first = np.zeros(gaps.shape, dtype=bool)
        np.put_along_axis(first, order, held.cumsum(axis=1) - held < FIRST_TRACKS * pool, axis=1)
        if floors is None:
            return first
        most = 1 - np.maximum(gaps - radii, 0) ** 2 / 2
        return (most >= floors[:, None] - SLACK) & ~first

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _ROWS):
                part = frame.iloc[start : start + _ROWS]
                chosen = choose(np.vstack(part["profile"].to_numpy()), part["floor"].to_numpy() if above_floor else None)
                rows, columns = np.nonzero(chosen)
                met = part[[key, "profile"]].iloc[rows]
                yield met.assign(list_id=ids[columns])

    return reach


def lists_to_score(lists: pd.DataFrame, profiles: DataFrame, key: str, pool: int, above_floor: bool = False) -> DataFrame:
    """``(key, profile, list_id)``: each profile's nearest lists or, with ``above_floor``,
    all further ones that can hold a track as similar as its ``floor``."""
    columns = [key, "profile", *(["floor"] if above_floor else [])]
    schema = f"`{key}` {profiles.schema[key].dataType.simpleString()}, profile array<double>, list_id int"
    return profiles.select(*columns).mapInPandas(_reaching(lists, key, pool, above_floor), schema)


def pruned_candidates(index: IvfIndex, profiles: DataFrame, key: str, pool: int, worthwhile: float = WORTHWHILE) -> DataFrame:
    """``(key, id, sim)`` with every profile's best ``pool`` tracks of the whole catalogue among them.

    Where more than ``worthwhile`` of all pairs would be left to score, all are
    scored, since every profile is sent once to each of its lists.

    An empty catalogue gives no rows; a profile without length has similarity 0
    with every track, as in the full scan.
    """
    lists = list_reach(index)
    if lists.empty:
        return score_candidates(index.tracks, profiles, key, pool=pool)
    near = materialize(lists_to_score(lists, profiles, key, pool))
    found = materialize(score_candidates(index.tracks, near, key, pool=pool, group_col="list_id"))
    best = rank_candidates(found, key, pool).groupBy(key).agg(F.count("*").alias("n"), F.min("sim").alias("least"))
    floors = best.select(key, F.when(F.col("n") < pool, -1.0).otherwise(F.col("least")).alias("floor"))
    judged = materialize(profiles.join(floors, key))
    some = judged.where(F.pmod(F.xxhash64(key), F.lit(max(1, judged.count() // _JUDGED))) == 0)
    left = lists_to_score(lists, some, key, pool, above_floor=True).join(index.sizes, "list_id").agg(F.sum("size")).first()[0] or 0
    if left > worthwhile * some.count() * int(lists["size"].sum()):
        return score_candidates(index.tracks, profiles, key, pool=pool)
    further = materialize(lists_to_score(lists, judged, key, pool, above_floor=True))
    return found.unionByName(score_candidates(index.tracks, further, key, pool=pool, group_col="list_id"))
