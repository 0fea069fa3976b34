"""Moods are settled: tracks lie nearest to the centre of their own."""

from __future__ import annotations

import numpy as np

from cadenza.operators.moods import group_by_mood
from cadenza.plans import jobs
from cadenza.schemas import SCALED_COLUMNS, VECTOR_COLUMNS

SOUND = "id string, sound array<double>"


def test_moods_of_the_catalogue_are_settled(spark, sf_dir):
    mood = dict(map(tuple, jobs.group_tracks_by_mood(spark, sf_dir).collect()))
    vectors = jobs.export_track_vectors(spark, sf_dir).collect()
    places = [VECTOR_COLUMNS.index(name) for name in SCALED_COLUMNS]
    sounds = np.array([np.array(r.features)[places] for r in vectors])
    own = np.array([mood[r.id] for r in vectors]) - 1
    assert len(mood) == len(vectors) and set(own) == set(range(20))
    centres = np.array([sounds[own == m].mean(axis=0) for m in range(20)])
    apart = np.linalg.norm(sounds[:, None] - centres, axis=2)
    assert (apart[np.arange(len(own)), own] <= apart.min(axis=1) + 1e-9).mean() >= 0.99


def test_few_and_repeated_sounds(spark):
    tracks = spark.createDataFrame([(f"t{i}", [float(i % 3), 0.0]) for i in range(30)], SOUND)
    mood = dict(map(tuple, group_by_mood(tracks, 5).collect()))
    assert sorted(set(mood.values())) == [1, 2, 3] and all(mood[f"t{i}"] == mood[f"t{i % 3}"] for i in range(30))
    # Six sounds for five moods, and most tracks at one of them: no mood stays empty.
    tracks = spark.createDataFrame([(f"t{i}", [float(max(0, i - 1000)), 0.0]) for i in range(1006)], SOUND)
    assert group_by_mood(tracks, 5).select("mood").distinct().count() == 5
    assert group_by_mood(tracks.limit(0), 5).count() == 0
