"""Stored sketches estimate distinct tracks without reading earlier files again."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadenza.operators import sketches
from cadenza.plans import jobs
from cadenza.schemas import PLAYLISTS


def _exact(playlists, column: str) -> int:
    return playlists.select(F.explode(f"tracks.{column}").alias("x")).where("x is not null").distinct().count()


def _near(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_each_file_updates_the_estimate(spark, sf_dir, scratch):
    playlists = spark.read.parquet(f"{sf_dir}/playlists.parquet")
    files = sorted(r[0] for r in playlists.select("slice_file").distinct().collect())
    growth = {r.slice_file: r for r in jobs.dump_growth(spark, sf_dir).collect()}
    for i, name in enumerate(files):
        new = playlists.where(F.col("slice_file") == name)
        for _ in range(2):  # storing a file again changes nothing
            sketches.store_sketches(new, scratch + "/sketches")
        row = sketches.estimate_distinct(sketches.stored_sketches(spark, scratch + "/sketches")).first()
        so_far = playlists.where(F.col("slice_file").isin(files[: i + 1]))
        assert _near(row.approx_tracks, _exact(so_far, "track_uri"))
        assert _near(row.approx_artists, _exact(so_far, "artist_uri"))
        assert growth[name].approx_tracks == row.approx_tracks and growth[name].approx_artists == row.approx_artists
    assert sum(r.new_tracks for r in growth.values()) == growth[files[-1]].approx_tracks


def test_no_playlists(spark):
    empty = sketches.file_sketches(spark.createDataFrame([], PLAYLISTS))
    assert tuple(sketches.estimate_distinct(empty).first()) == (0.0, 0.0)
    assert sketches.dump_growth(empty).count() == 0
