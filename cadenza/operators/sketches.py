"""Distinct tracks and artists of a dump that grows file by file.

Each file is read once and leaves two HyperLogLog sketches of 16 KB at most.
The union of sketches estimates the distinct values of any files together, so
a new file changes the estimate without reading the earlier ones. A union
ignores repeats: storing a file's sketches twice does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: 2^14 registers give a standard error of 0.8%.
LOG_REGISTERS = 14
SKETCHES = "slice_file string, tracks binary, artists binary"


def file_sketches(playlists: DataFrame) -> DataFrame:
    """``(slice_file, tracks, artists)``: the sketches of each dump file; files without entries have none."""
    entries = playlists.select("slice_file", F.explode("tracks").alias("t"))
    return entries.groupBy("slice_file").agg(
        F.hll_sketch_agg("t.track_uri", LOG_REGISTERS).alias("tracks"),
        F.hll_sketch_agg("t.artist_uri", LOG_REGISTERS).alias("artists"),
    )


def store_sketches(new_playlists: DataFrame, path: str) -> None:
    """Add the sketches of newly arrived playlists to those kept under ``path``."""
    file_sketches(new_playlists).write.mode("append").parquet(path)


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    """All sketches kept under ``path``, one row or more per file."""
    return spark.read.schema(SKETCHES).parquet(path)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """One row ``(approx_tracks, approx_artists)`` for all files together; 0 without files."""
    return sketches.agg(
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("double").alias(f"approx_{c}") for c in ("tracks", "artists"))
    )


def dump_growth(sketches: DataFrame) -> DataFrame:
    """What each dump file adds, in order of file names (null first).

    ``approx_tracks`` and ``approx_artists`` count the distinct values of all
    files up to this one, ``new_tracks`` and ``new_artists`` how many of them no
    earlier file had. One task goes through the sketches, one row per file.
    """
    both = ("tracks", "artists")
    merged = sketches.groupBy("slice_file").agg(*(F.hll_union_agg(c).alias(c) for c in both))
    order = Window.orderBy("slice_file")
    so_far = merged.select("slice_file", *(F.hll_sketch_estimate(F.hll_union_agg(c).over(order)).alias(f"approx_{c}") for c in both))
    added = [(F.col(f"approx_{c}") - F.coalesce(F.lag(f"approx_{c}").over(order), F.lit(0))).alias(f"new_{c}") for c in both]
    return so_far.select("*", *added)
