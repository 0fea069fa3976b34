"""The vector snapshot: per-track feature vectors plus the statistics that
produced them, written as one versioned unit.

Layout under a snapshot root::

    versions/<version>/vectors   id, features array<double>
    versions/<version>/stats     feature, min_value, max_value, key_width, mode_width
    _commits                     version, committed_at (append-only)

A version becomes visible only when its row is appended to ``_commits``
after both tables are fully written, so readers switch from one complete
snapshot to the next atomically and never see vectors mixed with the
statistics of another fit.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import rows_from_driver

STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("key_width", T.LongType()),
        T.StructField("mode_width", T.LongType()),
    ]
)
VECTORS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
)
COMMITS_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("committed_at", T.LongType())]
)


def new_version() -> str:
    """An id for a new version; later ones sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a completely written version visible to readers of ``root``."""
    rows_from_driver(spark, [(version, time.time_ns())], COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def save_snapshot(vectors: DataFrame, stats_rows: list[tuple], root: str) -> str:
    """Write ``vectors`` and their fit statistics as a new version and commit it.

    ``stats_rows`` holds ``(feature, min_value, max_value, key_width,
    mode_width)`` tuples - a handful of rows, built from the one-row fit.
    Returns the version id.
    """
    spark = vectors.sparkSession
    version = new_version()
    base = f"{root}/versions/{version}"
    vectors.write.mode("overwrite").parquet(f"{base}/vectors")
    spark.createDataFrame(stats_rows, STATS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/stats")
    commit_version(spark, root, version)
    return version


def latest_version(spark: SparkSession, root: str) -> str:
    """The most recently committed version id."""
    row = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/_commits").agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return row[0]


def load_snapshot(spark: SparkSession, root: str, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(vectors, stats)`` of the latest (or the given) committed version."""
    version = version or latest_version(spark, root)
    base = f"{root}/versions/{version}"
    vectors = spark.read.schema(VECTORS_SCHEMA).parquet(f"{base}/vectors")
    stats = spark.read.schema(STATS_SCHEMA).parquet(f"{base}/stats")
    return vectors, stats
