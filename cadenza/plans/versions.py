"""Catalogue versions that outlive the application that built them.

Each build writes its tables into a folder of its own and is then entered in
a small commit table, all beneath the shared checkpoint folder. An entry names
the state of the input files, so that any later application finds the version
built from the present input and serves it without a build. A build that
stopped halfway has no entry and is never served.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.catalogue import CatalogueOutput, rebuild_catalogue
from cadenza.session import checkpoint_root, run_folder
from cadenza.sources.snapshot import load_snapshot
from cadenza.sources.tables import read_tables

INPUTS = ("playlists", "sentiment_lexicon", "audio_features")
#: Part of every input state; raise it when the build's rules change.
RULES = 1
_COMMITS = "input string, root string, version string, committed_at long"


def input_state(spark: SparkSession, data_dir: str, variant: str = "") -> str:
    """A text that changes when a file of the input tables is added, replaced or removed.

    Lists the files with their sizes and times and reads none of them.
    ``variant`` sets apart builds that use a chosen part of the same files.
    """
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/{name}.parquet")
        .select("path", "length", "modificationTime")
        for name in INPUTS
    ]
    row = reduce(DataFrame.unionAll, files).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    return f"{RULES}:{data_dir.rstrip('/')}:{variant}:{row[0]}:{row[1]}"


def _commits(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/cadenza/catalogue-commits"


def find_version(spark: SparkSession, state: str) -> CatalogueOutput | None:
    """The newest complete version built from this input state, if its tables are still there."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(_commits(spark))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing built yet
    newest = commits.where(F.col("input") == state).agg(F.max_by(F.struct("root", "version"), "committed_at")).first()[0]
    return CatalogueOutput(newest["root"], newest["version"]) if newest and _is_stored(spark, newest["root"], newest["version"]) else None


def _is_stored(spark: SparkSession, root: str, version: str) -> bool:
    try:
        load_snapshot(spark, CatalogueOutput(root).snapshot, version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def build_version(spark: SparkSession, data_dir: str, state: str, audio: DataFrame | None = None) -> CatalogueOutput:
    """Build a new version, from ``audio`` instead of all audio records if given, and commit it."""
    tables = read_tables(spark, data_dir, *INPUTS)
    out = CatalogueOutput(run_folder(spark, "catalogue"))
    records = tables["audio_features"] if audio is None else audio
    rebuild_catalogue(spark, tables["playlists"], tables["sentiment_lexicon"], records, out)
    entry = spark.createDataFrame([(state, out.root, out.version, time.time_ns())], _COMMITS)
    entry.coalesce(1).write.mode("append").parquet(_commits(spark))
    return out


def catalogue_version(
    spark: SparkSession, data_dir: str, audio: DataFrame | None = None, variant: str = ""
) -> CatalogueOutput:
    """The stored version of the present input, built first if there is none.

    Give every choice of ``audio`` records a ``variant`` name of its own.
    """
    state = input_state(spark, data_dir, variant)
    return find_version(spark, state) or build_version(spark, data_dir, state, audio)


def compare_versions(spark: SparkSession, old: CatalogueOutput, new: CatalogueOutput, tolerance: float = 1e-9) -> DataFrame:
    """Tracks that ``new`` adds, removes or moves: ``(id, change, shift)``.

    ``shift`` is the largest difference in any feature of a track that moved by
    more than ``tolerance``; it is null for added and removed tracks.
    """
    before, after = (
        load_snapshot(spark, v.snapshot, v.version)[0].withColumnRenamed("features", name)
        for v, name in ((old, "before"), (new, "after"))
    )
    shift = F.array_max(F.zip_with("before", "after", lambda a, b: F.abs(a - b)))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("moved")
    both = before.join(after, "id", "full").select("id", change.alias("change"), shift.alias("shift"))
    return both.where((F.col("change") != "moved") | (F.col("shift") > tolerance))
