"""Import of the original playlist dump, file by file, into a table.

Each import writes a new version of the table and then makes it visible, so a
stopped import changes nothing and repeating one adds nothing. A file counts as
a whole: one that is cut short or is not JSON adds no rows and is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import PLAYLISTS
from cadenza.sources.snapshot import commit_version, latest_version, new_version

_FILE = T.StructType([T.StructField("playlists", T.ArrayType(PLAYLISTS)), T.StructField("unread", T.StringType())])
_STORED = T.StructType([*PLAYLISTS.fields, T.StructField("damaged", T.BooleanType())])


def import_playlist_files(spark: SparkSession, dump: str, root: str) -> str:
    """Replace the table under ``root`` by what the JSON files of ``dump`` hold; returns its version.

    Each file is one document ``{"playlists": [...]}`` and is read once, with
    its subfolders' files. A playlist that doesn't name its ``slice_file`` gets the
    name of its file. A file without playlists adds none and is not damaged.
    """
    files = spark.read.schema(_FILE).options(multiLine=True, recursiveFileLookup=True, columnNameOfCorruptRecord="unread").json(dump)
    damaged = F.col("unread").isNotNull() | F.col("playlists").isNull()
    rows = files.select(
        damaged.alias("damaged"), F.col("_metadata.file_name").alias("file"), F.explode_outer(F.when(~damaged, F.col("playlists"))).alias("p")
    ).where("damaged or p is not null")
    named = F.coalesce("p.slice_file", "file").alias("slice_file")
    columns = [named if name == "slice_file" else F.col(f"p.{name}") for name in PLAYLISTS.fieldNames()]
    version = new_version()
    rows.select(*columns, "damaged").write.partitionBy("damaged").parquet(f"{root}/versions/{version}")
    commit_version(spark, root, version)
    return version


def _stored(spark: SparkSession, root: str, version: str | None, damaged: bool) -> DataFrame:
    rows = spark.read.schema(_STORED).parquet(f"{root}/versions/{version or latest_version(spark, root)}")
    return rows.where(F.col("damaged") == damaged).drop("damaged")


def imported_playlists(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The playlists of the last (or the given) import."""
    return _stored(spark, root, version, False)


def rejected_files(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """``slice_file`` of each file that the import left out because it is damaged."""
    return _stored(spark, root, version, True).select("slice_file")
