"""Scans and sinks for the recommender's tables.

Every scan uses a declared schema so that no inference pass runs over the raw
data, and every sink is plain ``DataFrameWriter`` configuration: Parquet by
default, any other connector by passing its format and options.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cadenza.schemas import PLAYLISTS, TABLES


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one table. ``schema`` skips inference; Parquet by default."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the named recommender tables from ``<data_dir>/<name>.parquet``."""
    return {
        name: read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES.get(name))
        for name in names
    }


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write a table. Derived tables use ``overwrite`` so reruns are safe;
    harvested records use ``append`` so repeated runs keep every copy."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def rows_from_driver(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table of ``rows``, sent as Arrow data, so that no executor starts a Python worker for it."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        pa.array([list(v.items()) if isinstance(v, dict) else v for v in values], kind.type)
        for values, kind in zip(zip(*rows), to_arrow_schema(fields))
    ]
    return spark.createDataFrame(pa.table(columns, fields.fieldNames()), fields)


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table that the planner knows to be empty, so that joins with it cost nothing."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


# A playlist dump file is one JSON document ``{"playlists": [...]}``.
PLAYLIST_FILE = T.StructType(
    [
        T.StructField(
            "playlists",
            T.ArrayType(T.StructType([f for f in PLAYLISTS.fields if f.name != "slice_file"])),
        )
    ]
)


def read_playlist_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of multi-line playlist dump files into playlist rows.

    Each file holds one document with a ``playlists`` array; the result has one
    row per playlist and names its source file in ``slice_file``.
    """
    files = spark.read.schema(PLAYLIST_FILE).option("multiLine", True).json(path)
    return files.select(
        F.inline("playlists"),
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("slice_file"),
    ).select(*PLAYLISTS.fieldNames())


def damaged_playlist_files(spark: SparkSession, path: str) -> DataFrame:
    """``slice_file`` of each dump file that is cut short or not JSON.

    :func:`read_playlist_json` gets no playlist, or only the first ones, from
    such a file; export it again and read it anew.
    """
    schema = T.StructType([*PLAYLIST_FILE.fields, T.StructField("damaged", T.StringType())])
    files = spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", "damaged").json(path)
    return files.where(F.col("damaged").isNotNull() | F.col("playlists").isNull()).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("slice_file")
    ).distinct()
