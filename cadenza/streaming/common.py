"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import PLAYLISTS, RECOMMEND_REQUESTS
from cadenza.sources.tables import PLAYLIST_FILE


def stream_source(
    spark: SparkSession,
    path: str | None = None,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """A stream in any format; by default Parquet files of the folder ``path``, oldest first.

    Queue sources bring their own schema and take their address from
    ``options``: leave out ``path`` and ``schema`` for them. ``file_glob`` keeps
    only the matching file names, for a folder that holds other tables too.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path) if path else reader.load()


def queued_requests(messages: DataFrame) -> DataFrame:
    """``(msg_offset, received_at, body)`` from the JSON text in a queue source's ``value``.

    A value that is no such JSON becomes the body itself, so that the worker
    rejects it by its text.
    """
    value = F.col("value").cast("string")
    read = messages.select(F.from_json(value, RECOMMEND_REQUESTS).alias("m"), value.alias("value"))
    return read.select("m.msg_offset", "m.received_at", F.coalesce("m.body", F.when(F.col("m.msg_offset").isNull(), F.col("value"))).alias("body"))


def playlist_json_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of playlist rows from multi-line JSON dump files in ``path``;
    ``slice_file`` names the file each playlist came from."""
    reader = spark.readStream.schema(PLAYLIST_FILE).option("multiLine", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.json(path)
    return files.select(
        F.inline("playlists"), F.element_at(F.split(F.input_file_name(), "/"), -1).alias("slice_file")
    ).select(*PLAYLISTS.fieldNames())


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replay."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Everything the micro-batches wrote under ``root``, without ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return reader.parquet(root).drop("batch_id")


def run_to_completion(*queries) -> None:
    """Block until available-now queries have processed everything, then
    surface a failure, if any."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
