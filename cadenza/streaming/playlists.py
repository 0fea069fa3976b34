"""Ingesting the playlist dump as a stream of slice files.

Each micro-batch adds to two logs, in a partition of its own that a repeated
micro-batch replaces:

* ``playlists/batch_id=<n>``: the newest version of each playlist in it;
* ``entries/batch_id=<n>``: the entries, with sentiment, of those versions.

The current entry table is read from the logs: of all versions of a playlist
the newest counts, and of equal ones the first that came. A later version so
replaces all entries of an earlier one without rewriting them, and no
micro-batch reads what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.playlists import current_playlists
from cadenza.plans.catalogue import entries_with_sentiment
from cadenza.schemas import PLAYLIST_TRACKS_COLUMNS, PLAYLISTS
from cadenza.streaming.common import batch_path, playlist_json_source, run_to_completion, stream_source, write_batch

FILES_PER_BATCH = 10
_VERSIONS_SCHEMA = "pid bigint, modified_at bigint, batch_id long"


def start_playlist_ingest(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    file_glob: str | None = None,
    fmt: str = "parquet",
):
    """Start the ingest query over slice files; returns the ``StreamingQuery``.

    ``fmt`` is ``parquet`` for exported playlist tables or ``json`` for the
    raw multi-line dump files.
    """
    if fmt == "json":
        dump = playlist_json_source(spark, source, files_per_batch)
    else:
        dump = stream_source(spark, source, PLAYLISTS, files_per_batch, file_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_playlists(batch), f"{out_dir}/playlists", batch_id)
        newest = spark.read.schema(PLAYLISTS).parquet(batch_path(f"{out_dir}/playlists", batch_id))
        write_batch(entries_with_sentiment(newest, lexicon), f"{out_dir}/entries", batch_id)

    writer = dump.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entry table: entries of each playlist's newest version."""
    versions = spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{out_dir}/playlists")
    newest = versions.groupBy("pid").agg(F.max(F.struct("modified_at", (-F.col("batch_id")).alias("earliest"))).alias("v"))
    newest = newest.select("pid", (-F.col("v.earliest")).alias("batch_id"))
    entries = spark.read.parquet(f"{out_dir}/entries")
    return entries.join(newest, ["pid", "batch_id"], "left_semi").select(*PLAYLIST_TRACKS_COLUMNS)


def ingest_to_completion(spark: SparkSession, source: str, lexicon: DataFrame, out_dir: str, checkpoint: str,
                         files_per_batch: int = FILES_PER_BATCH, file_glob: str | None = None) -> DataFrame:
    """Ingest every available slice file, then return the current entry table."""
    run_to_completion(start_playlist_ingest(spark, source, lexicon, out_dir, checkpoint, files_per_batch,
                                            file_glob=file_glob))
    return current_entries(spark, out_dir)
