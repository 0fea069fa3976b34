"""Harvesting audio features continuously as dump files land.

Each micro-batch (a group of slice files) yields its track ids. Ids seen by
an earlier micro-batch are dropped by the stream's de-duplication, kept in
the checkpointed state store, so a micro-batch looks up only its own ids;
ids already in the feature store are skipped too. The rest are packed into
batches of 100 and looked up, and the usable records are written to the
micro-batch's own partition of the store.

Ids of failed calls are asked for again at once, a few times. What is still
open then is written down with the number of calls made, and the next
micro-batch asks for it again, also when it runs after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import extract_track_id
from cadenza.operators import harvest
from cadenza.schemas import AUDIO_RECORD, PLAYLISTS
from cadenza.session import materialize
from cadenza.streaming.common import batch_path, run_to_completion, stream_source, write_batch

FILES_PER_BATCH = 10
MOST_CALLS = 20  # for one id; then it stays listed as failed
_FAILED = "id string, attempt int, error string"
_STORED = T.StructType([*AUDIO_RECORD.fields, T.StructField("batch_id", T.LongType())])


def start_feature_harvest(
    spark: SparkSession,
    source: str,
    known: DataFrame,
    lookup: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the harvest query.

    ``known`` holds records fetched before the stream started; ``lookup``
    turns lookup batches ``(shard, batch_no, ids, attempts)`` into replies (for
    example :func:`harvest.fetch_audio_features` with a service client, or
    :func:`harvest.lookup_from_table`). Writes ``replies``, ``records`` and
    ``failed``, the ids still open after each micro-batch, under ``out_dir``.
    """
    dump = stream_source(spark, source, PLAYLISTS, files_per_batch, file_glob)
    ids = (
        dump.select(F.explode("tracks.track_uri").alias("track_uri"))
        .select(extract_track_id("track_uri").alias("id"))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        asked = batch.join(known.select("id"), "id", "left_anti").select("id", F.lit(1).alias("attempt"))
        if batch_id:
            before = spark.read.schema(_FAILED).parquet(batch_path(f"{out_dir}/failed", batch_id - 1))
            again = before.where(F.col("attempt") < MOST_CALLS).select("id", (F.col("attempt") + 1).alias("attempt"))
            asked = asked.unionByName(again)
        replies, failed = harvest.ask_until_answered(materialize(asked), lookup)
        write_batch(replies, f"{out_dir}/replies", batch_id)
        write_batch(harvest.drop_missing_features(replies), f"{out_dir}/records", batch_id)
        write_batch(failed, f"{out_dir}/failed", batch_id)

    writer = ids.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def harvest_to_completion(spark: SparkSession, source: str, known: DataFrame, lookup, out_dir: str, checkpoint: str,
                          file_glob: str | None = None) -> DataFrame:
    """Harvest every available dump file, then return the harvested records."""
    run_to_completion(start_feature_harvest(spark, source, known, lookup, out_dir, checkpoint, file_glob=file_glob))
    return spark.read.schema(_STORED).parquet(f"{out_dir}/records").drop("batch_id")
