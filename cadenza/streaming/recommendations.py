"""Serving recommendation requests from a message stream.

Messages are decoded as in the batch job; undecodable ones go to a rejects
output. A request id is answered once, for its earliest delivery: the
checkpointed state store remembers the ids that were let through, and of
several deliveries in one micro-batch the one with the smallest offset
counts. Every micro-batch scores against the same pinned
vector snapshot and writes, per request id, its ranked rows and one encoded
reply message (an empty list when nothing is recommended).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadenza.functions.messages import decode_first_entry, string_elements
from cadenza.operators.replies import encode_recommend_replies
from cadenza.operators.requests import PLACEHOLDER, clean_seed_lists, reject_malformed_requests
from cadenza.operators.similarity import playlist_profiles, recommend_from_profiles
from cadenza.schemas import RECOMMEND_REQUESTS
from cadenza.streaming.common import batch_path, run_to_completion, stream_source, write_batch

_REQUESTS = "request_id string, msg_offset long, elements array<string>"


def _earliest_delivery(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Let the earliest delivery of one request id through, once."""
    earliest = pd.concat([f.nsmallest(1, "msg_offset") for f in frames]).nsmallest(1, "msg_offset")
    if not state.exists:
        state.update((True,))
        yield earliest


def decode_stream(messages: DataFrame) -> DataFrame:
    entry = decode_first_entry("body")
    return messages.select(
        "msg_offset",
        "received_at",
        "body",
        entry["key"].alias("request_id"),
        string_elements(entry["value"]).alias("elements"),
    )


def first_deliveries(decoded: DataFrame, columns: str) -> DataFrame:
    """The decodable requests of a stream, each once: its earliest delivery, however often it comes again.

    ``columns`` names and types those to keep; ``request_id`` and ``msg_offset`` are among them.
    """
    valid = decoded.where(F.col("request_id").isNotNull() & F.col("elements").isNotNull())
    return (
        valid.select(*(c.split()[0] for c in columns.split(", ")))
        .groupBy("request_id")
        .applyInPandasWithState(_earliest_delivery, columns, "answered boolean", "append", GroupStateTimeout.NoTimeout)
    )


def start_recommendation_stream(
    spark: SparkSession,
    source: str | DataFrame,
    vectors: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    pool: int | None = 15,
    k: int = 10,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start serving; returns two streaming queries, one for the replies and one for the rejects.

    Every request id ever answered is remembered, so a redelivery is dropped
    however late it comes. ``source`` is a folder of Parquet files, or any
    stream of messages ``(msg_offset, received_at, body)``, such as one read
    from a queue.

    Writes ``requests`` (request_id, msg_offset, elements), ``replies`` (request_id, rank, id, sim), ``messages``
    (request_id, value) and ``rejects`` under ``out_dir``, one partition per
    micro-batch.
    """
    if isinstance(source, str):
        source = stream_source(spark, source, RECOMMEND_REQUESTS, max_files_per_trigger, file_glob)
    decoded = decode_stream(source)
    firsts = first_deliveries(decoded, _REQUESTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Written once, and read by the outer session, whose adaptive execution
        # splits popular seeds; a stateful micro-batch runs without it.
        write_batch(batch, f"{out_dir}/requests", batch_id)
        requests = spark.read.schema(_REQUESTS).parquet(batch_path(f"{out_dir}/requests", batch_id)).select(
            "request_id", "msg_offset", F.filter("elements", lambda s: s != F.lit(PLACEHOLDER)).alias("seeds")
        )
        # profiles are read by two branches of the plan; keep them for this
        # micro-batch only (a lost block is recomputed from the replayable batch)
        profiles = playlist_profiles(clean_seed_lists(requests), vectors).persist()
        try:
            recs = recommend_from_profiles(vectors, profiles, pool=pool, k=k)
            write_batch(recs, f"{out_dir}/replies", batch_id)
        finally:
            profiles.unpersist()
        replies = spark.read.parquet(f"{out_dir}/replies/batch_id={batch_id}")
        write_batch(encode_recommend_replies(replies, requests), f"{out_dir}/messages", batch_id)

    def process_rejects(batch: DataFrame, batch_id: int) -> None:
        write_batch(reject_malformed_requests(batch.select("msg_offset", "received_at", "body")),
                    f"{out_dir}/rejects", batch_id)

    writer = firsts.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/replies")
    rejects = decoded.writeStream.foreachBatch(process_rejects).option("checkpointLocation", f"{checkpoint}/rejects")
    if available_now:
        writer, rejects = writer.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return writer.start(), rejects.start()


def serve_stream_to_completion(spark: SparkSession, source: str, vectors: DataFrame, out_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process every available message, then return all reply rows."""
    run_to_completion(*start_recommendation_stream(spark, source, vectors, out_dir, checkpoint, max_files_per_trigger,
                                                  file_glob=file_glob))
    return read_replies(spark, out_dir)


def read_replies(spark: SparkSession, out_dir: str) -> DataFrame:
    """All reply rows written so far: ``(request_id, rank, id, sim)``."""
    schema = "request_id string, rank int, id string, sim double, batch_id long"
    return spark.read.schema(schema).parquet(f"{out_dir}/replies").drop("batch_id")


def serve_queue(spark: SparkSession, messages: DataFrame, vectors: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Answer every waiting message of a stream; returns all replies so far, ``(request_id, value)``."""
    run_to_completion(*start_recommendation_stream(spark, messages, vectors, out_dir, checkpoint))
    return spark.read.schema("request_id string, value string, batch_id long").parquet(f"{out_dir}/messages").drop("batch_id")
