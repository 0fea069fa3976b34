"""Audio-feature harvesting: plan the lookups, call the service, keep the records.

The remote feature service answers one batch of up to 100 ids per call. The
plan packs every id of the dump that still lacks a record into batches, the
fetch calls the service once per batch from a bounded number of tasks, and a
failed call comes back as a row with its error instead of stopping the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import extract_track_id
from cadenza.schemas import AUDIO_RECORD
from cadenza.session import materialize

BATCH_SIZE = 100  # ids per service call
SHARD_ROWS = 500_000  # ids numbered within one window partition
TRIES = 4  # calls for an id in one go while they fail

AUDIO_RECORD_DDL = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in AUDIO_RECORD.fields)
REPLY_SCHEMA = f"shard int, batch_no bigint, ids array<string>, records array<struct<{AUDIO_RECORD_DDL}>>, error string"


def dump_track_ids(playlists: DataFrame) -> DataFrame:
    """Distinct bare track ids of every entry of every exported playlist."""
    uris = playlists.select(F.explode("tracks.track_uri").alias("track_uri"))
    return uris.select(extract_track_id("track_uri").alias("id")).where(F.col("id").isNotNull()).distinct()


def missing_track_ids(playlists: DataFrame, audio: DataFrame) -> DataFrame:
    """Dump ids with no audio record yet (exact, case-sensitive)."""
    return dump_track_ids(playlists).join(audio.select("id"), "id", "left_anti")


def pack_batches(ids: DataFrame, batch_size: int = BATCH_SIZE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Number ids into batches of at most ``batch_size``: ``(id, shard, batch_no)``.

    Ids are spread over shards by hash, and numbered within their shard, so no
    global sort or single task sees all ids; only the last batch of each shard
    can be short. ``batch_no`` is unique across shards. ``ids`` may say in
    ``attempt`` how often an id is asked for with this call.
    """
    shards = max(1, math.ceil(ids.count() / shard_rows))
    keyed = ids.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    rn = F.row_number().over(Window.partitionBy("shard").orderBy("id"))
    local = F.floor((rn - 1) / batch_size)
    attempt = ["attempt"] if "attempt" in ids.columns else []
    return keyed.select("id", "shard", (local * shards + F.col("shard")).cast("bigint").alias("batch_no"), *attempt)


def plan_feature_fetch(playlists: DataFrame, audio: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Every dump id still lacking audio features, packed into lookup batches."""
    return pack_batches(missing_track_ids(playlists, audio), batch_size)


def batch_requests(plan: DataFrame) -> DataFrame:
    """One row per batch: ``(shard, batch_no, ids)`` with ids in order.

    ``attempts`` goes with them if the plan has it, one for each id.
    """
    if "attempt" not in plan.columns:
        return plan.groupBy("shard", "batch_no").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    batches = plan.groupBy("shard", "batch_no").agg(F.array_sort(F.collect_list(F.struct("id", "attempt"))).alias("asked"))
    return batches.select("shard", "batch_no", F.col("asked.id").alias("ids"), F.col("asked.attempt").alias("attempts"))


def fetch_audio_features(
    batches: DataFrame,
    lookup: Callable[[list[str]], list[dict | None]],
    concurrency: int = 4,
) -> DataFrame:
    """Call ``lookup`` once per batch from at most ``concurrency`` tasks.

    ``lookup(ids)`` returns one record dict (or None) per id, in order, or
    raises. The reply keeps the records, or the error text when the call
    failed. A retried task repeats its calls, so ``lookup`` must be safe to
    repeat; write the replies out before splitting them.
    """
    fields = AUDIO_RECORD.fieldNames()

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            records, errors = [], []
            for ids in frame["ids"]:
                try:
                    found = lookup(list(ids))
                    records.append([None if r is None else {f: r.get(f) for f in fields} for r in found])
                    errors.append(None)
                except Exception as exc:  # a failed call is reported, not fatal
                    records.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield frame.assign(records=records, error=errors)

    return batches.select("shard", "batch_no", "ids").repartition(concurrency).mapInPandas(call, REPLY_SCHEMA)


def drop_missing_features(replies: DataFrame) -> DataFrame:
    """Usable records of the replies: failed batches and null entries dropped."""
    ok = replies.where(F.col("error").isNull() & F.col("records").isNotNull())
    return ok.select(F.inline(F.filter("records", lambda r: r.isNotNull())))


def failed_batches(replies: DataFrame) -> DataFrame:
    """Batches whose call failed, with the error, for a later retry."""
    return replies.where(F.col("error").isNotNull()).select("shard", "batch_no", "ids", "error")


def ask_until_answered(
    ids: DataFrame, lookup: Callable[[DataFrame], DataFrame], tries: int = TRIES
) -> tuple[DataFrame, DataFrame]:
    """Look ``ids(id, attempt)`` up in batches, and those of failed calls again, up to ``tries`` times.

    ``lookup`` turns batches into replies. Returns all replies and what is still
    open: ``(id, attempt, error)`` with the number of calls made for the id so
    far. Replies are kept once received, so no call is repeated to recompute them.
    """
    asked, replies = ids, None
    for _ in range(tries):
        received = materialize(lookup(batch_requests(pack_batches(asked))))
        replies = received if replies is None else replies.unionByName(received)
        errors = received.where(F.col("error").isNotNull()).select(F.explode("ids").alias("id"), "error")
        failed = materialize(errors.join(asked, "id").select("id", "attempt", "error"))
        if failed.isEmpty():
            break
        asked = failed.select("id", (F.col("attempt") + 1).alias("attempt"))
    return replies, failed


def lookup_from_table(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Answer lookup batches from a mirrored table of feature records.

    Each batch gets one entry per id in batch order: the smallest record of
    that id (comparing all columns in table order, nulls first), or null when
    the mirror has none. This is the table-backed counterpart of
    :func:`fetch_audio_features`, done with a join instead of remote calls.
    """
    fields = AUDIO_RECORD.fieldNames()
    best = records.groupBy("id").agg(F.min(F.struct(*fields)).alias("record"))
    wanted = batches.select("shard", "batch_no", "ids", F.posexplode("ids").alias("pos", "id"))
    found = wanted.join(best, "id", "left")
    return found.groupBy("shard", "batch_no", "ids").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "record"))), lambda e: e["record"]).alias("records")
    ).withColumn("error", F.lit(None).cast("string"))
