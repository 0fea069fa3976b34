"""What the log of feature lookups says about each track id.

The log has one row per call of the feature service: ``reply_id`` in call
order, the ``ids`` asked for, the ``records`` returned, or the ``error`` of a
failed call. An id may be asked for in several calls; the first one without an
error answers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import extract_track_id
from cadenza.operators.audio import complete_audio
from cadenza.schemas import AUDIO_RECORD

#: The error of a call that the log doesn't have.
NO_REPLY = "no reply"


def lookup_calls(replies: DataFrame) -> DataFrame:
    """One row per call and id asked for: ``(id, reply_id, error, found)``.

    An id listed twice in one call counts once. ``found`` tells whether the
    reply holds a record with that id.
    """
    known = F.coalesce(F.transform("records", lambda r: r["id"]), F.array().cast("array<string>"))
    asked = replies.select("reply_id", "error", known.alias("known"), F.explode(F.array_distinct("ids")).alias("id"))
    found = F.coalesce(F.array_contains("known", F.col("id")), F.lit(False))
    return asked.where(F.col("id").isNotNull()).select("id", "reply_id", "error", found.alias("found"))


def lookup_status(calls: DataFrame) -> DataFrame:
    """Per id: whether its first call failed, and the call that answered it.

    Columns ``id, first_failed, answered_at, found``; the last two are null
    when every call failed.
    """
    failed = F.col("error").isNotNull()
    return (
        calls.groupBy("id")
        .agg(
            F.min(F.struct("reply_id", failed.alias("failed"))).alias("first"),
            F.min(F.when(~failed, F.struct("reply_id", "found"))).alias("answer"),
        )
        .select("id", F.col("first.failed").alias("first_failed"), F.col("answer.reply_id").alias("answered_at"), "answer.found")
    )


def answers_by_call(replies: DataFrame) -> DataFrame:
    """What every logged call said about every id it listed: ``(id, attempt, reply_id, error, record)``.

    ``attempt`` numbers the calls for an id. Store this table to answer many
    rounds of lookups: each then reads only narrow rows, not whole replies.
    """
    def answer(i: F.Column) -> F.Column:
        found = F.filter("records", lambda r: r["id"] == i)
        records = F.transform(found, lambda r: F.struct(*(r[name].alias(name) for name in AUDIO_RECORD.fieldNames())))
        return F.struct(i.alias("id"), F.get(records, F.lit(0)).alias("record"))

    calls = replies.select("reply_id", "error", F.explode(F.transform(F.array_distinct("ids"), answer)).alias("a"))
    nth = F.row_number().over(Window.partitionBy("id").orderBy("reply_id"))
    said = calls.select("a.id", "reply_id", "error", "a.record").where(F.col("id").isNotNull())
    return said.select("id", nth.alias("attempt"), "reply_id", "error", "record")


def replay_calls(batches: DataFrame, replies: DataFrame) -> DataFrame:
    """Answer lookup batches from the log of replies; see :func:`replay_answers`."""
    return replay_answers(batches, answers_by_call(replies))


def replay_answers(batches: DataFrame, answers: DataFrame) -> DataFrame:
    """Answer lookup batches with what the log has for each id's call of that number.

    ``batches`` has ``shard, batch_no, ids, attempts``; ``answers`` is the table of
    :func:`answers_by_call`. The ids of a batch that the same logged call
    answered share a reply, with its records in the order of ``ids`` or its
    error. Ids without a further call get the error ``NO_REPLY``.
    """
    asked = batches.select("shard", "batch_no", F.explode(F.arrays_zip("ids", "attempts")).alias("a")).select(
        "shard", "batch_no", F.col("a.ids").alias("id"), F.col("a.attempts").alias("attempt")
    )
    answered = asked.join(answers, ["id", "attempt"], "left").withColumn("error", F.when(F.col("reply_id").isNull(), NO_REPLY).otherwise(F.col("error")))
    grouped = answered.groupBy("shard", "batch_no", "reply_id", "error").agg(F.array_sort(F.collect_list(F.struct("id", "record"))).alias("r"))
    return grouped.select("shard", "batch_no", F.col("r.id").alias("ids"), F.when(F.col("error").isNull(), F.col("r.record")).alias("records"), "error")


def retried_lookups(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """The ids whose first lookup failed, after asking again until one call answers.

    Returns ``(id, calls, last_error, outcome)`` with outcome ``recovered``,
    ``unknown`` (answered without a record) or ``failed`` (no call answered).
    Later calls than the answering one are not made.
    """
    calls = lookup_calls(replies).join(ids.select("id").distinct(), "id", "left_semi")
    open_ids = lookup_status(calls).where("first_failed").select("id", "answered_at", F.col("found").alias("answer_found"))
    made = calls.join(open_ids, "id").where("answered_at is null or reply_id <= answered_at")
    outcome = F.when(F.col("answer_found"), "recovered").when(~F.col("answer_found"), "unknown").otherwise("failed")
    return (
        made.groupBy("id", "answer_found")
        .agg(
            F.count("*").alias("calls"),
            F.max(F.when(F.col("error").isNotNull(), F.struct("reply_id", "error"))).alias("last"),
        )
        .select("id", "calls", F.col("last.error").alias("last_error"), outcome.alias("outcome"))
    )


def recovered_records(outcomes: DataFrame, replies: DataFrame) -> DataFrame:
    """The feature records that the answering calls returned for recovered ids."""
    wanted = outcomes.where("outcome = 'recovered'").select("id")
    answers = lookup_status(lookup_calls(replies)).join(wanted, "id").select("id", F.col("answered_at").alias("reply_id"))
    records = replies.where(F.col("error").isNull()).select("reply_id", F.explode("records").alias("record"))
    keyed = records.withColumn("id", F.col("record.id"))
    return keyed.join(answers, ["reply_id", "id"], "left_semi").select("record.*")


def explain_missing_tracks(current: DataFrame, audio: DataFrame, replies: DataFrame) -> DataFrame:
    """Tracks of the current playlists that are not in the catalogue, and why.

    Returns ``(track_uri, playlists, reason)``; ``playlists`` counts the
    playlists that hold the track. The reason is the first that applies:

    * ``no id``: the URI carries no track id;
    * ``incomplete``: there are feature records, but none has all features;
    * ``never asked``: no lookup listed the id;
    * ``lookup failed``: every lookup that listed it failed;
    * ``unknown``: the service answered without a record;
    * ``not stored``: the service returned a record that the store lacks.
    """
    tracks = (
        current.select(F.explode(F.array_distinct("tracks.track_uri")).alias("track_uri"))
        .where(F.col("track_uri").isNotNull())
        .groupBy("track_uri")
        .agg(F.count("*").alias("playlists"))
    )
    usable = complete_audio(audio).select(F.col("uri").alias("track_uri"))
    stored = audio.select(F.col("uri").alias("track_uri"), F.lit(True).alias("stored")).distinct()
    missing = (
        tracks.join(usable, "track_uri", "left_anti")
        .join(stored, "track_uri", "left")
        .withColumn("id", extract_track_id("track_uri"))
        .join(lookup_status(lookup_calls(replies)), "id", "left")
    )
    reason = (
        F.when(F.col("id").isNull(), "no id")
        .when(F.col("stored"), "incomplete")
        .when(F.col("first_failed").isNull(), "never asked")
        .when(F.col("answered_at").isNull(), "lookup failed")
        .when(~F.col("found"), "unknown")
        .otherwise("not stored")
    )
    return missing.select("track_uri", "playlists", reason.alias("reason"))
