"""Recommendation request decoding and seed cleaning.

A message body is ``{"<request id>": [seed ids]}``. Only the first key in the
text counts. The placeholder ``"-1"`` and every non-string element are
removed; order and repeats are kept. When a request id arrives in several
messages, the earliest (smallest ``msg_offset``) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.messages import decode_first_entry, string_elements

PLACEHOLDER = "-1"  # the "empty slot" seed the request page sends


def _decoded(messages: DataFrame) -> DataFrame:
    entry = decode_first_entry("body")
    return messages.select(
        "msg_offset",
        "received_at",
        "body",
        entry["key"].alias("request_id"),
        string_elements(entry["value"]).alias("elements"),
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """One typed seed list per request id: ``(request_id, msg_offset, seeds)``.

    Undecodable bodies give no row (see :func:`reject_malformed_requests`).
    """
    ok = _decoded(messages).where(F.col("request_id").isNotNull() & F.col("elements").isNotNull())
    return (
        ok.groupBy("request_id")
        .agg(F.min(F.struct("msg_offset", "elements")).alias("m"))
        .select(
            "request_id",
            F.col("m.msg_offset").alias("msg_offset"),
            F.filter("m.elements", lambda s: s != F.lit(PLACEHOLDER)).alias("seeds"),
        )
    )


def reject_malformed_requests(messages: DataFrame) -> DataFrame:
    """Messages whose body does not decode, with a reason for the producer."""
    parsed = F.try_parse_json(F.col("body"))
    d = _decoded(messages)
    reason = (
        F.when(F.col("body").isNull(), F.lit("null body"))
        .when(F.trim(F.col("body")) == "", F.lit("empty body"))
        .when(parsed.isNull() & F.col("request_id").isNull(), F.lit("not valid JSON (malformed or truncated)"))
        .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(F.col("request_id").isNull(), F.lit("empty object"))
        .otherwise(F.lit("first value is not an array"))
    )
    return d.where(F.col("request_id").isNull() | F.col("elements").isNull()).select(
        "msg_offset", "received_at", "body", reason.alias("reason")
    )


def clean_seed_lists(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per seed, ``(key, pos, id)``, keeping order and repeats."""
    return requests.select(key, F.posexplode("seeds").alias("pos", "id")).select(
        key, F.col("pos").cast("int").alias("pos"), "id"
    )


def unknown_seeds(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Seed rows whose id has no vector in the catalogue (exact comparison)."""
    return seeds.join(vectors.select("id"), "id", "left_anti").select("request_id", "pos", "id")
