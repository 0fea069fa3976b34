"""Table-at-a-time serving with its side reports.

Serving a batch of request messages or searches also tells the producers
what could not be served: messages that do not decode go to a rejects table,
seed ids without a vector to an unknown-seeds table, and search texts that
are not valid patterns to an invalid-patterns table. The answers themselves
are returned lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.operators import requests as req_ops
from cadenza.operators import search as search_ops
from cadenza.operators import similarity as sim_ops
from cadenza.session import materialize
from cadenza.sources.tables import write_table


def decode_with_rejects(messages: DataFrame, rejects_path: str) -> DataFrame:
    """Decoded requests; undecodable messages are written to ``rejects_path``."""
    write_table(req_ops.reject_malformed_requests(messages), rejects_path)
    return req_ops.decode_requests(messages)


def recommend_requests(
    vectors: DataFrame, requests: DataFrame, unknown_path: str, pool: int | None = 15, k: int = 10
) -> DataFrame:
    """Recommendations for decoded requests; seeds without a vector are
    written to ``unknown_path`` as ``(request_id, pos, id)``."""
    seeds = req_ops.clean_seed_lists(requests)
    write_table(req_ops.unknown_seeds(seeds, vectors), unknown_path)
    profiles = materialize(sim_ops.playlist_profiles(seeds, vectors))
    return sim_ops.recommend_from_profiles(vectors, profiles, pool=pool, k=k)


def search_with_report(song_info: DataFrame, queries: DataFrame, invalid_path: str, literal: bool = False) -> DataFrame:
    """Search results; invalid patterns are written to ``invalid_path``
    instead of failing the batch (plain-text search has none)."""
    if not literal:
        write_table(search_ops.validate_search_patterns(queries), invalid_path)
    return search_ops.search_songs(song_info, queries, literal)
