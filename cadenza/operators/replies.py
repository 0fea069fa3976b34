"""Reply assembly: details, cover art and the JSON envelopes of requests and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.messages import to_compact_json
from cadenza.functions.text import track_url

ITEM_FIELDS = ["id", "track_name", "artist_name", "url", "img_url"]
_EMPTY_ITEMS = "array<struct<rank:int,id:string,track_name:string,artist_name:string,url:string,img_url:string>>"


def cover_art_urls(track_details: DataFrame) -> DataFrame:
    """``(id, img_url)``: the URL of the album's last (smallest) image, or null."""
    return track_details.select("id", F.try_element_at(F.col("album.images"), F.lit(-1))["url"].alias("img_url"))


def recommend_with_details(
    recommendations: DataFrame,
    requests: DataFrame,
    song_info: DataFrame,
    track_details: DataFrame,
    url_prefix: str,
) -> DataFrame:
    """One row per request id with its recommendations as an ordered ``items`` list.

    Each item carries rank, id, title and artist (null when missing from
    song_info), a track link and the cover URL. Requests without
    recommendations get an empty list. Both lookups are left joins on id.
    """
    enriched = (
        attach_cover_art(attach_song_info(recommendations, song_info), track_details)
        .select(
            "request_id",
            F.struct(
                F.col("rank").cast("int").alias("rank"),
                "id",
                "track_name",
                "artist_name",
                track_url("id", url_prefix).alias("url"),
                "img_url",
            ).alias("item"),
        )
    )
    items = collect_responses(enriched, "request_id", "item", "items")
    return (
        requests.select("request_id")
        .join(items, "request_id", "left")
        .select("request_id", F.coalesce("items", F.array().cast(_EMPTY_ITEMS)).alias("items"))
    )


def attach_song_info(results: DataFrame, song_info: DataFrame) -> DataFrame:
    """Add title and artist to result rows by id; null when the id is missing.

    Of several tracks with one id, the smallest title counts, then the smallest
    artist, nulls first, so that every result stays one row.
    """
    one = song_info.groupBy("id").agg(F.min(F.struct("track_name", "artist_name")).alias("song"))
    return results.join(one.select("id", "song.track_name", "song.artist_name"), "id", "left")


def attach_cover_art(results: DataFrame, track_details: DataFrame) -> DataFrame:
    """Add the cover URL to result rows by id; null without details or images."""
    return results.join(cover_art_urls(track_details), "id", "left")


def collect_responses(rows: DataFrame, key: str, item: str, out: str) -> DataFrame:
    """One ordered list per key of struct items whose first field is the rank.

    Each list is bounded by the result limit (10 or 20 items).
    """
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias(out))


def encode_requests(requests: DataFrame) -> DataFrame:
    """``{"<request_id>":[ids]}`` per row of ``requests(request_id, ids)``, as the worker takes it."""
    return requests.select("request_id", to_compact_json(F.create_map("request_id", "ids")).alias("body"))


def encode_recommend_replies(recommendations: DataFrame, requests: DataFrame) -> DataFrame:
    """``{"playlist":[ids in rank order]}`` per request id, empty when none."""
    lists = recommendations.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda s: s["id"]).alias("playlist")
    )
    return (
        requests.select("request_id")
        .join(lists, "request_id", "left")
        .select(
            "request_id",
            to_compact_json(F.struct(F.coalesce("playlist", F.array().cast("array<string>")).alias("playlist"))).alias(
                "value"
            ),
        )
    )


def encode_search_replies(results: DataFrame, queries: DataFrame) -> DataFrame:
    """``{"list":[{id,track_name,artist_name}...]}`` per query id, in rank order."""
    item = "struct<id:string,track_name:string,artist_name:string>"
    lists = results.groupBy("query_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "id", "track_name", "artist_name"))),
            lambda s: F.struct(s["id"].alias("id"), s["track_name"].alias("track_name"), s["artist_name"].alias("artist_name")),
        ).alias("list")
    )
    return (
        queries.select("query_id")
        .join(lists, "query_id", "left")
        .select(
            "query_id",
            to_compact_json(F.struct(F.coalesce("list", F.array().cast(f"array<{item}>")).alias("list"))).alias("value"),
        )
    )


def encode_detailed_replies(details: DataFrame) -> DataFrame:
    """``{"final":[{id,track_name,artist_name,url,img_url}...]}`` per request."""
    final = F.transform("items", lambda s: F.struct(*[s[f].alias(f) for f in ITEM_FIELDS]))
    return details.select("request_id", to_compact_json(F.struct(final.alias("final"))).alias("value"))
