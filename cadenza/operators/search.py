"""Catalogue search by case-insensitive pattern or plain text.

A query is matched against title and artist as a Java regular expression with
Unicode case folding, unanchored. Queries shorter than three characters find
nothing. Invalid patterns are found up front with the JVM's own regex
compiler (through ``try_reflect``), so one bad query cannot fail a batch.

Each distinct query text is matched once and the results are fanned out to every
query id with that text. Most texts are plain words: they meet only the songs
that hold their rarest piece of three letters, through an ordinary join. Only
true patterns are tried on every song (a bounded, size-checked broadcast, split
into blocks beyond the bound).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import broadcast_if_bounded
from cadenza.session import materialize

MIN_QUERY_LENGTH = 3
MAX_RESULTS = 20
MAX_BROADCAST_PATTERNS = 20_000
MAX_BROADCAST_TEXTS = 100_000
MAX_BROADCAST_RESULTS = 1_000_000
_FLAGS = "(?iu)"  # case-insensitive, Unicode case folding
#: Texts without any of these characters match themselves only.
_PATTERN_CHARACTERS = r"[\\^$.|?*+()\[\]{}]"
_PIECE = 3
#: No character beyond this one has another case.
_LAST_CASED = 0x1FFFF


def searchable(queries: DataFrame) -> DataFrame:
    """Queries long enough to search (length counted untrimmed)."""
    return queries.where(F.col("query").isNotNull() & (F.length("query") >= MIN_QUERY_LENGTH))


def java_pattern(query: Column, literal: bool = False) -> Column:
    """The pattern text run for a query: flags plus the query, quoted if literal."""
    if literal:
        quoted = F.concat(F.lit(r"\Q"), F.replace(query, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.concat(F.lit(_FLAGS), quoted)
    return F.concat(F.lit(_FLAGS), query)


def pattern_is_valid(pattern: Column) -> Column:
    """True when the JVM regex compiler accepts the pattern."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def validate_search_patterns(queries: DataFrame) -> DataFrame:
    """Searchable queries that are not valid patterns: ``(query_id, query)``."""
    return searchable(queries).where(~pattern_is_valid(java_pattern(F.col("query")))).select("query_id", "query")


def _match(song_info: DataFrame, patterns: DataFrame) -> DataFrame:
    cond = F.regexp_like(song_info["track_name"], patterns["pattern"]) | F.regexp_like(
        song_info["artist_name"], patterns["pattern"]
    )
    return song_info.join(patterns, cond, "inner")


_FOLDING: dict[str, tuple[str, str]] = {}


def case_folding(spark: SparkSession) -> tuple[str, str]:
    """Characters, and what each becomes when case is ignored as patterns ignore it.

    The JVM decides, character by character: upper case first, then lower case.
    That keeps the length of a text, which ``lower`` and ``upper`` do not.
    """
    app = spark.sparkContext.applicationId
    if app not in _FOLDING:
        change = lambda to, c: F.reflect(F.lit("java.lang.Character"), F.lit(to), c).cast("int")
        characters = spark.range(_LAST_CASED).where("id not between 55296 and 57343").select(F.col("id").cast("int").alias("c"))
        folded = characters.select("c", change("toLowerCase", change("toUpperCase", F.col("c"))).alias("to")).where("c <> to").collect()
        _FOLDING[app] = "".join(chr(r["c"]) for r in folded), "".join(chr(r["to"]) for r in folded)
    return _FOLDING[app]


def _pieces(text: Column) -> Column:
    """The distinct runs of three characters in a text."""
    last = F.length(text) - _PIECE + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(_PIECE)))))


def match_plain(songs: DataFrame, texts: DataFrame) -> DataFrame:
    """Songs whose title or artist holds a text, whatever its case: ``songs`` columns and ``query``.

    ``texts(query)`` has no repeats and no text under three characters. Each
    text is looked up by the piece that the fewest songs have, and the songs
    found are compared with the whole text. Equal songs count once. Songs stay
    where they are while they meet the texts, so that a later cut to the first
    few of each text comes before any of its matches is moved.
    """
    table = case_folding(songs.sparkSession)
    names = ("track_name", "artist_name")
    folded = songs.distinct().select("*", *(F.translate(name, *table).alias(f"folded_{name}") for name in names))
    held = F.array_union(*(F.coalesce(_pieces(F.col(f"folded_{name}")), F.array().cast("array<string>")) for name in names))
    wanted = texts.select("query", F.translate("query", *table).alias("folded"))
    wanted = wanted.select("query", "folded", F.explode(_pieces(F.col("folded"))).alias("piece"))
    counts = folded.select(F.explode(held).alias("piece")).groupBy("piece").agg(F.count("*").alias("songs"))
    found = wanted.join(counts, "piece", "left")
    # A piece that no song has settles it: the text is nowhere.
    rarest = found.groupBy("query", "folded").agg(F.min(F.struct(F.coalesce("songs", F.lit(0)).alias("songs"), "piece")).alias("r"))
    looked_up = materialize(rarest.where("r.songs > 0").select("query", "folded", "r.piece"))
    contained = F.contains("folded_track_name", "folded") | F.contains("folded_artist_name", "folded")
    places = folded.select("*", F.explode(held).alias("piece"))
    return places.join(broadcast_if_bounded(looked_up, MAX_BROADCAST_TEXTS), "piece").where(contained).select(*songs.columns, "query")


def _match_patterns(songs: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Songs that match the patterns ``texts(query, pattern)``; None if there is no pattern."""
    n = texts.count()
    if not n:
        return None
    parallelism = songs.sparkSession.sparkContext.defaultParallelism
    if songs.rdd.getNumPartitions() < parallelism:
        # a small catalogue read as one split would match in a single task
        songs = songs.repartition(parallelism)
    blocks = max(1, math.ceil(n / MAX_BROADCAST_PATTERNS))
    keyed = texts.withColumn("_block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
    matches = None
    for b in range(blocks):
        part = _match(songs, F.broadcast(keyed.where(F.col("_block") == b).drop("_block")))
        matches = part if matches is None else matches.unionByName(part)
    return matches.select(*songs.columns, "query")


def match_songs(song_info: DataFrame, queries: DataFrame, literal: bool = False, limit: int = MAX_RESULTS) -> DataFrame:
    """First ``limit`` matches by id per distinct query text:
    ``(query, rank, id, track_name, artist_name)``."""
    texts = searchable(queries).select("query").distinct()
    is_plain = F.lit(True) if literal else ~F.rlike(F.col("query"), F.lit(_PATTERN_CHARACTERS))
    songs = song_info.select("id", "track_name", "artist_name")
    matches = match_plain(songs, texts.where(is_plain))
    if not literal:
        patterns = texts.where(~is_plain).withColumn("pattern", java_pattern(F.col("query")))
        by_pattern = _match_patterns(songs, patterns.where(pattern_is_valid(F.col("pattern"))))
        matches = matches if by_pattern is None else matches.unionByName(by_pattern)
    w = Window.partitionBy("query").orderBy("id")
    return (
        matches.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("query", F.col("rank").cast("int").alias("rank"), "id", "track_name", "artist_name")
    )


def search_songs(song_info: DataFrame, queries: DataFrame, literal: bool = False, limit: int = MAX_RESULTS) -> DataFrame:
    """Up to ``limit`` matches per query id: ``(query_id, rank, id, track_name, artist_name)``.

    Every query id is answered on its own, also when texts repeat; the match
    work is done once per distinct text.
    """
    per_text = broadcast_if_bounded(materialize(match_songs(song_info, queries, literal, limit)), MAX_BROADCAST_RESULTS)
    return (
        searchable(queries)
        .select("query_id", "query")
        .join(per_text, "query", "inner")
        .select("query_id", "rank", "id", "track_name", "artist_name")
    )
