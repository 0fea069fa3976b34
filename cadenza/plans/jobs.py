"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a
DataFrame.

``data_dir`` holds one Parquet file per table (``playlists.parquet``,
``audio_features.parquet``, ...). Jobs that must persist tables write them
beneath the session's shared checkpoint folder (``spark.checkpoint.dir``),
each run in a fresh sub-folder.

Serving jobs read the catalogue from a stored version (see
:mod:`cadenza.plans.versions`). :func:`catalogue_for` builds one only when the
input tables have changed since the last build, in this application or another. Serving jobs
also write their side reports (undecodable messages, unknown seeds, invalid
patterns) into their run folder.

Every job here can be run from a shell: ``python -m cadenza JOB DATA_DIR OUTPUT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import ann as ann_ops
from cadenza.operators import audio as audio_ops
from cadenza.operators import collaborative as collab_ops
from cadenza.operators import catalogue as cat_ops
from cadenza.operators import moods as mood_ops
from cadenza.operators import playlists as pl_ops
from cadenza.operators import pruned as pruned_ops
from cadenza.operators import replies as reply_ops
from cadenza.operators import requests as req_ops
from cadenza.operators import search as search_ops
from cadenza.operators import sentiment as sent_ops
from cadenza.operators import similarity as sim_ops
from cadenza.operators import sketches as sketch_ops
from cadenza.operators import songs as song_ops
from cadenza.operators import suggestions as suggest_ops
from cadenza.operators import summary as summary_ops
from cadenza.operators import together as together_ops
from cadenza.operators import harvest as harvest_ops
from cadenza.operators import lookups as lookup_ops
from cadenza.plans import catalogue as cat_plan
from cadenza.plans import evaluation
from cadenza.plans import serving
from cadenza.plans import versions
from cadenza.schemas import SCALED_COLUMNS, VECTOR_COLUMNS
from cadenza.streaming import charts
from cadenza.streaming import harvest as harvest_stream
from cadenza.streaming import playlists as playlist_stream
from cadenza.streaming import recommendations as rec_stream
from cadenza.streaming import search as search_stream
from cadenza.session import materialize, run_folder
from cadenza.sources.snapshot import load_snapshot
from cadenza.sources.tables import no_rows, read_tables, write_table

TRACK_URL_PREFIX = "https://tracks.example.invalid/track/"

#: From this many pairs of profiles and tracks on, those that can't matter are left out.
PRUNED_PAIRS = 500_000_000_000


def _tables(spark: SparkSession, data_dir: str, *names: str):
    t = read_tables(spark, data_dir, *names)
    return t if len(names) > 1 else t[names[0]]


def catalogue_for(spark: SparkSession, data_dir: str) -> cat_plan.CatalogueOutput:
    """The stored catalogue of the present tables in ``data_dir``, built if there is none."""
    return versions.catalogue_version(spark, data_dir)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    out = catalogue_for(spark, data_dir)
    vectors, _ = load_snapshot(spark, out.snapshot, out.version)
    return vectors


def _song_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(catalogue_for(spark, data_dir).song_info)


# ----------------------------------------------------------------- playlists


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported playlist row flattened to entries, all versions kept."""
    return pl_ops.flatten_tracks(_tables(spark, data_dir, "playlists"))


def current_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist store after upserting the whole dump by pid and modified_at."""
    path = f"{run_folder(spark, 'playlist_store')}/playlists"
    write_table(pl_ops.current_playlists(_tables(spark, data_dir, "playlists")), path)
    return spark.read.parquet(path)


def build_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the current playlists with sentiment, written as playlist_tracks."""
    t = _tables(spark, data_dir, "playlists", "sentiment_lexicon")
    out = cat_plan.CatalogueOutput(run_folder(spark, "playlist_tracks"))
    return cat_plan.write_playlist_tracks(spark, t["playlists"], t["sentiment_lexicon"], out)


def score_title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity, subjectivity and six bucket features per distinct title."""
    t = _tables(spark, data_dir, "playlists", "sentiment_lexicon")
    titles = sent_ops.distinct_titles(pl_ops.flatten_tracks(t["playlists"]))
    return sent_ops.score_titles(titles, t["sentiment_lexicon"])


def extract_track_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare track id of every distinct track URI in the dump."""
    return pl_ops.track_ids(_tables(spark, data_dir, "playlists"))


def invalid_track_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries whose URI carries no usable track id."""
    playlists = _tables(spark, data_dir, "playlists")
    return pl_ops.invalid_track_uris(pl_ops.flatten_tracks(pl_ops.current_playlists(playlists)))


def validate_playlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current playlists whose declared totals are stale."""
    return pl_ops.validate_playlist_counts(pl_ops.current_playlists(_tables(spark, data_dir, "playlists")))


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track URI of the current entries, with title, artist and sentiment."""
    return cat_ops.dedup_tracks(spark.read.parquet(catalogue_for(spark, data_dir).playlist_tracks))


def popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 catalogue tracks in the most current playlists."""
    out = catalogue_for(spark, data_dir)
    return cat_ops.popular_tracks(spark.read.parquet(out.playlist_tracks), spark.read.parquet(out.track_features))


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the dump, the catalogue and the request log, in one row."""
    out = catalogue_for(spark, data_dir)
    messages = _tables(spark, data_dir, "recommend_requests")
    return summary_ops.catalogue_summary(
        spark.read.parquet(out.playlist_store),
        spark.read.parquet(out.playlist_tracks),
        spark.read.parquet(out.track_features),
        _tables(spark, data_dir, "audio_features"),
        req_ops.decode_requests(messages),
        req_ops.reject_malformed_requests(messages),
    )


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimates of the distinct tracks and artists in the dump."""
    return summary_ops.approx_distinct_tracks(_tables(spark, data_dir, "playlists"))


def dump_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct tracks and artists each dump file adds to those before it."""
    return sketch_ops.dump_growth(sketch_ops.file_sketches(_tables(spark, data_dir, "playlists")))


def plan_feature_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids in the dump still lacking audio features, packed into batches."""
    t = _tables(spark, data_dir, "playlists", "audio_features")
    return harvest_ops.plan_feature_fetch(t["playlists"], t["audio_features"])


def _asked_ids(playlists: DataFrame) -> DataFrame:
    return harvest_ops.dump_track_ids(playlists).withColumn("attempt", F.lit(1))


def _logged_service(spark: SparkSession, replies: DataFrame, path: str):
    """A feature service that answers from its log, which is read only once."""
    write_table(lookup_ops.answers_by_call(replies), path)
    return lambda batches: lookup_ops.replay_answers(batches, spark.read.parquet(path))


def fetch_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask once for every dump id, in batches of 100; the logged replies of the
    feature service answer, with their records or their errors."""
    t = _tables(spark, data_dir, "playlists", "feature_replies")
    batches = harvest_ops.batch_requests(harvest_ops.pack_batches(_asked_ids(t["playlists"])))
    return lookup_ops.replay_calls(batches, t["feature_replies"])


def harvest_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch features for every dump id in batches, ask again where a call
    failed, and append the usable records to a feature store; returns the store
    read back. The ids still open are written beside it."""
    t = _tables(spark, data_dir, "playlists", "feature_replies")
    run = run_folder(spark, "harvest")
    replies, failed = harvest_ops.ask_until_answered(
        materialize(_asked_ids(t["playlists"])), _logged_service(spark, t["feature_replies"], f"{run}/answers")
    )
    write_table(failed, f"{run}/open")
    write_table(harvest_ops.drop_missing_features(replies), f"{run}/audio_features", mode="append")
    return spark.read.parquet(f"{run}/audio_features")


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids whose first lookup failed, and what asking again gave.

    Writes the recovered feature records and the ids that are still open, for a
    later run, beside the report.
    """
    t = _tables(spark, data_dir, "playlists", "feature_replies")
    run = run_folder(spark, "retry_failed_lookups")
    write_table(lookup_ops.retried_lookups(harvest_ops.dump_track_ids(t["playlists"]), t["feature_replies"]), f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    write_table(lookup_ops.recovered_records(outcomes, t["feature_replies"]), f"{run}/records")
    write_table(outcomes.where("outcome = 'failed'").select("id", "last_error"), f"{run}/open")
    return outcomes


def explain_missing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of the current playlists that can't be found or recommended, and why."""
    t = _tables(spark, data_dir, "playlists", "audio_features", "feature_replies")
    current = pl_ops.current_playlists(t["playlists"])
    return lookup_ops.explain_missing_tracks(current, t["audio_features"], t["feature_replies"])


# --------------------------------------------------------------------- audio


def reject_incomplete_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio records missing a feature value."""
    return audio_ops.reject_incomplete_audio(_tables(spark, data_dir, "audio_features"))


def dedup_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audio record per URI, chosen deterministically."""
    audio = _tables(spark, data_dir, "audio_features").drop(*audio_ops.UNUSED_AUDIO_FIELDS)
    return audio_ops.dedup_audio_features(audio)


def fit_feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the nine features over the accepted records."""
    return audio_ops.feature_bounds(audio_ops.accepted_audio(_tables(spark, data_dir, "audio_features")))


def fit_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest key and mode over the accepted records."""
    return audio_ops.category_sizes(audio_ops.accepted_audio(_tables(spark, data_dir, "audio_features")))


def scale_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features and one-hot key and mode per accepted record."""
    accepted = audio_ops.accepted_audio(_tables(spark, data_dir, "audio_features"))
    return audio_ops.scale_audio_features(accepted, audio_ops.fit_feature_stats(accepted))


def append_audio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audio records appended twice to an empty store, read back."""
    audio = _tables(spark, data_dir, "audio_features")
    path = f"{run_folder(spark, 'audio_store')}/audio_features"
    write_table(audio, path, mode="append")
    write_table(audio, path, mode="append")
    return spark.read.parquet(path)


# ----------------------------------------------------------------- catalogue


def rebuild_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full offline build in one application; returns the vector snapshot."""
    out = versions.build_version(spark, data_dir, versions.input_state(spark, data_dir))
    return load_snapshot(spark, out.snapshot, out.version)[0]


def build_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue track with its 27 features."""
    return spark.read.parquet(catalogue_for(spark, data_dir).track_features)


def export_track_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector snapshot, read back as serving loads it."""
    return _vectors(spark, data_dir)


def publish_song_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow id, title and artist table."""
    return _song_info(spark, data_dir)


# ------------------------------------------------------------------ requests


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed seed list per request id; undecodable messages go to a rejects table."""
    rejects = f"{run_folder(spark, 'decode_requests')}/rejects"
    return serving.decode_with_rejects(_tables(spark, data_dir, "recommend_requests"), rejects)


def reject_malformed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request messages whose body cannot be decoded."""
    return req_ops.reject_malformed_requests(_tables(spark, data_dir, "recommend_requests"))


def clean_seed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable seed of each request."""
    return req_ops.clean_seed_lists(decode_requests(spark, data_dir))


def unknown_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds with no vector in the catalogue."""
    return req_ops.unknown_seeds(clean_seed_lists(spark, data_dir), _vectors(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(sim_ops.playlist_profiles(clean_seed_lists(spark, data_dir), _vectors(spark, data_dir)))


def playlist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of each request's known seed vectors."""
    return _profiles(spark, data_dir).select("request_id", "profile")


def score_all_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine of every request profile against every catalogue track."""
    return sim_ops.score_candidates(_vectors(spark, data_dir), _profiles(spark, data_dir), "request_id", pool=None)


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's 15 most similar tracks, seeds included."""
    return sim_ops.top_candidates(_vectors(spark, data_dir), _profiles(spark, data_dir), "request_id", 15)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per request: top 15, seeds removed, first 10.

    Unknown seed ids are written to an unknown-seeds table of the run.
    """
    run = run_folder(spark, "recommend")
    requests = serving.decode_with_rejects(_tables(spark, data_dir, "recommend_requests"), f"{run}/rejects")
    return serving.recommend_requests(_vectors(spark, data_dir), requests, f"{run}/unknown_seeds", pool=15, k=10)


def recommend_fill_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per request with the seeds removed before ranking."""
    return sim_ops.recommend_from_profiles(_vectors(spark, data_dir), _profiles(spark, data_dir), pool=None, k=10)


def recommend_for_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist continuation: every current playlist is a request."""
    playlists = _tables(spark, data_dir, "playlists")
    seeds = (
        pl_ops.flatten_tracks(pl_ops.current_playlists(playlists))
        .select("pid", F.col("track_uri"))
        .select("pid", pl_ops.extract_track_id("track_uri").alias("id"))
        .where(F.col("id").isNotNull())
    )
    vectors = _vectors(spark, data_dir)
    profiles = materialize(sim_ops.playlist_profiles(seeds, vectors, key="pid"))
    best = _pruned_candidates(spark, data_dir, vectors, profiles, "pid")
    return sim_ops.recommend_from_profiles(vectors, profiles, key="pid", pool=15, k=10, candidates=best)


def _pruned_candidates(spark: SparkSession, data_dir: str, vectors: DataFrame, profiles: DataFrame, key: str) -> DataFrame | None:
    """Every profile's best 15 tracks by way of the index, or None where scoring all pairs takes less time than
    building it. The recommendations are the same either way."""
    if vectors.count() * profiles.count() < PRUNED_PAIRS:
        return None
    return pruned_ops.pruned_candidates(index_for(spark, data_dir), profiles, key, pool=15)


def tracks_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track, the ten tracks that share the most current playlists with it."""
    current = pl_ops.current_playlists(_tables(spark, data_dir, "playlists"))
    return together_ops.played_together(materialize(together_ops.playlist_pairs(current)))


def merge_same_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song of every track in the current playlists: one song often has several URIs."""
    current = pl_ops.current_playlists(_tables(spark, data_dir, "playlists"))
    return song_ops.merge_same_songs(pl_ops.flatten_tracks(current))


def group_tracks_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue track in one of twenty moods, by its nine audio features alone."""
    sound = F.array(*(F.col("features")[VECTOR_COLUMNS.index(name)] for name in SCALED_COLUMNS))
    return mood_ops.group_by_mood(_vectors(spark, data_dir).select("id", sound.alias("sound")))


def recommend_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks for each playlist title, from what playlists of that title hold."""
    return together_ops.typical_tracks(pl_ops.current_playlists(_tables(spark, data_dir, "playlists")))


def queue_playlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a request message for every current playlist to a queue folder; returns the messages."""
    ids = F.filter(F.transform("tracks", lambda t: pl_ops.extract_track_id(t["track_uri"])), lambda i: i.isNotNull())
    requests = pl_ops.current_playlists(_tables(spark, data_dir, "playlists")).select(
        F.col("pid").cast("string").alias("request_id"), F.coalesce(ids, F.array().cast("array<string>")).alias("ids")
    )
    path = f"{run_folder(spark, 'request_queue')}/messages"
    write_table(reply_ops.encode_requests(requests), path)
    return spark.read.parquet(path)


def train_playlist_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten further tracks per current playlist, learned from what playlists hold.

    The run's folder keeps the trained model and a report: how many of the
    tracks that were withheld from the training are among the recommended ones.
    """
    run = run_folder(spark, "playlist_recommender")
    pairs, withheld = map(materialize, collab_ops.split_playlists(pl_ops.current_playlists(_tables(spark, data_dir, "playlists"))))
    collab_ops.fit_playlists(pairs).save(f"{run}/model")
    model = collab_ops.PlaylistModel.load(spark, f"{run}/model")
    write_table(collab_ops.recommend_tracks(model, collab_ops.find_candidates(pairs)), f"{run}/recommended")
    recommended = spark.read.parquet(f"{run}/recommended")
    write_table(collab_ops.recovery_report(recommended, withheld, pairs), f"{run}/report")
    return recommended


def evaluate_playlist_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out hits of ten recommendations per current playlist."""
    entries = spark.read.parquet(catalogue_for(spark, data_dir).playlist_tracks)
    return evaluation.evaluate_continuation(entries, _vectors(spark, data_dir))


def similar_tracks_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalogue track, its ten most similar other tracks."""
    vectors = _vectors(spark, data_dir)
    profiles = vectors.select(
        F.col("id").alias("source_id"), F.col("features").alias("profile"), F.array("id").alias("seed_ids")
    )
    best = _pruned_candidates(spark, data_dir, vectors, profiles, "source_id")
    recs = sim_ops.recommend_from_profiles(vectors, profiles, key="source_id", pool=15, k=10, candidates=best)
    return recs.select(F.col("source_id").alias("id"), "rank", F.col("id").alias("similar_id"), "sim")


_INDEXES: dict[tuple[str, str], str] = {}


def index_for(spark: SparkSession, data_dir: str) -> ann_ops.IvfIndex:
    """The inverted-list index of the catalogue's snapshot, built and written on
    first use in this application."""
    key = (spark.sparkContext.applicationId, catalogue_for(spark, data_dir).root)
    if key not in _INDEXES:
        path = run_folder(spark, "ivf_index")
        ann_ops.save_index(ann_ops.build_ivf_index(_vectors(spark, data_dir)), path)
        _INDEXES[key] = path
    return ann_ops.load_index(spark, _INDEXES[key])


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations through the inverted-list index instead of a full scan."""
    vectors = _vectors(spark, data_dir)
    profiles = _profiles(spark, data_dir)
    index = index_for(spark, data_dir)
    cands = ann_ops.approx_candidates(index, profiles, "request_id", pool=15)
    return sim_ops.recommend_from_profiles(vectors, profiles, pool=15, k=10, candidates=cands)


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest tracks of every catalogue track."""
    vectors = _vectors(spark, data_dir)
    profiles = vectors.select(
        F.col("id").alias("source_id"), F.col("features").alias("profile"), F.array("id").alias("seed_ids")
    )
    index = index_for(spark, data_dir)
    cands = ann_ops.approx_candidates(index, profiles, "source_id", pool=15)
    recs = sim_ops.recommend_from_profiles(vectors, profiles, key="source_id", pool=15, k=10, candidates=cands)
    return recs.select(F.col("source_id").alias("id"), "rank", F.col("id").alias("similar_id"), "sim")


# ----------------------------------------------------------------- responses


def cover_art_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album cover URL per track with details."""
    return reply_ops.cover_art_urls(_tables(spark, data_dir, "track_details"))


def recommend_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered reply per request with names, links and cover art."""
    details = _tables(spark, data_dir, "track_details")
    return reply_ops.recommend_with_details(
        recommend(spark, data_dir),
        decode_requests(spark, data_dir),
        _song_info(spark, data_dir),
        details,
        TRACK_URL_PREFIX,
    )


def encode_recommend_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``{"playlist": [...]}`` reply message per request id."""
    return reply_ops.encode_recommend_replies(recommend(spark, data_dir), decode_requests(spark, data_dir))


def encode_detailed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``{"final": [...]}`` reply message per request id."""
    return reply_ops.encode_detailed_replies(recommend_with_details(spark, data_dir))


# -------------------------------------------------------------------- search


def search_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 pattern matches per search query; invalid patterns are
    written to an invalid-patterns table of the run."""
    invalid = f"{run_folder(spark, 'search_songs')}/invalid_patterns"
    return serving.search_with_report(_song_info(spark, data_dir), _tables(spark, data_dir, "search_requests"), invalid)


def search_songs_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 plain-text matches per search query."""
    return search_ops.search_songs(
        _song_info(spark, data_dir), _tables(spark, data_dir, "search_requests"), literal=True
    )


def suggest_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest title or artist for every search that finds nothing."""
    return suggest_ops.suggest_searches(_song_info(spark, data_dir), _tables(spark, data_dir, "search_requests"))


def validate_search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searchable queries that are not valid patterns."""
    return search_ops.validate_search_patterns(_tables(spark, data_dir, "search_requests"))


def encode_search_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``{"list": [...]}`` reply message per search query."""
    queries = _tables(spark, data_dir, "search_requests")
    return reply_ops.encode_search_replies(search_songs(spark, data_dir), queries)


# ----------------------------------------------------------------- streaming


def _stream_path(data_dir: str, table: str) -> str:
    """A pattern that matches just this table. A stream takes a plain path only if
    it is a folder, a pattern also if the table is a single file."""
    return f"{data_dir}/{table}.parque[t]"


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request log as a message stream against the pinned snapshot."""
    run = run_folder(spark, "stream_recommendations")
    return rec_stream.serve_stream_to_completion(
        spark, _stream_path(data_dir, "recommend_requests"), _vectors(spark, data_dir), f"{run}/out", f"{run}/checkpoint"
    )


def weekly_top_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks of each week that most requests name, counted from the request log as a stream."""
    run = run_folder(spark, "weekly_top_seeds")
    return charts.chart_to_completion(spark, _stream_path(data_dir, "recommend_requests"), f"{run}/counts", f"{run}/checkpoint")


def stream_search_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the search log as a stream of queries against one song_info snapshot."""
    run = run_folder(spark, "stream_search_songs")
    return search_stream.search_stream_to_completion(
        spark, _stream_path(data_dir, "search_requests"), _song_info(spark, data_dir), f"{run}/out", f"{run}/checkpoint"
    )


def ingest_playlist_dump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump file by file and return the current entry table."""
    run = run_folder(spark, "ingest_playlists")
    lexicon = _tables(spark, data_dir, "sentiment_lexicon")
    return playlist_stream.ingest_to_completion(
        spark, _stream_path(data_dir, "playlists"), lexicon, f"{run}/out", f"{run}/checkpoint"
    )



def stream_feature_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest features as dump files land, fetching only ids not seen before."""
    run = run_folder(spark, "stream_harvest")
    service = _logged_service(spark, _tables(spark, data_dir, "feature_replies"), f"{run}/answers")
    return harvest_stream.harvest_to_completion(
        spark, _stream_path(data_dir, "playlists"), no_rows(spark, "id string"), service, f"{run}/out", f"{run}/checkpoint"
    )
