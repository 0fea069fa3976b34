"""DuckDB SQL stating what the table jobs return.

Each statement runs over views named after the tables (``playlists``,
``audio_features``, ``track_details``, ``recommend_requests``,
``search_requests``, ``sentiment_lexicon``). They are written for clarity,
not speed, and serve as the test oracle of the Spark jobs in
:mod:`cadenza.plans.jobs`. Search by Java-syntax pattern has no entry, since
DuckDB's regex dialect differs; its plain-text variant does.
"""

from __future__ import annotations

from cadenza.schemas import AUDIO_FEATURES, SCALED_COLUMNS, SENTIMENT_COLUMNS, VECTOR_COLUMNS

_FEATURES = ", ".join(AUDIO_FEATURES)
_ANY_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in AUDIO_FEATURES)
_DEDUP_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["id", *AUDIO_FEATURES, "key", "mode"])
_SCALED = ",\n".join(
    f"CASE WHEN b.{c}_max = b.{c}_min THEN CAST(0.5 AS DOUBLE) ELSE (a.{c} - b.{c}_min) / (b.{c}_max - b.{c}_min) END AS {c}_scaled"
    for c in AUDIO_FEATURES
)
_BOUNDS = ", ".join(f"min({c}) AS {c}_min, max({c}) AS {c}_max" for c in AUDIO_FEATURES)
_KEYS = ", ".join(f"CASE WHEN a.key = {i} THEN CAST(0.5 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS key{i}" for i in range(11))
_VECTOR = ", ".join(f"CAST({c} AS DOUBLE)" for c in VECTOR_COLUMNS)
_SENT = ", ".join(SENTIMENT_COLUMNS)
_SCALED_COLS = ", ".join(SCALED_COLUMNS)
_KEY_COLS = ", ".join(f"key{i}" for i in range(11))

# Current playlists, their entries, title scores and the entry table.
PLAYLIST_TRACKS_CTES = f"""
current_playlists AS (
  SELECT * FROM playlists
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
entries AS (
  SELECT pid, name AS playlist_name, num_followers, num_tracks, duration_ms AS playlist_duration_ms,
         num_artists, unnest(tracks) AS t
  FROM current_playlists
),
flat AS (
  SELECT pid, playlist_name, num_followers, num_tracks, playlist_duration_ms, num_artists,
         t.pos AS pos, t.track_uri AS track_uri, t.track_name AS track_name, t.artist_name AS artist_name,
         t.artist_uri AS artist_uri, t.album_uri AS album_uri, t.album_name AS album_name,
         t.duration_ms AS duration_ms
  FROM entries
),
titles AS (SELECT DISTINCT track_name FROM flat),
tokens AS (
  SELECT track_name, regexp_extract_all(lower(track_name), '[\\p{{L}}\\p{{Nd}}'']+') AS tok FROM titles
),
token_rows AS (
  SELECT track_name, tok, unnest(tok) AS token, unnest(generate_series(1, len(tok))) AS i FROM tokens
),
hits AS (
  SELECT r.track_name,
         l.polarity * CASE WHEN r.i > 1 AND r.tok[r.i - 1] IN ('no', 'not', 'never') THEN CAST(-0.5 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END AS pol,
         l.subjectivity AS subj
  FROM token_rows r JOIN sentiment_lexicon l ON l.word = r.token
),
scores AS (
  SELECT t.track_name, coalesce(avg(h.pol), CAST(0.0 AS DOUBLE)) AS polarity, coalesce(avg(h.subj), CAST(0.0 AS DOUBLE)) AS subjectivity
  FROM titles t LEFT JOIN hits h ON h.track_name IS NOT DISTINCT FROM t.track_name
  GROUP BY t.track_name
),
title_sentiment AS (
  SELECT track_name, polarity, subjectivity,
    CASE WHEN subjectivity < CAST(1 AS DOUBLE) / 3 THEN CAST(0.3 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS subjectivity_low,
    CASE WHEN subjectivity = CAST(1 AS DOUBLE) / 3 THEN CAST(0.3 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS subjectivity_medium,
    CASE WHEN subjectivity > CAST(1 AS DOUBLE) / 3 THEN CAST(0.3 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS subjectivity_high,
    CASE WHEN polarity < 0 THEN CAST(0.5 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS polarity_negative,
    CASE WHEN polarity = 0 THEN CAST(0.5 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS polarity_neutral,
    CASE WHEN polarity > 0 THEN CAST(0.5 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS polarity_positive
  FROM scores
),
playlist_tracks AS (
  SELECT f.*, {", ".join("s." + c for c in SENTIMENT_COLUMNS)}
  FROM flat f JOIN title_sentiment s ON s.track_name IS NOT DISTINCT FROM f.track_name
)"""

# Accepted audio, fit, scaling and the catalogue.
TRACK_FEATURES_CTES = f"""
accepted AS (
  SELECT id, uri, {_FEATURES}, key, mode FROM audio_features
  WHERE NOT ({_ANY_MISSING})
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY {_DEDUP_ORDER}) = 1
),
bounds AS (SELECT {_BOUNDS} FROM accepted),
scaled AS (
  SELECT a.id, a.uri, {_SCALED}, {_KEYS}, CASE WHEN a.mode = 0 THEN CAST(0.5 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS mode0
  FROM accepted a, bounds b
),
tracks AS (
  SELECT track_uri, track_name, artist_name, {_SENT} FROM playlist_tracks
  QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY track_name NULLS FIRST, artist_name NULLS FIRST) = 1
),
track_features AS (
  SELECT s.id, t.track_uri, t.track_name, t.artist_name, {", ".join("t." + c for c in SENTIMENT_COLUMNS)},
         {_SCALED_COLS}, {_KEY_COLS}, mode0
  FROM tracks t JOIN scaled s ON s.uri = t.track_uri
),
vectors AS (SELECT id, [{_VECTOR}] AS features FROM track_features
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY track_uri) = 1)"""

# Decoded requests, seeds and profiles.
REQUESTS_CTES = """
parsed AS (
  SELECT msg_offset, body, json_keys(body)[1] AS request_id
  FROM recommend_requests
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
),
valid AS (
  SELECT msg_offset, request_id, json_extract(body, '$.*')[1] AS v
  FROM parsed
),
arrays AS (SELECT msg_offset, request_id, v FROM valid WHERE json_type(v) = 'ARRAY'),
first_delivery AS (
  SELECT * FROM arrays QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY msg_offset) = 1
),
elements AS (
  SELECT request_id, msg_offset, e, i
  FROM (SELECT request_id, msg_offset, unnest(json_extract(v, '$[*]')) AS e,
               unnest(generate_series(1, CAST(json_array_length(v) AS BIGINT))) AS i FROM first_delivery)
),
decoded AS (
  SELECT f.request_id, f.msg_offset,
         coalesce(list(json_extract_string(e.e, '$') ORDER BY e.i)
                  FILTER (WHERE json_type(e.e) = 'VARCHAR' AND json_extract_string(e.e, '$') <> '-1'), []) AS seeds
  FROM first_delivery f LEFT JOIN elements e ON e.request_id = f.request_id
  GROUP BY f.request_id, f.msg_offset
),
seeds AS (
  SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, seeds[i] AS id
  FROM (SELECT request_id, seeds, unnest(generate_series(1, len(seeds))) AS i FROM decoded WHERE len(seeds) > 0)
),
known AS (SELECT s.request_id, s.id, v.features FROM seeds s JOIN vectors v ON v.id = s.id),
profiles AS (
  SELECT request_id, [PROFILE_SUMS] AS profile, list(DISTINCT id) AS seed_ids
  FROM known GROUP BY request_id
)"""

REQUESTS_CTES = REQUESTS_CTES.replace(
    "PROFILE_SUMS", ", ".join(f"sum(features[{i}])" for i in range(1, len(VECTOR_COLUMNS) + 1))
)

# Every profile against every track, and the ranked lists.
SCORING_CTES = """
scored AS (
  SELECT p.request_id, v.id, p.seed_ids,
         CASE WHEN sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)) = 0
              THEN CAST(0.0 AS DOUBLE)
              ELSE list_dot_product(p.profile, v.features)
                   / (sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)))
         END AS sim
  FROM profiles p, vectors v
),
pool AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(sim, 9) DESC, id) AS pool_rank FROM scored
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


PLAYLIST_TRACKS_SQL = _with(PLAYLIST_TRACKS_CTES) + "\nSELECT * FROM playlist_tracks"

TITLE_SENTIMENT_SQL = (
    _with(
        PLAYLIST_TRACKS_CTES.replace("FROM current_playlists\n)", "FROM playlists\n)", 1),
    )
    + "\nSELECT * FROM title_sentiment"
)

TRACK_FEATURES_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES) + "\nSELECT * FROM track_features"

TRACK_VECTORS_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES) + "\nSELECT * FROM vectors"

SONG_INFO_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES) + "\nSELECT id, track_name, artist_name FROM track_features"

DEDUP_TRACKS_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES) + "\nSELECT * FROM tracks"

DEDUP_AUDIO_SQL = f"""
SELECT id, uri, {_FEATURES}, key, mode FROM audio_features
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY {_DEDUP_ORDER}) = 1
"""

INCOMPLETE_AUDIO_SQL = f"SELECT * FROM audio_features WHERE {_ANY_MISSING}"

FEATURE_BOUNDS_SQL = (
    "WITH "
    + TRACK_FEATURES_CTES.split("bounds AS")[0].rstrip().rstrip(",")
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, min({c}) AS min_value, max({c}) AS max_value FROM accepted" for c in AUDIO_FEATURES
    )
)

CATEGORY_SIZES_SQL = (
    "WITH "
    + TRACK_FEATURES_CTES.split("bounds AS")[0].rstrip().rstrip(",")
    + "\nSELECT CAST(greatest(max(key), 0) AS BIGINT) AS key_width, CAST(greatest(max(mode), 0) AS BIGINT) AS mode_width"
    + " FROM accepted"
)

SCALED_AUDIO_SQL = (
    "WITH "
    + TRACK_FEATURES_CTES.split("tracks AS")[0].rstrip().rstrip(",")
    + "\nSELECT * FROM scaled"
)

DECODE_REQUESTS_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES) + "\nSELECT * FROM decoded"

# Ten seeds in the most requests of each week; weeks begin on Monday.
WEEKLY_SEEDS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES)
    + """,
weekly AS (
  SELECT CAST(date_trunc('week', m.received_at) AS DATE) AS week, s.id, count(DISTINCT s.request_id) AS requests
  FROM decoded d JOIN recommend_requests m USING (msg_offset) JOIN seeds s USING (request_id)
  GROUP BY 1, 2
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY requests DESC, id) AS INTEGER) AS rank, id, requests
FROM weekly QUALIFY rank <= 10"""
)

CLEAN_SEEDS_SQL = _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES) + "\nSELECT * FROM seeds"

UNKNOWN_SEEDS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES)
    + "\nSELECT request_id, pos, id FROM seeds s WHERE NOT EXISTS (SELECT 1 FROM vectors v WHERE v.id = s.id)"
)

PROFILES_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES) + "\nSELECT request_id, profile FROM profiles"
)

SCORE_ALL_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES)
    + "\nSELECT request_id, id, sim FROM scored"
)

TOP_CANDIDATES_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES)
    + "\nSELECT request_id, CAST(pool_rank AS INTEGER) AS pool_rank, id, sim FROM pool WHERE pool_rank <= 15"
)

RECOMMEND_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES)
    + """
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY pool_rank) AS INTEGER) AS rank, id, sim
FROM pool WHERE pool_rank <= 15 AND NOT list_contains(seed_ids, id)
QUALIFY rank <= 10"""
)

RECOMMEND_FILL_K_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES)
    + """
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(sim, 9) DESC, id) AS INTEGER) AS rank,
       id, sim
FROM scored WHERE NOT list_contains(seed_ids, id)
QUALIFY rank <= 10"""
)

SIMILAR_TRACKS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES)
    + """,
pairs AS (
  SELECT a.id, b.id AS similar_id,
         CASE WHEN sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features)) = 0
              THEN CAST(0.0 AS DOUBLE)
              ELSE list_dot_product(a.features, b.features)
                   / (sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features)))
         END AS sim
  FROM vectors a, vectors b
),
pool AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(sim, 9) DESC, similar_id) AS pool_rank FROM pairs
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY pool_rank) AS INTEGER) AS rank, similar_id, sim
FROM pool WHERE pool_rank <= 15 AND similar_id <> id
QUALIFY rank <= 10"""
)

COVER_ART_SQL = "SELECT id, album.images[-1].url AS img_url FROM track_details"

EXTRACT_TRACK_ID_SQL = """
SELECT track_uri, nullif(regexp_extract(track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') AS id
FROM (SELECT DISTINCT unnest(tracks).track_uri AS track_uri FROM playlists) WHERE track_uri IS NOT NULL
"""

INVALID_TRACK_URIS_SQL = (
    _with(PLAYLIST_TRACKS_CTES)
    + """
SELECT pid, pos, track_uri FROM flat
WHERE nullif(regexp_extract(track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') IS NULL"""
)

VALIDATE_PLAYLIST_COUNTS_SQL = """
WITH current_playlists AS (
  SELECT * FROM playlists QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
actual AS (
  SELECT pid, num_tracks, CAST(len(coalesce(tracks, [])) AS BIGINT) AS actual_tracks,
         duration_ms, CAST(coalesce(list_sum([t.duration_ms FOR t IN coalesce(tracks, [])]), 0) AS BIGINT) AS actual_duration_ms,
         num_artists, CAST(len(list_distinct([t.artist_uri FOR t IN coalesce(tracks, [])])) AS BIGINT) AS actual_artists,
         num_albums, CAST(len(list_distinct([t.album_uri FOR t IN coalesce(tracks, [])])) AS BIGINT) AS actual_albums
  FROM current_playlists
)
SELECT * FROM actual
WHERE num_tracks <> actual_tracks OR duration_ms <> actual_duration_ms
   OR num_artists <> actual_artists OR num_albums <> actual_albums
"""

FLATTEN_TRACKS_SQL = (
    _with(PLAYLIST_TRACKS_CTES.replace("FROM current_playlists\n)", "FROM playlists\n)", 1)) + "\nSELECT * FROM flat"
)

CURRENT_PLAYLISTS_SQL = """
SELECT * FROM playlists QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
"""

TRACKS_TOGETHER_SQL = """
WITH current_playlists AS (
  SELECT * FROM playlists QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
held AS (
  SELECT DISTINCT pid, track_uri FROM (SELECT pid, unnest(tracks).track_uri AS track_uri FROM current_playlists)
  WHERE nullif(regexp_extract(track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') IS NOT NULL
),
counts AS (
  SELECT a.track_uri, b.track_uri AS other_uri, count(*) AS shared
  FROM held a JOIN held b ON a.pid = b.pid AND a.track_uri <> b.track_uri GROUP BY ALL
)
SELECT track_uri, CAST(row_number() OVER (PARTITION BY track_uri ORDER BY shared DESC, other_uri) AS INTEGER) AS rank, other_uri, shared
FROM counts QUALIFY rank <= 10
"""

TITLE_TRACKS_SQL = """
WITH current_playlists AS (
  SELECT pid, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS title, tracks
  FROM playlists QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
),
held AS (
  SELECT DISTINCT pid, title, track_uri FROM (SELECT pid, title, unnest(tracks).track_uri AS track_uri FROM current_playlists)
  WHERE nullif(regexp_extract(track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') IS NOT NULL
),
shares AS (
  SELECT title, track_uri,
         count(*) / (SELECT count(*) FROM current_playlists c WHERE c.title = h.title)
         - (SELECT count(*) FROM held o WHERE o.track_uri = h.track_uri) / (SELECT count(*) FROM current_playlists) AS score
  FROM held h GROUP BY title, track_uri
)
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY round(score, 9) DESC, track_uri) AS INTEGER) AS rank, track_uri, score
FROM shares QUALIFY rank <= 10
"""

PLAYLIST_REQUESTS_SQL = """
WITH current_playlists AS (
  SELECT * FROM playlists QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC) = 1
)
SELECT CAST(pid AS VARCHAR) AS request_id,
       '{"' || pid || '":[' || array_to_string(['"' || i || '"' FOR i IN
         [nullif(regexp_extract(t.track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') FOR t IN coalesce(tracks, [])] IF i IS NOT NULL], ',') || ']}' AS body
FROM current_playlists
"""

POPULAR_TRACKS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES)
    + """,
counts AS (
  SELECT track_uri, count(DISTINCT pid) AS playlists FROM playlist_tracks WHERE track_uri IS NOT NULL GROUP BY track_uri
)
SELECT CAST(row_number() OVER (ORDER BY c.playlists DESC, f.id) AS INTEGER) AS rank, f.id, f.track_uri, f.track_name,
       f.artist_name, CAST(c.playlists AS BIGINT) AS playlists
FROM counts c JOIN track_features f ON f.track_uri = c.track_uri
QUALIFY rank <= 100"""
)

RECOMMEND_REPLIES_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES)
    + """,
recs AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY pool_rank) AS INTEGER) AS rank, id
  FROM pool WHERE pool_rank <= 15 AND NOT list_contains(seed_ids, id)
  QUALIFY rank <= 10
)
SELECT d.request_id,
       to_json({'playlist': coalesce(list(r.id ORDER BY r.rank) FILTER (WHERE r.id IS NOT NULL), []::VARCHAR[])}) AS value
FROM decoded d LEFT JOIN recs r ON r.request_id = d.request_id
GROUP BY d.request_id"""
)

CATALOGUE_SUMMARY_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES)
    + """
SELECT (SELECT count(*) FROM current_playlists) AS playlists,
       (SELECT count(*) FROM playlist_tracks) AS entries,
       (SELECT count(DISTINCT track_uri) FROM playlist_tracks) AS distinct_tracks,
       (SELECT count(*) FROM track_features) AS featured_tracks,
       (SELECT count(*) FROM audio_features) AS audio_records,
       (SELECT count(*) FROM decoded) AS requests,
       (SELECT count(*) FROM recommend_requests WHERE msg_offset NOT IN (SELECT msg_offset FROM arrays))
         AS rejected_messages"""
)

APPEND_AUDIO_SQL = "SELECT * FROM audio_features UNION ALL SELECT * FROM audio_features"

PLAYLIST_RECOMMEND_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES)
    + """,
pl_known AS (
  SELECT f.pid, v.id, v.features
  FROM flat f JOIN vectors v ON v.id = nullif(regexp_extract(f.track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '')
),
pl_profiles AS (SELECT pid, [PROFILE_SUMS] AS profile, list(DISTINCT id) AS seed_ids FROM pl_known GROUP BY pid),
pl_scored AS (
  SELECT p.pid, v.id, p.seed_ids,
         CASE WHEN sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)) = 0
              THEN CAST(0.0 AS DOUBLE)
              ELSE list_dot_product(p.profile, v.features)
                   / (sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)))
         END AS sim
  FROM pl_profiles p, vectors v
),
pl_pool AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY round(sim, 9) DESC, id) AS pool_rank FROM pl_scored
)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY pool_rank) AS INTEGER) AS rank, id, sim
FROM pl_pool WHERE pool_rank <= 15 AND NOT list_contains(seed_ids, id)
QUALIFY rank <= 10"""
).replace("PROFILE_SUMS", ", ".join(f"sum(features[{i}])" for i in range(1, len(VECTOR_COLUMNS) + 1)))

DETAILS_CTES = """
recs AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY pool_rank) AS INTEGER) AS rank, id
  FROM pool WHERE pool_rank <= 15 AND NOT list_contains(seed_ids, id)
  QUALIFY rank <= 10
),
covers AS (SELECT id, album.images[-1].url AS img_url FROM track_details),
items AS (
  SELECT r.request_id, r.rank, r.id, t.track_name, t.artist_name,
         'https://tracks.example.invalid/track/' || r.id AS url, c.img_url
  FROM recs r LEFT JOIN (
    SELECT id, track_name, artist_name FROM track_features
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY track_name NULLS FIRST, artist_name NULLS FIRST) = 1
  ) t ON t.id = r.id LEFT JOIN covers c ON c.id = r.id
),
details AS (
  SELECT d.request_id,
         coalesce(
           list({'rank': i.rank, 'id': i.id, 'track_name': i.track_name, 'artist_name': i.artist_name,
                 'url': i.url, 'img_url': i.img_url}
                ORDER BY i.rank, i.id, i.track_name NULLS FIRST, i.artist_name NULLS FIRST, i.url,
                         i.img_url NULLS FIRST)
             FILTER (WHERE i.id IS NOT NULL),
           []) AS items
  FROM decoded d LEFT JOIN items i ON i.request_id = d.request_id
  GROUP BY d.request_id
)"""

DETAILS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES, DETAILS_CTES)
    + "\nSELECT request_id, items FROM details"
)

DETAILED_REPLIES_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES, SCORING_CTES, DETAILS_CTES)
    + """
SELECT request_id,
       to_json({'final': [{'id': x.id, 'track_name': x.track_name, 'artist_name': x.artist_name, 'url': x.url,
                           'img_url': x.img_url} FOR x IN items]}) AS value
FROM details"""
)

LITERAL_SEARCH_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES)
    + """,
asked AS (SELECT query_id, query FROM search_requests WHERE query IS NOT NULL AND length(query) >= 3),
matches AS (
  SELECT a.query_id, t.id, t.track_name, t.artist_name
  FROM asked a JOIN track_features t
    ON contains(lower(t.track_name), lower(a.query)) OR contains(lower(t.artist_name), lower(a.query))
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY id) AS INTEGER) AS rank, id, track_name,
       artist_name
FROM matches
QUALIFY rank <= 20"""
)

MALFORMED_REQUESTS_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES, REQUESTS_CTES)
    + """
SELECT msg_offset, received_at, body,
       CASE WHEN body IS NULL THEN 'null body'
            WHEN trim(body) = '' THEN 'empty body'
            WHEN NOT json_valid(body) THEN 'not valid JSON (malformed or truncated)'
            WHEN json_type(body) <> 'OBJECT' THEN 'not a JSON object'
            WHEN len(json_keys(body)) = 0 THEN 'empty object'
            ELSE 'first value is not an array' END AS reason
FROM recommend_requests
WHERE msg_offset NOT IN (SELECT msg_offset FROM arrays)"""
)

CONTINUATION_SQL = (
    _with(PLAYLIST_TRACKS_CTES, TRACK_FEATURES_CTES)
    + """,
known AS (
  SELECT pid, pos, id FROM (
    SELECT f.pid, f.pos, nullif(regexp_extract(f.track_uri, '([\\p{L}\\p{Nd}_]+)\\z', 1), '') AS id
    FROM flat f)
  WHERE id IN (SELECT id FROM vectors)
),
ranked AS (
  SELECT pid, pos, id, row_number() OVER (PARTITION BY pid ORDER BY pos, id) AS rn, count(*) OVER (PARTITION BY pid) AS n
  FROM known
),
split AS (
  SELECT pid, id, rn > n - greatest(1, CAST(ceil(n * 0.2) AS BIGINT)) AS held_out FROM ranked WHERE n >= 2
),
ev_profiles AS (
  SELECT s.pid, [PROFILE_SUMS] AS profile, list(DISTINCT s.id) AS seed_ids
  FROM split s JOIN vectors v ON v.id = s.id WHERE NOT s.held_out GROUP BY s.pid
),
ev_scored AS (
  SELECT p.pid, v.id,
         CASE WHEN sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)) = 0
              THEN CAST(0.0 AS DOUBLE)
              ELSE list_dot_product(p.profile, v.features)
                   / (sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.features, v.features)))
         END AS sim
  FROM ev_profiles p, vectors v WHERE NOT list_contains(p.seed_ids, v.id)
),
ev_recs AS (
  SELECT pid, id FROM ev_scored
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY round(sim, 9) DESC, id) <= 10
),
hidden AS (SELECT DISTINCT pid, id FROM split WHERE held_out),
per_pid AS (
  SELECT s.pid,
         CAST(sum(CASE WHEN NOT s.held_out THEN 1 ELSE 0 END) AS BIGINT) AS seeds,
         CAST(count(DISTINCT CASE WHEN s.held_out THEN s.id END) AS BIGINT) AS held_out
  FROM split s GROUP BY s.pid
),
counts AS (
  SELECT p.pid, p.seeds, p.held_out,
         CAST((SELECT count(*) FROM ev_recs r WHERE r.pid = p.pid) AS BIGINT) AS returned,
         CAST((SELECT count(*) FROM ev_recs r JOIN hidden h ON h.pid = r.pid AND h.id = r.id WHERE r.pid = p.pid)
              AS BIGINT) AS hits
  FROM per_pid p
)
SELECT pid, seeds, held_out, returned, hits,
       CASE WHEN returned > 0 THEN hits / returned ELSE CAST(0.0 AS DOUBLE) END AS precision_at_k,
       hits / held_out AS recall_at_k
FROM counts"""
).replace("PROFILE_SUMS", ", ".join(f"sum(v.features[{i}])" for i in range(1, len(VECTOR_COLUMNS) + 1)))

SQL_BY_JOB = {
    "evaluate_playlist_continuation": CONTINUATION_SQL,
    "stream_recommendations": RECOMMEND_SQL,
    "weekly_top_seeds": WEEKLY_SEEDS_SQL,
    "ingest_playlist_dump_stream": PLAYLIST_TRACKS_SQL,
    "reject_malformed_requests": MALFORMED_REQUESTS_SQL,
    "search_songs_literal": LITERAL_SEARCH_SQL,
    "recommend_with_details": DETAILS_SQL,
    "encode_detailed_replies": DETAILED_REPLIES_SQL,
    "append_audio_records": APPEND_AUDIO_SQL,
    "recommend_for_playlists": PLAYLIST_RECOMMEND_SQL,
    "encode_recommend_replies": RECOMMEND_REPLIES_SQL,
    "catalogue_summary": CATALOGUE_SUMMARY_SQL,
    "popular_tracks": POPULAR_TRACKS_SQL,
    "tracks_played_together": TRACKS_TOGETHER_SQL,
    "recommend_by_title": TITLE_TRACKS_SQL,
    "queue_playlist_requests": PLAYLIST_REQUESTS_SQL,
    "build_playlist_tracks": PLAYLIST_TRACKS_SQL,
    "flatten_tracks": FLATTEN_TRACKS_SQL,
    "current_playlists": CURRENT_PLAYLISTS_SQL,
    "score_title_sentiment": TITLE_SENTIMENT_SQL,
    "build_track_features": TRACK_FEATURES_SQL,
    "export_track_vectors": TRACK_VECTORS_SQL,
    "rebuild_catalogue": TRACK_VECTORS_SQL,
    "publish_song_info": SONG_INFO_SQL,
    "dedup_tracks": DEDUP_TRACKS_SQL,
    "dedup_audio_features": DEDUP_AUDIO_SQL,
    "reject_incomplete_audio": INCOMPLETE_AUDIO_SQL,
    "fit_feature_bounds": FEATURE_BOUNDS_SQL,
    "fit_category_sizes": CATEGORY_SIZES_SQL,
    "scale_audio_features": SCALED_AUDIO_SQL,
    "decode_requests": DECODE_REQUESTS_SQL,
    "clean_seed_lists": CLEAN_SEEDS_SQL,
    "unknown_seeds": UNKNOWN_SEEDS_SQL,
    "playlist_profiles": PROFILES_SQL,
    "score_all_candidates": SCORE_ALL_SQL,
    "top_candidates": TOP_CANDIDATES_SQL,
    "recommend": RECOMMEND_SQL,
    "recommend_fill_k": RECOMMEND_FILL_K_SQL,
    "similar_tracks_all": SIMILAR_TRACKS_SQL,
    "cover_art_urls": COVER_ART_SQL,
    "extract_track_id": EXTRACT_TRACK_ID_SQL,
    "invalid_track_uris": INVALID_TRACK_URIS_SQL,
    "validate_playlist_counts": VALIDATE_PLAYLIST_COUNTS_SQL,
}
