"""Suggestions equal those of a plain comparison with every name."""

from __future__ import annotations

import random

from cadenza.operators.suggestions import _codes, _Names, closest_names, suggest_searches
from cadenza.plans import jobs


def _edits(text: str, name: str) -> int:
    row = list(range(len(text) + 1))
    best = row[-1]
    for character in name:
        before, row = row, [0]
        for i, wanted in enumerate(text, start=1):
            row.append(min(before[i - 1] + (wanted != character), before[i] + 1, row[-1] + 1))
        best = min(best, row[-1])
    return best


def _closest(query: str, names: list[str]) -> tuple[str, int] | None:
    text = query.strip()
    near = [(_edits(text.lower(), n.lower()), len(n), n) for n in names] if text else []
    near = [n for n in near if n[0] <= len(text) // 4]
    return (min(near)[2], min(near)[0]) if near else None


def test_closest_names_of_random_texts(spark):
    """Invented names over few letters, so that many are close; one is very long."""
    rng = random.Random(8)
    word = lambda most: "".join(rng.choices("abcAé😀 ", k=rng.randint(0, most)))
    names = sorted({word(14) for _ in range(400)} | {"x" * 5_000 + "sunshine"})
    texts = sorted({word(18) for _ in range(150)} | {"sunhsine", "   ", "b"})
    got = closest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(t,) for t in texts], "query string"))
    expected = {t: c for t in texts if (c := _closest(t, names))}
    assert {r["query"]: (r.suggestion, r.edits) for r in got.collect()} == expected
    assert len(expected) > 50 and expected["sunhsine"][1] == 2


def test_texts_longer_than_a_machine_word(spark):
    """Made-up texts of 60 to 70 characters and more."""
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("abcd ", k=200)) for _ in range(5)})
    texts = sorted({n[i : i + k].replace("ab", "x").strip() for n in names for i, k in [(3, 60), (20, 64), (9, 65), (30, 70), (0, 190)]})
    got = closest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(t,) for t in texts], "query string"))
    assert {r["query"]: (r.suggestion, r.edits) for r in got.collect()} == {t: _closest(t, names) for t in texts}


def test_few_names_are_compared_letter_by_letter():
    """Invented names. All that can hold the text are among the few."""
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abcdefghijklmnopqrst", k=12)) for _ in range(5_000)}, key=len, reverse=True)
    near = set(_Names([_codes(n) for n in names]).near(_codes(names[7][2:10]), 2))
    assert {i for i, n in enumerate(names) if _edits(names[7][2:10], n) <= 2} <= near and len(near) < 250


def test_every_search_without_a_result_is_tried(spark, odd_dir):
    found = {r.query_id for r in jobs.search_songs(spark, odd_dir).collect()}
    names = sorted({n for r in jobs.publish_song_info(spark, odd_dir).collect() for n in (r.track_name, r.artist_name) if n is not None})
    queries = [(r.query_id, r.query) for r in spark.read.parquet(f"{odd_dir}/search_requests.parquet").collect()]
    failed = {i: q for i, q in queries if q is not None and len(q) >= 3 and i not in found}
    closest = {q: _closest(q, names) for q in set(failed.values())}
    got = jobs.suggest_searches(spark, odd_dir).collect()
    assert sorted(map(tuple, got)) == sorted((i, *closest[q]) for i, q in failed.items() if closest[q])


def test_no_catalogue_gives_no_suggestion(spark):
    songs = spark.createDataFrame([], "id string, track_name string, artist_name string")
    queries = spark.createDataFrame([(1, "abcd"), (2, None)], "query_id bigint, query string")
    assert suggest_searches(songs, queries).count() == 0
