"""Reports on feature lookups equal a plain reading of the call log."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from cadenza.operators import lookups
from cadenza.plans import jobs
from cadenza.schemas import AUDIO_FEATURES, AUDIO_RECORD


def _track_id(uri):
    found = re.search(r"\w+\Z", uri or "")
    return found and found.group()


def _calls(folder):
    """Per id its calls in order, as (error, holds a record)."""
    calls = {}
    for reply in sorted(pq.read_table(f"{folder}/feature_replies.parquet").to_pylist(), key=lambda r: r["reply_id"]):
        held = {r["id"] for r in reply["records"] or [] if r}
        for i in set(reply["ids"]):
            calls.setdefault(i, []).append((reply["error"], i in held))
    return calls


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_retries_equal_a_plain_reading(spark, folder):
    dump = pq.read_table(f"{folder}/playlists.parquet").to_pylist()
    ids = {_track_id(t["track_uri"]) for p in dump for t in p["tracks"] or []}
    want = set()
    for i, calls in _calls(folder).items():
        if i not in ids or calls[0][0] is None:
            continue
        answer = next((n for n, (error, _) in enumerate(calls) if error is None), None)
        made = calls if answer is None else calls[: answer + 1]
        outcome = "failed" if answer is None else "recovered" if calls[answer][1] else "unknown"
        want.add((i, len(made), [e for e, _ in made if e is not None][-1], outcome))
    got = [tuple(r) for r in jobs.retry_failed_lookups(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_missing_tracks_equal_a_plain_reading(spark, folder):
    current = {}
    for p in pq.read_table(f"{folder}/playlists.parquet").to_pylist():
        if p["pid"] not in current or p["modified_at"] > current[p["pid"]]["modified_at"]:
            current[p["pid"]] = p
    audio = pq.read_table(f"{folder}/audio_features.parquet").to_pylist()
    stored = {a["uri"] for a in audio}
    usable = {a["uri"] for a in audio if all(a[f] is not None and a[f] == a[f] for f in AUDIO_FEATURES)}
    calls, counts = _calls(folder), {}
    for p in current.values():
        for uri in {t["track_uri"] for t in p["tracks"] or []} - usable - {None}:
            counts[uri] = counts.get(uri, 0) + 1
    want = set()
    for uri, n in counts.items():
        asked = calls.get(_track_id(uri), [])
        answers = [held for error, held in asked if error is None]
        if not _track_id(uri):
            reason = "no id"
        elif uri in stored:
            reason = "incomplete"
        elif not asked:
            reason = "never asked"
        elif not answers:
            reason = "lookup failed"
        else:
            reason = "not stored" if answers[0] else "unknown"
        want.add((uri, n, reason))
    got = [tuple(r) for r in jobs.explain_missing_tracks(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_a_retry_ends_with_its_first_answer(spark):
    # a made-up call log: x fails twice, is answered, and is asked once more
    record = "array<struct<id: string, tempo: double>>"
    log = spark.createDataFrame(
        [(1, ["x", "x", "y", "z"], None, "busy"), (2, ["x", "z"], None, "late"), (3, ["x", "y"], [("x", 1.0), None], None), (4, ["x"], None, "gone")],
        f"reply_id long, ids array<string>, records {record}, error string",
    )
    ids = spark.createDataFrame([("x",), ("y",), ("z",), ("never",)], "id string")
    outcomes = lookups.retried_lookups(ids, log)
    assert {tuple(r) for r in outcomes.collect()} == {
        ("x", 3, "late", "recovered"), ("y", 2, "busy", "unknown"), ("z", 2, "late", "failed"),
    }
    assert [tuple(r) for r in lookups.recovered_records(outcomes, log).collect()] == [("x", 1.0)]


def test_answers_carry_one_record_each_not_whole_replies(spark):
    # a made-up call log: one failed call, then one that doesn't know y
    ids = [f"t{i}" for i in range(50)]
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in AUDIO_RECORD.fields)
    record = lambda i: {"id": i, "tempo": 1.0}
    log = spark.createDataFrame(
        [(1, [*ids, "t0"], None, "busy"), (2, [*ids, "y"], [*map(record, ids), None], None)],
        f"reply_id long, ids array<string>, records array<struct<{fields}>>, error string",
    )
    answers = lookups.answers_by_call(log)
    got = {(r.id, r.attempt): (r.reply_id, r.error, r.record and r.record.id) for r in answers.collect()}
    want = {(i, 1): (1, "busy", None) for i in ids} | {(i, 2): (2, None, i) for i in ids} | {("y", 1): (2, None, None)}
    assert got == want and answers.count() == len(want)
