"""Entries get the sentiment of their title."""

from __future__ import annotations

from cadenza.operators.sentiment import distinct_titles, join_sentiment, score_titles
from cadenza.schemas import SENTIMENT_COLUMNS


def test_entries_stay_in_place_while_they_get_their_sentiment(spark):
    # Invented titles and words.
    titles = ["so happy", "not happy", "plain", None, "so happy", ""]
    entries = spark.createDataFrame(list(enumerate(titles)), "pos int, track_name string")
    lexicon = spark.createDataFrame([("happy", 0.8, 0.9)], "word string, polarity double, subjectivity double")
    scores = score_titles(distinct_titles(entries), lexicon)
    joined = join_sentiment(entries, scores)
    assert joined.columns == [*entries.columns, *SENTIMENT_COLUMNS]
    assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    features = {r.track_name: tuple(r[c] for c in SENTIMENT_COLUMNS) for r in scores.collect()}
    got = sorted((r.pos, r.track_name, tuple(r[c] for c in SENTIMENT_COLUMNS)) for r in joined.collect())
    assert got == [(i, t, features[t]) for i, t in enumerate(titles)]
    assert len(set(features.values())) == 3
