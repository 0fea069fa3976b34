"""Title sentiment from a word lexicon.

Each distinct title is scored once: its tokens are looked up in the lexicon
(a broadcast join behind a size check), a hit right after a negation word has
its polarity multiplied by -0.5, and polarity and subjectivity are the means
over hits. The scores are bucketed into six sparse features and joined back to
every entry on the title.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import title_tokens
from cadenza.functions.vectors import bucket_polarity, bucket_subjectivity
from cadenza.operators.joins import broadcast_if_bounded
from cadenza.schemas import SENTIMENT_COLUMNS
from cadenza.session import materialize

NEGATIONS = ["no", "not", "never"]  # words that flip the next hit
NEGATION_FACTOR = -0.5
MAX_BROADCAST_LEXICON = 2_000_000
MAX_BROADCAST_TITLES = 1_000_000


def distinct_titles(entries: DataFrame) -> DataFrame:
    """Unique track titles (exact, case-sensitive; null is one title)."""
    return entries.select("track_name").distinct()


def score_titles(
    titles: DataFrame,
    lexicon: DataFrame,
    low: float = 1 / 3,
    high: float = 1 / 3,
    subjectivity_weight: float = 0.3,
    polarity_weight: float = 0.5,
) -> DataFrame:
    """Polarity, subjectivity and the six bucket features per distinct title."""
    tokens = title_tokens("track_name")
    pairs = F.transform(
        tokens,
        lambda tok, i: F.struct(
            i.alias("place"),
            tok.alias("token"),
            F.when(i > 0, F.element_at(tokens, i)).isin(NEGATIONS).alias("negated"),
        ),
    )
    words = broadcast_if_bounded(
        lexicon.select(F.col("word").alias("token"), "polarity", "subjectivity"), MAX_BROADCAST_LEXICON
    )
    hits = (
        titles.select("track_name", F.explode_outer(pairs).alias("p"))
        .select("track_name", "p.place", "p.token", F.coalesce("p.negated", F.lit(False)).alias("negated"))
        .join(words, "token", "left")
    )
    polarity = F.when(F.col("negated"), F.col("polarity") * F.lit(NEGATION_FACTOR)).otherwise(F.col("polarity"))
    hit = F.when(F.col("polarity").isNotNull(), F.struct("place", polarity.alias("polarity"), "subjectivity"))
    # Summed in the order of the title, so that the last bit of a mean never
    # depends on how the words were joined.
    in_order = hits.groupBy("track_name").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    scored = in_order.select("track_name", _mean("polarity").alias("polarity"), _mean("subjectivity").alias("subjectivity"))
    return _bucketed(scored, low, high, subjectivity_weight, polarity_weight)


def _mean(field: str) -> F.Column:
    """Mean of a field over the array ``hits``, added up from first to last; 0 without hits."""
    total = F.aggregate("hits", F.lit(0.0), lambda total, hit: total + hit[field])
    return F.when(F.size("hits") > 0, total / F.size("hits")).otherwise(F.lit(0.0))


def _bucketed(scored: DataFrame, low: float, high: float, subjectivity_weight: float, polarity_weight: float) -> DataFrame:
    buckets = bucket_subjectivity("subjectivity", low, high, subjectivity_weight) + bucket_polarity(
        "polarity", polarity_weight
    )
    return scored.select(
        "track_name",
        "polarity",
        "subjectivity",
        *[b.alias(name) for b, name in zip(buckets, SENTIMENT_COLUMNS)],
    )


def score_titles_with(
    titles: DataFrame,
    scorer: Callable[[pd.Series], pd.DataFrame],
    low: float = 1 / 3,
    high: float = 1 / 3,
    subjectivity_weight: float = 0.3,
    polarity_weight: float = 0.5,
) -> DataFrame:
    """Score distinct titles with a caller-supplied analyser instead of the lexicon.

    ``scorer`` maps a batch of titles (a pandas Series, nulls included) to a
    DataFrame with ``polarity`` and ``subjectivity`` columns. It runs as a
    vectorised pandas UDF on the executors, once per distinct title, and its
    scores are bucketed like the lexicon scores.
    """

    @F.pandas_udf("struct<polarity: double, subjectivity: double>")
    def analyse(batch: pd.Series) -> pd.DataFrame:
        out = scorer(batch)
        return pd.DataFrame({"polarity": out["polarity"].astype(float), "subjectivity": out["subjectivity"].astype(float)})

    scored = titles.select("track_name", analyse("track_name").alias("s")).select(
        "track_name", "s.polarity", "s.subjectivity"
    )
    return _bucketed(scored, low, high, subjectivity_weight, polarity_weight)


def join_sentiment(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach the six sentiment features to every entry by exact title.

    ``scores`` holds every title of the entries, null included. Most titles
    have no word of the lexicon and so the same features. Only the others are
    looked up, so that entries, the widest rows of the catalogue, mostly need no
    shuffle. With too many such titles to send to all executors they are joined
    by title, and the adaptive planner splits a title that many entries share.
    """
    scores = materialize(scores.select(F.col("track_name").alias("_title"), "polarity", "subjectivity", *SENTIMENT_COLUMNS))
    neutral = (F.col("polarity") == 0) & (F.col("subjectivity") == 0)
    plain = scores.where(neutral).select(*SENTIMENT_COLUMNS).first() or dict.fromkeys(SENTIMENT_COLUMNS)
    telling = broadcast_if_bounded(scores.where(~neutral).select("_title", *SENTIMENT_COLUMNS), MAX_BROADCAST_TITLES)
    features = [F.coalesce(c, F.lit(plain[c]).cast("double")).alias(c) for c in SENTIMENT_COLUMNS]
    joined = entries.join(telling, entries["track_name"].eqNullSafe(telling["_title"]), "left")
    return joined.select(*entries.columns, *features)
