"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over the words of a text, fitted on labelled documents.
In each labelled text that mentions a group, the mention is swapped for another
group of the same kind, and a change of score is penalised. So a group that
stands in many toxic texts does not make neutral mentions of it toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cadenza.llm.storage import prepare, written
from cadenza.llm.words import find_words, mixed, slices

#: Terms that can stand for each other; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
    ("frauen", "männer"),
    ("mujeres", "hombres"),
    ("femmes", "hommes"),
)
#: Labelled documents of each class that the fit reads at most.
FIT_ROWS_A_CLASS = 10_000
#: Words and word beginnings that the fit weighs at most.
FIT_FEATURES = 1_000
LETTERS_OF_A_BEGINNING = 5
SWAP_PENALTY = 10.0
RIDGE = 1e-5
INTERCEPT_RIDGE = 3e-3
#: Standard deviations by which a feature's toxic share must differ from the overall one.
LEAST_DEVIATION = 6


@dataclass
class ToxicityModel:
    """Weights of hashed features, sorted by hash, and the score's intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the toxic label for each whole text."""
        out = np.full(len(texts), self.intercept)
        if len(self.features):
            for i, j in slices(texts):
                text, feature = text_features(texts.slice(i, j - i))
                at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
                known = self.features[at] == feature
                out[i:j] += np.bincount(text[known], self.weights[at[known]], j - i)
        return 1 / (1 + np.exp(-out))


def text_features(texts: pa.Array, swapped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs: each word and its first letters.

    With ``swapped``, mentions of a group are read as those of another one.
    """
    words = find_words(texts)
    hashes = words.hashes
    beginning = np.zeros(len(hashes), np.uint64)
    for k in range(LETTERS_OF_A_BEGINNING):
        at = words.starts + k
        letter = words.data[np.minimum(at, len(words.data) - 1)] if len(at) else at
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter).astype(np.uint64)
        beginning = beginning * np.uint64(256) + np.where(at < words.ends, letter, np.uint64(0))
    beginning = mixed(beginning + np.uint64(1))
    if swapped:
        old, new, new_beginning = _swaps()
        at = np.minimum(np.searchsorted(old, hashes), len(old) - 1)
        mention = old[at] == hashes
        hashes, beginning = np.where(mention, new[at], hashes), np.where(mention, new_beginning[at], beginning)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs = np.stack([np.tile(text, 2).astype(np.uint64), np.concatenate([hashes, beginning])])
    order = np.lexsort(pairs[::-1])
    pairs = pairs[:, order]
    first = np.ones(pairs.shape[1], bool)
    first[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return pairs[0, first].astype(np.int64), pairs[1, first]


def _swaps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all identity terms, sorted, with those of their counterparts."""
    terms = [(term, row[(i + 1) % len(row)]) for row in IDENTITY_TERMS for i, term in enumerate(row)]
    old = find_words(pa.array([a for a, _ in terms])).hashes
    text, feature = text_features(pa.array([b for _, b in terms]))
    new = find_words(pa.array([b for _, b in terms])).hashes
    beginning = np.array([next(f for f in feature[text == i] if f != new[i]) for i in range(len(terms))], np.uint64)
    order = np.argsort(old)
    return old[order], new[order], beginning[order]


def _feature_rows(labelled: DataFrame) -> DataFrame:
    """``toxic, features, swapped``; the last is null where no group is mentioned."""
    schema = StructType([StructField("toxic", DoubleType()), *StructType.fromDDL("features array<bigint>, swapped array<bigint>")])

    def lists(text: np.ndarray, feature: np.ndarray, n: int) -> pa.Array:
        at = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(at, pa.array(feature.view(np.int64)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                texts = batch.column("text").slice(i, j - i)
                plain, other = (lists(*text_features(texts, swapped), j - i) for swapped in (False, True))
                changed = [a != b for a, b in zip(plain, other, strict=True)]
                other = pa.array([b.as_py() if c else None for b, c in zip(other, changed, strict=True)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(i, j - i), plain, other], schema.names)

    return labelled.select(F.col("toxic").cast("double").alias("toxic"), "text").mapInArrow(read, schema)


def _newton(x: np.ndarray, y: np.ndarray, importance: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Weights, the intercept last, that minimise the log loss and the changes of score under ``swaps``.

    A ridge draws each weight to half its feature's log odds, as a word and its
    beginning come together, and the intercept to the classes' log odds. So one
    telling word is enough, although most toxic texts hold several.
    """
    share = importance / importance.sum()
    toxic, other = (share * (y == 1)) @ x, (share * (y == 0)) @ x
    least = 10 / len(y)
    usual = np.log((toxic + least) / toxic[-1]) - np.log((other + least) / other[-1])
    usual /= 2
    usual[-1] = np.log(toxic[-1] / other[-1])
    ridge = np.full(len(usual), RIDGE)
    ridge[-1] = INTERCEPT_RIDGE
    swapping = SWAP_PENALTY * swaps.T @ swaps / max(len(swaps), 1)
    sign = np.where(y == 1, -1, 1)
    loss = lambda w: share @ np.logaddexp(0, sign * (x @ w)) + ridge @ (w - usual) ** 2 / 2 + w @ swapping @ w / 2
    w = np.zeros(len(usual))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (share * (p - y)) + ridge * (w - usual) + swapping @ w
        change = np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + np.diag(ridge + 1e-12) + swapping, slope)
        step, now = 1.0, loss(w)
        while step > 1e-4 and loss(w - step * change) > now:
            step /= 2
        w = w - step * change
        if np.abs(step * change).max() < 1e-4:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    Reads about ``FIT_ROWS_A_CLASS`` documents of either class at most, picked by
    a hash of the id and weighted by how many there are. A null label counts as
    none; of differing labels of one id, toxic holds. Without documents of both
    classes the score is the same for all texts.
    """
    prepare(docs.sparkSession)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {int(r["toxic"]): r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 5.0 if counts.get(1) else -5.0)
    share = F.when(F.col("toxic") == 1, FIT_ROWS_A_CLASS / counts[1]).otherwise(FIT_ROWS_A_CLASS / counts[0])
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = written(_feature_rows(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")), "toxicity-rows")
    sampled = {int(r["toxic"]): r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sampled) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(counts[1] / counts[0])))
    toxic_share, n = F.lit(sampled[1] / sum(sampled.values())), F.col("n")
    chosen = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where("n >= 3")
        .withColumn("z", F.abs(F.col("toxic") - n * toxic_share) / F.sqrt(n * toxic_share * (1 - toxic_share)))
        .where(F.col("z") > LEAST_DEVIATION)
        .orderBy(F.desc("z"), "feature")
        .limit(FIT_FEATURES)
    )
    features = np.sort(np.array([r["feature"] for r in chosen.select("feature").collect()], np.int64).view(np.uint64))
    known = features.view(np.int64)
    wanted = frozenset(known.tolist())

    def only_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[None if x is None else [v for v in x if v in wanted] for x in batch.column(i).to_pylist()] for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], batch.schema.names)

    data = sample.mapInArrow(only_known, sample.schema).collect()
    place = {int(f): i for i, f in enumerate(known)}
    x = np.zeros((len(data), len(features) + 1))
    x[:, -1] = 1
    swaps = []
    for i, row in enumerate(data):
        x[i, [place[f] for f in row["features"]]] = 1
        if row["swapped"] is not None:
            other = np.zeros(len(features) + 1)
            other[[place[f] for f in row["swapped"]]] = 1
            other[-1] = 1
            swaps.append(x[i] - other)
    y = np.array([r["toxic"] for r in data])
    importance = np.where(y == 1, counts[1] / sampled[1], counts[0] / sampled[0])
    w = _newton(x, y, importance, np.array(swaps).reshape(len(swaps), len(features) + 1))
    return ToxicityModel(features, w[:-1], w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc`` (the whole row) and ``score`` for each row of ``docs``.

    Every text is read whole; a null or empty one gets the model's base score.
    """
    prepare(docs.sparkSession)
    packed = docs.select(F.struct("*").alias("doc"))
    schema = StructType([*packed.schema.fields, StructField("score", DoubleType())])
    text = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(0).field(text)))], schema.names)

    return packed.mapInArrow(score, schema)
