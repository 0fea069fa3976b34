"""The language model's counts against plain versions."""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm import language_model as lm


def test_expected_counts_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(5)
    k, text = lm.STATES, [3, 1, 3, lm.CLASSES]
    emit = np.zeros((lm.CLASSES + 1, k))
    emit[[1, 3, lm.CLASSES]] = rng.dirichlet(np.ones(3), k).T
    states = lm.States(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), emit)
    expected, total = np.zeros((lm.CLASSES + 2 + k, k)), 0.0
    for path in itertools.product(range(k), repeat=len(text)):
        chance = states.start[path[0]] * math.prod(states.move[a, b] for a, b in itertools.pairwise(path))
        chance *= math.prod(emit[word, state] for word, state in zip(text, path, strict=True))
        total += chance
        expected[lm.CLASSES + 1, path[0]] += chance
        for word, state in zip(text, path, strict=True):
            expected[word, state] += chance
        for a, b in itertools.pairwise(path):
            expected[lm.CLASSES + 2 + a, b] += chance
    # Twice the same text, to see that texts don't run into each other.
    counts = lm.expected_counts(states, np.array(text * 2), np.array([0, 4, 8]))
    assert np.allclose(counts, 2 * expected / total)


def test_a_slice_of_text_takes_little_memory():
    """Several of these steps share an executor. The texts are made up."""
    states = lm.States.from_counts(np.ones((lm.CLASSES + 2 + lm.STATES, lm.STATES)))
    texts = pa.array(["word and other " * 200] * 340)
    tracemalloc.start()
    try:
        lm.expected_counts(states, *lm.tokens(texts)[1:])
        assert tracemalloc.get_traced_memory()[1] < 36e6
    finally:
        tracemalloc.stop()


def test_token_counts_and_base_scores_equal_a_plain_version(spark):
    # Made-up texts, odd ones among them.
    texts = [None, "", "  \t\n", "One two  TWO\x0bthree", "É é one", "one " * 500, "new words here", "two two one"] * 2 + ["only held out"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("slice", F.lit("x"))
    words = [[w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    held_out = [i % 4 == 0 for i in range(len(texts))]
    count = Counter(w for ws, out in zip(words, held_out, strict=True) if not out for w in ws)
    total = sum(count.values())
    rows = {r["doc_id"]: r for r in lm.score_texts(docs, F.col("doc_id") % 4 == 0).collect()}
    assert len(rows) == len(texts)
    for i, ws in enumerate(words):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(ws), sum(w in count for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert lm.score_texts(docs.where("doc_id > 2"), F.lit(False)).count() == 0
    assert {(r["n_known"], r["train_tokens"]) for r in lm.score_texts(docs, F.lit(True)).collect()} == {(0, 0)}
