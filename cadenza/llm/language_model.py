"""A hidden Markov language model over the words of documents.

Latent states emit a class of words, those with the same last letters, and the
class a word by its frequency. Start, transition and class probabilities come
from Baum-Welch, with expected counts summed over all partitions; word
frequencies are counted over the whole corpus and stay distributed. A text's
score is its exact likelihood from the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.storage import prepare, written
from cadenza.llm.words import SPACES, Words, find_words, mixed, slices

STATES = 16
EACH = np.ones(STATES)
#: Word classes; the end of a text is one more.
CLASSES = 4096
ENDING_LETTERS = 3
#: The first pass goes through all texts in so many slices and learns after each;
#: slice ``i`` replaces this power of ``1 / i`` of what the earlier ones taught.
SLICES, FADING = 16, 0.6
#: Baum-Welch cuts texts into runs of this many tokens; scoring does not.
RUN = 128
#: Runs that are worked on together. Each takes about 50 KB.
RUNS_AT_ONCE = 384
#: Documents whose words are looked up together.
BLOCK_DOCUMENTS = 4096
END = np.array([0x5851F42D4C957F2D], np.uint64)


@dataclass
class States:
    """``start[k]``, ``move[k, l]`` and ``emit[class, k]``."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> States:
        """From expected counts: a row for each class, then the start's, then one per state."""
        emit, start, move = np.split(counts + 1e-3, [CLASSES + 1, CLASSES + 2])
        return cls(start[0] / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and classes of all texts with an end after each, and where each text begins."""
    words: Words = find_words(texts, SPACES)
    ending = np.zeros(len(words.hashes), np.uint64)
    for k in range(1, ENDING_LETTERS + 1):
        at = words.ends - k
        letter = words.data[np.maximum(at, 0)] if len(at) else at
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter).astype(np.uint64)
        ending = ending * np.uint64(256) + np.where(at >= words.starts, letter, np.uint64(0))
    classes = (mixed(ending) % np.uint64(CLASSES)).astype(np.int16)
    ends = words.offsets[1:]
    return np.insert(words.hashes, ends, END), np.insert(classes, ends, CLASSES), words.offsets + np.arange(len(words.offsets))


def expected_counts(states: States, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One Baum-Welch expectation step over texts, in the layout of :meth:`States.from_counts`."""
    counts = np.zeros((CLASSES + 2 + STATES, STATES))
    runs = -(-np.diff(at) // RUN)
    first = np.concatenate([np.arange(a, b, RUN) for a, b in zip(at[:-1], at[1:], strict=True)]) if len(runs) else at[:0]
    length = np.minimum(np.repeat(at[1:], runs) - first, RUN)
    opens = first == np.repeat(at[:-1], runs)
    anywhere = states.emit.sum(axis=0) @ np.linalg.matrix_power(states.move, 64) / states.emit.sum()
    order = np.argsort(-length, kind="stable")
    follows = np.zeros((STATES, STATES))
    for low in range(0, len(order), RUNS_AT_ONCE):
        own = order[low : low + RUNS_AT_ONCE]
        begin, steps = first[own], int(length[own[0]])
        active = np.searchsorted(-length[own], -np.arange(steps), "left")
        forward, seen, emitted = [], [], []
        now = np.where(opens[own][:, None], states.start, anywhere)
        for t in range(steps):
            n = active[t]
            word = classes[begin[:n] + t]
            chance = states.emit[word]
            now = (now if t == 0 else now[:n] @ states.move) * chance
            scale = 1 / (now @ EACH)[:, None]
            now = now * scale
            forward.append(now)
            seen.append(word)
            emitted.append(chance * scale)
        later = np.ones((active[-1], STATES))
        for t in range(steps - 1, -1, -1):
            # Both recursions share their scales, so these are probabilities as they are.
            forward[t] = forward[t] * later
            if t:
                ahead = emitted[t] * later
                follows += forward[t - 1][: len(ahead)].T @ ahead
                later = np.ones((active[t - 1], STATES))
                later[: len(ahead)] = ahead @ states.move.T
        counts[CLASSES + 1] += forward[0][opens[own]].sum(axis=0)
        word, share = np.concatenate(seen), np.concatenate(forward)
        for k in range(STATES):
            counts[: CLASSES + 1, k] += np.bincount(word, share[:, k], CLASSES + 1)
    counts[-STATES:] += states.move * follows
    return counts


def log_likelihood(states: States, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class sequence's probability, by the forward recursion."""
    length = np.diff(at)
    order = np.argsort(-length, kind="stable")
    begin, out = at[:-1][order], np.zeros(len(order))
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    now = np.broadcast_to(states.start, (len(order), STATES))
    for t, n in enumerate(active):
        now = (now if t == 0 else now[:n] @ states.move) * states.emit[classes[begin[:n] + t]]
        scale = now @ EACH
        out[:n] += np.log(scale)
        now = now / scale[:, None]
    result = np.empty(len(order))
    result[order] = out
    return result


def _summed_counts(docs: DataFrame, states: States) -> np.ndarray | None:
    """Expected counts over all whole texts of ``docs(text)``; None without any text."""
    names = [f"s{k}" for k in range(STATES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 2 + STATES, STATES))
        for batch in batches:
            for i, j in slices(batch.column(0)):
                total += expected_counts(states, *tokens(batch.column(0).slice(i, j - i))[1:])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

    summed = docs.select("text").mapInArrow(count, "row long, " + ", ".join(f"{x} double" for x in names))
    counts = np.zeros((CLASSES + 2 + STATES, STATES))
    for row in summed.groupBy("row").agg(*(F.sum(x).alias(x) for x in names)).collect():
        counts[row["row"]] = row[1:]
    return counts if counts.any() else None


def fit_states(docs: DataFrame) -> States:
    """Latent states from all whole texts of ``docs(slice, text)``.

    One pass learns slice by slice, which tells the states apart as well as many
    rounds over everything would; one Baum-Welch round over all texts follows.
    """
    rng = np.random.default_rng(0)
    states = States.from_counts(np.vstack([rng.gamma(1.0, size=(CLASSES + 1, STATES)), np.ones((1, STATES)), np.eye(STATES) * 50 * STATES + 1]))
    tasks = max(docs.rdd.getNumPartitions() // SLICES, docs.sparkSession.sparkContext.defaultParallelism)
    learnt, n = None, 0
    for i in range(SLICES):
        found = _summed_counts(docs.where(F.col("slice") == i).coalesce(tasks), states)
        if found is None:
            continue
        n += 1
        learnt = found if learnt is None else learnt + n**-FADING * (found - learnt)
        states = States.from_counts(learnt * SLICES)
    whole = _summed_counts(docs, states)
    return states if whole is None else States.from_counts(whole)


def _block_words(docs: DataFrame) -> DataFrame:
    """Each block's distinct tokens and how often its training texts hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                rows = batch.filter(pa.array(blocks == block))
                held_out, found = rows.column("held_out").to_numpy(zero_copy_only=False), []
                for i, j in slices(rows.column("text")):
                    word, word_class, at = tokens(rows.column("text").slice(i, j - i))
                    learnt = np.repeat(~held_out[i:j], np.diff(at))
                    word, first, place = np.unique(word, return_index=True, return_inverse=True)
                    found.append((word, word_class[first], np.bincount(place, learnt, len(word)).astype(np.int64)))
                word, word_class, n = (np.concatenate(x) for x in zip(*found, strict=True))
                word, first, place = np.unique(word, return_index=True, return_inverse=True)
                n = np.bincount(place, n, len(word)).astype(np.int64)
                arrays = [np.full(len(word), block), word.view(np.int64), word_class[first].astype(np.int32), n]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["block", "word", "class", "n"])

    return docs.select("block", "held_out", "text").mapInArrow(count, "block long, word long, class int, n long")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)`` with a model of those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are words between white space, in lower case, and one end
    per text; a null text is empty. ``n_known``: tokens that the training texts
    hold; ``base_score``: log10 probability when each token is drawn by its
    count plus one; ``score``: the model's. In both, all words that training
    texts lack share one probability, here one for each word class. With no
    training text, nothing is known and the base probability is 1.
    """
    prepare(docs.sparkSession)
    row = F.monotonically_increasing_id()
    numbered = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", row.alias("row"))
    block, part = F.floor(F.col("row") / BLOCK_DOCUMENTS).alias("block"), F.pmod(F.xxhash64("row"), F.lit(SLICES)).cast("int").alias("slice")
    # In order of slices, so that a reader of one skips the file pages of the others.
    texts = written(numbered.select("doc_id", "held_out", "text", block, part).sortWithinPartitions("slice"), "texts")
    states = fit_states(texts.where("not held_out"))
    words = _block_words(texts)
    counted = written(words.groupBy("word", "class").agg(F.sum("n").alias("count")).where("count > 0"), "word-counts")
    by_class = counted.groupBy("class").agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")
    )
    of_class, known, once, twice = np.zeros((CLASSES + 1, 2)), 0, 0, 0
    for r in by_class.collect():
        of_class[r["class"]] = r["tokens"], r["words"]
        known, once, twice = known + r["words"], once + r["once"], twice + r["twice"]
    total = int(of_class[:, 0].sum())
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    found = words.select("block", "word").join(counted.select("word", "count"), "word").select("block", "word", "count")

    schema = StructType([
        texts.schema["doc_id"],
        *StructType.fromDDL("held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"),
    ])

    def score(block: pa.Table, lookup: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        if not len(block):
            return pa.table({name: [] for name in schema.names})
        word_of, count_of = lookup.column("word").to_numpy().view(np.uint64), lookup.column("count").to_numpy()
        order = np.argsort(word_of)
        word_of, count_of = np.append(word_of[order], END), np.append(count_of[order], 0)
        column = block.column("text").combine_chunks()
        parts, all_classes, ends = [], [], [np.zeros(1, np.int64)]
        for i, j in slices(column):
            word, word_class, at = tokens(column.slice(i, j - i))
            place = np.minimum(np.searchsorted(word_of[:-1], word), len(word_of) - 1)
            count = np.where(word_of[place] == word, count_of[place], 0)
            in_class, kinds = of_class[word_class].T
            share = np.where(count > 0, count - discount * (word_class != CLASSES), discount * kinds) / np.maximum(in_class, 1)
            share = np.where(in_class > 0, share, 1.0)
            text = np.repeat(np.arange(j - i), np.diff(at))
            base = np.log10((count + 1) / (total + known + 1))
            parts.append([np.bincount(text, x, j - i) for x in (count > 0, base, np.log10(share))])
            all_classes.append(word_class)
            ends.append(at[1:] + ends[-1][-1])
        n_known, base, given_class = np.concatenate(parts, axis=1)
        at = np.concatenate(ends)
        score = log_likelihood(states, np.concatenate(all_classes), at) / np.log(10) + given_class
        arrays = [np.diff(at), n_known.astype(np.int64), np.full(len(block), total), base, score]
        return pa.Table.from_arrays([block.column("doc_id"), block.column("held_out"), *map(pa.array, arrays)], schema.names)

    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)
