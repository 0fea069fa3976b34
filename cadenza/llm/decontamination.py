"""Find benchmark items in training documents, also reworded ones.

An item is in a document when enough of its words stand there in the same
order, within a stretch of twice the item's length; fewer are enough beside the
item's answer. Counts of the item's words tell which parts of a text can hold
it. They leave out no part that does, however common its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.storage import prepare, written
from cadenza.llm.words import Words, find_words, slices

#: Benchmark items are read in passages of at most this many words; an answer counts this near.
PASSAGE = 64
#: Passages that one reading of the documents looks for, and those whose words are counted together.
PASSAGES_AT_ONCE, PASSAGES_COUNTED = 1024, 128
#: Words are counted in parts of a text: so many to a stretch, of at least so many words.
PARTS, LEAST_PART = 4, 16
#: Matches that are counted and parts that are compared at a time.
MATCHES_AT_ONCE, COMPARED_AT_ONCE = 1 << 20, 1 << 16
#: Words fall into this many features; their weights are one array.
FEATURES = 1 << 18
#: Share of an item's words that stand in a document in the same order: enough alone, or with the answer.
COPIED, COPIED_WITH_ANSWER = 0.7, 0.5
#: Without an answer column, an item's last words are its answer.
ANSWER_WORDS = 5
#: Any text can hold an item of fewer words by chance. It counts where it is this share of the document.
SHORT, SHORT_SHARE = 5, 0.2


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def feature_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature over all whole texts, above 0 for all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for i, j in slices(batch.column(0)):
                words = find_words(batch.column(0).slice(i, j - i))
                pairs = np.repeat(np.arange(j - i), np.diff(words.offsets)) * FEATURES + _features(words.hashes)
                total += np.bincount(np.unique(pairs) % FEATURES, minlength=FEATURES)
        feature = np.append(np.flatnonzero(total), FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.append(total[feature[:-1]], texts))], ["feature", "n"])

    counts = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(FEATURES + 1)
    n[counts.column("feature").to_numpy()] = counts.column("n").to_numpy()
    return np.log((n[-1] + 1) / (n[:-1] + 0.5))


@dataclass
class Item:
    """A passage of a benchmark item and the item's answer, as word hashes."""

    item_id: object
    words: np.ndarray
    answer: np.ndarray


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``passage`` number, ``words`` and ``answer`` words of every item passage."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    benchmark = benchmark.select("item_id", "text", answer.alias("answer"))
    schema = StructType([benchmark.schema["item_id"], *StructType.fromDDL("words array<bigint>, answer array<bigint>")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, given, rows = find_words(batch.column("text")), find_words(batch.column("answer")), []
            for i, item in enumerate(batch.column("item_id")):
                words = text.hashes[text.offsets[i] : text.offsets[i + 1]].view(np.int64)
                answer = given.hashes[given.offsets[i] : given.offsets[i + 1]].view(np.int64)
                parts = -(-len(words) // PASSAGE)
                for part in np.array_split(words, parts) if parts else []:
                    rows.append((item, part, answer if len(answer) else words[-ANSWER_WORDS:]))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            types = (batch.schema.field("item_id").type, pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([getattr(x, "as_py", lambda x=x: x)() for x in c], t) for c, t in zip(columns, types, strict=True)], schema.names)

    return benchmark.mapInArrow(read, schema)


def _places(item: np.ndarray) -> dict[int, int]:
    """For each word of the item, a bit for every place where it stands."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of comparisons at a time."""
    full = (1 << length) - 1
    state = full
    for word in words:
        if match := places.get(word):
            state = (state + (state & match) | state & ~match) & full
    return length - state.bit_count()


def _cosine(item: np.ndarray, words: np.ndarray, weights: np.ndarray) -> float:
    """TF-IDF cosine of two word lists; a word's count weighs by its root."""
    rows = []
    for x in (item, words):
        feature, count = np.unique(_features(x.view(np.uint64)), return_counts=True)
        rows.append((feature, np.sqrt(count) * weights[feature]))
    _, i, j = np.intersect1d(rows[0][0], rows[1][0], assume_unique=True, return_indices=True)
    norm = np.linalg.norm(rows[0][1]) * np.linalg.norm(rows[1][1])
    return float(rows[0][1][i] @ rows[1][1][j] / norm)


class WordCounts:
    """Tells which parts of a text hold enough words of some items.

    An item's commonest words are not counted, as long as they are at most three
    quarters of those that a copy needs. The others must then make up the rest.
    The parts that have enough are compared with the item, all at once.
    """

    def __init__(self, items: list[Item], weights: np.ndarray):
        self.width = np.array([max(-(-2 * len(x.words) // PARTS), LEAST_PART) for x in items])
        self.length = np.array([len(x.words) for x in items])
        self.needed = np.ceil(COPIED_WITH_ANSWER * self.length).astype(np.int64)
        self.words = np.unique(np.concatenate([x.words for x in items]).view(np.uint64))
        self.known = np.zeros(FEATURES, bool)
        self.known[_features(self.words)] = True
        #: A bit for every place of a word in an item; the last row is for all other words.
        self.bits = np.zeros((len(self.words) + 1, len(items)), np.uint64)
        self.least, word_of, item_of = np.zeros(len(items), np.int64), [], []
        for k, item in enumerate(items):
            place = np.searchsorted(self.words, item.words.view(np.uint64))
            np.bitwise_or.at(self.bits[:, k], place, np.uint64(1) << np.arange(len(place), dtype=np.uint64))
            word, count = np.unique(place, return_counts=True)
            order = np.argsort(weights[_features(self.words[word])], kind="stable")
            needed, left_out = int(self.needed[k]), np.cumsum(count[order])
            n = int(np.searchsorted(left_out, needed * 3 // 4, "right"))
            self.least[k] = needed - (left_out[n - 1] if n else 0)
            word_of.append(word[order[n:]])
            item_of.append(np.full(len(word) - n, k))
        word, item = np.concatenate(word_of), np.concatenate(item_of)
        order = np.argsort(word, kind="stable")
        self.items, self.at = item[order], np.searchsorted(word[order], np.arange(len(self.words) + 1))

    def parts(self, hashes: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first words of the parts where a stretch that holds the item may begin."""
        place = np.flatnonzero(self.known[feature])
        word = np.minimum(np.searchsorted(self.words, hashes[place]), len(self.words) - 1)
        same = self.words[word] == hashes[place]
        place, word = place[same], word[same]
        text = np.full(len(hashes) + 1, len(self.words))
        text[place] = word
        matches = self.at[word + 1] - self.at[word]
        sizes = len(hashes) // self.width + 1 + PARTS
        first, ends = np.cumsum(sizes) - sizes, np.concatenate(([0], np.cumsum(matches)))
        total, i = np.zeros(sizes.sum(), np.int64), 0
        while i < len(place):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + MATCHES_AT_ONCE, "right")) - 1)
            n = matches[i:j]
            item = self.items[np.arange(ends[j] - ends[i]) + np.repeat(self.at[word[i:j]] - ends[i:j] + ends[i], n)]
            total += np.bincount(first[item] + np.repeat(place[i:j], n) // self.width[item], minlength=len(total))
            i = j
        # The empty parts after each item's last one keep the sums of different items apart.
        sums = np.concatenate((np.cumsum(total), np.full(PARTS, total.sum())))
        found = np.flatnonzero(sums[PARTS:] - sums[:-PARTS] + total >= np.repeat(self.least, sizes))
        item = np.searchsorted(first, found, "right") - 1
        begin = (found - first[item]) * self.width[item]
        item, begin = item[begin < len(hashes)], begin[begin < len(hashes)]
        blocks = range(0, len(item), COMPARED_AT_ONCE)
        enough = [self._common(text, item[i : i + COMPARED_AT_ONCE], begin[i : i + COMPARED_AT_ONCE]) for i in blocks]
        enough = np.concatenate([np.zeros(0, np.int64), *enough]) >= self.needed[item]
        return item[enough], begin[enough]

    def _common(self, text: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The longest common subsequence of each item and the words from ``begin`` on that its stretches reach."""
        state, size = np.full(len(item), ~np.uint64(0)), self.width[item] + 2 * self.length[item]
        order = np.argsort(-size, kind="stable")
        item, begin, size = item[order], begin[order], size[order]
        for t, n in enumerate(np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")):
            match = self.bits[text[np.minimum(begin[:n] + t, len(text) - 1)], item[:n]]
            now = state[:n]
            both = now & match
            state[:n] = (now + both) | (now ^ both)
        own = ~np.uint64(0) >> (64 - self.length[item]).astype(np.uint64)
        out = np.empty(len(item), np.int64)
        out[order] = np.bitwise_count(~state & own)
        return out


def _leaks(words: Words, counts: WordCounts, items: list[Item], weights: np.ndarray) -> dict[tuple[int, int], tuple[float, float, bool]]:
    """``cosine, copied, has_answer`` by text and item, for the items that the texts hold."""
    found: dict[tuple[int, int], tuple[float, float, bool]] = {}
    hashes, places = words.hashes.view(np.int64), {}
    for k, low in zip(*(x.tolist() for x in counts.parts(words.hashes, _features(words.hashes))), strict=True):
        item, n = items[k], len(items[k].words)
        if k not in places:
            places[k] = _places(item.words)
        high = low + int(counts.width[k])
        text = int(np.searchsorted(words.offsets, low, "right")) - 1
        while text < len(words.offsets) - 1 and words.offsets[text] < high:
            opens, closes = int(words.offsets[text]), int(words.offsets[text + 1])
            begin, end = max(low, opens), min(high + 2 * n, closes)
            best = found.get((text, k), (0.0, 0.0, False))
            short = n < SHORT and n < SHORT_SHARE * (closes - opens)
            text += 1
            if short or end - begin < COPIED_WITH_ANSWER * n or best[1:] == (1.0, True):
                continue
            part = hashes[begin:end].tolist()
            if common_subsequence(places[k], n, part) < COPIED_WITH_ANSWER * n:
                continue
            for i in range(min(high, closes) - begin):
                if part[i] not in places[k]:
                    continue
                copied = common_subsequence(places[k], n, part[i : i + 2 * n]) / n
                if copied < COPIED_WITH_ANSWER or copied <= best[1] and best[2]:
                    continue
                near = PASSAGE + len(item.answer)
                answered = _holds(hashes[max(opens, begin + i - near) : min(closes, begin + i + 2 * n + near)], item.answer)
                if copied >= COPIED or answered:
                    cosine = _cosine(item.words, hashes[begin + i : min(begin + i + n, closes)], weights)
                    best = max(best[0], cosine), max(best[1], copied), best[2] or answered
                    found[text - 1, k] = best
                    if best[1:] == (1.0, True):
                        break
    return found


def _holds(words: np.ndarray, answer: np.ndarray) -> bool:
    if not len(answer) or len(answer) > len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(answer)) == answer).all(axis=1).any())


def _search(docs: DataFrame, items: list[Item], weights: np.ndarray) -> DataFrame:
    """The documents that hold one of ``items``, with its number."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("doc_hash"), "text")
    schema = StructType([*docs.schema.fields[:2], *StructType.fromDDL("item int, cosine double, copied double, has_answer boolean")])
    groups = [items[i : i + PASSAGES_COUNTED] for i in range(0, len(items), PASSAGES_COUNTED)]
    counts = [WordCounts(group, weights) for group in groups]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, j in slices(batch.column("text")):
                words = find_words(batch.column("text").slice(i, j - i))
                for g, group in enumerate(groups):
                    for (text, k), values in _leaks(words, counts[g], group, weights).items():
                        rows.append((i + text, g * PASSAGES_COUNTED + k, *values))
            row, *columns = zip(*rows, strict=True) if rows else ((),) * 5
            of = batch.take(pa.array(row, pa.int64()))
            types = (pa.int32(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([of.column(0), of.column(1), *(pa.array(x, t) for x, t in zip(columns, types, strict=True))], schema.names)

    return docs.mapInArrow(search, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, doc_hash, item_id, cosine, copied, has_answer)`` for each item in a document.

    ``docs(doc_id, text)`` are read whole; ``doc_hash`` is the text's xxhash64,
    and rows equal in both are one document. ``benchmark(item_id, text)`` may
    have a column ``answer``. ``copied`` is the share of an item's words found
    in order, ``cosine`` the TF-IDF cosine of the item and the words there. Null
    and empty texts and items hold nothing and are found nowhere.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = written(benchmark_items(benchmark).withColumn("at", F.monotonically_increasing_id()), "benchmark-passages")
    weights = feature_weights(docs)
    found, last = None, -1
    while block := items.where(F.col("at") > last).orderBy("at").limit(PASSAGES_AT_ONCE).collect():
        last = block[-1]["at"]
        passages = [Item(r["item_id"], np.array(r["words"], np.int64), np.array(r["answer"], np.int64)) for r in block]
        ids = F.broadcast(spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], StructType([*StructType.fromDDL("item int"), items.schema["item_id"]])))
        leaks = written(
            _search(docs, passages, weights).join(ids, "item")
            .groupBy("doc_id", "doc_hash", "item_id")
            .agg(F.max("cosine").alias("cosine"), F.max("copied").alias("copied"), F.max("has_answer").alias("has_answer")),
            "leaks",
        )
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        ids = StructType([docs.schema["doc_id"], *StructType.fromDDL("doc_hash long"), benchmark.schema["item_id"], *StructType.fromDDL("cosine double, copied double, has_answer boolean")])
        return spark.createDataFrame([], ids)
    return found.groupBy("doc_id", "doc_hash", "item_id").agg(F.max("cosine").alias("cosine"), F.max("copied").alias("copied"), F.max("has_answer").alias("has_answer"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark).select("doc_id", "doc_hash").distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return packed.join(leaks, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("doc_hash")), "left_anti").select("doc.*")
