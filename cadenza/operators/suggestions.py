"""A "did you mean" for searches that find nothing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.search import match_songs, searchable
from cadenza.session import materialize

CHARACTERS_PER_EDIT = 4
# A group compares at most about this many names with this many texts.
NAMES = 50_000
TEXTS = 5_000
_CELLS = 4_000_000  # of the tables of edit distances held at once
_SLOTS = 4096  # for runs of two characters, and as many for runs of three
_PAIRS = 100_000  # of texts and names, compared at once, about
_TEXTS_AT_ONCE = 256
_WORD = 64  # characters of a text that one machine word compares at a time


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _slots(codes: np.ndarray, width: int) -> np.ndarray:
    """A slot number for each run of ``width`` characters."""
    mixed = np.zeros(max(len(codes) - width + 1, 0), np.int64)
    for k in range(width):
        mixed = mixed * 1_009 + codes[k : k + len(mixed)]
    return mixed % _SLOTS


class _Names:
    """Names, longest first, in a form that many texts can be compared with.

    ``characters[starts[i]:starts[i] + lengths[i]]`` are those of name ``i``, numbered by ``alphabet``.
    """

    def __init__(self, codes: list[np.ndarray]):
        self.codes = codes
        self.lengths = np.array([len(c) for c in codes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        every = np.concatenate(codes)
        self.alphabet, self.characters = np.unique(every, return_inverse=True)
        owner = np.repeat(np.arange(len(codes)), self.lengths)
        self.holders = {}  # by width: for each slot one bit per name
        for width in (2, 3):
            slots = _slots(every, width)
            whole = owner[: len(slots)] == owner[width - 1 :][: len(slots)]
            bits = np.zeros((_SLOTS, -(-len(codes) // 8)), np.uint8)
            np.bitwise_or.at(bits, (slots[whole], owner[: len(slots)][whole] >> 3), (128 >> (owner[: len(slots)][whole] & 7)).astype(np.uint8))
            self.holders[width] = bits

    def near(self, text: np.ndarray, allowed: int) -> np.ndarray:
        """The names that can hold ``text`` with at most ``allowed`` edits, and some others.

        Of ``allowed + 1`` pieces of the text, one at least is without an edit.
        That holds however the text is cut.
        """
        size, longer = divmod(len(text), allowed + 1)
        found = None
        for sizes in {(size + 1,) * longer + (size,) * (allowed + 1 - longer), (size,) * (allowed + 1 - longer) + (size + 1,) * longer}:
            if min(sizes) < 2:
                continue
            pieces = np.split(text, np.cumsum(sizes)[:-1])
            holding = [np.bitwise_and.reduce(self.holders[w][_slots(p, w)], axis=0) for p in pieces for w in [min(len(p), 3)]]
            some = np.bitwise_or.reduce(holding, axis=0)
            found = some if found is None else found & some
        return np.arange(len(self.codes)) if found is None else np.flatnonzero(np.unpackbits(found, count=len(self.codes)))

    def fewest_edits(self, texts: list[np.ndarray], which: np.ndarray, names: np.ndarray) -> np.ndarray:
        """What :func:`fewest_edits` gives for pairs of ``texts[which]`` and ``names``; no text is longer than a word.

        Myers' algorithm: a column of the table of edit distances is held as two
        words, whose bits say where it goes up and where down.
        """
        order = np.argsort(names, kind="stable")  # longest first, so those that have ended are the last
        which, names = which[order], names[order]
        here = np.zeros((len(texts), len(self.alphabet)), np.uint64)
        for row, text in zip(here, texts):
            place = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
            for i in np.flatnonzero(self.alphabet[place] == text):
                row[place[i]] |= np.uint64(1 << int(i))
        here, row = here.ravel(), which * len(self.alphabet)
        one = np.uint64(1)
        edits = np.array([len(t) for t in texts])[which]
        best, last = edits.copy(), (edits - 1).astype(np.uint64)
        starts, lengths = self.starts[names], self.lengths[names]
        up, down = np.full(len(names), ~np.uint64(0)), np.zeros(len(names), np.uint64)
        for at, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")):
            up, down, edits = up[:n], down[:n], edits[:n]
            same = here[row[:n] + self.characters[starts[:n] + at]]
            level = (((same & up) + up) ^ up) | same
            right_up, right_down = down | ~(level | up), up & level
            edits += ((right_up >> last[:n]) & one).astype(np.int64) - ((right_down >> last[:n]) & one).astype(np.int64)
            np.minimum(best[:n], edits, out=best[:n])
            right_up, right_down, steep = right_up << one, right_down << one, same | down
            up, down = right_down | ~(steep | right_up), right_up & steep
        result = np.empty_like(best)
        result[order] = best
        return result


def fewest_edits(text: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
    """For each name, the fewest characters to insert, delete or replace that turn
    ``text`` into some contiguous part of it."""
    places = np.arange(len(text) + 1)
    best = np.full(len(names), len(text))
    order = np.argsort([-len(n) for n in names], kind="stable")
    rows = max(1, _CELLS // (len(text) + 1))
    for start in range(0, len(order), rows):
        part = order[start : start + rows]
        lengths = np.array([len(names[i]) for i in part])
        edits = np.tile(places, (len(part), 1))
        for at in range(lengths[0]):
            live = int((lengths > at).sum())  # longest names first, so the others have ended
            character = np.array([names[i][at] for i in part[:live]])[:, None]
            before = edits[:live]
            step = np.zeros_like(before)
            step[:, 1:] = np.minimum(before[:, :-1] + (text != character), before[:, 1:] + 1)
            edits = np.minimum.accumulate(step - places, axis=1) + places
            best[part[:live]] = np.minimum(best[part[:live]], edits[:, -1])
    return best


def _closest(_, names: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    """Each text's closest name of a group, if one is near enough."""
    found = []
    names = names[names["folded"] != ""]  # nothing comes near an empty name
    if len(names):
        names = names.iloc[np.argsort(-names["folded"].map(len).to_numpy(), kind="stable")]
        held, named = _Names([_codes(n) for n in names["folded"]]), names["name"].to_numpy()
        place = np.empty(len(named), np.int64)  # of each name if they all were equally close
        place[sorted(range(len(named)), key=lambda i: (len(named[i]), named[i]))] = np.arange(len(named))
        codes, allowed = [_codes(t) for t in texts["text"]], texts["allowed"].to_numpy()
        waiting, pairs = [], 0
        for i, text in enumerate(codes):
            near = held.near(text, allowed[i])
            if len(near):
                waiting.append((i, near))
                pairs += len(near)
            if waiting and (pairs >= _PAIRS or len(waiting) == _TEXTS_AT_ONCE or i == len(codes) - 1):
                own, sizes = np.array([w for w, _ in waiting]), np.array([len(n) for _, n in waiting])
                which, near = np.repeat(np.arange(len(own)), sizes), np.concatenate([n for _, n in waiting])
                short = np.array([len(codes[w]) <= _WORD for w in own])
                edits = np.empty(len(near), np.int64)
                of_short = short[which]
                edits[of_short] = held.fewest_edits([codes[w][:_WORD] for w in own], which[of_short], near[of_short])
                for k in np.flatnonzero(~short):
                    edits[which == k] = fewest_edits(codes[own[k]], [held.codes[n] for n in near[which == k]])
                order = np.lexsort((place[near], edits, which))
                first = order[np.cumsum(sizes) - sizes]
                for w, e, n in zip(own, edits[first], near[first]):
                    if e <= allowed[w]:
                        found.append((texts["query"].iat[w], int(e), len(named[n]), named[n]))
                waiting, pairs = [], 0
    return pd.DataFrame(found, columns=["query", "edits", "characters", "suggestion"])


def closest_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``(query, suggestion, edits)`` for ``texts(query)`` that come close to a name of ``names(name)``.

    Case and white space around a text don't count. One edit is allowed for every
    four characters; of several names that with the fewest edits, then the
    shortest, then the smallest is taken. Blank texts get nothing.
    """
    text = F.regexp_replace("query", r"(?U)^\s+|\s+$", "")
    allowed = F.floor(F.length(text) / CHARACTERS_PER_EDIT).alias("allowed")
    texts = texts.select("query", F.lower(text).alias("text"), allowed).where("text <> ''")
    name_groups = max(1, math.ceil(names.count() / NAMES), min(4 * names.sparkSession.sparkContext.defaultParallelism, names.count() // 1000))
    text_groups = max(1, math.ceil(texts.count() / TEXTS))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    one = lambda column, n, name: F.pmod(F.xxhash64(column), F.lit(n)).cast("int").alias(name)
    left = names.select("name", F.lower("name").alias("folded"), one("name", name_groups, "a"), every(text_groups, "b"))
    right = texts.select("query", "text", "allowed", every(name_groups, "a"), one("query", text_groups, "b"))
    # Groups are small but take long to compare; only a fixed number of partitions keeps them from sharing a few tasks.
    apart = lambda side: side.repartition(name_groups * text_groups, "a", "b").groupBy("a", "b")
    near = apart(left).cogroup(apart(right)).applyInPandas(
        _closest, "query string, edits int, characters int, suggestion string"
    )
    best = near.groupBy("query").agg(F.min(F.struct("edits", "characters", "suggestion")).alias("best"))
    return best.select("query", "best.suggestion", "best.edits")


def suggest_searches(song_info: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, suggestion, edits)``: the closest title or artist for searches without a result.

    Invalid patterns are among them; they are read as plain text. Each distinct
    text is compared once.
    """
    asked = searchable(queries)
    found = match_songs(song_info, queries, limit=1).select("query")
    failed = materialize(asked.select("query").distinct().join(found, "query", "left_anti"))
    names = song_info.select(F.explode(F.array("track_name", "artist_name")).alias("name")).where("name is not null").distinct()
    return asked.select("query_id", "query").join(closest_names(materialize(names), failed), "query").select("query_id", "suggestion", "edits")
