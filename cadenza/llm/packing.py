"""Best-fit-decreasing packing of tokenised documents into training sequences.

Pieces of equal length are interchangeable, so the packing of any number of
pieces follows from how many there are of each length. That histogram, which is
no larger than the sequence length, is packed once; every piece then finds its
place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.llm.storage import prepare, written
from cadenza.llm.token_ids import token_ids, vocabulary_bytes

END_OF_DOCUMENT = 2
#: Ranks below this many fit in a search key beside the length.
_RANKS = 1 << 42


class CapacityTree:
    """A segment tree over remaining capacities that holds which have open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.leaves
        self.any[i] = is_open
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] | self.any[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest capacity of at least ``least`` with an open bin, in logarithmic time."""
        i = least + self.leaves
        if self.any[i]:
            return least
        while i > 1:
            if i % 2 == 0 and self.any[i + 1]:
                i += 1
                while i < self.leaves:
                    i = 2 * i if self.any[2 * i] else 2 * i + 1
                return i - self.leaves
            i //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing of ``counts[length]`` pieces into bins of ``capacity``.

    Returns ``(length, first rank, first bin, offset, pieces per bin)``: the
    pieces of a length from that rank on fill consecutive bins from that offset.
    A bin that takes a piece is the tightest for the next one of that length, so
    it is filled as far as they go. Bins that are filled alike are kept as ranges
    and take as many pieces at a time.
    """
    tree, open_bins, plan, bins = CapacityTree(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            fit = min((room or capacity) // length, left)
            wanted = left // fit
            if room is None:
                room, low, high = capacity, bins, bins + wanted
                bins = high
            else:
                low, high = open_bins[room].popleft()
                if high - low > wanted:
                    open_bins[room].appendleft((low + wanted, high))
                    high = low + wanted
                tree.set(room, bool(open_bins[room]))
            plan.append((length, rank, low, capacity - room, fit))
            rank, left = rank + fit * (high - low), left - fit * (high - low)
            if room > fit * length:
                open_bins.setdefault(room - fit * length, deque()).append((low, high))
                tree.set(room - fit * length, True)
    return plan


def cut_pieces(docs: DataFrame, capacity: int = 1024, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each with id 2 and cut those over ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and the piece's task and
    its rank there among those of its length. A null text is empty and gives one
    piece of one token. Of a longer document the first piece may be shorter, the
    others are full.
    """
    prepare(docs.sparkSession)
    vocabulary = vocabulary_bytes(vocabulary_path)
    docs = docs.select("doc_id", "text")
    longs = ("start", "length", "ids_crc32", "task", "task_rank")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("piece int"), *(StructField(x, LongType()) for x in longs)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, of = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py(), vocabulary), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    rows.append((piece, start, length, zlib.crc32(ids[start:end]), task, seen[length]))
                    of.append(i)
                    seen[length] += 1
                    start = end
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            arrays = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.mapInArrow(cut, schema)


def pack(docs: DataFrame, capacity: int = 1024, vocabulary_path: str | None = None) -> DataFrame:
    """Place every piece of ``docs(doc_id, text)`` in a sequence of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    The packing is best-fit-decreasing over all pieces at once. Repeated rows
    are packed each; an empty table gives no rows; other columns are left out.
    """
    pieces = written(cut_pieces(docs, capacity, vocabulary_path), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("rank_before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(plan_packing(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] * _RANKS + plan[:, 1]
    ranked = pieces.join(ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank_before") + F.col("task_rank")).alias("rank")
    )
    schema = StructType([*ranked.schema.fields[:-1], *StructType.fromDDL("sequence_id long, offset long")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, length = batch.column("rank").to_numpy(), batch.column("length").to_numpy()
            at = np.searchsorted(keys, length * _RANKS + rank, "right") - 1
            bin_no, in_bin = np.divmod(rank - plan[at, 1], plan[at, 4])
            places = [pa.array(plan[at, 2] + bin_no), pa.array(plan[at, 3] + in_bin * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *places], schema.names)

    return ranked.mapInArrow(place, schema)
