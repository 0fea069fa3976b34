"""The packing plan against best-fit-decreasing that places one piece after another."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cadenza.llm.packing import pack, plan_packing


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if not fitting:
            fitting = [len(rooms)]
            rooms.append(capacity)
        rooms[min(fitting, key=rooms.__getitem__)] -= length
    return len(rooms)


def placed(lengths: list[int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    bins, plan = defaultdict(list), defaultdict(list)
    for length, rank, low, offset, fit in plan_packing(Counter(lengths), capacity):
        plan[length].append((rank, low, offset, fit))
    for length, n in Counter(lengths).items():
        for i in range(n):
            rank, low, offset, fit = max(x for x in plan[length] if x[0] <= i)
            bins[low + (i - rank) // fit].append((offset + (i - rank) % fit * length, length))
    return bins


@pytest.mark.parametrize("seed", range(60))
def test_as_many_sequences_as_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    longest = rng.choice([capacity, capacity // 3, 5])
    lengths = [rng.randint(1, longest) for _ in range(rng.randint(1, 400))]
    bins = placed(lengths, capacity)
    assert len(bins) == plain_best_fit(lengths, capacity) == max(bins) + 1
    for spans in bins.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity


def test_short_documents_share_sequences(spark):
    """A thousand equal invented texts of few tokens each fill their sequences."""
    docs = spark.createDataFrame([(i, "one two three") for i in range(1000)], "doc_id long, text string")
    rows = pack(docs, 64).collect()
    per_sequence = 64 // rows[0]["length"]
    assert len({r["sequence_id"] for r in rows}) == -(-1000 // per_sequence)
