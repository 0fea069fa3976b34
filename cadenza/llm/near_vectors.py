"""Near-duplicate vectors by cosine similarity, found without comparing all pairs.

Unit vectors are rotated and split into blocks of few dimensions. If two lie
within a squared distance, they do so in at least one block for its share of
that distance. Each block is range-joined over a grid; every pair that comes up
is checked exactly and counted in the first block that finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.near_duplicates import link_within
from cadenza.llm.storage import numbered, written
from cadenza.session import ship_package

BLOCK_DIMENSIONS = 8
GRID_DIMENSIONS = 2
#: Vectors of one grid cell that a task compares with as many others.
TILE_VECTORS = 16_384
#: Room for rounding in distances that only preselect.
_SLACK = 1 + 1e-6


@lru_cache
def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _blocks(dimensions: int, similarity: float) -> list[tuple[slice, float]]:
    """The dimensions of each block and its share of the squared distance."""
    edges = np.linspace(0, dimensions, max(1, dimensions // BLOCK_DIMENSIONS) + 1).astype(int)
    within = (2 - 2 * similarity) * (1 + 1e-9)
    return [(slice(a, b), within * (b - a) / dimensions) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _unit_vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _place(vectors: DataFrame, similarity: float) -> DataFrame:
    """A row for each block of a vector in its own grid cell, and in those nearby of which it may have neighbours."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column("embedding")])
            for dimensions in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dimensions))
                turned = _unit_vectors(rows.column("embedding")) @ _rotation(int(dimensions))
                for block, (part, budget) in enumerate(_blocks(int(dimensions), similarity)):
                    reach = np.sqrt(budget) * _SLACK
                    x = turned[:, part][:, :GRID_DIMENSIONS] / (2 * reach)
                    cell = np.floor(x).astype(np.int64)
                    shifts = np.stack(np.meshgrid(*[[-1, 0, 1]] * x.shape[1], indexing="ij"), -1).reshape(-1, x.shape[1])
                    for shift in shifts[: len(shifts) // 2 + 1]:  # the cells before its own, and its own
                        there = cell + shift
                        gap = np.maximum(np.maximum(there - x, x - there - 1), 0)
                        near = (gap**2).sum(axis=1) <= 0.25
                        own = not shift.any()
                        found = rows.filter(pa.array(near))
                        names = np.char.add(f"{dimensions}/{block}", np.array(["/" + "/".join(map(str, c)) for c in there[near]], dtype=str))
                        yield pa.RecordBatch.from_arrays(
                            [*found.columns, pa.array(np.full(len(found), block, np.int32)), pa.array(names.tolist(), pa.string()), pa.array(np.full(len(found), own))],
                            ["node", "copies", "embedding", "block", "cell", "own"],
                        )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("node", "copies", "embedding").mapInArrow(
        place, f"node long, copies long, embedding {kind}, block int, cell string, own boolean"
    )


def _linker(similarity: float):
    """The function that links the vectors of one tile with those of another."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        node, copies = tile.column("node").to_numpy(), tile.column("copies").to_numpy()
        left, own = tile.column("left").to_numpy(), tile.column("own").to_numpy()
        unit = _unit_vectors(tile.column("embedding").combine_chunks())
        blocks = _blocks(unit.shape[1], similarity)
        this = tile.column("block")[0].as_py()
        turned = unit @ _rotation(unit.shape[1])
        a_rows, b_rows = np.flatnonzero(left), np.flatnonzero(~left)
        part, budget = blocks[this]
        right = turned[b_rows][:, part].astype(np.float32)
        right_norm = (right**2).sum(axis=1)
        counts, links = np.zeros(len(node), np.int64), []
        for low in range(0, len(a_rows), 256):
            ours = turned[a_rows[low : low + 256]][:, part].astype(np.float32)
            apart = (ours**2).sum(axis=1)[:, None] + right_norm - 2 * ours @ right.T
            i, j = np.nonzero(apart <= budget + 1e-5)
            for at in range(0, len(i), 100_000):
                a, b = a_rows[low + i[at : at + 100_000]], b_rows[j[at : at + 100_000]]
                once = ~own[b] | (node[a] < node[b])
                a, b = a[once], b[once]
                for k, (dims, most) in enumerate(blocks[: this + 1]):
                    near = ((turned[a][:, dims] - turned[b][:, dims]) ** 2).sum(axis=1) <= most
                    a, b = (a[near], b[near]) if k == this else (a[~near], b[~near])
                linked = (unit[a] * unit[b]).sum(axis=1) >= similarity
                a, b = a[linked], b[linked]
                counts += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
                links.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
        least = link_within(node, a, b)
        some = counts > 0
        return pa.table({"node": node[some], "least": least[some], "links": counts[some]})

    return link


def link_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    ``n_links``: other rows with a cosine of at least ``similarity``, in double
    precision; ``component_id``: the smallest ``vec_id`` that links lead to.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and neither do those of different length. Equal vectors
    are compared once and counted as often as they occur.
    """
    ship_package(vectors.sparkSession)
    stored = numbered(
        vectors.select("vec_id", "embedding").withColumns({
            "usable": F.coalesce(
                F.exists("embedding", lambda x: x != 0)
                & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                F.lit(False),
            ),
            "k1": F.xxhash64("embedding"),
            "k2": F.xxhash64(F.lit(1), "embedding"),
        }),
        "vectors",
    )
    distinct = stored.where("usable").groupBy("k1", "k2").agg(F.min("row_id").alias("node"), F.count("*").alias("copies"))
    members = written(stored.where("usable").select("row_id", "vec_id", "k1", "k2").join(distinct, ["k1", "k2"]).drop("k1", "k2"), "vector-members")
    placed = written(_place(stored.join(distinct.select("node", "copies"), F.col("row_id") == F.col("node")), similarity), "vector-cells")
    tiles = (
        placed.groupBy("cell")
        .agg(F.ceil(F.count_if("own") / TILE_VECTORS).alias("left_tiles"), F.ceil(F.count("*") / TILE_VECTORS).alias("right_tiles"))
        .where("left_tiles > 0")
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sized = placed.join(tiles, "cell")
    of = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    columns = ["cell", "block", "node", "copies", "embedding", "own"]
    left = sized.where("own").select(*columns, F.lit(True).alias("left"), of("left_tiles").alias("i"), numbers("right_tiles").alias("j"))
    right = sized.select(*columns, F.lit(False).alias("left"), of("right_tiles").alias("j"), numbers("left_tiles").alias("i"))
    found = written(
        left.unionByName(right).groupBy("cell", "i", "j").applyInArrow(_linker(similarity), "node long, least long, links long"), "vector-links"
    )
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    joined = (
        members.join(counted, "node", "left").join(components, "node", "left")
        .select("row_id", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    named = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = joined.join(named, "component").select("vec_id", "n_links", "component_id")
    alone = stored.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
