"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

Signatures follow BagMinHash: every shingle has Poisson processes over blocks
of doubling weight, their points fall on the registers, and a register keeps
the earliest point within the shingle's weight. Two registers agree with a
probability equal to the weighted Jaccard similarity. Documents that agree on a
band of registers are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.components import connected_components
from cadenza.llm.storage import marked, prepare, written
from cadenza.llm.words import find_words, mixed, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
#: Documents and bytes of text that one task compares with as many others.
TILE_DOCUMENTS, TILE_BYTES = 512, 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _weighted(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: its number, the shingle and how often it occurs."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    start = np.flatnonzero(first)
    return text[start], hashes[start], np.diff(np.append(start, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """BagMinHash signatures of ``texts`` multisets; those of empty ones are 0."""
    out = np.zeros((texts, registers), np.uint64)
    total = np.bincount(text, weight, texts)
    # Up to this time a text most likely has a point on every register.
    until = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        own = open_texts[text]
        blocks = 1 + np.ceil(np.log2(weight[own])).astype(np.int64)
        of = np.repeat(np.flatnonzero(own), blocks)
        block = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        low = np.where(block > 0, 2.0 ** (block - 1), 0.0)
        size, most, doc = np.maximum(low, 1.0), weight[of], text[of]
        source, time = mixed(shingle[of] + _STEP * block.astype(np.uint64)), np.zeros(len(of))
        slots, times, points = [], [], []
        while len(source):
            source = mixed(source + _STEP)
            time = time - np.log(((source >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / size
            go_on = time <= until[doc]
            source, time, low, size, most, doc = (x[go_on] for x in (source, time, low, size, most, doc))
            point = mixed(source ^ _STEP)
            level = low + 1 + np.floor((point >> np.uint64(32)) * 2.0**-32 * size)
            within = level <= most
            register = (point & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            slots.append(doc[within] * registers + register[within].astype(np.int64))
            times.append(time[within])
            points.append(point[within] | np.uint64(1))
        slot, time, point = np.concatenate(slots), np.concatenate(times), np.concatenate(points)
        latest_first = np.argsort(-time, kind="stable")
        out.reshape(-1)[slot[latest_first]] = point[latest_first]
        open_texts &= (out == 0).any(axis=1)
        until[open_texts] *= 2
    return out


def _sign(docs: DataFrame) -> DataFrame:
    """Each row with a number, the 128-bit key of its shingles and its band keys."""
    packed = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc"))
    schema = StructType([*packed.schema.fields, *StructType.fromDDL("size long, k1 long, k2 long, bands array<bigint>")])
    column = docs.columns.index("text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1).field(column)):
                part, texts = batch.slice(i, j - i), batch.column(1).field(column).slice(i, j - i)
                hashes, at = shingles(find_words(texts), SHINGLE_WORDS)
                text, shingle, weight = _weighted(hashes, at)
                signature = signatures(text, shingle, weight, j - i, BANDS * BAND_ROWS)
                keys = []
                for salt in (np.uint64(0), _STEP):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + salt), dtype=np.uint64)))
                    keys.append(mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)))
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) * _STEP, (j - i, BANDS))
                for k in range(BAND_ROWS):
                    band = mixed(band + signature[:, k::BAND_ROWS])
                empty = np.diff(at) == 0
                for n in np.flatnonzero(empty):  # no words: only equal texts are copies
                    digest = hashlib.md5((texts[int(n)].as_py() or "").encode()).digest()
                    keys[0][n], keys[1][n] = np.frombuffer(digest, np.uint64)
                bounds = np.concatenate(([0], np.cumsum(np.where(empty, 0, BANDS)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, pa.array(band[~empty].reshape(-1).view(np.int64)))
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, sizes, *(pa.array(k.view(np.int64)) for k in keys), lists], schema.names)

    return packed.mapInArrow(sign, schema)


def _similar(pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs(a, b, text_a, text_b)`` that are similar enough, as ``a, b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(2)):
                part, sides = batch.slice(i, j - i), []
                for k in (2, 3):
                    text, shingle, weight = _weighted(*shingles(find_words(part.column(k)), SHINGLE_WORDS))
                    sides.append((text, shingle, weight, np.bincount(text, weight, j - i)))
                text, shingle, weight = (np.concatenate((a, b)) for a, b in zip(sides[0][:3], sides[1][:3], strict=True))
                order = np.lexsort((shingle, text))
                text, shingle, weight = text[order], shingle[order], weight[order]
                both = np.flatnonzero((text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1]))
                common = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), j - i)
                alike = common >= SIMILARITY * (sides[0][3] + sides[1][3] - common) - 1e-9
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(alike))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def link_within(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest label that each place reaches over the links ``a``-``b``."""
    labels = labels.copy()
    while len(a):
        least = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
        if (labels == before).all():
            break
    return labels


def _link_tile(group: pa.Table) -> pa.Table:
    """Links between the documents of a tile that are not yet in one class."""
    group = group.combine_chunks()
    node, group_class = group.column("node").to_numpy(), group.column("class").to_numpy()
    text, shingle, weight = _weighted(*shingles(find_words(group.column("text").combine_chunks()), SHINGLE_WORDS))
    total = np.bincount(text, weight, len(node))
    # A shingle that occurs n times counts as n different ones.
    of = np.repeat(np.arange(len(text)), weight)
    text, shingle = text[of], mixed(shingle[of] + _STEP * (np.arange(len(of)) - np.repeat(np.cumsum(weight) - weight, weight)).astype(np.uint64))
    _, place, count = np.unique(shingle, return_inverse=True, return_counts=True)
    text, place = text[count[place] > 1], place[count[place] > 1]
    _, place = np.unique(place, return_inverse=True)
    order = np.argsort(place, kind="stable")
    text, place = text[order], place[order]
    common = np.zeros((len(node), len(node)), np.float32)
    for low in range(0, int(place.max(initial=-1)) + 1, 4096):
        i, j = np.searchsorted(place, [low, low + 4096])
        holds = np.zeros((len(node), 4096), np.float32)
        holds[text[i:j], place[i:j] - low] = 1
        common += holds @ holds.T
    alike = common >= SIMILARITY * (total[:, None] + total - common) - 1e-6
    a, b = np.nonzero(np.triu(alike & (group_class[:, None] != group_class), 1))
    least = link_within(node, a, b)
    moved = least != node
    return pa.table({"a": node[moved], "b": least[moved]})


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return written(
        nodes.join(found, "node", "left").select(*nodes.columns, F.coalesce("component", "node").alias("class")), "classes"
    )


def classify(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row), ``class_id`` and ``kept`` for each row of ``docs``.

    A class holds the documents that chains of pairs with a similarity of at
    least 0.8 connect. ``class_id`` is its smallest ``doc_id``; one row of it
    is kept, the first with that id. Words are compared without case and
    punctuation. Texts without words, null and empty ones included, are copies
    when they are equal.
    """
    prepare(docs.sparkSession)
    signed = written(_sign(docs), "signed-documents")
    distinct = signed.groupBy("k1", "k2").agg(F.min("row_id").alias("node"))
    members = written(signed.select("row_id", "doc.doc_id", "k1", "k2").join(distinct, ["k1", "k2"]).drop("k1", "k2"), "members")
    nodes = distinct.select("node")

    bands = written(
        signed.select(F.col("row_id").alias("node"), "size", F.explode("bands").alias("band")).join(nodes, "node"), "bands"
    )
    # Each document meets two others of its band first; that joins even very large groups.
    hubs = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = written(
        bands.join(hubs, "band")
        .select("node", F.explode(F.array("low", "high")).alias("hub"))
        .where("node <> hub")
        .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
        .distinct(),
        "candidate-pairs",
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    likely = marked(signed.select(F.col("row_id").alias("node"), "doc.text"), F.xxhash64("node"), wanted.select(F.xxhash64("node").alias("hash")))
    texts = written(likely.where("may_match").select("node", "text").join(wanted, "node"), "candidate-texts")
    links = written(
        _similar(
            pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        ),
        "links",
    )
    classes = _classes(nodes, links)

    # Bands that still hold several classes: compare all their documents, in tiles.
    open_bands = (
        bands.join(hubs.select("band"), "band")
        .join(classes, "node")
        .groupBy("band")
        .agg(
            F.count("*").alias("n"), F.sum("size").alias("bytes"), F.min("class").alias("low"), F.max("class").alias("high"),
            F.bit_xor(F.xxhash64("node")).alias("documents"),
        )
        .where("low < high and n > 2")
        .groupBy("documents", "n", "bytes")
        .agg(F.min("band").alias("band"))
        .select("band", F.greatest(F.ceil(F.col("n") / TILE_DOCUMENTS), F.ceil(F.col("bytes") / TILE_BYTES)).alias("tiles"))
    )
    tile, other = F.pmod(F.xxhash64("node"), F.col("tiles")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    placed = (
        bands.join(open_bands, "band")
        .select("band", "node", tile.alias("tile"), other.alias("other"))
        .select("band", "node", F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u"))
        .join(classes, "node")
        .join(texts, "node")
    )
    more = placed.groupBy("band", "t", "u").applyInArrow(_link_tile, "a long, b long")
    more = written(more.distinct(), "more-links")
    if more.isEmpty():
        final = classes
    else:
        final = _classes(nodes, links.unionByName(more))
    classed = members.join(final, "node")
    named = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    keepers = classed.join(named, "class").where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("row_id").alias("keeper"))
    decided = classed.join(named, "class").join(keepers, "class").select("row_id", "class_id", (F.col("row_id") == F.col("keeper")).alias("kept"))
    return signed.select("row_id", "doc").join(decided, "row_id").select("doc", "class_id", "kept")
