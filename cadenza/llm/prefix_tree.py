"""The tree of shared beginnings among conversations.

Conversations that start with the same turns share the nodes of these turns. The
tree is found from its leaves: conversations are cut to the deepest turn that
any two of them share, equal ones are merged into a node, each node loses its
last turn, and what is then equal is merged again with the conversations that
end there, up to the root. Each step passes on one row per node, so all sums
over a node's subtree come with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadenza.llm.storage import prepare, written
from cadenza.session import run_folder

NO_ENDS = hashlib.sha256(b"").hexdigest()
KEY = ("depth", "k1", "k2")


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, k1, k2, t1, t2, letters, last`` for each beginning of each conversation.

    ``k1, k2`` are 128 bits that stand for the first ``depth`` turns and ``t1,
    t2`` those of the last of them alone: taking it away is one exclusive or.
    ``last`` marks the whole conversation. Depth 0 is the start without turns.
    """
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heard = turns.where("conv_id is not null").select(
        "conv_id", "turn", said("role").alias("role"), F.xxhash64(said("text")).alias("h"), F.xxhash64(F.lit(1), said("text")).alias("g"), F.length(said("text")).alias("letters")
    )
    rows = heard.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.xxhash64("depth", "role", "h", "g").alias("t1"), F.xxhash64("g", "h", "role", "depth").alias("t2"), "letters"
    )
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    start = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("t1"), F.lit(0).cast("long").alias("t2"), F.lit(0).alias("letters")
    )
    return rows.unionByName(start).select(
        "conv_id", "depth", F.bit_xor("t1").over(so_far).alias("k1"), F.bit_xor("t2").over(so_far).alias("k2"), "t1", "t2", "letters",
        F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull().alias("last"),
    )


def _ends(beginnings: DataFrame) -> DataFrame:
    """``depth, k1, k2, ends_sha256`` of the nodes at which conversations end.

    The ids run through the hash in order, so a node with very many ends needs
    no more memory than others.
    """
    prepare(beginnings.sparkSession)
    ends = beginnings.where("last").select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    schema = StructType([*ends.schema.fields[:3], StructField("ends_sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        as_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.string()), strict=True)], schema.names
        )
        for batch in batches:
            done, keys, ids = [], np.array([batch.column(i).to_numpy() for i in range(3)], np.int64), batch.column(3).to_pylist()
            begins = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
            for a, b in zip(begins, begins[1:], strict=False):
                if a == b:
                    continue
                text = ",".join(map(str, ids[a:b])).encode()
                if node == (here := tuple(keys[:, a].tolist())):
                    sha.update(b"," + text)
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = here, hashlib.sha256(text)
            if done:
                yield as_batch(done)
        if node:
            yield as_batch([(*node, sha.hexdigest())])

    return ends.mapInArrow(digest, schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning among ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``. A node is named by its depth and the smallest
    id of the conversations that begin with it. ``n_leaves`` and
    ``saved_tokens`` count its whole subtree: the nodes without children, and
    the letters of text that sharing saves. ``ends_sha256`` digests the ids of
    the conversations that end there, in order and joined by commas.

    ``conversations(conv_id)`` adds conversations without turns. A null turn
    number comes first and ties are ordered by role and text; a null role or
    text is empty; repeated rows are turns of their own; rows without a
    ``conv_id`` and further columns are left out; an empty table has no nodes.
    The number of steps is that of the deepest turn that two conversations share.
    """
    spark = turns.sparkSession
    ranged = prefixes(turns, conversations).repartitionByRange("depth", "conv_id").sortWithinPartitions("depth")
    beginnings = written(ranged, "beginnings")
    shared = beginnings.groupBy(*KEY).agg(F.count("*").alias("n")).where("n > 1").agg(F.max("depth")).first()[0] or 0
    path = run_folder(spark, "tree")

    # Below the deepest shared turn, each conversation has nodes of its own.
    alone = beginnings.where(F.col("depth") > shared).select(
        "conv_id", *KEY, "t1", "t2", F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
    )
    alone.write.parquet(f"{path}/step=0")
    below = alone.where(F.col("depth") == shared + 1)
    for depth in range(shared, -1, -1):
        at_depth = beginnings.where(F.col("depth") == depth).select("conv_id", "k1", "k2", "t1", "t2", "letters", "last")
        ended = at_depth.where("last").select(
            "conv_id", "k1", "k2", F.lit(1).cast("long").alias("n_convs"), *(F.lit(0).cast("long").alias(x) for x in ("children", "n_leaves", "saved_tokens"))
        )
        survived = below.select(
            "conv_id", F.col("k1").bitwiseXOR(F.col("t1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("t2")).alias("k2"),
            "n_convs", F.lit(1).cast("long").alias("children"), "n_leaves", "saved_tokens",
        )
        merged = survived.unionByName(ended).groupBy("k1", "k2").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"),
        )
        saved = F.col("saved_below") + (F.col("n_convs") - 1) * F.col("letters")
        nodes = merged.join(at_depth.select("conv_id", "t1", "t2", "letters"), "conv_id").select(
            "conv_id", F.lit(depth).alias("depth"), "k1", "k2", "t1", "t2", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens")
        )
        step = f"{path}/step={shared - depth + 1}"
        nodes.write.parquet(step)
        below = spark.read.schema(nodes.schema).parquet(step)

    nodes = spark.read.schema(alone.schema).parquet(*(f"{path}/step={i}" for i in range(shared + 2)))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumns({"p1": F.col("k1").bitwiseXOR(F.col("t1")), "p2": F.col("k2").bitwiseXOR(F.col("t2"))})
    return nodes.join(parents, ["depth", "p1", "p2"], "left").join(_ends(beginnings), [*KEY], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
