"""Exact distribution of encoded document lengths.

One histogram answers, for every context limit, how many documents fit, how
many tokens there are and how many remain when longer documents are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import prepare, written
from cadenza.llm.token_ids import token_ids, vocabulary_bytes

#: Lengths that one task sums up.
LENGTHS_A_BLOCK = 4096


def encoded_lengths(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``n_tokens`` of each whole ``text``; a null or empty text has none."""
    prepare(docs.sparkSession)
    vocabulary = vocabulary_bytes(vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(token_ids(text.as_py(), vocabulary)) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per distinct length in ``lengths(n_tokens)``, read as a context limit.

    ``documents``: of this length; ``documents_over`` and ``tokens_over``: of
    longer ones; ``share_within``: of documents that fit, which gives any
    quantile; ``total_tokens``: of all; ``truncated_tokens``: when each document
    is cut at the limit. For a limit L between two rows, take the lower row and
    add ``documents_over`` for each token in between to ``truncated_tokens``.
    An empty table gives no rows.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    histogram = written(histogram, "length-histogram").withColumns({
        "tokens": F.col("documents") * F.col("n_tokens"),
        "block": F.floor(F.col("n_tokens") / LENGTHS_A_BLOCK),
    })
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.partitionBy()
    blocks = (
        histogram.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(all_blocks).alias("all_documents"),
            F.sum("t").over(all_blocks).alias("total_tokens"),
        )
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.withColumns({
            "d": F.coalesce(F.sum("documents").over(within), F.lit(0)),
            "t": F.coalesce(F.sum("tokens").over(within), F.lit(0)),
        })
        .join(blocks, "block")
        .withColumns({
            "documents_over": F.col("d") + F.col("later_documents"),
            "tokens_over": F.col("t") + F.col("later_tokens"),
        })
        .select(
            "n_tokens", "documents", "documents_over", "tokens_over",
            (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"),
            "total_tokens",
            (F.col("total_tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("n_tokens")).alias("truncated_tokens"),
        )
    )
