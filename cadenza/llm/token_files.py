"""Token ids of whole corpora in Parquet files that can be read in part.

Each row holds one document's ids as a list. The ids are dictionary-encoded,
which packs them into as many bits as the vocabulary needs; document ids and
positions are stored as deltas. Rows are in ascending order of ``doc_id`` over
all files, so the statistics of row groups and pages let a reader skip what it
did not ask for, and columns that it did not ask for are never read.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from cadenza.llm.storage import prepare

END_OF_DOCUMENT = 1
DEFAULT_FILE = "word_bpe_49k.json"
#: Letters of text whose ids a task remembers before it starts afresh.
REMEMBERED_LETTERS = 4 << 20
#: Marks that are ids of their own after one of these letters.
MARKS, LETTERS = frozenset(".,;:!?"), frozenset(string.ascii_letters)


class ChunkEncoder:
    """Ids of whole texts, put together from those of their words.

    For a vocabulary that drops white space and case, a text's ids are those of
    the chunks between its white space, one after another. A corpus repeats most
    of its words, so each one is encoded once and remembered, whatever its case
    and the mark behind it.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.marks = {mark: self._packed(self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ("", *MARKS)}
        self.known: dict[str, bytes] = {}
        self.letters = 0

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        # A run of letters a-z passes through the other steps unchanged, so the merges alone decide.
        model, others = self.tokenizer.model, []
        for word in words:
            if word.isascii() and word.isalpha():
                self.known[word] = self._packed([token.id for token in model.tokenize(word)])
            else:
                others.append(word)
            self.letters += len(word)
        for word, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = self._packed(encoded.ids)

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        if self.letters > REMEMBERED_LETTERS:
            self.known, self.letters = {}, 0
        words = [chunk[:-1] if chunk[-1:] in MARKS and chunk[-2:-1] in LETTERS else chunk for chunk in chunks]
        marks = [chunk[len(word) :] for chunk, word in zip(chunks, words, strict=True)]
        words = [word.lower() if word.isascii() else word for word in words]
        self._learn({word for word in words if word not in self.known})
        return [self.known[word] + self.marks[mark] for word, mark in zip(words, marks, strict=True)]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, ``end`` after each text, and where each text begins; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.ascii_split_whitespace(texts)
        chunks = lists.flatten().dictionary_encode()
        parts = self._chunk_ids(chunks.dictionary.to_pylist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        # The end follows each text like one more chunk.
        pool = np.append(np.frombuffer(b"".join(parts), "<u4"), np.uint32(end))
        begins = np.append(np.cumsum(sizes) - sizes, len(pool) - 1)
        last = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
        which = np.insert(chunks.indices.to_numpy().astype(np.int64), last, len(parts))
        size = np.append(sizes, 1)[which]
        at = np.cumsum(size) - size
        ids = pool[np.arange(size.sum()) + np.repeat(begins[which] - at, size)]
        return ids, np.concatenate(([0], np.cumsum(size)[last + np.arange(len(last))]))


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker."""
    return ChunkEncoder(vocabulary)


def write_token_ids(
    docs: DataFrame,
    path: str,
    vocabulary_path: str | None = None,
    end: int = END_OF_DOCUMENT,
    keep: Sequence[str] = (),
    row_group_bytes: int = 64 << 20,
    page_rows: int = 1000,
) -> None:
    """Encode whole texts of ``docs(doc_id, text)`` and write them to ``path`` in order of ``doc_id``.

    A null or empty text has the end id alone. Rows with the same ``doc_id`` are
    written each, in an order that their texts decide; a null id comes first.
    The columns named in ``keep`` are stored in a struct ``about``, so their
    names may clash with any other; further columns are left out. An empty table
    gives files without rows. ``row_group_bytes`` and ``page_rows`` bound what a
    selective read has to fetch. The vocabulary must drop white space and
    case; its default is the one in the folder that TOKENIZER_DIR names.
    """
    prepare(docs.sparkSession)
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as file:
        vocabulary = file.read()
    about = [F.struct(*(F.col(f"`{name}`") for name in keep)).alias("about")] if keep else []
    docs = docs.select("doc_id", *about, "text").orderBy("doc_id", F.xxhash64("text"))
    fields = [StructField("file_no", IntegerType()), StructField("start_in_file", LongType()), StructField("n_tokens", LongType())]
    schema = StructType([*docs.schema.fields[:-1], *fields, StructField("ids", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions of a sorted table are numbered in its order.
        file_no, written_before, encoder = TaskContext.get().partitionId(), 0, _encoder(vocabulary)
        for batch in batches:
            ids, at = encoder.encode(batch.column("text"), end)
            columns = [pa.array(np.full(len(batch), file_no, np.int32)), pa.array(at[:-1] + written_before), pa.array(np.diff(at))]
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns, lists], schema.names)
            written_before += len(ids)

    numbers = [name for name in schema.names if name not in ("about", "ids")]
    docs.mapInArrow(encode, schema).write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.row.count.limit": str(page_rows),
            **{f"parquet.enable.dictionary#{name}": "false" for name in numbers},
        }
    ).parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``, and ``about`` if it was kept, from files of :func:`write_token_ids`.

    ``start`` counts the ids of all documents before. Select columns and filter
    by ``doc_id`` as usual: what isn't needed isn't read. Where each file begins
    is found from the lengths alone; that table has one row per file.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
    files = files.select("file_no", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before_file"))
    about = ["about"] if "about" in rows.columns else []
    return rows.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("before_file") + F.col("start_in_file")).alias("start"), "n_tokens", "ids", *about
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_tokens`` counted anew and ``ids_crc32`` in place of ``ids``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    prepare(rows.sparkSession)
    rows = rows.select(*(name for name in rows.columns if name not in ("ids", "n_tokens")), "ids")
    schema = StructType([*rows.schema.fields[:-1], StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            data, at = lists.flatten().to_numpy().astype("<u4").tobytes(), 4 * np.concatenate(([0], np.cumsum(sizes)))
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes), pa.array(sums, pa.int64())], schema.names)

    return rows.mapInArrow(check, schema)
