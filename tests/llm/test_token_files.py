"""Token files: ids against the plain tokenizer, positions, selective reads and encodings."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cadenza.llm import queries
from cadenza.llm.token_files import END_OF_DOCUMENT, read_token_ids, with_checksums, write_token_ids


@pytest.fixture(scope="module")
def usual():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]


def made_up_texts() -> list[str | None]:
    """Invented texts: letters, marks that combine across spaces, white space of all kinds."""
    rng = random.Random(3)
    letters = "ab Cé̸́ΣςİK'sl1٣.,!\t\n\v\f\r\x1c  　日🎵\x00<|endoftext|>"
    return [None, "", " ", "\n\n", "<|endoftext|>", "a ̸b", "x" * 20_000, "word " * 50_000] + [
        "".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(200)
    ]


def test_ids_and_positions_equal_plain_encoding(spark, scratch, usual):
    texts = made_up_texts()
    rows = [(i * 7 % len(texts), texts[i * 7 % len(texts)], f"about {i}", i) for i in range(len(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, file_no int").repartition(5)
    write_token_ids(docs, f"{scratch}/ids", keep=["start", "file_no"])
    got = {r["doc_id"]: r for r in read_token_ids(spark, f"{scratch}/ids").collect()}
    start, kept = 0, {r[0]: r[2:] for r in rows}
    for doc_id, text in enumerate(texts):
        row, ids = got[doc_id], usual(text)
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids)), repr(text)[:100]
        assert tuple(row["about"]) == kept[doc_id]
        start += len(ids)
    assert len(got) == len(texts)


def test_repeated_and_null_ids_and_an_empty_table(spark, scratch, usual):
    rows = [(None, "first of all"), (4, "twice"), (4, "twice"), (4, "other text"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    write_token_ids(docs, f"{scratch}/ids")
    got = sorted(read_token_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 2, 4, 4, 4]
    assert sorted(r["ids"] for r in got) == sorted(usual(text) for _, text in rows)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    write_token_ids(docs.limit(0), f"{scratch}/none")
    assert with_checksums(read_token_ids(spark, f"{scratch}/none")).count() == 0


def test_files_are_packed_and_read_in_part(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["river", "stone", "cloud", "garden"], k=200)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    write_token_ids(docs, f"{scratch}/ids", row_group_bytes=1 << 18, page_rows=100)
    files = [pq.ParquetFile(f) for f in glob.glob(f"{scratch}/ids/part-*")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
    columns = {c.path_in_schema.split(".")[0]: c for c in (groups[0].column(i) for i in range(groups[0].num_columns))}
    assert "RLE_DICTIONARY" in columns["ids"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values() if c.path_in_schema != "ids")
    assert columns["ids"].total_uncompressed_size < groups[0].num_rows * 200
    some = read_token_ids(spark, f"{scratch}/ids").where("doc_id between 100 and 102").select("doc_id", "start")
    plan = some._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id,100)" in plan and "ids" not in plan.rpartition("ReadSchema: ")[2].split("\n")[0]
    assert some.count() == 3


def test_query_returns_what_the_files_hold(spark, odd_dir, usual):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want, start = [], 0
    for doc in docs:
        ids = usual(doc["text"])
        want.append((doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = queries.write_token_files(spark, odd_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == sorted(want)
