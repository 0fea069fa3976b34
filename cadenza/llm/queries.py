"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder that holds one Parquet table
per name, reads its tables whole and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontamination, language_model, lines, near_duplicates, near_vectors, packing, source_terms, token_counts, token_files, toxicity, warc
from cadenza.session import run_folder

#: A document is toxic from this score on.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row with its score; a third of the labels is held out of the fit, to measure it."""
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1)))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out of the fit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_toxicity(docs, _table(spark, data_dir, "labels")).select("doc.*", "score").select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    return _with_toxicity(docs, labels).where(F.col("score") < TOXIC_FROM).select("doc.*")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components among all embeddings with a cosine of at least 0.95."""
    return near_vectors.link_vectors(_table(spark, data_dir, "embeddings"), 0.95)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for each document's pieces in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), 1024)


def clean_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already holds."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents"))


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.classify(docs).select("doc.doc_id", "class_id", "kept")


def report_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens fit each context limit."""
    return token_counts.length_report(token_counts.encoded_lengths(_table(spark, data_dir, "documents")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and list the records read back."""
    pages, path = _table(spark, data_dir, "pages"), run_folder(spark, "warc")
    now = spark.sql("select date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    warc.write_archives(warc.resolve_revisits(pages), path, now)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", r"^urn:page:(.*):\d+$", 1).cast(kind).alias("refers_to"),
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh is held out of training."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), _fold(7) == 2)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exactly or reworded."""
    leaks = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.drop("doc_hash")


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list where each document lies in the files."""
    path = run_folder(spark, "token-files")
    token_files.write_token_ids(_table(spark, data_dir, "documents"), path)
    return token_files.with_checksums(token_files.read_token_ids(spark, path))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return source_terms.compare_sources(_table(spark, data_dir, "documents"))
