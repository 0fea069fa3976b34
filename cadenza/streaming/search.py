"""Answering catalogue searches from a stream of queries.

Each micro-batch is searched against the same song_info snapshot; invalid
patterns are written to their own output instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.search import search_songs, validate_search_patterns
from cadenza.schemas import SEARCH_REQUESTS
from cadenza.streaming.common import run_to_completion, stream_source, write_batch


def start_search_stream(
    spark: SparkSession,
    source: str,
    song_info: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the search query; writes ``results`` and ``invalid`` under ``out_dir``."""
    queries = stream_source(spark, source, SEARCH_REQUESTS, max_files_per_trigger, file_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("query_id", "query")
        write_batch(validate_search_patterns(batch), f"{out_dir}/invalid", batch_id)
        write_batch(search_songs(song_info, batch), f"{out_dir}/results", batch_id)

    writer = queries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def search_stream_to_completion(spark: SparkSession, source: str, song_info: DataFrame, out_dir: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                file_glob: str | None = None) -> DataFrame:
    """Process every available query, then return all result rows."""
    run_to_completion(start_search_stream(spark, source, song_info, out_dir, checkpoint, max_files_per_trigger,
                                          file_glob=file_glob))
    return read_results(spark, out_dir)


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "query_id bigint, rank int, id string, track_name string, artist_name string, batch_id long"
    return spark.read.schema(schema).parquet(f"{out_dir}/results").drop("batch_id")
