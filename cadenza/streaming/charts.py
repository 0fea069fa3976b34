"""A weekly chart of the tracks that listeners ask recommendations for.

Each micro-batch writes how often its new requests name each track, by week, into
its own partition. The chart adds these counts up, so that it reads no request
again, and a late message still counts in its own week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.requests import PLACEHOLDER
from cadenza.schemas import RECOMMEND_REQUESTS
from cadenza.streaming.common import run_to_completion, stream_source, write_batch
from cadenza.streaming.recommendations import decode_stream, first_deliveries

_COUNTS = "week date, id string, requests bigint, batch_id long"
_DAY = 86_400_000_000  # microseconds


def week_of(time: Column | str) -> Column:
    """The Monday of a time's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(_DAY)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def start_seed_counts(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start counting the seeds of a stream of request messages; returns the ``StreamingQuery``.

    ``source`` is a folder of Parquet files or a stream of ``(msg_offset,
    received_at, body)``, in the order of offsets. A request counts once, for its
    earliest delivery, and a track once per request.
    """
    if isinstance(source, str):
        source = stream_source(spark, source, RECOMMEND_REQUESTS, max_files_per_trigger)
    requests = first_deliveries(decode_stream(source), "request_id string, msg_offset long, received_at timestamp, elements array<string>")
    seeds = F.explode(F.array_distinct(F.filter("elements", lambda s: s != F.lit(PLACEHOLDER))))

    def process(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(week_of("received_at").alias("week"), seeds.alias("id"))
        write_batch(named.groupBy("week", "id").agg(F.count("*").alias("requests")), out_dir, batch_id)

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weekly_chart(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    """``(week, rank, id, requests)``: the ``k`` tracks in most requests of each week so far; ties go to the smaller id."""
    counts = spark.read.schema(_COUNTS).parquet(out_dir).groupBy("week", "id").agg(F.sum("requests").alias("requests"))
    order = Window.partitionBy("week").orderBy(F.desc("requests"), "id")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("week", "rank", "id", "requests")


def chart_to_completion(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Count every available message, then return the chart."""
    run_to_completion(start_seed_counts(spark, source, out_dir, checkpoint))
    return weekly_chart(spark, out_dir)
