"""Tables that an operator writes in the shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import run_folder, ship_package


#: Rows go to Python in batches of this size, however long their texts are.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and bound the batches that go to Python."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet beneath ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage with files that outlive any executor, so that the steps
    that read the table never compute it again.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, column: str = "row_id") -> DataFrame:
    """``df`` with a unique long per row, written so that the numbers stay."""
    return written(df.withColumn(column, F.monotonically_increasing_id()), name)


#: Bits of the filter in :func:`marked`; its table has one row per 64 of them at most.
FILTER_BITS = 1 << 26


def marked(df: DataFrame, hashed: Column, wanted: DataFrame, column: str = "may_match") -> DataFrame:
    """``df`` with a boolean that is true wherever ``hashed`` is in ``wanted(hash)``, and seldom elsewhere.

    Lets rows without a partner skip the shuffle of a join. The filter is
    broadcast; its size is fixed at 16 MB. When far more hashes are wanted than
    it has bits, it marks all rows, and the join that follows still decides.
    """
    place = lambda value: F.pmod(value, F.lit(FILTER_BITS))
    bits = (
        wanted.select(place(F.col("hash")).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("filter_slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("filter_bits"))
    )
    return (
        df.withColumn("filter_place", place(hashed))
        .withColumn("filter_slot", F.floor(F.col("filter_place") / 64))
        .join(F.broadcast(bits), "filter_slot", "left")
        .withColumn(column, F.coalesce(F.expr("(shiftrightunsigned(filter_bits, cast(filter_place % 64 as int)) & 1) = 1"), F.lit(False)))
        .drop("filter_place", "filter_slot", "filter_bits")
    )
