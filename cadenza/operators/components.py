"""Groups of values that links join, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialize


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(value, smallest)`` for every value that ``links(a, b)`` joins to another: the smallest it can reach.

    In turn, the larger and the smaller neighbours of every value are tied to its
    smallest neighbour, which halves long chains. There are never more links than
    at the start. No links give no rows.
    """
    tied = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        around = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        upward = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("least"))
        downward = upward.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = materialize(downward.where("a <> b").distinct())
        if now.count() == tied.count() and now.exceptAll(tied).isEmpty():
            own = now.select("b").distinct().select(F.col("b").alias("value"), F.col("b").alias("smallest"))
            return now.select(F.col("a").alias("value"), F.col("b").alias("smallest")).unionByName(own)
        tied = now
