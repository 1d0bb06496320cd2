"""Exact quantiles of columns of any size, without bringing a column's values into one task.

Values are counted first. A monotonic code puts them into ordered buckets, of which a column has a
bounded number, so running totals over buckets tell in which bucket a rank lies. Only the values of
those buckets are then counted through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 1024


def bucket_of(value: Column) -> Column:
    """Order-preserving bucket of a number: about 1024 for each doubling of its size."""
    size = F.least(F.log2(F.abs(value) + 1), F.lit(1100.0))
    return F.floor(F.signum(value) * size * BUCKETS_PER_OCTAVE)


def quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """``(key, q)``: quantiles of ``value`` per ``key`` in the order of ``probs``.

    Between two neighbouring values they are interpolated linearly. Nulls are ignored, and keys
    without any value have no row.
    """
    counts = (long.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", bucket_of(F.col("value"))))
    buckets = counts.groupBy("key", "bucket").agg(F.sum("n").alias("n")).selectExpr(
        "key", "bucket", "n", "sum(n) OVER (PARTITION BY key ORDER BY bucket) - n AS before", "sum(n) OVER (PARTITION BY key) AS total")
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]))
    place = F.col("w.p") * (F.col("total") - 1)
    holds = lambda rank: (rank >= F.col("before")) & (rank < F.col("before") + F.col("n"))
    ranks = buckets.withColumn("w", wanted).withColumn("place", place).withColumn(
        "rank", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))))
    ranks = ranks.where(holds(F.col("rank"))).select("key", "bucket", "before", "w.i", "place", "rank")
    inside = counts.join(ranks.select("key", "bucket", "before").distinct(), ["key", "bucket"]).selectExpr(
        "key", "bucket", "value", "n", "before + sum(n) OVER (PARTITION BY key, bucket ORDER BY value) - n AS before")
    found = inside.join(ranks.drop("before"), ["key", "bucket"]).where(holds(F.col("rank")))
    ends = found.groupBy("key", "i", "place").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    q = ends.select("key", "i", (F.col("low") + (F.col("place") - F.floor("place")) * (F.col("high") - F.col("low"))).alias("q"))
    return q.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("i", "q"))).alias("q")).select(F.col("key").alias(key), F.col("q.q").alias("q"))
