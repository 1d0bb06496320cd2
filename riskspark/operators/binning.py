"""Bin edges (quantile, uniform, user-given) and right-closed bin labels.

Edges for every feature come from one aggregate over the long (feature, value) form. Labels use
right-closed bins (e_{k-1}, e_k] with the lowest edge included, which ``Bucketizer`` and
``width_bucket`` (left-closed) do not express, so the label is a count of edges below the value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators import drift, ranks

DECILES = [k / 10 for k in range(11)]


def quantile_edges(df: DataFrame, features: Sequence[str], probs: Sequence[float] = DECILES,
                   approx_accuracy: int | None = None) -> DataFrame:
    """``(feature, edges, n_bins)``: quantiles of non-null values (linear interpolation), duplicates
    removed, ascending. With ``approx_accuracy`` the GK sketch ``percentile_approx`` is used instead
    of the exact percentile (for very large frames)."""
    long = drift.unpivot(df, [], features)
    p = F.array(*[F.lit(float(x)) for x in probs])
    if approx_accuracy:
        out = long.groupBy("feature").agg(F.percentile_approx("value", p, approx_accuracy).alias("q"))
    else:
        out = ranks.quantiles(long, "feature", "value", probs)
    return out.select("feature", F.array_sort(F.array_distinct("q")).alias("edges")).withColumn(
        "n_bins", (F.size("edges") - 1).cast("int"))


def uniform_edges(df: DataFrame, features: Sequence[str], n_bins: int = 10) -> DataFrame:
    """``(feature, edges)``: min + k*(max-min)/n for k = 0..n, the last edge exactly max."""
    long = drift.unpivot(df, [], features)
    mm = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    edges = F.transform(
        F.sequence(F.lit(0), F.lit(n_bins)),
        lambda k: F.when(k == n_bins, F.col("hi")).otherwise(F.col("lo") + k * (F.col("hi") - F.col("lo")) / n_bins),
    )
    return mm.select("feature", edges.alias("edges"))


def fitted_edges(edges_df: DataFrame) -> dict[str, list[float]]:
    """Edges as a driver-side mapping (at most a few numbers per feature), like a fitted model."""
    return {r["feature"]: list(r["edges"]) for r in edges_df.collect()}


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """1-based right-closed bin of ``value`` under ``edges``; null when null or outside the range."""
    v = value.cast("double")
    if not edges:
        return F.lit(None).cast("int")
    if len(edges) == 1:
        return F.when(v == F.lit(float(edges[0])), F.lit(1))
    passed = sum((v > F.lit(float(e))).cast("int") for e in edges[1:-1])
    inside = (v >= F.lit(float(edges[0]))) & (v <= F.lit(float(edges[-1])))
    return F.when(inside, passed + 1)


def bin_labels(df: DataFrame, edges: Mapping[str, Sequence[float]], suffix: str = "_binned") -> DataFrame:
    """Add ``<feature><suffix>`` = ``<feature>_<k>`` for each feature with fitted edges."""
    cols = {}
    for f, e in edges.items():
        k = bin_index(F.col(f), e)
        cols[f + suffix] = F.when(k.isNotNull(), F.concat(F.lit(f + "_"), k.cast("string")))
    return df.withColumns(cols)
