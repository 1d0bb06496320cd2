"""Column profiling: distinct counts and feature types, fill values, percentiles, quality profile.

Profiles of many columns are computed in long form ``(column_name, value)`` with one grouped
aggregate, never one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators import ranks
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` with every value rendered as text; nulls dropped."""
    return (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_cv"))
        .select("_cv.column_name", "_cv.value")
        .where(F.col("value").isNotNull())
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column: ``(column_name, n_distinct)``.

    The first aggregate removes repeats map-side per (column, value); the second counts them.
    """
    return (
        long_text(df, columns).groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
        .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.02, exact_up_to: int = 30) -> DataFrame:
    """Distinct counts per column from HyperLogLog++ sketches (one aggregate, no shuffle of values).

    Columns whose estimate is small are recounted exactly so that
    counts up to ``exact_up_to`` are exact (the type cut of feature typing depends on them).
    """
    cap = 4 * exact_up_to
    aggs = []
    for c in columns:
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"a_{c}"))
    est = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `a_{c}`" for c in columns)
    est = est.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, approx_distinct)")
    small = [r["column_name"] for r in est.where(F.col("approx_distinct") <= cap).collect()]
    if not small:
        return est.select("column_name", F.col("approx_distinct").cast("long"))
    exact = distinct_counts(df.select(*small), small).withColumnRenamed("n_distinct", "exact")
    return est.join(exact, "column_name", "left").select(
        "column_name", F.coalesce("exact", "approx_distinct").cast("long").alias("approx_distinct"))


def feature_type(n_distinct: Column, is_numeric: Column, binary_max: int = 2, categorical_max: int = 30) -> Column:
    """binary (<= 2 distinct), categorical (<= 30), numerical; non-numeric columns are categorical."""
    return (
        F.when(~is_numeric, "categorical").when(n_distinct <= binary_max, "binary")
        .when(n_distinct <= categorical_max, "categorical").otherwise("numerical")
    )


def plain_number_text(x: Column) -> Column:
    """A number as plain decimal text without exponent or trailing zeros (1.50 -> '1.5', 2.0 -> '2')."""
    s = F.regexp_replace(x.cast("decimal(38,10)").cast("string"), r"0+$", "")
    return F.regexp_replace(s, r"\.$", "")


def medians(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """``(column_name, median)``: exact interpolated median (or a GK sketch) per column, one aggregate."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_cv")).select("_cv.*").where(F.col("v").isNotNull())
    if approx_accuracy:
        return long.groupBy("column_name").agg(F.percentile_approx("v", 0.5, approx_accuracy).alias("median"))
    return ranks.quantiles(long, "column_name", "v", [0.5]).select("column_name", F.col("q")[0].alias("median"))


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, mode)``: most frequent non-null text, ties to the smallest in binary order."""
    counts = long_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count, record_count)`` from one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}") for c in columns])
    stacked = ", ".join(f"'{c}', `n_{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, null_count)", "_n AS record_count")


def percentiles_long(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(column_name, q)`` with exact interpolated percentiles of each column's non-null values."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_cv")).select("_cv.*").where(F.col("v").isNotNull())
    return ranks.quantiles(long, "column_name", "v", probs)
