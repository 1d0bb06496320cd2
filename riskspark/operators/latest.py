"""Latest-row-per-key, repeated-delivery removal and the point-in-time (as-of) join.

All operators aggregate with partial (map-side) combine where possible, so that a hot key costs
one merged partial row per input partition instead of one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_value(df: DataFrame, name: str, descending: bool) -> Column:
    """A sortable value for ``name``; descending dates/timestamps/numbers are negated."""
    c = F.col(name)
    if not descending:
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)):
        return -c
    raise TypeError(f"descending order on {dtype} is not supported; order that column ascending")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` = [(column, descending), ...].

    Implemented as ``min_by(struct(row), struct(order))`` in one hash aggregate, which combines
    map-side; rows whose order columns are all null lose to any row with a value.
    """
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[_order_value(df, n, d).alias(f"o{i}") for i, (n, d) in enumerate(order)])
    nulls_last = F.struct(*[F.col(n).isNull().alias(f"z{i}") for i, (n, _) in enumerate(order)])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(nulls_last.alias("z"), order_struct.alias("o"))).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_ties_kept(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """All rows of each key whose ``date_col`` equals the key's greatest value, plus ``n_tied``.

    The per-key maximum is a small aggregate joined back on (keys, date), so no key ever
    holds more than its own tied rows in a task.
    """
    tops = df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    tied = df.join(tops, [*keys, date_col], "inner")
    counts = tied.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("n_tied"))
    return tied.join(counts, [*keys, date_col], "inner")


def drop_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove repeated deliveries.

    With ``key`` (a column whose equal values are known to be identical copies) the shuffle is on
    that one column; without it rows equal in every column (nulls equal) collapse to one.
    """
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    right_tiebreak: str,
    prefix: str = "",
    bucket: str = "month",
    tasks: int | None = None,
) -> DataFrame:
    """Point-in-time join: each ``left`` row gets the ``right`` row of the same ``key`` with the
    greatest ``right_date <= left_date`` (ties: smallest ``right_tiebreak``), or nulls.

    No pairs are formed. Left and right rows are unioned and, per (key, time bucket), a running
    ``last(..., ignorenulls)`` carries the newest right row forward to the left rows after it.
    Left rows whose bucket has no earlier right row take the newest right row of an earlier bucket
    from a per-(key, bucket) summary, which has at most one row per key and active bucket, so a
    key with very many rows is still split across its buckets. ``tasks`` is the number of tasks that
    share the rows; without it the session decides.
    """
    dealt = lambda df, *keys: df.repartition(tasks, *keys) if tasks else df
    right_cols = [c for c in right.columns if c != key]
    lcols = left.columns
    bucket_of = (lambda c: F.trunc(F.col(c), "MM")) if bucket == "month" else (lambda c: F.col(c))

    r_struct = F.struct(*[F.col(c) for c in right_cols])
    l_struct = F.struct(*[F.col(c) for c in lcols])
    r_type = right.select(r_struct.alias("x")).schema["x"].dataType
    l_type = left.select(l_struct.alias("x")).schema["x"].dataType
    lrows = left.select(
        F.col(key).alias("_k"), F.col(left_date).alias("_d"), bucket_of(left_date).alias("_b"),
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_tb"),
        l_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    )
    rrows = right.where(F.col(key).isNotNull() & F.col(right_date).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_date).alias("_d"), bucket_of(right_date).alias("_b"),
        F.lit(0).alias("_kind"), F.col(right_tiebreak).cast("string").alias("_tb"),
        F.lit(None).cast(l_type).alias("_l"),
        r_struct.alias("_r"),
    )
    u = dealt(lrows.unionByName(rrows), "_k", "_b")
    # Within a bucket: reports before applications on the same date; among same-date reports the
    # smallest tie-break comes last so that it is the one carried forward.
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_d"), F.col("_kind"), F.col("_tb").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = u.withColumn("_in", F.last("_r", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    # Newest right row of each (key, bucket), then the newest of strictly earlier buckets.
    rb = dealt(rrows, "_k", "_b").groupBy("_k", "_b").agg(
        F.min_by(F.col("_r"), F.struct(-F.unix_date("_d"), F.col("_tb"))).alias("_br")
    )
    grid = (
        left.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), bucket_of(left_date).alias("_b")).distinct()
        .join(rb, ["_k", "_b"], "full")
    )
    wb = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = dealt(grid, "_k").withColumn("_prev", F.last("_br", ignorenulls=True).over(wb)).select("_k", "_b", "_prev")

    out = carried.join(prev, ["_k", "_b"], "left").withColumn("_m", F.coalesce("_in", "_prev"))
    return out.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        *[F.col(f"_m.{c}").alias(prefix + c) for c in right_cols],
    )
