"""Feature drift between a reference and a current population, in long form.

Numeric features: two-sample KS statistic (exact, from tie-collapsed prefix sums), asymptotic
p-value, mean / spread shift and Cohen's d. Categorical features: chi-square style score over the
union of categories with per-category shares. Every feature is handled by the same grouped
aggregate after an unpivot, never one job per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators import curves, profile

KS_SERIES_TERMS = 100


def ks_pvalue(d: Column, n_ref: Column, n_cur: Column) -> Column:
    """Asymptotic two-sample KS p-value: 2 * sum_k (-1)^(k-1) exp(-2 k^2 lambda^2),
    lambda = D * sqrt(n m / (n + m)); 1 for tiny lambda where the series has not converged."""
    n, m = n_ref.cast("double"), n_cur.cast("double")
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam),
    )
    p = F.when(lam < 0.3, F.lit(1.0)).otherwise(2.0 * series)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def unpivot(df: DataFrame, ids: Sequence[str], features: Sequence[str], value_type: str = "double") -> DataFrame:
    """Long form ``(ids..., feature, value)`` with null values dropped."""
    long = df.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("value")) for f in features
        ])).alias("_fv"),
    ).select(*ids, "_fv.feature", "_fv.value")
    return long.where(F.col("value").isNotNull())


def numeric_drift(long: DataFrame, is_ref: str = "is_ref", keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Per feature: ks_statistic, p_value, mean_diff_pct, std_diff_pct, cohens_d, all as sizes
    without direction. ``long`` has ``feature``, ``value`` (double) and a 0/1 ``is_ref`` column, and
    may have further ``keys`` that tell populations apart."""
    cum = curves.cumulate_by_range(curves.collapse(long, keys, "value", is_ref), keys)
    ks = cum.groupBy(*keys).agg(
        F.max(F.abs(F.try_divide("cum_pos", "tot_pos") - F.try_divide("cum_neg", "tot_neg"))).alias("ks_statistic"),
        F.first("tot_pos").alias("n_ref"), F.first("tot_neg").alias("n_cur"),
    )
    ref = F.col(is_ref) == 1
    moments = long.groupBy(*keys).agg(
        F.avg(F.when(ref, F.col("value"))).alias("ref_mean"),
        F.avg(F.when(~ref, F.col("value"))).alias("cur_mean"),
        F.stddev_samp(F.when(ref, F.col("value"))).alias("ref_std"),
        F.stddev_samp(F.when(~ref, F.col("value"))).alias("cur_std"),
    )
    out = ks.join(moments, list(keys)).where((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    pooled = F.sqrt(((n - 1) * F.pow("ref_std", 2) + (m - 1) * F.pow("cur_std", 2)) / F.nullif(n + m - 2, F.lit(0.0)))
    return out.select(
        *keys, "ks_statistic",
        ks_pvalue(F.col("ks_statistic"), F.col("n_ref"), F.col("n_cur")).alias("p_value"),
        (100 * F.abs((F.col("cur_mean") - F.col("ref_mean")) / (F.col("ref_mean") + 1e-10))).alias("mean_diff_pct"),
        (100 * F.abs((F.col("cur_std") - F.col("ref_std")) / (F.col("ref_std") + 1e-10))).alias("std_diff_pct"),
        F.when(pooled > 0, F.abs(F.col("cur_mean") - F.col("ref_mean")) / pooled).otherwise(0.0).alias("cohens_d"),
        "n_ref", "n_cur",
    )


def categorical_drift(long: DataFrame, is_ref: str = "is_ref", keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Per (feature, category): ref_pct, cur_pct; per feature chi2 = sum over categories with
    ref_pct > 0 of n_cur * (cur_pct - ref_pct)^2 / ref_pct, and the number of categories."""
    ref = F.col(is_ref) == 1
    counts = long.groupBy(*keys, F.col("value").alias("category")).agg(
        F.sum(ref.cast("long")).alias("n_ref_cat"), F.sum((~ref).cast("long")).alias("n_cur_cat"))
    totals = long.groupBy(*keys).agg(
        F.sum(ref.cast("long")).alias("n_ref"), F.sum((~ref).cast("long")).alias("n_cur"))
    shares = counts.join(totals, list(keys)).select(
        *keys, "category", "n_cur",
        F.coalesce(F.try_divide(F.col("n_ref_cat").cast("double"), F.col("n_ref")), F.lit(0.0)).alias("ref_pct"),
        F.coalesce(F.try_divide(F.col("n_cur_cat").cast("double"), F.col("n_cur")), F.lit(0.0)).alias("cur_pct"),
    )
    term = F.when(F.col("ref_pct") > 0, F.col("n_cur") * F.pow(F.col("cur_pct") - F.col("ref_pct"), 2) / F.col("ref_pct"))
    per_feature = shares.groupBy(*keys).agg(
        F.coalesce(F.sum(term), F.lit(0.0)).alias("chi2"), F.count(F.lit(1)).alias("n_categories"))
    return shares.join(per_feature, list(keys)).select(
        *keys, "category", "ref_pct", "cur_pct", "chi2", F.col("n_categories").cast("long"))


def unshared_columns(reference: DataFrame, current: DataFrame) -> tuple[list[str], list[str]]:
    """Columns that only ``reference`` has, and those that only ``current`` has; names are compared exactly."""
    return ([c for c in reference.columns if c not in current.columns], [c for c in current.columns if c not in reference.columns])


def shared_drift(reference: DataFrame, current: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Drift of every column that two data sets share, one row each.

    Columns that are numbers on both sides get the numeric measures, all others ``chi2`` over their text.
    A column that holds only nulls on one side has no row.
    """
    shared = sorted(set(reference.columns) & set(current.columns) - set(exclude))
    numbers = set(profile.numeric_columns(reference)) & set(profile.numeric_columns(current))
    numeric, text = [c for c in shared if c in numbers], [c for c in shared if c not in numbers]

    def both(features: list[str], kind: str) -> DataFrame:
        if not features:
            return reference.sparkSession.createDataFrame([], f"is_ref int, feature string, value {kind}")
        sides = [unpivot(df.withColumn("is_ref", F.lit(ref)), ["is_ref"], features, kind) for df, ref in ((reference, 1), (current, 0))]
        return sides[0].unionByName(sides[1])

    measures = ["ks_statistic", "p_value", "mean_diff_pct", "std_diff_pct", "cohens_d"]
    moved = numeric_drift(both(numeric, "double")).select(
        "feature", F.lit("numeric").alias("kind"), F.col("n_ref").cast("long").alias("n_reference"), F.col("n_cur").cast("long").alias("n_current"),
        *measures, F.lit(None).cast("double").alias("chi2"))
    values = both(text, "string")
    sizes = values.groupBy("feature").agg(F.count_if(F.col("is_ref") == 1).alias("n_reference"), F.count_if(F.col("is_ref") == 0).alias("n_current"))
    changed = categorical_drift(values).select("feature", "chi2").distinct().join(sizes.where("n_reference > 0 AND n_current > 0"), "feature")
    return moved.unionByName(changed.select("feature", F.lit("text").alias("kind"), "n_reference", "n_current", *[F.lit(None).cast("double").alias(m) for m in measures], "chi2"))
