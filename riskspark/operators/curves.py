"""Discrimination metrics from tie-collapsed prefix sums: ROC-AUC, KS, precision/recall curves.

Every metric starts by collapsing scored rows to ``(group..., score) -> (n_pos, n_neg)`` with one
partially-combined aggregate. The running sums then run over *distinct* score values of a group,
not over rows: with PD stored at six decimals a group has at most 1,000,001 distinct values
whatever the row count, so a group never grows with the data. Ties are handled exactly (AUC counts
a tie as one half; KS and PR are evaluated between distinct values, independent of row order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators import ranks


def collapse(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """``(groups..., score)`` with ``n_pos`` / ``n_neg`` counts; null scores or labels are dropped."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*groups, F.col(score).cast("double").alias("score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("n_pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("n_neg"),
        )
    )


def cumulate(collapsed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ascending running sums ``cum_pos``/``cum_neg`` and group totals ``tot_pos``/``tot_neg``."""
    part = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    run = part.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        collapsed.withColumn("cum_pos", F.sum("n_pos").over(run))
        .withColumn("cum_neg", F.sum("n_neg").over(run))
        .withColumn("tot_pos", F.sum("n_pos").over(whole))
        .withColumn("tot_neg", F.sum("n_neg").over(whole))
    )


def cumulate_by_range(collapsed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The same as ``cumulate`` for scores with any number of distinct values.

    Counts are added up per range of scores first, so a task runs through one range and not a whole group.
    The join is a merge join: both sides are needed by group and range anyway, and scores that stand in many
    groups are far more than the size of their table lets the planner expect.
    """
    ranged = collapsed.withColumn("range", ranks.bucket_of(F.col("score")))
    run = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    sums = ranged.groupBy(*groups, "range").agg(F.sum("n_pos").alias("pos"), F.sum("n_neg").alias("neg"))
    before = sums.select(
        *groups, "range",
        *[F.coalesce(F.sum(c).over(run), F.lit(0)).alias(f"{c}_before") for c in ("pos", "neg")],
        *[F.sum(c).over(whole).alias(f"tot_{c}") for c in ("pos", "neg")])
    inside = Window.partitionBy(*groups, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(before.hint("merge"), [*groups, "range"])
        .withColumn("cum_pos", F.col("pos_before") + F.sum("n_pos").over(inside))
        .withColumn("cum_neg", F.col("neg_before") + F.sum("n_neg").over(inside))
        .drop("range", "pos_before", "neg_before")
    )


def ks_curve(cum: DataFrame) -> DataFrame:
    """Cumulative positive / negative shares and their gap at each distinct score.

    Shares and gap are null in groups lacking either class.
    """
    both = (F.col("tot_pos") > 0) & (F.col("tot_neg") > 0)
    pos_share = F.when(both, F.col("cum_pos") / F.col("tot_pos"))
    neg_share = F.when(both, F.col("cum_neg") / F.col("tot_neg"))
    return (
        cum.withColumn("cum_pos_share", pos_share)
        .withColumn("cum_neg_share", neg_share)
        .withColumn("gap", F.abs(F.col("cum_pos_share") - F.col("cum_neg_share")))
    )


def auc_ks(cum: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: ``n``, ``n_pos``, ROC-AUC (ties half), KS and Gini; metrics null for one class."""
    both = (F.first("tot_pos") > 0) & (F.first("tot_neg") > 0)
    below_neg = F.col("cum_neg") - F.col("n_neg")
    auc_num = F.sum(F.col("n_pos").cast("double") * (below_neg + 0.5 * F.col("n_neg")))
    auc = F.when(both, auc_num / (F.first("tot_pos").cast("double") * F.first("tot_neg")))
    gap = F.abs(F.col("cum_pos") / F.col("tot_pos") - F.col("cum_neg") / F.col("tot_neg"))
    ks = F.when(both, F.max(F.when((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0), gap)))
    return (
        cum.groupBy(*groups)
        .agg(
            (F.first("tot_pos") + F.first("tot_neg")).alias("n"),
            F.first("tot_pos").alias("n_pos"),
            auc.alias("auc"),
            ks.alias("ks"),
        )
        .withColumn("gini", 2 * F.col("auc") - 1)
    )


def pr_curve(cum: DataFrame) -> DataFrame:
    """Precision, recall and F1 when rows with score >= each distinct score are predicted positive."""
    tp = F.col("tot_pos") - (F.col("cum_pos") - F.col("n_pos"))
    fp = F.col("tot_neg") - (F.col("cum_neg") - F.col("n_neg"))
    out = cum.withColumn("tp", tp).withColumn("fp", fp)
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tot_pos") > 0, F.col("tp") / F.col("tot_pos"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-10)
    return out.withColumn("f1", f1)


def best_threshold(pr: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group with at least one positive: threshold of the greatest F1, ties to the lowest."""
    return (
        pr.where(F.col("tot_pos") > 0)
        .groupBy(*groups)
        .agg(F.min_by("score", F.struct(-F.col("f1"), F.col("score"))).alias("threshold"),
             F.max("f1").alias("best_f1"))
    )


def _count(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _zero_div(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0))), F.lit(0.0))


def confusion(df: DataFrame, groups: Sequence[str], score: str, label: str, threshold: str) -> DataFrame:
    """tp, fp, tn, fn with ``score >= threshold`` predicted positive, and the derived rates."""
    pred = F.col(score).cast("double") >= F.col(threshold)
    pos = F.col(label) == 1
    out = df.groupBy(*groups).agg(
        _count(pred & pos).alias("tp"), _count(pred & ~pos).alias("fp"),
        _count(~pred & ~pos).alias("tn"), _count(~pred & pos).alias("fn"),
    )
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    out = (
        out.withColumn("accuracy", _zero_div(F.col("tp") + F.col("tn"), n))
        .withColumn("precision", _zero_div(F.col("tp"), F.col("tp") + F.col("fp")))
        .withColumn("recall", _zero_div(F.col("tp"), F.col("tp") + F.col("fn")))
    )
    f1 = _zero_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)
