"""Weight of evidence, information value, WoE transform and the points scorecard.

All features are handled together in long form ``(feature, attribute)``: one aggregate gives the
good/bad counts of every attribute of every feature, and per-feature totals join back. Fitted maps
are small (one row per attribute) and are broadcast only after their size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.operators import drift

EPS = 1e-10


def attributes_long(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``(ids..., feature, attribute)`` with attributes as text and null attributes dropped."""
    return drift.unpivot(df, ids, features, value_type="string").withColumnRenamed("value", "attribute")


def woe_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per (feature, attribute): good (target 0), bad (target 1), distributions, WoE, IV part; and
    the feature's IV repeated on each row."""
    long = attributes_long(df, [target], features)
    counts = long.groupBy("feature", "attribute").agg(
        F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).cast("long").alias("good"),
        F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).cast("long").alias("bad"),
    )
    totals = counts.groupBy("feature").agg(F.sum("good").alias("tot_good"), F.sum("bad").alias("tot_bad"))
    out = counts.join(totals, "feature")
    gd = F.coalesce(F.try_divide(F.col("good").cast("double"), F.col("tot_good")), F.lit(0.0))
    bd = F.coalesce(F.try_divide(F.col("bad").cast("double"), F.col("tot_bad")), F.lit(0.0))
    out = out.withColumn("good_dist", gd).withColumn("bad_dist", bd)
    out = out.withColumn("woe", F.log((F.col("good_dist") + EPS) / (F.col("bad_dist") + EPS)))
    out = out.withColumn("iv_part", (F.col("good_dist") - F.col("bad_dist")) * F.col("woe"))
    iv = out.groupBy("feature").agg(F.sum("iv_part").alias("iv"))
    return out.join(iv, "feature").select(
        "feature", "attribute", "good", "bad", "good_dist", "bad_dist", "woe", "iv_part", "iv")


def iv_table(woe: DataFrame) -> DataFrame:
    """One row per feature with its information value."""
    return woe.groupBy("feature").agg(F.first("iv").alias("iv"))


def woe_transform(df: DataFrame, woe: DataFrame, features: Sequence[str], suffix: str = "_woe") -> DataFrame:
    """Add ``<feature>_woe``: the attribute's WoE; unseen or null attributes take the unweighted
    mean WoE of the feature (0 when the feature has none). Spark chooses each
    feature's join by the size of its map."""
    maps = woe.select("feature", "attribute", "woe")
    means = {r["feature"]: r["mean_woe"] for r in maps.groupBy("feature").agg(F.avg("woe").alias("mean_woe")).collect()}
    out = df
    for f in features:
        a, w = f"_a_{f}", f"_w_{f}"
        m = maps.where(F.col("feature") == f).select(F.col("attribute").alias(a), F.col("woe").alias(w))
        out = out.join(m, out[f].cast("string") == m[a], "left")
        mean = means.get(f)
        out = out.withColumn(f + suffix, F.coalesce(F.col(w), F.lit(float(mean) if mean is not None else 0.0))).drop(a, w)
    return out


def scorecard(iv_rows: DataFrame, woe: DataFrame, intercept: float = 0.5,
              offset: float = schemas.SCORECARD_OFFSET, pdo: float = schemas.SCORECARD_PDO,
              scaling: float = schemas.SCORECARD_SCALING) -> DataFrame:
    """Points scorecard from WoE and coefficients (coefficient column ``coefficient`` per feature).

    factor = pdo / ln 2 * scaling; base points = offset - factor * intercept; attribute points =
    -factor * coefficient * woe. Output: the base row plus one row per (feature, attribute).
    """
    factor = pdo / math.log(2) * scaling
    attrs = woe.join(iv_rows.select("feature", "coefficient"), "feature").select(
        F.col("feature").alias("characteristic"), "attribute", "woe", "coefficient",
        (-factor * F.col("coefficient") * F.col("woe")).alias("points"),
    )
    base = woe.sparkSession.createDataFrame(
        [("Base Points", None, None, None, offset - factor * intercept)],
        "characteristic string, attribute string, woe double, coefficient double, points double",
    )
    return base.unionByName(attrs)
