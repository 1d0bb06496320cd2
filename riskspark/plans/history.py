"""Performance history of production models: daily counts that answer any look-back.

Whether a score counts as defaulted depends on the window it is looked at in. A daily row therefore keeps
the loan's last default up to the score and its first one after it. These two tell the outcome in every
window that holds the score, so no look-back reads the scores again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import curves
from riskspark.plans import frames, monitoring
from riskspark.session import run_dir
from riskspark.sources import sinks
from riskspark.sources.tables import Lending

LOOK_BACKS = (30, 90, 365)
SUNDAYS = tuple(dt.date(2025, 1, 5) + dt.timedelta(weeks=i) for i in range(26))
WINDOW = ["model_id", "look_back", "window_end"]

ROLLING_PERFORMANCE_SQL = """
WITH w AS (SELECT look_back, CAST(e AS DATE) AS window_end, CAST(e AS DATE) - look_back + 1 AS window_start
           FROM (VALUES (30), (90), (365)) AS l(look_back), range(TIMESTAMP '2025-01-05', TIMESTAMP '2025-06-30', INTERVAL 7 DAY) AS g(e)),
m AS (SELECT DISTINCT model_id FROM risk_model WHERE lower(trim(status)) = 'production'),
s AS (SELECT DISTINCT score_id, model_id, loan_id, score_date, CAST(probability_of_default AS DOUBLE) AS pd, CAST(score_value AS DOUBLE) AS v
      FROM risk_score WHERE probability_of_default IS NOT NULL AND loan_id IN (SELECT loan_id FROM loan_account)),
o AS (SELECT s.*, w.look_back, w.window_end, CAST(EXISTS (
             SELECT 1 FROM loan_delinquency d WHERE d.loan_id = s.loan_id AND d.days_past_due >= 90
             AND d.start_date BETWEEN w.window_start AND w.window_end) AS INTEGER) AS y
      FROM s JOIN w ON s.score_date BETWEEN w.window_start AND w.window_end),
c AS (SELECT model_id, look_back, window_end, pd, sum(y) AS p, count(*) - sum(y) AS n, sum(v) AS v FROM o GROUP BY 1, 2, 3, 4),
r AS (SELECT *, sum(p) OVER a AS cp, sum(n) OVER a AS cn, sum(p) OVER b AS tp, sum(n) OVER b AS tn FROM c
      WINDOW a AS (PARTITION BY model_id, look_back, window_end ORDER BY pd), b AS (PARTITION BY model_id, look_back, window_end)),
f AS (SELECT model_id, look_back, window_end, CAST(sum(p + n) AS BIGINT) AS n_scores, sum(p) / sum(p + n) AS default_rate,
             CASE WHEN any_value(tp) > 0 AND any_value(tn) > 0 THEN sum(p * (cn - n / 2)) / any_value(tp * tn) END AS auc,
             CASE WHEN any_value(tp) > 0 AND any_value(tn) > 0 THEN max(abs(cp / nullif(tp, 0) - cn / nullif(tn, 0))) END AS ks,
             sum(v) / sum(p + n) AS avg_score FROM r GROUP BY 1, 2, 3)
SELECT m.model_id, w.look_back, w.window_end, coalesce(f.n_scores, 0) AS n_scores, default_rate, auc, ks, avg_score
FROM m CROSS JOIN w LEFT JOIN f ON f.model_id = m.model_id AND f.look_back = w.look_back AND f.window_end = w.window_end
"""


def daily_history(t: Lending, first_day: str = "1900-01-01") -> DataFrame:
    """Counts per model, day from ``first_day`` on, PD and the defaults next to the score; repeats count once."""
    scores = frames.unique_scores(t.risk_score.where((F.col("score_date") >= F.lit(first_day).cast("date")) & F.col("probability_of_default").isNotNull()))
    scores = scores.join(monitoring.production_models(t).select("model_id"), "model_id", "left_semi").join(t.loan_account, "loan_id", "left_semi")
    defaults = t.loan_delinquency.where("days_past_due >= 90").groupBy("loan_id").agg(F.collect_set("start_date").alias("starts"))
    near = scores.join(defaults, "loan_id", "left").select(
        "model_id", "score_date", F.col("probability_of_default").cast("double").alias("score"), "score_value",
        F.array_max(F.filter("starts", lambda d: d <= F.col("score_date"))).alias("default_before"),
        F.array_min(F.filter("starts", lambda d: d > F.col("score_date"))).alias("default_after"))
    return near.groupBy("model_id", "score_date", "score", "default_before", "default_after").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score_value").alias("score_sum"))


def store_history(t: Lending, path: str, first_day: str = "1900-01-01") -> None:
    """Add days to the history at ``path``, and replace those from ``first_day`` on that are there.

    A later default changes the days before it, so a run that takes up new delinquencies starts as many
    days back as the longest look-back.
    """
    sinks.upsert_partitions(daily_history(t, first_day), path, ["score_date"])


def performance(history: DataFrame, models: DataFrame, look_backs: Sequence[int], ends: Sequence[dt.date]) -> DataFrame:
    """Volume, default rate, AUC, KS and mean score per model over the ``look_backs`` days up to each of ``ends``."""
    windows = F.array(*(F.struct(F.lit(n).alias("look_back"), F.lit(e - dt.timedelta(days=n - 1)).alias("start"), F.lit(e).alias("window_end"))
                        for n in look_backs for e in ends))
    seen = history.withColumn("w", F.explode(F.filter(windows, lambda w: F.col("score_date").between(w["start"], w["window_end"])))).select("*", "w.*")
    bad = F.coalesce(F.col("default_before") >= F.col("start"), F.lit(False)) | F.coalesce(F.col("default_after") <= F.col("window_end"), F.lit(False))
    counts = seen.groupBy(*WINDOW, "score").agg(
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("n_pos"), F.sum(F.when(bad, 0).otherwise(F.col("n"))).alias("n_neg"), F.sum("score_sum").alias("score_sum"))
    ranked = curves.auc_ks(curves.cumulate_by_range(counts, WINDOW), WINDOW)
    means = counts.groupBy(*WINDOW).agg((F.sum("score_sum").cast("double") / F.sum(F.col("n_pos") + F.col("n_neg"))).alias("avg_score"))
    every = models.select("model_id", F.explode(windows).alias("w")).select("model_id", "w.look_back", "w.window_end")
    return every.join(ranked.join(means, WINDOW), WINDOW, "left").select(
        *WINDOW, F.coalesce("n", F.lit(0)).cast("long").alias("n_scores"), (F.col("n_pos") / F.col("n")).alias("default_rate"), "auc", "ks", "avg_score")


def rolling_performance(spark: SparkSession, base_dir: str, out_dir: str | None = None, look_backs: Sequence[int] = LOOK_BACKS,
                        ends: Sequence[dt.date] = SUNDAYS) -> DataFrame:
    """Store the daily history and report every production model over rolling windows."""
    t, path = Lending(spark, base_dir), os.path.join(run_dir(spark, "performance_history", out_dir), "days")
    store_history(t, path)
    schema = daily_history(t).schema
    return performance(spark.read.schema(schema).parquet(path), monitoring.production_models(t), look_backs, ends)
