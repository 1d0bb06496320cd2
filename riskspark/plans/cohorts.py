"""How booked loans develop: status moves between instalments, and defaults by months on book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.functions import bands
from riskspark.plans import frames
from riskspark.sources.tables import Lending

ROLL_RATE_MATRIX_SQL = """
WITH moves AS (
  SELECT payment_status AS to_status,
         lag(payment_status) OVER (PARTITION BY loan_id ORDER BY scheduled_date, payment_number, payment_id) AS from_status
  FROM (SELECT DISTINCT payment_id, loan_id, scheduled_date, payment_number, payment_status FROM payment_history))
SELECT from_status, to_status, count(*) AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""


def roll_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between the payment statuses of successive instalments, with their share of all moves from a status.

    Moves within a month are found per loan and month, those into a month from one summary row per
    month, so a loan with very many payments is spread over its months.
    """
    order = ["scheduled_date", "payment_number", "payment_id"]
    paid = Lending(spark, base_dir).payment_history.select("loan_id", "payment_status", *order).dropDuplicates(["payment_id"])
    paid = paid.withColumn("month", F.trunc("scheduled_date", "month"))
    inside = paid.select(F.lag("payment_status").over(Window.partitionBy("loan_id", "month").orderBy(*order)).alias("from_status"), F.col("payment_status").alias("to_status"))
    months = paid.groupBy("loan_id", "month").agg(F.min_by("payment_status", F.struct(*order)).alias("to_status"), F.max_by("payment_status", F.struct(*order)).alias("last"))
    between = months.select(F.lag("last").over(Window.partitionBy("loan_id").orderBy("month")).alias("from_status"), "to_status")
    moves = inside.unionByName(between).where("from_status IS NOT NULL").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_moves"))
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_status")))


VINTAGE_DEFAULT_RATES_SQL = """
WITH loans AS (SELECT DISTINCT loan_id, date_trunc('month', origination_date)::date AS cohort FROM loan_account WHERE origination_date <= DATE '2025-06-30'),
bad AS (SELECT loan_id, min(start_date) AS first_default FROM loan_delinquency WHERE days_past_due >= 90 AND start_date <= DATE '2025-06-30' GROUP BY loan_id),
seen AS (SELECT cohort, CASE WHEN first_default IS NOT NULL THEN greatest(date_diff('month', cohort, first_default), 0) END AS m FROM loans LEFT JOIN bad USING (loan_id)),
grid AS (SELECT cohort, unnest(range(date_diff('month', cohort, DATE '2025-06-30') + 1)) AS months_on_book FROM (SELECT DISTINCT cohort FROM loans))
SELECT grid.cohort, months_on_book::int AS months_on_book, count(*) AS n_loans, count(*) FILTER (m <= months_on_book) AS n_defaulted,
       count(*) FILTER (m <= months_on_book) / count(*) AS default_rate
FROM grid JOIN seen ON grid.cohort = seen.cohort GROUP BY grid.cohort, months_on_book
"""


def vintage_default_rates(spark: SparkSession, base_dir: str, as_of: str = frames.AS_OF) -> DataFrame:
    """Cumulative share of defaulted loans per booking month and months on book, up to ``as_of``.

    A loan defaults when its first delinquency of 90 or more days starts; earlier than its booking month
    counts as month 0.
    """
    t, day = Lending(spark, base_dir), F.lit(as_of).cast("date")
    months = lambda a, b: (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    bad = t.loan_delinquency.where((F.col("days_past_due") >= 90) & (F.col("start_date") <= day)).groupBy("loan_id").agg(F.min("start_date").alias("first_default"))
    loans = t.loan_account.where(F.col("origination_date") <= day).select("loan_id", F.trunc("origination_date", "month").alias("cohort")).distinct()
    book = loans.join(bad, "loan_id", "left").withColumn("m", F.greatest(months(F.col("cohort"), F.col("first_default")), F.when(F.col("first_default").isNotNull(), 0)))
    counts = book.groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("n"))
    whole = counts.groupBy("cohort").agg(F.sum("n").alias("n_loans"))
    grid = whole.select("cohort", "n_loans", F.explode(F.sequence(F.lit(0), months(F.col("cohort"), day))).alias("months_on_book"))
    defaulted = counts.where("m IS NOT NULL").select("cohort", F.col("m").alias("months_on_book"), "n")
    so_far = F.coalesce(F.sum("n").over(Window.partitionBy("cohort").orderBy("months_on_book")), F.lit(0))
    return grid.join(defaulted, ["cohort", "months_on_book"], "left").select("cohort", "months_on_book", "n_loans", so_far.alias("n_defaulted")).withColumn(
        "default_rate", F.col("n_defaulted") / F.col("n_loans"))


PD_BACKTEST_SQL = """
WITH s AS (SELECT DISTINCT score_id, model_id, loan_id, score_date, probability_of_default AS pd FROM risk_score
           WHERE probability_of_default BETWEEN 0 AND 1 AND score_date <= DATE '2025-01-01' AND loan_id IN (SELECT loan_id FROM loan_account)),
o AS (SELECT *, EXISTS (SELECT 1 FROM loan_delinquency d WHERE d.loan_id = s.loan_id AND d.days_past_due >= 90
                        AND d.start_date BETWEEN s.score_date + 1 AND s.score_date + 180) AS bad FROM s)
SELECT model_id, CASE WHEN pd <= 0.1 THEN 'Very Low' WHEN pd <= 0.2 THEN 'Low' WHEN pd <= 0.4 THEN 'Medium' WHEN pd <= 0.6 THEN 'High' ELSE 'Very High' END AS risk_band,
       count(*) AS n_scores, avg(pd::DOUBLE) AS mean_pd, count(*) FILTER (bad) AS n_defaults, avg(bad::INT) AS observed_rate, avg(bad::INT) - avg(pd::DOUBLE) AS gap
FROM o GROUP BY ALL
"""


def pd_backtest(spark: SparkSession, base_dir: str, as_of: str = frames.AS_OF, horizon_days: int = 180) -> DataFrame:
    """Predicted against observed default rates per model and risk band.

    Only scores whose whole horizon lies before ``as_of`` count. For each loan and score date the first
    default after it decides, so several delinquencies count once and no pairs of them are formed.
    """
    t = Lending(spark, base_dir)
    pd = F.col("probability_of_default")
    scores = frames.unique_scores(t.risk_score.where(
        pd.between(0, 1) & (F.col("score_date") <= F.date_sub(F.lit(as_of).cast("date"), horizon_days))
    ).select("score_id", "model_id", "loan_id", "score_date", "probability_of_default"))
    scores = scores.join(t.loan_account.select("loan_id"), "loan_id", "left_semi")
    starts = t.loan_delinquency.where("days_past_due >= 90").select("loan_id", F.col("start_date").alias("day")).distinct()
    days = scores.select("loan_id", F.col("score_date").alias("day")).distinct().withColumn("scored", F.lit(True))
    later = Window.partitionBy("loan_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    first = days.join(starts.withColumn("start", F.col("day")), ["loan_id", "day"], "full").withColumn(
        "next_start", F.min("start").over(later)).where("scored").select("loan_id", F.col("day").alias("score_date"), "next_start")
    bad = F.coalesce(F.col("next_start") <= F.date_add("score_date", horizon_days), F.lit(False))
    return scores.join(first, ["loan_id", "score_date"]).groupBy("model_id", bands.pd_band(pd).alias("risk_band")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg(pd.cast("double")).alias("mean_pd"), F.sum(bad.cast("long")).alias("n_defaults"),
    ).withColumn("observed_rate", F.col("n_defaults") / F.col("n_scores")).withColumn("gap", F.col("observed_rate") - F.col("mean_pd"))
