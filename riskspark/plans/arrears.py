"""Arrears of every loan at each month end from the instalment ledger, and the training set built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.operators import latest
from riskspark.plans import frames
from riskspark.session import run_dir
from riskspark.sources import sinks
from riskspark.sources.tables import Lending

ARREARS_AGEING_SQL = """
WITH p AS (SELECT DISTINCT payment_id, loan_id, scheduled_date, scheduled_amount, payment_date, payment_amount FROM payment_history),
due AS (SELECT loan_id, scheduled_date AS day, sum(sum(scheduled_amount)) OVER (PARTITION BY loan_id ORDER BY scheduled_date) AS total FROM p GROUP BY 1, 2),
grid AS (SELECT loan_id, last_day(unnest(generate_series(date_trunc('month', min(scheduled_date)), TIMESTAMP '2025-06-30', INTERVAL 1 MONTH))::date) AS month_end FROM p GROUP BY loan_id),
paid AS (SELECT g.loan_id, month_end, coalesce(sum(payment_amount), 0) AS amount_paid
         FROM grid g LEFT JOIN p ON p.loan_id = g.loan_id AND payment_date <= month_end GROUP BY 1, 2),
aged AS (SELECT a.loan_id, month_end, amount_paid, coalesce(max(total), 0) AS amount_due, min(day) FILTER (total > amount_paid) AS past_due_since
         FROM paid a LEFT JOIN due d ON d.loan_id = a.loan_id AND day <= month_end GROUP BY 1, 2, 3)
SELECT loan_id, month_end, amount_due, amount_paid, greatest(amount_due - amount_paid, 0) AS amount_past_due, past_due_since,
       CAST(coalesce(month_end - past_due_since, 0) AS INTEGER) AS days_past_due FROM aged
"""

BEHAVIOUR_TRAINING_SET_SQL = f"""
WITH aged AS ({ARREARS_AGEING_SQL}),
worst AS (SELECT *, max(days_past_due) OVER (PARTITION BY loan_id ORDER BY month_end ROWS 5 PRECEDING) AS worst_days_past_due FROM aged),
bad AS (SELECT loan_id, min(start_date) AS first_default FROM loan_delinquency WHERE days_past_due >= 90 GROUP BY loan_id)
SELECT loan_id, month_end, days_past_due, amount_past_due, worst_days_past_due, CAST(date_diff('month', origination_date, month_end) AS INTEGER) AS months_on_book,
       (SELECT credit_score FROM credit_bureau_data b WHERE b.customer_id = l.customer_id AND report_date <= month_end ORDER BY report_date DESC, report_id LIMIT 1) AS credit_score,
       CAST(coalesce(first_default <= month_end + 180, false) AS INTEGER) AS defaulted
FROM worst JOIN loan_account l USING (loan_id) LEFT JOIN bad USING (loan_id)
WHERE month_end BETWEEN DATE '2023-01-31' AND DATE '2024-12-31' AND month_end >= origination_date AND month_end < maturity_date
  AND (first_default IS NULL OR first_default > month_end)
"""

MONEY = "decimal(20,2)"

#: Payments for each task, so that a larger ledger takes more tasks and not more memory in each.
PAYMENTS_PER_TASK = 100_000


def tasks_for(payments: DataFrame) -> int:
    return max(payments.sparkSession.sparkContext.defaultParallelism, payments.count() // PAYMENTS_PER_TASK)


def ageing(payments: DataFrame, last_month: str = frames.AS_OF, tasks: int | None = None) -> DataFrame:
    """Per loan and month end up to ``last_month``: money due and paid so far, and since when it is in arrears.

    Money covers the oldest instalments first, so a loan is in arrears since the first day by which more
    had fallen due than was paid. The ledger is summed by day before a loan's days are put in order, so
    a loan brings as many rows as it has days, however many payments it has.
    """
    tasks = tasks or tasks_for(payments)
    p = payments.select("payment_id", "loan_id", "scheduled_date", "scheduled_amount", "payment_date", "payment_amount")
    p = latest.drop_repeats(p.repartition(tasks, "payment_id"), "payment_id")
    side = lambda day, due, paid: F.struct(F.col(day).alias("day"), due.cast(MONEY).alias("due"), paid.cast(MONEY).alias("paid"))
    sides = F.array(side("scheduled_date", F.col("scheduled_amount"), F.lit(0)), side("payment_date", F.lit(0), F.col("payment_amount")))
    months = F.sequence(F.trunc(F.min("scheduled_date"), "month"), F.trunc(F.lit(last_month).cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))
    started = p.where(F.col("scheduled_date") <= F.last_day(F.lit(last_month).cast("date"))).groupBy("loan_id").agg(months.alias("months"))
    ends = started.select("loan_id", F.explode("months").alias("month")).select("loan_id", F.last_day("month").alias("day"), F.lit(0).cast(MONEY).alias("due"), F.lit(0).cast(MONEY).alias("paid"), F.lit(True).alias("is_end"))

    moved = p.select("loan_id", F.inline(sides)).where("day IS NOT NULL").withColumn("is_end", F.lit(False)).unionByName(ends)
    days = moved.repartition(tasks, "loan_id", "day").groupBy("loan_id", "day").agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"), F.max("is_end").alias("is_end"))
    days = days.repartition(tasks, "loan_id")
    so_far = Window.partitionBy("loan_id").orderBy("day")
    total = days.select("loan_id", "day", "is_end", F.sum("due").over(so_far).cast(MONEY).alias("amount_due"), F.sum("paid").over(so_far).cast(MONEY).alias("amount_paid"))

    # Each day stands at the height of what was due, each month end at that of what was paid; above a month end lie the days that the money did not reach.
    heights = F.array(F.struct(F.col("amount_due").alias("height"), F.lit(False).alias("asks")), F.struct(F.col("amount_paid").alias("height"), F.lit(True).alias("asks")))
    placed = total.select("*", F.inline(heights)).where("NOT asks OR is_end")
    above = Window.partitionBy("loan_id").orderBy(F.desc("height"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    uncovered = placed.withColumn("since", F.min(F.when(~F.col("asks"), F.col("day"))).over(above)).where("asks")
    since = F.when(F.col("since") <= F.col("day"), F.col("since"))
    return uncovered.select(
        "loan_id", F.col("day").alias("month_end"), "amount_due", "amount_paid",
        F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0)).cast(MONEY).alias("amount_past_due"),
        since.alias("past_due_since"), F.coalesce(F.datediff("day", since), F.lit(0)).alias("days_past_due"))


def arrears_ageing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrears of every loan at each month end since its first instalment."""
    return ageing(Lending(spark, base_dir).payment_history)


def behaviour_rows(t: Lending, first: str, last: str, horizon: int = 180) -> DataFrame:
    """Running loans without a default at each month end from ``first`` to ``last``, and whether one follows
    within ``horizon`` days. Everything but that label was known at the month end."""
    half_year = Window.partitionBy("loan_id").orderBy("month_end").rowsBetween(-5, 0)
    tasks = tasks_for(t.payment_history)
    aged = ageing(t.payment_history, last, tasks).withColumn("worst_days_past_due", F.max("days_past_due").over(half_year))
    aged = aged.where(F.col("month_end").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    bad = t.loan_delinquency.where("days_past_due >= 90").groupBy("loan_id").agg(F.min("start_date").alias("first_default"))
    loans = t.loan_account.select("loan_id", "customer_id", "origination_date", "maturity_date").join(bad, "loan_id", "left")
    running = aged.join(loans, "loan_id").where("month_end >= origination_date AND month_end < maturity_date AND (first_default IS NULL OR first_default > month_end)")
    months = lambda day: F.year(day) * 12 + F.month(day)
    rows = running.select(
        "loan_id", "customer_id", "month_end", "days_past_due", "amount_past_due", "worst_days_past_due",
        (months("month_end") - months("origination_date")).alias("months_on_book"),
        F.coalesce((F.datediff("first_default", "month_end") <= horizon).cast("int"), F.lit(0)).alias("defaulted"))
    reports = t.credit_bureau_data.select("customer_id", "report_id", "report_date", "credit_score")
    return latest.asof_latest(rows, reports, "customer_id", "month_end", "report_date", "report_id", tasks=tasks).select(
        "loan_id", "month_end", "days_past_due", "amount_past_due", "worst_days_past_due", "months_on_book", "credit_score", "defaulted")


def behaviour_training_set(spark: SparkSession, base_dir: str, first: str = "2023-01-31", last: str = "2024-12-31", out_dir: str | None = None) -> DataFrame:
    """Training rows of behaviour models, written by month end, so that a later call adds its months to the
    same folder and leaves the others alone."""
    path = os.path.join(run_dir(spark, "behaviour", out_dir), "training_set")
    rows = behaviour_rows(Lending(spark, base_dir), first, last)
    sinks.upsert_partitions(rows, path, ["month_end"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
