"""What a customer's other loans tell about repayment on the date of an application."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators import latest
from riskspark.plans import frames
from riskspark.sources.tables import Lending

RECENT_DAYS = 90
MEASURES = ["monthly_debt", "late_starts", "scheduled", "paid"]


REPAYMENT_HISTORY_SQL = """
WITH pays AS (SELECT DISTINCT payment_id, loan_id, scheduled_date, payment_date, scheduled_amount, payment_amount FROM payment_history),
late AS (SELECT DISTINCT delinquency_id, loan_id, start_date FROM loan_delinquency),
other AS (SELECT a.application_id, a.application_date AS d, l.* EXCLUDE (application_id)
          FROM loan_application a JOIN loan_account l ON l.customer_id = a.customer_id AND l.application_id <> a.application_id),
debt AS (SELECT application_id, sum(monthly_payment) AS debt FROM other WHERE origination_date < d AND d <= maturity_date GROUP BY 1),
recent AS (SELECT DISTINCT application_id FROM other JOIN late USING (loan_id) WHERE d - start_date BETWEEN 0 AND 90),
ratio AS (SELECT application_id, sum(payment_amount) FILTER (payment_date < d) AS paid, sum(scheduled_amount) AS due
          FROM other JOIN pays USING (loan_id) WHERE scheduled_date < d GROUP BY 1),
income AS (SELECT customer_id, arg_max(coalesce(annual_income, 0), last_updated)::DOUBLE AS income FROM customer_profile GROUP BY 1)
SELECT a.application_id, coalesce(debt, 0)::DOUBLE AS monthly_debt,
       CASE WHEN income <> 0 THEN coalesce(debt, 0)::DOUBLE / (income / 12) ELSE 0 END AS debt_to_income_ratio,
       (recent.application_id IS NOT NULL)::INT AS recent_delinquency,
       CASE WHEN due <> 0 THEN coalesce(paid, 0)::DOUBLE / due::DOUBLE ELSE 0 END AS payment_ratio
FROM loan_application a LEFT JOIN debt USING (application_id) LEFT JOIN recent ON recent.application_id = a.application_id
     LEFT JOIN ratio ON ratio.application_id = a.application_id LEFT JOIN income ON income.customer_id = a.customer_id
"""


def _changes(rows: DataFrame, day: Column, **measures: Column) -> DataFrame:
    """Changes of the measures, in force from ``day`` on, added up per loan and day."""
    zero = F.lit(0).cast("decimal(20,2)")
    values = [F.coalesce(measures.get(m, zero), zero).cast("decimal(20,2)").alias(m) for m in MEASURES]
    return rows.select("loan_id", day.alias("day"), *values).where("day IS NOT NULL").groupBy("loan_id", "day").agg(
        *[F.sum(m).alias(m) for m in MEASURES])


def loan_changes(t: Lending) -> DataFrame:
    """``(loan_id, day, measures)``: how each loan changes its customer's measures over time.

    A payment counts from the day after it was due, a booked loan's instalment from the day after
    origination until maturity, and the start of a delinquency for 90 days.
    """
    one, after = F.lit(1), lambda day, n=1: F.date_add(day, n)
    booked = t.loan_account.where("maturity_date > origination_date")
    late = latest.drop_repeats(t.loan_delinquency, "delinquency_id")
    payments = latest.drop_repeats(t.payment_history, "payment_id")
    made = payments.where("payment_date IS NOT NULL")
    return reduce(DataFrame.unionByName, [
        _changes(booked, after("origination_date"), monthly_debt=F.col("monthly_payment")),
        _changes(booked, after("maturity_date"), monthly_debt=-F.col("monthly_payment")),
        _changes(late, F.col("start_date"), late_starts=one),
        _changes(late, after("start_date", RECENT_DAYS + 1), late_starts=-one),
        _changes(payments, after("scheduled_date"), scheduled=F.col("scheduled_amount")),
        _changes(made, after(F.greatest("scheduled_date", "payment_date")), paid=F.col("payment_amount")),
    ])


def repayment_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debt-to-income, recent delinquency and payment ratio of each application from the customer's other loans.

    Changes are added up per customer and day before they are summed over time, so a customer has at
    most one row per day however many payments there are. What belongs to the loan of the application
    itself is then taken off.
    """
    t = Lending(spark, base_dir)
    changes = loan_changes(t).join(t.loan_account.select("loan_id", "customer_id", "application_id"), "loan_id")
    apps = t.loan_application.select("application_id", "customer_id", "application_date")

    asked = apps.select("customer_id", F.col("application_date").alias("day")).distinct()
    daily = changes.groupBy("customer_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    so_far = Window.partitionBy("customer_id").orderBy("day")
    totals = asked.join(daily, ["customer_id", "day"], "full").select(
        "customer_id", F.col("day").alias("application_date"), *[F.sum(m).over(so_far).alias(m) for m in MEASURES])

    own = changes.join(apps, ["application_id", "customer_id"]).where("day <= application_date").groupBy("application_id").agg(
        *[F.sum(m).alias(f"own_{m}") for m in MEASURES])
    income = frames.current_customers(t.customer_profile.select("customer_id", "last_updated", "annual_income")).select(
        "customer_id", F.col("annual_income").cast("double").alias("income"))
    zero = F.lit(0)
    found = apps.join(totals, ["customer_id", "application_date"], "left").join(own, "application_id", "left").join(
        income, "customer_id", "left").select("application_id", "income", *[
            (F.coalesce(m, zero) - F.coalesce(f"own_{m}", zero)).cast("double").alias(m) for m in MEASURES])
    return found.select(
        "application_id", "monthly_debt",
        F.when(F.col("income") != 0, F.col("monthly_debt") / (F.col("income") / 12)).otherwise(0.0).alias("debt_to_income_ratio"),
        (F.col("late_starts") > 0).cast("int").alias("recent_delinquency"),
        F.when(F.col("scheduled") != 0, F.col("paid") / F.col("scheduled")).otherwise(0.0).alias("payment_ratio"))
