"""Origination and servicing policy jobs: stability factor, credit score at application, policy
rate, payment consistency, debt-to-income, approval probability, decision what-if, rejection
reasons, approved amounts, payment lateness, rule-based PD, customer labels, bureau bands and the
ledger replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions import bands, rules
from riskspark.functions.finance import annuity
from riskspark.operators import latest, ledger
from riskspark.plans import frames
from riskspark.plans.portfolio import scoring_features
from riskspark.sources.tables import Lending

AS_OF = frames.AS_OF


def _as_of():
    return F.lit(AS_OF).cast("date")


STABILITY_FACTOR_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) rn
                          FROM customer_profile) WHERE rn = 1),
a AS (SELECT customer_id, annual_income, employment_status,
             CAST(year(DATE '2025-06-30') - year(date_of_birth)
                  - CASE WHEN month(date_of_birth) > 6 OR (month(date_of_birth) = 6 AND day(date_of_birth) > 30)
                         THEN 1 ELSE 0 END AS INTEGER) AS age FROM c)
SELECT customer_id, age,
       CASE WHEN age IS NULL OR annual_income IS NULL THEN NULL ELSE round(least(1e0,
         (CASE WHEN age < 25 THEN 0.1e0 WHEN age < 35 THEN 0.2e0 WHEN age < 45 THEN 0.3e0 WHEN age < 55 THEN 0.4e0 ELSE 0.5e0 END)
       + (CASE WHEN annual_income < 30000 THEN 0.05e0 WHEN annual_income < 60000 THEN 0.15e0
               WHEN annual_income < 100000 THEN 0.25e0 ELSE 0.35e0 END)
       + (CASE WHEN employment_status IN ('Full-time', 'Retired') THEN 0.15e0
               WHEN employment_status IN ('Part-time', 'Self-employed', 'Contract') THEN 0.1e0 ELSE 0e0 END)), 2) END
       AS stability_factor
FROM a
"""


def stability_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Financial stability factor per current customer."""
    c = frames.current_customers(Lending(spark, base_dir).customer_profile)
    age = bands.age_on("date_of_birth", _as_of())
    return c.select("customer_id", age.alias("age"), "annual_income", "employment_status").select(
        "customer_id", "age", rules.stability_factor("age", "annual_income", "employment_status").alias("stability_factor"))


CUSTOMER_BAND_LABELS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) rn
                          FROM customer_profile) WHERE rn = 1),
a AS (SELECT customer_id, annual_income,
             CAST(year(DATE '2025-06-30') - year(date_of_birth)
                  - CASE WHEN month(date_of_birth) > 6 OR (month(date_of_birth) = 6 AND day(date_of_birth) > 30)
                         THEN 1 ELSE 0 END AS INTEGER) AS age FROM c)
SELECT customer_id, age,
       CASE WHEN annual_income < 25000 THEN 'Low' WHEN annual_income < 50000 THEN 'Below Average'
            WHEN annual_income < 75000 THEN 'Average' WHEN annual_income < 100000 THEN 'Above Average'
            WHEN annual_income < 150000 THEN 'High' WHEN annual_income IS NOT NULL THEN 'Very High' END AS income_category,
       CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '<25' WHEN age <= 35 THEN '25-35' WHEN age <= 45 THEN '35-45'
            WHEN age <= 55 THEN '45-55' WHEN age <= 65 THEN '55-65' WHEN age > 65 THEN '65+' END AS age_group
FROM a
"""


def customer_band_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income category and age group per current customer."""
    c = frames.current_customers(Lending(spark, base_dir).customer_profile)
    return c.select("customer_id", bands.age_on("date_of_birth", _as_of()).alias("age"), "annual_income").select(
        "customer_id", "age", bands.income_category("annual_income").alias("income_category"),
        bands.age_group("age").alias("age_group"))


def score_at_application_frame(t: Lending, apps: DataFrame | None = None) -> DataFrame:
    """Applications with the latest bureau score on or before the application date (650 when none)."""
    apps = apps if apps is not None else t.loan_application
    reports = t.credit_bureau_data.select("customer_id", "report_id", "report_date", F.col("credit_score").alias("_score"))
    j = latest.asof_latest(apps, reports, "customer_id", "application_date", "report_date", "report_id")
    return j.withColumn("has_report", F.col("report_id").isNotNull()).withColumn(
        "credit_score_at_application", F.when(F.col("has_report"), F.col("_score")).otherwise(F.lit(650)).cast("int")
    ).drop("_score", "report_id", "report_date")


SCORE_AT_APPLICATION_SQL = """
WITH j AS (
  SELECT a.application_id, b.report_id, b.credit_score,
         row_number() OVER (PARTITION BY a.application_id ORDER BY b.report_date DESC NULLS LAST, b.report_id) rn
  FROM loan_application a LEFT JOIN credit_bureau_data b
    ON b.customer_id = a.customer_id AND b.report_date <= a.application_date)
SELECT application_id,
       CAST(CASE WHEN report_id IS NULL THEN 650 ELSE credit_score END AS INTEGER) AS credit_score_at_application,
       report_id IS NOT NULL AS has_report
FROM j WHERE rn = 1
"""


def score_at_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit score each applicant had at application time."""
    t = Lending(spark, base_dir)
    apps = t.loan_application.select("application_id", "customer_id", "application_date")
    return score_at_application_frame(t, apps).select("application_id", "credit_score_at_application", "has_report")


def rate_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy interest rate per application and its gap to the offered rate."""
    t = Lending(spark, base_dir)
    apps = t.loan_application.select("application_id", "customer_id", "application_date", "loan_type", "interest_rate")
    s = score_at_application_frame(t, apps)
    days = F.datediff(_as_of(), F.col("application_date"))
    rate = rules.policy_rate("loan_type", days, "credit_score_at_application")
    return s.select("application_id", rate.alias("policy_rate"), "interest_rate").select(
        "application_id", "policy_rate", (F.col("interest_rate").cast("double") / 100 - F.col("policy_rate")).alias("rate_gap"))


def payment_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored monthly payment versus the annuity of amount, rate and term (to the cent)."""
    loans = Lending(spark, base_dir).loan_account
    expected = F.round(annuity("loan_amount", "interest_rate", "term_months"), 2).cast("decimal(16,2)")
    diff = F.col("monthly_payment") - F.col("expected")
    return loans.select("loan_id", "monthly_payment", expected.alias("expected")).select(
        "loan_id", F.col("expected").cast("double").alias("expected_payment"),
        diff.cast("double").alias("diff"), (F.abs(diff) > F.lit(0.01)).alias("mismatch"))


def dti_frame(t: Lending) -> DataFrame:
    """Applications whose customer exists, with the request's annuity and its debt-to-income ratio."""
    cust = frames.current_customers(t.customer_profile).select("customer_id", "annual_income", "employment_status")
    apps = t.loan_application.join(cust, "customer_id", "inner")
    pay = annuity("requested_amount", "interest_rate", "term_months")
    income = F.col("annual_income").cast("double")
    dti = F.when(income.isNull() | F.col("interest_rate").isNull(), None).when(income == 0, 99.0).otherwise(
        F.col("monthly_payment") * 12 / income)
    return apps.withColumn("monthly_payment", pay).withColumn("dti", dti)


APPLICATION_DTI_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) rn
                          FROM customer_profile) WHERE rn = 1),
a AS (SELECT a.application_id, CAST(a.requested_amount AS DOUBLE) AS p, CAST(a.interest_rate AS DOUBLE) / 1200 AS i,
             CAST(a.term_months AS DOUBLE) AS n, CAST(c.annual_income AS DOUBLE) AS inc, a.interest_rate
      FROM loan_application a JOIN c ON c.customer_id = a.customer_id),
m AS (SELECT *, CASE WHEN i = 0 THEN p / n ELSE p * i * pow(1 + i, n) / (pow(1 + i, n) - 1) END AS pay FROM a),
d AS (SELECT application_id, pay,
             CASE WHEN inc IS NULL OR interest_rate IS NULL THEN NULL WHEN inc = 0 THEN 99e0 ELSE pay * 12 / inc END AS dti
      FROM m)
SELECT application_id, pay AS monthly_payment, dti, 100 * dti AS dti_pct FROM d
"""


def application_dti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly annuity payment of each request over the applicant's income, also in percent."""
    d = dti_frame(Lending(spark, base_dir))
    return d.select("application_id", "monthly_payment", "dti", (F.col("dti") * 100).alias("dti_pct"))


def _approval_frame(t: Lending) -> DataFrame:
    d = dti_frame(t)
    s = score_at_application_frame(t, d)
    f = rules.approval_factors("credit_score_at_application", "dti", "employment_status")
    return s.withColumns(f)


def approval_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based approval probability per application."""
    a = _approval_frame(Lending(spark, base_dir))
    return a.select("application_id", "credit_factor", "dti_factor", "employment_factor", "approval_probability")


def status_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simulated decision per application from its approval probability and a reproducible draw."""
    a = _approval_frame(Lending(spark, base_dir)).withColumn("draw", rules.uniform_draw("application_id", "decision"))
    return a.select("application_id", "draw", "approval_probability",
                    rules.decision_from_draw("draw", "approval_probability").alias("decision"))


def rejection_reason_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy reason for every rejected application."""
    a = _approval_frame(Lending(spark, base_dir)).where(bands.is_status("status", "Rejected"))
    return a.select("application_id", rules.rejection_reason(
        "dti", "credit_score_at_application", "requested_amount", "annual_income").alias("reason"))


def approved_amount_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved amount under the score-tier policy for each (conditionally) approved application,
    next to the amount actually approved."""
    t = Lending(spark, base_dir)
    apps = t.loan_application.where(F.lower(F.trim("status")).isin("approved", "conditionally approved"))
    s = score_at_application_frame(t, apps).withColumn("draw", rules.uniform_draw("application_id", "amount"))
    factor, amount = rules.approved_amount("requested_amount", "credit_score_at_application", "draw")
    return s.select(
        "application_id", "credit_score_at_application", factor.alias("amount_factor"),
        amount.alias("policy_amount"), F.col("approved_amount").cast("double").alias("approved_amount"))


PAYMENT_LATENESS_BUCKET_SQL = """
WITH p AS (SELECT DISTINCT payment_id, loan_id, payment_date, scheduled_date, payment_status FROM payment_history),
b AS (SELECT payment_id, loan_id, payment_status, CAST(payment_date - scheduled_date AS INTEGER) AS days_late FROM p),
c AS (SELECT *, CASE WHEN days_late IS NULL THEN 'Missed' WHEN days_late <= 5 THEN 'On Time'
                     WHEN days_late <= 30 THEN 'Late 30 Days' WHEN days_late <= 60 THEN 'Late 60 Days'
                     ELSE 'Late 90+ Days' END AS bucket FROM b)
SELECT payment_id, loan_id, days_late, bucket, bucket = payment_status AS agrees FROM c
"""


def payment_lateness_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days late and lateness bucket per payment, compared with the stored status."""
    p = latest.drop_repeats(Lending(spark, base_dir).payment_history, "payment_id")
    days = F.datediff("payment_date", "scheduled_date")
    return p.select("payment_id", "loan_id", days.alias("days_late"), "payment_status").select(
        "payment_id", "loan_id", F.col("days_late").cast("int"), rules.lateness_bucket("days_late").alias("bucket"),
        (rules.lateness_bucket("days_late") == F.col("payment_status")).alias("agrees"))


def rule_based_pd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based default probability per loan of the scoring feature view."""
    v = scoring_features(Lending(spark, base_dir))
    pd = rules.rule_pd("delinquent_accounts", "credit_score", "credit_utilization", "annual_income",
                       "collections_last_12m", "employment_length_years", "age")
    return v.select("loan_id", pd.alias("rule_pd"))


BUREAU_SCORE_BAND_SQL = """
SELECT lower(trim(source)) AS source_norm,
       CASE WHEN credit_score >= 750 THEN 'Very Low' WHEN credit_score >= 700 THEN 'Low'
            WHEN credit_score >= 650 THEN 'Medium' WHEN credit_score >= 600 THEN 'High'
            WHEN credit_score >= 550 THEN 'Very High' WHEN credit_score IS NOT NULL THEN 'Extreme' END AS band,
       count(*) AS n_reports, avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score
FROM credit_bureau_data GROUP BY 1, 2
"""


def bureau_score_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and mean score per normalised source and six-way score band."""
    b = Lending(spark, base_dir).credit_bureau_data
    return b.groupBy(bands.norm_text("source").alias("source_norm"), bands.bureau_band("credit_score").alias("band")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.avg(F.col("credit_score").cast("double")).alias("avg_credit_score"))


def payment_ledger_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance, interest due and position of every payment of every booked loan."""
    t = Lending(spark, base_dir)
    pays = latest.drop_repeats(t.payment_history.select(
        "payment_id", "loan_id", "scheduled_date", "payment_number", "payment_amount", "payment_status"), "payment_id")
    return ledger.replay(pays, t.loan_account.select("loan_id", "loan_amount", "interest_rate"))
