"""Portfolio views: exposure by model and band, customer risk profiles, latest-report views,
the scoring feature view and its null profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions import bands
from riskspark.functions.finance import safe_ratio
from riskspark.operators import latest
from riskspark.plans import frames
from riskspark.sources.tables import Lending

PORTFOLIO_RISK_OVERVIEW_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_score WHERE loan_id IS NOT NULL),
loans AS (SELECT loan_id, customer_id, remaining_balance FROM loan_account
          WHERE lower(trim(status)) = 'active'),
ld AS (SELECT loan_id, max(score_date) AS d FROM s GROUP BY loan_id),
k AS (SELECT s.model_id, s.risk_band, s.probability_of_default, l.loan_id, l.remaining_balance
      FROM loans l JOIN ld ON ld.loan_id = l.loan_id
      JOIN s ON s.loan_id = l.loan_id AND s.score_date = ld.d AND s.customer_id = l.customer_id)
SELECT m.model_name, k.risk_band,
       count(DISTINCT k.loan_id) AS loan_count,
       CAST(sum(k.remaining_balance) AS DOUBLE) AS total_exposure,
       avg(CAST(k.probability_of_default AS DOUBLE)) AS avg_pd,
       CAST(sum(k.remaining_balance * k.probability_of_default) AS DOUBLE) AS expected_loss
FROM k JOIN risk_model m ON m.model_id = k.model_id
GROUP BY m.model_name, k.risk_band
"""


def portfolio_risk_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure and expected loss of active loans by (model name, stored risk band).

    Each active loan is taken at its latest score date over all models; every score of that date
    for the loan's own customer and a registered model is kept (same-day ties all count).
    """
    t = Lending(spark, base_dir)
    loans = t.loan_account.where(frames.is_active()).select("loan_id", "customer_id", "remaining_balance")
    scores = (
        frames.unique_scores(t.risk_score.where(F.col("loan_id").isNotNull()))
        .select("score_id", "loan_id", "customer_id", "model_id", "score_date", "risk_band", "probability_of_default")
        .join(loans.select("loan_id"), "loan_id", "left_semi")
    )
    last_date = scores.groupBy("loan_id").agg(F.max("score_date").alias("score_date"))
    kept = (
        scores.join(last_date, ["loan_id", "score_date"], "inner")
        .join(loans, ["loan_id", "customer_id"], "inner")
        .join(t.risk_model.select("model_id", "model_name"), "model_id", "inner")
    )
    pd = F.col("probability_of_default")
    return kept.groupBy("model_name", "risk_band").agg(
        F.countDistinct("loan_id").alias("loan_count"),
        F.sum("remaining_balance").cast("double").alias("total_exposure"),
        F.avg(pd.cast("double")).alias("avg_pd"),
        F.sum(F.col("remaining_balance") * pd).cast("double").alias("expected_loss"),
    )


CUSTOMER_RISK_PROFILE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) rn
                          FROM customer_profile) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY report_date DESC, report_id) rn
                     FROM credit_bureau_data) WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_date DESC, score_id) rn
                     FROM (SELECT DISTINCT * FROM risk_score)) WHERE rn = 1),
l AS (SELECT customer_id, count(*) AS n, sum(CAST(remaining_balance AS DOUBLE)) AS debt,
             sum(CAST(monthly_payment AS DOUBLE)) AS pay
      FROM loan_account WHERE lower(trim(status)) = 'active' GROUP BY customer_id)
SELECT c.customer_id, c.annual_income, b.credit_score, s.score_date AS last_score_date,
       s.score_value AS latest_score, s.probability_of_default AS latest_pd, s.risk_band,
       CAST(coalesce(l.n, 0) AS BIGINT) AS active_loans, l.debt AS total_debt, l.pay AS total_monthly_payment,
       CASE WHEN c.annual_income IS NULL OR c.annual_income = 0 OR l.n IS NULL THEN NULL
            ELSE l.pay * 12 / CAST(c.annual_income AS DOUBLE) * 100 END AS debt_to_income_ratio
FROM c LEFT JOIN b ON b.customer_id = c.customer_id
LEFT JOIN s ON s.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id
"""


def customer_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current customer: latest bureau score, latest model score, active loans, debt, DTI.

    Every right side is reduced to one row per customer before joining, so the view never sums
    over a product of scores and loans.
    """
    t = Lending(spark, base_dir)
    cust = frames.current_customers(t.customer_profile).select("customer_id", "annual_income")
    bureau = frames.latest_bureau(t.credit_bureau_data.select("customer_id", "report_id", "report_date", "credit_score"))
    score = latest.latest_per_key(
        frames.unique_scores(t.risk_score).select(
            "customer_id", "score_id", "score_date", "score_value", "probability_of_default", "risk_band"),
        ["customer_id"], [("score_date", True), ("score_id", False)],
    )
    loans = t.loan_account.where(frames.is_active()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.sum(F.col("remaining_balance").cast("double")).alias("total_debt"),
        F.sum(F.col("monthly_payment").cast("double")).alias("total_monthly_payment"),
    )
    out = (
        cust.join(bureau.select("customer_id", "credit_score"), "customer_id", "left")
        .join(score, "customer_id", "left")
        .join(loans, "customer_id", "left")
    )
    income = F.col("annual_income").cast("double")
    dti = F.when(
        income.isNotNull() & (income != 0) & F.col("n_active").isNotNull(),
        F.col("total_monthly_payment") * 12 / income * 100,
    )
    return out.select(
        "customer_id", "annual_income", "credit_score",
        F.col("score_date").alias("last_score_date"),
        F.col("score_value").alias("latest_score"),
        F.col("probability_of_default").alias("latest_pd"),
        "risk_band",
        F.coalesce("n_active", F.lit(0)).cast("long").alias("active_loans"),
        "total_debt", "total_monthly_payment",
        dti.alias("debt_to_income_ratio"),
    )


LATEST_BUREAU_TIES_KEPT_SQL = """
WITH m AS (SELECT customer_id, max(report_date) AS d FROM credit_bureau_data GROUP BY customer_id)
SELECT b.customer_id, b.report_id, b.report_date, b.credit_score, b.source,
       count(*) OVER (PARTITION BY b.customer_id, b.report_date) AS n_tied
FROM credit_bureau_data b JOIN m ON m.customer_id = b.customer_id AND m.d = b.report_date
"""


def latest_bureau_ties_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bureau report on its customer's latest report date, with the number of tied reports."""
    t = Lending(spark, base_dir)
    b = t.credit_bureau_data.select("customer_id", "report_id", "report_date", "credit_score", "source")
    return latest.latest_ties_kept(b, ["customer_id"], "report_date").select(
        "customer_id", "report_id", "report_date", "credit_score", "source", "n_tied")


ASOF_BUREAU_JOIN_SQL = """
WITH j AS (
  SELECT a.application_id, a.customer_id, a.application_date, b.report_id, b.report_date, b.credit_score,
         b.total_balance, b.total_credit_limit, b.delinquent_accounts,
         row_number() OVER (PARTITION BY a.application_id ORDER BY b.report_date DESC NULLS LAST, b.report_id) rn
  FROM loan_application a LEFT JOIN credit_bureau_data b
    ON b.customer_id = a.customer_id AND b.report_date <= a.application_date)
SELECT application_id, customer_id, application_date, report_id, report_date, credit_score,
       total_balance, total_credit_limit, delinquent_accounts
FROM j WHERE rn = 1
"""


def bureau_at_application(t: Lending, apps: DataFrame | None = None) -> DataFrame:
    """Applications with the customer's latest bureau report dated on or before the application."""
    apps = apps if apps is not None else t.loan_application
    reports = t.credit_bureau_data
    return latest.asof_latest(apps, reports, "customer_id", "application_date", "report_date", "report_id")


def asof_bureau_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each application with its customer's latest report dated on or before the application date."""
    t = Lending(spark, base_dir)
    apps = t.loan_application.select("application_id", "customer_id", "application_date")
    reports = t.credit_bureau_data.select("customer_id", "report_id", "report_date", "credit_score",
                                          "total_balance", "total_credit_limit", "delinquent_accounts")
    return latest.asof_latest(apps, reports, "customer_id", "application_date", "report_date", "report_id")


def scoring_features(t: Lending, as_of: str = frames.AS_OF) -> DataFrame:
    """Per-loan scoring input: loan, application, current customer and latest bureau report."""
    cust = frames.current_customers(t.customer_profile)
    bureau = frames.latest_bureau(t.credit_bureau_data).drop("source")
    app = t.loan_application.select("application_id", "loan_type", "loan_purpose", "requested_amount")
    loans = t.loan_account
    view = (
        loans.join(app, "application_id", "inner")
        .join(cust, "customer_id", "inner")
        .join(bureau, "customer_id", "left")
    )
    return (
        view.withColumn("age", bands.year_age("date_of_birth", F.lit(as_of).cast("date")))
        .withColumn("credit_utilization", safe_ratio("total_balance", "total_credit_limit", default=None))
    )


SCORING_FEATURE_VIEW_COLUMNS = [
    "loan_id", "customer_id", "application_id", "age", "gender", "employment_status",
    "employment_length_years", "annual_income", "loan_type", "loan_amount", "term_months",
    "interest_rate", "credit_score", "delinquent_accounts", "credit_utilization",
]


def scoring_feature_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-loan scoring input with the latest bureau report (none gives nulls)."""
    return scoring_features(Lending(spark, base_dir)).select(*SCORING_FEATURE_VIEW_COLUMNS)


INPUT_NULL_COLUMNS = ["annual_income", "employment_length_years", "date_of_birth", "credit_score",
                      "total_credit_limit", "delinquent_accounts"]


def input_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls of the key scoring inputs over every loan, in one aggregate."""
    t = Lending(spark, base_dir)
    cust = frames.current_customers(t.customer_profile)
    bureau = frames.latest_bureau(t.credit_bureau_data)
    view = t.loan_account.select("loan_id", "customer_id").join(cust, "customer_id", "left").join(bureau, "customer_id", "left")
    agg = view.agg(
        F.count(F.lit(1)).alias("n_loans"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in INPUT_NULL_COLUMNS],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in INPUT_NULL_COLUMNS)
    return agg.selectExpr(f"stack({len(INPUT_NULL_COLUMNS)}, {stacked}) AS (column_name, null_count)", "n_loans").select(
        "column_name", F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"), F.col("n_loans").cast("long"))
