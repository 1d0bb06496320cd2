"""Shared derived frames that several jobs start from.

* current customers (latest version of the change feed),
* latest bureau report per customer,
* the application training frame ("frame A"),
* monitoring periods and the scored loans with their observed outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions import bands
from riskspark.operators import latest
from riskspark.sources.tables import Lending

AS_OF = "2025-06-30"
MONITOR_FIRST_MONTH = "2025-01-01"
MONITOR_MONTHS = 6


def month_of(day: str, shift: int = 0) -> str:
    """First day of the month of ``day``, moved by ``shift`` months."""
    year, month = divmod(int(day[:4]) * 12 + int(day[5:7]) - 1 + shift, 12)
    return f"{year:04d}-{month + 1:02d}-01"


def current_customers(customer_profile: DataFrame) -> DataFrame:
    """Latest version (greatest ``last_updated``) of each customer; exact repeats count once."""
    return latest.latest_per_key(customer_profile, ["customer_id"], [("last_updated", True)])


def latest_bureau(bureau: DataFrame) -> DataFrame:
    """Each customer's report with the greatest ``report_date``, ties to the smallest ``report_id``."""
    return latest.latest_per_key(bureau, ["customer_id"], [("report_date", True), ("report_id", False)])


def unique_scores(risk_score: DataFrame) -> DataFrame:
    """One row per ``score_id`` (repeated deliveries are identical copies)."""
    return latest.drop_repeats(risk_score, "score_id")


def is_active(status_col: str = "status"):
    return bands.is_status(status_col, "Active")


def frame_a(t: Lending) -> DataFrame:
    """Application training frame: every application inner-joined to its customer's latest version."""
    cust = current_customers(t.customer_profile)
    return t.loan_application.join(cust, "customer_id", "inner")


def rejection_flag(status_col: str = "status"):
    return F.when(bands.is_status(status_col, "Rejected"), 1).otherwise(0).cast("int")


def month_periods(spark, first_month: str = MONITOR_FIRST_MONTH, months: int = MONITOR_MONTHS) -> DataFrame:
    """Calendar-month periods ``(period_start, period_end)``, inclusive dates, oldest first."""
    return spark.range(months).select(
        F.add_months(F.lit(first_month).cast("date"), F.col("id").cast("int")).alias("period_start")
    ).withColumn("period_end", F.last_day("period_start"))


def periods(spark, kind: str, n: int, as_of: str = AS_OF, full_weeks: bool = False) -> DataFrame:
    """Look-back periods ending at ``as_of``, newest first with ``period_idx`` 0 = current.

    daily: the last ``n`` single days. weekly: Monday..(same weekday as ``as_of``) of each of the
    last ``n`` weeks (older weeks partial too, unless ``full_weeks``). monthly: month-to-date, then
    full calendar months.
    """
    idx = spark.range(n).select(F.col("id").cast("int").alias("period_idx"))
    a = F.lit(as_of).cast("date")
    if kind == "daily":
        d = F.date_sub(a, F.col("period_idx"))
        return idx.select("period_idx", d.alias("period_start"), d.alias("period_end"))
    if kind == "weekly":
        end = F.date_sub(a, F.col("period_idx") * 7)
        start = F.date_trunc("week", end).cast("date")
        if full_weeks:
            end = F.when(F.col("period_idx") == 0, end).otherwise(F.date_add(start, 6))
        return idx.select("period_idx", start.alias("period_start"), end.alias("period_end"))
    if kind == "monthly":
        start = F.add_months(F.trunc(a, "MM"), -F.col("period_idx"))
        end = F.when(F.col("period_idx") == 0, a).otherwise(F.last_day(start))
        return idx.select("period_idx", start.alias("period_start"), end.alias("period_end"))
    raise ValueError(f"unknown period kind {kind!r}")


def default_months(t: Lending, min_dpd: int = 90) -> DataFrame:
    """Distinct ``(loan_id, period_start)`` months in which a ``min_dpd``+ delinquency started."""
    return (
        t.loan_delinquency.where(F.col("days_past_due") >= min_dpd)
        .select("loan_id", F.trunc("start_date", "MM").alias("period_start"))
        .distinct()
    )


def score_outcomes(
    t: Lending,
    first_month: str = MONITOR_FIRST_MONTH,
    months: int = MONITOR_MONTHS,
) -> DataFrame:
    """Loan scores of the monitoring months with their observed outcome.

    One row per distinct ``score_id`` with non-null PD whose loan exists in ``loan_account`` and
    whose ``score_date`` falls in one of the calendar months; ``actual_default`` = 1 when the loan
    has a 90+ days-past-due delinquency that started in the same month. The delinquency side is
    reduced to distinct (loan, month) pairs first, so several matching episodes never repeat a score.
    """
    start = dt.date.fromisoformat(first_month)
    end_month = (start.month - 1 + months)
    end = dt.date(start.year + end_month // 12, end_month % 12 + 1, 1) - dt.timedelta(days=1)
    scores = (
        t.risk_score.where(
            F.col("score_date").between(F.lit(start), F.lit(end))
            & F.col("probability_of_default").isNotNull()
            & F.col("loan_id").isNotNull()
        )
        .select("score_id", "model_id", "loan_id", "customer_id", "application_id", "score_date",
                "probability_of_default", "score_value", "risk_band")
        .dropDuplicates(["score_id"])
    )
    loans = t.loan_account.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    scored = scores.join(loans, "loan_id", "left_semi").withColumn("period_start", F.trunc("score_date", "MM"))
    defaults = default_months(t).withColumn("actual_default", F.lit(1))
    return (
        scored.join(defaults, ["loan_id", "period_start"], "left")
        .withColumn("actual_default", F.coalesce("actual_default", F.lit(0)).cast("int"))
    )
