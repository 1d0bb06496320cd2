"""Declared schemas of the lending tables, domain enumerations and policy thresholds.

Money is DECIMAL, dates DATE, event times TIMESTAMP (UTC). Tables are always read with these
schemas, never inferred, so that a malformed extract fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DateType(), T.TimestampType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_PROFILE = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D), ("gender", S),
    ("marital_status", S), ("dependents", I), ("education", S), ("employment_status", S),
    ("employment_length_years", I), ("annual_income", dec(15, 2)), ("housing_status", S),
    ("address", S), ("city", S), ("state", S), ("postal_code", S), ("country", S), ("phone", S),
    ("email", S), ("registration_date", D), ("last_updated", TS),
)

CREDIT_BUREAU_DATA = _schema(
    ("report_id", S), ("customer_id", S), ("report_date", D), ("credit_score", I),
    ("total_accounts", I), ("open_accounts", I), ("closed_accounts", I), ("delinquent_accounts", I),
    ("payment_history_percent", I), ("total_balance", dec(15, 2)), ("total_credit_limit", dec(15, 2)),
    ("length_of_credit_history_months", I), ("hard_inquiries_last_12m", I), ("collections_last_12m", I),
    ("public_records", I), ("bankruptcy_count", I), ("foreclosure_count", I), ("source", S),
)

LOAN_APPLICATION = _schema(
    ("application_id", S), ("customer_id", S), ("application_date", D), ("loan_type", S),
    ("loan_purpose", S), ("requested_amount", dec(15, 2)), ("term_months", I), ("interest_rate", dec(5, 2)),
    ("status", S), ("decision_date", D), ("decision_reason", S), ("underwriter_id", S),
    ("approval_score", I), ("approved_amount", dec(15, 2)),
)

LOAN_ACCOUNT = _schema(
    ("loan_id", S), ("application_id", S), ("customer_id", S), ("origination_date", D),
    ("loan_amount", dec(15, 2)), ("term_months", I), ("interest_rate", dec(5, 2)),
    ("monthly_payment", dec(10, 2)), ("remaining_balance", dec(15, 2)), ("status", S),
    ("maturity_date", D), ("last_payment_date", D), ("next_payment_date", D),
)

PAYMENT_HISTORY = _schema(
    ("payment_id", S), ("loan_id", S), ("application_id", S), ("customer_id", S), ("payment_number", I),
    ("scheduled_date", D), ("scheduled_amount", dec(10, 2)), ("payment_date", D),
    ("payment_amount", dec(10, 2)), ("principal_amount", dec(10, 2)), ("interest_amount", dec(10, 2)),
    ("fees_amount", dec(10, 2)), ("remaining_balance", dec(15, 2)), ("payment_status", S),
    ("payment_method", S), ("recorded_at", TS),
)

LOAN_DELINQUENCY = _schema(
    ("delinquency_id", S), ("loan_id", S), ("customer_id", S), ("start_date", D), ("end_date", D),
    ("delinquency_status", S), ("days_past_due", I), ("amount_past_due", dec(10, 2)),
    ("resolution_type", S), ("resolution_date", D),
)

RISK_MODEL = _schema(
    ("model_id", S), ("model_name", S), ("model_version", S), ("model_type", S), ("description", S),
    ("training_date", D), ("production_date", D), ("status", S), ("features_list", S),
    ("performance_metrics", S), ("creator", S),
)

RISK_SCORE = _schema(
    ("score_id", S), ("customer_id", S), ("model_id", S), ("application_id", S), ("loan_id", S),
    ("score_date", D), ("score_value", dec(10, 2)), ("probability_of_default", dec(10, 6)),
    ("risk_band", S), ("score_factors", S), ("scored_at", TS),
)

MONITORING_FILES = _schema(("file_path", S), ("content", S), ("modified_at", TS))

MODEL_SCORECARD = _schema(
    ("entry_id", S), ("model_id", S), ("characteristic", S), ("attribute", S),
    ("lower_bound", dec(15, 4)), ("upper_bound", dec(15, 4)), ("points", dec(8, 2)),
)

# Tables that arrive as raw extracts.
RAW_TABLES: dict[str, T.StructType] = {
    "customer_profile": CUSTOMER_PROFILE,
    "credit_bureau_data": CREDIT_BUREAU_DATA,
    "loan_application": LOAN_APPLICATION,
    "loan_account": LOAN_ACCOUNT,
    "payment_history": PAYMENT_HISTORY,
    "loan_delinquency": LOAN_DELINQUENCY,
    "risk_model": RISK_MODEL,
    "risk_score": RISK_SCORE,
    "monitoring_files": MONITORING_FILES,
}
TABLES = RAW_TABLES | {"model_scorecard": MODEL_SCORECARD}

# Key columns that must be present for a row to be usable, beyond the table's first column.
REQUIRED_KEYS: dict[str, list[str]] = {
    "customer_profile": ["customer_id"],
    "credit_bureau_data": ["customer_id"],
    "loan_application": ["customer_id"],
    "loan_account": ["customer_id"],
    "payment_history": ["customer_id", "loan_id"],
    "loan_delinquency": ["customer_id", "loan_id"],
    "risk_model": [],
    "risk_score": ["customer_id", "model_id"],
    "monitoring_files": [],
}

# Risk bands of a probability of default, lowest risk first; upper bounds are inclusive.
PD_BANDS = ["Very Low", "Low", "Medium", "High", "Very High"]
PD_BAND_UPPER = [0.1, 0.2, 0.4, 0.6, 1.0]

# Payment statuses ordered from least to most severe.
PAYMENT_STATUS_SEVERITY = ["On Time", "Late 30 Days", "Late 60 Days", "Late 90+ Days", "Missed", "Default"]
DELINQUENT_PAYMENT_STATUSES = ["Late 30 Days", "Late 60 Days", "Late 90+ Days", "Missed"]

# Monitoring alert thresholds.
PSI_WARNING, PSI_CRITICAL = 0.1, 0.25
AUC_WARNING, AUC_CRITICAL = 0.7, 0.6

# Scorecard scaling: offset points, points to double the odds, scaling factor.
SCORECARD_OFFSET, SCORECARD_PDO, SCORECARD_SCALING = 600.0, 20.0, 40.0

# Score scale mapped from PD: 850 - floor(pd * 550), clipped to 300..850.
SCORE_MAX, SCORE_MIN, SCORE_SPAN = 850, 300, 550
