"""Column expressions that band or label values (risk bands, age groups, income categories...).

All are built-in ``when`` chains so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark import schemas


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pd_band(pd, zero_is_lowest: bool = True) -> Column:
    """Risk band of a probability of default: right-closed bins (0,.1] .. (.6,1].

    ``zero_is_lowest`` puts PD = 0 into the lowest band; without it PD = 0 has no band.
    Values outside [0, 1] and nulls give null.
    """
    p = _c(pd).cast("double")
    lower = 0.0
    expr = None
    for band, upper in zip(schemas.PD_BANDS, schemas.PD_BAND_UPPER):
        cond = (p > lower) & (p <= upper)
        if lower == 0.0 and zero_is_lowest:
            cond = (p >= lower) & (p <= upper)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
        lower = upper
    return expr


def band_order(band) -> Column:
    """Sort position of a PD band name (1 = Very Low), null for any other text."""
    b = _c(band)
    expr = None
    for i, name in enumerate(schemas.PD_BANDS, start=1):
        expr = F.when(b == name, F.lit(i)) if expr is None else expr.when(b == name, F.lit(i))
    return expr


def band_key(band) -> Column:
    """Snake-case key of a band name: lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(_c(band)), " ", "_")


def pd_to_score(pd) -> Column:
    """Score from PD: 850 - floor(pd * 550), clipped to 300..850."""
    raw = F.lit(schemas.SCORE_MAX) - F.floor(_c(pd).cast("double") * schemas.SCORE_SPAN)
    return F.least(F.greatest(raw, F.lit(schemas.SCORE_MIN)), F.lit(schemas.SCORE_MAX)).cast("int")


def bureau_band(score) -> Column:
    """Six-way band of a bureau credit score."""
    s = _c(score)
    return (
        F.when(s >= 750, "Very Low").when(s >= 700, "Low").when(s >= 650, "Medium")
        .when(s >= 600, "High").when(s >= 550, "Very High").when(s.isNotNull(), "Extreme")
    )


def income_category(income) -> Column:
    """Income category of a yearly income; null income gives null."""
    x = _c(income).cast("double")
    return (
        F.when(x < 25000, "Low").when(x < 50000, "Below Average").when(x < 75000, "Average")
        .when(x < 100000, "Above Average").when(x < 150000, "High").when(x.isNotNull(), "Very High")
    )


def age_group(age) -> Column:
    """Age group with right-closed bins: (0,25] '<25', (25,35] '25-35', ..., above 65 '65+'."""
    a = _c(age)
    return (
        F.when(a <= 0, None).when(a <= 25, "<25").when(a <= 35, "25-35").when(a <= 45, "35-45")
        .when(a <= 55, "45-55").when(a <= 65, "55-65").when(a > 65, "65+")
    )


def age_on(dob, as_of) -> Column:
    """Whole years from ``dob`` to ``as_of``, one less when the birthday is still ahead that year."""
    d, a = _c(dob), _c(as_of)
    before_birthday = (F.month(a) < F.month(d)) | ((F.month(a) == F.month(d)) & (F.dayofmonth(a) < F.dayofmonth(d)))
    return (F.year(a) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def year_age(dob, as_of) -> Column:
    """Age as a plain difference of calendar years."""
    return (F.year(_c(as_of)) - F.year(_c(dob))).cast("int")


def iv_strength(iv) -> Column:
    """Predictive strength label of an information value."""
    x = _c(iv)
    return (
        F.when(x < 0.02, "Useless").when(x < 0.1, "Weak").when(x < 0.3, "Medium")
        .when(x < 0.5, "Strong").when(x.isNotNull(), "Very Strong")
    )


# Description keys of model features, checked in this order as substrings of the feature name, with the
# sentence that reports show for them.
FEATURE_DESCRIPTIONS = {
    "credit_score": "Latest credit score reported by the bureau.",
    "annual_income": "Yearly income the customer declared.",
    "employment_length_years": "Years in the current employment.",
    "credit_utilization_ratio": "Share of the available credit that is in use.",
    "debt_to_income_ratio": "Monthly debt payments compared with monthly income.",
    "loan_amount": "Amount of the loan.",
    "term_months": "Months over which the loan is repaid.",
    "interest_rate": "Yearly interest rate of the loan.",
    "age_years": "Age of the customer in years.",
    "delinquent_accounts": "Accounts on which the customer is behind with payments.",
    "collections_last_12m": "Debts handed to collection within the last year.",
    "hard_inquiries_last_12m": "Credit checks by lenders within the last year.",
    "length_of_credit_history_months": "Months since the customer's first credit account.",
    "total_accounts": "All credit accounts the customer has had.",
    "open_accounts": "Credit accounts that are open now.",
}
OTHER_FEATURE = "Further input of the model."


def feature_description_key(name) -> Column:
    """First description key contained (case-sensitive) in the feature name, else null."""
    n = _c(name)
    expr = None
    for k in FEATURE_DESCRIPTIONS:
        expr = F.when(n.contains(k), F.lit(k)) if expr is None else expr.when(n.contains(k), F.lit(k))
    return expr


def feature_sentence(name) -> Column:
    """Sentence that explains a model feature to readers of a report."""
    sentences = F.create_map(*[F.lit(x) for pair in FEATURE_DESCRIPTIONS.items() for x in pair])
    return F.coalesce(F.try_element_at(sentences, feature_description_key(name)), F.lit(OTHER_FEATURE))


def norm_text(x) -> Column:
    """Trimmed, lower-case text for tolerant comparisons of dirty categorical values."""
    return F.lower(F.trim(_c(x)))


def is_status(x, value: str) -> Column:
    """True when the text equals ``value`` after trimming and ignoring case."""
    return norm_text(x) == value.lower()
