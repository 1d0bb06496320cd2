"""Loan arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def annuity(principal, rate_pct, term_months) -> Column:
    """Monthly annuity payment of ``principal`` at a yearly rate in percent over ``term_months``.

    P*i*(1+i)^n / ((1+i)^n - 1) with i = rate/1200; P/n when the rate is 0. Null inputs give null.
    """
    p = _c(principal).cast("double")
    i = _c(rate_pct).cast("double") / 1200.0
    n = _c(term_months).cast("double")
    growth = F.pow(F.lit(1.0) + i, n)
    return F.when(i == 0, F.try_divide(p, n)).otherwise(F.try_divide(p * i * growth, growth - F.lit(1.0)))


def safe_ratio(num, den, default: float | None = 0.0) -> Column:
    """num/den with 0 or null denominator mapped to ``default``."""
    r = F.try_divide(_c(num).cast("double"), F.nullif(_c(den).cast("double"), F.lit(0.0)))
    return r if default is None else F.coalesce(r, F.lit(default))
