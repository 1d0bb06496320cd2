"""Drift over the features that two data sets share, and reasons behind points scores."""

from decimal import Decimal

import numpy as np
import pytest
from lending_tables import duck
from pyspark.sql import Row

from riskspark.operators import drift
from riskspark.plans import monitoring, points


def test_shared_features_of_two_data_sets(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(0, 1, 80).round(1), rng.normal(0.5, 2, 50).round(1)
    left = spark.createDataFrame([(float(v), "xy"[i % 2], None, i) for i, v in enumerate(a)], "v double, t string, gone int, own int")
    right = spark.createDataFrame([("x", float(v), 1, i) for i, v in enumerate(b)], "t string, v double, gone int, other int")
    found = {r.feature: r for r in drift.shared_drift(left, right).collect()}
    assert set(found) == {"v", "t"} and drift.unshared_columns(left, right) == (["own"], ["other"])
    gap = max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in [*a, *b])
    spread = np.sqrt((79 * a.var(ddof=1) + 49 * b.var(ddof=1)) / 128)
    v = found["v"]
    assert (v.kind, v.n_reference, v.n_current, v.chi2) == ("numeric", 80, 50, None)
    assert (v.ks_statistic, v.cohens_d) == pytest.approx((gap, abs(a.mean() - b.mean()) / spread))
    assert (found["t"].kind, found["t"].ks_statistic, found["t"].chi2) == ("text", None, pytest.approx(50 * (0.5**2 / 0.5) * 2))
    for r in drift.shared_drift(left, left).collect():
        assert (r.p_value, r.chi2) in [(1, None), (None, 0)] and not any([r.ks_statistic, r.mean_diff_pct, r.std_diff_pct, r.cohens_d])
    assert drift.shared_drift(left, right.limit(0)).count() == 0


def test_training_and_scoring_data(spark, odd):
    found = {r.feature: r for r in monitoring.training_scoring_drift(spark, odd).collect()}
    assert set(found) == {"gender", "employment_status", "employment_length_years", "annual_income", "loan_type", "term_months", "interest_rate"}
    want = duck(odd, """SELECT count(*) AS n FROM loan_account JOIN loan_application USING (application_id)
        WHERE lower(trim(loan_account.status)) = 'active' AND loan_account.customer_id IN (SELECT customer_id FROM customer_profile)""")["n"][0]
    assert found["term_months"].n_current == want


def test_reasons_are_the_greatest_losses(spark):
    entry = lambda i, c, p, attribute=None, low=None, high=None: Row(entry_id=str(i), characteristic=c, points=Decimal(p), attribute=attribute, lower_bound=low, upper_bound=high)
    card = [entry(0, "Base Points", 500), entry(1, "a", 10, "x"), entry(2, "a", 40, "y"), entry(3, "b", 5, low=None, high=3), entry(4, "b", 35, low=3), entry(5, "c", 7, "x"), entry(6, "unknown", 9, "x")]
    view = spark.createDataFrame([(1, "x", 2, "x"), (2, "y", 3, "z"), (3, None, 9, None)], "id int, a string, b int, c string")
    found = {r.id: [(-int(x.minus), x.characteristic, x.value) for x in r.reasons] for r in view.select("id", points.card_reasons(view, card).alias("reasons")).collect()}
    assert found == {1: [(30, "a", "x"), (30, "b", "2")], 2: [(30, "b", "3")], 3: []}


def test_stored_reasons_fit_the_points(spark, odd):
    rows = points.score_reason_codes(spark, odd).toPandas().sort_values(["model_id", "loan_id", "reason_rank"])
    assert len(rows) and (rows["points_lost"] > 0).all() and rows["reason_rank"].between(1, 4).all()
    ordered = rows.groupby(["model_id", "loan_id"])
    assert (ordered["points_lost"].diff().dropna() <= 0).all() and (ordered.cumcount() + 1 == rows["reason_rank"]).all()
