"""Repayment features, backtest, points cards, drift measures and named-value reports."""

import pytest
from lending_tables import assert_same_rows, data_dir, duck
from pyspark.errors import PySparkException
from pyspark.sql import Row

from riskspark.operators import curves, drift
from riskspark.plans import cohorts, points, repayment, reporting
from riskspark.sources.tables import Lending


def test_results_equal_sql(spark):
    base = data_dir("sf0.01")
    assert_same_rows(repayment.repayment_history_features(spark, base), duck(base, repayment.REPAYMENT_HISTORY_SQL), ["application_id"])
    assert_same_rows(cohorts.pd_backtest(spark, base), duck(base, cohorts.PD_BACKTEST_SQL), ["model_id", "risk_band"])


def test_points_of_ranges_texts_and_missing_values(spark):
    view = spark.createDataFrame([("a", 10.0, "x"), ("b", 10.5, "X"), ("c", None, None)], "loan_id string, amount double, kind string")
    entry = lambda i, c, points, text=None, low=None, high=None: Row(
        entry_id=str(i), characteristic=c, attribute=text, lower_bound=low, upper_bound=high, points=points)
    card = [entry(0, points.BASE, 100), entry(1, "amount", 1, high=10.0), entry(2, "amount", 5, low=10.0),
            entry(3, "kind", 10, text="x"), entry(4, "kind", 30, text="y"), entry(5, "unknown", 7, text="z")]
    score, matched = points.card_points(view, card)
    assert [tuple(r) for r in view.select("loan_id", score, matched).orderBy("loan_id").collect()] == [
        ("a", 118.0, 2), ("b", 132.0, 1), ("c", 130.0, 0)]


def test_running_sums_by_range_equal_plain_ones(spark):
    rows = [("g", float((i * 37) % 50 - 20) * 10 ** (i % 5), i % 3 == 0) for i in range(400)] + [("h", 1.0, True)]
    counts = curves.collapse(spark.createDataFrame(rows, "g string, v double, y boolean").selectExpr("g", "v", "int(y) AS y"), ["g"], "v", "y")
    plain = curves.cumulate(counts, ["g"])
    ranged = curves.cumulate_by_range(counts, ["g"]).select(*plain.columns)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, ranged.collect()))


def test_drift_of_equal_values_is_zero(spark):
    long = spark.createDataFrame([("f", 3.0, 1), ("f", 3.0, 0), ("only_reference", 1.0, 1)], "feature string, value double, is_ref int")
    row, = drift.numeric_drift(long).collect()
    assert (row["feature"], row["ks_statistic"], row["p_value"], row["cohens_d"]) == ("f", 0.0, 1.0, 0.0)


def test_named_values_are_data(spark):
    applications = Lending(spark, data_dir("sf0.001")).loan_application
    quoted = reporting.NO_LIMITS | {"loan_type": "Auto' OR '1'='1"}
    assert reporting.status_report(applications, quoted).count() == 0
    assert reporting.status_report(applications, reporting.NO_LIMITS).count() > 0
    with pytest.raises(PySparkException):
        reporting.status_report(applications, {"loan_type": None}).count()
