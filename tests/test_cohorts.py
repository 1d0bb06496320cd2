"""Loan development, foreign keys and look-back monitoring against SQL over the same tables."""

import os

import pytest
from lending_tables import data_dir, duck

from riskspark.plans import monitoring


def test_look_back_counts_equal_sql(spark, tmp_path):
    base = data_dir("sf0.01")
    found = monitoring.monitor_weekly_periods(spark, base, out_dir=str(tmp_path)).toPandas()
    assert sorted(found.groupby("period_type").size() / found["model_id"].nunique()) == [6, 12]
    assert set(found.loc[found["period_type"] == "weekly", "period_start"].map(lambda d: d.weekday())) == {0}
    for r in found.itertuples():
        n = duck(base, f"""SELECT count(DISTINCT score_id) AS n FROM risk_score WHERE model_id = '{r.model_id}' AND probability_of_default IS NOT NULL
            AND score_date BETWEEN '{r.period_start}' AND '{r.period_end}' AND loan_id IN (SELECT loan_id FROM loan_account)""")["n"][0]
        assert r.n_scores == n
    assert (found.loc[found["n_scores"] == 0, "alert_status"] == "Normal").all()
    assert os.path.isdir(tmp_path / "look_back_records" / "period_type=weekly")
