from lending_tables import assert_same_rows, duck

from riskspark.plans import portfolio


def test_portfolio_risk_overview_matches_sql(spark, small, odd):
    for d in (small, odd):
        got = portfolio.portfolio_risk_overview(spark, d)
        exp = duck(d, portfolio.PORTFOLIO_RISK_OVERVIEW_SQL)
        assert_same_rows(got, exp, ["model_name", "risk_band"])


def test_customer_risk_profile_matches_sql(spark, small, odd):
    for d in (small, odd):
        got = portfolio.customer_risk_profile(spark, d)
        exp = duck(d, portfolio.CUSTOMER_RISK_PROFILE_SQL)
        assert_same_rows(got, exp, ["customer_id"])


def test_latest_bureau_ties_kept_matches_sql(spark, small, odd):
    for d in (small, odd):
        got = portfolio.latest_bureau_ties_kept(spark, d)
        exp = duck(d, portfolio.LATEST_BUREAU_TIES_KEPT_SQL)
        assert_same_rows(got, exp, ["report_id"])


def test_asof_bureau_join_matches_sql(spark, small, odd):
    for d in (small, odd):
        got = portfolio.asof_bureau_join(spark, d)
        exp = duck(d, portfolio.ASOF_BUREAU_JOIN_SQL)
        assert_same_rows(got, exp, ["application_id"])
