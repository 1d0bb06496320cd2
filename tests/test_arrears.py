"""Arrears by month end and the behaviour training set against SQL over the same tables."""

import datetime as dt

from lending_tables import assert_same_rows, duck

from riskspark.plans import arrears


def test_arrears_equal_sql(spark, small, odd):
    for base in (small, odd):
        assert_same_rows(arrears.arrears_ageing(spark, base), duck(base, arrears.ARREARS_AGEING_SQL), ["loan_id", "month_end"])


def test_money_covers_the_oldest_instalments_first(spark):
    day = dt.date.fromisoformat
    rows = [("a", "L", day("2025-01-10"), 100, day("2025-02-20"), 150), ("b", "L", day("2025-02-10"), 100, None, None),
            ("b", "L", day("2025-02-10"), 100, None, None), ("c", "L", day("2025-03-31"), 100, day("2025-03-31"), 150)]
    ledger = spark.createDataFrame(rows, "payment_id string, loan_id string, scheduled_date date, scheduled_amount int, payment_date date, payment_amount int")
    found = {str(r.month_end): (int(r.amount_past_due), str(r.past_due_since), r.days_past_due) for r in arrears.ageing(ledger, "2025-04-30").collect()}
    assert found == {"2025-01-31": (100, "2025-01-10", 21), "2025-02-28": (50, "2025-02-10", 18), "2025-03-31": (0, "None", 0), "2025-04-30": (0, "None", 0)}
    assert arrears.ageing(ledger.limit(0)).count() == 0


def test_training_set_equals_sql_and_grows_by_months(spark, small, tmp_path):
    folder = str(tmp_path)
    arrears.behaviour_training_set(spark, small, "2023-01-31", "2024-11-30", folder)
    found = arrears.behaviour_training_set(spark, small, "2024-12-31", "2024-12-31", folder)
    assert_same_rows(found, duck(small, arrears.BEHAVIOUR_TRAINING_SET_SQL), ["loan_id", "month_end"])


def test_larger_ledgers_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(arrears, "PAYMENTS_PER_TASK", 1)
    ledger = spark.range(20).selectExpr("string(id) AS payment_id", "string(id) AS loan_id", "DATE '2025-01-10' AS scheduled_date", "100 AS scheduled_amount",
                                        "DATE '2025-02-20' AS payment_date", "100 AS payment_amount")
    assert arrears.ageing(ledger).rdd.getNumPartitions() == 20
