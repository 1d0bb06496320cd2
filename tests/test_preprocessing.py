"""Preprocessing learns from training rows only."""

from pyspark.sql import functions as F

from riskspark.plans import features
from riskspark.sources.tables import Lending


def test_test_rows_shape_nothing(spark, small, tmp_path):
    t = Lending(spark, small)
    card = features.preprocess(t, str(tmp_path / "a"))
    sets = spark.read.parquet(str(tmp_path / "a/split"))
    test = sets.where("split = 'test'").select("application_id", F.lit(True).alias("changed"))
    assert test.count() > 0
    apps = t.loan_application.join(test, "application_id", "left")
    changed = apps.withColumns({
        "requested_amount": F.when(F.col("changed"), F.col("requested_amount") * 50).otherwise(F.col("requested_amount")).cast("decimal(15,2)"),
        "approval_score": F.when(F.col("changed"), 1).otherwise(F.col("approval_score")),
        "loan_purpose": F.when(F.col("changed"), "Moon base").otherwise(F.col("loan_purpose"))}).select(*t.loan_application.columns)
    again = features.preprocess(t.replacing(loan_application=changed), str(tmp_path / "b"))
    rows = lambda df: sorted((r["characteristic"], r["attribute"] or "", round(r["points"], 9)) for r in df.collect())
    assert rows(again) == rows(card)
    trained = lambda part: spark.read.parquet(str(tmp_path / part)).where("split = 'train'")
    assert trained("a/split").exceptAll(trained("b/split").select(*sets.columns)).count() == 0
