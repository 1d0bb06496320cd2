"""Exact quantiles, and jobs on input that needs care: empty tables, columns without values, half medians."""

import datetime as dt
import os

import numpy as np
from lending_tables import data_dir
from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.operators import curves, ranks
from riskspark.plans import features
from riskspark.streaming import daily_psi


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(4)
    columns = {"ties": rng.integers(0, 4, 501), "money": rng.normal(0, 5000, 800).round(2), "one": np.array([7.5]), "tiny": rng.normal(0, 1e-9, 50),
               "wide": np.r_[-1e300, rng.normal(0, 1e12, 30), 1e300], "none": np.array([])}
    rows = [(k, float(v)) for k, values in columns.items() for v in values] + [(k, None) for k in columns]
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    found = {r.k: r.q for r in ranks.quantiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", probs).collect()}
    assert set(found) == set(columns) - {"none"}
    for k, q in found.items():
        assert np.allclose(q, np.quantile(columns[k], probs), rtol=1e-12, atol=0), k


def with_changed(spark, tmp_path, table, change):
    """A folder with the small tables, of which one is changed for the test."""
    base = data_dir()
    for name in os.listdir(base):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(base, name), tmp_path / name)
    change(spark.read.parquet(os.path.join(base, f"{table}.parquet"))).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def test_median_between_whole_numbers(spark, tmp_path):
    half = F.when(F.col("customer_id") < "CUST000000040", 3).when(F.col("customer_id") < "CUST000000080", 4)
    base = with_changed(spark, tmp_path, "customer_profile", lambda df: df.withColumn("employment_length_years", half.cast("int")).withColumn("dependents", F.lit(None).cast("int")))
    assert features.winsorize_numeric(spark, base).where("p01 is null or p99 is null").count() == 0
    filled = {r.column_name: r for r in features.clean_impute(spark, base).collect()}
    assert (filled["dependents"].fill_value, filled["dependents"].n_filled) == (None, 0)


def test_daily_psi_starts_with_reference_days_only(spark, small, tmp_path):
    scores = spark.read.parquet(os.path.join(small, "risk_score.parquet"))
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in ("score_date < '2024-08-01'", "score_date >= '2024-08-01'"):
        scores.where(part).write.mode("append").parquet(source)
        daily_psi.start(spark, source, out, str(tmp_path / "checkpoint")).awaitTermination()
        seen = daily_psi.result(spark, out).count()
        assert (seen == 0) == ("<" in part)
    batch = daily_psi.daily_psi(daily_psi.bin_counts(scores), "2024-07-01", "2024-07-31", "2024-08-01")
    found = {(r.model_id, r.score_date): r.psi for r in daily_psi.result(spark, out).collect()}
    wanted = {(r.model_id, r.score_date): r.psi for r in batch.collect()}
    assert found.keys() == wanted.keys() and all(abs(found[k] - wanted[k]) < 1e-9 for k in found)
    assert daily_psi.alerts(spark, out).count() == sum(p > schemas.PSI_CRITICAL for p in wanted.values())


def test_running_sums_broadcast_no_scores(spark):
    counts = spark.createDataFrame([("m", 0.1, 1, 2), ("m", 0.2, 3, 4)], "model string, score double, n_pos long, n_neg long")
    plan = curves.cumulate_by_range(counts, ["model"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_a_batch_of_a_stream_stores_the_changes_of_its_state(spark, small, tmp_path):
    source = str(tmp_path / "source")
    spark.read.parquet(os.path.join(small, "risk_score.parquet")).write.parquet(source)
    daily_psi.start(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert list((tmp_path / "checkpoint").rglob("*.changelog"))
