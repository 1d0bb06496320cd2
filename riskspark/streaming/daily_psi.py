"""Streaming daily PD bin counts per model and each day's PSI against the model's reference month.

The stream keeps distinct scores per (model, score date, PD bin). After each micro-batch the new
absolute counts are merged into the bin-count table, PSI is recomputed for the models touched
(the table is tiny: models x days x 10 bins) and written to the PSI table, with an alert on days
whose PSI exceeds the critical threshold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark import schemas
from riskspark.operators import psi
from riskspark.sources import increments
from riskspark.streaming.common import file_stream, use_disk_state_store

KEYS = ["model_id", "score_date", "bin"]
DAY_KEYS = ["model_id", "score_date"]
COUNTS = "model_id string, score_date date, bin int, n long"
DAYS = "model_id string, score_date date, n_scores long, psi double, alert string"


def bin_counts(scores: DataFrame) -> DataFrame:
    s = scores.where(F.col("probability_of_default").isNotNull()).dropDuplicates(["score_id"])
    return s.groupBy("model_id", "score_date", psi.pd_bin("probability_of_default").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))


def daily_psi(counts: DataFrame, ref_start: str, ref_end: str, first_day: str) -> DataFrame:
    """PSI per (model, day >= first_day) against the model's reference days, from bin counts."""
    d = F.col("score_date")
    ref = counts.where(d.between(F.lit(ref_start).cast("date"), F.lit(ref_end).cast("date")))
    ref = ref.groupBy("model_id", "bin").agg(F.sum("n").alias("n"))
    ref_tot = ref.groupBy("model_id").agg(F.sum("n").alias("tot"))
    grid = ref_tot.select("model_id", "tot", F.explode(F.sequence(F.lit(0), F.lit(psi.N_BINS - 1))).alias("bin"))
    ref_sh = grid.join(ref.where(F.col("bin").isNotNull()), ["model_id", "bin"], "left").select(
        "model_id", "bin", (F.coalesce("n", F.lit(0)) / F.col("tot")).alias("r"))
    cur = counts.where(d >= F.lit(first_day).cast("date"))
    cur_tot = cur.groupBy("model_id", "score_date").agg(F.sum("n").alias("n_scores"))
    cgrid = cur_tot.select("model_id", "score_date", "n_scores",
                           F.explode(F.sequence(F.lit(0), F.lit(psi.N_BINS - 1))).alias("bin"))
    cur_sh = cgrid.join(cur.where(F.col("bin").isNotNull()), ["model_id", "score_date", "bin"], "left").select(
        "model_id", "score_date", "n_scores", "bin", (F.coalesce("n", F.lit(0)) / F.col("n_scores")).alias("c"))
    floor = psi.SHARE_FLOOR
    j = cur_sh.join(ref_sh, ["model_id", "bin"], "inner").select(
        "model_id", "score_date", "n_scores",
        F.when(F.col("c") == 0, floor).otherwise(F.col("c")).alias("c"),
        F.when(F.col("r") == 0, floor).otherwise(F.col("r")).alias("r"))
    return j.groupBy("model_id", "score_date").agg(
        F.first("n_scores").cast("long").alias("n_scores"),
        F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi"))


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          ref_start: str = "2024-07-01", ref_end: str = "2024-07-31", first_day: str = "2024-08-01") -> StreamingQuery:
    use_disk_state_store(spark)
    counts_path = os.path.join(out_dir, "bin_counts")
    psi_path = os.path.join(out_dir, "daily_psi")
    counts = bin_counts(file_stream(spark, source_dir, schemas.RISK_SCORE))

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            increments.merge(batch, counts_path, KEYS, epoch)
            models = [r["model_id"] for r in batch.select("model_id").distinct().collect()]
        finally:
            batch.unpersist()
        table = increments.current(spark, counts_path, KEYS, COUNTS).where(F.col("model_id").isin(*models))
        text = F.concat(F.lit("High PSI value: "), F.format_string("%.4f", F.col("psi")))
        days = daily_psi(table, ref_start, ref_end, first_day).withColumn("alert", F.when(F.col("psi") > schemas.PSI_CRITICAL, text))
        increments.merge(days, psi_path, DAY_KEYS, epoch)

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return increments.current(spark, os.path.join(out_dir, "daily_psi"), DAY_KEYS, DAYS).select("model_id", "score_date", "n_scores", "psi")


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days above the critical threshold by their latest counts; late rows can bring a day back under it."""
    return increments.current(spark, os.path.join(out_dir, "daily_psi"), DAY_KEYS, DAYS).where("alert is not null")
