"""Per-loan payment state maintained from the payment stream.

State per loan: payments seen, amount paid, missed payments, worst status by severity, last
payment date and the status of the latest scheduled payment. Repeated ``payment_id`` deliveries
are dropped in the streaming state; late rows update their loan whenever they arrive. Updated loan
rows go to the loan-state table as an increment, which holds the loans of the micro-batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark import schemas
from riskspark.sources import increments
from riskspark.streaming.common import file_stream, use_disk_state_store


TABLE = """loan_id string, n_payments long, total_paid decimal(25,2), n_missed long, last_payment_date date,
    status_on_last string, worst_status string"""


def _severity(status) -> F.Column:
    expr = None
    for i, s in enumerate(schemas.PAYMENT_STATUS_SEVERITY):
        expr = F.when(status == s, F.lit(i)) if expr is None else expr.when(status == s, F.lit(i))
    return expr


def _severity_name(rank) -> F.Column:
    expr = None
    for i, s in enumerate(schemas.PAYMENT_STATUS_SEVERITY):
        expr = F.when(rank == i, F.lit(s)) if expr is None else expr.when(rank == i, F.lit(s))
    return expr


def loan_state(payments: DataFrame) -> DataFrame:
    """Per-loan state over distinct payments (batch or stream)."""
    p = payments.dropDuplicates(["payment_id"])
    return (
        p.groupBy("loan_id").agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("payment_amount").cast("decimal(25,2)").alias("total_paid"),
            F.sum((F.col("payment_status") == "Missed").cast("long")).alias("n_missed"),
            F.max(_severity(F.col("payment_status"))).alias("_worst"),
            F.max("payment_date").alias("last_payment_date"),
            F.max_by("payment_status", F.struct("scheduled_date", "payment_id")).alias("status_on_last"),
        )
        .withColumn("worst_status", _severity_name(F.col("_worst")))
        .drop("_worst")
    )


def start(spark: SparkSession, source_dir: str, state_table: str, checkpoint_dir: str) -> StreamingQuery:
    use_disk_state_store(spark)
    state = loan_state(file_stream(spark, source_dir, schemas.PAYMENT_HISTORY))

    def upsert(batch: DataFrame, epoch: int) -> None:
        increments.merge(batch, state_table, ["loan_id"], epoch)

    return (state.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def result(spark: SparkSession, state_table: str) -> DataFrame:
    return increments.current(spark, state_table, ["loan_id"], TABLE).select(
        "loan_id", F.col("n_payments").cast("long"), "total_paid", F.col("n_missed").cast("long"),
        "worst_status", "last_payment_date", "status_on_last")
