"""Streaming count of scores per model, score date and risk band recomputed from PD.

Repeated deliveries are dropped by ``score_id`` in the streaming state; there is no watermark on
time, so scores arriving long after their score date still count. Each micro-batch emits the new
absolute counts of the groups it changed, and they are merged by key into the sink table, so a
replayed batch after a restart rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark import schemas
from riskspark.functions import bands
from riskspark.sources import increments
from riskspark.streaming.common import file_stream, use_disk_state_store

KEYS = ["model_id", "score_date", "band"]
TABLE = "model_id string, score_date date, band string, n_scores long"


def band_counts(scores: DataFrame) -> DataFrame:
    """Distinct scores per (model, date, band); null PD is 'Unknown'. Works on batch or stream."""
    band = F.coalesce(bands.pd_band("probability_of_default", zero_is_lowest=True), F.lit("Unknown"))
    return (
        scores.dropDuplicates(["score_id"])
        .groupBy("model_id", "score_date", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_scores"))
    )


def start(spark: SparkSession, source_dir: str, sink_table: str, checkpoint_dir: str) -> StreamingQuery:
    """Start the stream from score files in ``source_dir`` into ``sink_table``."""
    use_disk_state_store(spark)
    counts = band_counts(file_stream(spark, source_dir, schemas.RISK_SCORE))

    def upsert(batch: DataFrame, epoch: int) -> None:
        increments.merge(batch, sink_table, KEYS, epoch)

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def result(spark: SparkSession, sink_table: str) -> DataFrame:
    return increments.current(spark, sink_table, KEYS, TABLE).select(*KEYS, F.col("n_scores").cast("long"))
