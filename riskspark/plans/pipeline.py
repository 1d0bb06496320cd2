"""End-to-end run: ingest -> preprocess -> train -> score -> monitor -> report for one as-of date.

Every stage works on what the stages before it stored: the curated tables, the registered model, its
scores and the monitoring records. A stage writes below ``<out_dir>/<stage>`` and then a completion
marker, so a rerun after a stop continues with the first unfinished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.plans import features, frames, modeling, monitoring, quality, reporting
from riskspark.session import run_dir
from riskspark.sources import sinks
from riskspark.sources.tables import Lending

MODEL_NAME = "chained_default_model"

#: The date from which a row of a table is known.
KNOWN_FROM = {
    "credit_bureau_data": "report_date", "loan_application": "application_date", "loan_account": "origination_date",
    "loan_delinquency": "start_date", "risk_score": "score_date", "risk_model": "training_date",
}


def curated_tables(spark: SparkSession, out_dir: str, as_of: str) -> Lending:
    """The ingested tables without rows dated after ``as_of``."""
    t = Lending(spark, os.path.join(out_dir, "ingest", "curated"))
    return t.replacing(**{name: t.table(name).where(F.col(day) <= F.lit(as_of).cast("date")) for name, day in KNOWN_FROM.items()})


def with_new_scores(t: Lending, out_dir: str) -> Lending:
    """The tables with the model trained in this run and its scores."""
    read = t.spark.read.parquet
    add = lambda name, stage: t.table(name).unionByName(
        read(os.path.join(out_dir, stage, name)).select([F.col(f.name).cast(f.dataType) for f in t.table(name).schema if f.name in SHARED[name]]),
        allowMissingColumns=True)
    return t.replacing(risk_model=add("risk_model", "train"), risk_score=add("risk_score", "score"))


SHARED = {
    "risk_model": ["model_id", "model_name", "model_version", "model_type", "description", "training_date", "production_date",
                   "status", "features_list", "performance_metrics", "creator"],
    "risk_score": modeling.SCORE_COLUMNS,
}


def with_new_reports(t: Lending, out_dir: str) -> Lending:
    """The tables with the monitoring files written in this run."""
    files = t.spark.read.option("wholetext", True).text(os.path.join(out_dir, "monitor", "reports")).select(
        F.concat(F.lit("monitoring/reports/"), F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)).alias("file_path"),
        F.col("value").alias("content"), F.col("_metadata.file_modification_time").alias("modified_at"))
    return t.replacing(monitoring_files=t.monitoring_files.unionByName(files))


def _ingest(spark, base_dir, out_dir, as_of):
    quality.ingest_raw_tables(spark, base_dir, os.path.join(out_dir, "ingest"))


def _preprocess(spark, base_dir, out_dir, as_of):
    features.preprocess(curated_tables(spark, out_dir, as_of), os.path.join(out_dir, "preprocess"))


def _train(spark, base_dir, out_dir, as_of):
    row = modeling.train_and_register(curated_tables(spark, out_dir, as_of), "logistic", os.path.join(out_dir, "train"),
                                      name=MODEL_NAME, training_date=as_of, status="Production").first()
    return None if row["registered"] else f"held-out AUC {row['auc_test']} is too low to register the model"


def _score(spark, base_dir, out_dir, as_of):
    modeling.score_active_loans(curated_tables(spark, out_dir, as_of), os.path.join(out_dir, "train"),
                                os.path.join(out_dir, "score"), MODEL_NAME, as_of)


def _monitor(spark, base_dir, out_dir, as_of):
    monitoring.store_monitoring(with_new_scores(curated_tables(spark, out_dir, as_of), out_dir), os.path.join(out_dir, "monitor"), as_of)


def _report(spark, base_dir, out_dir, as_of):
    tables = with_new_reports(with_new_scores(curated_tables(spark, out_dir, as_of), out_dir), out_dir)
    reporting.scorecard_report(tables, os.path.join(out_dir, "report"), as_of)


STAGES = {"ingest": _ingest, "preprocess": _preprocess, "train": _train, "score": _score, "monitor": _monitor, "report": _report}


def run_all(spark: SparkSession, base_dir: str, out_dir: str, as_of: str = frames.AS_OF, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the stages for ``as_of``; returns one row per stage with its status and output folder.

    When a stage can't give its result, its status says why and the stages after it don't run.
    """
    rows = []
    for stage, work in STAGES.items():
        stage_dir = os.path.join(out_dir, stage)
        done = os.path.join(out_dir, "_done", f"{stage}_{as_of}")
        problem = None
        if sinks.exists(spark, done):
            rows.append((stage, "skipped (already complete)", stage_dir))
        else:
            problem = work(spark, base_dir, out_dir, as_of)
            rows.append((stage, problem or "completed", stage_dir))
            if not problem:
                sinks.write_text(spark, done, as_of)
        if problem or stop_after == stage:
            break
    return spark.createDataFrame(rows, "stage string, status string, output string")


def run_all_stages(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = frames.AS_OF) -> DataFrame:
    """Run the whole chain for one date, or what is left of it in ``out_dir``."""
    return run_all(spark, base_dir, run_dir(spark, "run_all", out_dir), as_of)
