"""Model monitoring: outcomes of scored loans, discrimination curves and metrics, population
stability, score histograms, feature drift, alert rules and the monitoring record.

Every metric is computed for all models and all periods in one plan: the score rows carry their
period as a column, so each metric is a grouped aggregate or a window over tie-collapsed counts
rather than one query per period.
"""

from __future__ import annotations

import os
from functools import reduce
from math import pi

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.functions import bands
from riskspark.operators import curves, drift, psi
from riskspark.plans import frames, portfolio
from riskspark.session import run_dir
from riskspark.sources import sinks
from riskspark.sources.tables import Lending

GROUP = ["model_id", "period_start"]

SCORE_OUTCOMES_SQL = """
WITH s AS (SELECT DISTINCT score_id, model_id, loan_id, score_date, probability_of_default, score_value
           FROM risk_score
           WHERE score_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
             AND probability_of_default IS NOT NULL
             AND loan_id IN (SELECT loan_id FROM loan_account)),
d AS (SELECT DISTINCT loan_id, date_trunc('month', start_date) AS m FROM loan_delinquency WHERE days_past_due >= 90)
SELECT s.score_id, s.model_id, s.loan_id, CAST(date_trunc('month', s.score_date) AS DATE) AS period_start,
       s.score_date, s.probability_of_default, s.score_value,
       CAST(CASE WHEN d.loan_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS actual_default
FROM s LEFT JOIN d ON d.loan_id = s.loan_id AND d.m = date_trunc('month', s.score_date)
"""


def score_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loan score of the monitoring months with its observed 90+ dpd outcome in that month."""
    return frames.score_outcomes(Lending(spark, base_dir)).select(
        "score_id", "model_id", "loan_id", "period_start", "score_date",
        "probability_of_default", "score_value", "actual_default")


def _cum(outcomes: DataFrame, groups) -> DataFrame:
    return curves.cumulate(curves.collapse(outcomes, groups, "probability_of_default", "actual_default"), groups)


KS_CURVE_SQL = """
WITH o AS (""" + SCORE_OUTCOMES_SQL + """),
c AS (SELECT model_id, period_start, CAST(probability_of_default AS DOUBLE) AS pd,
             CAST(sum(actual_default) AS BIGINT) AS n_pos, CAST(count(*) - sum(actual_default) AS BIGINT) AS n_neg
      FROM o GROUP BY 1, 2, 3),
r AS (SELECT *, sum(n_pos) OVER w AS cp, sum(n_neg) OVER w AS cn,
             sum(n_pos) OVER (PARTITION BY model_id, period_start) AS tp,
             sum(n_neg) OVER (PARTITION BY model_id, period_start) AS tn
      FROM c WINDOW w AS (PARTITION BY model_id, period_start ORDER BY pd ROWS UNBOUNDED PRECEDING))
SELECT model_id, period_start, pd, n_pos, n_neg,
       CASE WHEN tp > 0 AND tn > 0 THEN cp / tp END AS cum_pos_share,
       CASE WHEN tp > 0 AND tn > 0 THEN cn / tn END AS cum_neg_share,
       CASE WHEN tp > 0 AND tn > 0 THEN abs(cp / tp - cn / tn) END AS gap
FROM r
"""


def ks_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative default / non-default shares by ascending distinct PD per model and month."""
    out = curves.ks_curve(_cum(frames.score_outcomes(Lending(spark, base_dir)), GROUP))
    return out.select(*GROUP, F.col("score").alias("pd"), "n_pos", "n_neg", "cum_pos_share", "cum_neg_share", "gap")


def _pr(outcomes: DataFrame) -> DataFrame:
    return curves.pr_curve(_cum(outcomes, ["model_id"]))


def _best_thresholds(outcomes: DataFrame) -> DataFrame:
    return curves.best_threshold(_pr(outcomes), ["model_id"]).select("model_id", "threshold")


def pr_curve_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 at each distinct PD threshold per model (six months pooled)."""
    outcomes = frames.score_outcomes(Lending(spark, base_dir))
    pr = _pr(outcomes)
    best = curves.best_threshold(pr, ["model_id"]).select("model_id", F.col("threshold").alias("_best"))
    return pr.join(best, "model_id", "left").select(
        "model_id", F.col("score").alias("threshold"), F.col("tp").cast("long"), F.col("fp").cast("long"),
        "precision", "recall", "f1",
        F.coalesce(F.col("score") == F.col("_best"), F.lit(False)).alias("is_best"),
    )


def confusion_at_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and rates per model and month at the model's best-F1 threshold."""
    outcomes = frames.score_outcomes(Lending(spark, base_dir))
    thr = _best_thresholds(outcomes)
    scored = outcomes.join(thr, "model_id", "inner")
    out = curves.confusion(scored, [*GROUP, "threshold"], "probability_of_default", "actual_default", "threshold")
    return out.select(*GROUP, "threshold", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def _period_stats(outcomes: DataFrame, groups) -> DataFrame:
    return outcomes.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.avg(F.col("actual_default").cast("double")).alias("default_rate"),
        F.avg(F.col("score_value").cast("double")).alias("avg_score"),
        F.median(F.col("score_value").cast("double")).alias("median_score"),
    )


def performance_metrics_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full performance record per model and month; discrimination fields null for one class."""
    outcomes = frames.score_outcomes(Lending(spark, base_dir))
    cum = _cum(outcomes, GROUP)
    disc = curves.auc_ks(cum, GROUP)
    thr = curves.best_threshold(curves.pr_curve(cum).where(F.col("tot_neg") > 0), GROUP)
    band_counts = (
        outcomes.where(F.col("risk_band").isNotNull()).groupBy(*GROUP, "risk_band").agg(F.count(F.lit(1)).alias("c"))
        .groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct("risk_band", "c"))).alias("band_counts"))
    )
    stats = _period_stats(outcomes, GROUP)
    return (
        stats.join(disc, GROUP, "left").join(thr, GROUP, "left").join(band_counts, GROUP, "left")
        .select(
            *GROUP, F.col("n_scores").cast("long").alias("total_count"), "default_rate", "auc", "ks", "gini",
            F.when(F.col("auc").isNotNull(), F.col("threshold")).alias("optimal_threshold"),
            F.col("avg_score").alias("mean_score"), "median_score",
            F.coalesce("band_counts", F.create_map().cast("map<string,bigint>")).alias("band_counts"),
        )
    )


def _month_scores(t: Lending, first_month: str, months: int) -> DataFrame:
    """One row per score_id with PD in the given calendar months, tagged with its month."""
    return (
        frames.unique_scores(t.risk_score.where(
            F.col("probability_of_default").isNotNull() & (F.col("score_date") >= F.lit(first_month).cast("date"))
            & (F.col("score_date") < F.lit(frames.month_of(first_month, months)).cast("date"))))
        .withColumn("period_start", F.trunc("score_date", "MM"))
    )


def _psi_parts(scores: DataFrame, ref_month: str) -> DataFrame:
    binned = scores.withColumn("bin", psi.pd_bin("probability_of_default"))
    shares = psi.bin_shares(binned, GROUP, "bin")
    return psi.psi_parts(shares, ["model_id"], "period_start", F.lit(ref_month).cast("date"))


PSI_BINS_SQL = """
WITH s AS (SELECT DISTINCT score_id, model_id, CAST(probability_of_default AS DOUBLE) AS pd,
                  CAST(date_trunc('month', score_date) AS DATE) AS m
           FROM risk_score WHERE probability_of_default IS NOT NULL
             AND score_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
b AS (SELECT model_id, m, CASE WHEN pd >= 0 AND pd <= 1 THEN
             (pd >= 0.1)::INT + (pd >= 0.2)::INT + (pd >= 0.3)::INT + (pd >= 0.4)::INT + (pd >= 0.5)::INT
           + (pd >= 0.6)::INT + (pd >= 0.7)::INT + (pd >= 0.8)::INT + (pd >= 0.9)::INT END AS bin FROM s),
t AS (SELECT model_id, m, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT t.model_id, t.m, t.n, k.bin FROM t, (SELECT range AS bin FROM range(10)) k),
c AS (SELECT model_id, m, bin, count(*) AS cnt FROM b WHERE bin IS NOT NULL GROUP BY 1, 2, 3),
sh AS (SELECT g.model_id, g.m, g.bin,
              CASE WHEN coalesce(c.cnt, 0) = 0 THEN 1e-4 ELSE c.cnt / g.n END AS share
       FROM g LEFT JOIN c USING (model_id, m, bin))
SELECT cur.model_id, cur.m AS period_start, CAST(cur.bin AS INTEGER) AS bin,
       cur.bin / 10e0 AS bin_low, (cur.bin + 1) / 10e0 AS bin_high,
       ref.share AS ref_share, cur.share AS cur_share,
       (cur.share - ref.share) * ln(cur.share / ref.share) AS psi_part
FROM sh cur JOIN sh ref ON ref.model_id = cur.model_id AND ref.bin = cur.bin AND ref.m = DATE '2025-01-01'
"""


def psi_table(t: Lending, first_month: str = frames.MONITOR_FIRST_MONTH, months: int = frames.MONITOR_MONTHS) -> DataFrame:
    """Per model, month and PD bin: shares in the first month and in this one, and the PSI contribution."""
    return _psi_parts(_month_scores(t, first_month, months), first_month).select(
        *GROUP, F.col("bin").cast("int"), (F.col("bin") / 10.0).alias("bin_low"),
        ((F.col("bin") + 1) / 10.0).alias("bin_high"), "ref_share", "cur_share", "psi_part")


def psi_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI per model, month and PD bin against the oldest month of the look-back."""
    return psi_table(Lending(spark, base_dir))


def alert_columns(df: DataFrame, psi_col: str = "psi", auc_col: str = "auc") -> DataFrame:
    """Alert status and message from PSI and AUC; null metrics fire nothing."""
    p, a = F.col(psi_col), F.col(auc_col)
    psi_msg = (
        F.when(p > schemas.PSI_CRITICAL, F.concat(F.lit("High PSI value: "), F.format_string("%.4f", p)))
        .when(p > schemas.PSI_WARNING, F.concat(F.lit("Elevated PSI value: "), F.format_string("%.4f", p)))
    )
    auc_msg = (
        F.when(a < schemas.AUC_CRITICAL, F.concat(F.lit("Low AUC-ROC: "), F.format_string("%.4f", a)))
        .when(a < schemas.AUC_WARNING, F.concat(F.lit("Marginal AUC-ROC: "), F.format_string("%.4f", a)))
    )
    critical = (p > schemas.PSI_CRITICAL) | (a < schemas.AUC_CRITICAL)
    warning = (p > schemas.PSI_WARNING) | (a < schemas.AUC_WARNING)
    status = F.when(F.coalesce(critical, F.lit(False)), "Critical").when(F.coalesce(warning, F.lit(False)), "Warning").otherwise("Normal")
    return df.withColumn("alert_status", status).withColumn("alert_message", F.concat_ws("; ", psi_msg, auc_msg))


def production_models(t: Lending) -> DataFrame:
    """Id and name of every registered model in production."""
    return t.risk_model.where(bands.is_status("status", "Production")).select("model_id", "model_name").distinct()


def monitor_periods(t: Lending, first_month: str = frames.MONITOR_FIRST_MONTH, months: int = frames.MONITOR_MONTHS) -> DataFrame:
    """Per production model and calendar month: volume, default rate, AUC, KS, Gini, PSI versus the
    oldest month, mean and median score, alert status and message. Empty months get n_scores 0."""
    models = production_models(t)
    outcomes = frames.score_outcomes(t, first_month, months).join(models.select("model_id"), "model_id", "left_semi")
    disc = curves.auc_ks(_cum(outcomes, GROUP), GROUP).select(*GROUP, "auc", "ks", "gini")
    stats = _period_stats(outcomes, GROUP)
    psi_tot = psi.psi_total(_psi_parts(outcomes, first_month), ["model_id"], "period_start")
    grid = models.select(
        "model_id", "model_name",
        F.explode(F.sequence(F.lit(first_month).cast("date"),
                             F.add_months(F.lit(first_month).cast("date"), months - 1),
                             F.expr("INTERVAL 1 MONTH"))).alias("period_start"),
    ).withColumn("period_end", F.last_day("period_start"))
    out = (
        grid.join(stats, GROUP, "left").join(disc, GROUP, "left").join(psi_tot, GROUP, "left")
        .withColumn("n_scores", F.coalesce("n_scores", F.lit(0)).cast("long"))
    )
    return alert_columns(out)


MONITOR_COLUMNS = ["model_id", "period_start", "period_end", "n_scores", "default_rate", "auc", "ks", "gini",
                   "psi", "avg_score", "median_score", "alert_status"]


def store_monitoring(t: Lending, out_dir: str, as_of: str = frames.AS_OF, months: int = frames.MONITOR_MONTHS) -> DataFrame:
    """Monitoring table of the months up to ``as_of``, stored with the records of the current month."""
    periods = os.path.join(out_dir, "periods")
    monitor_periods(t, frames.month_of(as_of, 1 - months), months).write.mode("overwrite").parquet(periods)
    table = t.spark.read.parquet(periods)
    write_monitoring_records(monitoring_records(table, as_of), out_dir)
    return table


def monitor_model_periods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monitoring table of the last six months for every production model; the current month's
    record is also written to the monitoring table and as a JSON file (see ``write_monitoring_records``)."""
    return store_monitoring(Lending(spark, base_dir), run_dir(spark, "monitoring", out_dir)).select(*MONITOR_COLUMNS)


def monitoring_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert status and message per production model and month from PSI and AUC."""
    return monitor_periods(Lending(spark, base_dir)).select(*GROUP, "alert_status", "alert_message")


def monitoring_records(periods_table: DataFrame, monitoring_date: str = frames.AS_OF) -> DataFrame:
    """Monitoring records of the period containing ``monitoring_date`` (one per model)."""
    md = F.lit(monitoring_date).cast("date")
    cur = periods_table.where((F.col("period_start") <= md) & (F.col("period_end") >= md))
    mid = F.sha2(F.concat_ws("|", F.col("model_id"), md.cast("string")), 256)
    uuid_like = F.concat_ws("-", F.substring(mid, 1, 8), F.substring(mid, 9, 4), F.substring(mid, 13, 4),
                            F.substring(mid, 17, 4), F.substring(mid, 21, 12))
    return cur.select(
        uuid_like.alias("monitoring_id"), "model_id", md.alias("monitoring_date"), "period_start", "period_end",
        F.col("n_scores").alias("total_customers"), F.lit(0).cast("long").alias("total_applications"),
        F.col("n_scores").alias("total_loans"), F.col("psi").alias("population_stability_index"),
        F.col("auc").alias("auc_roc"), F.col("ks").alias("ks_statistic"), F.col("gini").alias("gini_coefficient"),
        F.col("avg_score").alias("average_score"), "median_score", "default_rate", "alert_status", "alert_message",
    )


def write_monitoring_records(records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Upsert records into ``<out_dir>/model_monitoring`` (one partition per model and date, replaced
    on rerun) and write each record as ``<out_dir>/reports/monitoring_report_<model_id>_<yyyymmdd>.json``,
    which ``parse_reports`` reads back."""
    table = os.path.join(out_dir, "model_monitoring")
    reports = os.path.join(out_dir, "reports")
    keyed = records.repartition("model_id", "monitoring_date")
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("monitoring_date", "model_id").parquet(table))
    content = F.to_json(F.struct("*", F.struct(F.col("total_loans").alias("total_count"), "default_rate").alias("raw_metrics")))
    for r in records.select("model_id", F.date_format("monitoring_date", "yyyyMMdd").alias("day"), content.alias("content")).toLocalIterator():
        sinks.write_text(records.sparkSession, os.path.join(reports, f"monitoring_report_{r.model_id}_{r.day}.json"), r.content)
    return table, reports


def monitoring_record_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-period monitoring record per production model (idempotent) and return the
    stored table."""
    t = Lending(spark, base_dir)
    records = monitoring_records(monitor_periods(t))
    target = run_dir(spark, "monitoring", out_dir)
    table, _ = write_monitoring_records(records, target)
    stored = spark.read.parquet(table)
    cols = ["monitoring_id", "model_id", "monitoring_date", "period_start", "period_end", "total_customers",
            "total_applications", "total_loans", "population_stability_index", "auc_roc", "ks_statistic",
            "gini_coefficient", "average_score", "median_score", "default_rate", "alert_status", "alert_message"]
    return stored.select(*cols)


def with_summary(periods_table: DataFrame) -> DataFrame:
    """Add ``stability`` (wording of the PSI) and a one-line ``summary``."""
    stability = (
        F.when(F.col("psi").isNull(), "unknown").when(F.col("psi") < 0.1, "stable")
        .when(F.col("psi") < 0.25, "moderately shifted").otherwise("significantly shifted")
    )
    avg = F.when(F.col("avg_score").isNotNull(), F.format_string("%.1f", F.col("avg_score"))).otherwise("n/a")
    auc = F.when(F.col("auc").isNotNull(), F.format_string("%.3f", F.col("auc"))).otherwise("n/a")
    summary = F.concat(
        F.col("model_name"), F.lit(": "), F.col("n_scores").cast("string"), F.lit(" scores, average score "), avg,
        F.lit(", AUC "), auc, F.lit(", population "), F.col("stability"), F.lit("."),
    )
    return periods_table.withColumn("stability", stability).withColumn("summary", summary)


def executive_summary_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line summary per production model from its latest month."""
    table = monitor_periods(Lending(spark, base_dir)).where(F.col("period_start") == F.lit(frames.month_of(frames.AS_OF)).cast("date"))
    return with_summary(table).select("model_id", "model_name", "stability", "summary")


SCORE_HISTOGRAM_BINS = 22


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width-25 histogram of score values (300..850, 850 in the last bin) per model and month."""
    scores = (
        frames.unique_scores(Lending(spark, base_dir).risk_score.where(
            F.col("score_date").between(F.lit("2025-01-01").cast("date"), F.lit(frames.AS_OF).cast("date"))))
        .withColumn("period_start", F.trunc("score_date", "MM"))
    )
    s = F.col("score_value").cast("double")
    k = F.when(s == 850, SCORE_HISTOGRAM_BINS - 1).otherwise(F.floor((s - 300) / 25)).cast("int")
    binned = scores.withColumn("k", F.when((k >= 0) & (k < SCORE_HISTOGRAM_BINS), k))
    counts = binned.where(F.col("k").isNotNull()).groupBy(*GROUP, "k").agg(F.count(F.lit(1)).alias("bin_count"))
    totals = binned.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("total"))
    grid = totals.select(*GROUP, "total", F.explode(F.sequence(F.lit(0), F.lit(SCORE_HISTOGRAM_BINS - 1))).alias("k"))
    return grid.join(counts, [*GROUP, "k"], "left").select(
        *GROUP, (300 + 25 * F.col("k")).cast("int").alias("bin_low"),
        F.coalesce("bin_count", F.lit(0)).cast("long").alias("bin_count"),
        (F.coalesce("bin_count", F.lit(0)) / F.col("total")).alias("share"),
    )


SCORE_DENSITY_SQL = """
WITH s AS (SELECT DISTINCT score_id, model_id, CAST(date_trunc('month', score_date) AS DATE) AS period_start, CAST(score_value AS DOUBLE) AS v
           FROM risk_score WHERE score_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
b AS (SELECT model_id, period_start, stddev_samp(v) * count(*) ** (-0.2) AS bandwidth FROM s GROUP BY 1, 2 HAVING count(*) > 1 AND stddev_samp(v) > 0)
SELECT model_id, period_start, CAST(x AS INTEGER) AS x, bandwidth,
       avg(exp(-(((x - v) / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM s JOIN b USING (model_id, period_start), range(200, 1001, 5) AS g(x) GROUP BY ALL
"""


def density(values: DataFrame, groups: list[str], value: str, low: int, high: int, step: int) -> DataFrame:
    """Gaussian kernel density of ``value`` per group at low, low + step, ..., high.

    The bandwidth is the standard deviation times n to the power of -1/5. Equal values are counted first,
    so the work follows the number of different values and not that of the rows. Groups without any
    spread have no rows.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    sizes = values.groupBy(*groups).agg(F.count(value).alias("total"), F.stddev_samp(F.col(value).cast("double")).alias("spread")).where("spread > 0")
    sizes = sizes.select(*groups, "total", (F.col("spread") * F.pow("total", F.lit(-0.2))).alias("bandwidth"))
    points = counts.join(sizes, groups).withColumn("x", F.explode(F.sequence(F.lit(low), F.lit(high), F.lit(step))))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("bandwidth"), 2) / 2)
    summed = points.groupBy(*groups, "x", "bandwidth", "total").agg(F.sum(F.col("n") * kernel).alias("weight"))
    return summed.select(*groups, "x", "bandwidth", (F.col("weight") / (F.col("total") * F.col("bandwidth") * (2 * pi) ** 0.5)).alias("density"))


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed distribution of score values per model and month at 200, 205, ..., 1000."""
    scores = frames.unique_scores(Lending(spark, base_dir).risk_score.where(
        F.col("score_date").between(F.lit(frames.MONITOR_FIRST_MONTH).cast("date"), F.lit(frames.AS_OF).cast("date"))))
    return density(scores.withColumn("period_start", F.trunc("score_date", "MM")), GROUP, "score_value", 200, 1000, 5)


def auc_by_loan_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC and Gini per model within each loan type, six months pooled."""
    t = Lending(spark, base_dir)
    types = t.loan_account.select("loan_id", "application_id").join(
        t.loan_application.select("application_id", "loan_type"), "application_id", "inner").select("loan_id", "loan_type")
    outcomes = frames.score_outcomes(t).join(types, "loan_id", "inner")
    groups = ["model_id", "loan_type"]
    out = curves.auc_ks(_cum(outcomes, groups), groups)
    return out.select(*groups, F.col("n").cast("long"), F.col("n_pos").cast("long").alias("n_default"), "auc", "gini")


def approx_auc_binned(spark: SparkSession, base_dir: str, buckets: int = 1000) -> DataFrame:
    """AUC per model and month from PD rounded down into ``buckets`` equal buckets.

    Collapsing to at most ``buckets`` distinct values per group bounds the sort and window work
    independently of the score count; within-bucket pairs count half, which bounds the error.
    """
    outcomes = frames.score_outcomes(Lending(spark, base_dir))
    b = F.least(F.floor(F.col("probability_of_default").cast("double") * buckets), F.lit(buckets - 1))
    bucketed = outcomes.withColumn("pd_bucket", b)
    cum = curves.cumulate(curves.collapse(bucketed, GROUP, "pd_bucket", "actual_default"), GROUP)
    out = curves.auc_ks(cum, GROUP)
    return out.select(*GROUP, F.col("n").cast("long").alias("n_scores"), F.col("auc").alias("auc_approx"))


def _drift_population(t: Lending) -> DataFrame:
    """Applications with an application score, tagged reference (2024-07..12) or current (2025-01..06)."""
    app_scores = t.risk_score.where(F.col("application_id").isNotNull() & F.col("loan_id").isNull())
    d = F.col("score_date")
    tagged = app_scores.select(
        "application_id",
        F.when(d.between(F.lit("2024-07-01").cast("date"), F.lit("2024-12-31").cast("date")), 1)
        .when(d.between(F.lit("2025-01-01").cast("date"), F.lit("2025-06-30").cast("date")), 0).alias("is_ref"),
    ).where(F.col("is_ref").isNotNull()).distinct()
    cust = frames.current_customers(t.customer_profile).select("customer_id", "annual_income", "employment_status", "housing_status")
    apps = t.loan_application.select("application_id", "customer_id", "requested_amount", "interest_rate",
                                     "term_months", "loan_type", "loan_purpose")
    return tagged.join(apps, "application_id", "inner").join(cust, "customer_id", "left")


NUMERIC_DRIFT_FEATURES = ["requested_amount", "interest_rate", "annual_income", "term_months"]
CATEGORICAL_DRIFT_FEATURES = ["loan_type", "loan_purpose", "employment_status", "housing_status"]


def drift_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS statistic and p-value, mean / spread shift and Cohen's d of numeric application features."""
    pop = _drift_population(Lending(spark, base_dir))
    long = drift.unpivot(pop, ["application_id", "is_ref"], NUMERIC_DRIFT_FEATURES)
    return drift.numeric_drift(long).select("feature", "ks_statistic", "p_value", "mean_diff_pct", "std_diff_pct", "cohens_d")


def drift_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category shares and chi-square style score of categorical application features."""
    pop = _drift_population(Lending(spark, base_dir))
    long = drift.unpivot(pop, ["application_id", "is_ref"], CATEGORICAL_DRIFT_FEATURES, value_type="string")
    return drift.categorical_drift(long)


def training_scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift between the applications that models are prepared on and the active loans that they score."""
    t = Lending(spark, base_dir)
    active = portfolio.scoring_features(t.replacing(loan_account=t.loan_account.where(frames.is_active())))
    return drift.shared_drift(frames.frame_a(t), active.select(*portfolio.SCORING_FEATURE_VIEW_COLUMNS), exclude=["customer_id", "application_id"])


#: Inputs of the models whose drift raises alerts.
SCORED_NUMERIC = ["age", "employment_length_years", "annual_income", "loan_amount", "term_months", "interest_rate",
                  "credit_score", "delinquent_accounts", "credit_utilization"]
SCORED_TEXT = ["gender", "employment_status", "loan_type"]


def scored_feature_drift(t: Lending, reference: str, current: str) -> DataFrame:
    """``(model_id, critical_features, warning_features)``: model inputs that drifted between two months.

    Critical: p < 0.01 with Cohen's d above 0.5, or a chi-square score above 20. Warning: p < 0.01 with d above 0.2.
    """
    month = F.col("period_start")
    ref, cur = (F.lit(m).cast("date") for m in (reference, current))
    scored = frames.score_outcomes(t).where(month.isin(ref, cur)).join(production_models(t), "model_id", "left_semi").select(
        "model_id", "loan_id", (month == ref).cast("int").alias("is_ref"))
    view = portfolio.scoring_features(t).select("loan_id", *SCORED_NUMERIC, *SCORED_TEXT)
    seen, keys = scored.join(view, "loan_id"), ["model_id", "feature"]
    numbers = drift.numeric_drift(drift.unpivot(seen, ["model_id", "is_ref"], SCORED_NUMERIC), keys=keys)
    texts = drift.categorical_drift(drift.unpivot(seen, ["model_id", "is_ref"], SCORED_TEXT, value_type="string"), keys=keys)
    certain, size = F.col("p_value") < 0.01, F.col("cohens_d")
    levels = numbers.select(*keys, F.when(certain & (size > 0.5), "critical").when(certain & (size > 0.2), "warning").alias("level")).unionByName(
        texts.select(*keys, F.when(F.col("chi2") > 20, "critical").alias("level")).distinct())
    named = lambda level: F.array_sort(F.collect_list(F.when(F.col("level") == level, F.col("feature"))))
    return levels.groupBy("model_id").agg(named("critical").alias("critical_features"), named("warning").alias("warning_features"))


def monitoring_drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert per production model for the latest month from PSI, AUC and the drift of model inputs."""
    t = Lending(spark, base_dir)
    latest_month = frames.month_of(frames.AS_OF)
    alerts = monitor_periods(t).where(F.col("period_start") == F.lit(latest_month).cast("date")).select("model_id", "alert_status", "alert_message")
    none = F.array().cast("array<string>")
    both = alerts.join(scored_feature_drift(t, frames.MONITOR_FIRST_MONTH, latest_month), "model_id", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("critical_features", "warning_features")})
    critical = F.size("critical_features") > 0
    warning = ~critical & (F.size("warning_features") > 0) & (F.col("alert_status") != "Critical")
    names = lambda c: F.array_join(c, ", ")
    message = (F.when(critical, F.concat(F.lit("Critical drift in features: "), names("critical_features")))
               .when(warning, F.concat(F.lit("Significant drift in features: "), names("warning_features"))))
    return both.select(
        "model_id", F.when(critical, "Critical").when(warning, "Warning").otherwise(F.col("alert_status")).alias("alert_status"),
        F.concat_ws("; ", F.when(F.col("alert_message") != "", F.col("alert_message")), message).alias("alert_message"),
        "critical_features", "warning_features")


def monitor_look_back(t: Lending, kind: str = "monthly", n: int = 6, as_of: str = frames.AS_OF) -> DataFrame:
    """Monitoring metrics over daily, weekly or monthly look-back periods ending at ``as_of``.

    Scores are assigned to periods with one range join against the period table (``n`` rows,
    broadcast), so all periods are computed in one plan; the oldest period is the PSI reference.
    Periods without scores are listed with ``n_scores`` 0.
    """
    per = F.broadcast(frames.periods(t.spark, kind, n, as_of))
    models = production_models(t)
    scores = frames.unique_scores(t.risk_score.where(
        F.col("probability_of_default").isNotNull() & F.col("loan_id").isNotNull()))
    scores = scores.join(t.loan_account.select("loan_id").distinct(), "loan_id", "left_semi").join(
        models.select("model_id"), "model_id", "left_semi")
    scored = scores.join(per, F.col("score_date").between(F.col("period_start"), F.col("period_end")), "inner")
    dq = t.loan_delinquency.where(F.col("days_past_due") >= 90).select("loan_id", "start_date")
    hit = (scored.select("score_id", "loan_id", "period_start", "period_end")
           .join(dq, "loan_id").where(F.col("start_date").between(F.col("period_start"), F.col("period_end")))
           .select("score_id").distinct().withColumn("actual_default", F.lit(1)))
    outcomes = scored.join(hit, "score_id", "left").withColumn("actual_default", F.coalesce("actual_default", F.lit(0)))
    groups = ["model_id", "period_idx"]
    disc = curves.auc_ks(_cum(outcomes, groups), groups).select(*groups, "auc", "ks", "gini")
    stats = _period_stats(outcomes, groups)
    oldest = n - 1
    shares = psi.bin_shares(outcomes.withColumn("bin", psi.pd_bin("probability_of_default")), groups, "bin")
    parts = psi.psi_parts(shares, ["model_id"], "period_idx", oldest)
    psi_tot = psi.psi_total(parts, ["model_id"], "period_idx")
    grid = models.select("model_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("period_idx")).join(
        per, "period_idx")
    out = (grid.join(stats, groups, "left").join(disc, groups, "left").join(psi_tot, groups, "left")
           .withColumn("n_scores", F.coalesce("n_scores", F.lit(0)).cast("long")))
    return alert_columns(out)


LOOK_BACKS = {"weekly": 6, "daily": 12}


def monitor_weekly_periods(spark: SparkSession, base_dir: str, as_of: str = "2025-06-27", look_backs: dict[str, int] = LOOK_BACKS,
                           out_dir: str | None = None) -> DataFrame:
    """Monitoring metrics by week and by day up to ``as_of``, over the given number of periods of each kind.

    The newest period of each model and kind is also stored below ``out_dir``; a rerun replaces it.
    """
    t, target = Lending(spark, base_dir), run_dir(spark, "monitoring", out_dir)
    kinds = [monitor_look_back(t, kind, n, as_of).withColumn("period_type", F.lit(kind)) for kind, n in look_backs.items()]
    periods = os.path.join(target, "look_back_periods")
    reduce(DataFrame.unionByName, kinds).write.mode("overwrite").parquet(periods)
    table = spark.read.parquet(periods)
    sinks.upsert_partitions(table.where("period_idx = 0"), os.path.join(target, "look_back_records"), ["period_type", "model_id", "period_end"])
    return table.select("model_id", "period_type", *MONITOR_COLUMNS[1:])
