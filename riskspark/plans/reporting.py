"""Reporting datasets: stored monitoring reports, metric trends and tables, model registry
decoding, segment and band views, score summaries, the report registry and the nested
scorecard report record."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.functions import bands
from riskspark.operators import latest
from riskspark.plans import frames, monitoring
from riskspark.session import run_dir
from riskspark.sources.monitoring_json import json_object, parse_reports
from riskspark.sources.tables import Lending

TREND_METRICS = ["auc_roc", "ks_statistic", "gini_coefficient", "population_stability_index", "average_score"]
TABLE_METRICS = ["auc_roc", "ks_statistic", "gini_coefficient", "population_stability_index"]


# ---------------------------------------------------------------------------------------------
# Stored monitoring reports


def monitoring_json_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored monitoring file parsed into typed columns; unreadable files are also written
    apart (path, time, reason) below the output folder."""
    parsed = parse_reports(Lending(spark, base_dir).monitoring_files)
    bad = parsed.where(~F.col("parse_ok")).select(
        "file_path", "modified_at", F.lit("content is not one complete JSON object").alias("reason"))
    bad.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "monitoring_quarantine", out_dir), "unreadable"))
    return parsed


def _readable(t: Lending) -> DataFrame:
    return parse_reports(t.monitoring_files).where(F.col("parse_ok"))


def monitoring_json_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model (as named in the path): the newest readable report, flattened."""
    r = _readable(Lending(spark, base_dir))
    cols = ["report_date", "modified_at", "auc_roc", "ks_statistic", "population_stability_index",
            "average_score", "alert_status", "default_rate"]
    newest = latest.latest_per_key(r.select("model_id_in_path", *cols), ["model_id_in_path"],
                                   [("report_date", True), ("modified_at", True)])
    return newest.select("model_id_in_path", *cols)


def last_reports(t: Lending, n: int = 6) -> DataFrame:
    """Per model the ``n`` newest report dates (reruns: newest file), ``rank`` 1 = newest."""
    r = latest.latest_per_key(_readable(t), ["model_id_in_path", "report_date"], [("modified_at", True)])
    w = Window.partitionBy("model_id_in_path").orderBy(F.col("report_date").desc())
    return r.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def monitoring_last6(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six newest readable monitoring records per model, newest first."""
    return last_reports(Lending(spark, base_dir)).select(
        "model_id_in_path", "rank", "report_date", "auc_roc", "ks_statistic", "population_stability_index", "alert_status")


def trend(t: Lending) -> DataFrame:
    """Per model and metric: current (rank 1), previous (rank 2), change, change %, direction and
    the six newest values (nulls kept)."""
    recs = last_reports(t)
    long = recs.select(
        "model_id_in_path", "rank",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in TREND_METRICS])).alias("mv"),
    ).select("model_id_in_path", "rank", "mv.metric", "mv.value")
    g = long.groupBy("model_id_in_path", "metric").agg(
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("current"),
        F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("previous"),
        F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_vals"),
    )
    change = F.col("current") - F.col("previous")
    return g.select(
        "model_id_in_path", "metric", "current", "previous", change.alias("change"),
        F.when((F.col("previous") != 0), 100 * change / F.col("previous")).alias("change_pct"),
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "stable").alias("direction"),
        F.transform("_vals", lambda s: s["value"]).alias("values"),
    )


def performance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-versus-previous change of each monitoring metric per model."""
    return trend(Lending(spark, base_dir))


def metric_table(trend_rows: DataFrame) -> DataFrame:
    """Report table text: current value with 4 decimals and the signed change with its percent."""
    cur, chg, pct = F.col("current"), F.col("change"), F.col("change_pct")
    value_text = F.when(cur.isNull(), "N/A").otherwise(F.format_string("%.4f", cur))
    change_text = (
        F.when(F.col("previous").isNull() | chg.isNull(), "N/A")
        .when(pct.isNull(), F.concat(F.format_string("%+.2f", chg), F.lit(" (N/A)")))
        .otherwise(F.format_string("%+.2f (%+.1f%%)", chg, pct))
    )
    return trend_rows.where(F.col("metric").isin(*TABLE_METRICS)).select(
        "model_id_in_path", "metric", value_text.alias("value_text"), change_text.alias("change_text"))


def metric_comparison_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value, previous value and signed change text per model and headline metric."""
    return metric_table(trend(Lending(spark, base_dir)))


# ---------------------------------------------------------------------------------------------
# Model registry


def registry(t: Lending) -> DataFrame:
    """Registry rows with decoded features array, metrics flag, AUC, threshold and importances."""
    fv = F.try_parse_json("features_list")
    features = F.try_variant_get(fv, "$", "array<string>")
    mv, ok = json_object("performance_metrics")
    return t.risk_model.select(
        "*",
        features.alias("features"),
        ok.alias("metrics_ok"),
        F.when(ok, F.try_variant_get(mv, "$.auc_roc", "double")).alias("auc_roc"),
        F.when(ok, F.try_variant_get(mv, "$.threshold", "double")).alias("threshold"),
        F.when(ok, F.try_variant_get(mv, "$.feature_importance", "map<string,double>")).alias("feature_importance"),
    ).withColumn("n_features", F.when(F.col("features").isNotNull(), F.size("features")).cast("int"))


def model_registry_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry JSON text decoded into typed columns per model."""
    return registry(Lending(spark, base_dir)).select(
        "model_id", "model_name", "model_version", "features", "n_features", "metrics_ok", "auc_roc",
        "threshold", "feature_importance")


METRICS_STRUCT = ("struct<auc_roc:double,accuracy:double,precision:double,recall:double,f1:double,"
                  "threshold:double,feature_importance:map<string,double>>")


def _comparable(s: Column) -> Column:
    """The metrics struct with its map turned into a sorted entry array, so it can be compared."""
    return F.struct(*[s[f] for f in ["auc_roc", "accuracy", "precision", "recall", "f1", "threshold"]],
                    F.array_sort(F.map_entries(s["feature_importance"])).alias("fi"))


def json_metrics_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode stored metrics, re-encode them as JSON text and check that decoding again is lossless."""
    m = Lending(spark, base_dir).risk_model
    _, ok = json_object("performance_metrics")
    decoded = F.when(ok, F.from_json("performance_metrics", METRICS_STRUCT))
    d = m.select("model_id", decoded.alias("decoded"))
    d = d.withColumn("reencoded", F.to_json("decoded"))
    d = d.withColumn("redecoded", F.from_json("reencoded", METRICS_STRUCT))
    same = F.when(F.col("decoded").isNull() & F.col("redecoded").isNull(), True).otherwise(
        F.coalesce(_comparable(F.col("decoded")) == _comparable(F.col("redecoded")), F.lit(False)))
    return d.select("model_id", F.col("decoded.auc_roc").alias("auc_roc"), F.col("decoded.f1").alias("f1"),
                    F.col("decoded.threshold").alias("threshold"), same.alias("roundtrip_ok"))


def ranked_features(t: Lending, k: int = 15) -> DataFrame:
    """Per model the ``k`` features with the greatest stored importance (ties by name)."""
    r = registry(t).where(F.col("feature_importance").isNotNull())
    e = r.select("model_id", F.explode("feature_importance").alias("feature", "importance"))
    w = Window.partitionBy("model_id").orderBy(F.col("importance").desc(), F.col("feature"))
    return e.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "model_id", "rank", "feature", "importance")


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen most important features of every registered model."""
    return ranked_features(Lending(spark, base_dir))


def feature_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description key of every registered feature name (first key contained in the name)."""
    r = registry(Lending(spark, base_dir)).where(F.col("features").isNotNull())
    names = r.select(F.explode("features").alias("feature")).where(F.col("feature").isNotNull()).distinct()
    return names.select("feature", bands.feature_description_key("feature").alias("matched_key"))


def resolve_models(registry_df: DataFrame, refs: DataFrame) -> DataFrame:
    """Resolve each ``ref`` (model id or model name) to the newest matching registry row.

    Two equi-joins (on id and on name) replace the disjunctive join condition; the newest row is
    the greatest training_date, ties to the greater model_version.
    """
    cols = ["model_id", "model_name", "model_version", "training_date"]
    reg = registry_df.select(*cols)
    by_id = refs.join(reg.withColumn("ref", F.col("model_id")), "ref", "inner")
    by_name = refs.join(reg.withColumn("ref", F.col("model_name")), "ref", "inner")
    cand = by_id.unionByName(by_name).distinct()
    picked = cand.groupBy("ref").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("training_date"), F.col("model_version"))).alias("m"))
    return picked.select("ref", *[F.col(f"m.{c}").alias(c) for c in cols])


def model_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution of every registered model id and model name."""
    reg = Lending(spark, base_dir).risk_model
    refs = reg.select(F.col("model_id").alias("ref")).unionByName(reg.select(F.col("model_name").alias("ref"))).where(
        F.col("ref").isNotNull()).distinct()
    return resolve_models(reg, refs)


# ---------------------------------------------------------------------------------------------
# Score views


def _scores_between(t: Lending, start: str, end: str) -> DataFrame:
    d = F.col("score_date")
    return frames.unique_scores(t.risk_score.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


SCORE_RANGE = ("2024-07-01", "2025-06-30")


SCORE_DISTRIBUTION_SQL = """
SELECT risk_band, count(*) AS band_count, avg(CAST(score_value AS DOUBLE)) AS avg_score,
       min(CAST(probability_of_default AS DOUBLE)) AS min_pd
FROM (SELECT DISTINCT * FROM risk_score WHERE score_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30')
GROUP BY risk_band
"""


def score_distribution(spark: SparkSession, base_dir: str, start: str = SCORE_RANGE[0], end: str = SCORE_RANGE[1]) -> DataFrame:
    """Count, mean score and lowest PD per stored risk band over a date range."""
    s = _scores_between(Lending(spark, base_dir), start, end)
    return s.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("band_count"), F.avg(F.col("score_value").cast("double")).alias("avg_score"),
        F.min(F.col("probability_of_default").cast("double")).alias("min_pd"))


SCORING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_score),
b AS (SELECT model_id, score_date, risk_band, count(*) AS band_count FROM s GROUP BY 1, 2, 3),
d AS (SELECT model_id, score_date, count(*) AS n, avg(CAST(probability_of_default AS DOUBLE)) AS mean_pd,
             avg(CAST(score_value AS DOUBLE)) AS mean_score FROM s GROUP BY 1, 2)
SELECT b.model_id, b.score_date, b.risk_band, b.band_count, 100e0 * b.band_count / d.n AS band_pct, d.mean_pd, d.mean_score
FROM b JOIN d ON d.model_id = b.model_id AND d.score_date = b.score_date
"""


def scoring_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band shares, mean PD and mean score per model and score date."""
    s = frames.unique_scores(Lending(spark, base_dir).risk_score)
    key = ["model_id", "score_date"]
    per_band = s.groupBy(*key, "risk_band").agg(F.count(F.lit(1)).alias("band_count"))
    per_day = s.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("probability_of_default").cast("double")).alias("mean_pd"),
        F.avg(F.col("score_value").cast("double")).alias("mean_score"))
    return per_band.join(per_day, key).select(
        *key, "risk_band", "band_count", (100 * F.col("band_count") / F.col("_n")).alias("band_pct"), "mean_pd", "mean_score")


def band_share_table(scores: DataFrame, groups=()) -> DataFrame:
    """Share per PD band recomputed from PD, all five bands listed (zero when empty)."""
    s = scores.where(F.col("probability_of_default").isNotNull()).withColumn(
        "risk_band", bands.pd_band("probability_of_default", zero_is_lowest=True))
    counts = s.groupBy(*groups, "risk_band").agg(F.count(F.lit(1)).alias("band_count"))
    names = scores.sparkSession.createDataFrame([(b, i) for i, b in enumerate(schemas.PD_BANDS, 1)], "risk_band string, band_order int")
    if groups:
        keys = scores.select(*groups).distinct()
        grid = keys.select(*groups, F.explode(F.array(*[F.lit(b) for b in schemas.PD_BANDS])).alias("risk_band"))
        grid = grid.join(F.broadcast(names), "risk_band")
    else:
        grid = names
    out = grid.join(counts, [*groups, "risk_band"], "left").withColumn(
        "band_count", F.coalesce("band_count", F.lit(0)).cast("long"))
    tot = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    total = F.sum("band_count").over(tot)
    share = F.when(total > 0, F.round(100 * F.col("band_count") / total, 1)).otherwise(F.lit(0.0))
    return out.select(*groups, bands.band_key("risk_band").alias("band_key"), "risk_band", "band_count",
                      share.cast("double").alias("share_pct"), "band_order")


BAND_SHARE_SQL = """
WITH s AS (SELECT DISTINCT score_id, CAST(probability_of_default AS DOUBLE) AS p FROM risk_score
           WHERE score_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND probability_of_default IS NOT NULL),
b AS (SELECT CASE WHEN p >= 0 AND p <= 0.1 THEN 'Very Low' WHEN p > 0.1 AND p <= 0.2 THEN 'Low'
                  WHEN p > 0.2 AND p <= 0.4 THEN 'Medium' WHEN p > 0.4 AND p <= 0.6 THEN 'High'
                  WHEN p > 0.6 AND p <= 1 THEN 'Very High' END AS risk_band FROM s),
names AS (SELECT * FROM (VALUES ('Very Low'), ('Low'), ('Medium'), ('High'), ('Very High')) v(risk_band)),
c AS (SELECT n.risk_band, count(b.risk_band) AS band_count FROM names n LEFT JOIN b ON b.risk_band = n.risk_band
      GROUP BY n.risk_band),
t AS (SELECT *, sum(band_count) OVER () AS tot FROM c)
SELECT replace(lower(risk_band), ' ', '_') AS band_key, risk_band, CAST(band_count AS BIGINT) AS band_count,
       CASE WHEN tot > 0 THEN round(100e0 * band_count / tot, 1) ELSE 0e0 END AS share_pct
FROM t
"""


def band_share(spark: SparkSession, base_dir: str, start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Share of scores per risk band (recomputed from PD) for the report header."""
    s = _scores_between(Lending(spark, base_dir), start, end)
    return band_share_table(s).select("band_key", "risk_band", "band_count", "share_pct")


def segment_rows(t: Lending, start: str = SCORE_RANGE[0], end: str = SCORE_RANGE[1]) -> DataFrame:
    """Scores of the range joined to their loan and its application's loan type, with the loan's
    ever-90+ default flag."""
    s = _scores_between(t, start, end).where(F.col("loan_id").isNotNull()).drop("application_id")
    loans = t.loan_account.select("loan_id", "application_id")
    types = t.loan_application.select("application_id", "loan_type")
    defaulted = t.loan_delinquency.where(F.col("days_past_due") >= 90).select("loan_id").distinct().withColumn("_d", F.lit(1))
    return (
        s.join(loans, "loan_id", "inner")
        .join(types, "application_id", "inner")
        .join(defaulted, "loan_id", "left")
        .withColumn("defaulted", F.coalesce("_d", F.lit(0)))
        .drop("_d")
    )


def segmentation(t: Lending) -> DataFrame:
    rows = segment_rows(t)
    return rows.groupBy("loan_type", "risk_band").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("score_value").cast("double")).alias("avg_score"),
        (100 * F.sum("defaulted").cast("double") / F.count(F.lit(1))).alias("default_rate"),
    )


SEGMENTATION_BY_TYPE_BAND_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_score
           WHERE score_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND loan_id IS NOT NULL),
d AS (SELECT DISTINCT loan_id FROM loan_delinquency WHERE days_past_due >= 90),
r AS (SELECT a.loan_type, s.risk_band, s.score_value, CASE WHEN d.loan_id IS NULL THEN 0 ELSE 1 END AS dflt
      FROM s JOIN loan_account l ON l.loan_id = s.loan_id
      JOIN loan_application a ON a.application_id = l.application_id
      LEFT JOIN d ON d.loan_id = s.loan_id)
SELECT loan_type, risk_band, count(*) AS customer_count, avg(CAST(score_value AS DOUBLE)) AS avg_score,
       100e0 * sum(dflt) / count(*) AS default_rate
FROM r GROUP BY 1, 2
"""


def segmentation_by_type_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores, mean score and default rate per loan type and stored risk band."""
    return segmentation(Lending(spark, base_dir))


SEGMENT_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_score
           WHERE score_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND loan_id IS NOT NULL),
d AS (SELECT DISTINCT loan_id FROM loan_delinquency WHERE days_past_due >= 90),
r AS (SELECT a.loan_type, s.risk_band, s.score_value, CASE WHEN d.loan_id IS NULL THEN 0 ELSE 1 END AS dflt
      FROM s JOIN loan_account l ON l.loan_id = s.loan_id
      JOIN loan_application a ON a.application_id = l.application_id
      LEFT JOIN d ON d.loan_id = s.loan_id),
g AS (SELECT loan_type, risk_band, count(*) AS customer_count, avg(CAST(score_value AS DOUBLE)) AS avg_score,
             100e0 * sum(dflt) / count(*) AS default_rate FROM r GROUP BY 1, 2),
w AS (SELECT loan_type, avg(CAST(score_value AS DOUBLE)) AS weighted_avg_score FROM r GROUP BY 1)
SELECT g.loan_type, CAST(sum(g.customer_count) AS BIGINT) AS total_count, round(avg(g.avg_score), 1) AS avg_score,
       round(avg(g.default_rate), 2) AS default_rate, max(w.weighted_avg_score) AS weighted_avg_score
FROM g JOIN w ON w.loan_type = g.loan_type GROUP BY g.loan_type
"""


def segment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan type: total count and unweighted means over its band rows, plus the weighted mean."""
    t = Lending(spark, base_dir)
    seg = segmentation(t).groupBy("loan_type").agg(
        F.sum("customer_count").cast("long").alias("total_count"),
        F.round(F.avg("avg_score"), 1).alias("avg_score"),
        F.round(F.avg("default_rate"), 2).alias("default_rate"))
    weighted = segment_rows(t).groupBy("loan_type").agg(F.avg(F.col("score_value").cast("double")).alias("weighted_avg_score"))
    return seg.join(weighted, "loan_type", "left")


SEGMENT_BAND_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_score
           WHERE score_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND loan_id IS NOT NULL),
d AS (SELECT DISTINCT loan_id FROM loan_delinquency WHERE days_past_due >= 90),
r AS (SELECT a.loan_type, s.risk_band, s.score_value, CASE WHEN d.loan_id IS NULL THEN 0 ELSE 1 END AS dflt
      FROM s JOIN loan_account l ON l.loan_id = s.loan_id
      JOIN loan_application a ON a.application_id = l.application_id
      LEFT JOIN d ON d.loan_id = s.loan_id),
c AS (SELECT loan_type,
             count(*) FILTER (WHERE risk_band = 'Very Low') AS n0,
             count(*) FILTER (WHERE risk_band = 'Low') AS n1,
             count(*) FILTER (WHERE risk_band = 'Medium') AS n2,
             count(*) FILTER (WHERE risk_band = 'High') AS n3,
             count(*) FILTER (WHERE risk_band = 'Very High') AS n4,
             count(*) FILTER (WHERE risk_band IN ('Very Low', 'Low', 'Medium', 'High', 'Very High')) AS tot
      FROM r GROUP BY loan_type)
SELECT loan_type,
       CASE WHEN tot > 0 THEN 100e0 * n0 / tot ELSE 0e0 END AS very_low_pct,
       CASE WHEN tot > 0 THEN 100e0 * n1 / tot ELSE 0e0 END AS low_pct,
       CASE WHEN tot > 0 THEN 100e0 * n2 / tot ELSE 0e0 END AS medium_pct,
       CASE WHEN tot > 0 THEN 100e0 * n3 / tot ELSE 0e0 END AS high_pct,
       CASE WHEN tot > 0 THEN 100e0 * n4 / tot ELSE 0e0 END AS very_high_pct
FROM c
"""


def segment_band_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan type by the five risk bands: row percentages of score counts, zeros filled."""
    rows = segment_rows(Lending(spark, base_dir))
    p = rows.groupBy("loan_type").pivot("risk_band", schemas.PD_BANDS).agg(F.count(F.lit(1)))
    names = {b: _band_key(b) for b in schemas.PD_BANDS}
    total = sum(F.coalesce(F.col(f"`{b}`"), F.lit(0)) for b in schemas.PD_BANDS)
    cols = [
        F.when(total > 0, 100.0 * F.coalesce(F.col(f"`{b}`"), F.lit(0)) / total).otherwise(F.lit(0.0)).alias(f"{names[b]}_pct")
        for b in schemas.PD_BANDS
    ]
    return p.select("loan_type", *cols)


def _band_key(band: str) -> str:
    return band.lower().replace(" ", "_")


# ---------------------------------------------------------------------------------------------
# Report registry and the scorecard report record


def report_rows(models: DataFrame, report_date: str, period_start: str, period_end: str,
                report_type: str = "scorecard", report_format: str = "html") -> DataFrame:
    """Registry rows of generated reports, one per model, with a deterministic report_id."""
    rd = F.lit(report_date).cast("date")
    rid = F.sha2(F.concat_ws("|", F.col("model_id"), F.lit(report_type), rd.cast("string")), 256)
    return models.select(
        F.concat_ws("-", F.substring(rid, 1, 8), F.substring(rid, 9, 4), F.substring(rid, 13, 4),
                    F.substring(rid, 17, 4), F.substring(rid, 21, 12)).alias("report_id"),
        "model_id", F.lit("Credit Risk Scorecard").alias("report_name"), F.lit(report_type).alias("report_type"),
        rd.alias("report_date"), F.lit(period_start).cast("date").alias("period_start"),
        F.lit(period_end).cast("date").alias("period_end"), F.lit(report_format).alias("report_format"),
        F.lit("system").alias("created_by"),
    )


def append_reports(rows: DataFrame, table: str) -> None:
    """Upsert report registry rows: each (report_type, report_date, model_id) partition is replaced."""
    (rows.repartition("report_type", "report_date", "model_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_type", "report_date", "model_id").parquet(table))


REPORT_COLUMNS = ["report_id", "model_id", "report_name", "report_type", "report_date", "period_start",
                  "period_end", "report_format", "created_by"]


def report_registry_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the scorecard report of every production model; a rerun replaces the rows."""
    t = Lending(spark, base_dir)
    models = t.risk_model.where(bands.is_status("status", "Production")).select("model_id").distinct()
    table = os.path.join(run_dir(spark, "report_registry", out_dir), "scorecard_report")
    append_reports(report_rows(models, frames.AS_OF, "2025-01-01", frames.AS_OF), table)
    return spark.read.parquet(table).select(*REPORT_COLUMNS)


def scorecard_report(t: Lending, target: str, as_of: str = frames.AS_OF, months: int = frames.MONITOR_MONTHS) -> DataFrame:
    """Build, store and register one nested report record per production model.

    Sections: title, summary, header figures of the latest month, band shares, metric table with
    previous values, stability table, described top features, loan-type segments and the PSI verdict.
    """
    first, month = frames.month_of(as_of, 1 - months), frames.month_of(as_of)
    this_month = F.col("period_start") == F.lit(month).cast("date")
    models = t.risk_model.where(bands.is_status("status", "Production")).select(
        "model_id", "model_name", F.concat(F.lit("Scorecard report: "), "model_name", F.lit(" v"), "model_version").alias("report_title")
    ).dropDuplicates(["model_id"])
    mon = monitoring.with_summary(monitoring.monitor_periods(t, first, months).where(this_month))
    header = mon.select(
        "model_id", F.col("summary").alias("executive_summary"), F.struct(
            F.col("n_scores").alias("total_scores"), F.round("avg_score", 1).alias("average_score"),
            F.round(100 * F.col("default_rate"), 1).alias("default_rate_pct"), F.round("auc", 4).alias("auc_roc"),
            F.round("psi", 4).alias("psi"), "alert_status").alias("header"),
        F.col("stability").alias("psi_verdict"),
    )
    listed = lambda rows, name, *fields: rows.groupBy("model_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))
    shares = listed(band_share_table(_scores_between(t, month, as_of), ["model_id"]), "band_shares",
                    "band_order", "band_key", "risk_band", "band_count", "share_pct")
    table = listed(metric_table(trend(t)).withColumnRenamed("model_id_in_path", "model_id"), "metric_table", "metric", "value_text", "change_text")
    bins = monitoring.psi_table(t, first, months).where(this_month).select(
        "model_id", F.format_string("%.1f-%.1f", "bin_low", "bin_high").alias("range"), (100 * F.col("ref_share")).alias("reference"),
        (100 * F.col("cur_share")).alias("current"), F.col("psi_part").alias("psi"))
    tops = listed(ranked_features(t), "_ranked", "rank", F.col("feature").alias("name"), "importance", bands.feature_sentence("feature").alias("description"))
    features = tops.select("model_id", F.transform("_ranked", lambda f: F.struct(f["name"].alias("name"), f["importance"].alias("importance"), f["description"].alias("description"))).alias("features"))
    by_type = segment_rows(t).groupBy("model_id", "loan_type").agg(
        F.count(F.lit(1)).alias("total_count"), F.round(F.avg(F.col("score_value").cast("double")), 1).alias("avg_score"),
        F.round(100 * F.avg(F.col("defaulted").cast("double")), 2).alias("default_rate"))
    segments = listed(by_type, "segments", "loan_type", "total_count", "avg_score", "default_rate")
    report = models
    for section in (header, shares, table, listed(bins, "psi_table", "range", "reference", "current", "psi"), features, segments):
        report = report.join(section, "model_id", "left")
    report = report.withColumns({
        "psi_table": F.coalesce("psi_table", F.array().cast(PSI_TABLE)), "features": F.coalesce("features", F.array().cast(FEATURES)),
        "report_date": F.lit(as_of).cast("date")})
    records = os.path.join(target, "records")
    report.write.mode("overwrite").parquet(records)
    append_reports(report_rows(models.select("model_id"), as_of, first, as_of), os.path.join(target, "scorecard_report"))
    return t.spark.read.parquet(records)


PSI_TABLE = "array<struct<range:string,reference:double,current:double,psi:double>>"
FEATURES = "array<struct<name:string,importance:double,description:string>>"


def scorecard_report_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scorecard report records of all production models, as stored."""
    return scorecard_report(Lending(spark, base_dir), run_dir(spark, "scorecard_report", out_dir))


def report_detail_record(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title, summary, stability table and described features of the stored report records."""
    return scorecard_report_dataset(spark, base_dir, out_dir).select("model_id", "report_title", "executive_summary", "psi_table", "features")


STATUS_REPORT = """
SELECT status, count(*) AS n_applications, CAST(sum(requested_amount) AS DECIMAL(25,2)) AS requested_total
FROM {applications}
WHERE (:loan_type IS NULL OR loan_type = :loan_type)
  AND (:start_date IS NULL OR application_date >= :start_date)
  AND (:end_date IS NULL OR application_date <= :end_date)
GROUP BY status
"""
NO_LIMITS = {"loan_type": None, "start_date": None, "end_date": None}
STATUS_RUNS = {
    "all": NO_LIMITS,
    "since": NO_LIMITS | {"start_date": dt.date(2025, 1, 1)},
    "type": {"loan_type": "Auto", "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 12, 31)},
    "quoted": NO_LIMITS | {"loan_type": "Auto' OR '1'='1"},
}


def status_report(applications: DataFrame, values: dict) -> DataFrame:
    """Applications by status under named values; null doesn't restrict, and a missing name fails.

    The values are bound to the query as data and never become part of its text.
    """
    return applications.sparkSession.sql(STATUS_REPORT, args=values, applications=applications)


def named_value_report(spark: SparkSession, base_dir: str, runs: dict[str, dict] = STATUS_RUNS) -> DataFrame:
    """The status report once for each named set of values."""
    applications = Lending(spark, base_dir).loan_application
    return reduce(DataFrame.unionByName, [status_report(applications, v).select(F.lit(run).alias("run"), "*") for run, v in runs.items()])
