"""Feature preparation on the application frame: typing, cleaning, winsorising, engineering,
splitting, binning, weight of evidence, information value and the points scorecard.

The application frame ("frame A") is every application joined to its customer's latest version.
Fitting steps aggregate once over all features in long form; fitted results (edges, WoE maps) are
small and are applied with broadcast joins or literal expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.functions import bands
from riskspark.functions.finance import safe_ratio
from riskspark.operators import binning, latest, profile, split, woe
from riskspark.plans import frames
from riskspark.session import run_dir
from riskspark.sources.tables import Lending

TYPE_EXCLUDE = ["application_id", "customer_id", "status"]
CLEAN_NUMERIC = ["annual_income", "dependents", "employment_length_years", "approval_score"]
CLEAN_TEXT = ["gender", "marital_status", "education", "housing_status", "loan_purpose"]
WINSOR_COLUMNS = ["requested_amount", "interest_rate", "annual_income", "employment_length_years"]
BIN_FEATURES = ["requested_amount", "interest_rate", "annual_income", "age"]
UNIFORM_FEATURES = ["requested_amount", "interest_rate", "annual_income"]
CATEGORICAL_FEATURES = ["loan_type", "loan_purpose", "gender", "marital_status", "education",
                        "employment_status", "housing_status"]
WOE_FEATURES = [f + "_binned" for f in BIN_FEATURES] + CATEGORICAL_FEATURES


def frame_a(t: Lending) -> DataFrame:
    """Applications with their customer's latest version and ``age`` in calendar years at application."""
    return frames.frame_a(t).withColumn("age", bands.year_age("date_of_birth", "application_date"))


def feature_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """binary / categorical / numerical per candidate column of the application frame."""
    a = frames.frame_a(Lending(spark, base_dir))
    cols = [c for c in a.columns if c not in TYPE_EXCLUDE]
    numeric = set(profile.numeric_columns(a))
    counts = profile.distinct_counts(a, cols)
    names = spark.createDataFrame([(c, c in numeric) for c in cols], "column_name string, is_numeric boolean")
    out = names.join(counts, "column_name", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("long"))
    return out.select("column_name", "n_distinct", profile.feature_type(F.col("n_distinct"), F.col("is_numeric")).alias("feature_type"))


def clean_fill_values(a: DataFrame) -> DataFrame:
    """``(column_name, fill_value, kind)``: medians of numeric and modes of text columns."""
    med = profile.medians(a, CLEAN_NUMERIC).select(
        "column_name", profile.plain_number_text(F.col("median")).alias("fill_value"), F.lit("numeric").alias("kind"))
    mod = profile.modes(a, CLEAN_TEXT).select("column_name", F.col("mode").alias("fill_value"), F.lit("text").alias("kind"))
    return med.unionByName(mod)


def filled(a: DataFrame, fit_on: DataFrame) -> DataFrame:
    """``a`` with nulls filled by the medians and most frequent values of ``fit_on``.

    Filled numeric columns are doubles, since a median may lie between two whole numbers.
    """
    medians = {r["column_name"]: r["median"] for r in profile.medians(fit_on, CLEAN_NUMERIC).collect()}
    modes = {r["column_name"]: r["mode"] for r in profile.modes(fit_on, CLEAN_TEXT).collect()}
    return a.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in CLEAN_NUMERIC}
                         | {c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast("string")) for c in CLEAN_TEXT})


def clean_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill value and number of filled nulls per cleaned column; a column without any value fills none."""
    a = latest.drop_repeats(frames.frame_a(Lending(spark, base_dir)))
    fills = clean_fill_values(a)
    nulls = profile.null_counts(a, CLEAN_NUMERIC + CLEAN_TEXT)
    filled = F.when(F.col("fill_value").isNotNull(), F.col("null_count")).otherwise(0)
    return fills.join(nulls, "column_name", "right").select("column_name", "fill_value", filled.cast("long").alias("n_filled"))


def winsorize_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """1st / 99th percentile of each cleaned numeric column and how many values each clip moves."""
    a = latest.drop_repeats(frames.frame_a(Lending(spark, base_dir)))
    clean = filled(a, a)
    q = profile.percentiles_long(clean, WINSOR_COLUMNS, [0.01, 0.99]).select(
        "column_name", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p99"))
    bounds = {r["column_name"]: (r["p01"], r["p99"]) for r in q.collect()}
    aggs = []
    for c in WINSOR_COLUMNS:
        lo, hi = bounds.get(c, (None, None))
        v = F.col(c).cast("double")
        aggs.append(F.sum((v < F.lit(lo)).cast("long")).alias(f"lo_{c}"))
        aggs.append(F.sum((v > F.lit(hi)).cast("long")).alias(f"hi_{c}"))
    counts = clean.agg(*aggs)
    stacked = ", ".join(f"'{c}', `lo_{c}`, `hi_{c}`" for c in WINSOR_COLUMNS)
    counts = counts.selectExpr(f"stack({len(WINSOR_COLUMNS)}, {stacked}) AS (column_name, n_clipped_low, n_clipped_high)")
    return q.join(counts, "column_name").select(
        "column_name", "p01", "p99",
        F.coalesce("n_clipped_low", F.lit(0)).cast("long").alias("n_clipped_low"),
        F.coalesce("n_clipped_high", F.lit(0)).cast("long").alias("n_clipped_high"))


def winsorize(df: DataFrame, columns, fit_on: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip each column to its ``lower`` / ``upper`` percentiles in ``fit_on``."""
    q = {r["column_name"]: r["q"] for r in profile.percentiles_long(fit_on, columns, [lower, upper]).collect()}
    return df.withColumns({
        c: F.least(F.greatest(F.col(c).cast("double"), F.lit(q[c][0])), F.lit(q[c][1])) for c in columns if c in q
    })


def _squared(c: str):
    return F.pow(F.col(c).cast("double"), 2)


def engineered(t: Lending) -> DataFrame:
    """Frame A with the as-of bureau report and the engineered credit features."""
    a = frames.frame_a(t)
    reports = t.credit_bureau_data.select("customer_id", "report_id", "report_date", "credit_score",
                                          "total_balance", "total_credit_limit", "delinquent_accounts")
    a = latest.asof_latest(a, reports, "customer_id", "application_date", "report_date", "report_id")
    age = bands.year_age("date_of_birth", "application_date")
    util = safe_ratio("total_balance", "total_credit_limit", default=0.0)
    return a.withColumns({
        "age": age,
        "utilization_ratio": util,
    }).withColumns({
        "age_group": bands.age_group("age"),
        "score_util_interaction": F.col("credit_score").cast("double") * (1 - F.col("utilization_ratio")),
        "requested_amount_squared": _squared("requested_amount"),
        "annual_income_squared": _squared("annual_income"),
        "age_squared": _squared("age"),
    })


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utilisation, age group, score-utilisation interaction and squared terms per application."""
    return engineered(Lending(spark, base_dir)).select(
        "application_id", "age", "utilization_ratio", "age_group", "score_util_interaction",
        "requested_amount_squared", "annual_income_squared", "age_squared")


def split_frame(t: Lending, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Frame A with ``rejection_flag`` and an exact stratified 80/20 ``split``."""
    a = frame_a(t).withColumn("rejection_flag", frames.rejection_flag())
    return split.stratified_split(a, "application_id", "rejection_flag", test_size, seed)


def stratified_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the train and test sets and return their row counts per class."""
    target = run_dir(spark, "split", out_dir)
    s = split_frame(Lending(spark, base_dir))
    s.write.mode("overwrite").partitionBy("split").parquet(target)
    stored = spark.read.parquet(target)
    return stored.groupBy("split", "rejection_flag").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "split", F.col("rejection_flag").cast("int"), "n_rows")


def quantile_bin_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile edges (duplicates dropped) of the numeric application features."""
    return binning.quantile_edges(frame_a(Lending(spark, base_dir)), BIN_FEATURES)


def uniform_bin_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins between each feature's minimum and maximum."""
    return binning.uniform_edges(frame_a(Lending(spark, base_dir)), UNIFORM_FEATURES)


def binned_frame(t: Lending, fit_on: DataFrame | None = None) -> DataFrame:
    """Frame A with ``rejection_flag`` and the ``*_binned`` labels under decile edges fitted on
    ``fit_on`` (default: frame A itself)."""
    a = frame_a(t).withColumn("rejection_flag", frames.rejection_flag())
    edges = binning.fitted_edges(binning.quantile_edges(fit_on if fit_on is not None else a, BIN_FEATURES))
    return binning.bin_labels(a, edges)


def apply_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-closed decile labels of four numeric features per application."""
    return binned_frame(Lending(spark, base_dir)).select("application_id", *[f + "_binned" for f in BIN_FEATURES])


def woe_iv(t: Lending) -> DataFrame:
    return woe.woe_table(binned_frame(t), WOE_FEATURES, "rejection_flag")


def woe_iv_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE per attribute and IV per feature against rejection."""
    return woe_iv(Lending(spark, base_dir))


def woe_chart_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE of each attribute in the order in which a chart shows it.

    Attributes of a feature are ordered as numbers when all of them are numbers, bins by their number,
    and all others as text.
    """
    frame = binned_frame(Lending(spark, base_dir))
    table = woe.woe_table(frame, [*WOE_FEATURES, "term_months", "dependents"], "rejection_flag")
    text = F.when(F.col("feature").isin(*[f + "_binned" for f in BIN_FEATURES]), F.substring_index("attribute", "_", -1)).otherwise(F.col("attribute"))
    number = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), text.try_cast("double"))
    all_numbers = F.min(F.col("number").isNotNull()).over(Window.partitionBy("feature"))
    ordered = table.withColumn("number", number).withColumn("number", F.when(all_numbers, F.col("number")))
    place = F.row_number().over(Window.partitionBy("feature").orderBy("number", "attribute"))
    return ordered.select("feature", "attribute", place.cast("int").alias("position"), "woe", "iv")


def _ranked_iv(t: Lending) -> DataFrame:
    iv = woe.iv_table(woe_iv(t))
    w = Window.orderBy(F.col("iv").desc(), F.col("feature"))
    return iv.withColumn("rank", F.row_number().over(w).cast("int"))


def iv_ranking_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features by information value with their strength label (the table has one row per feature)."""
    return _ranked_iv(Lending(spark, base_dir)).select("feature", "iv", bands.iv_strength("iv").alias("strength"), "rank")


def _coefficients(iv: DataFrame) -> DataFrame:
    """Demonstration coefficients of the points scorecard: minus the feature's IV."""
    return iv.withColumn("coefficient", -F.col("iv"))


def iv_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """IV times absolute coefficient per feature."""
    iv = _coefficients(woe.iv_table(woe_iv(Lending(spark, base_dir))))
    return iv.select("feature", "iv", "coefficient", (F.col("iv") * F.abs("coefficient")).alias("importance"))


def scorecard_table(t: Lending) -> DataFrame:
    table = woe_iv(t)
    return woe.scorecard(_coefficients(woe.iv_table(table)), table, intercept=0.5)


def scorecard_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base points row plus points of every (feature, attribute)."""
    return scorecard_table(Lending(spark, base_dir))


def score_by_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total scorecard points per application: base plus the points of each matched attribute."""
    t = Lending(spark, base_dir)
    card = scorecard_table(t)
    base = card.where(F.col("characteristic") == "Base Points").select(F.col("points").alias("base"))
    attrs = card.where(F.col("characteristic") != "Base Points").select(
        F.col("characteristic").alias("feature"), "attribute", "points")
    apps = binned_frame(t)
    long = woe.attributes_long(apps, ["application_id"], WOE_FEATURES)
    matched = long.join(attrs, ["feature", "attribute"], "inner").groupBy("application_id").agg(
        F.sum("points").alias("pts"), F.count(F.lit(1)).cast("int").alias("n_matched"))
    base_pts = base.collect()[0]["base"]
    return apps.select("application_id").join(matched, "application_id", "left").select(
        "application_id",
        (F.lit(base_pts) + F.coalesce("pts", F.lit(0.0))).alias("total_points"),
        F.coalesce("n_matched", F.lit(0)).cast("int").alias("n_matched"))


WOE_TRANSFORM_FEATURES = ["loan_type", "gender", "employment_status", "age_binned", "annual_income_binned"]


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE-encoded features of every application, with the WoE map fitted on the train split."""
    t = Lending(spark, base_dir)
    binned = binned_frame(t)
    sp = split.stratified_split(binned, "application_id", "rejection_flag")
    table = woe.woe_table(sp.where(F.col("split") == "train"), WOE_FEATURES, "rejection_flag")
    out = woe.woe_transform(binned, table, WOE_TRANSFORM_FEATURES)
    return out.select("application_id", *[f + "_woe" for f in WOE_TRANSFORM_FEATURES])


def preprocess(t: Lending, target: str) -> DataFrame:
    """Preprocess job: applications + customers -> dedup -> stratified split -> fill, clip outliers,
    engineer, decile bins and WoE, all fitted on the training rows -> encoded sets.

    Writes train / test sets, their WoE-encoded versions and the scorecard below ``target``; returns the scorecard.
    """
    spark = t.spark
    a = latest.drop_repeats(frames.frame_a(t)).withColumn("rejection_flag", frames.rejection_flag())
    sp = split.stratified_split(a, "application_id", "rejection_flag")
    is_train = F.col("split") == "train"
    sp = filled(sp, sp.where(is_train))
    sp = winsorize(sp, WINSOR_COLUMNS, sp.where(is_train)).withColumn("age", bands.year_age("date_of_birth", "application_date"))
    sp = sp.withColumns({
        "age_group": bands.age_group("age"),
        "requested_amount_squared": F.pow(F.col("requested_amount").cast("double"), 2),
        "interest_rate_squared": F.pow(F.col("interest_rate").cast("double"), 2),
        "annual_income_squared": F.pow(F.col("annual_income").cast("double"), 2),
        "age_squared": F.pow(F.col("age").cast("double"), 2),
    })
    sp.write.mode("overwrite").partitionBy("split").parquet(os.path.join(target, "split"))
    sp = spark.read.parquet(os.path.join(target, "split"))
    edges = binning.fitted_edges(binning.quantile_edges(sp.where(is_train), BIN_FEATURES))
    binned = binning.bin_labels(sp, edges)
    table = woe.woe_table(binned.where(is_train), WOE_FEATURES, "rejection_flag")
    encoded = woe.woe_transform(binned, table, WOE_FEATURES)
    encoded.write.mode("overwrite").partitionBy("split").parquet(os.path.join(target, "woe"))
    card = woe.scorecard(_coefficients(woe.iv_table(table)), table)
    card.write.mode("overwrite").parquet(os.path.join(target, "scorecard"))
    return spark.read.parquet(os.path.join(target, "scorecard"))


def preprocess_default_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scorecard of the preprocess job over all applications (see ``preprocess``)."""
    return preprocess(Lending(spark, base_dir), run_dir(spark, "preprocess_default", out_dir))


def preprocess_full_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Preprocess job, full query: approved applications with their customer, every bureau report
    dated on or before the application and every payment of the application (one row per
    combination, as the query defines). The joined frame is written as a table and returned."""
    t = Lending(spark, base_dir)
    apps = t.loan_application.where(bands.is_status("status", "Approved")).select(
        "application_id", "customer_id", "application_date", "loan_type", "requested_amount", "status")
    cust = frames.current_customers(t.customer_profile).select("customer_id", "annual_income", "employment_status")
    reports = t.credit_bureau_data.select(
        F.col("customer_id").alias("_rc"), F.col("report_date").alias("_rd"), "report_id", "credit_score")
    pays = latest.drop_repeats(t.payment_history.select("payment_id", "application_id", "payment_status"), "payment_id")
    pays = pays.withColumnRenamed("application_id", "_pa")
    joined = (
        apps.join(cust, "customer_id", "left")
        .join(reports, (F.col("_rc") == F.col("customer_id")) & (F.col("_rd") <= F.col("application_date")), "left")
        .join(pays, F.col("_pa") == F.col("application_id"), "left")
    )
    out = joined.select(
        "application_id", "customer_id", "application_date", "loan_type", "requested_amount", "annual_income",
        "employment_status", "report_id", "credit_score", "payment_id", "payment_status",
        frames.rejection_flag().alias("rejection_flag"),
        F.when(F.col("payment_status").isin(*schemas.DELINQUENT_PAYMENT_STATUSES), 1).otherwise(0).cast("int").alias("delinquency_flag"),
    )
    target = run_dir(spark, "preprocess_full", out_dir)
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
