"""Scoring loans by the points cards of registered models."""

from __future__ import annotations

import os
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskspark.functions import bands
from riskspark.operators import latest
from riskspark.plans import frames, portfolio
from riskspark.session import run_dir
from riskspark.sources import sinks
from riskspark.sources.tables import Lending

BASE = "Base Points"


def _matched_points(view: DataFrame, characteristic: str, entries: list[Row], worth: Callable[[Row], float | Decimal] = lambda e: float(e.points)) -> Column:
    """Points (or other ``worth``) of the first entry that fits a loan, or null: texts match exactly,
    numbers above the lower and up to the upper bound, where a missing bound is open."""
    if characteristic not in view.columns:
        return F.lit(None).cast("double")
    value, is_text = F.col(characteristic), dict(view.dtypes)[characteristic] == "string"

    def fits(e: Row) -> Column:
        if is_text:
            return value == F.lit(e.attribute)
        bounds = [value > F.lit(e.lower_bound)] * (e.lower_bound is not None) + [value <= F.lit(e.upper_bound)] * (e.upper_bound is not None)
        return reduce(Column.__and__, bounds, value.isNotNull())

    return F.coalesce(*[F.when(fits(e), F.lit(worth(e))) for e in sorted(entries, key=lambda e: e.entry_id)])


def card_points(view: DataFrame, card: list[Row]) -> tuple[Column, Column]:
    """Score of a loan in ``view`` on one card, and the number of characteristics that match.

    A characteristic without a match gives the plain mean of its points.
    """
    by_name: dict[str, list[Row]] = {}
    for e in card:
        by_name.setdefault(e.characteristic, []).append(e)
    score = F.lit(float(sum(e.points for e in by_name.pop(BASE, []))))
    n_matched = F.lit(0)
    for name, entries in sorted(by_name.items()):
        points = _matched_points(view, name, entries)
        score = score + F.coalesce(points, F.lit(float(sum(e.points for e in entries)) / len(entries)))
        n_matched = n_matched + points.isNotNull().cast("int")
    return score, n_matched


def production_cards(t: Lending) -> dict[str, list[Row]]:
    """Entries of the points card of every production model that has one."""
    production = t.risk_model.where(bands.is_status("status", "Production")).select("model_id")
    cards: dict[str, list[Row]] = {}
    for e in t.model_scorecard.join(production, "model_id", "left_semi").collect():
        cards.setdefault(e.model_id, []).append(e)
    return cards


def score_by_model_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan on the points card of every production model, next to the model's latest stored score.

    A card is a small fitted model, so it becomes part of the query instead of being joined.
    """
    t = Lending(spark, base_dir)
    cards = production_cards(t)
    view = portfolio.scoring_features(t).select(*portfolio.SCORING_FEATURE_VIEW_COLUMNS)
    scored = [F.struct(F.lit(m).alias("model_id"), score.alias("points_score"), n.alias("n_matched"))
              for m, (score, n) in ((m, card_points(view, card)) for m, card in sorted(cards.items()))]
    kind = "array<struct<model_id:string,points_score:double,n_matched:int>>"
    points = view.select("loan_id", F.inline(F.array(*scored).cast(kind)))
    stored = latest.latest_per_key(
        frames.unique_scores(t.risk_score.where(F.col("loan_id").isNotNull() & F.col("model_id").isin(*cards))).select(
            "model_id", "loan_id", "score_date", "score_id", F.col("score_value").cast("double").alias("model_score")),
        ["model_id", "loan_id"], [("score_date", True), ("score_id", False)])
    return points.join(stored, ["model_id", "loan_id"], "left").select(
        "model_id", "loan_id", "points_score", "n_matched", "model_score", (F.col("points_score") - F.col("model_score")).alias("score_gap"))


REASON = "struct<minus:decimal(9,2),characteristic:string,value:string>"


def card_reasons(view: DataFrame, card: list[Row], most: int = 4) -> Column:
    """Array of ``REASON``: the characteristics that cost a loan most points against the best entry, greatest first.

    ``minus`` is the negative number of points lost. Characteristics without a match are no reasons.
    """
    by_name: dict[str, list[Row]] = {}
    for e in card:
        by_name.setdefault(e.characteristic, []).append(e)
    found = [F.array().cast(f"array<{REASON}>")]
    for name, entries in by_name.items():
        if name != BASE and name in view.columns:
            best = max(e.points for e in entries)
            minus = _matched_points(view, name, entries, lambda e: e.points - best)
            found.append(F.array(F.struct(minus, F.lit(name), F.col(name).cast("string")).cast(REASON)))
    lost = F.filter(F.concat(*found), lambda r: F.coalesce(r["minus"] < 0, F.lit(False)))
    return F.slice(F.array_sort(lost), 1, most)


def score_reason_codes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to four reasons behind the points score of every loan and production model.

    They are stored per loan as a JSON list in ``score_factors``, and the result is read from there.
    """
    t = Lending(spark, base_dir)
    view = portfolio.scoring_features(t).select(*portfolio.SCORING_FEATURE_VIEW_COLUMNS)
    per_card = [F.struct(F.lit(m).alias("model_id"), card_reasons(view, card).alias("reasons")) for m, card in sorted(production_cards(t).items())]
    reasons = view.select("loan_id", F.inline(F.array(*per_card).cast(f"array<struct<model_id:string,reasons:array<{REASON}>>>")))
    factor = lambda r: F.struct(r["characteristic"].alias("feature"), r["value"].alias("value"), r["minus"].alias("impact"))
    stored = reasons.select("model_id", "loan_id", F.to_json(F.transform("reasons", factor)).alias("score_factors"))
    path = os.path.join(run_dir(spark, "reason_codes", out_dir), "score_factors")
    sinks.upsert_partitions(stored, path, ["model_id"])
    listed = F.from_json("score_factors", "array<struct<feature:string,value:string,impact:decimal(9,2)>>")
    rows = spark.read.schema(stored.schema).parquet(path).select("model_id", "loan_id", F.posexplode(listed).alias("at", "r"))
    return rows.select("model_id", "loan_id", (F.col("at") + 1).alias("reason_rank"), F.col("r.feature").alias("characteristic"), "r.value", (-F.col("r.impact")).cast("decimal(9,2)").alias("points_lost"))
