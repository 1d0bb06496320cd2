"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per codeword bit, over hashed letter n-grams,
says on which side of the bit a text lies. A text gets the language whose codeword loses least
against the classifiers' margins; when the runner-up loses about as little, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work

UNKNOWN = "und"
SLOTS = 1 << 14


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Hash slots of all 2- and 3-grams of letters, with one space between words; none without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    known = letters()[points]
    if not known.any():
        return np.empty(0, dtype=np.int64)
    keep = known.copy()
    keep[1:] |= known[:-1]
    c = np.concatenate([[0], np.where(known, points, 0)[keep], [0]]).astype(np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
    return (np.concatenate([two, three]) >> np.uint32(18)).astype(np.int64)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language. Up to five languages: every way to split them, once.

    Beyond that, of 200 random codes the one whose closest codewords lie farthest apart.
    """
    if languages <= 5:
        splits = [[(s >> i) & 1 for i in range(languages)] for s in range(1, 1 << max(languages - 1, 0))]
        return np.array(splits, dtype=int).reshape(len(splits), languages).T * 2 - 1
    bits = 10 * int(np.ceil(np.log2(languages)))
    draws = np.random.default_rng(seed).choice([-1, 1], size=(200, languages, bits))
    draws = [d for d in draws if (abs(d.sum(axis=0)) < languages).all()]
    apart = lambda d: (bits - (d @ d.T - 2 * bits * np.eye(languages)).max()) / 2
    return max(draws, key=apart)


@dataclass(frozen=True)
class Model:
    """languages, their codewords, and per n-gram slot and bit the log odds of the +1 side."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and how clearly it wins: 1 - its loss / the runner-up's loss."""
        slots = ngrams(text)
        if not len(slots) or not self.languages:
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = np.bincount(slots, minlength=SLOTS) @ self.weights / len(slots)
        loss = np.logaddexp(0, -8 * margins * self.code).sum(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(1 - loss[best] / loss[second])


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 2000) -> Model:
    """Fit the bit classifiers on at most about ``per_language`` documents of each language.

    The sample takes the documents with the lowest hash of their id, up to the value below which the
    hashes of so many are expected. Rows without a language are not
    used. Every document weighs by its number of n-grams, up to 2000 of them.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("draw"))
    share = F.least(F.lit(per_language) / F.count("*"), F.lit(1.0))
    cut = rows.groupBy("lang").agg((F.lit(-(2.0**63)) + share * 2.0**64).alias("cut"))
    sample = rows.join(F.broadcast(cut), "lang").where("draw <= cut").select("lang", "text").repartition(8)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch["lang"], batch["text"]):
                slots = ngrams(t)
                total = seen.setdefault(name, np.zeros(SLOTS))
                total += np.bincount(slots, minlength=SLOTS) * min(1.0, 2000 / max(len(slots), 1))
        yield pd.DataFrame({"lang": list(seen), "counts": list(seen.values())})

    counted = sample.mapInPandas(count, "lang string, counts array<double>").toPandas()
    languages = sorted(set(counted["lang"]))
    totals = np.array([np.sum(counted["counts"][counted["lang"] == name].to_list(), axis=0) for name in languages]).reshape(-1, SLOTS)
    shares = (totals + 0.1) / (totals + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    side = lambda sign: np.array([shares[code[:, b] == sign].mean(axis=0) for b in range(code.shape[1])]).reshape(code.shape[1], SLOTS).T
    return Model(languages, code, np.log(side(1)) - np.log(side(-1)))


def predicted(text: Column, model: Model) -> Column:
    """Struct (lang, score) for a whole text; ``und`` and 0 for null and for texts without a letter."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents on which the model is judged, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, ambiguous_below: float = 0.1) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, ambiguous) per document.

    The model learns from the documents that are not held out. Repeated rows are judged alike, other
    columns are not read, and without any labelled row every text is ``und``.
    """
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", (F.col("found.score") < ambiguous_below).alias("ambiguous"))


def with_language(docs: DataFrame, ambiguous_below: float = 0.01) -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return docs.where(predicted(F.col("text"), model)["score"] >= ambiguous_below)


def identify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all ``documents``."""
    return identify(work.read(spark, base_dir, "documents"))
