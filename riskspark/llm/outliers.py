"""Quality rules for documents: fixed limits first, then documents unlike all others of their kind.

Each document is a vector of transformed statistics. For every language and source, the minimum
covariance determinant tells where the vectors of ordinary documents lie: of all subsets that hold
three quarters of the documents, the one with the least spread. Junk may make up the rest without
moving it. Documents at a great Mahalanobis distance from that subset are rejected.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.llm import work
from riskspark.llm.work import let
from riskspark.operators.ranks import bucket_of

BLANKS = " \t\n\x0b\x0c\r"
SYMBOL, CAPITAL, MARK = "[#*$%&|<>]", "[A-Z]", "[.,;:!?]"

#: Entries of ``vector``.
STATISTICS = 4

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def how_many(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def words_of(text: Column) -> Column:
    return let(F.btrim(text, F.lit(BLANKS)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words that lie in a window of ``size`` words which the text holds more than once.

    Windows are compared by a 64-bit hash within their text.
    """
    last = F.size(words) - size
    window = lambda i: F.struct(F.xxhash64(*(F.get(words, i + j) for j in range(size))).alias("said"), i.alias("at"))
    same = lambda a, b: F.coalesce(a["said"] == b["said"], F.lit(False))
    twice = lambda sorted_: F.filter(sorted_, lambda w, k: same(F.get(sorted_, k - 1), w) | same(F.get(sorted_, k + 1), w))
    new = lambda at: F.transform(at, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - i, F.lit(size))))
    found = let(F.sort_array(F.transform(F.sequence(F.lit(0), last), window)), twice)
    covered = let(F.sort_array(F.transform(found, lambda w: w["at"])), lambda at: F.aggregate(new(at), F.lit(0), add))
    return F.when(last >= 1, covered).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""), lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def statistics(text: Column) -> Column:
    """Struct of counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        how_many(text, SYMBOL).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"), repeated_words(words).alias("n_repeat_words"),
        how_many(text, CAPITAL).alias("n_capitals"), how_many(text, MARK).alias("n_marks")))


def vector(s: Column) -> Column:
    """Word length, symbols, capitals and punctuation marks of a text, on scales of even noise.

    Shares of rare things vary more the more there are; their square roots do not. Repetition is left
    to the fixed limits, since a repeated line makes up much of a short sound text.
    """
    share = lambda count, of: F.sqrt((s[count] + 0.375) / s[of])
    return F.array(F.log(s["word_chars"] / s["n_words"]), share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_marks", "n_words"))


def chi_square(share: float, p: int) -> float:
    """The value that ``share`` of squared distances in ``p`` dimensions do not exceed (Wilson-Hilferty)."""
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(share) * (2 / (9 * p)) ** 0.5) ** 3


def with_kind(rows: DataFrame, by: tuple[str, ...], min_rows: int) -> DataFrame:
    """``rows`` with the group whose documents each is compared with, null if there are too few of any.

    Groups of fewer than ``min_rows`` rows are put together along all columns of ``by`` but the last,
    then all but the last two, and so on.
    """
    rows = rows.withColumn("kind", F.lit(None).cast("string"))
    for n in range(len(by), -1, -1):
        name = F.to_json(F.struct(F.lit(n).alias("columns"), *by[:n]))
        large = rows.where("kind is null").groupBy(name.alias("name")).count().where(F.col("count") >= min_rows).select("name")
        rows = rows.join(large, F.col("kind").isNull() & (name == large["name"]), "left").withColumn("kind", F.coalesce("kind", "name")).drop("name")
    return rows


def fitted(moments: DataFrame, p: int, least_spread: float) -> DataFrame:
    """Per kind, from sums over a subset: its mean, the inverse factor of its covariance, and log_det.

    moments: kind, n, s0.. (sums) and q0_0.. (sums of products). The rows of the inverse factor times a
    difference from the mean give numbers whose squares add up to the squared Mahalanobis distance.
    ``least_spread`` is added to every deviation, so a statistic without variation has a scale as well.
    """
    mean = lambda i: F.col(f"s{i}") / F.col("n")
    steps = []
    for i in range(p):
        for j in range(i + 1):
            cov = F.col(f"q{j}_{i}") / F.col("n") - mean(i) * mean(j)
            rest = reduce(lambda c, k: c - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}"), range(j), cov)
            steps.append((F.sqrt(F.greatest(rest, F.lit(0.0)) + least_spread**2) if i == j else rest / F.col(f"l{j}_{j}")).alias(f"l{i}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            value = reduce(lambda c, k: c - F.col(f"l{i}_{k}") * F.col(f"m{k}_{j}"), range(j, i), F.lit(float(i == j)))
            steps.append((value / F.col(f"l{i}_{i}")).alias(f"m{i}_{j}"))
    factor = F.array(*(F.array(*(F.col(f"m{i}_{j}") for j in range(i + 1))) for i in range(p)))
    return moments.select("*", *steps).select("kind", F.array(*map(mean, range(p))).alias("mean"), factor.alias("factor"), reduce(add, (2 * F.log(f"l{i}_{i}") for i in range(p))).alias("log_det"))


def squared_distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean`` under ``factor``."""
    from_mean = [F.col("x")[j] - F.col("mean")[j] for j in range(p)]
    along = [reduce(add, (F.col("factor")[i][j] * from_mean[j] for j in range(i + 1))) for i in range(p)]
    return reduce(add, (a * a for a in along))


def with_fit(rows: DataFrame, fit: DataFrame, p: int, parts: int = 64) -> DataFrame:
    """``rows`` of kinds that have a fit, with their squared distance from it.

    Each kind is dealt to ``parts`` parts, so no task needs all of a large one.
    """
    dealt = fit.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("part", F.pmod(F.hash("x"), F.lit(parts))).join(dealt, ["kind", "part"]).withColumn("distance", squared_distance(p)).drop("part")


def nearest_share(rows: DataFrame, fit: DataFrame, p: int, share: float) -> DataFrame:
    """Sums over the ``share`` of each kind's rows that lie nearest to its fit, and how far they reach.

    Rows are added up by narrow rings of distance first, so no task needs a whole kind.
    """
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(p)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"q{i}_{j}") for i, j in combinations_with_replacement(range(p), 2)]
    rings = with_fit(rows, fit, p).groupBy("kind", bucket_of(F.col("distance")).alias("ring")).agg(
        F.count("*").alias("n"), F.max("distance").alias("reach"), *sums, *products)
    kind = Window.partitionBy("kind")
    rings = rings.withColumn("all", F.sum("n").over(kind)).withColumn("before", F.sum("n").over(kind.orderBy("ring")) - F.col("n"))
    inside = rings.where(F.col("before") < share * F.col("all"))
    return inside.groupBy("kind").agg(F.max("reach").alias("reach"), *(F.sum(c).alias(c) for c in rings.columns if c[0] in "nsq"))


def robust_fit(rows: DataFrame, p: int, share: float = 0.75, least_spread: float = 0.03, tolerance: float = 1e-3) -> DataFrame:
    """Minimum covariance determinant of each kind: (kind, mean, factor, scale).

    rows: kind and x, an array of ``p`` numbers. Starts from medians and quartiles. Then the nearest
    ``share`` of the rows gives a new mean and covariance, whose determinant is smaller, until no
    determinant falls any more. scale brings squared distances to those of normally distributed rows;
    outliers among the rows make it somewhat larger, so distances err on the side of keeping.
    """
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"p{i}") for i in range(p)]
    width = lambda i: F.greatest((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.35, F.lit(least_spread))
    start = F.array(*(F.array(*(F.lit(0.0) for _ in range(i)), 1 / width(i)) for i in range(p)))
    fit = work.settled(rows.groupBy("kind").agg(*quartiles).select(
        "kind", F.array(*(F.col(f"p{i}")[1] for i in range(p))).alias("mean"), start.alias("factor"), F.lit(float("inf")).alias("log_det")))
    while True:
        new = fitted(nearest_share(rows, fit, p, share), p, least_spread)
        old = fit.select("kind", *(F.col(c).alias(f"old_{c}") for c in ("mean", "factor", "log_det")))
        falls = F.col("log_det") < F.col("old_log_det") - tolerance
        both = work.settled(new.join(old, "kind").withColumn("falls", falls))
        fit = both.select("kind", *(F.when(F.col("falls"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in ("mean", "factor", "log_det")))
        if both.where("falls").isEmpty():
            break
    reach = nearest_share(rows, fit, p, share).select("kind", (F.col("reach") / chi_square(share, p)).alias("scale"))
    return fit.join(reach, "kind").select("kind", "mean", "factor", "scale")


def judge(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, min_rows: int = 200, tail: float = 1e-9,
          doc_id: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Statistics and verdict per document: (doc_id, n_words, ..., base_failed, distance, kept).

    A document fails the fixed limits with fewer than ``min_words`` words, or if more than
    ``max_repeated`` percent of them repeat. Of the others, those are rejected whose squared distance
    from the documents of their language and source is one that ``tail`` of normal ones would exceed.
    Kinds with fewer than ``min_rows`` such documents are judged together with others of the language,
    then with all; if those are too few as well, distance is null and nothing more is rejected.

    Null texts are empty, and null languages and sources make up kinds of their own. Repeated rows are
    judged alike. Other columns are not read.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), *by, statistics(F.col(text)).alias("s"))
    failed = (F.col("s.n_words") < min_words) | (100 * F.col("s.n_repeat_words") > max_repeated * F.col("s.n_words"))
    found = work.saved(found.withColumn("base_failed", failed).withColumn("x", F.when(~failed, vector(F.col("s")))), "statistics")
    passed = work.saved(with_kind(found.where("not base_failed"), by, min_rows), "vectors")
    fit = robust_fit(passed.where("kind is not null").select("kind", "x"), STATISTICS)
    fitted_rows = with_fit(passed, fit, STATISTICS).withColumn("distance", F.col("distance") / F.col("scale"))
    others = passed.where("kind is null").unionByName(found.where("base_failed"), allowMissingColumns=True).withColumn("distance", F.lit(None).cast("double"))
    rows = reduce(DataFrame.unionByName, (part.select("doc_id", "s", "base_failed", "distance") for part in (fitted_rows, others)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(1 - tail, STATISTICS))
    return rows.select("doc_id", *(F.col(f"s.{c}") for c in BASE), "base_failed", "distance", kept.alias("kept"))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict on all ``documents``."""
    return judge(work.read(spark, base_dir, "documents"))
