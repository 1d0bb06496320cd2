"""Secrets in text: known patterns, and strings too random to be language.

Besides the patterns, a window slides over every long unbroken string. Its character counts are
updated by the character that enters and the one that leaves, and give the Shannon entropy. Windows
above the threshold of the string's character class are reported unless the string is allow-listed.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.llm.work import let

SPANS = "array<struct<start:int,end:int,kind:string>>"

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Strings long enough for a window, and the characters that are counted.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Character class, its pattern, and the bits per character from which a window of 20 counts as random.
#: Of random single-case strings 83 % of those of 32 letters reach 3.7 bits; long compound words stay below.
CLASSES = (
    ("hex", r"^[0-9a-fA-F]+$", 3.0),
    ("letters", r"^[a-z]+$|^[A-Z]?[a-z]+$|^[A-Z]+$", 3.7),
    ("mixed", r"", 3.7),
)

#: Random-looking strings that are no secrets: UUIDs, dates and counters.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_=-]+$",
)

#: Paths and names are no secrets either if each part is cased like a word or a few joined ones, and no longer than words are.
PATH = r"^/?([A-Za-z]+[/_=-])+[A-Za-z]*$"
WORD = r"^(?:[A-Z]{0,19}|[A-Z]?[a-z]{1,18}(?:[A-Z][a-z]{2,18}){0,4})$"


def places(text: Column, pattern: str) -> Column:
    """Array of (start, match) of all matches, counted in code points.

    The text between matches tells how far apart they lie.
    """
    def walk(found: Column, between: Column) -> Column:
        step = lambda seen, i: let(seen["next"] + F.length(F.get(between, i)), lambda start: F.struct(
            (start + F.length(F.get(found, i))).alias("next"), F.concat(seen["spans"], F.array(F.struct(start.alias("start"), F.get(found, i).alias("match")))).alias("spans")))
        start = F.struct(F.lit(0).alias("next"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda seen: seen["spans"])

    none = F.array().cast("array<struct<start:int,match:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) > 0, let(F.split(text, pattern, -1), lambda between: walk(f, between))).otherwise(none))


def pattern_spans(text: Column) -> Column:
    """Spans of assigned credentials of 8 or more characters, access key ids and long hex strings."""
    span = lambda kind: lambda p: F.struct(p["start"].alias("start"), (p["start"] + F.length(p["match"])).alias("end"), F.lit(kind).alias("kind"))
    assigned = F.filter(places(text, ASSIGN), lambda p: F.length(F.regexp_extract(p["match"], ASSIGN, 2)) >= 8)
    return F.concat(F.transform(assigned, span("assign")), F.transform(places(text, ACCESS), span("access")), F.transform(places(text, HEX), span("hex")))


def random_part(value: Column, threshold: Column, width: int = 20) -> Column:
    """(low, high) around all windows of ``value`` with at least ``threshold`` bits per character; else nulls.

    The entropy of a window is log2(width) - sum(n * log2(n)) / width over its character counts n.
    """
    weight = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(width + 2)))
    place = lambda i: F.when(i >= 0, F.instr(F.lit(ALPHABET), F.substring(value, i + 1, F.lit(1))) - 1).otherwise(-1)

    def slide(seen: Column, i: Column) -> Column:
        def move(enters: Column, leaves: Column) -> Column:
            counts = F.transform(seen["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            n_in, n_out = F.get(seen["counts"], enters), F.coalesce(F.get(seen["counts"], leaves), F.lit(0))
            gain = F.when(enters == leaves, 0.0).otherwise(
                F.get(weight, n_in + 1) - F.get(weight, n_in) + F.when(leaves >= 0, F.get(weight, n_out - 1) - F.get(weight, n_out)).otherwise(0.0))
            return let(seen["sum"] + gain, lambda total: F.struct(counts.alias("counts"), total.alias("sum"), *found(total)))

        def found(total: Column) -> tuple[Column, Column]:
            random = (i >= width - 1) & (F.lit(log2(width)) - total / width >= threshold)
            return F.when(random & seen["low"].isNull(), i - width + 1).otherwise(seen["low"]).alias("low"), F.when(random, i + 1).otherwise(seen["high"]).alias("high")

        return let(F.struct(place(i).alias("in"), place(i - width).alias("out")), lambda c: move(c["in"], c["out"]))

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), nothing.alias("low"), nothing.alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, slide, lambda seen: F.struct(seen["low"].alias("low"), seen["high"].alias("high")))


def entropy_spans(text: Column) -> Column:
    """Spans of random-looking strings, of kind entropy_<class>, without allow-listed strings."""
    def judged(p: Column) -> Column:
        kind, threshold = F.lit(CLASSES[-1][0]), F.lit(CLASSES[-1][2])
        for name, pattern, bits in reversed(CLASSES[:-1]):
            kind, threshold = F.when(p["match"].rlike(pattern), name).otherwise(kind), F.when(p["match"].rlike(pattern), bits).otherwise(threshold)
        return let(random_part(p["match"], threshold), lambda r: F.struct(
            (p["start"] + r["low"]).alias("start"), (p["start"] + r["high"]).alias("end"), F.concat(F.lit("entropy_"), kind).alias("kind")))

    of_words = lambda value: value.rlike(PATH) & F.forall(F.split(value, "[/_=-]"), lambda part: part.rlike(WORD))
    allowed = lambda p: p["match"].rlike("|".join(ALLOWED)) | of_words(p["match"])
    return F.filter(F.transform(F.filter(places(text, CANDIDATE), lambda p: ~allowed(p)), judged), lambda s: s["start"].isNotNull())


def joined(spans: Column) -> Column:
    """kind:start:end of all spans by start, then in the order assign, access, hex, others."""
    rank = lambda s: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, ("assign", "access", "hex"))), s["kind"]), F.lit(0)), F.lit(9))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: all spans (start, end, kind), pattern spans first.

    Positions are code points and ends are exclusive. Null texts have no spans. A column ``secrets``
    that is already there is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("secrets", F.concat(pattern_spans(whole), entropy_spans(whole)).cast(SPANS))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in all ``documents``."""
    found = scan(work.read(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: ~s["kind"].startswith("entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
