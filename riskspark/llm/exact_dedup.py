"""Exact de-duplication as a stream over disk-backed state that never expires.

Every document is reduced to a digest of its text without white space. A stream keeps one state row
per digest in RocksDB: the identifier of the document that stays, where its row is found, and the
number of copies. New folders of digests can be streamed into the same state later. Texts that share
a digest are compared by their whole bytes before any of them is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.session import run_dir

#: State on disk, without space set aside in advance: each partition has a small store of its own.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for c in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c))
    return text


def remember(folder: str, state_dir: str, spark: SparkSession) -> DataFrame:
    """Stream a folder of digests into the state at ``state_dir`` and return the whole state.

    The state is (key, best, copies). best is the smallest (less, no_id, doc_id, at) of a key: the
    longest original text, then the smallest id, then the first place. A stopped stream goes on from
    ``state_dir``, files that it has read are not read again, and no key is ever forgotten.
    """
    before = {k: spark.conf.get(k, None) for k in STATE}
    for k, v in STATE.items():
        spark.conf.set(k, v)
    try:
        arriving = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
        groups = arriving.groupBy("key").agg(F.min(F.struct("less", "no_id", "doc_id", "at")).alias("best"), F.count("*").alias("copies"))
        groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(state_dir)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return state.select("key.key", F.col("value.min").alias("best"), F.col("value.count").alias("copies"))


def decide(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", key_digits: int = 64) -> tuple[DataFrame, DataFrame]:
    """``docs`` (as they can be read again) and a decision per row of them.

    Decisions are (at, doc_id, keep_id, group_size, kept, text_sha256). Texts are equal when they are
    identical without white space; null counts as empty. Of equal texts the row with the most code
    points stays, then the smallest id (rows without an id come last), then the first in the files,
    so of repeated rows one stays. ``key_digits`` hex digits of the digest make the state's key; when
    different texts meet under one key, they are told apart by their whole bytes.
    """
    spark = docs.sparkSession
    docs, at = work.numbered(docs)
    clean = without_space(F.col(text))
    digest = F.sha2(clean, 256)
    folder = run_dir(spark, "llm/digests")
    docs.select(
        F.substring(digest, 1, key_digits).alias("key"), (-F.length(F.coalesce(F.col(text), F.lit("")))).alias("less"), F.col(doc_id).isNull().alias("no_id"),
        F.col(doc_id).alias("doc_id"), at.alias("at"), digest.alias("sha256")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = work.saved(remember(folder, run_dir(spark, "llm/dedup-state"), spark), "groups")

    hits = rows.join(groups.where("copies > 1"), "key").select("key", "at")
    texts = docs.select(at.alias("at"), clean.alias("clean")).join(hits, "at")
    mixed = work.saved(texts.groupBy("key").agg(F.min("clean").alias("low"), F.max("clean").alias("high")).where("low != high").select("key"), "mixed-keys")
    found = rows.join(groups, "key")
    if not mixed.isEmpty():
        apart = texts.join(mixed, "key", "left_semi").join(rows.drop("key"), "at")
        regrouped = apart.groupBy("clean").agg(F.min(F.struct("less", "no_id", "doc_id", "at")).alias("best"), F.count("*").alias("copies"))
        found = found.join(mixed, "key", "left_anti").unionByName(apart.join(regrouped, "clean").select(found.columns))
    return docs, found.select(
        "at", "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), (F.col("at") == F.col("best.at")).alias("kept"), F.col("sha256").alias("text_sha256"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    columns = docs.columns
    docs, decisions = decide(docs, doc_id, text)
    _, at = work.numbered(docs)
    dropped = decisions.where("not kept").select(F.col("at").alias("__at"))
    return docs.withColumn("__at", at).join(dropped, "__at", "left_anti").select(columns)


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every row of ``documents``, with group size and digest."""
    return decide(work.read(spark, base_dir, "documents"))[1].drop("at")
