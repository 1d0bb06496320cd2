"""Sinks: idempotent partition upserts, versioned snapshots for merged tables, CSV and JSON files.

Without a table format that supports MERGE, two patterns keep reruns safe:

* partition upsert – rows are written with dynamic partition overwrite on their natural key, so a
  rerun replaces exactly the partitions it produced (scores per model and date, monitoring records,
  report registry rows);
* snapshots – a merged table (current customers) is rewritten as a new numbered snapshot folder
  computed from the previous snapshot plus the batch; readers take the newest complete snapshot.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def upsert_partitions(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` below ``path`` partitioned by ``keys``, replacing only the partitions present."""
    (df.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).format(fmt).save(path))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete snapshots (with a ``_SUCCESS`` marker) below ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    ids = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        m = re.fullmatch(SNAPSHOT_PREFIX + r"(\d+)", name)
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    ids = snapshot_ids(spark, path)
    if not ids:
        return None
    return spark.read.parquet(os.path.join(path, f"{SNAPSHOT_PREFIX}{ids[-1]:08d}"))


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot below ``path`` and return its folder."""
    ids = snapshot_ids(df.sparkSession, path)
    target = os.path.join(path, f"{SNAPSHOT_PREFIX}{(ids[-1] + 1 if ids else 1):08d}")
    df.write.mode("errorifexists").parquet(target)
    return target


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV: fields quoted when needed, quotes doubled, nulls empty, ISO dates and times."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, one object per row."""
    df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, replacing it if it is there."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)
