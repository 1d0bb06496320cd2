"""Reading text tables and cutting lineage through tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import run_dir


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The table ``<table>.parquet`` of ``base_dir``, a file or a folder of files."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Later steps read the written rows, so neither a lost executor nor a second use of the frame
    runs the steps before it again.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut off from the steps before it, for loops that build on it.

    It is a reliable checkpoint, or a written table where the session has no checkpoint folder.
    """
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else saved(df, "steps")


def numbered(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` and a 64-bit number that says where each row lies: its file's hash, and its place there.

    The numbers are the same whenever and wherever the files are read. Rows that do not come straight
    from Parquet files are written first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        docs = saved(docs, "rows")
    place, files, salt = docs.metadataColumn("_metadata"), docs.inputFiles(), 0
    while len({xxhash.xxh64_intdigest(f"{salt}{f}".encode(), 42) % 2**30 for f in files}) < len(files):
        salt += 1
    file = F.pmod(F.xxhash64(F.concat(F.lit(str(salt)), place["file_path"])), F.lit(2**30))
    return docs, F.coalesce(F.shiftleft(file, 33) + place["row_index"], F.lit(0).cast("long"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
