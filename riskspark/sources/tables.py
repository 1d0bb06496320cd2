"""Reading the raw lending tables: one Parquet file (or folder) per table, declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskspark import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (``<name>.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one lending table with its declared schema (no inference)."""
    if name not in schemas.TABLES:
        raise KeyError(f"unknown lending table {name!r}")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Lending:
    """Lazy accessor for the lending tables below one folder: ``Lending(spark, d).risk_score``."""

    def __init__(self, spark: SparkSession, base_dir: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.replaced = replaced or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self.replaced[name] if name in self.replaced else read_table(self.spark, self.base_dir, name)

    def replacing(self, **tables: DataFrame) -> Lending:
        """The same tables with some of them taken from elsewhere."""
        return Lending(self.spark, self.base_dir, self.replaced | tables)


def existing_tables(spark: SparkSession, base_dir: str) -> list[str]:
    """Names of the raw lending tables present below ``base_dir`` (setup check)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [n for n in schemas.RAW_TABLES if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, n)))]
