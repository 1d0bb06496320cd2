"""CSV sources with declared schemas (customer extracts delivered as headed CSV files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskspark import schemas

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    # The parser already returns null for an empty unquoted field; a null marker that never occurs
    # keeps a quoted empty string ("") as an empty string instead of turning it into null too.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with ``schema``; quoted fields may span lines. Any row that does not
    fit the schema (wrong number of fields, unparsable value) fails the read."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer profile records from CSV with the customer table's declared schema."""
    return read_csv(spark, path, schemas.CUSTOMER_PROFILE)
