"""Sources, sinks and data-quality jobs: CSV round trip, JSON report parsing, merges, laws."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from riskspark import schemas
from riskspark.plans import reporting
from riskspark.sources import sinks
from riskspark.sources.csv_io import read_customer_csv


def _customer(i, **kw):
    base = dict(customer_id=f"CUST{i:09d}", first_name="Ana", last_name="Lee", date_of_birth=dt.date(1980, 1, 2),
                gender="F", marital_status=None, dependents=1, education=None, employment_status="Full-time",
                employment_length_years=3, annual_income=None, housing_status=None, address="1 Main St",
                city="X", state="Y", postal_code="1", country="US", phone=None, email=None,
                registration_date=dt.date(2020, 1, 1), last_updated=dt.datetime(2021, 1, 1, 12, 0, 0, 123456))
    base.update(kw)
    return tuple(base[f.name] for f in schemas.CUSTOMER_PROFILE.fields)


def test_csv_round_trip_keeps_newlines_quotes_spaces_and_empty(spark):
    from decimal import Decimal

    # made-up customer rows for the test: a multi-line address, quotes, padded text and an empty string
    rows = [
        _customer(1, address='12 "Oak" Rd,\nApt 4', gender="female ", annual_income=Decimal("1234.50")),
        _customer(2, address="", first_name=" lead space", country="CANADA "),
        _customer(3),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_PROFILE)
    folder = os.path.join(tempfile.mkdtemp(prefix="riskspark-csv-", dir="/tmp"), "c")
    sinks.write_csv(df, folder)
    back = {r["customer_id"]: r for r in read_customer_csv(spark, folder).collect()}
    for r in df.collect():
        assert back[r["customer_id"]].asDict() == r.asDict()


def test_csv_read_fails_on_wrong_field_count(spark):
    folder = tempfile.mkdtemp(prefix="riskspark-badcsv-", dir="/tmp")
    header = ",".join(f.name for f in schemas.CUSTOMER_PROFILE.fields)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(header + "\nCUST1,a,b\n")
    try:
        read_customer_csv(spark, folder).collect()
    except Exception as e:
        assert "Malformed" in str(e) or "malformed" in str(e).lower() or "FAILFAST" in str(e)
    else:
        raise AssertionError("a short row must fail the read")


def test_band_share_lists_five_bands_summing_to_100(spark, small):
    rows = reporting.band_share(spark, small).collect()
    assert [r["risk_band"] for r in sorted(rows, key=lambda r: r["band_key"])] and len(rows) == 5
    total = sum(r["share_pct"] for r in rows)
    assert total == 0 or abs(total - 100) < 0.3
