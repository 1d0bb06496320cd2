"""Servicing ledger replay: the running balance of each loan over its ordered payments.

A payment turns balance b into ``b - min(b, paid - min(b * r / 1200, paid))``. That is a rising,
piecewise linear map of b, and such maps can be chained without knowing b. Loans of usual size are
replayed in one pass each. The days of a very large loan are first summed up to one map per day, in
parallel; the chain of days gives the balance at the start of each, from which all days are replayed
in parallel again. Payments of a task are sorted on disk and pass by in batches.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "payment_id string, loan_id string, seq long, interest_due double, balance_after double"
DAY_SCHEMA = "loan_id string, day date, n long, loan_amount double, balances array<double>, results array<double>"
START_SCHEMA = "loan_id string, day date, balance double, seq long"


def after(balance: float, rate: float, paid: float) -> float:
    """Balance after a payment of 0 or more."""
    return balance - min(balance, paid - min(balance * rate / 1200.0, paid))


class BalanceMap:
    """The balance after a run of payments as a function of that before it, from 0 to ``top``.

    It is linear between the points (balances, results). Each payment bends it at most twice: where it
    pays off the balance, and where it no longer covers the interest.
    """

    def __init__(self, top: float):
        self.balances, self.results = [0.0, top], [0.0, top]

    def pay(self, rate: float, paid: float) -> None:
        if paid <= 0:
            return
        monthly = rate / 1200.0
        self._bend(paid / (1 + monthly))
        if monthly > 0:
            self._bend(paid / monthly)
        self.results = [after(y, rate, paid) for y in self.results]
        flat = bisect_right(self.results, 0.0) - 1
        if flat > 0:
            del self.balances[:flat], self.results[:flat]

    def _bend(self, result: float) -> None:
        """Add the point at which the map reaches ``result``, if it lies inside."""
        x, y = self.balances, self.results
        i = bisect_right(y, result)
        if 0 < i < len(y) and y[i - 1] < result:
            x.insert(i, x[i - 1] + (result - y[i - 1]) * (x[i] - x[i - 1]) / (y[i] - y[i - 1]))
            y.insert(i, result)


def _summed_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, n, amount, run = None, 0, 0.0, None
    row = lambda: pd.DataFrame({"loan_id": [key[0]], "day": [key[1]], "n": [n], "loan_amount": [amount], "balances": [run.balances], "results": [run.results]})
    for pdf in batches:
        for loan, day, top, rate, paid in zip(*(pdf[c].tolist() for c in ("loan_id", "day", "loan_amount", "interest_rate", "paid"))):
            if key != (loan, day):
                if key:
                    yield row()
                key, n, amount, run = (loan, day), 0, top, BalanceMap(top)
            n += 1
            run.pay(rate, paid)
    if key:
        yield row()


def _chained_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    loan, balance, seq = None, 0.0, 0
    for pdf in batches:
        starts = []
        for r in pdf.itertuples():
            if r.loan_id != loan:
                loan, balance, seq = r.loan_id, r.loan_amount, 0
            starts.append((loan, r.day, balance, seq))
            balance, seq = float(np.interp(balance, r.balances, r.results)), seq + r.n
        yield pd.DataFrame(starts, columns=["loan_id", "day", "balance", "seq"])


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, balance, seq = None, 0.0, 0
    for pdf in batches:
        interest, left, place = [], [], []
        for loan, day, start, before, rate, paid in zip(*(pdf[c].tolist() for c in ("loan_id", "day", "balance", "seq", "interest_rate", "paid"))):
            if (loan, day) != key:
                key, balance, seq = (loan, day), start, before
            seq += 1
            interest.append(balance * rate / 1200.0)
            balance = after(balance, rate, paid)
            left.append(balance)
            place.append(seq)
        yield pd.DataFrame({"payment_id": pdf["payment_id"], "loan_id": pdf["loan_id"], "seq": place, "interest_due": interest, "balance_after": left})


def replay(payments: DataFrame, loans: DataFrame, partitions: int | None = None, large: int = 20_000) -> DataFrame:
    """Position, interest due and balance after every payment.

    ``payments``: payment_id, loan_id, scheduled_date, payment_number, payment_amount,
    payment_status (one row per payment); ``loans``: loan_id, loan_amount (0 or more), interest_rate.
    Loans missing from ``loans`` are skipped. Missed payments and amounts that are null or negative
    leave the balance as it is. Loans with more than ``large`` payments are replayed by days.
    """
    n = partitions or int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["loan_id", "day", "scheduled_date", "payment_number", "payment_id"]
    paid = F.when(F.col("payment_status") == "Missed", 0.0).otherwise(F.greatest(F.coalesce(F.col("payment_amount").cast("double"), F.lit(0.0)), F.lit(0.0)))
    many = payments.groupBy("loan_id").count().where(F.col("count") > large).select("loan_id", F.lit(True).alias("many"))
    rows = (payments.join(loans.select("loan_id", F.col("loan_amount").cast("double"), F.col("interest_rate").cast("double")), "loan_id")
            .join(many, "loan_id", "left").withColumn("day", F.when(F.col("many"), F.coalesce("scheduled_date", F.lit("0001-01-01").cast("date")))).withColumn("paid", paid)
            .select("payment_id", *order[:4], "loan_amount", "interest_rate", "paid"))
    by_day = rows.where(F.col("day").isNotNull())
    days = by_day.repartition(n, "loan_id", "day").sortWithinPartitions(*order).mapInPandas(_summed_days, DAY_SCHEMA)
    starts = days.repartition(n, "loan_id").sortWithinPartitions("loan_id", "day").mapInPandas(_chained_days, START_SCHEMA)
    whole = rows.where(F.col("day").isNull()).select("*", F.col("loan_amount").alias("balance"), F.lit(0).cast("long").alias("seq"))
    every = whole.unionByName(by_day.join(starts, ["loan_id", "day"]))
    return every.repartition(n, "loan_id", "day").sortWithinPartitions(*order).mapInPandas(_replay, OUTPUT_SCHEMA)
