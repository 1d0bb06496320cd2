"""Near-duplicates by SimHash, searched with the generalised pigeonhole principle.

If two 64-bit fingerprints differ in at most d bits, and the bits are split into parts with
thresholds t that satisfy sum(t + 1) = d + 1, then they differ in at most t bits within some part.
Bits that tend to agree share a part. Thresholds are allocated by dynamic programming over the
number of candidates that bit statistics of the whole corpus lead one to expect. Every fingerprint
is then looked up, per part, under all keys within the part's threshold, and candidates are verified
on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.llm.components import components

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over word shingles, repeats included, as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space. Texts of fewer words are one shingle; texts
    without words have fingerprint 0. A bit is set when more than half of the XXH64 hashes set it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of whole texts; null counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def agreement(points: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["point"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        if n:
            yield pd.DataFrame({"i": np.repeat(np.arange(BITS), BITS), "j": np.tile(np.arange(BITS), BITS), "both": both.ravel().astype("int64"), "n": n})

    sums = points.select("point").mapInPandas(count, "i int, j int, both long, n long").groupBy("i", "j").sum("both", "n").toPandas()
    both = np.zeros((BITS, BITS))
    both[sums["i"], sums["j"]] = sums["sum(both)"]
    return int(sums["sum(n)"].max()) if len(sums) else 0, both


def parts_of(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into ``parts`` groups of about equal size; each group gathers the most correlated bits left."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: tie[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: tie[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def expected_work(n: int, both: np.ndarray, group: list[int], threshold: int) -> float:
    """Rows looked up plus pairs expected to meet when ``group`` is searched within ``threshold`` bits."""
    if threshold < 0:
        return 0.0
    p = np.diag(both)[group] / max(n, 1)
    near = np.zeros(threshold + 2)
    near[0] = 1.0
    for differ in 2 * p * (1 - p):
        near[1:] = near[1:] * (1 - differ) + near[:-1] * differ
        near[0] *= 1 - differ
    return n * sum(comb(len(group), k) for k in range(threshold + 1)) + n * n / 2 * near[: threshold + 1].sum()


def allocate(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts and their thresholds with the least expected work, over all numbers of parts."""
    plans = []
    for parts in range(1, distance + 2):
        best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in parts_of(n, both, parts):
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, plan) in best.items():
                for units in range(min(distance + 1 - used, 3) + 1):
                    total = cost + expected_work(n, both, group, units - 1)
                    if used + units not in grown or total < grown[used + units][0]:
                        grown[used + units] = (total, [*plan, (group, units - 1)] if units else plan)
            best = grown
        if distance + 1 in best:
            plans.append(best[distance + 1])
    return min(plans, key=lambda x: x[0])[1]


def linked(keys: np.ndarray, points: np.ndarray, reps: np.ndarray, distance: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``keys``, all points (unsigned) that chains of links connect.

    Runs of up to ``small`` rows are compared in pairs. In longer ones a search goes out from each point
    over those not yet reached, so a dense group gives one link per member, not one per pair.
    """
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    run, length = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    a, b = [], []
    for step in range(1, min(small, sizes.max(initial=0))):
        i = np.flatnonzero((run[step:] == run[:-step]) & (length[step:] <= small))
        i = i[np.bitwise_count(points[i] ^ points[i + step]) <= distance]
        a.append(reps[i])
        b.append(reps[i + step])
    for k in np.flatnonzero(sizes > small):
        left = np.arange(starts[k], starts[k] + sizes[k])
        reached: list[int] = []
        while len(left):
            at = reached.pop() if reached else left[0]
            if not len(reached) and at == left[0]:
                left = left[1:]
            close = np.bitwise_count(points[left] ^ points[at]) <= distance
            a.append(np.full(close.sum(), reps[at]))
            b.append(reps[left[close]])
            reached += left[close].tolist()
            left = left[~close]
    return np.concatenate([*a, reps[:0]]), np.concatenate([*b, reps[:0]])


def links(points: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between rows of ``points`` (point, rep) that join all points within ``distance`` bits."""
    plan = allocate(*agreement(points), distance)
    probes = []
    for k, (group, threshold) in enumerate(plan):
        mask = sum(1 << b for b in group)
        flips = [sum(1 << b for b in bits) for size in range(threshold + 1) for bits in combinations(group, size)]
        probes += [(k, mask, flip) for flip in flips]
    signed = lambda x: int(np.uint64(x).astype(np.int64))
    tries = F.array(*(F.struct(F.lit(k).alias("part"), F.lit(signed(mask)).alias("mask"), F.lit(signed(flip)).alias("flip")) for k, mask, flip in probes))
    tried = points.select("point", "rep", F.explode(tries).alias("t")).select(
        F.col("t.part").alias("part"), F.col("point").bitwiseAND(F.col("t.mask")).bitwiseXOR(F.col("t.flip")).alias("key"), "point", "rep")
    meeting = tried.repartition("part", "key").sortWithinPartitions("part", "key")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            last = batch[["part", "key"]].to_numpy()
            open_from = int(np.flatnonzero((last != last[-1]).any(axis=1))[-1]) + 1 if (last != last[-1]).any() else 0
            if not open_from and (not held or (held[-1][["part", "key"]].to_numpy()[-1] == last[-1]).all()):
                held.append(batch)  # one key fills the whole batch
                continue
            yield found(pd.concat([*held, batch[:open_from]]))
            held = [batch[open_from:]]
        if held:
            yield found(pd.concat(held))

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(rows[["part", "key"]].to_numpy(), rows["point"].to_numpy().view("u8"), rows["rep"].to_numpy(), distance)
        return pd.DataFrame({"a": a, "b": b})

    kind = points.schema["rep"].dataType.simpleString()
    return meeting.mapInPandas(search, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, distance: int = 3, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; fingerprint as 16 hex digits.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; component_id is
    the smallest id that links lead to, itself included. Ids are integers. Rows without an id get a
    fingerprint and the component of equal or linked texts, null if no row of it has an id. Null texts
    count as empty, and repeated rows are alike.
    """
    rows = work.saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("point")), "fingerprints")
    points = work.saved(rows.where("doc_id is not null").groupBy("point").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    found = components(links(points, distance))
    named = points.join(found, F.col("rep") == F.col("node"), "left").select("point", F.coalesce("component", "rep").alias("component_id"))
    return rows.join(named, "point", "left").select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows without an id stay.
    """
    dropped = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of all ``documents``."""
    return near_duplicates(work.read(spark, base_dir, "documents"))
