"""Removal of every byte inside a long string that occurs twice, by a distributed merge sort of suffixes.

Two equal strings of ``length`` bytes agree on where the smallest hash among their first ``window``
short substrings lies. Anchors whose whole surroundings are equal are counted by a digest, however
many copies there are. Only one suffix for each different surroundings is sorted, and only where its
first bytes are met in others too. Tasks sort their suffixes into runs and send them front-coded: each
suffix as the length that it shares with the one before, and the rest. Receiving tasks merge the runs,
one long prefix at a time, in a loser tree that keeps the known common prefixes and never compares them
again. Suffixes that share the prefix end up side by side, and the strings around their anchors are told
apart there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.llm.words import pieces

BASE = 0x9E3779B97F4A7C15
GRAM = 16

#: An anchor: hash of the bytes that all its strings share from it on, digest of its surroundings, row and place.
ANCHOR = "key long, low long, high long, row long, at long"

#: A front-coded suffix: its anchor's key, bytes shared with the suffix before it in the run and the rest; the same
#: for the bytes left of the anchor, read backwards; then whether its surroundings have copies, the row, and the first
#: and last string start.
SUFFIX = "key long, run long, place int, shared int, rest binary, shared_left int, rest_left binary, copied boolean, row long, first int, last int"
FIELDS = SUFFIX.replace(",", "").split()[::2]


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, dtype=np.uint64)])


def anchors(data: np.ndarray, ends: np.ndarray, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Anchors of the joined texts ``data``: (anchor, first, last, key).

    ends holds for each byte the end of its text. first and last are the starts of the strings of
    ``length`` bytes that the anchor stands for; key is a hash of the bytes that all of them share
    from the anchor on.
    """
    n = len(data)
    none = np.empty(0, dtype=np.int64)
    if n < length:
        return none, none, none, none
    gram, step = data.astype(np.uint64) + np.uint64(1), 1
    while step < GRAM:
        gram = gram[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + gram[step:]
        step *= 2
    gram *= np.uint64(0xD6E8FEB86659FD93)
    low = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    step = 1
    while 2 * step <= window:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[: len(low) - (window - step)], low[window - step :])
    start = np.flatnonzero(np.arange(n - length + 1) + length <= ends[: n - length + 1])
    if not len(start):
        return none, none, none, none
    at = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)])
    anchor, first, last = at[new], start[new], start[np.r_[new[1:] - 1, len(at) - 1]]
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(n))]
    key = (sums[anchor + length - window + 1] - sums[anchor]) * powers(n, pow(BASE, -1, 1 << 64))[anchor]
    return anchor, first, last, ((key ^ (key >> np.uint64(29))) * np.uint64(BASE)).view(np.int64)


def find_anchors(length: int, window: int):
    """Task function: texts (row, text) to their anchors, ``at`` being packed as in ``places``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, texts in pieces(batch.column(1)):
                texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
                offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                anchor, first, last, key = anchors(data, np.repeat(offsets[1:], np.diff(offsets)), length, window)
                text = np.searchsorted(offsets, first, side="right") - 1
                at = (first - offsets[text] << 24) + (anchor - first << 12) + (last - first)
                around = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), (last + length).tolist())]
                low, high = np.frombuffer(b"".join(around), dtype=np.int64).reshape(-1, 2).T.copy()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, low, high, rows[begin + text], at)], names=ANCHOR.replace(",", "").split()[::2])

    return find


def places(at: int) -> tuple[int, int, int]:
    """Anchor, first and last string start of a packed anchor: 12 bits hold each distance from the first."""
    first = at >> 24
    return first + (at >> 12 & 0xFFF), first, first + (at & 0xFFF)


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def sorted_run(suffixes: list[tuple], run: int) -> pa.RecordBatch:
    """Suffixes (key, right, left, copied, row, first, last) as a front-coded run, sorted within each key."""
    suffixes.sort()
    coded, before, right, left = [], None, b"", b""
    for place, (key, r, l, *where) in enumerate(suffixes):
        same, same_left = (shared(right, r), shared(left, l)) if key == before else (0, 0)
        coded.append((key, run, place, same, r[same:], same_left, l[same_left:], *where))
        before, right, left = key, r, l
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    columns = zip(*coded) if coded else [[]] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, SUFFIX.replace(",", "").split()[1::2])], names=FIELDS)


def cut_runs(length: int, run_bytes: int = 32 << 20):
    """Task function: (row, doc_id, text, anchors) to sorted runs of about ``run_bytes``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size, suffixes = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for row, _, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for a in found:
                    anchor, first, last = places(a["at"])
                    right, left = data[anchor : last + length], data[first:anchor][::-1]
                    suffixes.append((a["key"], right, left, a["copied"], row, first, last))
                    size += len(right) + len(left)
                if size > run_bytes:
                    yield sorted_run(suffixes, run)
                    run, size, suffixes = run + 1, 0, []
        yield sorted_run(suffixes, run)

    return cut


def merged(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """All suffixes of sorted ``runs`` in order, each with the length shared with the one before.

    Every head and every loser knows the prefix that it shares with the suffix put out last. Of two, the
    one that shares more comes first; only when both share equally much are bytes compared, after it.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(r, None) for r in runs] + [None] * (width - len(runs))
    known = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (a, b) if heads[b] is None else (b, a)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        same = shared(x, y, known[a])
        winner, loser = (a, b) if x[same : same + 1] <= y[same : same + 1] else (b, a)
        known[loser] = same
        return winner, loser

    losers, round_ = [0] * width, list(range(width))
    node = width // 2
    while len(round_) > 1:
        matches = [play(round_[i], round_[i + 1]) for i in range(0, len(round_), 2)]
        losers[node : node + len(matches)] = [loser for _, loser in matches]
        round_, node = [winner for winner, _ in matches], node // 2
    best = round_[0]
    while heads[best] is not None:
        yield known[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], None)
        known[best] = heads[best][0] if heads[best] else 0
        node = (width + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def decoded(run: Iterator[tuple]) -> Iterator[tuple[int, bytes, tuple]]:
    """Suffixes of a front-coded run: (shared, right, (left, copied, row, first, last))."""
    right = left = b""
    for _, _, _, same, rest, same_left, rest_left, *where in run:
        right, left = right[:same] + rest, left[:same_left] + rest_left
        yield same, right, (left, *where)


def repeated_strings(group: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Covered stretches (row, start, end) of different surroundings (right, left, copied, row, first, last) of one prefix.

    Every string of ``length`` bytes around the anchor is hashed and counted over the group. Surroundings
    that have copies are covered as a whole anyway, so they only count for the others.
    """
    if len(group) < 2:
        return
    hashes = []
    for right, left, *_ in group:
        data = np.frombuffer(left[::-1] + right, dtype=np.uint8)
        sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * POWERS[: len(data)])]
        hashes.append((sums[length:] - sums[: len(sums) - length]) * INVERSE[: len(sums) - length])
    _, which, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    twice, end = count[which] > 1, 0
    for (_, _, copied, row, first, _), strings in zip(group, hashes):
        begin, end = end, end + len(strings)
        if not copied and len(hit := np.flatnonzero(twice[begin:end])):
            yield row, first + int(hit[0]), first + int(hit[-1]) + length


POWERS, INVERSE = powers(1 << 11), powers(1 << 11, pow(BASE, -1, 1 << 64))


def merge_runs(length: int, window: int):
    """Task function: runs, sorted by key, run and place, to covered stretches (row, start, end)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        for _, same_key in groupby(records(batches), key=lambda r: r[0]):
            runs = [decoded(iter(list(own))) for _, own in groupby(same_key, key=lambda r: r[1])]
            group: list[tuple] = []
            for same, right, where in merged(runs):
                if same < length - window + 1 and group:
                    yield from repeated_strings(group, length)
                    group = []
                group.append((right, *where))
            yield from repeated_strings(group, length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = stretches(batches)
        while some := [x for _, x in zip(range(50_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), (pa.int64(), pa.int32(), pa.int32()))], names=["row", "start", "end"])

    return merge


def without(text: Column, covered: Column) -> Column:
    """Struct (n_bytes, n_removed, n_spans, kept) of a text without its ``covered`` stretches."""

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        result = []
        for data, found in zip(texts.cast(pa.binary()).to_pylist(), stretches.to_pylist()):
            data, end, removed, spans, kept = data or b"", 0, 0, 0, []
            for s in sorted(found or (), key=lambda s: s["start"]):
                if s["start"] > end or not spans:
                    kept.append(data[end : s["start"]])
                    spans, end = spans + 1, s["start"]
                removed, end = removed + max(0, s["end"] - end), max(end, s["end"])
            result.append((len(data), removed, spans, b"".join([*kept, data[end:]])))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*result) if result else [[]] * 4, kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut(text, covered)


def split_copies(found: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Stretches (row, start, end) around anchors that have copies, and the anchors to compare (row, key, at, copied).

    Of equal surroundings one anchor is compared, and only if others share its key.
    """
    content = ["key", "low", "high"]
    distinct = work.saved(found.groupBy(*content).agg((F.count("*") > 1).alias("copied"), F.min(F.struct("row", "at")).alias("one")), "surroundings")
    first = F.shiftright("at", 24)
    whole = found.join(distinct.where("copied").select(*content), content).select("row", first.cast("int").alias("start"), (first + F.col("at").bitwiseAND(0xFFF) + length).cast("int").alias("end"))
    several = distinct.groupBy("key").count().where("count > 1").select("key")
    return whole, distinct.join(several, "key").select("one.row", "key", "one.at", "copied")


def remove_repeats(docs: DataFrame, length: int = 400, window: int = 256, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row: texts without what occurs twice anywhere.

    A byte is removed when a string of ``length`` bytes that covers it also starts at another place, in
    the same text or another. Texts are UTF-8 bytes, so ``kept`` is binary. n_spans counts the removed
    stretches. Nulls are empty texts; of repeated rows and equal texts nothing long stays, as each repeats
    the other. Other columns are not read. ``window`` is at most length - 16 and 4000.
    """
    docs, row = work.numbered(docs)
    docs = docs.select(row.alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = work.saved(docs.select("row", "text").mapInArrow(find_anchors(length, window), ANCHOR), "anchors")
    whole, compared = split_copies(found, length)
    candidates = compared.groupBy("row").agg(F.collect_list(F.struct("key", "at", "copied")).alias("anchors"))
    # Both joins with the texts read the same columns, so the texts are shuffled once.
    runs = docs.join(candidates, "row").mapInArrow(cut_runs(length), SUFFIX)
    stretches = runs.repartition("key").sortWithinPartitions("key", "run", "place").mapInArrow(merge_runs(length, window), "row long, start int, end int")
    covered = stretches.unionByName(whole).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("covered"))
    return docs.join(covered, "row", "left").select("doc_id", without(F.col("text"), F.col("covered")).alias("own")).select("doc_id", "own.*")


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of all ``documents`` without strings of 400 bytes that occur twice, with its digest."""
    return remove_repeats(work.read(spark, base_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
