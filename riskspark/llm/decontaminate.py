"""Benchmark passages in training text, copied or paraphrased, found by latent semantic retrieval.

Passages of all documents, weighted by TF-IDF over the benchmark's vocabulary, are reduced by a
randomised singular value decomposition: every task adds what its passages contribute to a small
sketch of the term matrix, and the sums give the leading directions. Windows of the documents that
lie near a benchmark item in that space are candidates. A candidate is a leak when a long enough
common subsequence of words links it to the item and it holds the item's most telling terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.llm.words import Words, pieces, words

PASSAGE_WORDS = 64
LEAK = "array<struct<item:int,cosine:double,overlap:double,first_word:int,n_words:int>>"


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the benchmark's words."""

    terms: np.ndarray

    def ids(self, found: Words) -> np.ndarray:
        """Term number per word, -1 for words that the benchmark lacks."""
        maybe = np.zeros(1 << 18, dtype=bool)
        maybe[self.terms >> np.uint64(46)] = True
        ids, some = np.full(len(found.hash), -1), np.flatnonzero(maybe[found.hash >> np.uint64(46)])
        at = np.minimum(np.searchsorted(self.terms, found.hash[some]), len(self.terms) - 1)
        ids[some] = np.where(self.terms[at] == found.hash[some], at, -1)
        return ids


def sketch(docs: DataFrame, text: str, vocabulary: Vocabulary, rank: int, seed: int = 11) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of passages, passages per term, and an orthonormal basis of the leading latent directions.

    With A the passages' term counts, tasks sum A'A R for a random matrix R. For the weighted matrix
    A W that is a sketch of its Gram matrix against R / W, from which Nystroem's formula gives the
    leading eigenvectors, so the weights need no pass of their own.
    """
    n, wide = len(vocabulary.terms), rank + 8
    test = np.random.default_rng(seed).standard_normal((n, wide))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, sums = 0, np.zeros(n, dtype=np.int64), np.zeros((n, wide))
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                found = words(texts)
                passage = np.cumsum(found.place % PASSAGE_WORDS == 0) - 1
                total += int(passage.max(initial=-1)) + 1
                term = vocabulary.ids(found)
                pair, times = np.unique(passage[term >= 0] * n + term[term >= 0], return_counts=True)
                if not len(pair):
                    continue
                passage, term = np.divmod(pair, n)
                seen += np.bincount(term, minlength=n)
                start = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
                mixed = np.add.reduceat(test[term] * times[:, None], start)
                row = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(passage)]))
                for k in range(wide):
                    sums[:, k] += np.bincount(term, weights=mixed[row, k] * times, minlength=n)
        if total:
            here = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[here, -1]), pa.array(np.r_[seen[here], total]), *(pa.array(np.r_[sums[here, k], 0.0]) for k in range(wide))],
                names=["term", "seen", *(f"s{k}" for k in range(wide))])

    schema = "term long, seen long, " + ", ".join(f"s{k} double" for k in range(wide))
    rows = docs.select(F.col(text).cast("string")).mapInArrow(add, schema).groupBy("term").agg(*(F.sum(c).alias(c) for c in ["seen", *(f"s{k}" for k in range(wide))])).toPandas()
    known = rows[rows["term"] >= 0]
    seen, sums = np.zeros(n), np.zeros((n, wide))
    seen[known["term"]], sums[known["term"]] = known["seen"], known.iloc[:, 2:]
    passages = int(rows.loc[rows["term"] < 0, "seen"].sum())
    values, vectors = np.linalg.eigh(test.T @ sums)
    solid = values > values.max(initial=0.0) * 1e-10
    half = (np.log((passages + 1) / (seen + 1))[:, None] * sums) @ (vectors[:, solid] / np.sqrt(values[solid]))
    return passages, seen, np.linalg.svd(half, full_matrices=False)[0][:, :rank]


@dataclass(frozen=True)
class Item:
    """A benchmark item: where its words stand (as bits), its length, and its most telling terms."""

    masks: dict[int, int]
    length: int
    telling: frozenset[int]

    def overlap(self, found: list[int]) -> float:
        """Share of the item's words in its longest common subsequence with ``found``."""
        full = (1 << self.length) - 1
        free = full
        for w in found:
            if (mask := self.masks.get(w)) is not None:
                hit = free & mask
                free = ((free + hit) | (free - hit)) & full
        return (self.length - free.bit_count()) / self.length


class Group:
    """Items that are searched with windows of one width: places, latent vectors, and who tells which term."""

    def __init__(self, members: list[int], items: list[Item], latent: np.ndarray, terms: np.ndarray):
        self.members, self.latent = np.array(members), latent[members]
        self.needed = np.array([len(items[k].telling) for k in members]) / 2
        term = np.searchsorted(terms, np.array([t for k in members for t in items[k].telling], dtype=np.uint64))
        column = np.repeat(np.arange(len(members)), [len(items[k].telling) for k in members])
        self.columns = column[np.argsort(term, kind="stable")]
        self.count = np.bincount(term, minlength=len(terms))
        self.start = np.cumsum(self.count) - self.count

    def told(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """For each row and member, how many words of the row are telling terms of the member."""
        times = self.count[term]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.start[term], times)
        cell = np.repeat(row, times) * len(self.members) + self.columns[entry]
        return np.bincount(cell, minlength=rows * len(self.members)).reshape(rows, -1)


@dataclass(frozen=True)
class Index:
    """Benchmark items by window width, with all that a task needs to search its documents."""

    vocabulary: Vocabulary
    basis: np.ndarray
    items: list[Item]
    groups: dict[int, Group]
    cosine: float
    overlap: float

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Leaks per text: for each item the window with the largest overlap, the first of equal ones."""
        leaks: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for begin, some in pieces(texts):
            found = words(some)
            if not len(found.hash):
                continue
            term = self.vocabulary.ids(found)
            end_of_text = np.cumsum(np.bincount(found.text))[found.text]
            for width, group in self.groups.items():
                step, telling = max(1, width // 4), np.r_[0, np.cumsum((group.count[term] > 0) & (term >= 0))]
                start = np.flatnonzero(found.place % step == 0)
                end = np.minimum(start + width + step, end_of_text[start])
                # A leak holds at least half of its item's telling terms.
                near = telling[end] - telling[start] >= group.needed.min()
                for s, e, k, cosine in self.candidates(term, start[near], end[near], group):
                    item, said = self.items[k], found.hash[s:e].tolist()
                    if 2 * len(item.telling.intersection(said)) >= len(item.telling) and (overlap := item.overlap(said)) >= self.overlap:
                        old = leaks[begin + found.text[s]].get(k)
                        if old is None or overlap > old["overlap"]:
                            leaks[begin + found.text[s]][k] = {"item": k, "cosine": cosine, "overlap": overlap, "first_word": int(found.place[s]), "n_words": int(e - s)}
        return [list(x.values()) for x in leaks]

    def candidates(self, term: np.ndarray, start: np.ndarray, end: np.ndarray, group: Group) -> Iterator[tuple[int, int, int, float]]:
        """Windows and items that are near in the latent space and may share enough telling terms."""
        block = max(64, (1 << 20) // len(group.members))
        for b in range(0, len(start), block):
            s, length = start[b : b + block], (end - start)[b : b + block]
            row = np.repeat(np.arange(len(s)), length)
            said = term[np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + s[row]]
            row, said = row[said >= 0], said[said >= 0]
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])  # every window has a telling term
            window = np.add.reduceat(self.basis[said], first)
            window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-12)
            cosine = window @ group.latent.T
            for i, k in zip(*np.nonzero((cosine >= self.cosine) & (group.told(row, said, len(s)) >= group.needed))):
                yield int(s[i]), int(s[i] + length[i]), int(group.members[k]), float(cosine[i, k])


def index(docs: DataFrame, items: list[str | None], text: str = "text", rank: int = 32, cosine: float = 0.3, overlap: float = 0.6) -> Index | None:
    """Search index for one block of benchmark items; None when they hold no words.

    Candidates need ``cosine`` in the latent space, leaks the share ``overlap`` of an item's words in order.
    """
    found = words(pa.array(items, pa.string()))
    if not len(found.hash):
        return None
    vocabulary = Vocabulary(np.unique(found.hash))
    passages, seen, directions = sketch(docs, text, vocabulary, min(rank, len(vocabulary.terms)))
    weights = np.log((passages + 1) / (seen + 1)) + 1e-6
    basis, term = directions * weights[:, None], vocabulary.ids(found)
    made, latent, widths = [], np.zeros((len(items), basis.shape[1])), {}
    for k in range(len(items)):
        own = term[found.text == k]
        masks: dict[int, int] = {}
        for place, w in enumerate(found.hash[found.text == k].tolist()):
            masks[w] = masks.get(w, 0) | 1 << place
        rare = sorted(set(own.tolist()), key=lambda t: (-weights[t], t))[: max(1, len(masks) // 4)]
        made.append(Item(masks, len(own), frozenset(vocabulary.terms[rare].tolist()) if len(own) else frozenset()))
        if len(own):
            latent[k] = basis[own].sum(axis=0)
            width = next(w for p in range(2, 64) for w in (1 << p, 3 << p - 1) if w >= len(own))
            widths.setdefault(width, []).append(k)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    groups = {w: Group(members, made, latent, vocabulary.terms) for w, members in widths.items()}
    return Index(vocabulary, basis, made, groups, cosine, overlap)


def leaks(text: Column, found: Index) -> Column:
    """Array of leaks in a whole text; ``item`` is the place in the block of items."""

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("cosine", pa.float64()), ("overlap", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.array(found.search(texts), kind)

    return search(text)


def blocks(benchmark: DataFrame, item_id: str, text: str, size: int = 20_000) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the benchmark in blocks of about ``size`` items, each small enough to send to every task."""
    count = benchmark.count() // size + 1
    for k in range(count):
        rows = benchmark.select(item_id, text).where(F.pmod(F.xxhash64(item_id), F.lit(count)) == k).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, overlap, first_word, n_words) for every item found in a document.

    overlap is the share of the item's words found in order, first_word and n_words the window they lie
    in. Null and empty texts, and items without words, match nothing. Repeated rows are reported each.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    result = docs.sparkSession.createDataFrame([], f"{kinds}, cosine double, overlap double, first_word int, n_words int")
    for ids, texts in blocks(benchmark, "item_id", "text"):
        if (found := index(docs, texts)) is None:
            continue
        names = F.array(*map(F.lit, ids)) if len(ids) <= 1000 else F.lit(ids)
        hits = docs.select("doc_id", F.explode(leaks(F.col("text"), found)).alias("leak"))
        result = result.unionByName(hits.select("doc_id", F.get(names, F.col("leak.item")).alias("item_id"), "leak.cosine", "leak.overlap", "leak.first_word", "leak.n_words"))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    clean = docs
    for _, texts in blocks(benchmark, "item_id", "text"):
        if (found := index(docs, texts)) is not None:
            clean = clean.where(F.size(leaks(F.col("text"), found)) == 0)
    return clean


def leaks_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``benchmark`` items found in ``documents``."""
    return find_leaks(work.read(spark, base_dir, "documents"), work.read(spark, base_dir, "benchmark"))
