"""Phrase collocations: phrases whose words meet more often than their parts would by chance.

A phrase can only be frequent if all its parts are. Passes over the texts count hashed windows of
words and drop those with a rare part, so few candidates are left. Their words go into a double-array
trie. Every task moves all positions of its texts through the trie at once, one word per step, and
counts the states in which a candidate ends; the sums over all tasks are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.llm import work
from riskspark.llm.words import POWERS, pieces

UNKNOWN = "und"

#: What each byte is: part of a word, space between words, or end of a piece. Phrases do not cross pieces.
WORD, SPACE, END = 0, 1, 2
KIND = np.full(256, WORD, dtype=np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = END
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Most windows that are not frequent are told by one of so many bits.
BITS = 1 << 26

#: Texts are dealt to so many groups, so hardly any two texts with the same phrase share one.
GROUPS = 1 << 15
MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Tokens:
    """Words of a few texts in order: the word, its text, and whether the next word continues its piece."""

    word: pa.Array
    text: np.ndarray
    goes_on: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Words of ``texts`` with A-Z in lower case; nulls have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KIND[data]
    inside = kind == WORD
    starts = inside & ~np.r_[False, inside[:-1]]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    start = np.flatnonzero(starts)
    letters = LOWER[data[inside]]
    begin = np.r_[np.cumsum(inside)[start] - 1, len(letters)].astype(np.int64)
    word = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(begin), pa.py_buffer(letters))
    text = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum(kind == END)[start]
    goes_on = np.r_[(text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False][: len(start)]
    return Tokens(word, text, goes_on)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    begin = np.frombuffer(words.buffers()[1], dtype=np.int64)[: len(words) + 1]
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    letters = np.frombuffer(words.buffers()[2], dtype=np.uint8)
    depth = np.arange(len(letters)) - np.repeat(begin[:-1], np.diff(begin))
    return mixed(np.add.reduceat((letters + np.uint64(1)) * POWERS[depth % len(POWERS)], begin[:-1]))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def windows(t: Tokens, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``size`` words of one piece begin, and a hash of each such window."""
    n = max(len(codes) - size + 1, 0)
    whole = reduce(np.logical_and, (t.goes_on[j : j + n] for j in range(size - 1)), np.ones(n, dtype=bool))
    at = np.flatnonzero(whole)
    return at, mixed(reduce(lambda h, j: h * POWERS[1] + codes[at + j], range(size), np.full(len(at), size, dtype=np.uint64)))


def by_language(docs: DataFrame, find: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """What ``find`` yields for the words of a few texts of one language, as rows of ``schema`` after ``lang``.

    It is given the language, the words, and the values of every other column of ``docs`` for these texts.
    """
    others = [c for c in docs.columns if c not in ("lang", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                for begin, piece in pieces(rows["text"], 2 << 20):
                    for columns in find(lang, tokens(piece), *(rows[c].slice(begin, len(piece)).to_numpy() for c in others)):
                        length = len(next(iter(columns.values())))
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * length, pa.string()), **columns})

    return docs.mapInArrow(run, f"lang string, {schema}")


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word per language: (lang, phrase, n)."""

    def find(lang: str, t: Tokens) -> Iterator[dict]:
        seen = pc.value_counts(t.word)
        yield {"phrase": seen.field("values").cast(pa.string()), "n": seen.field("counts")}

    return by_language(docs, find, "phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Frequent:
    """Sorted hashes of frequent windows, and bits that spare most other windows the search among them.

    ``group`` is a group of texts for each window, one of which has the window.
    """

    keys: np.ndarray
    group: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> Frequent:
        """Rows (key, group) of a frame. Frequent windows are few: a corpus has at most one in ``min_count`` of its words per size."""
        rows = keys.select("key", "group").toArrow()
        found, first = np.unique(rows["key"].to_numpy().view(np.uint64), return_index=True)
        marks = np.zeros(BITS, dtype=bool)
        marks[found & np.uint64(BITS - 1)] = True
        return cls(found, rows["group"].to_numpy()[first], np.packbits(marks, bitorder="little"))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every hash among the frequent ones, -1 for others."""
        slots, places = keys & np.uint64(8 * len(self.bits) - 1), np.full(len(keys), -1)
        maybe = np.flatnonzero(self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
        at = np.searchsorted(self.keys, keys[maybe])
        same = self.keys[np.minimum(at, len(self.keys) - 1)] == keys[maybe] if len(maybe) else np.empty(0, dtype=bool)
        places[maybe[same]] = at[same]
        return places


def frequent_words(words: DataFrame, min_count: int) -> Frequent:
    """Words of ``words`` (lang, phrase, n) that occur ``min_count`` times or more."""

    def find(lang: str, t: Tokens) -> Iterator[dict]:
        yield {"key": possible(t, lang, hashes(t.word), 1)[1].view(np.int64)}

    keys = by_language(words.where(F.col("n") >= min_count).select("lang", F.col("phrase").alias("text")), find, "key long")
    return Frequent.of(keys.withColumn("group", F.lit(0).cast("short")))


def frequent_windows(docs: DataFrame, min_count: int, sizes: Sequence[int], part: int, known: Frequent) -> Frequent:
    """Windows of ``sizes`` words that occur ``min_count`` times or more in ``docs`` (lang, text, group).

    Only windows are counted whose parts of ``part`` words are all in ``known``. Windows that share a
    hash are counted together, so no frequent one is ever missed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def find(lang: str, t: Tokens, group: np.ndarray) -> Iterator[dict]:
        codes = hashes(t.word)
        for size in sizes:
            at, keys = possible(t, lang, codes, size, part, shared.value)
            keys, first, n = np.unique(keys, return_index=True, return_counts=True)
            yield {"key": keys.view(np.int64), "n": n, "group": group[t.text[at[first]]]}

    counts = by_language(docs, find, "key long, n long, group short").groupBy("key").agg(F.sum("n").alias("n"), F.min("group").alias("group"))
    return Frequent.of(counts.where(F.col("n") >= min_count))


def possible(t: Tokens, lang: str, codes: np.ndarray, size: int, part: int = 0, known: Frequent | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` words, with their hashes, whose parts of ``part`` words are all known."""
    salt = hashes(pa.array([lang], pa.large_string())) if lang else np.zeros(1, dtype=np.uint64)
    at, keys = windows(t, codes, size)
    if part:
        inner, inner_keys = windows(t, codes, part)
        live = np.zeros(len(codes) + 1, dtype=bool)
        live[inner] = known.places(inner_keys ^ salt) >= 0
        keep = reduce(np.logical_and, (live[at + j] for j in range(size - part + 1)))
        at, keys = at[keep], keys[keep]
    return at, keys ^ salt


def candidates(docs: DataFrame, words: DataFrame, min_count: int, longest: int) -> DataFrame:
    """All phrases of 2 to ``longest`` words that can occur ``min_count`` times: (lang, phrase).

    From the counts ``words`` (lang, phrase, n) of single words come pairs of frequent words, then longer
    windows of frequent pairs. Only texts of one group name a phrase, so the names written do not grow
    with the number of tasks.
    """
    sc = docs.sparkSession.sparkContext
    docs, row = work.numbered(docs)
    docs = docs.select("lang", "text", F.pmod(F.xxhash64(row), F.lit(GROUPS)).cast("short").alias("group"))
    single = frequent_words(words, min_count)
    pairs = frequent_windows(docs, min_count, [2], 1, single)
    longer = frequent_windows(docs, min_count, range(3, longest + 1), 2, pairs)
    shared, space = sc.broadcast((single, pairs, longer)), pa.scalar(" ", pa.large_string())
    named: dict[bool, np.ndarray] = {}  # Every task starts with its own empty copy.

    def find(lang: str, t: Tokens, group: np.ndarray) -> Iterator[dict]:
        codes, (single, pairs, longer) = hashes(t.word), shared.value
        for size in range(2, longest + 1):
            at, keys = possible(t, lang, codes, size, *((1, single) if size == 2 else (2, pairs)))
            frequent = pairs if size == 2 else longer
            done = named.setdefault(size == 2, np.zeros(len(frequent.keys), dtype=bool))
            places = frequent.places(keys)
            own = np.flatnonzero(places >= 0)
            own = own[frequent.group[places[own]] == group[t.text[at[own]]]]
            places, once = np.unique(places[own], return_index=True)
            at = at[own[once[~done[places]]]]
            done[places] = True
            yield {"phrase": pc.binary_join_element_wise(*(t.word.take(pa.array(at + j)) for j in range(size)), space).cast(pa.string())}

    return by_language(docs, find, "phrase string").distinct()


@dataclass(frozen=True)
class Trie:
    """A double-array trie over word numbers.

    From state s the word numbered c leads to t = base[s] + c if check[t] is s, else nowhere. A phrase
    starts in the state of its language. ends[s] is the number of the phrase that ends in s, or -1.
    """

    words: pa.Array
    languages: dict[str, int]
    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray
    phrases: pa.Array

    @classmethod
    def of(cls, langs: Sequence[str] | pa.Array, phrases: Sequence[str] | pa.Array) -> Trie:
        """The trie of phrases, each given with its language; no phrase twice."""
        langs, phrases = pa.array(langs, pa.string()), pa.array(phrases, pa.string())
        split = pc.split_pattern(phrases.cast(pa.large_string()), " ")
        each, size = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        words = pc.unique(each)
        symbols = {lang: i for i, lang in enumerate(pc.unique(langs).to_pylist(), len(words) + 1)}
        paths = np.zeros((len(phrases), 2 + size.max(initial=0)), dtype=np.int64)
        paths[:, 0] = pc.index_in(langs, pc.unique(langs)).to_numpy(zero_copy_only=False) + len(words) + 1
        row = np.repeat(np.arange(len(phrases)), size)
        paths[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + 1] = pc.index_in(each, words).to_numpy(zero_copy_only=False) + 1
        return cls(words, symbols, *grow(paths, len(words) + len(symbols) + 1), phrases)

    def count(self, lang: str, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur in texts of a language, and how often."""
        total = np.zeros(len(self.phrases), dtype=np.int64)
        codes = pc.fill_null(pc.index_in(t.word, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        at = np.flatnonzero(codes) if lang in self.languages else np.empty(0, np.int64)
        state = np.full(len(at), self.languages.get(lang, 0))
        while len(at):
            to = self.base[state] + codes[at]
            moved = (codes[at] > 0) & (self.check[to] == state)
            at, state = at[moved], to[moved]
            ended = self.ends[state]
            total += np.bincount(ended[ended >= 0], minlength=len(total))
            inside = t.goes_on[at]
            at, state = at[inside] + 1, state[inside]
        found = np.flatnonzero(total)
        return found, total[found]


FREE, OUTSIDE = -1, -2


def grow(paths: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and ends of a double-array trie of ``paths``: rows of symbols, filled up with 0.

    Level by level, states with several next symbols take the first place at which all of them fall
    on free slots, those with most symbols first. Single ones then fill the gaps.
    """
    check = np.full(4 * (symbols + np.count_nonzero(paths)), FREE)
    check[:symbols], check[-symbols:] = 0, OUTSIDE
    base, ends, state = np.zeros_like(check), np.full_like(check, -1), paths[:, 0]
    for level in range(1, paths.shape[1] - 1):
        row = np.flatnonzero(paths[:, level])
        links, member = np.unique(state[row] * symbols + paths[row, level], return_inverse=True)
        above, symbol, slot = links // symbols, links % symbols, np.empty_like(links)
        _, first, width = np.unique(above, return_index=True, return_counts=True)
        begin, last_width = symbols, 0
        for k in np.argsort(-width, kind="stable")[: np.count_nonzero(width > 1)]:
            own = slice(first[k], first[k] + width[k])
            begin = fitting(check, symbol[own], begin if width[k] == last_width else symbols)
            slot[own], last_width = begin - symbol[own][0] + symbol[own], width[k]
            check[slot[own]], base[above[own]] = above[own], begin - symbol[own][0]
        alone = first[width == 1]
        slot[alone] = np.flatnonzero(check == FREE)[: len(alone)]
        check[slot[alone]], base[above[alone]] = above[alone], slot[alone] - symbol[alone]
        state = np.zeros_like(state)
        state[row] = slot[member]
        ended = row[paths[row, level + 1] == 0]
        ends[state[ended]] = ended
    used = min(int(base.max()) + symbols + 1, len(check))
    return tuple(column[:used].astype(np.int32) for column in (base, check, ends))


def fitting(check: np.ndarray, symbols: np.ndarray, begin: int, block: int = 4096) -> int:
    """The first slot from ``begin`` on for the first of ``symbols`` that leaves free slots to all of them."""
    for low in range(begin, len(check), block):
        at = np.flatnonzero(check[low : low + block] == FREE) + low
        for s in symbols[1:] - symbols[0]:
            at = at[check[np.minimum(at + s, len(check) - 1)] == FREE]
        if len(at):
            return int(at[0])
    raise ValueError("no room left in the arrays of the trie")


def phrase_counts(docs: DataFrame, found: DataFrame, phrases_per_trie: int = 4_000_000) -> DataFrame:
    """How often each phrase of ``found`` (lang, phrase) occurs: (lang, phrase, n).

    A trie holds about ``phrases_per_trie`` phrases, so its size does not grow with the corpus. More
    phrases are dealt to several tries, each of which takes one pass over the texts.
    """
    sc = docs.sparkSession.sparkContext
    found = work.saved(found, "candidates")
    tries, counts = found.count() // phrases_per_trie + 1, []
    for k in range(tries):
        part = found.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == k).toArrow().combine_chunks()
        shared = sc.broadcast(Trie.of(*(part[c].combine_chunks() for c in ("lang", "phrase"))))

        def find(lang: str, t: Tokens) -> Iterator[dict]:
            which, n = shared.value.count(lang, t)
            yield {"phrase": shared.value.phrases.take(pa.array(which)), "n": n}

        sums = by_language(docs, find, "phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counts.append(work.saved(sums, "phrase-counts"))
        shared.destroy()
    return reduce(DataFrame.unionByName, counts)


def scored(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """The weakest cut of every phrase: (lang, phrase, a, l, r, n, score).

    words and phrases: (lang, phrase, n). A phrase cut in two scores 1000 * a * n / (l * r), rounded
    down, from its own count a, those of its parts l and r, and that of all words n. The lowest score
    counts, of equal ones that of the earliest cut.
    """
    all_words = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    counts = words.unionByName(phrases)
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    split = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("w"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("first"),
                     F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("rest"))
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(all_words, "lang")
    score = F.expr("(cast(a as decimal(19, 0)) * 1000 * all_words) div (cast(l as decimal(19, 0)) * r)")
    weakest = cut.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, n) without those that only occur inside a longer one."""
    split = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(split) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(split) - size + 1), lambda at: F.array_join(F.slice(split, at, size), " "))))
    longer = phrases.where(F.size(split) > 2).select("lang", "n", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n").select("lang", "phrase", "n")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have 2 to ``longest`` words and occur ``min_count`` times or more; see ``scored`` for the
    other columns. Rank is by score, then count, then phrase. A null language counts as ``und``, null
    and empty texts have no words, repeated rows count again, and other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    words = work.saved(word_counts(docs), "words")
    phrases = phrase_counts(docs, candidates(docs, words, min_count, longest)).where(F.col("n") >= min_count)
    found = scored(words, phrases).join(without_parts(phrases).select("lang", "phrase"), ["lang", "phrase"])
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return collocations(work.read(spark, base_dir, "documents"))
