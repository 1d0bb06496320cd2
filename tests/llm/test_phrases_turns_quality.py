"""Phrase mining, conversation repair and quality rules against brute-force versions, on rows made up for each test."""

import hashlib
import heapq
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskspark.llm import collocations, outliers, turn_repair

DOCS = "doc_id long, text string, lang string, source string, words string, kind string, n string"
ODD = [None, "", " \n\t", "a", "a", "É, é É", "x. " * 30_000]


def docs(spark, rows):
    """(text, lang, source) as documents, with columns named like some that the operators make."""
    return spark.createDataFrame([(i, *r, "x", "y", "z") for i, r in enumerate(rows)], DOCS).repartition(3)


def brute_phrases(rows, least, top):
    counts = {}
    for text, lang, _ in rows:
        seen = counts.setdefault("und" if lang is None else lang, Counter())
        text = "".join(c.lower() if c < "\x7f" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            seen.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        frequent = {p: c for p, c in seen.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("per_trie", [500_000, 7])
def test_collocations(spark, monkeypatch, per_trie):
    rng = np.random.default_rng(3)
    rows = [(t, None, None) for t in ODD]
    for i in range(60):
        words = rng.choice(["Ab", "b", "c", "dé", "e,", "f.", "new york city\t", "g\n"], size=80, p=[0.2, 0.2, 0.2, 0.1, 0.05, 0.05, 0.15, 0.05])
        rows.append((" ".join(words), ["en", "fr", ""][i % 3], None))
    counts = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda d, f: counts(d, f, per_trie))
    got = [tuple(r) for r in collocations.collocations(docs(spark, rows), min_count=12, top=40).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_phrases(rows, 12, 40)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(docs(spark, [])).count() == 0
    assert collocations.collocations(docs(spark, [(t, "en", None) for t in ODD])).count() == 0


def test_only_frequent_phrases_are_candidates(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 8)
    rows = [(f"a b c. x{i} a y{i} b c", "en", None) for i in range(200)]
    texts = docs(spark, rows).select("lang", "text")
    found = collocations.candidates(texts, collocations.word_counts(texts), 150, 5)
    assert sorted(r["phrase"] for r in found.collect()) == ["a b", "a b c", "b c"]


def test_few_tasks_name_the_same_phrase(spark, monkeypatch):
    made, by_language = [], collocations.by_language
    monkeypatch.setattr(collocations, "by_language", lambda *a: made.append(by_language(*a)) or made[-1])
    texts = docs(spark, [("a b c", "en", None)] * 200).repartition(8).select("lang", "text")
    found = collocations.candidates(texts, collocations.word_counts(texts), 150, 5)
    assert found.count() == 3 and made[-1].count() < 6


def test_trie_finds_all_phrases():
    rng = np.random.default_rng(1)
    phrases = sorted({" ".join(rng.choice(list("abcdefghijklmnop"), size=rng.integers(2, 5))) for _ in range(3000)})
    trie = collocations.Trie.of(["en"] * len(phrases), phrases)
    found, n = trie.count("en", collocations.tokens(pa.array([f"{p}." for p in phrases])))
    every = Counter(" ".join(p.split()[i:j]) for p in phrases for i in range(4) for j in range(i + 2, len(p.split()) + 1))
    assert dict(zip(trie.phrases.take(pa.array(found)).to_pylist(), n.tolist())) == {p: every[p] for p in phrases}
    assert len(trie.count("de", collocations.tokens(pa.array(phrases)))[0]) == 0


FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}


def brute_repair(rows):
    """Cheapest and then first of all edits of rows (turn, role, text), by search over whole edit texts."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    todo, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, said = heapq.heappop(todo)
        if i == len(rows) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        for r in set("ua") & set(FOLLOWS[state]):
            heapq.heappush(todo, (cost + 3, audit + "I", i, FOLLOWS[state][r], (*said, (NAMES[r], ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(todo, (cost + 4, audit + "D", i + 1, state, said))
            if faults[i] in ("truncated", ""):
                more = cost + 3 * (faults[i] == "truncated")
                if role[:1] in FOLLOWS[state]:
                    heapq.heappush(todo, (more, audit + "K", i + 1, FOLLOWS[state][role[:1]], (*said, (role, text))))
                for r in set("ua") & set(FOLLOWS[state]):
                    heapq.heappush(todo, (more + 3, audit + "R", i + 1, FOLLOWS[state][r], (*said, (NAMES[r], text))))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in said).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), list(said)


def test_repair_is_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SPOOL_BYTES", 64)
    rng = np.random.default_rng(8)
    pick = lambda options: options[rng.integers(len(options))]
    chats = {i: [(pick([None, *range(9)]), pick(["user", "user", "assistant", "assistant", "system", "tool", None]), pick(["A.", "B!", "c", " ", None, f"{k}?", f"{k} é."]))
                 for k in range(rng.integers(1, 9))] for i in range(150)}
    chats[None] = [(0, "user", "A."), (1, "assistant", "B.")]
    chats[-1] = [(k, "user" if k % 2 else "assistant", f"{k}.") for k in range(300)]
    rows = [(i, *r, "x") for i, chat in chats.items() for r in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    assert {r[0]: tuple(r[1:]) for r in turn_repair.report(turns).collect()} == {i: brute_repair(chat)[0] for i, chat in chats.items()}
    said = {}
    for r in turn_repair.repaired(turns).orderBy("place").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said == {i: s for i, chat in chats.items() if (s := brute_repair(chat)[1])}
    assert turn_repair.report(turns.limit(0)).count() == turn_repair.repaired(turns.limit(0)).count() == 0


def brute_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_rules(spark):
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(rng.choice(["the", "house", "Of", "green,", "reading", "a", "mouse.", "at", "night", "river"], size=n)) + f" {rng.integers(10**9)}"
    rows = [(t, None, None) for t in ODD]
    rows += [(prose(rng.integers(90, 300)), "en", f"s{i % 2}") for i in range(600)]
    rows += [(" ".join(f"{w}%%#" for w in prose(200).split()), "en", f"s{i % 2}") for i in range(60)]  # made-up junk
    got = {r.doc_id: r for r in outliers.judge(docs(spark, rows), max_repeated=100).collect()}
    assert len(got) == len(rows)
    for i, (text, _, _) in enumerate(rows):
        assert tuple(got[i][1:6]) == brute_statistics(text)
        assert got[i].base_failed == (brute_statistics(text)[0] < 50)
    assert not any(got[i].kept for i in range(len(rows)) if i >= len(ODD) + 600)
    assert sum(got[i].kept for i in range(len(ODD), len(ODD) + 600)) >= 597
    assert outliers.judge(docs(spark, [])).count() == 0
    few = outliers.judge(docs(spark, [(prose(80), "en", "s")] * 2), max_repeated=100).collect()
    assert [(r.distance, r.kept) for r in few] == [(None, True)] * 2


def test_robust_fit_ignores_a_minority(spark):
    rng = np.random.default_rng(2)
    cov = np.array([[1.0, 0.8], [0.8, 1.0]])
    good, bad = rng.multivariate_normal([3, -1], cov, 4000), rng.normal([9, -9], 0.1, (800, 2))
    rows = spark.createDataFrame([("k", x.tolist()) for x in np.vstack([good, bad])], "kind string, x array<double>")
    fit = outliers.robust_fit(rows, 2).first()
    factor = np.array([[*r, *[0.0] * (2 - len(r))] for r in fit.factor]) / fit.scale**0.5
    assert np.allclose(fit.mean, [3, -1], atol=0.1)
    found = np.linalg.inv(factor.T @ factor)
    assert np.allclose(found / found[0, 0], cov, atol=0.1)
    assert 1 < found[0, 0] < 2
