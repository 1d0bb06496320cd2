"""Operator tests against brute-force versions on small frames built here (including odd rows)."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.functions import bands
from riskspark.operators import binning, boosting, curves, latest, ledger, woe


def _auc_brute(pds, ys):
    pos = [p for p, y in zip(pds, ys) if y == 1]
    neg = [p for p, y in zip(pds, ys) if y == 0]
    tot = 0.0
    for a in pos:
        for b in neg:
            tot += 1.0 if a > b else 0.5 if a == b else 0.0
    return tot / (len(pos) * len(neg))


def _ks_brute(pds, ys):
    P = sum(ys)
    N = len(ys) - P
    best = 0.0
    for t in sorted(set(pds)):
        cp = sum(1 for p, y in zip(pds, ys) if y == 1 and p <= t) / P
        cn = sum(1 for p, y in zip(pds, ys) if y == 0 and p <= t) / N
        best = max(best, abs(cp - cn))
    return best


def test_auc_ks_match_brute_force_with_ties(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for _ in range(300):
            p = round(rnd.random(), 2)  # coarse values force many ties
            rows.append((g, p, int(rnd.random() < p)))
    rows.append(("c", 0.5, 1))  # one-class group: metrics must be null
    df = spark.createDataFrame(rows, "g string, pd double, y int")
    cum = curves.cumulate(curves.collapse(df, ["g"], "pd", "y"), ["g"])
    got = {r["g"]: r for r in curves.auc_ks(cum, ["g"]).collect()}
    for g in ("a", "b"):
        pds = [r[1] for r in rows if r[0] == g]
        ys = [r[2] for r in rows if r[0] == g]
        assert math.isclose(got[g]["auc"], _auc_brute(pds, ys), abs_tol=1e-12)
        assert math.isclose(got[g]["ks"], _ks_brute(pds, ys), abs_tol=1e-12)
        assert math.isclose(got[g]["gini"], 2 * got[g]["auc"] - 1, abs_tol=1e-12)
    assert got["c"]["auc"] is None and got["c"]["ks"] is None


def test_auc_of_negated_score_is_complement(spark):
    rnd = random.Random(5)
    rows = [(rnd.random(), int(rnd.random() < 0.3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "pd double, y int").withColumn("g", F.lit(1))
    neg = df.withColumn("pd", -F.col("pd"))
    a = curves.auc_ks(curves.cumulate(curves.collapse(df, ["g"], "pd", "y"), ["g"]), ["g"]).first()["auc"]
    b = curves.auc_ks(curves.cumulate(curves.collapse(neg, ["g"], "pd", "y"), ["g"]), ["g"]).first()["auc"]
    assert math.isclose(a + b, 1.0, abs_tol=1e-12)


def test_best_threshold_is_lowest_among_equal_f1(spark):
    # scores 0.2 and 0.4 give the same F1 here; the lower threshold must win
    rows = [(0.2, 0), (0.4, 1), (0.4, 0), (0.9, 1)]
    df = spark.createDataFrame(rows, "pd double, y int").withColumn("g", F.lit(1))
    pr = curves.pr_curve(curves.cumulate(curves.collapse(df, ["g"], "pd", "y"), ["g"]))
    f1 = {r["score"]: r["f1"] for r in pr.collect()}
    best = curves.best_threshold(pr, ["g"]).first()["threshold"]
    top = max(f1.values())
    assert best == min(s for s, v in f1.items() if math.isclose(v, top, rel_tol=1e-12))


def test_asof_latest_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.date(2024, 1, 1)
    apps = [(f"A{i}", f"C{rnd.randint(0, 5)}", base + dt.timedelta(days=rnd.randint(0, 400))) for i in range(200)]
    apps.append(("A_null_date", "C1", None))
    apps.append(("A_null_key", None, base))
    reps = [(f"R{j:03d}", f"C{rnd.randint(0, 5)}", base + dt.timedelta(days=rnd.randint(-100, 400))) for j in range(150)]
    reps += [("R900", "C1", base + dt.timedelta(days=50)), ("R899", "C1", base + dt.timedelta(days=50))]  # same-day tie
    left = spark.createDataFrame(apps, "app string, cust string, d date")
    right = spark.createDataFrame(reps, "rid string, cust string, rd date")
    got = {r["app"]: r["rid"] for r in latest.asof_latest(left, right, "cust", "d", "rd", "rid").collect()}
    for app, cust, d in apps:
        cands = [(rd, rid) for rid, c, rd in reps if c == cust and d is not None and rd <= d]
        exp = None
        if cands:
            top = max(rd for rd, _ in cands)
            exp = min(rid for rd, rid in cands if rd == top)
        assert got[app] == exp, app


def test_latest_per_key_ties_to_smallest_id(spark):
    rows = [("c1", dt.date(2024, 1, 1), "r2"), ("c1", dt.date(2024, 1, 1), "r1"), ("c1", dt.date(2023, 1, 1), "r0"),
            ("c2", None, "r5"), ("c2", dt.date(2020, 1, 1), "r9")]
    df = spark.createDataFrame(rows, "k string, d date, id string")
    got = {r["k"]: r["id"] for r in latest.latest_per_key(df, ["k"], [("d", True), ("id", False)]).collect()}
    assert got == {"c1": "r1", "c2": "r9"}


def _replay_brute(pays, loans):
    out = {}
    for loan_id, grp in pays.groupby("loan_id"):
        if loan_id not in loans:
            continue
        b, rate = loans[loan_id]
        grp = grp.sort_values(["scheduled_date", "payment_number", "payment_id"])
        for seq, r in enumerate(grp.itertuples(), 1):
            interest = b * rate / 1200.0
            if r.payment_status != "Missed":
                p = r.payment_amount
                b = b - min(b, p - min(interest, p))
            out[r.payment_id] = (seq, interest, b)
    return out


def test_ledger_replay_matches_sequential_loop(spark):
    rnd = random.Random(2)
    rows = []
    for loan in range(6):
        for k in range(40 if loan else 400):  # loan 0 is a hot loan with many payments
            rows.append((f"P{loan}_{k:04d}", f"L{loan}", dt.date(2023, 1, 1) + dt.timedelta(days=30 * (k // 3)),
                         k % 5, float(rnd.choice([0, 150, 300, 900])), rnd.choice(["On Time", "Missed", "Late 30 Days"])))
    rows.append(("P_orphan", "L_missing", dt.date(2023, 1, 1), 1, 10.0, "On Time"))
    pays = spark.createDataFrame(rows, "payment_id string, loan_id string, scheduled_date date, payment_number int, "
                                       "payment_amount double, payment_status string")
    loans_rows = [(f"L{i}", 5000.0 + 1000 * i, 6.0 + i) for i in range(6)]
    loans = spark.createDataFrame(loans_rows, "loan_id string, loan_amount double, interest_rate double")
    exp = _replay_brute(pd.DataFrame(rows, columns=["payment_id", "loan_id", "scheduled_date", "payment_number",
                                                    "payment_amount", "payment_status"]),
                        {r[0]: (r[1], r[2]) for r in loans_rows})
    for large in (10**6, 100, 0):  # no loan by days, only the hot one, all of them
        got = {r["payment_id"]: (r["seq"], r["interest_due"], r["balance_after"])
               for r in ledger.replay(pays, loans, partitions=3, large=large).collect()}
        assert set(got) == set(exp)
        for k, (s, i, b) in exp.items():
            assert got[k][0] == s
            assert math.isclose(got[k][1], i, rel_tol=1e-11, abs_tol=1e-8)
            assert math.isclose(got[k][2], b, rel_tol=1e-11, abs_tol=1e-8)


def test_chained_payments_equal_single_steps():
    rnd = random.Random(5)
    for _ in range(200):
        top = rnd.choice([0.0, 1000.0, 50_000.0])
        steps = [(rnd.choice([0.0, 3.0, 24.0]), rnd.choice([0.0, 0.5, 20.0, 200.0, 900.0, 5000.0])) for _ in range(rnd.randrange(1, 40))]
        run = ledger.BalanceMap(top)
        for rate, paid in steps:
            run.pay(rate, paid)
        for start in (0.0, top * rnd.random(), top):
            balance = start
            for rate, paid in steps:
                balance = ledger.after(balance, rate, paid)
            assert math.isclose(float(np.interp(start, run.balances, run.results)), balance, rel_tol=1e-9, abs_tol=1e-7)


def test_payments_without_a_usable_amount_leave_the_balance(spark):
    rows = [(f"P{i}", "L", dt.date(2023, i, 1), i, amount, status) for i, (amount, status) in enumerate(
        [(None, "On Time"), (-50.0, "On Time"), (300.0, "Missed"), (300.0, "On Time")], 1)]
    pays = spark.createDataFrame(rows, "payment_id string, loan_id string, scheduled_date date, payment_number int, payment_amount double, payment_status string")
    loans = spark.createDataFrame([("L", 1000.0, 12.0)], "loan_id string, loan_amount double, interest_rate double")
    for large in (100, 1):
        got = {r["seq"]: r["balance_after"] for r in ledger.replay(pays, loans, large=large).collect()}
        assert got == {1: 1000.0, 2: 1000.0, 3: 1000.0, 4: 710.0}


def test_woe_iv_golden_values(spark):
    # good/bad counts per attribute of a 70-row training frame; expected WoE and IV are published values
    counts = {"Female": (18, 6), "Male": (15, 10), "Other": (17, 4)}
    rows = []
    for attr, (g, b) in counts.items():
        rows += [(attr, 0)] * g + [(attr, 1)] * b
    df = spark.createDataFrame(rows, "gender string, y int")
    t = {r["attribute"]: r for r in woe.woe_table(df, ["gender"], "y").collect()}
    assert math.isclose(t["Female"]["woe"], 0.182322, abs_tol=1e-6)
    assert math.isclose(t["Male"]["woe"], -0.510826, abs_tol=1e-6)
    assert math.isclose(t["Other"]["woe"], 0.530628, abs_tol=1e-6)
    assert math.isclose(t["Female"]["iv"], 0.187392, abs_tol=1e-6)
    iv = woe.iv_table(woe.woe_table(df, ["gender"], "y")).withColumn("coefficient", -F.col("iv"))
    card = {(r["characteristic"], r["attribute"]): r["points"]
            for r in woe.scorecard(iv, woe.woe_table(df, ["gender"], "y")).collect()}
    assert math.isclose(card[("Base Points", None)], 22.921984, abs_tol=1e-6)
    assert math.isclose(card[("gender", "Female")], 39.4325, abs_tol=1e-3)


def test_woe_transform_unseen_gets_feature_mean(spark):
    train = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("b", 0), ("b", 1)], "f string, y int")
    table = woe.woe_table(train, ["f"], "y")
    ws = {r["attribute"]: r["woe"] for r in table.collect()}
    apply = spark.createDataFrame([("a",), ("b",), ("zzz",), (None,)], "f string")
    got = [r["f_woe"] for r in woe.woe_transform(apply, table, ["f"]).orderBy(F.col("f").asc_nulls_last()).collect()]
    mean = sum(ws.values()) / len(ws)
    assert got == [ws["a"], ws["b"], mean, mean]


def test_quantile_edges_and_right_closed_labels(spark):
    vals = [18, 25, 25, 30, 41, 44, 52, 57, 60, 68, 72, None]
    df = spark.createDataFrame([(v,) for v in vals], "age int")
    edges = binning.fitted_edges(binning.quantile_edges(df, ["age"]))["age"]

    exp = sorted(set(np.quantile([v for v in vals if v is not None], [k / 10 for k in range(11)]).tolist()))
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(edges, exp)) and len(edges) == len(exp)
    probe = spark.createDataFrame([(float(edges[0]),), (float(edges[1]),), (edges[1] + 1e-6,), (float(edges[-1]),),
                                   (edges[-1] + 1,), (None,)], "age double")
    labels = [r["age_binned"] for r in binning.bin_labels(probe, {"age": edges}).collect()]
    assert labels[:4] == ["age_1", "age_1", "age_2", f"age_{len(edges) - 1}"]
    assert labels[4] is None and labels[5] is None


def test_age_group_boundaries_and_birthday_age(spark):
    df = spark.createDataFrame([(25,), (26,), (55,), (65,), (66,), (0,), (None,)], "a int")
    got = [r["g"] for r in df.select(bands.age_group("a").alias("g")).collect()]
    assert got == ["<25", "25-35", "45-55", "55-65", "65+", None, None]
    d = spark.createDataFrame([(dt.date(1990, 6, 30),), (dt.date(1990, 7, 1),), (dt.date(2000, 2, 29),)], "dob date")
    ages = [r["a"] for r in d.select(bands.age_on("dob", F.lit("2025-06-30").cast("date")).alias("a")).collect()]
    assert ages == [35, 34, 25]


def test_look_back_periods_are_contiguous(spark):
    from riskspark.plans import frames

    for kind in ("daily", "weekly", "monthly"):
        rows = sorted(frames.periods(spark, kind, 5, "2025-06-18").collect(), key=lambda r: r["period_idx"])
        assert rows[0]["period_end"] == dt.date(2025, 6, 18)
        for newer, older in zip(rows, rows[1:]):
            assert older["period_start"] < newer["period_start"]
            assert older["period_end"] < newer["period_start"] or kind == "weekly"
        if kind == "monthly":
            assert rows[0]["period_start"] == dt.date(2025, 6, 1) and rows[1]["period_end"] == dt.date(2025, 5, 31)
        if kind == "weekly":
            assert all(r["period_start"].weekday() == 0 for r in rows)


def test_monthly_look_back_matches_calendar_months(spark, small):
    from riskspark.plans import monitoring
    from riskspark.sources.tables import Lending

    t = Lending(spark, small)
    a = {(r["model_id"], r["period_start"]): (r["n_scores"], r["auc"], r["psi"])
         for r in monitoring.monitor_look_back(t, "monthly", 6).collect()}
    b = {(r["model_id"], r["period_start"]): (r["n_scores"], r["auc"], r["psi"])
         for r in monitoring.monitor_periods(t).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        for x, y in zip(a[k][1:], b[k][1:]):
            assert (x is None and y is None) or math.isclose(x, y, abs_tol=1e-12)


def brute_keys(rows, columns):
    distinct = set(rows)
    found = []
    for size in range(1, len(columns) + 1):
        for some in combinations(range(len(columns)), size):
            if any(set(k) <= set(some) for k in found) or any(r[i] is None for r in distinct for i in some):
                continue
            if len({tuple(r[i] for i in some) for r in distinct}) == len(distinct):
                found.append(some)
    return sorted([columns[i] for i in k] for k in found)


def brute_tree(x, y, margin, depth, step, node=0):
    """Leaf value of every row of one tree, by trying all splits at values that occur."""
    p = 1 / (1 + np.exp(-margin))
    g, h = p - y, p * (1 - p)
    score = lambda m: g[m].sum() ** 2 / (h[m].sum() + 1)
    best, rule = 1e-9, None
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            gain = score(left) + score(~left) - score(left | True)
            if min(h[left].sum(), h[~left].sum()) >= 1 and gain > best + 1e-12:
                best, rule = gain, left
    if rule is None:
        return np.full(len(y), -step * g.sum() / (h.sum() + 1))
    out = np.empty(len(y))
    for side in (rule, ~rule):
        out[side] = brute_tree(x[side], y[side], margin[side], depth - 1, step)
    return out


def test_boosted_trees_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_WRITE", 2)
    rng = np.random.default_rng(0)
    x = np.stack([rng.integers(0, 9, 300), rng.integers(0, 2, 300), rng.integers(0, 5, 300)], axis=1).astype(float)
    y = (rng.random(300) < 1 / (1 + np.exp(3 - 0.6 * x[:, 0] * x[:, 1]))).astype(float)
    rows = spark.createDataFrame([("all", a.tolist(), float(b)) for a, b in zip(x, y)], "part string, features array<double>, label double").repartition(3)
    model = boosting.Model.from_json(boosting.fit(rows, trees=5, depth=3, step=0.3).to_json())
    margin = np.full(300, np.log(y.mean() / (1 - y.mean())))
    losses = []
    for _ in range(5):
        margin = margin + brute_tree(x, y, margin, 3, 0.3)
        p = 1 / (1 + np.exp(-margin))
        losses.append(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert np.allclose(model.margins(model.binned(x))[:, -1], margin)
    curve = boosting.learning_curve(model, rows).orderBy("tree").collect()
    assert np.allclose([r["logloss"] for r in curve], losses)
    better = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    assert math.isclose(curve[-1]["auc"], better.mean(), abs_tol=1e-6)
    predicted = rows.select("features", model.predicted(F.col("features")).alias("p")).collect()
    assert np.allclose([r["p"] for r in predicted], 1 / (1 + np.exp(-model.margins(model.binned(np.array([r["features"] for r in predicted])))[:, -1])))


def test_learning_curve_ranks_only_the_named_part(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(boosting, "written", lambda rows: stored.append(rows.cache()) or stored[-1])
    rows = spark.createDataFrame([(part, [float(i)], float(i > 4)) for part in ("train", "test") for i in range(8)], "part string, features array<double>, label double")
    tree = boosting.Tree(np.array([0, -1, -1]), np.array([0, 0, 0]), np.array([0.0, -1.0, 1.0]))
    model = boosting.Model([np.array([4.0])], 0.0, [tree, tree])
    curve = {(r["part"], r["tree"]): (r["logloss"], r["auc"]) for r in boosting.learning_curve(model, rows, ranked="test").collect()}
    assert {r["part"] for r in stored[0].select("part").distinct().collect()} == {"test"}
    for part, auc in (("train", None), ("test", 1.0)):
        for n in (1, 2):
            assert math.isclose(curve[part, n][0], math.log1p(math.exp(-n))) and curve[part, n][1] == auc


def test_boosting_reads_blocks_instead_of_rows(spark):
    rows = spark.createDataFrame([([float(i), 1.0], float(i % 2)) for i in range(50)], "features array<double>, label double").coalesce(1)
    model = boosting.Model([np.array([10.0, 20.0]), np.array([1.0])], 0.5, [])
    kept = boosting.packed(rows, model).collect()
    assert len(kept) == 1
    (bins, label, margin), = boosting.unpacked(iter([pd.DataFrame([r.asDict() for r in kept])]), 2)
    assert bins.tolist() == [[(i > 10) + (i > 20), 0] for i in range(50)]
    assert label.tolist() == [i % 2 for i in range(50)] and set(margin) == {0.5}
