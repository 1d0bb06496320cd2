"""Boosted trees with second-order steps and regularised leaves.

Every feature is cut at quantiles once, so a row is a few small bin numbers. One pass over the rows per
level of a tree adds up the first and second derivatives of the log loss by node, feature and bin: in
each task first, then over all tasks. The driver sees these sums only, whose number does not depend on
that of the rows, and picks the splits. The rows are stored in blocks, a few arrays each, because every
pass reads them anew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators import curves
from riskspark.session import run_dir

BLOCK = "bins binary, label binary, margin binary"

#: Trees that a pass applies to the rows anew before their margins are written down.
TREES_PER_WRITE = 10


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


@dataclass
class Tree:
    """Nodes by number: the children of node k are 2k + 1 (bin up to ``cut``) and 2k + 2. A leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n, dtype=int), np.zeros(n))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Number of the leaf that each row of ``bins`` falls into."""
        node, row, by_feature = np.zeros(len(bins), dtype=int), np.arange(len(bins)), bins.T.ravel()
        for _ in range((len(self.feature) + 1).bit_length() - 2):
            feature = self.feature.take(node)
            below = 2 * node + 1 + (by_feature.take(np.maximum(feature, 0) * len(bins) + row) > self.cut.take(node))
            node = np.where(feature >= 0, below, node)
        return node


@dataclass
class Model:
    """Cut points of every feature, the common start in log-odds, and the trees."""

    edges: list[np.ndarray]
    start: float
    trees: list[Tree]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Bin numbers of rows of features; a value equal to a cut point lies below it."""
        return np.stack([np.searchsorted(e, features[:, i], side="left") for i, e in enumerate(self.edges)], axis=1).astype(np.uint8)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Log-odds after no tree, one tree and so on: a column each."""
        steps = [t.value[t.leaves(bins)] for t in self.trees]
        return self.start + np.cumsum(np.stack([np.zeros(len(bins)), *steps], axis=1), axis=1)

    def moved(self, bins: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """``margin`` after the steps of all trees."""
        return sum((t.value[t.leaves(bins)] for t in self.trees), margin)

    def predicted(self, features: Column) -> Column:
        """Probability of the label for an array of features."""

        @F.pandas_udf("double")
        def predict(rows: pd.Series) -> pd.Series:
            return pd.Series(probability(self.margins(self.binned(np.stack(rows)))[:, -1]) if len(rows) else [], dtype=float)

        return predict(features)

    def to_json(self) -> str:
        trees = [{"feature": t.feature.tolist(), "cut": t.cut.tolist(), "value": t.value.tolist()} for t in self.trees]
        return json.dumps({"edges": [e.tolist() for e in self.edges], "start": self.start, "trees": trees})

    @classmethod
    def from_json(cls, text: str) -> Model:
        m = json.loads(text)
        return cls([np.array(e, dtype=float) for e in m["edges"]], m["start"], [Tree(*map(np.array, (t["feature"], t["cut"], t["value"]))) for t in m["trees"]])


def best_split(grad: np.ndarray, curv: np.ndarray, min_curvature: float = 1.0) -> tuple[int, int] | None:
    """(feature, bin) after which a node gains most, from its sums by feature and bin; None without a gain.

    Ties go to the first feature and bin.
    """
    total_g, total_h = grad[0].sum(), curv[0].sum()
    left_g, left_h = np.cumsum(grad, axis=1), np.cumsum(curv, axis=1)
    right_g, right_h = total_g - left_g, total_h - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - total_g**2 / (total_h + 1)
    gain[(left_h < min_curvature) | (right_h < min_curvature)] = 0
    at = int(np.argmax(gain))
    return divmod(at, gain.shape[1]) if gain.flat[at] > 1e-9 else None


def sums_by_bin(rows: DataFrame, model: Model, done: int, tree: Tree, level: int, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of both derivatives for the nodes of a level, by node, feature and bin.

    ``rows``: blocks of bins, labels and margins, the log-odds after the first ``done`` trees.
    """
    first, nodes, width = 2**level - 1, 2**level, len(model.edges)
    later = Model(model.edges, 0.0, model.trees[done:])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, nodes, width, n_bins))
        for bins, label, margin in unpacked(batches, width):
            p = probability(later.moved(bins, margin))
            node = tree.leaves(bins) - first
            live = np.flatnonzero(node >= 0)
            begin, weights = node[live] * n_bins, ((p - label)[live], (p * (1 - p))[live])
            for feature in range(width):
                cells = begin + bins[live, feature]
                for total, weight in zip(sums, weights):
                    total[:, feature] += np.bincount(cells, weight, minlength=nodes * n_bins).reshape(nodes, n_bins)
        sums = sums.reshape(2, -1)
        cell = np.flatnonzero(sums[1])
        yield pd.DataFrame({"cell": cell, "g": sums[0][cell], "h": sums[1][cell]})

    found = rows.mapInPandas(add_up, "cell long, g double, h double").groupBy("cell").agg(F.sum("g").alias("g"), F.sum("h").alias("h")).toArrow()
    sums = np.zeros((2, nodes * width * n_bins))
    sums[:, found["cell"].to_numpy()] = found["g"].to_numpy(), found["h"].to_numpy()
    return tuple(sums.reshape(2, nodes, width, n_bins))


def grow_tree(rows: DataFrame, model: Model, done: int, depth: int, step: float, n_bins: int) -> Tree:
    tree, open_nodes = Tree.empty(depth), {0}
    for level in range(depth):
        grad, curv = sums_by_bin(rows, model, done, tree, level, n_bins)
        for node in sorted(open_nodes):
            g, h = grad[node - 2**level + 1], curv[node - 2**level + 1]
            open_nodes.remove(node)
            tree.value[node] = -step * g[0].sum() / (h[0].sum() + 1)
            if found := best_split(g, h):
                feature, cut = found
                tree.feature[node], tree.cut[node] = feature, cut
                for child, part in ((2 * node + 1, slice(cut + 1)), (2 * node + 2, slice(cut + 1, None))):
                    tree.value[child] = -step * g[feature, part].sum() / (h[feature, part].sum() + 1)
                    open_nodes.add(child)
        if not open_nodes:
            break
    return tree


def fit(rows: DataFrame, trees: int = 100, depth: int = 6, step: float = 0.3, cuts: int = 63) -> Model:
    """Fit to ``rows`` (features: array<double> without nulls, label 0 or 1).

    A split needs a summed second derivative of 1 on both sides, and a leaf's value is shrunk as by one
    more unit of it. Features are cut at up to ``cuts`` quantiles (255 at most).
    """
    width = rows.select(F.size("features").alias("n")).first()["n"]
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    found = rows.agg(F.avg("label").alias("rate"), *(F.percentile_approx(F.col("features")[i], shares).alias(f"q{i}") for i in range(width))).first()
    rate = min(max(found["rate"], 1e-6), 1 - 1e-6)
    model = Model([np.unique(found[f"q{i}"]) for i in range(width)], float(np.log(rate / (1 - rate))), [])

    kept = written(packed(rows, model))
    done = 0
    for _ in range(trees):
        model.trees.append(grow_tree(kept, model, done, depth, step, cuts + 1))
        if len(model.trees) - done == TREES_PER_WRITE and len(model.trees) < trees:
            kept, done = written(moved_on(kept, Model(model.edges, 0.0, model.trees[done:]))), len(model.trees)
    return model


def packed(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` in blocks: the bins feature by feature, the labels, and the common start as margins."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield block(model.binned(np.stack(batch["features"])), batch["label"].to_numpy(float), np.full(len(batch), model.start))

    return rows.select("features", F.col("label").cast("double").alias("label")).mapInPandas(pack, BLOCK)


def block(bins: np.ndarray, label: np.ndarray, margin: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"bins": [bins.T.tobytes()], "label": [label.tobytes()], "margin": [margin.tobytes()]})


def unpacked(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bins (a row each), labels and margins of every block."""
    for batch in batches:
        for bins, label, margin in batch.itertuples(index=False):
            yield np.frombuffer(bins, dtype=np.uint8).reshape(width, -1).T, np.frombuffer(label), np.frombuffer(margin)


def moved_on(rows: DataFrame, later: Model) -> DataFrame:
    """``rows`` with the steps of further trees added to their margins."""

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bins, label, margin in unpacked(batches, len(later.edges)):
            yield block(bins, label, later.moved(bins, margin))

    return rows.mapInPandas(move, BLOCK)


def written(rows: DataFrame) -> DataFrame:
    path = run_dir(rows.sparkSession, "boosting")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def learning_curve(model: Model, rows: DataFrame, ranked: str | None = None) -> DataFrame:
    """Mean log loss and AUC after every tree: (part, tree, logloss, auc), per value of ``part`` of the rows.

    The loss is added up where the rows are. An AUC needs all of a part's predictions in order, after every
    tree; if only that of one part is wanted, name it in ``ranked``, and the others are null.
    """
    labelled = rows.select("part", F.col("label").cast("double").alias("label"), "features")

    def stages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                some = batch.iloc[begin : begin + 1000]
                yield some, model.margins(model.binned(np.stack(some["features"])))[:, 1:]

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, margins in stages(batches):
            loss = pd.DataFrame(np.logaddexp(0, margins) - some["label"].to_numpy()[:, None] * margins)
            sums = loss.groupby(some["part"].to_numpy()).sum()
            n = some.groupby("part").size()
            yield pd.DataFrame({"part": np.repeat(sums.index, sums.shape[1]), "tree": np.tile(np.arange(1, sums.shape[1] + 1), len(sums)),
                                "loss": sums.to_numpy().ravel(), "n": np.repeat(n.to_numpy(), sums.shape[1])})

    def staged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, margins in stages(batches):
            n = margins.shape[1]
            yield pd.DataFrame({"part": np.repeat(some["part"].to_numpy(), n), "label": np.repeat(some["label"].to_numpy(), n),
                                "tree": np.tile(np.arange(1, n + 1), len(some)), "p": probability(margins).ravel()})

    mean = labelled.mapInPandas(losses, "part string, tree int, loss double, n long").groupBy("part", "tree").agg((F.sum("loss") / F.sum("n")).alias("logloss"))
    after = (labelled.where(F.col("part") == ranked) if ranked else labelled).mapInPandas(staged, "part string, label double, tree int, p double")
    counts = written(curves.collapse(after, ["part", "tree"], "p", "label"))
    auc = curves.auc_ks(curves.cumulate_by_range(counts, ["part", "tree"]), ["part", "tree"]).select("part", "tree", "auc")
    return mean.join(auc, ["part", "tree"], "left")
