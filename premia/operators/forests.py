"""Random regression forests whose trees are finished where their rows are.

Inputs are first put into bins, at most ``max_bins`` per number and one per category.
While a node holds many rows, its split comes from histograms that every task makes of its
own rows.  Histograms of deep levels would be far larger than the rows themselves, so once a
node holds ``ROWS_BELOW`` rows or fewer, these are sent to one task, which grows everything
below it (PLANET, Panda et al., 2009).  Each row weighs in each tree as often as a bootstrap
sample holds it; the weight follows from the row's place, so it is the same in every pass.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.materialize import materialize
from premia.operators.preprocess import PreprocessorModel
from premia.presets import ForestParams
from premia.workers import send_by_value

#: Rows of a node from which on one task grows the tree below it.
ROWS_BELOW = 500_000
#: Rows that are stored, and handled, together.
ROWS_PER_BLOCK = 100_000
#: Histogram entries that a task holds at once.
ENTRIES = 4_000_000
#: ``input`` is -1 in leaves.  Rows beyond ``cut``, or equal to it in a category, go to ``child`` + 1, others to ``child``.
NODE = np.dtype([("input", "i4"), ("cut", "i4"), ("child", "i4"), ("value", "f8")])
#: Poisson(1) counts for the 65,536 values of 16 random bits.
SAMPLED = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


@dataclass(frozen=True)
class Bins:
    """Bounds between the bins of each number, and the values of each category."""

    bounds: list
    values: list

    @property
    def sizes(self) -> list[int]:
        return [len(b) + 2 for b in self.bounds] + [max(1, len(v)) for v in self.values]

    @property
    def slots(self) -> np.ndarray:
        """The feature that each bin belongs to: a number is one, and so is each value of a category."""
        numbers = np.repeat(np.arange(len(self.bounds)), self.sizes[:len(self.bounds)])
        return np.concatenate([numbers, len(self.bounds) + np.arange(sum(self.sizes) - len(numbers))]).astype(int)

    def cells(self, columns: list[pd.Series]) -> np.ndarray:
        """The bin of each row in each column; bin 0 of a number is for missing ones."""
        out = np.zeros((len(columns[0]), len(columns)), np.min_scalar_type(max(self.sizes)))
        for i, bounds in enumerate(self.bounds):
            x = columns[i].to_numpy(float, na_value=np.nan)
            out[:, i] = np.where(np.isnan(x), 0, 1 + np.searchsorted(bounds, x))
        for i, values in enumerate(self.values, len(self.bounds)):
            known = [v for v in values if v is not None]  # a missing value is the last one
            found = pd.Index(known, dtype=object).get_indexer(columns[i].astype(object)) if known else np.full(len(out), -1)
            out[:, i] = np.where(found < 0, len(values) - 1 if values else 0, found)
        return out


def inputs(pre: PreprocessorModel) -> list[Column]:
    """Standardised numbers and categories as text."""
    return [*pre.numbers(), *[F.col(c).cast("string") for c in pre.fitted["categorical"]]]


def fit_bins(rows: DataFrame, numbers: list[Column], categories: list[list], max_bins: int) -> Bins:
    """Bounds at quantiles, or between all values of a number that has few; ``categories`` are the values of each."""
    shares = [i / max_bins for i in range(1, max_bins)]
    if not numbers:
        return Bins([], categories)
    found = rows.agg(*[F.percentile_approx(x, shares, 2000) for x in numbers], *[F.approx_count_distinct(x) for x in numbers]).first()
    few = [i for i in range(len(numbers)) if found[len(numbers) + i] <= 2 * max_bins]
    values = dict(zip(few, rows.agg(*[F.collect_set(numbers[i]) for i in few]).first())) if few else {}
    bounds = []
    for i in range(len(numbers)):
        each = np.unique(values.get(i, []))
        bounds.append(((each[1:] + each[:-1]) / 2 if 0 < len(each) <= max_bins else np.unique(found[i] or [])).tolist())
    return Bins(bounds, categories)


def features_per_split(strategy: str, features: int) -> int:
    """How many features a split may choose from."""
    named = {"all": features, "sqrt": math.sqrt(features), "log2": math.log2(max(2, features)), "onethird": features / 3}
    return max(1, min(features, math.ceil(named[strategy] if strategy in named else float(strategy) * features)))


def histograms(columns: np.ndarray, at: np.ndarray, nodes: int, weight: np.ndarray, total: np.ndarray, bins: Bins,
               used: np.ndarray) -> np.ndarray:
    """Weights and weighted labels per node and bin, for the columns that the node uses."""
    out, start = np.zeros((2, nodes, sum(bins.sizes))), 0
    for i, size in enumerate(bins.sizes):
        if used[:, i].any():
            rows = slice(None) if used[:, i].all() else np.flatnonzero(used[at, i])
            key = at[rows] * size + columns[i, rows]
            for sums, values in zip(out, (weight, total)):
                sums[:, start:start + size] = np.bincount(key, values[rows], nodes * size).reshape(nodes, size)
        start += size
    return out


def choices(seeds: list, nodes: int, bins: Bins, strategy: str) -> tuple[np.ndarray, np.ndarray]:
    """The bins that each node may split at, and the columns that they are in."""
    slots = bins.slots
    features = int(slots[-1]) + 1
    n = features_per_split(strategy, features)
    if n == features:
        return np.ones((nodes, len(slots)), bool), np.ones((nodes, len(bins.sizes)), bool)
    drawn = np.random.default_rng(seeds).random((nodes, features), np.float32)
    allowed = (drawn <= np.partition(drawn, n - 1, axis=1)[:, n - 1:n])[:, slots]
    return allowed, np.logical_or.reduceat(allowed, np.cumsum([0, *bins.sizes[:-1]]), axis=1)


def best_splits(sums: np.ndarray, weight: np.ndarray, total: np.ndarray, allowed: np.ndarray, bins: Bins,
                min_leaf: int) -> tuple[np.ndarray, ...]:
    """Per node: the column (-1 without a split that lowers the squared error), the cut, and the weight and total beyond it."""
    beyond, start = sums.copy(), 0
    for size in bins.sizes[:len(bins.bounds)]:
        part = slice(start, start + size)
        beyond[:, :, part] = sums[:, :, part].sum(axis=2, keepdims=True) - np.cumsum(sums[:, :, part], axis=2)
        start += size
    w, s = beyond
    rest, whole = weight[:, None] - w, total ** 2 / weight
    with np.errstate(divide="ignore", invalid="ignore"):
        score = s ** 2 / w + (total[:, None] - s) ** 2 / rest
    score[~allowed | (w < min_leaf) | (rest < min_leaf)] = -np.inf
    place, node = score.argmax(axis=1), np.arange(len(weight))
    starts = np.cumsum([0, *bins.sizes[:-1]])
    column = np.searchsorted(starts, place, side="right") - 1
    better = score[node, place] > whole + 1e-10 * (1 + np.abs(whole))
    return np.where(better, column, -1), place - starts[column], w[node, place], s[node, place]


def beyond_cut(columns: np.ndarray, column: np.ndarray, cut: np.ndarray, numbers: int) -> np.ndarray:
    """Whether each row lies beyond the cut in its column."""
    value = columns[column, np.arange(len(column))]
    return np.where(column < numbers, value > cut, value == cut)


def leaves(cells: np.ndarray, tree: np.ndarray, numbers: int, start: np.ndarray | None = None) -> np.ndarray:
    """The leaf that each row ends in, from the root or the node where it is."""
    columns, cuts, children = (np.ascontiguousarray(tree[name]) for name in ("input", "cut", "child"))
    at, going = np.zeros(len(cells), np.int64) if start is None else start.copy(), np.arange(len(cells))
    while len(going := going[columns[at[going]] >= 0]):
        node = at[going]
        column, cut = columns[node], cuts[node]
        value = cells[going, column]
        at[going] = children[node] + np.where(column < numbers, value > cut, value == cut)
    return at


def grown(cells: np.ndarray, weight: np.ndarray, total: np.ndarray, depth: int, bins: Bins, params: ForestParams,
          seeds: list) -> np.ndarray:
    """The tree of these rows, level by level; values are relative to the mean label."""
    if math.prod(bins.sizes) < 1 << 62:  # equal rows count as one
        _, first, same = np.unique(np.ravel_multi_index(tuple(cells.T), bins.sizes), return_index=True, return_inverse=True)
        cells, weight, total = cells[first], np.bincount(same, weight), np.bincount(same, total)
    columns, at, count, levels, size = np.ascontiguousarray(cells.T), np.zeros(len(cells), np.int64), 1, [], 0
    while count:
        w, s = np.bincount(at, weight, count), np.bincount(at, total, count)
        level = np.zeros(count, NODE)
        level["value"], level["input"] = s / w, -1
        size += count
        step = max(1, ENTRIES // sum(bins.sizes)) if len(levels) < depth else count + 1
        for low in range(0, count if len(levels) < depth else 0, step):
            high = min(count, low + step)
            rows = slice(None) if high - low == count else np.flatnonzero((at >= low) & (at < high))
            allowed, used = choices([*seeds, len(levels), low], high - low, bins, params.features)
            sums = histograms(columns[:, rows], at[rows] - low, high - low, weight[rows], total[rows], bins, used)
            level["input"][low:high], level["cut"][low:high], *_ = best_splits(
                sums, w[low:high], s[low:high], allowed, bins, params.min_leaf)
        split = level["input"] >= 0
        level["child"][split] = size + 2 * np.arange(split.sum())
        levels.append(level)
        rows = np.flatnonzero(split[at])
        columns, weight, total, node = columns[:, rows], weight[rows], total[rows], level[at[rows]]
        at = node["child"] - size + beyond_cut(columns, node["input"], node["cut"], len(bins.bounds))
        count = 2 * int(split.sum())
    return np.concatenate(levels)


def sampled(block: int, rows: int, tree: int, params: ForestParams) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row of a block."""
    if not params.bootstrap:
        return np.ones(rows)
    return SAMPLED[np.random.default_rng([params.seed, block, tree]).integers(0, 1 << 16, rows, np.uint16)].astype(float)


def in_blocks(rows: DataFrame, inputs: list[Column], bins: Bins, label: str) -> DataFrame:
    """(block, n, cells, labels): the rows in bins, many to a block."""
    columns = {f"c{i}": c for i, c in enumerate(inputs)}
    names = list(columns)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        held, n, block = [], 0, TaskContext.get().partitionId() << 32

        def packed() -> pd.DataFrame:
            cells, labels = (np.concatenate(part) for part in zip(*held))
            return pd.DataFrame({"block": [block], "n": [len(labels)], "cells": [cells.tobytes()], "labels": [labels.tobytes()]})

        for pdf in batches:
            if len(pdf):
                held.append((bins.cells([pdf[name] for name in names]), pdf["label"].to_numpy(float)))
                n += len(pdf)
            if n >= ROWS_PER_BLOCK:
                yield packed()
                held, n, block = [], 0, block + 1
        if held:
            yield packed()

    return rows.select(*[c.alias(name) for name, c in columns.items()], F.col(label).cast("double").alias("label")).mapInPandas(
        pack, "block long, n long, cells binary, labels binary")


def fit_forest(rows: DataFrame, pre: PreprocessorModel, params: ForestParams, label: str) -> Forest:
    """A forest of ``params.trees`` trees on ``rows``."""
    send_by_value()
    bins = fit_bins(rows, pre.numbers(), [pre.fitted["vocab"][c] for c in pre.fitted["categorical"]], params.max_bins)
    blocks, kind, numbers = materialize(in_blocks(rows, inputs(pre), bins, label)), np.min_scalar_type(max(bins.sizes)), len(bins.bounds)
    n, mean = rows.agg(F.count(F.lit(1)), F.avg(F.col(label).cast("double"))).first()
    if not n:
        raise ValueError("a forest needs at least one training row")
    leaf = np.array([(-1, 0, 0, 0.0)], NODE)
    trees = [leaf] * params.trees
    # Nodes that are still to be grown, by tree and place: their depth and rows.
    open_nodes = {(tree, 0): (0, n) for tree in range(params.trees)}

    def rows_at(batches: Iterator[pd.DataFrame], wanted: dict) -> Iterator[tuple]:
        """(tree, cells, node of each row, weight, weighted label) per block, for the rows at wanted nodes."""
        for pdf in batches:
            for block in pdf.itertuples():
                cells = np.frombuffer(block.cells, kind).reshape(block.n, -1)
                labels = np.frombuffer(block.labels) - mean
                for tree, nodes in wanted.items():
                    weight = sampled(block.block, block.n, tree, params)
                    held = np.flatnonzero(weight)
                    at = leaves(cells[held], trees[tree], numbers)
                    here = np.isin(at, nodes)
                    held = held[here]
                    yield tree, cells[held], at[here], weight[held], weight[held] * labels[held]

    def by_tree(nodes) -> dict:
        return {tree: np.array(sorted(node for t, node in nodes if t == tree)) for tree in sorted({t for t, _ in nodes})}

    while large := {key for key, (depth, size) in open_nodes.items() if size > ROWS_BELOW}:
        wanted = by_tree(large)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for tree, cells, at, weight, total in rows_at(batches, wanted):
                nodes = wanted[tree]
                made = histograms(cells.T, np.searchsorted(nodes, at), len(nodes), weight, total, bins,
                                  np.ones((len(nodes), len(bins.sizes)), bool))
                sums[tree] = sums[tree] + made if tree in sums else made
            for tree, made in sums.items():
                yield pd.DataFrame({"tree": tree, "node": wanted[tree], "sums": [made[:, i].tobytes() for i in range(made.shape[1])]})

        def choose(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            sums = np.sum([np.frombuffer(s) for s in pdf["sums"]], axis=0).reshape(2, 1, -1)
            weight, total = sums[:, :, :bins.sizes[0]].sum(axis=2)
            allowed, _ = choices([params.seed, int(key[0]), int(key[1])], 1, bins, params.features)
            column, cut, beyond, _ = best_splits(sums, weight, total, allowed, bins, params.min_leaf)
            return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "input": column, "cut": cut, "value": total / weight,
                                 "size": weight, "beyond": beyond})

        found = blocks.mapInPandas(count, "tree int, node int, sums binary").groupBy("tree", "node").applyInPandas(
            choose, "tree int, node int, input int, cut int, value double, size double, beyond double").collect()
        for r in sorted(found):
            depth, _ = open_nodes.pop((r.tree, r.node))
            tree = trees[r.tree].copy()
            tree[r.node] = (-1, 0, 0, r.value)
            if r.input >= 0 and depth < params.depth:
                tree[r.node] = (r.input, r.cut, len(tree), r.value)
                open_nodes |= {(r.tree, len(tree)): (depth + 1, r.size - r.beyond), (r.tree, len(tree) + 1): (depth + 1, r.beyond)}
                tree = np.concatenate([tree, leaf, leaf])
            trees[r.tree] = tree

    wanted, depths = by_tree(open_nodes), {key: depth for key, (depth, _) in open_nodes.items()}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, cells, at, weight, total in rows_at(batches, wanted):
            order = np.argsort(at, kind="stable")
            nodes, starts = np.unique(at[order], return_index=True)
            parts = np.split(order, starts[1:]) if len(nodes) else []
            yield pd.DataFrame({"tree": tree, "node": nodes, "cells": [cells[p].tobytes() for p in parts],
                                "weight": [weight[p].astype(np.uint8).tobytes() for p in parts],
                                "total": [total[p].tobytes() for p in parts]})

    def finish(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        cells, weight, total = (np.frombuffer(b"".join(pdf[c]), t) for c, t in (("cells", kind), ("weight", np.uint8), ("total", float)))
        tree, node = int(key[0]), int(key[1])
        made = grown(cells.reshape(len(weight), -1), weight.astype(float), total, params.depth - depths[tree, node], bins,
                     params, [params.seed, tree, node])
        return pd.DataFrame({"tree": [tree], "node": [node], "nodes": [made.tobytes()]})

    # Many more partitions than nodes, so that few tasks have several of them.
    spread = min(2000, 3 * len(open_nodes))
    for r in sorted(blocks.mapInPandas(send, "tree int, node int, cells binary, weight binary, total binary").repartition(
            spread, "tree", "node").groupBy("tree", "node").applyInPandas(finish, "tree int, node int, nodes binary").collect()):
        below, tree = np.frombuffer(r.nodes, NODE).copy(), trees[r.tree].copy()
        below["child"] += len(tree) - 1  # its root takes the place of the node
        tree[r.node] = below[0]
        trees[r.tree] = np.concatenate([tree, below[1:]])
    for tree in trees:
        tree["value"] += mean
    return Forest(bins, trees, pre)


@dataclass
class Forest:
    """A fitted forest; it predicts the mean of its trees."""

    bins: Bins
    trees: list
    preprocessor: PreprocessorModel

    @property
    def getNumTrees(self) -> int:
        """Named as in Spark ML's tree models."""
        return len(self.trees)

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """(keep..., prediction)."""
        send_by_value()
        model = rows.sparkSession.sparkContext.broadcast((self.bins.bounds, self.bins.values, self.trees))

        def predict(batches: Iterator[tuple]) -> Iterator[pd.Series]:
            bounds, values, trees = model.value
            bins = Bins(bounds, values)
            for columns in batches:
                cells = bins.cells(list(columns))
                yield pd.Series(sum(tree["value"][leaves(cells, tree, len(bins.bounds))] for tree in trees) / len(trees))

        predict.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.Series]}
        return rows.select(*keep, F.pandas_udf(predict, "double")(*inputs(self.preprocessor)).alias("prediction"))

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        self.preprocessor.write().overwrite().save(f"{path}/preprocessor")
        spark.createDataFrame([(json.dumps([self.bins.bounds, self.bins.values]),)], "bins string").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/bins")
        spark.createDataFrame([(i, bytearray(tree.tobytes())) for i, tree in enumerate(self.trees)], "tree int, nodes binary").write.mode(
            "overwrite").parquet(f"{path}/trees")

    @staticmethod
    def load(path: str) -> Forest:
        spark = SparkSession.active()
        trees = sorted(spark.read.parquet(f"{path}/trees").collect())
        return Forest(Bins(*json.loads(spark.read.parquet(f"{path}/bins").first().bins)),
                      [np.frombuffer(r.nodes, NODE) for r in trees], PreprocessorModel.load(f"{path}/preprocessor"))
