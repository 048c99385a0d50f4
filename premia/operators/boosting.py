"""Boosted regression trees on binned rows.

A row takes about 30 bytes: the bin of each number and category, and what the trees so far leave
unexplained.  Up to ``ROWS_IN_ONE_TASK`` rows are trained on in one task, as a Spark job per level of
every tree would take far longer than its work.  With more, every task counts histograms of its own
rows, and their sums give the splits (PLANET, Panda et al., 2009).  Both ways give the same trees.

The result is written in Spark ML's format and read back as a ``GBTRegressionModel``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.forests import Bins, best_splits, choices, fit_bins, histograms, in_blocks, leaves
from premia.operators.materialize import materialize
from premia.operators.preprocess import PreprocessorModel
from premia.presets import BoostingParams
from premia.session import run_dir
from premia.workers import send_by_value

LOW_SENTINEL = -1.0e6
HIGH_SENTINEL = 1.0e6
#: Rows up to which training in one task is faster than a job per level.
ROWS_IN_ONE_TASK = 1_500_000
#: Trees after which the unexplained rest is written to shared storage.
TREES_PER_CHECKPOINT = 10
#: As in forests, with the training rows of each node and the variance that its split removes.
NODE = np.dtype([("input", "i4"), ("cut", "i4"), ("child", "i4"), ("value", "f8"), ("rows", "i8"), ("gain", "f8")])
SPLIT = "node int, input int, cut int, rows double, total double, beyond double, total_beyond double"
NODE_DATA = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
             "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
             "numCategories: int>>")


def training_rows(rows: DataFrame, pre: PreprocessorModel, label: str, two_sided: bool) -> DataFrame:
    """Standardised numbers, categories as text and ``label``, whose metadata tell the slots that they take in a model's input.

    With ``two_sided`` every number comes a second time, negated: a missing one, always the least, is then the greatest.
    """
    fitted, numbers, first = pre.fitted, pre.numbers(), {}
    for slot, _, source in pre.slot_names():
        first.setdefault(source, slot)
    slots = [first[c] for c in fitted["numeric"]]
    again = range(pre.width(), pre.width() + len(numbers)) if two_sided else []
    layout = {"numbers": [*slots, *again], "negated": len(again), "categories": [first.get(c, 0) for c in fitted["categorical"]],
              "values": [fitted["vocab"][c] for c in fitted["categorical"]], "width": pre.width() + len(again)}
    columns = [*numbers, *[-x for x in numbers if two_sided], *[F.col(c).cast("string") for c in fitted["categorical"]]]
    return rows.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)],
                       F.col(label).cast("double").alias("label", metadata={"layout": json.dumps(layout)}))


def grown(splits: Callable[[np.ndarray, np.ndarray], list[tuple]], depth: int) -> np.ndarray:
    """A tree, level by level; ``splits`` gives a ``SPLIT`` for each of the nodes at the end of a tree."""
    tree, nodes = np.array([(-1, 0, 0, 0.0, 0, 0.0)], NODE), np.array([0])
    for _ in range(depth):
        if not len(nodes):
            break
        added = []
        for node, column, cut, rows, total, beyond, total_beyond in sorted(splits(tree, nodes)):
            tree[node] = (-1, 0, 0, total / rows if rows else 0.0, rows, 0.0)
            if column >= 0:
                parts = [(rows - beyond, total - total_beyond), (beyond, total_beyond)]
                gain = (sum(s * s / n for n, s in parts) - total * total / rows) / rows
                tree[node] = (column, cut, len(tree) + len(added), total / rows, rows, gain)
                added += [(-1, 0, 0, s / n, n, 0.0) for n, s in parts]
        nodes = np.arange(len(tree), len(tree) + len(added))
        tree = np.concatenate([tree, np.array(added, NODE)])
    return tree


@dataclass
class Sample:
    """Rows that a tree learns from, by column, and the node that each has reached."""

    columns: np.ndarray
    rest: np.ndarray
    at: np.ndarray

    def sums(self, tree: np.ndarray, nodes: np.ndarray, bins: Bins) -> np.ndarray:
        """Rows and their rest per node and bin, once the rows have moved on to ``nodes``, the last ones of the tree."""
        self.at = leaves(self.columns.T, tree, len(bins.bounds), self.at)
        if (self.at < nodes[0]).any():
            going = np.flatnonzero(self.at >= nodes[0])
            self.columns, self.rest, self.at = self.columns[:, going], self.rest[going], self.at[going]
        used = np.ones((len(nodes), len(bins.sizes)), bool)
        return histograms(self.columns, self.at - nodes[0], len(nodes), np.ones(len(self.at)), self.rest, bins, used)


@dataclass
class Rows:
    """A block of training rows: their bins, and what is left of their labels."""

    block: int
    cells: np.ndarray
    rest: np.ndarray

    def sampled(self, number: int, p: BoostingParams) -> Sample:
        """The rows that the tree of this number learns from."""
        drawn = np.random.default_rng([p.seed, self.block, number]).integers(0, 1 << 16, len(self.rest), np.uint16)
        held = np.flatnonzero(drawn < p.row_sample * (1 << 16))
        return Sample(np.ascontiguousarray(self.cells[held].T), self.rest[held], np.zeros(len(held), np.int64))

    def after(self, tree: np.ndarray, weight: float, bins: Bins) -> Rows:
        return Rows(self.block, self.cells, self.rest - weight * tree["value"][leaves(self.cells, tree, len(bins.bounds))])


def split_of(node: int, sums: np.ndarray, number: int, bins: Bins, p: BoostingParams) -> tuple:
    """The best split of a node, as in ``SPLIT``; its input is -1 if there is none."""
    rows, total = sums[:, :bins.sizes[0]].sum(axis=1)
    allowed, _ = choices([p.seed, number, node], 1, bins, str(p.feature_sample) if p.feature_sample < 1 else "all")
    with np.errstate(divide="ignore", invalid="ignore"):
        found = best_splits(sums[:, None], np.array([rows]), np.array([total]), allowed, bins, max(1, p.min_child))
    column, cut, beyond, total_beyond = (part[0].item() for part in found)
    return node, column if rows else -1, cut, rows.item(), total.item(), beyond, total_beyond


def scaled(tree: np.ndarray, number: int) -> np.ndarray:
    """As in Spark ML, trees after the first learn the gradient of the squared error, which is twice the rest."""
    if number:
        tree["value"] *= 2
        tree["gain"] *= 4
    return tree


def weight_of(number: int, p: BoostingParams) -> float:
    return p.rate if number else 1.0


def trained_in_one_task(blocks: DataFrame, bins: Bins, kind: np.dtype, p: BoostingParams) -> list[np.ndarray]:
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = sorted((rows for pdf in batches for rows in unpacked(pdf, kind)), key=lambda rows: rows.block)
        for number in range(p.rounds if held else 0):
            samples = [rows.sampled(number, p) for rows in held]

            def splits(tree: np.ndarray, nodes: np.ndarray) -> list[tuple]:
                sums = sum(sample.sums(tree, nodes, bins) for sample in samples)
                return [split_of(int(node), sums[:, i], number, bins, p) for i, node in enumerate(nodes)]

            tree = scaled(grown(splits, p.depth), number)
            held = [rows.after(tree, weight_of(number, p), bins) for rows in held]
            yield pd.DataFrame({"number": [number], "nodes": [tree.tobytes()]})

    found = blocks.repartition(1).mapInPandas(train, "number int, nodes binary").collect()
    return [np.frombuffer(r.nodes, NODE) for r in sorted(found)]


def unpacked(pdf: pd.DataFrame, kind: np.dtype) -> Iterator[Rows]:
    for block in pdf.itertuples():
        yield Rows(block.block, np.frombuffer(block.cells, kind).reshape(block.n, -1), np.frombuffer(block.labels))


def trained_in_many_tasks(blocks: DataFrame, bins: Bins, kind: np.dtype, p: BoostingParams) -> list[np.ndarray]:
    spark, trees = blocks.sparkSession, []
    rest, before = blocks.repartition(spark.sparkContext.defaultParallelism).persist(), None
    for number in range(p.rounds):
        def splits(tree: np.ndarray, nodes: np.ndarray) -> list[tuple]:
            def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                sums = None
                for pdf in batches:
                    for rows in unpacked(pdf, kind):
                        found = rows.sampled(number, p).sums(tree, nodes, bins)
                        sums = found if sums is None else sums + found
                if sums is not None:
                    yield pd.DataFrame({"node": nodes, "sums": [sums[:, i].tobytes() for i in range(len(nodes))]})

            def choose(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
                sums = np.sum([np.frombuffer(s) for s in pdf["sums"]], axis=0).reshape(2, -1)
                return pd.DataFrame([split_of(int(key[0]), sums, number, bins, p)])

            return rest.mapInPandas(count, "node int, sums binary").groupBy("node").applyInPandas(choose, SPLIT).collect()

        tree = scaled(grown(splits, p.depth), number)
        trees.append(tree)
        if before is not None:
            before.unpersist()
        before, weight = rest, weight_of(number, p)

        def subtract(batches: Iterator[pd.DataFrame], tree=tree, weight=weight) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield pdf.assign(labels=[rows.after(tree, weight, bins).rest.tobytes() for rows in unpacked(pdf, kind)])

        if number + 1 < p.rounds:
            rest = rest.mapInPandas(subtract, blocks.schema)
            # Computed by the next pass over the rows.
            rest = (materialize(rest) if (number + 1) % TREES_PER_CHECKPOINT == 0 else rest).persist()
    before.unpersist()
    return trees


@dataclass
class Booster:
    """Fits a ``GBTRegressionModel`` to rows made by :func:`training_rows`."""

    params: BoostingParams

    def fit(self, rows: DataFrame) -> GBTRegressionModel:
        send_by_value()
        layout, p = json.loads(rows.schema["label"].metadata["layout"]), self.params
        columns: list[Column] = [F.col(c) for c in rows.columns[:-1]]
        once = len(layout["numbers"]) - layout["negated"]
        bins = fit_bins(rows, columns[:once], layout["values"], p.max_bins)
        bins = Bins([*bins.bounds, *[[-x for x in reversed(b)] for b in bins.bounds if layout["negated"]]], bins.values)
        blocks, kind = materialize(in_blocks(rows, columns, bins, "label")), np.min_scalar_type(max(bins.sizes))
        n = blocks.agg(F.sum("n")).first()[0]
        if not n:
            raise ValueError("boosted trees need at least one training row")
        trees = (trained_in_one_task if n <= ROWS_IN_ONE_TASK else trained_in_many_tasks)(blocks, bins, kind, p)
        if not np.isfinite(trees[0]["value"]).all():
            raise ValueError("labels must not be missing")
        return as_spark_model(rows.sparkSession, trees, bins, layout, p)


def split_on_slot(column: int, cut: int, bins: Bins, layout: dict) -> tuple[int, float, bool]:
    """The slot, the greatest value that goes left, and whether the rows up to the cut do."""
    numbers, once = layout["numbers"], len(layout["numbers"]) - layout["negated"]
    if column >= len(numbers):
        return layout["categories"][column - len(numbers)] + cut, 0.5, True
    if column < once:
        return numbers[column], bins.bounds[column][cut - 1] if cut else LOW_SENTINEL, True
    return numbers[column], float(np.nextafter(-bins.bounds[column][cut - 1], -np.inf)) if cut else HIGH_SENTINEL / 2, False


def as_spark_model(spark: SparkSession, trees: list[np.ndarray], bins: Bins, layout: dict, p: BoostingParams) -> GBTRegressionModel:
    """The trees as a model of Spark ML; impurities, which nothing here reads, are not kept."""
    path, nodes = run_dir(spark, "boosted_trees"), []
    for number, tree in enumerate(trees):
        for i, (column, cut, child, value, rows, gain) in enumerate(tree.tolist()):
            left, right, split, gain = -1, -1, (-1, [], -1), gain if column >= 0 else -1.0
            if column >= 0:
                slot, threshold, ordered = split_on_slot(column, cut, bins, layout)
                left, right, split = child + (not ordered), child + ordered, (slot, [threshold], -1)
            nodes.append((number, (i, value, 0.0, [float(rows), value * rows, 0.0], rows, gain, left, right, split)))

    def described(kind: str, uid: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": {"impurity": "variance", "maxDepth": p.depth}, "defaultParamMap": {}, **more})

    about = described("GBTRegressionModel", "boosted", numFeatures=layout["width"], numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame([(i, described("DecisionTreeRegressionModel", f"tree-{i}"), weight_of(i, p)) for i in range(len(trees))],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, NODE_DATA).coalesce(1).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
