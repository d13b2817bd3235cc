"""Isolation forest over member features (Liu, Ting and Zhou, 2008).

Training: every tree draws its own subsample of ``min(256, n)`` members,
chosen as the members with the smallest seeded hash for that tree.  The
candidate rows per tree are thinned with a hash threshold before ranking,
so only about four times the subsample size per tree is ever shuffled.
Trees are grown in parallel, one pandas group per tree, and returned as
small node tables (at most ``2 * 256 - 1`` nodes each).

Scoring: the forest is broadcast and every batch of members walks all
trees with vectorised numpy in ``mapInPandas``.  The anomaly score is
``2 ** (-E[h(x)] / c(psi))``: larger means easier to isolate.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tree-growing and scoring functions run in Python workers; ship them
# by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; nodes as (node, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, 0)]  # (rows, depth, parent, side)
    while stack:
        rows, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(len(rows)), depth])
        if parent >= 0:
            nodes[parent][3 if side == 0 else 4] = node_id
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            continue
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][1] = f
        nodes[node_id][2] = t
        stack.append((rows[~go_left], depth + 1, node_id, 1))
        stack.append((rows[go_left], depth + 1, node_id, 0))
    return [tuple(n) for n in nodes]


@dataclass(frozen=True)
class ForestModel:
    trees: int
    sample_size: int
    features: tuple[str, ...]
    nodes: pd.DataFrame  # NODE_SCHEMA columns, all trees


def fit(
    features: DataFrame,
    key: str,
    columns: list[str],
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> ForestModel:
    """Grow the forest on Spark and return its (small) node table."""
    n = features.count()
    psi = int(min(sample_size, n))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    keep = 1.0 if n == 0 else min(1.0, 4.0 * psi / n + 64.0 / max(n, 1))
    # seeded hash per (member, tree) mapped to [0, 1)
    h = F.xxhash64(F.col(key), F.col("tree"), F.lit(seed)).cast("double") / F.lit(float(2**64)) + F.lit(0.5)
    candidates = (
        features.select(key, *columns)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn("u", h)
        .filter(F.col("u") < F.lit(keep))
    )
    ranked = candidates.withColumn(
        "r", F.row_number().over(Window.partitionBy("tree").orderBy("u", key))
    ).filter(F.col("r") <= psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[list(columns)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out

    nodes = ranked.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    return ForestModel(trees, psi, tuple(columns), nodes)


def pack(nodes: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Per-tree node arrays ordered by node id, with the leaf path adjustment."""
    packed = []
    for _, tree_nodes in nodes.groupby("tree", sort=True):
        order = tree_nodes.sort_values("node")
        size = order["size"].to_numpy()
        leaf_extra = np.array([average_path(s) for s in size])
        packed.append(
            (
                order["feature"].to_numpy(),
                order["threshold"].to_numpy(),
                order["left"].to_numpy(),
                order["right"].to_numpy(),
                order["depth"].to_numpy() + leaf_extra,
            )
        )
    return packed


def _path_lengths(x: np.ndarray, tree: tuple[np.ndarray, ...]) -> np.ndarray:
    feature, threshold, left, right, leaf_length = tree
    at = np.zeros(len(x), dtype=np.int64)
    while True:
        f = feature[at]
        inner = f >= 0
        if not inner.any():
            break
        idx = np.flatnonzero(inner)
        go_left = x[idx, f[idx]] < threshold[at[idx]]
        at[idx] = np.where(go_left, left[at[idx]], right[at[idx]])
    return leaf_length[at]


def score(
    model: ForestModel, features: DataFrame, key: str, out_column: str = "anomaly_score"
) -> DataFrame:
    """Add the anomaly score of each row, walking the broadcast forest."""
    spark = features.sparkSession
    shared = spark.sparkContext.broadcast(pack(model.nodes))
    columns = list(model.features)
    norm = average_path(model.sample_size)
    trees = model.trees

    def run(batches):
        per_tree = shared.value
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for g in per_tree:
                total += _path_lengths(x, g)
            mean_path = total / trees
            s = np.power(2.0, -mean_path / norm) if norm > 0 else np.full(len(pdf), 0.5)
            yield pd.DataFrame({key: pdf[key], out_column: s})

    schema = T.StructType(
        [features.schema[key], T.StructField(out_column, T.DoubleType())]
    )
    return features.select(key, *columns).mapInPandas(run, schema)
