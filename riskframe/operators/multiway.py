"""Multiway information-gain (ID3) trees on categorical columns, grown on Spark.

Each level runs one aggregation: counts per (node, feature, value, label)
for the open nodes. From these counts the driver gets every open node's
class counts, each unused feature's information gain, and the class counts
of every child a split would create, so children that must be leaves are
closed without another pass. The count table is bounded by nodes times
categories, not by rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAIN_DIGITS = 9


@dataclass
class MultiNode:
    path: tuple[str, ...]
    counts: dict[int, int]
    used: frozenset = frozenset()
    feature: str | None = None
    is_leaf: bool = False
    children: dict[str, "MultiNode"] = field(default_factory=dict)

    @property
    def n(self) -> int:
        return sum(self.counts.values())

    @property
    def prediction(self) -> int:
        return min(self.counts, key=lambda c: (-self.counts[c], c)) if self.counts else 0

    @property
    def depth(self) -> int:
        return len(self.path)


def _entropy(counts) -> float:
    n = sum(counts)
    return -sum((c / n) * math.log2(c / n) for c in counts if c > 0) if n else 0.0


def grow_id3(
    rows: DataFrame,
    features: list[str],
    label: str,
    min_rows: int = 5,
    stop_share: float = 0.95,
    min_gain: float = 0.0,
) -> MultiNode:
    """Grow a multiway tree; a node is a leaf at <= min_rows rows, majority share >= stop_share,
    no unused feature, or best gain <= min_gain. Ties between features go to the earlier one."""
    work = rows.select(F.lit("").alias("_node"), F.col(label).cast("int").alias("_y"), *features).cache()
    root = None
    open_nodes: dict[str, MultiNode] = {"": None}
    while open_nodes:
        long = work.select(
            "_node",
            "_y",
            F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("v")) for f in features])).alias("e"),
        ).select("_node", "_y", "e.f", "e.v")
        # Bounded by open nodes x features x categories x labels.
        counts = long.groupBy("_node", "f", "v", "_y").agg(F.count(F.lit(1)).alias("n")).collect()
        table: dict[str, dict[str, dict[str, dict[int, int]]]] = {}
        for r in counts:
            table.setdefault(r["_node"], {}).setdefault(r["f"], {}).setdefault(r["v"], {})[int(r["_y"])] = int(r["n"])
        splits = []
        next_open: dict[str, MultiNode] = {}
        for key, node in open_nodes.items():
            per_f = table.get(key, {})
            any_f = next(iter(per_f.values()), {})
            node_counts: dict[int, int] = {}
            for vc in any_f.values():
                for c, k in vc.items():
                    node_counts[c] = node_counts.get(c, 0) + k
            if node is None:
                node = MultiNode((), node_counts)
                root = node
            else:
                node.counts = node_counts
            if _closes(node, features, min_rows, stop_share):
                node.is_leaf = True
                continue
            h = _entropy(list(node.counts.values()))
            best, best_gain = None, None
            for f in features:
                if f in node.used:
                    continue
                groups = per_f.get(f, {})
                cond = sum((sum(vc.values()) / node.n) * _entropy(list(vc.values())) for vc in groups.values())
                gain = round(h - cond, GAIN_DIGITS)
                if best_gain is None or gain > best_gain:
                    best, best_gain = f, gain
            if best is None or best_gain <= min_gain:
                node.is_leaf = True
                continue
            node.feature = best
            splits.append((key, best))
            for v in sorted(per_f[best], key=lambda x: (x is None, x)):
                child = MultiNode(node.path + (f"{best}={v}",), dict(per_f[best][v]), node.used | {best})
                node.children[v] = child
                if _closes(child, features, min_rows, stop_share):
                    child.is_leaf = True
                else:
                    next_open[_key(child.path)] = child
        if not next_open:
            break
        split_df = work.sparkSession.createDataFrame(splits, "_node string, _f string")
        chosen = F.coalesce(*[F.when(F.col("_f") == F.lit(f), F.col(f)) for f in features])
        step = F.concat(F.col("_f"), F.lit("="), chosen)
        moved = (
            work.join(F.broadcast(split_df), "_node")
            .withColumn("_node", F.when(F.col("_node") == "", step).otherwise(F.concat(F.col("_node"), F.lit("|"), step)))
            .drop("_f")
        )
        open_df = work.sparkSession.createDataFrame([(k,) for k in next_open], "_node string")
        nxt = moved.join(F.broadcast(open_df), "_node", "left_semi").cache()
        work.unpersist()
        work = nxt
        open_nodes = next_open
    work.unpersist()
    return root


def _key(path: tuple[str, ...]) -> str:
    return "|".join(path)


def _closes(node: MultiNode, features: list[str], min_rows: int, stop_share: float) -> bool:
    n = node.n
    if n <= min_rows:
        return True
    if n and max(node.counts.values()) / n >= stop_share:
        return True
    return all(f in node.used for f in features)


def node_rows(root: MultiNode) -> list[tuple]:
    """(node_path, depth, feature, is_leaf, prediction, n) for every node, depth first."""
    out = []

    def walk(node: MultiNode) -> None:
        out.append((list(node.path), node.depth, node.feature, node.is_leaf, node.prediction, node.n))
        for v in sorted(node.children, key=lambda x: (x is None, x)):
            walk(node.children[v])

    walk(root)
    return out


def predict_expression(root: MultiNode) -> Column:
    """Nested CASE over equality branches; an unseen value takes the node's majority."""

    def walk(node: MultiNode) -> Column:
        if node.is_leaf or not node.children:
            return F.lit(node.prediction)
        expr = None
        for v, child in node.children.items():
            cond = F.col(node.feature) == F.lit(v)
            expr = F.when(cond, walk(child)) if expr is None else expr.when(cond, walk(child))
        return expr.otherwise(F.lit(node.prediction))

    return walk(root)
