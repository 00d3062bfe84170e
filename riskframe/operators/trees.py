"""Binary decision trees grown level by level on Spark.

All trees of an ensemble grow together. Each level is one aggregation over
the rows still in open nodes: a histogram per (tree, node, feature, value),
running sums along the values, and the best threshold per node. Only one
row per open node (its totals and winning split with both sides'
statistics) comes back to the driver, which decides leaves and splits and
routes the rows to the children with a broadcast join on the split table
(one row per split node, bounded by the tree size, not the data).

A fitted forest is a node table; prediction compiles it into nested
``CASE WHEN x <= t`` expressions, so scoring is a projection with no
shuffle and no Python stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.config import cut_lineage
from riskframe.operators.splits import WINDOW_MAX_DISTINCT, best_splits, histogram, max_distinct_per_feature, pick_best

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


@dataclass
class Node:
    tree_id: int
    node_id: int
    depth: int
    stats: dict[str, float]
    used: frozenset = frozenset()
    fidx: int | None = None
    threshold: float | None = None
    is_leaf: bool = False
    prediction: float | None = None
    gain_info: dict = field(default_factory=dict)

    @property
    def n(self) -> int:
        return int(self.stats["n"])


@dataclass
class TreeRule:
    """What a tree variant sums per row and how it decides.

    ``sums`` are per-row Columns summed per node side. ``criterion`` ranks
    thresholds (see ``splits.best_splits``). ``leaf_before_search(node)``
    closes a node from its totals alone; ``accept(node, best, spread_ok)``
    may refuse the best split; ``value(stats)`` is the node's prediction.
    ``reuse_features`` False forbids a feature already used on the path.
    """

    sums: dict[str, Column]
    criterion: Callable
    value: Callable[[dict], float]
    leaf_before_search: Callable[[Node], bool]
    maximise: bool = False
    spread: Column | None = None
    accept: Callable[[Node, dict, bool | None], bool] = lambda node, best, ok: True
    reuse_features: bool = True
    merge_equal_leaves: bool = True


def majority(classes: list[int]) -> Callable[[dict], float]:
    """Most frequent class, smallest on ties."""

    def value(stats: dict) -> float:
        best = max(classes, key=lambda c: (stats.get(f"c{c}", 0), -c))
        return float(best)

    return value


def class_sums(label: Column, classes: list[int]) -> dict[str, Column]:
    return {f"c{c}": (label == F.lit(c)).cast("long") for c in classes}


def grow(
    rows: DataFrame,
    features: list[str],
    tree_ids: list[int],
    rule: TreeRule,
    tree_features: dict[int, list[int]] | None = None,
    max_distinct: int | None = None,
) -> list[Node]:
    """Grow one tree per id in ``tree_ids`` from ``rows`` (columns tree_id, the features, sums' inputs).

    ``tree_features`` limits each tree to a subset of feature indices.
    ``max_distinct`` bounds the distinct values of any feature (measured in
    one pass when not given); above WINDOW_MAX_DISTINCT the threshold search
    uses range-split running sums.
    Returns the nodes of all trees, sibling leaves merged when the rule says so.
    """
    if max_distinct is None:
        max_distinct = max_distinct_per_feature(rows, features)
    ranged = max_distinct > WINDOW_MAX_DISTINCT
    spark = rows.sparkSession
    keys = ["tree_id", "node_id"]
    # Callers pass only the columns the features and sums need.
    work = rows.withColumn("node_id", F.lit(1).cast("long")).cache()
    nodes: dict[tuple[int, int], Node] = {}
    open_nodes = {(t, 1): Node(t, 1, 0, {}) for t in tree_ids}
    names = ["n"] + list(rule.sums)
    all_idx = list(range(len(features)))
    stale: DataFrame | None = None
    level = 0
    while open_nodes:
        allowed = _allowed_table(spark, open_nodes, tree_features, all_idx, rule.reuse_features)
        hist = histogram(work, keys, features, rule.sums, rule.spread, allowed)
        found = best_splits(
            hist, keys, list(rule.sums), rule.criterion, rule.maximise, rule.spread is not None, ranged
        )
        # One row per open node and feature: bounded by the tree size, not the data.
        results = pick_best(found.collect(), keys, names, rule.spread is not None)
        # The job above materialised this level's rows; the previous level's copy is no longer needed.
        if stale is not None:
            stale.unpersist()
            stale = None
        splits = []
        next_open: dict[tuple[int, int], Node] = {}
        for key, node in open_nodes.items():
            r = results.get(key)
            if r is None:
                # No allowed feature reached this node: it stays a leaf with the stats it has.
                _close(node, rule)
                nodes[key] = node
                continue
            node.stats = r["totals"]
            best = r["best"]
            spread_ok = r["spread_ok"] if rule.spread is not None else None
            if rule.leaf_before_search(node) or best is None or not rule.accept(node, best, spread_ok):
                _close(node, rule)
                nodes[key] = node
                continue
            node.fidx = int(best["fidx"])
            node.threshold = float(best["threshold"])
            node.prediction = rule.value(node.stats)
            node.gain_info = best
            nodes[key] = node
            splits.append((node.tree_id, node.node_id, node.fidx, node.threshold))
            for side, child_id in (("l", 2 * node.node_id), ("r", 2 * node.node_id + 1)):
                child = Node(
                    node.tree_id,
                    child_id,
                    node.depth + 1,
                    {s: float(best[f"{side}_{s}"] or 0) for s in names},
                    node.used | {node.fidx},
                )
                if rule.leaf_before_search(child) or _no_features(child, tree_features, all_idx, rule.reuse_features):
                    _close(child, rule)
                    nodes[(child.tree_id, child_id)] = child
                else:
                    next_open[(child.tree_id, child_id)] = child
        if not next_open:
            break
        stale = work
        work = _route(work, features, splits, next_open)
        level += 1
        if level % CHECKPOINT_LEVELS == 0:
            # Deep trees would otherwise plan an ever longer chain of joins and filters.
            work = cut_lineage(work)
            stale.unpersist()
            stale = None
        open_nodes = next_open
    if stale is not None:
        stale.unpersist()
    work.unpersist()
    result = list(nodes.values())
    if rule.merge_equal_leaves:
        result = merge_equal_leaves(result)
    return sorted(result, key=lambda x: (x.tree_id, x.node_id))


def _close(node: Node, rule: TreeRule) -> None:
    node.is_leaf = True
    node.fidx = None
    node.threshold = None
    node.prediction = rule.value(node.stats) if node.stats else None


def _no_features(node: Node, tree_features, all_idx, reuse: bool) -> bool:
    if reuse:
        return False
    pool = tree_features.get(node.tree_id, all_idx) if tree_features else all_idx
    return not [i for i in pool if i not in node.used]


def _allowed_table(spark: SparkSession, open_nodes, tree_features, all_idx, reuse: bool) -> DataFrame | None:
    """(tree_id, node_id, fidx) allowed per open node, or None when every feature is allowed."""
    if reuse and not tree_features:
        return None
    rows = []
    for (t, nid), node in open_nodes.items():
        pool = tree_features.get(t, all_idx) if tree_features else all_idx
        for i in pool:
            if reuse or i not in node.used:
                rows.append((t, nid, i))
    return spark.createDataFrame(rows, "tree_id int, node_id long, fidx int")


# Every this many levels the working rows are checkpointed to cut lineage.
CHECKPOINT_LEVELS = 5

# Up to this many splits per level, rows are routed by a CASE expression;
# beyond it, by broadcast joins on the split and open-node tables.
EXPRESSION_ROUTING_MAX = 8


def _route(work: DataFrame, features: list[str], splits: list[tuple], next_open: dict) -> DataFrame:
    """Send rows of split nodes to their children; keep only rows of children still open."""
    if len(splits) <= EXPRESSION_ROUTING_MAX and len(next_open) <= 2 * EXPRESSION_ROUTING_MAX:
        return _route_by_expression(work, features, splits, next_open).cache()
    spark = work.sparkSession
    split_df = spark.createDataFrame(splits, "tree_id int, node_id long, fidx int, threshold double")
    open_df = spark.createDataFrame(list(next_open.keys()), "tree_id int, node_id long")
    value = F.element_at(F.array(*[F.col(f).cast("double") for f in features]), F.col("fidx") + 1)
    child = F.when(value <= F.col("threshold"), F.col("node_id") * 2).otherwise(F.col("node_id") * 2 + 1)
    # Both tables hold one row per tree node: bounded broadcasts.
    moved = (
        work.join(F.broadcast(split_df), ["tree_id", "node_id"])
        .withColumn("node_id", child)
        .drop("fidx", "threshold")
        .join(F.broadcast(open_df), ["tree_id", "node_id"], "left_semi")
    )
    return moved.cache()


def _route_by_expression(work: DataFrame, features: list[str], splits: list[tuple], next_open: dict) -> DataFrame:
    child = None
    for t, nid, fidx, thr in splits:
        here = (F.col("tree_id") == F.lit(t)) & (F.col("node_id") == F.lit(nid))
        go = F.when(F.col(features[fidx]).cast("double") <= F.lit(thr), F.lit(2 * nid)).otherwise(F.lit(2 * nid + 1))
        child = F.when(here, go) if child is None else child.when(here, go)
    moved = work.withColumn("node_id", child.cast("long")).where(F.col("node_id").isNotNull())
    keep = None
    for t, nid in next_open:
        here = (F.col("tree_id") == F.lit(t)) & (F.col("node_id") == F.lit(nid))
        keep = here if keep is None else keep | here
    return moved.where(keep)


def merge_equal_leaves(nodes: list[Node]) -> list[Node]:
    """Replace a node whose two children are leaves with equal prediction by that leaf."""
    by_key = {(x.tree_id, x.node_id): x for x in nodes}
    changed = True
    while changed:
        changed = False
        for key in sorted(by_key, key=lambda k: (k[0], -k[1])):
            node = by_key.get(key)
            if node is None or node.is_leaf:
                continue
            left = by_key.get((node.tree_id, 2 * node.node_id))
            right = by_key.get((node.tree_id, 2 * node.node_id + 1))
            if left and right and left.is_leaf and right.is_leaf and left.prediction == right.prediction:
                node.is_leaf = True
                node.fidx = None
                node.threshold = None
                node.prediction = left.prediction
                del by_key[(left.tree_id, left.node_id)]
                del by_key[(right.tree_id, right.node_id)]
                changed = True
    return list(by_key.values())


def node_frame(spark: SparkSession, nodes: list[Node], features: list[str]) -> DataFrame:
    """The node table: tree_id, node_id, depth, feature, threshold, is_leaf, prediction, n."""
    rows = [
        (
            int(x.tree_id),
            int(x.node_id),
            int(x.depth),
            None if x.fidx is None else features[x.fidx],
            x.threshold,
            bool(x.is_leaf),
            None if x.prediction is None else float(x.prediction),
            x.n,
        )
        for x in nodes
    ]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def _children(nodes: list[Node]) -> dict:
    return {(x.tree_id, x.node_id): x for x in nodes}


def tree_expression(nodes: list[Node], features: list[str], tree_id: int, payload: str = "prediction") -> Column:
    """Nested CASE expression walking one tree: the leaf prediction, or the leaf id."""
    index = _children(nodes)

    def walk(node_id: int) -> Column:
        node = index[(tree_id, node_id)]
        if node.is_leaf:
            return F.lit(float(node.prediction)) if payload == "prediction" else F.lit(int(node.node_id)).cast("long")
        x = F.col(features[node.fidx]).cast("double")
        return F.when(x <= F.lit(node.threshold), walk(2 * node_id)).otherwise(walk(2 * node_id + 1))

    return walk(1)


def leaf_rules(nodes: list[Node], features: list[str], tree_id: int = 0) -> list[tuple[int, str, float]]:
    """(leaf node_id, rule text, prediction) for each leaf of one tree."""
    index = _children(nodes)
    out = []

    def walk(node_id: int, conds: list[str]) -> None:
        node = index[(tree_id, node_id)]
        if node.is_leaf:
            out.append((node_id, " and ".join(conds), node.prediction))
            return
        name, t = features[node.fidx], node.threshold
        walk(2 * node_id, conds + [f"{name} <= {t!r}"])
        walk(2 * node_id + 1, conds + [f"{name} > {t!r}"])

    walk(1, [])
    return out
