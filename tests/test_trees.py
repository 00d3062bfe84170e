"""Tree growers against brute-force recursive versions on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskframe.operators import multiway, splits, trees

FEATS = ["a", "b", "c"]


def _rows(seed=3, n=60):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a, b, c = rng.randint(0, 5), rng.choice([0.5, 1.5, 2.5]), rng.randint(0, 3)
        y = 1 if (a > 2 and c != 1) or rng.random() < 0.1 else 0
        out.append((i, float(a), float(b), float(c), y))
    # odd rows: a duplicate-valued group and a constant feature for some rows
    out.append((n, 5.0, 0.5, 0.0, 1))
    out.append((n + 1, 5.0, 0.5, 0.0, 0))
    return out


def _gini(ys):
    n = len(ys)
    if n == 0:
        return 0.0
    return sum((ys.count(c) / n) * (1 - ys.count(c) / n) for c in set(ys))


def _best_split(rows, feats):
    best = None
    n = len(rows)
    for fi, f in enumerate(feats):
        values = sorted({r[f] for r in rows})
        for t in values[:-1]:
            left = [r["y"] for r in rows if r[f] <= t]
            right = [r["y"] for r in rows if r[f] > t]
            g = (len(left) * _gini(left) + len(right) * _gini(right)) / n
            key = (round(g, 9), fi, t)
            if best is None or key < best[0]:
                best = (key, fi, t)
    return best


def _majority(ys):
    return min(set(ys), key=lambda c: (-ys.count(c), c))


def _brute_tree(rows, feats, depth, max_depth, min_rows, node=1, out=None):
    out = {} if out is None else out
    ys = [r["y"] for r in rows]
    pure = len(set(ys)) == 1
    best = None if (pure or len(rows) <= min_rows or depth >= max_depth) else _best_split(rows, feats)
    if best is None:
        out[node] = ("leaf", float(_majority(ys)), len(rows))
        return out
    _, fi, t = best
    out[node] = ("split", feats[fi], t, len(rows))
    _brute_tree([r for r in rows if r[feats[fi]] <= t], feats, depth + 1, max_depth, min_rows, 2 * node, out)
    _brute_tree([r for r in rows if r[feats[fi]] > t], feats, depth + 1, max_depth, min_rows, 2 * node + 1, out)
    return out


def _merge(tree):
    changed = True
    while changed:
        changed = False
        for node in sorted(tree, reverse=True):
            v = tree.get(node)
            if v is None or v[0] != "split":
                continue
            left, right = tree.get(2 * node), tree.get(2 * node + 1)
            if left and right and left[0] == "leaf" and right[0] == "leaf" and left[1] == right[1]:
                tree[node] = ("leaf", left[1], v[3])
                del tree[2 * node], tree[2 * node + 1]
                changed = True
    return tree


def test_feature_best_split_matches_brute_force(spark):
    data = _rows()
    df = spark.createDataFrame(data, "id long, a double, b double, c double, y int")
    got = {r["variable"]: (r["threshold"], r["crit"]) for r in splits.feature_best_splits(
        df, FEATS, trees.class_sums(F.col("y"), [0, 1]), splits.weighted_gini(["c0", "c1"])
    ).collect()}
    rows = [dict(zip(["id", "a", "b", "c", "y"], r)) for r in data]
    for f in FEATS:
        key, _, t = _best_split(rows, [f])
        assert got[f][0] == t
        assert abs(got[f][1] - key[0]) < 1e-9


def test_depth_limited_tree_matches_brute_force(spark):
    data = _rows()
    df = spark.createDataFrame(data, "id long, a double, b double, c double, y int").repartition(3)
    rule = trees.TreeRule(
        sums=trees.class_sums(F.col("y"), [0, 1]),
        criterion=splits.weighted_gini(["c0", "c1"]),
        value=trees.majority([0, 1]),
        leaf_before_search=lambda nd: nd.n <= 5 or nd.depth >= 3 or max(nd.stats.get("c0", 0), nd.stats.get("c1", 0)) == nd.n,
    )
    nodes = trees.grow(df.select(F.lit(0).alias("tree_id"), "y", *FEATS), FEATS, [0], rule)
    got = {}
    for x in nodes:
        got[x.node_id] = ("leaf", x.prediction, x.n) if x.is_leaf else ("split", FEATS[x.fidx], x.threshold, x.n)
    rows = [dict(zip(["id", "a", "b", "c", "y"], r)) for r in data]
    assert got == _merge(_brute_tree(rows, FEATS, 0, 3, 5))


def test_tree_expression_routes_like_the_node_table(spark):
    data = _rows(seed=5)
    df = spark.createDataFrame(data, "id long, a double, b double, c double, y int")
    rule = trees.TreeRule(
        sums=trees.class_sums(F.col("y"), [0, 1]),
        criterion=splits.weighted_gini(["c0", "c1"]),
        value=trees.majority([0, 1]),
        leaf_before_search=lambda nd: nd.n <= 5 or nd.depth >= 2,
        merge_equal_leaves=False,
    )
    nodes = trees.grow(df.select(F.lit(0).alias("tree_id"), "y", *FEATS), FEATS, [0], rule)
    leaf_of = df.select("id", trees.tree_expression(nodes, FEATS, 0, payload="leaf").alias("leaf"))
    counts = {r["leaf"]: r["n"] for r in leaf_of.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    for x in nodes:
        if x.is_leaf:
            assert counts.get(x.node_id, 0) == x.n


def test_merge_equal_leaves_cascades():
    n = [
        trees.Node(0, 1, 0, {"n": 4}, fidx=0, threshold=1.0),
        trees.Node(0, 2, 1, {"n": 2}, fidx=1, threshold=2.0),
        trees.Node(0, 3, 1, {"n": 2}, is_leaf=True, prediction=1.0),
        trees.Node(0, 4, 2, {"n": 1}, is_leaf=True, prediction=1.0),
        trees.Node(0, 5, 2, {"n": 1}, is_leaf=True, prediction=1.0),
    ]
    out = trees.merge_equal_leaves(n)
    assert [(x.node_id, x.is_leaf, x.prediction) for x in out] == [(1, True, 1.0)]


def test_regression_split_spread_rule(spark):
    # y is constant on the left of every threshold of feature a, so the tree must stay a leaf.
    data = [(float(i), 0.0 if i < 6 else float(i % 2)) for i in range(8)]
    df = spark.createDataFrame(data, "a double, y double")
    y = F.col("y")
    rule = trees.TreeRule(
        sums={"s1": y, "s2": y * y},
        criterion=splits.summed_sse(),
        value=lambda st: st["s1"] / st["n"],
        leaf_before_search=lambda nd: nd.n <= 1 or nd.depth >= 3,
        spread=y,
        accept=lambda nd, best, ok: bool(ok),
    )
    nodes = trees.grow(df.select(F.lit(0).alias("tree_id"), "y", "a"), ["a"], [0], rule)
    root = [x for x in nodes if x.node_id == 1][0]
    # Thresholds 0..4 leave a constant left side, 6 leaves one row on the right; only t=5 keeps two values
    # on both sides ([0..5] all 0 -> no), so no split qualifies.
    assert root.is_leaf


def test_id3_learns_a_rule_over_two_attributes(spark):
    # Every combination once: a parcel ships if it is light, or else if its zone is near.
    parcels = [(w, z, s, int(w == "light" or z == "near")) for w in ("light", "heavy") for z in ("near", "far", "sea") for s in ("box", "tube")]
    df = spark.createDataFrame(parcels, "weight string, zone string, shape string, ships int")
    root = multiway.grow_id3(df, ["zone", "shape", "weight"], "ships", min_rows=0, stop_share=1.0)
    assert root.feature == "weight"
    assert root.children["light"].is_leaf
    assert root.children["heavy"].feature == "zone"
    found = df.select(multiway.predict_expression(root).alias("p"), "ships").collect()
    assert all(r["p"] == r["ships"] for r in found)
    # An unseen value stops at the root and takes its majority.
    unseen = spark.createDataFrame([("none", "near", "box", 1)], df.schema)
    assert unseen.select(multiway.predict_expression(root).alias("p")).collect()[0]["p"] == root.prediction


def test_range_split_search_equals_window_search(spark):
    data = _rows(seed=9, n=300)
    df = spark.createDataFrame(data, "id long, a double, b double, c double, y int")
    y = F.col("y").cast("double")
    keyed = df.select(F.lit(0).alias("tree_id"), F.lit(1).cast("long").alias("node_id"), "y", *FEATS)
    hist = splits.histogram(keyed, ["tree_id", "node_id"], FEATS, {"s1": y, "s2": y * y}, y)
    out = []
    for ranged in (False, True):
        found = splits.best_splits(hist, ["tree_id", "node_id"], ["s1", "s2"], splits.summed_sse(), False, True, ranged)
        out.append(sorted((r["fidx"], r["best"]["threshold"], round(r["best"]["crit"], 9), r["spread_ok"]) for r in found.collect()))
    assert out[0] == out[1]
