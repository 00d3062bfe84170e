"""Forests and boosting against brute-force versions, and their accuracy on held-out exams."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.plans import clinic
from riskframe.sources.tables import COLIC_FINDINGS
from tests.test_trees import _brute_tree, _merge


def portable(salt: str, key) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def exams(spark, tmp_path_factory) -> tuple[str, list[dict]]:
    """A folder with made-up exams, some delivered twice, and the rows without repeats."""
    draw = random.Random(8)
    rows = []
    for i in range(220):
        found = {f: float(draw.randint(0, 4)) for f in COLIC_FINDINGS}
        sick = found["pain"] + found["pulse"] + draw.random() * 3 > 6
        rows.append({"exam_id": 1000 + 7 * i, "outcome": draw.choice([2, 3]) if sick else 1, **found})
    folder = str(tmp_path_factory.mktemp("exams"))
    shape = "exam_id long, outcome int, " + ", ".join(f"{f} double" for f in COLIC_FINDINGS)
    spark.createDataFrame([tuple(r.values()) for r in rows + rows[:9]], shape).write.parquet(f"{folder}/vet_exams.parquet")
    return folder, [{**r, "y": int(r["outcome"] == 1)} for r in rows]


def train_rows(rows: list[dict]) -> list[dict]:
    return [r for r in rows if portable("colic", r["exam_id"]) % 100 >= 30]


def test_forest_grows_on_drawn_training_exams(spark, exams):
    folder, rows = exams
    train, expected = train_rows(rows), {}
    for tree in range(20):
        order = sorted(train, key=lambda r: (portable(f"rows{2000 + tree}", r["exam_id"]), r["exam_id"]))
        names = sorted(COLIC_FINDINGS, key=lambda f: (portable(f"features{1000 + tree}", f), f))[:5]
        grown = _merge(_brute_tree(order[: math.floor(0.3 * len(train) + 0.5)], [f for f in COLIC_FINDINGS if f in names], 0, 5, 5))
        expected |= {(tree, k): v for k, v in grown.items()}
    found = {
        (r.tree_id, r.node_id): ("leaf", r.prediction, r.n) if r.is_leaf else ("split", r.feature, r.threshold, r.n)
        for r in clinic.forest_fit(spark, folder).collect()
    }
    assert found == expected


def boosted(rows: list[dict], rounds: int) -> dict:
    """Least-squares boosting of depth 2, one row at a time."""
    margin, out = {r["exam_id"]: 0.0 for r in rows}, {}

    def error(r: list[float]) -> float:
        return sum((x - sum(r) / len(r)) ** 2 for x in r)

    def grow(part: list[dict], node: int, m: int, left: dict) -> None:
        r = [left[x["exam_id"]] for x in part]
        weight = sum(abs(x) * (1 - abs(x)) for x in r)
        best = None
        if node < 4 and len(part) > 10:
            for i, f in enumerate(COLIC_FINDINGS):
                for t in sorted({x[f] for x in part})[:-1]:
                    sides = [[left[x["exam_id"]] for x in part if (x[f] <= t) == side] for side in (True, False)]
                    key = (round(error(sides[0]) + error(sides[1]), 9), i, t)
                    best = key if best is None or key < best else best
        value = 0.5 * sum(r) / weight if weight else 0.0
        if best is None:
            out[m, node] = (None, None, len(part), round(value, 6))
            for x in part:
                margin[x["exam_id"]] += 0.1 * value
            return
        f, t = COLIC_FINDINGS[best[1]], best[2]
        out[m, node] = (f, t, len(part), round(value, 6))
        for k, side in enumerate((True, False)):
            grow([x for x in part if (x[f] <= t) == side], 2 * node + k, m, left)

    for m in range(rounds):
        grow(rows, 1, m, {r["exam_id"]: r["y"] - 1 / (1 + math.exp(-margin[r["exam_id"]])) for r in rows})
    return out


def test_boosting_grows_the_same_trees(spark, exams):
    folder, rows = exams
    nodes = clinic.fit_gbdt(clinic.training(spark, folder), n_trees=12)
    found = {(x.tree_id, x.node_id): (None if x.is_leaf else COLIC_FINDINGS[x.fidx], x.threshold, x.n, round(x.prediction, 6)) for x in nodes}
    assert found == boosted(train_rows(rows), 12)


def accuracy(scored, truth) -> float:
    return scored.join(truth, "exam_id").agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]


def test_accuracy_on_held_out_exams(spark, small_dir):
    truth = clinic.testing(spark, small_dir).select("exam_id", "y")
    forest, drawn = (accuracy(job(spark, small_dir), truth) for job in (clinic.forest_predict, clinic.forest_bootstrap_fit))
    assert drawn >= forest - 0.02
    votes = clinic.forest_bootstrap_fit(spark, small_dir).select((F.col("p") * 100).alias("votes")).collect()
    assert all(abs(r.votes - round(r.votes)) < 1e-9 for r in votes)
    plain, sampled = (accuracy(job(spark, small_dir), truth) for job in (clinic.gbdt_predict, clinic.gbt_subsampled_fit))
    assert sampled >= plain - 0.03


def second_order(rows: list[dict], rounds: int) -> dict:
    """Boosting by gradient and curvature, one row at a time; leaf values rounded."""
    margin, out = {r["exam_id"]: 0.0 for r in rows}, {}

    def sums(part: list[dict], p: dict) -> tuple[float, float]:
        return sum(p[x["exam_id"]] - x["y"] for x in part), sum(p[x["exam_id"]] * (1 - p[x["exam_id"]]) for x in part)

    def gain(g: float, h: float) -> float:
        return g * g / (h + 1)

    def grow(part: list[dict], node: int, m: int, p: dict) -> None:
        whole, best = sums(part, p), None
        if node < 4:
            for i, f in enumerate(COLIC_FINDINGS):
                for t in sorted({x[f] for x in part})[:-1]:
                    left, right = (sums([x for x in part if (x[f] <= t) == side], p) for side in (True, False))
                    more = gain(*left) + gain(*right) - gain(*whole)
                    if more > 0:
                        key = (-round(more, 9), i, t)
                        best = key if best is None or key < best else best
        value = -whole[0] / (whole[1] + 1)
        out[m, node] = (None, None, len(part), round(value, 6)) if best is None else (COLIC_FINDINGS[best[1]], best[2], len(part), round(value, 6))
        for k, side in enumerate((True, False)):
            inside = [x for x in part if best and (x[COLIC_FINDINGS[best[1]]] <= best[2]) == side]
            if best:
                grow(inside, 2 * node + k, m, p)
        if best is None:
            for x in part:
                margin[x["exam_id"]] += 0.3 * value

    for m in range(rounds):
        grow(rows, 1, m, {k: 1 / (1 + math.exp(-v)) for k, v in margin.items()})
    return out


def test_second_order_boosting_grows_the_same_trees(spark, exams):
    folder, rows = exams
    nodes = clinic.fit_second_order(clinic.training(spark, folder), n_trees=4)
    found = {(x.tree_id, x.node_id): (None if x.is_leaf else COLIC_FINDINGS[x.fidx], x.threshold, x.n, round(x.prediction, 6)) for x in nodes}
    assert found == second_order(train_rows(rows), 4)


def test_purity_tree_uses_each_finding_once(spark, exams):
    folder, rows = exams

    def grow(part: list[dict], left: list[str], node: int, out: dict) -> dict:
        ys = [r["outcome"] for r in part]
        most = max(ys.count(c) for c in (1, 2, 3))
        best = None
        if len(part) > 5 and most / len(part) < 0.8:
            for f in left:
                for t in sorted({r[f] for r in part})[:-1]:
                    sides = [[r["outcome"] for r in part if (r[f] <= t) == side] for side in (True, False)]
                    impurity = sum(len(s) * (1 - sum((s.count(c) / len(s)) ** 2 for c in (1, 2, 3))) for s in sides) / len(part)
                    key = (round(impurity, 9), COLIC_FINDINGS.index(f), t)
                    best = key if best is None or key < best else best
        if best is None:
            out[node] = ("leaf", float(next(c for c in (1, 2, 3) if ys.count(c) == most)), len(part))
            return out
        f, t = COLIC_FINDINGS[best[1]], best[2]
        out[node] = ("split", f, t, len(part))
        for k, side in enumerate((True, False)):
            grow([r for r in part if (r[f] <= t) == side], [x for x in left if x != f], 2 * node + k, out)
        return out

    found = {r.node_id: ("leaf", r.prediction, r.n) if r.is_leaf else ("split", r.feature, r.threshold, r.n) for r in clinic.cart_fit_purity(spark, folder).collect()}
    assert found == _merge(grow(train_rows(rows), COLIC_FINDINGS, 1, {}))


def test_rules_cover_the_test_exams(spark, exams):
    folder, rows = exams
    test = [r for r in rows if portable("colic", r["exam_id"]) % 100 < 30]
    rules = clinic.tree_rules(spark, folder).collect()
    classes = {r.exam_id: r.prediction for r in clinic.tree_predict(spark, folder).collect()}
    assert sum(r.n for r in rules) == len(test) == len(classes)
    for r in rules:
        inside = [x for x in test if eval(r.rule or "True", {}, x)]
        assert (r.n, r.n_1, r.n_2, r.n_3) == (len(inside), *(sum(x["outcome"] == k for x in inside) for k in (1, 2, 3)))
        assert {classes[x["exam_id"]] for x in inside} <= {r.prediction}


def test_staged_accuracy_follows_the_trees(spark, exams):
    folder, rows = exams
    trees: dict[int, dict] = {}
    for r in clinic.gbdt_fit(spark, folder).collect():
        trees.setdefault(r.tree_id, {})[r.node_id] = r
    p = {r.exam_id: r.p for r in clinic.gbdt_predict(spark, folder).collect()}
    right: dict[tuple, list] = {}
    for x in rows:
        margin, part = 0.0, "test" if portable("colic", x["exam_id"]) % 100 < 30 else "train"
        for m in range(100):
            node = trees[m][1]
            while not node.is_leaf:
                node = trees[m][2 * node.node_id + (x[node.feature] > node.threshold)]
            margin += 0.1 * node.prediction
            right.setdefault((m + 1, part), []).append((margin > 0) == x["y"])
        assert part == "train" or math.isclose(p[x["exam_id"]], 1 / (1 + math.exp(-margin)), rel_tol=1e-9)
    for r in clinic.gbdt_staged_accuracy(spark, folder).collect():
        assert math.isclose(r.accuracy, np.mean(right[r.n_trees, r.split]))
