"""Decision trees, forests and boosting on equine colic admissions.

Every job starts from the distinct exams (rows equal in ``exam_id`` are
copies), labels survival ``y`` = 1 when the outcome is 1 (lived), and
splits exams into training and test by a portable hash of ``exam_id``, so
the split does not depend on partitioning or row order.
"""

from __future__ import annotations

import hashlib
import math
import time
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import fitted
from riskframe.functions.hashing import hash_split, portable_hash
from riskframe.operators import ensembles, model_search, splits, trees
from riskframe.operators.ordered import order_statistics, smallest_per_group
from riskframe.operators.prep import bucketize
from riskframe.sources import tables
from riskframe.sources.tables import COLIC_FINDINGS

SPLIT_SALT = "colic"
TEST_PERCENT = 30
OUTCOMES = [1, 2, 3]


def exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exams with ``y`` (1 lived) and ``split`` (train or test)."""
    df = tables.vet_exams(spark, base_dir)
    return df.withColumns(
        {
            "y": (F.col("outcome") == 1).cast("int"),
            "split": hash_split(SPLIT_SALT, "exam_id", TEST_PERCENT),
        }
    )


def training(spark: SparkSession, base_dir: str) -> DataFrame:
    return exams(spark, base_dir).where(F.col("split") == "train")


def testing(spark: SparkSession, base_dir: str) -> DataFrame:
    return exams(spark, base_dir).where(F.col("split") == "test")


# ---------------------------------------------------------------------------
# Reports and split statistics
# ---------------------------------------------------------------------------


def exam_outcome_by_clinic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome mix of distinct admissions per clinic."""
    df = tables.vet_exams(spark, base_dir)
    return df.groupBy("clinic_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome") == 1).alias("n_lived"),
        F.count_if(F.col("outcome") == 2).alias("n_died"),
        F.count_if(F.col("outcome") == 3).alias("n_euthanised"),
    )


def group_sse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-group squared error of pulse for each other finding's values."""
    others = [f for f in COLIC_FINDINGS if f != "pulse"]
    return splits.group_sse(tables.vet_exams(spark, base_dir), others, "pulse")


def _gini_sums() -> dict:
    return trees.class_sums(F.col("y"), [0, 1])


def best_split_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per finding, the training threshold of least weighted Gini of survival."""
    best = splits.feature_best_splits(
        training(spark, base_dir), COLIC_FINDINGS, _gini_sums(), splits.weighted_gini(["c0", "c1"])
    )
    return best.select("variable", "threshold", F.col("crit").alias("gini"))


def best_split_sse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per finding, the training threshold of least summed squared error of survival."""
    y = F.col("y").cast("double")
    best = splits.feature_best_splits(
        training(spark, base_dir), COLIC_FINDINGS, {"s1": y, "s2": y * y}, splits.summed_sse()
    )
    return best.select("variable", "threshold", F.col("crit").alias("sse"))


def supervised_binarize(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 where a finding is at or below its best Gini threshold, else 0, for every exam."""
    thresholds = {r["variable"]: r["threshold"] for r in best_split_gini(spark, base_dir).collect()}
    names = [f for f in COLIC_FINDINGS if f in thresholds]
    df = exams(spark, base_dir)
    bits = F.array(
        *[
            F.struct(F.lit(f).alias("variable"), (F.col(f) <= F.lit(thresholds[f])).cast("int").alias("bit"))
            for f in names
        ]
    )
    return df.select("exam_id", F.explode(bits).alias("b")).select("exam_id", "b.variable", "b.bit")


def quantile_discretize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tercile codes learned on training exams for findings with over three distinct values."""
    train = training(spark, base_dir)
    long = splits.long_values(train, [], COLIC_FINDINGS, [])
    counts = long.groupBy("fidx", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = counts.groupBy("fidx").agg(F.count(F.lit(1)).alias("nd"))
    many = counts.join(distinct.where(F.col("nd") > 3).select("fidx"), "fidx", "left_semi")
    stats = order_statistics(many, ["fidx"], "value", [1 / 3, 2 / 3]).collect()
    edges: dict[int, list[float]] = {}
    for r in stats:
        edges.setdefault(int(r["fidx"]), []).append((r["q"], round(float(r["interp"]), 6)))
    codes = []
    for i, f in enumerate(COLIC_FINDINGS):
        if i in edges:
            e = [v for _, v in sorted(edges[i])]
            code = bucketize(F.col(f).cast("double"), e).cast("double")
        else:
            code = F.col(f).cast("double")
        codes.append(F.struct(F.lit(f).alias("feature"), code.alias("code")))
    df = exams(spark, base_dir)
    return df.select("exam_id", F.explode(F.array(*codes)).alias("c")).select("exam_id", "c.feature", "c.code")


# ---------------------------------------------------------------------------
# Single trees
# ---------------------------------------------------------------------------


def _classifier_rule(classes: list[int], label: str, **kw) -> trees.TreeRule:
    return trees.TreeRule(
        sums=trees.class_sums(F.col(label), classes),
        criterion=splits.weighted_gini([f"c{c}" for c in classes]),
        value=trees.majority(classes),
        **kw,
    )


def _share_at_least(stats: dict, classes: list[int], share: float) -> bool:
    n = stats["n"]
    return n > 0 and max(stats.get(f"c{c}", 0) for c in classes) / n >= share


def _pure(stats: dict, classes: list[int]) -> bool:
    return _share_at_least(stats, classes, 1.0)


def fit_cart_purity(train: DataFrame, purity: float = 0.8, min_rows: int = 5) -> list[trees.Node]:
    """Gini tree of outcome: leaf when a class share reaches ``purity`` or n <= min_rows; findings once per path."""
    rule = _classifier_rule(
        OUTCOMES,
        "outcome",
        leaf_before_search=lambda nd: nd.n <= min_rows or _share_at_least(nd.stats, OUTCOMES, purity),
        reuse_features=False,
    )
    rows = train.select(F.lit(0).alias("tree_id"), "outcome", *COLIC_FINDINGS)
    return trees.grow(rows, COLIC_FINDINGS, [0], rule)


def fit_cart_depth(train: DataFrame, max_depth: int = 3, min_rows: int = 5) -> list[trees.Node]:
    """Depth-limited Gini tree of outcome; findings may be reused."""
    rule = _classifier_rule(
        OUTCOMES,
        "outcome",
        leaf_before_search=lambda nd: nd.n <= min_rows or nd.depth >= max_depth or _pure(nd.stats, OUTCOMES),
    )
    rows = train.select(F.lit(0).alias("tree_id"), "outcome", *COLIC_FINDINGS)
    return trees.grow(rows, COLIC_FINDINGS, [0], rule)


def cart_fit_purity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary Gini tree with a purity stop; each finding used once per path."""
    return trees.node_frame(spark, fit_cart_purity(training(spark, base_dir)), COLIC_FINDINGS)


def depth_tree(spark: SparkSession, base_dir: str) -> list[trees.Node]:
    """The depth-3 Gini tree of outcome on training exams, fitted once per session and folder."""
    return fitted.remember(spark, ("cart_depth", base_dir), lambda: fit_cart_depth(training(spark, base_dir)))


def cart_fit_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 binary Gini tree of outcome."""
    return trees.node_frame(spark, depth_tree(spark, base_dir), COLIC_FINDINGS)


def fit_regression_tree(train: DataFrame, max_depth: int = 10, min_rows: int = 5) -> list[trees.Node]:
    """Least-squares tree of y with mean leaves."""
    y = F.col("y").cast("double")
    rule = trees.TreeRule(
        sums={"s1": y, "s2": y * y},
        criterion=splits.summed_sse(),
        value=lambda st: st["s1"] / st["n"] if st["n"] else 0.0,
        leaf_before_search=lambda nd: nd.n <= min_rows or nd.depth >= max_depth,
        spread=y,
        accept=lambda nd, best, ok: bool(ok),
    )
    rows = train.select(F.lit(0).alias("tree_id"), "y", *COLIC_FINDINGS)
    return trees.grow(rows, COLIC_FINDINGS, [0], rule)


def regression_tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares tree of survival with mean leaves."""
    return trees.node_frame(spark, fit_regression_tree(training(spark, base_dir)), COLIC_FINDINGS)


def tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every test exam from the depth-limited tree."""
    nodes = depth_tree(spark, base_dir)
    pred = trees.tree_expression(nodes, COLIC_FINDINGS, 0).cast("int")
    return testing(spark, base_dir).select("exam_id", pred.alias("prediction"))


def tree_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leaf's rule of the depth-limited tree with test counts per outcome."""
    nodes = depth_tree(spark, base_dir)
    rules = spark.createDataFrame(
        [(int(i), r, int(p)) for i, r, p in trees.leaf_rules(nodes, COLIC_FINDINGS)],
        "node_id long, rule string, prediction int",
    )
    leaf = trees.tree_expression(nodes, COLIC_FINDINGS, 0, payload="leaf")
    counts = testing(spark, base_dir).groupBy(leaf.alias("node_id")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("outcome") == k).alias(f"n_{k}") for k in OUTCOMES],
    )
    # The rule table has one row per leaf: a bounded broadcast.
    out = F.broadcast(rules).join(counts, "node_id", "left")
    return out.select(
        "node_id", "rule", "prediction", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n", "n_1", "n_2", "n_3"]]
    )


# ---------------------------------------------------------------------------
# Subspace forest
# ---------------------------------------------------------------------------

N_TREES = 20
ROW_SHARE = 0.3
FEATURES_PER_TREE = 5
ROW_SEED = 2000
FEATURE_SEED = 1000


def _md5_int(salt: str, key: str) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


def tree_feature_subsets(n_trees: int = N_TREES, k: int = FEATURES_PER_TREE) -> dict[int, list[int]]:
    """Per tree, the indices of the k findings with the smallest hash (names are schema, not data)."""
    out = {}
    for i in range(n_trees):
        salt = f"features{FEATURE_SEED + i}"
        order = sorted(range(len(COLIC_FINDINGS)), key=lambda j: (_md5_int(salt, COLIC_FINDINGS[j]), COLIC_FINDINGS[j]))
        out[i] = sorted(order[:k])
    return out


def subspace_rows(df: DataFrame, n_trees: int = N_TREES, share: float = ROW_SHARE) -> DataFrame:
    """(tree_id, exam_id): per tree the round(share*N) exams with the smallest hash, ties by exam_id."""
    ids = df.select("exam_id")
    n = ids.count()
    k = int(math.floor(share * n + 0.5))
    # One copy of each key per tree: a fan-out bounded by the number of trees.
    pairs = ids.select("exam_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"))
    salt = F.concat(F.lit("rows"), (F.col("tree_id") + ROW_SEED).cast("string"))
    pairs = pairs.withColumn("_h", portable_hash(salt, "exam_id"))
    chosen = smallest_per_group(pairs, ["tree_id"], "_h", "exam_id", F.lit(k))
    return chosen.select("tree_id", "exam_id")


def subspace_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and findings drawn for each of the 20 forest trees."""
    rows = subspace_rows(tables.vet_exams(spark, base_dir)).select(
        "tree_id", F.lit("row").alias("kind"), "exam_id", F.lit(None).cast("string").alias("feature")
    )
    feats = [
        (t, "feature", None, COLIC_FINDINGS[j]) for t, idx in tree_feature_subsets().items() for j in idx
    ]
    feat_df = spark.createDataFrame(feats, "tree_id int, kind string, exam_id bigint, feature string")
    return rows.unionByName(feat_df)


def fit_forest(sample_from: DataFrame, max_depth: int = 5, min_rows: int = 5) -> list[trees.Node]:
    """Twenty Gini trees of y, each on its own rows and findings, grown together."""
    picks = subspace_rows(sample_from)
    rows = picks.join(sample_from.select("exam_id", "y", *COLIC_FINDINGS), "exam_id").drop("exam_id")
    rule = _classifier_rule(
        [0, 1],
        "y",
        leaf_before_search=lambda nd: nd.n <= min_rows or nd.depth >= max_depth or _pure(nd.stats, [0, 1]),
    )
    return trees.grow(rows, COLIC_FINDINGS, list(range(N_TREES)), rule, tree_feature_subsets())


def forest_probability(nodes: list[trees.Node]) -> F.Column:
    tree_ids = sorted({x.tree_id for x in nodes})
    total = F.lit(0.0)
    for t in tree_ids:
        total = total + trees.tree_expression(nodes, COLIC_FINDINGS, t)
    return total / F.lit(float(len(tree_ids)))


def subspace_forest(spark: SparkSession, base_dir: str) -> list[trees.Node]:
    """The subspace forest of the training exams, fitted once per session and folder."""
    return fitted.remember(spark, ("forest", base_dir), lambda: fit_forest(training(spark, base_dir)))


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty subspace Gini trees of survival."""
    return trees.node_frame(spark, subspace_forest(spark, base_dir), COLIC_FINDINGS)


def _forest_scores(nodes: list[trees.Node], df: DataFrame) -> DataFrame:
    p = forest_probability(nodes)
    return df.select("exam_id", p.alias("p")).withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trees voting survival and the majority class for every test exam."""
    nodes = subspace_forest(spark, base_dir)
    return _forest_scores(nodes, testing(spark, base_dir))


def forest_importance(nodes: list[trees.Node], classes=(0, 1)) -> list[tuple[str, float]]:
    """Normalised impurity decrease per finding from the node statistics."""
    index = {(x.tree_id, x.node_id): x for x in nodes}

    def weighted(node) -> float:
        n = node.stats["n"]
        if n <= 0:
            return 0.0
        return n * sum((node.stats.get(f"c{c}", 0) / n) * (1 - node.stats.get(f"c{c}", 0) / n) for c in classes)

    gains = [0.0] * len(COLIC_FINDINGS)
    for x in nodes:
        if x.is_leaf:
            continue
        left, right = index[(x.tree_id, 2 * x.node_id)], index[(x.tree_id, 2 * x.node_id + 1)]
        gains[x.fidx] += weighted(x) - weighted(left) - weighted(right)
    total = sum(gains)
    return [(f, gains[i] / total if total else 0.0) for i, f in enumerate(COLIC_FINDINGS)]


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised Gini decrease per finding over the subspace forest."""
    nodes = subspace_forest(spark, base_dir)
    return spark.createDataFrame(forest_importance(nodes), "variable string, importance double")


def colic_forest_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the subspace forest on training exams only, then report test accuracy and fit time."""
    start = time.time()
    nodes = fit_forest(training(spark, base_dir))
    fit_sec = time.time() - start
    scored = _forest_scores(nodes, testing(spark, base_dir)).join(testing(spark, base_dir).select("exam_id", "y"), "exam_id")
    acc = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"),
    )
    n_leaves = sum(1 for x in nodes if x.is_leaf)
    return acc.select(
        F.lit(N_TREES).alias("n_trees"), F.lit(n_leaves).alias("n_leaves"), "n_test", "accuracy",
        F.lit(round(fit_sec, 3)).alias("fit_seconds"),
    )


# ---------------------------------------------------------------------------
# Gradient boosting
# ---------------------------------------------------------------------------

GBDT_TREES = 100
GBDT_STEP = 0.1
STAGES = [1, 3, 5, 8, 10, 15, 20, 25, 30, 50, 75, 100]
#: Up to this many distinct values of a finding, every observed value is a possible threshold.
OBSERVED_VALUES = 50_000


def _boost(train: DataFrame, growth: ensembles.Growth, step: float, n_trees: int, max_depth: int) -> list[trees.Node]:
    """One chain of trees on all rows, with observed values as thresholds."""
    rows = ensembles.CodedRows.of(train, COLIC_FINDINGS, "exam_id", "y", most=OBSERVED_VALUES)
    chain = ensembles.boost(
        rows, growth, np.array([max_depth]), np.array([step]), n_trees, lambda block, some, number: np.ones((len(some), len(block.key)))
    )
    return [node for m, tree in enumerate(chain.rounds) for node in tree_nodes(tree, rows.cuts, m)]


def tree_nodes(tree: ensembles.Trees, cuts: list[np.ndarray], tree_id: int) -> list[trees.Node]:
    """The reachable nodes of a single tree, with thresholds instead of codes."""
    out, left = [], [1]
    while left:
        k = left.pop()
        f = int(tree.feature[0, k])
        node = trees.Node(tree_id, k, k.bit_length() - 1, {"n": int(tree.n[0, k])}, prediction=float(tree.value[0, k]), is_leaf=f < 0)
        if f >= 0:
            node.fidx, node.threshold = f, float(cuts[f][tree.code[0, k]])
            left += [2 * k + 1, 2 * k]
        out.append(node)
    return sorted(out, key=lambda x: x.node_id)


def fit_gbdt(train: DataFrame, n_trees: int = GBDT_TREES, step: float = GBDT_STEP, max_depth: int = 2, min_rows: int = 10) -> list[trees.Node]:
    """Binary log-loss boosting with least-squares trees and half-Newton leaves."""
    return _boost(train, ensembles.residual_growth(min_rows), step, n_trees, max_depth)


def fit_second_order(train: DataFrame, n_trees: int = GBDT_TREES, step: float = 0.3, max_depth: int = 2, lam: float = 1.0) -> list[trees.Node]:
    """Boosting with regularised gradient and curvature gain and leaf weight -G/(H+lam)."""
    return _boost(train, ensembles.newton_growth(lam), step, n_trees, max_depth)


def boosted_margin(nodes: list[trees.Node], step: float, n_trees: int | None = None) -> F.Column:
    ids = sorted({x.tree_id for x in nodes})
    if n_trees is not None:
        ids = ids[:n_trees]
    total = F.lit(0.0)
    for t in ids:
        total = total + trees.tree_expression(nodes, COLIC_FINDINGS, t)
    return F.lit(step) * total


def boosted_trees(spark: SparkSession, base_dir: str) -> list[trees.Node]:
    """The 100-tree boosting model on training exams, fitted once per session and folder."""
    return fitted.remember(spark, ("gbdt", base_dir), lambda: fit_gbdt(training(spark, base_dir)))


def gbdt_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 depth-2 least-squares trees with half-Newton leaves."""
    return trees.node_frame(spark, boosted_trees(spark, base_dir), COLIC_FINDINGS)


def gbdt_second_order_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 depth-2 trees with regularised second-order gain."""
    return trees.node_frame(spark, fit_second_order(training(spark, base_dir)), COLIC_FINDINGS)


def gbdt_predict(spark: SparkSession, base_dir: str, n_trees: int = GBDT_TREES) -> DataFrame:
    """Survival probability and class of every test exam from the first n trees."""
    nodes = boosted_trees(spark, base_dir)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-boosted_margin(nodes, GBDT_STEP, n_trees)))
    out = testing(spark, base_dir).select("exam_id", p.alias("p"))
    return out.withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def gbdt_staged_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test accuracy of boosting after 1, 3, ..., 100 trees, in one pass over the exams."""
    nodes = boosted_trees(spark, base_dir)
    ids = sorted({x.tree_id for x in nodes})
    running = F.lit(0.0)
    staged = []
    for i, t in enumerate(ids, start=1):
        running = running + trees.tree_expression(nodes, COLIC_FINDINGS, t)
        if i in STAGES:
            staged.append(F.struct(F.lit(i).alias("n_trees"), (F.lit(GBDT_STEP) * running).alias("margin")))
    df = exams(spark, base_dir).select("split", "y", F.explode(F.array(*staged)).alias("s"))
    # p > 0.5 exactly when the margin is positive.
    hit = ((F.col("s.margin") > 0).cast("int") == F.col("y")).cast("double")
    return df.groupBy(F.col("s.n_trees").alias("n_trees"), "split").agg(F.avg(hit).alias("accuracy"))


# ---------------------------------------------------------------------------
# Ensembles on drawn rows, and model search
# ---------------------------------------------------------------------------


LIBRARY_MAX_BINS = 256
FOLD_SALT = "fold"
N_FOLDS = 5


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=COLIC_FINDINGS, outputCol="features").transform(df)


def _with_folds(df: DataFrame) -> DataFrame:
    """Add ``fold``, a portable hash of the exam id that does not depend on partitioning."""
    return df.withColumn("fold", (portable_hash(FOLD_SALT, "exam_id") % N_FOLDS).cast("int"))


def cart_fit_min_leaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """MLlib Gini tree of outcome, depth <= 5, >= 5 training rows per leaf; class of each test exam.

    Depth and leaf size are those with the best accuracy over folds of the training exams.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    train = _with_folds(_assembled(training(spark, base_dir)).withColumn("label", (F.col("outcome") - 1).cast("double"))).cache()
    # Fine threshold bins bring MLlib close to an exact threshold search.
    tree = DecisionTreeClassifier(impurity="gini", maxBins=LIBRARY_MAX_BINS, seed=7)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [2, 3, 5]).addGrid(tree.minInstancesPerNode, [5, 25]).build()
    search = CrossValidator(
        estimator=tree, estimatorParamMaps=grid, evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=N_FOLDS, foldCol="fold", parallelism=4,
    )
    model = search.fit(train).bestModel
    train.unpersist()
    test = model.transform(_assembled(testing(spark, base_dir)))
    return test.select("exam_id", (F.col("prediction") + 1).cast("int").alias("prediction"))


def _with_class(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def forest_bootstrap_fit(spark: SparkSession, base_dir: str, n_trees: int = 100, max_depth: int = 10, drawn: int = 5) -> DataFrame:
    """Random forest: trees on bootstrap rows, findings drawn at each node; share of votes for each test exam."""
    rows = ensembles.CodedRows.of(training(spark, base_dir), COLIC_FINDINGS, "exam_id", "y")
    forest = ensembles.grow(
        rows, ensembles.gini_growth(), np.full(n_trees, max_depth), lambda block, some: ensembles.bootstrap(block.key, some), np.full(n_trees, drawn)
    )
    return _with_class(ensembles.score_rows(
        testing(spark, base_dir), ["exam_id"], COLIC_FINDINGS, rows.cuts, lambda codes: (forest.values(codes) > 0.5).mean(axis=0)
    ))


def gbt_subsampled_fit(spark: SparkSession, base_dir: str, n_trees: int = 40, max_depth: int = 7, step: float = 0.1) -> DataFrame:
    """Boosting with at least 5 rows in a leaf, each tree on a random 80% of the rows."""
    rows = ensembles.CodedRows.of(training(spark, base_dir), COLIC_FINDINGS, "exam_id", "y")

    def draw(block: ensembles.Block, some: np.ndarray, number: int) -> np.ndarray:
        return (ensembles.hashed(block.key, np.array([number])) < 0.8).astype(float)

    chain = ensembles.boost(rows, ensembles.newton_growth(least=5), np.array([max_depth]), np.array([step]), n_trees, draw)
    return _with_class(ensembles.score_rows(
        testing(spark, base_dir), ["exam_id"], COLIC_FINDINGS, rows.cuts, lambda codes: ensembles.sigmoid(chain.margins(codes)[0])
    ))


SEARCH_SCHEMA = (
    "model string, n_trees int, max_depth int, max_features int, step decimal(2,1), cv_accuracy double, is_best boolean, test_accuracy double"
)


def searched_settings(spark: SparkSession, base_dir: str) -> list[tuple]:
    """All settings with their accuracy over the folds, searched once per session and folder."""

    def run() -> list[tuple]:
        train = ensembles.CodedRows.of(_with_folds(training(spark, base_dir)), COLIC_FINDINGS, "exam_id", "y", "fold", most=32)
        test = ensembles.CodedRows.of(testing(spark, base_dir), COLIC_FINDINGS, "exam_id", "y", cuts=train.cuts)
        sizes = [25, 50, 100]
        return model_search.search(train, test, {
            "forest": model_search.ForestSearch(train, sizes, list(range(2, 9)), [4, 5, 6, 7]),
            "boosting": model_search.BoostingSearch(train, sizes, list(range(2, 8)), [0.1, 0.2, 0.3, 0.4, 0.5]),
        })

    return fitted.remember(spark, ("settings_search", base_dir), run)


def settings_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold accuracy of 84 forest and 90 boosting settings; the best of each also on the test exams."""
    rows = [(*r[:4], None if r[4] is None else Decimal(f"{r[4]:.1f}"), *r[5:]) for r in searched_settings(spark, base_dir)]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def grid_search_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same search in short: each setting as text, the best first."""
    names = ("n_trees", "max_depth", "max_features", "step")
    rows = [
        (r[0], ", ".join(f"{n}={v}" for n, v in zip(names, r[1:5], strict=True) if v is not None), *r[5:])
        for r in sorted(searched_settings(spark, base_dir), key=lambda r: (r[0], -r[5]))
    ]
    return spark.createDataFrame(rows, "model string, setting string, cv_accuracy double, is_best boolean, test_accuracy double")
