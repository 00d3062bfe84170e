"""Information measures and a multiway tree on quick loan screenings.

Screening answers are free-typed: values are trimmed, lower-cased and inner
runs of spaces collapsed, and a missing credit rating is its own value
``missing``. Rows equal in ``screening_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import fitted
from riskframe.functions.hashing import hash_split
from riskframe.functions.text import normalise_text
from riskframe.operators import multiway, splits
from riskframe.sources import tables
from riskframe.sources.tables import SCREENING_FEATURES

LABEL = "approved"
SPLIT_SALT = "split66"
TEST_PERCENT = 30


def screenings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct screenings with normalised answers and the train/test split."""
    df = tables.loan_screenings(spark, base_dir)
    cols = {c: normalise_text(c) for c in SCREENING_FEATURES}
    cols["credit_rating"] = normalise_text("credit_rating", missing="missing")
    cols["split"] = hash_split(SPLIT_SALT, "screening_id", TEST_PERCENT)
    return df.withColumns(cols)


def entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy in bits of each screening answer and of the approval label."""
    return splits.column_entropy(screenings(spark, base_dir), SCREENING_FEATURES + [LABEL])


def conditional_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy of approval given each screening answer."""
    return splits.conditional_entropy(screenings(spark, base_dir), SCREENING_FEATURES, LABEL)


def information_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy of approval removed by each answer, ranked (ties by feature order)."""
    df = screenings(spark, base_dir)
    h = splits.column_entropy(df, [LABEL]).collect()[0]["entropy"]
    cond = splits.conditional_entropy(df, SCREENING_FEATURES, LABEL)
    order = F.array_position(F.array(*[F.lit(f) for f in SCREENING_FEATURES]), F.col("variable"))
    gain = cond.select("variable", (F.lit(h) - F.col("cond_entropy")).alias("gain"), order.alias("_o"))
    # One row per feature: a global window over it is bounded.
    rank = F.row_number().over(Window.orderBy(F.round("gain", 9).desc(), F.col("_o")))
    return gain.select("variable", "gain", rank.cast("int").alias("rank"))


def gini_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share-weighted Gini impurity of approval within each answer's groups."""
    return splits.gini_index(screenings(spark, base_dir), SCREENING_FEATURES, LABEL)


def screening_tree(spark: SparkSession, base_dir: str) -> multiway.MultiNode:
    """The ID3 tree of approval on training screenings, fitted once per session and folder."""

    def fit():
        train = screenings(spark, base_dir).where(F.col("split") == "train")
        return multiway.grow_id3(train, SCREENING_FEATURES, LABEL)

    return fitted.remember(spark, ("id3", base_dir), fit)


def id3_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of the multiway information-gain tree."""
    rows = multiway.node_rows(screening_tree(spark, base_dir))
    return spark.createDataFrame(
        rows, "node_path array<string>, depth int, feature string, is_leaf boolean, prediction int, n bigint"
    )


def id3_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted approval of each test screening."""
    pred = multiway.predict_expression(screening_tree(spark, base_dir))
    test = screenings(spark, base_dir).where(F.col("split") == "test")
    return test.select("screening_id", pred.cast("int").alias("prediction"))


def loan_id3_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test accuracy of the multiway tree."""
    pred = multiway.predict_expression(screening_tree(spark, base_dir))
    df = screenings(spark, base_dir)
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((pred == F.col(LABEL)).cast("double")).alias("accuracy")
    )
