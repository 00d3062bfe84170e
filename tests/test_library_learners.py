"""Held-out quality of the library learners on horse exams."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.plans import clinic


def _accuracy(found, truth) -> float:
    return found.join(truth, "exam_id").agg(F.avg((F.col("prediction") == F.col("truth")).cast("double"))).first()[0]


def test_small_tree_beats_the_most_frequent_class(spark, small_dir):
    truth = clinic.testing(spark, small_dir).select("exam_id", F.col("outcome").alias("truth"))
    counts = [r["count"] for r in clinic.training(spark, small_dir).groupBy("outcome").count().collect()]
    got, bar = _accuracy(clinic.cart_fit_min_leaf(spark, small_dir), truth), max(counts) / sum(counts)
    assert got >= bar, (got, bar)
