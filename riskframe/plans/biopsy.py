"""Tissue biopsy measurements: array validation and a malignancy network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import fitted
from riskframe.functions.hashing import hash_split
from riskframe.operators import neural
from riskframe.sinks import output_folder, write_table
from riskframe.sources import tables

N_FEATURES = 30
SPLIT_SALT = "split"
TEST_PERCENT = 20


def array_reason(features: str = "features", width: int = N_FEATURES) -> F.Column:
    """'wrong_length', else 'null_value', else 'nan_value', else null."""
    arr = F.col(features)
    return (
        F.when(F.size(arr) != width, F.lit("wrong_length"))
        .when(F.exists(arr, lambda v: v.isNull()), F.lit("null_value"))
        .when(F.exists(arr, lambda v: F.isnan(v)), F.lit("nan_value"))
    )


def checked(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tables.read_table(spark, base_dir, "biopsy_features")
    return df.withColumn("reason", array_reason()).withColumn("is_valid", F.col("reason").isNull())


def biopsy_array_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark each sample valid or not; write valid samples to a training table and the rest to quarantine."""
    df = checked(spark, base_dir)
    folder = output_folder(spark, "biopsy_array_check", out_dir)
    valid = write_table(df.where(F.col("is_valid")).drop("reason"), f"{folder}/training")
    bad = write_table(df.where(~F.col("is_valid")), f"{folder}/quarantine")
    cols = ["sample_id", "is_valid", "reason"]
    return valid.select("sample_id", "is_valid", F.lit(None).cast("string").alias("reason")).unionByName(bad.select(*cols))


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checked(spark, base_dir).where(F.col("is_valid"))
    return df.withColumns(
        {
            "split": hash_split(SPLIT_SALT, "sample_id", TEST_PERCENT),
            "x": F.col("features").cast("array<double>"),
            "y": F.array(F.col("malignant").cast("double")),
        }
    )


BATCHES, STARTS = 30_000, 64


def train_biopsy_network(spark: SparkSession, base_dir: str) -> neural.Training:
    """30-20-1 sigmoid network, unscaled inputs, 30,000 batches of 100, rate 0.005, decay 0.001."""

    def fit():
        train = _prepared(spark, base_dir).where(F.col("split") == "train")
        # Unscaled inputs saturate the hidden units of most starts, so many are tried and few trained to the end.
        starts = [(neural.init_network(N_FEATURES, 20, 1, "sigmoid", seed=seed), 0.005) for seed in range(10, 10 + STARTS)]
        return neural.fit(train, "x", "y", F.col("sample_id"), starts, batches=BATCHES, rounds=BATCHES // 1000)

    return fitted.remember(spark, ("biopsy_network", base_dir), fit)


def mlp_fit_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of malignancy for every valid test sample."""
    net = train_biopsy_network(spark, base_dir).net
    test = _prepared(spark, base_dir).where(F.col("split") == "test")
    probs = neural.predict(test, "x", net, ["sample_id"])
    return probs.select("sample_id", F.element_at("probs", 1).alias("p"))


def mlp_loss_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss of the malignancy network on all its training samples before every thousandth batch."""
    training = train_biopsy_network(spark, base_dir)
    rows = [(i, training.n, loss) for i, loss in training.trace if i % 1000 == 0]
    return spark.createDataFrame(rows, "iteration int, n bigint, loss double")
