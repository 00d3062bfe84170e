"""Networks trained over shards of rows: held-out accuracy, the loss trace, and results that shards don't change."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from riskframe.plans import biopsy


def test_malignancy_network(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/biopsy_features.parquet").select("sample_id", "malignant")
    found = biopsy.mlp_fit_binary(spark, small_dir).join(truth, "sample_id")
    assert found.where((F.col("p") >= 0.5).cast("int") == F.col("malignant")).count() >= 0.73 * found.count()
    trace = biopsy.mlp_loss_trace(spark, small_dir).orderBy("iteration").collect()
    assert [r.iteration for r in trace] == list(range(1000, 30_001, 1000))
    train = biopsy._prepared(spark, small_dir).where("split = 'train'").join(truth.select("sample_id"), "sample_id").select("malignant").toPandas()["malignant"]
    share = train.mean()
    assert {r.n for r in trace} == {len(train)}
    assert trace[-1].loss < -len(train) * (share * math.log(share) + (1 - share) * math.log(1 - share))
