"""Plan shape: scoring is a projection, scans read only the columns they need."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from riskframe.operators import scorecard, trees
from riskframe.plans import clinic, credit
from riskframe.sources.tables import COLIC_FINDINGS


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_raw_scoring_has_no_join_or_python(spark, small_dir):
    m = credit.modelling(spark, small_dir)
    scored = m.raw_score(spark.read.parquet(f"{small_dir}/score_requests.parquet")).select("request_id", "score")
    plan = _plan(scored)
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_tree_scoring_is_a_projection(spark, small_dir):
    nodes = clinic.depth_tree(spark, small_dir)
    df = spark.read.parquet(f"{small_dir}/vet_exams.parquet")
    plan = _plan(df.select("exam_id", trees.tree_expression(nodes, COLIC_FINDINGS, 0).alias("p")))
    assert "Exchange" not in plan and "Join" not in plan


def test_woe_lookup_reads_only_needed_columns(spark, small_dir):
    m = credit.modelling(spark, small_dir)
    cols = scorecard.woe_columns(m.kept_bins_pd, m.kept[:1])
    df = spark.read.parquet(f"{small_dir}/credit_applications.parquet")
    plan = _plan(df.where(F.col("age") > 30).select("app_id", *[c.alias(k) for k, c in cols.items()]))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "employer" not in read_schema and "purpose" not in read_schema
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,30)]" in plan
