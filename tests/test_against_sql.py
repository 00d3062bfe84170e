"""Jobs with a plain SQL statement of their result agree with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from riskframe.plans import biopsy, clinic, credit, files, lending, reference_sql, screening
from riskframe.streaming import monitors
from tests.compare import duckdb_rows, same_rows

JOBS = {
    "select_features": credit.select_features,
    "fill_missing": credit.fill_missing,
    "describe_columns": credit.describe_columns,
    "train_test_split": credit.train_test_split,
    "bucketize": credit.bucketize,
    "woe_prebin_quantile": credit.woe_prebin_quantile,
    "woe_prebin_distinct": credit.woe_prebin_distinct,
    "woe_bin_stats": credit.woe_bin_stats,
    "vintage_bad_rate": lending.vintage_bad_rate,
    "bad_rate_by_branch": lending.bad_rate_by_branch,
    "application_intake": lending.application_intake,
    "apply_corrections": lending.apply_corrections,
    "category_woe": lending.category_woe,
    "exam_outcome_by_clinic": clinic.exam_outcome_by_clinic,
    "group_sse": clinic.group_sse,
    "best_split_gini": clinic.best_split_gini,
    "best_split_sse": clinic.best_split_sse,
    "supervised_binarize": clinic.supervised_binarize,
    "quantile_discretize": clinic.quantile_discretize,
    "subspace_sample": clinic.subspace_sample,
    "entropy": screening.entropy,
    "conditional_entropy": screening.conditional_entropy,
    "information_gain": screening.information_gain,
    "gini_index": screening.gini_index,
    "biopsy_array_check": biopsy.biopsy_array_check,
    "read_tsv": files.read_tsv,
    "request_volume_stream": monitors.request_volume_stream,
    "application_intake_stream": monitors.application_intake_stream,
}

SQL = reference_sql.statements()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    rows = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(SQL[name], small_dir, df.columns)
    same_rows(rows, expected)


@pytest.mark.parametrize("name", ["fill_missing", "category_woe", "bad_rate_by_branch", "application_intake", "apply_corrections",
                                  "entropy", "biopsy_array_check", "vintage_bad_rate", "exam_outcome_by_clinic"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    rows = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(SQL[name], odd_dir, df.columns)
    same_rows(rows, expected)
