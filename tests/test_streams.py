"""Streaming monitors: a restart on the same checkpoint neither loses nor double-counts rows."""

from __future__ import annotations

import tempfile

from riskframe.streaming import monitors


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_restart_gives_the_same_counts(spark, tiny_dir):
    for job in (monitors.application_intake_stream, monitors.request_volume_stream):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        first = _rows(job(spark, tiny_dir, out_dir=out))
        again = _rows(job(spark, tiny_dir, out_dir=out))
        assert first == again
        assert first


def test_stream_counts_equal_batch_counts(spark, tiny_dir):
    from pyspark.sql import functions as F

    apps = spark.read.parquet(f"{tiny_dir}/credit_applications.parquet")
    batch = monitors.monthly_branch_counts(apps)
    stream = monitors.application_intake_stream(spark, tiny_dir, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _rows(batch) == _rows(stream.select(*batch.columns))
    assert stream.agg(F.sum("n_apps")).collect()[0][0] == apps.select("app_id").distinct().count()


def test_folder_tables_and_files_added_between_runs(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    apps = spark.read.parquet(f"{tiny_dir}/credit_applications.parquet")
    parts = apps.randomSplit([1.0, 1.0, 1.0, 1.0], seed=1)
    table = f"{base}/credit_applications.parquet"
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(table)
    assert _rows(monitors.application_intake_stream(spark, base, out_dir=out)) == _rows(monitors.monthly_branch_counts(spark.read.parquet(table)))
    parts[3].coalesce(1).write.mode("append").parquet(table)
    assert _rows(monitors.application_intake_stream(spark, base, out_dir=out)) == _rows(monitors.monthly_branch_counts(apps))


def test_a_micro_batch_takes_many_small_files_up_to_a_size(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{base}/credit_applications.parquet"
    spark.read.parquet(f"{tiny_dir}/credit_applications.parquet").repartition(6).write.parquet(table)

    def batches(**limit):
        rows = monitors.table_stream(spark, base, "credit_applications", **limit).dropDuplicates(["app_id"])
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        writer = rows.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
        sizes = [p["numInputRows"] for p in monitors.run_to_end(spark, writer).recentProgress]
        return len([n for n in sizes if n]), spark.read.parquet(f"{out}/rows").count()

    distinct = spark.read.parquet(table).select("app_id").distinct().count()
    assert batches() == (1, distinct)
    assert batches(bytes_per_batch=1) == (6, distinct)
