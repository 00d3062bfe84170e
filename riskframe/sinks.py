"""Writing job outputs to shared tables.

Jobs that must leave durable tables (clean rows, quarantined rows, restored
models) write Parquet below a folder given by the caller or, by default,
below the session's shared checkpoint folder. Writes overwrite the whole
table, so running a job again on the same input leaves the same rows, each
once, and a run stopped half-way is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import work_path


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, else a fresh folder for this run below the shared checkpoint root."""
    return out_dir.rstrip("/") if out_dir else work_path(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
