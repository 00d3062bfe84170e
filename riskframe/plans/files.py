"""Typed tables from raw text lines: clinic exports and application uploads.

Each job parses every line once and writes it below ``lines``, parted by
``is_bad``. The text of bad lines goes to a quarantine table with file name and
line number. The result has one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sinks import output_folder, write_table
from riskframe.sources import delimited, tables
from riskframe.sources.tables import COLIC_FINDINGS

UPLOAD_FIELDS = {
    "serious_dlq_2y": "int",
    "revolving_util": "double",
    "age": "int",
    "late_30_59": "int",
    "debt_ratio": "double",
    "monthly_income": "double",
    "open_lines": "int",
    "late_90": "int",
    "real_estate_loans": "int",
    "late_60_89": "int",
    "dependents": "int",
}
UPLOAD_ORDER = [
    "target", "revolving_util", "age", "late_30_59", "debt_ratio", "monthly_income",
    "open_lines", "late_90", "real_estate_loans", "late_60_89", "dependents",
]


def raw_lines(spark: SparkSession, base_dir: str, suffix: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "raw_lines").where(F.col("file_name").endswith(suffix))


def _route(parsed: DataFrame, raw: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write the parsed lines once, good and bad ones in folders of their own, and the raw text of the bad ones."""
    folder = output_folder(parsed.sparkSession, job, out_dir)
    parsed.write.mode("overwrite").partitionBy("is_bad").parquet(f"{folder}/lines")
    lines = parsed.sparkSession.read.schema(parsed.schema).parquet(f"{folder}/lines")
    write_table(raw.join(lines.where("is_bad").select("file_name", "line_no"), ["file_name", "line_no"], "left_semi"), f"{folder}/quarantine")
    return lines.select(parsed.columns)


def read_tsv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headerless clinic exports: 21 findings and a 0/1 label per line, '?' as missing."""
    raw = raw_lines(spark, base_dir, ".tsv")
    parsed = delimited.parse_tsv(raw, COLIC_FINDINGS + ["y"], ["double"] * 21 + ["int"])
    return _route(parsed, raw, "read_tsv", out_dir)


def read_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Application uploads with a header; the index column dropped and the label named target."""
    raw = raw_lines(spark, base_dir, ".csv")
    parsed = delimited.parse_csv_with_header(raw, UPLOAD_FIELDS, {"serious_dlq_2y": "target"})
    parsed = parsed.select("file_name", "line_no", "is_bad", *UPLOAD_ORDER)
    return _route(parsed, raw, "read_csv", out_dir)
