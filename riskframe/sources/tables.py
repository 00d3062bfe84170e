"""Typed access to the lending and clinical tables.

Every reader takes the folder holding ``<name>.parquet`` files. Repeated
deliveries are removed on the table's key: rows equal in the key are
identical copies, so dropping by key gives the distinct rows while shuffling
on one column only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten bureau features of an application, in table order.
CREDIT_FEATURES = [
    "revolving_util",
    "age",
    "late_30_59",
    "debt_ratio",
    "monthly_income",
    "open_lines",
    "late_90",
    "real_estate_loans",
    "late_60_89",
    "dependents",
]

# The 21 clinical findings of an equine colic admission, in table order.
COLIC_FINDINGS = [
    "surgery",
    "age_code",
    "rectal_temp",
    "pulse",
    "resp_rate",
    "extremity_temp",
    "peripheral_pulse",
    "mucous_membrane",
    "capillary_refill",
    "pain",
    "peristalsis",
    "abdominal_distension",
    "tube_gas",
    "reflux",
    "reflux_ph",
    "rectal_exam",
    "abdomen",
    "cell_volume",
    "total_protein",
    "abdomo_appearance",
    "abdomo_protein",
]

# The categorical screening answers, in the order used to break ties.
SCREENING_FEATURES = ["age_band", "has_job", "owns_house", "credit_rating"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose rows equal in the key are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct loan applications (exact repeated deliveries count once)."""
    return distinct_by_key(read_table(spark, base_dir, "credit_applications"), "app_id")


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct score requests (re-sent requests count once)."""
    return distinct_by_key(read_table(spark, base_dir, "score_requests"), "request_id")


def vet_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct colic admissions."""
    return distinct_by_key(read_table(spark, base_dir, "vet_exams"), "exam_id")


def loan_screenings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct loan screenings."""
    return distinct_by_key(read_table(spark, base_dir, "loan_screenings"), "screening_id")


def fill_features(df: DataFrame, features: list[str], value: float = -1) -> DataFrame:
    """Replace nulls in ``features`` by ``value``, keeping each column's type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in features}
    )
