"""Intake, correction and portfolio reports over the lending tables.

All jobs start from distinct applications: rows equal in ``app_id`` are
identical deliveries, so one shuffle on ``app_id`` removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.hashing import hash_split
from riskframe.functions.text import normalise_code, normalise_text
from riskframe.functions.timeparts import utc_trunc
from riskframe.operators import binning
from riskframe.operators.ordered import running_totals
from riskframe.plans.credit import SPLIT_SALT, TEST_PERCENT
from riskframe.sinks import output_folder, write_table
from riskframe.sources import tables

LATE_LOAD_DAYS = 30
MIN_AGE = 18
# Bureau placeholder codes that appear in the late-payment counts instead of counts.
BUREAU_CODES = [96, 98]
CORRECTABLE = {"monthly_income": "double", "dependents": "int", "debt_ratio": "double", "age": "int"}




def vintage_bad_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad rate of distinct applications per month applied (late loads count in that month)."""
    apps = tables.applications(spark, base_dir)
    per = apps.groupBy(utc_trunc(spark, "month", "applied_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("serious_dlq_2y") == 1).alias("n_bad"),
    )
    return per.withColumn("bad_rate", F.col("n_bad") / F.col("n"))


def branch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "branches")


def bad_rate_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad rate per normalised branch code with the branch's region and channel.

    The per-branch aggregate is tiny, so joining it to the fixed branch list
    after aggregation keeps the big side free of any join.
    """
    apps = tables.applications(spark, base_dir).withColumn("branch_code", normalise_code("branch_code"))
    per = apps.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("serious_dlq_2y") == 1).alias("n_bad"),
    )
    ref = branch_table(spark, base_dir).select(
        normalise_code("branch_code").alias("branch_code"), "region", "channel"
    )
    out = per.join(ref, "branch_code", "left")
    return out.select(
        "branch_code", "region", "channel", "n", "n_bad", (F.col("n_bad") / F.col("n")).alias("bad_rate")
    )


def intake_reasons(apps: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Normalise branch codes and mark each application with its first failing rule.

    ``known_codes`` holds one column ``branch_code`` of normalised codes; the
    branch list is small, so Spark normally sends it to every task by itself.
    """
    known = known_codes.select("branch_code", F.lit(True).alias("_known")).dropDuplicates(["branch_code"])
    df = apps.withColumn("branch_code", normalise_code("branch_code")).join(
        known, "branch_code", "left"
    )
    bureau = F.lit(False)
    for c in ["late_30_59", "late_60_89", "late_90"]:
        bureau = bureau | F.col(c).isin(BUREAU_CODES)
    reason = (
        F.when(F.col("branch_code").isNull(), F.lit("no_branch"))
        .when(F.col("_known").isNull(), F.lit("unknown_branch"))
        .when(F.col("age") < MIN_AGE, F.lit("bad_age"))
        .when(bureau, F.lit("bureau_code"))
    )
    late = F.col("received_at") > F.col("applied_at") + F.expr(f"INTERVAL {LATE_LOAD_DAYS} DAYS")
    marked = df.withColumn("reason", reason).drop("_known")
    return marked.withColumns({"is_valid": F.col("reason").isNull(), "late_load": late})


def application_intake(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each application once, normalise its branch and route it to clean or quarantine.

    Writes ``clean`` (valid applications, all columns) and ``quarantine``
    (invalid ones with their reason) below the output folder, overwriting
    both, and returns the status of every application read back from them.
    """
    apps = tables.applications(spark, base_dir)
    known = branch_table(spark, base_dir).select(normalise_code("branch_code").alias("branch_code"))
    marked = intake_reasons(apps, known)
    folder = output_folder(spark, "application_intake", out_dir)
    clean = write_table(marked.where(F.col("is_valid")), f"{folder}/clean")
    quarantine = write_table(marked.where(~F.col("is_valid")), f"{folder}/quarantine")
    cols = ["app_id", "branch_code", "applied_at", "is_valid", "reason", "late_load"]
    return clean.select(*cols).unionByName(quarantine.select(*cols))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per (app_id, field_name): the correction with the latest time, then the largest id."""
    ranked = corrections.where(F.col("field_name").isin(list(CORRECTABLE))).groupBy("app_id", "field_name").agg(
        F.max_by(
            F.struct(F.col("new_value").alias("v")),
            F.struct("corrected_at", "correction_id"),
        ).alias("win")
    )
    return ranked.select("app_id", "field_name", F.col("win.v").alias("new_value"))


def merge_corrections(apps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest corrections into ``apps`` by app_id, one row per application.

    Corrections are aggregated to one row per application (a pivot over four
    fields) before the join, so the join is one-to-one on app_id and
    applying the same corrections again changes nothing.
    """
    latest = latest_corrections(corrections)
    counts = corrections.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_corrections"))
    wide = latest.groupBy("app_id").agg(
        *[
            F.max(F.when(F.col("field_name") == f, F.lit(True))).alias(f"_has_{f}")
            for f in CORRECTABLE
        ],
        *[F.max(F.when(F.col("field_name") == f, F.col("new_value"))).alias(f"_new_{f}") for f in CORRECTABLE],
    ).join(counts, "app_id", "full")
    joined = apps.join(wide, "app_id", "left")
    fields = {
        f: F.when(F.col(f"_has_{f}"), F.col(f"_new_{f}").cast(t)).otherwise(F.col(f).cast(t))
        for f, t in CORRECTABLE.items()
    }
    out = joined.withColumns(fields).withColumn("n_corrections", F.coalesce("n_corrections", F.lit(0)).cast("long"))
    return out.drop(*[f"_has_{f}" for f in CORRECTABLE], *[f"_new_{f}" for f in CORRECTABLE])


def orphan_corrections(apps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that name an application that never arrived."""
    return corrections.join(apps.select("app_id"), "app_id", "left_anti")


def apply_corrections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest field corrections into the applications.

    Writes the corrected application table and a report of orphan
    corrections below the output folder and returns the corrected fields.
    """
    apps = tables.applications(spark, base_dir)
    corrections = tables.read_table(spark, base_dir, "app_corrections")
    folder = output_folder(spark, "apply_corrections", out_dir)
    merged = write_table(merge_corrections(apps, corrections), f"{folder}/applications")
    write_table(orphan_corrections(apps, corrections), f"{folder}/orphan_corrections")
    return merged.select("app_id", "monthly_income", "dependents", "debt_ratio", "age", "n_corrections")


def known_history(apps: DataFrame, matured_after_days: int = 730) -> DataFrame:
    """What was known about an applicant at each of their applications.

    ``apps`` has ``app_id``, ``customer_ref``, ``applied_at``, ``received_at``
    and ``serious_dlq_2y``. An application counts from the moment after both it
    was made and it was loaded, and its outcome from ``matured_after_days`` days
    after it was made, but not before it was loaded. These moments and the
    applications themselves form one sequence for each applicant, so a running
    total gives every history, also for applicants with very many applications.
    """
    applied, received = F.unix_micros("applied_at"), F.unix_micros("received_at")
    known = F.greatest(applied, received) + 1
    matured = F.greatest(known, applied + F.lit(matured_after_days * 86_400_000_000))
    bad = (F.col("serious_dlq_2y") == 1).cast("long")

    def event(at: Column, prior: int, last: Column, old: int, old_bad: Column) -> Column:
        return F.struct(
            at.alias("at"), F.lit(prior).alias("n_prior"), last.alias("last"), F.lit(old).alias("n_prior_matured"), old_bad.alias("n_prior_bad")
        )

    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    events = F.array(event(applied, 0, none, 0, zero), event(known, 1, applied, 0, zero), event(matured, 0, none, 1, bad))
    sums = ["n_prior", "n_prior_matured", "n_prior_bad"]
    moments = (
        apps.select("customer_ref", F.explode(events).alias("e")).select("customer_ref", "e.*")
        .groupBy("customer_ref", "at").agg(*[F.sum(c).alias(c) for c in sums], F.max("last").alias("last"))
    )
    totals = running_totals(moments, ["customer_ref"], "at", sums, latest=("last",))
    return apps.select("app_id", "customer_ref", applied.alias("at")).join(totals, ["customer_ref", "at"]).select(
        "app_id", F.col("cum_n_prior").alias("n_prior"), ((F.col("at") - F.col("max_last")) / F.lit(86_400_000_000)).alias("days_since_last"),
        F.col("cum_n_prior_matured").alias("n_prior_matured"), F.col("cum_n_prior_bad").alias("n_prior_bad"),
    )


def applicant_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of earlier applications, days since the last one and known bad outcomes, as of each application."""
    return known_history(tables.applications(spark, base_dir))


def category_woe(spark: SparkSession, base_dir: str, least_share: float = 0.05) -> DataFrame:
    """Weight of evidence of loan purpose, branch region and channel on the training applications."""
    apps = tables.applications(spark, base_dir).where(hash_split(SPLIT_SALT, "app_id", TEST_PERCENT) == "train")
    attributes = branch_table(spark, base_dir).select(normalise_code("branch_code").alias("branch_code"), "region", "channel").dropDuplicates(["branch_code"])
    named = (
        apps.select((F.col("serious_dlq_2y") == 1).alias("bad"), "purpose", normalise_code("branch_code").alias("branch_code"))
        .join(attributes, "branch_code", "left")
        .select("bad", normalise_text("purpose").alias("purpose"), F.col("region").cast("string"), F.col("channel").cast("string"))
    )
    return binning.category_woe(named, ["purpose", "region", "channel"], "bad", least_share)
