"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, *columns, y)`` of at most ``rows`` labelled documents, with their 0/1 label in ``y``.

    Rows are drawn by a hash of the id, so a rerun draws the same ones. Ids
    with a null or contradictory label are left out. Columns of ``docs`` that
    aren't asked for may have any name.
    """
    known = (
        labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("doc_id"))
        .agg(F.min(label).alias("y"), F.max(label).alias("other")).where("y = other and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", F.col("y").cast("double").alias("y"))
    )
    # Bounded by `rows` pairs of numbers, so it may be sent to every task.
    return docs.select(docs[id_col].cast("long").alias("doc_id"), *columns).join(F.broadcast(known), "doc_id")
