"""Preparation of a training corpus, from raw documents to token ids.

Five stages follow each other: low-quality documents go, line runs that an
earlier document holds are deleted, one document of each group of near copies
stays, documents that hold benchmark items go, and what is left is encoded.
Each stage's result is written as Parquet and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import work_path
from riskframe.llm import decontamination, jobs, line_runs, piece_encoding, quality, simhash


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit_quality(docs, jobs.table(spark, folder, "labels")))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated line runs; one that loses all its lines goes."""
    report = free_name(docs, "removal")
    left = line_runs.drop_repeated_runs(docs, report=report).where(F.col(f"{report}.n_removed").eqNullSafe(0) | (F.length("text") > 0)).drop(report)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that tells rows apart whose ids are null or repeated; the same at each reading of the same files."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.monotonically_increasing_id()), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest id of each group of near copies; a null id is the smallest."""
    keyed, key = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, id_col=key, shingle=3, max_bits=3).select(F.col("doc_id").alias("k"), "component_id")
    first = keyed.select(F.col(key).alias("k"), "doc_id").join(groups, "k").groupBy("component_id").agg(F.min(F.struct("doc_id", "k")).alias("first"))
    return keyed.join(first.select(F.col("first.k").alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.read_items(jobs.table(spark, folder, "benchmark"))
    keyed, key = with_row_keys(docs)
    leaks = decontamination.find_leaks(keyed, items, id_col=key).select(F.col("doc_id").alias(key))
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return piece_encoding.encode_and_decode(docs, piece_encoding.read_model(jobs.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the encoded documents.

    A stage's table is deleted once the next one is written. The last one stays
    below the checkpoint folder, since the result reads it; whoever runs the
    pipeline deletes it.
    """
    out, last = jobs.table(spark, folder, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, out, folder).write.parquet(path)
        out = spark.read.parquet(path)
        if last:
            table = spark._jvm.org.apache.hadoop.fs.Path(last)
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)
        last = path
    return out
