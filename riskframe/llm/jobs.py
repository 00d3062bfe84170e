"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    boilerplate,
    decontamination,
    fill_middle,
    line_runs,
    passage_dedup,
    personal_data,
    piece_encoding,
    quality,
    simhash,
    source_audit,
    suffix_dedup,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by format and by the trees' verdict."""
    found = personal_data.personal_data(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS],
        F.sha2(personal_data.span_list("base"), 256).alias("base_sha256"),
        personal_data.span_list(F.concat("base", "added")).alias("spans"),
    )


def line_run_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier place already holds."""
    return line_runs.drop_repeated_runs(table(spark, folder, "documents")).select("doc_id", "text", "removal.n_lines", "removal.n_removed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated quality score and verdict for every document."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts, the share of content lines and a verdict for every document."""
    docs = table(spark, folder, "documents")
    return boilerplate.rule_report(docs, boilerplate.fit_lines(docs, table(spark, folder, "labels")))


def piece_token_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    content = piece_encoding.read_model(model or tokenizer_file("piece_bpe_32k.model"))
    coded = piece_encoding.encode_and_decode(table(spark, folder, "documents"), content)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 100-byte strings, as counts and a digest of what stays."""
    out = suffix_dedup.remove_repeated_bytes(table(spark, folder, "documents"), window=100)
    return out.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as counts and a digest of what stays."""
    out = passage_dedup.remove_repeated_passages(table(spark, folder, "documents"), window=50)
    return out.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds."""
    items = decontamination.read_items(table(spark, folder, "benchmark"))
    return decontamination.find_leaks(table(spark, folder, "documents"), items)


def unigram_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = token_counts.piece_scores(piece_encoding.read_model(model or tokenizer_file("piece_bpe_32k.model")))
    return token_counts.count_tokens(table(spark, folder, "documents"), scores)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much each source differs from the others of its language, and by which terms."""
    return source_audit.source_divergence(table(spark, folder, "documents"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle example, as lengths and digests of it and of the text rebuilt from it."""
    made = fill_middle.rearrange(table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(fill_middle.restored(F.col("output"), F.col("form")), "UTF-8"), 256).alias("restored_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks documents of the last third."""
    docs, part = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(part != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
