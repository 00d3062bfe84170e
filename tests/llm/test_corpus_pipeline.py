"""The corpus pipeline and its stages on small and odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SHAPE = "doc_id long, text string"


def test_null_and_repeated_ids(spark, tmp_path):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(20)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (7, texts[2]), (8, texts[1]), *((20 + i, t) for i, t in enumerate(texts[3:]))]
    spark.createDataFrame(rows, SHAPE).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def left(stage) -> list[tuple]:
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect()))

    others = [(20 + i, t) for i, t in enumerate(texts[3:])]
    assert left(corpus_pipeline.keep_one_of_each_group) == sorted([(0, texts[0]), (0, texts[1]), (5, texts[2]), *others])
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted([(0, texts[1]), (8, texts[1]), *others])


def words(draw: random.Random, n: int) -> str:
    """Made-up words."""
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.mark.parametrize("rows", [0, 12])
def test_whole_run_with_clashing_columns(spark, tmp_path, rows):
    draw = random.Random(9)
    shape = "doc_id long, text string, lang string, source string, n_chars long, y string, removal string, row_key string, k int"
    texts = [words(draw, 60) for _ in range(rows)]
    texts[3:4] = texts[2:3]
    docs = [(i, t, "en", "web", len(t), "a", "b", "c", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, shape).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[5])] if rows else [], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == [i for i in range(rows) if i not in (3, 5)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).columns == [c.split()[0] for c in shape.split(", ")]
