"""Source audit, fill-in-the-middle examples and toxicity scores, against SQL, brute force and held-out labels."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe import llm
from riskframe.llm import fill_middle, jobs, source_audit, toxicity
from tests.compare import duckdb_rows, same_rows

#: Columns beside those of documents have names that the operators use themselves.
SHAPE = "doc_id long, text string, lang string, source string, n long, term string, y string, row string, h1 string, output string"


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory) -> str:
    """Made-up texts: nulls, empty and long ones, marks, several alphabets, repeated rows and ids."""
    draw = random.Random(5)
    bits = ["a", "Bc", "é", "ÀB", "執", "🎉", " ", "\n", "\x00", "<", "<P>", "S>", "<M", "7", ".", "\t", "ﬁ", "İ"]
    texts = [None, "", " ", "x" * 70_000, "é" * 3000, *("".join(draw.choices(bits, k=draw.randint(1, 30))) for _ in range(150))]
    rows = [(i, t, draw.choice(["en", "fr", "", None]), draw.choice(["a", "b", "ç", None]), 1, "a", "b", "c", "d", "e") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame([*rows, *rows[:40], (None, *rows[7][1:])], SHAPE).write.parquet(f"{folder}/documents.parquet")
    return folder


def statement(name: str) -> str:
    return (Path(llm.__file__).parent / f"{name}.sql").read_text()


def files(folder: str) -> str:
    """Tables that Spark wrote are folders of files."""
    return f"'{folder}/documents.parquet/*.parquet'"


@pytest.mark.parametrize(("job", "name"), [(jobs.source_differences, "source_divergence"), (jobs.fill_in_middle_digests, "fill_in_middle")])
def test_jobs_equal_their_sql(spark, small_dir, odd_texts, tmp_path, job, name):
    out = job(spark, small_dir)
    same_rows([tuple(r) for r in out.collect()], duckdb_rows(statement(name), small_dir, out.columns))
    sql = statement(name).replace("FROM documents", f"FROM read_parquet({files(odd_texts)})")
    out = job(spark, odd_texts)
    same_rows([tuple(r) for r in out.collect()], duckdb_rows(sql, str(tmp_path), out.columns))


def test_empty_tables(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    none = docs.limit(0)
    assert source_audit.source_divergence(none).count() == 0
    assert fill_middle.rearrange(none).count() == 0
    model = toxicity.fit_toxicity(none, labels)
    assert toxicity.score_toxicity(none, model).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_shares_are_exact_beyond_64_bits():
    draw = random.Random(2)
    totals = [draw.randint(1, 9 * 10**15) for _ in range(500)]
    counts = [draw.randint(1, t) for t in totals]
    found = source_audit.shares(np.array(counts), np.array(totals))
    assert found.tolist() == [1 + 10**9 * c // t for c, t in zip(counts, totals, strict=True)]


def test_merging_partial_counts_keeps_them_all(monkeypatch):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    draw = random.Random(3)
    rows = [("en", draw.choice("ab"), " ".join(draw.choices(words, k=20))) for _ in range(400)]
    batches = pa.Table.from_pylist([dict(zip(("lang", "source", "text"), r, strict=True)) for r in rows]).to_batches(max_chunksize=7)
    monkeypatch.setattr(source_audit, "HELD_ROWS", 500)
    found: dict[tuple, list[int]] = {}
    for b in source_audit._partial_counts(iter(batches)):
        for r in b.to_pylist():
            total = found.setdefault((r["source"], r["term"]), [0, 0])
            total[0], total[1] = total[0] + r["n"], total[1] + r["docs"]
    expected = {
        (s, w): [sum(t.split().count(w) for _, x, t in rows if x == s), sum(w in t.split() for _, x, t in rows if x == s)] for s in "ab" for w in words
    }
    assert found == {k: v for k, v in expected.items() if v[0]}


def test_wavelet_ranks():
    codes = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = fill_middle.WaveletMatrix(codes), np.arange(1001)
    for code in range(4):
        assert (matrix.rank(code, places) == np.concatenate([[0], np.cumsum(codes == code)])).all()


def test_examples_turn_back_into_texts(spark, odd_texts):
    docs = spark.read.parquet(f"{odd_texts}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    made = fill_middle.rearrange(docs, percent=100, suffix_first=50)
    back = made.join(docs.select("doc_id", "text"), "doc_id").withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert all(r.back == (r.text or "") for r in back)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert all(r.form != "plain" or not r.text or any(m in r.text for m in ("<P>", "<S>", "<M>")) for r in back)


def test_toxicity_on_held_out_labels(spark, small_dir):
    scored = jobs.toxicity_scores(spark, small_dir)
    known = scored.where("held_out").join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("toxic is not null").collect()
    toxic, clean = ([r.score for r in known if r.toxic == v] for v in (1, 0))
    assert np.mean([s >= 0.7 for s in toxic]) >= 0.7
    assert np.mean([s >= 0.7 for s in clean]) <= 0.02
    assert np.mean([a > b for a in toxic for b in clean]) >= 0.85


def test_misspelt_insults_are_found(spark):
    # Texts and labels are made up for the test.
    draw = random.Random(7)
    syllables = ["ba", "ne", "ti", "lo", "ru", "sha", "mi", "ken", "dor", "vel"]

    def text(*insults: str) -> str:
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(30)]
        for x in insults:
            words.insert(draw.randrange(30), x)
        return " ".join(words)

    rows = [(i, text(*["blockhead", "nitwitted"] if i % 3 == 0 else []), "y") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    new = [(1, text("blokhead", "nitwited")), (2, text("BLOCKHEADS")), (3, text()), (4, ""), (5, None)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2]) > 0.7
    assert max(scores[3], scores[4], scores[5]) < 0.5
    assert scores[4] == scores[5]
