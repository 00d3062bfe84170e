"""Tokenising, personal data, quality and decontamination on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import boilerplate, decontamination, personal_data, piece_encoding, quality, token_counts

SHAPE = "doc_id long, text string"


@pytest.fixture(scope="module")
def model() -> bytes:
    return piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_matches_the_library(spark, model):
    draw = random.Random(1)
    pool = ["a", "the ", "inger", "é", "執", "🎉", " ", "▁", "  ", "\n", ".", "#", "\x00", "ﬁ", "<s>", "が", "x" * 9, " "]
    texts = [None, "", " ", "  ", "a  b", " " * 15 + "a", " " * 50 + "執", "x" * 3000, *("".join(draw.choices(pool, k=draw.randint(1, 25))) for _ in range(400))]
    rows = piece_encoding.encode_and_decode(spark.createDataFrame([*enumerate(texts)], SHAPE), model).collect()
    library = piece_encoding.coder(model).library
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, repr(texts[r.doc_id])
        assert r.decoded == library.decode(ids)


def test_token_counts_match_all_ways_to_split():
    scores = {"▁": -9, "▁a": -5, "b": -6, "ab": -7, "ba": -4, "▁ab": -12, "aba": -5, "a": -8}
    trie = token_counts.TrieCounter(scores)
    words = {"a", "ab", "aba", "abab", "babab", "abba", "bbbaaa", "aéb"}
    trie.learn(words)

    def best(text: str) -> tuple[int, int]:
        if not text:
            return 0, 0
        ways = [(scores[text[:n]], 1, n) for n in range(1, len(text) + 1) if text[:n] in scores]
        ways.append((len(text[0].encode()) * trie.by_byte, -0 - len(text[0].encode()) * -1, 1))
        return max((s + best(text[n:])[0], -k + best(text[n:])[1]) for s, k, n in ways)

    assert {w: trie.known[w] for w in words} == {w: -best("▁" + w)[1] for w in words}


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    bits = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "é", " ",
            "+1 (222) 333-4444", "+12", "0001.002.3.4", "+4930 123456", "text ", "\n", "4111-1111-1111-1111", "..", "9" * 25]
    draw = random.Random(4)
    texts = [None, "", "1 " * 4000, "a" * 5000, *("".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(200))]

    def luhn(d: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m: str) -> str:
        return re.sub("[^0-9]", "", m)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = personal_data.personal_data(spark.createDataFrame([*enumerate(texts)], SHAPE)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.base] == expected, repr(text)


def test_rule_counts():
    assert boilerplate.counts(None) == boilerplate.counts("") == (0, 0, 0, 0, 0)
    assert boilerplate.counts("a b c\n \na b c\né #") == (8, 8, 1, 1, 6)
    draw = random.Random(6)
    for _ in range(200):
        words = [bytes([c]) for c in draw.choices(b"abc", k=draw.randint(0, 20))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert boilerplate.repeated_words(words) == len(again)


def test_line_labels_are_the_likeliest():
    draw = np.random.default_rng(3)
    field = boilerplate.LineField(draw.normal(size=boilerplate.FEATURES), draw.normal(size=(2, 2)))
    for n in range(1, 9):
        x = draw.normal(size=(n, boilerplate.FEATURES))

        def score(labels, x=x) -> float:
            return sum(labels * (x @ field.emit)) + sum(field.move[a, b] for a, b in zip(labels, labels[1:], strict=False))

        ways = [np.array([k >> i & 1 for i in range(n)]) for k in range(1 << n)]
        assert (field.decode(x) == max(ways, key=score)).all()


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    known = labels.where("quality IS NOT NULL")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0
    return docs, known.where(~held), known.where(held)


def test_quality_on_held_out_labels(labelled):
    docs, train, held = labelled
    found = quality.score_quality(docs, quality.fit_quality(docs, train)).join(held.select("doc_id", F.col("quality").alias("y")), "doc_id")
    assert found.where(F.col("kept").cast("int") == F.col("y")).count() >= 0.97 * found.count()


def test_rules_on_held_out_labels(labelled):
    docs, train, held = labelled
    found = boilerplate.rule_report(docs, boilerplate.fit_lines(docs, train)).join(held, "doc_id").where("not base_failed")
    assert found.where(F.col("kept").cast("int") == F.col("quality")).count() >= 0.97 * found.count()


def test_quality_of_odd_rows(spark, labelled):
    docs, train, _ = labelled
    odd = spark.createDataFrame([(None, None, None, None, None, 1), (1, "", "", "", 0, 2)], "doc_id long, text string, lang string, source string, n_chars long, kept int")
    model = quality.fit_quality(docs, train)
    assert quality.score_quality(odd, model).count() == 2
    assert quality.keep_good(odd, model).columns == odd.columns


def test_missing_documents_or_labels(spark, labelled):
    docs, train, _ = labelled
    odd = docs.withColumn("y", F.lit("x")).withColumn("p", F.lit(1))
    for none in (docs.limit(0), odd.limit(0)):
        assert quality.score_quality(none, quality.fit_quality(none, train)).count() == 0
        assert boilerplate.rule_report(none, boilerplate.fit_lines(none, train)).count() == 0
    assert {(r.quality, r.kept) for r in quality.score_quality(odd, quality.fit_quality(odd, train.limit(0))).collect()} == {(0.5, True)}
    assert boilerplate.rule_report(odd, boilerplate.fit_lines(odd, train.limit(0))).where("not base_failed and not kept").count() == 0


def test_added_personal_data(spark):
    """Numbers without a country code and written-out addresses are found; dates, prices and hashes aren't."""
    # All addresses and numbers here are made up for the test.
    draw = random.Random(12)

    def number(k: int) -> str:
        return "".join(draw.choices("0123456789", k=k))

    def word() -> str:
        return "".join(draw.choices("abcdefghij", k=6))

    plain = [lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"{word()}.{word()}@{word()}.example.com"]
    spelt = [lambda: f"({number(3)}) 555-{number(4)}", lambda: f"{number(3)}-555-{number(4)}", lambda: f"{word()} (at) {word()} (dot) com"]
    other = [lambda: f"20{number(2)}/01/{number(2)}", lambda: f"{word()}{number(9)}{word()}", lambda: f"{number(4)}.{number(4)}"]
    rows = [(i, f"{word()} {word()} {draw.choice(plain)()} {word()} {draw.choice(other)()} {word()}") for i in range(600)]
    planted = [(1000 + i, f"{word()} {spelt[i % 3]()} {word()}") for i in range(90)]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows + planted, SHAPE)).collect()}
    assert sum(bool(found[i].added) for i, _ in planted) >= 0.9 * len(planted)
    assert sum(bool(found[i].added) for i, _ in rows) <= 0.05 * len(rows)


def test_every_candidate_teaches_the_trees(spark, monkeypatch):
    seen = []

    class Recorded(personal_data.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorded)
    label = (F.col("id") % 2).cast("double")
    candidates = spark.range(30_000).select(
        F.col("id").alias("place"), F.lit(0).alias("start"), F.lit("number").alias("kind"), label.alias("label"), F.lit(1.0).alias("weight"),
        *[label.alias(f) for f in personal_data.FEATURES],
    )
    assert personal_data.fit_judge(candidates, precision=0.95)[2] > 0.5
    assert seen == [candidates.where(F.pmod(F.xxhash64("start", "place"), F.lit(4)) != 0).count()]


def test_personal_data_of_very_long_texts(spark):
    texts = ["a" * 1_000_000, "b@" + "c" * 300_000, " 123456789" * 100_000, "+1 222 333 4444 " * 20_000]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame([*enumerate(texts)], SHAPE)).collect()}
    assert [len(found[i].base) for i in range(4)] == [0, 0, 0, 20_000]
    assert [s.start for s in found[3].base[:3]] == [0, 16, 32] and found[3].base[-1].start == 16 * 19_999


def test_items_are_found_when_reworded(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    items = decontamination.read_items(spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    draw, base, planted = random.Random(8), docs.select("text").limit(200).collect(), []
    for i, item in enumerate(items):
        words, filler = [w.decode() for w in item.words], (base[i].text or "").split() or ["and"]
        for k in draw.sample(range(len(words)), len(words) // 10):
            words[k] = draw.choice(filler)
        planted.append((10_000 + i, " ".join(filler[:60] + words + filler[60:120])))
    found = decontamination.find_leaks(docs.union(spark.createDataFrame([*planted, (-1, None)], SHAPE)), items)
    hits = {(r.doc_id, r.item_id) for r in found.collect()}
    assert sum((10_000 + i, item.item_id) in hits for i, item in enumerate(items)) >= 0.9 * len(items)
    whole = {(r.doc_id, i.item_id) for r in docs.collect() for i in items if b" ".join(i.words) in b" ".join(decontamination.words_of(r.text))}
    assert whole <= hits
    assert len({d for d, _ in hits if d < 10_000} - {d for d, _ in whole}) <= 2


def test_every_document_shapes_the_latent_space(spark):
    text = F.when(F.col("id") % 2500 == 0, F.concat(F.lit("rare"), (F.col("id") / 2500).cast("int"))).otherwise(F.concat(F.lit("often w"), F.col("id") % 20))
    latent = decontamination.latent_words(spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    rare, never = (decontamination.read_words([" ".join(w).encode()]).feature for w in ([f"rare{i}" for i in range(12)], ["never"]))
    assert (np.linalg.norm(latent[rare] - latent[never], axis=1) > 0.01).all()


def test_common_subsequence():
    draw = random.Random(9)
    for _ in range(200):
        a, b = ([bytes([c]) for c in draw.choices(b"abcd", k=draw.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(decontamination._places(a), len(a), b) == table[-1][-1]
