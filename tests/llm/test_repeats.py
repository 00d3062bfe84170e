"""Removal of repeated passages, line runs and near copies against brute-force versions."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import line_runs, passage_dedup, simhash, suffix_dedup

SHAPE = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Texts made up for the test: copies, near copies, runs of one letter, nulls and empty ones."""
    draw = random.Random(5)
    words = ["ab", "cd", "é", "thing", "of", "the", "x\n", "long-word", "🎉"]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(6)]
    out = [" ".join(draw.choices(passages, k=draw.randint(0, 3)) + draw.choices(words, k=draw.randint(0, 40))) for _ in range(60)]
    rows = [None, "", " ", "a" * 500, "a" * 130 + "b" + "a" * 90, out[3], out[3], "ab " * 300, *out]
    return [(i, t) for i, t in zip(draw.sample(range(1000), len(rows)), rows, strict=True)]


def brute(rows: list[tuple], parts, window: int, within: bool) -> dict:
    """Every window looked up in what came before."""
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        symbols = parts((text or "").encode())
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            seen = first.setdefault(tuple(symbols[i : i + window]), (doc_id, i))
            if seen[0] < doc_id or within and seen != (doc_id, i):
                gone[i : i + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[doc_id] = (len(symbols), sum(gone), spans, [s for s, g in zip(symbols, gone, strict=True) if not g])
    return out


@pytest.mark.parametrize("crowd", [50_000, 2])
@pytest.mark.parametrize("window", [20, 7])
def test_repeated_bytes(spark, texts, window, crowd):
    docs = spark.createDataFrame(texts, SHAPE).withColumn("kept", F.lit("clash"))
    symbols = suffix_dedup.ByteSymbols(window, window // 3)
    found = {r[0]: (*r[1:4], [*r[4]]) for r in suffix_dedup.remove_repeats(docs, symbols, crowd=crowd).collect()}
    assert found == brute(texts, list, window, within=True)


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_repeated_passages(spark, texts, crowd):
    docs = spark.createDataFrame(texts, SHAPE)
    found = passage_dedup.remove_repeats(docs, passage_dedup.WordSymbols(12, 3), crowd=crowd).collect()
    assert {r[0]: (*r[1:4], r[4].split()) for r in found} == brute(texts, bytes.split, 12, within=False)


def test_window_groups_match_the_windows():
    draw = random.Random(3)
    for _ in range(100):
        window = draw.choice([1, 2, 3, 5, 7, 10, 20])
        strings = [bytes(draw.choices(b"ab\x00\xfe", k=draw.randint(window, window + 9))) for _ in range(draw.randint(1, 8))]
        group, string, offset = suffix_dedup.window_groups(strings, window)
        named = {(int(g), strings[s][o : o + window]) for g, s, o in zip(group, string, offset, strict=True)}
        assert len(group) == sum(len(t) - window + 1 for t in strings)
        assert len({g for g, _ in named}) == len({w for _, w in named}) == len(named)


def test_same_ids_and_null_ids_count_as_one_document(spark):
    rows = [(None, "one two three four"), (7, "one two three four"), (7, "one two three four")]
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, SHAPE), window=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (7, 4), (7, 4)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SHAPE)
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert line_runs.drop_repeated_runs(docs).count() == 0


@pytest.mark.parametrize(("least", "chars"), [(1, 3), (2, 3), (3, 3), (1, 8), (2, 8), (3, 12)])
def test_line_runs(spark, least, chars):
    draw = random.Random(least)
    rows = [(i, "\n".join(draw.choices(["aa", "bb", "cc", "", "dd dd"], k=draw.randint(1, 9)))) for i in range(40)] + [(99, None)]
    seen, expected = {}, {}
    for doc_id, text in rows:
        if text is None:
            expected[doc_id] = None
            continue
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for end in range(i + least, len(lines) + 1):
                run = tuple(lines[i:end])
                if seen.setdefault(run, (doc_id, i)) != (doc_id, i) and len("".join(run)) >= chars:
                    gone |= {*range(i, end)}
        expected[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame(rows, SHAPE).withColumn("lines", F.lit(1)).withColumn("a", F.lit("clash"))
    found = line_runs.drop_repeated_runs(docs, least_lines=least, least_chars=chars)
    assert found.columns[:4] == ["doc_id", "text", "lines", "a"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_runs_of_short_lines_go_whole(spark):
    menu = "\n".join(["Home", "News", "", "", "Shop", "Help", "About", "Log in"])
    rows = [(1, menu), (2, f"one\n{menu}\ntwo"), (3, "Home\nNews"), (4, "\n" * 3000)]
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(spark.createDataFrame(rows, SHAPE)).collect()}
    assert found == dict(rows) | {2: "one\ntwo"}


def test_a_long_line_is_a_run(spark):
    prose, spaced = " ".join(f"word{i}" for i in range(50)), "".join(chr(0x4E00 + i) for i in range(50))
    rows = [(1, f"{prose}\nx"), (2, f"head\n{prose}\ntail"), (3, prose[:-7]), (4, f"y\n{prose[:-7]}"), (5, spaced), (6, f"z\n{spaced}"), (7, prose)]
    found = {r.doc_id: (r.text, r.removal.n_removed) for r in line_runs.drop_repeated_runs(spark.createDataFrame(rows, SHAPE)).collect()}
    assert found == {i: (t, 0) for i, t in rows} | {2: ("head\ntail", 1), 6: ("z", 1), 7: ("", 1)}


def test_fingerprints_follow_the_majority_of_hashes():
    text = "The quick  brown\tFox jumps\nover É the lazy dog the quick brown fox"
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == bits
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, 7, (1 << 64) - 1}
    for p in [*prints]:
        for _ in range(4):
            p ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(p)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}

    def groups(pairs) -> set:
        of = {p: {p} for p in signed}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for x in of[b]:
                    of[x] = of[a]
        return {frozenset(g) for g in of.values()}

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()
    assert groups(found) == groups(close)


def test_near_duplicates_reach_over_chains(spark, monkeypatch):
    rows = [(5, "a b c d e f g h"), (3, "A b c d  e f g h"), (9, None), (4, ""), (8, "other words stand here")]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, SHAPE)).collect()}
    assert found == {5: 3, 3: 3, 9: 4, 4: 4, 8: 8}


def test_null_ids_link_other_documents(spark, monkeypatch):
    # Fingerprints made up for the test: the one with the null id lies between the two others.
    marks = {"one": 0b111, "two": 0b111_111_111, "none": 0b111_111, "far": 1 << 40}
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *_: docs.replace({k: str(v) for k, v in marks.items()}, subset=["text"]).selectExpr("doc_id", "cast(text AS long) AS bits"))
    docs = spark.createDataFrame([(2, "two"), (1, "one"), (None, "none"), (None, "far")], SHAPE)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (2, 1)]
