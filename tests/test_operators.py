"""Operators against brute-force versions, round trips and made-up small inputs."""

from __future__ import annotations

import gzip
import math
import random
import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskframe.functions.hashing import hash_split
from riskframe.operators import binning, logistic, metrics
from riskframe.operators.ordered import order_statistics, running_totals, smallest_per_group
from riskframe.operators.selection import corr_matrix
from riskframe.sources import delimited


def test_order_statistics_match_numpy(spark):
    rng = random.Random(1)
    vals = [float(rng.randint(0, 30)) for _ in range(200)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "value double").where("value is not null")
    counts = df.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.0, 0.1, 1 / 3, 0.5, 0.9, 1.0]
    got = {round(r["q"], 6): r["interp"] for r in order_statistics(counts, [], "value", qs, n_ranges=4).collect()}
    ref = np.percentile([v for v in vals if v is not None], [q * 100 for q in qs])
    for q, v in zip(qs, ref):
        assert math.isclose(got[round(q, 6)], v, abs_tol=1e-9)


def test_running_totals_match_cumsum(spark):
    data = [("g1", float(i), i % 3) for i in range(50)] + [("g2", float(i), 1) for i in range(7)]
    df = spark.createDataFrame(data, "g string, v double, w int")
    out = running_totals(df, ["g"], "v", ["w"], n_ranges=5).collect()
    for r in out:
        expect = sum(w for g, v, w in data if g == r["g"] and v <= r["v"])
        assert r["cum_w"] == expect


def test_smallest_per_group_is_exact_with_ties(spark):
    data = [(g, k % 4, k) for g in range(3) for k in range(25)]
    df = spark.createDataFrame(data, "g int, h int, key int").repartition(4)
    got = smallest_per_group(df, ["g"], "h", "key", F.lit(7)).collect()
    for g in range(3):
        mine = sorted(r["key"] for r in got if r["g"] == g)
        ref = sorted(k for _, _, k in sorted([d for d in data if d[0] == g], key=lambda d: (d[1], d[2]))[:7])
        assert mine == ref


def test_hash_split_does_not_depend_on_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = {r["k"]: r["s"] for r in df.select("k", hash_split("salt", "k", 30).alias("s")).collect()}
    b = {r["k"]: r["s"] for r in df.repartition(7).select("k", hash_split("salt", "k", 30).alias("s")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.2 < share < 0.4


def _auc_brute(pairs):
    bad = [p for p, y in pairs if y == 1]
    good = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if b > g else 0.5 if b == g else 0.0 for b in bad for g in good)
    return wins / (len(bad) * len(good))


def test_auc_and_ks_with_ties_match_brute_force(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "p double, y int")
    auc = metrics.roc_auc(df, "p", "y").collect()[0]["auc"]
    assert math.isclose(auc, _auc_brute(pairs), abs_tol=1e-12)
    bad = sum(y for _, y in pairs)
    good = len(pairs) - bad
    ks = max(
        abs(sum(1 for p, y in pairs if p >= t and y == 1) / bad - sum(1 for p, y in pairs if p >= t and y == 0) / good)
        for t in {p for p, _ in pairs}
    )
    assert math.isclose(metrics.ks_statistic(df, "p", "y").collect()[0]["ks"], ks, abs_tol=1e-12)
    approx = metrics.roc_auc_binned(df, "p", "y", 1000).collect()[0]["auc"]
    assert abs(approx - auc) <= 0.002


def test_logistic_newton_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.choice([-0.5, 0.0, 0.4, 1.1], size=(400, 2))
    z = 0.3 + 1.2 * x[:, 0] - 0.7 * x[:, 1]
    y = (rng.random(400) < 1 / (1 + np.exp(-z))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "f1 double, f2 double, y int")
    pats = logistic.weighted_patterns(df, ["f1", "f2"], "y")
    fit_spark = logistic.fit_logit(pats, ["f1", "f2"], "y")
    fit_local = logistic.PatternTable(pats, ["f1", "f2"], "y").fit(["f1", "f2"])
    beta = np.zeros(3)
    xx = np.column_stack([np.ones(400), x])
    for _ in range(30):
        p = 1 / (1 + np.exp(-xx @ beta))
        beta += np.linalg.solve((xx * (p * (1 - p))[:, None]).T @ xx, xx.T @ (y - p))
    assert np.allclose(fit_spark.coef, beta, atol=1e-7)
    assert np.allclose(fit_local.coef, beta, atol=1e-7)
    assert np.allclose(fit_spark.std_err, fit_local.std_err, atol=1e-7)


def test_woe_merging_gives_monotonic_or_single_turn_shapes():
    rng = random.Random(11)
    for _ in range(50):
        bins = [{"max": float(i), "total": rng.randint(20, 80), "num_bad": 0} for i in range(11)]
        for b in bins:
            b["num_bad"] = rng.randint(1, b["total"] - 1)
        for allow_u in (False, True):
            out = binning.merge_variable_bins(bins, True, allow_u=allow_u, min_share=None)
            assert sum(b["total"] for b in out) == sum(b["total"] for b in bins)
            big_b = sum(b["num_bad"] for b in out)
            big_g = sum(b["total"] for b in out) - big_b
            w = [math.log((b["num_bad"] / (b["total"] - b["num_bad"])) / (big_b / big_g)) for b in out]
            d = [w[i + 1] - w[i] for i in range(len(w) - 1)]
            signs = [x > 0 for x in d]
            turns = sum(1 for i in range(len(signs) - 1) if signs[i] != signs[i + 1])
            assert turns == 0 or (allow_u and turns <= 1)
        shared = binning.merge_variable_bins(bins, True, allow_u=True, min_share=0.05)
        n = sum(b["total"] for b in shared)
        assert len(shared) == 1 or min(b["total"] for b in shared) / n >= 0.05


def _idx_labels(labels):
    return gzip.compress(struct.pack(">II", 2049, len(labels)) + bytes(labels))


def _idx_images(images, rows=2, cols=3):
    body = b"".join(bytes(im) for im in images)
    return gzip.compress(struct.pack(">IIII", 2051, len(images), rows, cols) + body)


def test_tsv_and_csv_parsers_on_odd_lines(spark):
    # Made-up lines: a good line with a trailing CR, '?' values, a short line, text in a number, an empty line.
    tsv = [("f.tsv", 1, "1\t?\t3.5\r"), ("f.tsv", 2, "1\t2"), ("f.tsv", 3, "1\tn/a\t3"), ("f.tsv", 4, "")]
    df = spark.createDataFrame(tsv, "file_name string, line_no long, line string")
    out = {r["line_no"]: r for r in delimited.parse_tsv(df, ["a", "b", "c"], ["double", "double", "double"]).collect()}
    assert (out[1]["is_bad"], out[1]["a"], out[1]["b"], out[1]["c"]) == (False, 1.0, None, 3.5)
    assert all(out[i]["is_bad"] and out[i]["a"] is None for i in (2, 3, 4))
    csv = [
        ("u.csv", 1, ',n,x\r'), ("u.csv", 2, '0,1,2.5\r'), ("u.csv", 3, '1,"1,234",2'),
        ("u.csv", 4, '2,NA,'), ("u.csv", 5, '3,unknown,1'), ("u.csv", 6, '4,5'), ("u.csv", 7, '5,"7",1e3'),
    ]
    df = spark.createDataFrame(csv, "file_name string, line_no long, line string")
    out = {r["line_no"]: r for r in delimited.parse_csv_with_header(df, {"n": "int", "x": "double"}).collect()}
    assert (out[2]["is_bad"], out[2]["n"], out[2]["x"]) == (False, 1, 2.5)
    assert out[3]["is_bad"] and out[5]["is_bad"] and out[6]["is_bad"]
    assert (out[4]["is_bad"], out[4]["n"], out[4]["x"]) == (False, None, None)
    # An exponent is part of a double.
    assert (out[7]["is_bad"], out[7]["n"], out[7]["x"]) == (False, 7, 1000.0)


def test_wide_correlation_matrix(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 300)) + 1e6
    x[:, 1], x[:, 2] = 0.1, x[:, 3] * 2
    x[rng.random(x.shape) < 0.02] = np.nan
    df = pd.DataFrame(x, columns=[f"c{i}" for i in range(300)])
    out = corr_matrix(spark.createDataFrame(df).repartition(3), list(df.columns))
    found = out.toPandas().pivot(index="var_a", columns="var_b", values="corr").loc[df.columns, df.columns]
    expected = df.corr()
    expected.loc["c1"] = expected["c1"] = np.nan
    assert np.allclose(found.to_numpy(dtype=float), expected.to_numpy(), atol=1e-7, equal_nan=True)


def test_regressions_on_many_columns_share_passes(spark):
    rng, names = np.random.default_rng(3), [f"x{i}" for i in range(40)]
    x = rng.normal(size=(2000, 40)).round(2)
    y = (rng.random(2000) < 1 / (1 + np.exp(1 - x[:, 0] + x[:, 7]))).astype(int)
    rows = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(y=y, _w=1.0)).cache()
    designs = [names[:n] for n in (1, 8, 20, 40)]
    spread = logistic.PatternTable(rows, names, "y", max_local=0).fit_many(designs)
    for found, wanted in zip(spread, logistic.PatternTable(rows, names, "y").fit_many(designs), strict=True):
        np.testing.assert_allclose(found.coef, wanted.coef, atol=1e-8)
        np.testing.assert_allclose(found.std_err, wanted.std_err, atol=1e-8)
    # A column that joins was already fitted with the others, so no set is fitted alone.
    table = logistic.PatternTable(rows, names[:9], "y")
    table.fit = None
    assert {"x0", "x7"} <= set(logistic.stepwise_select(table, names[:9], 0.01))
    rows.unpersist()
