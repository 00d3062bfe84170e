"""The scorecard jobs, each compared with a plain pandas version of its rule over the same rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import credit
from riskframe.sources.tables import CREDIT_FEATURES


def _bucket(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) % 100


class Chain:
    """Results of the jobs by name, and the rows and model that they should follow from."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.known = spark, folder, {}
        apps = pd.read_parquet(f"{folder}/credit_applications.parquet").drop_duplicates()
        apps[CREDIT_FEATURES] = apps[CREDIT_FEATURES].fillna(-1).astype(float)
        self.apps = apps.set_index("app_id").sort_index()
        self.is_test = np.array([_bucket("split66", i) < 30 for i in self.apps.index])
        self.y = self.apps["serious_dlq_2y"].to_numpy(dtype=float)
        requests = pd.read_parquet(f"{folder}/score_requests.parquet").drop_duplicates()
        requests[CREDIT_FEATURES] = requests[CREDIT_FEATURES].fillna(-1).astype(float)
        self.requests = requests.set_index("request_id").sort_index()

    def __getattr__(self, job: str) -> pd.DataFrame:
        if job not in self.known:
            self.known[job] = getattr(credit, job)(self.spark, self.folder).toPandas()
        return self.known[job]

    def wide(self, job: str, key: str, value: str) -> pd.DataFrame:
        return getattr(self, job).pivot(index=key, columns="variable", values=value).sort_index()

    def woe(self) -> pd.DataFrame:
        return self.wide("woe_encode", "app_id", "woe")


@pytest.fixture(scope="module")
def chain(spark, small_dir):
    return Chain(spark, small_dir)


def _look_up(bins: pd.DataFrame, values: pd.Series, payload: str, default):
    """Payload of the bin with lower < value <= upper; a missing upper bound is open."""
    out = pd.Series([default] * len(values), index=values.index, dtype=object)
    for b in bins.itertuples():
        inside = (values > b.lower) & (values <= (np.inf if pd.isna(b.upper) else b.upper))
        out[inside] = getattr(b, payload)
    return out


def _newton(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (intercept first) and Wald p-values."""
    x = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    z = beta / np.sqrt(np.diag(np.linalg.inv(information)))
    return beta, np.array([math.erfc(abs(v) / math.sqrt(2)) for v in z])


def test_bins_separate_and_screen(chain):
    ks, kept = chain.woe_bin_ks.set_index(["variable", "bin"]), {}
    for variable, bins in chain.woe_min_share_bins.sort_values("bin").groupby("variable"):
        value = chain.apps[variable][~chain.is_test]
        place = _look_up(bins, value, "bin", None)
        bad = np.array([chain.y[~chain.is_test][place == b].sum() for b in bins["bin"]])
        good = np.array([(place == b).sum() for b in bins["bin"]]) - bad
        want = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
        assert np.allclose(ks.loc[variable]["ks"].loc[bins["bin"]], want)
        assert list(ks.loc[variable]["label"].loc[bins["bin"]]) == [f"bin{i + 1}" for i in range(len(bins))]
        iv = float(((bad / bad.sum() - good / good.sum()) * bins["woe"]).sum())
        if len(bins) >= 3 and iv >= 0.02:
            kept[variable] = iv
    found = chain.woe_screen.sort_values("rank")
    assert list(found["variable"]) == sorted(kept, key=lambda v: (-kept[v], v))
    assert np.allclose(found["iv"], [kept[v] for v in found["variable"]])
    summary = chain.iv_summary.set_index("variable")
    assert {*summary.index} == {*kept}
    for variable, row in summary.iterrows():
        value = chain.apps[variable][~chain.is_test]
        assert np.allclose(row[["iv", "mean", "min", "p25", "median", "p75", "max"]].astype(float),
                           [kept[variable], value.mean(), value.min(), *value.quantile([0.25, 0.5, 0.75]), value.max()])
        assert math.isclose(row["ks"], ks.loc[variable]["ks"].abs().max())


def test_values_are_encoded_by_their_bin(chain):
    bins = chain.woe_min_share_bins.copy()
    bins["text"] = [f"({lo!r}, {'inf' if pd.isna(up) else repr(up)}]" for lo, up in zip(bins["lower"].tolist(), bins["upper"].tolist())]
    encoded, texts, requests = chain.woe(), chain.wide("bin_encode", "app_id", "bin_range"), chain.wide("range_lookup", "request_id", "woe")
    assert list(encoded.index) == list(chain.apps.index) and list(requests.index) == list(chain.requests.index)
    assert {*encoded} == {*texts} == {*requests} == {*chain.woe_screen["variable"]}
    for variable in encoded:
        own = bins[bins["variable"] == variable]
        assert np.allclose(encoded[variable], _look_up(own, chain.apps[variable], "woe", -999.0).astype(float))
        assert np.allclose(requests[variable], _look_up(own, chain.requests[variable], "woe", -999.0).astype(float))
        assert (texts[variable] == _look_up(own, chain.apps[variable], "text", "unmatched")).all()


def test_variables_are_filtered_by_name_and_correlation(chain):
    ranked = list(chain.woe_screen.sort_values("rank")["variable"])
    named = [v for v in ranked if v != "dependents"]
    assert list(chain.variable_filter.sort_values("rank")["variable"]) == named
    corr = chain.woe()[named][~chain.is_test].corr()
    for row in chain.corr_matrix.itertuples():
        assert math.isclose(row.corr, corr.loc[row.var_a, row.var_b], abs_tol=1e-9)
    assert len(chain.corr_matrix) == len(named) ** 2
    kept = []
    for v in named:
        if all(abs(corr.loc[v, k]) <= 0.7 for k in kept):
            kept.append(v)
    assert {*chain.corr_filter.query("kept")["variable"]} == {*kept} and len(chain.corr_filter) == len(named)


def test_selection_model_and_points(chain):
    woe, train = chain.woe(), ~chain.is_test
    pool = list(chain.corr_filter.query("kept")["variable"])
    chosen, seen = [], []
    while pool:
        p = {v: _newton(woe[[*chosen, v]][train].to_numpy(), chain.y[train])[1][-1] for v in pool}
        chosen.append(min(pool, key=p.get))
        p = _newton(woe[chosen][train].to_numpy(), chain.y[train])[1][1:]
        chosen = [v for v, q in zip(chosen, p) if q <= 0.1]
        pool = [v for v in chain.corr_filter.query("kept")["variable"] if v not in chosen]
        if {*chosen} in seen:
            break
        seen.append({*chosen})
    chosen = sorted(chosen)
    assert sorted(chain.stepwise_select["variable"]) == chosen
    beta, _ = _newton(woe[chosen][train].to_numpy(), chain.y[train])
    p = 1 / (1 + np.exp(-(beta[0] + woe[chosen].to_numpy() @ beta[1:])))
    assert np.allclose(chain.logit_predict.set_index("app_id").sort_index()["p"], p, atol=1e-7)
    factor = 50 / math.log(2)
    offset = 600 - factor * math.log(4)
    card = chain.scorecard_points
    weight = card["variable"].map(dict(zip(chosen, beta[1:])))
    exact = offset / len(chosen) - factor * (beta[0] / len(chosen) + weight * card["woe"])
    assert (np.abs(card["points"] - exact) <= 0.5 + 1e-6).all()
    assert len(card) == chain.woe_min_share_bins["variable"].isin(chosen).sum()


def test_scores_bands_gains_and_stability(chain):
    def total(rows):
        return sum(_look_up(card, rows[v], "points", 0).astype(int) for v, card in chain.scorecard_points.groupby("variable"))

    scores, requested = total(chain.apps), total(chain.requests)
    # A value outside all bins has no points in a score from weights, and none of the training rows has one.
    chosen = chain.scorecard_points["variable"].unique()
    outside = (chain.woe()[chosen] == -999).any(axis=1)
    stored = chain.score_from_woe.set_index("app_id").sort_index()["score"]
    assert (stored[~outside] == scores[~outside]).all() and stored[outside].isna().all() and not outside[~chain.is_test].any()
    assert (chain.score_from_raw.set_index("request_id").sort_index()["score"] == requested).all()
    train, bad = scores[~chain.is_test], chain.y[~chain.is_test]

    wide = chain.score_bands_width.sort_values("band")
    edges = np.linspace(train.min(), train.max(), 11)[1:]
    counts = np.bincount(np.searchsorted(edges[:-1], train), minlength=10)
    assert np.array_equal(wide["n"], counts[counts > 0]) and np.allclose(wide["upper"], edges[counts > 0])

    uppers = np.unique(train.quantile(np.arange(1, 10) / 10).round(6))
    band = np.searchsorted(uppers, train) + 1
    deciles = chain.score_bands_quantile.sort_values("band")
    assert np.array_equal(deciles["n"], np.unique(band, return_counts=True)[1])
    assert np.allclose(deciles["upper"].dropna(), uppers)

    gains = chain.gains_table.sort_values("band")
    n, hits = np.bincount(band)[1:], np.bincount(band, bad)[1:]
    run_bad, run_good = np.cumsum(hits) / hits.sum(), np.cumsum(n - hits) / (n - hits).sum()
    want = {"num": n, "bad_num": hits, "good_num": n - hits, "total_rate": n / n.sum(), "bad_rate": hits / n, "cumsum_bad_rate": run_bad,
            "cumsum_good_rate": run_good, "ks": run_bad - run_good, "cut_ks": np.full(len(n), (run_bad - run_good).max())}
    for column, values in want.items():
        assert np.allclose(gains[column], values), column

    asked = np.searchsorted(uppers, requested) + 1
    assert np.array_equal(chain.assign_score_bands.set_index("request_id").sort_index()["band"], asked)
    share, now = n / n.sum(), np.bincount(asked, minlength=len(n) + 1)[1:] / len(asked)
    psi = chain.score_psi.sort_values("band")
    assert np.allclose(psi["total_rate"], now)
    some = now > 0
    assert np.allclose(psi["psi"][some], ((now - share) * np.log(np.where(some, now, 1) / share))[some]) and psi["psi"][~some].isna().all()


def test_hold_out_measures(chain):
    p = chain.logit_predict.set_index("app_id").sort_index()["p"].to_numpy()[chain.is_test]
    y, said = chain.y[chain.is_test], p >= 0.5
    assert math.isclose(chain.accuracy["accuracy"][0], (said == y).mean())
    found = chain.precision_recall.iloc[0]
    assert (found["tp"], found["fp"], found["fn"]) == ((said & (y == 1)).sum(), (said & (y == 0)).sum(), (~said & (y == 1)).sum())
    assert math.isclose(found["recall"], found["tp"] / y.sum())
    sure = np.clip(p, 1e-15, 1 - 1e-15)
    assert math.isclose(chain.cross_entropy["loss"][0], -(y * np.log(sure) + (1 - y) * np.log(1 - sure)).sum(), rel_tol=1e-9)
    exact = (np.subtract.outer(p[y == 1], p[y == 0]) > 0).mean() + 0.5 * (np.subtract.outer(p[y == 1], p[y == 0]) == 0).mean()
    assert math.isclose(chain.roc_auc["auc"][0], exact, rel_tol=1e-9)
    assert abs(chain.roc_auc_approx["auc"][0] - exact) < 0.005
