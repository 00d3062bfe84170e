"""Card reports, histories and the scorecard estimator against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions.hashing import portable_hash
from riskframe.operators.card_builder import ScorecardEstimator, ScorecardModel
from riskframe.plans import card_reports, clinic, credit, lending
from riskframe.sources import tables
from riskframe.sources.tables import COLIC_FINDINGS

DAY = dt.timedelta(days=1)
COUNTED = ["age", "revolving_util", "dependents", "monthly_income"]


def test_history_equals_a_nested_loop(spark):
    draw, start = random.Random(6), dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        applied = start + draw.randint(0, 1500) * DAY
        # One applicant has half of all applications.
        rows.append((i, draw.choice([1, 1, 1, *range(2, 8)]), applied, applied + draw.choice([0, 0, 1, 40, 800]) * DAY, draw.randint(0, 1)))
    apps = spark.createDataFrame(rows, "app_id long, customer_ref long, applied_at timestamp, received_at timestamp, serious_dlq_2y int")
    found = {r.app_id: tuple(r)[1:] for r in lending.known_history(apps).collect()}
    for app, who, applied, _, _ in rows:
        past = [r for r in rows if r[1] == who and r[2] < applied and r[3] < applied]
        old = [r for r in past if r[2] + 730 * DAY <= applied]
        last = (applied - max(r[2] for r in past)) / DAY if past else None
        assert found[app] == (len(past), last, len(old), sum(r[4] for r in old))


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    """Requests and test applications with their scores, as pandas frames."""
    m = credit.modelling(spark, small_dir)
    requests = credit.assign_score_bands(spark, small_dir).join(tables.score_requests(spark, small_dir).select("request_id", "branch_code"), "request_id").toPandas()
    return m, requests, m.raw_score(m.test).select("app_id", "y", "score").toPandas()


def test_cutoffs(spark, small_dir, scored):
    _, requests, past = scored
    found = card_reports.approval_cutoffs(spark, small_dir).toPandas()
    assert sorted(found["cutoff"]) == sorted({*requests["score"]})
    for r in found.itertuples():
        above = past[past["score"] >= r.cutoff]
        assert r.n_approved == (requests["score"] >= r.cutoff).sum() and r.n_past == len(above)
        assert r.approval_rate == r.n_approved / len(requests)
        assert math.isclose(r.bad_avoided, 1 - above["y"].sum() / past["y"].sum(), abs_tol=1e-12)
        assert math.isclose(r.good_lost, 1 - (1 - above["y"]).sum() / (1 - past["y"]).sum(), abs_tol=1e-12)
        assert (len(above) == 0) == (r.bad_rate is None or math.isnan(r.bad_rate)) and (len(above) == 0 or math.isclose(r.bad_rate, above["y"].mean()))


def test_drift_by_branch(spark, small_dir, scored):
    m, requests, _ = scored
    bands = credit.score_bands_quantile(spark, small_dir).toPandas().set_index("band")["n"]
    share = bands / bands.sum()
    found = {r.branch_code: r for r in card_reports.score_drift_by_branch(spark, small_dir).collect()}
    branch = [None if b is None else b.strip().upper() for b in requests["branch_code"]]
    assert set(found) == set(branch)
    for code, r in found.items():
        counts = requests["band"][[b == code for b in branch]].value_counts()
        assert (r.n, r.n_bands) == (counts.sum(), len(counts))
        assert math.isclose(r.psi, sum((n / r.n - share[b]) * math.log(n / r.n / share[b]) for b, n in counts.items()), abs_tol=1e-9) and r.psi >= 0


def test_reasons_add_up(spark, small_dir, scored):
    m, requests, _ = scored
    found = card_reports.score_reasons(spark, small_dir).toPandas()
    assert found.groupby("request_id")["points"].sum().to_dict() == dict(zip(requests["request_id"], requests["score"], strict=True))
    assert (found.groupby("request_id")["variable"].nunique() == len(m.selected)).all()
    ranked = found.sort_values(["request_id", "lost", "variable"], ascending=[True, False, True])
    assert (ranked["reason_rank"].to_numpy() == np.tile(np.arange(1, len(m.selected) + 1), len(requests))).all()
    assert (found["lost"] >= 0).all()


def test_scores_after_corrections(spark, small_dir, scored):
    m, _, _ = scored
    found = card_reports.rescore_corrections(spark, small_dir)
    before = m.raw_score(m.apps).select("app_id", F.col("score").alias("old"))
    merged = tables.fill_features(lending.apply_corrections(spark, small_dir), ["monthly_income", "dependents", "debt_ratio", "age"]).where("n_corrections > 0")
    after = m.raw_score(merged.join(m.apps.drop("monthly_income", "dependents", "debt_ratio", "age"), "app_id")).select("app_id", F.col("score").alias("new"))
    both = found.join(before, "app_id").join(after, "app_id")
    assert found.count() == merged.count() == both.where("score_before = old AND score_after = new").count()


def test_shapes_of_evidence(spark):
    cases = {
        (): None, (1.0,): None, (1.0, 1.0): None, (1.0, 2.0, 2.0, 3.0): "rising", (3.0, 1.0): "falling", (3.0, 1.0, 1.0, 2.0): "u",
        (1.0, 2.0, 0.0): "inverted_u", (1.0, 2.0, 0.0, 3.0): "mixed",
    }
    df = spark.createDataFrame([(list(k),) for k in cases], "woes array<double>")
    assert {tuple(r.woes): r.s for r in df.select("woes", card_reports.woe_shape(F.col("woes")).alias("s")).collect()} == cases


def test_intervals_equal_weighted_counts(spark, small_dir, scored):
    m, _, _ = scored
    rows = m.probability(m.test).select("y", "p", *[portable_hash(f"boot{r}", "app_id").alias(f"h{r}") for r in range(3)]).toPandas()
    aucs = []
    for r in range(3):
        chance, weight = 0.0, np.zeros(len(rows))
        for k in range(14):
            chance += 1 / math.factorial(k) / math.e
            weight += rows[f"h{r}"] / 2**32 >= chance
        good, bad = ((rows["p"][rows["y"] == v].to_numpy(), weight[rows["y"] == v].to_numpy()) for v in (0, 1))
        wins = (bad[0][:, None] > good[0]) + 0.5 * (bad[0][:, None] == good[0])
        aucs.append(bad[1] @ wins @ good[1] / bad[1].sum() / good[1].sum())
    auc = {r.metric: r for r in card_reports.holdout_intervals(spark, small_dir, resamples=3).collect()}["auc"]
    assert math.isclose(auc.value, credit.roc_auc(spark, small_dir).first()[0])
    assert np.allclose([auc.low, auc.high], np.quantile(aucs, [0.025, 0.975]))


def test_a_resample_hashes_each_row_once(spark):
    drawn = card_reports.resampled(spark.range(3000).withColumnRenamed("id", "k"), "k", 2)
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1
    per_resample = {x.r: x.n for x in drawn.groupBy("r").agg(F.sum("w").alias("n")).collect()}
    assert per_resample[-1] == 3000 and all(2700 < per_resample[r] < 3300 for r in (0, 1))


def test_backtest_knows_only_the_past(spark, small_dir):
    apps = tables.applications(spark, small_dir).select("applied_at", "received_at").toPandas()
    found = card_reports.card_backtest(spark, small_dir).collect()
    assert [r.year for r in found] == [2022, 2023, 2024]
    for r in found:
        start = dt.datetime(r.year, 1, 1)
        assert r.n_train == ((apps["received_at"] < start) & (apps["applied_at"] + 730 * DAY <= start)).sum()
        assert r.n_test == (apps["applied_at"].dt.year == r.year).sum() and r.auc > 0.6


def test_estimator_is_saved_and_scores_any_table(spark, small_dir, tmp_path):
    exams = clinic.training(spark, small_dir).withColumn("bad", 1 - F.col("y"))
    model = ScorecardEstimator(featureCols=COLIC_FINDINGS, labelCol="bad", baseScore=500.0).fit(exams)
    model.write().save(f"{tmp_path}/card")
    again = ScorecardModel.load(f"{tmp_path}/card")
    odd = exams.union(exams.withColumn("pain", F.lit(None).cast(exams.schema["pain"].dataType)))
    one, two = ([tuple(r) for r in m.transform(odd).select("exam_id", "score", "points", "probability").orderBy("exam_id", "score").collect()] for m in (model, again))
    assert one == two and len(one) == 2 * exams.count()
    assert all(sum(r[2]) == r[1] for r in one)
    # Doubling the odds of a good outcome brings 50 points, up to the rounding of each feature's points.
    known = model.transform(exams).select("score", "probability").collect()
    assert max(abs(r.score - 500 - 50 * math.log2((1 - r.probability) / r.probability / 4)) for r in known) <= len(model.logit.features) / 2


def stability(actual: dict, expected: dict) -> float:
    """Population stability over the groups that the actual rows reach."""
    total = sum(actual.values())
    return sum((n / total - expected[k]) * math.log(n / total / expected[k]) for k, n in actual.items())


def test_built_and_validated_card(spark, small_dir, scored):
    m, _, _ = scored
    train = m.probability(m.train).select("y", "p").toPandas()
    found = {r.measure: r.value for r in credit.scorecard_build(spark, small_dir).collect()}
    said, bad = train["p"] >= 0.5, train["y"] == 1
    assert math.isclose(found["accuracy"], (said == bad).mean()) and math.isclose(found["recall"], (said & bad).sum() / bad.sum())
    assert math.isclose(found["auc"], (train["p"].rank()[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / bad.sum() / (~bad).sum())

    edges = [e for e in m.band_uppers if e is not None]
    tested, trained = (m.woe_score(part).select("y", "score").toPandas() for part in (m.test, m.train))
    share = {k: n / len(trained) for k, n in _counts(edges, trained["score"]).items()}
    report = {r.band: r for r in credit.scorecard_validate(spark, small_dir).collect()}
    counts = _counts(edges, tested["score"])
    assert {k: r.num for k, r in report.items()} == counts
    assert math.isclose(sum(r.psi for r in report.values()), stability(counts, share), abs_tol=1e-9)
    assert sum(r.bad_num for r in report.values()) == tested["y"].sum()


def _counts(edges: list[float], scores) -> dict[int, int]:
    """Rows per score band, numbered from 1; an edge belongs to the band below it."""
    band, n = np.unique(1 + np.searchsorted(edges, scores, "left"), return_counts=True)
    return dict(zip(band.tolist(), n.tolist(), strict=True))


def test_card_tables_come_back_unchanged(spark, small_dir, tmp_path):
    found = credit.scorecard_save_load(spark, small_dir, str(tmp_path)).collect()
    assert len(found) == 9 and all(r.unchanged and r.rows_written == r.rows_read > 0 for r in found)


def test_monthly_monitoring(spark, small_dir, scored):
    m, requests, _ = scored
    when = tables.score_requests(spark, small_dir).select("request_id", "requested_at", *COUNTED).fillna(-1).toPandas()
    month = when["requested_at"].dt.to_period("M").dt.to_timestamp()
    for r in credit.request_scoring(spark, small_dir).collect():
        here = requests["request_id"].isin(when["request_id"][month == r.month])
        assert r.n == (requests["band"][here] == r.band).sum() and math.isclose(r.total_rate, r.n / here.sum())
    start = m.start_bins_pd
    drift = {(r.variable, r.month): r for r in credit.feature_psi_by_month(spark, small_dir).collect()}
    for f in COUNTED:
        bins = start[start["variable"] == f].sort_values("bin")
        share = dict(enumerate(bins["total"] / bins["total"].sum()))
        for at in month.unique():
            place = np.searchsorted(bins["upper"].to_numpy()[:-1], when[f][month == at], "left")
            n = dict(zip(*(x.tolist() for x in np.unique(place, return_counts=True)), strict=True))
            found = drift[f, at.to_pydatetime()]
            assert found.n == len(place) and math.isclose(found.psi, stability(n, share), abs_tol=1e-9)


def test_combined_attributes(spark, small_dir):
    found = {r.variable: r for r in card_reports.derived_feature_screen(spark, small_dir).collect()}
    plain = {r.variable: r.iv for r in credit.woe_screen(spark, small_dir).collect()}
    own = {f for f in found if not any(sign in f for sign in "*-/")}
    assert own == set(plain) and all(math.isclose(found[f].iv, plain[f]) and found[f].gain is None for f in own)
    order = sorted(found.values(), key=lambda r: r.rank)
    assert [r.rank for r in order] == list(range(1, len(order) + 1)) and order[0].selected
    assert all(round(a.iv, 9) >= round(b.iv, 9) for a, b in zip(order, order[1:], strict=False))
    for r in order:
        parts = next((r.variable.split(sign) for sign in "*-/" if sign in r.variable), [])
        if parts and all(p in plain for p in parts):
            assert math.isclose(r.gain, r.iv - max(plain[p] for p in parts), abs_tol=1e-12)


def test_upload_files(spark, small_dir, scored, tmp_path):
    m, _, _ = scored
    found = {r.file_name: r for r in card_reports.upload_validation(spark, small_dir, str(tmp_path)).collect()}
    lines = spark.read.parquet(f"{tmp_path}/scored").toPandas()
    edges = [e for e in m.band_uppers if e is not None]
    trained = _counts(edges, m.train_scores.toPandas()["score"])
    assert found
    for name, r in found.items():
        here = lines[lines["file_name"] == name]
        assert r.n_lines == len(here) + r.n_rejected and math.isclose(r.mean_score, here["score"].mean())
        bad, good = (here["score"][here["target"] == v].to_numpy() for v in (1, 0))
        wins = (bad[:, None] < good[None, :]) + 0.5 * (bad[:, None] == good[None, :])
        assert math.isclose(r.auc, wins.mean())
        assert math.isclose(r.psi, stability(_counts(edges, here["score"]), {k: n / sum(trained.values()) for k, n in trained.items()}), abs_tol=1e-9)
