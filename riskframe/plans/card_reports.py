"""What the scorecard means for requests, corrections, branches and years, and how it compares with other models.

Every job uses the card of the training applications (``credit.modelling``),
unless it says that it builds one of its own.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.hashing import hash_split, portable_digest
from riskframe.functions.text import normalise_code
from riskframe.functions.timeparts import utc_trunc
from riskframe.operators import binning, ensembles, metrics, scorecard
from riskframe.operators.card_builder import CardBuilder, CardParams, ScorecardEstimator, band_report
from riskframe.operators.ordered import running_totals
from riskframe.operators.selection import corr_filter
from riskframe.plans import clinic, credit, files, lending
from riskframe.sinks import output_folder, write_table
from riskframe.sources import tables
from riskframe.sources.tables import COLIC_FINDINGS, CREDIT_FEATURES


def exam_scorecard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A card for the risk that an admitted horse doesn't survive, from the clinical findings.

    Writes every exam's points per finding and score (``scores``) and a report
    of training and test exams over ten score bands of equal width (``bands``).
    """
    exams = clinic.exams(spark, base_dir).withColumn("bad", 1 - F.col("y")).cache()
    train = exams.where(F.col("split") == "train")
    card = ScorecardEstimator(featureCols=COLIC_FINDINGS, labelCol="bad").fit(train)
    folder = output_folder(spark, "exam_scorecard", out_dir)
    scored = write_table(card.transform(exams).select("exam_id", "split", "bad", "points", "score", "probability"), f"{folder}/scores")
    exams.unpersist()
    parts = {s: scored.where(F.col("split") == s) for s in ("train", "test")}
    if not parts["train"].isEmpty():
        edges = metrics.width_band_edges(parts["train"], "score")[0]
        bands = [band_report(part, edges, "bad", name) for name, part in parts.items()]
        write_table(bands[0].unionByName(bands[1]), f"{folder}/bands")
    return card.frame(spark)


def score_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of every request per feature, and which features cost it most."""
    m = credit.modelling(spark, base_dir)
    best = m.card_pd.groupby("variable")["points"].max()
    parts = []
    for f in m.model.features:
        points = scorecard.points_from_raw(m.card_pd, f).cast("int")
        lost = F.lit(int(best[f])) - points
        parts.append(F.struct((-lost).alias("order"), F.lit(f).alias("variable"), points.alias("points"), lost.alias("lost")))
    if not parts:
        return spark.createDataFrame([], "request_id long, variable string, customer_ref long, points int, lost int, reason_rank int, score int")
    # Sorted within the row, so no request needs a shuffle of its own.
    ranked = m.raw_score(m.requests).select("request_id", "customer_ref", "score", F.posexplode(F.array_sort(F.array(*parts))).alias("at", "r"))
    return ranked.select(
        "request_id", "r.variable", "customer_ref", "r.points", F.col("r.lost").cast("int").alias("lost"), (F.col("at") + 1).cast("int").alias("reason_rank"), "score"
    )


def _train_shares(m: credit.CreditModelling) -> DataFrame:
    """Share of the training rows in each score band, ten rows at most."""
    banded = m.train_scores.groupBy(metrics.band_of("score", m.band_uppers).alias("band")).agg(F.count("*").alias("n"))
    return banded.select("band", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))).alias("t"))


def group_psi(scored: DataFrame, by: str, shares: DataFrame) -> DataFrame:
    """``n``, ``n_bands`` and ``psi`` against the given band shares for each value of ``by``; a null is a value of its own."""
    per_band = scored.groupBy(by, "band").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(by))
    # One row per band: a bounded broadcast.
    joined = per_band.withColumn("r", share).join(F.broadcast(shares), "band", "left")
    return joined.groupBy(by).agg(
        F.sum("n").alias("n"), F.count("*").cast("int").alias("n_bands"), F.sum((F.col("r") - F.col("t")) * F.log(F.try_divide("r", "t"))).alias("psi")
    )


def score_drift_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability of the requests' scores in each branch against the training bands."""
    m = credit.modelling(spark, base_dir)
    scored = m.raw_score(m.requests).select(normalise_code("branch_code").alias("branch_code"), metrics.band_of("score", m.band_uppers).alias("band"))
    return group_psi(scored, "branch_code", _train_shares(m))


def rescore_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and band of every corrected application before and after its corrections."""
    m = credit.modelling(spark, base_dir)
    corrections = tables.read_table(spark, base_dir, "app_corrections")
    apps = tables.applications(spark, base_dir).select("app_id", *CREDIT_FEATURES).join(corrections.select("app_id"), "app_id", "left_semi")
    original = F.struct(*CREDIT_FEATURES).alias("original")
    merged = lending.merge_corrections(apps.select("app_id", *CREDIT_FEATURES, original), corrections)
    after = m.raw_score(tables.fill_features(merged, CREDIT_FEATURES)).select("app_id", "original.*", F.col("score").alias("score_after"))
    both = m.raw_score(tables.fill_features(after, CREDIT_FEATURES))
    return both.select(
        "app_id", F.col("score").alias("score_before"), "score_after",
        metrics.band_of("score", m.band_uppers).alias("band_before"), metrics.band_of("score_after", m.band_uppers).alias("band_after"),
    )


def woe_shape(woes: Column) -> Column:
    """How an array of weights of evidence moves: rising, falling, u, inverted_u or mixed; null without steps."""
    steps = F.filter(F.zip_with(woes, F.slice(woes, F.lit(2), F.greatest(F.size(woes) - 1, F.lit(0))), lambda a, b: b - a), lambda d: F.abs(d) >= 1e-9)
    signs = F.transform(steps, lambda d: F.signum(d).cast("int"))
    turns = F.filter(F.transform(signs, lambda s, i: F.when((i == 0) | (s != F.get(signs, i - 1)), s)), lambda s: s.isNotNull())
    names = {"rising": [1], "falling": [-1], "u": [-1, 1], "inverted_u": [1, -1]}
    out = F.when(F.size(turns) == 0, F.lit(None).cast("string"))
    for name, wanted in names.items():
        out = out.when(turns == F.array(*[F.lit(w) for w in wanted]), name)
    return out.otherwise("mixed")


def woe_monotonic_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information value and weight-of-evidence shape of each kept feature per year of application."""
    m = credit.modelling(spark, base_dir)
    shape = "variable string, year int, n bigint, iv double, shape string, train_shape string"
    if not m.kept:
        return spark.createDataFrame([], shape)
    found = {f: scorecard.bin_lookup(f, scorecard.bins_of(m.kept_bins_pd, f), "bin", -1).cast("int").alias(f) for f in m.kept}
    year = F.year(utc_trunc(spark, "year", "applied_at")).alias("year")
    long = m.apps.select(credit.LABEL, year, *found.values()).unpivot([credit.LABEL, "year"], m.kept, "variable", "bin").where("bin >= 0")
    counts = long.groupBy("variable", "year", "bin").agg(F.count_if(F.col(credit.LABEL) == 1).alias("b"), F.count_if(F.col(credit.LABEL) != 1).alias("g"))
    # A dozen bins at most for each feature and year.
    whole = Window.partitionBy("variable", "year")
    big_b, big_g = F.sum("b").over(whole), F.sum("g").over(whole)
    woe = F.when((F.col("b") > 0) & (F.col("g") > 0), F.log(F.try_divide(F.col("b") * F.col("all_g"), F.col("g") * F.col("all_b"))))
    per_year = (
        counts.withColumns({"all_b": big_b, "all_g": big_g}).withColumn("woe", woe)
        .groupBy("variable", "year").agg(
            F.sum(F.col("b") + F.col("g")).alias("n"),
            F.sum((F.try_divide("b", "all_b") - F.try_divide("g", "all_g")) * F.col("woe")).alias("iv"),
            F.transform(F.array_sort(F.collect_list(F.when(F.col("woe").isNotNull(), F.struct("bin", "woe")))), lambda s: s["woe"]).alias("woes"),
        )
    )
    train = m.final_bins.where(F.col("variable").isin(m.kept) & F.col("woe").isNotNull()).groupBy("variable").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", "woe"))), lambda s: s["woe"]).alias("woes")
    )
    # One row per feature: a bounded broadcast.
    trained = F.broadcast(train.select("variable", woe_shape(F.col("woes")).alias("train_shape")))
    return per_year.join(trained, "variable", "left").select("variable", "year", "n", "iv", woe_shape(F.col("woes")).alias("shape"), "train_shape")


def approval_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every possible cut-off score: requests that pass, and how past applications above and below it turned out."""
    m = credit.modelling(spark, base_dir)
    bad = F.col(credit.LABEL) == 1
    now = m.raw_score(m.requests).groupBy("score").agg(F.count("*").alias("now"))
    past = m.raw_score(m.test).groupBy("score").agg(F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"))
    # Scores are whole points, so there are few of them however many rows there are.
    per_score = now.join(past, "score", "full").na.fill(0, ["now", "bad", "good"])
    whole = Window.partitionBy(F.lit(1))
    above = whole.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"{c}_{n}": F.sum(c).over(w) for c in ("now", "bad", "good") for n, w in (("above", above), ("all", whole))}
    out = per_score.withColumns(sums).where("now > 0")

    def below(c: str) -> Column:
        return F.try_divide(F.col(f"{c}_all") - F.col(f"{c}_above"), F.col(f"{c}_all"))

    n_past = F.col("bad_above") + F.col("good_above")
    return out.select(
        F.col("score").alias("cutoff"), F.col("now_above").alias("n_approved"), (F.col("now_above") / F.col("now_all")).alias("approval_rate"),
        n_past.alias("n_past"), F.try_divide("bad_above", n_past).alias("bad_rate"), below("bad").alias("bad_avoided"), below("good").alias("good_lost"),
    )


OUTCOME_DAYS = 730


def card_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None, first_after: int = 3) -> DataFrame:
    """For each year a card from what was known at its start, tested on the year's applications.

    Cards begin ``first_after`` years after the earliest application. Writes
    each year's card below the output folder.
    """
    apps = tables.fill_features(tables.applications(spark, base_dir), CREDIT_FEATURES).select(
        "applied_at", "received_at", F.col("serious_dlq_2y").alias(credit.LABEL), F.year(utc_trunc(spark, "year", "applied_at")).alias("year"), *CREDIT_FEATURES
    ).cache()
    # One row per calendar year.
    sizes = {r["year"]: r["count"] for r in apps.groupBy("year").count().collect()}
    folder, rows = output_folder(spark, "card_backtest", out_dir), []
    for year in sorted(y for y in sizes if y >= min(sizes) + first_after):
        start = F.lit(datetime(year, 1, 1, tzinfo=timezone.utc))
        known = apps.where((F.col("received_at") < start) & (F.col("applied_at") + F.expr(f"INTERVAL {24 * OUTCOME_DAYS} HOURS") <= start))
        steps = CardBuilder(known, CREDIT_FEATURES, credit.LABEL, CardParams(deny=["dependents"]))
        n_train, auc, ks = known.count(), None, None
        if steps.selected:
            write_table(scorecard.card_frame(spark, steps.card_pd), f"{folder}/card_{year}")
            # Risk rises as the score falls.
            scored = steps.raw_score(apps.where(F.col("year") == year)).select(credit.LABEL, (-F.col("score")).alias("risk"))
            auc, ks = (measure(scored, "risk", credit.LABEL).first()[0] for measure in (metrics.roc_auc, metrics.ks_statistic))
        rows.append((year, n_train, sizes[year], len(steps.selected), auc, ks))
        steps.release()
    apps.unpersist()
    return spark.createDataFrame(rows, "year int, n_train bigint, n_test bigint, n_features int, auc double, ks double")


def upload_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each labelled upload file: rejected lines, mean score, drift of its applicants, and whether the card ranks them.

    Writes every scored line (``scored``) next to the typed and quarantined lines.
    """
    m = credit.modelling(spark, base_dir)
    folder = output_folder(spark, "upload_validation", out_dir)
    lines = files.read_csv(spark, base_dir, folder)
    good = tables.fill_features(lines.where(~F.col("is_bad")), CREDIT_FEATURES)
    scored = write_table(m.raw_score(good).select("file_name", "line_no", "target", "score"), f"{folder}/scored")
    drift = group_psi(scored.withColumn("band", metrics.band_of("score", m.band_uppers)), "file_name", _train_shares(m)).select("file_name", "psi")
    # Scores are whole points, so a file has few distinct ones.
    per_score = scored.groupBy("file_name", "score").agg(
        F.count_if(F.col("target") == 1).cast("double").alias("bad"), F.count_if(F.col("target") == 0).cast("double").alias("good")
    )
    below = F.coalesce(F.sum("bad").over(Window.partitionBy("file_name").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranks = per_score.withColumn("pairs", F.col("good") * (below + 0.5 * F.col("bad"))).groupBy("file_name").agg(
        F.try_divide(F.sum("pairs"), F.sum("bad") * F.sum("good")).alias("auc")
    )
    named = files.raw_lines(spark, base_dir, ".csv").select("file_name").distinct()
    counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.count_if("is_bad").alias("n_rejected"))
    means = scored.groupBy("file_name").agg(F.avg("score").alias("mean_score"))
    out = named
    for part in (counts, means, drift, ranks):
        out = out.join(part, "file_name", "left")
    return out.na.fill(0, ["n_lines", "n_rejected"]).select("file_name", "n_lines", "n_rejected", "mean_score", "psi", "auc")


def challenger_models(spark: SparkSession, base_dir: str, out_dir: str | None = None, n_trees: int = 100) -> DataFrame:
    """The card's regression, a forest and boosting on the same test applications.

    The two others learn from all training rows and all ten features. Writes
    each test application's probability by each model.
    """
    m = credit.modelling(spark, base_dir)
    rows = ensembles.CodedRows.of(m.train, CREDIT_FEATURES, "app_id", credit.LABEL, most=128)
    forest = ensembles.grow(
        rows, ensembles.gini_growth(least=10), np.full(n_trees, 10), lambda block, some: ensembles.bootstrap(block.key, some), np.full(n_trees, 3)
    )
    chain = ensembles.boost(
        rows, ensembles.newton_growth(least=20), np.array([3]), np.array([0.1]), n_trees, lambda block, some, number: np.ones((len(some), len(block.key)))
    )

    def scored(score) -> DataFrame:
        return ensembles.score_rows(m.test, ["app_id", credit.LABEL], CREDIT_FEATURES, rows.cuts, score)

    models = {
        "scorecard": m.probability(m.test).select("app_id", credit.LABEL, "p"),
        "forest": scored(lambda codes: forest.values(codes).mean(axis=0)), "boosting": scored(lambda codes: ensembles.sigmoid(chain.margins(codes)[0])),
    }
    folder, out = output_folder(spark, "challenger_models", out_dir), []
    for name, probs in models.items():
        kept = write_table(probs, f"{folder}/{name}")
        out.append((name, kept.count(), metrics.roc_auc(kept, "p", credit.LABEL).first()[0], metrics.ks_statistic(kept, "p", credit.LABEL).first()[0]))
    return spark.createDataFrame(out, "model string, n bigint, auc double, ks double")


def resampled(rows: DataFrame, key: str, resamples: int) -> DataFrame:
    """Every row for each resample ``r`` with the number of times ``w`` that it counts; in resample -1 each counts once.

    ``w`` is a Poisson number with mean 1 from the portable hash of the key.
    """
    numbered = rows.select("*", F.explode(F.sequence(F.lit(-1), F.lit(resamples - 1))).alias("r"))
    # A column of its own, so that a row is hashed once for each resample and not for each comparison.
    hashed = numbered.withColumn("h", portable_digest(F.concat(F.lit("boot"), F.col("r").cast("string")), key))
    # Chances of at most 0, 1, 2, ... draws, as the first hashes beyond them.
    chances = np.cumsum(1 / np.cumprod([1.0, *range(1, 16)])) / np.e
    limits = [f"{x:08x}" for x in np.ceil(chances * 2.0**32).astype(int).tolist() if x < 1 << 32]
    weight = F.when(F.col("r") < 0, 1).when(F.col("h").isNull(), None)
    for drawn, limit in enumerate(limits):
        weight = weight.when(F.col("h") < limit, drawn)
    return hashed.select(*rows.columns, "r", weight.otherwise(len(limits)).alias("w"))


def holdout_intervals(spark: SparkSession, base_dir: str, resamples: int = 200) -> DataFrame:
    """Test AUC and KS with 95% intervals from resamples in which each row counts a hashed Poisson number of times."""
    m = credit.modelling(spark, base_dir)
    rows = m.probability(m.test).select("app_id", credit.LABEL, "p")
    drawn = resampled(rows, "app_id", resamples)
    bad = F.col(credit.LABEL) == 1
    # Applications share few probabilities, so this shrinks the rows before they are shuffled.
    per_p = drawn.groupBy("r", "p").agg(F.sum(F.when(bad, F.col("w")).otherwise(0)).alias("bad"), F.sum(F.when(bad, 0).otherwise(F.col("w"))).alias("good"))
    curve = running_totals(per_p, ["r"], "p", ["bad", "good"])
    pairs = F.col("bad").cast("double") * (F.col("cum_good") - 0.5 * F.col("good"))
    gap = F.abs(F.try_divide("cum_bad", "tot_bad") - F.try_divide("cum_good", "tot_good"))
    found = curve.groupBy("r").agg(F.try_divide(F.sum(pairs), F.first("tot_bad").cast("double") * F.first("tot_good")).alias("auc"), F.max(gap).alias("ks"))
    # One row per resample.
    values = found.where("auc IS NOT NULL").toPandas()
    whole, drawn_ones = values[values["r"] < 0], values[values["r"] >= 0]
    out = []
    for name in ("auc", "ks"):
        low, high = np.quantile(drawn_ones[name], [0.025, 0.975]).tolist() if len(drawn_ones) else (None, None)
        out.append((name, float(whole[name].iloc[0]) if len(whole) else None, low, high, len(drawn_ones)))
    return spark.createDataFrame(out, "metric string, value double, low double, high double, n_resamples int")


def derived_features(apps: DataFrame) -> dict[str, Column]:
    """The ten attributes and the product, difference and quotient of every pair of them; -1 where one can't be computed."""
    value = {f: F.col(f).cast("double") for f in CREDIT_FEATURES}
    out = {f: F.coalesce(v, F.lit(-1.0)) for f, v in value.items()}
    for a, b in combinations(CREDIT_FEATURES, 2):
        made = {"*": value[a] * value[b], "-": value[a] - value[b], "/": F.try_divide(value[a], value[b])}
        out |= {f"{a}{sign}{b}": F.coalesce(v, F.lit(-1.0)) for sign, v in made.items()}
    return out


def derived_feature_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which combinations of two attributes tell more about default than either part."""
    apps = tables.applications(spark, base_dir).where(hash_split(credit.SPLIT_SALT, "app_id", credit.TEST_PERCENT) == "train")
    made = derived_features(apps)
    steps = CardBuilder(apps.select(F.col("serious_dlq_2y").alias(credit.LABEL), *[v.alias(f) for f, v in made.items()]), list(made), credit.LABEL)
    # One row per feature.
    iv = {r["variable"]: r["iv"] or 0.0 for r in binning.bin_iv(steps.final_bins).collect()}
    order = sorted(steps.kept, key=lambda f: (-round(iv[f], 9), f))
    selected = dict(corr_filter(order, steps.corr_pd, steps.params.max_corr))
    steps.release()
    parts = {f"{a}{sign}{b}": max(iv.get(a, 0.0), iv.get(b, 0.0)) for a, b in combinations(CREDIT_FEATURES, 2) for sign in "*-/"}
    rows = [(f, iv[f], rank, iv[f] - parts[f] if f in parts else None, selected[f]) for rank, f in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "variable string, iv double, rank int, gain double, selected boolean")
