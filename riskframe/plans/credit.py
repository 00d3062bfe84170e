"""Credit scorecard jobs over the lending tables.

The chain: distinct applications -> 70/30 hash split -> start bins (exact
deciles or distinct values) -> supervised merging -> screening by bin count
and information value -> WOE encoding -> deny/allow lists -> correlation
filter -> stepwise logistic regression -> points per bin -> scores, bands,
gains, stability and accuracy reports.

``CreditModelling`` computes each step once per instance and keeps only
model-sized results (bin tables, feature lists, coefficients) on the driver.
Each public function below is one job taking (spark, tables folder).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import fitted
from riskframe.functions.hashing import hash_split
from riskframe.functions.timeparts import utc_trunc
from riskframe.operators import binning, metrics, scorecard
from riskframe.operators.card_builder import CardBuilder, CardParams
from riskframe.operators.ordered import order_statistics
from riskframe.operators.prep import bucketize as bucket_expr
from riskframe.operators.prep import describe
from riskframe.operators.selection import corr_matrix as pearson_matrix
from riskframe.sources import tables
from riskframe.sources.tables import CREDIT_FEATURES

SPLIT_SALT = "split66"
TEST_PERCENT = 30
LABEL = "y"


def prepared_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications with nulls as -1, the label ``y`` and the split."""
    apps = tables.fill_features(tables.applications(spark, base_dir), CREDIT_FEATURES)
    return apps.withColumn(LABEL, F.col("serious_dlq_2y")).withColumn(
        "split", hash_split(SPLIT_SALT, "app_id", TEST_PERCENT)
    )


def prepared_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct score requests with nulls as -1."""
    return tables.fill_features(tables.score_requests(spark, base_dir), CREDIT_FEATURES)


class CreditModelling(CardBuilder):
    """The scorecard chain on one tables folder; each step runs once."""

    def __init__(self, spark: SparkSession, base_dir: str, params: CardParams | None = None):
        self.base_dir = base_dir
        self.apps = prepared_applications(spark, base_dir)
        self.test = self.apps.where(F.col("split") == "test")
        super().__init__(self.apps.where(F.col("split") == "train"), CREDIT_FEATURES, LABEL, params or CardParams(deny=["dependents"]))

    @cached_property
    def requests(self) -> DataFrame:
        return prepared_requests(self.spark, self.base_dir)

    @cached_property
    def train_scores(self) -> DataFrame:
        return self.woe_score(self.train).select("app_id", LABEL, "score")

    @cached_property
    def band_uppers(self) -> list[float | None]:
        return metrics.quantile_band_edges(self.train_scores, "score") + [None]


def modelling(spark: SparkSession, base_dir: str) -> CreditModelling:
    """The scorecard chain for one tables folder, shared by every report in the session."""
    return fitted.remember(spark, ("credit", base_dir), lambda: CreditModelling(spark, base_dir))


# ---------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row: the key, the label named ``target`` and the ten features."""
    raw = tables.read_table(spark, base_dir, "credit_applications")
    return raw.select("app_id", F.col("serious_dlq_2y").alias("target"), *CREDIT_FEATURES)


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications with missing feature values replaced by -1."""
    apps = tables.fill_features(tables.applications(spark, base_dir), CREDIT_FEATURES)
    return apps.select("app_id", *CREDIT_FEATURES)


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each feature."""
    return describe(tables.applications(spark, base_dir), CREDIT_FEATURES)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 70/30 split of distinct applications by a hash of app_id."""
    return prepared_applications(spark, base_dir).select("app_id", "split")


def bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-closed age buckets for edges 30, 40, 50, 60, 70."""
    apps = tables.applications(spark, base_dir)
    return apps.select("app_id", bucket_expr("age", [30, 40, 50, 60, 70]).alias("bucket"))


# ---------------------------------------------------------------------------
# Binning
# ---------------------------------------------------------------------------


def woe_prebin_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start bins of features with over ten distinct training values."""
    start = modelling(spark, base_dir).start_bins
    return start.where(F.col("kind") == "quantile").select(
        "variable", "bin", "upper", F.col("total").alias("n")
    )


def woe_prebin_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start bins of features with at most ten distinct training values."""
    start = modelling(spark, base_dir).start_bins
    return start.where(F.col("kind") == "distinct").select(
        "variable", "bin", F.col("upper").alias("value"), F.col("total").alias("n")
    )


def woe_prebin_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate decile start bins in two passes, for very large inputs."""
    m = modelling(spark, base_dir)
    long = binning.long_features(m.train, ["app_id"], CREDIT_FEATURES)
    return binning.approx_start_bins(long)


def woe_bin_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, bad rate, share, WOE and IV of every start bin."""
    start = modelling(spark, base_dir).start_bins
    stats = binning.with_woe(start.select("variable", "bin", "min", "max", "total", "num_bad"))
    return stats.select(
        "variable", "bin", "min", "max", "total", "num_bad", "bad_rate", "group_rate", "woe", "iv", "iv_sum"
    )


def woe_monotonic_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins merged until WOE is monotonic."""
    return modelling(spark, base_dir).merged(False, None)


def woe_u_shape_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins merged until WOE is monotonic or turns once."""
    return modelling(spark, base_dir).merged(True, None)


def woe_min_share_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """U-allowed bins, then small bins merged until each holds 5% of rows."""
    return modelling(spark, base_dir).merged(True, 0.05)


def woe_bin_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed cumulative good-minus-bad share and label of each final bin."""
    return binning.bin_ks(modelling(spark, base_dir).final_bins)


def woe_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features with at least three bins and IV >= 0.02, ranked by IV."""
    m = modelling(spark, base_dir)
    return binning.screen(m.final_bins, m.params.min_bins, m.params.min_iv)


def iv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """IV, largest |KS|, bin count and distribution of each kept feature."""
    m = modelling(spark, base_dir)
    kept = spark.createDataFrame(m.screen_pd[["variable", "iv", "n_bins"]])
    ks = binning.bin_ks(m.final_bins).groupBy("variable").agg(F.max(F.abs("ks")).alias("ks"))
    values = m.values.join(kept.select("variable"), "variable", "left_semi")
    dist = values.groupBy("variable").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = order_statistics(values.select("variable", "value", "n"), ["variable"], "value", [0.25, 0.5, 0.75])
    quart = quart.groupBy("variable").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("interp"))
    quart = quart.toDF("variable", "p25", "median", "p75")
    return (
        kept.join(ks, "variable")
        .join(dist, "variable")
        .join(quart, "variable")
        .select(
            "variable",
            "iv",
            "ks",
            F.col("n_bins").cast("int").alias("n_group"),
            "mean",
            "mode",
            "min",
            "p25",
            "median",
            "p75",
            "max",
        )
    )


def _long_woe(m: CreditModelling, df: DataFrame, key: str) -> DataFrame:
    wide = m.woe_frame(df, [key])
    if not m.kept:
        return wide.select(key, F.lit(None).cast("string").alias("variable"), F.lit(None).cast("double").alias("woe")).limit(0)
    return wide.unpivot([key], m.kept, "variable", "woe")


def range_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """WOE of the training bin each score request value falls in, else -999."""
    m = modelling(spark, base_dir)
    return _long_woe(m, m.requests, "request_id")


def woe_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """WOE of each kept feature for every distinct application."""
    m = modelling(spark, base_dir)
    return _long_woe(m, m.apps, "app_id")


def bin_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval text of each kept feature's bin for every distinct application."""
    m = modelling(spark, base_dir)
    bins = scorecard.interval_text(m.kept_bins_pd)
    cols = {f: scorecard.bin_lookup(f, scorecard.bins_of(bins, f), "bin_range", "unmatched") for f in m.kept}
    wide = m.apps.select("app_id", *[cols[f].alias(f) for f in m.kept])
    return wide.unpivot(["app_id"], m.kept, "variable", "bin_range")


# ---------------------------------------------------------------------------
# Selection and fitting
# ---------------------------------------------------------------------------


def variable_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept features after the deny list (dependents) and the allow list."""
    m = modelling(spark, base_dir)
    ranks = dict(zip(m.screen_pd["variable"], m.screen_pd["rank"]))
    rows = [(v, int(ranks[v])) for v in m.filtered]
    return spark.createDataFrame(rows, "variable string, rank int")


def corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of the training WOE columns, every ordered pair."""
    m = modelling(spark, base_dir)
    return pearson_matrix(m.train_woe, m.filtered)


def corr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features in IV order, kept unless |corr| > 0.7 with an earlier kept one."""
    m = modelling(spark, base_dir)
    return spark.createDataFrame(m.corr_visit, "variable string, kept boolean")


_TERM_SCHEMA = "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"


def logit_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression on the correlation-filtered WOE columns, with Wald statistics."""
    m = modelling(spark, base_dir)
    return spark.createDataFrame(m.full_fit.table(), _TERM_SCHEMA)


def stepwise_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward-backward stepwise selection at alpha 0.1."""
    m = modelling(spark, base_dir)
    return spark.createDataFrame([(v,) for v in m.selected], "variable string")


def logit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of a bad outcome for every distinct application."""
    m = modelling(spark, base_dir)
    return m.probability(m.apps).select("app_id", "p")


def scorecard_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole points per bin of each selected feature."""
    m = modelling(spark, base_dir)
    return scorecard.card_frame(spark, m.card_pd)


def score_from_woe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total score of every distinct application from its WOE values."""
    m = modelling(spark, base_dir)
    return m.woe_score(m.apps).select("app_id", "score")


def score_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total score of every distinct score request from its raw values."""
    m = modelling(spark, base_dir)
    return m.raw_score(m.requests).select("request_id", "score")


# ---------------------------------------------------------------------------
# Bands, gains and stability
# ---------------------------------------------------------------------------


def score_bands_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bands over the training scores."""
    m = modelling(spark, base_dir)
    edges, _, hi = metrics.width_band_edges(m.train_scores, "score")
    uppers = edges + [hi]
    banded = m.train_scores.withColumn("band", metrics.band_of("score", edges + [None]))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    upper = F.element_at(F.array(*[F.lit(float(u)) for u in uppers]), F.col("band"))
    return counts.select("band", upper.alias("upper"), "n")


def _band_upper(uppers: list[float | None]):
    arr = F.array(*[F.lit(None).cast("double") if u is None else F.lit(float(u)) for u in uppers])
    return F.element_at(arr, F.col("band"))


def score_bands_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile bands over training scores, repeated edges dropped."""
    m = modelling(spark, base_dir)
    banded = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("band", _band_upper(m.band_uppers).alias("upper"), "n")


def gains_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gains and KS per training score band."""
    m = modelling(spark, base_dir)
    banded = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    return metrics.gains(banded, "band", LABEL)


def _request_bands(m: CreditModelling) -> DataFrame:
    scored = m.raw_score(m.requests)
    return scored.select("request_id", "score", metrics.band_of("score", m.band_uppers).alias("band"))


def assign_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training band of every distinct score request."""
    return _request_bands(modelling(spark, base_dir))


def score_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score stability of requests against training, per training band."""
    m = modelling(spark, base_dir)
    train = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    return metrics.psi(train, _request_bands(m), "band").select("band", "total_rate_train", "total_rate", "psi")


# ---------------------------------------------------------------------------
# Hold-out metrics
# ---------------------------------------------------------------------------


def _test_probs(spark: SparkSession, base_dir: str) -> DataFrame:
    m = modelling(spark, base_dir)
    return m.probability(m.test).select("app_id", LABEL, "p")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of the model's class at p >= 0.5."""
    scored = _test_probs(spark, base_dir).withColumn("pred", (F.col("p") >= 0.5).cast("int"))
    return metrics.accuracy(scored, "pred", LABEL)


def precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the bad class at p >= 0.5 on test rows."""
    return metrics.precision_recall(_test_probs(spark, base_dir), F.col("p") >= 0.5, LABEL)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact test AUC with ties counted one half."""
    return metrics.roc_auc(_test_probs(spark, base_dir), "p", LABEL)


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest |tpr - fpr| over the test ROC curve."""
    return metrics.ks_statistic(_test_probs(spark, base_dir), "p", LABEL)


def cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed binary log loss on test rows."""
    return metrics.log_loss(_test_probs(spark, base_dir), "p", LABEL)


def roc_auc_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC from 1,000 probability bins."""
    return metrics.roc_auc_binned(_test_probs(spark, base_dir), "p", LABEL, 1000)


def feature_psi_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly stability of each request feature against the training start bins."""
    m = modelling(spark, base_dir)
    start = m.start_bins_pd
    n_rows = start.groupby("variable")["total"].transform("sum")
    shares = start.assign(t=start["total"] / n_rows)[["variable", "bin", "t"]]
    shares_df = spark.createDataFrame(shares, "variable string, bin int, t double")
    cols = {}
    for f in CREDIT_FEATURES:
        fb = start[start["variable"] == f].sort_values("bin")
        if fb.empty:
            continue
        expr = None
        rows = list(fb.itertuples())
        for r in rows[:-1]:
            cond = F.col(f).cast("double") <= F.lit(float(r.upper))
            expr = F.when(cond, F.lit(int(r.bin))) if expr is None else expr.when(cond, F.lit(int(r.bin)))
        last = F.lit(int(rows[-1].bin))
        cols[f] = last if expr is None else expr.otherwise(last)
    month = utc_trunc(spark, "month", "requested_at")
    wide = m.requests.select(month.alias("month"), *[cols[f].alias(f) for f in cols])
    long = wide.unpivot(["month"], list(cols), "variable", "bin")
    per_bin = long.groupBy("variable", "month", "bin").agg(F.count(F.lit(1)).alias("_nb"))
    per_month = per_bin.groupBy("variable", "month").agg(F.sum("_nb").alias("n"))
    # The share table has at most eleven rows per feature: a bounded broadcast.
    joined = per_bin.join(per_month, ["variable", "month"]).join(F.broadcast(shares_df), ["variable", "bin"])
    r = F.col("_nb") / F.col("n")
    return joined.groupBy("variable", "month", "n").agg(
        F.sum((r - F.col("t")) * F.log(r / F.col("t"))).alias("psi")
    ).select("variable", "month", "n", "psi")


# ---------------------------------------------------------------------------
# End-to-end scorecard jobs
# ---------------------------------------------------------------------------


def _binary_summary(spark: SparkSession, probs: DataFrame, banded: DataFrame, split: str) -> DataFrame:
    """Accuracy, precision, recall, AUC, KS and the band KS of one split, one row per measure."""
    pred = probs.withColumn("pred", (F.col("p") >= 0.5).cast("int"))
    acc = metrics.accuracy(pred, "pred", LABEL).select(F.lit("accuracy").alias("measure"), F.col("accuracy").alias("value"))
    pr = metrics.precision_recall(probs, F.col("p") >= 0.5, LABEL)
    prec = pr.select(F.lit("precision").alias("measure"), F.col("precision").alias("value"))
    rec = pr.select(F.lit("recall").alias("measure"), F.col("recall").alias("value"))
    auc = metrics.roc_auc(probs, "p", LABEL).select(F.lit("auc").alias("measure"), F.col("auc").alias("value"))
    ks = metrics.ks_statistic(probs, "p", LABEL).select(F.lit("ks").alias("measure"), F.col("ks").alias("value"))
    cut = metrics.gains(banded, "band", LABEL).agg(F.max("ks").alias("value")).select(F.lit("cut_ks").alias("measure"), "value")
    out = acc.unionByName(prec).unionByName(rec).unionByName(auc).unionByName(ks).unionByName(cut)
    return out.select(F.lit(split).alias("split"), "measure", "value")


def scorecard_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the card on training applications and report its training performance.

    Runs the whole chain (bins, screen, encode, filter, select, fit, points,
    scores, bands) and returns one row per measure: accuracy, precision and
    recall at p >= 0.5, exact AUC and KS of the probabilities, and the
    largest KS over the training score bands.
    """
    m = modelling(spark, base_dir)
    probs = m.probability(m.train).select("app_id", LABEL, "p")
    banded = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    return _binary_summary(spark, probs, banded, "train")


def scorecard_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score hold-out applications with the built card: gains per training band and stability.

    One row per training score band: test counts, bad rate, cumulative
    shares and KS, the training share and PSI of the test share against it.
    """
    m = modelling(spark, base_dir)
    train = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    test = m.woe_score(m.test).select("app_id", LABEL, "score").withColumn(
        "band", metrics.band_of("score", m.band_uppers)
    )
    gains = metrics.gains(test, "band", LABEL)
    stability = metrics.psi(train, test, "band").select("band", "total_rate_train", F.col("psi"))
    return stability.join(gains, "band", "left").select(
        "band", "num", "bad_num", "good_num", "total_rate", "bad_rate", "cumsum_bad_rate",
        "cumsum_good_rate", "ks", "total_rate_train", "psi",
    )


def scorecard_tables(m: CreditModelling) -> dict[str, DataFrame]:
    """The card's nine tables, including row-level training scores."""
    spark = m.spark
    train_band = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    return {
        "var_detail": m.final_bins,
        "iv_table": binning.screen(m.final_bins, m.params.min_bins, m.params.min_iv),
        "conf_table": spark.createDataFrame(m.model.table(), _TERM_SCHEMA),
        "score_card": scorecard.card_frame(spark, m.card_pd),
        "model_corr_mat": pearson_matrix(m.train_woe, m.selected),
        "var_corr_filter": spark.createDataFrame(m.corr_visit, "variable string, kept boolean"),
        "train_score": m.woe_score(m.train).select("app_id", LABEL, "score"),
        "score_density_train_cut": metrics.gains(train_band, "band", LABEL),
        "model_summary": scorecard_build(spark, m.base_dir),
    }


def scorecard_save_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the nine scorecard tables as Parquet, read them back and check each is unchanged.

    One row per table: rows written, rows read, and whether the restored
    table equals the stored one (no row missing or added either way).
    """
    from riskframe.sinks import output_folder, write_table

    m = modelling(spark, base_dir)
    folder = output_folder(spark, "scorecard_save_load", out_dir)
    rows = []
    for name, df in scorecard_tables(m).items():
        stored = df.cache()
        written = stored.count()
        restored = write_table(stored, f"{folder}/{name}")
        read = restored.count()
        same = stored.exceptAll(restored).isEmpty() and restored.exceptAll(stored).isEmpty()
        rows.append((name, written, read, same))
        stored.unpersist()
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, unchanged boolean")


def request_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every distinct request with the card, band it, and keep monthly band shares.

    One row per UTC month of request and training band: requests, their
    share of the month, the training share of the band and the band's PSI
    term (null where the month has no request in the band).
    """
    m = modelling(spark, base_dir)
    scored = m.raw_score(m.requests).select(
        utc_trunc(spark, "month", "requested_at").alias("month"),
        metrics.band_of("score", m.band_uppers).alias("band"),
    )
    train = m.train_scores.withColumn("band", metrics.band_of("score", m.band_uppers))
    train_share = train.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).select(
        "band", (F.col("_n") / F.sum("_n").over(Window.partitionBy(F.lit(1)))).alias("total_rate_train")
    )
    per = scored.groupBy("month", "band").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("total_rate", F.col("n") / F.sum("n").over(Window.partitionBy("month")))
    # One row per band (ten at most): a bounded broadcast.
    out = per.join(F.broadcast(train_share), "band", "left")
    psi = (F.col("total_rate") - F.col("total_rate_train")) * F.log(F.col("total_rate") / F.col("total_rate_train"))
    return out.select("month", "band", "n", "total_rate", "total_rate_train", psi.alias("psi"))
