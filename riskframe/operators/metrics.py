"""Model evaluation and monitoring: accuracy, ROC, KS, log loss, bands, gains, PSI.

Rank-based measures group rows by score first, then take running sums over
score ranges (``ordered.running_totals``), so no single task holds the
whole score column. Ties count as one half in the AUC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import order_statistics, running_totals


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: n and the share of exact matches."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )


def precision_recall(df: DataFrame, predicted_bad: Column, label: str, bad_label: int = 1) -> DataFrame:
    bad = F.col(label) == bad_label
    out = df.agg(
        F.count_if(predicted_bad & bad).alias("tp"),
        F.count_if(predicted_bad & ~bad).alias("fp"),
        F.count_if(~predicted_bad & bad).alias("fn"),
    )
    return out.select(
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def score_curve(df: DataFrame, score: str, label: str, bad_label: int = 1, n_ranges: int | None = None) -> DataFrame:
    """Per distinct score: bad and good counts and running totals up to that score."""
    per_score = df.groupBy(score).agg(
        F.count_if(F.col(label) == bad_label).alias("bad"),
        F.count_if(F.col(label) != bad_label).alias("good"),
    )
    return running_totals(per_score, [], score, ["bad", "good"], n_ranges)


def roc_auc(df: DataFrame, score: str, label: str, bad_label: int = 1) -> DataFrame:
    """Exact AUC: P(score of a bad row > score of a good row) + 0.5 P(equal)."""
    curve = score_curve(df, score, label, bad_label)
    # Bad rows at this score outrank the good rows below it; ties count half.
    # Products of two counts can exceed a long, so they are doubles.
    bad = F.col("bad").cast("double")
    pairs = bad * (F.col("cum_good") - F.col("good")) + 0.5 * bad * F.col("good")
    return curve.agg(
        F.try_divide(F.sum(pairs), F.first("tot_bad").cast("double") * F.first("tot_good")).alias("auc")
    )


def ks_statistic(df: DataFrame, score: str, label: str, bad_label: int = 1) -> DataFrame:
    """max |tpr - fpr| over thresholds t among distinct scores, rates of score >= t."""
    curve = score_curve(df, score, label, bad_label)
    tpr = F.try_divide(F.col("tot_bad") - F.col("cum_bad") + F.col("bad"), F.col("tot_bad"))
    fpr = F.try_divide(F.col("tot_good") - F.col("cum_good") + F.col("good"), F.col("tot_good"))
    return curve.agg(F.max(F.abs(tpr - fpr)).alias("ks"))


def roc_auc_binned(df: DataFrame, score: str, label: str, bins: int = 1000, bad_label: int = 1) -> DataFrame:
    """Approximate AUC from at most ``bins`` equal-width score bins on [0, 1]."""
    binned = df.withColumn(
        "_b", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    )
    # At most ``bins`` rows per group: a bounded table, fine for a global window.
    per_bin = binned.groupBy("_b").agg(
        F.count_if(F.col(label) == bad_label).alias("bad"),
        F.count_if(F.col(label) != bad_label).alias("good"),
    )
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bad = F.col("bad").cast("double")
    pairs = bad * F.coalesce(F.sum("good").over(w), F.lit(0)) + 0.5 * bad * F.col("good")
    return per_bin.select(pairs.alias("_p"), "bad", "good").agg(
        F.try_divide(F.sum("_p"), F.sum("bad").cast("double") * F.sum("good")).alias("auc")
    )


def log_loss(df: DataFrame, prob: str, label: str, eps: float = 1e-15) -> DataFrame:
    """Summed binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    term = y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)
    return df.agg(F.count(F.lit(1)).alias("n"), (-F.sum(term)).alias("loss"))


def band_of(score: str | Column, uppers: list[float | None]) -> Column:
    """1-based band: the first band whose upper edge is at least the score (open last band)."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for i, up in enumerate(uppers, start=1):
        if up is None:
            return expr.otherwise(F.lit(i)) if expr is not None else F.lit(i)
        cond = s <= F.lit(float(up))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(uppers))) if expr is not None else F.lit(1)


def quantile_band_edges(scores: DataFrame, score: str, quantiles=None, digits: int = 6) -> list[float]:
    """Distinct interpolated score quantiles (default deciles 0.1..0.9), rounded."""
    quantiles = quantiles or [i / 10 for i in range(1, 10)]
    counts = scores.groupBy(score).agg(F.count(F.lit(1)).alias("n")).withColumnRenamed(score, "value")
    stats = order_statistics(counts, [], "value", quantiles).collect()
    return sorted({round(float(r["interp"]), digits) for r in stats})


def width_band_edges(scores: DataFrame, score: str, n_bands: int = 10) -> tuple[list[float], float, float]:
    row = scores.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).collect()[0]
    lo, hi = float(row["lo"]), float(row["hi"])
    return [lo + i * (hi - lo) / n_bands for i in range(1, n_bands)], lo, hi


def gains(df: DataFrame, band: str, label: str, bad_label: int = 1) -> DataFrame:
    """Per band: counts, shares, bad rate, cumulative bad and good shares and KS."""
    per = df.groupBy(band).agg(
        F.count(F.lit(1)).alias("num"),
        F.count_if(F.col(label) == bad_label).alias("bad_num"),
    ).withColumn("good_num", F.col("num") - F.col("bad_num"))
    # One row per band (ten at most): global windows over it are bounded.
    w_all = Window.partitionBy(F.lit(1))
    w_run = Window.orderBy(band).rowsBetween(Window.unboundedPreceding, 0)
    out = per.select(
        band,
        "num",
        "bad_num",
        "good_num",
        (F.col("num") / F.sum("num").over(w_all)).alias("total_rate"),
        (F.col("bad_num") / F.col("num")).alias("bad_rate"),
        F.try_divide(F.sum("bad_num").over(w_run), F.sum("bad_num").over(w_all)).alias("cumsum_bad_rate"),
        F.try_divide(F.sum("good_num").over(w_run), F.sum("good_num").over(w_all)).alias("cumsum_good_rate"),
    ).withColumn("ks", F.col("cumsum_bad_rate") - F.col("cumsum_good_rate"))
    return out.withColumn("cut_ks", F.max("ks").over(w_all))


def psi(expected: DataFrame, actual: DataFrame, band: str) -> DataFrame:
    """Per band of ``expected``: expected and actual shares and (a - e) ln(a / e).

    Every expected band appears; the index is null where the actual share is 0.
    """
    w_all = Window.partitionBy(F.lit(1))
    e = expected.groupBy(band).agg(F.count(F.lit(1)).alias("_ne"))
    e = e.select(band, (F.col("_ne") / F.sum("_ne").over(w_all)).alias("total_rate_train"))
    a = actual.groupBy(band).agg(F.count(F.lit(1)).alias("_na"))
    a = a.select(band, (F.col("_na") / F.sum("_na").over(w_all)).alias("total_rate"))
    joined = e.join(a, band, "left").withColumn("total_rate", F.coalesce("total_rate", F.lit(0.0)))
    idx = F.when(
        F.col("total_rate") > 0,
        (F.col("total_rate") - F.col("total_rate_train"))
        * F.log(F.col("total_rate") / F.col("total_rate_train")),
    )
    return joined.withColumn("psi", idx)
