"""Supervised binning with weight of evidence (WOE) and information value (IV).

Flow, all on Spark:

1. ``long_features`` unpivots the feature columns into (variable, value) rows.
2. ``value_table`` counts rows and bad rows per (variable, distinct value);
   map-side partial aggregation keeps the shuffle small.
3. ``start_bins`` learns at most eleven start bins per variable: exact
   deciles snapped to observed values when a variable has more than ten
   distinct values, otherwise one bin per value.
4. ``merge_bins`` merges neighbouring start bins per variable with
   ``groupBy('variable').applyInPandas``; each group holds at most eleven
   count rows, so the sequential merge loop is cheap and spreads over
   variables.

WOE of a bin with b bad and g good rows, out of totals B and G, is
``ln((b/g) / (B/G))``: positive means riskier than average.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordered import order_statistics

DECILES = [i / 10 for i in range(11)]
MAX_DISTINCT_FOR_VALUE_BINS = 10


def long_features(df: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """Unpivot ``features`` into (ids..., variable, value double)."""
    base = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return base.unpivot(ids, features, "variable", "value")


def value_table(long_df: DataFrame, label: str, bad_label: int = 1) -> DataFrame:
    """Per (variable, value): row count ``n`` and bad count ``n_bad``."""
    return long_df.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) == bad_label).cast("long")).alias("n_bad"),
    )


def variable_profile(values: DataFrame) -> DataFrame:
    """Per variable: distinct count, minimum, maximum and row total."""
    return values.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.sum("n").alias("n_rows"),
    )


def quantile_edges(counts: DataFrame, quantiles=DECILES) -> DataFrame:
    """Per variable, the distinct largest observed values at or below each quantile."""
    stats = order_statistics(counts.select("variable", "value", "n"), ["variable"], "value", quantiles)
    snapped = F.when(F.col("interp") >= F.col("hi_value"), F.col("hi_value")).otherwise(F.col("lo_value"))
    return stats.groupBy("variable").agg(F.array_sort(F.collect_set(snapped)).alias("edges"))


def start_edges(values: DataFrame, max_distinct: int = MAX_DISTINCT_FOR_VALUE_BINS) -> DataFrame:
    """Per variable: sorted upper edges of the start bins and the binning kind.

    One row per variable with about ten edges, so the table is made on the driver
    and the steps that use it don't repeat the search.
    """
    profile = {r["variable"]: r for r in variable_profile(values).collect()}
    few = [v for v, r in profile.items() if r["n_distinct"] <= max_distinct]
    is_few, found = F.col("variable").isin(few), []
    if few:
        every = values.where(is_few).groupBy("variable").agg(F.array_sort(F.collect_list("value")).alias("edges"))
        found += [(r, "distinct") for r in every.collect()]
    if len(few) < len(profile):
        found += [(r, "quantile") for r in quantile_edges(values.where(~is_few)).collect()]
    rows = [(r["variable"], r["edges"], kind, profile[r["variable"]]["vmin"], profile[r["variable"]]["n_rows"]) for r, kind in found]
    return values.sparkSession.createDataFrame(rows, "variable string, edges array<double>, kind string, vmin double, n_rows long")


def assign_start_bins(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``bin``: the number of edges strictly below the value (right-closed)."""
    # One row per variable with at most eleven edges: a bounded broadcast.
    tagged = values.join(F.broadcast(edges.select("variable", "edges")), "variable")
    return tagged.withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))


def start_bins(values: DataFrame, max_distinct: int = MAX_DISTINCT_FOR_VALUE_BINS) -> DataFrame:
    """Start bins: variable, bin, kind, upper edge, min, max, total, num_bad, vmin, n_rows."""
    edges = start_edges(values, max_distinct)
    tagged = assign_start_bins(values, edges)
    bins = tagged.groupBy("variable", "bin").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum("n").alias("total"),
        F.sum("n_bad").alias("num_bad"),
    )
    meta = F.broadcast(edges.select("variable", "edges", "kind", "vmin", "n_rows"))
    return bins.join(meta, "variable").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        "kind",
        F.element_at("edges", F.col("bin") + 1).alias("upper"),
        "min",
        "max",
        "total",
        "num_bad",
        "vmin",
        "n_rows",
    )


def with_woe(bins: DataFrame) -> DataFrame:
    """Add bad_rate, group_rate, woe, iv and iv_sum to a per-(variable, bin) count table."""
    per_var = Window.partitionBy("variable")
    good = F.col("total") - F.col("num_bad")
    big_b = F.sum("num_bad").over(per_var)
    big_g = F.sum(F.col("total") - F.col("num_bad")).over(per_var)
    out = bins.withColumns(
        {
            "_B": big_b,
            "_G": big_g,
            "bad_rate": F.col("num_bad") / F.col("total"),
            "group_rate": F.col("total") / F.sum("total").over(per_var),
        }
    )
    woe = F.when(
        (F.col("num_bad") > 0) & (good > 0) & (F.col("_B") > 0) & (F.col("_G") > 0),
        F.log((F.col("num_bad") / good) / (F.col("_B") / F.col("_G"))),
    )
    out = out.withColumn("woe", woe)
    out = out.withColumn(
        "iv",
        (F.try_divide(F.col("num_bad"), F.col("_B")) - F.try_divide(good, F.col("_G"))) * F.col("woe"),
    )
    return out.withColumn("iv_sum", F.sum("iv").over(per_var)).drop("_B", "_G")


FINAL_BIN_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("total", T.LongType()),
        T.StructField("num_bad", T.LongType()),
        T.StructField("woe", T.DoubleType()),
    ]
)


def _woe(bad: float, total: float, big_b: float, big_g: float) -> float:
    good = total - bad
    if bad <= 0 or good <= 0 or big_b <= 0 or big_g <= 0:
        return float("nan")
    return math.log((bad / good) / (big_b / big_g))


def _sign(x: float) -> int:
    return (x > 0) - (x < 0)


def merge_variable_bins(
    bins: list[dict],
    is_quantile: bool,
    *,
    allow_u: bool,
    min_share: float | None,
    premerge: bool = True,
    premerge_share: float = 0.05,
    inner_merge: str = "farther",
) -> list[dict]:
    """Merge one variable's start bins; each bin is {'max', 'total', 'num_bad'}.

    Bins are in ascending order. Returns the merged bins in order.
    """
    bins = [dict(b) for b in bins]
    n_rows = sum(b["total"] for b in bins)
    big_b = sum(b["num_bad"] for b in bins)
    big_g = n_rows - big_b

    def join(i: int) -> None:
        left, right = bins[i], bins[i + 1]
        bins[i : i + 2] = [
            {
                "max": right["max"],
                "total": left["total"] + right["total"],
                "num_bad": left["num_bad"] + right["num_bad"],
            }
        ]

    def woes() -> list[float]:
        return [_woe(b["num_bad"], b["total"], big_b, big_g) for b in bins]

    if premerge:
        if is_quantile and len(bins) > 1 and bins[0]["total"] < premerge_share * n_rows:
            join(0)
        while len(bins) > 1:
            one_class = [
                i for i, b in enumerate(bins) if b["num_bad"] == 0 or b["num_bad"] == b["total"]
            ]
            if not one_class:
                break
            i = one_class[0]
            join(i if i < len(bins) - 1 else i - 1)

    while len(bins) > 1:
        w = woes()
        diffs = [w[i + 1] - w[i] for i in range(len(w) - 1)]
        if all(d > 0 for d in diffs) or all(d < 0 for d in diffs):
            break
        if allow_u:
            signs = [_sign(d) for d in diffs]
            turns = sum(1 for i in range(len(signs) - 1) if signs[i] != signs[i + 1])
            if turns <= 1:
                break
        gaps = [abs(d) if not math.isnan(d) else math.inf for d in diffs]
        join(gaps.index(min(gaps)))

    if min_share is not None:
        while len(bins) > 1:
            shares = [b["total"] / n_rows for b in bins]
            smallest = min(shares)
            if smallest >= min_share:
                break
            i = shares.index(smallest)
            if i == 0:
                join(0)
            elif i == len(bins) - 1:
                join(i - 1)
            else:
                w = woes()
                left_gap, right_gap = abs(w[i] - w[i - 1]), abs(w[i] - w[i + 1])
                go_left = left_gap > right_gap if inner_merge == "farther" else left_gap < right_gap
                join(i - 1 if go_left else i)
    return bins


def merge_bins(
    start: DataFrame,
    *,
    allow_u: bool = False,
    min_share: float | None = None,
    premerge: bool = True,
    premerge_share: float = 0.05,
    inner_merge: str = "farther",
) -> DataFrame:
    """Supervised merging of start bins, per variable on the executors.

    Returns variable, bin, lower (exclusive; vmin - 0.01 for bin 0), upper
    (inclusive observed maximum; null for the last bin), total, num_bad, woe.
    """

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin")
        start_list = [
            {"max": float(r.max), "total": int(r.total), "num_bad": int(r.num_bad)}
            for r in pdf.itertuples()
        ]
        merged = merge_variable_bins(
            start_list,
            pdf["kind"].iloc[0] == "quantile",
            allow_u=allow_u,
            min_share=min_share,
            premerge=premerge,
            premerge_share=premerge_share,
            inner_merge=inner_merge,
        )
        n_rows = sum(b["total"] for b in merged)
        big_b = sum(b["num_bad"] for b in merged)
        rows = []
        lower = float(pdf["vmin"].iloc[0]) - 0.01
        for i, b in enumerate(merged):
            last = i == len(merged) - 1
            w = _woe(b["num_bad"], b["total"], big_b, n_rows - big_b)
            rows.append(
                {
                    "variable": pdf["variable"].iloc[0],
                    "bin": i,
                    "lower": lower,
                    "upper": None if last else b["max"],
                    "total": b["total"],
                    "num_bad": b["num_bad"],
                    "woe": None if math.isnan(w) else w,
                }
            )
            lower = b["max"]
        return pd.DataFrame(rows, columns=FINAL_BIN_SCHEMA.fieldNames())

    cols = ["variable", "bin", "kind", "max", "total", "num_bad", "vmin"]
    return start.select(*cols).groupBy("variable").applyInPandas(merge_group, FINAL_BIN_SCHEMA)


def bin_ks(final_bins: DataFrame) -> DataFrame:
    """Signed cumulative good share minus bad share per bin, and labels bin1..binN."""
    w_all = Window.partitionBy("variable")
    w_run = Window.partitionBy("variable").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    good = F.col("total") - F.col("num_bad")
    ks = F.try_divide(F.sum(good).over(w_run), F.sum(good).over(w_all)) - F.try_divide(
        F.sum("num_bad").over(w_run), F.sum("num_bad").over(w_all)
    )
    return final_bins.select(
        "variable",
        "bin",
        F.concat(F.lit("bin"), (F.col("bin") + 1).cast("string")).alias("label"),
        ks.alias("ks"),
    )


def bin_iv(final_bins: DataFrame) -> DataFrame:
    """Per variable: iv_sum over the final bins and the number of bins."""
    w_all = Window.partitionBy("variable")
    good = F.col("total") - F.col("num_bad")
    iv = (
        F.try_divide(F.col("num_bad"), F.sum("num_bad").over(w_all))
        - F.try_divide(good, F.sum(good).over(w_all))
    ) * F.col("woe")
    return (
        final_bins.withColumn("_iv", iv)
        .groupBy("variable")
        .agg(F.sum("_iv").alias("iv"), F.count(F.lit(1)).cast("int").alias("n_bins"))
    )


def screen(final_bins: DataFrame, min_bins: int = 3, min_iv: float = 0.02) -> DataFrame:
    """Keep variables with at least ``min_bins`` bins and iv >= ``min_iv``; rank by iv."""
    kept = bin_iv(final_bins).where((F.col("n_bins") >= min_bins) & (F.col("iv") >= min_iv))
    # The kept table has one row per feature: a global window over it is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("iv").desc(), F.col("variable").asc()))
    return kept.select("variable", "iv", "n_bins", rank.cast("int").alias("rank"))


def approx_start_bins(
    long_df: DataFrame,
    max_distinct: int = MAX_DISTINCT_FOR_VALUE_BINS,
    quantiles=DECILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate decile start bins for all variables in two passes.

    Pass one builds a quantile sketch per variable (rank error about
    n/accuracy) together with the exact minimum and maximum; pass two counts
    rows per bin exactly. No per-value table and no window is needed.
    """
    inner = [q for q in quantiles if 0 < q < 1]
    prof = long_df.groupBy("variable").agg(
        F.approx_count_distinct("value", 0.01).alias("_nd"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.percentile_approx("value", inner, accuracy).alias("_qs"),
    )
    edges = prof.where(F.col("_nd") > max_distinct).select(
        "variable",
        F.array_sort(
            F.array_distinct(F.concat(F.array(F.col("_lo")), F.col("_qs"), F.array(F.col("_hi"))))
        ).alias("edges"),
    )
    # One row per variable with at most eleven edges: a bounded broadcast.
    tagged = long_df.join(F.broadcast(edges), "variable").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("value")))
    )
    counts = tagged.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(edges), "variable").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        F.element_at("edges", F.col("bin") + 1).alias("upper"),
        "n",
    )


def category_woe(df: DataFrame, variables: list[str], bad: str, least_share: float = 0.05, missing: str = "missing", other: str = "other") -> DataFrame:
    """WOE and IV of the categories of text columns; ``bad`` is a boolean column.

    Null and empty values form the category ``missing``. After that, categories
    with less than ``least_share`` of the rows join in ``other``.
    """
    long = df.select(bad, *variables).unpivot([bad], variables, "variable", "category")
    named = F.when(F.length("category") > 0, F.col("category")).otherwise(F.lit(missing))
    counts = long.groupBy("variable", named.alias("category")).agg(F.count("*").alias("total"), F.count_if(bad).alias("num_bad"))
    # One row per variable, so that rare free texts needn't meet in one task.
    rows = F.broadcast(counts.groupBy("variable").agg(F.sum("total").alias("rows")))
    kept = F.when(F.col("total") >= least_share * F.col("rows"), F.col("category")).otherwise(F.lit(other))
    merged = counts.join(rows, "variable").groupBy("variable", kept.alias("category")).agg(F.sum("total").alias("total"), F.sum("num_bad").alias("num_bad"))
    return with_woe(merged).select("variable", "category", "total", "num_bad", "woe", "iv", "iv_sum")
