"""Split statistics on Spark: entropy, Gini, grouped SSE and threshold search.

Threshold search never compares rows pairwise. Rows are first counted per
(group, feature, value); running sums along the sorted values then give the
statistics of the left side (x <= t) for every observed threshold t, and the
right side is the group total minus the left. Only one row per group and
feature, the winning threshold, leaves the aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Criteria are rounded to this many places before ranking so that equal
# splits computed in a different order still tie.
CRITERION_DIGITS = 9


def entropy_bits(counts: Column, total: Column) -> Column:
    """-p log2 p for one value's count out of ``total`` (0 for an empty count)."""
    p = counts / total
    return F.when(counts > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def column_entropy(df: DataFrame, columns: list[str]) -> DataFrame:
    """Entropy in bits of each column's values (nulls must be mapped beforehand)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("e")
    ).select("e.*")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    return counts.withColumn("_t", F.sum("n").over(w)).groupBy("column_name").agg(
        F.sum(entropy_bits(F.col("n"), F.col("_t"))).alias("entropy")
    )


def _feature_label_counts(df: DataFrame, features: list[str], label: str) -> DataFrame:
    long = df.select(
        F.col(label).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("variable"), F.col(f).cast("string").alias("v")) for f in features])
        ).alias("e"),
    ).select("_y", "e.*")
    return long.groupBy("variable", "v", "_y").agg(F.count(F.lit(1)).alias("n"))


def conditional_entropy(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """H(label | feature) in bits, one row per feature."""
    counts = _feature_label_counts(df, features, label)
    per_value = Window.partitionBy("variable", "v")
    per_var = Window.partitionBy("variable")
    with_tot = counts.withColumns({"_nv": F.sum("n").over(per_value), "_nt": F.sum("n").over(per_var)})
    term = (F.col("_nv") / F.col("_nt")) * entropy_bits(F.col("n"), F.col("_nv"))
    return with_tot.groupBy("variable").agg(F.sum(term).alias("cond_entropy"))


def gini_index(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Sum over values of share(v) * sum_c p(c|v)(1 - p(c|v)), one row per feature."""
    counts = _feature_label_counts(df, features, label)
    per_value = Window.partitionBy("variable", "v")
    per_var = Window.partitionBy("variable")
    with_tot = counts.withColumns({"_nv": F.sum("n").over(per_value), "_nt": F.sum("n").over(per_var)})
    p = F.col("n") / F.col("_nv")
    term = (F.col("_nv") / F.col("_nt")) * p * (F.lit(1.0) - p)
    return with_tot.groupBy("variable").agg(F.sum(term).alias("gini"))


def group_sse(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Per feature: sum over its groups of sum (target - group mean)^2."""
    y = F.col(target).cast("double")
    long = df.select(
        y.alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("variable"), F.col(f).cast("double").alias("v")) for f in features])).alias("e"),
    ).select("_y", "e.*")
    groups = long.groupBy("variable", "v").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s1"), F.sum(F.col("_y") * F.col("_y")).alias("s2")
    )
    # Guard against tiny negative values from cancellation.
    sse = F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0))
    return groups.groupBy("variable").agg(F.sum(sse).alias("sse"))


# ---------------------------------------------------------------------------
# Threshold search over (node, feature, value) histograms
# ---------------------------------------------------------------------------


def long_values(rows: DataFrame, keys: list[str], features: list[str], carry: list[str]) -> DataFrame:
    """(keys..., carry..., fidx, value): one row per input row and feature."""
    return rows.select(
        *keys,
        *carry,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("fidx"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
        ).alias("_e"),
    ).select(*keys, *carry, "_e.fidx", "_e.value")


def histogram(
    rows: DataFrame,
    keys: list[str],
    features: list[str],
    sums: dict[str, Column],
    spread: Column | None = None,
    allowed: DataFrame | None = None,
) -> DataFrame:
    """Per (keys, fidx, value): n, the named sums and, with ``spread``, its min and max.

    ``allowed`` restricts features per key: a small table of (allowed keys...,
    fidx) rows, joined by broadcast since it has one row per node or tree and
    feature.
    """
    carry_exprs = {f"_s_{k}": e for k, e in sums.items()}
    if spread is not None:
        carry_exprs["_t"] = spread
    base = rows.select(*keys, *[e.alias(n) for n, e in carry_exprs.items()], *features)
    long = long_values(base, keys, features, list(carry_exprs))
    if allowed is not None:
        on = [c for c in allowed.columns]
        long = long.join(F.broadcast(allowed), on, "left_semi")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f"_s_{k}").alias(k) for k in sums]
    if spread is not None:
        aggs += [F.min("_t").alias("t_min"), F.max("_t").alias("t_max")]
    return long.groupBy(*keys, "fidx", "value").agg(*aggs)


# Groups of (node, feature) with at most this many distinct values take
# their running sums in one window partition; larger ones are cut into value
# ranges first so that no task holds a whole feature.
WINDOW_MAX_DISTINCT = 1_000_000
SPLIT_RANGES = 64


def _side_statistics(hist: DataFrame, grp: list[str], names: list[str], spread: bool, ranged: bool) -> DataFrame:
    """Add l_<s> (sums up to and including the value), tot_<s>, _is_last and spread extremes.

    With ``ranged``, values are cut into ranges at approximate quantiles per
    group; windows then run per (group, range) and the totals of earlier (or
    later) ranges are added from a per-range table, which is exact.
    """
    cols = hist.select(*grp, "value", *names, *(["t_min", "t_max"] if spread else []))
    if not ranged:
        run = Window.partitionBy(*grp).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # What follows a value is what precedes it backwards; a frame up to the last row would be read anew for each row.
        rest = Window.partitionBy(*grp).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*grp)
        exprs = {}
        for s in names:
            exprs[f"l_{s}"] = F.sum(s).over(run)
            exprs[f"tot_{s}"] = F.sum(s).over(whole)
        exprs["_is_last"] = F.col("value") == F.max("value").over(whole)
        if spread:
            exprs["_lmin"] = F.min("t_min").over(run)
            exprs["_lmax"] = F.max("t_max").over(run)
            exprs["_rmin"] = F.min("t_min").over(rest)
            exprs["_rmax"] = F.max("t_max").over(rest)
        return cols.withColumns(exprs)
    probs = [i / SPLIT_RANGES for i in range(1, SPLIT_RANGES)]
    cuts = cols.groupBy(*grp).agg(F.array_distinct(F.percentile_approx("value", probs, 10000)).alias("_cuts"))
    tagged = cols.join(cuts, grp).withColumn("_range", F.size(F.filter("_cuts", lambda e: e < F.col("value")))).drop("_cuts")
    range_aggs = [F.sum(s).alias(f"_r_{s}") for s in names] + [F.max("value").alias("_rmaxv")]
    if spread:
        range_aggs += [F.min("t_min").alias("_r_tmin"), F.max("t_max").alias("_r_tmax")]
    per_range = tagged.groupBy(*grp, "_range").agg(*range_aggs)
    before = Window.partitionBy(*grp).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*grp).orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*grp)
    offs = {f"_o_{s}": F.coalesce(F.sum(f"_r_{s}").over(before), F.lit(0)) for s in names}
    offs.update({f"tot_{s}": F.sum(f"_r_{s}").over(whole) for s in names})
    offs["_gmax"] = F.max("_rmaxv").over(whole)
    if spread:
        offs.update({
            "_o_lmin": F.min("_r_tmin").over(before), "_o_lmax": F.max("_r_tmax").over(before),
            "_o_rmin": F.min("_r_tmin").over(after), "_o_rmax": F.max("_r_tmax").over(after),
        })
    offsets = per_range.select(*grp, "_range", *[v.alias(k) for k, v in offs.items()])
    joined = tagged.join(offsets, grp + ["_range"])
    run = Window.partitionBy(*grp, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = Window.partitionBy(*grp, "_range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    exprs = {f"l_{s}": F.sum(s).over(run) + F.col(f"_o_{s}") for s in names}
    exprs["_is_last"] = F.col("value") == F.col("_gmax")
    if spread:
        exprs["_lmin"] = F.least(F.min("t_min").over(run), F.col("_o_lmin"))
        exprs["_lmax"] = F.greatest(F.max("t_max").over(run), F.col("_o_lmax"))
        exprs["_rmin"] = F.least(F.min("t_min").over(rest), F.col("_o_rmin"))
        exprs["_rmax"] = F.greatest(F.max("t_max").over(rest), F.col("_o_rmax"))
    return joined.withColumns(exprs)


def best_splits(
    hist: DataFrame,
    keys: list[str],
    sums: list[str],
    criterion: Callable[[dict[str, Column], dict[str, Column], dict[str, Column]], Column],
    maximise: bool = False,
    spread: bool = False,
    ranged: bool = False,
) -> DataFrame:
    """Per key group and feature: node totals and the feature's best threshold.

    ``criterion(left, right, total)`` maps side statistics (``n`` and each
    sum) to a Column; the smallest value wins (largest with ``maximise``),
    compared at CRITERION_DIGITS places, then the smallest threshold.
    Candidate thresholds are observed values below the feature's maximum in
    the group, so both sides are non-empty.

    Running sums use one window per (group, feature), or, with ``ranged``,
    range-split windows for features with very many distinct values. The
    final grouping uses the window's partitioning keys, so it adds no
    shuffle; it returns one row per (group, feature), a table bounded by
    nodes times features, from which ``pick_best`` chooses per group.

    Columns: keys, fidx, ``tot_<s>`` totals, ``best`` (struct of rank,
    threshold, crit, left and right statistics; null when no threshold
    exists) and, with ``spread``, ``spread_ok``: whether some threshold
    leaves at least two distinct target values on each side.
    """
    grp = keys + ["fidx"]
    names = ["n"] + list(sums)
    w = _side_statistics(hist, grp, names, spread, ranged)
    left = {s: F.col(f"l_{s}") for s in names}
    total = {s: F.col(f"tot_{s}") for s in names}
    right = {s: total[s] - left[s] for s in names}
    w = w.withColumn("_crit", criterion(left, right, total))
    rank_val = F.round(F.col("_crit"), CRITERION_DIGITS)
    rank = -rank_val if maximise else rank_val
    cand = ~F.col("_is_last")
    payload = F.struct(
        rank.alias("rank"),
        F.col("value").alias("threshold"),
        F.col("_crit").alias("crit"),
        *[left[s].alias(f"l_{s}") for s in names],
        *[right[s].alias(f"r_{s}") for s in names],
    )
    aggs = [F.first(f"tot_{s}").alias(f"tot_{s}") for s in names]
    aggs.append(F.min_by(F.when(cand, payload), F.when(cand, F.struct(rank, F.col("value")))).alias("best"))
    if spread:
        ok = cand & (F.col("_lmin") < F.col("_lmax")) & (F.col("_rmin") < F.col("_rmax"))
        aggs.append(F.max(ok).alias("spread_ok"))
    return w.groupBy(*grp).agg(*aggs)


def max_distinct_per_feature(rows: DataFrame, features: list[str]) -> int:
    """Approximate largest number of distinct values of any feature (one pass, a few KB of state)."""
    row = rows.agg(*[F.approx_count_distinct(F.col(f), 0.05).alias(f) for f in features]).collect()[0]
    return max(int(row[f] or 0) for f in features) if features else 0


def pick_best(rows: list, keys: list[str], names: list[str], spread: bool) -> dict:
    """Reduce collected per-(group, feature) rows to one result per group.

    The winner has the smallest (rank, feature index, threshold). Returns
    {group key tuple: {"totals", "best" (with fidx), "spread_ok"}}.
    """
    out: dict = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        cur = out.setdefault(
            key, {"totals": {s: float(r[f"tot_{s}"] or 0) for s in names}, "best": None, "spread_ok": False}
        )
        if spread and r["spread_ok"]:
            cur["spread_ok"] = True
        b = r["best"]
        if b is None:
            continue
        cand = b.asDict()
        cand["fidx"] = int(r["fidx"])
        order = (cand["rank"], cand["fidx"], cand["threshold"])
        if cur["best"] is None or order < (cur["best"]["rank"], cur["best"]["fidx"], cur["best"]["threshold"]):
            cur["best"] = cand
    return out


def gini_of(counts: list[Column], n: Column) -> Column:
    """sum_c p_c (1 - p_c) for class counts out of n (0 for an empty side)."""
    acc = F.lit(0.0)
    for c in counts:
        p = c / n
        acc = acc + p * (F.lit(1.0) - p)
    return F.when(n > 0, acc).otherwise(F.lit(0.0))


def weighted_gini(classes: list[str]) -> Callable:
    """Criterion: share-weighted Gini of the two sides."""

    def crit(left, right, total):
        gl = gini_of([left[c] for c in classes], left["n"])
        gr = gini_of([right[c] for c in classes], right["n"])
        return (left["n"] * gl + right["n"] * gr) / total["n"]

    return crit


def summed_sse(s1: str = "s1", s2: str = "s2") -> Callable:
    """Criterion: sum over sides of sum (y - side mean)^2."""

    def crit(left, right, total):
        def sse(side):
            return F.when(side["n"] > 0, side[s2] - side[s1] * side[s1] / side["n"]).otherwise(F.lit(0.0))

        return sse(left) + sse(right)

    return crit


def second_order_gain(g: str = "g", h: str = "h", lam: float = 1.0) -> Callable:
    """Criterion: G_L^2/(H_L+lam) + G_R^2/(H_R+lam) - G^2/(H+lam)."""

    def crit(left, right, total):
        def score(side):
            return side[g] * side[g] / (side[h] + F.lit(lam))

        return score(left) + score(right) - score(total)

    return crit


def feature_best_splits(
    rows: DataFrame,
    features: list[str],
    sums: dict[str, Column],
    criterion: Callable,
    maximise: bool = False,
) -> DataFrame:
    """Per feature over all rows: the best threshold (smallest on ties) and its criterion."""
    keyed = rows.withColumn("_root", F.lit(1))
    hist = histogram(keyed, ["_root"], features, sums)
    ranged = max_distinct_per_feature(rows, features) > WINDOW_MAX_DISTINCT
    found = best_splits(hist, ["_root"], list(sums), criterion, maximise, False, ranged)
    names_map = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(i), F.lit(f))])
    return found.where(F.col("best").isNotNull()).select(
        names_map[F.col("fidx")].alias("variable"),
        F.col("best.threshold").alias("threshold"),
        F.col("best.crit").alias("crit"),
    )
