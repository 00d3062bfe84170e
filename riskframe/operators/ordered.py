"""Running totals and order statistics without sending a group to one task.

A window partitioned only by a feature puts all of that feature's distinct
values into one task, which breaks on large inputs. These helpers sort the rows
of all groups together and cut that order into ranges, as many as the session
has shuffle partitions. Running sums within each range then start from the
totals of the group's earlier ranges. Results are exact at any number of ranges.
They serve exact quantiles, ROC curves, samples and histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import cut_lineage


def _with_group_key(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_grp", F.lit(0)), ["_grp"]


def running_totals(
    df: DataFrame, by: list[str], order: str, sums: list[str], n_ranges: int | None = None, latest: tuple[str, ...] = ()
) -> DataFrame:
    """Inclusive running totals ``cum_<s>`` of ``sums`` along ``order`` within ``by``.

    Rows equal in (by, order) share their totals. ``tot_<s>`` are the group
    totals. For the columns named in ``latest``, ``max_<s>`` is the largest
    value so far. ``n_ranges`` sets the number of ranges.
    """
    df, keys = _with_group_key(df, by)
    placed = df.repartitionByRange(*([n_ranges] if n_ranges else []), *keys, order).withColumn("_range", F.spark_partition_id())
    # Written out, since a second run of the sort could cut the ranges elsewhere.
    placed = cut_lineage(placed)
    per_range = placed.groupBy(*keys, "_range").agg(*[F.sum(s).alias(f"_r_{s}") for s in sums], *[F.max(s).alias(f"_m_{s}") for s in latest])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_range.select(
        *keys,
        "_range",
        *[F.coalesce(F.sum(f"_r_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        *[F.sum(f"_r_{s}").over(whole).alias(f"tot_{s}") for s in sums],
        *[F.max(f"_m_{s}").over(before).alias(f"_past_{s}") for s in latest],
    )
    inner = Window.partitionBy(*keys, "_range").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.join(offsets, keys + ["_range"]).select(
        *df.columns,
        *[(F.sum(s).over(inner) + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums],
        *[F.col(f"tot_{s}") for s in sums],
        *[F.greatest(F.max(s).over(inner), F.col(f"_past_{s}")).alias(f"max_{s}") for s in latest],
    )
    return out if by else out.drop("_grp")


def value_counts(long_df: DataFrame, by: list[str], value: str, extra_sums: dict | None = None) -> DataFrame:
    """Rows per (by, value), with optional extra summed columns."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (extra_sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return long_df.groupBy(*by, value).agg(*aggs)


def order_statistics(
    counts: DataFrame,
    by: list[str],
    value: str,
    quantiles: list[float],
    n_ranges: int | None = None,
) -> DataFrame:
    """Exact order statistics for interpolated quantiles at position q*(n-1).

    ``counts`` holds one row per (by, value) with its row count ``n``. Returns
    one row per group and quantile: ``q``, ``lo_value`` and ``hi_value`` (the
    values at ranks floor and ceil of the position), ``pos`` and ``interp``,
    the linearly interpolated quantile.
    """
    ranked = running_totals(counts, by, value, ["n"], n_ranges)
    ranked = ranked.withColumn("_before", F.col("cum_n") - F.col("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pos = F.transform(qs, lambda q: q * (F.col("tot_n") - 1))
    # A distinct value covers ranks [_before, cum_n); keep those that hold a wanted rank.
    # Few do, so plain comparisons sort out the others before any array is built.
    holds = F.lit(False)
    for q in quantiles:
        at = F.lit(float(q)) * (F.col("tot_n") - 1)
        holds = holds | ((F.ceil(at) >= F.col("_before")) & (F.floor(at) < F.col("cum_n")))
    wanted = ranked.where(holds).withColumn(
        "_hits",
        F.filter(
            F.arrays_zip(qs.alias("q"), pos.alias("pos")),
            lambda z: (
                (F.floor(z["pos"]) >= F.col("_before")) & (F.floor(z["pos"]) < F.col("cum_n"))
            )
            | ((F.ceil(z["pos"]) >= F.col("_before")) & (F.ceil(z["pos"]) < F.col("cum_n"))),
        ),
    ).where(F.size("_hits") > 0)
    hits = wanted.select(*by, value, "_before", "cum_n", F.explode("_hits").alias("_h")).select(
        *by,
        F.col("_h.q").alias("q"),
        F.col("_h.pos").alias("pos"),
        F.when(
            (F.floor("_h.pos") >= F.col("_before")) & (F.floor("_h.pos") < F.col("cum_n")), F.col(value)
        ).alias("_lo"),
        F.when(
            (F.ceil("_h.pos") >= F.col("_before")) & (F.ceil("_h.pos") < F.col("cum_n")), F.col(value)
        ).alias("_hi"),
    )
    out = hits.groupBy(*by, "q", "pos").agg(
        F.max("_lo").alias("lo_value"), F.max("_hi").alias("hi_value")
    )
    frac = F.col("pos") - F.floor("pos")
    return out.withColumn(
        "interp",
        F.when(frac == 0, F.col("lo_value")).otherwise(
            F.col("lo_value") + frac * (F.col("hi_value") - F.col("lo_value"))
        ),
    )


def smallest_per_group(
    df: DataFrame,
    by: list[str],
    order: str,
    tie: str,
    k: Column,
    n_ranges: int | None = None,
) -> DataFrame:
    """Exactly ``k`` rows per group with the smallest (``order``, ``tie``), or all rows if fewer.

    ``k`` is a Column over the group keys (e.g. a literal). Exact and
    scalable: counts per (group, order value) get range-split running totals,
    which locate each group's cut-off value; rows strictly below it are all
    kept, and only the rows tied at the cut-off are ranked by ``tie``.
    """
    keyed = not by
    if keyed:
        df, by = df.withColumn("_g", F.lit(0)), ["_g"]
    counts = df.groupBy(*by, order).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, by, order, ["n"], n_ranges).withColumn("_k", k)
    first_cut = F.min_by(
        F.struct(F.col(order).alias("_cut"), (F.col("_k") - F.col("cum_n") + F.col("n")).alias("_need")),
        F.col(order),
    )
    cut = ranked.where(F.col("cum_n") >= F.col("_k")).groupBy(*by).agg(first_cut.alias("c"))
    cut = cut.select(*by, "c._cut", "c._need")
    # One row per group: far smaller than the rows it tags.
    tagged = df.join(F.broadcast(cut), by, "left")
    below = tagged.where(F.col("_cut").isNull() | (F.col(order) < F.col("_cut")))
    at = tagged.where(F.col(order) == F.col("_cut"))
    tie_rank = F.row_number().over(Window.partitionBy(*by, order).orderBy(tie))
    at = at.withColumn("_r", tie_rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    out = below.unionByName(at).drop("_cut", "_need")
    return out.drop("_g") if keyed else out
