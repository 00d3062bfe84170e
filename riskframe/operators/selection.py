"""Variable selection: deny and allow lists, correlation matrix and filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_variables(variables: list[str], deny: list[str], allow: list[str]) -> list[str]:
    """Drop denied variables; with a non-empty allow list keep only those on it."""
    return [v for v in variables if v not in deny and (not allow or v in allow)]


BLOCK = 256


def corr_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair; null where either column is constant.

    Each pair uses the rows that have both values. Every task multiplies the
    columns of its rows as matrices, so a thousand columns take no more plan than
    ten. Values are taken from a provisional mean first, which keeps the sums of
    products exact for large values.
    """
    spark, pairs = df.sparkSession, "var_a string, var_b string, corr double"
    if not columns:
        return spark.createDataFrame([], pairs)
    numbers = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns])
    means = numbers.agg(*[F.avg(c).alias(c) for c in columns]).first()
    centre, d = np.array([x or 0.0 for x in means]), len(columns)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, d, d))
        for b in batches:
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(d)]) - centre
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype(float)
            # Rows with both values, and the sums of the first column, its squares and the products over them.
            sums += [known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x]
        for start in range(0, d, BLOCK):
            part = sums[:, start : start + BLOCK]
            i, j = np.divmod(np.arange(part[0].size), d)
            yield pa.RecordBatch.from_arrays([pa.array(i + start), pa.array(j), *map(pa.array, part.reshape(4, -1))], names=["i", "j", "n", "s", "q", "m"])

    found = numbers.mapInArrow(products, "i long, j long, n double, s double, q double, m double").groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in "nsqm"]
    )
    both = found.alias("f").join(found.select(F.col("i").alias("j"), F.col("j").alias("i"), "s", "q").alias("o"), ["i", "j"])
    n = F.greatest(F.col("f.n"), F.lit(1.0))
    spread_a, spread_b = (F.greatest(q - s * s / n, F.lit(0.0)) for s, q in ((F.col("f.s"), F.col("f.q")), (F.col("o.s"), F.col("o.q"))))
    shared = F.col("m") - F.col("f.s") * F.col("o.s") / n
    # A constant column leaves nothing but rounding errors.
    least = F.lit(1e-13)
    varies = (F.col("f.n") > 1) & (spread_a > least * F.col("f.q")) & (spread_b > least * F.col("o.q"))
    names = F.array(*[F.lit(c) for c in columns])
    corr = F.when(varies, F.when(F.col("i") == F.col("j"), 1.0).otherwise(shared / F.sqrt(spread_a * spread_b)))
    return both.select(F.get(names, F.col("i").cast("int")).alias("var_a"), F.get(names, F.col("j").cast("int")).alias("var_b"), corr.alias("corr"))


def corr_filter(order: list[str], corr: pd.DataFrame, max_abs: float) -> list[tuple[str, bool]]:
    """Visit ``order``; keep a variable unless |corr| > max_abs with one already kept."""
    lookup = {(r.var_a, r.var_b): r.corr for r in corr.itertuples()}
    kept: list[str] = []
    out = []
    for v in order:
        too_close = any(
            (c := lookup.get((v, k))) is not None and not pd.isna(c) and abs(c) > max_abs for k in kept
        )
        out.append((v, not too_close))
        if not too_close:
            kept.append(v)
    return out
