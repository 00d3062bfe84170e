"""Unpenalised logistic regression by Newton's method on Spark aggregates.

Each Newton step is one pass in which every task adds up the gradient and the
Fisher information (a (k+1) x (k+1) matrix) of its rows by matrix products; the
driver solves the small system. Inputs are first compressed to weighted patterns
``groupBy(features, label).count()``: binned WOE columns take few distinct
values, so the pattern table is far smaller than the rows. Several designs
(feature subsets) can be fitted together, one aggregation per step for all
of them, which keeps stepwise selection at a few dozen jobs.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_975 = 1.959964


@dataclass
class LogitFit:
    """A fitted logistic regression: terms are 'const' then the features."""

    features: list[str]
    coef: np.ndarray
    std_err: np.ndarray = field(default_factory=lambda: np.zeros(0))
    converged: bool = True
    iterations: int = 0

    @property
    def terms(self) -> list[str]:
        return ["const"] + list(self.features)

    @property
    def z(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.coef / self.std_err

    @property
    def p_values(self) -> np.ndarray:
        return np.array([math.erfc(abs(z) / math.sqrt(2)) if np.isfinite(z) else float("nan") for z in self.z])

    def table(self) -> list[tuple]:
        """Rows (term, coef, std_err, z, p_value, ci_low, ci_high)."""
        out = []
        for i, term in enumerate(self.terms):
            c, s = float(self.coef[i]), float(self.std_err[i])
            out.append((term, c, s, float(self.z[i]), float(self.p_values[i]), c - Z_975 * s, c + Z_975 * s))
        return out

    def margin(self, columns: dict[str, Column] | None = None) -> Column:
        """Linear predictor as a Column; ``columns`` maps features to expressions."""
        columns = columns or {}
        z = F.lit(float(self.coef[0]))
        for i, f in enumerate(self.features):
            z = z + F.lit(float(self.coef[i + 1])) * columns.get(f, F.col(f))
        return z

    def probability(self, columns: dict[str, Column] | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(columns)))


def weighted_patterns(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Distinct (features, label) combinations with their row counts ``_w``."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("_w"))


# Pattern tables up to this many numbers (16 MB) are solved on the driver after one
# collect, as binned features share few patterns and a step takes milliseconds
# there; larger ones run one distributed aggregation per Newton step.
LOCAL_SOLVE_MAX_NUMBERS = 2_000_000


class PatternTable:
    """Weighted patterns, collected once when their size allows a local solve."""

    def __init__(self, patterns: DataFrame, features: list[str], label: str, weight: str = "_w",
                 max_local: int = LOCAL_SOLVE_MAX_NUMBERS):
        self.df = patterns
        self.label = label
        self.weight = weight
        self.local = None
        n = patterns.count()
        if n * (len(features) + 2) <= max_local:
            pdf = patterns.select(*features, label, weight).toPandas()
            self.local = {
                "x": {f: pdf[f].to_numpy(dtype=float) for f in features},
                "y": pdf[label].to_numpy(dtype=float),
                "w": pdf[weight].to_numpy(dtype=float),
            }

    def fit_many(self, designs: list[list[str]]) -> list["LogitFit"]:
        if self.local is None:
            fits = fit_many(self.df, designs, self.label, self.weight)
        else:
            fits = [_fit_local(self.local, d) for d in designs]
        for f in fits:
            if not f.converged:
                warnings.warn(f"the regression on {f.features} didn't settle in {f.iterations} steps; its classes may be separable", stacklevel=2)
        return fits

    def fit(self, features: list[str]) -> "LogitFit":
        return self.fit_many([list(features)])[0]


def _fit_local(data: dict, design: list[str], max_iter: int = 50, tol: float = 1e-9) -> "LogitFit":
    y, w = data["y"], data["w"]
    x = np.column_stack([np.ones_like(y)] + [data["x"][f] for f in design])
    beta = np.zeros(x.shape[1])
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        grad = x.T @ (w * (y - p))
        hess = (x * (w * p * (1 - p))[:, None]).T @ x
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(beta))):
            converged = True
            break
    p = 1.0 / (1.0 + np.exp(-(x @ beta)))
    hess = (x * (w * p * (1 - p))[:, None]).T @ x
    se = np.sqrt(np.clip(np.diag(np.linalg.pinv(hess)), 0, None))
    return LogitFit(list(design), beta, se, converged=converged, iterations=it)


#: Products of column pairs that a task holds at a time.
PRODUCTS = 2_000_000


def _newton_sums(patterns: DataFrame, designs: list[list[str]], betas: list[np.ndarray], label: str, weight: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Gradient and Fisher information of every design at its coefficients, from one pass over the patterns."""
    columns = sorted({f for d in designs for f in d})
    k, places = len(columns) + 1, [[0, *(columns.index(f) + 1 for f in d)] for d in designs]
    wide = np.zeros((k, len(designs)))
    for d, (place, beta) in enumerate(zip(places, betas, strict=True)):
        wide[place, d] = beta
    left, right = np.triu_indices(k)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + len(left), len(designs)))
        for whole in batches:
            step = max(1, PRODUCTS // len(left))
            for start in range(0, whole.num_rows, step):
                y, w, *x = (c.to_numpy(zero_copy_only=False) for c in whole.slice(start, step).columns)
                x = np.array([np.ones_like(y), *x])
                p = 1.0 / (1.0 + np.exp(-(x.T @ wide)))
                sums[:k] += x @ (w[:, None] * (y[:, None] - p))
                # Designs share the products of columns and differ in the weights only.
                sums[k:] += (x[left] * x[right]) @ (w[:, None] * p * (1.0 - p))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], "binary")], names=["sums"])

    numbers = patterns.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([label, weight, *columns])])
    # One small matrix from each core.
    tasks = numbers.coalesce(patterns.sparkSession.sparkContext.defaultParallelism).mapInArrow(summed, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"]).reshape(-1, len(designs)) for r in tasks), np.zeros((k + len(left), len(designs))))
    out = []
    for d, place in enumerate(places):
        info = np.zeros((k, k))
        info[left, right] = info[right, left] = total[k:, d]
        out.append((total[place, d], info[np.ix_(place, place)]))
    return out


def fit_many(
    patterns: DataFrame,
    designs: list[list[str]],
    label: str,
    weight: str = "_w",
    max_iter: int = 50,
    tol: float = 1e-9,
) -> list[LogitFit]:
    """Fit one logistic regression per design, sharing each Newton step's pass."""
    betas = [np.zeros(len(d) + 1) for d in designs]
    active = list(range(len(designs)))
    info: dict[int, np.ndarray] = {}
    iters = [0] * len(designs)
    done = [False] * len(designs)
    for _ in range(max_iter):
        if not active:
            break
        still = []
        sums = _newton_sums(patterns, [designs[d] for d in active], [betas[d] for d in active], label, weight)
        for d, (grad, hess) in zip(active, sums, strict=True):
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            betas[d] = betas[d] + step
            info[d] = hess
            iters[d] += 1
            if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(betas[d]))):
                done[d] = True
            else:
                still.append(d)
        active = still
    if active:
        # Standard errors from the Fisher information at the final estimate.
        last = _newton_sums(patterns, [designs[d] for d in active], [betas[d] for d in active], label, weight)
        info |= {d: hess for d, (_, hess) in zip(active, last, strict=True)}
    fits = []
    for d, design in enumerate(designs):
        se = np.sqrt(np.clip(np.diag(np.linalg.pinv(info[d])), 0, None))
        fits.append(LogitFit(list(design), betas[d], se, converged=done[d], iterations=iters[d]))
    return fits


def fit_logit(patterns: DataFrame, features: list[str], label: str, weight: str = "_w") -> LogitFit:
    return fit_many(patterns, [list(features)], label, weight)[0]


def stepwise_select(patterns: PatternTable, pool: list[str], alpha: float = 0.05) -> list[str]:
    """Forward-backward selection by Wald p-value.

    Each round fits every pool feature together with the current set and adds
    the one with the smallest p-value; that model then returns every
    term with p > alpha to the pool (never the intercept). Stops when the
    pool is empty or a set recurs. Returns the set sorted by name.
    """
    pool = list(pool)
    chosen: list[str] = []
    seen: set[frozenset] = set()
    # There are finitely many sets, so this ends.
    while pool:
        fits = patterns.fit_many([chosen + [c] for c in pool])
        # Rank candidates by the p-value of the added term; ties by |z|, then pool order.
        best = min(
            range(len(pool)),
            key=lambda i: (fits[i].p_values[-1], -abs(fits[i].z[-1])),
        )
        chosen = chosen + [pool[best]]
        pool = [c for i, c in enumerate(pool) if i != best]
        refit = fits[best]
        drop = [f for j, f in enumerate(chosen) if refit.p_values[j + 1] > alpha]
        chosen = [f for f in chosen if f not in drop]
        pool = pool + drop
        key = frozenset(chosen)
        if key in seen:
            break
        seen.add(key)
    return sorted(chosen)
