"""Fitted bins and scorecards compiled into Column expressions.

A bin table is model-sized (at most eleven rows per feature), so it is
collected once and turned into a CASE chain per feature. Encoding and scoring
are then pure projections: no join, no shuffle, no Python stage, and they
work unchanged on streaming DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.logistic import LogitFit

NO_BIN = -999.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bins_of(bins: pd.DataFrame, variable: str) -> pd.DataFrame:
    return bins[bins["variable"] == variable].sort_values("bin")


def bin_lookup(value: str | Column, var_bins: pd.DataFrame, payload: str, default) -> Column:
    """The payload of the bin with lower < value <= upper (open top), else ``default``.

    Bins are contiguous: each lower edge is the previous bin's upper edge, so
    after the first bound only upper edges need checking.
    """
    v = _c(value)
    rows = list(var_bins.itertuples())
    default_col = F.lit(default)
    if not rows:
        return default_col
    expr = F.when(v.isNull() | F.isnan(v) | (v <= F.lit(float(rows[0].lower))), default_col)
    for r in rows:
        val = getattr(r, payload)
        lit = F.lit(None) if val is None or (isinstance(val, float) and math.isnan(val)) else F.lit(val)
        if r.upper is None or (isinstance(r.upper, float) and math.isnan(r.upper)):
            return expr.otherwise(lit)
        expr = expr.when(v <= F.lit(float(r.upper)), lit)
    return expr.otherwise(default_col)


def interval_text(var_bins: pd.DataFrame) -> pd.DataFrame:
    """Add ``bin_range``: '(lower, upper]' with 'inf' for the open top."""
    out = var_bins.copy()

    def fmt(x) -> str:
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return "inf"
        return repr(float(x))

    out["bin_range"] = [f"({fmt(lo)}, {fmt(up)}]" for lo, up in zip(out["lower"], out["upper"])]
    return out


def woe_columns(bins: pd.DataFrame, features: list[str], default=NO_BIN) -> dict[str, Column]:
    """WOE expression per feature."""
    return {f: bin_lookup(f, bins_of(bins, f), "woe", float(default)) for f in features}


@dataclass
class ScoreScale:
    """Points scaling: ``base_odds`` good-to-bad odds score ``base_score``; doubling adds ``pdo``."""

    base_score: float = 600.0
    base_odds: float = 4.0
    pdo: float = 50.0

    @property
    def factor(self) -> float:
        return self.pdo / math.log(2)

    @property
    def offset(self) -> float:
        return self.base_score - self.factor * math.log(self.base_odds)


def _round_half_away(x: float) -> int:
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


def card_points(bins: pd.DataFrame, fit: LogitFit, scale: ScoreScale = ScoreScale()) -> pd.DataFrame:
    """Whole points per bin of each model feature (rounded half away from zero)."""
    k = len(fit.features)
    const = float(fit.coef[0])
    rows = []
    for j, f in enumerate(fit.features):
        coef = float(fit.coef[j + 1])
        for r in bins_of(bins, f).itertuples():
            raw = scale.offset / k - scale.factor * (const / k + coef * r.woe)
            rows.append(
                {
                    "variable": f,
                    "bin": int(r.bin),
                    "lower": float(r.lower),
                    "upper": None if r.upper is None or (isinstance(r.upper, float) and math.isnan(r.upper)) else float(r.upper),
                    "woe": float(r.woe),
                    "points": _round_half_away(raw),
                }
            )
    return pd.DataFrame(rows, columns=["variable", "bin", "lower", "upper", "woe", "points"])


CARD_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("woe", T.DoubleType()),
        T.StructField("points", T.IntegerType()),
    ]
)


def card_frame(spark: SparkSession, card: pd.DataFrame) -> DataFrame:
    rows = [
        (r.variable, int(r.bin), float(r.lower), None if pd.isna(r.upper) else float(r.upper), float(r.woe), int(r.points))
        for r in card.itertuples()
    ]
    return spark.createDataFrame(rows, CARD_SCHEMA)


def points_from_raw(card: pd.DataFrame, feature: str, default: int = 0) -> Column:
    """Points of the bin a raw value falls in; ``default`` when none matches."""
    return bin_lookup(feature, bins_of(card, feature), "points", default)


def points_from_woe(card: pd.DataFrame, feature: str, woe_col: str | Column) -> Column:
    """Points of the bin whose WOE equals the encoded value at 6 decimals; null if none."""
    w = F.round(_c(woe_col), 6)
    expr = None
    for r in bins_of(card, feature).itertuples():
        cond = w == F.lit(round(float(r.woe), 6))
        expr = F.when(cond, F.lit(int(r.points))) if expr is None else expr.when(cond, F.lit(int(r.points)))
    return expr if expr is not None else F.lit(None).cast("int")


def total_score(parts: list[Column]) -> Column:
    """Sum of per-feature points; null when any part is null."""
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("int")


def raw_total(card: pd.DataFrame, features: list[str]) -> Column:
    """Score of a raw row: its points by range, 0 for a value in no bin."""
    return total_score([points_from_raw(card, f) for f in features])
