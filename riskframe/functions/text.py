"""Normalisation of free-typed codes and categorical text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_code(c: str | Column) -> Column:
    """Trim surrounding white space and upper-case; null stays null."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def normalise_text(c: str | Column, missing: str | None = None) -> Column:
    """Trim, lower-case and collapse inner runs of white space to one space.

    With ``missing`` given, a null becomes that literal value.
    """
    out = F.regexp_replace(F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", "")), r"\s+", " ")
    if missing is not None:
        out = F.coalesce(out, F.lit(missing))
    return out
