"""Calendar parts of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def utc_trunc(spark: SparkSession, unit: str, ts: str | Column) -> Column:
    """First instant of the UTC calendar ``unit`` (e.g. 'month') holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    tz = _tz(spark)
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.date_trunc(unit, c)
    return F.from_utc_timestamp(F.date_trunc(unit, F.to_utc_timestamp(c, tz)), tz)


def utc_date(spark: SparkSession, ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    tz = _tz(spark)
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, tz))
