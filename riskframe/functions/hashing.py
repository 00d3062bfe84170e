"""A portable, partition-independent hash for splits, folds and samples.

``h(salt, key)`` is the integer value of the first eight hex digits of
``md5(salt + ':' + key)``. It depends only on the salt and the key, never on
row order or partitioning, so a split or sample is reproducible on any
cluster and in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_digest(salt: str | Column, key: str | Column) -> Column:
    """md5 of ``salt:key`` as hex digits, which sort as ``portable_hash`` does."""
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(salt_col, F.lit(":"), key_col.cast("string")))


def portable_hash(salt: str | Column, key: str | Column) -> Column:
    """Integer in [0, 2**32) from md5 of ``salt:key``."""
    return F.conv(F.substring(portable_digest(salt, key), 1, 8), 16, 10).cast("bigint")


def hash_split(salt: str, key: str | Column, test_percent: int) -> Column:
    """'test' when h(salt, key) % 100 < test_percent, else 'train'."""
    return F.when(portable_hash(salt, key) % 100 < test_percent, F.lit("test")).otherwise(
        F.lit("train")
    )
