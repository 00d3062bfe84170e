"""Words and byte texts shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text is empty."""
    return text.encode("utf-8", "replace") if text else b""


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, under fixed names."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], text_col: str = "text", size: int = 1 << 23) -> Iterator[pa.Table]:
    """The rows of Arrow batches in tables of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield pa.Table.from_batches([batch.slice(start, stop - start)])
            start = stop


#: What separates terms, which are runs of ASCII letters and non-ASCII characters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Each text's terms with A to Z lower-cased; a gap at either end leaves an empty term there."""
    return pc.split_pattern_regex(pc.ascii_lower(texts), pattern=GAPS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
