"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint sets each of its 64 bits by the majority of the hashes of a
document's word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits. A pair that close agrees on at least three
of ``max_bits + 3`` blocks, so pairs are looked for only among fingerprints
that agree on three blocks, and then verified by their distance.

A null or blank text has fingerprint zero and links like any other. Repeated
ids each keep their row. Documents with a null id link others too, but a group's
smallest id is null only if all its ids are. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import cut_lineage
from riskframe.llm.components import smallest_reachable
from riskframe.llm.words import as_bytes, id_and_text

SEED = 42
#: Groups above this size are divided again by three more blocks.
CROWDED = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text, as an unsigned 64-bit integer."""
    words = as_bytes(text).lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - shingle]]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at + shingle - 1 :], strict=False)
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` per document; ``bits`` holds the fingerprint as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bits = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    return id_and_text(docs, id_col, text_col).mapInPandas(hashed, "doc_id long, bits long")


def _masks(fixed: int, blocks: int) -> list[int]:
    """Masks of three blocks each, over the bits that ``fixed`` leaves free."""
    free = [i for i in range(64) if not fixed >> i & 1]
    parts = [sum(1 << i for i in part) for part in np.array_split(np.array(free, dtype=object), blocks)]
    return [fixed | a | b | c for a, b, c in combinations(parts, 3)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint in ``bits``. Within a group
    that agrees on a key, only a spanning forest of its close pairs is returned,
    never all pairs. A group above ``CROWDED`` is keyed again by three more
    blocks of its free bits, which leaves at most a few bits open and so bounds
    the size of any group.
    """
    blocks = max_bits + 3
    first = _masks(0, blocks)
    one = F.array(*[F.lit(_signed(m)) for m in first])
    keyed = prints.select("bits", F.explode(one).alias("mask")).withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["mask", "key"])
    finer = F.create_map(*[x for m in first for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in _masks(m, blocks)]))])
    keys = F.when(F.col("n") <= CROWDED, F.array("mask")).otherwise(finer[F.col("mask")])
    groups = (
        shared.select("bits", F.explode(keys).alias("mask"))
        .groupBy("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("key"))
        .agg(F.collect_list("bits").alias("members"))
        .where("size(members) > 1")
        .select("members")
    )

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [pair for members in b["members"] for pair in forest(np.asarray(members), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(close, "a long, b long").distinct()


def forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs within ``max_bits``, found breadth first."""
    if len(members) == 2:
        a, b = int(members[0]), int(members[1])
        return [(a, b)] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits else []
    left, out, queue = np.sort(members).view(np.uint64), [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        if near.any():
            found = left[near]
            out += [(int(at.view(np.int64)), int(x)) for x in found.view(np.int64)]
            queue += list(found)
            left = left[~near]
    return out


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id reachable over links, itself included.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    close = links(firsts.select("bits"), max_bits)
    reach = smallest_reachable(close)
    grouped = firsts.join(reach, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("group"))
    known = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("bits", "component_id")
    return prints.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
