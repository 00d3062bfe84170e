"""Removal of long passages that already occur earlier in the corpus.

A text is a sequence of symbols (bytes or words), and a window is a fixed
number of them in a row. Each window has an anchor: the smallest hash of the
short runs of symbols in it. Equal windows have equal anchors, and neighbouring
windows mostly share one, so they travel together as one string.

1. Texts are dealt into blocks of bounded size. Each block reports its distinct
   anchors, and learns which of them occur more than once in the corpus.
2. Strings around those anchors go to the bucket of their anchor. A string that
   repeats within a block travels once, for its first place.
3. In a bucket, a judge finds for every window whether it also starts earlier.
4. Verdicts return to the blocks, where the windows' symbols are removed.

An anchor that occurs more than ``crowd`` times doesn't bring its strings to
one bucket. They are cut into single windows, dealt by their own content, so
that equal ones merge in each block and a bucket gets one row of each.

A null text is empty. A null id comes before all others. Rows that share an id
count as one document, in the order of their texts' hashes.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.line_runs import NO_ID
from riskframe.llm.words import mix

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that give way to its place in the text.
PLACE = np.uint64(20)
BLOCK_BYTES = 12_000_000
#: Verdict on a string that stands earlier elsewhere, so that all its windows repeat.
ALL = b"all"
_PIECES = "target long, block long, item array<int>, anchor array<long>, place array<long>, start array<long>, width array<int>, text array<binary>"
_VERDICTS = "block long, item array<int>, place array<long>, start array<long>, width array<int>, later array<binary>"


class Symbols(ABC):
    """How a text divides into symbols, and how a bucket judges its windows."""

    window: int
    anchor: int
    #: Whether a window counts as repeated when it started earlier in the same document.
    within: bool

    @abstractmethod
    def parts(self, raw: bytes) -> Sequence:
        """The symbols of a text."""

    @abstractmethod
    def values(self, parts: Sequence) -> np.ndarray:
        """A number for each symbol that equal symbols share."""

    @abstractmethod
    def join(self, runs: list[Sequence]) -> bytes:
        """Runs of symbols back as one string."""

    @abstractmethod
    def later(self, texts: list[bytes], anchors: np.ndarray, place: np.ndarray, start: np.ndarray) -> list[bytes]:
        """For distinct strings, a byte per window: 1 if it also starts earlier than at the given place."""

    def copies(self, place: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which places of a string come after its first one, so that all its windows are repeats."""
        return (place > place[first]) | self.within & (np.arange(len(place)) != first)


def _slid(values: np.ndarray, width: int, merge) -> np.ndarray:
    """``merge`` over every ``width`` neighbours, by doubling; merge(left, right, length of right)."""
    done, size, power, length = None, 0, values, 1
    while True:
        if width & length:
            rest = power[size:]
            done, size = rest if done is None else merge(done[: len(rest)], rest, length), size + length
            if size == width:
                return done
        power, length = merge(power[:-length], power[length:], length), 2 * length


def anchors(values: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, places) of each run of windows with one anchor.

    A run has a bounded length. ``places`` is above 1 if the anchor stands at
    several places in the run, whose windows may then repeat each other.
    """
    n = len(values) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def hashed(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        return a * np.uint64(pow(int(BASE), length, 1 << 64)) + b

    def least(a: np.ndarray, b: np.ndarray, _: int) -> np.ndarray:
        return np.minimum(a, b)

    # The low bits hold the place, so that of equal hashes the first one wins.
    span = window - size + 1
    grams = mix(_slid(values, size, hashed))
    grams = (grams >> PLACE << PLACE) | (np.arange(len(grams), dtype=np.uint64) & (np.uint64(1) << PLACE) - np.uint64(1))
    lowest = _slid(grams, span, least)
    moved = np.concatenate([[0], np.cumsum(lowest[1:] != lowest[:-1])])
    lowest >>= PLACE
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.append(first[1:], n) - 1
    places = 1 + moved[last] - moved[first] + (first >> int(PLACE) != last + span >> int(PLACE))
    length = last - first + 1
    if (length > span).any():  # one anchor again and again, as in a text that repeats itself
        parts = -(-length // span)
        first = np.repeat(first, parts) + span * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        places = np.repeat(places, parts)
    return lowest[first], first, places


def remove_repeats(docs: DataFrame, symbols: Symbols, id_col: str = "doc_id", text_col: str = "text", crowd: int = 50_000) -> DataFrame:
    """``(doc_id, n_symbols, n_removed, n_spans, kept)``; ``kept`` holds the remaining symbols joined, as bytes."""
    window, size = symbols.window, symbols.anchor
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(8, math.ceil(total / BLOCK_BYTES))
    place = F.coalesce("doc_id", F.lit(NO_ID))
    dealt = texts.select("*", F.pmod(F.xxhash64(place), F.lit(blocks)).alias("block")).repartition(blocks, "block")

    def ordered(b: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray, pd.DataFrame]:
        """Texts in order of id, their ids, and where each starts within its document."""
        ids = b["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        order = np.argsort(ids, kind="stable")
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort(([crc32(t) for t in b["text"]], ids))
        ids, raw = ids[order], [*b["text"].to_numpy()[order]]
        after = np.cumsum([0] + [len(t) for t in raw])[:-1]
        return raw, ids, after - after[np.searchsorted(ids, ids)], b.iloc[order]

    def report(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
        found = [anchors(symbols.values(symbols.parts(t)), window, size)[::2] for t in b["text"]]
        unique, at = np.unique(np.concatenate([a for a, _ in found]), return_inverse=True)
        times = np.bincount(at, np.concatenate([n for _, n in found]), minlength=len(unique))
        bucket = mix(unique) % np.uint64(blocks)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(blocks + 1))
        rows = [
            (k, key[0], unique[order[i:j]].tobytes(), np.minimum(times[order[i:j]], 1 << 30).astype("<u4").tobytes())
            for k, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i
        ]
        return pd.DataFrame(rows, columns=["bucket", "block", "anchors", "times"])

    def shared(b: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(x, "<u8") for x in b["anchors"]]
        unique, at = np.unique(np.concatenate(each), return_inverse=True)
        total = np.bincount(at, np.concatenate([np.frombuffer(x, "<u4") for x in b["times"]]))[at]
        rows, i = [], 0
        for block, x in zip(b["block"], each, strict=True):
            n, i = total[i : i + len(x)], i + len(x)
            rows.append((block, x[n > 1].tobytes(), x[n > crowd].tobytes()))
        return pd.DataFrame(rows, columns=["block", "again", "crowded"])

    def cut(key: tuple, b: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        columns = ["target", "block", "item", "anchor", "place", "start", "width", "text"]
        again = np.sort(np.frombuffer(b"".join(known["again"]), "<u8"))
        crowded = {*np.frombuffer(b"".join(known["crowded"]), "<u8").tolist()}
        if not len(again) or not len(b):
            return pd.DataFrame(columns=columns)
        items: dict[tuple[int, bytes], int] = {}
        members: list[tuple[int, int, int, int]] = []
        raw, ids, shift, _ = ordered(b)
        for row, t in enumerate(raw):
            parts = symbols.parts(t)
            values = symbols.values(parts)
            anchor, first, _ = anchors(values, window, size)
            last = np.append(first[1:], max(0, len(values) - window + 1)) - 1
            hit = np.flatnonzero(again[np.minimum(np.searchsorted(again, anchor), len(again) - 1)] == anchor)
            for a, i, j in zip(anchor[hit].tolist(), first[hit].tolist(), last[hit].tolist(), strict=True):
                if crowded and a in crowded:
                    for k in range(i, j + 1):
                        text = symbols.join([parts[k : k + window]])
                        own = crc32(text) << 20 | crc32(text[::-1]) >> 12
                        members.append((items.setdefault((own, text), len(items)), row, k, 1))
                else:
                    text = symbols.join([parts[i : j + window]])
                    members.append((items.setdefault((a, text), len(items)), row, i, j - i + 1))
        at, row, start, width = np.array(members, dtype=np.int64).reshape(-1, 4).T
        once = np.unique(at, return_index=True)[1]
        first = np.column_stack([ids[row[once]], start[once] + shift[row[once]]])
        anchor = np.array([a for a, _ in items], dtype=np.uint64)
        text = np.array([t for _, t in items], dtype=object)
        bucket = (mix(anchor) >> np.uint64(8)) % np.uint64(blocks)
        none = np.zeros(0, np.int64)
        rows = [
            (int(k), key[0], x, anchor[x].view(np.int64), first[x, 0], first[x, 1], none, text[x])
            for k in np.unique(bucket) for x in (np.flatnonzero(bucket == k),)
        ]
        rows.append((blocks + key[0], key[0], at, none, row, start, width, []))
        return pd.DataFrame(rows, columns=columns)

    def judge(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "item", "place", "start", "width", "later"]
        if key[0] >= blocks:  # where a block's strings stand goes straight back to the block
            return b[columns[:-1]].assign(later=[[]] * len(b))
        items: dict[tuple[int, bytes], int] = {}
        each = [
            np.array([items.setdefault(x, len(items)) for x in zip(a, t, strict=True)], dtype=np.int64) for a, t in zip(b["anchor"], b["text"], strict=True)
        ]
        item, place, start = np.concatenate(each), np.concatenate([*b["place"]]), np.concatenate([*b["start"]])
        order = np.lexsort((start, place, item))
        own = order[np.searchsorted(item[order], np.arange(len(items)))]
        keys = np.array([a for a, _ in items], dtype=np.int64)
        found = symbols.later([t for _, t in items], keys, place[own], start[own])
        copy = symbols.copies(place, own[item])
        rows, i = [], 0
        for block, local, here in zip(b["block"], b["item"], each, strict=True):
            whole, i = copy[i : i + len(here)].tolist(), i + len(here)
            rows.append((block, local, [], [], [], [ALL if c else found[x] for x, c in zip(here.tolist(), whole, strict=True)]))
        return pd.DataFrame(rows, columns=columns)

    def removed(key: tuple, b: pd.DataFrame, verdicts: pd.DataFrame) -> pd.DataFrame:
        later: dict[int, bytes] = {}
        where = [np.zeros((4, 0), np.int64)]
        for item, row, start, width, flags in zip(*(verdicts[c] for c in ("item", "place", "start", "width", "later")), strict=True):
            if len(flags):
                later.update(zip(item.tolist(), flags, strict=True))
            else:
                where.append(np.array([item, row, start, width], dtype=np.int64))
        raw, ids, _, b = ordered(b)
        where = np.hstack(where)
        item, row, start, width = where[:, np.argsort(where[0], kind="stable")]
        flags = [*map(later.__getitem__, item.tolist())]
        whole = symbols.copies(ids[row], np.searchsorted(item, item)) | np.fromiter((f == ALL for f in flags), bool, len(flags))
        # Runs of repeated windows: whole strings, and stretches of flags laid end to end with a gap between strings.
        part = np.flatnonzero(~whole)
        laid = np.frombuffer(b"\0".join([b"", *(flags[k] for k in part.tolist()), b""]), np.uint8)
        begins = np.cumsum(width[part] + 1) - width[part]
        x, y = np.flatnonzero(np.diff(laid)).reshape(-1, 2).T + 1
        of = np.searchsorted(begins, x, "right") - 1
        runs = np.column_stack([
            np.concatenate([row[whole], row[part[of]]]),
            np.concatenate([start[whole], start[part[of]] + x - begins[of]]),
            np.concatenate([start[whole] + width[whole], start[part[of]] + y - begins[of]]) + window - 1,
        ])
        runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
        # Runs that touch make one span. The row's number in the high bits keeps documents apart.
        high = runs[:, 0] << 40
        end = np.maximum.accumulate(high + runs[:, 2]) if len(runs) else high
        new = np.flatnonzero(np.diff((high + runs[:, 1] > np.append(-1, end[:-1])[: len(runs)]).cumsum(), prepend=0))
        spans: dict[int, list[tuple[int, int]]] = {}
        last = np.append(new[1:], len(runs)) - 1
        for r, i, j in zip(runs[new, 0].tolist(), runs[new, 1].tolist(), (end[last] - high[last]).tolist() if len(new) else [], strict=True):
            spans.setdefault(r, []).append((i, j))
        rows = []
        for r, (doc_id, t) in enumerate(zip(b["doc_id"].astype("Int64"), raw, strict=True)):
            parts, gone = symbols.parts(t), spans.get(r, [])
            stays = zip([0, *(j for _, j in gone)], [*(i for i, _ in gone), len(parts)], strict=True)
            rows.append((doc_id, len(parts), sum(j - i for i, j in gone), len(gone), symbols.join([parts[i:j] for i, j in stays])))
        return pd.DataFrame(rows, columns=["doc_id", "n_symbols", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    reports = dealt.groupBy("block").applyInPandas(report, "bucket long, block long, anchors binary, times binary")
    again = reports.groupBy("bucket").applyInPandas(shared, "block long, again binary, crowded binary")
    pieces = dealt.groupBy("block").cogroup(again.repartition(blocks, "block").groupBy("block")).applyInPandas(cut, _PIECES)
    verdicts = pieces.groupBy("target").applyInPandas(judge, _VERDICTS)
    return dealt.groupBy("block").cogroup(verdicts.repartition(blocks, "block").groupBy("block")).applyInPandas(
        removed, "doc_id long, n_symbols long, n_removed long, n_spans long, kept binary"
    )
