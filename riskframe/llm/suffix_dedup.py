"""Removal of repeated byte passages with a Burrows-Wheeler transform of many strings.

The transform of a bucket's strings is built column by column: each round
inserts the next symbol of every string, from the last to the first, at the
rank that the symbols so far give it. A symbol is a few bytes wide. The finished transform gives the order of
all suffixes and, by doubling the step along it, which neighbours share a
window-long prefix. Each group of such neighbours is one repeated window.

Strings are at most a window and a half long, which bounds the rounds whatever
the length of the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm.repeats import Symbols, remove_repeats

#: Rows of transforms that are built together; their symbols then fit in 16 bits.
TOGETHER = 60_000


def transform(codes: np.ndarray, last: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Burrows-Wheeler transform of a collection of sequences; 0 ends a sequence.

    Sequence ``i`` has ``count[i]`` symbols: the one at ``codes[last[i]]``, and
    before it one at every ``width`` places to the left. Rows are the suffixes
    in order, the empty ones of all sequences first.
    """
    m = len(last)
    rows, next_at, left, at = np.where(count > 0, codes[last], 0).astype(codes.dtype), last, count, np.arange(m)
    at, next_at, left = at[left > 0], next_at[left > 0], left[left > 0]
    while len(at):
        # The newest rows, each with its next symbol before it, move to where all rows sorted by symbol have them.
        order = np.argsort(rows, kind="stable")
        rank = np.empty(len(rows), np.int32)
        rank[order] = np.arange(len(rows), dtype=np.int32)
        at = rank[at] + (m - np.count_nonzero(rows == 0))
        next_at, left = next_at - width, left - 1
        grown = np.empty(len(rows) + len(at), rows.dtype)
        old = np.ones(len(grown), bool)
        old[at] = False
        grown[at], grown[old] = np.where(left > 0, codes[next_at], 0), rows
        rows = grown
        at, next_at, left = at[left > 0], next_at[left > 0], left[left > 0]
    return rows


def window_groups(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, string, offset) of every window; windows are equal exactly if their groups are.

    A symbol is a few bytes at once. Each string therefore enters the
    collection once for every remainder of its length, so that every byte
    starts one suffix, and needs that many times fewer rounds.
    """
    width = next(w for w in (10, 5, 4, 2, 1) if window % w == 0)
    size = np.array([len(t) for t in texts])
    codes, wide, used = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64), 1, range(256)
    while wide < width:
        # The next few codes side by side, numbered again in the same order.
        more = next(k for k in (5, 4, 2) if width // wide % k == 0) if wide == 1 else width // wide
        ahead = np.concatenate([codes, np.zeros(wide * (more - 1), np.int64)])
        codes = sum(ahead[k * wide : k * wide + len(codes)] * len(used) ** (more - 1 - k) for k in range(more))
        used, codes = np.unique(codes, return_inverse=True)
        wide *= more
    codes = (codes + 1).astype(np.min_scalar_type(len(used) + 1))
    ends, cut = np.cumsum(size), np.arange(width)
    count = ((size[:, None] - cut) // width).clip(0).ravel()
    last = (ends[:, None] - cut - width).ravel()
    rows = transform(codes, last, count, width)
    m, n = len(last), len(rows)
    order = np.argsort(rows, kind="stable")
    ended = int(np.count_nonzero(rows == 0))
    # Row of the suffix without its first symbol; an empty suffix stays where it is.
    power = np.arange(n, dtype=np.int32)
    power[m:] = order[ended:]
    # Walk back through each sequence from its empty suffix to learn where a row starts.
    before = np.empty(n, np.int32)
    before[order] = np.arange(m - ended, n + m - ended, dtype=np.int32)
    begins = np.zeros(n, np.int64)
    at, here, left = np.arange(m), last + width, count
    while len(at):
        begins[at] = here
        on = left > 0
        at, here, left = before[at[on]], here[on] - width, left[on] - 1
    # differs[i]: row i doesn't share its first `known` symbols with the row above it.
    first = np.concatenate([np.zeros(m, rows.dtype), rows[order[ended:]]])
    ahead = np.concatenate([[True], first[1:] != first[:-1]])
    ahead[: m + 1] = True
    differs, step, known, length = np.zeros(n, bool), None, 0, 1
    while True:
        group = np.cumsum(ahead, dtype=np.int32)
        if window // width & length:
            moved = group if step is None else group[step]
            differs[1:] |= moved[1:] != moved[:-1]
            step, known = power if step is None else power[step], known + length
        if known == window // width:
            break
        moved = group[power]
        ahead[1:] |= moved[1:] != moved[:-1]
        power, length = power[power], length * 2
    string = np.searchsorted(ends, begins, "right")
    full = m + np.flatnonzero(begins[m:] + window <= ends[string[m:]])
    string = string[full]
    return np.cumsum(differs)[full], string, begins[full] - (ends - size)[string]


class ByteSymbols(Symbols):
    within = True

    def __init__(self, window: int, anchor: int):
        self.window, self.anchor = window, anchor

    def parts(self, raw: bytes) -> bytes:
        return raw

    def values(self, parts: bytes) -> np.ndarray:
        return np.frombuffer(parts, np.uint8).astype(np.uint64) + np.uint64(1)

    def join(self, runs: list[bytes]) -> bytes:
        return b"".join(runs)

    def later(self, texts: list[bytes], anchors: np.ndarray, place: np.ndarray, start: np.ndarray) -> list[bytes]:
        ends = np.cumsum([0] + [len(t) - self.window + 1 for t in texts])
        out = np.zeros(ends[-1], bool)
        order = np.argsort(anchors, kind="stable")
        # Equal windows have equal anchors, so strings part between two anchors.
        edges = np.append(np.flatnonzero(np.diff(anchors[order], prepend=anchors[order[:1]] - 1)), len(order))
        filled, i = np.cumsum([len(texts[k]) for k in order]), 0
        while i < len(order):
            to = np.searchsorted(filled, TOGETHER + (filled[i - 1] if i else 0), "right")
            j = int(edges[max(np.searchsorted(edges, i, "right"), np.searchsorted(edges, to, "right") - 1)])
            some, i = order[i:j], j
            group, string, offset = window_groups([texts[k] for k in some], self.window)
            owner = some[string]
            first = np.lexsort((start[owner] + offset, place[owner], group))
            repeat = first[1:][group[first[1:]] == group[first[:-1]]]
            out[ends[owner[repeat]] + offset[repeat]] = True
        flags = out.tobytes()
        return [flags[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Each document without the bytes of ``window``-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    See :func:`riskframe.llm.repeats.remove_repeats` for the columns and for odd rows.
    """
    return remove_repeats(docs, ByteSymbols(window, max(1, window // 3)), id_col, text_col)
