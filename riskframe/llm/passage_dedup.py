"""Removal of repeated word passages by counting packed runs of windows.

Neighbouring windows that share a minimiser travel to its bucket as one packed
string, and sorting the windows of a bucket counts them exactly.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm.repeats import Symbols, remove_repeats
from riskframe.llm.words import mix

#: Words whose windows are sorted together.
TOGETHER = 200_000


class WordSymbols(Symbols):
    within = False

    def __init__(self, window: int, anchor: int):
        self.window, self.anchor = window, anchor

    def parts(self, raw: bytes) -> list[bytes]:
        return raw.split()

    def values(self, parts: list[bytes]) -> np.ndarray:
        # Words that share a checksum only bring more strings to a bucket, where words are compared whole.
        return mix(np.fromiter(map(crc32, parts), np.uint64, len(parts)) + np.uint64(1))

    def join(self, runs: list[list[bytes]]) -> bytes:
        return b" ".join([w for run in runs for w in run])

    def later(self, texts: list[bytes], anchors: np.ndarray, place: np.ndarray, start: np.ndarray) -> list[bytes]:
        out = [b""] * len(texts)
        order = np.argsort(anchors, kind="stable").tolist()
        i = 0
        while i < len(order):
            # Equal windows have equal anchors, so strings part between two anchors.
            known: dict[bytes, int] = {}
            words, some, held = [], [], 0
            while i < len(order) and (held < TOGETHER or anchors[order[i]] == anchors[order[i - 1]]):
                words.append(np.array([known.setdefault(w, len(known)) for w in texts[order[i]].split(b" ")], dtype=np.int32))
                some.append(order[i])
                held += len(words[-1])
                i += 1
            windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(w, self.window) for w in words])
            n = [len(w) - self.window + 1 for w in words]
            _, group = np.unique(np.ascontiguousarray(windows).view(f"V{4 * self.window}").ravel(), return_inverse=True)
            at = np.repeat(place[some], n)
            first = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, group, at)
            for k, flags in zip(some, np.split(first[group] < at, np.cumsum(n)[:-1]), strict=True):
                out[k] = flags.tobytes()
        return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Each document without the words of ``window``-word passages that a document with a smaller id holds.

    See :func:`riskframe.llm.repeats.remove_repeats` for the columns and for odd rows.
    """
    return remove_repeats(docs, WordSymbols(window, max(1, window // 6)), id_col, text_col)
