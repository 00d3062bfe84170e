"""Quality rules with a sequence labelling of lines as content or boilerplate.

Simple counts reject documents that are too short or repeat themselves. For
the rest a linear-chain conditional random field labels each line, Viterbi
decoding finds the likeliest labels, and the share of characters in content
lines decides. The field is fitted on labelled documents, whose lines all take
the label of their document.

Words are runs of characters other than ASCII white space. A null text has no
words and is rejected by the counts. Repeated rows are judged alike, and an empty
table gives an empty result. Without labels of both values every line counts as
content, so that only the counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskframe.llm.samples import labelled_sample
from riskframe.llm.words import as_bytes, id_and_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
FEATURES = 9


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window whose words occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    word = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    code = word[:n]
    for k in range(1, window):
        _, code = np.unique(code * len(seen) + word[k : n + k], return_inverse=True)
    again = np.bincount(code)[code] > 1
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[:n] += again
    edge[window:] -= again
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    text = text or ""
    words = as_bytes(text).split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len({*lines}), repeated_words(words),
    )


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: what it is made of, and whether it was there before."""
    out, seen = np.zeros((len(lines), FEATURES)), set()
    for row, x in zip(out, lines, strict=True):
        n = max(1, len(x))
        symbols = sum(map(x.count, SYMBOLS)) / n
        capitals = sum(map(str.isupper, x)) / n if x.isupper() or "!!" in x else 0.0
        row[:] = (1, len(x) > 0, len(x) > 40, min(1, 8 * symbols), symbols > 0.03, capitals, min(1, 20 * x.count("!!") / n), x.endswith((".", "!", "?")), x in seen)
        seen.add(x)
    return out


@dataclass
class LineField:
    """Weights of a two-label chain: ``emit`` favours content, ``move[a, b]`` scores a step from label a to b."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Likeliest labels by Viterbi decoding; true is content."""
        (stay0, up), (down, stay1) = self.move.tolist()
        lead, came = 0.0, []
        for k, e in enumerate((features @ self.emit).tolist()):
            if k:
                to1, to0 = lead + stay1 >= up, lead + down >= stay0
                came.append((to0, to1))
                lead = (lead + stay1 if to1 else up) - (lead + down if to0 else stay0)
            lead += e
        label, out = lead >= 0, []
        for to in reversed(came):
            out.append(label)
            label = to[label]
        return np.array([*reversed([*out, label])], dtype=bool)


def fit_field(sequences: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.3, ridge: float = 1e-3) -> LineField:
    """Maximise the conditional likelihood of the labels by gradient steps, all chains side by side."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    sizes = np.array([len(sequences[i]) for i in order])
    steps_long = int(sizes[0])
    x = [np.array([sequences[i][t] for i in order[: np.searchsorted(-sizes, -t, "left")]]) for t in range(steps_long)]
    y, rows = labels[order].astype(int), sizes.sum()
    emit, move = np.zeros(FEATURES), np.zeros((2, 2))
    speed_e, speed_m = np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(steps):
        scores = [np.column_stack([np.zeros(len(f)), f @ emit]) for f in x]
        ahead = [scores[0]]
        for s in scores[1:]:
            ahead.append(s + np.logaddexp.reduce(ahead[-1][: len(s), :, None] + move, axis=1))
        slope_e, slope_m = np.zeros(FEATURES), np.zeros((2, 2))
        behind = np.zeros((len(y), 2))
        total = np.zeros(len(y))
        for t in range(steps_long - 1, -1, -1):
            n, longer = len(x[t]), len(x[t + 1]) if t + 1 < steps_long else 0
            if longer:
                pair = ahead[t][:longer, :, None] + move + (scores[t + 1] + behind[:longer])[:, None, :]
                behind[:longer] = np.logaddexp.reduce(move + (scores[t + 1] + behind[:longer])[:, None, :], axis=2)
                slope_m -= np.exp(pair - total[:longer, None, None]).sum(axis=0)
                np.add.at(slope_m, (y[:longer], y[:longer]), 1)
            total[longer:n] = np.logaddexp.reduce(ahead[t][longer:], axis=1)
            p = np.exp(ahead[t][:, 1] + behind[:n, 1] - total[:n])
            slope_e += x[t].T @ (y[:n] - p)
        speed_e = 0.9 * speed_e + slope_e / rows - ridge * emit
        speed_m = 0.9 * speed_m + slope_m / rows - ridge * move
        emit, move = emit + rate * speed_e, move + rate * speed_m
    return LineField(emit, move)


def fit_lines(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 3000) -> LineField:
    """Fit on at most ``rows`` labelled documents, drawn by hash; both label values weigh the same."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            f = [line_features((t or "").split("\n")) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "y": b["y"], "lines": [x.astype("<f4").tobytes() for x in f]})

    known = labelled_sample(docs, labels, label, rows, ["text"])
    found = known.mapInPandas(seen, "doc_id long, y double, lines binary").toPandas().sort_values("doc_id", kind="stable")
    y = found["y"].to_numpy()
    if len({*y}) < 2:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    lines = [np.frombuffer(x, "<f4").reshape(-1, FEATURES).astype(float) for x in found["lines"]]
    least = min(np.sum(y == 0), np.sum(y == 1))
    even = np.sort(np.concatenate([np.flatnonzero(y == v)[: 2 * least] for v in (0, 1)]))
    return fit_field([lines[i] for i in even], y[even])


def rule_report(
    docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text",
    least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5,
) -> DataFrame:
    """Counts, content share and verdict for every document.

    ``most_repeated`` is the largest percentage of repeated words allowed, and
    ``least_content`` the smallest share of characters in content lines.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].astype("Int64"), b["text"], strict=True):
                found = counts(text)
                lines = (text or "").split("\n")
                size = np.array([len(x) for x in lines])
                share = float(size[field.decode(line_features(lines))].sum() / max(1, size.sum()))
                failed = found[0] < least_words or 100 * found[4] > most_repeated * found[0]
                rows.append((doc_id, *found, failed, share, not failed and share >= least_content))
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64"})

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
    kinds = ["long"] * 6 + ["boolean", "double", "boolean"]
    return id_and_text(docs, id_col, text_col).mapInPandas(judged, ", ".join(map(" ".join, zip(names, kinds, strict=True))))
