"""Search for benchmark items in documents, by latent semantics and then by words.

Documents are cut into passages. Their TF-IDF vectors span a latent space, found
by a distributed randomised singular value decomposition in one pass: each task
multiplies its passages with a random matrix and back, and the sums give the
decomposition. Windows of every document, about as long as an item, are
compared with the item in that space. Each close window is then checked in the
text: the longest common subsequence of words, and whether the item's answer is
there as well.

Words are lower-cased, and ASCII punctuation parts them. A null text has none.
Items without words are never found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import as_bytes, id_and_text, mix

FEATURES, CHUNK = 1 << 14, 1 << 10
GRID = 4
#: Bytes of short texts, and passages of a long one, that are worked on at once.
TOGETHER, LONG = 1 << 17, 1000
#: ASCII letters in lower case; a blank for every other ASCII sign but digits.
_PARTS = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 48 or 57 < b < 97 or 122 < b < 128 else b for b in range(256))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return as_bytes(text).translate(_PARTS).split()


class Words(NamedTuple):
    """Words of a few texts: where each begins and ends in ``raw``, its feature, and each text's end among them."""

    raw: bytes
    start: np.ndarray
    end: np.ndarray
    feature: np.ndarray
    text_ends: np.ndarray


def read_words(texts: list[bytes]) -> Words:
    """Find all words at once; a feature hashes a word's first and last eight bytes and its length."""
    raw = b"".join([b" " * 8, b" ".join(texts).translate(_PARTS), b" " * 8])
    solid = np.frombuffer(raw, np.uint8) != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    eight, size = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)), end - start
    last = np.where(size > 8, eight[end - 8], 0) + size.astype(np.uint64)
    feature = mix((eight[start] & _FIRST_BYTES[np.minimum(size, 8)]) + mix(last)) % np.uint64(FEATURES)
    return Words(raw, start, end, feature.astype(np.int32), np.searchsorted(start, 8 + np.cumsum([len(t) + 1 for t in texts])))


def grouped(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Encoded texts, as many at a time as make up ``TOGETHER`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(as_bytes(text))
        size += len(held[-1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def passages(texts: Iterable[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word feature, passage number, first words) for up to ``LONG`` passages at a time."""
    for group in grouped(texts):
        _, _, _, feature, ends = read_words(group)
        n, begin = len(feature), np.append(0, ends[:-1])
        first = np.flatnonzero((np.arange(n) - np.repeat(begin, ends - begin)) % size == 0)
        for at in range(0, len(first), LONG):
            edges = first[at : at + LONG]
            word = feature[edges[0] : first[at + LONG] if at + LONG < len(first) else n]
            edges = edges - edges[0]
            yield word, np.repeat(np.arange(len(edges), dtype=np.int32), np.diff(edges, append=len(word))), edges


def _test_matrix(rank: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES, rank)).astype(np.float32)


def latent_words(docs: DataFrame, rank: int = 64, passage: int = 48) -> np.ndarray:
    """A latent vector for every word feature, from the passages of all documents.

    With A the passages' TF-IDF matrix, the tasks add up AᵀAΩ for a random Ω of
    a few columns. That sum has a fixed size, whatever the number of documents.
    """
    wide = rank + 8

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        test = _test_matrix(wide)
        total = np.zeros((wide + 2, FEATURES))
        for b in batches:
            for word, row, edges in passages(b["text"], passage):
                found = np.sort(row * np.int32(FEATURES) + word)
                total[wide] += np.bincount(found[np.diff(found, prepend=-1) != 0] % FEATURES, minlength=FEATURES)
                total[wide + 1, 0] += len(edges)
                latent = np.add.reduceat(test[word], edges, axis=0)[row]
                for k in range(wide):
                    total[k] += np.bincount(word, latent[:, k], minlength=FEATURES)
        parts = total.reshape(wide + 2, -1, CHUNK).transpose(1, 0, 2).reshape(-1, (wide + 2) * CHUNK)
        yield pd.DataFrame({"chunk": range(len(parts)), "sums": [*parts]})

    parts = docs.select("text").mapInPandas(sketched, "chunk int, sums array<double>")
    found = parts.groupBy("chunk").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
    total = np.zeros((wide + 2, FEATURES))
    for r in found:
        total[:, r["chunk"] * CHUNK : (r["chunk"] + 1) * CHUNK] = np.array(r["sums"]).reshape(wide + 2, CHUNK)
    idf = np.log((1 + total[wide + 1, 0]) / (1 + total[wide])) + 1
    # AᵀA is about Y (Ωᵀ Y)⁻¹ Yᵀ, whose square root has the singular vectors and values of A.
    y, core = idf[:, None] * total[:wide].T, _test_matrix(wide).astype(float).T @ total[:wide].T
    core = (core + core.T) / 2
    values, vectors = np.linalg.eigh(core)
    sure = values > 1e-9 * max(values.max(), 1e-30)
    u, s, _ = np.linalg.svd(y @ (vectors[:, sure] / np.sqrt(values[sure])), full_matrices=False)
    keep = s[:rank] > 1e-9 * max(s.max(initial=0), 1e-30)
    latent = idf[:, None] * u[:, :rank][:, keep] / s[:rank][keep]
    # Around the mean word, so that passages of one language aren't alike for that alone.
    share = total[wide] / max(1, total[wide].sum())
    return (latent - share @ latent).astype(np.float32)


@dataclass
class Item:
    item_id: int
    words: list[bytes]
    answer: list[bytes]


def common_subsequence(places: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word."""
    all_ones = (1 << size) - 1
    row = all_ones
    for w in words:
        if hit := places.get(w):
            u = row & hit
            row = (row + u | row - u) & all_ones
    return size - row.bit_count()


def _places(words: list[bytes]) -> dict[bytes, int]:
    out: dict[bytes, int] = {}
    for i, w in enumerate(words):
        out[w] = out.get(w, 0) | 1 << i
    return out


class Finder:
    """Looks for items in many texts at once."""

    def __init__(self, items: list[Item], latent: np.ndarray, close: float, least_common: float, least_answer: float):
        self.latent, self.close, self.least_common, self.least_answer = np.vstack([latent, 0 * latent[:1]]), close, least_common, least_answer
        self.items, self.groups = items, {}
        self.places = [(_places(i.words), _places(i.answer)) for i in items]
        for k, item in enumerate(items):
            # Windows of a few lengths serve all items; each is within a sixth of its items' lengths.
            width = GRID * max(1, round(1.35 ** round(np.log(len(item.words)) / np.log(1.35)) / GRID))
            self.groups.setdefault(width, []).append(k)
        self.vectors = {
            width: self._unit(np.array([latent[read_words(items[k].words).feature].sum(axis=0) for k in ks])) for width, ks in self.groups.items()
        }

    @staticmethod
    def _unit(v: np.ndarray) -> np.ndarray:
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-6)

    def find(self, texts: list[bytes]) -> list[tuple]:
        """(text number, item_id, similarity, common, answer) of each item in each text, by its best window."""
        raw, begin, end, feature, ends = read_words(texts)
        n = len(feature)
        if not n:
            return []
        # Windows begin and end at every fourth word; the row behind the last feature is zero.
        feature = np.append(feature, np.full(-n % GRID, FEATURES))
        size = len(feature) // GRID
        sums = np.zeros((size + 1 + max(self.groups) // GRID, self.latent.shape[1]), np.float32)
        np.cumsum(np.add.reduce([self.latent[feature[k::GRID]] for k in range(GRID)]), axis=0, out=sums[1 : size + 1])
        sums[size + 1 :] = sums[size]
        best: dict[tuple[int, int], tuple] = {}
        for width, ks in self.groups.items():
            # A window may reach into the next text; it belongs to the one that holds its middle.
            step, wide = max(1, width // GRID // 3), width // GRID
            window = sums[wide : wide + size : step] - sums[:size:step]
            length = np.sqrt(np.maximum(np.einsum("ij,ij->i", window, window), 1e-12))
            near = window @ self.vectors[width].T
            at = np.flatnonzero(near >= self.close * length[:, None])
            row, item = at // len(ks), at % len(ks)
            start, near = np.arange(0, size, step) * GRID, near.ravel()[at] / length[row]
            text = np.searchsorted(ends, np.minimum(start[row] + width // 2, n - 1), "right")
            first = np.maximum(start[row] - width // 2, np.append(0, ends)[text])
            last = np.minimum(start[row] + 2 * width, ends[text])
            for t, k, i, j, s in zip(text.tolist(), item.tolist(), first.tolist(), last.tolist(), near.tolist(), strict=True):
                if (found := self.check(ks[k], raw[begin[i] : end[j - 1]].split())) and (*found, s) > best.get((t, ks[k]), (0.0, 0.0, 0.0)):
                    best[t, ks[k]] = (*found, s)
        return [(t, self.items[k].item_id, s, common, answer) for (t, k), (common, answer, s) in best.items()]

    def check(self, k: int, words: list[bytes]) -> tuple[float, float] | None:
        """Shares of an item and of its answer that stand in order in some words."""
        item, (all_words, answer) = self.items[k], self.places[k]
        there = {*words}
        size = len(item.words)
        if sum(w in there for w in item.words) < self.least_common * size:
            return None  # no subsequence can be longer
        common = common_subsequence(all_words, size, words) / size
        if common < self.least_common:
            return None
        given = common_subsequence(answer, len(item.answer), words) / len(item.answer)
        return (common, given) if given >= self.least_answer else None


def read_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", answer_col: str | None = None, most: int = 100_000) -> list[Item]:
    """Items of a benchmark, at most ``most``; without an answer column an item's last fifth stands for it."""
    columns = [benchmark[id_col].cast("long"), benchmark[text_col].cast("string"), benchmark[answer_col].cast("string") if answer_col else F.lit(None)]
    rows = benchmark.select(*columns).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the benchmark has more than {most} items; search it in parts")
    out = []
    for item_id, text, answer in rows:
        if words := words_of(text):
            out.append(Item(item_id, words, words_of(answer) or words[-max(3, len(words) // 5) :]))
    return out


def find_leaks(
    docs: DataFrame, items: list[Item], id_col: str = "doc_id", text_col: str = "text",
    close: float = 0.65, least_common: float = 0.6, least_answer: float = 0.5,
) -> DataFrame:
    """``(doc_id, item_id, similarity, common, answer)`` for each item that a document holds."""
    texts = id_and_text(docs, id_col, text_col)
    latent = latent_words(texts) if items else np.zeros((FEATURES, 1), np.float32)
    # Plain tuples: a worker without this package can read them.
    shared = docs.sparkSession.sparkContext.broadcast(([(i.item_id, i.words, i.answer) for i in items], latent))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed, vectors = shared.value
        finder = Finder([Item(*i) for i in listed], vectors, close, least_common, least_answer)
        for b in batches:
            ids = b["doc_id"].astype("Int64")
            at = 0
            for group in grouped(b["text"]):
                rows = [(ids.iloc[at + t], *r) for t, *r in finder.find(group)]
                at += len(group)
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "common", "answer"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return texts.mapInPandas(searched, "doc_id long, item_id long, similarity double, common double, answer double")
