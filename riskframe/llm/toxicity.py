"""Toxicity scores from averaged subword vectors and a linear softmax.

A word's vector is the mean over its letter sequences (of 3 to 6 bytes, word
ends included), a text's vector the mean over its words, so a misspelt insult
still shares most of its vector with the right spelling. Vectors and output
weights are trained together. Only sequences whose documents differ clearly
between the two labels get a vector; all others stay at zero, which keeps the
model from learning single documents by heart.

A null or empty text has the vector zero and gets the score of the intercept.
Repeated rows are scored alike. Labels that are null or contradict each other
are left out; without labels of both kinds every text gets their smoothed
share, one half if there are none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.samples import labelled_sample
from riskframe.llm.words import id_and_text, mix, slices, split_terms

SIZES = range(3, 7)
BUCKETS = 1 << 20
#: Bytes of texts, and of different words, that are taken apart at a time; each letter takes part in several sequences.
TEXT_BYTES, WORD_BYTES = 1 << 20, 1 << 18


def letter_sequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(word, bucket)`` for every letter sequence of every word."""
    marked = pc.binary_join_element_wise("<", words, ">", "").cast(pa.large_binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[: len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(np.uint64)
    owner, left = np.repeat(np.arange(len(marked)), np.diff(offsets)), np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    found, code = [], np.zeros(len(data), np.uint64)
    for size in range(1, SIZES[-1] + 1):
        # The code of the bytes from each place on; one byte joins in each round.
        code = code[: max(0, len(data) - size + 1)] * np.uint64(257) + data[size - 1 :] + np.uint64(1)
        if size in SIZES:
            whole = left[: len(code)] >= size
            found.append((owner[: len(code)][whole], mix(code[whole]) % np.uint64(BUCKETS)))
    return np.concatenate([w for w, _ in found]), np.concatenate([b for _, b in found]).astype(np.int64)


def dictionary_parts(words: pa.Array, size: int = WORD_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes, each with the place of its first word; one word at least."""
    ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield start, words.slice(start, stop - start)
        start = stop


def text_shares(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, bucket, share)``: the share of each chosen bucket in a text's vector. ``chosen`` marks buckets."""
    terms = split_terms(texts)
    coded = pc.dictionary_encode(terms.flatten())
    row, word = pc.list_parent_indices(terms).to_numpy(), coded.indices.to_numpy()
    real = pc.binary_length(coded.dictionary).to_numpy()[word] > 0
    row, word = row[real], word[real]
    size = np.bincount(row, minlength=len(texts))
    # Each word of a text once, in order of words.
    pair, times = np.unique(word.astype(np.int64) * len(texts) + row, return_counts=True)
    word, row = pair // max(1, len(texts)), pair % max(1, len(texts))
    keys, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
    for start, words in dictionary_parts(coded.dictionary):
        owner, bucket = letter_sequences(words)
        parts = np.bincount(owner, minlength=len(words))
        order = np.flatnonzero(chosen[bucket])
        order = order[np.argsort(owner[order], kind="stable")]
        owner, bucket = owner[order], bucket[order]
        a, b = np.searchsorted(word, [start, start + len(words)])
        here = word[a:b] - start
        first = np.searchsorted(owner, here, "left")
        hits = np.searchsorted(owner, here, "right") - first
        at = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits - first, hits)
        weight = times[a:b] / (size[row[a:b]] * np.maximum(1, parts[here]))
        key, group = np.unique(np.repeat(row[a:b], hits) * BUCKETS + bucket[at], return_inverse=True)
        keys.append(key)
        sums.append(np.bincount(group, np.repeat(weight, hits), len(key)))
    key, group = np.unique(np.concatenate(keys), return_inverse=True)
    return key // BUCKETS, key % BUCKETS, np.bincount(group, np.concatenate(sums), len(key))


@dataclass
class SubwordModel:
    """Vectors of the chosen buckets, output weights for both classes, and intercepts."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def margins(self) -> np.ndarray:
        """What a whole text of one bucket's sequence adds to the margin between the classes."""
        out = np.zeros(BUCKETS)
        out[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        return out


def telling_buckets(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int, least: float = 12.0) -> np.ndarray:
    """Buckets whose share of documents differs between the labels, by the likelihood ratio statistic."""

    def fit(k: np.ndarray, n: int) -> np.ndarray:
        p = np.clip(k / n, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    ratio = 2 * (fit(clean, n_clean) + fit(toxic, n_toxic) - fit(clean + toxic, n_clean + n_toxic))
    return np.flatnonzero(ratio >= least)


def train(
    shares: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, buckets: np.ndarray, width: int = 8, rounds: int = 10, rate: float = 0.3
) -> SubwordModel:
    """Fit vectors and output weights together, one document a step, with steps that shrink by each weight's past slopes.

    ``shares`` has each document's places in ``buckets`` and their shares.
    """
    draw = np.random.default_rng(0)
    vectors, output, intercept = draw.uniform(-1, 1, (len(buckets), width)) / width, np.zeros((width, 2)), np.zeros(2)
    past_v, past_o, past_i = np.full(len(buckets), 1e-4), np.full((width, 2), 1e-4), np.full(2, 1e-4)
    for _ in range(rounds):
        for i in draw.permutation(len(y)):
            at, share = shares[i]
            # Telling words are rare, so shares are taken in percent.
            text = 100 * share @ vectors[at]
            score = text @ output + intercept
            miss = np.exp(score - score.max())
            miss /= miss.sum()
            miss[y[i]] -= 1
            back, slope = output @ miss, np.outer(text, miss)
            past_o += slope**2
            past_i += miss**2
            output -= rate * slope / np.sqrt(past_o)
            intercept -= rate * miss / np.sqrt(past_i)
            past_v[at] += (100 * share) ** 2 * np.mean(back**2)
            vectors[at] -= (rate * 100 * share / np.sqrt(past_v[at]))[:, None] * back
    return SubwordModel(buckets, 100 * vectors, output, intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 12_000) -> SubwordModel:
    """Fit on at most ``rows`` labelled documents, drawn by hash."""
    known = labelled_sample(docs, labels, label, rows, ["text"]).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("y").cast("int").alias("y"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, found = np.ones(BUCKETS, dtype=bool), np.zeros((2, BUCKETS), dtype=np.int64)
        for part in slices(batches, size=TEXT_BYTES):
            row, bucket, _ = text_shares(part["text"].combine_chunks(), every)
            toxic = part["y"].to_numpy()[row]
            for value in (0, 1):
                found[value] += np.bincount(bucket[toxic == value], minlength=BUCKETS)
        value, bucket = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(bucket), pa.array(found[value, bucket])], names=["y", "bucket", "n"])

    sizes = np.zeros(2, dtype=np.int64)
    for r in known.groupBy("y").count().collect():
        sizes[r["y"]] = r["count"]
    if not sizes.all():
        return SubwordModel(np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2)), np.log(sizes + 1.0))
    # One row a bucket and label at most.
    seen = known.mapInArrow(counted, "y long, bucket long, n long").groupBy("y", "bucket").agg(F.sum("n").alias("n")).toPandas()
    clean, toxic = (np.bincount(part["bucket"], part["n"], BUCKETS) for part in (seen[seen["y"] == 0], seen[seen["y"] == 1]))
    buckets = telling_buckets(clean, toxic, *sizes.tolist())

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_ones = np.zeros(BUCKETS, dtype=bool)
        known_ones[buckets] = True
        for part in slices(batches, size=TEXT_BYTES):
            row, bucket, share = text_shares(part["text"].combine_chunks(), known_ones)
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            places, values = pa.array(np.searchsorted(buckets, bucket)), pa.array(share)
            lists = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (places, values)]
            yield pa.RecordBatch.from_arrays([*(part[c].combine_chunks() for c in ("doc_id", "y")), *lists], names=["doc_id", "y", "places", "shares"])

    drawn = known.mapInArrow(chosen, "doc_id long, y int, places array<long>, shares array<double>").toPandas().sort_values("doc_id", kind="stable")
    return train([(np.array(a, dtype=int), np.array(b, dtype=float)) for a, b in zip(drawn["places"], drawn["shares"], strict=True)], drawn["y"].to_numpy(), buckets)


def score_toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every document; a higher score is more likely toxic."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins, lead = model.margins(), model.intercept[1] - model.intercept[0]
        for part in slices(batches, size=TEXT_BYTES):
            terms = split_terms(part["text"].combine_chunks())
            coded = pc.dictionary_encode(terms.flatten())
            of_word = np.zeros(len(coded.dictionary))
            for start, words in dictionary_parts(coded.dictionary):
                owner, bucket = letter_sequences(words)
                n = len(words)
                of_word[start : start + n] = np.bincount(owner, margins[bucket], n) / np.maximum(1, np.bincount(owner, minlength=n))
            real = pc.binary_length(coded.dictionary).to_numpy() > 0
            row, word = pc.list_parent_indices(terms).to_numpy(), coded.indices.to_numpy()
            total, size = (np.bincount(row, x[word], part.num_rows) for x in (of_word * real, real))
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(1, size) + lead, -30, 30)))
            yield pa.RecordBatch.from_arrays([part["doc_id"].combine_chunks(), pa.array(score)], names=["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).na.fill("", ["text"]).mapInArrow(scored, "doc_id long, score double")
