"""Quality classifier by co-training a content view and a page view.

The content view sees the characters of a text and the length and variety of its
words; the page view sees its language, source, length and line layout. Both start from the
labelled documents. In each round every view labels the unlabelled documents
that it is sure of, and the other view learns from them. A last calibrated
model on a held-out part of the labels combines the two scores.

A null text is scored like an empty one; null metadata counts as its own value.
Repeated rows are scored alike, and an empty table gives an empty result.
Labels that are null or contradict each other are left out. With too few labels
to fit and calibrate both values, every document gets the smoothed share of good
labels as its score: one half, and so kept, if there are none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.linear import Logistic, constant, fit_logistic
from riskframe.llm.samples import labelled_sample
from riskframe.llm.words import as_bytes

LANGS, SOURCES = 8, 16
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|", b"<>{}[]\\/=_@^~`", b"!?", b".", b",;:", b"\"'()-+"]
_GROUP = np.zeros((256, len(_GROUPS)))
for _k, _chars in enumerate(_GROUPS):
    _GROUP[list(_chars), _k] = 1


def content_view(text: str | None) -> list[float]:
    """Shares of character groups, word length and variety of words."""
    raw = as_bytes(text)
    words = raw.split()
    solid = sum(map(len, words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUP
    shares = np.sqrt(counts / max(1, solid))
    n = len(words)
    return [*shares, solid / max(1, n), np.log1p(solid / max(1, n)), len({*words}) / max(1, n) ** 0.9, float(n == 0)]


def page_view(text: str | None, lang: str | None, source: str | None) -> list[float]:
    """Language, source, length and line layout."""
    text = text or ""
    lines = text.count("\n") + 1
    known = [0.0] * (LANGS + SOURCES)
    known[zlib.crc32(repr(lang).encode()) % LANGS] = 1.0
    known[LANGS + zlib.crc32(repr(source).encode()) % SOURCES] = 1.0
    return [np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines), np.log1p(text.count(" ") / lines), *known]


@dataclass
class CoTrained:
    """Two view models and the calibrated model that joins their scores."""

    content: Logistic
    page: Logistic
    joint: Logistic

    def score(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both = np.column_stack([self.content.logit(content), self.page.logit(page)])
        return self.joint.probability(both), self.content.probability(content), self.page.probability(page)


def co_train(
    content: np.ndarray, page: np.ndarray, y: np.ndarray, fold: np.ndarray, rounds: int = 5, sure: float = 0.97, per_round: int = 1000
) -> CoTrained:
    """Fit both views; ``y`` is NaN where unlabelled, ``fold`` marks labels held out for calibration."""
    views = content, page
    train, free = ~np.isnan(y) & ~fold, np.isnan(y)
    given = [np.where(train, y, np.nan) for _ in views]
    models: list[Logistic] = []
    for _ in range(rounds + 1):
        models = []
        for view, target in zip(views, given, strict=True):
            use = ~np.isnan(target)
            # A pseudo-label counts half of a real one.
            models.append(fit_logistic(view[use], target[use], np.where(train[use], 1.0, 0.5)))
        for k, model in enumerate(models):
            p, other = model.probability(views[k]), given[1 - k]
            open_rows = free & np.isnan(other)
            for value, confidence in ((1.0, p), (0.0, 1 - p)):
                found = np.flatnonzero(open_rows & (confidence >= sure))
                other[found[np.argsort(-confidence[found], kind="stable")[:per_round]]] = value
    both = np.column_stack([m.logit(v[fold]) for m, v in zip(models, views, strict=True)])
    return CoTrained(*models, fit_logistic(both, y[fold]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", labelled: int = 6000, unlabelled: int = 6000) -> CoTrained:
    """Fit on at most ``labelled`` labelled and ``unlabelled`` other documents, drawn by hash."""
    marked = labelled_sample(docs, labels, label, labelled, ["text", "lang", "source"])
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    # Bounded by `unlabelled` ids. Some of them may have a label; here they count as unlabelled.
    drawn = ids.orderBy(F.xxhash64("doc_id", F.lit("unlabelled")), "doc_id").limit(unlabelled)
    other = docs.join(F.broadcast(drawn.distinct()), "doc_id", "left_semi").withColumn("y", F.lit(float("nan")))
    columns = ["doc_id", "text", "lang", "source", "y"]

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "y": b["y"], **_views(b)})

    shape = "doc_id long, y double, content array<double>, page array<double>"
    found = marked.select(*columns).union(other.select(*columns)).mapInPandas(seen, shape).toPandas()
    found = found.sort_values(["doc_id", "y"], kind="stable")
    y = found["y"].to_numpy(dtype=float)
    known = ~np.isnan(y)
    fold = known & (np.cumsum(known) % 4 == 0)
    if min(len({*y[known & ~fold]}), len({*y[fold]})) < 2:
        share = (np.nansum(y) + 1) / (known.sum() + 2)
        return CoTrained(constant(len(content_view(None)), share), constant(len(page_view(None, None, None)), share), constant(2, share))
    return co_train(np.array([*found["content"]]), np.array([*found["page"]]), y, fold)


def _views(b: pd.DataFrame) -> dict[str, list]:
    return {
        "content": [content_view(t) for t in b["text"]],
        "page": [page_view(t, lang, source) for t, lang, source in zip(b["text"], b["lang"], b["source"], strict=True)],
    }


def score_quality(docs: DataFrame, model: CoTrained, keep_from: float = 0.5) -> DataFrame:
    """``(doc_id, quality, content_score, page_score, kept)`` for every document."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                v = _views(b)
                p, content, page = model.score(np.array(v["content"]), np.array(v["page"]))
                yield pd.DataFrame(
                    {"doc_id": b["doc_id"].astype("Int64"), "quality": p, "content_score": content, "page_score": page, "kept": p >= keep_from}
                )

    shape = "doc_id long, quality double, content_score double, page_score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source").mapInPandas(scored, shape)


def keep_good(docs: DataFrame, model: CoTrained, keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the model accepts, unchanged."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                v = _views(b.select(["text", "lang", "source"]).to_pandas())
                yield b.filter(pa.array(model.score(np.array(v["content"]), np.array(v["page"]))[0] >= keep_from))

    return docs.mapInArrow(kept, docs.schema)
