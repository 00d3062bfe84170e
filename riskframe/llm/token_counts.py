"""Token counts under a unigram vocabulary, by dynamic programming over a trie.

The distinct words of a batch are walked in sorted order, which is a walk
through their trie: what a word shares with the one before keeps its forward
scores, and only the new letters are scored. The score of a prefix is the best
sum of piece scores that spells it. A word's end stores how many pieces that
takes, and a document's count is the sum over its words.

Words are runs of characters other than ASCII white space. A null text has none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from riskframe.llm.words import id_and_text

SPACE = "▁"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 300_000


def piece_scores(model: bytes) -> dict[str, int]:
    """Scores for the pieces of a model file, in thousandths of a natural logarithm.

    A merge-based model ranks its pieces and has no probabilities, so a piece's
    share is taken as inverse to its rank.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    plain.sort(key=lambda i: (-sp.get_score(i), i))
    return {sp.id_to_piece(i): -round(1000 * math.log(rank + 2)) for rank, i in enumerate(plain)}


class TrieCounter:
    """Counts pieces per word; a letter that no piece covers counts as its UTF-8 bytes."""

    def __init__(self, scores: dict[str, int]):
        self.scores = scores
        self.reach = max(map(len, scores), default=1)
        self.by_byte = min(scores.values(), default=0) - 1000
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the counts of new words."""
        scores, reach = self.scores, self.reach
        before, best, count = "", [0], [0]
        for word in sorted(words):
            text = SPACE + word
            shared = 0
            for a, b in zip(before, text, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                width = len(text[end - 1].encode("utf-8", "replace"))
                top, n = best[end - 1] + width * self.by_byte, count[end - 1] + width
                for start in range(max(0, end - reach), end):
                    if (s := scores.get(text[start:end])) is not None:
                        s += best[start]
                        if s > top or s == top and count[start] < n:
                            top, n = s, count[start] + 1
                best.append(top)
                count.append(n)
            self.known[word], before = count[-1], text

    def count(self, words: list[str]) -> int:
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, scores: dict[str, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TrieCounter(shared.value)
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at : at + 1000]
                words = [_words(t) for t in part["text"]]
                if len(trie.known) > REMEMBERED:
                    trie.known.clear()
                trie.learn({w for ws in words for w in ws if w not in trie.known})
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].astype("Int64").array, "n_words": [*map(len, words)], "n_tokens": [*map(trie.count, words)]}
                )

    return id_and_text(docs, id_col, text_col).mapInPandas(counted, "doc_id long, n_words long, n_tokens long")


#: White space that ends a word; other spaces are letters of one.
_BREAKS = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))


def _words(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(_BREAKS).split(" ") if w]
