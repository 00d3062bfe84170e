"""Exact SentencePiece BPE encoding by backtracking, and decoding.

The merge order of a BPE model decides which two tokens may stand side by side:
exactly those that merging their joined text gives back. So a text needs no
merge queue. At each place the longest match that an Aho-Corasick automaton of the
vocabulary finds is tried first, then the next shorter ones. A match is kept if
it may follow the token before it, and places from which no way leads on are
marked in a bitfield so that they are tried once only.

A null text is empty. Begin and end ids surround every document, empty ones too.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from riskframe.llm.words import id_and_text

SPACE = "▁"
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000


class PieceCoder:
    """Encoder and decoder of one model file's content (BPE type, byte fallback)."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ends = [sp.bos_id()], [sp.eos_id()]
        self.known: dict[str, array] = {}
        self.pairs: dict[int, bool] = {}
        # Runs of marks are merged apart; other pieces left out here never come out of merging.
        self.tokens = {p: i for p, i in self.ids.items() if p == SPACE or p.strip(SPACE) and self.merged(p) == [p]}
        self.matcher = ahocorasick.Automaton()
        for p, i in self.tokens.items():
            self.matcher.add_word(p, i)
        self.matcher.make_automaton()
        self.pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        self.widths = [len(p) for p in self.pieces]
        self.reach = max(map(len, self.tokens))
        #: For each token the next shorter one that it starts with, or -1.
        self.shorter = [self.longest(p[:-1]) if p in self.tokens else -1 for p in self.pieces]
        plain_bytes = [b"" if sp.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.bytes):
            plain_bytes[i] = bytes([b])
        self.spelled = plain_bytes

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours, leftmost first."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = self.rank

        def offer(i: int, j: int) -> tuple | None:
            r = rank.get(both := parts[i] + parts[j])
            return None if r is None else (r, i, j, both)

        queue = [o for i in range(len(parts) - 1) if (o := offer(i, i + 1))]
        heapify(queue)
        while queue:
            _, i, j, both = heappop(queue)
            if parts[i] is None or parts[j] is None or parts[i] + parts[j] != both or after[i] != j:
                continue
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                if o := offer(i, after[i]):
                    heappush(queue, o)
            if before[i] >= 0 and (o := offer(before[i], i)):
                heappush(queue, o)
        return [p for p in parts if p is not None]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives the two back."""
        a, b = self.pieces[left], self.pieces[right]
        if len(self.pairs) > 500_000:
            self.pairs.clear()
        found = self.pairs[left << 32 | right] = self.merged(a + b) == [a, b]
        return found

    def longest(self, text: str) -> int:
        """Id of the longest token that a text starts with, or -1."""
        n, tokens = self.matcher.longest_prefix(text), self.tokens
        while n:
            if (found := tokens.get(text[:n])) is not None:
                return found
            n -= 1
        return -1

    def backtracked(self, text: str) -> list[int]:
        """Ids of a text; characters outside the vocabulary stand apart, as their bytes."""
        pairs, longest, widths, shorter, reach = self.pairs, self.longest, self.widths, self.shorter, self.reach
        out, start, size = [], 0, len(text)
        while start < size:
            token = longest(text[start : start + reach])
            if token < 0:
                out += [self.bytes[b] for b in text[start].encode()]
                start += 1
                continue
            tokens: list[int] = []
            closed, at, last = 0, start, -1
            while True:
                while token >= 0:
                    to = at + widths[token]
                    if not closed >> to - start & 1:
                        if last < 0 or (self.fits(last, token) if (ok := pairs.get(last << 32 | token)) is None else ok):
                            break
                    token = shorter[token]
                else:
                    # No token can follow here: close this place and shorten the last token.
                    closed |= 1 << at - start
                    last = tokens.pop()
                    at -= widths[last]
                    token, last = shorter[last], tokens[-1] if tokens else -1
                    continue
                tokens.append(token)
                at, last = to, token
                if at == size or (token := longest(text[at : at + reach])) < 0:
                    break
            out += tokens
            start = at
        return out

    def encode(self, text: str | None) -> array:
        """All ids of a text, begin and end ids included."""
        out = array("I", self.ends[0])
        # The library puts a mark before a text that isn't empty; each mark starts a word.
        words = text.replace(SPACE, " ").split(" ") if text else []
        known, space = self.known, self.ids[SPACE]
        if len(known) > REMEMBERED:
            known.clear()
        gap = 0
        for w in words:
            if not w:
                gap += 1
                continue
            if (ids := known.get(w)) is None:
                ids = known[w] = array("I", self.backtracked(SPACE + w))
            if not gap:
                out += ids
            else:
                # A mark that doesn't join its word joins the marks before it.
                alone = ids[0] == space
                out.extend(self.ids[p] for p in self.merged(SPACE * (gap + alone)))
                out += ids[1:] if alone else ids
                gap = 0
        if gap:
            out.extend(self.ids[p] for p in self.merged(SPACE * gap))
        out.extend(self.ends[1])
        return out

    def decode(self, ids: array) -> str:
        """Text of ids, without the mark that encoding put before it."""
        joined = b"".join(map(self.spelled.__getitem__, ids))
        try:
            return joined.decode().removeprefix(" ")
        except UnicodeDecodeError:  # ids that no text gives; the library sets its own signs for them
            return self.library.decode(ids.tolist())


_CODERS: dict[str, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """The coder of a model, built once in each Python worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODERS:
        _CODERS[key] = PieceCoder(model)
    return _CODERS[key]


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` per document; ``ids`` are little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = coder(shared.value)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.iloc[at : at + 500]
                ids = [c.encode(t) for t in part["text"]]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].astype("Int64").array, "ids": [i.tobytes() for i in ids], "decoded": [c.decode(i) for i in ids]}
                )

    return id_and_text(docs, id_col, text_col).mapInPandas(coded, "doc_id long, ids binary, decoded string")
