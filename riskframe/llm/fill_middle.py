"""Fill-in-the-middle examples: a text's middle part moves behind the rest.

Both cuts fall between units, which are runs of ASCII letters and single other
characters. They are found in a wavelet matrix over the classes of a batch's
bytes: ranks of the classes that start a unit add up to the number of units
before a place, bisection on that number gives a cut, and the rank of
continuation bytes turns byte places into characters.

The draws that choose cuts and form are a hash of a seed and the document's
id, so a rerun gives the same examples and repeated ids share their draws. A
null id draws like an empty one. A null text is empty. Texts that are empty or
hold one of the marks stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import id_and_text, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes. A unit starts at ``FIRST`` and ``OTHER``.
INNER, CONTINUED, FIRST, OTHER = range(4)


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Counts any code of a sequence before any place, with one bit vector for each bit of the codes."""

    def __init__(self, codes: np.ndarray, bits: int = 2):
        self.levels: list[tuple[Bits, int]] = []
        for level in reversed(range(bits)):
            ones = (codes >> level & 1).astype(bool)
            self.levels.append((Bits(ones), int(len(codes) - np.count_nonzero(ones))))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before each place."""
        start, end = np.zeros_like(at), at
        for k, (bits, zeros) in enumerate(self.levels):
            one = code >> (len(self.levels) - 1 - k) & 1
            start, end = (zeros + bits.ones(start), zeros + bits.ones(end)) if one else (start - bits.ones(start), end - bits.ones(end))
        return end - start


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each byte of UTF-8 texts that follow each other; ``starts`` has the first byte of each."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    after_letter = np.concatenate([[False], letter[:-1]])
    after_letter[starts[starts < len(data)]] = False
    out = np.where(letter, np.where(after_letter, INNER, FIRST), OTHER).astype(np.uint8)
    out[(data & 0xC0) == 0x80] = CONTINUED
    return out


class Units:
    """Places of units in texts that follow each other in one array of bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.matrix = WaveletMatrix(byte_classes(data, self.starts))
        self.first = self.before(self.starts)
        self.count = self.before(self.ends) - self.first

    def before(self, at: np.ndarray) -> np.ndarray:
        return self.matrix.rank(FIRST, at) + self.matrix.rank(OTHER, at)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The place behind the first ``units`` units of each text: the last one with no more unit starts before it."""
        low, high, wanted = self.starts, self.ends, self.first + units
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - (self.matrix.rank(CONTINUED, end) - self.matrix.rank(CONTINUED, start))


def rearrange(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", percent: int = 90, suffix_first: int = 20
) -> DataFrame:
    """``(doc_id, n_units, form, prefix_chars, middle_chars, output)`` for every document.

    About ``percent`` of the texts are rearranged. ``suffix_first`` percent of
    these start with their suffix (form ``spm``), the others with their prefix
    (``psm``); the rest are ``plain`` and have no part lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = part["text"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets, raw = offsets - offsets[0], data.tobytes()
            units = Units(data, offsets)
            h1, h2, h3, h4 = (part[f"h{k}"].to_numpy() for k in range(1, 5))
            one, two = h1 % (units.count + 1), h2 % (units.count + 1)
            left, right = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
            before, between = units.characters(units.starts, left), units.characters(left, right)
            form, out = [], []
            for start, a, b, end, plain, swap in zip(offsets[:-1], left, right, offsets[1:], h3 % 100 >= percent, h4 % 100 < suffix_first, strict=True):
                whole = raw[start:end]
                if plain or not whole or any(m in whole for m in marks):
                    form.append("plain")
                    out.append(whole)
                    continue
                prefix, suffix = marks[0] + raw[start:a], marks[1] + raw[b:end]
                form.append("spm" if swap else "psm")
                out.append((suffix + prefix if swap else prefix + suffix) + marks[2] + raw[a:b])
            none = np.array([f == "plain" for f in form], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pa.array(units.count), pa.array(form, "string"), pa.array(before, mask=none), pa.array(between, mask=none), pa.array(out, "binary").cast("string")],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
            )

    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    return texts.mapInArrow(moved, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(second: str) -> tuple[Column, Column]:
        one = F.substring_index(head, second, 1)
        return F.substring(one, len(PREFIX) + 1, 2**31 - 1), F.substring_index(head, second, -1)

    (prefix, suffix), (back, front) = parts(SUFFIX), parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(front, middle, back)).otherwise(output)
