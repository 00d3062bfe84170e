"""How much the sources of a language differ in the words they use.

Each task counts terms with Arrow's compute functions and hands on one row per
language, source and term. The merged counts are dealt into shards of terms;
a shard compares all sources of its language column by column, and the sums
over the shards give the divergences.

A term is a run of ASCII letters and non-ASCII characters, with only A to Z
lower-cased. A language keeps the terms that enough of its documents hold.
Every source gives each kept term a smoothed share in billionths, also terms
that it lacks. The difference of two shares p and q is (p - q)^2 / (p + q),
rounded down, so all figures are exact integers.

A null text, language or source counts as empty. Repeated rows count each
time. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import cut_lineage
from riskframe.llm.words import slices, split_terms

#: Rows of partial counts that a task merges before it hands them on.
HELD_ROWS = 400_000
#: Terms in a shard, about; numbers in a block of term and source.
SHARD_TERMS, BLOCK = 50_000, 1 << 20
KEY = ["lang", "source", "term"]


def count_terms(texts: pa.Table) -> pa.Table:
    """``(lang, source, term, n, docs)`` of the rows of a ``(lang, source, text)`` table."""
    words = split_terms(texts["text"].combine_chunks())
    coded = pc.dictionary_encode(words.flatten())
    found = pa.table({"row": pc.list_parent_indices(words), "word": coded.indices})
    # Texts that start or end with a gap split into an empty word there.
    blank = pc.index(coded.dictionary, "").as_py()
    found = found.filter(pc.not_equal(found["word"], blank)) if blank >= 0 else found
    by_doc = found.group_by(["row", "word"]).aggregate([([], "count_all")])
    group = pc.dictionary_encode(pc.binary_join_element_wise(texts["lang"], texts["source"], "\x00").combine_chunks())
    first = np.unique(group.indices.to_numpy(), return_index=True)[1]
    by_group = (
        by_doc.append_column("group", group.indices.take(by_doc["row"].combine_chunks()))
        .group_by(["group", "word"]).aggregate([("count_all", "sum"), ("count_all", "count")])
    )
    at = pa.array(first).take(by_group["group"].combine_chunks())
    return pa.table({
        "lang": texts["lang"].take(at), "source": texts["source"].take(at), "term": coded.dictionary.take(by_group["word"].combine_chunks()),
        "n": by_group["count_all_sum"].cast("int64"), "docs": by_group["count_all_count"],
    })


def _merged(parts: list[pa.Table]) -> pa.Table:
    out = pa.concat_tables(parts).group_by(KEY).aggregate([("n", "sum"), ("docs", "sum")])
    return out.rename_columns([*KEY, "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for part in slices(batches):
        parts.append(count_terms(part))
        held += parts[-1].num_rows
        if held > HELD_ROWS:
            parts = [_merged(parts)]
            held = parts[0].num_rows
            # Merging goes on while it shrinks the rows; what is mostly new goes on its way.
            if 2 * held > HELD_ROWS:
                yield from parts[0].combine_chunks().to_batches()
                parts, held = [], 0
    if parts:
        yield from _merged(parts).combine_chunks().to_batches()


def term_counts(groups: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, term, counts)`` for every kept term; ``counts`` has a ``(source, n)`` for each source that holds it."""
    partial = groups.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    # Dealt by term once; both aggregations then stay in place.
    return (
        partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs).select("lang", "term", "counts")
    )


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), three digits at a time so that no product leaves 64 bits."""
    out = np.zeros(np.broadcast_shapes(count.shape, total.shape), dtype=np.int64)
    rest = count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_shard(terms: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """Sums over a shard's terms for each pair of sources, and each source's ``top`` terms in the shard."""
    sources = sources.sort_by("source")
    names, totals = sources["source"], sources["n"].to_numpy()
    lang = sources["lang"][0]
    n = len(names)
    pair = np.zeros((n, n), dtype=np.int64)
    best: list[pa.Table] = []
    if terms.num_rows:
        smooth = 2 * sources["n_terms"][0].as_py()
        counts = terms["counts"].combine_chunks()
        row, entry = pc.list_parent_indices(counts).to_numpy(), counts.flatten()
        column = pc.index_in(entry.field("source"), value_set=names.combine_chunks()).to_numpy()
        count = entry.field("n").to_numpy()
        step = max(1, BLOCK // n)
        for start in range(0, terms.num_rows, step):
            a, b = np.searchsorted(row, [start, start + step])
            block = np.zeros((n, min(step, terms.num_rows - start)), dtype=np.int64)
            block[column[a:b], row[a:b] - start] = count[a:b]
            p = shares(block + 2, (totals + smooth)[:, None])
            for k in range(n - 1):
                pair[k, k + 1 :] += _difference(p[k], p[k + 1 :]).sum(axis=1)
            q = shares(block.sum(axis=0) + 2, np.array(totals.sum() + smooth))
            for k in range(n):
                found = np.flatnonzero((block[k] > 0) & (p[k] > q))
                value = _difference(p[k][found], q[found])
                if len(value) > top:
                    enough = value >= np.partition(value, -top)[-top]
                    found, value = found[enough], value[enough]
                rows = pa.table({"item": terms["term"].take(pa.array(found + start)), "value": value})
                best.append(rows.sort_by([("value", "descending"), ("item", "ascending")])[:top].append_column("source", pa.repeat(names[k], min(top, len(rows)))))
        pair += pair.T
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    out = [pa.table({"item": names.take(pa.array(other)), "value": pair[one, other], "source": names.take(pa.array(one))})]
    found = pa.concat_tables(out + best)
    part = pa.array(np.where(np.arange(len(found)) < len(one), "pair", "term"))
    return pa.table({"lang": pa.repeat(lang, len(found)), "source": found["source"], "part": part, "item": found["item"], "value": found["value"]})


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` compares the source with each other source of the language,
    the most different first. Part ``term`` has the ``top`` terms that the
    source uses more than its language does.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(k) for k, c in columns.items()])
    terms = cut_lineage(term_counts(texts, least_docs))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["n", "n_terms"])
    shards = 1 + terms.count() // SHARD_TERMS
    spread = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    dealt = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare_shard(left, right, top)

    found = (
        spread.groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard"))
        .applyInArrow(compared, "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
