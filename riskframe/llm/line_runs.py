"""Deletion of line runs that other documents, or earlier lines, already hold.

The lines of all documents form one collection of suffixes, ordered by names
that prefix doubling gives them: a run of 2k lines is named by the names of its
two halves. Suffixes with one name share that many first lines and are an
interval of the suffix array. Of every such interval the first suffix stays,
and the run at each later one is deleted. A long line is a run of its own,
since many texts have a whole passage on one line.

A repeated run of any length goes whole, as it is covered by the shortest runs
inside it that are long enough: those that grow from a line onwards, and those
that grow backwards. Where the least number of lines holds too few characters,
as in menus and verse, runs grow by further lines until they hold enough.

First means smallest id, then first line. A null text stays null; rows with a
null id come first. Rows alike in id and text are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_ID = -(1 << 63)
#: Scripts without blanks between words (Thai, Lao, Burmese, Khmer, kana, Han); each of their characters counts as a word.
_UNPARTED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
WORD = rf"(?:[{_UNPARTED}]|[^\s{_UNPARTED}]++)"


def _line_name(x: Column) -> Column:
    return F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(7), x).alias("b"), F.length(x).alias("size"))


def _named(x: Column, y: Column) -> Column:
    """Name of a run from the names of its two parts, in two independent hashes."""
    return F.struct(
        F.xxhash64(x["a"], y["a"]).alias("a"), F.xxhash64(y["b"], x["b"]).alias("b"), (x["size"] + y["size"]).alias("size")
    )


def run_names(docs: DataFrame, least_lines: int) -> DataFrame:
    """Add ``names``: for each line, the name of the ``least_lines`` lines from there on; and ``one``, that of the line."""

    def joined(first: str, then: str, known: int) -> Column:
        last = F.greatest(F.size(then) - known, F.lit(0))
        return F.zip_with(F.slice(first, 1, last), F.slice(then, known + 1, last), _named)

    docs, known = docs.withColumn("one", F.transform("lines", _line_name)).withColumn("names", F.col("one")), 1
    for digit in f"{least_lines:b}"[1:]:
        docs, known = docs.withColumn("names", joined("names", "names", known)), 2 * known
        if digit == "1":
            docs, known = docs.withColumn("names", joined("names", "one", known)), known + 1
    return docs


def short_line_runs(solid: str, least_lines: int, least_chars: int, backwards: bool) -> Column:
    """Runs of more than ``least_lines`` lines that hold ``least_chars`` characters only with their last line.

    ``solid`` has the lines that aren't empty, with their places ``at``. At most
    ``least_chars`` of them make up a run, however many empty ones lie between.
    """

    def add(run: Column, x: Column) -> Column:
        gap = x["at"] - run["end"]
        longer = F.struct(
            F.xxhash64(run["a"], gap, x["a"]).alias("a"), F.xxhash64(x["b"], gap, run["b"]).alias("b"),
            (run["size"] + x["size"]).alias("size"), x["at"].alias("end"),
        )
        return F.when(run["size"] >= least_chars, run).otherwise(longer)

    def runs(x: Column, i: Column) -> Column:
        alone = F.struct(x["a"].alias("a"), x["b"].alias("b"), x["size"].alias("size"), x["at"].alias("end"))
        grown = F.when(x["size"] >= least_chars, alone).otherwise(F.aggregate(F.slice(solid, i + 2, F.lit(least_chars)), alone, add))
        # A run may also begin at one of the empty lines before its first solid one.
        empty = x["at"] - F.when(i > 0, F.get(F.col(solid), i - 1)["at"]).otherwise(-1) - 1

        def begun(run: Column) -> Column:
            least = F.greatest(F.lit(0), least_lines - (run["end"] - x["at"]))
            return F.when((run["size"] >= least_chars) & (least <= empty), F.transform(F.sequence(least, F.greatest(least, empty)), lambda g: F.struct(
                (F.size("lines") - 1 - run["end"] if backwards else x["at"] - g).alias("line"), (run["end"] - x["at"] + g + 1).alias("n"),
                F.xxhash64(run["a"], g, F.lit(backwards)).alias("a"), F.xxhash64(run["b"], g, F.lit(backwards)).alias("b"),
            )))

        return F.flatten(F.filter(F.transform(F.array(grown), begun), lambda r: r.isNotNull()))

    return F.flatten(F.transform(solid, runs))


def drop_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_lines: int = 2, least_chars: int = 20, least_words: int = 50,
    report: str = "removal",
) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text.

    A run counts from ``least_lines`` lines on, if all its lines together hold
    ``least_chars`` characters or more. A single line counts from
    ``least_words`` words on. All columns stay, and a struct of ``n_lines`` and
    ``n_removed`` follows them under the name ``report``.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.coalesce(F.col(f"row.`{id_col}`").cast("long"), F.lit(NO_ID)).alias("place"),
        F.col(f"row.`{text_col}`").cast("string").alias("text"),
    ).withColumn("mark", F.xxhash64("text"))

    def run(line: Column, n: int, name: Column) -> Column:
        return F.struct(line.alias("line"), F.lit(n).alias("n"), name["a"].alias("a"), name["b"].alias("b"))

    def is_long(x: Column) -> Column:
        return F.when(F.length(x) >= least_words, x.rlike(rf"^(?:\s*+{WORD}){{{least_words}}}")).otherwise(False)

    fixed = F.transform("names", lambda x, i: F.when(x["size"] >= least_chars, run(i, least_lines, x)))
    long = F.transform("lines", lambda x, i: F.when(is_long(x), run(i, 1, _line_name(x))))
    solid = F.filter(F.transform("one", lambda x, i: x.withField("at", i)), lambda x: x["size"] > 0)
    mirrored = F.reverse(F.transform("solid", lambda x: x.withField("at", F.size("lines") - 1 - x["at"])))
    starts = (
        run_names(whole.select("place", "mark", F.split("text", "\n", -1).alias("lines")), least_lines)
        .withColumn("solid", solid).withColumn("mirrored", mirrored)
        .select("place", "mark", F.explode(F.concat(
            fixed, long, short_line_runs("solid", least_lines, least_chars, False), short_line_runs("mirrored", least_lines, least_chars, True)
        )).alias("run")).where("run IS NOT NULL")
        .select("place", "mark", "run.*")
    )
    at = F.struct("place", "mark", "line")
    intervals = starts.groupBy("a", "b").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last")
    # Lines between one deleted run and the next stay.
    before = Window.partitionBy("place", "mark").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("line") + F.col("n")
    later = (
        starts.join(intervals.select("a", "b", "first"), ["a", "b"]).where(at > F.col("first"))
        .withColumn("done", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("place", "mark").agg(
            F.sort_array(F.collect_list(F.when(F.col("line") > F.col("done"), F.struct(F.col("done").alias("a"), (F.col("line") - F.col("done")).alias("n"))))).alias("gaps"),
            F.max(end).alias("end"),
        )
    )
    stays = F.concat("gaps", F.array(F.struct(F.col("end").alias("a"), (F.size("lines") - F.col("end")).alias("n"))))
    kept = F.flatten(F.transform("stays", lambda s: F.slice("lines", s["a"] + 1, s["n"])))
    lines = F.coalesce(F.size("lines"), F.lit(0))
    return (
        whole.join(later, ["place", "mark"], "left")
        .withColumn("lines", F.split("text", "\n", -1))
        .withColumn("stays", F.when(F.col("end").isNotNull(), stays))
        .withColumn("kept", F.when(F.col("end").isNotNull(), kept))
        .select(
            *[(F.coalesce(F.array_join("kept", "\n"), F.col("text")) if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns],
            F.struct(
                F.greatest(lines, F.lit(0)).alias("n_lines"),
                F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).alias("n_removed"),
            ).alias(report),
        )
    )
