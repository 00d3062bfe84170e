"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

Four formats (e-mail, IP address, payment card, phone) are always reported.
Generators with high recall propose further spans: long digit groups, written
out addresses and long keys. Gradient-boosted trees judge them by format and
context, and only spans above a threshold that is calibrated on held-out
candidates are added. Everything runs as DataFrame functions.

The trees learn from the texts themselves. A candidate is a positive example if
it holds a span of a fixed format or if a word such as "phone", "mail" or
"token" introduces it; that evidence isn't among the features. Each phone number
and e-mail address also serves as an example in other spellings, without its
country code or with "(at)" and "(dot)", so that these forms aren't learned as
wrong. Whether other candidates are personal data isn't known, so they count as
negative examples with a small weight only.

A null text is empty and has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import cut_lineage
from riskframe.llm.line_runs import NO_ID

KINDS = ("email", "ip", "card", "phone")
#: Where a name may start: behind the last match, or where no name is under way. Without it each letter of a long run is tried.
NAME_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
#: Possessive groups match the same as greedy ones here, and don't recurse on long runs.
FORMATS = {
    "email": NAME_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
    "address": NAME_START + r"[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)*+",
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
#: A text without this character or pattern needs no search for the format.
NEEDS = {"email": "@", "phone": "+"}
SPAN = "struct<hit:string,start:int,before:string>"
FEATURES = ["is_number", "is_address", "is_key", "size", "digits", "letters", "capitals", "separators", "groups", "plus", "brackets", "quote", "colon", "within"]
#: Words that introduce a candidate of a kind.
TELLING = {
    "number": r"(?i)(tel|telephone|phone|call|card|contact|fax|mobile)\W*$", "address": r"(?i)(mail|contact|write to)\W*$",
    "key": r"(?i)(token|key|secret|password|passwd|pwd)\W*$",
}
#: Matches that are placed together; places of later groups are moved by the length of earlier ones.
TOGETHER = 200
#: Weight of a negative example of which nothing is known.
UNKNOWN = 0.1


def located(text: str, pattern: str, needs: str | None = None) -> Column:
    """Array of all matches with their start and the text before them."""
    quoted = pattern.replace("\\", "\\\\")
    # Each match with the gap before it. Adding to an array copies it, so arrays grow within groups only.
    found = f"""
        aggregate(
          transform(
            transform(array(zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1), (hit, gap) -> struct(hit, gap))),
              all -> transform(sequence(0, (size(all) - 1) div {TOGETHER}), i -> slice(all, i * {TOGETHER} + 1, {TOGETHER})))[0],
            part -> aggregate(part, struct(0 AS at, cast(array() AS array<{SPAN}>) AS spans), (done, x) -> struct(
              done.at + length(x.gap) + coalesce(length(x.hit), 0) AS at,
              if(x.hit IS NULL, done.spans, concat(done.spans, array(struct(x.hit AS hit, done.at + length(x.gap) AS start, right(x.gap, 24) AS before)))) AS spans))),
          struct(0 AS at, cast(array() AS array<array<{SPAN}>>) AS groups),
          (done, part) -> struct(done.at + part.at AS at, concat(done.groups, array(
            transform(part.spans, s -> struct(s.hit AS hit, done.at + s.start AS start, s.before AS before)))) AS groups),
          done -> flatten(done.groups))"""
    return F.expr(f"CASE WHEN contains({text}, '{needs}') THEN {found} ELSE cast(array() AS array<{SPAN}>) END" if needs else found)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return hit.rlike(rf"^{part}(\.{part}){{3}}$")
    digits = _digits(hit)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _judged(span: Column, kind: str) -> Column:
    """One candidate with its features."""
    hit, before = span["hit"], span["before"]

    def count(chars: str) -> Column:
        return F.length(F.regexp_replace(hit, f"[^{chars}]", "")).cast("double")

    size = F.length(hit).cast("double")
    values = {
        **{f"is_{k}": F.lit(float(k == kind)) for k in GENERATORS}, "size": size, "digits": count("0-9"), "letters": count("A-Za-z") / size,
        "capitals": count("A-Z") / size, "separators": count(r"\x20()./-"), "groups": F.size(F.split(hit, r"[^0-9A-Za-z]+")).cast("double"),
        "plus": hit.startswith("+").cast("double"), "brackets": count(r"(\["), "quote": before.rlike("[\"'`]$").cast("double"),
        "colon": before.rlike(r"[:=]\W*$").cast("double"), "within": before.rlike("[0-9A-Za-z_]$").cast("double"),
    }
    named = before.rlike(TELLING[kind])
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), (span["start"] + F.length(hit)).alias("end"),
        named.alias("named"), *[values[f].alias(f) for f in FEATURES],
    )


def find_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document the valid spans of the fixed formats (``base``) and the candidates outside them."""
    out = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    ).select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), F.xxhash64("text").alias("mark"), "text")
    for kind, pattern in (FORMATS | GENERATORS).items():
        out = out.withColumn(kind, located("text", pattern, NEEDS.get(kind)))

    def base(kind: str, rank: int) -> Column:
        return F.transform(
            F.filter(kind, lambda s: _valid(kind, s["hit"])),
            lambda s: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["hit"])).alias("end")),
        )

    def proposed(kind: str) -> Column:
        return F.transform(kind, lambda s: _judged(s, kind))

    def respelt(kind: str, generator: str, change: Callable[[Column], Column]) -> Column:
        valid = F.filter(kind, lambda s: _valid(kind, s["hit"]))
        return F.transform(valid, lambda s: _judged(s.withField("hit", change(s["hit"])), generator))

    return out.select(
        "doc_id", "place", "mark", F.concat(*[base(k, i) for i, k in enumerate(KINDS)]).alias("base"),
        F.concat(
            *[proposed(k) for k in GENERATORS],
            respelt("phone", "number", lambda hit: F.regexp_replace(hit, r"^\+[0-9]{1,3}\x20*", "")),
            respelt("phone", "number", lambda hit: F.regexp_replace(F.regexp_replace(hit, r"^\+[0-9]{1,3}\x20*|[()]", ""), r"\x20", "-")),
            respelt("email", "address", lambda hit: F.replace(F.replace(hit, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) "))),
        ).alias("proposed"),
    )


def with_overlaps(found: DataFrame) -> DataFrame:
    """The candidates, one to a row; ``fixed`` tells whether one overlaps a span of a fixed format."""
    proposed = found.select("place", "mark", F.explode("proposed").alias("c")).select("place", "mark", "c.*")
    base = found.select("place", "mark", F.explode("base").alias("b")).select("place", "mark", "b.start", F.col("b.end").alias("base_end"), F.col("b.start").alias("base_start"))
    # Spans are compared with their neighbours in the text, so a text with very many of them takes linear time.
    text = Window.partitionBy("place", "mark")
    earlier = F.max("base_end").over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)) > F.col("start")
    later = F.min("base_start").over(text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)) < F.col("end")
    return (
        proposed.unionByName(base, allowMissingColumns=True)
        .withColumn("fixed", F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False)))
        .where("kind IS NOT NULL").drop("base_end", "base_start")
    )


def fit_judge(candidates: DataFrame, precision: float) -> tuple | None:
    """Trees from three quarters of the candidates and a threshold from the others; None without both kinds of example."""
    # Trees draw rows by their place, so they get a fixed order.
    drawn = cut_lineage(
        candidates.select(*FEATURES, "label", "weight", "place", "start", "kind", (F.pmod(F.xxhash64("start", "place"), F.lit(4)) == 0).alias("held"))
        .repartition("place", "start").sortWithinPartitions("place", "start", "kind").drop("place", "start", "kind")
    )
    parts = {(r["held"], r["label"]) for r in drawn.select("held", "label").distinct().collect()}
    if len(parts) < 4:
        return None
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(assemble.transform(drawn.where("not held")))
    # The lowest score from which on the held-out candidates are right often enough.
    tested = trees.transform(assemble.transform(drawn.where("held"))).select("label", "weight", F.round(vector_to_array("probability")[1], 2).alias("p"))
    share, wrong, right = None, 0.0, 0.0
    for r in sorted(tested.groupBy("p").agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("good")).collect(), key=lambda r: -r["p"]):
        right, wrong = right + r["good"], wrong + r["n"] - r["good"]
        if right >= precision * (right + wrong):
            share = r["p"]
    return None if share is None else (assemble, trees, share)


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95
) -> DataFrame:
    """``(doc_id, base, added)`` per document: spans of the fixed formats, and those that the trees add.

    Both are arrays of ``(rank, kind, start, end)`` in order of kind and start;
    positions count code points, and ``end`` is exclusive.
    """
    found = cut_lineage(find_spans(docs, id_col, text_col))
    candidates = (
        with_overlaps(found).withColumn("label", (F.col("named") | F.col("fixed")).cast("double"))
        .withColumn("weight", F.greatest("label", "within", F.lit(UNKNOWN)))
    )
    judge = fit_judge(candidates, precision)
    if judge is None:
        return found.select("doc_id", "base", F.slice("base", 1, 0).alias("added"))
    assemble, trees, least = judge
    rank = F.create_map(*[x for i, k in enumerate(GENERATORS) for x in (F.lit(k), F.lit(len(KINDS) + i))])
    added = (
        trees.transform(assemble.transform(candidates.where("not fixed")))
        .where(vector_to_array("probability")[1] >= least - 0.005)
        .groupBy("place", "mark")
        .agg(F.sort_array(F.collect_set(F.struct(rank[F.col("kind")].alias("rank"), "kind", "start", "end"))).alias("added"))
    )
    return found.join(added, ["place", "mark"], "left").select(
        "doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added")
    )


def span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
