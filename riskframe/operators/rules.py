"""First fitting rule of a list of intervals, for lists and tables of any size.

A rule covers the values between two bounds, each of which may belong to it or
not, or be missing. A rule for a single value has it as both bounds. Rules may
overlap, and the first one in a given order wins.

The bounds of all rules cut the number line into pieces: each bound itself, and
the gaps between bounds. A rule covers a run of pieces, which is stored as few
blocks whose sizes are powers of two, and every piece lies in one block of each
size. So the search is one join on equal blocks instead of a comparison of all
values with all rules, and a rule that covers most of the line costs no more
than a narrow one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import cut_lineage
from riskframe.operators.ordered import running_totals


def covering_blocks(first: str, last: str) -> Column:
    """The fewest blocks ``(level, block)`` that make up the pieces from ``first`` to ``last``; a block has 2^level pieces."""
    return F.expr(f"""
        filter(flatten(transform(sequence(0L, cast(log2({last} - {first} + 1) AS long)), k ->
          transform(array(struct(({first} + shiftleft(1L, int(k)) - 1) div shiftleft(1L, int(k)) AS a, ({last} + 1) div shiftleft(1L, int(k)) AS b)), s -> array(
            if(s.a < s.b AND s.a % 2 = 1, struct(k AS level, s.a AS block), null),
            if(s.a < s.b AND s.b % 2 = 1, struct(k AS level, s.b - 1 AS block), null)))[0])), s -> s IS NOT NULL)""")


def first_matching_rule(values: DataFrame, rules: DataFrame, by: str = "variable", value: str = "value", order: str = "rule_id") -> DataFrame:
    """``values`` with the smallest ``order`` of the rules that fit in a column of that name; null where none fits.

    ``rules`` has ``by``, ``order``, ``lower``, ``upper``, ``lower_open`` and
    ``upper_open``; a null bound is no bound. A rule with a NaN bound fits
    nothing, and nothing fits a null or NaN value.
    """
    # Adding zero turns a negative zero into the usual one.
    rules = rules.select(
        F.col(by).alias("_by"), F.col(order).alias("_order"), "lower_open", "upper_open",
        *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in ("lower", "upper")],
    ).where(~F.isnan(F.coalesce("lower", F.lit(0.0))) & ~F.isnan(F.coalesce("upper", F.lit(0.0))))
    values = values.withColumn("_value", F.nanvl(F.col(value).cast("double"), F.lit(None)) + F.lit(0.0))
    bounds = rules.select("_by", F.explode(F.array("lower", "upper")).alias("_value"), F.lit(1).alias("_bound"))
    line = (
        bounds.union(values.select(F.col(by), "_value", F.lit(0))).where("_value IS NOT NULL")
        .groupBy("_by", "_value").agg(F.max("_bound").alias("_bound"))
    )
    # Pieces are numbered from 0, the gap before the first bound: bounds are odd, gaps even.
    pieces = cut_lineage(running_totals(line, ["_by"], "_value", ["_bound"]).select(
        "_by", "_value", (2 * F.col("cum__bound") - F.col("_bound")).alias("_piece"), (2 * F.col("tot__bound")).alias("_end")
    ))

    def place(bound: str) -> DataFrame:
        return pieces.select("_by", F.col("_value").alias(bound), F.col("_piece").alias(f"_{bound}"))

    ends = pieces.groupBy("_by").agg(F.max("_end").alias("_end"))
    covered = (
        rules.join(place("lower"), ["_by", "lower"], "left").join(place("upper"), ["_by", "upper"], "left").join(ends, "_by")
        .select(
            "_by", "_order", F.when(F.col("lower").isNull(), 0).otherwise(F.col("_lower") + F.col("lower_open").cast("int")).alias("_first"),
            F.when(F.col("upper").isNull(), F.col("_end")).otherwise(F.col("_upper") - F.col("upper_open").cast("int")).alias("_last"),
        )
        .where("_first <= _last")
    )
    blocks = cut_lineage(
        covered.select("_by", "_order", F.explode(covering_blocks("_first", "_last")).alias("_b"))
        .groupBy("_by", "_b.level", "_b.block").agg(F.min("_order").alias("_order"))
    )
    top = blocks.agg(F.max("level")).first()[0] or 0
    around = pieces.select("_by", "_piece").distinct().select(
        "_by", "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(top).cast("long"))).alias("level")
    ).withColumn("block", F.expr("_piece div shiftleft(1L, int(level))"))
    winners = around.join(blocks, ["_by", "level", "block"]).groupBy("_by", "_piece").agg(F.min("_order").alias(order))
    found = pieces.join(winners, ["_by", "_piece"]).select(F.col("_by").alias(by), "_value", order)
    return values.join(found, [by, "_value"], "left").drop("_value")
