"""The first fitting rule against a nested loop over random rules."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators.rules import first_matching_rule

RULES = "variable string, rule_id long, lower double, upper double, lower_open boolean, upper_open boolean"


def fits(x: float | None, rule: tuple) -> bool:
    _, _, lower, upper, lower_open, upper_open = rule
    if x is None or math.isnan(x) or any(b is not None and math.isnan(b) for b in (lower, upper)):
        return False
    above = lower is None or (x > lower if lower_open else x >= lower)
    return above and (upper is None or (x < upper if upper_open else x <= upper))


@pytest.mark.parametrize("count", [0, 1, 300])
def test_equals_a_nested_loop(spark, count):
    draw = random.Random(count)
    points = [None, math.nan, -math.inf, math.inf, 0.0, -0.0, *(draw.randint(-20, 20) / 2 for _ in range(60))]

    def rule(i: int) -> tuple:
        a = draw.choice(points)
        b = draw.choice([a, draw.choice(points), None if a is None else a + draw.random()])
        return (draw.choice("ab"), i, a, b, draw.random() < 0.5, draw.random() < 0.5)

    rules = [rule(i) for i in draw.sample(range(1000), count)]
    values = [(i, draw.choice("abc"), draw.choice([*points, draw.uniform(-11, 11)])) for i in range(500)]
    out = first_matching_rule(spark.createDataFrame(values, "id long, variable string, value double"), spark.createDataFrame(rules, RULES))
    found = {r["id"]: r["rule_id"] for r in out.collect()}
    assert found == {i: min((r[1] for r in rules if r[0] == v and fits(x, r)), default=None) for i, v, x in values}


def test_plan_does_not_grow_with_the_rules(spark):
    rules = spark.range(20_000).select(
        F.lit("a").alias("variable"), F.col("id").alias("rule_id"), F.col("id").cast("double").alias("lower"),
        (F.col("id") + 5000).cast("double").alias("upper"), F.lit(False).alias("lower_open"), F.lit(True).alias("upper_open"),
    )
    values = spark.range(0, 30_000, 7).select(F.lit("a").alias("variable"), (F.col("id") + 0.5).alias("value"))
    out = first_matching_rule(values, rules)
    plan = out._jdf.queryExecution().toString()
    assert len(plan) < 60_000 and "NestedLoop" not in plan and "Cartesian" not in plan
    assert out.where(~F.col("rule_id").eqNullSafe(F.when(F.col("value") < 24_999, F.greatest(F.lit(0), F.ceil(F.col("value") - 5000))))).count() == 0
