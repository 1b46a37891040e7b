"""Exact quantiles of groups of any size, with bounded memory.

``percentile`` keeps a group's distinct values in one task. Here a wanted value is
enclosed in ever narrower ranges instead: a sketch of fixed size proposes two
values close to it on either side, counting tells on which side of them it lies,
and only what is left in between is looked at again. Few values are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.session import scratch_path

#: Values of a range that are sorted in one task.
SORTED = 10_000
#: Ranks that a sketch can tell apart.
STEPS = 1_000


def _stored(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "quantiles")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _inside(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each value once for every range of its group that it lies in."""
    return rows.join(ranges, "group").where((F.col("x") > F.col("low")) & (F.col("x") < F.col("high")))


def _narrow(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The same ranges, smaller, or with the wanted value in ``answer``."""
    steps = F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1)))
    cuts = _inside(rows, ranges).groupBy("group", "rank").agg(F.percentile_approx("x", steps, F.lit(10 * STEPS)).alias("cuts"))
    share = F.floor((F.col("rank") - F.col("below")) * STEPS / F.col("held")).cast("int")
    cut = lambda shift: F.element_at("cuts", F.least(F.greatest(share + shift, F.lit(1)), F.lit(STEPS + 1)))
    cuts = ranges.join(cuts, ["group", "rank"]).select(*ranges.columns, cut(0).alias("left"), cut(3).alias("right"))
    x, left, right = F.col("x"), F.col("left"), F.col("right")
    counted = _inside(rows, cuts).groupBy(*cuts.columns).agg(
        F.count_if(x < left).alias("n1"), F.count_if(x <= left).alias("n2"), F.count_if(x < right).alias("n3"), F.count_if(x <= right).alias("n4")
    )
    # With left = right, n3 is below n2; the second case has then answered or ruled out both.
    place = F.col("rank") - F.col("below")
    part = F.when(place < F.col("n1"), 1).when(place < F.col("n2"), 2).when(place < F.col("n3"), 3).when(place < F.col("n4"), 4).otherwise(5)
    pick = lambda *choices: F.coalesce(*(F.when(F.col("part") == k, choice) for k, choice in enumerate(choices, 1) if choice is not None))
    return counted.withColumn("part", part).select(
        "group",
        "position",
        "rank",
        pick(F.col("low"), None, left, None, right).alias("low"),
        pick(left, None, right, None, F.col("high")).alias("high"),
        (F.col("below") + pick(F.lit(0), None, F.col("n2"), None, F.col("n4"))).alias("below"),
        pick(F.col("n1"), None, F.col("n3") - F.col("n2"), None, F.col("held") - F.col("n4")).alias("held"),
        pick(None, left, None, right, None).alias("answer"),
    )


def exact_quantiles(values: DataFrame, value: str, by: Sequence[str], q: float, sorted_at_once: int = SORTED) -> DataFrame:
    """Per group ``by`` the exact quantile of ``value``, as ``percentile`` gives it.

    The quantile lies at position (n - 1) * q of the ascending values, between two
    neighbours if that is no whole number. Null, infinite and undefined values
    don't count; a group without others has no row. Keys may be null."""
    x = F.col(value).cast("double")
    rows = values.where(~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _stored(rows.select(F.struct(F.lit(0).alias("all"), *by).alias("group"), x.alias("x")))
    counted = rows.groupBy("group").agg(F.count("*").alias("held")).withColumn("position", (F.col("held") - 1) * F.lit(float(q)))
    # The neighbours of the position are looked for separately: their ranges may part.
    ranks = F.array_distinct(F.array(F.floor("position"), F.ceil("position")))
    ranges = counted.select(
        "group", "position", F.explode(ranks).alias("rank"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
        F.lit(0).cast("long").alias("below"), "held",
    ).transform(_stored)
    found = []
    while not ranges.isEmpty():
        few = ranges.where(F.col("held") <= sorted_at_once)
        nth = F.element_at(F.array_sort(F.collect_list("x")), (F.col("rank") - F.col("below") + 1).cast("int"))
        found.append(_inside(rows, few).groupBy("group", "position", "rank", "below").agg(nth.alias("x")).drop("below"))
        ranges = _narrow(rows, ranges.where(F.col("held") > sorted_at_once)).transform(_stored)
        found.append(ranges.where(F.col("answer").isNotNull()).select("group", "position", "rank", F.col("answer").alias("x")))
        ranges = ranges.where(F.col("answer").isNull()).drop("answer")
    if not found:
        return values.select(*by, x.alias("quantile")).limit(0)
    neighbours = found[0]
    for more in found[1:]:
        neighbours = neighbours.union(more)
    share = F.max("position") - F.min("rank")
    result = neighbours.groupBy("group").agg((F.min("x") + share * (F.max("x") - F.min("x"))).alias("quantile"))
    return result.select(*(F.col(f"group.{key}").alias(key) for key in by), "quantile")
