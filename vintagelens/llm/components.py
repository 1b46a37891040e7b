"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

#: Links that a node looks along for the node it moves to. With two, a hub tells
#: all its neighbours of the best one, so stars collapse at once.
REACH = 2


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("to"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of the links (a, b): node, component, the smallest node it reaches.

    Each round moves every node onto the one within REACH links that comes first
    in an order drawn anew by hashing, and drops links that have become loops.
    The graph shrinks by a constant factor a round, whatever its shape, and a
    hub costs partially aggregated minima. Links must not hold null; a node
    whose links are all loops is its own component.
    """
    open_links = links.select("a", "b").union(links.select("b", "a")).distinct().transform(stored)
    places = open_links.select(F.col("a").alias("node"), F.col("a").alias("place")).distinct()
    open_links = open_links.filter("a != b")
    turn = 0
    while not open_links.isEmpty():
        first = open_links.groupBy("a").agg(F.least(F.min(_ranked("b", turn)), F.min(_ranked("a", turn))).alias("first"))
        for _ in range(REACH - 1):
            seen = open_links.join(first.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("first").alias("beyond"))
            first = first.join(seen, "a").select("a", F.least("first", "beyond").alias("first"))
        moves = first.select(F.col("a").alias("old"), F.col("first.to").alias("new")).transform(stored)
        places = places.join(moves, F.col("place") == F.col("old"), "left").select("node", F.coalesce("new", "place").alias("place")).transform(stored)
        moved = open_links.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        open_links = moved.filter("a != b").distinct().transform(stored)
        turn += 1
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
