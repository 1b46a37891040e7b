"""How text filters interact: what each removes in every order they could run in.

A filter that seems to remove much may only repeat the work of one before it. The
audit marks each document once with the set of filters it fails, counts documents
by source and set, and then plays all orders of the filters on those few counts,
so the texts are read once however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

#: Name of each filter, in the order of the conditions below.
FILTERS = "ABCDE"
WORD_GAP = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column, words: Column) -> Column:
    """Letters of the filters that a text with these words fails by itself.

    A: under 50 words. B: under 65 % of its words are distinct. C: over 5 % of
    its characters are capitals. D: it holds one of # $ % & * |.
    """
    fails = {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) * 100 > F.length(text) * 5,
        "D": text.rlike(SIGNS),
    }
    return F.concat(*(F.when(failed, F.lit(name)).otherwise(F.lit("")) for name, failed in fails.items()))


def play_order(order: Column, cell: dict[str, Column]) -> Column:
    """The steps of one order of filters for documents that fail the same ones.

    cell has their number (n), how many of them are good and toxic, and the
    letters they fail. The fold carries how many filters have run, whether one of
    them has removed the documents, and the steps so far.
    """

    def step(state: Column, letter: Column) -> Column:
        fails, gone = F.contains(cell["fails"], letter), state["gone"]
        counts = {
            "kept": (~fails & ~gone, "n"), "removed": (fails & ~gone, "n"), "redundant": (fails & gone, "n"),
            "unique_fails": (cell["fails"] == letter, "n"), "good_lost": (fails & ~gone, "good"), "toxic_lost": (fails & ~gone, "toxic"),
        }
        weights = (F.when(counts[name][0], cell[counts[name][1]]).otherwise(F.lit(0)).cast("long").alias(name) for name in COUNTS)
        return F.struct(order.alias("filter_order"), (F.size(state["steps"]) + 1).alias("step"), *weights)

    def fold(state: Column, letter: Column) -> Column:
        steps = F.concat(state["steps"], F.array(step(state, letter)))
        return F.struct((state["gone"] | F.contains(cell["fails"], letter)).alias("gone"), steps.alias("steps"))

    none = F.array().cast(f"array<struct<filter_order:string,step:int,{','.join(f'{name}:bigint' for name in COUNTS)}>>")
    start = F.struct(F.lit(False).alias("gone"), none.alias("steps"))
    return F.aggregate(F.split(order, ""), start, fold, lambda state: state["steps"])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters and step: what the step's filter does there.

    documents has doc_id, text and source; labels has doc_id, quality and toxic.
    Besides the filters of text_failures, E fails a document whose text a smaller
    doc_id has too, anywhere in the table and removed or not.

    Columns: part (the source; null: ''), filter_order (all 120 orders of ABCDE),
    step (from 1), and the documents of the part that are left after the step
    (kept), removed by it, redundant (fail its filter but were removed earlier),
    unique_fails (fail this filter only), good_lost and toxic_lost (removed here,
    quality or toxic being 1), and shapley: what the filter removes, added up over
    all orders. A null text counts as empty; rows that repeat a doc_id are
    documents of their own and no copies of each other; of repeated labels, any 1
    counts; no documents give no rows.
    """
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WORD_GAP), ""))
    fails = text_failures(F.col("text"), F.col("words"))
    rows = rows.select("doc_id", "part", F.sha2("text", 256).alias("digest"), fails.alias("fails")).transform(stored)
    # A text has one smallest id, so joining on both keys leaves no hot group behind.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(first, ["digest", "doc_id"], "left").join(marked, "doc_id", "left")
    fails = F.concat("fails", F.when(F.col("is_first"), F.lit("")).otherwise(F.lit("E")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    cells = rows.groupBy("part", fails.alias("fails")).agg(F.count("*").alias("n"), total("good"), total("toxic"))

    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    cell = {name: F.col(name) for name in ("fails", "n", "good", "toxic")}
    played = cells.select("part", F.inline(F.flatten(F.transform(orders, lambda order: play_order(order, cell)))))
    steps = played.groupBy("part", "filter_order", "step").agg(*(F.sum(name).alias(name) for name in COUNTS))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    shapley = F.sum("removed").over(Window.partitionBy("part", letter))
    return steps.select("part", "filter_order", "step", *COUNTS, shapley.alias("shapley"))
