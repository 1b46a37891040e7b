"""Mix sources to target shares of words by entropy balancing.

Every source gets a target number of words. Documents then get the copy counts
that meet the targets while staying as close as possible, in relative entropy,
to taking each of max_copies copies with an even chance. The dual of that problem is
convex with one multiplier a source; its solution tilts the chances of a document
exponentially by its number of words: a source that must give more than its share
gives it in long documents first, one that must give less leaves long ones out.
The rates are then rounded into whole copies, so that the words taken from a
source come as near its target as single documents allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are dealt into so many slices by a hash of their id;
#: running totals go over slices first, then within one slice, so that no task
#: needs a source whole.
SLICES = 4096
#: Newton steps at most, and how near its target (as a share) a source's rates must
#: come; rounding settles the rest.
STEPS = 60
TOLERANCE = 1e-4
#: Rounds of rounding: each settles what the last document to fit had left open.
ROUNDS = 2
#: Single documents that are then changed, each the one of the best size.
CLOSING = 2


def word_count(text: Column) -> Column:
    """Words of a text: runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, max_copies: int) -> DataFrame:
    """One row a source: source, source_no, source_size, target.

    Sources share volume times all words by weight (weights repeat over the
    sources in code point order, null last). A target stops at max_copies times
    its source; the excess goes to the others by weight until none is above.
    The table has one row a source, so its windows are small.
    """
    every = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    by_room = every.orderBy(F.col("cap") / F.col("weight"), "source_no")
    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(volume) * F.sum("source_size").over(every) - capped) / open_weight
    return (
        totals.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("level", level)
        # Where every source with less room is full, this level is the common one.
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(every))
        .withColumn("target", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))))
        .select("source", "source_no", "source_size", "target")
    )


def _tilted(multiplier: Column, max_copies: int) -> Column:
    """Mean copies of a document of this size: max_copies * sigmoid(multiplier * size / mean size)."""
    return F.lit(float(max_copies)) / (1 + F.exp(-multiplier * F.col("size") / F.col("mean")))


def source_multipliers(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """The targets with each source's mean size and the multiplier that meets its target.

    Newton's steps on the dual run for all sources side by side. Each sums the
    gradient (words the rates take, less the target) and its slope over all
    documents, which count by size, as equal sizes have equal rates. Steps stay
    between the multipliers known to be too small and too large. Sums are exact
    decimals, so that every run finds the same multipliers.
    """
    held = sizes.groupBy("source", "size").agg(F.count("*").alias("docs"))
    held = held.join(targets.select(F.col("source").alias("of"), "source_no"), F.col("source").eqNullSafe(F.col("of")))
    held = held.filter("size > 0").select("source_no", "size", "docs").transform(stored)
    means = held.groupBy("source_no").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    far = F.lit(float("inf"))
    state = targets.join(means, "source_no", "left").select(
        *targets.columns, "mean", F.lit(0.0).alias("m"), (-far).alias("low"), far.alias("high"),
        # Full and empty sources need no multiplier: all their rates are at an end.
        ((F.col("target") <= 0) | (F.col("target") >= max_copies * F.col("source_size"))).alias("done"),
    ).transform(stored)
    for _ in range(STEPS):
        if state.filter("not done").isEmpty():
            break
        rate, exact = _tilted(F.col("m"), max_copies), "decimal(38,6)"
        words = F.col("size") * F.col("docs") * rate
        slope = words * (1 - rate / max_copies) * F.col("size") / F.col("mean")
        sums = held.join(state.filter("not done").select("source_no", "m", "mean"), "source_no").groupBy("source_no").agg(
            F.sum(words.cast(exact)).cast("double").alias("words"), F.sum(slope.cast(exact)).cast("double").alias("slope"),
        )
        over = F.col("words") - F.col("target")
        low, high = F.when(over < 0, F.col("m")).otherwise(F.col("low")), F.when(over > 0, F.col("m")).otherwise(F.col("high"))
        reach = 2 * (1 + F.abs("m"))
        newton = F.col("m") - F.greatest(-reach, F.least(reach, over / F.greatest("slope", F.lit(1e-9))))
        inside = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = F.abs(over) <= F.greatest(F.lit(0.5), TOLERANCE * F.col("target"))
        same = F.col("done") | near
        state = state.join(sums, "source_no", "left").select(
            *targets.columns, "mean", F.when(same, F.col("m")).otherwise(inside).alias("m"), low.alias("low"), high.alias("high"), same.alias("done"),
        ).transform(stored)
    return state.select(*targets.columns, "mean", "m")


def _with_need(rows: DataFrame) -> DataFrame:
    """Adds need, the words each source still lacks (or has too many, if negative), and its sign.

    Sums of sources are stored before they are joined: Spark then knows how small
    they are, and does not send all documents of a source to one task.
    """
    taken = rows.groupBy("source_no").agg(F.sum(F.col("copies") * F.col("size")).alias("now")).transform(stored)
    rows = rows.join(taken, "source_no").withColumn("need", F.col("target") - F.col("now"))
    return rows.withColumn("sign", F.when(F.col("need") < 0, -1).otherwise(1))


def _closed(rows: DataFrame, max_copies: int) -> DataFrame:
    """Change one document of each source by one copy: the one that brings it nearest its target."""
    rows = _with_need(rows)
    off = F.abs(F.abs("need") - F.col("size"))
    can = (F.col("copies") + F.col("sign")).between(0, max_copies) & (off < F.abs("need"))
    rows = rows.withColumn("choice", F.when(can, F.struct(off.alias("off"), "size", "id", "row")))
    best = rows.groupBy("source_no").agg(F.min("choice").alias("best")).transform(stored)
    chosen = F.col("choice").isNotNull() & F.col("choice").eqNullSafe(F.col("best"))
    copies = F.col("copies") + F.when(chosen, F.col("sign")).otherwise(0)
    return rows.join(best, "source_no").select("id", "row", "source_no", "size", "source_size", "target", "rate", copies.alias("copies"))


def _settled(rows: DataFrame, seed: int, max_copies: int) -> DataFrame:
    """Change documents of each source by one copy, in hashed order, while that brings it nearer its target."""
    rows = _with_need(rows)
    can = (F.col("copies") + F.col("sign")).between(0, max_copies) & (F.col("size") <= F.abs("need"))
    rows = rows.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("fits", F.when(can, F.col("size")).otherwise(0))
    rows = rows.withColumn("slice", F.pmod("order", F.lit(SLICES)))
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("source_no", "slice").agg(F.sum("fits").alias("held"))
    slices = slices.select("source_no", "slice", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "slice").orderBy("order", "id", "row").rowsBetween(Window.unboundedPreceding, 0)
    chosen = (F.col("fits") > 0) & (F.col("before") + F.sum("fits").over(inside) <= F.abs("need"))
    rows = rows.join(slices, ["source_no", "slice"]).withColumn("chosen", chosen)
    copies = F.col("copies") + F.when(F.col("chosen"), F.col("sign")).otherwise(0)
    return rows.select("id", "row", "source_no", "size", "source_size", "target", "rate", copies.alias("copies"))


def _drawn(row: Column, max_copies: int) -> Column:
    """Copies of a document before rounding is settled: a number between 0 and 1 that
    depends on the row only rounds its rate up or down."""
    drawn = F.pmod(F.xxhash64("id", row, F.lit(-1)), F.lit(1 << 30)) / float(1 << 30)
    return F.least(F.floor(F.col("rate") + drawn), F.lit(max_copies)).cast("long")


def _with_rates(rows: DataFrame, solved: DataFrame, max_copies: int) -> DataFrame:
    """Adds what is known of each row's source, and the row's rate by its size."""
    full = (F.col("source_size") > 0) & (F.col("target") >= max_copies * F.col("source_size"))
    tilted = F.when(F.col("size") == 0, F.lit(max_copies / 2)).otherwise(_tilted(F.col("m"), max_copies))
    rate = F.when(full, F.lit(float(max_copies))).when((F.col("source_size") > 0) & (F.col("target") <= 0), F.lit(0.0)).otherwise(tilted)
    solved = solved.withColumnRenamed("source", "of")
    return rows.join(solved, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)


def _sized(docs: DataFrame, id: str, text: str, source: str) -> list[Column]:
    return [docs[id].alias("id"), docs[source].alias("source"), word_count(docs[text]).alias("size")]


def _mixture(docs: DataFrame, weights: Sequence[float], volume: float, max_copies: int, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The copies of every document, and the solved sources that their rates come from."""
    # Repeated rows are told apart by their number among equals; all equals have one order.
    again = Window.partitionBy("id", "source", "size").orderBy(F.lit(0))
    sizes = docs.select(*_sized(docs, *columns)).withColumn("row", F.row_number().over(again)).transform(stored)
    targets = source_targets(sizes, weights, volume, max_copies).transform(stored)
    solved = source_multipliers(sizes, targets, max_copies)
    rows = _with_rates(sizes, solved, max_copies).select(
        "id", "row", "source_no", "size", "source_size", "target", "rate", _drawn(F.col("row"), max_copies).alias("copies"),
    ).transform(stored)
    for seed in range(ROUNDS):
        rows = _settled(rows, seed, max_copies).transform(stored)
    for _ in range(CLOSING):
        rows = _closed(rows, max_copies).transform(stored)
    return rows, solved


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    volume: float = 1.5,
    max_copies: int = 2,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Copies of every document: id, size, source_size, target, rate, copies, taken.

    One row comes back for each input row. A null source is a source of its
    own. Documents without words (null or empty text) have size 0 and no
    influence; their rate is half of max_copies, or the end at which all rates of
    their source are. Rows that repeat an id count each for itself. An empty
    table gives an empty result, and the same rows give the same copies in every
    run.
    """
    rows, _ = _mixture(docs, weights, volume, max_copies, (id, text, source))
    return rows.select(
        F.col("id").alias(id), "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    volume: float = 1.5,
    max_copies: int = 2,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns.

    Documents whose id repeats are taken as often as the mix takes one of them.
    Nearly all copies follow from a document's own size and source. Only those that
    rounding changed are looked up, so that texts need not be shuffled to meet them.
    """
    rows, solved = _mixture(docs, weights, volume, max_copies, (id, text, source))
    drawn = _drawn(F.lit(1), max_copies)
    changed = rows.withColumn("drawn", drawn).groupBy(F.col("id").alias("_id")).agg(
        F.min("copies").alias("_copies"), F.min("drawn").alias("least"), F.max("drawn").alias("most"),
    )
    changed = changed.filter("least != _copies or most != _copies").select("_id", "_copies").transform(stored)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *_sized(docs, id, text, source))
    taken = _with_rates(whole, solved, max_copies).join(changed, F.col("id").eqNullSafe(F.col("_id")), "left")
    taken = taken.select("doc", F.coalesce("_copies", drawn).cast("int").alias("copies")).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
