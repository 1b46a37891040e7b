"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact set-similarity join with grouped prefixes:

* Documents with the same shingle set are one class; only classes are compared.
* Shingles are ordered from rare to frequent, by counters of a fixed size. Two
  sets can be similar enough only if they share a shingle among their first few,
  their prefixes, so only these travel, once and packed. A shingle that no other
  prefix holds cannot pair anything, and most classes drop out here.
* Classes with the same prefix and size form one group. Groups that share a
  prefix shingle and are of similar size are paired. Short parities of the sets
  tell most chance pairs apart; only the rest are verified on the whole sets.
* Copies that all resemble one another would give a pair for every two of them.
  Members are therefore first compared with one member of each list they are in;
  only pairs that these links have not joined already are then compared one by
  one. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.components import connected_components
from vintagelens.llm.shingles import mix, runs, shingle_sets
from vintagelens.llm.stored import stored

#: Counters that estimate how many sets hold a shingle: more than this many
#: different shingles share them. They decide which shingles are compared first,
#: so they change the work and never the result. Two bytes each are broadcast.
COUNTERS = 1 << 22
#: Counters travel in slices of this many.
SLICE = 1 << 16
#: Bits that mark the classes whose whole sets are needed.
MARKS = 1 << 23
#: Shingles of prefixes are compared in parts of about this many, and leave a task in runs of twice as many.
PART = 1 << 18


def _class_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One fingerprint a set; equal sets have equal ones."""
    sums = [mix(s ^ np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets]
    return mix(np.array(sums, np.uint64)).view(np.int64)


def _parities(held: np.ndarray) -> np.ndarray:
    """Whether the shingles that fall on each bit are odd in number; one bit to two a shingle.

    Every bit in which two sets differ stands for a shingle that only one of them has."""
    bits = 64 << max(0, (len(held) - 1).bit_length() - 6)
    odd = np.bincount((held & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _sizes(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch):
                sets = shingle_sets(run.column("text"), n)
                held = pa.array([len(s) for s in sets], pa.int64())
                parities = pa.array([_parities(s) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([run.column("id"), held, pa.array(_class_ids(sets)), parities], ["id", "n", "node", "parities"])

    return sizes


def prefix_length(n: int, percent: int) -> int:
    """First shingles of a set of n, one of which any similar enough set shares."""
    return n - -(-percent * n // 100) + 1


def _new_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Class and set of each document; copies within the partition count once."""
    seen: set[int] = set()
    for batch in batches:
        for run in runs(batch):
            sets = shingle_sets(run.column("text"), n)
            for node, held in zip(_class_ids(sets).tolist(), sets, strict=True):
                if len(held) and node not in seen:
                    seen.add(node)
                    yield node, held


def _counter(held: np.ndarray) -> np.ndarray:
    return (held >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _counts(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for _, held in _new_sets(batches, n):
            np.add.at(total, _counter(held), np.uint32(1))
        for k, part in enumerate(total.reshape(-1, SLICE)):
            if part.any():
                short = pa.compress(np.minimum(part, np.iinfo(np.uint16).max).astype(np.uint16), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "counts": pa.array([short], pa.binary())})

    return counts


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, number = np.zeros(SLICE, np.uint64), None
    for batch in batches:
        number = batch.column("slice")[:1]
        for part in batch.column("counts"):
            total += np.frombuffer(pa.decompress(part.as_buffer(), 2 * SLICE, "zstd"), np.uint16)
    if number is not None:
        counts = np.minimum(total, np.iinfo(np.uint16).max).astype(np.uint16).tobytes()
        yield pa.RecordBatch.from_arrays([number, pa.array([counts], pa.binary())], ["slice", "counts"])


def shingle_frequencies(rows: DataFrame, n: int) -> np.ndarray:
    """About how many different sets hold the shingles of each counter."""
    parts = rows.mapInArrow(_counts(n), "slice int, counts binary").groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary")
    total = np.zeros((COUNTERS // SLICE, SLICE), np.uint16)
    for part in parts.collect():  # one row a slice, whatever the number of documents
        total[part.slice] = np.frombuffer(part.counts, np.uint16)
    return total.ravel()


def _dealt_prefixes(n: int, percent: int, often: Broadcast, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The prefixes of all sets, dealt into parts by shingle: a row has all that a run of sets gives a part."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64((1 << 48) - 1)
        nodes: list[int] = []
        tokens: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            counts = [len(t) for t in tokens]
            token = np.concatenate(tokens)
            part = (token % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            place = np.concatenate([np.arange(k, dtype=np.int32) for k in counts])
            columns = [np.split(c[order], starts[1:]) for c in (token, np.repeat(np.array(nodes, np.int64), counts), place)]
            nodes.clear()
            tokens.clear()
            packed = [pa.array([x.tobytes() for x in c], pa.binary()) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(found), *packed], ["part", "token", "node", "place"])

        size = 0
        for node, held in _new_sets(batches, n):
            # Rare shingles first; among equals the sorted fingerprints decide.
            order = (often.value[_counter(held)].astype(np.uint64) << np.uint64(48)) | (held & low)
            first = np.argsort(order, kind="stable")[: prefix_length(len(held), percent)]
            tokens.append(held[first])
            nodes.append(node)
            size += len(first)
            if size >= 2 * PART:
                yield flush()
                size = 0
        if nodes:
            yield flush()

    return dealt


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one part, the shingles that are in the prefixes of several classes."""
    kinds = {"token": np.int64, "node": np.int64, "place": np.int32}
    packed: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            packed[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    if packed["token"]:
        order = np.argsort(np.concatenate(packed["token"]), kind="stable")
        token, node, place = (np.concatenate(x)[order] for x in packed.values())
        starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        several = np.minimum.reduceat(node, starts) != np.maximum.reduceat(node, starts)
        kept = np.repeat(several, np.diff(starts, append=len(token)))
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (token, node, place)], list(kinds))


def _whole_sets(n: int, wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, held in _new_sets(batches, n):
            if wanted.value[node % MARKS >> 3] >> (node % 8) & 1:
                yield pa.RecordBatch.from_pydict({"node": pa.array([node]), "held": pa.array([held.view(np.int64)], pa.list_(pa.int64()))})

    return whole


def _sets_of(rows: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The whole sets (node, held) of the given classes, read from their texts.

    A bitmap of a fixed size tells tasks which sets may be asked for, so that
    neither texts nor other sets travel; the join drops those let through by chance.
    """
    mark = F.pmod("node", F.lit(MARKS)) + 1
    marks = nodes.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    wanted = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for part in marks.collect():  # at most MARKS bits in all
        wanted[part.part - 1] = np.frombuffer(part.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(wanted.ravel())
    sets = rows.mapInArrow(_whole_sets(n, shared), "node long, held array<long>")
    return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _prefixes(rows: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Per class with a partner in sight: node, n, prefix (its shared shingles and their places)."""
    spark = rows.sparkSession
    often = spark.sparkContext.broadcast(shingle_frequencies(rows, n))
    held = classes.agg(F.sum(F.col("n") * F.col("copies"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), held * (100 - percent) // 100 // PART)
    dealt = rows.mapInArrow(_dealt_prefixes(n, percent, often, parts), "part int, token binary, node binary, place binary")
    shared = dealt.groupBy("part").applyInArrow(_shared_shingles, "token long, node long, place int")
    found = shared.groupBy("node").agg(F.array_sort(F.collect_set(F.struct("place", "token"))).alias("prefix"))
    return found.join(classes.select("node", "n"), "node")


def _differing_bits(a: str, b: str) -> F.Column:
    """Bits in which two parities differ, the longer one folded to the shorter; null if one fold is not enough."""

    def folded(x: str, y: str) -> F.Column:
        half = (F.size(x) / 2).cast("int")
        halves = F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > F.size(y), halves).otherwise(F.col(x))

    differing = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differing, F.lit(0), lambda total, x: total + x)


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose parities differ in more bits than similar sets do in shingles."""
    one = classes.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("parities").alias("of_a"))
    two = classes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("parities").alias("of_b"))
    differing = F.coalesce(_differing_bits("of_a", "of_b"), F.lit(0))
    near = (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(one, "a").join(two, "b").filter(near).select("a", "b")


def _similar(pairs: DataFrame, classes: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = _possible(pairs, classes, percent).transform(stored)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().transform(stored)
    sets = _sets_of(rows, nodes, n).transform(stored)
    one = sets.select(F.col("node").alias("a"), F.col("held").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("held").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(one, "a").join(two, "b").withColumn("common", common)
    return joined.filter(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _pairs(a: F.Column, b: F.Column) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _class_links(rows: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that join all that are similar enough."""
    key = ["n", "prefix"]
    prefixes = _prefixes(rows, classes, n, percent).transform(stored)
    groups = prefixes.groupBy(*key).agg(F.min("node").alias("grp")).transform(stored)
    members = prefixes.join(groups, key).select("grp", "node", "n").transform(stored)
    # So many shingles a set has from this one on.
    lists = groups.select("grp", "n", F.inline("prefix")).withColumn("after", F.col("n") - F.col("place"))

    # Sizes within one step are similar enough; each list and step has one leader: the set with the
    # fewest shingles before this one. Of many edited copies that is the least edited, which most resemble.
    step = F.floor(F.log(F.col("n").cast("double")) / -F.log(F.lit(percent / 100)))
    lists = lists.withColumn("step", step)
    leaders = lists.groupBy("token", "step").agg(F.min(F.struct("place", F.xxhash64("grp").alias("rank"), "grp", "n")).alias("leader"))
    led = lists.join(leaders, ["token", "step"]).groupBy("grp", "n", F.col("leader.grp").alias("leader"), F.col("leader.n").alias("m")).agg(F.count("*").alias("common"))
    # Similar sets share so many shingles of their prefixes. A leader that leads few of these lists
    # is left for later: pairs that are not compared here are if nothing else joins them.
    rest_of = lambda n: F.ceil(percent * n / 100) - 1
    shared = percent * (F.col("n") + F.col("m")) / (100 + percent) - F.greatest(rest_of(F.col("n")), rest_of(F.col("m")))
    led = led.filter(4 * F.col("common") >= shared).select("grp", "leader").union(groups.select("grp", F.col("grp").alias("leader"))).distinct()
    first = led.join(members, "grp").filter("node != leader").select(*_pairs(F.col("node"), F.col("leader"))).distinct().transform(stored)
    links = _similar(first, classes, rows, n, percent).transform(stored)

    known = connected_components(links)
    members = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")).transform(stored)
    spread = members.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lists = lists.join(spread, "grp")
    mixed = lists.groupBy("token").agg(F.min("low").alias("x"), F.max("high").alias("y")).filter("x != y").select("token")
    lists = lists.join(mixed, "token").select("token", "grp", "n", "after", "low", "high")
    other = lists.select("token", *[F.col(c).alias(f"{c}_2") for c in ("grp", "n", "after", "low", "high")])
    # From their first common shingle on, both sets must have enough left to be similar.
    # Different sets of one size differ in a shingle.
    common = F.least("after", "after_2", F.col("n") - (F.col("n") == F.col("n_2")).cast("int"))
    near = (F.col("grp") < F.col("grp_2")) & ((100 + percent) * common >= percent * (F.col("n") + F.col("n_2")))
    apart = F.least("low", "low_2") != F.greatest("high", "high_2")
    group_pairs = lists.join(other, "token").filter(near & apart).select("grp", "grp_2").distinct()
    within = spread.filter("low != high").select("grp", F.col("grp").alias("grp_2"))
    one = members.select("grp", F.col("node").alias("p"), F.col("component").alias("in_p"))
    two = members.select(F.col("grp").alias("grp_2"), F.col("node").alias("q"), F.col("component").alias("in_q"))
    rest = group_pairs.union(within).join(one, "grp").join(two, "grp_2").filter("in_p != in_q")
    rest = rest.select(*_pairs(F.col("p"), F.col("q"))).distinct().join(first, ["a", "b"], "left_anti").transform(stored)
    return links.union(_similar(rest, classes, rows, n, percent))


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, n_shingles, component_id.

    Words are runs without white space, A-Z in lower case; a document's set has
    its distinct n-word shingles, or its whole word sequence if it has fewer
    words. Two documents link when their sets' Jaccard similarity is at least
    percent hundredths; component_id is the smallest id reachable by links.
    Documents without words (or null text) have size 0 and link with nothing.
    Rows that repeat an id keep one row each and take part each with its text.
    Shingles and sets are compared by 64-bit fingerprints.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sized = rows.mapInArrow(_sizes(n), f"id {kind}, n long, node long, parities array<long>").transform(stored)
    same = [F.first(c).alias(c) for c in ("n", "parities")]
    classes = sized.filter("n > 0").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"), *same).transform(stored)
    joined = connected_components(_class_links(rows, classes, n, percent)).transform(stored)
    firsts = classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    firsts = firsts.join(smallest, "component").select("node", "component_id")
    found = sized.join(firsts, "node", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), own.alias("component_id"))


def one_document_per_class(docs: DataFrame, n: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of their class, with all their columns."""
    classes = near_duplicate_classes(docs, n, percent, id, text)
    others = classes.filter(F.col("component_id") != F.col(id)).select(id).distinct()
    return docs.join(others, id, "left_anti").select(*docs.columns)
