"""Near-duplicate vectors by search in a pruned neighbour graph.

Vectors of a large label are dealt into overlapping clusters. Each cluster builds a
flat graph: every vector points to close ones, pruned so that no neighbour can be
reached through a closer one. The neighbour lists of all clusters are united.
Each vector is then searched for from the medoid of its clusters: a greedy search
leads to its surroundings, and every hit within range is expanded in turn. A
cluster too large for one graph has several, whose vectors are also compared with
one another, so that no two vectors of a cluster miss each other. Hits join
vectors into components, within which all cosines are worked out exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.components import connected_components
from vintagelens.llm.stored import stored

#: Vectors that a cluster should have, and clusters that each vector goes to.
CLUSTER = 1500
OVERLAP = 3
#: A label with up to so many centres is one cluster. Overlapping ones would each hold
#: half of it or more, and most of the work on them would be done several times.
FEW = 2 * OVERLAP
#: Centres of a label that each vector is compared with. More centres are looked
#: through in groups, and only the groups closest to the vector.
CENTERS = 20_000
GROUPS_SEEN = 32
#: Neighbours that a vector keeps, chosen among so many closest ones; how much
#: closer a way round may be before a neighbour is dropped.
NEIGHBOURS = 24
#: Further neighbours drawn from all over, which pruning leaves alone: they lead
#: from one dense group to another.
FAR = 8
CLOSEST = 32
SLACK = 1.2
#: Candidates that a search keeps in sight, besides all hits.
BEAM = 24
#: Vectors of a component that are compared in one step.
BLOCK = 1000


def _matrix(table: pa.Table, name: str = "vec") -> np.ndarray:
    flat = table.column(name).combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and not all are 0."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pruned_neighbours(points: np.ndarray) -> list[np.ndarray]:
    """Per point the numbers of its neighbours after robust pruning.

    Candidates are the closest points and as many drawn from all over; lists
    are then pruned once more with the points that point back. A few of the drawn
    points stay in any case, so that a dense group keeps ways out.
    """
    near = points @ points.T
    np.fill_diagonal(near, -2)
    take = min(CLOSEST, len(points) - 1)
    if take < 1:
        return [np.zeros(0, int) for _ in points]
    closest = np.argpartition(-near, take - 1, axis=1)[:, :take]
    drawn = np.random.default_rng(0).integers(0, len(points), (len(points), CLOSEST))

    lists = _pruned(near, np.arange(len(points)), np.concatenate((closest, drawn), axis=1))
    back: list[list[int]] = [[] for _ in lists]
    for k, row in enumerate(lists):
        for to in row.tolist():
            back[to].append(k)
    joined = [np.union1d(row, np.array(more[: 8 * CLOSEST], int)) for row, more in zip(lists, back, strict=True)]
    long = np.array([k for k, row in enumerate(joined) if len(row) > NEIGHBOURS], int)
    if len(long):
        padded = np.full((len(long), max(len(joined[k]) for k in long)), -1)
        for place, k in enumerate(long):
            padded[place, : len(joined[k])] = joined[k]
        for k, row in zip(long, _pruned(near, long, padded), strict=True):
            joined[k] = row
    return [np.union1d(row, far[far != k]) for k, (row, far) in enumerate(zip(joined, drawn[:, :FAR], strict=True))]


def _pruned(near: np.ndarray, owners: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Candidates (a row for each owner, -1 for none) without those that a closer one leads to."""
    rows, every = np.sort(rows, axis=1), np.arange(len(owners))
    again = np.pad(rows[:, 1:] == rows[:, :-1], ((0, 0), (1, 0)))
    value = np.where((rows < 0) | again | (rows == owners[:, None]), -3, near[owners[:, None], rows])
    order = np.argsort(-value, axis=1, kind="stable")
    rows, value = np.take_along_axis(rows, order, axis=1), np.take_along_axis(value, order, axis=1)
    left, kept = value > -3, np.full((len(owners), NEIGHBOURS), -1)
    for step in range(NEIGHBOURS):
        best = np.argmax(left, axis=1)
        kept[:, step] = np.where(left[every, best], rows[every, best], -1)
        # Half the squared distances: from the kept one, and from the owner.
        left &= SLACK**2 * (1 - near[kept[:, step, None], rows]) > 1 - value
        left[every, best] = False
    return [row[row >= 0] for row in kept]


def _build(table: pa.Table) -> pa.Table:
    nodes = table.column("node").to_numpy()
    lists = [nodes[row] for row in pruned_neighbours(_matrix(table))]
    return pa.table({"node": nodes, "to": pa.array(lists, pa.list_(pa.int64()))})


def range_search(points: np.ndarray, lists: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs of points with a cosine of at least least, found by walking the graph.

    All points are searched for side by side, from the medoid and from their own
    neighbours. Each search expands the best candidate in sight until none is
    left. Where hits fill the sight, the search goes on with all of them and with
    the best candidates out of range. A hit already joined to its query is not
    reported again.
    """
    n, width = len(points), max(1, *(len(x) for x in lists))
    links = np.full((n, width), -1)
    for k, row in enumerate(lists):
        links[k, : len(row)] = row
    start = int(np.argmax(points @ points.mean(axis=0)))
    seen = np.zeros((n, n), bool)
    seen[:, start] = True
    sight = np.full((n, BEAM), -1)
    value = np.full((n, BEAM), -2.0)
    done = np.ones((n, BEAM), bool)
    sight[:, 0], value[:, 0], done[:, 0] = start, points @ points[start], False
    own = np.flatnonzero(np.arange(n) != start)
    seen[own, own] = True
    sight[own, 1], value[own, 1], done[own, 1] = own, 1, False
    pairs: list[np.ndarray] = []
    active = np.arange(n)
    while len(active):
        best = np.argmax(np.where(done[active], -3, value[active]), axis=1)
        done[active, best] = True
        reached = links[sight[active, best]]
        fresh = (reached >= 0) & ~seen[active[:, None], reached]
        query, column = np.nonzero(fresh)
        target, owner = reached[query, column], active[query]
        seen[owner, target] = True
        close = np.full(reached.shape, -2.0)
        close[query, column] = np.einsum("ij,ij->i", points[owner], points[target])
        hits = np.nonzero(close >= least)
        pairs.append(np.stack((active[hits[0]], reached[hits]), axis=1))
        merged = np.concatenate((value[active], close), axis=1)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :BEAM]
        pick = lambda old, new: np.take_along_axis(np.concatenate((old, new), axis=1), order, axis=1)
        sight[active], done[active] = pick(sight[active], reached), pick(done[active], ~fresh)
        value[active] = np.take_along_axis(merged, order, axis=1)
        active = active[~done[active].all(axis=1)]
    pairs += [_expanded(points, links, seen[k], k, least) for k in np.flatnonzero(value[:, -1] >= least).tolist()]
    pairs.append(np.stack((np.arange(n), np.full(n, start)), axis=1)[points @ points[start] >= least])
    found = np.concatenate(pairs)
    return _spanning(n, found[found[:, 0] != found[:, 1]])


def _expanded(points: np.ndarray, links: np.ndarray, seen: np.ndarray, query: int, least: float) -> np.ndarray:
    """All hits of a query, from what it has seen: expands every hit and the best others."""
    value = np.full(len(points), -2.0)
    fresh, ahead = np.flatnonzero(seen), np.zeros(len(points), bool)
    while len(fresh):
        value[fresh] = points[fresh] @ points[query]
        ahead[fresh] = True
        others = np.where(value < least, value, -2)
        bound = max(np.partition(others, -BEAM)[-BEAM], -1.5) if len(others) > BEAM else -1.5
        now = np.flatnonzero(ahead & (value >= bound))
        ahead[now] = False
        reached = np.zeros(len(points) + 1, bool)
        reached[links[now]] = True  # the last place takes the -1 of short lists
        fresh = np.flatnonzero(reached[:-1] & (value == -2))
    hits = np.flatnonzero(value >= least)
    return np.stack((np.full(len(hits), query), hits), axis=1)


def _spanning(n: int, pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as join the same points."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[ra] = rb
            kept.append((a, b))
    return kept


def _search(least: float) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        nodes, order = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(order))
        lists = []
        for row in table.column("to").to_pylist():
            at = np.searchsorted(nodes, row)
            at = np.minimum(at, len(nodes) - 1)
            lists.append(at[nodes[at] == np.array(row, np.int64)] if len(row) else np.zeros(0, int))
        found = np.array(range_search(_matrix(table), lists, least), int).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return search


def _count_links(least: float) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """Linked vectors of the second block for each node of the first."""
        left, right = (table.filter(pa.array(table.column("side").to_numpy() == side)) for side in (0, 1))
        close = _matrix(left) @ _matrix(right).T >= least
        close &= left.column("node").to_numpy()[:, None] != right.column("node").to_numpy()[None, :]
        return pa.table({"node": left.column("node"), "linked": close @ right.column("copies").to_numpy()})

    return count


def _joining(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few true places (row, column) as join the same rows and columns."""
    rows_left, columns_left = close.any(axis=1), close.any(axis=0)
    kept = [np.zeros((2, 0), int)]
    while rows_left.any():
        rows = np.array([np.argmax(rows_left)])
        rows_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(close[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            kept.append(np.stack((rows[np.argmax(close[np.ix_(rows, columns)], axis=0)], columns)))
            if not len(columns):
                break
            reached = np.flatnonzero(close[:, columns].any(axis=1) & rows_left)
            rows_left[reached] = False
            if len(reached):
                kept.append(np.stack((reached, columns[np.argmax(close[np.ix_(reached, columns)], axis=1)])))
            rows = reached
    found = np.concatenate(kept, axis=1)
    return found[0], found[1]


def _compare(least: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        """Links between the vectors of two parts of a cluster."""
        left, right = (table.filter(pa.array(table.column("side").to_numpy() == side)) for side in (0, 1))
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = _joining(_matrix(left) @ _matrix(right).T >= least)
        return pa.table({"a": left.column("node").to_numpy()[a], "b": right.column("node").to_numpy()[b]})

    return compare


class Centers:
    """Cluster centres of one label; more than most are kept in groups around some of them."""

    def __init__(self, points: np.ndarray, most: int = CENTERS) -> None:
        self.points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
        self.groups: list[np.ndarray] = []
        if len(points) > most:
            self.heads = self.points[:: int(len(points) ** 0.5)]
            runs = range(0, len(points), 10_000)
            owner = np.concatenate([np.argmax(self.points[k : k + 10_000] @ self.heads.T, axis=1) for k in runs])
            self.groups = [np.flatnonzero(owner == g) for g in range(len(self.heads))]

    def nearest(self, vectors: np.ndarray, take: int = OVERLAP) -> np.ndarray:
        """Per vector the numbers of the closest centres; -1 where there are fewer."""
        vectors = vectors.astype(np.float32)
        if not self.groups:
            return np.argsort(-(vectors @ self.points.T), axis=1)[:, :take]
        best = np.full((len(vectors), take), -1)
        value = np.full((len(vectors), take), -2, np.float32)
        seen = np.zeros((len(vectors), len(self.heads)), bool)
        np.put_along_axis(seen, np.argsort(-(vectors @ self.heads.T), axis=1)[:, :GROUPS_SEEN], True, axis=1)
        for g, held in enumerate(self.groups):
            rows = np.flatnonzero(seen[:, g])
            near = np.concatenate((value[rows], vectors[rows] @ self.points[held].T), axis=1)
            names = np.concatenate((best[rows], np.broadcast_to(held, (len(rows), len(held)))), axis=1)
            order = np.argpartition(-near, take - 1, axis=1)[:, :take]
            value[rows], best[rows] = np.take_along_axis(near, order, axis=1), np.take_along_axis(names, order, axis=1)
        return best


def _clusters(nodes: DataFrame) -> DataFrame:
    """Each vector once for every cluster it belongs to: cluster, parts, part, node, vec."""
    drawn = F.pmod(F.xxhash64("node", F.lit(7)), F.lit(CLUSTER)) == 0
    picked = nodes.filter(drawn).select("label", "node", "vec").toArrow().sort_by("node")  # one vector in CLUSTER
    sizes = np.diff(picked.column("vec").combine_chunks().offsets.to_numpy()) if len(picked) else np.zeros(0, int)
    names = picked.column("label").to_numpy()
    several = [key for key, held in Counter(zip(names.tolist(), sizes.tolist(), strict=True)).items() if held > FEW]
    centers = {(k, size): Centers(_matrix(picked.filter(pa.array((names == k) & (sizes == size))))) for k, size in several}
    shared = nodes.sparkSession.sparkContext.broadcast(centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_pylist(), [len(v) for v in batch.column("vec")]
            chosen: list[list[int]] = [[0]] * batch.num_rows
            groups: dict[tuple[int, int], list[int]] = {}
            for k, key in enumerate(zip(labels, sizes, strict=True)):
                groups.setdefault(key, []).append(k)
            for key, rows in groups.items():
                middle = shared.value.get(key)
                if middle is not None:
                    near = middle.nearest(_matrix(pa.table(batch.take(pa.array(rows)))))
                    for k, row in zip(rows, near.tolist(), strict=True):
                        chosen[k] = [c for c in row if c >= 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], [*batch.schema.names, "clusters"])

    spread = nodes.select("label", "node", "vec").mapInArrow(assign, "label long, node long, vec array<float>, clusters array<int>")
    spread = spread.select("label", F.size("vec").alias("size"), F.explode("clusters").alias("number"), "node", "vec")
    spread = spread.select(F.xxhash64("label", "size", "number").alias("cluster"), "node", "vec")
    held = spread.groupBy("cluster").agg(F.ceil(F.count("*") / (3 * CLUSTER)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", "cluster"), F.col("parts")).cast("int")
    return spread.join(held, "cluster").select("cluster", "parts", part.alias("part"), "node", "vec")


def _links_between_parts(placed: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between vectors in different parts of one cluster."""
    cut = placed.filter("parts > 1")
    later, earlier = F.sequence(F.col("part") + 1, F.col("parts") - 1), F.sequence(F.lit(0), F.col("part") - 1)
    one = cut.filter("part < parts - 1").select("cluster", F.col("part").alias("i"), F.explode(later).alias("j"), F.lit(0).alias("side"), "node", "vec")
    two = cut.filter("part > 0").select("cluster", F.explode(earlier).alias("i"), F.col("part").alias("j"), F.lit(1).alias("side"), "node", "vec")
    return one.union(two).groupBy("cluster", "i", "j").applyInArrow(_compare(least), "a long, b long")


def link_vectors(vectors: DataFrame, least: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: id, n_links, component_id, kept.

    Vectors of equal label (and length) link when their cosine, in double
    precision, is at least least. n_links counts the others linked directly,
    component_id is the smallest id reachable by links, and kept marks the
    vector that stands for its component. Vectors with a null label, null or
    non-finite components, or length 0 link with nothing. Equal vectors are
    searched for once. No pair below least links; pairs above it are found as
    far as the search reaches them (see link_recall).
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<float>").alias("vec"))
    good = rows.filter(F.col("label").isNotNull() & usable(F.col("vec")))
    nodes = good.groupBy("label", "vec").agg(F.min("id").alias("node"), F.count("*").alias("copies")).transform(stored)
    placed = _clusters(nodes).transform(stored)
    lists = placed.groupBy("cluster", "part").applyInArrow(_build, "node long, to array<long>")
    lists = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("to"))
    found = placed.join(lists, "node").groupBy("cluster", "part").applyInArrow(_search(least), "a long, b long")
    found = found.union(_links_between_parts(placed, least)).transform(stored)
    joined = connected_components(found).transform(stored)

    members = nodes.join(joined, "node").select("component", "node", "copies", "vec")
    sizes = joined.groupBy("component").agg(F.count("*").alias("held"))
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    members = members.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    one = members.select("component", F.col("own").alias("i"), F.explode(every).alias("j"), F.lit(0).alias("side"), "node", "copies", "vec")
    two = members.select("component", F.explode(every).alias("i"), F.col("own").alias("j"), F.lit(1).alias("side"), "node", "copies", "vec")
    counted = one.union(two).groupBy("component", "i", "j").applyInArrow(_count_links(least), "node long, linked long")
    counted = counted.groupBy("node").agg(F.sum("linked").alias("linked"))

    known = nodes.join(joined, "node", "left").join(counted, "node", "left").select(
        F.col("label").alias("l"), F.col("vec").alias("v"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    result = rows.join(known, (F.col("label") == F.col("l")) & (F.col("vec") == F.col("v")), "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def link_recall(vectors: DataFrame, linked: DataFrame, every: int = 100, least: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> float:
    """Share of the true links of every n-th vector that link_vectors has counted.

    The audited vectors are compared with all others of their label.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vec")).filter(F.col("label").isNotNull() & usable(F.col("vec")))
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    dot = F.aggregate(F.zip_with("vec", "other", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    asked = rows.filter(F.col("id") % every == 0).select(F.col("id").alias("asked"), "label", F.col("vec").alias("other"))
    true = rows.join(asked, "label").filter((F.col("id") != F.col("asked")) & (dot >= least * norm(F.col("vec")) * norm(F.col("other"))))
    true = true.groupBy("asked").agg(F.count("*").alias("true"))
    both = true.join(linked, F.col("asked") == F.col(id)).agg(F.sum("true").alias("true"), F.sum(F.least("true", "n_links")).alias("found")).first()
    return both.found / both.true if both.true else 1.0
