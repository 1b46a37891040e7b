"""Hard negatives: rows of another label that score almost as high as a positive.

Anchors are joined into a spanning tree of short edges. A candidate's score with
an anchor differs from its score with the anchor's parent by at most the length of
the edge times the candidate's norm, so scores at a parent bound those at its
children. Only candidates whose bounds reach into the range of scores that an
anchor asks for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored
from vintagelens.llm.vector_blocks import best_places, equal_rows, finite, matrix, paired_blocks, split_sides

#: Anchors in one tree, and candidates that are scored side by side.
TREE = 1024
CANDIDATES = 4096


class AnchorTree:
    """Anchors joined by the shortest edges that reach all, in levels below the first one."""

    def __init__(self, anchors: np.ndarray) -> None:
        self.anchors = anchors
        squares = (anchors**2).sum(axis=1)
        away = lambda k: np.maximum(0, squares + squares[k] - 2 * anchors @ anchors[k])
        root = int(np.argmin(squares - 2 * anchors @ anchors.mean(axis=0)))
        depth, self.parent, nearest = np.zeros(len(anchors), int), np.full(len(anchors), root), away(root)
        self.edge, left = np.zeros(len(anchors)), np.ones(len(anchors), bool)
        left[root] = False
        while left.any():
            new = int(np.argmin(np.where(left, nearest, np.inf)))
            left[new] = False
            self.edge[new], depth[new] = np.sqrt(nearest[new]), depth[self.parent[new]] + 1
            beyond = away(new)
            closer = left & (beyond < nearest)
            nearest[closer], self.parent[closer] = beyond[closer], new
        self.levels = [np.flatnonzero(depth == level) for level in range(depth.max() + 1)]

    def scores(self, candidates: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, candidates and their scores, by level of the tree.

        Every candidate that scores from lowest to highest with an anchor is
        among those given with it; others may be.
        """
        norms = np.sqrt((candidates**2).sum(axis=1))
        low = np.full((len(self.anchors), len(candidates)), -np.inf)
        high = np.full(low.shape, np.inf)
        for depth, level in enumerate(self.levels):
            if depth:
                reach = self.edge[level, None] * norms * (1 + 1e-9)
                low[level], high[level] = low[self.parent[level]] - reach, high[self.parent[level]] + reach
            asked = np.flatnonzero(((high[level] >= lowest[level, None]) & (low[level] <= highest[level, None])).any(axis=0))
            exact = self.anchors[level] @ candidates[asked].T
            low[np.ix_(level, asked)] = high[np.ix_(level, asked)] = exact
            yield level, asked, exact


def _scan(mine: Callable[..., Iterator[pa.Table]], schema: pa.Schema, scale: float, take: int) -> Callable[[pa.Table], pa.Table]:
    """Work through a pair of blocks tree by tree; anchors of a label come together."""

    def scan(table: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        rows, anchors = split_sides(table)
        if len(rows) and len(anchors):
            codes = np.floor(matrix(rows) * scale)
            # Of equal rows only the first few by id can be among the best.
            first = equal_rows(np.column_stack((codes, rows.column("label").to_numpy())))[1] <= take
            rows, codes = rows.filter(pa.array(first)), codes[first]
            anchors = anchors.sort_by([("label", "ascending"), ("id", "ascending")])
            for start in range(0, len(anchors), TREE):
                part = anchors.slice(start, TREE)
                found += mine(rows, codes, part, AnchorTree(np.floor(matrix(part) * scale)))
        return pa.concat_tables(found)

    return scan


POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
NEGATIVES = pa.schema([*POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _positives(take: int) -> Callable[..., Iterator[pa.Table]]:
    def mine(rows: pa.Table, codes: np.ndarray, anchors: pa.Table, tree: AnchorTree) -> Iterator[pa.Table]:
        """The best rows of each anchor's own label; what is found raises the bar for the rest."""
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        asked, wanted = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        value, place = np.full((len(asked), take), -np.inf), np.full((len(asked), take), -1)
        for start in range(0, len(ids), CANDIDATES):
            chunk = slice(start, start + CANDIDATES)
            for level, seen, scores in tree.scores(codes[chunk], value[:, -1].copy(), np.full(len(asked), np.inf)):
                seen = seen + start
                other = (labels[seen] != wanted[level, None]) | (ids[seen] == asked[level, None])
                scores = np.concatenate((value[level], np.where(other, -np.inf, scores)), axis=1)
                places = np.concatenate((place[level], np.broadcast_to(seen, (len(level), len(seen)))), axis=1)
                row, column = best_places(scores, ids[places], take)
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                value[level[row], rank], place[level[row], rank] = scores[row, column], places[row, column]
        row, column = np.nonzero(place >= 0)
        yield pa.table([asked[row], ids[place[row, column]], value[row, column].astype(np.int64)], schema=POSITIVES)

    return mine


def _negatives(take: int, least: int, most: int) -> Callable[..., Iterator[pa.Table]]:
    def mine(rows: pa.Table, codes: np.ndarray, anchors: pa.Table, tree: AnchorTree) -> Iterator[pa.Table]:
        """For each positive of an anchor the best rows of other labels within its range."""
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        asked, wanted = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        given = anchors.column("positives").combine_chunks()
        held, owner = given.flatten(), np.repeat(np.arange(len(asked)), np.diff(given.offsets.to_numpy()))
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        score, name = np.full((len(asked), rank.max(initial=0) + 1), np.nan), np.zeros((len(asked), rank.max(initial=0) + 1), np.int64)
        score[owner, rank], name[owner, rank] = held.field("score").to_numpy(), held.field("id").to_numpy()
        lowest, highest = np.nanmin(score, axis=1) * least / 100, np.nanmax(score, axis=1) * most / 100
        for start in range(0, len(ids), CANDIDATES):
            chunk = slice(start, start + CANDIDATES)
            for level, seen, scores in tree.scores(codes[chunk], lowest - 1, highest + 1):
                seen = seen + start
                scores = np.where(labels[seen] == wanted[level, None], np.nan, scores)
                for k in range(score.shape[1]):
                    bar = score[level, k, None]
                    fits = (least * bar <= 100 * scores) & (100 * scores <= most * bar)
                    hit = np.flatnonzero(fits.any(axis=1))
                    row, column = best_places(np.where(fits[hit], scores[hit], -np.inf), ids[seen], take)
                    at = level[hit[row]]
                    columns = [asked[at], name[at, k], score[at, k].astype(np.int64), ids[seen[column]], scores[hit[row], column].astype(np.int64)]
                    yield pa.table(columns, schema=NEGATIVES)

    return mine


def _first(rows: DataFrame, by: list[str], score: str, id: str, take: int) -> DataFrame:
    """The first take rows of each group by falling score, ties by the smaller id, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), id))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= take)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
    scale: float = 256.0, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Per anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Components become whole numbers, floor(scale * x), and a score is their inner
    product, exact up to 2^53. An anchor's positives are the other rows of its
    label that score highest with it. A positive's negatives are the highest
    scoring rows of other labels whose score is least to most percent of the
    positive's. Ties go to the smaller id. Anchors or positives with too few
    partners get all there are; a positive without any gives no row.

    Rows with a null id, label or vector or a null or non-finite component take no
    part, on either side. Only vectors of equal length are compared. Of rows that
    repeat an id, one counts.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vec"))
        return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vec")) & (F.size("vec") > 0))

    rows, asked = usable(vectors), usable(anchors)
    blocks = paired_blocks(rows, asked).groupBy("length", "i", "j")
    found = blocks.applyInArrow(_scan(_positives(positives), POSITIVES, scale, positives), "anchor_id long, positive_id long, positive_score long")
    found = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    known = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = asked.join(known, "id").select("id", "label", "vec", "positives").transform(stored)

    none = F.lit(None).cast(asked.schema["positives"].dataType).alias("positives")
    blocks = paired_blocks(rows.select("id", "label", "vec", none), asked).groupBy("length", "i", "j")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = blocks.applyInArrow(_scan(_negatives(negatives, least, most), NEGATIVES, scale, negatives), schema).transform(stored)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
