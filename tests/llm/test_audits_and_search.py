"""The filter audit, hard negatives and nearest neighbours against plain counts and comparisons of all rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from vintagelens.llm.filter_audit import audit_filters
from vintagelens.llm.hard_negatives import AnchorTree, hard_negatives
from vintagelens.llm.nearest_neighbours import VantageTree, nearest_neighbours

DOCUMENTS = "doc_id long, text string, source string, part string, is_first int"
LABELS = "doc_id long, quality int, toxic int"
VECTORS = "vec_id long, embedding array<float>, label int, id string"


def plain_audit(rows, labels):
    """The audit document by document."""
    good = {r[0] for r in labels if r[1] == 1}
    toxic = {r[0] for r in labels if r[2] == 1}
    smallest = {}
    for id, text, *_ in rows:
        smallest[text or ""] = min(id, smallest.get(text or "", id))
    found, removed = {}, Counter()
    for order in permutations("ABCDE"):
        for id, text, source, *_ in rows:
            text = text or ""
            words = [w for w in re.split("[ \t-\r]+", text) if w]
            fails = {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": smallest[text] < id,
            }
            gone = False
            for step, name in enumerate(order, 1):
                counts = found.setdefault((source or "", "".join(order), step), [0] * 6)
                here = fails[name] and not gone
                only = fails[name] and sum(fails.values()) == 1
                for k, one in enumerate((not fails[name] and not gone, here, fails[name] and gone, only, here and id in good, here and id in toxic)):
                    counts[k] += one
                removed[source or "", name] += here
                gone |= fails[name]
    return {key: (*counts, removed[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_filter_audit_equals_a_count_of_every_document(spark):
    prose = " ".join(f"word{k}" for k in range(60))
    rows = [
        (1, prose, "a"), (2, prose, "a"), (3, prose, "b"), (4, None, None), (5, "", "a"), (6, "one two", "b"), (7, "one " * 80, "b"), (8, "LOUD " + prose, None),
        (9, prose + " #", ""), (10, "\x0b \t" + "A" * 40, "a"), (11, "$ " * 60, "b"), (11, "$ " * 60, "c"), (12, "café 😀 " * 30, "c"),
    ]
    rows = [(*row, "other", 3) for row in rows]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, None, 1), (6, 0, 1), (11, 1, None), (99, 1, 1)]
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 600 * 4


def test_filter_audit_of_no_documents_is_empty(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).isEmpty()


@pytest.fixture(scope="module")
def vectors():
    """Groups of near and equal vectors of several lengths, with unusable ones among them."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 12)) * rng.uniform(0.2, 2, (900, 1))
    points[300:500] = points[7] + 0.05 * rng.normal(size=(200, 12))
    points[500:700] = points[9]
    rows = [(k, [float(x) for x in p.astype(np.float32)], k % 3, "x") for k, p in enumerate(points)]
    odd = [(1000, None, 0, None), (1020, [0.0] * 12, 1, None), (1040, [float("nan")] * 12, 0, None), (1060, [None] * 12, 0, None), (1080, rows[3][1], None, None)]
    return rows + odd + [rows[20], rows[21], (1100, [1.0, 2.0], 0, None), (1101, [1.0, 1.0], 1, None), (1102, [1.0, 2.5], 0, None), (1103, [], 0, None)]


def usable(vectors, zeros, labelled):
    rows = {id: (vec, label) for id, vec, label, _ in vectors if vec and None not in vec and np.isfinite(vec).all() and (zeros or any(vec)) and (label is not None or not labelled)}
    return sorted((id, np.array(vec), label) for id, (vec, label) in rows.items())


def test_exact_search_equals_a_comparison_of_all_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS)
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), take=7, relax=1).collect()
    rows, want = usable(vectors, zeros=False, labelled=False), {}
    for id, vec, _ in (r for r in rows if r[0] % 20 == 0):
        near = sorted((-float((vec * other).sum()), to) for to, other, _ in rows if to != id and len(other) == len(vec))[:7]
        want |= {(id, rank): (to, -score) for rank, (score, to) in enumerate(near, 1)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == want


def test_relaxed_search_finds_most_neighbours_and_skips_leaves():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 32))[rng.integers(0, 40, 6000)] + 0.3 * rng.normal(size=(6000, 32))
    tree, ids, asked = VantageTree(points), np.arange(6000), points[:200]
    exact, relaxed = (tree.search(asked, ids, 10, relax)[1] for relax in (1, 1.5))
    assert (exact == np.argsort(-(asked @ points.T), axis=1)[:, :10]).all()
    assert np.mean([len(set(a) & set(b)) for a, b in zip(exact.tolist(), relaxed.tolist(), strict=True)]) >= 9
    assert (tree.bounds(asked) > 0).mean() > 0.5


def test_hard_negatives_equal_a_comparison_of_all_rows(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS)
    found = hard_negatives(table, table.filter("vec_id % 10 = 0"), scale=64.0).collect()
    rows, want = [(id, np.floor(vec * 64), label) for id, vec, label in usable(vectors, zeros=True, labelled=True)], set()
    for id, vec, label in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted((-int(vec @ other), to, its) for to, other, its in rows if to != id and len(other) == len(vec))
        for positive, name, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            want |= {(id, name, rank, to, -positive, -score) for rank, (score, to, _) in enumerate(near, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 200


def test_tree_bounds_leave_out_candidates_that_cannot_fit():
    rng = np.random.default_rng(1)
    anchors, candidates = 1 + 0.01 * rng.normal(size=(50, 8)), rng.normal(size=(400, 8))
    scored, true = 0, anchors @ candidates.T
    for level, seen, scores in AnchorTree(anchors).scores(candidates, np.full(50, 5.0), np.full(50, 6.0)):
        assert np.allclose(scores, true[np.ix_(level, seen)])
        missed = np.setdiff1d(np.arange(400), seen)
        assert not ((true[np.ix_(level, missed)] >= 5) & (true[np.ix_(level, missed)] <= 6)).any()
        scored += scores.size
    assert scored < true.size / 2


def test_searches_of_empty_tables_are_empty(spark):
    none = spark.createDataFrame([], VECTORS)
    assert nearest_neighbours(none, none).isEmpty()
    assert hard_negatives(none, none).isEmpty()
