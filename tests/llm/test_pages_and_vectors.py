"""Operators on web pages and embeddings, on small made-up rows with odd ones among them."""

from __future__ import annotations

import time

import numpy as np
import pytest

from vintagelens.llm import vector_links
from vintagelens.llm.components import connected_components
from vintagelens.llm.labelled_pages import MARK, labelled_pages
from vintagelens.llm.link_trust import host_links, judge_urls
from vintagelens.llm.main_text import extract_main_text, train_block_field
from vintagelens.llm.page_blocks import page_blocks
from vintagelens.llm.vector_links import Centers, link_recall, link_vectors, pruned_neighbours, range_search


def test_held_out_pages_get_their_labels():
    field = train_block_field(labelled_pages(200))
    right = total = 0
    for page in labelled_pages(100, seed=8):
        blocks = page_blocks(page)
        truth = [b.text.startswith(MARK) for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        right += sum(bool(a) == b for a, b in zip(field.labels(blocks), truth, strict=True))
        total += len(blocks)
    assert right / total > 0.98


def test_main_text_has_the_article_only(spark):
    page = (
        '<html><head><title>No</title><script>"</p>"</script></head><body><nav><ul><li><a href="/a">Menu</a></li></ul></nav>'
        "<article><h1>Fish &amp;  chips</h1><p>First\n line<br>goes on.<p>Second &lt;one&gt;.</article><!-- no --><footer>Imprint</footer>"
    )
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<nav><a href='x'>only", 0), (4, "u", "<nav><a href='x'>only", 0)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, id int")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 5
    assert texts[1] == "Fish & chips\n\nFirst line goes on.\n\nSecond <one>."
    assert (texts[2], texts[3], texts[4]) == ("", "", "")


def test_long_pages_of_open_tags_are_read_in_one_pass():
    for unit in ("<div>", "<a ", "<ul><li>", "<script", "</b", "<div></p>"):
        start = time.process_time()
        page_blocks(unit * (400_000 // len(unit)))
        assert time.process_time() - start < 10  # a search through all open elements takes minutes
    texts = lambda page: [b.text for b in page_blocks(page)]
    assert texts("<ul><li>a<ol><li>b<li>c</ol>d<li>e</ul>f") == ["a", "b", "c", "d", "e", "f"]
    assert texts("<p>a</p>b <c <!-- d") == ["a", "b <c"]
    assert texts("<p>a</p><!-- b > c") == texts("<p>a<script>b > c") == ["a"]


def test_longest_rule_wins_and_trust_follows_links(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x"), ("block", "net", "/")]
    rows = [
        (1, "http://good.com/", "<a href='http://a.org/x'>"), (2, "http://a.org/", None), (3, "http://SPAM.net/es/", None),
        (4, "http://farm.org/q?u=1", '<a class="x" href="https://Spam.net/es/">'), (5, None, None), (6, "http://m.bad.com/x1#t", None), (7, "no url", None),
    ]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[k].verdict for k in range(1, 8)] == ["allow", "allow", "block", "block", "allow", "block", "allow"]
    assert [found[k].rule for k in range(1, 8)] == ["com/", None, "net/", None, None, "bad.com/x", None]
    assert (found[4].host, found[4].path, found[5].host, found[7].path) == ("farm.org", "/q", "", "")


def test_links_are_read_however_far_their_address_stands(spark):
    far = "<a title='" + "x" * 5000 + "' \n HREF  =  'https://Far.org:80/x'>"
    page = f"{far}<a href='/here'><A rel=x href=//near.org/y><abbr href='http://no.org'><a data-href='http://not.org' href=http://this.org><a <a " + "<a " * 20_000
    rows = spark.createDataFrame([("home.org", page), ("", far), ("quiet.org", None)], "host string, html string")
    assert {tuple(r) for r in host_links(rows).collect()} == {("home.org", name) for name in ("far.org:80", "near.org", "this.org")}


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 500 for k in range(500, 560)} | {7: 7}


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 16))
    points[100:180] = points[0] + 0.05 * rng.normal(size=(80, 16))
    points[180:190] = points[5]
    rows = [(k, [float(x) for x in p.astype(np.float32)], k % 2 if k < 100 else 0) for k, p in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[5][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    linked = link_vectors(vectors).cache()
    found = {r.vec_id: r for r in linked.collect()}
    good = np.array([r[1] for r in rows[:300]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:300]])
    close = (good @ good.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [found[k].n_links for k in range(300)] == (close.sum(axis=1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))
    assert link_recall(vectors, linked, every=3) == 1.0


def test_lone_pairs_are_found_in_clusters_of_any_size(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8000, 64)) + 0.5  # one side is denser, so some clusters are large
    points[4000:] = points[:4000] + 0.1 * rng.normal(size=(4000, 64))
    rows = [(k, p, 0) for k, p in enumerate(points.astype(np.float32).tolist())]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert found.filter("n_links = 1").count() >= 0.995 * len(rows)


def test_lone_pairs_are_found_in_overlapping_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "FEW", 1)
    test_lone_pairs_are_found_in_clusters_of_any_size(spark)


def test_labels_of_a_few_clusters_are_searched_once(spark):
    points = np.random.default_rng(9).normal(size=(5000, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(0, k, p) for k, p in enumerate(points.tolist())], "label long, node long, vec array<float>")
    placed = vector_links._clusters(nodes)
    assert placed.count() == 5000
    assert placed.select("cluster", "part").distinct().count() == 2


def test_centres_in_groups_are_found_as_if_all_were_compared():
    rng = np.random.default_rng(6)
    points, vectors = rng.normal(size=(3000, 16)), rng.normal(size=(500, 16))
    exact, grouped = Centers(points).nearest(vectors), Centers(points, most=100).nearest(vectors)
    assert np.mean([len(set(a) & set(b)) for a, b in zip(exact.tolist(), grouped.tolist(), strict=True)]) > 2.9


def dense_groups(seed: int, size: int) -> np.ndarray:
    """Two dense groups with at most three links between them, and lone points."""
    for apart in np.arange(0.05, 0.5, 0.005):
        rng = np.random.default_rng(seed)
        middle, aside = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        groups = [middle + step * aside + 0.015 * rng.normal(size=(size, 64)) for step in (0, apart)]
        points = np.concatenate((*groups, rng.normal(size=(500, 64)))).astype(np.float32).astype(float)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        if (points[:size] @ points[size : 2 * size].T >= 0.98).sum() <= 3:
            break
    return points


def smallest_reached(n: int, links: list[tuple[int, int]]) -> list[int]:
    near: list[list[int]] = [[] for _ in range(n)]
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    place = [-1] * n
    for k in range(n):
        ahead = [k] if place[k] < 0 else []
        while ahead:
            at = ahead.pop()
            if place[at] < 0:
                place[at] = k
                ahead += near[at]
    return place


@pytest.mark.parametrize("size", [60, 300])
def test_dense_groups_with_few_links_between_them_are_joined(size):
    for seed in range(5):
        points = dense_groups(seed, size)
        true = np.argwhere(points @ points.T >= 0.98).tolist()
        found = range_search(points, pruned_neighbours(points), 0.98)
        assert smallest_reached(len(points), found) == smallest_reached(len(points), true)


def test_vectors_of_dense_groups_get_their_component(spark):
    points = dense_groups(1, 200)
    rows = [(k, p, 0) for k, p in enumerate(points.tolist())]
    linked = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).cache()
    close = points @ points.T >= 0.98
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked.collect()}
    places = smallest_reached(len(points), np.argwhere(close).tolist())
    assert found == {k: (int(close[k].sum()) - 1, places[k]) for k in range(len(points))}


def test_a_table_without_vectors_and_names_that_clash(spark):
    held = spark.createDataFrame([(1, [1.0, 0.0], 3, 5, 6), (1, [1.0, 0.0], 3, 7, 8), (2, [1.0, 0.01], 3, 9, 9)], "vec_id long, embedding array<float>, label int, node int, component int")
    assert sorted(map(tuple, link_vectors(held).collect())) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert link_vectors(held.limit(0)).count() == 0
