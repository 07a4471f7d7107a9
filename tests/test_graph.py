import random
from collections import Counter, defaultdict, deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.operators import graph as g
from keelson.operators.components import weak_components
from keelson.session import run_dir
from keelson.sources.edges import parse_edge_lines, read_edge_list

EDGE_FILE = ["# Directed graph", "#from to", "1 2", "3 2", "10 2", "1 2", "", "2 2", "2 007 extra", "  #12 34", "\t5\t6 \r"]


def edge_lines(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id bigint, line string")


def test_edge_list_reversed_into_sorted_lists(spark):
    edges = parse_edge_lines(edge_lines(spark, EDGE_FILE))
    got = {r.node: r.sources for r in g.in_neighbor_lists(edges).collect()}
    assert got == {"2": ["1", "1", "10", "2", "3"], "007": ["2"], "6": ["5"]}


def test_edge_line_with_one_field_fails(spark):
    with pytest.raises(Exception, match="one field"):
        parse_edge_lines(edge_lines(spark, ["1 2", "3"])).collect()


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


graph_strategy = st.lists(st.tuples(st.sampled_from(["1", "01", "2", "3", "007", "7"]), st.sampled_from(["1", "01", "2", "3", "007", "7", None])), max_size=30)


@settings(max_examples=15, deadline=None)
@given(graph_strategy)
def test_reversal_laws(spark, pairs):
    e = edges_df(spark, pairs)
    kept = [(s, d) for s, d in pairs if d is not None]
    rev = g.reverse_edges(e).collect()
    assert Counter((r.source, r.node) for r in rev) == Counter(kept)
    lists = g.in_neighbor_lists(e).collect()
    assert sum(len(r.sources) for r in lists) == len(kept)
    assert all(r.sources == sorted(r.sources) for r in lists)


@settings(max_examples=15, deadline=None)
@given(graph_strategy)
def test_reciprocal_and_repeats_match_brute_force(spark, pairs):
    e = edges_df(spark, pairs)
    kept = [(s, d) for s, d in pairs if d is not None]
    s = set(kept)
    want = {(min(a, b), max(a, b)) for a, b in s if a != b and (b, a) in s}
    assert {(r.node_a, r.node_b) for r in g.reciprocal_pairs(e).collect()} == want
    reps = {(r.src, r.dst): r.occurrences for r in g.repeated_edges(e).collect()}
    assert reps == {k: v for k, v in Counter(kept).items() if v >= 2}


def python_pagerank(pairs, d=0.85, iters=500):
    nodes = sorted({x for p in pairs for x in p})
    n = len(nodes)
    out = Counter(s for s, _ in pairs)
    w = Counter(pairs)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (s, t), c in w.items():
            new[t] += d * r[s] * c / out[s]
        r = new
    return r


def test_pagerank_matches_dense_iteration(spark):
    rnd = random.Random(3)
    pairs = [(str(rnd.randint(0, 12)), str(rnd.randint(0, 15))) for _ in range(60)] + [("1", "1"), ("1", "1")]
    got = {r.node: r.rank for r in g.pagerank(edges_df(spark, pairs)).collect()}
    want = python_pagerank(pairs)
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_reaching_hub_matches_bfs(spark):
    rnd = random.Random(5)
    pairs = [(str(rnd.randint(0, 30)), str(rnd.randint(0, 30))) for _ in range(70)] + [("1", "01"), ("01", "1"), ("1", "1")]
    preds = defaultdict(set)
    for s, t in pairs:
        preds[t].add(s)
    dist, queue = {"1": 0}, deque(["1"])
    while queue:
        v = queue.popleft()
        for u in preds[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    want = {v: h for v, h in dist.items() if v != "1"}
    got = {r.node: r.hops for r in g.nodes_reaching(edges_df(spark, pairs), "1").collect()}
    assert got == want


def test_distinct_in_neighbors_and_degrees(spark):
    e = edges_df(spark, [("a", "b"), ("a", "b"), ("c", "b"), ("b", "b"), ("a", None)])
    row = g.distinct_in_neighbors(e).first()
    assert (row.node, row.sources, row.n_sources) == ("b", ["a", "b", "c"], 3)
    assert {r.node: r.degree for r in g.degrees(e, "dst").collect()} == {"b": 4}
    top = g.top_nodes(g.degrees(g.valid_edges(e), "src"), "degree", 2).collect()
    assert [(r.rank, r.node) for r in top] == [(1, "a"), (2, "b")]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(str(rnd.randint(0, 40)), str(rnd.randint(0, 40))) for _ in range(35)] + [("x", "x"), ("y", None), ("07", "7")]
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for s, d in pairs:
        if d is None:
            continue
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    got = {r.node: r.component for r in weak_components(edges_df(spark, pairs)).collect()}
    assert got == want


def test_pagerank_without_a_usable_catalog(spark, monkeypatch):
    from py4j.protocol import Py4JError
    from pyspark.sql.readwriter import DataFrameWriter

    def refuse(self, *args, **kwargs):
        raise Py4JError("catalog unavailable")

    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("e", "a")]
    want = python_pagerank(pairs)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", refuse)
    got = {r.node: r.rank for r in g.pagerank(edges_df(spark, pairs)).collect()}
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_pagerank_with_a_hot_source(spark):
    rnd = random.Random(8)
    # One source holds most edges, so its value is sent to them.
    pairs = [("hub", str(rnd.randint(0, 30))) for _ in range(200)] + [(str(rnd.randint(0, 30)), str(rnd.randint(0, 30))) for _ in range(40)]
    want = python_pagerank(pairs)
    got = {r.node: r.rank for r in g.pagerank(edges_df(spark, pairs)).collect()}
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_in_neighbor_pages_of_text_files(spark, tmp_path):
    lines = [f"{i * 7 % 50} hub" for i in range(60)] + ["5 hub"] * 25 + ["# note", "", "1 2 weight", "hub hub"]
    for i in range(2):
        (tmp_path / f"part{i}.txt").write_text("\n".join(lines[i::2]) + "\n")
    pages = g.in_neighbor_pages(read_edge_list(spark, str(tmp_path)), page_size=10).orderBy("node", "page").collect()
    hub = [r for r in pages if r.node == "hub"]
    assert [r.page for r in hub] == list(range(1, 10)) and [len(r.sources) for r in hub] == [10] * 8 + [6]
    assert [s for r in hub for s in r.sources] == sorted([str(i * 7 % 50) for i in range(60)] + ["5"] * 25 + ["hub"])
    assert [tuple(r) for r in pages if r.node != "hub"] == [("2", 1, ["1"])]


def test_unsettled_pagerank_fails_and_leaves_no_table(spark):
    before = spark.catalog.listTables()
    with pytest.raises(RuntimeError, match="still change"):
        g.pagerank(edges_df(spark, [("a", "b"), ("b", "a"), ("c", "a"), ("a", "d"), ("d", "c")]), max_iterations=2)
    assert spark.catalog.listTables() == before


def test_pagerank_keeps_few_files_and_the_session_settings(spark):
    import os

    def folders():
        return set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))

    spark.range(1).checkpoint()
    before, settings = folders(), dict(spark.conf.getAll)
    ranks = g.pagerank(edges_df(spark, [("a", "b"), ("b", "a"), ("c", "a"), ("a", "d"), ("d", "c")]), tolerance=0.1)
    (new,) = folders() - before
    assert sorted(os.listdir(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/{new}")) == ["nodes", "step0", "step1"]
    assert dict(spark.conf.getAll) == settings and ranks.count() == 4


def test_ids_that_share_a_number_get_others(spark, monkeypatch):
    number = g.node_number
    monkeypatch.setattr(g, "node_number", lambda node, seed: number(node, seed) if seed else number(node, seed) % 2)
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")]
    nodes, links = g.numbered_graph(edges_df(spark, [*pairs, ("f", None)]), "src", "dst", run_dir(spark, "numbers"))
    names = {r.node: r.name for r in nodes.collect()}
    assert sorted(names.values()) == list("abcdef") and sorted((names[r.u], names[r.v]) for r in links.collect()) == pairs
