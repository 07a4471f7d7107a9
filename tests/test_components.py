"""Strong components, the bow tie and clustering against plain versions on random graphs."""

import random
from itertools import combinations

import pytest

from keelson.operators import components
from keelson.operators.components import bow_tie, clustering, numbered_edges, numbered_nodes, strong_components

REGIONS_REVERSED = {"in": "out", "out": "in", "core": "core", "other": "other"}


def random_edges(seed):
    """Graphs with a cycle or two, chains, a hub, repeated links, links to oneself and missing targets."""
    rng = random.Random(seed)
    n = rng.choice([4, 12, 40])
    ids = ["007", "7", *map(str, range(10, 8 + n))]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(int(n * rng.choice([0.7, 1.2, 2])))]
    edges += [(ids[i], ids[i + 1]) for i in range(n // 3, n // 2)] + [(rng.choice(ids), ids[0]) for _ in range(n // 4)]
    return [*edges, edges[0], (ids[1], ids[1]), (rng.choice(ids), None), ("lone", None)]


def strong_sets(edges):
    """Tarjan's algorithm: the strongly connected components, single nodes too."""
    onward = {}
    for a, b in edges:
        onward.setdefault(a, set())
        if b is not None:
            onward[a].add(b)
            onward.setdefault(b, set())
    index, low, stack, found = {}, {}, [], []

    def visit(v):
        index[v] = low[v] = len(index)
        stack.append(v)
        for w in onward[v]:
            if w not in index:
                visit(w)
            if w in stack:
                low[v] = min(low[v], low[w])
        if low[v] == index[v]:
            at = stack.index(v)
            found.append(set(stack[at:]))
            del stack[at:]

    for v in onward:
        if v not in index:
            visit(v)
    return onward, found


def reach(onward, start):
    seen, todo = set(start), list(start)
    while todo:
        for w in onward[todo.pop()]:
            if w not in seen:
                seen.add(w)
                todo.append(w)
    return seen


def plain_bow_tie(edges):
    onward, parts = strong_sets(edges)
    backward = {v: {a for a in onward if v in onward[a]} for v in onward}
    core = min(parts, key=lambda p: (-len(p), min(p)))
    after, before = reach(onward, core), reach(backward, core)
    return {v: "core" if v in core else "in" if v in before else "out" if v in after else "other" for v in onward}


@pytest.mark.parametrize("seed", range(5))
def test_bow_tie_equals_tarjan(spark, seed):
    edges = random_edges(seed)
    table = spark.createDataFrame(edges, "src string, dst string")
    assert dict(bow_tie(table).collect()) == plain_bow_tie(edges)


def test_reversed_links_swap_in_and_out(spark):
    edges = [e for e in random_edges(11) if e[1] is not None]
    table = spark.createDataFrame(edges, "src string, dst string")
    regions = dict(bow_tie(table).collect())
    assert dict(bow_tie(table, src="dst", dst="src").collect()) == {v: REGIONS_REVERSED[r] for v, r in regions.items()}


def test_all_strong_components(spark):
    edges = [e for e in random_edges(3) + [(f"a{i}", f"a{(i + 1) % 9}") for i in range(9)] if e[1] is not None]
    table = spark.createDataFrame(edges, "src string, dst string")
    nodes = numbered_nodes(table.selectExpr("src as node").union(table.selectExpr("dst")).distinct(), "node")
    names = {r.number: r.node for r in nodes.collect()}
    found = {}
    for r in strong_components(numbered_edges(table, nodes, "src", "dst")).collect():
        found.setdefault(names[r.component], set()).add(names[r.node])
    assert found == {min(p): p for p in strong_sets(edges)[1] if len(p) > 1}


@pytest.mark.parametrize("seed", range(2))
def test_clustering_equals_all_pairs_of_neighbors(spark, seed):
    edges = random_edges(seed) + [("hub", str(i)) for i in range(10, 40)]
    near = {}
    for a, b in edges:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for v, others in near.items():
        if len(others) > 1:
            closed = sum(b in near[a] for a, b in combinations(sorted(others), 2))
            want[v] = (len(others), closed, closed / (len(others) * (len(others) - 1) / 2))
    found = {r.node: tuple(r)[1:] for r in clustering(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == want and sum(t for _, t, _ in found.values()) % 3 == 0


def test_graphs_without_links(spark):
    table = spark.createDataFrame([("b", None), ("a", None), ("a", "a")], "src string, dst string")
    assert dict(bow_tie(table).collect()) == {"a": "core", "b": "other"}
    assert clustering(table).collect() == [] and bow_tie(table.limit(0)).collect() == []


def test_a_core_of_most_nodes_needs_no_further_search(spark, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("no other component can be as large")

    monkeypatch.setattr(components, "strong_components", refuse)
    edges = [(f"n{i}", f"n{(i + 1) % 6}") for i in range(6)] + [("before", "n0"), ("n3", "after"), ("lone", None)]
    assert dict(bow_tie(spark.createDataFrame(edges, "src string, dst string")).collect()) == plain_bow_tie(edges)


def test_the_busiest_node_can_be_outside_the_core(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    hub = [("hub", "z")] * 4 + [("z", "hub")] * 4
    equal = [("b0", "b1"), ("b1", "b0"), *hub]
    for edges in (ring + hub, equal):
        assert dict(bow_tie(spark.createDataFrame(edges, "src string, dst string")).collect()) == plain_bow_tie(edges)
