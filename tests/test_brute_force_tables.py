"""Jobs without reference SQL, checked against plain-Python computations on the small tables."""

import csv
import os
from collections import Counter, defaultdict, deque

import duckdb
import numpy as np
import pytest

from keelson.plans import graph, keywords
from keelson.streaming import ingest


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(sql):
    return duckdb.connect().execute(sql).fetchall()


def expected_records(tables):
    want = {}
    for line_id, line in rows(f"SELECT line_id, line FROM '{tables}/catalog_lines.parquet'"):
        text = line[:-1] if line.endswith("\r") else line
        if text[:1].isdigit():
            rec = next(csv.reader([text]))
            want[line_id] = (int(rec[0]), rec[1], rec[2])
    return want


def test_catalog_lines_parse_like_python_csv(spark, tables):
    got = {r.line_id: (r.movie_id, r.title, r.genres) for r in keywords.read_catalog_lines_table(spark, tables).collect()}
    assert got == expected_records(tables)


def test_catalog_ingest_keeps_greatest_line_per_movie(spark, tables):
    want = {}
    for line_id, rec in sorted(expected_records(tables).items()):
        want[rec[0]] = rec
    got = {r.movie_id: (r.movie_id, r.title, r.genres) for r in ingest.catalog_lines_ingest(spark, tables).collect()}
    assert got == want


@pytest.fixture(scope="module")
def links(tables):
    return rows(f"SELECT src, dst FROM '{tables}/links.parquet' WHERE dst IS NOT NULL")


def test_heavy_link_targets_within_bounds(spark, tables, links):
    m = len(links)
    indeg = Counter(d for _, d in links)
    got = {r.node: r.in_degree_est for r in graph.approx_heavy_link_targets(spark, tables).collect()}
    assert {n for n, c in indeg.items() if c >= 0.01 * m} <= set(got)
    assert all(indeg[n] >= 0.009 * m and abs(got[n] - indeg[n]) <= 0.001 * m for n in got)


def test_distinct_in_neighbor_estimates_within_bounds(spark, tables, links):
    sources = defaultdict(set)
    for s, d in links:
        sources[d].add(s)
    got = {r.node: r.n_sources_est for r in graph.approx_distinct_in_neighbors(spark, tables).collect()}
    assert set(got) == set(sources)
    for node, s in sources.items():
        n = len(s)
        assert got[node] == n if n < 100 else abs(got[node] - n) <= 0.05 * n


def test_approx_genre_top_keywords_within_bounds(spark, tables):
    counts = {(r.genre, r.word): r.n for r in keywords.genre_keyword_counts(spark, tables).collect()}
    per = defaultdict(list)
    for (g, w), n in counts.items():
        per[g].append(n)
    got = defaultdict(list)
    for r in keywords.approx_genre_top_keywords(spark, tables).collect():
        got[r.genre].append((r.word, r.n_est))
    assert set(got) == set(per)
    for g, ns in per.items():
        total, ranked = sum(ns), sorted(ns, reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        assert len(got[g]) == min(10, len(ns)) == len({w for w, _ in got[g]})
        for w, est in got[g]:
            assert counts[(g, w)] >= c10 - 0.001 * total and abs(est - counts[(g, w)]) <= 0.001 * total


def test_sources_reaching_hub_match_bfs(spark, tables, links):
    preds = defaultdict(set)
    for s, d in links:
        preds[d].add(s)
    dist, queue = {"1": 0}, deque(["1"])
    while queue:
        v = queue.popleft()
        for u in preds[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    got = {r.node: r.hops for r in graph.sources_reaching_hub(spark, tables).collect()}
    assert got == {v: h for v, h in dist.items() if v != "1"}


def test_pagerank_matches_dense_iteration(spark, tables, links):
    nodes = sorted({x for p in links for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    out, weights = Counter(s for s, _ in links), Counter(links)
    src = np.array([idx[s] for s, _ in weights])
    dst = np.array([idx[d] for _, d in weights])
    share = np.array([c / out[s] for (s, _), c in weights.items()])
    dangling = np.array([out[v] == 0 for v in nodes])
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(400):
        new = np.full(len(nodes), 0.15 / len(nodes) + 0.85 * r[dangling].sum() / len(nodes))
        np.add.at(new, dst, 0.85 * share * r[src])
        r = new
    got = {x.node: x.rank for x in graph.link_pagerank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6


def test_catalog_keyword_job_matches_python(spark, tables):
    from keelson.functions.text import DELETED_CHARACTERS

    stops = {w for (w,) in rows(f"SELECT word FROM '{tables}/stop_words.parquet'")}
    deleted = str.maketrans("", "", DELETED_CHARACTERS)
    counts = defaultdict(Counter)
    for _, (_, title, genres) in expected_records(tables).items():
        words = [w for w in title.translate(deleted).lower().split() if w not in stops]
        for genre in genres.split("|"):
            if genre:
                counts[genre].update(words)
    want = {}
    for genre, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        if ranked:
            want[genre] = [w for w, _ in ranked]
    got = {r.genre: r.words for r in keywords.catalog_top_keywords_job(spark, tables).collect()}
    assert got == want


def test_connected_components_match_union_find(spark, tables, links):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        root = v
        while parent[root] != root:
            root = parent[root]
        while parent[v] != root:
            parent[v], v = root, parent[v]
        return root

    for s, d in links:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in graph.link_connected_components(spark, tables).collect()}
    assert got == {v: find(v) for v in list(parent)}
