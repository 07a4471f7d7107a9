import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions.numeric import round_decimal
from keelson.operators import knn, neighbors

FEATURES = ["f1", "f2", "f3", "f4"]
SAMPLES = [
    (1, 4.0, 2.0, 1.0, 0.0, "a"),
    (2, 5.0, 2.5, 2.0, 0.5, "a"),
    (3, 7.0, 3.5, 4.0, 1.5, "b"),
    (4, 6.0, 3.0, 3.0, 1.0, "b"),
    (5, 4.0, 2.0, 1.0, 0.0, None),
    (6, 8.0, 4.0, 5.0, 2.0, ""),
    (7, 5.5, 2.75, 2.5, 0.75, None),
]


def samples(spark, rows=SAMPLES):
    return spark.createDataFrame(rows, "id bigint, f1 double, f2 double, f3 double, f4 double, species string")


def test_scaling_uses_all_rows(spark):
    scaled = {r.id: r.f1 for r in knn.min_max_scale(samples(spark), FEATURES).collect()}
    assert scaled == {1: 0.0, 2: 0.25, 3: 0.75, 4: 0.5, 5: 0.0, 6: 1.0, 7: 0.375}


def test_neighbors_in_order_with_ties_by_id(spark):
    train, queries = knn.scaled_split(samples(spark), "id", FEATURES, "species")
    got = {}
    for r in knn.nearest_neighbors(queries, train, FEATURES, 15).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.train_id, round(r.distance, 9)))
    assert got == {5: [(1, 0.0), (2, 0.5), (4, 1.0), (3, 1.5)], 6: [(3, 0.5), (4, 1.0), (2, 1.5), (1, 2.0)], 7: [(2, 0.25), (4, 0.25), (1, 0.75), (3, 0.75)]}


@pytest.mark.parametrize("k,expected", [(1, {5: "a", 6: "b", 7: "a"}), (3, {5: "a", 6: "b", 7: "a"}), (15, {5: "b", 6: "b", 7: "b"})])
def test_majority_labels(spark, k, expected):
    got = {r.id: r.species for r in knn.knn_classify(samples(spark), "id", FEATURES, "species", k).collect()}
    assert got == expected


def test_constant_feature_scales_to_zero(spark):
    rows = [(i, 1.0, float(i), 2.0, 3.0, "x" if i % 2 else None) for i in range(1, 7)]
    scaled = knn.min_max_scale(samples(spark, rows), FEATURES).collect()
    assert {r.f1 for r in scaled} == {0.0}


def test_missing_feature_fails(spark):
    rows = SAMPLES + [(8, None, 1.0, 1.0, 1.0, "a")]
    with pytest.raises(Exception, match="missing or non-numeric"):
        knn.require_features(samples(spark, rows), FEATURES).collect()


def test_rounding_matches_decimal_formatting(spark):
    values = [0.00015, 5e-05, 0.03125, 0.12345, 0.99995, 1.0, 0.0] + [i / 10000 + 0.00005 for i in range(0, 10000, 7)]
    rnd = random.Random(1)
    values += [rnd.random() for _ in range(3000)] + [rnd.random() / 1000 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_decimal("x", 4).alias("y")).collect()]
    assert got == [float("%.4f" % v) for v in values]


def squares_in_order(q, t):
    # Plain left-to-right addition; Python's sum() of floats compensates rounding, Spark does not.
    total = 0.0
    for a, b in zip(q, t):
        total += (a - b) * (a - b)
    return total


def brute_force(queries, train, k, exclude_self=False):
    out = {}
    for qid, q in queries:
        cands = [(math.sqrt(squares_in_order(q, t)), tid, lab) for tid, lab, t in train if not (exclude_self and tid == qid)]
        cands.sort(key=lambda c: (c[0], c[1]))
        out[qid] = [(tid, lab) for _, tid, lab in cands[:k]]
    return out


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=7))
def test_search_equals_full_scan(spark, seed, k):
    rnd = random.Random(seed)
    grid = [round(x * 0.1, 1) for x in range(11)]
    train = [(i, rnd.choice("xyz"), [rnd.choice(grid) for _ in range(4)]) for i in range(1, 400)]
    train += [(1000 + i, "hot", [0.5, 0.5, 0.5, 0.5]) for i in range(60)]
    queries = [(5000 + i, [rnd.choice(grid + [0.93, 0.07]) for _ in range(4)]) for i in range(25)] + [(6000, [1.0, 1.0, 1.0, 1.0])]
    tdf = spark.createDataFrame([(t, lab, *f) for t, lab, f in train], "train_id bigint, label string, f1 double, f2 double, f3 double, f4 double")
    qdf = spark.createDataFrame([(q, *f) for q, f in queries], "query_id bigint, f1 double, f2 double, f3 double, f4 double")
    got = {}
    for r in knn.nearest_neighbors(qdf, tdf, FEATURES, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.train_id, r.label))
    assert got == brute_force(queries, train, k)


@pytest.mark.parametrize("dims", [1, 3, 64])
def test_vector_search_equals_full_scan(spark, dims, monkeypatch):
    # Clusters of different density, outliers, equal vectors, and groups split into parts.
    monkeypatch.setattr(neighbors, "GROUP_PAIRS", 500)
    monkeypatch.setattr(neighbors, "BLOCK_PAIRS", 300)
    rnd = random.Random(dims)
    centers = [[rnd.random() for _ in range(dims)] for _ in range(5)]
    point = lambda: [round(x + rnd.gauss(0, rnd.choice([0.01, 0.1, 3.0])), 2) for x in rnd.choice(centers)]
    train = [(f"t{i}", rnd.choice("xyz"), point()) for i in range(500)]
    train += [(f"u{i}", "hot", centers[0]) for i in range(80)]
    queries = [(f"q{i}", point()) for i in range(60)] + [(f"t{i}", train[i][2]) for i in range(30)] + [("same", centers[0])]
    tdf = spark.createDataFrame(train, "t string, label string, vector array<double>").repartition(3)
    qdf = spark.createDataFrame(queries, "q string, vector array<double>")
    for alone in (False, True):
        got = {}
        for r in neighbors.nearest_vectors(qdf, tdf, 6, "q", "t", "label", exclude_self=alone).orderBy("q", "rank").collect():
            got.setdefault(r.q, []).append((r.t, r.label))
            assert r.rank == len(got[r.q])
        assert got == brute_force(queries, train, 6, exclude_self=alone)
    few = neighbors.nearest_vectors(qdf, tdf.limit(4), 6, "q", "t", "label")
    assert few.count() == 4 * len(queries)
    assert neighbors.nearest_vectors(qdf, tdf.limit(0), 6, "q", "t", "label").collect() == []
    assert neighbors.nearest_vectors(qdf.limit(0), tdf, 6, "q", "t", "label").collect() == []


def test_scaled_vectors_equal_scaled_columns(spark):
    rows = [(1, [0.1, 5.0, 2.0]), (2, [0.30001, 5.0, -1.0]), (3, [0.77777, 5.0, 0.0]), (4, None)]
    vectors = spark.createDataFrame(rows, "id int, v array<double>")
    columns = knn.min_max_scale(vectors.select("id", *[vectors.v[i].alias(f"x{i}") for i in range(3)]), ["x0", "x1", "x2"])
    want = {r.id: None if r.x0 is None else [r.x0, r.x1, r.x2] for r in columns.collect()}
    assert dict(knn.min_max_scale_vectors(vectors, "v").collect()) == want
    with pytest.raises(ValueError):
        knn.min_max_scale_vectors(spark.createDataFrame([*rows, (5, [1.0])], "id int, v array<double>"), "v")


def test_leave_one_out_excludes_self(spark):
    rnd = random.Random(9)
    rows = [(i, *[rnd.choice([0.1, 0.2, 0.3]) for _ in range(4)], rnd.choice(["p", "q"])) for i in range(1, 120)]
    loo = {r.id: r.predicted for r in knn.leave_one_out_predictions(samples(spark, rows), "id", FEATURES, "species", 5, decimals=None).collect()}
    lo = [min(r[j] for r in rows) for j in range(1, 5)]
    hi = [max(r[j] for r in rows) for j in range(1, 5)]
    scaled = [(r[0], r[5], [(r[j] - lo[j - 1]) / (hi[j - 1] - lo[j - 1]) for j in range(1, 5)]) for r in rows]
    nn = brute_force([(i, f) for i, _, f in scaled], scaled, 5, exclude_self=True)
    for qid, neigh in nn.items():
        votes = {}
        for _, lab in neigh:
            votes[lab] = votes.get(lab, 0) + 1
        assert loo[qid] == max(votes.items(), key=lambda kv: (kv[1], kv[0]))[0]


def test_pairwise_distances_cover_all_pairs(spark):
    train, queries = knn.scaled_split(samples(spark), "id", FEATURES, "species")
    pairs = knn.pairwise_distances(queries, train, FEATURES, block_rows=2)
    assert pairs.count() == 3 * 4
    assert pairs.select(F.countDistinct("query_id", "train_id")).first()[0] == 12


def test_k_sweep_agrees_with_single_k_runs(spark):
    rnd = random.Random(4)
    rows = [(i, *[rnd.choice([0.1, 0.2, 0.3, 0.5]) for _ in range(4)], rnd.choice(["p", "q", "r"])) for i in range(1, 90)]
    df = samples(spark, rows)
    sweep = {r.k: (r.evaluated, r.correct) for r in knn.leave_one_out_sweep(df, "id", FEATURES, "species", [1, 3, 5]).collect()}
    for k in (1, 3, 5):
        loo = knn.leave_one_out_predictions(df, "id", FEATURES, "species", k).collect()
        assert sweep[k] == (len(loo), sum(r.actual == r.predicted for r in loo))


def test_approximate_search_mostly_agrees_with_exact(spark):
    rnd = random.Random(21)
    centers = {"p": 0.2, "q": 0.5, "r": 0.8}
    rows = []
    for i in range(1, 601):
        lab = rnd.choice("pqr")
        rows.append((i, *[min(1.0, max(0.0, rnd.gauss(centers[lab], 0.08))) for _ in range(4)], lab if i % 10 else None))
    df = samples(spark, rows)
    exact = {r.id: r.species for r in knn.knn_classify(df, "id", FEATURES, "species", 15).collect()}
    approx = {r.id: r.species for r in knn.knn_classify(df, "id", FEATURES, "species", 15, approximate=True).collect()}
    assert set(approx) == set(exact)
    assert sum(approx[q] == exact[q] for q in exact) >= 0.9 * len(exact)
    truth = {r[0]: "pqr"[min(range(3), key=lambda j: abs(sum(r[1:5]) / 4 - (0.2, 0.5, 0.8)[j]))] for r in rows if r[5] is None}
    assert sum(approx[q] == truth[q] for q in truth) >= 0.9 * len(truth)
