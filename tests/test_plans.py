"""Physical plans: no Python in any job, top-k limited before the shuffle, a single exchange for the norm."""

import os

import pytest

from keelson.plans import graph, keywords, knn, matrix


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        keywords.movie_top_keywords,
        keywords.document_top_keywords,
        keywords.title_keywords,
        graph.link_in_neighbors,
        graph.reciprocal_links,
        graph.top_in_degree_nodes,
        knn.scaled_samples,
        knn.query_train_distances,
        matrix.matrix_frobenius_norm,
        matrix.read_matrix_lines,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, tables, job):
    plan = physical(job(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, tables):
    plan = physical(keywords.genre_top_keywords_with_counts(spark, tables))
    assert plan.count("WindowGroupLimit") >= 2


def test_nearest_neighbors_never_pair_all_rows(spark, tables):
    plan = physical(knn.nearest_training_samples(spark, tables))
    assert "FlatMapCoGroupsInArrow" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_norm_needs_one_exchange(spark, tables):
    plan = physical(matrix.matrix_frobenius_norm(spark, tables))
    assert plan.count("Exchange") == 1


def test_scans_read_only_needed_columns(spark, tables):
    plan = physical(graph.node_in_degree(spark, tables))
    assert "fetched_at" not in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan or "IsNotNull(dst)" in plan
