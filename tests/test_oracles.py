"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd-rows tables."""

import os

import pytest

from keelson.plans import graph, keywords, knn, matrix
from keelson.streaming import graph as graph_stream
from tests.oracle import assert_matches_sql

CASES = [
    (keywords.movie_top_keywords, keywords.MOVIE_TOP_KEYWORDS_SQL),
    (keywords.genre_keyword_counts, keywords.GENRE_KEYWORD_COUNTS_SQL),
    (keywords.genre_top_keywords_with_counts, keywords.GENRE_TOP_KEYWORDS_WITH_COUNTS_SQL),
    (keywords.genre_keyword_lift, keywords.GENRE_KEYWORD_LIFT_SQL),
    (keywords.keyword_genre_spread, keywords.KEYWORD_GENRE_SPREAD_SQL),
    (keywords.genre_movie_counts, keywords.GENRE_MOVIE_COUNTS_SQL),
    (keywords.explode_genres, keywords.EXPLODE_GENRES_SQL),
    (keywords.strip_title_punctuation, keywords.STRIP_TITLE_PUNCTUATION_SQL),
    (keywords.tokenize_titles, keywords.TOKENIZE_TITLES_SQL),
    (keywords.title_keywords, keywords.TITLE_KEYWORDS_SQL),
    (keywords.explode_title_keywords, keywords.EXPLODE_TITLE_KEYWORDS_SQL),
    (keywords.top_keywords_overall, keywords.TOP_KEYWORDS_OVERALL_SQL),
    (keywords.document_top_keywords, keywords.DOCUMENT_TOP_KEYWORDS_SQL),
    (keywords.movie_quarantine, keywords.MOVIE_QUARANTINE_SQL),
    (graph.read_edge_lines, graph.READ_EDGE_LINES_SQL),
    (graph.web_graph_reverse_job, graph.WEB_GRAPH_REVERSE_JOB_SQL),
    (matrix.read_matrix_lines, matrix.READ_MATRIX_LINES_SQL),
    (matrix.matrix_norm_job, matrix.MATRIX_NORM_JOB_SQL),
    (knn.knn_vote_shares, knn.KNN_VOTE_SHARES_SQL),
    (knn.knn_confusion_matrix, knn.KNN_CONFUSION_MATRIX_SQL),
    (knn.knn_leave_one_out_accuracy, knn.KNN_LEAVE_ONE_OUT_ACCURACY_SQL),
    (graph.link_in_neighbors, graph.LINK_IN_NEIGHBORS_SQL),
    (graph.out_neighbor_lists, graph.OUT_NEIGHBOR_LISTS_SQL),
    (graph.distinct_in_neighbors, graph.DISTINCT_IN_NEIGHBORS_SQL),
    (graph.node_in_degree, graph.NODE_IN_DEGREE_SQL),
    (graph.node_out_degree, graph.NODE_OUT_DEGREE_SQL),
    (graph.top_in_degree_nodes, graph.TOP_IN_DEGREE_NODES_SQL),
    (graph.in_degree_distribution, graph.IN_DEGREE_DISTRIBUTION_SQL),
    (graph.repeated_edges, graph.REPEATED_EDGES_SQL),
    (graph.reciprocal_links, graph.RECIPROCAL_LINKS_SQL),
    (graph.link_clustering, graph.LINK_CLUSTERING_SQL),
    (graph.write_in_neighbors_key_value, graph.LINK_IN_NEIGHBORS_SQL),
    (graph_stream.link_in_neighbors_upsert, graph.LINK_IN_NEIGHBORS_SQL),
    (graph_stream.link_daily_in_degree_stream, graph.LINK_DAILY_IN_DEGREE_SQL),
    (graph.supplier_part_in_neighbors, graph.SUPPLIER_PART_IN_NEIGHBORS_SQL),
    (graph.page_link_in_neighbors, graph.PAGE_LINK_IN_NEIGHBORS_SQL),
    (knn.scaled_samples, knn.SCALED_SAMPLES_SQL),
    (knn.query_train_distances, knn.QUERY_TRAIN_DISTANCES_SQL),
    (knn.nearest_training_samples, knn.NEAREST_TRAINING_SAMPLES_SQL),
    (knn.neighbor_label_votes, knn.NEIGHBOR_LABEL_VOTES_SQL),
    (knn.knn_predictions_k1, knn.KNN_PREDICTIONS_K1_SQL),
    (knn.knn_predictions_k3, knn.KNN_PREDICTIONS_K3_SQL),
    (knn.sample_knn_job, knn.SAMPLE_KNN_JOB_SQL),
    (knn.sample_feature_ranges, knn.SAMPLE_FEATURE_RANGES_SQL),
    (knn.sample_label_counts, knn.SAMPLE_LABEL_COUNTS_SQL),
    (knn.split_labeled_samples, knn.SPLIT_LABELED_SAMPLES_SQL),
    (matrix.matrix_row_sum_squares, matrix.MATRIX_ROW_SUM_SQUARES_SQL),
    (matrix.matrix_row_norms, matrix.MATRIX_ROW_NORMS_SQL),
    (matrix.matrix_row_widths, matrix.MATRIX_ROW_WIDTHS_SQL),
    (matrix.matrix_frobenius_norm, matrix.MATRIX_FROBENIUS_NORM_SQL),
    (matrix.lineitem_frobenius_norm, matrix.LINEITEM_FROBENIUS_NORM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(job(spark, tables), sql, tables)
