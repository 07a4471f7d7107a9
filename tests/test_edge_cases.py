"""Rows that are easy to lose or change: rare words, outliers, spaces in labels, null cells, doubled line ends."""

import math

from keelson.operators import knn, matrix, sketches
from keelson.sources import catalog, samples


def test_a_group_of_equally_rare_items_still_has_k(spark):
    rare = spark.range(60_000).selectExpr("'g' AS grp", "cast(id AS string) AS word")
    common = spark.range(5_000).selectExpr("'h' AS grp", "concat('w', id % 12) AS word")
    found = sketches.approx_top_items(rare.union(common), "grp", "word", 10).collect()
    assert [sum(r.grp == g for r in found) for g in "gh"] == [10, 10]
    assert all(r.n_est == 1 for r in found if r.grp == "g")


def test_approximate_search_labels_outliers(spark):
    rows = [(i, (i % 40) / 10, (i // 40) / 10, "a" if i % 2 else "b") for i in range(1200)]
    rows += [(5000, 90.0, 90.0, None), (5001, 1.0, 1.0, None), (5002, 90.0, 0.0, "")]
    df = spark.createDataFrame(rows, "id int, x double, y double, species string")
    assert {r.id for r in knn.knn_classify(df, "id", ["x", "y"], "species", 15, approximate=True).collect()} == {5000, 5001, 5002}


def test_sample_csv_keeps_labels_as_written(spark, scratch):
    labels = [" a", "b ", "c,d", 'e"f', " ", None]
    rows = [(i, 1.0, 2.5, 0.1, 3.0, s) for i, s in enumerate(labels)]
    table = spark.createDataFrame(rows, samples.SAMPLE_SCHEMA)
    samples.write_samples_csv(table.repartition(3), f"{scratch}/csv")
    assert sorted(samples.read_samples_csv(spark, f"{scratch}/csv").collect()) == sorted(table.collect())


def test_norm_skips_null_cells(spark):
    rows = spark.createDataFrame([([3.0, None, 4.0],), ([6.0],), (None,)], "cells array<double>")
    assert math.isclose(matrix.frobenius_norm(rows, cells="cells").first()[0], math.sqrt(61))


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    assert [r.line for r in catalog.clean_lines(lines).collect()] == ["a\r", "b", "c"]
