"""Jobs that start from text files: missing genres, singular values, sample labels; and the stored label model."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from keelson.operators.factors import singular_values
from keelson.operators.label_model import predict_labels, train_label_model
from keelson.operators.suggest import suggest_categories
from keelson.plans import keywords, knn, matrix
from keelson.sources.samples import SAMPLE_CSV_HEADER


def write_lines(folder, *files):
    path = os.path.join(folder, "files")
    os.makedirs(path)
    for i, lines in enumerate(files):
        with open(os.path.join(path, f"{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    return path


def test_missing_genres_of_catalog_files(spark, scratch, stop_words):
    files = [
        ["movieId,title,genres", "1,Iron Moon (1999),Drama\r", '2,"Moon, the ""red"" one",Sci-Fi|Drama', "3,Red Red Star,Sci-Fi", "junk", ""],
        ["movieId,title,genres", "4,Red star,(no genres listed)", "5,IRON,|", "5,IRON,|", "6,zzz,(no genres listed)\r", "7,Iron red,Drama|(no genres listed)"],
    ]
    found = keywords.missing_genres_of_files(spark, write_lines(scratch, *files), stop_words)
    assert {tuple(r) for r in found.collect()} == {(4, "Sci-Fi"), (5, "Drama"), (6, "Drama")}


def test_suggested_categories_equal_exact_fractions(spark, stop_words):
    # Made-up titles over few words, with categories that share all their titles and so tie exactly.
    rng = random.Random(8)
    words = ["moon", "star", "iron", "red", "lake", "the"]
    lists = ["B|A", "A|B", "C", "C|C|", "D|none", "none", "", None, "E"]
    rows = [(i, " ".join(rng.choices(words[: rng.choice([2, 6])], k=rng.choice([0, 1, 2, 3, 30]))), rng.choice(lists)) for i in range(120)]
    rows += [(200, None, "none"), (201, "unseen words", None), (201, "unseen words", None)]
    kept = [(i, [w for w in (t or "").split() if w != "the"], [g for g in (c or "").split("|") if g not in ("", "none")]) for i, t, c in rows]
    listed, counts = Counter(), defaultdict(Counter)
    for _, title, genres in kept:
        for genre in genres:
            listed[genre] += 1
            counts[genre].update(title)
    known = set().union(*counts.values())

    def score(genre, title):
        product = Fraction(listed[genre])
        for word in title:
            if word in known:
                product *= Fraction(counts[genre][word] + 1, counts[genre].total() + len(known))
        return product

    want = {(i, max(sorted(listed), key=lambda g: score(g, title))) for i, title, genres in kept if not genres}
    table = spark.createDataFrame(rows, "id int, title string, genres string")
    found = suggest_categories(table, "id", "title", "genres", stop_words, "none")
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert suggest_categories(table.where("genres = 'none'"), "id", "title", "genres", stop_words, "none").collect() == []


def test_singular_values_of_ragged_rows(spark):
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=rng.integers(1, 9)).tolist() for _ in range(3000)] + [None, [], [0.0] * 12]
    dense = np.zeros((len(rows), 12))
    for i, row in enumerate(rows):
        dense[i, : len(row or [])] = row or []
    want = np.linalg.svd(dense, compute_uv=False)
    # More tasks than one merge takes.
    found = singular_values(spark.createDataFrame([(r,) for r in rows], "cells array<double>").repartition(40), k=6).orderBy("rank").collect()
    assert [r.rank for r in found] == [1, 2, 3, 4, 5, 6]
    assert [r.singular_value for r in found] == pytest.approx(want[:6]) and [r.share for r in found] == pytest.approx(want[:6] ** 2 / (want**2).sum())


def test_small_singular_values_keep_their_digits(spark):
    # Squares of these values would lose the last one beside the first.
    values, rng = np.array([1e5, 3.0, 3.0, 0.25, 1e-3]), np.random.default_rng(5)
    left, right = np.linalg.qr(rng.normal(size=(200, 5)))[0], np.linalg.qr(rng.normal(size=(5, 5)))[0]
    table = spark.createDataFrame([(r,) for r in ((left * values) @ right).tolist()], "cells array<double>")
    found = [r.singular_value for r in singular_values(table).orderBy("rank").collect()]
    assert found == pytest.approx(values[:4], rel=1e-9)  # the last is below a millionth of the first
    assert singular_values(table, smallest=1e-9).where("rank = 5").first().singular_value == pytest.approx(1e-3, rel=1e-6)
    assert singular_values(table.limit(0)).collect() == []
    assert singular_values(spark.createDataFrame([([0.0, 0.0],)], "cells array<double>")).collect() == []


def test_matrix_files_with_a_word_fail(spark, scratch):
    path = write_lines(scratch, ["3 0\r", "", " .5e1\t 0 0"])
    assert [tuple(r) for r in matrix.singular_values_of_files(spark, path).collect()] == [(1, pytest.approx(34**0.5), 1.0)]
    with open(os.path.join(path, "bad.txt"), "w") as f:
        f.write("1 two\n")
    with pytest.raises(Exception, match="not a number"):
        matrix.singular_values_of_files(spark, path).collect()


SAMPLES = [f"{i},{i % 7}.5,{i % 3}.0,1.0,{i}.25,{'low ' if i < 20 else 'high'}" for i in range(40)]


def test_classify_csv_files(spark, scratch):
    header = ",".join(SAMPLE_CSV_HEADER)
    asked = ["100,1.0,1.0,1.0,3.0,", "101,1.0,1.0,1.0,37.0,", "100,1.0,1.0,1.0,3.0,"]
    path = write_lines(scratch, [header, *SAMPLES[::2], *asked], [header, *SAMPLES[1::2]])
    assert {tuple(r) for r in knn.classify_csv(spark, path, f"{scratch}/labels").collect()} == {(100, "low "), (101, "high")}
    written = sorted("".join(open(f"{scratch}/labels/{name}").read() for name in os.listdir(f"{scratch}/labels") if name.startswith("part")).splitlines())
    assert written == ['100\t"low "', '101\t"high"']


@pytest.mark.parametrize("line", ["1,2.0,x,1.0,1.0,low", "1,2.0,1.0", "1,2.0,,1.0,1.0,low"])
def test_malformed_csv_lines_fail(spark, scratch, line):
    path = write_lines(scratch, [",".join(SAMPLE_CSV_HEADER), *SAMPLES, "100,1.0,1.0,1.0,3.0,", line])
    with pytest.raises(Exception):
        knn.classify_csv(spark, path, f"{scratch}/labels").collect()


def test_label_model_is_stored_and_loaded(spark, scratch):
    rng = random.Random(4)
    rows = [(i, rng.gauss(i % 3 * 4, 1), rng.gauss(i % 3, 1), ["a", "b ", "c"][i % 3]) for i in range(900)]
    table = spark.createDataFrame(rows, "id int, x double, y double, kind string")
    train_label_model(table.where("id % 5 > 0"), ["x", "y"], "kind", f"{scratch}/model")
    found = predict_labels(table.where("id % 5 = 0").withColumn("kind", table["x"].cast("string")), "kind", f"{scratch}/model")
    assert found.columns == table.columns
    assert sum(r.kind == rows[r.id][3] for r in found.collect()) >= 0.93 * 180
    one = table.where("kind = 'a'")
    train_label_model(one, ["x", "y"], "kind", f"{scratch}/single")
    assert {r.kind for r in predict_labels(table, "kind", f"{scratch}/single").collect()} == {"a"}
    with pytest.raises(ValueError):
        train_label_model(table.limit(0), ["x", "y"], "kind", f"{scratch}/none")
