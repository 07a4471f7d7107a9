import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.operators import matrix as mx
from keelson.sources.matrix import parse_matrix_lines


def lines(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id bigint, line string")


def test_norm_of_text_matrix(spark):
    rows = parse_matrix_lines(lines(spark, ["1 2 2", "-4   0 3e0\r", "", "1 1", " .5 -0 +4.4 1.5e+01 0e0 "]))
    got = {r.line_id: r.cells for r in rows.collect()}
    assert got[2] == [] and got[4] == [0.5, 0.0, 4.4, 15.0, 0.0]
    sums = {r.line_id: r.sum_squares for r in mx.row_sum_squares(rows).collect()}
    assert [sums[i] for i in range(4)] == [9.0, 25.0, 0.0, 2.0]
    only_first_four = parse_matrix_lines(lines(spark, ["1 2 2", "-4   0 3e0", "", "1 1"]))
    assert mx.frobenius_norm(only_first_four).first().norm == 6.0


def test_non_number_fails(spark):
    with pytest.raises(Exception, match="not a number"):
        parse_matrix_lines(lines(spark, ["1 2", "3 x"])).collect()


def test_ones_matrix_and_empty_input(spark):
    ones = spark.createDataFrame([([1.0] * 50,) for _ in range(8)], "cells array<double>")
    assert mx.frobenius_norm(ones).first().norm == 20.0
    empty = spark.createDataFrame([], "cells array<double>")
    assert mx.frobenius_norm(empty).first().norm == 0.0


def test_null_empty_and_overflow_rows(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [1e200, 1.0]), (4, [3.0, 4.0])], "row_id bigint, cells array<double>")
    got = {r.row_id: r.norm for r in mx.row_norms(df).collect()}
    assert got[1] == 0.0 and got[2] == 0.0 and math.isinf(got[3]) and got[4] == 5.0
    widths = {r.width: r.rows for r in mx.row_widths(df).collect()}
    assert widths == {None: 1, 0: 1, 2: 2}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.floats(min_value=-1e6, max_value=1e6), min_size=3, max_size=3), min_size=1, max_size=20))
def test_norm_matches_numpy_and_transpose(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "cells array<double>")
    want = float(np.linalg.norm(np.array(rows)))
    assert mx.frobenius_norm(df).first().norm == pytest.approx(want, rel=1e-9, abs=1e-12)
    t = spark.createDataFrame([(list(c),) for c in zip(*rows)], "cells array<double>")
    assert mx.frobenius_norm(t).first().norm == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_columns_norm_treats_null_as_zero(spark):
    df = spark.createDataFrame([(3.0, None, 4.0), (None, None, None)], "a double, b double, c double")
    assert mx.frobenius_norm_of_columns(df, ["a", "b", "c"]).first().norm == 5.0


def test_column_norms_over_ragged_rows(spark):
    rows = [[3.0, 1.0], [4.0], None, [], [0.0, 2.0, 5.0]]
    df = spark.createDataFrame([(r,) for r in rows], "cells array<double>")
    got = {r.column: (r.norm, r.rows) for r in mx.column_norms(df).collect()}
    assert got == {1: (5.0, 3), 2: (math.sqrt(5.0), 2), 3: (5.0, 1)}


def test_sampled_norm_estimates_equal_rows_closely(spark):
    df = spark.createDataFrame([([3.0, 4.0],) for _ in range(20000)], "cells array<double>")
    row = mx.sampled_frobenius_norm(df, fraction=0.1, seed=3).first()
    exact = 5.0 * math.sqrt(20000)
    assert abs(row.norm_estimate - exact) <= 0.05 * exact
    assert row.sample_fraction == 0.1 and 1500 < row.sampled_rows < 2500
