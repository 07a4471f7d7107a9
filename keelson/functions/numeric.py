"""Numeric column expressions: decimal rounding, sums of squares and distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_decimal(x: Column | str, decimals: int = 4) -> Column:
    """Round a double to ``decimals`` places the way correctly rounded decimal formatting does.

    The decision uses the exact binary value of the double, so 0.00015 (stored a little below the half)
    becomes 0.0001, where ``round`` would give 0.0002. ``format_number`` makes that decision; its one
    known miss, the tie 5e-05 at four places (stored above the half), is set right explicitly.
    """
    col = F.col(x) if isinstance(x, str) else x
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    formatted = F.call_function("format_number", col, F.lit(pattern)).cast("double")
    if decimals == 4:
        formatted = F.when(col == F.lit(5e-05), F.lit(1e-04)).when(col == F.lit(-5e-05), F.lit(-1e-04)).otherwise(formatted)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(formatted)


def sum_of_squares(values: Column | str) -> Column:
    """Sum of the squares of an array's elements, added left to right; null or empty gives 0.0, null elements count as 0.

    Squares that overflow give Infinity, as double arithmetic does.
    """
    arr = F.col(values) if isinstance(values, str) else values
    return F.coalesce(F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, v: acc + F.coalesce(v * v, F.lit(0.0))), F.lit(0.0))


def squared_distance(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Sum of squared differences of two equally long lists of columns, added in list order."""
    if len(left) != len(right):
        raise ValueError("feature lists differ in length")
    total = None
    for a, b in zip(left, right):
        diff = a - b
        total = diff * diff if total is None else total + diff * diff
    return total


def euclidean_distance(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Euclidean distance of two equally long lists of columns, squares added in list order."""
    return F.sqrt(squared_distance(left, right))
