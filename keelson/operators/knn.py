"""Nearest-neighbor classification: feature ranges, min-max scaling, neighbors, votes and majority labels."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.numeric import euclidean_distance, round_decimal
from keelson.operators.neighbors import nearest_vectors


def is_labeled(label: str) -> Column:
    """True when ``label`` is neither null nor the empty string."""
    return F.col(label).isNotNull() & (F.col(label) != "")


def split_by_label(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Separate labeled rows (training) from unlabeled ones (queries, null or empty label)."""
    return df.where(is_labeled(label)), df.where(~is_labeled(label))


def feature_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of every feature, from one aggregate over all rows (2 numbers per feature)."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"min_{f}"), F.max(F.col(f).cast("double")).alias(f"max_{f}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"min_{f}"], row[f"max_{f}"]) for f in features}


def feature_range_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: its name, minimum and maximum, computed by a single aggregate."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"min_{f}"), F.max(F.col(f).cast("double")).alias(f"max_{f}")]
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"min_{f}").alias("min_value"), F.col(f"max_{f}").alias("max_value")) for f in features]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def require_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fail the job if any feature is null or NaN; otherwise return ``df`` unchanged."""
    checked = []
    for f in features:
        c = F.col(f)
        checked.append(
            F.when(c.isNull() | F.isnan(c), F.raise_error(F.concat(F.lit(f"missing or non-numeric feature {f} in row "), F.col(df.columns[0]).cast("string")))).otherwise(c).alias(f)
        )
    return df.select(*[c for c in df.columns if c not in features], *checked).select(*df.columns)


def min_max_scale(
    df: DataFrame, features: Sequence[str], ranges: dict[str, tuple[float, float]] | None = None, decimals: int | None = 4
) -> DataFrame:
    """Map every feature to ``(x - min) / (max - min)`` (0 for a constant feature), then round to
    ``decimals`` places by correct decimal rounding (``None`` keeps full precision)."""
    ranges = ranges or feature_ranges(df, features)
    scaled = {}
    for f in features:
        lo, hi = ranges[f]
        x = F.col(f).cast("double")
        if lo is None or hi is None or hi == lo:
            value = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            value = (x - F.lit(lo)) / F.lit(hi - lo)
            if decimals is not None:
                value = round_decimal(value, decimals)
        scaled[f] = value
    return df.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def min_max_scale_vectors(df: DataFrame, vector: str, decimals: int | None = 4) -> DataFrame:
    """``min_max_scale`` for features that stand in one array column, equally long in all rows; null vectors stay null."""
    ranges = df.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(
        F.min("x").cast("double").alias("low"), F.max("x").cast("double").alias("high"), F.count(F.lit(1)).alias("rows")
    )
    # One row for each feature.
    ranges = ranges.orderBy("at").collect()
    if len({r.rows for r in ranges}) > 1:
        raise ValueError(f"the vectors in {vector} differ in length")
    low, width = (F.array(*[F.lit(v) for v in values]).cast("array<double>") for values in ([r.low for r in ranges], [r.high - r.low for r in ranges]))

    def scale(x: Column, i: Column) -> Column:
        value = (x.cast("double") - F.get(low, i)) / F.get(width, i)
        return F.when(F.get(width, i) == 0, F.when(x.isNotNull(), 0.0)).otherwise(value if decimals is None else round_decimal(value, decimals))

    return df.withColumn(vector, F.transform(vector, scale))


def _as_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with its features as doubles in the array ``vector``, without rows that lack one: these have no distance."""
    vector = F.array(*[F.col(f).cast("double") for f in features])
    return df.withColumn("vector", vector).where(~F.exists("vector", lambda x: x.isNull()))


def nearest_neighbors(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    query_id: str = "query_id",
    train_id: str = "train_id",
    label: str = "label",
    exclude_self: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """The ``k`` nearest training rows of every query by Euclidean distance over ``features``.

    ``queries`` has ``query_id`` and the features; ``train`` has ``train_id``, ``label`` and the features. Rows with
    a null feature are left out on both sides. See ``nearest_vectors`` for ties, the options and the result.
    """
    return nearest_vectors(_as_vector(queries, features), _as_vector(train, features), k, query_id, train_id, label, exclude_self=exclude_self, approximate=approximate)


def pairwise_distances(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    query_id: str = "query_id",
    train_id: str = "train_id",
    label: str = "label",
    block_rows: int = 10_000,
) -> DataFrame:
    """Distance of every query to every training row (queries x training rows, all of them).

    Both tables are dealt into blocks of about ``block_rows`` rows, and every block of one meets every block of
    the other under a key of its own, so no task holds more than about the square of ``block_rows`` pairs.
    """
    blocks = [F.lit(max(1, math.ceil(df.count() / block_rows))).cast("long") for df in (queries, train)]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), n - 1)) for n in blocks]
    q = queries.select(F.col(query_id).alias("_qid"), *features, F.pmod(F.xxhash64(query_id), blocks[0]).alias("_a"), every[1].alias("_b"))
    t = train.select(
        F.col(train_id).alias("_tid"), F.col(label).alias("_label"), *[F.col(f).alias(f"_t_{f}") for f in features],
        every[0].alias("_a"), F.pmod(F.xxhash64(train_id), blocks[1]).alias("_b"),
    )
    dist = euclidean_distance([F.col(f) for f in features], [F.col(f"_t_{f}") for f in features])
    return q.join(t, ["_a", "_b"]).select(
        F.col("_qid").alias(query_id), F.col("_tid").alias(train_id), F.col("_label").alias(label), dist.alias("distance")
    )


def neighbor_votes(neighbors: DataFrame, query_id: str = "query_id", label: str = "label") -> DataFrame:
    """Number of neighbors of each query carrying each label."""
    return neighbors.groupBy(query_id, label).agg(F.count(F.lit(1)).alias("votes"))


def majority_vote(votes: DataFrame, query_id: str = "query_id", label: str = "label", out: str = "label") -> DataFrame:
    """The label with most votes per query; a tie goes to the greatest label."""
    best = votes.groupBy(query_id).agg(F.max(F.struct("votes", label)).alias("_best"))
    return best.select(query_id, F.col("_best").getField(label).alias(out))


def vote_shares(votes: DataFrame, query_id: str = "query_id", label: str = "label") -> DataFrame:
    """Each label's share of a query's neighbors."""
    total = F.sum("votes").over(Window.partitionBy(query_id))
    return votes.select(query_id, label, (F.col("votes") / total).alias("share"))


def scaled_split(
    df: DataFrame, id_col: str, features: Sequence[str], label: str, decimals: int | None = 4
) -> tuple[DataFrame, DataFrame]:
    """Scale features over all rows (labeled and unlabeled together), then split into
    ``(train: train_id, label, features)`` and ``(queries: query_id, features)``."""
    labeled, unlabeled = split_by_label(min_max_scale(df, features, decimals=decimals), label)
    train = labeled.select(F.col(id_col).alias("train_id"), F.col(label).alias("label"), *features)
    queries = unlabeled.select(F.col(id_col).alias("query_id"), *features)
    return train, queries


def knn_classify(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    k: int = 15,
    decimals: int | None = 4,
    approximate: bool = False,
) -> DataFrame:
    """Label every unlabeled row (null or empty ``label``) by the majority of its ``k`` nearest labeled
    rows after min-max scaling. Rows must be distinct by ``id_col``. Returns ``(id_col, label)``."""
    train, queries = scaled_split(df, id_col, features, label, decimals)
    neighbors = nearest_neighbors(queries, train, features, k, approximate=approximate)
    return majority_vote(neighbor_votes(neighbors)).select(F.col("query_id").alias(id_col), F.col("label").alias(label))


def leave_one_out_predictions(
    df: DataFrame, id_col: str, features: Sequence[str], label: str, k: int = 15, decimals: int | None = 4
) -> DataFrame:
    """Predict every labeled row from all other labeled rows. Returns ``(id, actual, predicted)``."""
    train, _ = scaled_split(df, id_col, features, label, decimals)
    queries = train.select(F.col("train_id").alias("query_id"), *features)
    neighbors = nearest_neighbors(queries, train, features, k, exclude_self=True)
    predicted = majority_vote(neighbor_votes(neighbors))
    actual = train.select(F.col("train_id").alias("query_id"), F.col("label").alias("actual"))
    return actual.join(predicted, "query_id").select(F.col("query_id").alias(id_col), "actual", F.col("label").alias("predicted"))


def leave_one_out_sweep(
    df: DataFrame, id_col: str, features: Sequence[str], label: str, ks: Sequence[int], decimals: int | None = 4
) -> DataFrame:
    """Leave-one-out accuracy of the nearest-neighbor rule for every k in ``ks``, from one search for
    the largest k: the neighbors of rank up to k vote for each k. Returns ``k, evaluated, correct,
    accuracy``."""
    train, _ = scaled_split(df, id_col, features, label, decimals)
    queries = train.select(F.col("train_id").alias("query_id"), *features)
    neighbors = nearest_neighbors(queries, train, features, max(ks), exclude_self=True)
    per_k = neighbors.select("query_id", "rank", "label", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).where(
        F.col("rank") <= F.col("k")
    )
    votes = per_k.groupBy("k", "query_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    predicted = votes.groupBy("k", "query_id").agg(F.max(F.struct("votes", "label")).getField("label").alias("predicted"))
    actual = train.select(F.col("train_id").alias("query_id"), F.col("label").alias("actual"))
    scored = predicted.join(actual, "query_id")
    return scored.groupBy(F.col("k").cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("evaluated"), F.count(F.when(F.col("predicted") == F.col("actual"), True)).alias("correct")
    ).select("k", "evaluated", "correct", (F.col("correct") / F.col("evaluated")).alias("accuracy"))
