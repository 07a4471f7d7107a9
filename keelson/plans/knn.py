"""Nearest-neighbor jobs over the ``samples`` table (sample_id, four measurements in cm, species).

Repeated rows (copies sharing a sample_id) count once. A sample is unlabeled when its species is
null or empty; any other value, trailing spaces included, is a label. Features are min-max scaled
over all rows, labeled and unlabeled, and rounded to 4 decimals before distances are taken.
Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.numeric import round_decimal
from keelson.operators import knn
from keelson.operators.label_model import predict_labels, train_label_model
from keelson.session import read_table, run_dir
from keelson.sources.keyvalue import read_key_value, write_key_value
from keelson.sources.samples import SAMPLE_FEATURES, read_samples_csv

NEIGHBORS = 15


def distinct_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with repeated rows counted once."""
    return read_table(spark, tables_dir, "samples").select("sample_id", *SAMPLE_FEATURES, "species").distinct()


def _train_and_queries(spark: SparkSession, tables_dir: str):
    return knn.scaled_split(distinct_samples(spark, tables_dir), "sample_id", SAMPLE_FEATURES, "species")


def split_labeled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sample is labeled (training) or not (query): ``sample_id, labeled``."""
    return distinct_samples(spark, tables_dir).select("sample_id", knn.is_labeled("species").alias("labeled"))


def sample_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples per label, unlabeled ones under a null label: ``label, samples``."""
    label = F.when(knn.is_labeled("species"), F.col("species"))
    return distinct_samples(spark, tables_dir).groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("samples"))


def sample_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each measurement over all samples: ``feature, min_value, max_value``."""
    return knn.feature_range_table(read_table(spark, tables_dir, "samples"), SAMPLE_FEATURES)


def scaled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample's measurements min-max scaled to [0, 1] and rounded to 4 decimals."""
    return knn.min_max_scale(distinct_samples(spark, tables_dir), SAMPLE_FEATURES).select("sample_id", *SAMPLE_FEATURES)


def query_train_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every unlabeled sample to every labeled one: ``query_id, train_id, label, distance``."""
    train, queries = _train_and_queries(spark, tables_dir)
    return knn.pairwise_distances(queries, train, SAMPLE_FEATURES)


def nearest_training_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 nearest labeled samples of every unlabeled one, nearest first:
    ``query_id, rank, train_id, label, distance``."""
    train, queries = _train_and_queries(spark, tables_dir)
    return knn.nearest_neighbors(queries, train, SAMPLE_FEATURES, NEIGHBORS)


def neighbor_label_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbors per label among each unlabeled sample's 15 nearest: ``query_id, label, votes``."""
    return knn.neighbor_votes(nearest_training_samples(spark, tables_dir))


def knn_vote_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share of the 15 nearest neighbors: ``query_id, label, share``."""
    return knn.vote_shares(neighbor_label_votes(spark, tables_dir))


def _predictions(spark: SparkSession, tables_dir: str, k: int, approximate: bool = False) -> DataFrame:
    return knn.knn_classify(distinct_samples(spark, tables_dir), "sample_id", SAMPLE_FEATURES, "species", k, approximate=approximate)


def knn_predictions_k1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label of each unlabeled sample's single nearest labeled sample: ``sample_id, species``."""
    return _predictions(spark, tables_dir, 1)


def knn_predictions_k3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The majority label of each unlabeled sample's 3 nearest labeled samples: ``sample_id, species``."""
    return _predictions(spark, tables_dir, 3)


def approx_knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority label of about the 15 nearest labeled samples, searched only in each query's own cell, for query
    sets too large for an exact search: ``sample_id, species``."""
    return _predictions(spark, tables_dir, NEIGHBORS, approximate=True)


def sample_knn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole classification job: check that every feature is present and numeric (failing
    otherwise), label every unlabeled sample by its 15 nearest labeled samples, and write the
    predictions as key-value text (JSON id, tab, JSON label). Returns them read back:
    ``sample_id, species``."""
    return _classified(distinct_samples(spark, tables_dir), run_dir(spark, "sample_knn"))


def _classified(samples: DataFrame, out: str) -> DataFrame:
    predictions = knn.knn_classify(knn.require_features(samples, SAMPLE_FEATURES), "sample_id", SAMPLE_FEATURES, "species", NEIGHBORS)
    write_key_value(predictions, "sample_id", "species", out)
    return read_key_value(samples.sparkSession, out, "bigint", "string", "sample_id", "species")


def classify_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Label the unlabeled samples of the CSV files at ``path`` by their 15 nearest labeled ones, and write the labels
    as key-value text into the new folder ``out``. Returns them read back: ``sample_id, species``.

    Each file starts with a header. Repeated lines count once. A malformed line and a missing or non-numeric
    measurement fail the job.
    """
    return _classified(read_samples_csv(spark, path).distinct(), out)


def sample_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model on the labeled samples, store it, and label with the stored model the unlabeled samples and
    those held out to test it, whose id is divisible by 5: ``sample_id, held_out, species``."""
    samples = distinct_samples(spark, tables_dir)
    held_out = knn.is_labeled("species") & (F.col("sample_id") % 5 == 0)
    path = run_dir(spark, "sample_model")
    train_label_model(samples.where(knn.is_labeled("species") & ~held_out), SAMPLE_FEATURES, "species", path)
    asked = samples.where(~knn.is_labeled("species") | held_out).withColumn("held_out", held_out)
    return predict_labels(asked, "species", path).select("sample_id", "held_out", "species")


def _leave_one_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn.leave_one_out_predictions(distinct_samples(spark, tables_dir), "sample_id", SAMPLE_FEATURES, "species", NEIGHBORS)


def knn_leave_one_out_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the 15-nearest rule on labeled samples, each predicted from the others:
    ``evaluated, correct, accuracy``."""
    loo = _leave_one_out(spark, tables_dir)
    return loo.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count(F.when(F.col("actual") == F.col("predicted"), True)).alias("correct"),
    ).select("evaluated", "correct", (F.col("correct") / F.col("evaluated")).alias("accuracy"))


# Values of k tried by the accuracy sweep.
SWEEP_KS = [1, 3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 23, 25]


def knn_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out accuracy of the nearest-neighbor rule for k = 1, 3, ..., 25, to choose k:
    ``k, evaluated, correct, accuracy``."""
    return knn.leave_one_out_sweep(distinct_samples(spark, tables_dir), "sample_id", SAMPLE_FEATURES, "species", SWEEP_KS)


def knn_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out confusion counts: ``actual, predicted, samples``."""
    return _leave_one_out(spark, tables_dir).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("samples"))


# Reference SQL (DuckDB): scaling with printf rounding, then a full scan of all pairs.
def _scaled_sql() -> str:
    cols = []
    for f in SAMPLE_FEATURES:
        cols.append(
            f"CASE WHEN r.max_{f} = r.min_{f} THEN 0.0 ELSE CAST(printf('%.4f', (s.{f} - r.min_{f}) / (r.max_{f} - r.min_{f})) AS DOUBLE) END AS {f}"
        )
    ranges = ", ".join(f"min({f}) AS min_{f}, max({f}) AS max_{f}" for f in SAMPLE_FEATURES)
    return f"""
    SELECT s.sample_id, s.species, {', '.join(cols)}
    FROM (SELECT DISTINCT * FROM samples) s, (SELECT {ranges} FROM samples) r
    """


SCALED_SAMPLES_SQL = f"SELECT sample_id, {', '.join(SAMPLE_FEATURES)} FROM ({_scaled_sql()})"
_DIST = " + ".join(f"(q.{f} - t.{f}) * (q.{f} - t.{f})" for f in SAMPLE_FEATURES)
QUERY_TRAIN_DISTANCES_SQL = f"""
WITH s AS ({_scaled_sql()})
SELECT q.sample_id AS query_id, t.sample_id AS train_id, t.species AS label, sqrt({_DIST}) AS distance
FROM s q, s t WHERE (q.species IS NULL OR q.species = '') AND t.species IS NOT NULL AND t.species <> ''
"""
NEAREST_TRAINING_SAMPLES_SQL = f"""
SELECT query_id, rank::INTEGER AS rank, train_id, label, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS rank FROM ({QUERY_TRAIN_DISTANCES_SQL}))
WHERE rank <= 15
"""
NEIGHBOR_LABEL_VOTES_SQL = f"SELECT query_id, label, count(*) AS votes FROM ({NEAREST_TRAINING_SAMPLES_SQL}) GROUP BY query_id, label"


def predictions_sql(k: int) -> str:
    """Reference SQL for the majority label of the k nearest labeled samples."""
    return f"""
    SELECT query_id AS sample_id, arg_max(label, votes * 1000000 + rank_of_label) AS species FROM (
      SELECT query_id, label, count(*) AS votes, dense_rank() OVER (PARTITION BY query_id ORDER BY label) AS rank_of_label FROM (
        SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS rank FROM ({QUERY_TRAIN_DISTANCES_SQL}))
        WHERE rank <= {k})
      GROUP BY query_id, label)
    GROUP BY query_id
    """


KNN_PREDICTIONS_K1_SQL = predictions_sql(1)
KNN_PREDICTIONS_K3_SQL = predictions_sql(3)
SAMPLE_KNN_JOB_SQL = predictions_sql(15)
SAMPLE_FEATURE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, min({f}) AS min_value, max({f}) AS max_value FROM samples" for f in SAMPLE_FEATURES
)
SAMPLE_LABEL_COUNTS_SQL = """
SELECT CASE WHEN species IS NULL OR species = '' THEN NULL ELSE species END AS label, count(DISTINCT sample_id) AS samples
FROM samples GROUP BY 1
"""
SPLIT_LABELED_SAMPLES_SQL = "SELECT DISTINCT sample_id, (species IS NOT NULL AND species <> '') AS labeled FROM samples"
KNN_VOTE_SHARES_SQL = f"""
SELECT query_id, label, votes / sum(votes) OVER (PARTITION BY query_id) AS share FROM ({NEIGHBOR_LABEL_VOTES_SQL})
"""
_LOO_SQL = f"""
WITH s AS ({_scaled_sql()}), t AS (SELECT * FROM s WHERE species IS NOT NULL AND species <> ''),
d AS (SELECT q.sample_id AS qid, q.species AS actual, t.sample_id AS tid, t.species AS label, sqrt({_DIST}) AS distance
      FROM t q, t WHERE q.sample_id <> t.sample_id),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY distance, tid) AS rk FROM d) WHERE rk <= 15),
v AS (SELECT qid, actual, label, count(*) AS votes FROM n GROUP BY ALL),
p AS (SELECT qid, actual, arg_max(label, votes * 1000000 + lr) AS predicted FROM
      (SELECT *, dense_rank() OVER (PARTITION BY qid ORDER BY label) AS lr FROM v) GROUP BY qid, actual)
"""
KNN_CONFUSION_MATRIX_SQL = _LOO_SQL + "SELECT actual, predicted, count(*) AS samples FROM p GROUP BY ALL"
KNN_LEAVE_ONE_OUT_ACCURACY_SQL = _LOO_SQL + """
SELECT count(*) AS evaluated, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy FROM p
"""
