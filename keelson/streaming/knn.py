"""Streaming classification: samples arrive as a stream; after every micro-batch the predictions are
recomputed over all samples so far, since new rows can move the feature ranges and the neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.knn import knn_classify
from keelson.session import run_dir
from keelson.sources.samples import SAMPLE_FEATURES, SAMPLE_SCHEMA
from keelson.streaming.tables import BatchLog, VersionedTable, run_until_caught_up, table_stream

NEIGHBORS = 15
PREDICTIONS_SCHEMA = "sample_id bigint, species string"


def start_knn_stream(samples: DataFrame, root: str, checkpoint: str, k: int = NEIGHBORS, available_now: bool = True) -> StreamingQuery:
    """Log every micro-batch of samples under ``root/samples`` and commit fresh predictions for all
    unlabeled samples seen so far under ``root/predictions``."""
    spark = samples.sparkSession
    log = BatchLog(spark, f"{root}/samples")
    predictions = VersionedTable(spark, f"{root}/predictions", PREDICTIONS_SCHEMA)

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("sample_id", *SAMPLE_FEATURES, "species"), batch_id)
        seen = log.read(SAMPLE_SCHEMA).where(f"batch_id <= {batch_id}").drop("batch_id").dropDuplicates(["sample_id"])
        predictions.commit(knn_classify(seen, "sample_id", SAMPLE_FEATURES, "species", k), batch_id)

    writer = samples.writeStream.foreachBatch(classify_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sample_knn_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Predictions for every unlabeled sample after ``samples`` has streamed in: ``sample_id, species``."""
    out = state_dir or run_dir(spark, "knn_stream")
    run_until_caught_up(start_knn_stream(table_stream(spark, f"{tables_dir}/samples.parquet"), out, f"{out}/_checkpoint"))
    return VersionedTable(spark, f"{out}/predictions", PREDICTIONS_SCHEMA).read()
