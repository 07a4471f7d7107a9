"""Streaming Frobenius norm: a running sum of squares kept in the stream's checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from keelson.functions.numeric import sum_of_squares
from keelson.session import run_dir
from keelson.streaming.tables import BatchLog, run_until_caught_up, table_stream


def start_norm_stream(rows: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running sum of squares of a stream of matrix rows (``cells``) at ``root``."""
    log = BatchLog(rows.sparkSession, root)
    total = rows.select(sum_of_squares("cells").alias("ss")).agg(F.sum("ss").alias("sum_squares"))
    writer = total.writeStream.outputMode("complete").foreachBatch(lambda df, batch_id: log.write(df.withColumn("key", F.lit(0)), batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_norm(spark: SparkSession, root: str) -> DataFrame:
    latest = BatchLog(spark, root).latest_per_key(["key"], ["sum_squares"], "sum_squares double, key int")
    return latest.select(F.sqrt(F.coalesce(F.sum("sum_squares"), F.lit(0.0))).alias("norm"))


def matrix_norm_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Frobenius norm of ``matrix_rows`` read as a stream: one row, ``norm``."""
    out = state_dir or run_dir(spark, "norm_stream")
    run_until_caught_up(start_norm_stream(table_stream(spark, f"{tables_dir}/matrix_rows.parquet"), f"{out}/sums", f"{out}/_checkpoint"))
    return read_norm(spark, f"{out}/sums")
