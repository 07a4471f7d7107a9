"""Restartable ingestion of raw text tables: edge-list lines into an edge table, and catalog CSV
lines into a movie catalog with a quarantine of lines that are not records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.catalog import split_catalog_lines
from keelson.sources.edges import parse_edge_lines
from keelson.streaming.tables import BatchLog, BucketedTable, run_until_caught_up, table_stream

CATALOG_SCHEMA = "movie_id bigint, title string, genres string, line_id bigint"


def start_edge_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the edges of a stream of ``(line_id, line)`` edge-list lines to the Parquet table at
    ``table``. The file sink and the checkpoint write every line exactly once across restarts; a
    line with a single field fails the query."""
    edges = parse_edge_lines(lines.select("line_id", "line"))
    writer = edges.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def edge_lines_stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the ``edge_lines`` files as a stream into an edge table: ``line_id, src, dst``."""
    out = state_dir or run_dir(spark, "edge_ingest")
    run_until_caught_up(start_edge_ingest(table_stream(spark, f"{tables_dir}/edge_lines.parquet"), f"{out}/edges", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/edges")


def merge_catalog(records: DataFrame) -> DataFrame:
    """One row per movie_id: the record with the greatest line_id wins."""
    best = records.groupBy("movie_id").agg(F.max_by(F.struct("title", "genres", "line_id"), F.col("line_id")).alias("_r"))
    return best.select("movie_id", "_r.title", "_r.genres", "_r.line_id")


def catalog_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, CATALOG_SCHEMA, "movie_id", merge_catalog)


def start_catalog_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of ``(line_id, line)`` catalog CSV lines: record lines are merged into the
    catalog table (keyed by movie_id, greatest line_id winning), other non-blank lines other than
    the header go to the quarantine log with their line_id."""
    spark = lines.sparkSession
    catalog = catalog_table(spark, f"{root}/catalog")
    quarantine = BatchLog(spark, f"{root}/quarantine")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        records, rejected = split_catalog_lines(batch.select("line_id", "line"))
        quarantine.write(rejected.select("line_id", "line"), batch_id)
        catalog.merge_batch(records.select("movie_id", "title", "genres", "line_id"), batch_id)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def catalog_lines_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the ``catalog_lines`` files as a stream into a clean catalog, one row per movie:
    ``movie_id, title, genres``. Non-record lines land in a quarantine table beside it."""
    out = state_dir or run_dir(spark, "catalog_ingest")
    run_until_caught_up(start_catalog_ingest(table_stream(spark, f"{tables_dir}/catalog_lines.parquet"), out, f"{out}/_checkpoint"))
    return catalog_table(spark, f"{out}/catalog").read().select("movie_id", "title", "genres")
