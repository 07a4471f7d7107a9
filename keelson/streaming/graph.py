"""Streaming link-graph jobs: a node-keyed in-neighbor table and daily in-degrees, both merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from keelson.operators.graph import in_neighbor_lists, valid_edges
from keelson.session import run_dir
from keelson.streaming.tables import BucketedTable, run_until_caught_up, table_stream

NEIGHBORS_SCHEMA = "node string, sources array<string>"
DAILY_SCHEMA = "day date, node string, links bigint"


def merge_in_neighbors(lists: DataFrame) -> DataFrame:
    """One row per node, with the sources of all its rows in one sorted list."""
    return lists.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("sources"))).alias("sources"))


def in_neighbor_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, NEIGHBORS_SCHEMA, "node", merge_in_neighbors)


def start_in_neighbor_upsert(links: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of links into the in-neighbor table at ``root``, exactly once."""
    table = in_neighbor_table(links.sparkSession, root)
    writer = links.select("src", "dst").writeStream.foreachBatch(lambda batch, batch_id: table.merge_batch(in_neighbor_lists(batch), batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def link_in_neighbors_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The in-neighbor table after merging every batch of ``links`` read as a stream.

    With a ``state_dir`` of an earlier run, only links that arrived since are merged.
    """
    out = state_dir or run_dir(spark, "in_neighbor_upsert")
    run_until_caught_up(start_in_neighbor_upsert(table_stream(spark, f"{tables_dir}/links.parquet"), f"{out}/table", f"{out}/_checkpoint"))
    return in_neighbor_table(spark, f"{out}/table").read()


def daily_in_degrees(links: DataFrame) -> DataFrame:
    """Links per UTC day of ``fetched_at`` and target node: ``day, node, links``."""
    edges = valid_edges(links.select("src", "dst", "fetched_at"))
    return edges.groupBy(F.to_date("fetched_at").alias("day"), F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("links"))


def add_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "node").agg(F.sum("links").alias("links"))


def daily_in_degree_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, DAILY_SCHEMA, "node", add_daily_counts)


def start_daily_in_degree(links: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch's links to the daily counts at ``root``, exactly once.

    Days stay open: a row counts however late it arrives, and no day is held in the stream's memory.
    """
    table = daily_in_degree_table(links.sparkSession, root)
    writer = links.writeStream.foreachBatch(lambda batch, batch_id: table.merge_batch(daily_in_degrees(batch), batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def link_daily_in_degree_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Links received per node and UTC day over ``links`` read as a stream: ``day, node, links``."""
    out = state_dir or run_dir(spark, "daily_in_degree")
    run_until_caught_up(start_daily_in_degree(table_stream(spark, f"{tables_dir}/links.parquet"), f"{out}/counts", f"{out}/_checkpoint"))
    return daily_in_degree_table(spark, f"{out}/counts").read()
