"""Stream sinks that stay exact across restarts: a batch log, a versioned table and a bucketed table.

Spark's ``foreachBatch`` may run a micro-batch again after a failure, with the same batch id. The
sinks key their writes by that id, so a replayed batch replaces its own earlier output, or finds it
complete, instead of adding to it. A sink and the checkpoint of its stream belong together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop; raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet data at ``path`` (one file or a folder of files), with the schema of
    the data already there. The path is given to the stream source as a one-name glob, which the
    source accepts for a single file as well as for a folder."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


class BatchLog:
    """Rows written per micro-batch under ``root/batch_id=N``; a replay overwrites its partition.

    Readers merge on read: ``latest_per_key`` keeps, for every key, the row of the newest batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.root)
        )

    def read(self, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{schema}, batch_id long")

    def latest_per_key(self, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
        log = self.read(schema)
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])


class VersionedTable:
    """A table rewritten as a whole per micro-batch: version N lives in ``root/data/version=N`` and
    counts once its row is in ``root/commits``. Readers see the newest committed version."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def latest_version(self, before: int | None = None) -> int | None:
        try:
            commits = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).first()[0]

    def read(self, before: int | None = None) -> DataFrame:
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/version={version}")

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/data/version={version}")
        marker = self.spark.createDataFrame([(True,)], "committed boolean")
        marker.write.mode("overwrite").parquet(f"{self.root}/commits/version={version}")


class BucketedTable:
    """A table kept by merging micro-batches into buckets of the hash of ``key``.

    A batch writes its own rows only, as one more run of each bucket that they fall into; other buckets stay
    unwritten. A bucket whose later runs hold as many rows as its first one, or that has ``MOST_RUNS`` runs, is
    rewritten as a single run by the next batch that touches it, so each row is rewritten a logarithmic number of
    times. Readers merge the runs. ``root/commits`` lists the runs of every bucket after each batch: a batch counts
    once its list is written, and is skipped if it comes again after that.

    ``merge`` reduces rows that belong together, all with an equal ``key``, to one row, whatever their order and
    grouping, and keeps the columns of ``schema``. One task merges one bucket, so ``buckets``, fixed when the table is first written, should grow with
    the table. Rows with a null key share one bucket. Runs that a rewrite replaced stay on disk.
    """

    MOST_RUNS = 16

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self.merge = merge
        self.buckets = buckets

    def runs(self) -> tuple[int, dict[int, list[tuple[int, int]]]]:
        """The last batch merged (-1: none) and the ``(batch, rows)`` runs of every bucket, oldest first."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return -1, {bucket: [] for bucket in range(self.buckets)}
        last = commits.agg(F.max("batch_id")).first()[0]
        listed = commits.where(F.col("batch_id") == last).collect()  # one row per bucket
        return last, {row.bucket: [(run.batch, run.rows) for run in row.runs] for row in listed}

    def read(self) -> DataFrame:
        """The table as of the last merged batch."""
        return self.merge(self._read_runs(self.runs()[1]))

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows``, in the table's schema, as the batch ``batch_id``."""
        last, runs = self.runs()
        if batch_id <= last:
            return
        bucket = F.pmod(F.hash(self.key), F.lit(len(runs))).alias("bucket")
        rows = rows.persist()
        try:
            touched = [row.bucket for row in rows.select(bucket).distinct().collect()]
            if touched:
                due = {b: runs[b] for b in touched if self._is_due(runs[b])}
                merged = self.merge(self._read_runs(due).unionByName(rows))
                path = f"{self.root}/data/batch_id={batch_id}"
                merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
                for b, count in self.spark.read.parquet(path).groupBy("bucket").count().collect():
                    runs[b] = ([] if b in due else runs[b]) + [(batch_id, count)]
        finally:
            rows.unpersist()
        commit = self.spark.createDataFrame(list(runs.items()), "bucket int, runs array<struct<batch: bigint, rows: bigint>>")
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/batch_id={batch_id}")

    def _is_due(self, runs: list[tuple[int, int]]) -> bool:
        later = sum(rows for _, rows in runs[1:])
        return len(runs) >= self.MOST_RUNS or (len(runs) > 1 and later >= runs[0][1])

    def _read_runs(self, runs: dict[int, list[tuple[int, int]]]) -> DataFrame:
        paths = [f"{self.root}/data/batch_id={batch}/bucket={b}" for b, of_bucket in runs.items() for batch, _ in of_bucket]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
