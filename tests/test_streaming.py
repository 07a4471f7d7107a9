import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from keelson.operators.graph import in_neighbor_lists
from keelson.operators.keywords import keyword_counts_by_category
from keelson.streaming import graph as graph_stream
from keelson.streaming import ingest
from keelson.streaming import keywords as keyword_stream
from keelson.streaming import knn as knn_stream
from keelson.streaming import matrix as matrix_stream
from keelson.streaming.tables import BucketedTable, run_until_caught_up, table_stream


def write_parts(df, folder, parts):
    """Split ``df`` into ``parts`` Parquet files; ``write(i)`` puts file i into ``folder``."""
    table = df.toArrow()
    size = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i, size) for i in range(0, table.num_rows, size)]
    os.makedirs(folder, exist_ok=True)

    def write(i):
        pq.write_table(chunks[i], f"{folder}/part-{i:03d}.parquet")

    return write, len(chunks)


def test_in_neighbor_upsert_survives_restart(spark, scratch):
    edges = spark.createDataFrame(
        [(str(i % 7), str((i * 3) % 5) if i % 11 else None, i) for i in range(200)], "src string, dst string, n int"
    ).drop("n")
    source = f"{scratch}/in"
    write, n = write_parts(edges, source, 4)
    write(0)
    write(1)
    table, checkpoint = f"{scratch}/table", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{source}/part-000.parquet").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)

    run_until_caught_up(graph_stream.start_in_neighbor_upsert(stream(), table, checkpoint))
    for i in range(2, n):
        write(i)
    run_until_caught_up(graph_stream.start_in_neighbor_upsert(stream(), table, checkpoint))
    got = {r.node: r.sources for r in graph_stream.in_neighbor_table(spark, table).read().collect()}
    assert got == {r.node: r.sources for r in in_neighbor_lists(edges).collect()}


def test_keyword_counts_stream_counts_each_movie_once(spark, scratch, stop_words):
    movies = spark.createDataFrame(
        [(i % 40, f"Night {i % 40} Train the", "A|B" if i % 2 else "A", i) for i in range(120)], "movie_id bigint, title string, genres string, n int"
    )
    first = movies.where("n < 40").drop("n")
    # Later rows repeat movie_ids seen before; they are exact copies.
    copies = movies.where("n >= 40").drop("n").join(first.select("movie_id"), "movie_id").select(first.columns).dropDuplicates(["movie_id"])
    movies_all = first.unionByName(copies)
    source = f"{scratch}/movies"
    write, n = write_parts(movies_all, source, 3)
    root, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    schema = movies_all.schema
    write(0)

    def stream():
        return spark.readStream.schema(schema).parquet(source)

    run_until_caught_up(keyword_stream.start_keyword_counts(stream(), stop_words, root, ckpt, with_top=True))
    for i in range(1, n):
        write(i)
    run_until_caught_up(keyword_stream.start_keyword_counts(stream(), stop_words, root, ckpt, with_top=True))
    got = {(r.genre, r.word): r.n for r in keyword_stream.read_counts(spark, root).collect()}
    want = {(r.category, r.word): r.n for r in keyword_counts_by_category(first, "title", "genres", stop_words).collect()}
    assert got == want
    assert {r.genre for r in keyword_stream.read_top(spark, root).collect()} == {"A", "B"}


def test_norm_stream_equals_batch_norm(spark, scratch):
    rows = spark.createDataFrame([(i, [float(i), 1.0] if i % 5 else None) for i in range(50)], "row_id bigint, cells array<double>")
    source = f"{scratch}/rows"
    write, n = write_parts(rows, source, 5)
    root, ckpt = f"{scratch}/sums", f"{scratch}/ckpt"
    for i in range(n):
        write(i)
        run_until_caught_up(matrix_stream.start_norm_stream(table_stream(spark, source), root, ckpt))
    want = sum(i * i + 1 for i in range(50) if i % 5) ** 0.5
    assert abs(matrix_stream.read_norm(spark, root).first().norm - want) < 1e-9


def test_edge_ingest_writes_each_line_once(spark, scratch):
    lines = spark.createDataFrame([(i, f"{i} {i + 1}" if i % 3 else "# note") for i in range(30)], "line_id bigint, line string")
    source = f"{scratch}/lines"
    write, n = write_parts(lines, source, 3)
    table, ckpt = f"{scratch}/edges", f"{scratch}/ckpt"
    for i in range(n):
        write(i)
        run_until_caught_up(ingest.start_edge_ingest(table_stream(spark, source), table, ckpt))
    got = spark.read.parquet(table)
    assert got.count() == 20 and got.select(F.countDistinct("line_id")).first()[0] == 20
    assert os.path.isdir(ckpt)


STREAM_JOBS = {
    "links": [graph_stream.link_in_neighbors_upsert, graph_stream.link_daily_in_degree_stream],
    "edge_lines": [ingest.edge_lines_stream_ingest],
    "catalog_lines": [ingest.catalog_lines_ingest],
    "movies": [keyword_stream.movie_keyword_counts_stream, keyword_stream.movie_top_keywords_stream],
    "samples": [knn_stream.sample_knn_stream],
    "matrix_rows": [matrix_stream.matrix_norm_stream],
}


def result_rows(df):
    """The rows as a multiset; sums of doubles may differ in their last digits by the order of adding."""
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row) for row in df.collect())


def repeat_last_batch(checkpoint):
    """Make a stream run its last batch again, as after a failure between its write and its commit."""
    last = max(int(os.path.basename(f)) for f in glob.glob(f"{checkpoint}/commits/[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


@pytest.mark.parametrize("table, job", [(table, job) for table, jobs in STREAM_JOBS.items() for job in jobs], ids=lambda v: getattr(v, "__name__", v))
def test_stream_jobs_resume_and_repeat_a_failed_batch(spark, scratch, data_root, table, job):
    given = f"{data_root}/sf0.001"
    write, n = write_parts(spark.read.parquet(f"{given}/{table}.parquet"), f"{scratch}/{table}.parquet", 3)
    os.symlink(f"{given}/stop_words.parquet", f"{scratch}/stop_words.parquet")
    state = f"{scratch}/state"
    write(0)
    job(spark, scratch, state)
    write(1)
    half = result_rows(job(spark, scratch, state))
    repeat_last_batch(f"{state}/_checkpoint")
    assert result_rows(job(spark, scratch, state)) == half
    for i in range(2, n):
        write(i)
    assert result_rows(job(spark, scratch, state)) == result_rows(job(spark, given))


def sums(spark, root, buckets):
    return BucketedTable(spark, root, "k string, n bigint", "k", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), buckets)


def test_bucketed_table_writes_touched_buckets_only(spark, scratch):
    table = sums(spark, scratch, 8)
    assert table.read().count() == 0
    table.merge_batch(spark.createDataFrame([(str(i), 1) for i in range(100)] + [(None, 1)], "k string, n bigint"), 0)
    table.merge_batch(spark.createDataFrame([("5", 2), ("5", 3)], "k string, n bigint"), 1)
    table.merge_batch(spark.createDataFrame([], "k string, n bigint"), 2)
    assert len(glob.glob(f"{scratch}/data/batch_id=0/bucket=*")) == 8
    assert len(glob.glob(f"{scratch}/data/batch_id=1/bucket=*")) == 1
    assert not os.path.exists(f"{scratch}/data/batch_id=2")
    assert {r.k: r.n for r in table.read().collect()} == {str(i): 6 if i == 5 else 1 for i in range(100)} | {None: 1}


def test_bucketed_table_keeps_few_runs_and_skips_batches_it_has(spark, scratch):
    table, want = sums(spark, scratch, 2), Counter()
    for batch in range(12):
        rows = [(str(i % 7), i) for i in range(batch, batch + 5)]
        for k, n in rows:
            want[k] += n
        for _ in range(1 + batch % 2):
            table.merge_batch(spark.createDataFrame(rows, "k string, n bigint"), batch)
    last, runs = table.runs()
    assert last == 11 and max(map(len, runs.values())) <= 3
    assert {r.k: r.n for r in sums(spark, scratch, 64).read().collect()} == want
