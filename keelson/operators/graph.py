"""Link-graph operators: reversal, neighbor lists, degrees, repeated and reciprocal links,
PageRank and backward reachability.

Node ids are strings compared exactly (``007`` and ``7`` differ). Every operator takes an edge table
and the names of its source and target columns.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from keelson.session import run_dir, shuffles_removed, work_dir


def valid_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The edges whose two ends are both present."""
    return edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())


def reverse_edges(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node", source: str = "source") -> DataFrame:
    """Swap the ends of every edge: one ``(node, source)`` row per edge, repeats and self-links kept.

    This flat form has no per-node list, so it scales whatever the in-degree of a hub.
    """
    return valid_edges(edges, src, dst).select(F.col(dst).alias(node), F.col(src).alias(source))


def adjacency_lists(edges: DataFrame, key: str, neighbor: str, node: str = "node", out: str = "sources", distinct: bool = False) -> DataFrame:
    """One row per ``key`` value with the sorted list of its ``neighbor`` values.

    Every edge gives one list entry (repeats kept) unless ``distinct``. Repeated edges are first
    counted per (key, neighbor) pair, which Spark does partly inside each map task, so copies of an
    edge cross the shuffle as one counted pair and are expanded only in the final list. A node's
    whole list is one row, so it must fit in a task's memory; use ``reverse_edges`` for the flat
    form when a hub's list cannot.
    """
    kept = edges.where(F.col(key).isNotNull() & F.col(neighbor).isNotNull())
    pairs = kept.groupBy(F.col(key).alias("_k"), F.col(neighbor).alias("_n")).agg(F.count(F.lit(1)).alias("_c"))
    runs = pairs.groupBy(F.col("_k").alias(node)).agg(F.sort_array(F.collect_list(F.struct("_n", "_c"))).alias("_runs"))
    if distinct:
        return runs.select(node, F.transform("_runs", lambda r: r.getField("_n")).alias(out))
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r.getField("_n"), r.getField("_c").cast("int"))))
    return runs.select(node, expanded.alias(out))


def in_neighbor_lists(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node", out: str = "sources") -> DataFrame:
    """For every node with an in-link, the sorted sources of all its in-links (one per edge)."""
    return adjacency_lists(edges, dst, src, node, out)


def in_neighbor_pages(edges: DataFrame, src: str = "src", dst: str = "dst", page_size: int = 1000) -> DataFrame:
    """The sorted in-neighbor lists cut into numbered pages: ``node, page, sources``.

    Every page but a node's last one holds ``page_size`` sources, one per edge, and a node's pages joined in
    order are its whole list. No task holds a whole list: edges are sorted across partitions, numbered within
    each, and shifted by how many edges of the node lie in earlier partitions.
    """
    work_dir(edges.sparkSession)
    counted = reverse_edges(edges, src, dst).groupBy("node", "source").agg(F.count(F.lit(1)).alias("n"))
    dealt = counted.repartitionByRange("node", "source").withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("node", "part").agg(F.sum("n").alias("edges"))
    shifts = parts.select("node", "part", F.coalesce(F.sum("edges").over(earlier), F.lit(0)).alias("shift"))
    so_far = Window.partitionBy("node", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("end", F.sum("n").over(so_far)).join(shifts, ["node", "part"]).withColumn("end", F.col("end") + F.col("shift"))
    # A repeated edge can fill several pages.
    begin, size = F.col("end") - F.col("n"), F.lit(page_size)
    paged = placed.select("node", "source", "end", begin.alias("begin"), F.explode(F.sequence(F.floor(begin / size), F.floor((F.col("end") - 1) / size))).alias("page"))
    copies = F.least("end", (F.col("page") + 1) * size) - F.greatest("begin", F.col("page") * size)
    lists = paged.select("node", (F.col("page") + 1).cast("int").alias("page"), F.struct("source", copies.cast("int").alias("n")).alias("entry"))
    entries = F.array_sort(F.collect_list("entry"))
    return lists.groupBy("node", "page").agg(F.flatten(F.transform(entries, lambda e: F.array_repeat(e["source"], e["n"]))).alias("sources"))


def out_neighbor_lists(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node", out: str = "targets") -> DataFrame:
    """For every node with an out-link, the sorted targets of all its out-links (one per edge)."""
    return adjacency_lists(valid_edges(edges, src, dst), src, dst, node, out)


def distinct_in_neighbors(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every node with an in-link: its distinct sources, sorted, and how many there are."""
    lists = adjacency_lists(edges, dst, src, "node", "sources", distinct=True)
    return lists.select("node", "sources", F.size("sources").cast("bigint").alias("n_sources"))


def degrees(edges: DataFrame, end: str, node: str = "node", out: str = "degree") -> DataFrame:
    """Number of edges per value of the ``end`` column (``dst`` for in-degree, ``src`` for out-degree)."""
    return edges.where(F.col(end).isNotNull()).groupBy(F.col(end).alias(node)).agg(F.count(F.lit(1)).alias(out))


def degree_distribution(degree_table: DataFrame, degree: str = "in_degree", out: str = "nodes") -> DataFrame:
    """How many nodes have each degree."""
    return degree_table.groupBy(degree).agg(F.count(F.lit(1)).alias(out))


def top_nodes(degree_table: DataFrame, degree: str, k: int, node: str = "node") -> DataFrame:
    """The ``k`` nodes of highest degree, ties by node id, with 1-based rank.

    The limit is a per-partition top-k followed by a merge of at most ``k`` rows per partition.
    """
    top = degree_table.orderBy(F.desc(degree), F.asc(node)).limit(k)
    w = Window.orderBy(F.desc(degree), F.asc(node))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), node, degree)


def repeated_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges that occur in two or more rows, with their number of rows."""
    counts = valid_edges(edges, src, dst).groupBy(src, dst).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= 2)


def reciprocal_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Pairs of distinct nodes linked in both directions, smaller id first, each pair once.

    Each edge is keyed by its unordered pair and a direction flag, so one aggregation on the pair
    finds both directions; there is no self-join.
    """
    e = valid_edges(edges, src, dst).where(F.col(src) != F.col(dst))
    keyed = e.select(
        F.least(src, dst).alias("node_a"),
        F.greatest(src, dst).alias("node_b"),
        (F.col(src) < F.col(dst)).alias("_forward"),
    )
    both = keyed.groupBy("node_a", "node_b").agg(F.min("_forward").alias("_lo"), F.max("_forward").alias("_hi"))
    return both.where(F.col("_lo") != F.col("_hi")).select("node_a", "node_b")


def node_number(node: Column, seed: int) -> Column:
    """A 64-bit number for a node id."""
    return F.xxhash64(F.lit(seed), node)


def numbered_graph(edges: DataFrame, src: str, dst: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The nodes as ``name, node, links_out, links_in`` and every edge as ``u, v``, with a number for each id.

    Numbers are hashes of the ids, so no edge has to be joined with the nodes. Should two ids share one, others are
    taken. A row without a target is no edge, but its source is a node. The nodes are written to ``folder``.
    """
    no, linked = F.lit(0).cast("bigint"), (F.col(src).isNotNull() & F.col(dst).isNotNull()).cast("bigint")
    ends = edges.select(F.col(src).alias("name"), linked.alias("out"), no.alias("in"))
    ends = ends.union(edges.select(F.col(dst), no, linked)).where("name is not null")
    ends.groupBy("name").agg(F.sum("out").alias("links_out"), F.sum("in").alias("links_in")).write.parquet(f"{folder}/nodes")
    names = edges.sparkSession.read.parquet(f"{folder}/nodes")
    for seed in count():
        nodes = names.withColumn("node", node_number(F.col("name"), seed))
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            kept = valid_edges(edges, src, dst)
            return nodes, kept.select(node_number(F.col(src), seed).alias("u"), node_number(F.col(dst), seed).alias("v"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 400,
    iterations_per_leap: int = 10,
) -> DataFrame:
    """PageRank of every node: the ranks summing to 1 with
    ``r(v) = (1 - d)/N + d * (sum over edges u->v of r(u)/out(u) + D/N)``, D being the rank held by
    nodes without out-edges. Repeated edges weigh more; self-links count.

    Spreading D evenly adds the same amount to every node, so ``r`` is proportional to the solution
    ``x`` of ``x(v) = (1 - d) + d * sum over edges u->v of x(u)/out(u)``; the job iterates that
    map, which needs no global sum per step, and divides by ``sum(x)`` at the end. Each step joins the
    edges, kept by source, with the current values and adds up what reaches each target.

    What is left of the error soon shrinks by nearly the same factor in every step. So after every
    ``iterations_per_leap`` steps the values leap along their last change, as far as makes the remaining changes
    smallest. The job ends when the last change, carried on at the rate ``d``, moves no value by more than the share
    ``tolerance``. Ranks that have not settled after ``max_iterations`` steps raise an error.

    A step is written over the one before the last, and its shuffle files are removed with it, so the disk
    in use doesn't grow with the number of steps.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "pagerank")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = 1.0 - damping
    kept = []
    with shuffles_removed(spark):
        try:
            nodes, links = numbered_graph(valid_edges(edges, src, dst), src, dst, folder)
            n_links = nodes.agg(F.sum("links_out")).first()[0]
            if not n_links:
                return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
            # A source with more than a partition's share of the edges (there are fewer of them than partitions)
            # would make its partition a straggler: its edges stay where they are read and its value is sent to them.
            busy = F.col("u").isin([r.node for r in nodes.where(F.col("links_out") > n_links / parts).select("node").collect()])
            by_source = links.where(~busy).repartition(parts, "u").sortWithinPartitions("u").persist(StorageLevel.MEMORY_AND_DISK)
            of_busy = links.where(busy).persist(StorageLevel.MEMORY_AND_DISK)
            kept = [by_source, of_busy]
            one = F.lit(1.0)
            state = nodes.select("node", F.col("links_out").alias("out"), one.alias("x"), one.alias("old"))
            last_leap = 0
            for done in range(1, max_iterations + 1):
                given = state.where("out > 0").select(F.col("node").alias("u"), (F.col("x") / F.col("out")).alias("flow"))
                flows = by_source.join(given.hint("shuffle_hash"), "u").select("v", "flow")
                flows = flows.union(of_busy.join(F.broadcast(given.where(busy)), "u").select("v", "flow"))
                flows = flows.select(F.col("v").alias("node"), "flow", *(F.lit(None).cast(t).alias(c) for c, t in (("out", "bigint"), ("x", "double"), ("old", "double"))))
                # Every node's former values come along with what reaches it.
                both = flows.union(state.select("node", F.lit(0.0), "out", "x", "old")).groupBy("node")
                both = both.agg(F.sum("flow").alias("flow"), F.max("out").alias("out"), F.max("x").alias("old"), F.max("old").alias("older"))
                step = both.select("node", "out", (F.lit(base) + F.lit(damping) * F.col("flow")).alias("x"), "old", "older")
                change, bend = F.col("x") - F.col("old"), F.col("x") - 2 * F.col("old") + F.col("older")
                seen = Observation()
                step.observe(
                    seen,
                    F.max(F.abs(change) / F.col("x")).alias("change"),
                    F.sum(change * bend / F.col("x")).alias("along"),
                    F.sum(bend * bend / F.col("x")).alias("bend"),
                    F.sum("x").alias("total"),
                ).write.mode("overwrite").parquet(f"{folder}/step{done % 2}")
                state = spark.read.schema(step.schema).parquet(f"{folder}/step{done % 2}")
                found = seen.get
                if found["change"] * damping / (1 - damping) < tolerance:
                    break
                if done - last_leap >= iterations_per_leap and found["bend"] > 0:
                    leap = F.col("x") - F.lit(found["along"] / found["bend"]) * (F.col("x") - F.col("old"))
                    state = state.withColumn("x", F.greatest(F.lit(base), leap))
                    last_leap = done
            else:
                raise RuntimeError(f"ranks still change by {found['change']:.1e} after {done} steps; allow more steps or a larger tolerance")
        finally:
            for table in kept:
                table.unpersist()
    return nodes.join(state, "node").select(F.col("name").alias("node"), (F.col("x") / F.lit(found["total"])).alias("rank"))


def nodes_reaching(edges: DataFrame, target: str, src: str = "src", dst: str = "dst", max_hops: int | None = None) -> DataFrame:
    """Every node other than ``target`` with a directed path to it, and the fewest edges on such a path.

    Breadth-first search backwards from the target: each round joins the frontier with the edges
    into it and keeps the sources not reached before. Each round is written to the shared folder, so
    a long search keeps a short lineage.
    """
    spark = edges.sparkSession
    work_dir(spark)
    e = valid_edges(edges, src, dst).select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct().checkpoint()
    reached = spark.createDataFrame([(target, 0)], "node string, hops int")
    frontier = reached
    hops = 0
    found = []
    while max_hops is None or hops < max_hops:
        hops += 1
        step = e.join(frontier.select(F.col("node").alias("v")), "v", "left_semi").select(F.col("u").alias("node")).distinct()
        step = step.join(reached.select("node"), "node", "left_anti").select("node", F.lit(hops).alias("hops")).checkpoint()
        if step.isEmpty():
            break
        found.append(step)
        # A union of checkpointed rounds: a short plan with nothing to recompute.
        reached = reached.union(step)
        frontier = step
    if not found:
        return spark.createDataFrame([], "node string, hops int")
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result
