"""Connected parts of a graph: weak components by contraction, strong components by colouring, the bow tie.

The searches work on numbers instead of node ids. Numbers are given in an order that the caller chooses, so
"the smallest number" can mean the first id or the node with most links.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import numbered_graph
from keelson.session import run_dir, shuffles_removed, work_dir


def numbered_nodes(nodes: DataFrame, *order: str | Column) -> DataFrame:
    """``nodes`` with a distinct bigint ``number`` that grows in the given order; the numbers have gaps."""
    work_dir(nodes.sparkSession)
    # Written first, as the ranges are chosen from a sample of the rows.
    dealt = nodes.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.withColumn("number", F.monotonically_increasing_id()).checkpoint()


def numbered_edges(edges: DataFrame, numbers: DataFrame, src: str, dst: str, node: str = "node") -> DataFrame:
    """The distinct links between different nodes as numbers: ``a`` links to ``b``."""
    links = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct()
    links = links.join(numbers.select(F.col(node).alias("_src"), F.col("number").alias("a")), "_src")
    return links.join(numbers.select(F.col(node).alias("_dst"), F.col("number").alias("b")), "_dst").select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest key linked to each key of ``links`` (columns ``a``, ``b``): columns ``node``, ``component``.

    Each round points every node at its smallest neighbour, follows the pointers to their ends, and goes on
    with the links between the ends. That at least halves the nodes that still have links, so the number of
    rounds grows with the logarithm of the longest chain. No node's neighbours meet in one row. Keys without
    a link to another key have no row.
    """
    work_dir(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    found = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b"), F.col("a")))
        heads = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        heads = heads.select("node", F.least("node", "component").alias("component")).checkpoint()
        while True:
            ends = heads.select(F.col("node").alias("component"), F.col("component").alias("_next"))
            heads = heads.join(ends, "component").select("node", F.col("_next").alias("component"), (F.col("_next") != F.col("component")).alias("_moved")).checkpoint()
            moved = not heads.where("_moved").isEmpty()
            heads = heads.drop("_moved")
            if not moved:
                break
        for end in ("a", "b"):
            links = links.join(heads.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        if found is None:
            found = heads
        else:
            onward = heads.select(F.col("node").alias("component"), F.col("component").alias("_next"))
            found = found.join(onward, "component", "left").select("node", F.coalesce("_next", "component").alias("component")).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found


def weak_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node with the smallest node id of its weakly connected component (links read both ways): ``node, component``.

    Rows without a target are ignored; a node that only links to itself is a component of its own.
    """
    edges = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = numbered_nodes(edges.select(F.col(src).alias("node")).union(edges.select(dst)).distinct(), "node")
    heads = components(numbered_edges(edges, nodes, src, dst)).select(F.col("node").alias("number"), F.col("component").alias("head"))
    headed = nodes.join(heads, "number", "left").select("node", F.coalesce("head", "number").alias("head"))
    names = nodes.select(F.col("number").alias("head"), F.col("node").alias("component"))
    return headed.join(names, "head").select("node", "component")


def union_all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def reached_nodes(links: DataFrame, start: DataFrame) -> DataFrame:
    """The nodes of ``start`` (column ``node``) and all that a path of ``links`` (``a`` to ``b``) leads to from them."""
    found = [start.select("node").checkpoint()]
    while True:
        step = links.join(found[-1].withColumnRenamed("node", "a"), "a", "left_semi").select(F.col("b").alias("node")).distinct()
        step = step.join(union_all(found), "node", "left_anti").checkpoint()
        if step.isEmpty():
            return union_all(found)
        found.append(step)


def reached_both_ways(onward: DataFrame, backward: DataFrame, start: DataFrame) -> DataFrame:
    """``node, place``: 1 for the nodes that ``start`` leads to, 2 for those that lead to it, 3 for those in both."""
    after = reached_nodes(onward, start).withColumn("place", F.lit(1))
    before = reached_nodes(backward, start).withColumn("place", F.lit(2))
    return after.union(before).groupBy("node").agg(F.sum("place").alias("place")).checkpoint()


def in_cycles(links: DataFrame, rounds: int) -> DataFrame:
    """Trim ``links``: leave out those from a node that nothing leads to, or to one that leads nowhere.

    Such nodes are in no cycle. Every round can free more of them; longer chains are left to the colouring.
    """
    for _ in range(rounds):
        kept = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        kept = kept.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b").checkpoint()
        if kept.count() == links.count():
            return kept
        links = kept
    return links


def strong_components(links: DataFrame, only_largest: bool = False, largest: int = 0) -> DataFrame:
    """The strongly connected components of more than one node: ``node, component``, named by their smallest number.

    ``links`` are distinct (``a`` to ``b``, numbers of different nodes). In every round each node takes the colour
    of the smallest number that leads to it. The nodes of a colour that lead back to the node that gave it are one
    component; the search goes on with the links between other nodes of equal colour. With ``only_largest`` it
    stops as soon as no larger or equally large component can be left; then some small ones are missing. ``largest`` is the size of one known already.
    """
    work_dir(links.sparkSession)
    links, found = in_cycles(links.checkpoint(), 3), []
    while not links.isEmpty():
        if only_largest and links.select("a").distinct().count() < largest:
            break
        colours = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("colour", F.col("node")).checkpoint()
        changed = colours
        while not changed.isEmpty():
            offers = links.join(changed.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("offer"))
            lower = F.col("offer") < F.col("colour")
            both = colours.join(offers, "node", "left").select("node", F.least("colour", "offer").alias("colour"), F.coalesce(lower, F.lit(False)).alias("changed")).checkpoint()
            colours, changed = both.drop("changed"), both.where("changed").drop("changed")
        for end in ("a", "b"):
            links = links.join(colours.select(F.col("node").alias(end), F.col("colour").alias(f"colour_{end}")), end)
        links = links.where("colour_a = colour_b").select("a", "b").checkpoint()
        backward = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        back = reached_nodes(backward, colours.where("node = colour"))
        part = colours.join(back, "node", "left_semi").select("node", F.col("colour").alias("component")).checkpoint()
        found.append(part)
        largest = max(largest, part.groupBy("component").count().agg(F.max("count")).first()[0])
        for end in ("a", "b"):
            links = links.join(part.select(F.col("node").alias(end)), end, "left_anti")
        links = in_cycles(links.select("a", "b").checkpoint(), 3)
    if not found:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    several = union_all(found)
    return several.join(several.groupBy("component").count().where("count > 1").select("component"), "component", "left_semi").select("node", "component")


def bow_tie(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The region of every node of a web graph: ``node, region``.

    ``core`` is the largest set of nodes that all lead to each other (of equal ones, the one with the first id),
    ``in`` leads to it, ``out`` is led to from it, and the rest is ``other``. A row without a target is no link, but
    its source is a node. Repeated links and links to oneself change nothing.

    The search starts from the node with most links both ways. What it leads to and what leads to it are found
    first, which takes each link once either way; the nodes in both are its component. Only where as many nodes are
    left outside are the other components searched for a larger one.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = F.least("links_out", "links_in")
    with shuffles_removed(spark):
        nodes, links = numbered_graph(edges, src, dst, run_dir(spark, "bow_tie"))
        links = links.where("u <> v")
        # Kept by the end that each search starts from, so that no step moves the links.
        ways = [
            links.select(F.col(a).alias("a"), F.col(b).alias("b")).repartition(parts, "a").sortWithinPartitions("a").persist(StorageLevel.MEMORY_AND_DISK)
            for a, b in ("uv", "vu")
        ]
        try:
            places = reached_both_ways(*ways, nodes.orderBy(F.desc(busy), "name").limit(1).select("node"))
            core = nodes.join(places.where("place = 3"), "node", "left_semi")
            size, first = core.agg(F.count(F.lit(1)), F.min("name")).first()
            if 2 * size <= nodes.count():
                # Nodes with many links both ways come first: a large component gets its own colour in the first round.
                others = nodes.join(places.where("place = 3"), "node", "left_anti").select("node", "name", busy.alias("busy"))
                others = numbered_nodes(others, F.desc("busy"), "name")
                found = strong_components(numbered_edges(ways[0], others, "a", "b"), only_largest=True, largest=size)
                named = found.withColumnRenamed("node", "number").join(others, "number")
                best = named.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("name").alias("first")).orderBy(F.desc("size"), "first").first()
                if best and (-best["size"], best["first"]) < (-size, first):
                    places = reached_both_ways(*ways, named.where(F.col("component") == best["component"]).select("node"))
                elif not best and size == 1:  # no two nodes lead to each other, so the first node alone is the core
                    places = reached_both_ways(*ways, nodes.orderBy("name").limit(1).select("node"))
        finally:
            for way in ways:
                way.unpersist()
    region = F.when(F.col("place") == 3, "core").when(F.col("place") == 2, "in").when(F.col("place") == 1, "out").otherwise("other")
    return nodes.join(places, "node", "left").select(F.col("name").alias("node"), region.alias("region"))


def clustering(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """How many pairs of a node's neighbours are neighbours themselves: ``node, neighbors, triangles, clustering``.

    Two different nodes are neighbours if a row links either to the other. Nodes with fewer than two neighbours
    have no row. Every triangle is found once, from its node with fewest neighbours: each node lists only the
    neighbours that have more than itself, so no list is longer than the square root of twice the number of links,
    not even a hub's, and pairs of a hub's neighbours are never formed.
    """
    pairs = edges.where(F.col(src) != F.col(dst)).select(F.least(src, dst).alias("x"), F.greatest(src, dst).alias("y")).distinct()
    work_dir(edges.sparkSession)
    pairs = pairs.checkpoint()
    counts = pairs.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbors"))
    nodes = numbered_nodes(counts, "neighbors", "node")
    links = numbered_edges(pairs, nodes, "x", "y").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    busier = links.groupBy("a").agg(F.collect_list("b").alias("list")).checkpoint()
    # The third nodes of a and b are those that both of them list.
    sides = busier.where(F.size("list") > 1).select("a", F.explode("list").alias("b"), "list")
    thirds = sides.join(busier.select(F.col("a").alias("b"), F.col("list").alias("list_b")), "b")
    thirds = thirds.select("a", "b", F.array_intersect("list", "list_b").alias("thirds")).where(F.size("thirds") > 0)
    size = F.size("thirds").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("a").alias("number"), size.alias("n")), F.struct(F.col("b").alias("number"), size.alias("n"))),
        F.transform("thirds", lambda c: F.struct(c.alias("number"), F.lit(1).cast("bigint").alias("n"))),
    )
    triangles = thirds.select(F.explode(credits).alias("credit")).groupBy("credit.number").agg(F.sum("credit.n").alias("triangles"))
    found = nodes.where("neighbors > 1").join(triangles, "number", "left").select("node", "neighbors", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    return found.withColumn("clustering", F.col("triangles") * 2 / (F.col("neighbors") * (F.col("neighbors") - 1)))
