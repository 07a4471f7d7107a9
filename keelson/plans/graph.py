"""Link-graph jobs over a folder of tables: the crawled ``links`` (src, dst, fetched_at), the raw
``edge_lines`` edge-list text, the shared ``lineitem`` and ``pages`` tables seen as graphs.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Rows with a null target are
ignored; node ids are strings compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import graph as g
from keelson.operators.components import bow_tie, clustering, weak_components
from keelson.operators.sketches import approx_distinct_per_group, heavy_hitters
from keelson.session import read_table, run_dir
from keelson.sources.edges import parse_edge_lines, read_edge_list
from keelson.sources.keyvalue import read_key_value, write_key_value
from keelson.sources.pages import page_links

HUB_NODE = "1"
TOP_NODES = 20
HEAVY_SHARE = 0.01


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawled links with a target: ``src, dst``."""
    return g.valid_edges(read_table(spark, tables_dir, "links").select("src", "dst"))


def read_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the raw edge-list lines: ``line_id, src, dst``, one per edge line."""
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines").select("line_id", "line"))


def in_neighbor_pages_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The reversed graph of the edge-list text files at ``path``, in pages of 1,000 in-neighbors."""
    return g.in_neighbor_pages(read_edge_list(spark, path))


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link reversed, flat: ``node, source``."""
    return g.reverse_edges(links(spark, tables_dir))


def link_in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every linked node, the sorted sources of all links into it: ``node, sources``."""
    return g.in_neighbor_lists(links(spark, tables_dir))


def out_neighbor_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every linking node, the sorted targets of all its links: ``node, targets``."""
    return g.out_neighbor_lists(links(spark, tables_dir))


def distinct_in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every linked node, its distinct sources: ``node, sources, n_sources``."""
    return g.distinct_in_neighbors(links(spark, tables_dir))


def node_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links into each node: ``node, in_degree``."""
    return g.degrees(links(spark, tables_dir), "dst", out="in_degree")


def node_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links out of each node: ``node, out_degree``."""
    return g.degrees(links(spark, tables_dir), "src", out="out_degree")


def top_in_degree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most linked-to nodes: ``rank, node, in_degree``."""
    return g.top_nodes(node_in_degree(spark, tables_dir), "in_degree", TOP_NODES)


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each in-degree: ``in_degree, nodes``."""
    return g.degree_distribution(node_in_degree(spark, tables_dir), "in_degree")


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links recorded in two or more rows: ``src, dst, occurrences``."""
    return g.repeated_edges(links(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct nodes linking each other both ways: ``node_a, node_b``."""
    return g.reciprocal_pairs(links(spark, tables_dir))


def write_in_neighbors_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the in-neighbor lists as key-value text lines and read them back: ``node, sources``."""
    out = run_dir(spark, "in_neighbors_kv")
    write_key_value(link_in_neighbors(spark, tables_dir), "node", "sources", out)
    return read_key_value(spark, out, "string", "array<string>", "node", "sources")


def web_graph_reverse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole graph job from the raw edge-list lines: parse them (a one-field line fails the job),
    build every node's in-neighbor list and write it as key-value text. Returns the written result
    read back: ``node, sources``."""
    edges = parse_edge_lines(read_table(spark, tables_dir, "edge_lines").select("line"))
    lists = g.in_neighbor_lists(edges)
    out = run_dir(spark, "web_graph_reverse")
    write_key_value(lists, "node", "sources", out)
    return read_key_value(spark, out, "string", "array<string>", "node", "sources")


def supplier_part_in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier-to-part graph of ``lineitem`` reversed: per part key, the supplier keys of all
    its rows, as strings: ``node, sources``."""
    items = read_table(spark, tables_dir, "lineitem").select(
        F.col("l_suppkey").cast("string").alias("src"), F.col("l_partkey").cast("string").alias("dst")
    )
    return g.in_neighbor_lists(items)


def page_link_in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hyperlink graph of ``pages`` reversed: per href value, the urls of all pages linking to it.
    A page without a url has no edges."""
    return g.in_neighbor_lists(page_links(read_table(spark, tables_dir, "pages").select("url", "html")))


def link_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every node of the link graph: ``node, rank``."""
    return g.pagerank(links(spark, tables_dir))


def sources_reaching_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with a directed path to the hub node ``1``, with the fewest links on such a path."""
    return g.nodes_reaching(links(spark, tables_dir), HUB_NODE)


def link_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected component of every node of the link graph, named by its smallest node id:
    ``node, component``."""
    return weak_components(links(spark, tables_dir))


def link_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of every node of the crawl: the strongly linked core, what leads into it (in), what it leads
    to (out), and the rest (other): ``node, region``."""
    return bow_tie(read_table(spark, tables_dir, "links"))


def link_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely every node's neighbours link among themselves: ``node, neighbors, triangles, clustering``."""
    return clustering(links(spark, tables_dir))


def approx_distinct_in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct sources of every linked node: ``node, n_sources_est``."""
    est = approx_distinct_per_group(links(spark, tables_dir), "dst", "src")
    return est.select(F.col("dst").alias("node"), F.col("n_est").alias("n_sources_est"))


def approx_heavy_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes receiving about 1% or more of all links, with estimated in-degree, from one
    bounded-memory pass: ``node, in_degree_est``."""
    hits = heavy_hitters(links(spark, tables_dir), "dst", HEAVY_SHARE)
    return hits.select(F.col("dst").alias("node"), F.col("n_est").alias("in_degree_est"))


# Reference SQL (DuckDB) for the graph jobs.
_LINKS = "(SELECT src, dst FROM links WHERE dst IS NOT NULL)"
LINK_IN_NEIGHBORS_SQL = f"SELECT dst AS node, list_sort(list(src)) AS sources FROM {_LINKS} GROUP BY dst"
OUT_NEIGHBOR_LISTS_SQL = f"SELECT src AS node, list_sort(list(dst)) AS targets FROM {_LINKS} GROUP BY src"
REVERSE_EDGES_SQL = f"SELECT dst AS node, src AS source FROM {_LINKS}"
DISTINCT_IN_NEIGHBORS_SQL = f"""
SELECT dst AS node, list_sort(list(DISTINCT src)) AS sources, count(DISTINCT src) AS n_sources FROM {_LINKS} GROUP BY dst
"""
NODE_IN_DEGREE_SQL = f"SELECT dst AS node, count(*) AS in_degree FROM {_LINKS} GROUP BY dst"
NODE_OUT_DEGREE_SQL = f"SELECT src AS node, count(*) AS out_degree FROM {_LINKS} GROUP BY src"
TOP_IN_DEGREE_NODES_SQL = f"""
SELECT rank::INTEGER AS rank, node, in_degree FROM (
  SELECT node, in_degree, row_number() OVER (ORDER BY in_degree DESC, node) AS rank FROM ({NODE_IN_DEGREE_SQL}))
WHERE rank <= 20
"""
IN_DEGREE_DISTRIBUTION_SQL = f"SELECT in_degree, count(*) AS nodes FROM ({NODE_IN_DEGREE_SQL}) GROUP BY in_degree"
REPEATED_EDGES_SQL = f"SELECT src, dst, count(*) AS occurrences FROM {_LINKS} GROUP BY src, dst HAVING count(*) >= 2"
RECIPROCAL_LINKS_SQL = f"""
SELECT DISTINCT a.src AS node_a, a.dst AS node_b FROM {_LINKS} a JOIN {_LINKS} b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""
SUPPLIER_PART_IN_NEIGHBORS_SQL = """
SELECT CAST(l_partkey AS VARCHAR) AS node, list_sort(list(CAST(l_suppkey AS VARCHAR))) AS sources
FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY l_partkey
"""
PAGE_LINK_IN_NEIGHBORS_SQL = """
SELECT node, list_sort(list(url)) AS sources FROM (
  SELECT url, unnest(regexp_extract_all(html, '(?i)href="([^"]*)"', 1)) AS node FROM pages WHERE html IS NOT NULL AND url IS NOT NULL)
GROUP BY node
"""
_EDGE_FIELDS = """
  SELECT line_id, regexp_split_to_array(t, '[ \\t\\r\\n\\f\\x{0B}]+') AS f FROM (
    SELECT line_id, trim(line, E' \\t\\r\\n\\f\\x0B') AS t FROM edge_lines)
  WHERE t <> '' AND NOT starts_with(t, '#')
"""
READ_EDGE_LINES_SQL = f"SELECT line_id, f[1] AS src, f[2] AS dst FROM ({_EDGE_FIELDS})"
WEB_GRAPH_REVERSE_JOB_SQL = f"SELECT f[2] AS node, list_sort(list(f[1])) AS sources FROM ({_EDGE_FIELDS}) GROUP BY f[2]"
LINK_DAILY_IN_DEGREE_SQL = "SELECT CAST(fetched_at AS DATE) AS day, dst AS node, count(*) AS links FROM links WHERE dst IS NOT NULL GROUP BY ALL"
_PAIRS = f"SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_LINKS} WHERE src <> dst"
LINK_CLUSTERING_SQL = f"""
WITH pairs AS ({_PAIRS}),
both_ways AS (SELECT a AS node, b AS other FROM pairs UNION ALL SELECT b, a FROM pairs),
counted AS (SELECT node, count(*) AS neighbors FROM both_ways GROUP BY node HAVING count(*) > 1),
closed AS (
  SELECT x.a, x.b, z.b AS c FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON z.a = x.a AND z.b = y.b),
credited AS (SELECT unnest([a, b, c]) AS node FROM closed),
triangles AS (SELECT node, count(*) AS n FROM credited GROUP BY node)
SELECT node, neighbors, coalesce(n, 0) AS triangles, 2.0::DOUBLE * coalesce(n, 0) / (neighbors * (neighbors - 1)) AS clustering
FROM counted LEFT JOIN triangles USING (node)
"""
