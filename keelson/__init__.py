"""keelson: batch and streaming analytics on text, link graphs, labeled samples and matrices, on Spark.

The library is a set of functions from DataFrame to DataFrame built on Spark's own expressions:

* ``keelson.functions``: column expressions (title cleaning, tokenizing, decimal rounding, sums of squares).
* ``keelson.sources``: readers and writers for the raw text formats (catalog CSV lines, edge lists,
  sample CSV, matrix lines, key-value text).
* ``keelson.operators``: reusable table operators (keyword counting and top-k, graph reversal and
  degrees, PageRank, nearest-neighbor search and voting, matrix norms, sketches, validation).
* ``keelson.plans``: whole jobs over a folder of Parquet tables, each a function ``(spark, tables_dir)``.
* ``keelson.streaming``: the restartable streaming versions of the jobs.
"""

__version__ = "0.1.0"
