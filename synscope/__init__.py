"""synscope: denial-of-service analytics for network flow data on Apache Spark.

The package reads flow records (Parquet tables, JSON-lines text, message
streams), derives per-source traffic features, trains and evaluates
classifiers that flag attack traffic, analyses communication graphs and
exposes user functions to SQL.  Everything is expressed with the DataFrame,
SQL, ``pyspark.ml`` and Structured Streaming APIs so that Catalyst plans the
work and it scales out with the cluster.

Layout:

* ``sources``   -- table, JSON-lines, LibSVM/dense sample and sink helpers
* ``operators`` -- DataFrame-to-DataFrame building blocks (flows, labels,
  classification, evaluation, graph, merges)
* ``functions`` -- user functions registered for SQL
* ``streaming`` -- message-stream sources, decoding and continuous jobs
* ``plans``     -- whole jobs and named queries over a folder of tables
"""

__all__ = ["schemas", "session"]
