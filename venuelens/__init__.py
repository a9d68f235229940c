"""Batch and streaming analytics for local-business data on Spark.

The package turns raw exports of a business review site (listings, packed
check-in logs, tips, reviews and user profiles) into cleaned tables, scores,
rankings, trend tables, text sentiment and friend-graph metrics.  Everything is
a lazy DataFrame transformation built from Spark's own functions, so Catalyst
plans each query and the work is partitioned across the cluster.

Layout:

* ``sources``   -- declared schemas, table readers and writers.
* ``functions`` -- column expressions (parsing, splitting, text tags).
* ``operators`` -- reusable DataFrame operators (ranking, scaling, polarity
  scoring, graph algorithms, sketches, keyed merges, text models).
* ``plans``     -- the queries and jobs of each domain table.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
