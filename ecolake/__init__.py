"""ecolake: layered (raw, clean, published) school-data analytics on Spark.

The package relates the social position index (IPS) of French schools to
their enrolment.  Everything is expressed with Spark DataFrames so that the
same code runs on a laptop and on a cluster:

* ``functions`` - column expressions (index parsing, banding, year labels).
* ``sources``   - readers and writers: landed tables, delimited text, JSON
  payloads, file listings, stored tables.
* ``operators`` - reusable DataFrame -> DataFrame building blocks (joins that
  replicate by match counts, skew-safe ranking, profiling, regression).
* ``plans``     - the jobs and reports built from those blocks, each a
  function ``(spark, root) -> DataFrame`` over a folder of landed tables.
* ``streaming`` - Structured Streaming consumers of the enrolment feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
