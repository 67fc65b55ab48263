"""lakeflowkit: ingestion and analytics jobs on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (tokens, blank tests, rounding, triangle labels, trailers).
* ``operators`` - DataFrame-to-DataFrame building blocks (word counts, order statistics,
  JSON parsing and flattening, feed validation, HTTP fetch).
* ``sources`` - readers and writers (tables, line files, catalog tables, the lake).
* ``plans`` - whole jobs, each a function of a session and its input locations.
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
"""
