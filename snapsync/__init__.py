"""snapsync: turn daily file drops into auditable current-state tables on Spark.

Modules:
  model       run context, table schemas
  functions/  column expressions (hashing, file names, ordering, checks)
  operators/  DataFrame operators (dedup, skew-safe joins, change capture, merge, graph, approx)
  sources/    landing zone, XML records, table store (Parquet, Avro, ORC), JDBC
  plans/      the jobs: ingest, daily loads, replays, audits and reports
  streaming/  Structured Streaming ingest and state maintenance
"""

__version__ = "0.1.0"
