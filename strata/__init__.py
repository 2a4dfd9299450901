"""strata: incremental bronze, silver and gold data pipelines on plain Apache Spark.

The library moves change feeds through three layers:

* ``sources``   cursor-based extract from any Spark-readable source into bronze
                Parquet folders, with backfill and a stored cursor per table;
* ``streaming`` Structured Streaming jobs that clean landed folders into silver
                tables (late-row drop, first-seen dedup, schema growth) and keep
                gold tables current from a stream of changes;
* ``operators`` DataFrame operators: dedup, quality rules, type 1 and type 2
                slowly changing dimensions, metadata-driven star joins;
* ``functions`` column-level helpers: case changes, thresholds, event times;
* ``plans``     the per-table recipes and the named jobs built from the above.
"""

__version__ = "0.1.0"
