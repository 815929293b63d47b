"""courtside: basketball box-score analytics on Spark.

The package turns yearly box-score loads into clean per-game facts, career and
team-record marts, and the reporting tables a stats dashboard shows. Every
operator is a DataFrame function built from Spark SQL built-ins, so Catalyst
plans the whole chain from the raw Parquet scan to the report.

Layout:
    functions/  column expressions (date parsing, rounding, percentage labels)
    operators/  generic DataFrame operators (newest row per key, top-k, unpivot)
    sources/    raw-table scans, CSV extract parsing, table and CSV sinks
    plans/      the basketball models: staging, marts, reports, games, checks
    streaming/  incremental ingest and running team records
    jobs        one function per named job, taking (spark, table_folder)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
