"""stepwise: product-analytics jobs over a daily-sharded app event export, on Spark.

The library computes feature funnels (step counts and conversion), entry,
source and exit breakdowns, conversion KPIs, daily trends, session and
device-level analyses, data-quality reports and streaming ingest, all as
lazy Spark DataFrames. Every metric is computed for several trailing report
periods at once, with exact distinct-device counts unless a job says it is
approximate.

Layout:
    sources/    readers and writers: the event export, configuration tables,
                partitioned ingest, report snapshots
    functions/  Column helpers: parameter lookup, day parsing, rate rounding
    operators/  DataFrame -> DataFrame analyses
    plans/      multi-section jobs: the full report and KPI backfills
    streaming/  Structured Streaming jobs over raw hits and the export
    jobs        one function per named job, taking (spark, tables_dir)
"""

__all__ = ["jobs"]
