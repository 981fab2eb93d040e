"""metafold: turn landed orchestrator metadata into clean, queryable Spark tables.

The package reads landed listings of definitions (pipelines, datasets, connections,
triggers) and landed run-history feeds (pipeline, activity and trigger runs), cleans
them with built-in Spark expressions, sets bad records aside, and keeps ten warehouse
tables current by full refresh or by watermark-driven upserts, in batch or as a
Structured Streaming job.

Layout:
    schemas     declared schemas of the landed inputs and the output tables
    functions   Column -> Column helpers (JSON text, ISO-8601 times, durations)
    sources     readers for landed tables and stored tables
    operators   DataFrame -> DataFrame building blocks (listings, run records, merge, graphs)
    sinks       versioned table writes: write to a new location, then switch
    plans       the table loads and reports, each with a (spark, root) job entry
    streaming   Structured Streaming variants of the run loads
"""

__version__ = "0.1.0"
