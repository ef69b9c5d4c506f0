"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Snapshots can arrive hours late and late rows must not be dropped, so watermarks cannot bound the
state. Spark's state store therefore holds only one entry per feed. State that grows over time is
stored in time-partitioned tables, and each micro-batch rewrites only the affected partitions.

Every ``start_*`` function takes streaming DataFrames and a warehouse and returns the running query.
The query processes all available data and stops, or triggers every five minutes with
``continuous=True``. When restarted on the same warehouse, it resumes from its checkpoint.
"""
