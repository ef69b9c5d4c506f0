"""Ready-to-run plans: functions that take ``(spark, data_dir)`` and return a DataFrame.

A plan runs an operator, job or stream on the input tables in a data directory, with default
parameters. Plans that write data create a new warehouse in the shared working directory and read
their result back from it. ``sql/<plan>.sql`` is an independent reference query in DuckDB SQL; the
tests compare its result with the plan's.
"""
