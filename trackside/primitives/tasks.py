"""Size shuffles by row count.

Adaptive execution sizes tasks by compressed bytes, and never creates more than the session's
shuffle partitions. Narrow rows take many times that space in every sort, so their tasks run out of
memory.
"""

import math

from pyspark.sql import DataFrame

# This many narrow rows fit in a few hundred megabytes, even if a task sorts them several times.
TASK_ROWS = 500_000


def estimate_task_count(*dfs: DataFrame) -> int:
    """Return the number of tasks needed to process ``dfs``: either one, or at least one per core.

    This triggers a count of each DataFrame, which for stored tables only reads the file footers.
    """
    n_tasks = math.ceil(sum(df.count() for df in dfs) / TASK_ROWS)
    return (
        max(n_tasks, dfs[0].sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else 1
    )
