"""Drop rows whose key occurs only once, using a single skew-resistant shuffle.

Most fingerprints in a corpus are unique. Counting them and joining the counts back would take two
shuffles, and a window partitioned by key alone would send all rows of a hot key to one task.
Instead, the task that produces the rows numbers each key's occurrences within its batch. Only the
first occurrence per batch has to be compared across batches. Later ones are known duplicates, and
their occurrence number acts as a salt that spreads them across partitions.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from seqlake.llm.arrays import concat_ranges, run_starts

MARKS_SCHEMA = "nth_in_batch int, is_shared boolean"


def mark_batch_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the `MARKS_SCHEMA` columns for a batch of keys. Runs on executors."""
    order = np.argsort(keys)
    counts = np.diff(run_starts(keys[order]), append=len(keys))
    occurrence = np.empty(len(keys), np.int32)
    is_shared = np.empty(len(keys), bool)
    occurrence[order], is_shared[order] = concat_ranges(0, counts), np.repeat(
        counts > 1, counts
    )
    return {"nth_in_batch": occurrence, "is_shared": is_shared}


def filter_shared_keys(marked: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once and drop the marker columns."""
    in_multiple_batches = count("*").over(Window.partitionBy(key, "nth_in_batch")) > 1
    return (
        marked.withColumn("is_shared", col("is_shared") | in_multiple_batches)
        .filter("is_shared")
        .drop("nth_in_batch", "is_shared")
    )
