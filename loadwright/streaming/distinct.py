"""Skew-tolerant streaming deduplication that identifies the new rows in each micro-batch.

`dropDuplicates` shuffles every duplicate of a row to the one task that holds its state, whereas a
count is partially aggregated before the shuffle. A row's prior count is its running count minus its
count in the current batch, so results do not depend on timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import union_all


def track_row_counts(stream_df: DataFrame) -> DataFrame:
    """Union rows with their running counts. Write in update mode for `summarize_row_counts`."""
    totals_df = stream_df.groupBy(*stream_df.columns).agg(F.count("*").alias("_total"))
    return union_all([totals_df, stream_df])


def summarize_row_counts(batch: DataFrame) -> DataFrame:
    """Return the distinct rows of a `track_row_counts` batch with `_earlier` and `_total` counts."""
    batch_count = F.count_if(F.isnull("_total"))
    return batch.groupBy(*batch.drop("_total").columns).agg(
        (F.max("_total") - batch_count).alias("_earlier"),
        F.max("_total").alias("_total"),
    )


def unseen(batch: DataFrame) -> DataFrame:
    """Return the distinct rows of a `track_row_counts` batch not seen in any earlier batch."""
    return summarize_row_counts(batch).filter("_earlier = 0").drop("_earlier", "_total")
