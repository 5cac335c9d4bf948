"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import materialize_join_side
from loadwright.storage.scratch import materialize_counted

# Each stratum is split into at least 2**MIN_BAND_BITS bands (hash ranges), each with at most about
# BAND_ROWS rows.
BAND_ROWS = 1_000_000
MIN_BAND_BITS = 7


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `one_in`) of each stratum's n distinct rows, adding n as `stratum_rows`.

    Rows with the lowest seeded hash of their values are selected, so the sample is independent of
    storage order. To avoid sorting a whole stratum, row counts per hash band determine which bands
    contribute to the sample. Only those bands are ranked, each independently.
    """
    distinct_df, row_count = materialize_counted(df.distinct())
    band_bits = max(MIN_BAND_BITS, (row_count // BAND_ROWS).bit_length())
    null_flags = [F.isnull(name) for name in df.columns]
    hashed_df = (
        distinct_df.withColumn(
            "_draw", F.xxhash64(F.lit(seed), *df.columns, *null_flags)
        ).withColumn("_band", F.shiftright("_draw", 64 - band_bits))
        # Wrap the stratum in a struct to make the join null-safe.
        .withColumn("_stratum", F.struct(stratum_col))
    )
    band_keys = ["_stratum", "_band"]
    stratum_window = Window.partitionBy("_stratum")
    band_quotas_df = (
        hashed_df.groupBy(*band_keys)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn(
            "_places", F.expr(f"(stratum_rows + {one_in - 1}) DIV {one_in} - _before")
        )
        .filter("_places > 0")
        .select(*band_keys, "stratum_rows", "_places")
    )
    rank = F.row_number().over(
        Window.partitionBy(*band_keys).orderBy("_draw", *df.columns)
    )
    ranked_df = hashed_df.join(
        materialize_join_side(band_quotas_df), band_keys
    ).withColumn("_rank", rank)
    return ranked_df.filter("_rank <= _places").select(*df.columns, "stratum_rows")
