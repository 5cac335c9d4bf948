"""Loading and merging files as they land.

The load history records every applied file, so replaying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loader import load_landed
from loadwright.operators.validation import Layouts
from loadwright.plans import trial
from loadwright.plans.loading.current import CurrentTable
from loadwright.plans.loading.loads import compute_control_totals
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.runner import process_file_batches, read_table_stream
from loadwright.tickets import LAYOUTS, LISTINGS, LISTINGS_FILE


def load_arrivals(
    warehouse: Warehouse,
    landed: DataFrame,
    layouts: Layouts = LAYOUTS,
    name: str = "loads",
) -> None:
    """Load each landed data file in a stream into its table, with a per-file error limit."""
    process_file_batches(
        warehouse, name, landed, lambda batch: load_landed(warehouse, batch, layouts)
    )


def merge_arrivals(target: CurrentTable, landed: DataFrame) -> None:
    """Upsert a stream of files into a table. Late-arriving files never overwrite newer data."""
    process_file_batches(target.warehouse, target.name, landed, target.merge)


def stream_load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into the seven tables as they land, each exactly once across restarts.

    The first stream loads files that landed before the median time and stops. A second stream
    then reads all files, relying only on the stored load history to skip those already loaded.
    Returns the control totals of each table (see `compute_control_totals`).
    """
    warehouse = Warehouse.temporary(spark)
    landed = read_table_stream(spark, data_dir, LANDED_FILES)
    median_time = trial.get_median_landing_time(
        read_table(spark, data_dir, LANDED_FILES)
    )
    load_arrivals(
        warehouse, landed.filter(F.col("landed_at") < median_time), name="first_wave"
    )
    warehouse = trial.reopen_warehouse(warehouse)
    load_arrivals(warehouse, landed)
    return compute_control_totals(warehouse)


def stream_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming files to maintain one current row per listing.

    Returns each listing with the `file_id` of its last change, or null if no file changed it.
    """
    target = CurrentTable(Warehouse.temporary(spark), LISTINGS_FILE)
    target.start_from(read_table(spark, data_dir, LISTINGS))
    merge_arrivals(target, read_table_stream(spark, data_dir, LANDED_FILES))
    return target.read().select(*LISTINGS.names, "file_id")
