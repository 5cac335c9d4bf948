"""A merge-on-read table of the latest row per id, for merges too frequent for full rewrites.

Every row carries its source file and line, and the latest arrival takes precedence. A small merge
only appends its rows, and the view `current_<table>` deduplicates them at read time. Once the
appended rows reach a threshold fraction of the table, the merge compacts it to the latest versions.
Merge cost therefore scales with batch size rather than table size. Each compaction also adjusts the
bucket count to the table's size, since one task sorts a whole bucket.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.loader import ARRIVAL_ORDER, validate_new
from loadwright.operators.versions import get_max_row_per_id, get_last_row_per_key
from loadwright.session import ensure_min_parallelism
from loadwright.specs import FileLayout, columns
from loadwright.storage.warehouse import Warehouse

# Rewrite the table when the rows appended since its last rewrite reach this fraction of all rows.
REWRITE_THRESHOLD = 0.1

_LINEAGE_COLUMNS = columns(
    landed_at="TIMESTAMP_NTZ", file_id="BIGINT", line_number="BIGINT"
)


class CurrentTable:
    """A warehouse table that exposes the latest row per id from the files of one `layout`."""

    def __init__(self, warehouse: Warehouse, layout: FileLayout) -> None:
        self.warehouse = warehouse
        self.layout = layout
        self.name = f"current_{layout.table.name}"
        self._key = layout.table.id_column
        # Bucket by id to deduplicate without a shuffle. A merge adds at most one version per id.
        versions_spec = layout.table.extended(
            f"{self.name}_versions", *_LINEAGE_COLUMNS
        )
        self.versions = replace(versions_spec, dist_key=self._key)
        warehouse.create(self.versions)
        warehouse.create_view(self.name, self._winners_query())

    def start_from(self, rows: DataFrame) -> None:
        """Seed an empty table with the maximum row per id. Any delivered row supersedes a seed row."""
        if not self.warehouse.has_rows(self.versions):
            null_lineage = dict.fromkeys(ARRIVAL_ORDER, F.lit(None))
            seed_rows = get_max_row_per_id(rows).withColumns(null_lineage)
            num_buckets = self.warehouse.buckets_with(self.versions, rows)
            with ensure_min_parallelism(self.warehouse.spark, num_buckets):
                self.warehouse.commit(
                    replace={self.versions: seed_rows}, buckets=num_buckets
                )

    def merge(self, landed: DataFrame) -> None:
        """Validate unattempted files and merge their rows in a single commit."""
        load = validate_new(self.warehouse, landed, [self.layout])
        if not load.file_count:
            return
        incoming_rows = load.rows(self.layout, *ARRIVAL_ORDER)
        num_buckets = self.warehouse.buckets_with(self.versions, incoming_rows)
        with ensure_min_parallelism(self.warehouse.spark, num_buckets):
            if self._is_due_for_rewrite(load.row_counts[self.layout.table.name]):
                latest_rows = self._winners(
                    self.warehouse.read(self.versions).unionByName(incoming_rows)
                )
                load.commit(
                    self.warehouse,
                    replace={self.versions: latest_rows},
                    buckets=num_buckets,
                )
            else:
                load.commit(
                    self.warehouse, append={self.versions: self._winners(incoming_rows)}
                )

    def read(self) -> DataFrame:
        """Return the latest row per id, with its `landed_at`, `file_id` and `line_number`."""
        return self.warehouse.spark.table(self.warehouse.qualified(self.name))

    def _winners(self, versions: DataFrame) -> DataFrame:
        return get_last_row_per_key(versions, [self._key], ARRIVAL_ORDER)

    def _winners_query(self) -> str:
        value_columns = [f"`{name}`" for name in self.layout.table.names[1:]]
        select_list = ", ".join(
            f"winner.{name}" for name in (*value_columns, *ARRIVAL_ORDER)
        )
        return f"""
            SELECT `{self._key}`, {select_list} FROM (
                SELECT `{self._key}`, max(struct({", ".join([*ARRIVAL_ORDER, *value_columns])})) AS winner
                FROM {self.warehouse.qualified(self.versions.name)}
                GROUP BY `{self._key}`
            )
        """

    def _is_due_for_rewrite(self, new_row_count: int) -> bool:
        """Check whether REWRITE_THRESHOLD is reached. Counts use Parquet footers, not a row scan."""
        warehouse, table = self.warehouse, self.versions
        appended_rows = warehouse.appended(
            table, warehouse.replaced_at(table), warehouse.last_commit
        )
        total_row_count = warehouse.read(table).count() + new_row_count
        return (
            appended_rows.count() + new_row_count >= REWRITE_THRESHOLD * total_row_count
        )
