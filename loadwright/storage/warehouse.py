"""A Spark database of Parquet tables defined by specs and updated by write-then-publish commits.

Plain Parquet has no transactions across a table, its error log and its load history. Each commit
therefore writes all its data to a staging directory, which a single rename turns into the next
numbered commit. One more rename per table then moves the data into place. A crash before the first
rename changes nothing; after it, the next `Warehouse` opened on the same root completes the commit.

    <root>/<table>/v<commit>/            the table's location since that commit replaced it
    <root>/<table>/v<commit>/base/       rows written by the replacement
    <root>/<table>/v<commit>/c<commit>/  rows appended by a later commit
    <root>/_commits/<commit>/            committed data not yet moved into its tables
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import literal
from loadwright.operators.partitioning import max_source_bytes
from loadwright.session import run_concurrently, run_statement
from loadwright.specs import TableSpec, require_plain_name
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import scratch_folder

logger = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.loadwright.buckets"

# The bucket count is the smallest power of two in this range that keeps buckets under BUCKET_BYTES.
# One task joins or aggregates a whole bucket, which needs about 15x its compressed size in memory.
BUCKET_RANGE = (4, 2**16)
BUCKET_BYTES = 2**24

# Each part of a bucketed table has an empty marker file named with this prefix and the bucket count.
_BUCKETS_MARKER_PREFIX = "_buckets_"

Changes = Mapping[TableSpec, DataFrame]


class TableMismatchError(ValueError):
    """Raised when an existing table does not match its spec."""


class Warehouse:
    """Manages the tables of one database, stored under `root`.

    Supports one writer at a time: a commit raises FileExistsError, and changes nothing, if another
    writer has committed since this instance was opened.

    A table's bucket count is set by its first write and may change when the table is replaced. It
    comes from `buckets`, falling back to the session's `spark.loadwright.buckets` and then to the
    data size. Tables with the same distribution key name get the same count, so that they join
    without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, database: str, root: str, buckets: int | None = None
    ) -> None:
        require_plain_name(database)
        self.spark = spark
        self.database = database
        self.root = Folder(spark, root)
        self._wanted_buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "0"))
        self._writable: set[TableSpec] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {literal(self.root.path)}"
        )
        commit_ids = [
            int(name) for name in (self.root / "_commits").names() if name.isdigit()
        ]
        self.last_commit = max(commit_ids, default=0)
        self._publish(self.last_commit)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space for trial runs."""
        return cls(
            spark, f"trial_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def create(self, *tables: TableSpec) -> None:
        """Create any missing tables, leaving existing tables and their data unchanged.

        Raises:
            TableMismatchError: An existing table's schema does not match its spec.
        """
        for table in tables:
            if table in self._writable:
                continue
            if self.spark.catalog.tableExists(self.qualified(table.name)):
                self._adopt(table)
            else:
                self.spark.sql(self._definition(table))
                self._writable.add(table)

    def attach(self, table: TableSpec, path: str) -> str:
        """Register Parquet data in place as an external table. Commits never modify it."""
        name = self.qualified(table.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet "
            f"LOCATION {literal(Folder(self.spark, path).path)}"
        )
        return name

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, resolving unqualified table names against this database."""
        return run_statement(self.spark, statement, self.database)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view defined by `query` and return it as a DataFrame."""
        require_plain_name(name)
        self.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table, creating an empty one if it does not exist."""
        self.create(table)
        return self.spark.table(self.qualified(table.name))

    def describe(self, name: str) -> tuple[dict[str, str], dict[str, str]]:
        """Return a table's catalog metadata: its column types by name and its other properties."""
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        entries = [(row.col_name, row.data_type) for row in rows]
        end = next(
            i for i, (key, _) in enumerate(entries) if not key or key.startswith("#")
        )
        return dict(entries[:end]), dict(entries[end:])

    def has_rows(self, table: TableSpec) -> bool:
        """Return whether any commit has written to the table, without running a Spark job."""
        return bool(self._location(table.name).names())

    def replacements(self, table: TableSpec) -> list[int]:
        """Return the ids of the commits that replaced the table, for retained versions only."""
        versions = (
            int(name.removeprefix("v")) for name in (self.root / table.name).names()
        )
        return [commit_id for commit_id in versions if commit_id]

    def replaced_at(self, table: TableSpec) -> int:
        """Return the id of the last commit that replaced the table, or 0 if there is none."""
        return max(self.replacements(table), default=0)

    def changed_at(self, table: TableSpec) -> int:
        """Return the id of the last commit that wrote to the table, or 0 if there is none."""
        parts = self._location(table.name).names()
        return max(
            [self.replaced_at(table), *(int(p[1:]) for p in parts if p.startswith("c"))]
        )

    def stored_bytes(self, table: TableSpec) -> int:
        return self._location(table.name).totals()[1] if self.has_rows(table) else 0

    def buckets(self, table: TableSpec) -> int | None:
        """Return the bucket count of the table's files, or None if it has no bucketed files."""
        location = self._location(table.name)
        if table.dist_key is None or not (parts := location.names()):
            return None
        # Parts without a marker use the legacy layout, with one bucket count for the whole root.
        markers = (location / parts[0]).sizes(f"{_BUCKETS_MARKER_PREFIX}*") or (
            self.root / "_buckets"
        ).names()
        return int(min(markers).removeprefix(_BUCKETS_MARKER_PREFIX))

    def buckets_for(self, size_bytes: int) -> int:
        """Return the bucket count to use for `size_bytes` of data."""
        min_buckets, max_buckets = BUCKET_RANGE
        required_buckets = 2 ** (size_bytes // BUCKET_BYTES).bit_length()
        return self._wanted_buckets or min(
            max(required_buckets, min_buckets), max_buckets
        )

    def buckets_with(self, table: TableSpec, incoming_df: DataFrame) -> int:
        """Return the bucket count for a rewrite that adds `incoming_df`. It never decreases."""
        buckets = self._bucket_counts({table: incoming_df})[table]
        size = self.stored_bytes(table) + max_source_bytes(incoming_df)
        return (
            max(buckets, self.buckets_for(size))
            if size > buckets * BUCKET_BYTES
            else buckets
        )

    def has_outgrown_buckets(self, table: TableSpec) -> bool:
        """Return whether buckets average over twice the target size and their count can grow."""
        size = self.stored_bytes(table)
        buckets = self.buckets(table)
        if buckets is None:
            return False
        return size > 2 * buckets * BUCKET_BYTES and self.buckets_for(size) > buckets

    def colocated_with(self, table: TableSpec) -> list[TableSpec]:
        """Return other tables created or read by this instance with the same distribution key."""
        others = (other for other in self._writable if other.name != table.name)
        return [
            other
            for other in others
            if table.dist_key and other.dist_key == table.dist_key
        ]

    def gained(self, table: TableSpec, version: int) -> DataFrame:
        """Return the rows that `version`, one of `replacements`, added to the previous version."""
        previous_version = max(
            (n for n in self.replacements(table) if n < version), default=0
        )
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        table_path = (self.root / table.name).path
        base_df = reader.parquet(f"{table_path}/v{version:012d}/base")
        return base_df.exceptAll(
            reader.parquet(f"{table_path}/v{previous_version:012d}")
        )

    def appended(self, table: TableSpec, after: int, through: int) -> DataFrame:
        """Return the rows appended by commits in (`after`, `through`], reading only their files."""
        table_dir = self.root / table.name
        paths = [
            f"{table_dir.path}/{version}/{part}"
            for version in table_dir.names()
            for part in (table_dir / version).names()
            if part.startswith("c") and after < int(part[1:]) <= through
        ]
        if not paths:
            return self.read(table).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def commit(
        self,
        append: Changes | None = None,
        replace: Changes | None = None,
        labels: Iterable[str] = (),
        buckets: int | None = None,
    ) -> int:
        """Atomically append to some tables and replace the contents of others.

        The input DataFrames may be derived from the tables they modify. For idempotent retries,
        pass `labels` and check them with `has_committed`. If given, `buckets` sets the bucket count
        of the replaced tables. Returns the commit id.
        """
        changes = {"append": append or {}, "replace": replace or {}}
        writes = [
            (mode, table, df) for mode in changes for table, df in changes[mode].items()
        ]
        for _, table, _ in writes:
            self.create(table)
            if table not in self._writable:
                raise TableMismatchError(
                    f"{table.name} is not stored under {self.root.path}"
                )
        bucket_counts = self._bucket_counts({**changes["append"], **changes["replace"]})
        bucket_counts |= {
            table: buckets
            for table in changes["replace"]
            if buckets and table in bucket_counts
        }
        commit_id = self.last_commit + 1
        with (self.root / f"_commits/{commit_id:012d}").published() as staging_dir:
            run_concurrently(
                self.spark,
                lambda write: self._write(staging_dir, bucket_counts, *write),
                writes,
            )
            for label in labels:
                require_plain_name(label)
                (staging_dir / f"labels/{label}").create()
        # Drop rebucketed tables first: a stale bucket count in the catalog would lose rows in joins.
        rebucketed = [
            table
            for table, n in bucket_counts.items()
            if n != self._declared_buckets(table)
        ]
        for table in rebucketed:
            self._forget(table)
        self._publish(commit_id)
        self.create(*rebucketed)
        self.last_commit = commit_id
        summary = ", ".join(f"{mode} {table.name}" for mode, table, _ in writes)
        logger.info("Commit %d to %s: %s", commit_id, self.database, summary)
        return commit_id

    def has_committed(self, label: str) -> bool:
        """Return whether a commit with this label has been applied."""
        return (self.root / f"_labels/{label}").exists()

    def _bucket_counts(self, changes: Changes) -> dict[TableSpec, int]:
        """Return the bucket count to use when writing each bucketed table."""
        counts = {
            table: self.buckets(table)
            for table in changes
            if table.dist_key is not None
        }
        for table in [table for table, count in counts.items() if count is None]:
            colocated = self.colocated_with(table)
            existing_count = max(filter(None, map(self.buckets, colocated)), default=0)
            sizes = (
                max_source_bytes(changes[t])
                for t in (table, *colocated)
                if t in changes
            )
            counts[table] = existing_count or self.buckets_for(max(sizes))
        return counts

    def _write(
        self,
        staging_dir: Folder,
        buckets: Mapping[TableSpec, int],
        mode: str,
        table: TableSpec,
        df: DataFrame,
    ) -> None:
        """Write `df` to the staging directory with the table's schema, bucketing and sort order.

        Rebalancing on the distribution key sends each bucket to one task, but lets Spark split
        skewed buckets and coalesce small ones.
        """
        path = f"{staging_dir.path}/{mode}/{table.name}"
        df = df.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.frame_type}) AS `{c.name}`"
                for c in table.columns
            )
        )
        if table.dist_key is None:
            if table.sort_key is not None:
                # Break ties by source partition id to spread a skewed sort key across ranges.
                df = df.withColumn("_source", F.spark_partition_id())
                df = df.repartitionByRange(table.sort_key, "_source").drop("_source")
                df = df.sortWithinPartitions(table.sort_key)
            df.write.parquet(path)
            return
        writer = df.hint("rebalance", buckets[table], table.dist_key).write
        writer = writer.bucketBy(buckets[table], table.dist_key)
        if table.sort_key is not None:
            writer = writer.sortBy(table.sort_key)
        # Bucketed writes must go through the catalog. Dropping an external table keeps its files.
        staging_table = self.qualified(f"staging_{uuid.uuid4().hex}")
        writer.saveAsTable(staging_table, format="parquet", path=path)
        self.spark.sql(f"DROP TABLE {staging_table}")
        (staging_dir / f"{mode}/{table.name}").touch(
            f"{_BUCKETS_MARKER_PREFIX}{buckets[table]}"
        )

    def _publish(self, commit_id: int) -> None:
        """Move a commit's data into its tables. Safe to rerun after a partial publish."""
        commit_dir = self.root / f"_commits/{commit_id:012d}"
        for name in (commit_dir / "replace").names():
            (commit_dir / f"replace/{name}").move_to(
                self.root / f"{name}/v{commit_id:012d}/base"
            )
            self._point_at_location(name)
        for name in (commit_dir / "append").names():
            (commit_dir / f"append/{name}").move_to(
                self._location(name) / f"c{commit_id:012d}"
            )
            self._point_at_location(name)
        for label in (commit_dir / "labels").names():
            (self.root / f"_labels/{label}").create()

    def _location(self, name: str) -> Folder:
        versions = (self.root / name).names()
        return self.root / f"{name}/{max(versions, default=f'v{0:012d}')}"

    def _point_at_location(self, name: str) -> None:
        """Set the table's location to its latest version and invalidate its cached file listing."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            location = literal(self._location(name).path)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {location}"
            )

    def _definition(self, table: TableSpec) -> str:
        bucket_clause = ""
        if table.dist_key is not None:
            sort_clause = (
                "" if table.sort_key is None else f"SORTED BY (`{table.sort_key}`)"
            )
            buckets = self._declared_buckets(table)
            bucket_clause = f"CLUSTERED BY (`{table.dist_key}`) {sort_clause} INTO {buckets} BUCKETS"
        return f"""
            CREATE TABLE IF NOT EXISTS {self.qualified(table.name)}
                ({", ".join(column.ddl for column in table.columns)})
            USING parquet OPTIONS (recursiveFileLookup 'true') {bucket_clause}
            LOCATION {literal(self._location(table.name).create().path)}
        """

    def _adopt(self, table: TableSpec) -> None:
        actual_types, properties = self.describe(table.name)
        sql_types = {c.name: c.sql_type.lower().replace(" ", "") for c in table.columns}
        frame_types = {
            c.name: c.frame_type.lower().replace(" ", "") for c in table.columns
        }
        if list(actual_types.items()) not in (
            list(sql_types.items()),
            list(frame_types.items()),
        ):
            raise TableMismatchError(
                f"{table.name} has columns {actual_types}, not {sql_types}"
            )
        location = properties.get("Location")
        if (
            location
            and Folder(self.spark, location).parent.path
            == (self.root / table.name).path
        ):
            if properties.get("Num Buckets") not in (
                None,
                str(self._declared_buckets(table)),
            ):
                self._forget(table)
                self.spark.sql(self._definition(table))
            self._point_at_location(table.name)
            self._writable.add(table)

    def _declared_buckets(self, table: TableSpec) -> int:
        return self.buckets(table) or self.buckets_for(0)

    def _forget(self, table: TableSpec) -> None:
        """Drop a table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE {self.qualified(table.name)}")
        self._writable.discard(table)
