"""Staging archives and signalling complete deliveries as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup, filter_by_keys, union_all
from loadwright.operators.versions import get_last_row_per_key
from loadwright.plans.intake.archives import get_unreported_problems
from loadwright.sources.archives import write_temp_members, move_files, staging_problems
from loadwright.sources.tables import (
    EXPECTED_FILES,
    LANDED_FILES,
    ZIP_ARCHIVES,
    read_table,
)
from loadwright.specs import TableSpec, required
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import materialize, scratch_folder
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.runner import (
    process_file_batches,
    commit_batches_once,
    read_table_stream,
)

# One row per file write or move. `path` is relative to the staging folder. `family` is a hash of
# the sender and the first path segment; only names within the same family can conflict.
STAGED_FILES = TableSpec(
    "staged_files",
    required(
        sender="STRING",
        member="STRING",
        received_at="TIMESTAMP_NTZ",
        archive_id="BIGINT",
        position="INT",
        clashes="BOOLEAN",
        size="BIGINT",
        sha256="STRING",
        path="STRING",
        family="BIGINT",
    ),
    sort_key="family",
)

# The earliest landing of each expected file per batch. Tracks partial deliveries across batches.
EXPECTED_LANDINGS = TableSpec(
    "expected_landings",
    required(folder="STRING", file_name="STRING", landed_at="TIMESTAMP_NTZ"),
    sort_key="folder",
)

# One row for each batch that found a delivery ready. Later batches can only move the times earlier.
READY_SIGNALS = TableSpec(
    "ready_signals",
    required(
        folder="STRING",
        files="BIGINT",
        started_at="TIMESTAMP_NTZ",
        ready_at="TIMESTAMP_NTZ",
    ),
)

_READY_DELIVERIES = """
    SELECT folder, max(files) AS files, min(started_at) AS started_at, min(ready_at) AS ready_at
    FROM ready_signals
    GROUP BY folder
"""

_FILE_KEY = ["sender", "member"]
_RECENCY_COLUMNS = ["received_at", "archive_id", "position"]
_PATH_KEY = ["folder", "file_name"]

_SEGMENTS = "filter(split(member, '/'), segment -> segment NOT IN ('', '.'))"
_PRIMARY_PATH = f"concat_ws('/', 'sender=' || url_encode(sender), {_SEGMENTS})"
_FALLBACK_PATH = "'_aside/' || archive_id || '-' || position"


def read_current_files(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each staged file."""
    return get_last_row_per_key(
        warehouse.read(STAGED_FILES), _FILE_KEY, [*_RECENCY_COLUMNS, "clashes"]
    ).drop("family")


def stage_by_sender(warehouse: Warehouse, archives: DataFrame, stage_dir: str) -> None:
    """Extract members to `<stage_dir>/sender=<sender>/`, keeping the latest version of each file.

    Names such as `a` and `./a`, or `d` and `d/x`, have conflicting paths. The newer file gets the
    path regardless of arrival order. The older one is stored under `_aside` and reported, as is
    any file whose name the file system rejects.

    Each member is extracted once, to a temporary file. All paths are resolved before any file is
    moved, so no two tasks write the same path and a high-volume sender causes no skew. Files are
    recorded after they are moved; a retry after an interruption assigns the same paths.
    """
    stage = Folder(warehouse.spark, stage_dir)
    with stage.temporary_child("_drafts") as temp_dir:
        members = write_temp_members(archives, temp_dir)
        incoming = (
            members.filter(
                "member IS NOT NULL AND coalesce(refusal, 'name clash') = 'name clash'"
            )
            .join(archives.select("archive_id", "sender", "received_at"), "archive_id")
            .withColumn("family", F.expr(f"xxhash64(sender, slice({_SEGMENTS}, 1, 1))"))
            .select(*_FILE_KEY, *_RECENCY_COLUMNS, "size", "sha256", "family", "draft")
        )
        changes = _resolve_file_versions(incoming, warehouse).withColumn(
            "side_path", F.expr(_FALLBACK_PATH)
        )
        moved = []
        if warehouse.has_rows(STAGED_FILES):
            moved.append(
                move_files(changes.filter("draft IS NULL").drop("draft"), stage)
            )
        moved.append(move_files(changes.filter("draft IS NOT NULL"), stage))
    files = union_all(moved)
    path_problems = files.filter(f"path = {_FALLBACK_PATH}").selectExpr(
        "archive_id", "member", "IF(clashes, 'name clash', 'unusable name') AS problem"
    )
    problems = (
        staging_problems(members)
        .filter("problem != 'name clash'")
        .unionByName(path_problems)
    )
    warehouse.commit(
        append={STAGED_FILES: files} | get_unreported_problems(warehouse, problems)
    )


def stage_arrivals(warehouse: Warehouse, archives: DataFrame, stage_dir: str) -> None:
    """Run `stage_by_sender` on each micro-batch of a stream of archives."""
    process_file_batches(
        warehouse,
        "staging",
        archives,
        lambda batch: stage_by_sender(warehouse, batch, stage_dir),
    )


def watch_deliveries(
    warehouse: Warehouse, landed: DataFrame, expected: DataFrame
) -> DataFrame:
    """Maintain the `ready_deliveries` view of folders whose expected files have all landed.

    Each batch reads and appends rows only for the affected folders. A late-arriving record of an
    earlier landing corrects the timestamps. Returns the view.
    """
    expected_paths = expected.select(*_PATH_KEY).distinct()

    def commit_batch(batch: DataFrame, label: str) -> None:
        required_paths = filter_by_keys(expected_paths, batch.select("folder"))
        landings = materialize(
            _get_earliest_landings(batch).join(required_paths, _PATH_KEY, "semi")
        )
        previous = filter_by_keys(
            warehouse.read(EXPECTED_LANDINGS), landings.select("folder")
        )
        ready = (
            required_paths.join(
                _get_earliest_landings(previous.unionByName(landings)),
                _PATH_KEY,
                "left",
            )
            .groupBy("folder")
            .agg(
                F.count("*").alias("files"),
                F.count("landed_at").alias("landed"),
                F.min("landed_at").alias("started_at"),
                F.max("landed_at").alias("ready_at"),
            )
            .filter("landed = files")
        )
        warehouse.commit(
            append={EXPECTED_LANDINGS: landings, READY_SIGNALS: ready}, labels=[label]
        )

    warehouse.create(READY_SIGNALS)
    warehouse.create_view("ready_deliveries", _READY_DELIVERIES)
    commit_batches_once(
        warehouse, "deliveries", landed.select(*_PATH_KEY, "landed_at"), commit_batch
    )
    return warehouse.sql("TABLE ready_deliveries")


def stream_stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract incoming archives into one folder per sender and return the current files."""
    warehouse = Warehouse.temporary(spark)
    archives = read_table_stream(spark, data_dir, ZIP_ARCHIVES)
    stage_arrivals(warehouse, archives, scratch_folder(spark, "stage"))
    return read_current_files(warehouse).select(
        *_FILE_KEY, "archive_id", "size", "sha256"
    )


def stream_delivery_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor landed files and mark each delivery ready once all its expected files arrive.

    Returns each ready delivery with the landing times of its first and last expected files.
    """
    landed = read_table_stream(spark, data_dir, LANDED_FILES)
    expected = read_table(spark, data_dir, EXPECTED_FILES)
    return watch_deliveries(Warehouse.temporary(spark), landed, expected)


def _resolve_file_versions(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return incoming files that are the latest version, plus the staged files they displace."""
    staged = filter_by_keys(warehouse.read(STAGED_FILES), incoming.select("family"))
    # Incoming rows have a null `clashes`, so on replay the already staged record wins the tie.
    latest = materialize(
        get_last_row_per_key(
            union_all([incoming, staged]), _FILE_KEY, [*_RECENCY_COLUMNS, "clashes"]
        )
    )
    return materialize(
        latest.join(
            _find_path_conflicts(latest).withColumn("outranked", F.lit(True)),
            _FILE_KEY,
            "left",
        )
        .filter("draft IS NOT NULL OR outranked AND NOT clashes")
        .withColumn(
            "clashes", F.expr(f"outranked IS NOT NULL OR size({_SEGMENTS}) = 0")
        )
        .withColumn(
            "path",
            F.expr(f"coalesce(path, IF(clashes, {_FALLBACK_PATH}, {_PRIMARY_PATH}))"),
        )
        .drop("outranked")
    )


def _find_path_conflicts(files: DataFrame) -> DataFrame:
    """Return the keys of files that lose a path conflict.

    A file loses if a newer member uses its path, or a newer file occupies a parent folder's path.
    """
    prefixes = files.select(
        *_FILE_KEY,
        F.struct(*_RECENCY_COLUMNS).alias("age"),
        F.expr(_SEGMENTS).alias("steps"),
    )
    prefixes = prefixes.selectExpr(
        "*", "posexplode(steps) AS (depth, step)"
    ).selectExpr(
        *_FILE_KEY,
        "age",
        "xxhash64(sender, slice(steps, 1, depth + 1)) AS place",
        "depth + 1 = size(steps) AS as_file",
    )
    latest = prefixes.groupBy("place").agg(
        F.max("age").alias("newest"),
        F.expr("max(age) FILTER (WHERE as_file) AS newest_file"),
    )
    conflicts = skew_safe_lookup(prefixes, latest, "place").filter(
        "age < IF(as_file, newest, newest_file)"
    )
    return conflicts.select(*_FILE_KEY).distinct()


def _get_earliest_landings(landings: DataFrame) -> DataFrame:
    return landings.groupBy(*_PATH_KEY).agg(F.min("landed_at").alias("landed_at"))
