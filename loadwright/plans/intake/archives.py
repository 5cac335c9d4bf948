"""Stage files from delivered ZIP archives, load them into tables and export the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import filter_by_keys
from loadwright.operators.loader import Load, filter_unattempted_files, validate_lines
from loadwright.operators.validation import Layouts
from loadwright.sources import archives as zips
from loadwright.sources.lines import filter_data_files
from loadwright.sources.tables import ZIP_ARCHIVES, read_table
from loadwright.specs import TableSpec, columns
from loadwright.storage.exports import export_rows, read_export
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import materialize, scratch_folder
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import EVENTS_FILE, LAYOUTS, SALES

STAGING_PROBLEMS = TableSpec(
    "staging_problems", columns(archive_id="BIGINT", member="STRING", problem="STRING")
)

# One row per file in each output folder. Rows with a null member only mark an archive as processed.
STAGED_MEMBERS = TableSpec(
    "staged_members",
    columns(
        output="STRING",
        archive_id="BIGINT",
        member="STRING",
        size="BIGINT",
        sha256="STRING",
    ),
)

# Marker file next to an export that records the sales table's latest commit at export time.
_EXPORT_COMMIT_MARKER = "_export_commit"


def get_unreported_problems(
    warehouse: Warehouse, problems: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return the rows to append to `staging_problems`, excluding those already reported."""
    if warehouse.has_rows(STAGING_PROBLEMS):
        reported = filter_by_keys(
            warehouse.read(STAGING_PROBLEMS), problems.select("archive_id")
        )
        problems = problems.exceptAll(reported)
    return {STAGING_PROBLEMS: problems}


def stage_and_create_tables(
    warehouse: Warehouse,
    archives: DataFrame,
    output_dir: str,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Stage archives in `<output_dir>/stage`, then create any missing tables.

    Archives staged there by an earlier run are skipped. Corrupt archives and rejected member names
    are each reported once in the `staging_problems` table. Returns one row per staged file of the
    given archives, with its path relative to the output folder.
    """
    output_path = F.lit(Folder(warehouse.spark, output_dir).path)
    archive_ids = archives.select("archive_id")
    new_archives = archives
    if warehouse.has_rows(STAGED_MEMBERS):
        staged = warehouse.read(STAGED_MEMBERS).filter(F.col("output") == output_path)
        new_archives = zips.filter_archives(
            archives, archive_ids.join(staged, "archive_id", "anti")
        )
    members = zips.stage_members(new_archives, f"{output_dir}/stage")
    is_staged = F.col("member").isNotNull() & F.col("refusal").isNull()
    metadata_cols = (
        F.when(is_staged, F.col(name)).alias(name)
        for name in ("member", "size", "sha256")
    )
    entries = members.select(output_path.alias("output"), "archive_id", *metadata_cols)
    problems = get_unreported_problems(warehouse, zips.staging_problems(members))
    warehouse.commit(append={STAGED_MEMBERS: entries} | problems)
    warehouse.create(*(layout.table for layout in layouts))

    relative_path = F.concat_ws("/", F.lit("stage"), "archive_id", "member").alias(
        "path"
    )
    return (
        warehouse.read(STAGED_MEMBERS)
        .filter((F.col("output") == output_path) & F.col("member").isNotNull())
        .join(archive_ids, "archive_id", "semi")
        .select("archive_id", "member", relative_path, "size", "sha256")
    )


def load_staged(
    warehouse: Warehouse, staged: DataFrame, archives: DataFrame, output_dir: str
) -> Load:
    """Load unattempted staged data files from archives that contain an events file."""
    # An archive stages at most one data file per layout, which bounds the window partition size.
    has_events = F.bool_or(F.col("member") == EVENTS_FILE.file_name)
    files = (
        filter_data_files(staged.withColumn("file_name", F.col("member")), LAYOUTS)
        .withColumn("released", has_events.over(Window.partitionBy("archive_id")))
        .filter("released")
        .join(
            archives.selectExpr("archive_id", "received_at AS landed_at"), "archive_id"
        )
        .selectExpr(
            "xxhash64(path) AS file_id", "table_name", "path", "size", "landed_at"
        )
    )
    files = materialize(filter_unattempted_files(warehouse, files))
    lines = zips.read_staged_lines(files, output_dir)
    load = validate_lines(files.withColumnRenamed("path", "filename"), lines, LAYOUTS)
    load.append_to(warehouse)
    return load


def run_pipeline(
    warehouse: Warehouse, archives: DataFrame, output_dir: str
) -> DataFrame:
    """Stage archives, create and load tables, and export the sales to `<output_dir>/export`.

    Every step is idempotent, so calling this again resumes an interrupted run. A stale export is
    moved to `_superseded`. Returns the exported sales.
    """
    load_staged(
        warehouse,
        stage_and_create_tables(warehouse, archives, output_dir),
        archives,
        output_dir,
    )
    sales = warehouse.read(SALES)
    version = str(warehouse.changed_at(SALES))
    output = Folder(warehouse.spark, output_dir)
    export = output / "export"
    if (
        not (output / _EXPORT_COMMIT_MARKER).exists()
        or output.read_text(_EXPORT_COMMIT_MARKER) != version
    ):
        if export.exists():
            export.move_to((output / "_superseded").new_child("export"))
        output.write_text(_EXPORT_COMMIT_MARKER, version)
    if not export.exists():
        export_rows(sales, export.path)
    return read_export(warehouse.spark, export.path, sales.schema)


def build_integrity_report(archives: DataFrame) -> DataFrame:
    """Return each archive's status and counts of corrupt, unsafe, duplicate and missing members."""
    expected_files = [layout.file_name for layout in LAYOUTS]
    member_stats = (
        zips.inspect_members(archives)
        .groupBy("archive_id", "status", "member")
        .agg(
            F.count("member").alias("entries"),
            F.count("sha256").alias("unpacked"),
            F.count_if("unsafe").alias("unsafe"),
        )
    )
    counts = {
        "members": F.sum("entries"),
        "bad_members": F.sum("entries") - F.sum("unpacked"),
        "unsafe_names": F.sum("unsafe"),
        "repeated_names": F.sum("entries") - F.count("member"),
        "missing_files": len(expected_files)
        - F.count_if(F.col("member").isin(expected_files)),
    }
    is_readable = F.col("status") != "unreadable"
    return member_stats.groupBy("archive_id", "status").agg(
        *(F.when(is_readable, count).alias(name) for name, count in counts.items())
    )


def setup_stage_and_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every archive into a staging folder, create the seven tables, and list the files.

    Returns one row per staged file, with its path, size and SHA-256. Nothing is staged from a
    corrupt archive, and member paths that would escape the staging folder are rejected.
    """
    archives = read_table(spark, data_dir, ZIP_ARCHIVES)
    return stage_and_create_tables(
        Warehouse.temporary(spark), archives, scratch_folder(spark, "setup")
    )


def archive_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from archives to exported sales, and read the export back.

    An archive is loaded only if it is intact and contains an events file. Each of its data files is
    loaded independently against its own error budget.
    """
    archives = read_table(spark, data_dir, ZIP_ARCHIVES)
    return run_pipeline(
        Warehouse.temporary(spark), archives, scratch_folder(spark, "chain")
    )


def archive_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive without extracting them.

    Returns one row per directory entry, with its declared sizes. Unreadable archives yield no rows.
    """
    return zips.list_members(read_table(spark, data_dir, ZIP_ARCHIVES))


def archive_extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every member into rows of bytes, including recoverable parts of corrupt archives."""
    return zips.extract_members(read_table(spark, data_dir, ZIP_ARCHIVES))


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt, unsafe or incomplete archives so that senders can be asked to resend them.

    Returns one row per archive with its status ('sound', 'corrupt' or 'unreadable') and member
    counts.
    """
    return build_integrity_report(read_table(spark, data_dir, ZIP_ARCHIVES))


def stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all archives and return each member's checksum or rejection reason."""
    archives = read_table(spark, data_dir, ZIP_ARCHIVES)
    members = zips.stage_members(archives, scratch_folder(spark, "stage"))
    return members.filter("member IS NOT NULL").drop("unsafe", "status")
