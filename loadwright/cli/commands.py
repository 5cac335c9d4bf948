"""CLI commands: one per schedulable job, plus `query` for reports.

A command returns a DataFrame or text to output, or None. Its docstring is used as its help text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadwright.cli.run import LAYOUT_OPTIONS, Run
from loadwright.config import ConfigError
from loadwright.functions.sqltext import create_literal_df
from loadwright.operators import loader
from loadwright.plans.errorlog.causes import publish_error_view
from loadwright.plans.exporting import incremental, monthly
from loadwright.plans.exporting.tables import export_table
from loadwright.plans.intake import archives
from loadwright.plans.intake.deliveries import reconcile_expected_files
from loadwright.plans.loading import (
    by_header,
    deliveries,
    loads,
    merges,
    parents,
    resends,
)
from loadwright.plans.loading.current import CurrentTable
from loadwright.plans.loading.replay import replay as replay_rejects
from loadwright.plans.profiling.keys import submit_profile
from loadwright.plans.tables import layout
from loadwright.queries import all_queries
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES, ZIP_ARCHIVES
from loadwright.storage.exports import export_layout, require_complete
from loadwright.storage.folders import Folder
from loadwright.streaming import intake
from loadwright.streaming.loads import load_arrivals, merge_arrivals
from loadwright.streaming.monitors import watch_duplicates
from loadwright.streaming.sales import export_distinct
from loadwright.tickets import SALES

Command = Callable[[Run], DataFrame | str | None]

# Maps each command to its argument names, in the order shown in the help text.
COMMANDS: dict[Command, tuple[str, ...]] = {}

_LOAD_RESULT_COLUMNS = ("file_id", "filename", "status", "rejects", "loaded_rows")


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a command that accepts the named entries of `ARGUMENTS`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arg_names
        return handler

    return register


@command()
def list_(run: Run) -> str:
    """List the named queries."""
    queries = sorted(all_queries().items())
    return "\n".join(
        f"{name}: {query_fn.__doc__.splitlines()[0]}" for name, query_fn in queries
    )


@command("name", "--data")
def query(run: Run) -> DataFrame:
    """Run a named query on a data folder."""
    query_fn = all_queries().get(run.options.name)
    if query_fn is None:
        raise ConfigError(f"there is no query named {run.options.name}")
    return query_fn(run.spark, run.options.data)


@command("folder", "--archives", "--warehouse")
def setup(run: Run) -> DataFrame:
    """Unpack archives into <folder>/stage and create the tables."""
    return archives.stage_and_create_tables(
        run.warehouse, run.archives(), run.options.folder, run.declared.layouts
    )


@command("folder", "--archives", "--warehouse")
def chain(run: Run) -> DataFrame:
    """Unpack archives, load the ticket tables, and export the sales to <folder>/export."""
    return archives.run_pipeline(run.warehouse, run.archives(), run.options.folder)


@command("--data")
def check_files(run: Run) -> DataFrame:
    """List the expected files that have not landed, and exit with status 3 if there are any."""
    missing_df = reconcile_expected_files(
        run.read(EXPECTED_FILES), run.read(LANDED_FILES)
    ).filter("status = 'missing'")
    if count := missing_df.count():
        run.report(f"Expected files that have not landed: {count}")
    return missing_df.select("folder", "file_name", "due_at")


@command("--data", "--warehouse", "--signal")
def load(run: Run) -> DataFrame:
    """Load the new landed files. The ticket tables wait for each folder's events file."""
    landed_df = run.read(LANDED_FILES)
    layouts = run.declared.layouts
    if run.signal is None:
        return loader.load_landed(run.warehouse, landed_df, layouts).outcomes.select(
            *_LOAD_RESULT_COLUMNS
        )
    return loads.load_ready_folders(run.warehouse, landed_df, layouts, run.signal)


@command("paths", "--warehouse", "--signal", "--run")
def load_folders(run: Run) -> DataFrame:
    """Load new data files from folders recursively and show which are waiting, failed or loaded."""
    return loads.load_folders(
        run.warehouse, run.text_files(), run.declared.layouts, run.signal
    )


@command("table", "paths", "--warehouse", "--run", *LAYOUT_OPTIONS)
def load_files(run: Run) -> DataFrame:
    """Load text files from a file system into one table."""
    result = loader.load_paths(
        run.warehouse, run.options.paths, run.layout, run.options.run
    )
    return result.outcomes.select(*_LOAD_RESULT_COLUMNS)


@command("table", "folder", "--warehouse", "--header")
def load_export(run: Run) -> DataFrame:
    """Load a folder written by `export`."""
    require_complete(Folder(run.spark, run.options.folder))
    file_layout = export_layout(run.table, header=run.options.header)
    result = loader.load_paths(run.warehouse, [run.options.folder], file_layout)
    return result.outcomes.select(*_LOAD_RESULT_COLUMNS)


@command("--data", "--warehouse")
def load_deliveries(run: Run) -> DataFrame:
    """Load only the deliveries that are complete and pass validation."""
    expected_df = run.read(EXPECTED_FILES)
    landed_df = run.read(LANDED_FILES)
    return deliveries.load_deliveries(
        run.warehouse, expected_df, landed_df, run.declared.layouts
    )


@command("--data", "--warehouse")
def load_by_header(run: Run) -> DataFrame:
    """Load the new landed files, mapping columns by header name."""
    result = by_header.load_by_column_names(
        run.warehouse, run.read(LANDED_FILES), run.declared.layouts
    )
    return result.outcomes.select(*_LOAD_RESULT_COLUMNS, "reading")


@command("--data", "--warehouse")
def load_originals(run: Run) -> DataFrame:
    """Load the new landed files, skipping duplicates of files this command has already seen."""
    result = resends.load_deduplicated_files(
        run.warehouse, run.read(LANDED_FILES), run.declared.layouts
    )
    return result.outcomes.select(*_LOAD_RESULT_COLUMNS, "original_file_id")


@command("--data", "--warehouse")
def load_with_parents(run: Run) -> DataFrame:
    """Load the new landed files, deferring and listing rows with unresolved foreign keys."""
    foreign_keys = run.declared.foreign_keys
    if not foreign_keys:
        raise ConfigError("no table declares any parents")
    parents.load_with_parents(
        run.warehouse, run.read(LANDED_FILES), run.declared.layouts, foreign_keys
    )
    return parents.read_pending_rows(run.warehouse, foreign_keys)


@command("table", "--data", "--warehouse", *LAYOUT_OPTIONS)
def upsert(run: Run) -> None:
    """Upsert landed files into a table, replacing rows with matching ids."""
    merges.upsert(run.warehouse, run.read(LANDED_FILES), run.layout)


@command("table", "--data", "--warehouse", *LAYOUT_OPTIONS)
def insert_new(run: Run) -> DataFrame:
    """Insert only the rows whose ids are not already in the table."""
    return merges.insert_new(run.warehouse, run.read(LANDED_FILES), run.layout)


@command("table", "--files", "--warehouse", "--run", *LAYOUT_OPTIONS)
def replay(run: Run) -> DataFrame:
    """Reprocess a table's rejected records with more lenient validation rules."""
    return replay_rejects(run.warehouse, run.delivered(), run.layout)


@command("table", "file_ids", "--files", "--warehouse", "--run", *LAYOUT_OPTIONS)
def back_out(run: Run) -> str:
    """Roll back the rows loaded into a table from the given files."""
    file_ids_df = create_literal_df(run.spark, zip(run.options.file_ids), "file_id")
    removed_count = resends.back_out(
        run.warehouse, run.delivered(), run.layout, file_ids_df
    )
    return f"rows removed: {removed_count}"


@command("table", "column", "--warehouse")
def compact(run: Run) -> DataFrame:
    """Deduplicate a table by id, keeping the last row when ordered by the given column."""
    return layout.compact(run.warehouse, run.table, run.options.column)


@command("table", "--warehouse", "--buckets")
def repack(run: Run) -> DataFrame:
    """Merge a table's small files into as many sorted buckets as needed, and show their sizes."""
    layout.repack(run.warehouse, run.table, run.options.buckets)
    return layout.get_bucket_sizes(run.warehouse, run.table)


@command("table", "folder", "--warehouse", "--header", "--verify")
def export(run: Run) -> DataFrame:
    """Write a table as pipe-delimited text to a new folder."""
    table_name = run.warehouse.qualified(run.table.name)
    options = run.options
    return export_table(
        run.spark, table_name, options.folder, options.header, options.verify
    )


@command("table", "folder", "--warehouse")
def export_new(run: Run) -> str:
    """Export the rows appended to a table since the last export to this folder."""
    run_number = incremental.export_appended(
        run.warehouse, run.table, run.options.folder
    )
    return "nothing new" if run_number is None else f"run {run_number}"


@command("folder", "--warehouse", "--month")
def export_months(run: Run) -> DataFrame:
    """Export the ticket sales into one folder per month, and show the manifest."""
    sales_df = run.warehouse.read(SALES)
    if run.options.month:
        return monthly.overwrite_month(sales_df, run.options.folder, run.options.month)
    return monthly.export_months(sales_df, run.options.folder)


@command("--warehouse")
def status(run: Run) -> DataFrame:
    """Show the load status of each attempted file."""
    return loader.file_status(run.warehouse)


@command("--warehouse")
def errors(run: Run) -> DataFrame:
    """Publish the view of rejected records and read it."""
    return publish_error_view(run.warehouse)


@command("--warehouse")
def quarantine(run: Run) -> DataFrame:
    """Show unresolved rejected records with their raw text."""
    return loader.quarantine(run.warehouse)


@command("table", "column", "--warehouse")
def profile(run: Run) -> str:
    """Store the duplicate profile of a column and print its statement id."""
    return submit_profile(
        run.results, run.warehouse.qualified(run.table.name), run.options.column
    )


@command("statement", "--warehouse")
def sql(run: Run) -> str:
    """Store the result of a SQL query and print its statement id."""
    return run.results.execute(run.options.statement, run.warehouse.database)


@command("statement_id", "--warehouse", "--page")
def fetch(run: Run) -> DataFrame:
    """Read a stored result in its original row order."""
    return run.results.fetch_pages(run.options.statement_id, run.options.page).orderBy(
        "position"
    )


@command("--data", "--warehouse")
def follow(run: Run) -> DataFrame:
    """Run a streaming load of the files that have landed since the last run."""
    load_arrivals(run.warehouse, run.stream(LANDED_FILES), run.declared.layouts)
    return loader.file_status(run.warehouse).groupBy("table_name", "status").count()


@command("table", "--data", "--warehouse", *LAYOUT_OPTIONS)
def follow_merges(run: Run) -> None:
    """Keep the view current_<table> up to date by merging incoming files."""
    current_table = CurrentTable(run.warehouse, run.layout)
    current_table.start_from(run.warehouse.read(run.table))
    merge_arrivals(current_table, run.stream(LANDED_FILES))


@command("folder", "--data", "--warehouse")
def follow_archives(run: Run) -> DataFrame:
    """Unpack incoming archives into one folder per sender."""
    intake.stage_arrivals(run.warehouse, run.stream(ZIP_ARCHIVES), run.options.folder)
    return intake.read_current_files(run.warehouse)


@command("--data", "--warehouse")
def follow_deliveries(run: Run) -> DataFrame:
    """Record each delivery as ready once all its expected files have landed."""
    landed_df = run.stream(LANDED_FILES)
    expected_df = run.read(EXPECTED_FILES)
    return intake.watch_deliveries(run.warehouse, landed_df, expected_df)


@command("table", "column", "--data", "--warehouse")
def follow_duplicates(run: Run) -> DataFrame:
    """Update a column's duplicate profile as rows are appended to its table in the data folder."""
    profile_name = f"{run.table.name}_{run.options.column}_profile"
    with run.stream_for_state(run.table) as stream_df:
        return watch_duplicates(
            run.warehouse, stream_df, run.options.column, profile_name
        )


@command("table", "folder", "--data")
def follow_export(run: Run) -> None:
    """Deduplicate and export the rows appended to a table in the data folder."""
    with run.stream_for_state(run.table) as stream_df:
        export_distinct(stream_df, run.options.folder)
