"""Full table exports, a denormalized sales extract, and change feeds built from landed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup, materialize_join_side
from loadwright.operators.loader import ARRIVAL_ORDER, validate_landed
from loadwright.operators.versions import (
    get_max_row_per_id,
    get_last_row_per_key,
    concat_matching_names,
)
from loadwright.plans import trial
from loadwright.sources.tables import LANDED_FILES, read_table, read_tables
from loadwright.specs import FileLayout, TableSpec
from loadwright.storage.exports import (
    export_rows,
    parse_records,
    read_export,
    read_records,
)
from loadwright.storage.scratch import scratch_folder
from loadwright.tickets import (
    CALENDAR,
    CATEGORIES,
    EVENTS,
    EVENTS_FILE,
    LISTINGS,
    SALES,
    USERS,
    VENUES,
)


def export_table(
    spark: SparkSession,
    table_name: str,
    export_dir: str,
    header: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Export a table, given its qualified name, as pipe-delimited text and return the records."""
    df = spark.table(table_name)
    export_rows(df, export_dir, header=header, verify=verify)
    return read_records(spark, export_dir, df.schema, header=header)


def build_change_feed(
    target_df: DataFrame, landed_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Return the latest incoming row per id if it is new or differs from the target table's row."""
    key, *value_cols = layout.table.names
    incoming_df = validate_landed(landed_df, [layout]).rows(layout, *ARRIVAL_ORDER)
    existing_df = get_max_row_per_id(target_df).select(
        key, F.struct(*value_cols).alias("old")
    )
    changed_columns = concat_matching_names(
        {name: F.expr(f"NOT `{name}` <=> old.`{name}`") for name in value_cols}
    )
    return (
        get_last_row_per_key(incoming_df, [key], ARRIVAL_ORDER)
        .join(existing_df, key, "left")
        .select(
            key,
            *value_cols,
            F.expr("IF(old IS NULL, 'insert', 'update') AS change"),
            F.when(F.isnotnull("old"), changed_columns).alias("changed_columns"),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def denormalize_sales(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Enrich sales with date, event, venue, category, buyer and seller attributes.

    No sales rows are dropped or duplicated. Venues and categories are joined to events first, so
    the sales table goes through only four joins.
    """
    events_df = get_max_row_per_id(tables[EVENTS], "venueid", "catid", "eventname")
    events_df = skew_safe_lookup(
        events_df,
        get_max_row_per_id(tables[VENUES], "venuename", "venuestate"),
        "venueid",
    )
    events_df = skew_safe_lookup(
        events_df,
        get_max_row_per_id(tables[CATEGORIES], "catgroup", "catname"),
        "catid",
    )
    users_df = materialize_join_side(
        get_max_row_per_id(tables[USERS], "username", "state")
    )
    buyers_df = users_df.toDF("buyerid", "buyer_name", "buyer_state")
    sellers_df = users_df.drop("state").toDF("sellerid", "seller_name")
    sales_df = (
        tables[SALES]
        .join(buyers_df, "buyerid", "left")
        .join(sellers_df, "sellerid", "left")
    )
    sales_df = sales_df.join(
        materialize_join_side(events_df, weight=10), "eventid", "left"
    )
    sales_df = skew_safe_lookup(
        sales_df, get_max_row_per_id(tables[CALENDAR], "caldate", "holiday"), "dateid"
    )
    sale_cols = ("salesid", "qtysold", "pricepaid", "caldate", "holiday")
    event_cols = ("eventname", "venuename", "venuestate", "catgroup", "catname")
    return sales_df.select(
        *sale_cols, *event_cols, "buyer_name", "buyer_state", "seller_name"
    )


def export_sales_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full sales table as pipe-delimited text, and return the exported lines.

    The files have no header, and nulls are written as empty fields.
    """
    table_name = trial.create_warehouse_with_external_tables(
        spark, data_dir, SALES
    ).qualified(SALES.name)
    return export_table(spark, table_name, _export_folder(spark))


def export_users_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users and verify that their free-text fields round-trip unchanged.

    Returns each exported record with its `userid`.
    """
    table_name = trial.create_warehouse_with_external_tables(
        spark, data_dir, USERS
    ).qualified(USERS.name)
    records_df = export_table(
        spark, table_name, _export_folder(spark), header=True, verify=True
    )
    users_df = parse_records(records_df, spark.table(table_name).schema, "line")
    return users_df.selectExpr("userid", "line AS record")


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as comma-separated files with a header, and read them back."""
    return _round_trip_export(read_table(spark, data_dir, LISTINGS), delimiter=",")


def export_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a change feed of the new and updated events in landed files for downstream systems.

    Returns the latest incoming row per changed event, marked as an 'insert' or as an 'update' with
    the names of the changed columns.
    """
    events_df = read_table(spark, data_dir, EVENTS)
    landed_df = read_table(spark, data_dir, LANDED_FILES)
    return _round_trip_export(build_change_feed(events_df, landed_df, EVENTS_FILE))


def export_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a denormalized sales extract for analysts, and read it back.

    Each sales row appears once, with its date, event, venue, category, buyer and seller.
    """
    tables = read_tables(
        spark, data_dir, (SALES, EVENTS, VENUES, CATEGORIES, CALENDAR, USERS)
    )
    return _round_trip_export(denormalize_sales(tables))


def _export_folder(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'outbox')}/export"


def _round_trip_export(df: DataFrame, delimiter: str = "|") -> DataFrame:
    export_dir = _export_folder(df.sparkSession)
    export_rows(df, export_dir, delimiter, header=True)
    return read_export(df.sparkSession, export_dir, df.schema, delimiter, header=True)
