"""User address history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import union_all
from loadwright.operators.loader import ARRIVAL_ORDER, validate_landed
from loadwright.operators.running import (
    PreviousValue,
    RunningSum,
    with_running_aggregates,
)
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import TableSpec, columns, required
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import USERS, USERS_FILE

ADDRESS_HISTORY = TableSpec(
    "user_address_history",
    required(userid="BIGINT", version="INT")
    + columns(
        city="STRING",
        state="STRING",
        valid_from="TIMESTAMP_NTZ",
        valid_to="TIMESTAMP_NTZ",
    ),
    dist_key="userid",
    sort_key="userid",
)


def build_address_versions(users: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Return one row per validity interval of a user's city and state.

    A user's row in `users` has no timestamp and sorts first. The `incoming_rows` follow in arrival
    order, and each address that differs from the previous one starts a new version.
    """
    address_columns = ["userid", "city", "state"]
    address_records = union_all(
        [
            get_max_row_per_id(users, "city", "state"),
            incoming_rows.select(*address_columns, *ARRIVAL_ORDER),
        ]
    )
    address = F.struct("city", "state")
    with_previous = with_running_aggregates(
        address_records, ["userid"], ARRIVAL_ORDER, before=PreviousValue(address)
    )
    changes = with_previous.filter(~address.eqNullSafe(F.col("before"))).drop("before")
    versions = with_running_aggregates(
        changes, ["userid"], ARRIVAL_ORDER, version=RunningSum(F.lit(1))
    )

    # Each change opens a version and closes the previous one; grouping pairs valid_from with valid_to.
    boundaries = versions.selectExpr(
        *address_columns, "landed_at", "version", "explode(array(0, 1)) AS closes"
    )
    version_start = F.struct("city", "state", F.col("landed_at").alias("valid_from"))
    return (
        boundaries.groupBy("userid", F.expr("int(version - closes) AS version"))
        .agg(
            F.max(F.when(F.col("closes") == 0, version_start)).alias("start"),
            F.max(F.when(F.col("closes") == 1, F.col("landed_at"))).alias("valid_to"),
        )
        .filter("version > 0")
        .select("userid", "version", "start.*", "valid_to")
    )


def rebuild_address_history(
    warehouse: Warehouse, users: DataFrame, landed: DataFrame
) -> DataFrame:
    """Rebuild the address history table from the users table and all loadable user files."""
    incoming_rows = validate_landed(landed, [USERS_FILE]).rows(
        USERS_FILE, *ARRIVAL_ORDER
    )
    warehouse.commit(
        replace={ADDRESS_HISTORY: build_address_versions(users, incoming_rows)}
    )
    return warehouse.read(ADDRESS_HISTORY)


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's city and state history, with validity intervals.

    Returns one row per version. The first has a null `valid_from` if it comes from the users table,
    and the current version has a null `valid_to`.
    """
    users = read_table(spark, data_dir, USERS)
    landed = read_table(spark, data_dir, LANDED_FILES)
    return rebuild_address_history(Warehouse.temporary(spark), users, landed)
