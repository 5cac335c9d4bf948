"""Detect files that pass validation but deviate from their sender's baseline.

Swapped ID columns or prices in cents cause no type errors, but they change the share of a file's
records that pass plausibility checks: IDs exist in the loaded tables, amounts are in the expected
range, and sales match their listing. Baseline pass rates are computed per sender, and a file is
flagged when any of its rates falls far below the baseline. For the other five file types, the
expected ranges are derived from the landed files themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import literal
from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.loader import validate_landed
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import LANDED_FILES, read_table_list
from loadwright.specs import INTEGER_LIMITS, TableSpec
from loadwright.storage.scratch import materialize
from loadwright.tickets import LAYOUTS, LISTINGS, LISTINGS_FILE, SALES, SALES_FILE

# Each sender's baseline is smoothed toward the global pass rate, weighted as this many files.
BASELINE_FILE_COUNT = 5

# A pass rate is anomalous if both its drop from the baseline and its log-likelihood ratio reach
# these thresholds.
MIN_PASS_RATE_DROP = 0.3
MIN_ANOMALY_SCORE = 10.0


def score_file_anomalies(
    landed: DataFrame, listings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return an anomaly score for each data file that would load at least one row.

    Each row has the `worst_check` with the file's `pass_rate`, the sender's baseline (`usual_rate`)
    and the anomaly score (`surprise`), plus all `failed_checks` and an `is_unusual` flag.
    """
    load = validate_landed(landed, LAYOUTS)
    rows_by_layout = {layout: load.rows(layout, "file_id") for layout in LAYOUTS}
    rates = union_all(
        [
            _listing_pass_rates(rows_by_layout.pop(LISTINGS_FILE), listings),
            _sale_pass_rates(rows_by_layout.pop(SALES_FILE), listings, sales),
            *(
                _peer_pass_rates(rows, layout.table)
                for layout, rows in rows_by_layout.items()
            ),
        ]
    )
    files = load.outcomes.select("file_id", "sender", "table_name", "loaded_rows")
    rates = materialize(rates.join(files, "file_id"))

    check_keys = ["table_name", "check"]
    global_rates = rates.groupBy(*check_keys).agg(
        F.avg("pass_rate").alias("general_rate")
    )
    sender_totals = rates.groupBy("sender", *check_keys).agg(
        F.sum("pass_rate").alias("rate_sum"), F.count("*").alias("files")
    )
    # Exclude each file from its sender's totals (leave-one-out). The baseline is later capped
    # below 1 so that passing is never treated as certain.
    baseline_rate = f"(rate_sum - pass_rate + {BASELINE_FILE_COUNT} * general_rate) / (files - 1 + {BASELINE_FILE_COUNT})"
    kl_divergence = (
        "coalesce(pass_rate * ln(pass_rate / usual_rate), 0)"
        " + (1 - pass_rate) * ln((1 - pass_rate) / (1 - usual_rate))"
    )
    is_anomalous = f"usual_rate - pass_rate >= {MIN_PASS_RATE_DROP} AND surprise >= {MIN_ANOMALY_SCORE}"
    failed_check = F.when(F.col("is_unusual"), F.col("check"))
    check_result = (
        "struct(is_unusual, surprise, check AS worst_check, pass_rate, usual_rate)"
    )
    return (
        skew_safe_lookup(
            skew_safe_lookup(rates, global_rates, check_keys),
            sender_totals,
            ["sender", *check_keys],
        )
        .selectExpr("*", f"round(least({baseline_rate}, 0.995), 9) AS usual_rate")
        .selectExpr(
            "*",
            f"IF(pass_rate < usual_rate, checked * ({kl_divergence}), 0) AS surprise",
        )
        .selectExpr("*", f"{is_anomalous} AS is_unusual")
        .groupBy(*files.columns)
        .agg(
            F.expr(f"max({check_result}) AS worst"),
            F.array_join(F.sort_array(F.collect_list(failed_check)), ",").alias(
                "failed_checks"
            ),
        )
        .selectExpr(*files.columns, "worst.*", "failed_checks")
    )


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that pass validation but are anomalous, such as those with swapped ID columns."""
    return score_file_anomalies(
        *read_table_list(spark, data_dir, LANDED_FILES, LISTINGS, SALES)
    )


def _listing_pass_rates(rows: DataFrame, listings: DataFrame) -> DataFrame:
    numeric_cols = ("dateid", "numtickets", "priceperticket", "totalprice")
    checks = _build_value_checks(listings, "listtime", *numeric_cols)
    checks["total_adds_up"] = "totalprice = numtickets * priceperticket"
    return _pass_rates_with_key_checks(rows, listings, checks)


def _sale_pass_rates(
    rows: DataFrame, listings: DataFrame, sales: DataFrame
) -> DataFrame:
    checks = _build_value_checks(
        sales, "saletime", "dateid", "qtysold", "pricepaid", "commission"
    )
    checks["commission_below_price"] = "abs(commission) <= abs(pricepaid)"
    checks["seller_matches_listing"] = "sellerid = listed_seller"
    checks["event_matches_listing"] = "eventid = listed_event"
    listing_lookup = get_max_row_per_id(listings, "sellerid", "eventid")
    listing_lookup = listing_lookup.toDF("listid", "listed_seller", "listed_event")
    return _pass_rates_with_key_checks(
        skew_safe_lookup(rows, listing_lookup, "listid"), listings, checks
    )


def _peer_pass_rates(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Compute pass rates for not-null checks and for range checks on integers and text lengths.

    Ranges cover the middle 90% of landed rows, narrow enough that bad files cannot widen them.
    """
    checks, measures = {}, {}
    for column in table.columns[1:]:
        name = column.name
        if not column.required:
            checks[f"{name}_filled"] = f"`{name}` IS NOT NULL"
        if column.is_text:
            measures[f"{name}_length"] = f"length(rtrim(`{name}`))"
        elif column.kind in INTEGER_LIMITS:
            measures[name] = f"`{name}`"
    percentiles = (
        F.percentile_approx(F.expr(expr), [0.05, 0.95]) for expr in measures.values()
    )
    for (name, expr), bounds in zip(measures.items(), rows.agg(*percentiles).first()):
        if bounds:
            checks[f"{name}_in_range"] = f"{expr} BETWEEN {bounds[0]} AND {bounds[1]}"
    return _pass_rates(rows, checks)


def _build_value_checks(
    reference_df: DataFrame, time_col: str, *numeric_cols: str
) -> dict[str, str]:
    """Build a not-null timestamp check and range checks from the middle 99% of `reference_df`."""
    percentiles = (
        F.percentile_approx(name, [0.005, 0.995], accuracy=1000)
        for name in numeric_cols
    )
    ranges = reference_df.agg(*percentiles).first()
    checks = {f"{time_col}_filled": f"{time_col} IS NOT NULL"}
    for name, bounds in zip(numeric_cols, ranges):
        if bounds:
            low, high = bounds
            checks[f"{name}_in_range"] = (
                f"coalesce({name} BETWEEN {low} AND {high}, false)"
            )
    return checks


def _pass_rates_with_key_checks(
    rows: DataFrame, listings: DataFrame, checks: Mapping[str, str]
) -> DataFrame:
    """Compute `_pass_rates`, adding checks that the seller and event IDs exist in `listings`."""
    checks = dict(checks)
    for key in ("sellerid", "eventid"):
        rows = skew_safe_lookup(
            rows, listings.selectExpr(key, f"true AS {key}_known").distinct(), key
        )
        checks[f"{key}_known"] = f"{key}_known IS NOT NULL"
    return _pass_rates(rows, checks)


def _pass_rates(rows: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return the number of applicable records and their pass rate for each file and check."""
    check_stats = (
        f"struct({literal(name)} AS check, count({condition}) AS checked, avg(int({condition})) AS pass_rate)"
        for name, condition in checks.items()
    )
    per_file = rows.groupBy("file_id").agg(
        F.expr(f"array({', '.join(check_stats)}) AS tallies")
    )
    return per_file.selectExpr("file_id", "inline(tallies)").filter("checked > 0")
