"""Recommend upcoming events for each buyer.

An event's score for a buyer is the product of three factors, all derived from sales: the buyer's
affinity for its category, the event's share of demand in that category, and a lift if it takes
place in the buyer's home state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import (
    skew_safe_lookup,
    materialize_join_side,
    union_all,
)
from loadwright.operators.running import RunningSum, with_running_aggregates
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import read_table_list
from loadwright.storage.scratch import materialize
from loadwright.tickets import EVENTS, SALES, TASTES, USERS, VENUES

# Combined weight of a buyer's stated tastes, where one purchase has a weight of 1.
TASTE_WEIGHT = 3.0

# Maximum number of ranks per block when splitting a buyer's candidate list across tasks.
RANKS_PER_BLOCK = 1000

_GLOBAL_AREA = "*anywhere*"

# Events are ranked in one candidate list per category and area (a state or the global area).
_CANDIDATE_LIST_KEY = ["catid", "area"]


def recommend(
    sales: DataFrame,
    users: DataFrame,
    events: DataFrame,
    venues: DataFrame,
    as_of: str,
    count: int = 5,
) -> DataFrame:
    """Return the top `count` events starting at or after `as_of` for each buyer with a purchase.

    All sales are used regardless of sale time, and events a buyer has tickets for are excluded.
    No cross join of buyers and events is needed: within a category, home-state events rank in the
    same order for every buyer, as do all other events. Each candidate list is therefore searched
    only to a depth of `count` plus the number of events the buyer has already purchased.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    events = get_max_row_per_id(events, "venueid", "catid", "starttime")
    events = skew_safe_lookup(
        events, get_max_row_per_id(venues, "venuestate"), "venueid"
    )
    events = materialize(events.withColumn("is_coming", F.col("starttime") >= as_of_ts))
    purchases = _build_purchases(sales, users, events)
    ranked_events = _rank_events(events.filter("is_coming"), purchases)

    lift = F.when(F.col("area") == _GLOBAL_AREA, 1.0).otherwise(
        _compute_home_state_lift(purchases)
    )
    candidate_lists = (
        _compute_affinities(purchases)
        .withColumn("area", _areas("state"))
        .withColumns(
            {"weight": lift * F.col("affinity"), "depth": count + F.col("bought")}
        )
    )
    candidates = (
        _explode_ranks(_prune_candidate_lists(candidate_lists, ranked_events))
        .join(ranked_events, [*_CANDIDATE_LIST_KEY, "rank"])
        .withColumn("in_home_state", F.expr("coalesce(venuestate = state, false)"))
        .filter((F.col("area") != _GLOBAL_AREA) | ~F.col("in_home_state"))
        .join(purchases.filter("is_coming"), ["buyerid", "eventid"], "anti")
    )
    score_window = Window.partitionBy("buyerid").orderBy(
        F.desc("score"), "starttime", "eventid"
    )
    return (
        candidates.withColumn("score", F.expr("weight * demand_share"))
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= count)
        .select(
            "buyerid",
            "position",
            "eventid",
            "starttime",
            "catid",
            "in_home_state",
            "score",
        )
    )


def recommend_events(
    spark: SparkSession, data_dir: str, as_of: str = "2008-10-01"
) -> DataFrame:
    """Recommend five upcoming events per buyer based on purchases, stated tastes and home state."""
    return recommend(
        *read_table_list(spark, data_dir, SALES, USERS, EVENTS, VENUES), as_of
    )


def _build_purchases(
    sales: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per buyer and purchased event, with event attributes and buyer `likes`."""
    likes = F.array_compact(F.array(*(F.when(F.col(taste), taste) for taste in TASTES)))
    buyers = get_max_row_per_id(users, "state", *TASTES).withColumnRenamed(
        "userid", "buyerid"
    )
    purchases = (
        sales.select("buyerid", "eventid").distinct().join(events, "eventid", "left")
    )
    enriched_purchases = skew_safe_lookup(purchases, buyers, "buyerid").select(
        "buyerid",
        "eventid",
        "catid",
        "venuestate",
        "state",
        "is_coming",
        likes.alias("likes"),
    )
    return materialize(enriched_purchases)


def _areas(state: str) -> Column:
    """Explode a buyer or event into one row per area: global, plus its state if not null."""
    global_area = F.lit(_GLOBAL_AREA)
    return F.explode(
        F.when(F.isnull(state), F.array(global_area)).otherwise(
            F.array(global_area, state)
        )
    )


def _prune_candidate_lists(
    candidate_lists: DataFrame, ranked_events: DataFrame
) -> DataFrame:
    """Drop each buyer's lists whose top score is below another list's score at its `depth`."""
    first_shares = ranked_events.filter("rank = 1").selectExpr(
        *_CANDIDATE_LIST_KEY, "demand_share AS first_share"
    )
    last_shares = ranked_events.selectExpr(
        *_CANDIDATE_LIST_KEY, "rank AS depth", "demand_share AS last_share"
    )
    score_threshold = F.max(F.expr("weight * coalesce(last_share, 0)")).over(
        Window.partitionBy("buyerid")
    )
    return (
        candidate_lists.join(first_shares, _CANDIDATE_LIST_KEY)
        .join(last_shares, [*_CANDIDATE_LIST_KEY, "depth"], "left")
        .withColumn("assured", score_threshold)
        .filter("weight * first_share >= assured")
    )


def _explode_ranks(candidate_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per `rank` up to its depth.

    Ranks are repartitioned in blocks to avoid skew from high-volume buyers.
    """
    return (
        candidate_lists.withColumn(
            "top", F.expr(f"explode(sequence(1, depth, {RANKS_PER_BLOCK}))")
        )
        .repartition("buyerid", "top")
        .withColumn("bottom", F.least("depth", F.col("top") + RANKS_PER_BLOCK - 1))
        .withColumn("rank", F.explode(F.sequence("top", "bottom")))
    )


def _compute_affinities(purchases: DataFrame) -> DataFrame:
    """Compute `affinity` and the number of upcoming events purchased, per buyer and category.

    Each purchase adds 1 to its category. A stated taste's weight is split across categories in
    proportion to the purchases of all buyers with that taste. Having no stated tastes is treated
    as a taste of its own.
    """
    taste = F.expr("explode(IF(size(likes) = 0, array('none'), likes))").alias("liking")
    purchase_counts = (
        purchases.select(taste, "catid").groupBy("liking", "catid").count()
    )
    # Each window partition holds only one row per category.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("liking"))
    group_cols = ("buyerid", "state", "catid")
    taste_weights = (
        purchases.select("buyerid", "state", "likes")
        .distinct()
        .select("*", taste)
        .join(
            materialize_join_side(purchase_counts.withColumn("share", share)), "liking"
        )
        .withColumn(
            "weight", TASTE_WEIGHT * F.col("share") / F.expr("greatest(size(likes), 1)")
        )
        .select(*group_cols, "weight")
    )
    purchase_weights = purchases.selectExpr(*group_cols, "1D AS weight", "is_coming")
    # Round so that floating-point summation order does not affect tie-breaking.
    return (
        union_all([taste_weights, purchase_weights])
        .groupBy(*group_cols)
        .agg(
            F.round(F.sum("weight"), 9).alias("affinity"),
            F.count_if("is_coming").alias("bought"),
        )
    )


def _rank_events(upcoming_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank upcoming events by descending demand, with one row per event and candidate list."""
    buyer_counts = purchases.filter("is_coming").groupBy("eventid").count()
    demand = upcoming_events.join(buyer_counts, "eventid", "left")
    demand = demand.withColumn("demand", F.expr("coalesce(count, 0) + 1"))
    category_totals = demand.groupBy("catid").agg(F.sum("demand").alias("total"))
    events_by_area = skew_safe_lookup(demand, category_totals, "catid").select(
        "eventid",
        "starttime",
        "catid",
        "venuestate",
        F.expr("demand / total AS demand_share"),
        F.expr("-demand AS lack_of_demand"),
        _areas("venuestate").alias("area"),
    )
    order_cols = ["lack_of_demand", "starttime", "eventid"]
    return materialize(
        with_running_aggregates(
            events_by_area, _CANDIDATE_LIST_KEY, order_cols, rank=RunningSum(F.lit(1))
        )
    )


def _compute_home_state_lift(purchases: DataFrame) -> float:
    """Return the ratio of observed to expected odds of a home-state purchase, floored at 1.

    The expected odds assume that buyer state and venue state are independent.
    """
    state_pair_counts = (
        purchases.groupBy("state", "venuestate")
        .agg(F.expr("double(count(*)) AS n"))
        .dropna()
    )
    buyer_and_venue_counts = [
        state_pair_counts.selectExpr(
            "state", "n AS bought", "IF(state = venuestate, n, 0) AS at_home"
        ),
        state_pair_counts.selectExpr("venuestate AS state", "n AS hosted"),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in ("bought", "at_home", "hosted"))
    state_totals = (
        union_all(buyer_and_venue_counts).groupBy("state").agg(*sum_exprs).fillna(0)
    )
    total, observed_home, expected_home = state_totals.agg(
        F.sum("bought"), F.sum("at_home"), F.expr("sum(bought * hosted) / sum(bought)")
    ).first()
    if not total:
        return 1.0
    observed_odds, expected_odds = (
        (count + 1) / (total - count + 1) for count in (observed_home, expected_home)
    )
    return max(1.0, round(observed_odds / expected_odds, 6))
