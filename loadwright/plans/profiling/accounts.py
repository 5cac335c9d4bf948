"""Detect duplicate accounts of the same person, which profiling user ids cannot reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.graphs import connected_components
from loadwright.operators.joins import skew_safe_lookup, materialize_join_side
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.tickets import USERS

_NORMALIZED_EMAIL = "lower(trim(email))"
_NORMALIZED_PHONE = "regexp_replace(phone, '[^0-9]+', '')"


def find_emails_one_edit_apart(users: DataFrame) -> DataFrame:
    """Find all pairs of emails that differ by one inserted, deleted or substituted code point.

    Each email's blocking keys are the email itself and every variant with one code point deleted.
    Two distinct emails have edit distance 1 if and only if one is a variant of the other, or both
    yield the same variant at the same position. The join therefore stays selective, however many
    emails share a name or a domain. Keys are hashed, so pairs are verified at the end.
    """
    emails = materialize(
        users.selectExpr(f"{_NORMALIZED_EMAIL} AS email", "userid")
        .filter("email != ''")
        .groupBy("email")
        .agg(F.min("userid").alias("userid"))
    )
    variant_expr = (
        "IF(position = 0, email, overlay(email PLACING '' FROM position FOR 1))"
    )
    variants = emails.selectExpr("*", "explode(sequence(0, length(email))) AS position")
    variants = variants.selectExpr("*", f"xxhash64({variant_expr}) AS text")
    # Most blocking keys belong to a single email. Filter them out before shuffling the emails.
    email_hash = F.xxhash64("email")
    blocking_keys = variants.groupBy("text").agg(
        (F.min(email_hash) != F.max(email_hash)).alias("shared")
    )
    variants = materialize(
        variants.join(
            materialize_join_side(blocking_keys.filter("shared").select("text")),
            "text",
            "semi",
        )
    )

    deletions = variants.filter("position > 0").selectExpr(
        "text",
        "explode(array(0, position)) AS position",
        "struct(email, userid) AS one",
    )
    candidates = variants.selectExpr(
        "text", "position", "struct(email, userid) AS other"
    )
    return (
        deletions.join(candidates, ["text", "position"])
        .filter("levenshtein(one.email, other.email, 1) = 1")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .select("a.email", "b.email", "a.userid", "b.userid")
        .toDF("email_a", "email_b", "userid_a", "userid_b")
        .distinct()
    )


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Assign each user id to a cluster of accounts connected by shared emails or phone numbers.

    Users who share a contact are linked to the minimum user id among them rather than pairwise, so
    a widely shared contact adds only one edge per user.
    """
    contacts = users.selectExpr(
        "userid AS source",
        f"posexplode(array({_NORMALIZED_EMAIL}, {_NORMALIZED_PHONE})) AS (kind, contact)",
    ).filter("contact != ''")
    user_id_ranges = contacts.groupBy("kind", "contact").agg(
        F.min("source").alias("target"), F.max("source").alias("greatest")
    )
    edges = skew_safe_lookup(
        contacts,
        user_id_ranges.filter("target < greatest"),
        ["kind", "contact"],
        "inner",
    )
    components = connected_components(
        edges.filter("source != target")
    ).withColumnRenamed("node", "userid")
    return (
        users.select("userid")
        .distinct()
        .join(components, "userid", "left")
        .selectExpr(
            "userid",
            "coalesce(component, userid) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate accounts: those whose emails have an edit distance of 1.

    Case and surrounding spaces are ignored. Returns each pair with the minimum user id for each
    email.
    """
    return find_emails_one_edit_apart(read_table(spark, data_dir, USERS))


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share emails or phone numbers, directly or transitively.

    Returns every user id with its cluster's minimum user id and size.
    """
    return cluster_accounts(read_table(spark, data_dir, USERS))
