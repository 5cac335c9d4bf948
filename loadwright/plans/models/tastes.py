"""Models of user tastes: missing-value imputation and user segmentation.

Ten nullable boolean tastes give at most 3**10 distinct patterns. Both models train on patterns
weighted by user count, so training time does not depend on the number of users.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import case_when
from loadwright.operators.versions import get_max_row_per_id
from loadwright.plans.models.examples import build_feature_vector, with_prior_examples
from loadwright.session import run_concurrently
from loadwright.sources.tables import read_table
from loadwright.specs import TableSpec, required
from loadwright.storage.scratch import materialize, materialize_counted
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import TASTES, USERS

# One row per segment, with its user count and centroid.
SEGMENTS = TableSpec(
    "taste_segments",
    required(segment="INT", users="BIGINT", **dict.fromkeys(TASTES, "DOUBLE")),
)


def impute_taste(users: DataFrame, taste: str, num_folds: int = 4) -> DataFrame:
    """Impute a taste from the other nine, returning `stated`, `probability` and `filled` per user.

    Users are split into folds by id, and each fold is scored by a logistic regression trained on
    the other folds, so a user's own label never leaks into their prediction.
    """
    if taste not in TASTES:
        raise ValueError(f"{taste!r} is not one of {TASTES}")
    other_tastes = [name for name in TASTES if name != taste]
    features = [f"coalesce(2 * int({name}) - 1, 0)" for name in other_tastes]
    users = materialize(get_max_row_per_id(users, *TASTES))
    users = users.selectExpr(
        "*", f"pmod(xxhash64(userid), {num_folds}) AS fold", f"{taste} AS stated"
    )
    labeled_users = users.filter("stated IS NOT NULL")
    pattern_counts = materialize(
        labeled_users.groupBy("fold", "stated", *other_tastes).count()
    )

    def fit_margin_expr(holdout_fold: int) -> str:
        train_df = pattern_counts.filter(F.col("fold") != holdout_fold)
        train_df = train_df.select(
            build_feature_vector(features), F.expr("double(stated) AS label"), "count"
        )
        estimator = LogisticRegression(
            weightCol="count", maxIter=10, tol=1e-3, regParam=1e-3
        )
        model = estimator.fit(
            with_prior_examples(train_df, len(features), (0, 1)).fillna({"count": 1})
        )
        terms = (
            f"{weight:e} * {x}"
            for weight, x in zip(model.coefficients.toArray(), features)
        )
        return f"{model.intercept:e} + {' + '.join(terms)}"

    fold_margins = run_concurrently(
        users.sparkSession, fit_margin_expr, range(num_folds)
    )
    margin_expr = case_when(
        (f"fold = {fold}", sql) for fold, sql in enumerate(fold_margins)
    )
    predictions = users.selectExpr(
        "userid", "stated", f"1 / (1 + exp(-({margin_expr}))) AS probability"
    )
    return predictions.withColumn(
        "filled", F.expr("coalesce(stated, probability >= 0.5)")
    )


def segment_users(
    warehouse: Warehouse, users: DataFrame, max_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users into at most `max_segments` segments with k-means, and store the segments.

    Tastes are encoded as 1 for a like, 0 for a dislike and 0.5 for unknown. Returns each user's
    `segment` and squared `distance` from that segment's centroid.
    """
    feature_exprs = [f"coalesce(double({name}), 0.5D) AS {name}" for name in TASTES]
    non_null_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in TASTES)
    users = materialize(get_max_row_per_id(users, *TASTES))
    users = users.selectExpr(
        "userid", f"{non_null_count_expr} AS known_tastes", *feature_exprs
    )
    points = users.groupBy(*TASTES).agg(F.count("*").alias("users"))
    points, point_count = materialize_counted(points)
    if point_count > 1:
        points = points.select("*", build_feature_vector(TASTES))
        k_means = KMeans(
            k=max_segments,
            weightCol="users",
            predictionCol="cluster",
            maxIter=15,
            tol=0.01,
            seed=seed,
        )
        points = k_means.fit(points).transform(points)
    else:
        points = points.withColumn("cluster", F.lit(0))

    # K-means can leave clusters empty, so renumber the non-empty ones consecutively.
    cluster_ids = sorted(
        cluster for (cluster,) in points.select("cluster").distinct().take(max_segments)
    )
    segment_expr = case_when(
        (f"cluster = {cluster}", n) for n, cluster in enumerate(cluster_ids)
    )
    points = points.withColumn("segment", F.expr(f"int({segment_expr})"))
    weighted_means = (
        F.expr(f"sum({name} * users) / sum(users) AS {name}") for name in TASTES
    )
    segments = points.groupBy("segment").agg(
        F.sum("users").alias("users"), *weighted_means
    )
    warehouse.commit(replace={SEGMENTS: segments})

    centroids = warehouse.read(SEGMENTS).select(
        "segment", F.struct(*TASTES).alias("mean")
    )
    distance_expr = " + ".join(f"pow({name} - mean.{name}, 2)" for name in TASTES)
    assignments = points.join(centroids, "segment").selectExpr(
        *TASTES, "segment", f"{distance_expr} AS distance"
    )
    # Safe to broadcast: one row per pattern, so at most 3**10 rows.
    return users.join(F.broadcast(assignments), list(TASTES)).drop(*TASTES)


def impute_user_tastes(
    spark: SparkSession, data_dir: str, taste: str = "likemusicals"
) -> DataFrame:
    """Use the stated tastes to impute one left null by truncated records or empty fields."""
    return impute_taste(read_table(spark, data_dir, USERS), taste)


def segment_users_by_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments with similar tastes.

    Returns each user's `segment` and distance from its centroid. Centroids and segment sizes are
    stored in a table.
    """
    return segment_users(Warehouse.temporary(spark), read_table(spark, data_dir, USERS))
