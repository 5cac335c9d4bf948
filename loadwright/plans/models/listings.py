"""Models that predict a listing's sale probability and typical ticket price."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup
from loadwright.operators.versions import get_max_row_per_id
from loadwright.plans.models.examples import build_feature_vector, with_prior_examples
from loadwright.sources.tables import read_table_list, read_table
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import materialize, scratch_folder
from loadwright.tickets import EVENTS, LISTINGS, SALES, VENUES

SCORING_START_DATE = "2008-10-01"

# Pseudo-count of listings used to shrink a group's mean log price towards the baseline.
PRIOR_LISTINGS = 3

# Deviations from the expected log price are clipped to this bound to limit the impact of typos.
MAX_LOG_PRICE_DEVIATION = 1.5

_LOG_TICKETS_EXPR = "ln(1 + greatest(numtickets, 0))"
_SALE_FEATURES = (
    f"least(greatest(coalesce(log_price - event_log_price, 0), -{MAX_LOG_PRICE_DEVIATION}), {MAX_LOG_PRICE_DEVIATION})",
    "log_price IS NULL",
    _LOG_TICKETS_EXPR,
    "numtickets <= 0",
    "ln(1 + greatest(days_ahead, 0))",
    "days_ahead IS NULL",
)
_PRICE_FEATURES = (
    "coalesce(category_level, 0)",
    "ln(greatest(venueseats, 1))",
    "coalesce(venueseats, 0) <= 0",
    _LOG_TICKETS_EXPR,
)


def enrich_listings(
    listings: DataFrame, events: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return one row per listing that has a `listtime`, enriched with event and venue features."""
    events = get_max_row_per_id(events, "venueid", "catid", "starttime")
    events = skew_safe_lookup(
        events, get_max_row_per_id(venues, "venueseats"), "venueid"
    )
    listings = get_max_row_per_id(
        listings, "eventid", "numtickets", "priceperticket", "listtime"
    )
    timestamped_listings = listings.filter("listtime IS NOT NULL")
    return materialize(
        skew_safe_lookup(timestamped_listings, events, "eventid").selectExpr(
            *timestamped_listings.columns,
            "catid",
            "venueseats",
            "IF(priceperticket > 0, ln(priceperticket), NULL) AS log_price",
            "datediff(date(starttime), date(listtime)) AS days_ahead",
        )
    )


def with_label_and_market_price(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the `sold` label and the mean log price per event to enriched listings."""
    event_prices = listings.groupBy("eventid").agg(
        F.avg("log_price").alias("event_log_price")
    )
    labels = sales.select("listid", F.lit(True).alias("sold")).distinct()
    return (
        skew_safe_lookup(listings, event_prices, "eventid")
        .join(labels, "listid", "left")
        .fillna({"sold": False})
    )


def train_sale_model(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression for `sold` on rows from `with_label_and_market_price`."""
    train_df = examples.select(
        build_feature_vector(_SALE_FEATURES), F.expr("double(sold) AS label")
    )
    estimator = LogisticRegression(
        maxIter=15, tol=1e-4, regParam=1e-4, family="binomial"
    )
    model = estimator.fit(
        materialize(with_prior_examples(train_df, len(_SALE_FEATURES), (0, 1)))
    )
    with Folder(examples.sparkSession, model_dir).published() as staging:
        model.save(f"{staging.path}/regression")


def predict_sale_probabilities(listings: DataFrame, model_dir: str) -> DataFrame:
    """Add each listing's sale `probability`, as predicted by the saved model."""
    model = LogisticRegressionModel.load(f"{model_dir}/regression")
    predictions = model.transform(
        listings.select("*", build_feature_vector(_SALE_FEATURES))
    )
    return predictions.select(
        *listings.columns, vector_to_array("probability")[1].alias("probability")
    )


def train_price_model(listings: DataFrame, model_dir: str) -> None:
    """Fit and save a log-price model on enriched listings.

    The model has three parts: a per-category effect, a regression on that effect, venue capacity
    and ticket count, and a per-event effect fitted to the residuals. The effects are stored as
    tables, so the model scales with the number of events without being collected to the driver.
    """
    spark = listings.sparkSession
    priced_listings = listings.filter("log_price IS NOT NULL")
    global_mean = priced_listings.agg(F.avg("log_price")).first()[0] or 0.0
    with Folder(spark, model_dir).published() as staging:
        category_effects = _compute_smoothed_means(
            priced_listings, "catid", F.col("log_price") - global_mean, "category_level"
        )
        category_effects.write.parquet(f"{staging.path}/categories")
        examples = _with_price_features(priced_listings, staging.path)
        train_df = examples.select("features", F.col("log_price").alias("label"))
        prior_labels = (global_mean - 1, global_mean + 1)
        train_df = with_prior_examples(train_df, len(_PRICE_FEATURES), prior_labels)
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        model.save(f"{staging.path}/regression")
        residual_expr = f"least(greatest(log_price - prediction, -{MAX_LOG_PRICE_DEVIATION}), {MAX_LOG_PRICE_DEVIATION})"
        event_effects = _compute_smoothed_means(
            model.transform(examples), "eventid", F.expr(residual_expr), "event_level"
        )
        event_effects.write.parquet(f"{staging.path}/events")


def predict_prices(listings: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `predicted_price` to enriched listings, without using their own prices."""
    model = LinearRegressionModel.load(f"{model_dir}/regression")
    event_effects = listings.sparkSession.read.parquet(f"{model_dir}/events")
    predictions = model.transform(_with_price_features(listings, model_dir))
    predicted_price = F.expr(
        "exp(prediction + coalesce(event_level, 0)) AS predicted_price"
    )
    return predictions.join(event_effects, "eventid", "left").select(
        *listings.columns, predicted_price
    )


def predict_listing_sold(
    spark: SparkSession, data_dir: str, since: str = SCORING_START_DATE
) -> DataFrame:
    """Train on the listings before `since` and predict the sale probability of the rest.

    The model is saved and reloaded. Returns each scored listing's `probability` and `sold` label.
    """
    enriched_listings = enrich_listings(
        *read_table_list(spark, data_dir, LISTINGS, EVENTS, VENUES)
    )
    listings = with_label_and_market_price(
        enriched_listings, read_table(spark, data_dir, SALES)
    )
    model_dir = scratch_folder(spark, "sale-model")
    train_sale_model(listings.filter(~_listed_since(since)), model_dir)
    predictions = predict_sale_probabilities(
        listings.filter(_listed_since(since)), model_dir
    )
    return predictions.select("listid", "sold", "probability")


def predict_ticket_price(
    spark: SparkSession, data_dir: str, since: str = SCORING_START_DATE
) -> DataFrame:
    """Train on the listings before `since` and predict a typical price for each of the rest.

    A price far from its `predicted_price` is likely to be mistyped.
    """
    enriched_listings = enrich_listings(
        *read_table_list(spark, data_dir, LISTINGS, EVENTS, VENUES)
    )
    model_dir = scratch_folder(spark, "price-model")
    train_price_model(enriched_listings.filter(~_listed_since(since)), model_dir)
    predictions = predict_prices(
        enriched_listings.filter(_listed_since(since)), model_dir
    )
    return predictions.select("listid", "priceperticket", "predicted_price")


def _listed_since(start_date: str) -> Column:
    return F.col("listtime") >= F.lit(start_date).cast("timestamp_ntz")


def _compute_smoothed_means(
    df: DataFrame, key: str, deviation: Column, output_col: str
) -> DataFrame:
    return df.groupBy(key).agg(
        (F.sum(deviation) / (F.count("*") + PRIOR_LISTINGS)).alias(output_col)
    )


def _with_price_features(listings: DataFrame, model_dir: str) -> DataFrame:
    category_effects = listings.sparkSession.read.parquet(f"{model_dir}/categories")
    return listings.join(category_effects, "catid", "left").select(
        "*", build_feature_vector(_PRICE_FEATURES)
    )
