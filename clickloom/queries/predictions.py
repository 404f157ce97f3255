"""Model scoring and forecasting queries. Predictions use only events before `cutoff`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import (
    anomalies,
    bots,
    forecast,
    propensity,
    recommendations,
    segments,
)
from clickloom.sources.tables import activity_events, watched_events

CUTOFF = date(2024, 3, 4)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each visitor's purchase probability for the week starting at the cutoff."""
    return propensity.purchase_propensity(activity_events(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten previously unseen products to each visitor."""
    return recommendations.recommend(activity_events(spark, data_dir), cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each product's daily page views for the week starting at the cutoff."""
    return forecast.demand_forecast(activity_events(spark, data_dir), cutoff)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by page view, add-to-cart and purchase activity."""
    return segments.visitor_segments(activity_events(spark, data_dir))


def unusual_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's anomaly score and whether they followed the honeypot link."""
    scores = anomalies.scores_with_honeypot_label(
        watched_events(spark, data_dir), bots.HONEYPOT_PAGE
    )
    return scores.select("visitor", "event_count", "followed_link", "score")


def hidden_link_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor's bot likelihood, using honeypot link visits as training labels."""
    return bots.bot_scores(watched_events(spark, data_dir))


def bot_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's purchases, add-to-carts and page views that came from detected bots."""
    events = watched_events(spark, data_dir)
    return bots.bot_inflation(events, bots.bot_scores(events))
