"""Machine learning queries over the processed lines of the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import demand, recommendations, returns, segments, shipping
from tallyhouse.queries.dataset import Dataset
from tallyhouse.reports.customers import RFM_INPUT_COLUMNS


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each line in the latest month, training on earlier months."""
    return returns.return_risk(
        Dataset(spark, data_dir).processed_once(*returns.INPUT_COLUMNS)
    )


def shipping_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shipping costs for lines missing one, and for the latest month as validation."""
    lines = Dataset(spark, data_dir).processed_once(*shipping.INPUTS)
    return shipping.shipping_cost_estimate(lines)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order lines per category four weeks ahead, alongside the actuals."""
    lines = Dataset(spark, data_dir).processed("category", "invoice_date", "quantity")
    return demand.demand_forecast(lines)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    lines = Dataset(spark, data_dir).processed(*RFM_INPUT_COLUMNS)
    return segments.customer_segments(lines)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    lines = Dataset(spark, data_dir).processed_once(*recommendations.INPUTS)
    return recommendations.product_recommendations(lines)
