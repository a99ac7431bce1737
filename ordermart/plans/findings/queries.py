"""Source-to-model reconciliation checks and follow-up analyses of the dashboard findings."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.reports import deliveries, findings, loyalty, reconciliation
from ordermart.sources.parquet_files import read_raw_table
from ordermart.sources.tables import ORDER_REVIEWS


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order items and revenue retained or dropped by each join."""
    return reconciliation.revenue_reconciliation(load_clean_inputs(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total does not match their item total."""
    return reconciliation.payment_reconciliation(load_clean_inputs(spark, data_dir))


def flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key metrics between flagged and unflagged orders."""
    return reconciliation.flag_impact(load_clean_inputs(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery speed and review score for each seller with sales."""
    return findings.seller_scorecard(load_clean_inputs(spark, data_dir))


def regional_delay_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's extreme-delay rate with a confidence interval to quantify uncertainty."""
    return findings.regional_delay_confidence(load_star_schema(spark, data_dir))


def delivery_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between delivery time and review score, overall and per state."""
    return findings.delivery_review_correlation(load_star_schema(spark, data_dir))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each state misses the estimated delivery date, and whether the seller shipped late."""
    return deliveries.late_delivery_causes(load_clean_inputs(spark, data_dir))


def weekend_delay_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether Friday and Saturday orders take significantly longer to deliver, overall and per state."""
    return deliveries.weekend_delay_test(load_star_schema(spark, data_dir))


def repeat_purchase_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repeat order, return the time since the prior order and the count of sellers the customer reused."""
    return loyalty.repeat_purchase_loyalty(load_clean_inputs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase month cohort."""
    return findings.cohort_retention(load_star_schema(spark, data_dir))


def review_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of orders connected by shared review IDs."""
    return findings.review_bundles(read_raw_table(spark, data_dir, ORDER_REVIEWS))
