"""Customer jobs: staging, per-customer summaries, the customer dimension and
its rollups.  Each job takes a session and the folder holding the source
tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.config import CALENDAR_START, DEFAULT_RUN_DATE
from revlens.operators import customers as cu
from revlens.operators import health_history as hh
from revlens.operators import offers, staging
from revlens.plans import inputs


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers, one row per customer id."""
    return inputs.customers(spark, root)


def stage_subscriptions(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Cleaned subscriptions with capped end dates and validity flags."""
    return inputs.subscriptions(spark, root, as_of)


def stage_usage_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned usage sessions with rates and engagement bands."""
    return inputs.usage_events(spark, root)


def stage_support_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned support tickets with speed and satisfaction bands."""
    return inputs.support(spark, root)


def stage_pricing_plans(spark: SparkSession, root: str) -> DataFrame:
    """List prices projected to hub, tier, price and seats."""
    return staging.stage_pricing_plans(inputs.raw(spark, root, "pricing_plans"))


def subscription_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cu.subscription_summary(inputs.subscriptions(spark, root, as_of))


def usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return cu.usage_summary(inputs.usage_events(spark, root))


def support_summary(spark: SparkSession, root: str) -> DataFrame:
    return cu.support_summary(inputs.support(spark, root))


def customer_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers with zero-filled summaries, age, tenure, inactivity and health."""
    return cu.customer_metrics(
        inputs.customers(spark, root), inputs.subscriptions(spark, root, as_of),
        inputs.usage_events(spark, root), inputs.support(spark, root), as_of)


def dim_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Customer dimension with segment, estimated lifetime value and churn risk."""
    return cu.dim_customers(customer_metrics(spark, root, as_of))


def churn_risk_basic(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cu.churn_risk_basic_table(customer_metrics(spark, root, as_of))


def segment_analysis(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Which segments hold the recurring revenue, and how many of their customers are at risk."""
    return cu.segment_analysis(dim_customers(spark, root, as_of))


def customer_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cu.customer_kpis(dim_customers(spark, root, as_of), ["country"])


def segment_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cu.segment_distribution(dim_customers(spark, root, as_of))


def segment_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cu.segment_rollup(dim_customers(spark, root, as_of))


def customer_filter(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                    customer_segment: str = "AT_RISK", country: str = "All",
                    churn_risk: str = "HIGH") -> DataFrame:
    """At-risk customers with high churn risk, any country (defaults of the saved view)."""
    return cu.customer_filter(dim_customers(spark, root, as_of), customer_segment, country, churn_risk)


def _states(spark: SparkSession, root: str, as_of: str, dates: list) -> DataFrame:
    return hh.states_on(inputs.customers(spark, root), inputs.subscriptions(spark, root, as_of),
                        inputs.usage_events(spark, root), inputs.support(spark, root), dates)


def customer_health_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE, start: str = CALENDAR_START) -> DataFrame:
    """Weekly health score per customer as it stood at the time, to raise an alert when it falls."""
    return hh.health_trend(_states(spark, root, as_of, hh.mondays(start, as_of)))


def segment_migration(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE, start: str = CALENDAR_START) -> DataFrame:
    """Monthly moves of customers between behavioural segments, with their revenue before and after."""
    return hh.segment_moves(_states(spark, root, as_of, hh.month_ends(start, as_of)))


def cross_sell_candidates(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The product hub to offer each current customer next."""
    return offers.cross_sell_candidates(offers.live_on(inputs.subscriptions(spark, root, as_of), as_of))


def tier_upgrade_candidates(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Subscriptions that are used like the next higher tier, to prompt an upgrade."""
    return offers.tier_upgrade_candidates(offers.live_on(inputs.subscriptions(spark, root, as_of), as_of),
                                          inputs.usage_events(spark, root), as_of)
