"""Revenue jobs: the product dimension, the daily subscription fact and its
rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import CALENDAR_START, DEFAULT_RUN_DATE
from revlens.operators import daily
from revlens.operators.products import dim_products as _dim_products
from revlens.plans import inputs
from revlens.plans.customer_jobs import dim_customers


def fact_groups(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return daily.subscription_groups(inputs.subscriptions(spark, root, as_of), inputs.customers(spark, root))


def dim_products(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Product dimension per hub and tier."""
    return _dim_products(inputs.subscriptions(spark, root, as_of))


def daily_active_mrr(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                     cal_start: str = CALENDAR_START) -> DataFrame:
    return daily.daily_active_mrr(fact_groups(spark, root, as_of), as_of, cal_start)


def daily_mrr_movements(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                        cal_start: str = CALENDAR_START) -> DataFrame:
    return daily.daily_mrr_movements(fact_groups(spark, root, as_of), as_of, cal_start)


def daily_active_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                           cal_start: str = CALENDAR_START) -> DataFrame:
    return daily.daily_active_customers(fact_groups(spark, root, as_of), as_of, cal_start)


def fact_subscription_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                              cal_start: str = CALENDAR_START) -> DataFrame:
    """The daily subscription fact over the calendar ending at the run date."""
    return daily.fact_subscription_metrics(fact_groups(spark, root, as_of), as_of, cal_start)


def subscription_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.subscription_kpis(latest_fact(spark, root, as_of), ["hub"])


def mrr_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.mrr_trend(fact_subscription_metrics(spark, root, as_of))


def monthly_mrr_by_hub(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.monthly_mrr_by_hub(fact_subscription_metrics(spark, root, as_of))


def revenue_per_customer(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.revenue_per_customer(latest_fact(spark, root, as_of),
                                      dim_customers(spark, root, as_of))


def mrr_waterfall(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                  cal_start: str = CALENDAR_START) -> DataFrame:
    """Monthly MRR waterfall per hub: new, expansion, contraction and churned MRR."""
    return daily.mrr_waterfall(inputs.subscriptions(spark, root, as_of), as_of, cal_start)


def recent_fact(spark: SparkSession, root: str, as_of: str, from_date: str) -> DataFrame:
    """Daily fact rows from ``from_date`` to the run date, for views that read
    only recent days.

    The sweep folds every earlier start and end into the opening balance, so
    a calendar starting one day before ``from_date`` reproduces the full
    fact's activity, movements, customers, ARPU and 1-day churn rate on
    these days (the extra day feeds the 1-day lag); 7- and 30-day growth
    columns need the full calendar.
    """
    start = (dt.date.fromisoformat(from_date) - dt.timedelta(days=1)).isoformat()
    fact = daily.fact_subscription_metrics(fact_groups(spark, root, as_of), as_of, start)
    return fact.filter(F.col("metric_date") >= F.to_date(F.lit(from_date)))


def latest_fact(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """The daily fact's rows of its latest day, without building the days before it."""
    groups = fact_groups(spark, root, as_of)
    day = daily.last_fact_day(groups, as_of) or dt.date.fromisoformat(as_of)
    before = (day - dt.timedelta(days=1)).isoformat()  # for the 1-day lag
    return daily.fact_subscription_metrics(groups, day.isoformat(), before).filter(F.col("metric_date") == F.lit(day))


def previous_month_start(as_of: str) -> str:
    d = dt.date.fromisoformat(as_of).replace(day=1)
    return (d - dt.timedelta(days=1)).replace(day=1).isoformat()
