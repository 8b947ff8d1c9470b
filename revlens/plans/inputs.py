"""Staged inputs read from a folder of source tables.

Each function reads one raw source with its declared schema and stages it.
Nothing is cached: the plans stay lazy and Catalyst prunes and pushes filters
into every scan it builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import staging
from revlens.sources.tables import read_source


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


def customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_customers(read_source(spark, root, "customers"))


def subscriptions(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return staging.stage_subscriptions(read_source(spark, root, "subscriptions"), as_of)


def usage_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_usage_events(read_source(spark, root, "usage_events"))


def support(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_support_interactions(read_source(spark, root, "support_interactions"))
