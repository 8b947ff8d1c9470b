"""Operational jobs: the daily mart build, scenario export, declared tests,
approximate counts and the churn model."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULT_RUN_DATE
from revlens.operators import approx, churn_model, customers as cu, daily, executive, ltv, pricing, quality
from revlens.operators.products import dim_products as build_dim_products
from revlens.operators.profile import column_profile
from revlens.operators.projections import strategy_assumptions, strategy_forecast
from revlens.operators.validation import Check, run_checks, store_failing_rows, store_repeated_values, watch_checks
from revlens.plans import inputs
from revlens.plans.analysis_jobs import COMPANY_SIZES, parsed_usage
from revlens.session import new_run_dir
from revlens.sources import storage
from revlens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

MARTS = ["customer_metrics", "dim_customers", "dim_products", "fact_subscription_metrics", "fact_customer_ltv",
         "fact_pricing_optimization", "executive_summary", "data_quality_metrics"]


def build_marts(spark: SparkSession, root: str, as_of: str, warehouse: str,
                tests: dict[str, list[Check]] | None = None) -> tuple[dict[str, str], list[tuple]]:
    """Stage the four sources and write the eight marts as new table versions.

    Staged sources and marts that feed others are read back from their
    written version, which cuts lineage and avoids computing them twice.
    Returns mart -> version path, and the summary rows of those ``tests`` that
    can be counted while a mart is written.
    """
    def staged(name, df):
        # Staged sources are written once and shared by every mart, so the
        # usage events are scanned and de-duplicated a single time.
        return spark.read.parquet(storage.write_version(df, f"{warehouse}/_staging/{name}"))

    c = staged("customers", inputs.customers(spark, root))
    s = staged("subscriptions", inputs.subscriptions(spark, root, as_of))
    e = staged("usage_events", inputs.usage_events(spark, root))
    t = staged("support_interactions", inputs.support(spark, root))
    paths: dict[str, str] = {}
    results: list[tuple] = []

    def put(name, df, **kw):
        df, summary = watch_checks(df, name, (tests or {}).get(name, []))
        paths[name] = storage.write_mart(df, f"{warehouse}/{name}", **kw)
        results.extend(summary())
        return spark.read.parquet(paths[name])

    metrics = put("customer_metrics", cu.customer_metrics(c, s, e, t, as_of))
    dim = put("dim_customers", cu.dim_customers(metrics))
    products = put("dim_products", build_dim_products(s))
    fact = put("fact_subscription_metrics",
               daily.fact_subscription_metrics(daily.subscription_groups(s, c), as_of),
               partition_by=["metric_date"], cluster_by=["hub", "tier"])
    history = ltv.revenue_history(s, c, as_of)
    put("fact_customer_ltv", ltv.fact_customer_ltv(history, ltv.usage_value(e), ltv.support_cost(t), as_of)
        .withColumn("created_at", F.to_date(F.lit(as_of))), partition_by=["created_at"], cluster_by=["customer_id", "industry"])
    curve = pricing.price_curve(inputs.raw(spark, root, "pricing_elasticity"))
    price_fact = put("fact_pricing_optimization", pricing.fact_pricing_optimization(curve, products),
                     cluster_by=["hub", "tier", "recommendation"])
    summary = executive.executive_summary(
        executive.month_over_month(fact, as_of),
        executive.top_hub(executive.hub_performance(daily.latest_day(fact))),
        dim, pricing.pricing_opportunities(price_fact))
    put("executive_summary", summary)
    put("data_quality_metrics", quality.data_quality_metrics(
        quality.source_quality(c, s, e, as_of), quality.business_rule_checks(dim, fact, as_of)))
    return paths, results


def daily_mart_build(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                     warehouse: str | None = None) -> DataFrame:
    """Rebuild every mart for one run date; return mart, row_count and as_of.

    Each mart is written as a new committed version of its table, so readers
    never see a half-written mart and a rerun after a failure yields
    identical tables.  Row counts are read from the written tables.
    """
    warehouse = warehouse or new_run_dir(spark, "marts")
    paths, _ = build_marts(spark, root, as_of, warehouse)
    out = None
    for name in MARTS:
        part = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart"), "row_count", F.to_date(F.lit(as_of)).alias("as_of"))
        out = part if out is None else out.unionByName(part)
    return out


def scenario_export(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                    export_dir: str | None = None) -> DataFrame:
    """Append this run's strategy forecast to a headed-CSV export folder.

    Rows are written under ``run_date=<as_of>`` with dynamic partition
    overwrite: earlier runs stay, and rerunning a run date replaces its rows.
    Returns the whole export after the run.
    """
    export_dir = export_dir or new_run_dir(spark, "scenario_export")
    forecast = strategy_forecast(inputs.raw(spark, root, "product_economics"), strategy_assumptions(spark), as_of)
    storage.append_csv_run(forecast.withColumn("run_date", F.to_date(F.lit(as_of))), export_dir, "run_date")
    schema = ("hub string, tier string, scenario string, month int, forecast_date date, customers bigint, "
              "price double, mrr double, arr double, ltv double, cac double, ltv_cac_ratio double, "
              "new_revenue double, expansion_revenue double")
    back = spark.read.schema(schema).option("header", True).csv(export_dir)
    return back.select(F.col("run_date").cast("date").alias("run_date"), *[f.name for f in back.schema.fields
                                                                          if f.name != "run_date"])


def source_checks(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, list[Check]]]:
    """The declared tests of the four raw sources."""
    r = {n: inputs.raw(spark, root, n) for n in ("customers", "subscriptions", "usage_events", "support_interactions")}
    return {
        "customers": (r["customers"], [
            Check("customer_id", "unique"), Check("customer_id", "not_null"), Check("email", "not_null"),
            Check("signup_date", "not_null"),
            Check("company_size", "accepted", values=[v.lower() for v in COMPANY_SIZES])]),
        "subscriptions": (r["subscriptions"], [
            Check("subscription_id", "unique"), Check("subscription_id", "not_null"),
            Check("customer_id", "not_null"),
            Check("customer_id", "relationship", parent=r["customers"], parent_key="customer_id"),
            Check("monthly_revenue", "not_null"), Check("monthly_revenue", "range", lo=0, hi=10000),
            Check("subscription_start_date", "not_null"), Check("is_active", "not_null")]),
        "usage_events": (r["usage_events"], [
            Check("event_id", "unique"), Check("event_id", "not_null"), Check("customer_id", "not_null"),
            Check("session_duration_minutes", "range", lo=0, hi=1440), Check("event_date", "not_null")]),
        "support_interactions": (r["support_interactions"], [
            Check("interaction_id", "unique"), Check("interaction_id", "not_null"),
            Check("customer_id", "not_null"), Check("satisfaction_score", "range", lo=1, hi=5)]),
    }


def run_declared_tests(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[Check]]],
                       failures_dir: str) -> DataFrame:
    """Run every table's checks, store failing rows per table, return the summary.

    The summary is counted here, one row per check.  If a table's checks
    cannot run together, each runs alone, and only those that cannot are
    reported with status 'error'.
    """
    rows = []

    def run(table: str, df: DataFrame, checks: list[Check], folder: str) -> None:
        checks = store_repeated_values(df, checks, f"{failures_dir}/_repeated/{table}")
        store_failing_rows(df, checks, folder)
        rows.extend(tuple(row) for row in run_checks(df, table, checks).collect())  # one row per check

    for table, (df, checks) in tables.items():
        try:
            run(table, df, checks, f"{failures_dir}/{table}")
        except Exception as exc:
            log.warning("checks of %s run one by one: %s", table, exc)
            for check in checks:
                try:
                    run(table, df, [check], f"{failures_dir}/{table}-{check.kind}-{len(rows)}")
                except Exception as alone:
                    log.warning("check %s of %s could not run: %s", check.name, table, alone)
                    rows.append((table, check.column, check.kind, None, "error"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, test string, failures bigint, status string")


def source_validation(spark: SparkSession, root: str, failures_dir: str | None = None) -> DataFrame:
    """Declared tests on the four raw sources with failing rows stored per test."""
    failures_dir = failures_dir or new_run_dir(spark, "source_validation")
    return run_declared_tests(spark, source_checks(spark, root), failures_dir)


SEGMENTS = ["CHAMPION", "LOYAL", "POTENTIAL_LOYAL", "NEW_CUSTOMER", "PROMISING", "AT_RISK", "CANNOT_LOSE",
            "HIBERNATING", "LOST"]


#: The declared tests of the marts.
MART_TESTS = {
    "customer_metrics": [
        Check("*", "row_count", lo=100, hi=100_000), Check("customer_id", "unique"), Check("customer_id", "not_null"),
        Check("customer_health_score", "range", lo=0, hi=100), Check("current_mrr", "range", lo=0, hi=50_000),
        Check("days_since_last_activity", "range", lo=0, hi=9999)],
    "dim_customers": [
        Check("*", "row_count", lo=100, hi=100_000), Check("customer_id", "unique"), Check("customer_id", "not_null"),
        Check("customer_segment", "accepted", values=SEGMENTS), Check("churn_risk", "accepted", values=["HIGH", "MEDIUM", "LOW"]),
        Check("estimated_ltv", "range", lo=0, hi=1_000_000)],
    "dim_products": [
        Check("product_key", "unique"), Check("product_key", "not_null"), Check("hub", "not_null"), Check("tier", "not_null"),
        Check("product_category", "accepted", values=["GROWTH", "REVENUE", "INTELLIGENCE", "OTHER"]), Check("tier_rank", "range", lo=0, hi=3)],
    "fact_subscription_metrics": [
        Check("*", "row_count", lo=1000, hi=1_000_000), Check("fact_key", "unique"), Check("fact_key", "not_null"),
        Check("metric_date", "not_null"), Check("product_key", "not_null"), Check("total_mrr", "range", lo=0, hi=10_000_000),
        Check("daily_churn_rate_pct", "range", lo=0, hi=100), Check("arpu", "range", lo=0, hi=10_000)],
    "fact_customer_ltv": [
        Check("customer_id", "unique"), Check("customer_id", "not_null"), Check("predicted_ltv", "range", lo=0, hi=1_000_000),
        Check("ltv_segment", "accepted", values=["VERY_HIGH", "HIGH", "MEDIUM", "LOW", "VERY_LOW"])],
    "fact_pricing_optimization": [
        Check("pricing_key", "unique"), Check("pricing_key", "not_null"), Check("hub", "not_null"), Check("tier", "not_null"),
        Check("recommendation", "accepted", values=["IMPLEMENT_IMMEDIATELY", "TEST_RECOMMENDED", "CAREFUL_TESTING", "AVOID", "MONITOR"]),
        Check("priority", "accepted", values=["Q1", "Q2", "Q3", "Q4_OR_LATER"]),
        Check("risk_level", "accepted", values=["LOW_RISK", "MEDIUM_RISK", "HIGH_RISK", "UNKNOWN_RISK"])],
    "executive_summary": [
        Check("*", "row_count", lo=1, hi=1), Check("current_month_avg_mrr", "not_null"),
        Check("current_month_avg_mrr", "range", lo=0, hi=100_000_000), Check("total_high_risk_customers", "range", lo=0, hi=100_000)],
    "data_quality_metrics": [
        Check("table_name", "not_null"), Check("data_quality_score", "range", lo=0, hi=100),
        Check("uniqueness_check", "accepted", values=["PASS", "FAIL"])],
}


def mart_tests_run(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                   warehouse: str | None = None) -> DataFrame:
    """Build the marts, run their declared tests and the three SQL assertions,
    store failing rows and return one row per test.

    Row-level tests and row counts are observed while the marts are written;
    only unique keys, and tables with failing rows to store, are read again.
    """
    warehouse = warehouse or new_run_dir(spark, "marts")
    paths, results = build_marts(spark, root, as_of, warehouse, MART_TESTS)
    marts = {name: spark.read.parquet(p) for name, p in paths.items()}
    failed = {(table, column, kind) for table, column, kind, failures, _ in results if failures}
    unique = {}
    for table, checks in MART_TESTS.items():
        keys = [check for check in checks if check.kind == "unique"]
        if keys:
            unique[table] = (marts[table], keys)
        store_failing_rows(marts[table], [c for c in checks if (table, c.column, c.kind) in failed], f"{warehouse}/_test_failures/{table}-rows")
    summary = run_declared_tests(spark, unique, f"{warehouse}/_test_failures").unionByName(
        spark.createDataFrame(results, "table_name string, column_name string, test string, failures bigint, status string"))
    assertions = {
        "assert_customer_health_score_bounds": quality.health_score_bounds_check(marts["dim_customers"]),
        "assert_ltv_reasonableness": quality.ltv_reasonableness_check(marts["dim_customers"]),
        "assert_mrr_consistency": quality.mrr_consistency_check(marts["fact_subscription_metrics"], as_of),
    }
    for name, rows in assertions.items():
        rows.write.mode("overwrite").parquet(f"{warehouse}/_test_failures/{name}")
        part = spark.read.parquet(f"{warehouse}/_test_failures/{name}").agg(
            F.count(F.lit(1)).alias("failures")).select(
            F.lit("sql").alias("table_name"), F.lit(name).alias("column_name"), F.lit("sql_assertion").alias("test"),
            "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
        summary = summary.unionByName(part)
    return summary


def loaded_tables(spark: SparkSession, root: str) -> DataFrame:
    """What was loaded from every source table of a delivery, column by column."""
    profiles = [column_profile(inputs.raw(spark, root, name), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_active_customers(inputs.usage_events(spark, root))


def approx_feature_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.feature_reach(inputs.usage_events(spark, root))


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train the churn model on the usage export's labels and score every paying plan."""
    plans = churn_model.paying_plans(parsed_usage(spark, root))
    model = churn_model.fit(plans)
    return churn_model.score(model, plans)
