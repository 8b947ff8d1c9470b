"""Jobs for lifetime value, cohorts, pricing, projections, the executive
summary, the usage export, funnels and data quality.  Each takes a session
and the folder holding the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revlens.config import DEFAULT_RUN_DATE
from revlens.operators import (
    cohorts, customers, daily, executive, funnels, ltv, pricing, projections, quality, quantiles,
)
from revlens.operators import staging
from revlens.operators import usage_export as ux
from revlens.plans import inputs
from revlens.plans.customer_jobs import customer_metrics, dim_customers
from revlens.plans.revenue_jobs import (
    dim_products, fact_subscription_metrics, latest_fact, previous_month_start, recent_fact,
)
from revlens.sources.usage_export import clean_ingest, parse_usage

# ------------------------------------------------------------------ lifetime value


def revenue_history(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return ltv.revenue_history(inputs.subscriptions(spark, root, as_of), inputs.customers(spark, root), as_of) \
        .drop("subscription_start_date")


def usage_value(spark: SparkSession, root: str) -> DataFrame:
    return ltv.usage_value(inputs.usage_events(spark, root))


def support_cost(spark: SparkSession, root: str) -> DataFrame:
    return ltv.support_cost(inputs.support(spark, root))


def fact_customer_ltv(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Customer lifetime-value fact."""
    hist = ltv.revenue_history(inputs.subscriptions(spark, root, as_of), inputs.customers(spark, root), as_of)
    return ltv.fact_customer_ltv(hist, usage_value(spark, root), support_cost(spark, root), as_of)


def ltv_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return ltv.ltv_kpis(fact_customer_ltv(spark, root, as_of))


def ltv_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quantiles.ltv_distribution(fact_customer_ltv(spark, root, as_of))


def approx_ltv_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quantiles.approx_ltv_quantiles(fact_customer_ltv(spark, root, as_of))


def segment_value_matrix(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return customers.segment_value_matrix(dim_customers(spark, root, as_of), fact_customer_ltv(spark, root, as_of))


def parsed_usage(spark: SparkSession, root: str) -> DataFrame:
    return parse_usage(inputs.raw(spark, root, "usage_data"))


def product_ltv(spark: SparkSession, root: str) -> DataFrame:
    return ltv.product_ltv(parsed_usage(spark, root))


def retention_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ltv.retention_baseline(product_ltv(spark, root), inputs.raw(spark, root, "pricing_plans"))


def subscription_cohorts(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cohorts.subscription_cohorts(inputs.subscriptions(spark, root, as_of), as_of)


def cohort_revenue_retention(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Net revenue retention of monthly cohorts at 3, 6 and 12 months."""
    return cohorts.cohort_revenue_retention(inputs.subscriptions(spark, root, as_of), as_of)


def active_customer_periods(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cohorts.active_customer_periods(inputs.subscriptions(spark, root, as_of))

# ------------------------------------------------------------------ pricing


def curve(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_curve(inputs.raw(spark, root, "pricing_elasticity"))


def demand_curve(spark: SparkSession, root: str, hub: str = "marketing", tier: str = "starter") -> DataFrame:
    return pricing.demand_curve(curve(spark, root), hub, tier)


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_sensitivity(curve(spark, root))


def price_point_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_point_elasticity(curve(spark, root))


def competitor_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return pricing.competitor_benchmark(inputs.raw(spark, root, "competitive_pricing"))


def fact_pricing_optimization(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Price-point optimisation fact against today's product economics."""
    return pricing.fact_pricing_optimization(curve(spark, root), dim_products(spark, root, as_of))


def optimal_prices(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return pricing.optimal_prices(fact_pricing_optimization(spark, root, as_of))


def strategy_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return pricing.strategy_distribution(fact_pricing_optimization(spark, root, as_of))


def top_pricing_opportunities(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return pricing.top_pricing_opportunities(fact_pricing_optimization(spark, root, as_of), 3)


def pricing_opportunities(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return pricing.pricing_opportunities(fact_pricing_optimization(spark, root, as_of))

# ------------------------------------------------------------------ projections


def _economics(spark, root):
    return inputs.raw(spark, root, "product_economics")


def _scenarios(spark, root):
    return inputs.raw(spark, root, "pricing_scenarios")


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    return projections.price_change_impact(_economics(spark, root), _scenarios(spark, root))


def revenue_projection(spark: SparkSession, root: str) -> DataFrame:
    return projections.revenue_projection(_economics(spark, root), _scenarios(spark, root))


def projection_summary(spark: SparkSession, root: str) -> DataFrame:
    return projections.projection_summary(revenue_projection(spark, root))


def strategy_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return projections.strategy_forecast(_economics(spark, root), projections.strategy_assumptions(spark), as_of)


def impact_vs_baseline(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return projections.impact_vs_baseline(projection_summary(spark, root), strategy_forecast(spark, root, as_of))

# ------------------------------------------------------------------ executive


def _days_before(as_of: str, days: int) -> str:
    return (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat()


def month_over_month(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    fact = recent_fact(spark, root, as_of, previous_month_start(as_of))
    return executive.month_over_month(fact, as_of)


def hub_performance(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return executive.hub_performance(latest_fact(spark, root, as_of))


def top_hub(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return executive.top_hub(hub_performance(spark, root, as_of))


def executive_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One-row executive report for the run date."""
    fact = recent_fact(spark, root, as_of, previous_month_start(as_of))
    return executive.executive_summary(
        executive.month_over_month(fact, as_of),
        top_hub(spark, root, as_of),
        dim_customers(spark, root, as_of),
        pricing_opportunities(spark, root, as_of))


def executive_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return executive.executive_alerts(executive_summary(spark, root, as_of))


def growth_and_churn_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return executive.growth_and_churn_alerts(executive_summary(spark, root, as_of), dim_customers(spark, root, as_of))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return executive.product_recommendations(price_sensitivity(spark, root), competitor_benchmark(spark, root),
                                             product_ltv(spark, root))

# ------------------------------------------------------------------ usage export and funnels


def usage_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The usage export with parsed numbers, incomplete rows dropped, and LTV per row."""
    return clean_ingest(inputs.raw(spark, root, "usage_data"))


def stage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every plan of the usage export with its lifetime value."""
    return staging.stage_usage(parsed_usage(spark, root))


def usage_overview(spark: SparkSession, root: str) -> DataFrame:
    return ux.usage_overview(parsed_usage(spark, root))


def tenure_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ux.tenure_histogram(parsed_usage(spark, root), 20)


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ux.customers_by_country(inputs.raw(spark, root, "usage_data"))


def customers_by_us_state(spark: SparkSession, root: str) -> DataFrame:
    return ux.customers_by_us_state(inputs.raw(spark, root, "usage_data"))


def usage_slice(spark: SparkSession, root: str, hub: str = "crm", tier: str = "Professional",
                country: str = "united states", mrr=(200.0, 800.0), months=(6.0, 24.0)) -> DataFrame:
    usage = clean_ingest(inputs.raw(spark, root, "usage_data"),
                         subset=["monthly_recurring_revenue", "months_active"]).drop("ltv")
    return ux.usage_slice(usage, hub, tier, country, mrr, months)


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    sources = [("subscriptions", "product_hub"), ("usage_data", "hub"), ("pricing_plans", "hub"),
               ("pricing_elasticity", "hub"), ("competitive_pricing", "product_hub")]
    return ux.dimension_values([inputs.raw(spark, root, name).select(col) for name, col in sources])


def measure_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ux.measure_bounds(parsed_usage(spark, root))


def funnel_from_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_from_counts(inputs.raw(spark, root, "funnel_data"))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_steps(inputs.raw(spark, root, "funnel_data"))


def funnel_bottleneck(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_bottleneck(funnel_steps(spark, root))


def funnel_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_by_tier(parsed_usage(spark, root))


def funnel_by_country(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_by_country(parsed_usage(spark, root))

# ------------------------------------------------------------------ quality


def source_quality(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.source_quality(inputs.customers(spark, root), inputs.subscriptions(spark, root, as_of),
                                  inputs.usage_events(spark, root), as_of)


def business_rule_checks(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.business_rule_checks(dim_customers(spark, root, as_of),
                                        recent_fact(spark, root, as_of, _days_before(as_of, 30)), as_of)


def data_quality_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Quality mart: source tables and business rules with pass/fail and a score."""
    return quality.data_quality_metrics(source_quality(spark, root, as_of),
                                        business_rule_checks(spark, root, as_of))


def quality_status(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.quality_status(data_quality_metrics(spark, root, as_of))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    def r(name):
        return inputs.raw(spark, root, name)
    return quality.duplicate_keys({
        "customers": (r("customers"), "customer_id"), "subscriptions": (r("subscriptions"), "subscription_id"),
        "usage_events": (r("usage_events"), "event_id"),
        "support_interactions": (r("support_interactions"), "interaction_id")})


REQUIRED_COLUMNS = {
    # Columns each raw source declares as never NULL.
    "customers": ["customer_id", "email", "signup_date"],
    "subscriptions": ["subscription_id", "customer_id", "monthly_revenue", "subscription_start_date", "is_active"],
    "usage_events": ["event_id", "customer_id", "event_date"],
    "support_interactions": ["interaction_id", "customer_id"],
}


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_required_values(
        {name: (inputs.raw(spark, root, name), cols) for name, cols in REQUIRED_COLUMNS.items()})


COMPANY_SIZES = ["STARTUP", "SMALL", "MEDIUM", "LARGE", "ENTERPRISE"]
HUB_CODES = ["cms", "crm", "analytics", "marketing", "sales"]
TIER_CODES = ["starter", "professional", "enterprise"]


def invalid_enum_values(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    c, s = inputs.customers(spark, root), inputs.subscriptions(spark, root, as_of)
    return quality.invalid_enum_values([
        ("customers", "company_size", c, COMPANY_SIZES),
        ("subscriptions", "hub", s, HUB_CODES),
        ("subscriptions", "tier", s, TIER_CODES)])


def orphan_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(inputs.raw(spark, root, "subscriptions"), "customer_id",
                               inputs.raw(spark, root, "customers"), "customer_id").select(
        "subscription_id", "customer_id")


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    def r(name):
        return inputs.raw(spark, root, name)
    return quality.out_of_range_values([
        ("subscriptions", "subscription_id", "monthly_revenue", r("subscriptions"), 0, 10000),
        ("usage_events", "event_id", "session_duration_minutes", r("usage_events"), 0, 1440),
        ("support_interactions", "interaction_id", "satisfaction_score", r("support_interactions"), 1, 5)])


def row_count_bounds(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.row_count_bounds([
        ("customer_metrics", customer_metrics(spark, root, as_of), 100, 100000),
        ("dim_customers", dim_customers(spark, root, as_of), 100, 100000),
        ("fact_subscription_metrics", fact_subscription_metrics(spark, root, as_of), 1000, 1000000),
        ("executive_summary", executive_summary(spark, root, as_of), 1, 1)])


def health_score_bounds_check(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.health_score_bounds_check(dim_customers(spark, root, as_of))


def ltv_reasonableness_check(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.ltv_reasonableness_check(dim_customers(spark, root, as_of))


def mrr_consistency_check(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return quality.mrr_consistency_check(recent_fact(spark, root, as_of, _days_before(as_of, 1)), as_of)
