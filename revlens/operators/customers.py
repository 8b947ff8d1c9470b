"""Customer metrics, health score, segmentation and customer-level rollups.

The three per-customer summaries are aggregated before they are joined, so
each join matches one summary row per customer.  Aggregations combine
map-side, which keeps a very large account from concentrating raw rows in one
task.  Distinct counts over small domains (days, features, hubs) use
``collect_set`` so a single aggregate needs no ``Expand`` of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import (
    first_match, months_between_calendar, round_half_up, sorted_join,
)


def subscription_summary(subs: DataFrame) -> DataFrame:
    """Per customer: subscription counts, hubs, current and historical MRR, first
    and latest start, and sorted hub and tier lists.

    ``subs`` is staged subscriptions (one row per subscription id), so row
    counts equal distinct subscription counts.
    """
    rev = F.col("monthly_revenue")
    hubs = F.collect_set("hub")
    return subs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_if(F.col("is_active")).alias("active_subscriptions"),
        F.size(hubs).cast("bigint").alias("unique_hubs"),
        F.sum(F.when(F.col("is_active"), F.coalesce(rev, F.lit(0))).otherwise(F.lit(0))).cast("double").alias("current_mrr"),
        F.sum(rev).cast("double").alias("total_historical_mrr"),
        F.min("subscription_start_date").alias("first_subscription_date"),
        F.max("subscription_start_date").alias("latest_subscription_date"),
        sorted_join(hubs).alias("subscribed_hubs"),
        sorted_join(F.collect_set("tier")).alias("subscription_tiers"),
    )


def usage_summary(events: DataFrame) -> DataFrame:
    """Per customer: active days, events, usage totals, distinct features, mean
    session, activity span and sessions per engagement band."""
    level = F.col("engagement_level")
    return events.groupBy("customer_id").agg(
        F.size(F.collect_set("event_date")).cast("bigint").alias("total_active_days"),
        F.count(F.lit(1)).alias("total_events"),
        F.sum("session_duration_minutes").alias("total_session_minutes"),
        F.sum("pages_viewed").alias("total_pages_viewed"),
        F.sum("api_calls").alias("total_api_calls"),
        F.size(F.collect_set("feature_used")).cast("bigint").alias("unique_features_used"),
        F.avg("session_duration_minutes").alias("avg_session_duration"),
        F.min("event_date").alias("first_activity_date"),
        F.max("event_date").alias("last_activity_date"),
        F.count_if(level == "HIGH").alias("high_engagement_sessions"),
        F.count_if(level == "MEDIUM").alias("medium_engagement_sessions"),
        F.count_if(level == "LOW").alias("low_engagement_sessions"),
        F.count_if(level == "MINIMAL").alias("minimal_engagement_sessions"),
    )


def support_summary(tickets: DataFrame) -> DataFrame:
    """Per customer: ticket counts, resolved and HIGH-priority tickets, mean
    resolution time and satisfaction (NULL when unknown), support dates and
    satisfied / dissatisfied counts."""
    cat = F.col("satisfaction_category")
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_support_tickets"),
        F.count_if(F.col("resolved")).alias("resolved_tickets"),
        F.count_if(F.col("priority") == "HIGH").alias("high_priority_tickets"),
        F.avg("resolution_time_hours").alias("avg_resolution_time_hours"),
        F.avg("satisfaction_score").alias("avg_satisfaction_score"),
        F.min("interaction_date").alias("first_support_date"),
        F.max("interaction_date").alias("last_support_date"),
        F.count_if(cat == "SATISFIED").alias("satisfied_interactions"),
        F.count_if(cat == "DISSATISFIED").alias("dissatisfied_interactions"),
    )


def health_score(avg_minutes, features, satisfaction, active_subs, idle_days, has_usage):
    """Five-part customer health score capped at 100.

    Session length (up to 30), feature breadth (2 per feature, up to 20),
    satisfaction (10 per point), an active subscription (20) and activity in
    the last week (20).  A missing or non-positive input adds nothing.
    """
    part_minutes = F.when(avg_minutes > 0, F.least(F.lit(30.0), avg_minutes)).otherwise(0.0)
    part_features = F.when(features > 0, F.least(F.lit(20.0), 2.0 * features)).otherwise(0.0)
    part_satisfaction = F.when(satisfaction > 0, 10.0 * satisfaction).otherwise(0.0)
    part_active = F.when(active_subs > 0, 20.0).otherwise(0.0)
    part_recent = F.when(has_usage & (idle_days <= 7), 20.0).otherwise(0.0)
    total = part_minutes + part_features + part_satisfaction + part_active + part_recent
    return F.least(F.lit(100.0), total).cast("double")


def customer_metrics(customers: DataFrame, subs: DataFrame, events: DataFrame,
                     tickets: DataFrame, as_of: str) -> DataFrame:
    """Staged customers with their subscription, usage and support summaries.

    Counts, sums and means become 0 when a customer has none; dates and lists
    stay NULL.  Adds age in days, calendar months since the first
    subscription (0 without one), days since the last activity (999 without
    usage; negative for future-dated activity) and the health score.
    """
    run = F.to_date(F.lit(as_of))
    s = subscription_summary(subs)
    u = usage_summary(events)
    t = support_summary(tickets)
    base = customers.select("customer_id", "company_name", "industry", "company_size",
                            "country", "state", "signup_date")
    joined = base.join(s, "customer_id", "left").join(u, "customer_id", "left").join(t, "customer_id", "left")

    def zero(c, dtype="bigint"):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype)).cast(dtype).alias(c)

    idle = F.coalesce(F.datediff(run, F.col("last_activity_date")), F.lit(999))
    out = joined.select(
        "customer_id", "company_name", "industry", "company_size", "country", "state", "signup_date",
        zero("total_subscriptions"), zero("active_subscriptions"), zero("unique_hubs"),
        zero("current_mrr", "double"), zero("total_historical_mrr", "double"),
        "first_subscription_date", "subscribed_hubs",
        zero("total_active_days"), zero("unique_features_used"),
        zero("avg_session_duration", "double"), "last_activity_date",
        zero("total_support_tickets"), zero("avg_satisfaction_score", "double"),
        F.datediff(run, F.col("signup_date")).cast("int").alias("customer_age_days"),
        F.coalesce(months_between_calendar("first_subscription_date", run), F.lit(0))
        .cast("int").alias("months_since_first_subscription"),
        idle.cast("int").alias("days_since_last_activity"),
    )
    return out.withColumn("customer_health_score", health_score(
        F.col("avg_session_duration"), F.col("unique_features_used"),
        F.col("avg_satisfaction_score"), F.col("active_subscriptions"),
        F.col("days_since_last_activity"), F.col("last_activity_date").isNotNull(),
    ))


def customer_segment(mrr, health, idle):
    """Behavioural segment; the first matching rule wins."""
    return first_match(
        ((mrr >= 500) & (health >= 80), "CHAMPION"),
        ((mrr >= 200) & (health >= 70), "LOYAL"),
        ((health >= 80) & (idle <= 7), "POTENTIAL_LOYAL"),
        ((mrr >= 100) & (idle <= 30), "NEW_CUSTOMER"),
        ((health >= 50) & (idle <= 30), "PROMISING"),
        ((mrr > 0) & (idle > 30), "AT_RISK"),
        ((mrr > 0) & (health < 30), "CANNOT_LOSE"),
        ((mrr == 0) & (idle <= 90), "HIBERNATING"),
        otherwise="LOST",
    )


def estimated_ltv(mrr, months, health, historical):
    """Health-weighted lifetime value; past revenue for customers without MRR."""
    return F.when(
        mrr > 0, mrr * F.greatest(F.lit(1), months) * (health / 100.0) * 1.2
    ).otherwise(historical).cast("double")


def churn_risk(idle, health, satisfaction, tickets):
    """HIGH / MEDIUM / LOW churn risk from inactivity, health, satisfaction and tickets."""
    return first_match(
        ((idle > 90) | ((idle > 30) & (health < 40)) | (health < 30), "HIGH"),
        (((idle > 14) & (health < 60)) | ((satisfaction < 3) & (tickets > 5)), "MEDIUM"),
        otherwise="LOW",
    )


def churn_risk_basic(idle, health, satisfaction):
    """The three-level churn rule on inactivity, health and satisfaction alone."""
    return first_match(
        ((idle > 90) | ((idle > 30) & (health < 40)) | (health < 30), "HIGH"),
        (((idle > 14) & (health < 60)) | (satisfaction < 3), "MEDIUM"),
        otherwise="LOW",
    )


def dim_customers(metrics: DataFrame) -> DataFrame:
    """Customer dimension: metrics plus segment, estimated lifetime value and churn risk."""
    mrr, h = F.col("current_mrr"), F.col("customer_health_score")
    idle = F.col("days_since_last_activity")
    return metrics.select(
        "customer_id", "industry", "company_size", "country", "current_mrr",
        "total_historical_mrr", "customer_health_score", "days_since_last_activity",
        "months_since_first_subscription",
        customer_segment(mrr, h, idle).alias("customer_segment"),
        estimated_ltv(mrr, F.col("months_since_first_subscription"), h,
                      F.col("total_historical_mrr")).alias("estimated_ltv"),
        churn_risk(idle, h, F.col("avg_satisfaction_score"),
                   F.col("total_support_tickets")).alias("churn_risk"),
    )


def churn_risk_basic_table(metrics: DataFrame) -> DataFrame:
    """Per customer: the basic churn-risk rule applied to customer metrics."""
    return metrics.select(
        "customer_id",
        churn_risk_basic(F.col("days_since_last_activity"), F.col("customer_health_score"),
                         F.col("avg_satisfaction_score")).alias("churn_risk"),
    )


SEGMENT_ACTIONS = {
    # Recommended action per behavioural segment; other segments are monitored.
    "CHAMPION": "referral_and_upsell",
    "LOYAL": "maintain",
    "AT_RISK": "intervene",
    "CANNOT_LOSE": "priority_retention",
    "NEW_CUSTOMER": "onboarding",
}


def segment_analysis(dim: DataFrame) -> DataFrame:
    """Per segment: size, revenue, value, health, inactivity, risk, shares of
    customers / revenue / risk (2 decimals) and a recommended action.

    Company totals come from a one-row aggregate of the (at most nine)
    segment rows, so no window spans the customer table.
    """
    seg = dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("current_mrr").alias("total_mrr"),
        F.avg("current_mrr").alias("avg_mrr"),
        F.avg("estimated_ltv").alias("avg_ltv"),
        F.avg("customer_health_score").alias("avg_health_score"),
        F.avg("days_since_last_activity").cast("double").alias("avg_days_inactive"),
        F.count_if(F.col("churn_risk") == "HIGH").alias("high_risk_customers"),
    )
    totals = seg.agg(F.sum("customer_count").alias("_all_customers"),
                     F.sum("total_mrr").alias("_all_mrr"))
    action = F.col("customer_segment")
    action_expr = first_match(*[(action == k, v) for k, v in SEGMENT_ACTIONS.items()],
                              otherwise="monitor")
    out = seg.crossJoin(F.broadcast(totals))
    return out.select(
        "customer_segment", "customer_count", "total_mrr", "avg_mrr", "avg_ltv",
        "avg_health_score", "avg_days_inactive", "high_risk_customers",
        round_half_up(100.0 * F.col("customer_count") / F.col("_all_customers"), 2).alias("pct_of_customers"),
        F.when(F.col("_all_mrr") != 0,
               round_half_up(100.0 * F.col("total_mrr") / F.col("_all_mrr"), 2)).alias("pct_of_revenue"),
        round_half_up(100.0 * F.col("high_risk_customers") / F.col("customer_count"), 2).alias("pct_high_risk"),
        action_expr.alias("recommended_action"),
    ).orderBy(F.col("total_mrr").desc_nulls_last(), "customer_segment")


def customer_kpis(dim: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Headline customer figures per group (default: country; NULL is a group)."""
    by = ["country"] if by is None else by
    return dim.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_health_score").alias("avg_health_score"),
        F.avg("estimated_ltv").alias("avg_estimated_ltv"),
        F.avg("current_mrr").alias("avg_mrr"),
        F.avg("months_since_first_subscription").cast("double").alias("avg_tenure_months"),
        F.sum("current_mrr").alias("total_mrr"),
        (100.0 * F.avg((F.col("churn_risk") == "HIGH").cast("double"))).alias("pct_high_risk"),
        (100.0 * F.avg((F.col("customer_segment") == "CHAMPION").cast("double"))).alias("pct_champion"),
    )


def segment_distribution(dim: DataFrame) -> DataFrame:
    """Customers and their share (a fraction) in each segment."""
    seg = dim.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = seg.agg(F.sum("customers").alias("_all"))
    return seg.crossJoin(F.broadcast(total)).select(
        "customer_segment", "customers", (F.col("customers") / F.col("_all")).alias("share"))


def segment_rollup(dim: DataFrame) -> DataFrame:
    """Per segment: count, total MRR, mean estimated value and high-risk count."""
    return dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("current_mrr").alias("total_mrr"),
        F.avg("estimated_ltv").alias("avg_ltv"),
        F.count_if(F.col("churn_risk") == "HIGH").alias("high_risk_count"),
    )


def filter_equals(df: DataFrame, **equals) -> DataFrame:
    """Keep rows equal to every given value; 'All', None or an absent column means no filter."""
    cond = F.lit(True)
    for column, value in equals.items():
        if value is None or value == "All" or column not in df.columns:
            continue
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def customer_filter(dim: DataFrame, customer_segment="All", country="All", churn_risk="All") -> DataFrame:
    """The customer dimension filtered by segment, country and churn risk."""
    kept = filter_equals(dim, customer_segment=customer_segment, country=country, churn_risk=churn_risk)
    return kept.select("customer_id", "customer_segment", "country", "churn_risk",
                       "current_mrr", "customer_health_score")


def segment_value_matrix(dim: DataFrame, ltv: DataFrame) -> DataFrame:
    """Customers and MRR by behavioural segment crossed with lifetime-value segment."""
    joined = dim.select("customer_id", "customer_segment", "current_mrr").join(
        ltv.select("customer_id", "ltv_segment", "predicted_ltv"), "customer_id", "inner")
    return joined.groupBy("customer_segment", "ltv_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("current_mrr").alias("total_mrr"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"),
    )
