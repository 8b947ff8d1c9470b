"""Results worked out by hand from small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from revlens.operators import customers, daily
from revlens.plans import inputs, ops_jobs, revenue_jobs
from revlens.operators.staging import stage_usage
from revlens.operators.validation import Check
from revlens.sources.tables import conform
from revlens.sources.usage_export import parse_usage

AS_OF = "2024-12-30"
SUBS = ("subscription_id string, customer_id string, hub string, tier string, monthly_revenue double, "
        "is_active boolean, subscription_start_date date, subscription_end_date date")
EVENTS = ("event_id string, customer_id string, event_date date, session_duration_minutes double, pages_viewed long, "
          "api_calls long, feature_used string, engagement_level string")
TICKETS = ("customer_id string, interaction_date date, priority string, resolved boolean, resolution_time_hours double, "
           "satisfaction_score double, satisfaction_category string")
CUSTOMERS = ("customer_id string, company_name string, industry string, company_size string, country string, state string, "
             "signup_date date, email string")


def d(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark):
    subs = [("s1", "a", "crm", "starter", 100, True, d("2024-06-15"), None), ("s2", "a", "cms", "starter", None, True, d("2024-10-01"), None),
            ("s3", "a", "crm", "professional", 50, False, d("2024-01-10"), d("2024-03-10")), ("s4", "b", None, None, None, True, d("2024-12-01"), None),
            ("s5", "c", "crm", "starter", -5, None, d("2024-05-01"), d("2024-04-01"))]
    events = [("e1", "a", d("2024-12-28"), 20.0, 10, 100, "reports", "HIGH"), ("e2", "a", d("2024-12-20"), 40.0, 30, 300, None, "HIGH"),
              ("e3", "c", d("2025-01-02"), -1.0, -1, None, "reports", "LOW")]
    tickets = [("a", d("2024-11-01"), "HIGH", True, 2.0, 4.0, "SATISFIED"), ("a", d("2024-11-02"), "LOW", False, None, None, "DISSATISFIED"),
               ("b", d("2024-11-02"), "LOW", False, None, 2.0, "DISSATISFIED")]
    people = [("a", "A", "IT", "SMB", "FRANCE", None, d("2024-12-20"), "a@example.com"), ("b", "B", "IT", "SMB", None, None, None, ""),
              ("n", "N", "IT", "SMB", "", None, d("2024-12-29"), None)]
    subs = [(*row[:4], None if row[4] is None else float(row[4]), *row[5:]) for row in subs]
    staged = [spark.createDataFrame(rows, schema) for rows, schema in ((people, CUSTOMERS), (subs, SUBS), (events, EVENTS), (tickets, TICKETS))]
    staged[1] = staged[1].withColumn("monthly_revenue", F.col("monthly_revenue").cast("decimal(18,2)"))
    return staged


def by(df, key="customer_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_subscriptions_without_a_price_add_nothing(tables):
    got = by(customers.subscription_summary(tables[1]))
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["total_subscriptions"], a["active_subscriptions"], a["unique_hubs"], a["current_mrr"], a["total_historical_mrr"]) == (3, 2, 2, 100, 150)
    assert (a["first_subscription_date"], a["latest_subscription_date"]) == (d("2024-01-10"), d("2024-10-01"))
    assert (a["subscribed_hubs"], a["subscription_tiers"]) == ("cms, crm", "professional, starter")
    assert (b["current_mrr"], b["total_historical_mrr"], b["subscribed_hubs"], b["active_subscriptions"]) == (0, None, None, 1)
    assert (c["current_mrr"], c["total_historical_mrr"], c["active_subscriptions"]) == (0, -5, 0)


def test_customer_metrics(tables):
    got = by(customers.customer_metrics(*tables, AS_OF))
    a, b, n = got["a"], got["b"], got["n"]
    assert (a["customer_age_days"], a["months_since_first_subscription"], a["days_since_last_activity"]) == (10, 11, 2)
    assert (a["avg_session_duration"], a["unique_features_used"], a["avg_satisfaction_score"], a["total_support_tickets"]) == (30, 1, 4, 2)
    assert a["customer_health_score"] == 100  # 30 + 2 + 40 + 20 + 20, capped
    assert (b["current_mrr"], b["total_historical_mrr"], b["customer_age_days"], b["customer_health_score"]) == (0, 0, None, 40)
    assert (n["days_since_last_activity"], n["months_since_first_subscription"], n["customer_health_score"]) == (999, 0, 0)


@pytest.mark.parametrize("sf", ["odd", "sf0.01", "sf0.1"])
def test_waterfall_balances_and_ends_with_the_run_date(spark, sf):
    root = data_dir(sf)
    rows = revenue_jobs.mrr_waterfall(spark, root).collect()
    assert rows and all(r.starting_mrr + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr == pytest.approx(r.ending_mrr, abs=1e-6) for r in rows)
    subs = inputs.subscriptions(spark, root, AS_OF)
    open_ended = subs.withColumn("subscription_end_date", F.when(F.col("subscription_end_date") <= AS_OF, F.col("subscription_end_date")))
    assert sorted(map(str, daily.mrr_waterfall(open_ended, AS_OF).collect())) == sorted(map(str, daily.mrr_waterfall(subs, AS_OF).collect()))


def test_usage_export_without_stages_holds_paying_plans(spark):
    raw = spark.createDataFrame([("a", "CRM ", "x", "1,5", "2", None, None, None), ("a", "CRM ", "x", " 3 ", "2", True, None, None)],
                                "customer_id string, hub string, tier string, monthly_recurring_revenue string, months_active string, churned boolean, country string, state string")
    loaded = conform(raw, "usage_data")
    assert {r.stage for r in loaded.collect()} == {"Paid"}
    assert sorted((r.ltv is None, r.ltv, r.hub) for r in stage_usage(parse_usage(loaded)).collect()) == [(False, 6.0, "CRM "), (True, None, "CRM ")]


def test_one_broken_check_leaves_the_others(spark, tmp_path):
    table = spark.createDataFrame([(1,), (1,), (None,)], "a int").repartition(3)
    checks = [Check("a", "not_null"), Check("missing", "not_null"), Check("a", "unique")]
    got = ops_jobs.run_declared_tests(spark, {"t": (table, checks)}, str(tmp_path / "failures")).collect()
    assert {(r.column_name, r.test, r.failures, r.status) for r in got} == {
        ("a", "not_null", 1, "fail"), ("missing", "not_null", None, "error"), ("a", "unique", 1, "fail")}


def test_latest_fact_day_may_lie_long_before_the_run_date(spark):
    dims = {name: "x" for name in daily.FACT_DIMS}
    rows = [("a", d("2023-02-01"), d("2023-06-10"), 10.0), ("b", d("2023-05-01"), None, -3.0)]
    groups = spark.createDataFrame(rows, "customer_id string, start date, end date, monthly_revenue double").withColumns(
        {name: F.lit(value) for name, value in dims.items()})
    fact = daily.fact_subscription_metrics(groups, AS_OF)
    assert daily.last_fact_day(groups, AS_OF) == fact.agg(F.max("metric_date")).first()[0] == d("2023-06-09")
