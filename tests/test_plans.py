"""Physical-plan checks: built-in expressions only, no pairing of subscriptions with days, pushed filters."""

from frames import data_dir
from revlens.plans import analysis_jobs as A
from revlens.plans import customer_jobs as C
from revlens.plans import revenue_jobs as R
from revlens.streaming import usage_merge


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_fact_has_no_nested_loop_or_cartesian_join(spark):
    plan = _plan(R.fact_subscription_metrics(spark, data_dir("odd")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_jobs_use_no_python_udfs(spark):
    root = data_dir("odd")
    for job in (C.dim_customers, C.segment_analysis, R.fact_subscription_metrics, A.fact_customer_ltv,
                A.fact_pricing_optimization, A.executive_summary, A.data_quality_metrics, A.ltv_distribution,
                A.funnel_by_country, A.revenue_projection, A.active_customer_periods, A.subscription_cohorts):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_staging_filters_reach_the_scan(spark):
    plan = _plan(C.stage_subscriptions(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(subscription_id), IsNotNull(customer_id), IsNotNull(subscription_start_date)]" in plan


def test_segment_migration_computes_the_states_once(spark):
    plan = _plan(C.segment_migration(spark, data_dir("odd")))
    assert len([line for line in plan.split("\n") if "FileScan" in line and "satisfaction_score" in line]) == 1


def test_usage_merge_shuffles_a_customers_changes_once(spark):
    day = "customer_id string, event_date date"
    fresh = spark.createDataFrame([], f"{day}, feature_used string, session_duration_minutes double, pages_viewed bigint, api_calls bigint")
    state = spark.createDataFrame([], usage_merge.STATE)
    plan = _plan(usage_merge.merge_days(state, usage_merge.daily_changes(fresh, spark.createDataFrame([], day))))
    assert plan.count("Exchange ") == 3  # sessions by feature and day, changes by customer, the stored rows


def test_projection_is_pruned_at_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(R.dim_products(spark, data_dir("odd")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "payment_method" not in schema and "created_at" not in schema and "updated_at" not in schema
    assert "monthly_revenue" in schema
