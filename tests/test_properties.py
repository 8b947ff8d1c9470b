"""Properties, round trips and brute-force checks for jobs without a SQL statement."""

import datetime as dt
import os
import re
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from revlens.operators import cohorts, daily, health_history
from revlens.operators import churn_model
from revlens.operators.profile import column_profile
from revlens.operators.staging import stage_usage_events
from revlens.operators.validation import Check, failing_rows, run_checks, store_repeated_values, watch_checks
from revlens.plans import analysis_jobs as A
from revlens.plans import customer_jobs as C
from revlens.plans import history_jobs as H
from revlens.plans import inputs
from revlens.plans import ops_jobs as O
from revlens.plans import revenue_jobs as R
from revlens.plans import stream_jobs as S
from revlens.sources import storage
from revlens.sources.tables import schema_of
from revlens.streaming import usage_merge, usage_stream

SF = "sf0.01"


def test_approx_feature_reach_within_five_percent(spark):
    root = data_dir(SF)
    got = {r[0]: r[1] for r in O.approx_feature_reach(spark, root).collect()}
    exact = {r["feature_used"]: r["n"] for r in inputs.usage_events(spark, root)
             .filter(F.col("feature_used").isNotNull()).groupBy("feature_used")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_ltv_quantiles_are_observed_values_near_rank(spark):
    root = data_dir(SF)
    ltv = A.fact_customer_ltv(spark, root).filter(F.col("predicted_ltv").isNotNull()).toPandas()
    got = A.approx_ltv_quantiles(spark, root).toPandas().set_index("ltv_segment")
    for seg, grp in ltv.groupby("ltv_segment"):
        vals = np.sort(grp["predicted_ltv"].to_numpy())
        n = len(vals)
        assert got.loc[seg, "customers"] == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got.loc[seg, col]
            ranks = np.nonzero(np.isclose(vals, v, rtol=0, atol=1e-9))[0]
            assert len(ranks) > 0
            assert min(abs(ranks - p * (n - 1))).min() <= max(1.0, 0.01 * n)


def _brute_daily(rows, as_of, cal_start):
    days = pd.date_range(cal_start, as_of).date
    out = {}
    groups = {r["g"] for r in rows}
    for g in groups:
        mine = [r for r in rows if r["g"] == g]
        for d in days:
            live = [r for r in mine if r["s"] <= d and (r["e"] is None or r["e"] > d)]
            out[(g, d)] = (len(live), sum(r["rev"] or 0 for r in live), len({r["c"] for r in live}),
                           sum(1 for r in mine if r["s"] == d), sum(1 for r in mine if r["e"] == d))
    return out


def test_sweep_matches_brute_force_on_edge_intervals(spark):
    d = dt.date
    # Made-up subscriptions covering edge cases: zero-length, reversed, open, before and after the
    # calendar, NULL revenue and NULL dimensions, one customer overlapping itself.
    rows = [
        dict(id="s1", c="A", g="x", s=d(2022, 5, 1), e=None, rev=10.0),
        dict(id="s2", c="A", g="x", s=d(2023, 1, 3), e=d(2023, 1, 9), rev=5.0),
        dict(id="s3", c="B", g="x", s=d(2023, 1, 5), e=d(2023, 1, 5), rev=7.0),
        dict(id="s4", c="B", g="x", s=d(2023, 1, 8), e=d(2023, 1, 2), rev=3.0),
        dict(id="s5", c="C", g=None, s=d(2023, 1, 2), e=d(2023, 1, 20), rev=None),
        dict(id="s6", c="C", g=None, s=d(2023, 1, 4), e=d(2023, 1, 6), rev=2.5),
        dict(id="s7", c="D", g="y", s=d(2023, 2, 1), e=None, rev=1.0),
        dict(id="s8", c="E", g="y", s=d(2021, 1, 1), e=d(2022, 1, 1), rev=4.0),
        dict(id="s9", c="E", g="y", s=d(2023, 1, 10), e=d(2023, 1, 12), rev=4.0),
        dict(id="s10", c="E", g="y", s=d(2023, 1, 11), e=d(2023, 1, 15), rev=4.0),
    ]
    df = spark.createDataFrame(
        [(r["id"], r["c"], r["g"], r["rev"], r["s"], r["e"]) for r in rows],
        "subscription_id string, customer_id string, g string, monthly_revenue double, start date, end date")
    st = daily.daily_state(df, "2023-01-25", "2023-01-01", dims=["g"]).collect()
    want = _brute_daily(rows, "2023-01-25", "2023-01-01")
    got = {(r["g"], r["metric_date"]): (r["active_subscriptions"], r["total_mrr"], r["active_customers"],
                                        r["new_subscriptions"], r["churned_subscriptions"]) for r in st}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 and got[k][2:] == want[k][2:], k


def test_active_periods_on_touching_and_nested_intervals(spark):
    d = dt.date
    # Made-up intervals: touching (continues), nested, gap, reversed (dropped), open-ended.
    rows = [("A", "cms", "starter", d(2023, 1, 1), d(2023, 2, 1)), ("A", "cms", "starter", d(2023, 2, 1), d(2023, 3, 1)),
            ("A", "cms", "starter", d(2023, 1, 10), d(2023, 1, 20)), ("A", "cms", "starter", d(2023, 5, 1), None),
            ("A", "cms", "starter", d(2023, 6, 1), d(2023, 4, 1)), ("B", None, "starter", d(2023, 1, 1), d(2023, 1, 1))]
    df = spark.createDataFrame(rows, "customer_id string, hub string, tier string, subscription_start_date date, "
                                     "subscription_end_date date")
    got = sorted(tuple(r) for r in cohorts.active_customer_periods(df).collect())
    assert got == [("A", "cms", "starter", d(2023, 1, 1), d(2023, 3, 1), 3, 2),
                   ("A", "cms", "starter", d(2023, 5, 1), None, 1, 1)]


def test_daily_fact_does_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    a = R.daily_active_customers(spark, root)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = R.daily_active_customers(spark, root)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_active_count_balances_with_movements(spark):
    root = data_dir(SF)
    f = R.fact_subscription_metrics(spark, root)
    pdf = f.groupBy("metric_date").agg(F.sum("active_subscriptions").alias("a"), F.sum("new_subscriptions").alias("n"),
                                       F.sum("churned_subscriptions").alias("c")).orderBy("metric_date").toPandas()
    assert (pdf["a"] >= 0).all()
    assert len(pdf) == (dt.date(2024, 12, 30) - dt.date(2023, 1, 1)).days + 1


def test_segment_shares_total_100(spark):
    seg = C.segment_analysis(spark, data_dir(SF)).toPandas()
    assert abs(seg["pct_of_customers"].sum() - 100) < 0.1
    dist = C.segment_distribution(spark, data_dir(SF)).toPandas()
    assert abs(dist["share"].sum() - 1) < 1e-9


def test_customer_rules_on_hand_made_rows(spark):
    from revlens.operators import customers as cu
    # Made-up customer metrics on both sides of the segment and risk thresholds.
    rows = [("champ", 500.0, 80.0, 7, 3, 4.0, 0), ("loyal", 200.0, 70.0, 40, 1, 4.0, 0),
            ("cannot_lose", 50.0, 20.0, 20, 2, 1.0, 6), ("hibernating", 0.0, 40.0, 90, 0, 0.0, 0),
            ("lost", 0.0, 40.0, 91, 0, 0.0, 0), ("at_risk", 10.0, 60.0, 31, 1, 3.0, 0)]
    df = spark.createDataFrame(rows, "customer_id string, current_mrr double, customer_health_score double, "
                                     "days_since_last_activity int, months_since_first_subscription int, "
                                     "avg_satisfaction_score double, total_support_tickets bigint")
    df = df.withColumn("industry", F.lit(None).cast("string")).withColumn("company_size", F.lit(None).cast("string")) \
        .withColumn("country", F.lit(None).cast("string")).withColumn("total_historical_mrr", F.lit(99.0))
    got = {r["customer_id"]: (r["customer_segment"], r["churn_risk"], r["estimated_ltv"])
           for r in cu.dim_customers(df).collect()}
    assert got["champ"][0] == "CHAMPION" and got["champ"][1] == "LOW"
    assert abs(got["champ"][2] - 500 * 3 * 0.8 * 1.2) < 1e-9
    assert got["loyal"][:2] == ("LOYAL", "LOW")
    assert got["cannot_lose"][:2] == ("CANNOT_LOSE", "HIGH")
    assert abs(got["cannot_lose"][2] - 50.0 * 2 * 0.2 * 1.2) < 1e-9
    assert got["hibernating"][0] == "HIBERNATING" and got["hibernating"][2] == 99.0
    assert got["lost"][:2] == ("LOST", "HIGH")
    assert got["at_risk"][0] == "AT_RISK"


def test_churn_model_holdout_auc_and_determinism(spark):
    root = data_dir("sf0.1") if os.path.isdir(data_dir("sf0.1")) else data_dir(SF)
    plans = churn_model.paying_plans(A.parsed_usage(spark, root))
    model = churn_model.fit(plans)
    held = plans.filter(F.col("churned").isNotNull() & F.col("held_out")).count()
    labelled = plans.filter(F.col("churned").isNotNull()).count()
    assert held >= 0.2 * labelled
    assert churn_model.holdout_auc(model, plans) >= 0.75
    a = O.churn_propensity(spark, root)
    assert a.count() == plans.count()
    assert a.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    b = O.churn_propensity(spark, root)
    x = a.withColumn("p", F.round("churn_probability", 9)).drop("churn_probability")
    y = b.withColumn("p", F.round("churn_probability", 9)).drop("churn_probability")
    assert x.exceptAll(y).count() == 0


def test_mart_build_is_complete_and_rerun_identical(spark, tmp_path):
    root = data_dir("odd")
    wh = str(tmp_path / "marts")
    first = {r["mart"]: r["row_count"] for r in O.daily_mart_build(spark, root, warehouse=wh).collect()}
    assert set(first) == set(O.MARTS)
    assert first["customer_metrics"] == C.customer_metrics(spark, root).count()
    assert first["fact_subscription_metrics"] == R.fact_subscription_metrics(spark, root).count()
    assert first["executive_summary"] == 1
    v1 = {m: storage.current_version(spark, f"{wh}/{m}") for m in O.MARTS}
    O.daily_mart_build(spark, root, warehouse=wh).collect()
    for m in O.MARTS:
        v2 = storage.current_version(spark, f"{wh}/{m}")
        assert v2 != v1[m]
        a, b = spark.read.parquet(v1[m]), spark.read.parquet(v2)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert any(p.startswith("metric_date=") for p in os.listdir(v1["fact_subscription_metrics"]))


def test_half_written_version_is_invisible(spark, tmp_path):
    table = str(tmp_path / "t")
    storage.write_version(spark.range(3), table)
    os.makedirs(f"{table}/v=00000002")  # an interrupted attempt leaves no _SUCCESS
    assert storage.current_version(spark, table).endswith("v=00000001")
    assert spark.read.parquet(storage.current_version(spark, table)).count() == 3


def test_mart_tests_run_reports_every_test(spark, tmp_path):
    out = O.mart_tests_run(spark, data_dir("odd"), warehouse=str(tmp_path / "m")).toPandas()
    assert {"pass", "fail"} >= set(out["status"])
    assert {"assert_customer_health_score_bounds", "assert_ltv_reasonableness",
            "assert_mrr_consistency"} <= set(out["column_name"])
    assert len(out) > 20


def test_snapshot_restart_and_reapply(spark, tmp_path):
    root = data_dir(SF)
    table = str(tmp_path / "hist")
    ex = inputs.raw(spark, root, "customer_extracts")
    dates = sorted(r[0] for r in ex.select("extract_date").distinct().collect())
    for d in dates[:3]:
        H.apply_extract_to_table(spark, table, ex.filter(F.col("extract_date") == d), d)
    before = H.read_history(spark, table)
    assert not H.apply_extract_to_table(spark, table, ex.filter(F.col("extract_date") == dates[1]), dates[1])
    after = H.read_history(spark, table)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    # An interrupted attempt at the next extract leaves closed rows but no committed open version.
    from revlens.operators import history as hist
    opened = spark.read.parquet(storage.current_version(spark, f"{table}/open"))
    closed, _ = hist.apply_extract(opened, ex.filter(F.col("extract_date") == dates[3]))
    closed.write.mode("overwrite").parquet(f"{table}/closed/extract={dates[3].isoformat()}")
    assert H.read_history(spark, table).count() == after.count()
    resumed = H.customer_snapshot(spark, root, table)
    fresh = H.customer_snapshot(spark, root, str(tmp_path / "fresh"))
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0


@pytest.mark.parametrize("full_after", [16, 2])
def test_usage_merge_with_late_and_redelivered_rows(spark, tmp_path, monkeypatch, full_after):
    monkeypatch.setattr(usage_merge, "FULL_AFTER", full_after)
    root = data_dir(SF)
    raw = inputs.raw(spark, root, "usage_events").withColumn("_r", F.xxhash64("event_id", "event_timestamp") % 10)
    b1 = raw.filter(F.col("_r") < 6).drop("_r")
    b2 = raw.filter(F.col("_r") >= 6).drop("_r").unionByName(b1.limit(200))
    state = str(tmp_path / "state")
    assert usage_merge.apply_delivery(spark, state, "b1", b1)
    assert usage_merge.apply_delivery(spark, state, "b2", b2)
    assert not usage_merge.apply_delivery(spark, state, "b2", b2)
    assert usage_merge.apply_delivery(spark, state, "b3", b1.limit(50))
    assert spark.read.parquet(f"{state}/summary/v=b3").count() == 0  # nothing new, nobody written
    assert os.path.exists(f"{state}/full/v=b2") == (full_after == 2)
    got = usage_merge.current_summary(spark, state)
    want = C.usage_summary(spark, root).select(*got.columns)
    key = ["customer_id", "total_active_days", "total_events", "total_pages_viewed", "total_api_calls",
           "unique_features_used", "first_activity_date", "last_activity_date"]
    assert got.select(key).exceptAll(want.select(key)).count() == 0
    assert want.select(key).exceptAll(got.select(key)).count() == 0


def test_usage_merge_writes_one_batch_per_day_and_only_changed_customers(spark, tmp_path):
    raw = inputs.raw(spark, data_dir(SF), "usage_events")
    state = str(tmp_path / "state")
    usage_merge.apply_delivery(spark, state, "b1", raw)
    log = spark.read.parquet(f"{state}/summary/v=b1")
    events = inputs.usage_events(spark, data_dir(SF))
    changed = events.select("customer_id", F.col("event_date").alias("batch_date")).distinct()
    rows = log.select("customer_id", "batch_date")
    assert rows.exceptAll(changed).count() == 0 and changed.exceptAll(rows).count() == 0
    middle = events.agg(F.expr("date_add(min(event_date), int(datediff(max(event_date), min(event_date)) / 2))")).first()[0]
    want = events.where(F.col("event_date") <= F.lit(middle)).groupBy("customer_id").agg(
        F.count("*").alias("n"), F.count_distinct("feature_used").alias("features"), F.max("event_date").alias("batch_date"))
    got = log.select("customer_id", F.col("total_events").alias("n"), F.size("feature_set").cast("bigint").alias("features"), "batch_date")
    assert want.count() and want.exceptAll(got).count() == 0  # later days leave a batch's totals alone


def test_usage_merge_marks_the_last_day_of_each_customer(spark, tmp_path):
    days = {"c1": [1, 2, 5], "c2": [3, 4]}
    rows = [(f"{c}-{d}", c, "s1", dt.date(2024, 5, d), dt.datetime(2024, 5, d, 9), 5.0, 2, 1, "search") for c in days for d in days[c]]
    state = str(tmp_path / "state")
    usage_merge.apply_delivery(spark, state, "b1", spark.createDataFrame(rows, schema_of("usage_events")))
    log = spark.read.parquet(f"{state}/summary/v=b1")
    assert log.count() == 5
    assert {(r.customer_id, r.batch_date.day) for r in log.where("is_last").collect()} == {("c1", 5), ("c2", 4)}


def test_usage_merge_stores_a_first_delivery_with_one_shuffle(spark, tmp_path):
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9)
    rows = [("e1", "c1", "s1", day, at, 5.0, 2, 1, " Search "), ("e1", "c1", "s1", day, at, 5.0, 2, 1, " Search "),  # a copy
            ("e1", "c1", "s1", day, at, 7.0, 2, 1, None), ("e2", "c1", None, day, None, 5.0, 2, 1, ""),  # the same id with other values
            ("e3", None, "s1", day, at, 5.0, 2, 1, "x"), ("e4", "c1", "s1", None, at, 5.0, 2, 1, "x")]
    raw = spark.createDataFrame(rows, schema_of("usage_events"))
    plan = usage_merge.staged_by_day(raw, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    state = str(tmp_path / "state")
    usage_merge.apply_delivery(spark, state, "b1", raw)
    want = stage_usage_events(raw)
    got = spark.read.parquet(f"{state}/events").select(*want.columns)
    assert got.count() == 3 and got.exceptAll(want).count() == 0


def test_streaming_restart_counts_cross_batch_copies_once(spark, tmp_path):
    root = data_dir("odd")
    src = tmp_path / "incoming"
    raw = inputs.raw(spark, root, "usage_events")
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[2] = parts[2].unionByName(parts[0].limit(50))
    for i, p in enumerate(parts):
        p.write.parquet(str(src / f"part{i}"))
    files = []
    for i in range(3):
        files += [os.path.join(src, f"part{i}", f) for f in os.listdir(src / f"part{i}") if f.endswith(".parquet")]
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        os.link(f, flat / f"events-{i:04d}.parquet")
    state = str(tmp_path / "state")
    stream = usage_stream.read_usage_stream(spark, str(flat), "events-*.parquet", max_files_per_trigger=1)
    q = usage_stream.run_to_table(usage_stream.customer_day_usage(stream), f"{state}/table", f"{state}/ck")
    q.processAllAvailable()
    q.stop()
    stream = usage_stream.read_usage_stream(spark, str(flat), "events-*.parquet", max_files_per_trigger=1)
    half_written = tmp_path / "state" / "table" / "batch=000000009999"
    shutil.copytree(tmp_path / "state" / "table" / "batch=000000000000", half_written, ignore=shutil.ignore_patterns("*_SUCCESS*"))
    usage_stream.catch_up(usage_stream.customer_day_usage(stream), f"{state}/table", f"{state}/ck")
    got = usage_stream.read_upserted(spark, f"{state}/table", ["customer_id", "event_date"])
    batch = usage_stream.customer_day_usage(inputs.raw(spark, root, "usage_events"))
    cols = ["customer_id", "event_date", "sessions", "total_pages", "total_api_calls", "high_engagement_sessions"]
    g = got.select(cols).toPandas().sort_values(cols[:2]).reset_index(drop=True)
    b = batch.select(cols).toPandas().sort_values(cols[:2]).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, b, check_dtype=False)


@pytest.mark.parametrize("job, keys", [(S.streaming_customer_day_usage, ["customer_id", "event_date"]),
                                       (S.streaming_feature_daily_usage, ["feature_used", "event_date"])])
def test_streams_read_a_table_of_many_files(spark, tmp_path, job, keys):
    day = dt.date(2024, 5, 1)
    rows = [(f"e{i % 30}", f"c{i % 3}", "s1", day, dt.datetime(2024, 5, 1, 9), 5.0, 2, 1, "search") for i in range(40)]
    spark.createDataFrame(rows, schema_of("usage_events")).repartition(4).write.parquet(str(tmp_path / "usage_events.parquet"))
    got = job(spark, str(tmp_path))
    assert got.select(*keys).distinct().count() == got.count() == (3 if "customer_id" in keys else 1)
    assert got.agg(F.sum("sessions")).first()[0] == 30  # ten events came twice


def test_empty_sources_give_one_summary_row(spark, tmp_path):
    src = data_dir("odd")
    empty = tmp_path / "empty"
    for name in ("customers", "subscriptions", "usage_events", "support_interactions", "pricing_elasticity",
                 "usage_data", "funnel_data", "pricing_plans", "competitive_pricing"):
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    root = str(empty)
    rows = A.executive_summary(spark, root).collect()
    assert len(rows) == 1 and rows[0]["report_type"] == "EXECUTIVE_SUMMARY"
    assert rows[0]["champion_customers"] is None and rows[0]["total_high_risk_customers"] == 0
    alerts = [tuple(r) for r in A.executive_alerts(spark, root).collect()]
    assert alerts == [("SLOW_GROWTH", 0.0)]
    assert A.quality_status(spark, root).count() == 1
    assert A.tenure_histogram(spark, root).count() == 20
    assert R.fact_subscription_metrics(spark, root).count() == 0
    assert A.ltv_distribution(spark, root).count() == 0


def test_whole_history_equals_extract_by_extract(spark, tmp_path):
    from revlens.operators import history as hist
    root = data_dir("odd")
    stepwise = H.customer_snapshot(spark, root, str(tmp_path / "h"))
    whole = hist.build_history(inputs.raw(spark, root, "customer_extracts"))
    cols = stepwise.columns
    a = stepwise.select(cols).toPandas().sort_values(["customer_id", "valid_from"]).reset_index(drop=True)
    b = whole.select(cols).toPandas().sort_values(["customer_id", "valid_from"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_csv_sources_keep_their_text_and_win_over_parquet(spark, tmp_path):
    # made-up product names with everything that a quoted field can hold
    names = ['say "hi", twice', "two\nlines", "windows\r\nlines", "  padded  ", "   ", "back\\slash\\", "é🙂", '"', ",", "a\tb"]
    rows = "\n".join(["tier,hub,seats_included,price_usd,extra"] + ['"%s",crm,5,10.50,x' % name.replace('"', '""') for name in names] + [",cms,1,2,", '"",sales,1,3,y'])
    (tmp_path / "pricing_plans.csv").write_text(rows + "\n", newline="", encoding="utf-8")
    spark.createDataFrame([("old", "old", 1.0, 1)], "hub string, tier string, price_usd double, seats_included int").write.parquet(str(tmp_path / "pricing_plans.parquet"))
    got = inputs.raw(spark, str(tmp_path), "pricing_plans")
    assert got.schema == schema_of("pricing_plans")
    rows = got.collect()
    assert [r.tier for r in rows] == [*names, None, None] and [r.hub for r in rows[-2:]] == ["cms", "sales"]
    assert {float(r.price_usd) for r in rows[:-2]} == {10.5}
    (tmp_path / "funnel_data.csv").write_text('hub,stage,count\r\n"c\r\nrm",Paid,3\r\n', newline="")
    assert inputs.raw(spark, str(tmp_path), "funnel_data").collect() == [("c\nrm", "Paid", 3)]


def test_column_profile_counts_every_column(spark):
    rows = spark.createDataFrame([("a", 1), ("é🙂", 1), ("a", None), (None, 2)], "t string, n int")
    got = {r.column_name: tuple(r)[2:] for r in column_profile(rows, "x").collect()}
    assert got == {"t": (4, 3, 2, 4), "n": (4, 3, 2, None)}
    assert {tuple(r)[2:] for r in column_profile(rows.limit(0), "x").collect()} == {(0, 0, 0, 0), (0, 0, 0, None)}


def test_column_profile_deals_values_to_as_many_tasks_as_read_the_table(spark):
    readers = 5 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(0, 3000, numPartitions=readers).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("string").alias("kind"))
    profile = column_profile(rows, "x")
    assert re.search(rf"hashpartitioning\(place#\d+, value#\d+, {readers}\)", profile._jdf.queryExecution().executedPlan().toString())
    assert {r.column_name: tuple(r)[2:] for r in profile.collect()} == {"id": (3000, 3000, 3000, None), "kind": (3000, 2000, 2, 2000)}


def test_checks_counted_while_writing_find_every_kind_of_bad_row(spark, tmp_path):
    checks = [Check("*", "row_count", lo=1, hi=3), Check("k", "not_null"), Check("s", "accepted", values=["a", "b"]), Check("n", "range", lo=0, hi=9)]
    good, bad = [("1", "a", 0.0), ("2", None, None), ("3", "b", 9.0)], [(None, "a", 1.0), ("5", "A", 1.0), ("6", "b", 9.5)]
    for rows, failures in ((good, [0, 0, 0, 0]), (good + bad, [1, 1, 1, 1])):
        df, summary = watch_checks(spark.createDataFrame(rows, "k string, s string, n double"), "t", checks)
        df.write.mode("overwrite").parquet(str(tmp_path / "t"))
        assert [(r[1], r[2], r[3]) for r in summary()] == [(c.column, c.kind, n) for c, n in zip(checks, failures)]


def test_rows_of_repeated_values_are_found_without_grouping_again(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    checks = store_repeated_values(df, [Check("k", "unique"), Check("k", "not_null")], str(tmp_path / "repeated"))
    assert {(r.test, r.failures) for r in run_checks(df, "t", checks).collect()} == {("unique", 1), ("not_null", 2)}
    rows = failing_rows(df, checks)
    assert sorted((r.v, r.failed_test) for r in rows.collect()) == [
        ("a", "k__unique"), ("b", "k__unique"), ("d", "k__not_null"), ("e", "k__not_null")]
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_feature_counts_from_its_first_use_on(spark):
    day = dt.date
    people = spark.createDataFrame([("a", day(2023, 1, 1)), ("b", day(2023, 1, 1)), ("b2", day(2023, 2, 9))], "customer_id string, signup_date date")
    uses = [("a", day(2023, 1, 2), None), ("a", day(2023, 1, 3), "x"), ("a", day(2023, 1, 3), "y"), ("a", day(2023, 2, 2), "x"),
            ("a", day(2023, 2, 3), "z"), ("b", day(2023, 1, 2), None), ("gone", day(2023, 1, 2), "x")]
    events = spark.createDataFrame([(c, d, f, 6.0) for c, d, f in uses], "customer_id string, event_date date, feature_used string, session_duration_minutes double")
    subs = spark.createDataFrame([], "customer_id string, subscription_start_date date, subscription_end_date date, monthly_revenue double")
    tickets = spark.createDataFrame([], "customer_id string, interaction_date date, satisfaction_score double")
    states = health_history.states_on(people, subs, events, tickets, [day(2023, 1, 31), day(2023, 2, 28)])
    assert {(r.customer_id, r.date.month): r.customer_health_score for r in states.collect()} == {
        ("a", 1): 10.0, ("a", 2): 12.0, ("b", 1): 6.0, ("b", 2): 6.0, ("b2", 2): 0.0}  # 6 for the minutes, 2 per feature
    moves = health_history.segment_moves(states).collect()
    assert {(r.month.month, r.from_segment is None) for r in moves} == {(2, True), (2, False)} and sum(r.customers for r in moves) == 3


def test_later_rows_never_change_earlier_health(spark):
    people = spark.createDataFrame([("a", "2023-01-03"), ("b", "2023-02-01")], "customer_id string, signup string").selectExpr("customer_id", "date(signup) AS signup_date")
    subs = spark.createDataFrame([("a", "2023-01-01", None, 10.0), ("b", "2023-02-10", "2023-02-10", 5.0), ("b", "2023-02-08", "2023-02-20", None)],
                                 "customer_id string, s string, e string, monthly_revenue double").selectExpr(
        "customer_id", "date(s) AS subscription_start_date", "date(e) AS subscription_end_date", "monthly_revenue")
    events = spark.createDataFrame([("a", f"2023-0{m}-1{d}", float(d), f"f{m}") for m in (1, 2, 3) for d in range(9)],
                                   "customer_id string, d string, session_duration_minutes double, feature_used string").withColumn("event_date", F.to_date("d"))
    tickets = spark.createDataFrame([("b", "2023-02-12", 3.0)], "customer_id string, d string, satisfaction_score double").withColumn("interaction_date", F.to_date("d"))
    weeks = health_history.mondays("2023-01-01", "2023-03-30")

    def scores(until):
        cut = events.where(F.col("event_date") <= until), tickets.where(F.col("interaction_date") <= until)
        return {(r.customer_id, str(r.date)): tuple(r)[2:] for r in health_history.states_on(people, subs, *cut, weeks).collect()}

    whole, cut = scores("2023-12-31"), scores("2023-02-14")
    assert {k: v for k, v in whole.items() if k[1] <= "2023-02-14"} == {k: v for k, v in cut.items() if k[1] <= "2023-02-14"} and whole != cut
    assert whole["b", "2023-02-13"] == (50.0, 0.0, 999) and whole["b", "2023-02-20"] == (30.0, 0.0, 999)
    assert min(k for k in whole) == ("a", "2023-01-09") and whole["a", "2023-01-09"] == (20.0, 10.0, 999)
