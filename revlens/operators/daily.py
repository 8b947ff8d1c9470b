"""Daily subscription metrics per dimension group, by an event sweep.

A subscription is live on day ``d`` when ``start <= d`` and its end is NULL or
after ``d``.  Instead of pairing every subscription with every calendar day,
each subscription emits a handful of signed events (its start, its end, the
movements on those days) and one zero "anchor" on the first calendar day so
its group appears on every day.  Events are summed per group and day with
map-side combining, running sums over each group's event days give the live
state, and each state row is expanded over the days until the next event.

Work therefore grows with subscriptions plus groups x days, not with
subscriptions x days.  A window partition holds one group's event days
(bounded by the calendar length), so skewed accounts cannot overload a task.

Distinct active customers use the same sweep one level down: per group and
customer the live-subscription count is a running sum over that customer's
event days; a customer enters the group's count when that running count
rises from zero and leaves when it falls back to zero.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import CALENDAR_START, FACT_DIMS
from revlens.functions.columns import safe_ratio, surrogate_key

MONEY = "decimal(18,2)"


def subscription_groups(subs: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged subscriptions with the customer dimensions of the daily fact.

    A left join: a subscription whose customer is unknown keeps NULL
    industry, size and country.  The customer side has one row per id.
    """
    dims = customers.select("customer_id", "industry", "company_size", "country")
    return subs.join(dims, "customer_id", "left").select(
        "subscription_id", "customer_id", "hub", "tier", "industry", "company_size", "country",
        "monthly_revenue",
        F.col("subscription_start_date").alias("start"),
        F.col("subscription_end_date").alias("end"),
    )


_EVENT_FIELDS = ["d_active", "d_mrr", "n_new", "new_mrr", "n_churned", "churned_mrr"]


def _event(date: Column, keep: Column, **values) -> Column:
    zero_money = F.lit(0).cast(MONEY)
    fields = {
        "d_active": F.lit(0).cast("bigint"), "d_mrr": zero_money,
        "n_new": F.lit(0).cast("bigint"), "new_mrr": zero_money,
        "n_churned": F.lit(0).cast("bigint"), "churned_mrr": zero_money,
    }
    for k, v in values.items():
        fields[k] = v.cast(MONEY) if k.endswith("mrr") else v.cast("bigint")
    return F.struct(date.alias("date"), keep.alias("keep"),
                    *[fields[k].alias(k) for k in _EVENT_FIELDS])


def _subscription_events(groups: DataFrame, dims: list[str], cal_start: str, cal_end: str,
                         live: bool, moves: bool) -> DataFrame:
    s, e = F.col("start"), F.col("end")
    cs, ce = F.to_date(F.lit(cal_start)), F.to_date(F.lit(cal_end))
    rev = F.coalesce(F.col("monthly_revenue").cast(MONEY), F.lit(0).cast(MONEY))
    valid = e.isNull() | (e > s)
    events = [_event(cs, F.lit(True))]
    if live:
        events.append(_event(F.greatest(s, cs), valid & (s <= ce), d_active=F.lit(1), d_mrr=rev))
        events.append(_event(F.greatest(e, cs), valid & e.isNotNull() & (e <= ce),
                             d_active=F.lit(-1), d_mrr=-rev))
    if moves:
        events.append(_event(s, (s >= cs) & (s <= ce), n_new=F.lit(1), new_mrr=rev))
        events.append(_event(e, e.isNotNull() & (e >= cs) & (e <= ce),
                             n_churned=F.lit(1), churned_mrr=rev))
    exploded = groups.select(*dims, F.explode(F.array(*events)).alias("ev"))
    return exploded.filter("ev.keep").select(
        *dims, F.col("ev.date").alias("date"),
        *[F.col(f"ev.{k}").alias(k) for k in _EVENT_FIELDS], F.lit(0).cast("bigint").alias("d_customers"))


def _customer_events(groups: DataFrame, dims: list[str], cal_start: str, cal_end: str) -> DataFrame:
    """Per group and day, the change in distinct live customers."""
    s, e = F.col("start"), F.col("end")
    cs, ce = F.to_date(F.lit(cal_start)), F.to_date(F.lit(cal_end))
    valid = e.isNull() | (e > s)
    marks = F.array(
        F.struct(F.greatest(s, cs).alias("date"), (s <= ce).alias("keep"), F.lit(1).alias("d")),
        F.struct(F.greatest(e, cs).alias("date"), (e.isNotNull() & (e <= ce)).alias("keep"),
                 F.lit(-1).alias("d")),
    )
    per_day = (groups.filter(valid)
               .select(*dims, "customer_id", F.explode(marks).alias("m"))
               .filter("m.keep")
               .groupBy(*dims, "customer_id", F.col("m.date").alias("date"))
               .agg(F.sum("m.d").alias("d")))
    w = Window.partitionBy(*dims, "customer_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    covered = per_day.withColumn("cov", F.sum("d").over(w))
    prev = F.col("cov") - F.col("d")
    change = (F.when((prev <= 0) & (F.col("cov") > 0), 1)
              .when((prev > 0) & (F.col("cov") <= 0), -1).otherwise(0))
    zero_money = F.lit(0).cast(MONEY)
    return covered.select(
        *dims, "date",
        F.lit(0).cast("bigint").alias("d_active"), zero_money.alias("d_mrr"),
        F.lit(0).cast("bigint").alias("n_new"), zero_money.alias("new_mrr"),
        F.lit(0).cast("bigint").alias("n_churned"), zero_money.alias("churned_mrr"),
        change.cast("bigint").alias("d_customers"),
    ).filter(F.col("d_customers") != 0)


def _spans(groups: DataFrame, as_of: str, cal_start: str, dims: list[str], live: bool, moves: bool,
           customers: bool) -> DataFrame:
    """One row per group and span of days (``date`` to ``span_end``) over which its state stays the same."""
    events = _subscription_events(groups, dims, cal_start, as_of, live, moves)
    if customers:
        events = events.unionByName(_customer_events(groups, dims, cal_start, as_of))
    per_day = events.groupBy(*dims, "date").agg(
        *[F.sum(k).alias(k) for k in _EVENT_FIELDS + ["d_customers"]])
    # The sparse event days are few, but each expands into one row per day.
    # An explicit partition count keeps adaptive execution from coalescing
    # the expansion (and the lag window that reuses this partitioning) into
    # a handful of tasks sized for the small input.
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_day = per_day.repartition(parts, *dims)
    w = Window.partitionBy(*dims).orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        *dims, "date",
        F.sum("d_active").over(run).alias("active_subscriptions"),
        F.sum("d_mrr").over(run).alias("total_mrr"),
        F.sum("d_customers").over(run).alias("active_customers"),
        "n_new", "new_mrr", "n_churned", "churned_mrr",
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.to_date(F.lit(as_of))).alias("span_end"),
    )


def last_fact_day(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START):
    """The latest day of the daily fact, or None: the last on which a group's MRR is not negative."""
    spans = _spans(groups, as_of, cal_start, list(FACT_DIMS), live=True, moves=False, customers=False)
    return spans.filter(F.col("total_mrr") >= 0).agg(F.max("span_end")).first()[0]


def daily_state(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START,
                dims: list[str] | None = None, live: bool = True, moves: bool = True,
                customers: bool = True) -> DataFrame:
    """Dense per-group, per-day state over the calendar ``cal_start..as_of``.

    Columns: the dims, ``metric_date``, ``active_subscriptions``,
    ``total_mrr``, ``new_subscriptions``, ``new_mrr``,
    ``churned_subscriptions``, ``churned_mrr``, ``active_customers``.
    Groups are the distinct dimension values of ``groups`` (NULL is a value),
    including groups whose subscriptions are never live in the calendar.
    """
    dims = list(FACT_DIMS if dims is None else dims)
    state = _spans(groups, as_of, cal_start, dims, live, moves, customers)
    dense = state.select("*", F.explode(F.sequence(F.col("date"), F.col("span_end"))).alias("metric_date"))
    on_event_day = F.col("metric_date") == F.col("date")

    def on_day(c: str, dtype: str) -> Column:
        return F.when(on_event_day, F.col(c)).otherwise(F.lit(0)).cast(dtype)

    return dense.select(
        "metric_date", *dims,
        F.col("active_subscriptions").cast("bigint").alias("active_subscriptions"),
        F.col("total_mrr").cast("double").alias("total_mrr"),
        on_day("n_new", "bigint").alias("new_subscriptions"),
        on_day("new_mrr", "double").alias("new_mrr"),
        on_day("n_churned", "bigint").alias("churned_subscriptions"),
        on_day("churned_mrr", "double").alias("churned_mrr"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
    )


def daily_active_mrr(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START) -> DataFrame:
    """Live subscriptions and their MRR per day and group, zero days kept."""
    st = daily_state(groups, as_of, cal_start, live=True, moves=False, customers=False)
    return st.select("metric_date", *FACT_DIMS, "active_subscriptions", "total_mrr")


def daily_mrr_movements(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START) -> DataFrame:
    """Starts (new) and ends (churned) per day and group, with net new MRR."""
    st = daily_state(groups, as_of, cal_start, live=False, moves=True, customers=False)
    return st.select("metric_date", *FACT_DIMS, "new_subscriptions", "new_mrr",
                     "churned_subscriptions", "churned_mrr",
                     (F.col("new_mrr") - F.col("churned_mrr")).alias("net_new_mrr"))


def daily_active_customers(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START) -> DataFrame:
    """Distinct customers with at least one live subscription per day and group."""
    st = daily_state(groups, as_of, cal_start, live=False, moves=False, customers=True)
    return st.select("metric_date", *FACT_DIMS, "active_customers")


def fact_subscription_metrics(groups: DataFrame, as_of: str, cal_start: str = CALENDAR_START) -> DataFrame:
    """The daily subscription fact: activity, movements, customers, growth,
    churn, retention and unit economics per group and day.

    Lags look back n rows of the group's dense daily series (n days).  Rows
    with negative MRR are dropped after the lags are taken.
    """
    st = daily_state(groups, as_of, cal_start)
    w = Window.partitionBy(*FACT_DIMS).orderBy("metric_date")
    mrr, active = F.col("total_mrr"), F.col("active_subscriptions")
    mrr_30 = F.lag("total_mrr", 30).over(w)
    act_7 = F.lag("active_subscriptions", 7).over(w)
    act_1 = F.lag("active_subscriptions", 1).over(w)
    fact = st.select(
        surrogate_key("metric_date", *FACT_DIMS).alias("fact_key"),
        "metric_date",
        surrogate_key("hub", "tier").alias("product_key"),
        *FACT_DIMS,
        "active_subscriptions", "new_subscriptions", "churned_subscriptions", "active_customers",
        "total_mrr", "new_mrr", "churned_mrr",
        (F.col("new_mrr") - F.col("churned_mrr")).alias("net_new_mrr"),
        safe_ratio((mrr - mrr_30) * 100.0, mrr_30, 0.0).alias("mrr_growth_30d_pct"),
        safe_ratio((active - act_7) * 100.0, act_7, 0.0).alias("subscription_growth_7d_pct"),
        safe_ratio(F.col("churned_subscriptions") * 100.0, act_1, 0.0).alias("daily_churn_rate_pct"),
        safe_ratio(mrr * 100.0, mrr_30, 100.0).alias("revenue_retention_30d_pct"),
        safe_ratio(mrr, F.col("active_customers"), 0.0).alias("arpu"),
        safe_ratio(F.col("new_mrr"), F.col("new_subscriptions"), 0.0).alias("avg_new_subscription_value"),
    )
    return fact.filter(F.col("total_mrr") >= 0)


def latest_day(fact: DataFrame) -> DataFrame:
    """Fact rows on the fact's latest ``metric_date`` (joined to a one-row aggregate)."""
    last = fact.agg(F.max("metric_date").alias("_last"))
    return fact.join(F.broadcast(last), F.col("metric_date") == F.col("_last")).drop("_last")


def subscription_kpis(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group (default hub) on the latest day: total MRR and subscriptions,
    unweighted mean churn rate and ARPU."""
    by = ["hub"] if by is None else by
    return latest_day(fact).groupBy(*by).agg(
        F.sum("total_mrr").alias("total_mrr"),
        F.sum("active_subscriptions").alias("total_subscriptions"),
        F.avg("daily_churn_rate_pct").alias("avg_churn_rate_pct"),
        F.avg("arpu").alias("avg_arpu"),
    )


def mrr_trend(fact: DataFrame) -> DataFrame:
    """Company-wide MRR, subscriptions and mean churn rate per day."""
    return fact.groupBy("metric_date").agg(
        F.sum("total_mrr").alias("total_mrr"),
        F.sum("active_subscriptions").alias("active_subscriptions"),
        F.avg("daily_churn_rate_pct").alias("avg_churn_rate_pct"),
    )


def monthly_mrr_by_hub(fact: DataFrame) -> DataFrame:
    """Per hub and month: MRR and subscriptions on the month's last fact day,
    and the month's new and churned MRR."""
    month = F.trunc("metric_date", "month")
    per_day = fact.groupBy("hub", month.alias("month"), "metric_date").agg(
        F.sum("total_mrr").alias("mrr"),
        F.sum("active_subscriptions").alias("subs"),
        F.sum("new_mrr").alias("new_mrr"),
        F.sum("churned_mrr").alias("churned_mrr"),
    )
    return per_day.groupBy("hub", "month").agg(
        F.max_by("mrr", "metric_date").alias("month_end_mrr"),
        F.max_by("subs", "metric_date").alias("month_end_subscriptions"),
        F.sum("new_mrr").alias("new_mrr"),
        F.sum("churned_mrr").alias("churned_mrr"),
    )


def revenue_per_customer(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest-day total MRR divided by the number of customers (0 without customers)."""
    mrr = latest_day(fact).agg(F.sum("total_mrr").alias("latest_mrr"))
    n = dim.agg(F.count(F.lit(1)).alias("customers"))
    return mrr.crossJoin(n).select(
        "latest_mrr", "customers",
        F.when(F.col("customers") > 0, F.col("latest_mrr") / F.col("customers"))
        .otherwise(F.lit(0.0)).alias("revenue_per_customer"))


def mrr_waterfall(subs: DataFrame, as_of: str, cal_start: str = CALENDAR_START) -> DataFrame:
    """Monthly MRR waterfall per hub: starting MRR, new, expansion, contraction,
    churned and ending MRR, by customer.

    MRR at a month end counts subscriptions live on its last day.  Between
    two month ends it changes only by starts (+revenue) and ends (-revenue)
    dated in the later month, so per (customer, hub) only months with such
    events are visited: the running sum over them gives the month-end MRR,
    and comparing it with the previous value classifies the change (new from
    zero, churned to zero, expansion, contraction), each change whole in one
    class, so that the figures balance.  Ending MRR per hub is
    the running sum of all changes, so quiet customers need no rows.
    Months run from the calendar start's month to the run date's month;
    earlier events form the opening balance and events after the run date do
    not count.
    """
    s, e = F.col("subscription_start_date"), F.col("subscription_end_date")
    rev = F.coalesce(F.col("monthly_revenue").cast(MONEY), F.lit(0).cast(MONEY))
    first_month = F.trunc(F.to_date(F.lit(cal_start)), "month")
    last_month = F.trunc(F.to_date(F.lit(as_of)), "month")
    valid = subs.filter(e.isNull() | (e > s))
    marks = F.array(F.struct(s.alias("day"), rev.alias("d")), F.struct(e.alias("day"), (-rev).alias("d")))
    per_month = (valid.select("customer_id", "hub", F.explode(marks).alias("m"))
                 .filter(F.col("m.day").isNotNull() & (F.col("m.day") <= F.to_date(F.lit(as_of))))
                 .select("customer_id", "hub", F.greatest(F.trunc("m.day", "month"), F.date_sub(first_month, 1))
                         .alias("month"), F.col("m.d").alias("d"))
                 .groupBy("customer_id", "hub", "month").agg(F.sum("d").alias("change")))
    w = Window.partitionBy("customer_id", "hub").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_month.withColumn("now", F.sum("change").over(w)).withColumn("before", F.col("now") - F.col("change"))
    now, before, change = F.col("now"), F.col("before"), F.col("change")
    appears, vanishes = (before <= 0) & (now > 0), (before > 0) & (now <= 0)
    moves = cum.filter(F.col("month") >= first_month).groupBy("hub", "month").agg(
        F.sum(F.when(appears, change).otherwise(0)).alias("new_mrr"),
        F.sum(F.when((change > 0) & ~appears, change).otherwise(0)).alias("expansion_mrr"),
        F.sum(F.when((change < 0) & ~vanishes, -change).otherwise(0)).alias("contraction_mrr"),
        F.sum(F.when(vanishes, -change).otherwise(0)).alias("churned_mrr"),
        F.sum("change").alias("net_change"))
    opening = cum.filter(F.col("month") < first_month).groupBy("hub").agg(F.sum("change").alias("opening"))
    n_months = F.months_between(last_month, first_month).cast("int")
    hubs = per_month.select("hub").distinct()
    grid = hubs.select("hub", F.explode(F.sequence(F.lit(0), n_months)).alias("i")).select(
        "hub", F.add_months(first_month, F.col("i")).alias("month"))
    moves = moves.withColumnRenamed("hub", "_mh").withColumnRenamed("month", "_mm")
    opening = opening.withColumnRenamed("hub", "_oh")
    dense = (grid.join(moves, grid.hub.eqNullSafe(moves._mh) & (grid.month == moves._mm), "left")
             .join(opening, grid.hub.eqNullSafe(opening._oh), "left")
             .drop("_mh", "_mm", "_oh")
             .na.fill(0, ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_change", "opening"]))
    wh = Window.partitionBy("hub").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ending = F.col("opening") + F.sum("net_change").over(wh)
    out = dense.withColumn("ending_mrr", ending)
    return out.select(
        "hub", "month", (F.col("ending_mrr") - F.col("net_change")).cast("double").alias("starting_mrr"),
        F.col("new_mrr").cast("double").alias("new_mrr"),
        F.col("expansion_mrr").cast("double").alias("expansion_mrr"),
        F.col("contraction_mrr").cast("double").alias("contraction_mrr"),
        F.col("churned_mrr").cast("double").alias("churned_mrr"),
        F.col("ending_mrr").cast("double").alias("ending_mrr"))
