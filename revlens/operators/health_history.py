"""Customer health, activity and revenue as they stood on past dates.

Every source row is placed at the first date that sees it.  What changes per
customer and date is summed map-side, running totals over a customer's changes
give its state on each of them, and a state holds until the next change.  So
no source row is paired with every later date, and rows dated later cannot
reach an earlier state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.customers import customer_segment, health_score


def mondays(start: str, end: str) -> list[dt.date]:
    """Every Monday from ``start`` to ``end``."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    first += dt.timedelta(-first.weekday() % 7)
    return [first + dt.timedelta(7 * i) for i in range((last - first).days // 7 + 1)]


def month_ends(start: str, end: str) -> list[dt.date]:
    """The last day of every month from ``start``'s on, and ``end`` for its own month."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    starts = [dt.date(m // 12, m % 12 + 1, 1) for m in range(12 * first.year + first.month, 12 * last.year + last.month)]
    return [day - dt.timedelta(1) for day in starts] + [last]


def states_on(customers: DataFrame, subs: DataFrame, events: DataFrame, tickets: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per staged customer and date on or after its signup date.

    ``dates`` rise.  Returns ``customer_id``, ``date``,
    ``customer_health_score``, ``mrr`` (of subscriptions live on the date) and
    ``idle_days`` since the latest session (999 without one).  A subscription
    is live from its start until the day before its end.
    """
    spark = customers.sparkSession
    spans = [(i, day if i == 0 else dates[i - 1] + dt.timedelta(1), day) for i, day in enumerate(dates)]
    seen = spark.createDataFrame(spans, "at int, first date, last date").select("at", F.explode(F.sequence("first", "last")).alias("day"))

    def placed(rows: DataFrame, day: str) -> DataFrame:
        """``rows`` with the place of the first date that sees them; later and undated ones drop out."""
        return rows.where(F.col(day).isNotNull()).withColumn("day", F.greatest(F.col(day), F.lit(dates[0]))).join(F.broadcast(seen), "day")  # one row per day

    def changes(rows: DataFrame, **sums) -> DataFrame:
        return rows.groupBy("customer_id", "at").agg(*[value.alias(name) for name, value in sums.items()])

    used = placed(events, "event_date")
    by_feature = used.groupBy("customer_id", "feature_used", "at").agg(
        F.count("*").alias("sessions"), F.sum("session_duration_minutes").alias("minutes"), F.max("event_date").alias("last_event"))
    first_uses = used.groupBy("customer_id", "feature_used").agg(F.min("at").alias("at")).select(
        "customer_id", "at", F.when(F.col("feature_used").isNotNull(), 1).alias("features"))
    real = subs.where("subscription_end_date IS NULL OR subscription_end_date > subscription_start_date").withColumn(
        "revenue", F.coalesce(F.col("monthly_revenue"), F.lit(0)).cast("decimal(28,2)"))
    parts = [
        changes(by_feature, sessions=F.sum("sessions"), minutes=F.sum("minutes"), last_event=F.max("last_event")),
        first_uses,
        changes(placed(tickets.where("satisfaction_score IS NOT NULL"), "interaction_date"),
                ratings=F.count("*"), rating=F.sum("satisfaction_score")),
        changes(placed(real, "subscription_start_date"), live=F.count("*"), mrr=F.sum("revenue")),
        changes(placed(real, "subscription_end_date"), live=-F.count("*"), mrr=-F.sum("revenue")),
        placed(customers, "signup_date").select("customer_id", "at", F.col("at").alias("signup")),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    both = both.repartition("customer_id")  # few rows per customer and date by now; serves all that follows
    totals = ["sessions", "minutes", "features", "ratings", "rating", "live", "mrr"]

    own = Window.partitionBy("customer_id")
    so_far = own.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("at").over(own.orderBy("at")), F.lit(len(dates))) - 1
    # Of a customer's rows at one date, only the last has them all; the others end before they begin.
    states = both.select(
        "customer_id", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals],
        F.max("last_event").over(so_far).alias("last_event"),
        F.greatest(F.col("at"), F.max("signup").over(own)).alias("since"), until.alias("until"), F.max("signup").over(own).alias("signup"))
    held = states.where("signup IS NOT NULL AND since <= until").withColumn("at", F.explode(F.sequence("since", "until")))
    day = F.element_at(F.array(*map(F.lit, dates)), F.col("at") + 1)
    idle = F.datediff("date", "last_event")
    return held.withColumn("date", day).select(
        "customer_id", "date",
        health_score(F.try_divide("minutes", "sessions"), F.col("features"), F.try_divide("rating", "ratings"), F.col("live"),
                     idle, F.col("last_event").isNotNull()).alias("customer_health_score"),
        F.col("mrr").cast("double").alias("mrr"), F.coalesce(idle, F.lit(999)).alias("idle_days"))


def health_trend(states: DataFrame) -> DataFrame:
    """Each customer's score per date, next to the one before it."""
    before = F.lag("customer_health_score").over(Window.partitionBy("customer_id").orderBy("date"))
    return states.select("customer_id", F.col("date").alias("week_date"), "customer_health_score", before.alias("previous_score"))


def segment_moves(states: DataFrame) -> DataFrame:
    """How many customers moved between segments from each date to the next, and their revenue before and after.

    ``from_segment`` is NULL for customers who signed up in between.
    """
    segments = states.select("customer_id", "date", "mrr", customer_segment(
        F.col("mrr"), F.col("customer_health_score"), F.col("idle_days")).alias("to_segment"))
    own = Window.partitionBy("customer_id").orderBy("date")
    moves = segments.select(
        "date", "to_segment", "mrr", F.lag("to_segment").over(own).alias("from_segment"),
        F.coalesce(F.lag("mrr").over(own), F.lit(0.0)).alias("before"))
    by_date = moves.groupBy("date", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("before").alias("before"), F.sum("mrr").alias("after"))
    # The first date is looked up in these few rows, so that the states are computed once.
    later = by_date.withColumn("first_date", F.min("date").over(Window.partitionBy())).where("date > first_date")
    return later.groupBy(F.trunc("date", "month").alias("month"), "from_segment", "to_segment").agg(
        F.sum("customers").alias("customers"), F.sum("before").alias("mrr_before"), F.sum("after").alias("mrr_after"))
