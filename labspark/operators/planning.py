"""Planning of collection rounds: field visits and their length, even rounds per day, and expected bookings."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.functions.text import ascii_lower, equals_ascii_ci
from labspark.functions.times import epoch_seconds
from labspark.operators.keyed import assign_ids, rank_within_group
from labspark.session import materialize

#: Statuses that end a visit.
CLOSING = ("completed", "cancelled", "failed", "rescheduled")
#: Days that a forecast covers, and how many such spans before it teach the weights.
FORECAST_DAYS, TAUGHT_SPANS = 28, 6


def field_visits(tracking: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each task's field events cut into visits, which end with a ``CLOSING`` status, with their outcome and length in minutes.

    Events posted twice count once, those without a task not at all. A visit's number is one more than the closing events
    before it; these are counted in ranges where a task has very many events.
    """
    known = tracking.where("task_id is not null")
    once = known.groupBy(*(c for c in tracking.columns if c != "id")).agg(F.min("id").alias("id"))
    state = ascii_lower(F.col("status"))
    events = materialize(once.select("task_id", "id", "created_at", F.when(state.isin(*CLOSING), state).alias("closing")), "events")
    counted = rank_within_group(events, ["task_id"], "id", "closed", only=F.col("closing").isNotNull())
    # The closing event itself is already counted.
    visit = F.col("closed") + F.when(F.col("closing").isNull(), 1).otherwise(0)
    at = epoch_seconds(F.col("created_at"))
    visits = counted.groupBy("task_id", visit.cast("long").alias("visit")).agg(
        F.min("id").alias("first_event_id"), F.count(F.lit(1)).alias("events"), F.coalesce(F.max("closing"), F.lit("open")).alias("outcome"),
        ((F.max(at) - F.min(at)) / F.lit(60.0)).alias("minutes"),
    )
    return visits.join(tasks.select(F.col("id").alias("task_id"), "collector_id"), "task_id", "left").select(
        "task_id", "visit", "collector_id", "first_event_id", "events", "outcome", "minutes"
    )


def plan_rounds(tasks: DataFrame, collectors: DataFrame) -> DataFrame:
    """The tasks with each day's open ones dealt evenly to the active collectors, in runs of neighbouring pincodes.

    Open tasks are ``assigned`` and have a date. Without an active collector nothing changes. A task's place in its day is its
    place in its pincode after all pincodes before it, so no day is sorted as a whole.
    """
    active = collectors.where(equals_ascii_ci(F.col("status"), "active")).select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    crew = materialize(assign_ids(active, ["_cid"], -1, "_turn"), "crew")
    area = F.trim("pincode")
    due = tasks.where(equals_ascii_ci(F.col("status"), "assigned") & F.col("collection_date").isNotNull()).select(
        F.col("id").alias("_task"), "collection_date", area.isNull().alias("_nowhere"), F.coalesce(area, F.lit("")).alias("_area")
    )
    keys = ["collection_date", "_nowhere", "_area"]
    sizes = due.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("collection_date")
    starts = sizes.select(*keys, (F.sum("_n").over(day.orderBy("_nowhere", "_area")) - F.col("_n")).alias("_start"), F.sum("_n").over(day).alias("_all"))
    placed = rank_within_group(due, keys, "_task", "_place").join(starts, keys)
    turn = F.floor((F.col("_start") + F.col("_place") - 1) * F.lit(crew.count()) / F.col("_all"))
    dealt = placed.select("_task", turn.alias("_turn")).join(crew, "_turn").select("_task", "_cid", "_cname")
    new = {"collector_id": "_cid", "collector_name": "_cname"}
    joined = tasks.join(dealt, F.col("id") == F.col("_task"), "left")
    moved = F.col("_task").isNotNull()
    return joined.select(*(F.when(moved, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in tasks.columns))


def forecast_bookings(leads: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected bookings per pincode and day, for ``FORECAST_DAYS`` from ``as_of`` on, learned from bookings before it.

    The forecast weighs a pincode's average per day since the first booking, its average of the last four weeks, and
    the same weekday of its last week. The weights are those that would have fitted the spans of the same length before ``as_of`` best;
    with too few days for that, the long average counts alone.
    """
    area = F.trim("pincode")
    past = leads.where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")).select(area.alias("pincode"), F.to_date("created_at").alias("day"), "created_at")
    daily = materialize(past.where("pincode != ''").groupBy("pincode", "day").agg(F.count(F.lit(1)).alias("n")), "bookings-per-day")
    first = daily.agg(F.min("day")).first()[0] or as_of
    span = dt.timedelta(days=FORECAST_DAYS)

    def inputs(start: dt.date) -> DataFrame:
        """The three plain forecasts for each pincode and day of the span from ``start`` on, from bookings before it."""
        before, age = F.col("day") < F.lit(start), F.datediff(F.lit(start), F.col("day"))
        sums = daily.where(before).groupBy("pincode").agg(
            (F.sum("n") / max(1, (start - first).days)).alias("always"),
            (F.coalesce(F.sum(F.when(age <= FORECAST_DAYS, F.col("n"))), F.lit(0)) / FORECAST_DAYS).alias("lately"),
            F.array(*(F.coalesce(F.sum(F.when(age == 7 - k, F.col("n"))), F.lit(0)) for k in range(7))).alias("_week"),
        )
        days = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("_k")
        return sums.select("pincode", "always", "lately", "_week", days).select(
            "pincode", F.date_add(F.lit(start), F.col("_k")).alias("day"), "always", "lately", F.get("_week", F.col("_k") % 7).cast("double").alias("weekday")
        )

    names = ("always", "lately", "weekday")
    weights = np.array([1.0, 0.0, 0.0])
    taught = [as_of - k * span for k in range(1, TAUGHT_SPANS + 1) if as_of - (k + 1) * span >= first]
    if taught:
        # Least squares needs only the sums of products, whatever the number of pincodes.
        rows = inputs(taught[0])
        for start in taught[1:]:
            rows = rows.union(inputs(start))
        seen = rows.join(daily, ["pincode", "day"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("double"))
        sums = seen.agg(*(F.sum(F.col(a) * F.col(b)) for a in names for b in (*names, "n"))).first()
        if sums[0]:
            table = np.array(sums, dtype=float).reshape(3, 4)
            # A little weight on the long average keeps the solution steady where the three hardly differ.
            steady = 1e-3 * table[0, 0] * np.eye(3)
            weights = np.linalg.solve(table[:, :3] + steady, table[:, 3] + steady @ weights)
    expected = sum((F.col(name) * float(w) for name, w in zip(names, weights, strict=True)), F.lit(0.0))
    return inputs(as_of).select("pincode", "day", F.greatest(expected, F.lit(0.0)).alias("expected"))
