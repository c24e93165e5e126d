"""Collection work: task boards, collector worklists, field-event state and incentives.

Inputs are whole tables; where the back office answered for one collector or task per
request, these answer for every collector or task at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.functions.text import equals_ascii_ci, join_tests
from labspark.functions.times import epoch_seconds
from labspark.operators.keyed import assign_ids, high_water_mark, latest_per_key, rank_within_group
from labspark.schemas import MONEY, TOTAL
from labspark.session import materialize


def _zero():
    return F.lit(0).cast(MONEY)


def _lead_amounts(leads: DataFrame) -> DataFrame:
    return leads.select(F.col("id").alias("_lead_id"), F.col("amount"))


def latest_incentive(incentives: DataFrame) -> DataFrame:
    """Per non-NULL task, the highest-id incentive row, kept even when its amount is NULL."""
    return latest_per_key(
        incentives.filter(F.col("task_id").isNotNull()),
        "task_id",
        "id",
        ["id", "worker_id", "incentive", "created_at"],
    )


def latest_tracking(tracking: DataFrame) -> DataFrame:
    """Current state per task: the highest-id event, ``addon_tests`` left out.

    Events with a NULL task form one group and yield a row. ``created_at`` plays no part, so
    a late event with an older stamp still wins when its id is higher.
    """
    return latest_per_key(
        tracking,
        "task_id",
        "id",
        [
            "id", "status", "patient_name", "mobile", "location", "tests", "amount",
            "reschedule_datetime", "cancel_reason", "created_at",
        ],
    )


def task_board(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Every task with the lead's current amount (NULL for orphans), id descending.

    Frozen copies on the task are shown as stored.
    """
    amounts = _lead_amounts(leads)
    return (
        tasks.join(amounts, tasks["lead_id"] == amounts["_lead_id"], "left")
        .select(
            tasks["id"], "patient_name", "mobile", "test", "amount",
            F.col("collector_name").alias("collector"), "location",
            F.col("collection_date").alias("date"), F.col("collection_time").alias("time"),
            "status", "collector_status",
        )
        .orderBy(F.desc("id"))
    )


def _worklist_base(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    amounts = _lead_amounts(leads)
    assigned = tasks.filter(F.col("collector_id").isNotNull())
    return assigned.join(amounts, assigned["lead_id"] == amounts["_lead_id"], "left")


def _task_incentives(incentives: DataFrame) -> DataFrame:
    return latest_incentive(incentives).select(
        F.col("task_id").alias("_task_id"), F.col("incentive").alias("_incentive")
    )


def collector_worklist(tasks: DataFrame, leads: DataFrame, incentives: DataFrame) -> DataFrame:
    """Every task of every collector with the lead's amount and the latest incentive.

    The incentive is that of the task's highest-id incentive row, or 0.00 when there is none
    or its amount is NULL (an older amount is not used). Completed tasks are included.
    """
    base = _worklist_base(tasks, leads)
    inc = _task_incentives(incentives)
    return base.join(inc, base["id"] == inc["_task_id"], "left").select(
        "collector_id", "id", "patient_name", "mobile", "test", "amount", "location",
        F.col("collection_date").alias("date"), F.col("collection_time").alias("time"),
        "status", F.coalesce(F.col("_incentive"), _zero()).alias("incentive"),
    )


def collector_earnings(tasks: DataFrame, incentives: DataFrame) -> DataFrame:
    """Per collector: task count, total of latest per-task incentives, and paid task count."""
    assigned = tasks.filter(F.col("collector_id").isNotNull()).select("collector_id", "id")
    inc = _task_incentives(incentives)
    amount = F.coalesce(F.col("_incentive"), _zero())
    return (
        assigned.join(inc, assigned["id"] == inc["_task_id"], "left")
        .groupBy("collector_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum(amount).cast(TOTAL).alias("incentive_total"),
            F.count_if(amount > 0).alias("paid_tasks"),
        )
    )


def _longest_list(counts: DataFrame, short_list: int, most_copied: int) -> int:
    """The list length above which all longer lists together have at most ``most_copied`` rows; ``short_list`` at least."""
    copied = 0
    for length, tasks in sorted(counts.filter(F.col("_n") > short_list).groupBy("_n").count().collect(), reverse=True):
        copied += length * tasks
        if copied > most_copied:
            return length
    return short_list


def completed_tasks(tracking: DataFrame, incentives: DataFrame, short_list: int = 100, most_copied: int = 500_000) -> DataFrame:
    """Every completed event times every incentive row of its task, event id descending.

    Completed means the status with ASCII letters lower-cased equals ``completed``, nothing
    trimmed. Neither side is de-duplicated. A worker of NULL or 0 is shown as NULL and a
    missing amount as 0.00.

    A task with many events and many incentives has far more rows here than in both tables, so events are
    sorted first and multiplied last, and their product is neither shuffled nor sorted. Up to ``short_list``
    incentives travel with the event as a list; those of tasks with more are broadcast. If these are more than
    ``most_copied`` rows in all, only the longest lists are broadcast.
    """
    done = tracking.filter(equals_ascii_ci(F.col("status"), "completed")).select(
        F.col("id").alias("event_id"), "task_id", "status", "tests", F.col("addon_tests").alias("addon_test"), "patient_name"
    )
    inc = incentives.filter(F.col("task_id").isNotNull()).select(
        F.col("task_id").alias("_task_id"),
        F.struct(F.col("id").alias("incentive_id"), "worker_id", "incentive").alias("_saved"),
    )
    counts = inc.groupBy("_task_id").agg(F.count(F.lit(1)).alias("_n"))
    long = F.broadcast(counts.filter(F.col("_n") > _longest_list(counts, short_list, most_copied)).select("_task_id"))
    lists = inc.join(long, "_task_id", "left_anti").groupBy("_task_id").agg(F.collect_list("_saved").alias("_list"))
    copied = inc.join(long, "_task_id", "left_semi").select(F.col("_task_id").alias("_long_id"), "_saved.*")
    parts = int(tracking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest_first = (
        done.join(lists, done["task_id"] == lists["_task_id"], "left")
        .repartitionByRange(parts, F.desc("event_id"))
        .sortWithinPartitions(F.desc("event_id"))
    )
    # Both steps keep the order of the events. A task has its incentives in one of the two places only.
    paired = newest_first.select("*", F.explode_outer("_list").alias("_listed")).join(
        F.broadcast(copied), F.col("task_id") == F.col("_long_id"), "left"
    )
    saved = {c: F.coalesce(F.col("_listed")[c], F.col(c)) for c in ("incentive_id", "worker_id", "incentive")}
    return paired.select(
        "event_id", saved["incentive_id"].alias("incentive_id"), "task_id", "status", "tests", "addon_test",
        F.nullif(saved["worker_id"], F.lit(0).cast("long")).alias("worker_id"),
        "patient_name", F.coalesce(saved["incentive"], _zero()).alias("incentive"),
    )


def _next_open_task(tasks: DataFrame, leads: DataFrame, status_col: str) -> DataFrame:
    open_tasks = tasks.filter(
        F.col("collector_id").isNotNull()
        & F.col(status_col).isNotNull()
        & ~equals_ascii_ci(F.col(status_col), "completed")
    )
    first = latest_per_key(
        open_tasks, "collector_id", "id",
        ["id", "lead_id", "patient_name", "mobile", "test", "location", "collection_date",
         "collection_time", status_col],
        pick="min",
    )
    amounts = _lead_amounts(leads)
    return first.join(amounts, first["lead_id"] == amounts["_lead_id"], "left").select(
        "collector_id", "id", "patient_name", "mobile", "test", "amount", "location",
        F.col("collection_date").alias("date"), F.col("collection_time").alias("time"),
        F.col(status_col).alias("status"),
    )


def next_task(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per collector, the lowest-id task whose stored status is set and is not completed.

    ``COMPLETED`` is excluded; ``cancelled`` and `` completed`` (with spaces) are not.
    Tracking events play no part; see ``next_task_live`` for that.
    """
    return _next_open_task(tasks, leads, "status")


def overlay_tracking_status(tasks: DataFrame, tracking: DataFrame) -> DataFrame:
    """Tasks with ``effective_status``: the latest event's status, else the stored one."""
    latest = latest_per_key(
        tracking.filter(F.col("task_id").isNotNull()), "task_id", "id", ["status"]
    ).select(F.col("task_id").alias("_ev_task"), F.col("status").alias("_ev_status"))
    return tasks.join(latest, tasks["id"] == latest["_ev_task"], "left").select(
        *[tasks[c] for c in tasks.columns],
        F.when(F.col("_ev_task").isNotNull(), F.col("_ev_status"))
        .otherwise(tasks["status"])
        .alias("effective_status"),
    )


def next_task_live(tasks: DataFrame, tracking: DataFrame, leads: DataFrame) -> DataFrame:
    """``next_task`` after overlaying each task's latest tracking status on its stored one."""
    return _next_open_task(overlay_tracking_status(tasks, tracking), leads, "effective_status")


def tracking_timeline(tracking: DataFrame) -> DataFrame:
    """Each task's events as steps 1, 2, ... by event id; NULL tasks are left out.

    A late event keeps its id position; events posted twice appear twice. The rank is
    computed without sending a hot task to one executor.
    """
    events = tracking.filter(F.col("task_id").isNotNull()).select(
        "task_id", F.col("id").alias("event_id"), "status", F.col("created_at").alias("time")
    )
    ranked = rank_within_group(events, ["task_id"], "event_id", "step")
    return ranked.select("task_id", "step", "event_id", "status", "time")


def slot_start(slot: Column) -> Column:
    """Start of a slot such as ``06:00 AM - 07:00 AM``: the text before the first space."""
    return F.substring_index(slot, " ", 1)


_TASK_OUT = [
    "seq", "id", "lead_id", "patient_name", "mobile", "test", "location", "pincode",
    "collector_id", "collector_name", "collection_date", "collection_time", "status",
    "collector_status", "created_at", "reject_reason",
]


# Columns a reject row keeps; every other task column is NULL on it.
_REJECT_KEEPS = ("seq", "lead_id", "collector_id", "reject_reason")


def _number_accepted(rows: DataFrame, last_id: Column | int) -> DataFrame:
    """Number accepted requests above ``last_id`` in ``seq`` order; rejects keep no id."""
    accepted = F.col("reject_reason").isNull()
    # Written first, so that the joins behind it run once.
    numbered = assign_ids(materialize(rows.drop("id"), "requests"), ["seq"], last_id, only=accepted)
    return numbered.select(*(
        F.col(c) if c in _REJECT_KEEPS else F.when(accepted, F.col(c)).alias(c) for c in _TASK_OUT
    ))


def assign_tasks(
    requests: DataFrame, leads: DataFrame, collectors: DataFrame, last_id: Column | int = 0
) -> DataFrame:
    """Tasks from (``seq``, ``now``, lead_id, collector_id, collection_date, collection_time).

    A task copies the lead's name, mobile, test, location and pincode and the collector's
    current name; date and time default to the lead's sample date and slot start. Both
    statuses are ``assigned``. Inactive collectors and repeat assignments are accepted. An
    unknown lead (checked first) or collector gives a reject row with its reason and no id.
    Accepted tasks are numbered above ``last_id`` in ``seq`` order.
    """
    ld = leads.select(
        F.col("id").alias("_lid"), F.col("name").alias("_name"), "mobile_number", "test_name",
        F.col("location").alias("_loc"), F.col("pincode").alias("_pin"), "sample_date",
        "sample_time",
    )
    co = collectors.select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    joined = requests.join(ld, requests["lead_id"] == ld["_lid"], "left").join(
        co, requests["collector_id"] == co["_cid"], "left"
    )
    reason = F.when(F.col("_lid").isNull(), "lead not found").when(
        F.col("_cid").isNull(), "collector not found"
    )
    rows = joined.select(
        "seq", F.lit(None).cast("long").alias("id"), "lead_id",
        F.col("_name").alias("patient_name"), F.col("mobile_number").alias("mobile"),
        F.col("test_name").alias("test"), F.col("_loc").alias("location"),
        F.col("_pin").alias("pincode"), "collector_id", F.col("_cname").alias("collector_name"),
        F.coalesce(F.col("collection_date"), F.col("sample_date")).alias("collection_date"),
        F.coalesce(F.col("collection_time"), slot_start(F.col("sample_time"))).alias("collection_time"),
        F.lit("assigned").alias("status"), F.lit("assigned").alias("collector_status"),
        F.col("now").alias("created_at"), reason.alias("reject_reason"),
    )
    return _number_accepted(rows, last_id)


def auto_assign(
    requests: DataFrame, leads: DataFrame, collectors: DataFrame, last_id: Column | int = 0
) -> DataFrame:
    """Give every (``seq``, ``now``, ``lead_id``) request to the lowest-id active collector.

    Active means the status lower-cased (ASCII) is ``active``, nothing trimmed. No balancing
    and no check for existing tasks; collector name, date, time and collector status stay
    NULL. Rejects: ``lead not found``, then ``no active collector``.
    """
    chosen = collectors.filter(equals_ascii_ci(F.col("status"), "active")).select(F.min("id")).scalar()
    ld = leads.select(
        F.col("id").alias("_lid"), F.col("name").alias("_name"), "mobile_number", "test_name",
        F.col("location").alias("_loc"), F.col("pincode").alias("_pin"),
    )
    joined = requests.join(ld, requests["lead_id"] == ld["_lid"], "left")
    reason = F.when(F.col("_lid").isNull(), "lead not found").when(chosen.isNull(), "no active collector")
    null_s = F.lit(None).cast("string")
    rows = joined.select(
        "seq", F.lit(None).cast("long").alias("id"), "lead_id",
        F.col("_name").alias("patient_name"), F.col("mobile_number").alias("mobile"),
        F.col("test_name").alias("test"), F.col("_loc").alias("location"),
        F.col("_pin").alias("pincode"), chosen.cast("long").alias("collector_id"),
        null_s.alias("collector_name"), F.lit(None).cast("date").alias("collection_date"),
        null_s.alias("collection_time"), F.lit("assigned").alias("status"),
        null_s.alias("collector_status"), F.col("now").cast("timestamp_ntz").alias("created_at"),
        reason.alias("reject_reason"),
    )
    out = _number_accepted(rows, last_id)
    return out.withColumn(
        "collector_id", F.when(F.col("reject_reason").isNull(), F.col("collector_id"))
    )


TRACKING_TEXT_FIELDS = (
    "status", "patient_name", "mobile", "location", "reschedule_datetime", "cancel_reason",
)


def parse_tracking_events(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Field event JSON bodies (with ``seq`` and ``now``) to tracking rows without ids.

    ``tests`` may be a JSON list, joined with ``,`` and nothing trimmed, or a string kept as
    sent; absent ``tests`` and ``addon_tests`` become '' and an absent amount 0.00.
    """
    fields = ("task_id", "status", "patient_name", "mobile", "location", "amount", "reschedule_datetime", "cancel_reason")
    schema = ", ".join([*(f"{f} STRING" for f in fields), "tests VARIANT", "addon_tests VARIANT"])
    keep = [c for c in payloads.columns if c not in ("now", body_col)]
    parsed = payloads.select(
        *keep, "now", F.from_json(F.col(body_col), schema).alias("_b"), F.json_object_keys(F.col(body_col)).alias("_keys")
    )

    def has(key: str) -> Column:
        return F.coalesce(F.array_contains("_keys", key), F.lit(False))

    def names(key: str) -> Column:
        value = F.col(f"_b.{key}")
        joined = join_tests(F.try_variant_get(value, "$", "array<string>"))
        return F.when(has(key), F.coalesce(joined, F.try_variant_get(value, "$", "string"))).otherwise(F.lit("")).alias(key)

    text = [F.col(f"_b.{f}").alias(f) for f in fields]
    amount = F.when(has("amount"), F.col("_b.amount").try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    return parsed.select(
        *keep, F.col("_b.task_id").try_cast("bigint").alias("task_id"), *text[1:5], names("tests"), names("addon_tests"),
        amount.alias("amount"), *text[6:], F.col("now").alias("created_at"),
    )


def ingest_tracking(
    tracking: DataFrame | None, payloads: DataFrame, last_id: Column | int | None = None
) -> DataFrame:
    """New tracking events from JSON payloads, ids above the log's mark in ``seq`` order.

    Payloads are numbered first and parsed after the numbering exchange, so the JSON is read
    once, spread over all partitions. The task row is left unchanged: current state is always
    read from the log.
    """
    mark = last_id if last_id is not None else (high_water_mark(tracking) if tracking is not None else 0)
    numbered = assign_ids(payloads.select("seq", "now", "body"), ["seq"], mark, id_col="_new_id")
    parsed = parse_tracking_events(numbered.select("_new_id", "seq", "now", "body"))
    return parsed.select(F.col("_new_id").alias("id"), *[c for c in parsed.columns if c not in ("_new_id", "seq")])


def upsert_incentives(incentives: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply (``seq``, ``now``, task_id, worker_id, incentive) saves; returns the new table.

    Equal to replaying them in ``seq`` order: a save for a task that has rows sets
    ``incentive`` on every row of it (a NULL overwrites) and nothing else; otherwise it inserts
    a row, so a new task gets one row with the worker and time of its first save and the
    amount of its last. A NULL task never matches: each such save inserts its own row.
    Inserted ids continue above the table's mark in order of the inserting save.
    """
    keyed = changes.filter(F.col("task_id").isNotNull())
    per_task = keyed.groupBy(F.col("task_id").alias("_ct")).agg(
        F.max_by("incentive", "seq").alias("_last"),
        F.min_by(F.struct("seq", "worker_id", "now"), "seq").alias("_first"),
    )
    joined = incentives.join(per_task, incentives["task_id"] == per_task["_ct"], "left")
    updated = joined.select(
        "id", "task_id", "worker_id",
        F.when(F.col("_ct").isNotNull(), F.col("_last")).otherwise(F.col("incentive")).cast(MONEY).alias("incentive"),
        "created_at",
    )
    have = incentives.select(F.col("task_id").alias("_have")).filter(F.col("_have").isNotNull())
    new_tasks = per_task.join(have, per_task["_ct"] == have["_have"], "left_anti").select(
        F.col("_first.seq").alias("seq"), F.col("_ct").alias("task_id"),
        F.col("_first.worker_id").alias("worker_id"), F.col("_last").cast(MONEY).alias("incentive"),
        F.col("_first.now").alias("created_at"),
    )
    loose = changes.filter(F.col("task_id").isNull()).select(
        "seq", "task_id", "worker_id", F.col("incentive").cast(MONEY).alias("incentive"),
        F.col("now").alias("created_at"),
    )
    inserted = assign_ids(new_tasks.unionByName(loose), ["seq"], high_water_mark(incentives)).drop("seq")
    return updated.unionByName(inserted)


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of a time such as ``06:00`` or ``7:15``; NULL when unreadable."""
    parts = F.split(text, ":", 2)
    hours = F.get(parts, 0).try_cast("int")
    minutes = F.get(parts, 1).try_cast("int")
    ok = hours.between(0, 23) & minutes.between(0, 59)
    return F.when(ok, hours * 60 + minutes)


def _clock_text(minutes: Column) -> Column:
    return F.when(minutes.isNotNull(), F.format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60))


def collector_day_plan(tasks: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per collector and collection date: tasks, tasks still open, first and last time.

    A task is open when its effective status (latest tracking status, else the stored one)
    is set and is not ``completed`` after ASCII lower-casing. Times are compared as clock
    times, so ``7:15`` comes before ``10:00``; unreadable times are left out of first and
    last. Tasks without a collector or a date are left out.
    """
    eff = overlay_tracking_status(tasks, tracking).filter(
        F.col("collector_id").isNotNull() & F.col("collection_date").isNotNull()
    )
    is_open = F.col("effective_status").isNotNull() & ~equals_ascii_ci(F.col("effective_status"), "completed")
    at = clock_minutes(F.col("collection_time"))
    agg = eff.groupBy("collector_id", F.col("collection_date").alias("date")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(is_open).alias("open_tasks"),
        F.min(at).alias("_first"),
        F.max(at).alias("_last"),
    )
    return agg.select(
        "collector_id", "date", "tasks", "open_tasks",
        _clock_text(F.col("_first")).alias("first_time"), _clock_text(F.col("_last")).alias("last_time"),
    )


def turnaround_times(leads: DataFrame, tasks: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per booking month: leads, those assigned and completed, and exact percentiles of the hours until then.

    The first task and the first completed event of a lead count; tasks, with their events, and events without a time don't.
    Percentiles are interpolated between ranked values, so a month with very many leads is ranked in parts.
    """
    timed = tasks.where("created_at is not null").select(F.col("id").alias("task_id"), "lead_id", "created_at")
    done = tracking.where(equals_ascii_ci(F.col("status"), "completed")).groupBy("task_id").agg(F.min("created_at").alias("done_at"))
    first = timed.where("lead_id is not null").join(done, "task_id", "left").groupBy("lead_id").agg(
        F.min("created_at").alias("assigned_at"), F.min("done_at").alias("done_at")
    )
    booked = leads.where("created_at is not null").select("id", "created_at").join(first, F.col("id") == F.col("lead_id"), "left")
    hours = lambda until: (epoch_seconds(F.col(until)) - epoch_seconds(F.col("created_at"))) / F.lit(3600.0)
    waits = materialize(booked.select(
        F.trunc("created_at", "month").alias("month"), F.col("lead_id").isNotNull().alias("assigned"), hours("assigned_at").alias("assign"),
        hours("done_at").alias("complete"),
    ), "waits")
    found = waits.groupBy("month").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("assigned").alias("assigned"), F.count("complete").alias("completed")
    )
    each = waits.select("month", F.explode(F.create_map(F.lit("assign"), "assign", F.lit("complete"), "complete")).alias("kind", "hours")).where("hours is not null")
    ranked = rank_within_group(each, ["month", "kind"], "hours", "place")
    counts = each.groupBy("month", "kind").agg(F.count(F.lit(1)).alias("n"))  # a few rows a month
    place, n, value = F.col("place") - 1, F.col("n"), F.col("hours")

    def percentile(percent: int) -> Column:
        below, part = F.floor((n - 1) * percent / 100), (n - 1) * percent % 100 / F.lit(100.0)
        low = F.max(F.when(place == below, value))
        high = F.max(F.when(place == F.least(below + 1, n - 1), value))
        return low + (high - low) * F.max(part)

    cut = ranked.join(F.broadcast(counts), ["month", "kind"]).groupBy("month", "kind").agg(percentile(50).alias("p50"), percentile(90).alias("p90"))
    of = lambda kind, p: F.max(F.when(F.col("kind") == kind, F.col(p)))
    wide = cut.groupBy("month").agg(
        of("assign", "p50").alias("assign_median"), of("complete", "p50").alias("complete_median"), of("complete", "p90").alias("complete_p90")
    )
    return found.join(wide, "month", "left")


def hand_over_tasks(collectors: DataFrame, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The collectors without those who left, and the tasks with the leavers' unfinished ones given to an heir.

    Leavers are ``inactive``, the heir is the lowest-id ``active`` collector, both in any case and untrimmed. A task is
    unfinished if its status is set and isn't ``completed``. Without an heir nothing changes.
    """
    heir = collectors.where(equals_ascii_ci(F.col("status"), "active")).select(F.min(F.struct("id", "name"))).scalar()
    left = collectors.where(equals_ascii_ci(F.col("status"), "inactive") & heir.isNotNull()).select(F.col("id").alias("_left"))
    joined = tasks.join(left, tasks["collector_id"] == left["_left"], "left")
    moves = F.col("_left").isNotNull() & F.col("status").isNotNull() & ~equals_ascii_ci(F.col("status"), "completed")
    new = {"collector_id": heir["id"], "collector_name": heir["name"]}
    changed = joined.select(*(F.when(moves, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in tasks.columns))
    return collectors.join(left, collectors["id"] == left["_left"], "left_anti"), changed
