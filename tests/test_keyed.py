"""Table primitives against sequential replay and brute force, however the data is split."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labspark.operators.keyed import (
    _range_number, apply_keyed_changes, assign_ids, delete_rows, insert_if_absent, latest_per_key,
    rank_within_group, renumbering, with_new_id,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

changes_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["new", "ongoing", "completed", None, ""])),
    max_size=25,
)


@SETTINGS
@given(changes=changes_strategy, parts=st.integers(1, 5))
def test_keyed_update_equals_replay(spark, changes, parts):
    table = [(i, f"s{i}") for i in range(1, 5)]
    batch = [(k, seq, v) for seq, (k, v) in enumerate(changes)]
    model = dict(table)
    for k, _, v in batch:
        if k in model:
            model[k] = v
    t = spark.createDataFrame(table, "id long, status string").repartition(parts)
    c = spark.createDataFrame(batch, "id long, seq long, status string").repartition(parts)
    got = {r.id: r.status for r in apply_keyed_changes(t, c, "id", ["status"]).collect()}
    assert got == model


@SETTINGS
@given(
    stamps=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=0, max_size=40),
    parts=st.integers(1, 6),
    last=st.integers(0, 1000),
)
def test_assign_ids_gap_free_in_order(spark, stamps, parts, last):
    rows = [(i * 3 + 1, s) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "key long, ts long").repartition(parts)
    out = assign_ids(df, ["ts", "key"], last, id_col="new_id", num_buckets=parts)
    got = sorted((r.new_id, r.key) for r in out.collect())
    expected_order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == [(last + n + 1, r[0]) for n, r in enumerate(expected_order)]


@SETTINGS
@given(groups=st.lists(st.sampled_from([1, 1, 1, 1, 2, 3, 4]), max_size=60), parts=st.integers(1, 6))
def test_rank_within_group_with_hot_group(spark, groups, parts):
    rows = [(g, i * 7 % 101 + i * 1000) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g long, o long").repartition(parts)
    got = {(r.g, r.o): r.step for r in rank_within_group(df, ["g"], "o", "step", parts, largest_group=5).collect()}
    want = {}
    for g in set(groups):
        for step, o in enumerate(sorted(o for gg, o in rows if gg == g), start=1):
            want[(g, o)] = step
    assert got == want


def test_latest_per_key_null_group_and_late_rows(spark):
    # Event 9 at 08:00 arrives before event 5 at 09:00: the highest id wins.
    df = spark.createDataFrame(
        [(9, 1, "08:00"), (5, 1, "09:00"), (3, None, "a"), (4, None, "b")], "id long, k long, t string"
    )
    got = {r.k: r.id for r in latest_per_key(df, "k", "id").collect()}
    assert got == {1: 9, None: 4}


def test_insert_if_absent_sample_types(spark):
    table = spark.createDataFrame([(1, "Blood")], "id long, name string")
    rows = spark.createDataFrame(
        [(1, "Blood"), (2, "blood"), (3, "blood"), (4, None), (5, None)], "seq long, name string"
    )
    got = sorted((r.id, r.name) for r in insert_if_absent(table, rows, "name", ["seq"]).collect())
    assert got == [(2, "blood"), (3, None), (4, None)]


def test_delete_rows_ignores_unknown_and_null(spark):
    table = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    ids = spark.createDataFrame([(2,), (9,), (None,)], "id long")
    assert sorted(r.id for r in delete_rows(table, ids).collect()) == [1, 3]


def test_numbering_with_adaptive_bucket_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("key"), (F.col("id") % 3).alias("ts"))
        out = assign_ids(df, ["ts", "key"], 10, id_col="n")
        got = sorted((r.n, r.ts, r.key) for r in out.collect())
        want = sorted((r.ts, r.key) for r in df.collect())
        assert [(n, ts, key) for n, ts, key in got] == [(10 + i + 1, ts, key) for i, (ts, key) in enumerate(want)]
        ranked = rank_within_group(df, ["ts"], "key", "step", largest_group=500)
        assert sorted(r.step for r in ranked.filter("ts = 1").collect()) == list(range(1, 1001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_far_ids_do_not_crowd_one_range(spark):
    rows = spark.range(20_000).union(spark.range(10**15, 10**15 + 1))
    sizes = [r["count"] for r in rows.groupBy(_range_number(rows, "id", 8)).count().collect()]
    assert max(sizes) < 2 * 20_001 / 8
    assert assign_ids(rows, ["id"], 5, id_col="n", num_buckets=8).where("id = 19999 or id > 20000").agg(F.sum("n")).first()[0] == 20_005 + 20_006


@pytest.mark.parametrize("most_blocks", [16_384, 0])
def test_new_ids_follow_the_order_of_the_old_ones(spark, most_blocks):
    ids = [-40_000, -1, 0, 1, 6, 7, 8, 9, 32_766, 32_767, 32_768, 65_535, 65_536, 900_000_000_000]
    numbers = renumbering(spark.createDataFrame([(i,) for i in reversed(ids)], "id long"), 100, most_blocks)
    asked = spark.createDataFrame([(i,) for i in (*ids, 2, 10, 32_769, 500_000, None)], "task_id long")
    found = {r.task_id: r.new for r in with_new_id(asked, "task_id", numbers, "new").collect()}
    assert found == {old: 101 + k for k, old in enumerate(ids)} | dict.fromkeys((2, 10, 32_769, 500_000, None))
