"""Plan checks: the views run without Python evaluation and without funnelling rows into one
partition, and their scans read only the columns they use."""

from __future__ import annotations

import os
import re

import pytest

from labspark.plans import views

VIEW_JOBS = [n[: -len("_job")] for n in dir(views) if n.endswith("_job")]
# One row per calendar day is the only input a single-partition window may see.
BOUNDED_SINGLE_PARTITION = {"dashboard_history"}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(VIEW_JOBS))
def test_view_plan(spark, data_root, name):
    plan = _plan(getattr(views, f"{name}_job")(spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan


def _read_schemas(plan: str) -> list[list[str]]:
    out = []
    for line in plan.split("\n"):
        m = re.search(r"ReadSchema: struct<(.*)>", line)
        if m:
            out.append(re.findall(r"(?:^|,)(\w+):", m.group(1)))
    return out


def test_scans_read_only_used_columns(spark, data_root):
    plan = _plan(views.collector_worklist_job(spark, os.path.join(data_root, "sf0.001")))
    schemas = _read_schemas(plan)
    assert ["id", "amount"] in schemas
    assert all("fcm_token" not in cols and "cancel_reason" not in cols for cols in schemas)
    assert "PushedFilters: [IsNotNull(collector_id)]" in plan


def test_dashboard_history_window_sees_days_only(spark, data_root):
    plan = _plan(views.dashboard_history_job(spark, os.path.join(data_root, "sf0.001")))
    single = plan[plan.index("SinglePartition"):]
    assert "HashAggregate" in single.split("Scan parquet")[0] or "HashAggregate" in single
