"""Physical-plan checks for the relational queries.

No cartesian product or nested-loop join, no Python evaluation inside the
plan, and no window without a partition key (which would pull all rows into
one task).
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from malltide.plans import plates as pl
from malltide.plans import rent_roll as rr
from malltide.plans import vehicles as vh
from malltide.plans import weather as wx

QUERIES = [
    rr.active_units_at, rr.contract_area_at, rr.occupancy_snapshot_at, rr.monthly_sales_at,
    rr.avg_monthly_sales_at, rr.sales_per_area_at, rr.billing_by_account_at, rr.billed_months_at,
    rr.account_buckets_at, rr.total_billing_at, rr.rent_roll_leased_at, rr.last_occupancy_at,
    rr.never_occupied_at, rr.vacant_unit_rates_at, rr.rent_roll_vacant_at, rr.rent_roll_shell_at,
    rr.rent_roll_at, rr.leased_units_unbilled_at, rr.mall_vacancy_by_month_at,
    rr.sales_billing_monthly_at, rr.occupancy_cost_ratio_at,
    pl.validate_plate_reads_at, pl.approx_distinct_plates_at, pl.plate_intake_rows_at,
    pl.plate_source_summary_at, pl.plate_lookup_outcomes_at, pl.vehicle_detail_rows_at,
    pl.enrichment_outcome_counts_at, pl.priority_batch_at, pl.claim_batch_at, pl.settle_batch_at,
    pl.plate_enrichment_rows_at, pl.plate_queue_health_at,
    vh.vehicle_consolidation_rows_at, vh.catalog_price_parse_at, vh.mall_visitor_vehicle_value_at,
    
    
    wx.weather_rejects_at, wx.weather_history_at,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_unscalable_operators(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan"
    assert_windows_partitioned(plan)


def assert_windows_partitioned(plan: str) -> None:
    """Every window spec starts with a partition expression (no sort direction)."""
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        first = spec.strip().rstrip(",").split(", ")[0]
        assert first and " ASC" not in first and " DESC" not in first, spec


def test_window_check_catches_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("x", F.sum("id").over(Window.orderBy("id")))
    with pytest.raises(AssertionError):
        assert_windows_partitioned(physical_plan(bad))
    good = spark.range(5).withColumn("x", F.sum("id").over(Window.partitionBy("id").orderBy("id")))
    assert_windows_partitioned(physical_plan(good))
