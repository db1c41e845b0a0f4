"""Each month of the history against a run of the daily report for that month alone."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from malltide.plans import rent_roll as rr
from malltide.plans import rent_roll_history as rh
from malltide.sources.tables import Tables


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_months_equal_daily_reports(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    history = rh.rent_roll_history_at(spark, root).cache()
    assert history.select(rh.REPORT).distinct().count() == 29
    for month in ("202301", "202312", "202407", "202505"):
        after = rh.next_month(month)
        seen = t.unit_occupancy.where(F.col("dt_competencia") <= after)
        alone = rr.rent_roll(t.mall_units, t.lease_contracts, seen, t.tenant_sales, t.billing_lines, t.rate_card,
                             rr.RentRollParams(as_of=date(int(after[:4]), int(after[4:]), 15)))
        assert rows(history.where(F.col(rh.REPORT) == month).drop(rh.REPORT)) == rows(alone)


def test_a_month_does_not_depend_on_the_range(spark, sf0001):
    wide = rh.rent_roll_history_at(spark, sf0001, "202411", "202502").where(F.col(rh.REPORT) == "202412")
    assert rows(wide) == rows(rh.rent_roll_history_at(spark, sf0001, "202412", "202412"))


def test_months():
    assert rh.months_between("202311", "202402") == ["202311", "202312", "202401", "202402"]
    assert rh.months_between("202402", "202401") == []
    assert rh.next_month("202401", -11) == "202302"


def test_copies_for_reports_stay_where_they_are_made(spark):
    sales = spark.createDataFrame([], "id_shopping string, id_contrato string, id_luc string, dt_competencia string, "
                                      "dt_venda date, vl_informado_lojista decimal(15,2)")
    served = rh.monthly_in_reports(sales, "dt_venda", "vl_informado_lojista", [*rr.UNIT_KEY, "dt_competencia"],
                                   ["202411", "202412"], rr.ALLOWED_MALLS)
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id_shopping" in plan and f"hashpartitioning({rh.REPORT}" not in plan
