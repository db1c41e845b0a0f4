"""The rent roll of many months at once, for trends in vacancy and billing.

A run per month would read every fact as often as there are months. Here each fact
is read once and reduced to months first; a month of sales or billing then serves
the (up to twelve) reports whose window covers it, and the gap between two
occupied months of a unit serves the reports that find the unit empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.plans import rent_roll as rr
from malltide.sources.tables import Tables

REPORT = "mes_relatorio"
WINDOW_MONTHS = 12


def next_month(month: str, step: int = 1) -> str:
    """The month (YYYYMM) ``step`` months later."""
    index = int(month[:4]) * 12 + int(month[4:]) - 1 + step
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def months_between(first: str, last: str) -> list[str]:
    months = [first] if first <= last else []
    while months and months[-1] < last:
        months.append(next_month(months[-1]))
    return months


def reports_where(months: list[str], covers) -> Column:
    """One row for each month of the report that ``covers(month, month after)`` holds for."""
    known = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(next_month(m)).alias("after")) for m in months])
    return F.explode(F.transform(F.filter(known, lambda m: covers(m["month"], m["after"])), lambda m: m["month"])).alias(REPORT)


def monthly_in_reports(fact: DataFrame, day: str, amount: str, keys: list[str], months: list[str], malls) -> DataFrame:
    """Sum of ``amount`` per report and ``keys``, over rows whose ``day`` is in the report's window.

    A unit's months are brought together before they are copied for each report that they
    serve, so that the copies are summed where they are made.
    """
    dated = F.date_format(day, "yyyyMM")
    first = next_month(months[0], 1 - WINDOW_MONTHS)
    start, end = (f"{m[:4]}-{m[4:]}-01" for m in (first, next_month(months[-1])))
    monthly = fact.where((F.col(day) >= F.lit(start).cast("date")) & (F.col(day) < F.lit(end).cast("date"))
                         & F.col("id_shopping").isin(list(malls))).groupBy(*keys, dated.alias("dated")).agg(F.sum(amount).alias("total"))
    earliest = {m: next_month(m, 1 - WINDOW_MONTHS) for m in months}
    starts = F.create_map(*[F.lit(x) for pair in earliest.items() for x in pair])
    served = monthly.repartition(*rr.UNIT_KEY).select(*keys, "total", reports_where(
        months, lambda month, _: (F.col("dated") <= month) & (F.col("dated") >= starts[month])))
    return served.groupBy(REPORT, *keys).agg(F.sum("total").cast("decimal(25,2)").alias("total"))


def empty_since(occupancy: DataFrame, months: list[str], malls) -> DataFrame:
    """Last occupied month and its contracts for each report that finds a unit empty.

    A report knows occupancy up to the month after its own. So an occupied month is
    the last one for all later reports until the next occupied month comes in sight.
    """
    unit = ["id_shopping", "id_luc"]
    occupied = (occupancy.where(F.col("id_shopping").isin(list(malls)))
                .groupBy(*unit, "dt_competencia")
                .agg(F.max(rr.counts_as_occupied()).alias("counts"), F.collect_set("id_contrato").alias("contracts"))
                .where("counts"))
    upcoming = F.lead("dt_competencia").over(Window.partitionBy(*unit).orderBy("dt_competencia"))
    return (occupied.withColumn("upcoming", upcoming)
            .select(*unit, "dt_competencia", "contracts", reports_where(
                months, lambda month, after: (F.col("dt_competencia") < month)
                & (F.col("upcoming").isNull() | (F.col("upcoming") > after))))
            .withColumn("id_contrato", F.explode("contracts")).drop("contracts"))


def not_yet_occupied(units: DataFrame, occupancy: DataFrame, months: list[str], malls) -> DataFrame:
    """Active units that had no occupancy row yet, for each report."""
    first = occupancy.where(F.col("id_shopping").isin(list(malls))).groupBy("id_shopping", "id_luc").agg(
        F.min("dt_competencia").alias("first"))
    return rr.active_units(units, malls).join(first, ["id_shopping", "id_luc"], "left").select(
        reports_where(months, lambda _, after: F.col("first").isNull() | (F.col("first") > after)),
        F.col("id_shopping").alias("shopping"), "luc", F.col("qt_metragem").alias("abl"), "vitrine",
        F.col("ds_subtipo_luc").alias("segmento"), F.col("ds_nivel").alias("piso"))


def rent_roll_history(units, contracts, occupancy, sales, billing, rates, first: str = "202301", last: str = "202505",
                      malls=rr.ALLOWED_MALLS) -> DataFrame:
    """The rent roll of every month from ``first`` to ``last`` (YYYYMM), with mes_relatorio before its columns.

    Each month has the rows that the daily report gives in the middle of the month
    after it. Units, contracts and rate card apply as they are now.
    """
    malls = rr.RentRollParams(malls=tuple(malls)).malls
    months, by = months_between(first, last), (REPORT,)
    if not months:
        raise ValueError(f"no month from {first} to {last}")
    leased = rr.occupied_units(units, contracts, occupancy, F.col("dt_competencia").isin(months), malls).withColumn(
        REPORT, F.col("dt_competencia"))
    unit_month = [*rr.UNIT_KEY, "dt_competencia"]
    sold = monthly_in_reports(sales, "dt_venda", "vl_informado_lojista", unit_month, months, malls)
    billed = monthly_in_reports(billing, "dt_referencia", "vl_faturado", [*unit_month, "id_conta"], months, malls)
    parts = [
        rr.leased_report(leased, units, contracts, rr.average_per_month(sold.withColumnRenamed("total", "venda_total"), by),
                         rr.with_billed_months(billed.withColumnRenamed("total", "faturamento"), by), malls, by),
        rr.vacant_report(rr.last_tenants(empty_since(occupancy, months, malls), units, contracts, malls, by), rates, by),
        rr.shell_report(not_yet_occupied(units, occupancy, months, malls), rates, by),
    ]
    leased, vacant, shells = (rr.to_report(part, by) for part in parts)
    return leased.unionByName(vacant).unionByName(shells)


def rent_roll_history_at(spark: SparkSession, root: str, first: str = "202301", last: str = "202505") -> DataFrame:
    t = Tables(spark, root)
    return rent_roll_history(t.mall_units, t.lease_contracts, t.unit_occupancy, t.tenant_sales, t.billing_lines, t.rate_card, first, last)
