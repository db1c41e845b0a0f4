"""Leases compared over time: sales against the year before, and what ends when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.plans import rent_roll as rr
from malltide.plans import rent_roll_sql as rr_sql
from malltide.sources.tables import Tables


def same_store_sales(sales: DataFrame, units: DataFrame, params: rr.RentRollParams = rr.RentRollParams()) -> DataFrame:
    """Sales growth over the same month of the year before, of leases that traded in both.

    New and closed shops would otherwise pass for growth or decline. The year before
    comes from a window over each lease's months, so sales are read and shuffled once.
    """
    monthly = (sales.where(F.col("id_shopping").isin(list(params.malls)) & (F.col("dt_competencia") <= params.period.month))
               .groupBy(*rr.UNIT_KEY, "dt_competencia").agg(F.sum("vl_informado_lojista").alias("sold")))
    number = F.substring("dt_competencia", 1, 4).try_cast("int") * 12 + F.substring("dt_competencia", 5, 2).try_cast("int")
    year_before = Window.partitionBy(*rr.UNIT_KEY).orderBy("number").rangeBetween(-12, -12)
    compared = monthly.withColumn("number", number).withColumn(
        "before", F.when(F.col("number").isNotNull(), F.sum("sold").over(year_before)))
    both = F.col("sold").isNotNull() & F.col("before").isNotNull()
    segments = units.select("id_shopping", "id_luc", F.col("ds_subtipo_luc").alias("segmento"))
    grouped = (compared.join(segments, ["id_shopping", "id_luc"], "left")
               .groupBy("id_shopping", "segmento", "dt_competencia")
               .agg(F.count(F.when(both, 1)).alias("n_lojas"),
                    *[F.sum(amount).cast("decimal(35,2)").alias(name) for name, amount in (
                        ("venda", F.when(both, F.col("sold"))), ("venda_ano_anterior", F.when(both, F.col("before"))),
                        ("venda_total", F.col("sold")))])
               .where("n_lojas > 0"))
    growth = F.try_divide(F.col("venda").cast("double"), F.col("venda_ano_anterior").cast("double")) - 1
    return grouped.withColumn("crescimento", growth)


def lease_expiry_exposure(units, contracts, occupancy, billing, params: rr.RentRollParams = rr.RentRollParams()) -> DataFrame:
    """Contracts, leased area and average billing per mall and quarter in which contracts formally end.

    Area belongs to a contract and billing to its units, so units are summed up per
    contract before anything is counted.
    """
    leased = rr.occupancy_snapshot(units, contracts, occupancy, params).select(*rr.UNIT_KEY, "abl", "vencimento").distinct()
    per_contract = (leased.join(rr.total_billing(billing, params), rr.UNIT_KEY, "left")
                    .groupBy("id_shopping", "id_contrato")
                    .agg(F.max("abl").alias("abl"), F.max(F.to_date("vencimento", "dd/MM/yyyy")).alias("ends"),
                         F.sum("faturamento_total").alias("billed")))
    quarter = F.concat(F.year("ends"), F.lit("-Q"), F.quarter("ends"))
    grouped = (per_contract.groupBy("id_shopping", F.when(F.col("ends") < F.lit(params.as_of), "vencido").otherwise(quarter).alias("trimestre"))
               .agg(F.count(F.lit(1)).alias("n_contratos"), F.sum("abl").cast("decimal(32,2)").alias("abl"),
                    F.sum("billed").cast("decimal(38,2)").alias("faturamento")))
    total = F.sum("abl").over(Window.partitionBy("id_shopping"))
    return grouped.withColumn("parcela_abl", F.try_divide(F.col("abl").cast("double"), total.cast("double")))


def same_store_sales_at(spark: SparkSession, root: str, params: rr.RentRollParams = rr.RentRollParams()) -> DataFrame:
    t = Tables(spark, root)
    return same_store_sales(t.tenant_sales, t.mall_units, params)


def lease_expiry_exposure_at(spark: SparkSession, root: str, params: rr.RentRollParams = rr.RentRollParams()) -> DataFrame:
    t = Tables(spark, root)
    return lease_expiry_exposure(t.mall_units, t.lease_contracts, t.unit_occupancy, t.billing_lines, params)


# ---------------------------------------------------------------- expected results as SQL, for tests

SAME_STORE_SALES_SQL = """
WITH s AS (
  SELECT id_shopping, id_contrato, id_luc, dt_competencia AS m, sum(vl_informado_lojista) AS v
  FROM tenant_sales
  WHERE id_shopping IN ('PVT', 'LGB', 'SRN', 'CMT', 'VDA', 'AUR') AND dt_competencia <= '202505'
  GROUP BY ALL
)
SELECT now.id_shopping, u.ds_subtipo_luc AS segmento, now.m AS dt_competencia, count(now.v + ago.v) AS n_lojas,
  sum(now.v) FILTER (ago.v IS NOT NULL) AS venda, sum(ago.v) FILTER (now.v IS NOT NULL) AS venda_ano_anterior,
  sum(now.v) AS venda_total,
  CAST(sum(now.v) FILTER (ago.v IS NOT NULL) AS DOUBLE) / nullif(CAST(sum(ago.v) FILTER (now.v IS NOT NULL) AS DOUBLE), 0) - 1 AS crescimento
FROM s now
LEFT JOIN s ago ON (ago.id_shopping, ago.id_contrato, ago.id_luc) = (now.id_shopping, now.id_contrato, now.id_luc)
  AND CAST(ago.m AS INTEGER) + 100 = CAST(now.m AS INTEGER)
LEFT JOIN mall_units u ON u.id_shopping = now.id_shopping AND u.id_luc = now.id_luc
GROUP BY 1, 2, 3 HAVING count(now.v + ago.v) > 0
"""

LEASE_EXPIRY_EXPOSURE_SQL = f"""
WITH snapshot AS ({rr_sql.OCCUPANCY_SNAPSHOT_SQL}),
bills AS ({rr_sql.TOTAL_BILLING_SQL}),
leases AS (
  SELECT DISTINCT s.id_shopping, s.id_contrato, s.abl, c.dt_fim_formal AS ends
  FROM snapshot s JOIN lease_contracts c USING (id_shopping, id_contrato)
),
billed AS (
  SELECT id_shopping, id_contrato, sum(faturamento_total) AS billed
  FROM (SELECT DISTINCT id_shopping, id_contrato, id_luc FROM snapshot) JOIN bills USING (id_shopping, id_contrato, id_luc)
  GROUP BY ALL
),
quarters AS (
  SELECT id_shopping,
    CASE WHEN ends < DATE '2025-06-15' THEN 'vencido' ELSE year(ends) || '-Q' || quarter(ends) END AS trimestre,
    count(*) AS n_contratos, sum(abl) AS abl, sum(billed) AS faturamento
  FROM leases LEFT JOIN billed USING (id_shopping, id_contrato) GROUP BY 1, 2
)
SELECT *, CAST(abl AS DOUBLE) / nullif(CAST(sum(abl) OVER (PARTITION BY id_shopping) AS DOUBLE), 0) AS parcela_abl FROM quarters
"""
