"""Visitors, parked vehicles, sales and weather of each mall, day by day."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.functions.plates import valid_plate
from malltide.plans import footfall as ff
from malltide.plans.weather import weather_history
from malltide.sources.tables import Tables

#: The city whose weather counts for a mall.
WEATHER_CITIES = {"PVT": 1, "LGB": 2, "SRN": 3, "CMT": 4, "VDA": 5, "AUR": 5}
MALL_DAY = ["id_shopping", "dia"]


def mall_day_panel(by_mall: DataFrame, reads: DataFrame, sales: DataFrame, weather: DataFrame,
                   cities: dict[str, int] = WEATHER_CITIES) -> DataFrame:
    """One row per mall and day on which visitors, vehicles or sales were recorded.

    Takes the visitors from ``by_mall`` (``footfall_by_mall_day``). A source
    without data for a day gives null, never 0. indice_vendas compares a day's sales
    with the mall's mean over the same weekday, so that weekends do not look like growth.
    Each source is reduced to days first; only days are combined, and weather is looked
    up for days that exist.
    """
    visitors = by_mall.select(F.col("ds_sigla").alias("id_shopping"), "dia", F.col("entradas").alias("visitantes"))
    vehicles = (reads.select("id_shopping", F.to_date("dt_leitura").alias("dia"), valid_plate(F.col("placa")).alias("plate"))
                .where("plate IS NOT NULL").groupBy(MALL_DAY).agg(F.countDistinct("plate").alias("veiculos")))
    sold = (sales.groupBy("id_shopping", F.col("dt_venda").alias("dia"))
            .agg(F.sum("vl_informado_lojista").cast("decimal(25,2)").alias("vendas")))
    sources = [days.where(F.col("id_shopping").isin(list(cities)) & F.col("dia").isNotNull())
               for days in (visitors, vehicles, sold)]
    # Every source has a mall and day at most once, so max only puts its value into the common row.
    panel = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).groupBy(MALL_DAY).agg(
        *[F.max(name).alias(name) for name in ("visitantes", "veiculos", "vendas")])
    conditions = weather.groupBy(F.col("id_cidade").alias("city"), F.col("dt_previsao").alias("day")).agg(
        F.avg("nr_chuva_mm").alias("chuva_mm"), F.avg("nr_temperatura_atual").alias("temperatura"))
    city = F.create_map(*map(F.lit, chain.from_iterable(cities.items())))[F.col("id_shopping")]
    same_weekday = Window.partitionBy("id_shopping", F.weekday("dia"))
    amount = F.col("vendas").cast("double")
    return (panel.join(conditions, (city == F.col("city")) & (F.col("dia") == F.col("day")), "left")
            .select(*MALL_DAY, "visitantes", "veiculos", "vendas", "chuva_mm", "temperatura",
                    F.try_divide(amount, F.avg(amount).over(same_weekday)).alias("indice_vendas")))


def mall_day_panel_at(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    by_mall = ff.footfall_by_mall_day(ff.footfall(t.api_responses), ff.camera_dimension(t.api_responses))
    return mall_day_panel(by_mall, t.plate_reads, t.tenant_sales, weather_history(t.api_responses))
