"""Scheduled vehicle jobs: consolidation, pricing and the fact rebuild.

State lives in a ``TableStore``. Price rows are appended per batch (a replay
overwrites its own batch), the vehicle queue is settled after the price rows
are written, and the fact table is replaced only once its new version has been
written completely.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time

from malltide.session import checkpointed

from malltide.plans import vehicles as vh
from malltide.plans.plates import vehicle_detail_rows
from malltide.sinks.tablestore import TableStore

VEHICLE_QUEUE = "vehicle_queue"
PRICES = "vehicle_prices"
FACT = "vehicle_fact"

DEFAULT_PRICING_AT = datetime(2025, 6, 15, 11, 15, 0)
DEFAULT_FACT_AT = datetime(2025, 6, 15, 12, 0, 0)


def _empty_queue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], vh.VEHICLE_QUEUE_SCHEMA)


@dataclass
class ConsolidationResult:
    inserted: DataFrame
    summary: DataFrame


def run_vehicle_consolidation(spark: SparkSession, store: TableStore, details: DataFrame,
                              as_of: datetime = vh.DEFAULT_CONSOLIDATION_AT) -> ConsolidationResult:
    """Add distinct new vehicles from successful lookups to the pricing queue."""
    store.create_if_absent(VEHICLE_QUEUE, _empty_queue(spark))
    queue = store.read(VEHICLE_QUEUE)
    new_rows = vh.vehicle_consolidation(details, queue, as_of)
    summary = vh.consolidation_summary(details, queue)
    committed = store.replace(VEHICLE_QUEUE, queue.unionByName(new_rows))
    inserted = committed.join(new_rows.select(*vh.VEHICLE_KEY), vh.VEHICLE_KEY, "left_semi")
    return ConsolidationResult(inserted=inserted, summary=summary)


@dataclass
class PricingResult:
    prices: DataFrame
    queue: DataFrame
    counts: DataFrame


def run_vehicle_pricing(spark: SparkSession, store: TableStore, catalog: DataFrame,
                        as_of: datetime = DEFAULT_PRICING_AT) -> PricingResult:
    """Price every pending vehicle of the queue and settle it (S, I or E with reason)."""
    queue = store.read(VEHICLE_QUEUE)
    pending = queue.where(F.col("ds_status").isin("P", "E", "N"))
    stamp = wall_time(as_of)
    matches = checkpointed(vh.catalogue_match(pending, catalog))
    found = vh.priced_matches(matches, catalog)
    prices = found.select(
        "*", stamp.alias("dt_consulta_fipe"), stamp.alias("dt_insercao"))
    batch = as_of.strftime("%Y%m%d%H%M%S")
    store.append_new(PRICES, prices, batch, [*vh.PRICE_KEY, "nr_mes_referencia", "nr_ano_referencia"])
    outcomes = vh.outcomes_of(matches, found)
    committed = store.replace(VEHICLE_QUEUE, vh.settle_vehicle_queue(queue, outcomes))
    counts = outcomes.groupBy(F.col("ds_status").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_vehicles"))
    written = store.read_appended(PRICES).where(F.col("dt_insercao") == stamp)
    return PricingResult(prices=written, queue=committed, counts=counts)


@dataclass
class FactResult:
    fact: DataFrame
    stats: DataFrame


def run_vehicle_fact_refresh(spark: SparkSession, store: TableStore, details: DataFrame,
                             prices: DataFrame) -> FactResult:
    """Rebuild the vehicle fact; the old contents stay current until the new ones are written."""
    new_fact = vh.vehicle_fact(details, prices)
    store.create_if_absent(FACT, new_fact)
    fact = store.replace(FACT, new_fact)
    return FactResult(fact=fact, stats=vh.fact_stats(fact))


# ---------------------------------------------------------------- jobs over a data folder


def _store(spark, name):
    from malltide.session import work_dir

    return TableStore(spark, work_dir(spark, name))


def vehicle_consolidation_at(spark, root):
    """Run consolidation into an empty queue; returns the queued vehicles."""
    from malltide.sources.tables import Tables

    details = vehicle_detail_rows(Tables(spark, root).api_responses)
    return run_vehicle_consolidation(spark, _store(spark, "vehicle-consolidation"), details).inserted


def vehicle_pricing_at(spark, root):
    """Consolidate then price; returns the written price rows in the published columns."""
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    store = _store(spark, "vehicle-pricing")
    run_vehicle_consolidation(spark, store, vehicle_detail_rows(t.api_responses))
    prices = run_vehicle_pricing(spark, store, t.vehicle_catalog).prices
    return prices.select(*vh.PRICE_COLUMNS)


def vehicle_fact_refresh_at(spark, root):
    """Consolidate, price and rebuild the fact; returns the committed fact."""
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    store = _store(spark, "vehicle-fact")
    details = checkpointed(vehicle_detail_rows(t.api_responses))
    run_vehicle_consolidation(spark, store, details)
    prices = run_vehicle_pricing(spark, store, t.vehicle_catalog).prices
    return run_vehicle_fact_refresh(spark, store, details, prices).fact
