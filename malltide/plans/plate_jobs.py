"""Scheduled plate jobs: intake into the queue and enrichment of queued plates.

The jobs keep their state in a ``TableStore``: the plate queue is replaced by
writing a new version, detail rows are appended per batch id. Results are
written before the queue that refers to them, and a replayed batch overwrites
its own detail batch instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time

from malltide.operators.apart import all_or_apart
from malltide.plans import plates as pl
from malltide.sinks.tablestore import TableStore

QUEUE = "plate_queue"
QUARANTINE = "plate_quarantine"
DETAILS = "vehicle_details"


@dataclass
class IntakeResult:
    inserted: DataFrame
    summary: DataFrame
    failed_sources: list[str] = field(default_factory=list)


def seed_queue(store: TableStore, queue: DataFrame) -> None:
    """Start the store's queue from an existing queue table when it has none."""
    if not store.exists(QUEUE):
        store.replace(QUEUE, queue.select(*pl.QUEUE_COLUMNS))


def run_plate_intake(
    spark: SparkSession,
    store: TableStore,
    sources: dict[str, Callable[[], DataFrame]],
    as_of: datetime = pl.DEFAULT_INTAKE_AT,
) -> IntakeResult:
    """Queue every plate seen by the sources that the queue does not hold yet.

    A source that fails, when it is opened or while it is read, counts as empty and
    is reported. Plates too
    long for the queue key go to the quarantine table instead of failing the
    load. Re-running on the same input inserts nothing.
    """
    parts = {name: lambda name=name, load=load: load().select(F.lit(name).alias("ds_origem"), "placa")
             for name, load in sources.items()}
    empty = spark.createDataFrame([], "ds_origem string, placa string")
    reads, failed = all_or_apart(lambda: reduce(DataFrame.unionByName, [part() for part in parts.values()], empty), parts)
    if reads is None:
        reads = empty
    queue = store.read(QUEUE)
    new_rows = pl.plate_intake(reads, queue, as_of)
    summary = pl.plate_source_summary(reads, queue)
    stamp = as_of.strftime("%Y%m%d%H%M%S")
    store.append_batch(QUARANTINE, pl.intake_quarantine(reads), stamp)
    # The new queue version is the old one plus the new keys; the inserted rows
    # are read back from it so callers see exactly what was committed.
    committed = store.replace(QUEUE, queue.unionByName(new_rows))
    inserted = committed.join(new_rows.select("ds_placa"), "ds_placa", "left_semi")
    return IntakeResult(inserted=inserted, summary=summary, failed_sources=failed)


@dataclass
class EnrichmentResult:
    queue: DataFrame
    counts: DataFrame


def run_plate_enrichment(
    spark: SparkSession,
    store: TableStore,
    api: DataFrame,
    as_of: datetime = pl.DEFAULT_LOOKUP_AT,
) -> EnrichmentResult:
    """Settle every pending plate that has landed lookup responses.

    Detail rows of successful plates are appended first (batch id = run time,
    so a replay overwrites rather than duplicates), then the new queue version
    is written.
    """
    queue = store.read(QUEUE)
    new_queue = pl.plate_enrichment(queue, api, as_of)
    claimed = queue.where(F.col("ds_status").isin(*pl.CLAIMABLE)).select("ds_placa")
    details = pl.vehicle_detail_rows(api).join(claimed, "ds_placa", "left_semi").select(
        "*", wall_time(as_of).alias("dt_insercao"))
    store.append_new(DETAILS, details, as_of.strftime("%Y%m%d%H%M%S"),
                     [c for c in details.columns if c != "dt_insercao"])
    committed = store.replace(QUEUE, new_queue)
    changed = committed.join(claimed, "ds_placa", "left_semi")
    counts = changed.groupBy(F.col("ds_status").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_plates"))
    return EnrichmentResult(queue=committed, counts=counts)


# ---------------------------------------------------------------- jobs over a data folder


def sources_of(reads: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    names = [r[0] for r in reads.select("ds_origem").distinct().collect()]
    return {n: (lambda n=n: reads.where(F.col("ds_origem") == n)) for n in sorted(names)}


def plate_intake_at(spark, root, as_of: datetime = pl.DEFAULT_INTAKE_AT):
    """Run the intake job in a fresh work folder; returns the queued rows."""
    from malltide.session import work_dir
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    store = TableStore(spark, work_dir(spark, "plate-intake"))
    seed_queue(store, t.plate_queue)
    return run_plate_intake(spark, store, sources_of(t.plate_reads), as_of).inserted


def plate_enrichment_at(spark, root, as_of: datetime = pl.DEFAULT_LOOKUP_AT):
    """Run the enrichment job in a fresh work folder; returns the new queue."""
    from malltide.session import work_dir
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    store = TableStore(spark, work_dir(spark, "plate-enrichment"))
    seed_queue(store, t.plate_queue)
    return run_plate_enrichment(spark, store, t.api_responses, as_of).queue
