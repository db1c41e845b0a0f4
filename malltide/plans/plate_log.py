"""The plate queue kept as a log of status changes.

Intake and enrichment add events of the plates that they change, so that their
writes grow with the batch and not with the queue, and both can run at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time
from malltide.plans import plates as pl
from malltide.session import checkpointed, work_dir
from malltide.sinks.statuslog import EVENT, StatusLog
from malltide.sources.tables import Tables

QUEUE_SCHEMA = ("ds_placa string, ds_status string, ds_motivo_erro string, nr_tentativas int, "
                "dt_coleta timestamp_ntz, dt_insercao timestamp_ntz")


def plate_log(spark: SparkSession, path: str) -> StatusLog:
    return StatusLog(spark, path, "ds_placa", QUEUE_SCHEMA)


def start_log(log: StatusLog, queue: DataFrame) -> None:
    """Begin an empty log with the rows of an existing queue."""
    if not log.version():
        log.commit(queue.withColumn(EVENT, F.lit(1)), 0)


def log_intake(log: StatusLog, reads: DataFrame, as_of: datetime = pl.DEFAULT_INTAKE_AT) -> int:
    """Add an event for each plate that was never queued; returns the commit's number."""
    return log.append(lambda queue: pl.plate_intake(reads, queue, as_of).withColumn(EVENT, F.lit(1)))


def settled_events(queue: DataFrame, outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Two events for each pending plate with an outcome: its claim, then what the lookup gave."""
    found = queue.where(F.col("ds_status").isin(*pl.CLAIMABLE)).join(pl.one_outcome_per_plate(outcomes), "ds_placa")
    status, reason = F.col("_outcome.status"), F.col("_outcome.reason")
    steps = F.array(
        F.struct(F.lit("P").alias("ds_status"), F.col("ds_motivo_erro"), (F.col(EVENT) + 1).alias(EVENT)),
        F.struct(status.alias("ds_status"), F.when(status == "I", reason).otherwise(F.col("ds_motivo_erro")).alias("ds_motivo_erro"),
                 (F.col(EVENT) + 2).alias(EVENT)))
    return found.select("ds_placa", F.explode(steps).alias("step"), (F.col("nr_tentativas") + 1).alias("nr_tentativas"),
                        wall_time(as_of).alias("dt_coleta"), "dt_insercao").select("*", "step.*").drop("step")


def log_enrichment(log: StatusLog, api: DataFrame, as_of: datetime = pl.DEFAULT_LOOKUP_AT) -> int:
    """Claim and settle every pending plate that has landed lookup responses; returns the commit's number."""
    outcomes = checkpointed(pl.plate_lookup_outcomes(api))
    return log.append(lambda queue: settled_events(queue, outcomes, as_of))


def plate_status_log_at(spark: SparkSession, root: str) -> DataFrame:
    """Intake and enrichment over a folder's tables, logged in a fresh work folder; returns all events."""
    t = Tables(spark, root)
    log = plate_log(spark, work_dir(spark, "plate-log"))
    start_log(log, t.plate_queue)
    log_intake(log, t.plate_reads)
    log_enrichment(log, t.api_responses)
    return log.events().select("ds_placa", EVENT, *[c for c in pl.QUEUE_COLUMNS if c != "ds_placa"])
