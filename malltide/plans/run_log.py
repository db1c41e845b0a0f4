"""A log of job runs: what each unit of a job read, found and loaded.

A unit is what can fail by itself: a parking source, or a folder of exports.
Every run is a batch of its own in an append-only table, so that earlier runs
stay and can be compared. Logging the same run again replaces its rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time
from malltide.plans import file_loads as fl
from malltide.plans import plate_jobs as pj
from malltide.plans import plates as pl
from malltide.plans import vehicle_jobs as vj
from malltide.plans import vehicles as vh
from malltide.sinks.tablestore import TableStore, conform
from malltide.sources.landed import base_name

RUN_LOG = "run_log"
SUMMARY_SCHEMA = ("ds_job string, ds_unidade string, ds_status string, n_lidos bigint, n_unicos bigint, "
                  "n_inseridos bigint, pct_novos double, ds_arquivo string, n_bytes bigint")


def summary_rows(job: str, counts: DataFrame, failed: Column | None = None) -> DataFrame:
    """``counts`` as rows of the log.

    Needs n_lidos; columns of the log that ``counts`` lacks are null. ``failed`` says
    which units were given up.
    """
    rows = conform(counts.withColumn("_failed", F.lit(False) if failed is None else F.coalesce(failed, F.lit(False))),
                   f"{SUMMARY_SCHEMA}, _failed boolean", {"ds_job": job})
    status = F.when(F.col("_failed"), "failed").when(F.col("n_lidos") == 0, "empty").otherwise("success")
    return rows.withColumns({
        "ds_job": F.lit(job), "ds_status": status,
        "pct_novos": F.try_divide(100.0 * F.col("n_inseridos"), F.col("n_unicos")),
    }).drop("_failed")


def intake_summary(result: pj.IntakeResult) -> DataFrame:
    """Reads and plates of each parking source, and of all of them (no unit)."""
    counts = result.summary.select(F.col("ds_origem").alias("ds_unidade"), F.col("n_reads").alias("n_lidos"),
                                   F.col("n_plates").alias("n_unicos"), F.col("n_new").alias("n_inseridos"))
    # A source that failed has no reads, hence no row yet.
    lost = counts.sparkSession.createDataFrame([(name, 0, 0, 0) for name in result.failed_sources],
                                               "ds_unidade string, n_lidos bigint, n_unicos bigint, n_inseridos bigint")
    return summary_rows("plate_intake", counts.unionByName(lost), F.col("ds_unidade").isin(result.failed_sources))


def consolidation_summary(result: vj.ConsolidationResult) -> DataFrame:
    return summary_rows("vehicle_consolidation", result.summary.select(
        F.col("n_read").alias("n_lidos"), F.col("n_unique").alias("n_unicos"), F.col("n_inserted").alias("n_inseridos")))


def snapshot_summary(result: fl.SnapshotResult) -> DataFrame:
    """The newest export of each subscriber folder; a table that was given up loaded none of its rows."""
    folders = result.audit.where(base_name(F.col("folder")).isin(list(fl.SNAPSHOT_TABLES)))
    failed = F.col("status") == "failed"
    return summary_rows("latest_snapshot_load", folders.select(
        F.col("folder").alias("ds_unidade"), F.col("rows").alias("n_lidos"), "status",
        F.when(failed, 0).otherwise(F.col("rows")).alias("n_inseridos"),
        F.col("file_key").alias("ds_arquivo"), F.col("bytes").alias("n_bytes")), failed)


def log_run(store: TableStore, summaries: list[DataFrame], run_at: datetime) -> DataFrame:
    """Add the summaries of a run to the log and return them as logged."""
    batch = run_at.strftime("%Y%m%d%H%M%S%f")
    for number, summary in enumerate(summaries):
        store.append_batch(RUN_LOG, summary.withColumn("dt_execucao", wall_time(run_at)), f"{batch}-{number}")
    return store.read_appended(RUN_LOG).where(F.col("dt_execucao") == wall_time(run_at))


def run_summaries_at(spark: SparkSession, root: str, run_at: datetime = pl.DEFAULT_INTAKE_AT) -> DataFrame:
    """Run plate intake, vehicle consolidation and the subscriber load in a fresh work folder; returns their log rows."""
    from malltide.session import work_dir
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    store = TableStore(spark, work_dir(spark, "run-summaries"))
    pj.seed_queue(store, t.plate_queue)
    intake = pj.run_plate_intake(spark, store, pj.sources_of(t.plate_reads))
    vehicles = vj.run_vehicle_consolidation(spark, store, vj.vehicle_detail_rows(t.api_responses), vh.DEFAULT_CONSOLIDATION_AT)
    exports = fl.run_latest_snapshot_load(spark, store, t.landed_files)
    logged = log_run(store, [intake_summary(intake), consolidation_summary(vehicles), snapshot_summary(exports)], run_at)
    return logged.drop("dt_execucao")
