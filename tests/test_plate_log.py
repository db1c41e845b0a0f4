"""The log of plate status changes: same queue as the jobs that rewrite it, and no lost updates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from malltide.plans import plate_log
from malltide.plans import plates as pl
from malltide.sinks.statuslog import EVENT, Overtaken, StatusLog
from malltide.sources.tables import Tables


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_last_events_are_the_queue(spark, request, scratch_dir, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    events = plate_log.plate_status_log_at(spark, t.root).cache()
    queue = t.plate_queue.select(*pl.QUEUE_COLUMNS)
    queue = queue.unionByName(pl.plate_intake(t.plate_reads, queue))
    last = events.groupBy("ds_placa").agg(F.max(F.struct(EVENT, *pl.QUEUE_COLUMNS)).alias("e")).select("e.*")
    assert rows(last.select(*pl.QUEUE_COLUMNS)) == rows(pl.plate_enrichment(queue, t.api_responses))
    per_plate = events.groupBy("ds_placa").agg(F.sort_array(F.collect_list(EVENT)).alias("n"), F.count("*").alias("times"))
    assert per_plate.where("n != sequence(1, int(times))").count() == 0 and per_plate.agg(F.max("times")).first()[0] == 3


def test_a_batch_writes_its_own_plates_only(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    log = plate_log.plate_log(spark, scratch_dir + "/log")
    plate_log.start_log(log, t.plate_queue)
    pending = log.current().where(F.col("ds_status").isin(*pl.CLAIMABLE)).orderBy("ds_placa").limit(10)
    outcomes = pending.select("ds_placa", F.lit("S").alias("ds_status"), F.lit(None).cast("string").alias("ds_motivo_erro"))
    n = log.append(lambda queue: plate_log.settled_events(queue, outcomes, pl.DEFAULT_LOOKUP_AT))
    assert spark.read.parquet(f"{log.path}/commits/{n:09d}").count() == 2 * pending.count()
    plate_log.log_intake(log, t.plate_reads)
    again = plate_log.log_intake(log, t.plate_reads)
    assert spark.read.parquet(f"{log.path}/commits/{again:09d}").count() == 0


def test_two_writers_lose_nothing(spark, scratch_dir):
    log = StatusLog(spark, scratch_dir + "/log", "id", "id int, count int")
    log.commit(spark.range(4).select("id", F.lit(0).alias("count"), F.lit(1).alias(EVENT)), 0)
    with pytest.raises(Overtaken):
        log.commit(log.events(), 0)

    def count_up(_):
        log.append(lambda now: now.select("id", (F.col("count") + 1).alias("count"), (F.col(EVENT) + 1).alias(EVENT)), tries=50)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(count_up, range(6)))
    assert rows(log.current().select("id", "count")) == [(i, 6) for i in range(4)]
    before = rows(log.events())
    log.compact()
    assert rows(log.events()) == before
    count_up(0)
    assert rows(log.current().select("id", "count")) == [(i, 7) for i in range(4)] and len(before) + 4 == log.events().count()
