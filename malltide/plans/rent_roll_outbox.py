"""Rent-roll envelopes waiting to be sent to a partner.

A mall's envelope is queued only when its items differ from those queued last, so
that nothing is sent twice. A sender takes ``unsent`` and records a receipt for
each envelope; whatever has none is offered again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.plans import rent_roll as rr
from malltide.plans.reports import DEFAULT_ORGANIZATION, DEFAULT_SCHEMA
from malltide.session import checkpointed, work_dir
from malltide.sinks.exports import JSON_OPTIONS, json_envelopes, json_item
from malltide.sinks.tablestore import TableStore

OUTBOX = "rent_roll_outbox"
ITEMS = "rent_roll_outbox_items"
RECEIPTS = "rent_roll_receipts"
OUTBOX_COLUMNS = ["dia", "shopping", "n_items", "n_novos", "n_removidos", "chave_envio"]


def item_counts(report: DataFrame) -> DataFrame:
    """How often each item, known by a digest of all its values, occurs in a mall's rent roll."""
    digest = F.sha2(F.to_json(json_item(report), JSON_OPTIONS), 256)
    return report.groupBy("shopping", digest.alias("item")).agg(F.count(F.lit(1)).alias("times"))


def last_queued(store: TableStore, day: date) -> DataFrame:
    """The items of each mall's last envelope queued before ``day``."""
    if not store.has_appended(ITEMS):
        return store.spark.createDataFrame([], "shopping string, item string, times_before long")
    earlier = store.read_appended(ITEMS).where(F.col("dia") < F.lit(day))
    last = earlier.groupBy("shopping").agg(F.max("dia").alias("dia"))
    return earlier.join(last, ["shopping", "dia"], "left_semi").select("shopping", "item", F.col("times").alias("times_before"))


def queue_changed(store: TableStore, report: DataFrame, day: date) -> None:
    """Queue the envelope of every mall whose ``report`` rows are not those queued last.

    Each day is a batch of its own that a replay writes again with the same keys.
    Malls without rows have no envelope.
    """
    report = checkpointed(report)
    times, before = (F.coalesce(name, F.lit(0)) for name in ("times", "times_before"))
    items = item_counts(report)
    changes = (items.join(last_queued(store, day), ["shopping", "item"], "full").groupBy("shopping").agg(
        F.sum(times).alias("n_items"),
        F.sum(F.greatest(times - before, F.lit(0))).alias("n_novos"),
        F.sum(F.greatest(before - times, F.lit(0))).alias("n_removidos"),
        # As many items as the mall's envelope holds in one value anyway.
        F.array_sort(F.collect_list(F.when(times > 0, F.concat_ws("*", "item", "times")))).alias("_content"))
        .where("n_items > 0 AND n_novos + n_removidos > 0"))
    key = F.sha2(F.concat_ws(",", F.lit(day).cast("string"), "shopping", "_content"), 256)
    queued = checkpointed(changes.select(F.lit(day).alias("dia"), "shopping", "n_items", "n_novos", "n_removidos",
                                         key.alias("chave_envio")))
    payloads = json_envelopes(report, "shopping", DEFAULT_ORGANIZATION, DEFAULT_SCHEMA).select("shopping", "payload")
    batch = day.strftime("%Y%m%d")
    # Items come last: a run that stops before them is repeated as if it had not begun.
    store.append_batch(OUTBOX, queued.join(payloads, "shopping").select(*OUTBOX_COLUMNS, "payload"), batch)
    store.append_batch(ITEMS, items.join(queued.select("shopping", "dia"), "shopping"), batch)


def record_receipts(store: TableStore, receipts: DataFrame, batch: str) -> None:
    """Note sent envelopes; needs chave_envio, other columns are kept as they are."""
    store.append_batch(RECEIPTS, receipts, batch)


def unsent(store: TableStore) -> DataFrame:
    """Queued envelopes without a receipt."""
    queued = store.read_appended(OUTBOX)
    if not store.has_appended(RECEIPTS):
        return queued
    return queued.join(store.read_appended(RECEIPTS).select("chave_envio"), "chave_envio", "left_anti").select(queued.columns)


def rent_roll_outbox_at(spark: SparkSession, root: str, first: date = date(2025, 6, 9), last: date = date(2025, 6, 15)) -> DataFrame:
    """Queue the changed envelopes of every run day from ``first`` to ``last`` in a fresh work folder.

    A rent roll depends on its run date only through the reporting period, so over the
    same tables only the first day of each period can bring changes.
    """
    store = TableStore(spark, work_dir(spark, "rent-roll-outbox"))
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    periods = [rr.RentRollParams(as_of=day).period for day in days]
    for n, day in enumerate(days):
        if n == 0 or periods[n] != periods[n - 1]:
            queue_changed(store, rr.rent_roll_at(spark, root, rr.RentRollParams(as_of=day)), day)
    return store.read_appended(OUTBOX).select(OUTBOX_COLUMNS)
