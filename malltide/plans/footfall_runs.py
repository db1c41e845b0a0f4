"""One dated footfall run: fetch the last days again and show what changed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.functions.periods import restatement_window, wall_time
from malltide.plans import footfall as ff
from malltide.session import checkpointed, work_dir
from malltide.sinks.tablestore import TableStore
from malltide.sources.tables import Tables

DEFAULT_DAY = date(2025, 6, 14)
COUNTS = ("nr_entrada", "nr_saida")


@dataclass
class WindowRun:
    """``changes``: the run's hours with their counts before and after; ``counts``: hours per action."""

    changes: DataFrame
    counts: DataFrame


def window_of(day: date, days_back: int, first: date | None = None, last: date | None = None) -> tuple[date, date]:
    """First and last local day of a run; an explicit range counts only with both ends."""
    if first and last:
        return first, last
    start, end = restatement_window(day, days_back)
    return start.date(), end.date()


def window_changes(inside: DataFrame, day: date) -> DataFrame:
    """Hours fetched on ``day``, beside what earlier days' fetches gave, from the items in the window."""
    fetched = F.to_date("requested_at")
    fresh = ff.footfall_from_items(inside.where(fetched == F.lit(day)))
    before = ff.footfall_from_items(inside.where(fetched < F.lit(day))).select(
        *ff.FOOTFALL_KEY, *[F.col(c).alias(f"{c}_anterior") for c in COUNTS], F.lit(True).alias("known"))
    return fresh.join(before, ff.FOOTFALL_KEY, "left").select(
        *ff.FOOTFALL_KEY, *COUNTS, *[f"{c}_anterior" for c in COUNTS],
        F.when(F.col("known"), "updated").otherwise("inserted").alias("acao"))


def run_footfall_window(store: TableStore, api: DataFrame, day: date = DEFAULT_DAY, days_back: int = 3,
                        first: date | None = None, last: date | None = None) -> WindowRun:
    """Merge the hours fetched on ``day`` into the footfall table of the regular load.

    Hours outside the window stay as they are, and so do hours that a later day has
    fetched again: repeating an old run never brings back old counts.
    """
    window = window_of(day, days_back, first, last)
    # Only the window's hours are stored and compared, however long the history of pages is.
    inside = checkpointed(ff.counter_items(api).where(F.to_date("dt_fluxo").between(*map(F.lit, window)))
                          .select(*ff.FOOTFALL_KEY, *COUNTS, "requested_at", "page_offset", "pos"))
    changes = checkpointed(window_changes(inside, day))
    later = inside.where(F.to_date("requested_at") > F.lit(day)).select(*ff.FOOTFALL_KEY).distinct()
    created = wall_time(datetime.combine(day, time()) + timedelta(days=1))
    ff.footfall_table(store).upsert(
        changes.join(later, ff.FOOTFALL_KEY, "left_anti").select(
            *ff.FOOTFALL_KEY, *COUNTS, created.alias("dt_criacao"), F.to_date("dt_fluxo").alias("dia")),
        ff.FOOTFALL_KEY, insert_only=("dt_criacao",))
    return WindowRun(changes, changes.groupBy("acao").agg(F.count(F.lit(1)).alias("n_hours")))


def footfall_window_load_at(spark: SparkSession, root: str, day: date = DEFAULT_DAY, days_back: int = 3,
                            first: date | None = None, last: date | None = None) -> DataFrame:
    """Load the pages of the days before ``day`` into a fresh table, then run that day; returns its changes."""
    api = Tables(spark, root).api_responses
    store = TableStore(spark, work_dir(spark, "footfall-window"))
    ff.run_footfall_load(store, api.where(F.to_date("requested_at") < F.lit(day)), datetime.combine(day, time()))
    return run_footfall_window(store, api, day, days_back, first, last).changes
