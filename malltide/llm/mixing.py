"""Mix document sources to target weights, measured in words.

Every source gets a share of all words by its weight, but never more than a set
number of epochs of its own. Whole epochs come first; the fraction left over is
drawn by weighted sampling without replacement: each document gets an
exponential arrival time whose rate is its quality weight, and the earliest
arrivals are taken until the source's word budget is reached (Efraimidis and
Spirakis, 2006).

Nothing is sorted per source. Arrival times fall into a fixed number of
intervals, words are summed per source and interval, and only the interval in
which a budget ends is sorted. A source may thus hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.llm.common import packed_row, stored, unpacked, word_count
from malltide.sources.tables import read_table

INTERVALS = 4096
SYMBOLS = r"[#*$%&|<>!]"


def text_quality(text: Column) -> Column:
    """A quality weight of 0.1 to 1 that falls with the share of symbols in a text."""
    symbols = F.regexp_count(text, F.lit(SYMBOLS)) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * symbols), F.lit(1.0))


def source_targets(sizes: DataFrame, shares: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Word target of each source from a table of (source, source_size).

    Sources take the ``shares`` in turn, ordered by code point with null last.
    A target stops at ``max_epochs`` times the source's size and the excess goes
    to the others by share: every target is the smaller of its cap and a common
    level times its share. With sources ordered by cap over share, that level is
    the largest value of (words left) / (shares left).
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (turn % len(shares) + 1).cast("int"))
    shared = sizes.select("source", "source_size", share.alias("share")).withColumn(
        "cap", F.col("source_size") * float(max_epochs))
    order = everywhere.orderBy(F.col("cap") / F.col("share"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("share").over(after))
    return (shared.withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.col("level") * F.col("share")).alias("target")))


def mix_sources(docs: DataFrame, shares: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3,
                quality: Column | None = None, seed: int = 17) -> DataFrame:
    """All rows of ``docs`` with how many of their words the mix takes.

    Needs the columns doc_id, text and source. Adds size (words of the text),
    source_size, target (of the row's source) and taken: the size times the
    number of copies in the mix. These four replace columns of the same name.

    * Null or blank texts have size 0 and take nothing; null is a source too.
    * Rows equal in doc_id and text arrive together: all of them are taken or none.
    * An empty table gives an empty result.
    * The draw depends on doc_id, text and ``seed`` only, so reruns agree.
    """
    text = F.col("text")
    uniform = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND(F.lit(2**63 - 1)) + 0.5) / float(2**63)
    weight = quality if quality is not None else text_quality(text)
    drawn = (docs.select(packed_row(docs), F.col("source").alias("source"), word_count(text).alias("size"),
                         (-F.ln(uniform) / weight).alias("arrival"),
                         F.xxhash64("text", "doc_id").alias("tie"))
             .withColumn("interval", F.floor(INTERVALS * F.col("arrival") / (1 + F.col("arrival"))).cast("int")))
    light = stored(drawn.drop("row"), "mix-draw")

    summed = light.groupBy("source", "interval").agg(F.sum("size").alias("words"))
    targets = source_targets(summed.groupBy("source").agg(F.sum("words").alias("source_size")), shares, max_epochs)
    plans = (targets
             .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
             .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("interval"))
    last = (summed.withColumn("before", running - F.col("words")).alias("s")
            .join(plans.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select("s.source", "interval", (F.col("budget") - F.col("before")).alias("room")))
    last = stored(last, "mix-last-interval")

    # In the last interval, arrivals count while at least half of the next one still fits.
    by_arrival = Window.partitionBy("l.source", "l.interval").orderBy("arrival", "tie")
    peers = Window.partitionBy("l.source", "l.interval", "arrival", "tie")
    cut = (light.alias("l").join(F.broadcast(last).alias("b"), F.col("l.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("l.interval") == F.col("b.interval")))
           .select("l.source", "l.interval", "arrival", "tie", "room",
                   F.sum("size").over(by_arrival).alias("upto"), F.sum("size").over(peers).alias("own"))
           .where(2 * F.col("upto") - F.col("own") <= 2 * F.col("room"))
           .groupBy("source").agg(F.max(F.struct("arrival", "tie")).alias("cut")))
    limits = (plans.alias("p")
              .join(last.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")), "left")
              .join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
              .select(F.col("p.source").alias("of"), "source_size", "target", "epochs",
                      F.col("interval").alias("last_interval"), "cut"))
    limits = stored(limits, "mix-limits")

    in_fraction = F.when(F.col("interval") < F.col("last_interval"), 1).when(
        (F.col("interval") == F.col("last_interval")) & (F.struct("arrival", "tie") <= F.col("cut")), 1).otherwise(0)
    mixed = (drawn.join(limits, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("taken", F.col("size") * (F.col("epochs") + in_fraction)))
    return unpacked(mixed, docs.columns, ["size", "source_size", "target", "taken"])


def copies_in_mix(mixed: DataFrame) -> DataFrame:
    """One row per copy of a document in the mix; documents without a taken word go."""
    times = F.coalesce(F.try_divide("taken", "size"), F.lit(0)).cast("int")
    return mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(1), times)))


def mix_sources_at(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents of a folder: one row per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
