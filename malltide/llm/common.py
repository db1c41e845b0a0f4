"""Pieces shared by the corpus operations: word counts, row packing, stored steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malltide.session import work_dir

#: A word: a run of characters other than space, tab, newline, \v, \f and \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = "\t\n\v\f\r"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Later steps then start from files that every executor can read, however many
    executors were lost meanwhile, and Spark knows their size when it plans joins.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text as a list. Splitting at one plain character avoids regular expressions."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def packed_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")


def unpacked(df: DataFrame, columns: list[str], added: list[str]) -> DataFrame:
    """The packed columns again, followed by ``added``; an added column replaces a namesake."""
    kept = [F.col("row").getField(name).alias(name) for name in columns if name not in added]
    return df.select(*kept, *added)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    A column used inside the function of transform or filter may be put there as
    a whole expression and then run again for each element; a bound value is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashed_share(*columns: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the columns' values only, spread evenly."""
    return F.xxhash64(*columns, F.lit(seed)).bitwiseAND(F.lit(2**53 - 1)) / float(2**53)


def sampled(df: DataFrame, rows: int, key: str, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all if there are fewer."""
    return df.where(hashed_share(key, seed=seed) < rows / max(1, df.count()))


def pair_tiles(members: DataFrame, group: str, member: str, slice_rows: int) -> DataFrame:
    """Deal groups of any size to tiles in which every pair of members meets.

    Groups are split into slices of about ``slice_rows`` members; a tile holds one
    slice or two. Adds tile and slice; two members of a tile with two slices are a
    pair of that tile only if their slices differ. Groups of one member go.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1").select(
        group, F.ceil(F.col("members") / slice_rows).cast("int").alias("slices"))
    return (members.join(sizes, group)
            .withColumn("slice", F.pmod(F.xxhash64(member), F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("slice", "other"), F.greatest("slice", "other")))
            .drop("slices", "other"))
