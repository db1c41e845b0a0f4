"""Parquet tables that are replaced by writing a new version, never in place.

Plain Parquet has no MERGE or UPDATE, and a table cannot be overwritten while it
is being read. Each table therefore lives under ``<root>/<name>/`` as version
folders ``v=<stamp>``; a new state is written to a fresh version folder and
becomes current only once Spark has committed it, so a failed or retried job
never leaves a half-written or empty table behind. Append-only tables write one
folder per batch id (``batch=<id>``) with overwrite, so replaying a batch does
not duplicate its rows.
"""

from __future__ import annotations

import itertools
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_VERSION = re.compile(r"/v=(\d+)/")
_counter = itertools.count()


def _new_stamp() -> str:
    return f"{time.time_ns():020d}{next(_counter) % 1000:03d}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        """Newest version of ``name`` whose write was completed, from file listings only (no job)."""
        try:
            files = self.spark.read.parquet(self._path(name)).inputFiles()
        except AnalysisException:
            return None
        versions = {m.group(1) for f in files if (m := _VERSION.search(f))}
        return next((v for v in sorted(versions, reverse=True) if self._completed(name, v)), None)

    def _completed(self, name: str, version: str) -> bool:
        """Whether Spark's marker of a finished write is there."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{self._path(name)}/v={version}/_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self._path(name)}/v={version}")

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else empty

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        path = f"{self._path(name)}/v={_new_stamp()}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def replace_unless_empty(self, name: str, df: DataFrame) -> int:
        """Full refresh that keeps the current version when ``df`` has no rows.

        The new version is written first and counted while it is written; an
        empty result is simply never made current. Returns the row count.
        """
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        path = f"{self._path(name)}/_staged-{_new_stamp()}"
        seen = Observation(f"refresh_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(seen.get["rows"])
        if rows:
            self.replace(name, self.spark.read.parquet(path))
        return rows

    def create_if_absent(self, name: str, empty: DataFrame) -> None:
        """Create ``name`` with no rows and ``empty``'s schema when it does not exist."""
        if not self.exists(name):
            self.replace(name, empty.where("false"))

    def append_batch(self, name: str, df: DataFrame, batch_id: str) -> int:
        """Write ``df`` as batch ``batch_id`` of append-only table ``name``; returns its rows.

        Rewriting the same batch id replaces that batch, so a replay is harmless.
        The count is observed while the batch is written (no second job).
        """
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        seen = Observation(f"append_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{self._path(name)}/batch={batch_id}")
        return int(seen.get["rows"])

    def append_new(self, name: str, df: DataFrame, batch_id: str, keys: list[str] | None = None) -> int:
        """``append_batch`` without the rows that an earlier batch has, by ``keys`` (default: all columns).

        A run that stopped after this write can thus be repeated under a later batch id.
        """
        from functools import reduce

        from pyspark.sql import functions as F

        if self.has_appended(name):
            keys = keys or df.columns
            earlier = self.spark.read.parquet(self._path(name)).where(F.col("batch").cast("string") != batch_id)
            earlier = earlier.select(*[F.col(k).alias(f"_stored_{k}") for k in keys]).distinct()
            same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(earlier[f"_stored_{k}"]) for k in keys])
            df = df.join(earlier, same, "left_anti")
        return self.append_batch(name, df, batch_id)

    def read_appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name)).drop("batch")

    def has_appended(self, name: str) -> bool:
        """True once at least one batch of append-only table ``name`` was written."""
        try:
            return bool(self.spark.read.parquet(self._path(name)).inputFiles())
        except AnalysisException:
            return False


def conform(df: DataFrame, schema: str, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to a table's declared columns, in order, with casts.

    Columns missing from ``df`` take their default (a literal or a Column) or
    null; extra columns are dropped. A value that does not fit its type fails
    the job rather than being silently nulled.
    """
    from pyspark.sql import Column
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in StructType.fromDDL(schema).fields:
        if f.name in present:
            value = F.col(f.name)
        elif f.name in defaults:
            d = defaults[f.name]
            value = d if isinstance(d, Column) else F.lit(d)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


class PartitionedTable:
    """A keyed fact table partitioned by a date column, upserted partition by partition.

    Incremental loads restate a few recent days of a table that grows forever;
    rewriting only the partitions present in the new rows keeps each run
    proportional to its input, not to the table. The affected partitions are
    read (partition pruning), merged, checkpointed (a path being read cannot
    be overwritten in the same plan) and written with dynamic partition
    overwrite. A rerun with the same input gives the same partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition

    def exists(self) -> bool:
        try:
            return bool(self.spark.read.parquet(self.path).inputFiles())
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def upsert(self, rows: DataFrame, keys: list[str], insert_only: tuple[str, ...] = (),
               versions: str | None = None) -> DataFrame:
        """Merge ``rows`` into the partitions they touch; returns the merged rows
        with the ``_action`` of each ('insert', 'update' or 'keep').

        With ``versions`` (a column name), a key keeps whichever row has the
        greater version, so late or replayed input never overwrites newer data;
        without it the new rows win.
        """
        from pyspark.sql import functions as F

        from malltide.operators.merge import latest_per_key, merge_upsert
        from malltide.session import checkpointed

        rows = checkpointed(rows)
        if not self.exists():
            merged = merge_upsert(rows.where("false"), rows, keys, insert_only)
        else:
            days = [r[0] for r in rows.select(self.partition).distinct().collect()]
            current = self.read().where(F.col(self.partition).isin(days))
            if versions:
                both = current.unionByName(rows.select(*current.columns))
                winners = latest_per_key(both, keys, [F.col(versions)])
                merged = merge_upsert(current, winners.select(*current.columns), keys, insert_only)
            else:
                merged = merge_upsert(current, rows, keys, insert_only)
        merged = checkpointed(merged)
        (merged.drop("_action").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self.path))
        return merged
