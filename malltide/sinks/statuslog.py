"""An append-only table of status changes, safe for several writers.

Every change of a row is an event with the row as it stands afterwards; the latest
event of a key is its current state. A batch adds the events of its own keys and
rewrites nothing. Each commit is a numbered folder that becomes visible by one
rename, and a number can be taken once: a writer that was overtaken reads the new
state and works its events out again, so that no run loses another's.

The folder's file system has to rename atomically and refuse existing targets, as
HDFS does. Plain object stores do not.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.operators.merge import latest_per_key

EVENT = "nr_evento"
#: Marks a commit that holds all events of the commits before it.
WHOLE = "_WHOLE_LOG"


class Overtaken(Exception):
    """Another run committed since this one read the log."""


class StatusLog:
    """Events of keyed rows under one folder; ``schema`` are the row's columns, the key among them."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = f"{schema}, {EVENT} int"
        self.hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _file(self, *names: str):
        return self.hadoop.Path("/".join([self.path, *names]))

    def _commits(self) -> list[int]:
        """Numbers of all commits, in order."""
        folder = self._file("commits")
        files = folder.getFileSystem(self.conf)
        return sorted(int(f.getPath().getName()) for f in files.listStatus(folder)) if files.exists(folder) else []

    def version(self) -> int:
        """Number of the last commit; 0 before the first."""
        return max(self._commits(), default=0)

    def events(self, version: int | None = None) -> DataFrame:
        """All events up to commit ``version`` (default: the last)."""
        folders = []
        for number in reversed([n for n in self._commits() if version is None or n <= version]):
            folders.append(f"{self.path}/commits/{number:09d}")
            marker = self._file("commits", f"{number:09d}", WHOLE)
            if marker.getFileSystem(self.conf).exists(marker):
                break
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self, version: int | None = None) -> DataFrame:
        """The latest event of each key."""
        return latest_per_key(self.events(version), [self.key], [F.col(EVENT)])

    def commit(self, events: DataFrame, after: int, whole: bool = False) -> int:
        """Write ``events`` as the commit that follows number ``after``; returns its number.

        Raises ``Overtaken`` if another run has taken that number.
        """
        staged = f"staged-{uuid.uuid4().hex}"
        fields = self.spark.createDataFrame([], self.schema).schema
        events.select(*[F.col(f.name).cast(f.dataType) for f in fields]).write.parquet(f"{self.path}/{staged}")
        source, target = self._file(staged), self._file("commits", f"{after + 1:09d}")
        files = target.getFileSystem(self.conf)
        files.mkdirs(target.getParent())
        if whole:
            files.create(self._file(staged, WHOLE)).close()
        gateway = self.spark.sparkContext._gateway
        no_options = gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)
        try:
            self.hadoop.FileContext.getFileContext(target.toUri(), self.conf).rename(source, target, no_options)
        except Exception as error:
            if files.exists(target):
                raise Overtaken(f"commit {after + 1} of {self.path} was taken") from error
            raise
        return after + 1

    def append(self, changes: Callable[[DataFrame], DataFrame], tries: int = 10) -> int:
        """Commit the events that ``changes`` makes of the current rows; again if overtaken. Returns the commit's number."""
        for left in reversed(range(tries)):
            version = self.version()
            try:
                return self.commit(changes(self.current(version)), version)
            except Overtaken:
                if not left:
                    raise

    def compact(self, parts: int = 8) -> int:
        """Gather all commits into one whose files each hold a share of the keys. No event changes."""
        version = self.version()
        return self.commit(self.events(version).repartition(parts, self.key).sortWithinPartitions(self.key, EVENT), version, whole=True)
